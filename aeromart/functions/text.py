"""Column expressions for display labels, collation and text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, concat, lit, lower, nullif, trim


def airport_label() -> Column:
    """Build a ``<code> - <name>`` label, falling back to the ICAO code if the IATA code is null."""
    return concat(coalesce("iata", "icao"), lit(" - "), "airport_name")


def route_label(origin_label: str, destination_label: str) -> Column:
    return concat(origin_label, lit(" -> "), destination_label)


def collate_ci_ai(column: str) -> Column:
    """Apply a case- and accent-insensitive collation. Whitespace remains significant."""
    return collate(column, "UNICODE_CI_AI")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase free text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))
