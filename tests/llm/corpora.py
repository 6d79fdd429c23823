"""Synthetic test documents and helpers for reading the sample corpus."""

import os
import random
import re
from itertools import cycle
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "salt count size score label host kept keep_id spans ids gram bucket fingerprint row lot offset".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, syllables="ka lo mi ne ru sa ti vo"):
    """Generate a text of random pseudo-words that varies with the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Build rows with unique ids covering null, empty, very long and duplicate texts, odd whitespace and extreme ids."""
    shared_passage = generate_text("shared", 60)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "Élan vital",
        "élan Vital",
        "élan vital",
        "no\u00a0break\u2003space \x1c \x00 🙂 ▁mark </s>",
        "12 345",
        "line one\nline one\n\n \n \nline one\r\n#1 | <b>",
        "again " * 80,
        f"{generate_text(1, 40)} {shared_passage}",
        f"{shared_passage}\n{generate_text(2, 40)}",
        generate_text(3, 300),
        generate_text(3, 300) + " extra",
        generate_text(4, 30_000),
        "x" * 50_000,
    ]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))]
    return list(
        zip(ids, texts, cycle([None, "aa", "bb"]), cycle([None, "s", "t", "é"]))
    )


def to_arrow_table(rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return table.append_column(
        "n_chars", pa.array([len(row[1] or "") for row in rows], pa.int64())
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(to_arrow_table(rows))


def make_dirty_df(spark, rows):
    """Create a documents DataFrame with the last four rows duplicated, a null-id row and conflicting column names."""
    df = documents(spark, [*rows, *rows[-4:], (None, "nameless text", "aa", "s")])
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS))


def write_corpus(corpus_dir, rows, labels=()):
    """Write documents and ``(doc_id, quality, toxic)`` label tuples as Parquet and return the directory path."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(to_arrow_table(rows), Path(corpus_dir) / "documents.parquet")
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, Path(corpus_dir) / "labels.parquet")
    return str(corpus_dir)


def sample_folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb_query(corpus_dir, sql):
    """Run a DuckDB query against a corpus directory and return the rows as a list of dictionaries."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def collect_by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
