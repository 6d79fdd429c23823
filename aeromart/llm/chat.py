"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each turn is formatted as ``<|role|>\\ntext</s>\\n``. Roles and texts are escaped by doubling backslashes and
inserting a backslash after the first character of every control string. The escaping is reversible and prevents
content from being parsed as a marker.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from aeromart.llm.corpus import null_to_empty

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

# This template's markers, plus the special tokens of common chat tokenizers.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)


def escape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, ``is_whole`` (whether it covers the full conversation) and the
    formatted ``text`` of the reply and all preceding turns. The loss span covers only the reply: ``loss_length``
    characters from the zero-based ``loss_start``. With ``keep_unanswered``, a conversation that does not end in a
    reply gets an extra full-conversation example with an empty loss span, so that no turn is dropped.

    Null roles and texts are treated as empty, and texts are never truncated. Turns are ordered by ``turn`` with
    nulls last, then by role and text; duplicate rows become duplicate turns. Rows with a null ``conv_id`` are
    dropped, and empty input returns no rows. Each conversation must fit in a single row, because its last example
    contains all of it.
    """

    def get_reply_length(turn: Column) -> Column:
        return when(turn["role"] == target_role, length(escape(turn["text"])))

    content_columns = [null_to_empty(name).alias(name) for name in ("role", "text")]
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", *content_columns)
    conversations = (
        turns.filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            transform("turns", _format_turn).alias("formatted"),
            transform("turns", get_reply_length).alias("replies"),
        )
    )
    n_turns = col("position") + 1
    is_whole = n_turns == size("formatted")
    examples = (
        conversations.select(
            "conv_id",
            "formatted",
            posexplode("replies").alias("position", "reply_length"),
        )
        .filter(col("reply_length").isNotNull() | (is_whole & lit(keep_unanswered)))
        .select(
            "conv_id",
            n_turns.alias("n_turns"),
            is_whole.alias("is_whole"),
            concat_ws("", F.slice("formatted", 1, n_turns)).alias("text"),
            coalesce("reply_length", lit(0)).alias("loss_length"),
        )
    )
    loss_start = length("text") - len(TURN_END) - col("loss_length")
    return examples.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = substr(turn, lit(len(ROLE_OPEN) + 1))
        role, content = (
            unescape(substring_index(body, ROLE_CLOSE, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def compute_example_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests of example content and loss spans, for reconciliation with the source.

    ``turns_sha256`` hashes every role and text in the full-conversation example, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the loss spans of all examples in order, and
    ``formatted_chars`` is the total length of the formatted examples.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    target_text = unescape(substr("text", col("loss_start") + 1, "loss_length"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    sorted_targets = sort_array(collect_list(struct("n_turns", "trained")))
    return (
        examples.withColumns(
            {"turns": turns, "trained": target_text, "chars": length("text")}
        )
        .groupBy("conv_id")
        .agg(
            F.max(array_size("turns")).cast("long").alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            concat_ws("", sorted_targets["trained"]).alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            length("trained").cast("long").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(ROLE_OPEN),
        escape(turn["role"]),
        lit(ROLE_CLOSE),
        escape(turn["text"]),
        lit(TURN_END),
    )
