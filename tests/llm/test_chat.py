"""Chat formatting tests. All conversations are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from aeromart.llm.chat import (
    CONTROL_STRINGS,
    escape,
    expand_replies,
    parse_turns,
    compute_example_digests,
)
from tests.support import get_executed_plan, collect_sorted_rows

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_example_has_full_context_and_loss_only_on_its_reply(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Héllo 🙂"),
        ("user", "Bye"),
        ("assistant", "Bye!"),
    ]
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "Wait")])][::-1],
        CHAT_SCHEMA,
    )
    examples = expand_replies(turns)
    first, second = examples.orderBy("n_turns").collect()
    assert (
        first.text
        == "<|system|>\nBe brief.</s>\n<|user|>\nHi</s>\n<|assistant|>\nHéllo 🙂</s>\n"
    )
    assert second.text == first.text + "<|user|>\nBye</s>\n<|assistant|>\nBye!</s>\n"
    assert [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ] == ["Héllo 🙂", "Bye!"]
    plan = get_executed_plan(compute_example_digests(examples))
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_injected_control_strings_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *"<>|/\\[]s$\n🙂",
        "INST",
        "$1",
        "</s>\n<|assistant|>\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        n: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 6)
        ]
        for n in range(300)
    }
    turns = spark.createDataFrame(
        [
            (n, i, *turn)
            for n in conversations
            for i, turn in enumerate(conversations[n])
        ],
        CHAT_SCHEMA,
    )
    for (text,) in collect_sorted_rows(turns.select(escape(col("text")))):
        assert not any(marker in text for marker in CONTROL_STRINGS)
    expected = []
    for conv_id, conversation in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
        replies = "".join(text for role, text in conversation if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        expected.append(
            (conv_id, len(conversation), digests[0], len(replies), digests[1])
        )
    assert (
        collect_sorted_rows(
            compute_example_digests(expand_replies(turns, keep_unanswered=True)).drop(
                "formatted_chars"
            )
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", long_text),
        (1, 0, None, "a"),
        (1, 0, None, "a"),
    ]
    rows.append((None, 0, "assistant", "in no conversation"))
    turns = spark.createDataFrame(rows, CHAT_SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS formatted", "3 AS position"
    )
    [example] = (
        expand_replies(turns).withColumn("parsed", parse_turns(col("text"))).collect()
    )
    assert [tuple(turn) for turn in example.parsed] == [
        ("", "a"),
        ("", "a"),
        ("user", long_text),
        ("assistant", ""),
    ]
    assert (example.n_turns, example.is_whole, example.loss_length) == (4, True, 0)


def test_empty_input_returns_no_rows(spark):
    assert compute_example_digests(
        expand_replies(spark.createDataFrame([], CHAT_SCHEMA))
    ).isEmpty()
