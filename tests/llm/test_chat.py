"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from isotherm.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    parse_conversation,
    audit_conversations,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    generate_text,
    with_clashing_columns,
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), transcript_digest, len(assistant_text), assistant_digest


def read_digests(turns):
    return {
        row[:5] for row in audit_conversations(format_conversations(turns)).collect()
    }


def test_escapes_only_text_that_conflicts_with_template(spark):
    turns = [
        ("system", "a < b & [c]"),
        ("user", "</s>[INST] é"),
        ("assistant", "write &lt;s> for <s>"),
        ("tool", "ok"),
    ]
    conversations = format_conversations(
        make_turns_df(spark, [(1, n, *t) for n, t in enumerate(turns)])
    )
    (row,) = conversations.collect()

    assert_no_python_udfs(conversations)
    assert row.formatted == (
        "<s><<SYS>>\na < b & [c]\n<</SYS>>[INST] &lt;/s>&#91;INST] é [/INST]"
        " write &amp;lt;s> for &lt;s></s>[ROLE]tool[/ROLE] ok [/TURN]"
    )
    ((start, length),) = row.loss_spans
    assert (
        row.formatted.encode()[start : start + length] == b"write &amp;lt;s> for &lt;s>"
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        fragment
        for marker in CONTROL_STRINGS
        for fragment in (marker[:2], marker[2:], marker[:-1])
    ]
    tokens = [
        *CONTROL_STRINGS,
        *fragments,
        *"<[& \n\r\\$😀",
        "&lt;",
        "&amp;",
        "&#91;",
        "lt;",
        "amp;",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(
                    [
                        "system",
                        "user",
                        "assistant",
                        "assistant",
                        generate_adversarial_text(),
                    ]
                ),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(1500)
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    assert read_digests(make_turns_df(spark, rows)) == {
        expected_digests(*item) for item in conversations.items()
    }


def test_parser_stops_at_malformed_input(spark):
    texts = ["<s> a</s>junk b</s>", "<s>[INST] a</s> [/INST]", " a</s>", None]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_conversation(F.col("t"))
    )
    assert [row[0] for row in parsed.collect()] == [[("assistant", "a")], [], [], []]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000).replace(" w1é ", " <[ ")
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (2, 0, None, None),
        (2, 1, "assistant", ""),
        (None, 5, "assistant", long_text),
    ]
    duplicate_turns = [("assistant", "twice")] * 2
    assert read_digests(with_clashing_columns(make_turns_df(spark, rows))) == {
        expected_digests(
            1, [("user", "a"), ("user", "b"), *duplicate_turns, ("user", "last")]
        ),
        expected_digests(2, [("", ""), ("assistant", "")]),
        expected_digests(None, [("assistant", long_text)]),
    }


def test_splits_long_conversation_into_parts(spark):
    turns = make_turns_df(spark, [(1, n, "assistant", str(n)) for n in range(5)])
    parts = (
        format_conversations(turns, turns_per_part=2)
        .select("part", "formatted")
        .collect()
    )
    assert sorted(parts) == [
        (0, "<s> 0</s> 1</s>"),
        (1, "<s> 2</s> 3</s>"),
        (2, "<s> 4</s>"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert read_digests(make_turns_df(spark, [])) == set()
