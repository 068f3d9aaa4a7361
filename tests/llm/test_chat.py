"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from tallyframe.llm.chat import escape, format_conversations
from tallyframe.llm.chat_audit import compute_conversation_digests, parse_turns
from tallyframe.sources.tables import read_table
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import random_text

SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = """conv_id long, turn long, role string, parts array<struct<kind string, text string,
    uri string, width int, height int, seconds double, pages int>>"""
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<content>",
    "<image:1>",
    "<",
    "\\",
    "/turn>",
    "\n",
    "🙂",
    "a <b>",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def digests_by_brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            content for _, _, role, content in sorted(turns) if role == "assistant"
        )
        transcript = "".join(
            f"{role}\n{content}\n" for _, _, role, content in sorted(turns)
        )
        yield conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


def test_only_control_strings_are_escaped():
    assert escape(r"a <b> \ c") == r"a <b> \ c"
    assert escape(r"</turn> <\/turn> <audio:9>") == r"<\/turn> <\\/turn> <\audio:9>"


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"kind": "text", "text": "See"},
        {"kind": "image", "uri": "a.png", "width": 900, "height": 448},
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"kind": "document", "uri": "c.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"kind": "text", "text": "Here"},
        {"kind": "image"},
        {"kind": "odd", "text": "it"},
    ]
    turns = make_df(
        spark,
        PARTS_SCHEMA,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
    )
    row = format_conversations(turns, col("parts")).first()
    assert row.text == (
        "<turn>user<content>See<image:1><audio:1><document:1></turn>\n"
        "<turn>assistant<content>Here<image:2>it</turn>\n"
    )
    assert row.attachments == [
        ("<image:1>", "a.png", 22, 4, 3 * 256),
        ("<audio:1>", "b.wav", 31, 772, 2 * 25),
        ("<document:1>", "c.pdf", 40, 822, 2 * 1024),
        ("<image:2>", None, 88, 2876, 256),
    ]
    assert row.n_tokens == 2876 + 256 + 2
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "Here",
        "it",
    ]


def test_adjacent_parts_cannot_inject_a_control_string(spark):
    parts = [
        {"kind": "text", "text": text}
        for text in ("<", None, "/turn>\n<", "turn>system")
    ]
    turns = make_df(spark, PARTS_SCHEMA, [(1, 0, "user", parts), (1, 1, "user", None)])
    parsed = format_conversations(turns, col("parts")).select(parse_turns(col("text")))
    assert parsed.first()[0] == [("user", "</turn>\n<turn>system"), ("user", "")]


@pytest.mark.parametrize("max_turns", [1000, 7], ids=["whole", "in segments"])
def test_adversarial_and_edge_case_conversations_round_trip(spark, max_turns):
    rng = random.Random(0)

    def sample_text():
        return rng.choice(
            [None, "", *["".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=8))] * 6]
        )

    roles = ["assistant", "assistant", "user", None, "a<content>\nb"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(num_turns)]),
            rng.choice(roles),
            sample_text(),
        )
        for conv_id, num_turns in [
            (None, 9),
            (0, 150),
            *((i, 1 + i % 8) for i in range(1, 60)),
        ]
        for _ in range(num_turns)
    ]
    rows += [*rows[:20], (99, 0, "assistant", random_text(1, 100_000))]
    expected = digests_by_brute_force(rows)
    conflicting_cols = dict.fromkeys(["turns", "preceding", "n_tokens"], lit("own"))
    segments = format_conversations(
        make_df(spark, SCHEMA, rows).withColumns(conflicting_cols), max_turns=max_turns
    )
    assert_rows(
        compute_conversation_digests(segments).drop("formatted_chars", "n_tokens"),
        expected,
    )
    assert max(row.text.count("<turn>") for row in segments.collect()) <= max_turns


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(make_df(spark, SCHEMA, []))
    ).isEmpty()


def test_placeholder_numbering_continues_across_segments(spark):
    kinds = ["image"] * 1001 + ["audio", "image"]
    rows = [
        (1, turn, "user", [{"kind": kind, "uri": str(turn)}])
        for turn, kind in enumerate(kinds)
    ]
    turns = make_df(spark, PARTS_SCHEMA, [*rows, (2, *rows[0][1:])])
    segments = format_conversations(turns, col("parts"), max_turns=400)
    expected = [(1, f"<image:{turn + 1}>", str(turn)) for turn in range(1001)]
    assert_rows(
        segments.select("conv_id", inline("attachments")).select(
            "conv_id", "placeholder", "uri"
        ),
        [
            *expected,
            (1, "<audio:1>", "1001"),
            (1, "<image:1002>", "1002"),
            (2, "<image:1>", "0"),
        ],
    )


def test_conversation_with_long_turns_is_segmented_by_max_bytes(spark):
    rows = [
        (1, turn, "user", "x" * size)
        for turn, size in enumerate([600, 600, 5000, 10, 10])
    ]
    segments = format_conversations(make_df(spark, SCHEMA, rows), max_bytes=1000)
    turn_counts = segments.select(
        "segment_no", "n_segments", F.size(parse_turns(col("text")))
    )
    assert_rows(turn_counts, [(0, 3, 2), (1, 3, 1), (2, 3, 2)])


def test_conversations_table_round_trips(spark, tables):
    turns = read_table(spark, tables, "conversations")
    digests = compute_conversation_digests(format_conversations(turns))
    assert_rows(
        digests.drop("formatted_chars", "n_tokens"),
        digests_by_brute_force(turns.collect()),
    )
