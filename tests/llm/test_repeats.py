"""Tests for suffix arrays and exact substring deduplication. All text is synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyframe.llm.queries import repeated_passages
from tallyframe.llm.repeats import remove_duplicate_substrings
from tallyframe.llm.suffix_array import build_suffix_arrays
from tallyframe.llm.windows import segment_text
from tallyframe.sources.tables import read_table
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import make_corpus, collect_sorted, random_text

TEXTS = st.one_of(
    st.binary(max_size=40),
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"]), max_size=40
    ).map(b"".join),
)


def remove_repeats_by_brute_force(texts, window):
    """Yield (size in bytes, removed spans, removed byte count, remaining bytes) for each text."""
    texts = [
        text if isinstance(text, bytes) else (text or "").encode() for text in texts
    ]
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        duplicate_mask, spans = bytearray(len(text)), []
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        for is_duplicate, run in groupby(range(len(text)), duplicate_mask.__getitem__):
            if is_duplicate:
                run = list(run)
                spans.append((run[0], run[-1] + 1))
        remaining = bytes(
            byte for byte, is_removed in zip(text, duplicate_mask) if not is_removed
        )
        yield len(text), spans, sum(duplicate_mask), remaining


def assert_matches_brute_force(documents, texts, window, **options):
    rows = collect_sorted(remove_duplicate_substrings(documents, window, **options))
    actual = [
        (r.n_bytes, list(map(tuple, r.spans)), r.n_removed, r.remaining) for r in rows
    ]
    assert actual == list(remove_repeats_by_brute_force(texts, window))
    return rows


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXTS, max_size=5))
def test_suffix_arrays_match_naive_sort(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        start + i
        for start, text in zip(offsets, texts)
        for i in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 9), st.integers(0, 9))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    text, anchor_size, extra_bytes
):
    window = anchor_size + extra_bytes
    anchors = {}
    starts = []
    for start, length, anchor, *_ in segment_text(text, window, anchor_size):
        for i in range(start, start + length - window + 1):
            starts.append(i)
            assert anchors.setdefault(text[i : i + window], anchor) == anchor
    assert starts == list(range(len(text) - window + 1))


def test_removes_duplicate_substrings_unless_shorter_than_window(spark, either_join):
    passage = random_text("passage", 200)[:400]
    short_passage = random_text("short", 200)[:399]
    texts = [
        *(
            None,
            "",
            "x",
            random_text(0, 300),
            random_text(0, 300),
            "é" * 201,
            "z" * 400,
            random_text(1, 9) * 30,
        ),
        *(
            f"<{passage}>",
            f"{random_text(2, 99)}[{passage}]{random_text(3, 99)}",
            f"<{short_passage}>",
            f"[{short_passage}]",
        ),
        *(
            f"ä{random_text(4, 90)}ü",
            f"Ĥ{random_text(4, 90)}ö",
            random_text(5, 30_000) + passage + random_text(5, 70),
        ),
        # These two documents would contain the passage only if concatenated.
        *(random_text(6, 80) + passage[:200], passage[200:] + random_text(7, 80)),
    ]
    rows = assert_matches_brute_force(make_corpus(spark, texts), texts, 400)
    assert [row.n_removed for row in rows[8:12]] == [400, 400, 0, 0]


@pytest.mark.parametrize(("window", "group_bytes"), [(1, 10), (12, 30), (30, 100)])
def test_two_letter_texts_match_brute_force_when_groups_are_split(
    spark, window, group_bytes
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aaab", k=rng.randrange(300))) for _ in range(60)] + [
        "xy"
    ]
    assert_matches_brute_force(
        make_corpus(spark, texts), texts, window, group_bytes=group_bytes
    )


def test_skewed_group_from_common_passage_is_split_without_losing_matches(spark):
    licence = random_text("licence", 90)
    texts = [
        f"{random_text(n % 150, 3)}{licence}{random_text(-n - 1, 30)}"
        for n in range(200)
    ]
    assert_matches_brute_force(make_corpus(spark, texts), texts, 400)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (1, "uvwxyz"), (None, "-wxyz-"), (None, None)]
    extra_cols = ["id", "data", "row", "copies", "a.b"]
    documents = make_df(spark, "doc_id long, text string", rows)
    documents = documents.select(
        "*", *[lit("own").alias(name) for name in [*extra_cols, "spans"]]
    )
    reference = remove_repeats_by_brute_force([text for _, text in rows], 4)
    expected = [
        (*row, *["own"] * len(extra_cols), *result)
        for row, result in zip(rows, reference)
    ]
    assert_rows(remove_duplicate_substrings(documents, 4), expected)


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    texts = [b"a\xff\xfeb1", b"a\xff\xfeb2", b"a\xfe\xffb3"]
    documents = make_df(spark, "doc_id long, text binary", enumerate(texts))
    assert_matches_brute_force(
        documents.withColumn("text", col("text").cast("string")), texts, 4
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, tables):
    rows = read_table(spark, tables, "documents").collect()
    reference = remove_repeats_by_brute_force([row.text for row in rows], 400)
    expected = [
        (row.doc_id, n_bytes, n_removed, len(spans), sha256(remaining).hexdigest())
        for row, (n_bytes, spans, n_removed, remaining) in zip(rows, reference)
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_rows(repeated_passages(spark, tables), expected)
