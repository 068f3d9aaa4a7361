"""Tests for tokenization, first-fit decreasing bin packing and packed sequence round trips."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyframe.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    build_piece_manifest,
)
from tallyframe.llm.queries import packed_pieces
from tallyframe.llm.tokens import Encoder, read_tokenizer
from tallyframe.sources.tables import read_table
from tests.helpers import assert_rows, make_df
from tests.llm.helpers import make_corpus, random_text

FRAGMENTS = [
    *" \n\t\xa0\u2003\x85'.<!7é日🙂\0",
    "  ",
    "the",
    "'s",
    " We",
    "<|endoftext|>",
    " Ünï",
]


@cache
def tokenizers(name="byte_bpe_50k.json"):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def plain_ids(text):
    return [*tokenizers()[1].encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_reference_on_low_code_points_and_concatenated_tokens():
    encoder, tokenizer = tokenizers()
    characters = map(chr, [*range(0x800), *range(0x2010, 0x2028)])
    assert_same_ids(
        encoder, tokenizer, [f"a{c}s 1{c}2 .{c}'s  {c}{c}\n {c}" for c in characters]
    )
    random_ids = np.random.default_rng(0).integers(256, 50_256, (20_000, 3)).tolist()
    concatenated = [
        text.replace(" ", "")
        for text in tokenizer.decode_batch(random_ids)
        if text.isascii()
    ]
    assert_same_ids(encoder, tokenizer, [*concatenated, "ab" * 50_000, " " * 100_000])


@pytest.mark.parametrize(
    ("tokens", "merges"),
    [
        (["ab", "bc"], [("b", "c"), ("a", "b")]),
        (["bc", "ab", "abc"], [("b", "c"), ("a", "b"), ("ab", "c")]),
    ],
    ids=["ids out of order", "a token that no text reaches"],
)
def test_encoder_handles_merges_not_inferable_from_token_ids(tokens, merges):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*ByteLevel.alphabet(), *tokens])
    }
    tokenizer = Tokenizer(BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    assert_same_ids(Encoder(tokenizer.to_str()), tokenizer, ["abc", "xabcx ab bc"])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bins = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        candidate_bins = [
            b for b in bins if sum(lengths[i] for i in b) + lengths[item] <= 20
        ]
        if candidate_bins:
            candidate_bins[0].append(item)
        else:
            bins.append([item])
    assert first_fit_decreasing(lengths, 20) == bins


def test_each_token_is_packed_exactly_once(spark):
    max_length_text = "a" + " a" * 126
    texts = [
        None,
        "",
        max_length_text,
        f"{max_length_text} a",
        "<|endoftext|> 日本",
        random_text(0, 30_000),
    ]
    texts += [random_text(seed, seed % 50) for seed in range(600)]
    documents = make_corpus(spark, texts).withColumns(
        dict.fromkeys(["ids", "group"], lit("own"))
    )
    sequences = pack_documents(documents, max_tokens=128, pad_id=9, group_bytes=60_000)

    rows = sequences.collect()
    pieces = defaultdict(dict)
    for row in rows:
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        n_used = 0
        for doc_id, start, doc_tokens, length, offset in row.pieces:
            assert offset == n_used and start not in pieces[doc_id, doc_tokens]
            pieces[doc_id, doc_tokens][start] = tokens[
                offset : (n_used := offset + length)
            ]
        assert n_used == row.n_tokens
        assert tokens[n_used:] == (
            [] if n_used.bit_count() == 1 else [9] * (128 - n_used)
        )
    reassembled = {
        key: [i for pos in sorted(doc_pieces) for i in doc_pieces[pos]]
        for key, doc_pieces in pieces.items()
    }
    expected = list(map(plain_ids, texts))
    assert reassembled == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert len({row.sequence_id >> 32 for row in rows}) > 3
    assert sum(row.n_tokens for row in rows) > 0.98 * 128 * len(rows)

    for piece in build_piece_manifest(sequences).collect():
        ids = expected[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_packing_is_independent_of_partitioning(spark):
    documents = make_corpus(spark, [random_text(seed, 9) for seed in range(200)])
    single_partition, multi_partition = (
        sorted(pack_documents(df, max_tokens=100, group_bytes=4000).collect())
        for df in (documents.coalesce(1), documents.repartition(3))
    )
    assert single_partition == multi_partition


def test_duplicate_rows_are_preserved_and_spread_across_sequences(spark):
    documents = make_df(
        spark, "doc_id long, text string", [(1, "same")] * 300 + [(None, "x")]
    )
    pieces = build_piece_manifest(pack_documents(documents, group_bytes=2000)).collect()
    assert Counter(piece.doc_id for piece in pieces) == {1: 300, None: 1}
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 100


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_corpus(spark, [])).isEmpty()


def test_duplicates_across_partitions_never_share_a_sequence(spark):
    documents = make_corpus(
        spark, [random_text(seed, 5 + seed % 20) for seed in range(300)]
    ).coalesce(1)
    duplicated = documents.union(documents).union(documents).union(documents)
    multi_partition, single_partition = (
        sorted(pack_documents(df, max_tokens=128).collect())
        for df in (duplicated.repartition(16), duplicated.coalesce(1))
    )
    assert multi_partition == single_partition
    doc_ids_per_sequence = [
        [piece.doc_id for piece in row.pieces] for row in multi_partition
    ]
    assert all(len(set(ids)) == len(ids) for ids in doc_ids_per_sequence)
    assert sum(map(len, doc_ids_per_sequence)) == 1200


def test_packed_pieces_query_covers_each_token_exactly_once(spark, tables):
    documents = read_table(spark, tables, "documents").collect()
    expected = [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(piece),
            len(ids),
        )
        for doc_id, ids in (
            (d.doc_id, np.array(plain_ids(d.text), "<u4")) for d in documents
        )
        for start in range(0, len(ids), 2048)
    ]
    assert_rows(packed_pieces(spark, tables).drop("sequence_id", "offset"), expected)
