"""Extract collocations by merging stripes of next-word counts.

The corpus is scanned once per prefix length, starting with the empty prefix. A merged stripe
serves three purposes: its frequent entries are the phrases of the next length, its sum is the
prefix count, and its largest entry determines whether a longer phrase subsumes the prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    ltrim,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyframe.llm.columns import record, use_small_batches, to_valid_utf8
from tallyframe.llm.language import UNDETERMINED
from tallyframe.llm.stripes import (
    BREAKS,
    STRIPE_KEY,
    MERGED_SCHEMA,
    STRIPE_SCHEMA,
    PrefixFilter,
    TokenizedBatch,
    bloom_filter_indices,
    merge_sorted_stripes,
)
from tallyframe.operators.joins import join_many_to_one
from tallyframe.operators.ordering import with_positions
from tallyframe.session import stage

SCORE_SCALE = 1_000_000

_CELLS_PER_PHRASE = 8
_CELLS_PER_CHUNK = 2**16
_SHARDS_PER_TASK = 4
_STRETCH_CHARS = 2**20


def _append_terminator(text: Column | str) -> Column:
    return concat(text, lit(".")).alias("text")


def _split_long_text(text: Column) -> Column:
    """Return an array of chunks, splitting very long text at phrase breaks to bound task memory."""
    chunks = regexp_extract_all(
        text, lit(f"(?s).{{1,{_STRETCH_CHARS}}}+[^{BREAKS}]*+"), 0
    )
    return when(octet_length(text) <= _STRETCH_CHARS, array(text)).otherwise(chunks)


def _merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Sum stripes element-wise, shuffling whole stripes rather than individual entries."""
    sorted_stripes = stripes.repartition(*STRIPE_KEY).sortWithinPartitions(*STRIPE_KEY)
    return sorted_stripes.mapInArrow(
        lambda batches: merge_sorted_stripes(batches, min_count), MERGED_SCHEMA
    )


def _extract_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Return the frequent phrases in merged stripes as ``lang``, ``phrase`` and ``count``."""
    phrase = ltrim(concat_ws(" ", "prefix", "word")).alias("phrase")
    return stripes.select("lang", "prefix", inline("extensions")).select(
        "lang", phrase, "count"
    )


def _encode_shard_counts(shard_counts: np.ndarray | float) -> np.ndarray:
    return (1 + np.ceil(np.log2(np.maximum(shard_counts, 1)))).astype(np.uint8)


def _build_prefix_filter(
    phrases: DataFrame, length: int, shard_size: float, max_bytes: int
) -> PrefixFilter:
    """Build the next prefix filter from frequent phrases in parallel, collecting only its table."""
    table_size = (
        1 << min(_CELLS_PER_PHRASE * phrases.count(), max_bytes // 2).bit_length()
    )
    chunk_size = min(table_size, _CELLS_PER_CHUNK)

    def emit_cell_updates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices = (
                bloom_filter_indices(
                    TokenizedBatch(batch).phrases(length)[1], table_size
                )
                .ravel()
                .astype(np.int64)
            )
            entries = (
                _encode_shard_counts(batch["count"].to_numpy() / shard_size)
                .view(np.int8)
                .repeat(2)
            )
            yield pa.record_batch(
                [*divmod(indices, chunk_size), entries], ["chunk", "cell", "entry"]
            )

    def build_chunk(updates: pa.Table) -> pa.Table:
        cells = np.zeros(chunk_size, np.int8)
        np.maximum.at(cells, updates["cell"].to_numpy(), updates["entry"].to_numpy())
        return pa.table({"chunk": updates["chunk"][:1], "cells": [cells.tobytes()]})

    chunks = (
        phrases.select("lang", _append_terminator("phrase"), "count")
        .mapInArrow(emit_cell_updates, "chunk long, cell long, entry byte")
        .distinct()
        .groupBy("chunk")
        .applyInArrow(lambda updates: build_chunk(updates), "chunk long, cells binary")
    )
    table = np.zeros((table_size // chunk_size, chunk_size), np.uint8)
    for chunk, cells in chunks.collect():
        table[chunk] = np.frombuffer(cells, np.uint8)
    return PrefixFilter(length, table.ravel())


def count_stripes(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Return merged stripes for each ``lang`` and frequent ``prefix`` shorter than ``max_words``.

    To limit skew, a common prefix is sharded by next word, with one row per ``shard``, so no row is
    more than a fraction of a task's work. Their ``total`` values sum to the prefix count, which for
    the empty prefix is the total word count. ``extensions`` lists each next ``word`` with a
    ``count`` of at least ``min_count``, and ``largest`` is the highest of these counts.

    Rare prefixes are pruned by a filter of at most ``filter_bytes``. A more saturated filter wastes
    more work on false positives, but counts for frequent prefixes are always exact.
    """
    spark = documents.sparkSession
    use_small_batches(spark)
    lang = coalesce(to_valid_utf8("lang"), lit(UNDETERMINED)).alias("lang")
    texts = documents.select(
        lang, explode(_split_long_text(to_valid_utf8("text"))).alias("text")
    )
    texts = texts.select("lang", _append_terminator("text"))

    def count_level(prefix_filter: PrefixFilter) -> DataFrame:
        return stage(
            _merge_stripes(
                texts.mapInArrow(
                    lambda batches: prefix_filter.stripes(batches), STRIPE_SCHEMA
                ),
                min_count,
            )
        )

    num_shards = _SHARDS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels = [
        count_level(PrefixFilter(0, _encode_shard_counts(np.array([num_shards]))))
    ]
    shard_size = (levels[0].agg(F.sum("total")).first()[0] or 1) / num_shards
    for length in range(1, max_words):
        levels.append(
            count_level(
                _build_prefix_filter(
                    _extract_frequent_phrases(levels[-1]),
                    length,
                    shard_size,
                    filter_bytes,
                )
            )
        )
    return reduce(DataFrame.union, levels)


def _to_decimal(number: Column | str) -> Column:
    return (col(number) if isinstance(number, str) else number).cast("decimal(20, 0)")


def dice_score(count: Column, left_count: Column, right_count: Column) -> Column:
    """Return the Dice coefficient of a phrase's two parts in integer millionths, rounded down."""
    return call_function(
        "div",
        _to_decimal(count) * (2 * SCORE_SCALE),
        _to_decimal(left_count) + _to_decimal(right_count),
    )


def _drop_subsumed_phrases(stripes: DataFrame, share: Fraction) -> DataFrame:
    """Return frequent phrases, except where a longer one covers at least ``share`` of occurrences.

    Checking one-word extensions on either side is enough: if any longer phrase does, so does one.
    """
    phrases = _extract_frequent_phrases(stripes.where("prefix != ''"))
    right_extensions = stripes.where("largest IS NOT NULL").select(
        "lang", "prefix", "largest"
    )
    left_extensions = phrases.selectExpr(
        "lang", "substr(phrase, instr(phrase, ' ') + 1) phrase", "count"
    )
    max_extension_counts = (
        left_extensions.union(right_extensions)
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    is_below_threshold = (
        _to_decimal("longer") * share.denominator
        < _to_decimal("count") * share.numerator
    )
    joined = phrases.join(max_extension_counts, ["lang", "phrase"], "left")
    return joined.where(isnull("longer") | is_below_threshold).drop("longer")


def _score_phrases(phrases: DataFrame, stripes: DataFrame) -> DataFrame:
    """Add each phrase's lowest-scoring split, using prefix totals for part and total word counts."""
    prefix_counts = stripes.groupBy(struct("lang", "prefix").alias("key")).agg(
        F.sum("total").alias("n")
    )
    # A part is identified by its word count: positive for a prefix, negative for a suffix.
    num_splits = size(split("phrase", " ")) - 1
    parts = phrases.withColumn(
        "part", explode(sequence(-num_splits, num_splits))
    ).withColumn(
        "key", expr("struct(lang, substring_index(phrase, ' ', part) AS prefix)")
    )
    with_part_counts = (
        join_many_to_one(stage(parts), stage(prefix_counts), "key", "phrase")
        .groupBy(*phrases.columns)
        .agg(map_from_entries(collect_list(struct("part", "n"))).alias("parts"))
    )
    part_counts = col("parts")

    def score_split(left_words: Column) -> Column:
        left_count = part_counts[left_words]
        right_count = part_counts[left_words - num_splits - 1]
        score = dice_score(col("count"), left_count, right_count)
        return record(
            score=score,
            left_words=left_words,
            left_count=left_count,
            right_count=right_count,
        )

    min_score_split = array_min(transform(sequence(lit(1), num_splits), score_split))
    scored = with_part_counts.withColumns(
        {"weakest": min_score_split, "all_words": part_counts[0]}
    )
    return scored.select(*phrases.columns, "weakest.*", "all_words")


def find_collocations(
    documents: DataFrame,
    *,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_at: float = 0.8,
    top: int | None = None,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Find and rank the collocations in ``text`` for each ``lang``.

    ASCII letters are lowercased, then text is split into spans on punctuation and line breaks, and
    into words on spaces and tabs. A ``phrase`` is an n-gram of 2 to ``max_words`` words within a
    span, with a ``count`` of at least ``min_count``, including overlaps. It is dropped if a longer
    frequent phrase contains it and accounts for at least the fraction ``subsumed_at`` of its count.

    ``score`` is the minimum ``dice_score`` over all splits, with ties going to the first. That split
    comes after ``left_words``, and its parts have ``left_count`` and ``right_count``. ``all_words``
    is the language's total word count. ``rank`` is 1-based, by descending score and count, then by
    phrase in byte order; ``top`` limits the ranks returned. All counts are exact, and texts are
    never truncated. ``filter_bytes`` is passed to ``count_stripes``.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted,
    other columns are ignored, and empty input produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase has at least two words, and occurs at least once")
    stripes = count_stripes(documents, min_count, max_words, filter_bytes)
    phrases = _drop_subsumed_phrases(
        stripes, Fraction(subsumed_at).limit_denominator(SCORE_SCALE)
    )
    sort_order = [desc("score"), desc("count"), "phrase"]
    with_offsets = with_positions(
        stage(_score_phrases(phrases, stripes)), ["lang"], sort_order, lit(1)
    )
    ranked = with_offsets.withColumn("rank", col("preceding") + 1).drop(
        "preceding", "group_size"
    )
    return ranked if top is None else ranked.where(col("rank") <= top)
