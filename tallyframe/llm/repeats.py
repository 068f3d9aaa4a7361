"""Removing passages that occur more than once, found exactly with suffix arrays.

The aim is that of Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
One suffix array of a whole corpus fits no task, so the suffixes are divided among many:

1. Texts are cut into overlapping segments, such that equal windows lie in segments with one anchor.
   Only hashes and positions are shuffled, and they rule out the anchors that occur once.
2. Of the other segments, equal ones are counted, and one of them is fetched from its text.
3. The segments of one anchor share a suffix array, whose neighbours are compared byte by byte.
   Only if each of them has an exact copy is there nothing left for it to decide.
4. An anchor with too many different segments, as at the edge of a licence that a third of all
   texts quote, is split: its segments go through the same steps with longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyframe.llm import windows
from tallyframe.llm.columns import let, record, slice_by_size, use_small_batches
from tallyframe.llm.groups import count_row_copies, salted_join_groups, aggregate_groups
from tallyframe.operators.joins import as_lookup
from tallyframe.session import stage

# Bytes of text suffix-sorted per block. Sorting uses about 150 bytes of memory per input byte.
_BLOCK_BYTES = 2**19
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _find_shared_anchor_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """The segments, without their bytes, whose anchor occurs more than once."""
    return_type = pa.list_(windows.SEGMENT_TYPE)

    def segment_batch(batch: pa.Array) -> pa.Array:
        results = [
            list(windows.segment_text(text.as_py(), window_bytes, anchor_bytes))
            for text in batch
        ]
        return pa.array(results, return_type)

    segment_cols = inline(
        arrow_udf(segment_batch, from_arrow_type(return_type))("data")
    )
    segments = stage(
        texts.where(length("data") >= window_bytes).select("id", "copies", segment_cols)
    )
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int"))
    anchors = aggregate_groups(segments, "anchor", occurrences > 1)
    return stage(
        salted_join_groups(segments.drop("recurs"), anchors, "anchor", "id").drop(
            "group_size"
        )
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep one ``example`` per digest, with its anchor's ``anchor_size`` and ``fewest_copies``."""
    example = F.min(struct("id", "start", "length", "anchor"))
    distinct = aggregate_groups(
        segments, "digest", copies=F.sum("copies"), example=example
    ).selectExpr(
        "struct(digest, group_size) AS id", "copies", "example", "example.anchor"
    )
    anchor_stats = aggregate_groups(
        distinct,
        "anchor",
        anchor_size=F.sum("example.length"),
        fewest_copies=F.min("copies"),
    )
    return salted_join_groups(distinct, anchor_stats, "anchor", "id")


def _with_segment_data(texts: DataFrame, distinct_segments: DataFrame) -> DataFrame:
    """Return distinct segments with their ``length`` and ``data`` (null if no search is needed)."""
    metadata = struct("id", "copies", "anchor", "anchor_size", "example.length").alias(
        "about"
    )
    start = when(F.col("fewest_copies") == 1, F.col("example.start")).alias("start")
    segments_by_text = distinct_segments.groupBy("example.id").agg(
        collect_list(struct(start, metadata)).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: record(
                about=segment.about,
                data=substring(data, segment.start + 1, segment.about["length"]),
            ),
        )

    extracted = texts.join(segments_by_text, "id").select(
        inline(let(F.col("data"), extract_segments))
    )
    return stage(extracted.select("about.*", "data"))


def _search_segments(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Find the duplicate ``spans`` in each segment using one suffix array per anchor."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slice_by_size(
                batch["pieces"], batch["anchor_size"].to_numpy(), _BLOCK_BYTES
            ):
                ids, data, copies = block.flatten().flatten()
                offsets = np.append(0, block.value_lengths().to_numpy().cumsum())
                spans = windows.find_repeated_spans(
                    data, copies.to_numpy(), offsets, window_bytes
                )
                yield pa.record_batch({"id": ids, "spans": spans})

    return (
        segments.groupBy("anchor", "anchor_size")
        .agg(collect_list(struct("id", "data", "copies")).alias("pieces"))
        # A block's largest suffix array sets its iteration count, so batch similar sizes together.
        .sortWithinPartitions("anchor_size")
        .mapInArrow(
            search_batches,
            f"id {segments.schema['id'].dataType.simpleString()}, spans {_SPANS_SCHEMA}",
        )
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a ``spans`` array for each ``id``.

    A text has far fewer spans than bytes. Starts and ends are sorted independently, and a gap
    exists wherever a start is greater than the previous end.
    """
    starts, ends = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    merged_starts = F.filter(
        "start", lambda pos, i: (i == 0) | (pos > get("end", i - 1))
    )
    merged_ends = F.filter(
        "end", lambda pos, i: (i == size("end") - 1) | (pos < get("start", i + 1))
    )
    merged = arrays_zip(merged_starts, merged_ends).cast(_SPANS_SCHEMA).alias("spans")
    return spans.groupBy("id").agg(starts, ends).select("id", merged)


def _find_duplicate_spans(
    texts: DataFrame, window_bytes: int, anchor_lengths: Sequence[int], group_bytes: int
) -> DataFrame:
    """Return the ``id`` and duplicate ``spans`` of each text that has any.

    ``texts`` must have ``id``, ``data`` and ``copies`` columns.
    """
    anchor_bytes, *next_lengths = anchor_lengths
    segments = _find_shared_anchor_segments(texts, window_bytes, anchor_bytes)
    candidates = _with_segment_data(texts, _deduplicate_segments(segments))
    full_span = array(struct(lit(0), "length")).cast(_SPANS_SCHEMA).alias("spans")
    matches = candidates.where("data IS NULL").select("id", full_span)
    candidates = candidates.dropna(subset="data")
    is_skewed = F.col("anchor_size") > group_bytes
    if next_lengths and not candidates.where(is_skewed).isEmpty():
        matches = matches.union(
            _find_duplicate_spans(
                candidates.where(is_skewed), window_bytes, next_lengths, group_bytes
            )
        )
        candidates = candidates.where(~is_skewed)
    matches = matches.union(
        _search_segments(candidates, window_bytes).where("size(spans) > 0")
    ).select("id.*", "spans")
    segment_spans = salted_join_groups(
        segments.select("id", "start", "digest"), stage(matches), "digest", "id"
    )
    text_offsets = [
        (F.col("start") + F.col("span")[field]).alias(field)
        for field in ("start", "end")
    ]
    return _merged(
        segment_spans.withColumn("span", explode("spans")).select("id", *text_offsets)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the byte ranges in ``spans`` removed."""
    starts = concat(lit([0]), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, *, group_bytes: int = 2**13
) -> DataFrame:
    """Remove every duplicate substring of at least ``min_bytes`` bytes from each ``text``.

    Texts are compared as raw UTF-8 bytes, even if invalid. A duplicate may occur in another text or
    in the same one, possibly overlapping, but never crosses a document boundary. All occurrences
    are removed, including the first, and all matching is done against the original input.

    Adds or replaces ``n_bytes``, ``spans`` (the merged removed ranges, with zero-based ``start``
    and exclusive ``end``), ``n_removed`` (bytes removed) and ``remaining``. ``remaining`` is binary
    because a removal may split a character; use ``make_valid_utf8`` to convert it back to text.

    ``group_bytes`` limits the size of each suffix array and does not affect the result. Null text
    is treated as empty, and very long texts are searched in full across multiple tasks. IDs may be
    null or non-unique, and duplicate rows match each other. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long")
    use_small_batches(documents.sparkSession)
    data = coalesce(F.col("text").cast("string"), lit("")).cast("binary")
    join_key = record(doc_id=F.col("doc_id"), content=xxhash64(data)).alias("id")
    texts, _ = count_row_copies(documents.select("doc_id", "text"))
    # At the last level the anchor is the whole window, so each group holds only identical windows.
    anchor_lengths = sorted(
        {-(-min_bytes // 3), min_bytes - min_bytes // 25, min_bytes}
    )
    duplicate_spans = _find_duplicate_spans(
        texts.select(join_key, data.alias("data"), "copies"),
        min_bytes,
        anchor_lengths,
        group_bytes,
    )

    spans = coalesce("spans", array().cast(_SPANS_SCHEMA))
    output_cols = {
        "n_bytes": length("data").cast("long"),
        "spans": spans,
        "n_removed": aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        "remaining": let(
            F.col("data"), lambda text_bytes: _remove_spans(text_bytes, spans)
        ),
    }
    keyed_rows = documents.drop(*output_cols).select(struct("*").alias("row"), join_key)
    joined = keyed_rows.join(as_lookup(duplicate_spans), "id", "left").select(
        "row", "row.text", "spans"
    )
    return joined.withColumn("data", data).select(
        "row.*", *(col.alias(name) for name, col in output_cols.items())
    )
