"""Parse formatted conversations to verify that the turns and loss mask round-trip correctly."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.chat import CONTENT, END, TURN, unescape
from tallyframe.llm.columns import record

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping placeholders inline."""
    pattern = lit(f"(?s){TURN}(.*?){CONTENT}(.*?){END}")
    roles, contents = (regexp_extract_all(text, pattern, group) for group in (1, 2))
    return zip_with(
        roles,
        contents,
        lambda role, content: record(role=unescape(role), text=unescape(content)),
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate it without separators."""
    span_texts = transform(
        spans, lambda span: unescape(substring(text, span.start + 1, span["length"]))
    )
    return array_join(span_texts, "")


def _digest_conversation(segments: Iterable[dict]) -> dict:
    """Compute a conversation's digest from its ordered segments, holding one in memory at a time."""
    totals = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {name: hashlib.sha256() for name in _HASH_COLUMNS}
    for segment in segments:
        if segment["n_segments"] == 1:
            return segment
        for name in _COUNT_COLUMNS:
            totals[name] += segment[name]
        for name in _HASH_COLUMNS:
            hashers[name].update(segment[name].encode())
    return (
        segment
        | totals
        | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    digests = (
        _digest_conversation(group)
        for _, group in groupby(segments, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)
        for rows in batched(digests, 10_000)
    )


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Digest each conversation from ``format_conversations``, using only its text and loss mask.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the text in the loss spans. Single-segment conversations
    are hashed before the shuffle. Hashing is sequential, so the segments of a longer conversation
    are streamed through one task, in bounded memory.
    """
    text = col("text")
    parsed = segments.withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_text(text, col("loss_spans"))}
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )

    def hash_if_single_segment(content: Column) -> Column:
        return when(col("n_segments") == 1, sha2(content, 256)).otherwise(content)

    return (
        parsed.select(
            *("conv_id", "segment_no", "n_segments", "n_tokens"),
            size("turns").alias("n_turns"),
            hash_if_single_segment(array_join(lines, "")).alias("turns_sha256"),
            length("loss").alias("loss_chars"),
            hash_if_single_segment(col("loss")).alias("loss_sha256"),
            length(text).alias("formatted_chars"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment_no")
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
    )
