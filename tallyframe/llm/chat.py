"""Format multimodal conversations as training text with a loss mask.

A turn is rendered as ``<turn>role<content>...</turn>`` plus a newline, and an attachment as a
numbered placeholder such as ``<image:1>``. Control tokens inside a role or text are escaped by
inserting a backslash after the ``<``, in addition to any already there. Escaped text therefore
never contains a control token, other text is unchanged, and escaping is reversible.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.functions.text import null_to_blank
from tallyframe.llm.columns import record, use_small_batches, to_valid_utf8
from tallyframe.llm.tokens import Encoder, read_tokenizer
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.operators.ordering import with_positions

TURN = "<turn>"
CONTENT = "<content>"
END = "</turn>\n"
ATTACHMENT_KINDS = ("image", "audio", "document")
# Matches what follows the "<" of a control token, escaped or not.
_CONTROL_TOKEN_PATTERN = r"\\*+(?:turn>|content>|/turn>|(?:image|audio|document):)"
_ESCAPE_PATTERN = re.compile(f"<(?={_CONTROL_TOKEN_PATTERN})")

ContentPart = Mapping[str, Any]

_COUNT_FIELDS = dict.fromkeys(("start", "token_start", "n_tokens"), pa.int64())
_ATTACHMENT_TYPE = pa.struct(
    {"placeholder": pa.string(), "uri": pa.string(), **_COUNT_FIELDS}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "segment_no", "n_segments"), pa.int64()),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()})),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class AttachmentCosts:
    """Token costs of attachments once a model encodes them. Each costs at least one unit."""

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024


def escape(text: str) -> str:
    """Escape anything in ``text`` that could be parsed as a control token."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, rf"<\\(?={_CONTROL_TOKEN_PATTERN})", "<")


def _count_units(amount: float | None, unit: float = 1) -> int:
    return math.ceil(amount / unit) if amount and 0 < amount < math.inf else 1


class ContentFlattener:
    """A visitor that flattens content parts into an ordered list of text pieces.

    A piece is either text to tokenize or a control token with a known token count. Placeholder
    numbering for each attachment kind continues from ``attachment_offsets``.
    """

    def __init__(
        self,
        costs: AttachmentCosts,
        loss_role: str,
        attachment_offsets: Mapping[str, int] | None = None,
    ) -> None:
        self._costs, self._loss_role = costs, loss_role
        self.pieces: list[tuple[str, int | None]] = []
        self._length = 0
        self._pending = []
        self._in_loss = False
        self._loss_spans = []
        self._attachments = []
        self._numbers = Counter(attachment_offsets)

    def visit_turn(
        self, role: str | None, parts: Iterable[ContentPart | None] | None
    ) -> None:
        """Render a turn. Parts of an unknown kind are treated as text."""
        self._write(TURN, 1)
        self._write(escape(role or ""))
        self._write(CONTENT, 1)
        self._in_loss = role == self._loss_role
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for part in filter(None, parts or ()):
            handlers.get(part.get("kind"), self.visit_text)(part)
        self._flush_text()
        self._write(END, 1)

    def visit_text(self, part: ContentPart) -> None:
        """Buffer text so adjacent parts are escaped together, as a control token could span them."""
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: ContentPart) -> None:
        """Add an image, counting tokens per tile needed to cover its ``width`` and ``height``."""
        tiles_x, tiles_y = (
            _count_units(part.get(dim), self._costs.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, tiles_x * tiles_y * self._costs.tokens_per_tile)

    def visit_audio(self, part: ContentPart) -> None:
        """Add an audio clip, counting tokens from its ``seconds``, rounded up."""
        self._attach(
            part, _count_units(part.get("seconds")) * self._costs.tokens_per_second
        )

    def visit_document(self, part: ContentPart) -> None:
        """Add a document, counting tokens from its ``pages``."""
        self._attach(
            part, _count_units(part.get("pages")) * self._costs.tokens_per_page
        )

    def result(self, text_token_counts: Iterator[int]) -> dict[str, Any]:
        """Return the formatted segment, given the token counts of its text pieces in order."""
        token_counts = [
            next(text_token_counts) if n_tokens is None else n_tokens
            for _, n_tokens in self.pieces
        ]
        token_offsets = np.cumsum([0, *token_counts])
        return {
            "text": "".join(piece for piece, _ in self.pieces),
            "loss_spans": self._loss_spans,
            "attachments": [
                (
                    self.pieces[index][0],
                    uri,
                    start,
                    token_offsets[index],
                    token_counts[index],
                )
                for index, uri, start in self._attachments
            ],
            "n_tokens": token_offsets[-1],
        }

    def _attach(self, part: ContentPart, n_tokens: int) -> None:
        self._flush_text()
        self._numbers[kind := part["kind"]] += 1
        self._attachments.append((len(self.pieces), part.get("uri"), self._length))
        self._write(f"<{kind}:{self._numbers[kind]}>", n_tokens)

    def _flush_text(self) -> None:
        if text := escape("".join(self._pending)):
            if self._in_loss:
                self._loss_spans.append((self._length, len(text)))
            self._write(text)
        self._pending.clear()

    def _write(self, piece: str, n_tokens: int | None = None) -> None:
        self.pieces.append((piece, n_tokens))
        self._length += len(piece)


def _split_long_conversations(
    turns: DataFrame, weight: Column, capacity: int
) -> DataFrame:
    """Split conversations where the cumulative turn ``weight`` crosses a multiple of ``capacity``."""
    # Add a tiebreaker so that duplicate turns can span multiple slices.
    turns_with_id = turns.withColumn("row_id", monotonically_increasing_id())
    with_offsets = with_positions(
        turns_with_id, ["conv_id"], ["turn", "row_id"], weight
    )
    by_segment = with_offsets.groupBy(
        "conv_id", expr(f"preceding div {capacity}").alias("cut")
    )

    def count_attachments(kind: str) -> Column:
        return F.sum(array_size(F.filter("turn.parts", lambda part: part.kind == kind)))

    # These windows run over small per-segment aggregates, not the turns themselves.
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("cut").rowsBetween(
        Window.unboundedPreceding, -1
    )
    attachment_offsets = {
        kind: coalesce(F.sum(kind).over(preceding_window), lit(0))
        for kind in ATTACHMENT_KINDS
    }
    segment_metadata = by_segment.agg(
        *(count_attachments(kind).alias(kind) for kind in ATTACHMENT_KINDS)
    ).select(
        "conv_id",
        "cut",
        count("*").over(preceding_window).alias("segment_no"),
        count("*").over(conv_window).alias("n_segments"),
        record(**attachment_offsets).alias("earlier"),
    )
    return null_safe_join(
        by_segment.agg(_collect_sorted_turns()), segment_metadata, ["conv_id", "cut"]
    ).drop("cut")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _build_segments(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Group sorted ``turns`` into segments within both limits, ranking only long conversations."""
    min_weight = math.ceil(max_bytes / max_turns)
    weight = greatest(octet_length(col("turn").cast("string")), lit(min_weight))
    sizes = turns.groupBy("conv_id").agg(F.sum(weight).alias("size"))
    long_conv_ids = as_lookup(
        sizes.where(col("size") > min_weight * max_turns).drop("size")
    )

    def to_single_segments(conv_turns: DataFrame) -> DataFrame:
        grouped = conv_turns.groupBy("conv_id").agg(_collect_sorted_turns())
        return grouped.selectExpr("*", "0L AS segment_no", "1L AS n_segments")

    if long_conv_ids.isEmpty():
        return to_single_segments(turns)
    long_conv_turns, short_conv_turns = (
        null_safe_join(turns, long_conv_ids, ["conv_id"], how)
        for how in ("semi", "anti")
    )
    split_segments = _split_long_conversations(
        long_conv_turns, weight, min_weight * max_turns
    )
    return split_segments.unionByName(
        to_single_segments(short_conv_turns), allowMissingColumns=True
    )


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    *,
    costs: AttachmentCosts = AttachmentCosts(),
    loss_role: str = "assistant",
    tokenizer_path: str | None = None,
    max_turns: int = 1000,
    max_bytes: int = 2**24,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and content as training text, in turn order.

    ``parts`` is an array of structs with a ``kind`` (text, image, audio or document) and any of
    ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``. If omitted, the ``text``
    column is each turn's only part. Other columns are ignored.

    Returns one row per conversation. Long conversations are split losslessly at turn boundaries
    into ``n_segments`` rows with a 0-based ``segment_no``. Each segment has at most ``max_turns``
    turns, and at most ``max_bytes`` excluding its last turn, so a very long text is never split.
    Placeholder numbering continues across a conversation's segments. Each row has:

    - ``text``: the formatted turns.
    - ``loss_spans``: ``start`` and ``length``, in code points, of each text from ``loss_role``.
    - ``attachments``: in order, each ``placeholder`` with its ``uri``, its ``start`` in the text,
      and the ``token_start`` and ``n_tokens`` that it expands to.
    - ``n_tokens``: the total for roles, texts and attachments, plus one per turn control token.

    Null roles, texts and part lists are treated as empty. Null turns sort last, ties are broken by
    role and then content, and duplicate rows are kept. Rows with a null ID form one conversation.
    Empty input produces empty output.
    """
    if parts is None:
        parts = array(
            record(kind=lit("text"), text=null_to_blank(to_valid_utf8("text")))
        )
    role = null_to_blank(to_valid_utf8("role"))
    turn = record(last=isnull("turn"), at=col("turn"), role=role, parts=parts)
    rows = turns.select(col("conv_id").cast("long"), turn.alias("turn"))
    use_small_batches(turns.sparkSession)
    tokenizer = read_tokenizer(tokenizer_path)

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        return (
            _render_segments(batch.to_pylist(), encoder, costs, loss_role)
            for batch in batches
        )

    return _build_segments(rows, max_turns, max_bytes).mapInArrow(
        render_batches, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _render_segments(
    segments: list[dict], encoder: Encoder, costs: AttachmentCosts, loss_role: str
) -> pa.RecordBatch:
    visitors = [
        ContentFlattener(costs, loss_role, segment.pop("earlier", None))
        for segment in segments
    ]
    for segment, visitor in zip(segments, visitors):
        for turn in segment.pop("turns"):
            visitor.visit_turn(turn["role"], turn["parts"])
    texts = [
        piece
        for visitor in visitors
        for piece, n_tokens in visitor.pieces
        if n_tokens is None
    ]
    token_counts = iter(
        np.diff(encoder.encode(pa.array(texts, pa.large_string()))[1]).tolist()
    )
    rows = [
        segment | visitor.result(token_counts)
        for segment, visitor in zip(segments, visitors)
    ]
    return pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
