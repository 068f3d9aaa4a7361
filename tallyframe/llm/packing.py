"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.llm.columns import (
    BYTES_PER_BATCH,
    slice_texts,
    use_small_batches,
    to_valid_utf8,
)
from tallyframe.llm.groups import count_row_copies, with_copy_numbers
from tallyframe.llm.tokens import Encoder, read_tokenizer

_ORIGIN_FIELDS = [
    ("doc_id", pa.int64()),
    ("start", pa.int64()),
    ("doc_tokens", pa.int64()),
]
_PIECE_SCHEMA = pa.schema(
    [
        *_ORIGIN_FIELDS,
        ("numbers", pa.list_(pa.int64())),
        ("id_bytes", pa.int8()),
        ("ids", pa.binary()),
    ]
)
_PACKED_PIECE_TYPE = pa.struct(
    [*_ORIGIN_FIELDS, ("length", pa.int64()), ("offset", pa.int64())]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("tokens", pa.binary()),
        ("pieces", pa.list_(_PACKED_PIECE_TYPE)),
    ]
)
_SEQUENCES_PER_GROUP = 2**32
# Each group wastes about half a sequence, so size groups to hold a few dozen sequences.
_MIN_GROUP_BYTES_PER_TOKEN = 128


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, longest first, to the first bin that fits and return each bin's item indices.

    The bins are the leaves of a tournament tree in which each node stores the maximum remaining
    capacity of its subtree, so finding the first bin that fits takes O(log n) time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"An item is longer than the capacity of {capacity}")
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[item], 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[node].append(item)
        remaining[node] -= length
        while node > 1 and remaining[node // 2] != (
            child_max := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = child_max
    return list(bins.values())


@dataclass(frozen=True)
class _SequencePacker:
    """Tokenizes and splits documents before the shuffle, and packs the pieces after it.

    Token IDs are shuffled as uint16 when they fit.
    """

    max_tokens: int
    end_id: int
    pad_id: int

    def cut(
        self, batches: Iterable[pa.RecordBatch], tokenizer: str
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        fits_uint16 = max(encoder.highest_id, self.end_id) < 2**16
        eos = np.array([self.end_id], "<u2" if fits_uint16 else "<u4")
        for batch in batches:
            doc_metadata = zip(
                batch["doc_id"].to_pylist(), batch["numbers"].to_pylist()
            )
            for texts in slice_texts(batch["text"], BYTES_PER_BATCH):
                all_ids, offsets = encoder.encode(texts)
                pieces = []
                for doc_start, doc_end, (doc_id, copy_numbers) in zip(
                    offsets, offsets[1:], doc_metadata
                ):
                    ids = np.concatenate(
                        [all_ids[doc_start:doc_end].astype(eos.dtype), eos]
                    )
                    for start in range(0, len(ids), self.max_tokens):
                        piece = ids[start : start + self.max_tokens].tobytes()
                        pieces.append(
                            (doc_id, start, len(ids), copy_numbers, ids.itemsize, piece)
                        )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, pa.struct(_PIECE_SCHEMA))
                )

    def pack(self, group: pa.Table) -> pa.Table:
        # Sort so the output is deterministic regardless of shuffle order.
        group = group.sort_by([("draw", "ascending"), ("ids", "ascending")])
        origins = list(zip(*(group[name].to_pylist() for name, _ in _ORIGIN_FIELDS)))
        id_dtype = f"<u{group['id_bytes'][0].as_py()}"
        ids = [np.frombuffer(piece, id_dtype) for piece in group["ids"].to_pylist()]
        bins = first_fit_decreasing(list(map(len, ids)), self.max_tokens)
        sequences = []
        for sequence_id, items in enumerate(
            bins, group["group"][0].as_py() * _SEQUENCES_PER_GROUP
        ):
            tokens = np.full(self.max_tokens, self.pad_id, "<u4")
            num_tokens = 0
            pieces = []
            for item in items:
                length = len(ids[item])
                tokens[num_tokens : num_tokens + length] = ids[item]
                pieces.append((*origins[item], length, num_tokens))
                num_tokens += length
            output_length = (
                num_tokens if num_tokens.bit_count() == 1 else self.max_tokens
            )
            sequences.append(
                (sequence_id, num_tokens, tokens[:output_length].tobytes(), pieces)
            )
        return pa.Table.from_struct_array(
            pa.array(sequences, pa.struct(_SEQUENCE_SCHEMA))
        )


def pack_documents(
    documents: DataFrame,
    *,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    group_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the token IDs into training sequences.

    Only documents longer than ``max_tokens`` are split, into full-length pieces and a remainder.
    Pieces are hash-partitioned into groups of about ``group_bytes`` of text, so long documents and
    large sources do not cause skew. Each group is packed independently using first-fit decreasing.

    Returns one row per sequence:

    - ``sequence_id``: unique, but not consecutive.
    - ``n_tokens``: the token count, excluding padding.
    - ``tokens``: the token IDs as little-endian uint32, padded to ``max_tokens`` with ``pad_id``.
      Sequences whose length is a power of two can be batched as is and are not padded.
    - ``pieces``: in order, the ``doc_id``, ``start`` and ``length`` of each piece, its ``offset``
      in the sequence and ``doc_tokens``, the token count of its source document.

    Null or empty text produces only ``end_id``, and a null ``doc_id`` stays null. Duplicate rows
    are tokenized once, but every copy is packed. Copies are assigned to groups round-robin, so they
    can share a sequence only if they outnumber the groups. The result is independent of row order
    and partitioning. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    use_small_batches(documents.sparkSession)
    tokenizer = read_tokenizer(tokenizer_path)
    packer = _SequencePacker(max_tokens, end_id, pad_id)

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    total_bytes = (
        texts.agg(F.sum(greatest(octet_length("text"), lit(64)))).first()[0] or 1
    )
    distinct_texts, max_copies = count_row_copies(texts)
    max_efficient_groups = total_bytes // (_MIN_GROUP_BYTES_PER_TOKEN * max_tokens)
    num_groups = max(
        math.ceil(total_bytes / group_bytes), min(max_copies, max_efficient_groups)
    )
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    texts = with_copy_numbers(distinct_texts, max_copies).withColumn(
        "text", to_valid_utf8("text")
    )
    return (
        texts.mapInArrow(
            lambda batches: packer.cut(batches, tokenizer),
            from_arrow_schema(_PIECE_SCHEMA),
        )
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "start", "doc_tokens", "ids"))
        .withColumn("copy_no", explode("numbers"))
        .withColumn(
            "group", expr(f"int((pmod(draw, {num_groups}) + copy_no) % {num_groups})")
        )
        .withColumn("draw", xxhash64("draw", "copy_no"))
        .drop("numbers", "copy_no")
        # With only a few equally sized groups, hash partitioning would cause partition skew.
        .repartitionById(min(num_groups, shuffle_partitions), "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: packer.pack(group), from_arrow_schema(_SEQUENCE_SCHEMA)
        )
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return the location of each document piece and the CRC-32 of its packed token IDs."""
    ids = substring(
        "tokens", (col("offset") * 4 + 1).cast("int"), expr("int(length * 4)")
    )
    return sequences.select("sequence_id", "tokens", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
