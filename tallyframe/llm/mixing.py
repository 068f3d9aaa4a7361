"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    length,
    lit,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyframe.functions.text import as_column, quoted
from tallyframe.llm.columns import record, uniform
from tallyframe.llm.groups import count_row_copies, with_copy_numbers
from tallyframe.operators.joins import join_many_to_one, with_group_aggregates
from tallyframe.session import checkpoint, checkpoint_and_measure

_INPUT_COLUMNS = ("doc_id", "text", "source")


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str, float],
    other_weight: float = 0.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    See ``mix_sources`` for the arguments.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, epochs)
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = greatest(length("text") if size is None else size, lit(1))
    weight_map = create_map(*[lit(part) for item in weights.items() for part in item])
    weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source").cast("string")
    )
    sources = documents.groupBy("source").agg(F.sum(size).alias("size"))
    sources = checkpoint(
        sources.withColumn("weight", coalesce(weight, lit(other_weight)))
    )
    totals = with_group_aggregates(
        sources, [], all_sizes=F.sum("size"), all_weights=F.sum("weight")
    )
    share = coalesce(try_divide("weight", "all_weights"), lit(0.0))
    rate = share * col("all_sizes") * epochs / col("size")
    return totals.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_table(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count.

    Tails beyond ten standard deviations are truncated, as their mass is below 53-bit precision.
    """
    if mean == 0:
        return 0, np.ones(1)
    half_width = 10 * math.sqrt(mean) + 15
    min_count = max(0, int(mean - half_width))
    log_ratios = math.log(mean) - np.log(
        np.arange(min_count + 1, int(mean + half_width))
    )
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return min_count, cumulative / cumulative[-1]


def _poisson_tables(means: pa.Array) -> pa.Array:
    table_type = pa.struct(
        [("least", pa.int64()), ("cumulative", pa.list_(pa.float64()))]
    )
    return pa.array([poisson_table(mean) for mean in means.to_pylist()], table_type)


def _occurrences(documents: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` struct with an ``identity`` hash of its content and duplicate index."""
    # Spark can't hash maps, so cast nested values to strings.
    values = [
        value if isinstance(field.dataType, AtomicType) else value.cast("string")
        for value, field in zip(map(as_column, documents.columns), documents.schema)
    ]
    content_hash = xxhash64(lit(seed), *values).alias("content")
    rows = with_copy_numbers(
        *count_row_copies(
            documents.select("doc_id", struct("*").alias("row"), content_hash)
        )
    )
    numbered = rows.select("row", "content", explode("numbers").alias("number"))
    return numbered.select("row", xxhash64("content", "number").alias("identity"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float],
    *,
    other_weight: float = 0.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target weight and randomize the row order.

    Weights are normalized over the sources present. Unlisted and null sources get
    ``other_weight``. Shares are measured in ``size``, which defaults to the character count of
    ``text`` and is at least 1 per document, so null and empty texts are sampled like any other.
    The expected output size is ``epochs`` times the corpus size. If all weights are zero, the
    output is empty.

    Each document's copy count is Poisson distributed with its source's rate as the mean. It is
    drawn by inverse transform sampling from a hash of ``seed`` and the full row, so it doesn't
    depend on partitioning or retries. Duplicate rows are numbered and sampled independently; ids
    may be null. Very long texts are weighted by length and never truncated. Empty input produces
    empty output.

    Adds or replaces ``target_share``, ``rate``, a 0-based ``copy_no`` and ``shuffle_key`` in
    [0, 1). Rows are sorted by that key, within and across partitions.
    """
    poisson_udf = arrow_udf(_poisson_tables, "least long, cumulative array<double>")
    rates = compute_sampling_rates(documents, weights, other_weight, epochs, size)
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    rates, max_rate = checkpoint_and_measure(
        rates.select(
            join_key, "target_share", "rate", poisson_udf("rate").alias("poisson")
        ),
        F.max("rate"),
    )

    added_columns = ("target_share", "rate", "copy_no", "shuffle_key")
    rows = _occurrences(documents.drop(*added_columns), seed)
    rows = rows.withColumn("key", record(source=col("row.source")))
    cdf_below_draw = F.filter(
        "poisson.cumulative", lambda prob: prob <= uniform("identity")
    )
    sampled = (
        join_many_to_one(rows, rates, "key", "identity")
        .withColumn("copies", col("poisson.least") + F.size(cdf_below_draw))
        .where("copies > 0")
        .drop("poisson")
    )

    # The keys are uniform, so equal-width range partitions avoid a global sort's sampling pass.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        with_copy_numbers(sampled, max_rate or 0.0)
        .withColumn("copy_no", explode("numbers"))
        .withColumn("shuffle_key", uniform("identity", "copy_no"))
        .select("row.*", *added_columns)
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def resample_documents(
    documents: DataFrame, weights: Mapping[str, float], **options
) -> DataFrame:
    """Run ``mix_sources`` with sizes measured in characters and return only the input columns."""
    extra_columns = [name for name in documents.columns if name not in _INPUT_COLUMNS]
    passthrough = struct(*map(quoted, extra_columns)).alias("rest")
    mixed = mix_sources(
        documents.select(*_INPUT_COLUMNS, passthrough), weights, **options
    )
    return mixed.select(*_INPUT_COLUMNS, "rest.*").select(
        *map(quoted, documents.columns)
    )
