"""Compute both the aggregates and the rejected rows of a raw input in a single pass.

Validated rows have a rejection ``reason`` (null if accepted) and the original record in ``raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyframe.operators.rollup import Measures, combine
from tallyframe.operators.rows import repeat_rows
from tallyframe.session import stage


def with_raw_record(df: DataFrame) -> DataFrame:
    """Add a ``raw`` struct column holding a copy of each row's current values."""
    return df.withColumn("raw", struct("*"))


def aggregate_and_stage(validated_df: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate validated rows by all non-measure columns and stage the result.

    ``raw`` is first set to null for accepted rows, so the result is about the size of their
    aggregates. Every job output can then be derived from it without rereading or reparsing the
    input. ``input_rows`` is the number of input rows in each group.
    """
    raw = when(col("reason").isNotNull(), col("raw"))
    df = validated_df.withColumns({"raw": raw, "input_rows": lit(1)})
    measures = {**measures, "input_rows": F.sum}
    key = [name for name in df.columns if name not in measures]
    return stage(combine(df, key, measures))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.where(col("reason").isNull()).drop("reason", "raw")


def rejected(aggregated_df: DataFrame) -> DataFrame:
    """Return the rejected input rows with their ``reason``, restoring any duplicates."""
    rejected_df = aggregated_df.where(col("reason").isNotNull()).select(
        "raw", "reason", "input_rows"
    )
    return repeat_rows(rejected_df, "input_rows").select("raw.*", "reason")
