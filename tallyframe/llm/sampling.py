"""Deterministic, size-limited sampling of labeled rows for training classifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from tallyframe.llm.columns import uniform
from tallyframe.operators.joins import as_lookup

_ROWS_PER_STRATUM = 50


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID as a string, modulo ``num_folds``, equals ``fold``."""
    return crc32(col(id_column).cast("string")) % num_folds == fold


def _oversampled_count(count: int) -> float:
    """Return the expected sample size needed for at least ``count`` rows with high probability."""
    return count + 3 * math.sqrt(count) + 5


def sample_rows(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with non-null IDs, selected and ordered by ID hash."""
    valid_df = df.dropna(subset=id_column)
    sample_key = uniform(lit("sample"), id_column)
    sampled_df = valid_df.where(
        sample_key * valid_df.count() < _oversampled_count(max_rows)
    )
    return sampled_df.orderBy(sample_key, *df.columns).limit(max_rows)


def sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, with an equal quota for each non-null ``label``.

    Rows are selected by an added ``draw`` column, a hash of ``doc_id``; null IDs are dropped.
    A count that scans only labels and IDs determines each label's sampling fraction, so little more
    than the sample itself is shuffled. The sample is then trimmed within many small strata.
    """
    labeled_df = df.dropna(subset=["doc_id", "label"])
    label_counts = as_lookup(labeled_df.groupBy("label").count())
    quota = max_rows // max(label_counts.count(), 1)
    num_strata = max(math.ceil(quota / _ROWS_PER_STRATUM), 1)
    stratum_quota = quota // num_strata
    stratum = pmod(xxhash64("doc_id"), lit(num_strata))
    row_number = F.row_number().over(
        Window.partitionBy("label", stratum).orderBy("draw", *df.columns)
    )
    return (
        labeled_df.join(label_counts, "label")
        .withColumn("draw", uniform(lit("sample"), "doc_id"))
        .where(
            col("draw") * col("count") < num_strata * _oversampled_count(stratum_quota)
        )
        .withColumn("place", row_number)
        .where((col("place") <= stratum_quota) | (col("count") <= quota))
        .drop("place", "count")
    )
