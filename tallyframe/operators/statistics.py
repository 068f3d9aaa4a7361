"""Exact distributions, box plots, regressions and outliers.

Quantiles are computed from a table of distinct values and their positions. Spark's built-in
``percentile`` buffers all values of a group in one task, so large groups run out of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping_id,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tallyframe.functions.numbers import round_half_up
from tallyframe.functions.text import as_column
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.operators.ordering import with_positions
from tallyframe.session import checkpoint, stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_IQR_MULTIPLIER = 1.5
_MIN_BOX_POINTS = 4
# Ensures a value exactly on a threshold is counted despite rounding in the standard deviation.
_ROUNDING_TOLERANCE = 1e-12


def distribution(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``points``, ``preceding`` and ``group_size`` counts per group and ``value``."""
    counts = df.groupBy(*by, as_column(value).alias("value")).agg(
        count("*").alias("points")
    )
    return with_positions(
        counts.where(col("value").isNotNull()), by, ["value"], col("points")
    )


def value_at(position: Column) -> Column:
    """Aggregate a ``distribution`` to the value at a zero-based position."""
    return F.max(when(col("preceding") <= position, col("value")))


def quantile(fraction: float) -> Column:
    """Aggregate a ``distribution`` to an exact quantile, using linear interpolation."""
    position = (col("group_size") - 1) * fraction
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def series_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute count, sum, mean, min, max, population variance/stddev and quartiles per group."""
    value_counts = stage(distribution(df, value, by))
    value_col = col("value")
    weight = col("points")
    total = F.sum(value_col * weight)
    summary = value_counts.groupBy(*by).agg(
        F.sum(weight).alias("points"),
        F.sum(when(value_col != 0, weight).otherwise(0)).alias("nonzero"),
        total.alias("total"),
        (total / F.sum(weight)).alias("mean"),
        F.min(value_col).alias("smallest"),
        F.max(value_col).alias("largest"),
        *[quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
    )
    # Sum squared deviations from the mean; subtracting two large sums would lose precision.
    joined = null_safe_join(
        value_counts.withColumnRenamed("points", "_weight"), as_lookup(summary), by
    )
    sum_sq = F.sum(col("_weight") * F.pow(value_col - col("mean"), 2))
    variance = when(col("smallest") < col("largest"), sum_sq / weight).otherwise(0.0)
    return joined.groupBy(*summary.columns).agg(
        variance.alias("variance"), sqrt(variance).alias("deviation")
    )


def _box_quartiles(value_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a lookup table of non-interpolated quartiles for each group in a ``distribution``."""
    size = col("group_size")
    fallback_positions = {"q1": lit(0), "median": floor(size / 2), "q3": size - 1}
    quartiles = []
    for name, fraction in QUARTILES.items():
        position = when(size >= _MIN_BOX_POINTS, round_half_up(size * fraction))
        quartiles.append(
            value_at(position.otherwise(fallback_positions[name])).alias(name)
        )
    return as_lookup(value_counts.groupBy(*by).agg(*quartiles))


def _within_fences(value: str) -> Column:
    margin = (col("q3") - col("q1")) * _IQR_MULTIPLIER
    return col(value).between(col("q1") - margin, col("q3") + margin)


def _distribution_with_quartiles(
    df: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    value_counts = checkpoint(distribution(df, value, by))
    return null_safe_join(value_counts, _box_quartiles(value_counts, by), by)


def box_plot(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute non-interpolated quartiles, whiskers within 1.5 IQR and ``outliers`` per group."""
    inlier = when(_within_fences("value"), col("value"))
    return (
        _distribution_with_quartiles(df, value, by)
        .groupBy(*by)
        .agg(
            F.sum("points").alias("points"),
            F.min(inlier).alias("whisker_low"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max(inlier).alias("whisker_high"),
            F.sum(when(inlier.isNull(), col("points")).otherwise(0)).alias("outliers"),
        )
    )


def box_plot_outliers(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's whiskers, along with the group's quartiles."""
    df = checkpoint(df)
    quartiles = _box_quartiles(distribution(df, value, by), by)
    return null_safe_join(df, quartiles, by).where(~_within_fences(value))


def violin_bins(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute Freedman-Diaconis bins between the whiskers, plus one extra bin at each end.

    Groups with too few points for a box plot, or with an IQR of zero, produce no bins.
    """
    iqr = col("q3") - col("q1")
    value_col = col("value")
    has_box = (col("group_size") >= _MIN_BOX_POINTS) & (iqr > 0)
    inliers = _distribution_with_quartiles(df, value, by).where(
        has_box & _within_fences("value")
    )
    ideal_width = 2 * F.max(iqr) / cbrt(F.sum("points"))
    bin_specs = checkpoint(
        inliers.groupBy(*by).agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            round_half_up((F.max(value_col) - F.min(value_col)) / ideal_width)
            .cast("int")
            .alias("bins"),
        )
    )

    low, high, bins, bin_no = map(col, ["low", "high", "bins", "bin_no"])
    bin_index = when(value_col == high, bins).otherwise(
        floor((value_col - low) * bins / (high - low))
    )
    counts = (
        null_safe_join(inliers, as_lookup(bin_specs), by)
        .groupBy(*by, (bin_index + 1).cast("int").alias("bin_no"))
        .agg(F.sum("points").alias("points"))
    )
    all_bins = bin_specs.withColumn("bin_no", explode(sequence(lit(0), bins + 1)))
    midpoint = F.round(low + (bin_no - 0.5) * (high - low) / bins, 9)
    return null_safe_join(all_bins, counts, [*by, "bin_no"]).select(
        *by,
        "bin_no",
        coalesce("points", lit(0)).alias("points"),
        when(bin_no == 0, low)
        .when(bin_no > bins, high)
        .otherwise(midpoint)
        .alias("bin_value"),
    )


def linear_fit(
    df: DataFrame, x: str, y: str, by: Sequence[str], digits: int = 9
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group and overall (``is_total``)."""
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    fit = {
        "slope": when(x_varies, regr_slope(y, x)),
        "intercept": when(x_varies, regr_intercept(y, x)),
        "r2": when(x_varies & y_varies, regr_r2(y, x)),
    }
    return (
        df.where(col(x).isNotNull() & col(y).isNotNull())
        .groupingSets([list(by), []], *by)
        .agg(
            (grouping_id() > 0).alias("is_total"),
            count("*").alias("points"),
            *[F.round(value, digits).alias(name) for name, value in fit.items()],
        )
    )


def count_outliers(
    reports: DataFrame,
    value: str,
    series: Sequence[str],
    moderate_z: float = 2,
    extreme_z: float = 3,
) -> DataFrame:
    """Count moderate and extreme outliers per series, using inclusive absolute z-score thresholds.

    A series has one report per date, so window size is bounded by the number of dates.
    """
    window = Window.partitionBy(*series)
    # Subtract the series minimum to preserve precision for large values with small differences.
    shifted = reports.withColumn("_above", col(value) - F.min(value).over(window))
    abs_deviation = F.abs(col("_above") - avg("_above").over(window))
    scored = shifted.withColumn(
        "_z", try_divide(abs_deviation, stddev_pop("_above").over(window))
    )
    outlier_count, extreme_count = (
        count_if(col("_z") >= threshold * (1 - _ROUNDING_TOLERANCE))
        for threshold in (moderate_z, extreme_z)
    )
    return scored.groupBy(*series).agg(
        count("*").alias("reports"),
        avg(value).alias("mean"),
        stddev_pop("_above").alias("deviation"),
        (outlier_count - extreme_count).alias("moderate"),
        extreme_count.alias("extreme"),
        (outlier_count / count("*")).alias("outlier_share"),
    )
