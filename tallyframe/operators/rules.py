"""Value rules for filtering and classifying result rows.

Rules that depend on column statistics collect their threshold eagerly, so a chain of them remains
a flat filter. Null, NaN and infinite values match only ``is_null``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, try_divide, xxhash64

from tallyframe.functions.numbers import finite_or_null
from tallyframe.functions.text import as_column, last_matching_rule
from tallyframe.operators.joins import join_many_to_one
from tallyframe.operators.statistics import distribution, quantile
from tallyframe.session import checkpoint

# Takes a result and one of its value columns, and returns a row predicate.
Rule = Callable[[DataFrame, Column], Column]


def above(threshold: float) -> Rule:
    """Match values strictly above the threshold."""
    return lambda result, value: value > threshold


def below(threshold: float) -> Rule:
    """Match values strictly below the threshold."""
    return lambda result, value: value < threshold


def between(lower_bound: float, upper_bound: float) -> Rule:
    """Match values between the bounds, inclusive."""
    return lambda result, value: value.between(lower_bound, upper_bound)


def is_null(result: DataFrame, value: Column) -> Column:
    """Match null values."""
    return value.isNull()


is_zero = is_false = between(0, 0)
is_true = above(0)


def above_average(result: DataFrame, value: Column) -> Column:
    """Match values strictly above the mean of all rows, counting nulls as 0 in the mean."""
    return value > _average(result, value)


def below_average(result: DataFrame, value: Column) -> Column:
    """Match values strictly below the mean of all rows, counting nulls as 0 in the mean."""
    return value < _average(result, value)


def _average(result: DataFrame, value: Column) -> float | None:
    return result.agg(try_divide(F.sum(value), F.count("*"))).first()[0]


def in_quantile(bucket: int, of: int) -> Rule:
    """Match values in the 1-based quantile ``bucket``, where ``of`` is the number of buckets.

    The upper bound is inclusive. The lower bound is exclusive, except in the first bucket.
    """

    def rule(result: DataFrame, value: Column) -> Column:
        bounds_df = distribution(result, value).agg(
            quantile((bucket - 1) / of), quantile(bucket / of)
        )
        lower, upper = bounds_df.first()
        return (value <= upper) if bucket == 1 else (value > lower) & (value <= upper)

    return rule


def top(count: int) -> Rule:
    """Match the ``count`` largest values, including ties."""

    def rule(result: DataFrame, value: Column) -> Column:
        top_df = result.select(value.alias("value")).orderBy(desc("value")).limit(count)
        return value >= top_df.agg(F.min("value")).first()[0]

    return rule


def bottom(count: int) -> Rule:
    """Match the ``count`` smallest values, including ties."""
    return lambda result, value: top(count)(result, -value)


def evaluate_rule(result: DataFrame, column: str, rule: Rule) -> Column:
    """Return a non-null boolean for whether the value in ``column`` matches the rule."""
    return rule(result, finite_or_null(as_column(column))).eqNullSafe(True)


@dataclass(frozen=True)
class Keep:
    """Keep the rows whose value matches the rule."""

    column: str
    rule: Rule


@dataclass(frozen=True)
class Remove:
    """Remove the rows whose value matches the rule."""

    column: str
    rule: Rule


def filter_results(result: DataFrame, steps: Sequence[Keep | Remove]) -> DataFrame:
    """Apply the steps in order, computing each rule's statistics from the remaining rows."""
    result = checkpoint(result)
    for step in steps:
        result = result.where(
            evaluate_rule(result, step.column, step.rule) == isinstance(step, Keep)
        )
    return result


def classify(result: DataFrame, column: str, rules: Mapping[str, Rule]) -> Column:
    """Return the name of the last rule that matches a row's value, or null if none match."""
    return last_matching_rule(
        {name: evaluate_rule(result, column, rule) for name, rule in rules.items()}
    )


def scorecard(result: DataFrame, column: str, rules: Mapping[str, Rule]) -> DataFrame:
    """Add ``scorecard_rank`` (the fraction of values below the row's) and its class ``label``."""
    result = checkpoint(result)
    ranks_df = distribution(result, column).select(
        col("value").alias(column),
        (col("preceding") / col("group_size")).alias("_rank"),
    )
    hashed_df = result.withColumn("_row", xxhash64(struct("*")))
    return join_many_to_one(hashed_df, checkpoint(ranks_df), column, "_row").select(
        *result.columns,
        coalesce("_rank", lit(0.0)).alias("scorecard_rank"),
        classify(result, column, rules).alias("label"),
    )
