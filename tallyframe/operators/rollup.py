"""Roll up facts into pre-aggregated stored rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    greatest,
    lit,
    xxhash64,
)

from tallyframe.model import STORED_KEY
from tallyframe.operators.rows import blanks_to_null

# Maps each measure column of a stored row to its aggregate function.
Measures = Mapping[str, Callable[[str], Column]]
VALUE_MEASURES: Measures = {
    "val_count": F.sum,
    "val_sum": F.sum,
    "val_min": F.min,
    "val_max": F.max,
}
# Maximum number of facts with the same key that may be shuffled to a task without pre-aggregation.
MAX_DUPLICATES_PER_KEY = 2_000_000


def as_stored_rows(facts: DataFrame) -> DataFrame:
    """Convert each fact to the stored row schema. Rows already in that schema are unchanged."""
    if "val" not in facts.columns:
        return facts
    return facts.selectExpr(
        "* EXCEPT (val)",
        "1L AS val_count",
        "val AS val_sum",
        "val AS val_min",
        "val AS val_max",
    )


def combine(df: DataFrame, key: Sequence[str], measures: Measures) -> DataFrame:
    """Group by ``key`` and aggregate each measure."""
    return df.groupBy(*key).agg(
        *[agg_func(name).alias(name) for name, agg_func in measures.items()]
    )


def roll_up(
    facts: DataFrame,
    key: Sequence[str] = STORED_KEY,
    measures: Measures = VALUE_MEASURES,
) -> DataFrame:
    """Aggregate facts or finer-grained stored rows into one stored row per key."""
    return combine(blanks_to_null(as_stored_rows(facts), key), key, measures)


class KeyCounts(NamedTuple):
    """The fact count, total duplicate count and maximum duplicate count for a single key."""

    facts: int
    repeats: int
    most_repeats: int

    @property
    def repeat_often(self) -> bool:
        """Whether facts should be pre-aggregated before any other shuffle."""
        return (
            self.repeats > self.facts / 2 or self.most_repeats > MAX_DUPLICATES_PER_KEY
        )


def estimate_key_counts(facts: DataFrame, key: Sequence[str]) -> KeyCounts:
    """Estimate the rows a rollup by ``key`` would remove, using HyperLogLog per day and field."""
    distinct_keys = approx_count_distinct(xxhash64(*key), rsd=0.1).alias("keys")
    daily_groups = blanks_to_null(facts, key).groupBy("real_date", "field")
    duplicate_count = greatest(col("facts") - col("keys"), lit(0))
    counts_df = daily_groups.agg(count("*").alias("facts"), distinct_keys)
    totals = counts_df.agg(
        F.sum("facts"), F.sum(duplicate_count), F.max(duplicate_count)
    ).first()
    return KeyCounts(*(total or 0 for total in totals))
