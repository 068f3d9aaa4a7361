"""Running and moving calculations over a whole result, or over groups of any size.

A regular window sends all rows of a group to one task. Here rows are numbered and split into
equal-sized slices. Each slice gets a copy of the preceding rows needed for its lookback, plus the
prefix sums of all earlier slices, so slices can be computed independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    get,
    lag,
    lit,
    sequence,
    when,
)

from tallyframe.functions.text import as_column
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.operators.ordering import SortOrder, with_row_numbers_and_count
from tallyframe.session import checkpoint

CUMULATIVE_SUM, TOTAL = "cumulative_sum", "total"
MOVING_AVERAGE = "moving_average"
DIFFERENCE = "difference_from_previous"
# Maps each function to whether it takes a window size argument.
RUNNING_FUNCTIONS = {
    CUMULATIVE_SUM: False,
    TOTAL: False,
    MOVING_AVERAGE: True,
    DIFFERENCE: False,
}


@dataclass(frozen=True)
class WindowFrame:
    """A window partitioned on the ``by`` columns and sorted by an ``order`` that has no ties."""

    order: SortOrder
    by: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class RunningCalculation:
    """One of ``RUNNING_FUNCTIONS`` applied to ``value``, treating nulls as 0.

    A moving average covers the last ``size`` rows, or as many as are available. The first row's
    difference is relative to 0.
    """

    function: str
    value: Column | str
    size: int = 1

    def __post_init__(self) -> None:
        if self.function not in RUNNING_FUNCTIONS or self.size < 1:
            raise ValueError(
                f"There is no function {self.function} over {self.size} rows"
            )

    @property
    def reach(self) -> int:
        """The lookback: how many preceding rows are needed individually rather than as a sum."""
        return {MOVING_AVERAGE: self.size - 1, DIFFERENCE: 1}.get(self.function, 0)


class OrderedResult:
    """A result ordered by a window frame, to which columns can be added incrementally.

    It is sorted only once, regardless of how many steps follow.
    """

    def __init__(self, result: DataFrame, frame: WindowFrame) -> None:
        self._by = list(frame.by)
        self._rows, row_count = with_row_numbers_and_count(
            result, [*frame.by, *frame.order], "_row"
        )
        num_partitions = int(
            result.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._slice_rows = max(1, math.ceil(row_count / num_partitions))
        self._is_cheap_to_reread = True

    @property
    def result(self) -> DataFrame:
        """The rows with all columns added so far, in no particular order."""
        return self._rows.drop("_row")

    def add_columns(self, columns: Mapping[str, Column]) -> None:
        """Add columns that depend only on the current row."""
        self._rows = self._rows.withColumns(dict(columns))

    def add_running(self, calculations: Mapping[str, RunningCalculation]) -> None:
        """Add running calculations as double columns, sharing a single shuffle."""
        if not calculations:
            return
        input_names = {
            name: f"_input{index}" for index, name in enumerate(calculations)
        }
        input_exprs = {
            input_names[name]: coalesce(as_column(calc.value).cast("double"), lit(0.0))
            for name, calc in calculations.items()
        }
        lookback = max(calc.reach for calc in calculations.values())
        slice_size = max(self._slice_rows, lookback)
        df = self._rows.withColumns(
            input_exprs | {"_own_slice": expr(f"(_row - 1) div {slice_size}")}
        )
        sum_cols = [
            input_names[n]
            for n, c in calculations.items()
            if c.function in (CUMULATIVE_SUM, TOTAL)
        ]
        if sum_cols:
            df = self._with_sums(
                df if self._is_cheap_to_reread else checkpoint(df), sum_cols
            )

        slice_ids = sequence(
            "_own_slice", expr(f"(_row - 1 + {lookback}) div {slice_size}")
        )
        output_exprs = {
            name: self._within_slice(calc, input_names[name])
            for name, calc in calculations.items()
        }
        self._rows = (
            df.withColumn("_slice", explode(slice_ids))
            .withColumns(output_exprs)
            .where("_slice = _own_slice")
            .select(
                *map(as_column, dict.fromkeys([*self._rows.columns, *calculations]))
            )
        )
        self._is_cheap_to_reread = False

    def _within_slice(self, calculation: RunningCalculation, value_col: str) -> Column:
        window = Window.partitionBy(*self._by, "_slice").orderBy("_row")
        if calculation.function == MOVING_AVERAGE:
            return avg(value_col).over(window.rowsBetween(-calculation.reach, 0))
        if calculation.function == DIFFERENCE:
            return col(value_col) - lag(value_col, default=0).over(window)
        if calculation.function == TOTAL:
            return col(f"{value_col}_total")
        local_value = when(col("_slice") == col("_own_slice"), col(value_col))
        running_sum = F.sum(local_value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return col(f"{value_col}_carried") + running_sum

    def _with_sums(self, df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Add each value column's sum over the group's preceding slices, and its group total."""
        keys = [*self._by, "_own_slice"]
        sums_df = df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )
        new_cols = {}
        if self._by:
            # These windows process only one row per slice of a group.
            group_window = Window.partitionBy(*self._by)
            preceding_window = group_window.orderBy("_own_slice").rowsBetween(
                Window.unboundedPreceding, -1
            )
            for name in value_cols:
                new_cols[f"{name}_carried"] = coalesce(
                    F.sum(name).over(preceding_window), lit(0.0)
                )
                new_cols[f"{name}_total"] = F.sum(name).over(group_window)
            return null_safe_join(
                df, as_lookup(sums_df.withColumns(new_cols).drop(*value_cols)), keys
            )
        # Safe to collect: there are no more slices than shuffle partitions.
        slice_sums = sorted(sums_df.collect())
        for name in value_cols:
            prefix_sums = list(
                accumulate((row[name] for row in slice_sums), initial=0.0)
            )
            new_cols[f"{name}_carried"] = get(
                lit(prefix_sums), col("_own_slice").cast("int")
            )
            new_cols[f"{name}_total"] = lit(prefix_sums[-1])
        return df.withColumns(new_cols)


def with_running(
    result: DataFrame,
    frame: WindowFrame,
    calculations: Mapping[str, RunningCalculation],
) -> DataFrame:
    """Add a column for each calculation, computed over each partition of the frame."""
    ordered = OrderedResult(result, frame)
    ordered.add_running(calculations)
    return ordered.result
