"""Post-processing of query results: custom fields, search, total rows and series labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    grouping_id,
    lit,
    struct,
    when,
)

from tallyframe.functions.numbers import finite_or_null
from tallyframe.functions.text import as_column, contains_terms
from tallyframe.operators.joins import with_group_aggregates
from tallyframe.operators.running import (
    RUNNING_FUNCTIONS,
    WindowFrame,
    RunningCalculation,
    OrderedResult,
)
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.formulas import (
    Arithmetic,
    Call,
    Expression,
    FormulaError,
    evaluation_layers,
)


def _formula_value(formula: Arithmetic, no_data_as_zero: bool) -> Column:
    inputs = {name: col(name).cast("double") for name in formula.names}
    value = finite_or_null(
        formula.column(lambda name: coalesce(inputs[name], lit(0.0)))
    )
    if no_data_as_zero or not inputs:
        return value
    return when(coalesce(*inputs.values()).isNotNull(), value)


def with_custom_fields(
    result: DataFrame,
    formulas: Mapping[str, str | Column],
    no_data_as_zero: bool = False,
    frame: WindowFrame | None = None,
) -> DataFrame:
    """Add calculated columns, which may reference existing columns and each other in any order.

    String formulas treat null inputs as 0. If all inputs are null, the field is null unless
    ``no_data_as_zero`` is set. A Column is used as is and may only reference the original columns.

    With a ``frame``, string formulas may apply ``cumulative_sum(x)``, ``total(x)``,
    ``moving_average(x, rows)`` and ``difference_from_previous(x)`` over it, where x is any formula.
    Evaluation alternates between arithmetic and these functions, one dependency layer at a time.
    Identical calls are evaluated once.
    """
    text_formulas = {
        name: text for name, text in formulas.items() if isinstance(text, str)
    }
    parsed = {
        name: Expression(text, RUNNING_FUNCTIONS if frame else {})
        for name, text in text_formulas.items()
    }
    calls = {
        name: call
        for formula in parsed.values()
        for name, call in formula.calls.items()
    }
    expressions = parsed | {name: call.argument for name, call in calls.items()}
    layers = evaluation_layers(
        {
            name: expressions[name].names if name in expressions else ()
            for name in [*formulas, *calls]
        }
    )
    if cyclic := formulas.keys() - {name for layer in layers for name in layer}:
        raise FormulaError(f"These custom fields depend on a cycle: {sorted(cyclic)}")

    def build_columns(layer: Sequence[str]) -> dict[str, Column]:
        column_formulas = {
            name: finite_or_null(formulas[name])
            for name in layer
            if name not in expressions
        }
        return column_formulas | {
            n: _formula_value(parsed[n], no_data_as_zero) for n in layer if n in parsed
        }

    def build_running_calculation(call: Call) -> RunningCalculation:
        return RunningCalculation(
            call.function, _formula_value(call.argument, True), call.size or 1
        )

    if not calls:
        return reduce(DataFrame.withColumns, map(build_columns, layers), result)
    ordered = OrderedResult(result, frame)
    for layer in layers:
        ordered.add_columns(build_columns(layer))
        ordered.add_running(
            {
                name: build_running_calculation(calls[name])
                for name in layer
                if name in calls
            }
        )
    return ordered.result.select(
        *map(as_column, dict.fromkeys([*result.columns, *formulas]))
    )


def search(
    result: DataFrame,
    columns: Sequence[str],
    terms: Sequence[str],
    match_all: bool = False,
) -> DataFrame:
    """Return rows containing any term (all terms if ``match_all``), ignoring case and accents."""
    return result.where(contains_terms(list(map(as_column, columns)), terms, match_all))


def with_total_row(result: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a grand total row, flagged by ``is_total``, if the result has more than one row.

    Unlike query totals, this sums the result rows, so compute ratios afterwards.
    """
    is_total = grouping_id() > 0
    totals = [
        coalesce(F.sum(as_column(name)), when(is_total, 0)).alias(name)
        for name in result.columns
        if name not in keys
    ]
    return (
        result.groupingSets([list(keys), []], *keys)
        .agg(is_total.alias("is_total"), *totals, count("*").alias("_rows"))
        .where(~col("is_total") | (col("_rows") > 1))
        .drop("_rows")
    )


def with_series_label(
    result: DataFrame, keys: Sequence[str], label_keys: Sequence[str]
) -> DataFrame:
    """Add a ``label`` from ``label_keys``, appending the other keys in parentheses if ambiguous."""

    def concat_values(names: Sequence[str]) -> Column:
        return array_join(
            array(*[as_column(name).cast("string") for name in names]), ", ", "null"
        )

    labelled_df = result.withColumn("label", concat_values(label_keys))
    remaining_keys = [key for key in keys if key not in label_keys]
    if not remaining_keys:
        return labelled_df
    series_key = struct(*keys)
    qualified_label = concat(
        "label", lit(" ("), concat_values(remaining_keys), lit(")")
    )
    return (
        with_group_aggregates(
            labelled_df, ["label"], _shared=F.min(series_key) < F.max(series_key)
        )
        .withColumn(
            "label", when(col("_shared"), qualified_label).otherwise(col("label"))
        )
        .drop("_shared")
    )


def label_totals(result: DataFrame, label: str = "TOTAL") -> DataFrame:
    """Cast grouping columns to strings for display, with ``label`` in the column being totalled."""
    group_cols = result.columns[: result.columns.index(DEPTH_COLUMN)]
    labelled_cols = {
        name: when(col(DEPTH_COLUMN) == depth, label).otherwise(
            as_column(name).cast("string")
        )
        for depth, name in enumerate(group_cols)
    }
    return result.withColumns(labelled_cols).drop(DEPTH_COLUMN)


def nest_result(
    result: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Nest all columns except ``passthrough_cols`` into ``dimensions`` and ``metrics`` structs."""
    metrics = struct(
        *map(as_column, result.drop(*keys, *passthrough_cols).columns)
    ).alias("metrics")
    return result.select(struct(*keys).alias("dimensions"), *passthrough_cols, metrics)
