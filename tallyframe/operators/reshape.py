"""Derive additional fields and rows from facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    lit,
    map_values,
    transform_values,
    when,
)

from tallyframe.functions.records import (
    parse_json_map,
    json_number,
    deduplicate_map_keys,
)
from tallyframe.functions.text import slugify
from tallyframe.operators.rollup import roll_up
from tallyframe.operators.rows import with_columns_evaluated_once

# Suffixes of the keys that hold a factor's mean and value in a risk score's JSON payload.
MEAN_SUFFIX, VALUE_SUFFIX = "__MEAN", "__VALUE"


def disaggregate(
    facts: DataFrame,
    by: Sequence[str],
    keep: Sequence[str],
    combined: bool = True,
    separate: bool = True,
) -> DataFrame:
    """Encode the ``by`` dimensions in field ids, then sum by ``keep``, date and field.

    Alongside each original field, derive one per combination of values (``tests_female_20_29``) and
    one per value of each individual dimension (``tests_sex_female``). Missing values become "none".
    """
    stored_df = roll_up(facts, [*keep, "real_date", "field", *by])
    slugified_df = stored_df.withColumns(
        {name: coalesce(slugify(name), lit("none")) for name in by}
    )
    field_ids = [col("field")]
    if combined:
        field_ids.append(concat_ws("_", "field", *by))
    if separate:
        field_ids += [concat_ws("_", "field", lit(name), name) for name in by]
    exploded_df = slugified_df.withColumn("field", explode(array(*field_ids)))
    return exploded_df.groupBy(*keep, "real_date", "field").agg(
        F.sum("val_sum").alias("val")
    )


def explode_risk_factors(
    scores_df: DataFrame, entity_col: str, json_col: str
) -> DataFrame:
    """Explode each entity's JSON into one row per factor, with its ``term``, sign, value and mean.

    Entities with conflicting payloads are dropped as ambiguous. Payloads that are not JSON objects
    with only numeric values are also dropped.
    """
    payloads_df = (
        scores_df.where(col(entity_col).isNotNull() & (col(json_col) != ""))
        .groupBy(entity_col)
        .agg(F.min(json_col).alias("_blob"), F.max(json_col).alias("_last"))
        .where(col("_blob") == col("_last"))
    )
    parsed_df = with_columns_evaluated_once(
        payloads_df, _members=parse_json_map("_blob")
    )
    numeric_map = transform_values(
        deduplicate_map_keys(col("_members")), lambda _, v: json_number(v)
    )
    valid_df = with_columns_evaluated_once(parsed_df, _numbers=numeric_map).where(
        forall(map_values("_numbers"), lambda number: number.isNotNull())
    )
    factor, term = col("factor"), col("term")

    def get_factor_attribute(suffix: str) -> Column:
        return col("_numbers")[concat(factor, lit(suffix))]

    return (
        valid_df.select(
            entity_col, "_numbers", explode("_numbers").alias("factor", "term")
        )
        .where(~factor.endswith(MEAN_SUFFIX) & ~factor.endswith(VALUE_SUFFIX))
        .select(
            entity_col,
            factor,
            F.abs(term).alias("term"),
            when(term > 0, "Positive")
            .when(term < 0, "Negative")
            .otherwise("None")
            .alias("term_type"),
            get_factor_attribute(VALUE_SUFFIX).alias("factor_value"),
            bround(get_factor_attribute(MEAN_SUFFIX), 3).alias("factor_mean"),
        )
    )
