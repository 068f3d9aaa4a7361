"""Map source locations and dimension values to their canonical forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    struct,
    when,
)

from tallyframe.functions.text import blank_to_null, clean_text
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.codes import match_codes
from tallyframe.operators.joins import as_lookup, null_safe_join, last_per_key
from tallyframe.operators.places import deepest_level
from tallyframe.operators.rows import blanks_to_null, with_columns_evaluated_once


def _canonical_columns(levels: Sequence[str]) -> list[str]:
    return [f"canonical_{level}" for level in levels]


def _mapping_entries(mapping: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Rename the ``clean_<level>`` columns to ``<level>`` and convert blank path values to null."""
    entries = mapping.withColumnsRenamed({f"clean_{level}": level for level in levels})
    return blanks_to_null(entries, [*levels, *_canonical_columns(levels)])


def canonicalize(
    df: DataFrame, mapping: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Replace clean paths with canonical paths and add a ``matched`` flag.

    Unmatched paths are left unchanged. If the mapping has duplicate entries for a clean path, the
    last one is used.
    """
    latest_entries = last_per_key(_mapping_entries(mapping, levels), levels, "entry_no")
    targets = latest_entries.select(
        *levels, struct(*_canonical_columns(levels)).alias("_target")
    )
    is_matched = col("_target").isNotNull()
    path_columns = {
        level: when(is_matched, col(f"_target.canonical_{level}")).otherwise(col(level))
        for level in levels
    }
    return (
        null_safe_join(df, as_lookup(targets), levels)
        .withColumns(path_columns | {"matched": is_matched})
        .drop("_target")
    )


def reason_or_unmatched() -> Column:
    """Return a validated row's ``reason``, defaulting to "unmatched" if its location has no match.

    Requires the ``matched`` column added by ``canonicalize``.
    """
    return coalesce("reason", when(~col("matched"), "unmatched"))


def audit_mapping(
    mapping: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Summarize the mapping entries for each clean path.

    ``conflict`` is true if the entries map to different canonical paths. ``success`` is true if
    the last entry has a canonical value at the clean path's deepest level.
    """
    target = array(*_canonical_columns(levels))
    level_index = deepest_level(levels)
    return (
        _mapping_entries(mapping, levels)
        .groupBy(*levels)
        .agg(
            count("*").alias("entries"),
            count_distinct(target).alias("targets"),
            (count_distinct(target) > 1).alias("conflict"),
            F.max("entry_no").alias("match_entry_no"),
            get(lit(list(levels)), level_index).alias("match_level"),
            get(max_by(target, "entry_no"), level_index).isNotNull().alias("success"),
        )
    )


def _build_value_mapping(code_lists: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    entries = code_lists.where(col("list_name").isin(*dimensions))
    return last_per_key(entries, ["list_name", "code"], "entry_no").select(
        col("list_name").alias("dimension"),
        col("code").alias("clean_value"),
        blank_to_null("title").alias("canonical_value"),
    )


def canonicalize_flat(
    df: DataFrame, code_lists: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Map each dimension's clean values using the code list of the same name; null if unmapped."""
    for dimension in dimensions:
        lookup = _build_value_mapping(code_lists, [dimension]).select(
            "clean_value", "canonical_value"
        )
        joined = df.join(lookup, col(dimension) == col("clean_value"), "left")
        df = joined.withColumn(dimension, col("canonical_value")).drop(*lookup.columns)
    return df


def flat_dimension_values(
    df: DataFrame, code_lists: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return each distinct raw dimension value, its clean and canonical forms and ``row_count``."""
    dimension_values = df.select(*dimensions).fillna("")
    raw_values = dimension_values.unpivot(
        [], list(dimensions), "dimension", "raw_value"
    )
    return (
        raw_values.groupBy("dimension", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("clean_value", clean_text("raw_value"))
        .join(
            _build_value_mapping(code_lists, dimensions),
            ["dimension", "clean_value"],
            "left",
        )
        .select("dimension", "raw_value", "clean_value", "canonical_value", "row_count")
    )


def find_unmapped_paths(
    df: DataFrame, mapping: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Clean the raw paths and return the distinct unmapped ones with their ``input_rows`` count."""
    path_counts = df.groupBy(*levels).count()
    cleaned = with_columns_evaluated_once(
        path_counts, **{name: blank_to_null(clean_text(name)) for name in levels}
    )
    unmapped = null_safe_join(
        cleaned, _mapping_entries(mapping, levels).select(*levels), levels, "left_anti"
    )
    return unmapped.groupBy(*levels).agg(F.sum("count").alias("input_rows"))


def match_place_codes(
    df: DataFrame,
    code: Column,
    gazetteer: DataFrame,
    fallback: Column,
    levels: Sequence[str] = LOCATION_LEVELS,
) -> DataFrame:
    """Look up the path for a place code, trying short codes, long codes and then ``fallback``."""
    places = blanks_to_null(gazetteer, levels)

    def build_code_lookup(code_column: str) -> DataFrame:
        entries = places.select(col(code_column).alias("code"), *levels, "entry_no")
        return last_per_key(entries, ["code"], "entry_no")

    short_code_lookup = build_code_lookup("code_short")
    match_rules = {
        "short": (code, short_code_lookup),
        "long": (code, build_code_lookup("code_long")),
        "fallback": (fallback, short_code_lookup),
    }
    return match_codes(df, match_rules).select(
        *df.columns,
        coalesce("match_rule", lit("unmatched")).alias("match_rule"),
        *[f"match.{level}" for level in levels],
    )
