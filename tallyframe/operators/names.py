"""Resolve unmapped names to canonical places by alias lookup or fuzzy matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.operators.places import deepest_level, deduplicate_places
from tallyframe.operators.rows import blanks_to_null, stack, with_columns_evaluated_once
from tallyframe.operators.similar_names import find_closest_names
from tallyframe.session import checkpoint


def match_aliases(
    paths: DataFrame, gazetteer: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Resolve paths top-down into ``canonical_<level>`` by case-insensitive name or alias match.

    A match resolves its level and all ancestor levels, including any it leaves blank. At each
    level, candidates must share the resolved prefix, and names take precedence over aliases.
    Resolution stops at the first level without a unique best match. ``matched`` indicates whether
    the path was resolved to its deepest level.
    """
    alias_index = as_lookup(_build_alias_index(gazetteer, levels))
    empty_path = array().cast("array<string>")
    df = paths.withColumns(
        {"_resolved": empty_path, "matched": coalesce(*levels).isNotNull()}
    )

    def has_resolved_prefix(path: Column) -> Column:
        return F.slice(path, 1, size("_resolved")) == col("_resolved")

    for level_index, level in enumerate(levels):
        join_condition = (col("_level") == level_index) & (
            col("_spelling") == lower(level)
        )
        name_matches = F.filter("_named", has_resolved_prefix)
        alias_matches = F.filter("_aliased", has_resolved_prefix)
        joined = with_columns_evaluated_once(
            df.join(alias_index, join_condition, "left"),
            _fits=when(size(name_matches) > 0, name_matches).otherwise(alias_matches),
        )
        is_resolved = col("matched") & array_size("_fits").eqNullSafe(1)
        resolved_prefix = F.slice(get("_fits", 0), 1, level_index + 1)
        df = joined.withColumns(
            {
                "_resolved": when(is_resolved, resolved_prefix).otherwise(
                    col("_resolved")
                ),
                "matched": is_resolved | (col("matched") & col(level).isNull()),
            }
        ).select(*df.columns)
    return df.select(
        *levels,
        *[
            get("_resolved", i).alias(f"canonical_{level}")
            for i, level in enumerate(levels)
        ],
        "matched",
        *[name for name in paths.columns if name not in levels],
    )


def _build_alias_index(gazetteer: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Index paths by level and lowercase spelling, with separate arrays for names and aliases."""
    name_variants = concat(
        array(coalesce(*reversed(levels))), coalesce("aliases", array())
    )
    entries = blanks_to_null(gazetteer, levels).select(
        deepest_level(levels).alias("_level"),
        array(*levels).alias("path"),
        posexplode(name_variants).alias("position", "spelling"),
    )
    is_primary_name = col("position") == 0
    return entries.groupBy("_level", lower("spelling").alias("_spelling")).agg(
        collect_set(when(is_primary_name, col("path"))).alias("_named"),
        collect_set(when(~is_primary_name, col("path"))).alias("_aliased"),
    )


def suggest_matches(
    paths: DataFrame,
    gazetteer: DataFrame,
    level: str,
    count: int = 5,
    levels: Sequence[str] = LOCATION_LEVELS,
) -> DataFrame:
    """Return the top ``count`` places at ``level`` by name similarity for each unmatched path.

    The parent path is the blocking key. If no place has that parent, all places at the level are
    candidates. ``score`` is 1 - (edit distance / length of the longer name). Each distinct
    combination of block and name is scored once.
    """
    level_index = levels.index(level)
    path_columns = levels[: level_index + 1]
    parent_path = array(*levels[:level_index]).cast("array<string>")
    global_block = array().cast("array<string>")
    places = deduplicate_places(gazetteer, levels).where(
        deepest_level(levels) == level_index
    )
    candidates = places.select(
        stack({"block": parent_path}, {"block": global_block}),
        col("entry_no").alias("candidate_no"),
        col(level).alias("candidate_name"),
        lower(level).alias("candidate"),
    )
    unmatched = null_safe_join(
        paths.select(*path_columns).dropna(subset=[level]).distinct(),
        places,
        path_columns,
        "left_anti",
    )
    known_parents = places.select(parent_path.alias("_family")).distinct()
    names_to_match = checkpoint(
        unmatched.join(known_parents, parent_path == col("_family"), "left").select(
            struct(*path_columns).alias("path"),
            col("_family").isNotNull().alias("among_siblings"),
            coalesce("_family", global_block).alias("block"),
            lower(level).alias("name"),
        )
    )
    top_matches = find_closest_names(
        names_to_match.select("block", "name").distinct(), candidates.distinct(), count
    )
    entry_no = col("candidate_no").alias("candidate_entry_no")
    return names_to_match.join(top_matches, ["block", "name"]).select(
        "path.*", "rank_no", entry_no, "candidate_name", "score", "among_siblings"
    )
