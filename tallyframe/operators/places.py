"""Derive IDs, coordinates and a hierarchy of canonical places from the gazetteer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, equal_null, lit, struct, when

from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.joins import first_per_key, null_safe_join, last_per_key
from tallyframe.operators.ordering import with_row_numbers
from tallyframe.operators.rows import blanks_to_null


def deepest_level(levels: Sequence[str]) -> Column:
    """Return the 0-based index of a path's deepest non-null level, or null if there is none."""
    return coalesce(
        *[when(col(levels[i]).isNotNull(), i) for i in reversed(range(len(levels)))]
    )


def truncate_path(levels: Sequence[str], depth: Column | int) -> Column:
    """Return the path as an array with all but the first ``depth`` levels set to null."""
    return array(*[when(lit(depth) > i, col(level)) for i, level in enumerate(levels)])


def deduplicate_places(
    gazetteer: DataFrame,
    levels: Sequence[str] = LOCATION_LEVELS,
    overwrite: bool = False,
) -> DataFrame:
    """Deduplicate by path, keeping the first entry, or the last if ``overwrite`` is set."""
    entries = blanks_to_null(
        gazetteer.select(*levels, "entry_no", "lat", "lon"), levels
    )
    return (last_per_key if overwrite else first_per_key)(entries, levels, "entry_no")


def _places_with_level(
    gazetteer: DataFrame, levels: Sequence[str], overwrite: bool = False
) -> DataFrame:
    places = deduplicate_places(gazetteer, levels, overwrite)
    return places.withColumn("level", deepest_level(levels)).dropna(subset="level")


def find_coordinate_conflicts(
    gazetteer: DataFrame,
    levels: Sequence[str] = LOCATION_LEVELS,
    overwrite: bool = False,
) -> DataFrame:
    """Return duplicate entries whose coordinates differ from the entry retained for their path."""
    deduplicated = _places_with_level(gazetteer, levels, overwrite).select(
        *levels, struct("entry_no", "lat", "lon").alias("kept")
    )
    entries = blanks_to_null(
        gazetteer.select("entry_no", *levels, "lat", "lon"), levels
    )
    coordinates_match = equal_null("lat", "kept.lat") & equal_null("lon", "kept.lon")
    return null_safe_join(entries, deduplicated, levels, "inner").where(
        ~coordinates_match
    )


def attach_metadata(
    df: DataFrame, metadata: DataFrame, keys: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Join ``metadata``, which must have one row per key. Its non-null values take precedence."""
    shared_columns = [
        name for name in metadata.columns if name in df.columns and name not in keys
    ]
    joined = null_safe_join(
        df,
        metadata.withColumnsRenamed({name: f"_{name}" for name in shared_columns}),
        keys,
    )
    merged_columns = {name: coalesce(f"_{name}", name) for name in shared_columns}
    return joined.withColumns(merged_columns).drop(
        *[f"_{name}" for name in shared_columns]
    )


def geocode(
    df: DataFrame,
    gazetteer: DataFrame,
    target_levels: Sequence[str],
    levels: Sequence[str] = LOCATION_LEVELS,
) -> DataFrame:
    """Add ``<level>_lat`` and ``<level>_lon`` for each target level, using 0.0 where unknown."""
    places = deduplicate_places(gazetteer, levels).select(
        array(*levels).alias("_path"), "lat", "lon"
    )
    for level in target_levels:
        depth = levels.index(level) + 1
        path = array(*levels[:depth], *[lit(None)] * (len(levels) - depth))
        coordinate_columns = [f"{level}_lat", f"{level}_lon"]
        joined = df.join(
            places.toDF("_path", *coordinate_columns), path == col("_path"), "left"
        )
        df = joined.drop("_path").fillna(0.0, coordinate_columns)
    return df


def location_metadata(
    gazetteer: DataFrame,
    levels: Sequence[str] = LOCATION_LEVELS,
    overwrite: bool = False,
) -> DataFrame:
    """Assign place IDs in level and path order, and add each ancestor's ID and coordinates.

    Ancestors are resolved through parent links, so traversal stops at the first missing parent.
    """
    places = with_row_numbers(
        _places_with_level(gazetteer, levels, overwrite), ["level", *levels], "id"
    )
    places = places.select(*levels, struct("id", "lat", "lon").alias("_own"))
    path_lookup = places.select(
        array(*levels).alias("_path"), col("_own").alias("_found")
    )
    df = places.withColumn("_linked", lit(True))
    for depth, level in reversed(list(enumerate(levels, start=1))):
        needs_lookup = col("_linked") & col(level).isNotNull()
        joined = df.join(
            path_lookup,
            needs_lookup & (truncate_path(levels, depth) == col("_path")),
            "left",
        )
        is_linked = when(needs_lookup, col("_found").isNotNull()).otherwise(
            col("_linked")
        )
        df = joined.withColumns({f"_{level}": col("_found"), "_linked": is_linked})
        df = df.drop("_path", "_found")
    return df.select(
        *levels,
        *[
            col(f"_{level}.{field}").alias(f"{level}_{field}")
            for level in levels
            for field in ("id", "lat", "lon")
        ],
    )


def location_nodes(
    gazetteer: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Return the place hierarchy as an adjacency list. A node with no parent references itself."""
    places = _places_with_level(gazetteer, levels)
    parents = places.select(
        array(*levels).alias("_path"), col("entry_no").alias("_parent")
    )
    return places.join(
        parents, truncate_path(levels, col("level")) == col("_path"), "left"
    ).select(
        col("entry_no").alias("node_id"),
        coalesce(*reversed(levels)).alias("name"),
        col("level").alias("type_id"),
        coalesce("_parent", "entry_no").alias("parent_id"),
        coalesce("lat", lit(0.0)).alias("lat"),
        coalesce("lon", lit(0.0)).alias("lng"),
    )
