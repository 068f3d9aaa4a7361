"""Flag rows by membership in large location lists, with a plan size independent of list length."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from tallyframe.functions.text import as_column, null_to_blank, quoted
from tallyframe.operators.joins import as_lookup
from tallyframe.session import checkpoint


def _cast_to_strings(levels: list[str]) -> list[Column]:
    return [as_column(level).cast("string") for level in levels]


def _build_membership_flags(
    places: DataFrame, entries: DataFrame, names: Collection[str]
) -> DataFrame:
    """Return the distinct locations that match any list, with one flag column per list.

    Locations are masked to each pattern of non-null levels, e.g. region and district, then joined.
    """
    keys = places.columns
    entries = entries.select(array(*keys).alias("_entry"), "_list")
    # There is at most one mask per subset of the levels.
    level_masks = entries.agg(
        collect_set(transform("_entry", lambda level: level.isNotNull()))
    )
    masked_key = array(
        *[when(col("_shape")[i], col(key)) for i, key in enumerate(keys)]
    )
    return (
        places.distinct()
        .withColumn("_shapes", level_masks.scalar())
        .withColumn("_shape", explode("_shapes"))
        .join(entries, masked_key == col("_entry"))
        .groupBy(*keys)
        .agg(*[bool_or(col("_list") == name).alias(name) for name in names])
    )


def _join_membership_flags(
    rows: DataFrame, flags: DataFrame, names: Collection[str]
) -> DataFrame:
    """Merge location flags into the rows' flags, using a many-to-one join that can't fan out."""
    aliases = {name: f"_found{i}" for i, name in enumerate(names)}
    keys = flags.drop(*names).columns
    joined = rows.join(as_lookup(flags.withColumnsRenamed(aliases)), keys, "left")
    merged_flags = {
        name: col(name) | col(alias).eqNullSafe(True) for name, alias in aliases.items()
    }
    return joined.withColumns(merged_flags).drop(*aliases.values())


def with_membership_flags(rows: DataFrame, lists: Mapping[str, DataFrame]) -> DataFrame:
    """Add a flag per list that is true if the row matches all non-null levels of any entry.

    A list's columns are its hierarchy levels, preferably ordered from the top down. An empty
    string in an entry matches a missing value.

    Lists are matched against distinct locations only, and flags are attached in at most two joins.
    Entries with a null lowest level are matched against parent locations, so a region doesn't fan
    out to all of its facilities. The remaining entries produce roughly one flag row each.
    """
    levels = list(
        dict.fromkeys(level for entries in lists.values() for level in entries.columns)
    )
    keys = [f"_p{i}" for i in range(len(levels))]
    entries = rows.select(*_cast_to_strings(levels)).limit(0)
    for name, list_df in lists.items():
        tagged = list_df.select(
            *_cast_to_strings(list_df.columns), lit(name).alias("_list")
        )
        entries = entries.unionByName(tagged, allowMissingColumns=True)
    entries = checkpoint(
        entries.select(*_cast_to_strings(levels), "_list")
        .toDF(*keys, "_list")
        .distinct()
    )
    keyed = rows.withColumns(
        dict(zip(keys, map(null_to_blank, _cast_to_strings(levels))))
    )

    places = keyed.select(*keys)
    join_passes = [(places, entries)]
    if len(keys) > 1:
        leaf_key = keys[
            levels.index(
                max((list_df.columns for list_df in lists.values()), key=len)[-1]
            )
        ]
        leaf_entries = entries.where(isnotnull(leaf_key))
        # Fully specified entries are already locations; only partial ones need a lookup.
        partial_entries = leaf_entries.where(
            array_contains(array(*map(isnull, keys)), True)
        )
        leaf_matches = places.join(
            as_lookup(partial_entries.select(leaf_key).distinct()),
            leaf_key,
            "left_semi",
        )
        join_passes = [
            (places.drop(leaf_key), entries.where(isnull(leaf_key))),
            (
                leaf_entries.select(*keys).dropna().unionByName(leaf_matches),
                leaf_entries,
            ),
        ]
    flagged = keyed.withColumns(dict.fromkeys(lists, lit(False)))
    for candidates, pass_entries in join_passes:
        if not pass_entries.isEmpty():
            flagged = _join_membership_flags(
                flagged, _build_membership_flags(candidates, pass_entries, lists), lists
            )
    return flagged.select(*map(quoted, rows.columns), *lists)
