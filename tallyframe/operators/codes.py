"""Code lists: ranges, prefixes, crosswalks, and lookups with fallbacks.

A code list has the columns ``entry_no``, ``list_name``, ``code`` and ``title``. Code lists are
fixed-size reference data; the datasets joined to them can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    last,
    lit,
    sequence,
    split_part,
    struct,
    substring,
    trim,
    when,
)

from tallyframe.functions.text import first_matching_rule, null_to_blank
from tallyframe.operators.joins import first_per_key


def get_code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """Return the named code list, deduplicated to the first entry for each code."""
    entries = code_lists.where((col("list_name") == name) & col("code").isNotNull())
    return first_per_key(
        entries.select("code", "title", "entry_no"), ["code"], "entry_no"
    )


def entry_label(code: Column | str = "code", title: Column | str = "title") -> Column:
    """Format an entry as "CODE: title"."""
    return concat(code, lit(": "), trim(null_to_blank(title)))


def is_range(code: str = "code") -> Column:
    """Check whether an entry is an inclusive code range of the form "LOW-HIGH"."""
    return col(code).contains("-")


def join_ranges(
    df: DataFrame,
    code: Column,
    ranges: DataFrame,
    join_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each row to every "LOW-HIGH" ``range`` in ``ranges`` that contains its code.

    Ranges are exploded by the leading characters they span, which allows an equi-join.
    """
    low, high = (split_part("range", lit("-"), lit(part)) for part in (1, 2))
    exploded = ranges.withColumn(
        "_initial", explode(sequence(F.ascii(low), F.ascii(high)))
    )
    condition = (F.ascii(code) == col("_initial")) & code.between(low, high)
    for name in join_keys:
        exploded = exploded.withColumnRenamed(name, f"_{name}")
        condition &= col(name) == col(f"_{name}")
    return df.join(exploded, condition, how).drop(
        "_initial", *[f"_{name}" for name in join_keys]
    )


def join_prefixes(
    df: DataFrame, entries: DataFrame, levels: Mapping[str, int]
) -> DataFrame:
    """Add a title column per level by joining on the ``code`` prefix of that level's length."""
    for name, length in levels.items():
        ancestors = entries.select(
            col("code").alias("_prefix"), col("title").alias(name)
        )
        is_ancestor = substring("code", 1, length) == col("_prefix")
        df = df.join(ancestors, is_ancestor, "left").drop("_prefix")
    return df


def forward_fill_heading(value: Column, is_heading: Column) -> Column:
    """Forward-fill ``value`` from heading rows within each list, in ``entry_no`` order."""
    window = Window.partitionBy("list_name").orderBy("entry_no")
    return last(when(is_heading, value), ignorenulls=True).over(window)


def match_codes(
    df: DataFrame, lookups: Mapping[str, tuple[Column, DataFrame]]
) -> DataFrame:
    """Apply lookups in priority order, each a join key and a table with unique ``code`` values.

    Adds the first match's ``match_rule`` and lookup row (``match``); both are null if unmatched.
    """
    match_cols = {rule: f"_found_{rule}" for rule in lookups}
    for rule, (code, lookup) in lookups.items():
        entries = lookup.select(struct("*").alias(match_cols[rule]))
        df = df.join(entries, code == col(f"{match_cols[rule]}.code"), "left")
    rule = first_matching_rule(
        {rule: col(name).isNotNull() for rule, name in match_cols.items()}
    )
    matched = df.withColumns(
        {"match_rule": rule, "match": coalesce(*match_cols.values())}
    )
    return matched.drop(*match_cols.values())
