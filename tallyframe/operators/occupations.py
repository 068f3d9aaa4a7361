"""Look up occupations across three generations of coding schemes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, substring, when

from tallyframe.operators.codes import (
    get_code_list,
    is_range,
    join_prefixes,
    join_ranges,
    match_codes,
)
from tallyframe.operators.joins import as_lookup

CODE_LENGTH = 6
# Length of the code prefix that identifies each ancestor level in the current scheme.
ANCESTOR_PREFIX_LENGTHS = {
    "family": 4,
    "subgroup": 3,
    "principal_subgroup": 2,
    "major_group": 1,
}


def occupation_lookup(code_lists: DataFrame) -> DataFrame:
    """Build a lookup of titles and ancestors for ``current``, ``short`` and ``crosswalk`` codes."""
    jobs = get_code_list(code_lists, "job").drop("entry_no")
    current_codes = jobs.select(
        lit("current").alias("scheme"), col("code").alias("_listed"), "code"
    )
    crosswalk_codes = get_code_list(code_lists, "job_crosswalk").select(
        lit("crosswalk").alias("scheme"),
        col("code").alias("_listed"),
        col("title").alias("code"),
    )
    with_titles = current_codes.unionByName(crosswalk_codes).join(
        jobs.where(length("code") == CODE_LENGTH), "code"
    )
    full_code_lookup = join_prefixes(with_titles, jobs, ANCESTOR_PREFIX_LENGTHS).select(
        "scheme", col("_listed").alias("code"), "title", *ANCESTOR_PREFIX_LENGTHS
    )

    group_ranges = get_code_list(code_lists, "job_short_group").where(is_range())
    group_ranges = group_ranges.select(
        col("code").alias("range"), struct("entry_no", "title").alias("group")
    )
    short_code_lookup = (
        join_ranges(
            get_code_list(code_lists, "job_short"),
            col("code"),
            group_ranges,
            how="left",
        )
        .groupBy(lit("short").alias("scheme"), "code", "title")
        .agg(F.min("group")["title"].alias("major_group"))
    )
    return full_code_lookup.unionByName(short_code_lookup, allowMissingColumns=True)


def match_occupations(df: DataFrame, code_column: str, lookup: DataFrame) -> DataFrame:
    """Add the ``occupation`` for each code and the ``match_rule`` that matched it.

    A five-digit code not found in any scheme falls back to a short-code lookup on its first three
    digits. ``match_rule`` is "none" for non-numeric values and "unknown" for unmatched codes.
    """
    titles = as_lookup(lookup.select("scheme", "code", "title"))
    code = when(col(code_column).rlike(r"\A[0-9]+\z"), col(code_column))

    def filter_by_scheme(scheme: str) -> DataFrame:
        return titles.where(col("scheme") == scheme)

    match_rules = {
        scheme: (code, filter_by_scheme(scheme))
        for scheme in ("current", "crosswalk", "short")
    }
    match_rules["truncated"] = (
        when(length(code) == 5, substring(code, 1, 3)),
        filter_by_scheme("short"),
    )
    is_unknown = code.isNotNull() & col("match").isNull()
    output_columns = {
        "match_rule": when(is_unknown, "unknown").otherwise(
            coalesce("match_rule", lit("none"))
        ),
        "occupation": when(is_unknown, "unknown").otherwise(col("match.title")),
    }
    return match_codes(df, match_rules).withColumns(output_columns).drop("match")
