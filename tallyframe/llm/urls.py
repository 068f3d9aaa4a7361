"""URL filtering by allow and block lists of any size, using Bloom filter cascades, not joins."""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyframe.functions.text import null_to_blank
from tallyframe.llm.bloom import build_cascade
from tallyframe.llm.columns import let, record, with_struct_fields
from tallyframe.session import checkpoint_and_measure, stage

ALLOW, BLOCK = "allow", "block"
_LISTED = "listed"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Hostname keywords that indicate adult, gambling, drug, advertising and spam sites.
SUSPECT_WORDS = tuple(
    "adult porn xxx bets betting casino poker pills viagra ads spam".split()
)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column | str) -> Column:
    """Parse a URL into a struct of ``host`` (ASCII-lowercased) and ``path``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, including any port.
    Both fields are empty if the URL has no ``://``.
    """
    host, path = (
        regexp_extract(null_to_blank(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return record(host=_lower_ascii(host), path=path)


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame for ``filter_urls`` from a small list of (verdict, host, path) rules."""
    rules_array = from_json(lit(json.dumps(rules)), "array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return exploded.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def find_suspect_hosts(
    pages: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Return the distinct ``url`` hosts that contain a keyword when split on dots and hyphens."""
    hosts = pages.select(url_parts("url")["host"].alias("host")).distinct()
    return hosts.where(arrays_overlap(split("host", "[.-]"), lit(list(keywords))))


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Union the validated rules and blocklisted hosts as ``kind``, ``host`` and ``path`` rows."""
    verdict = col("verdict")
    path = null_to_blank("path")
    error = raise_error(concat(lit("Not a valid URL rule: "), to_json(struct("*"))))
    kind = when(
        verdict.isin(ALLOW, BLOCK) & path.rlike(r"\A(/|\z)"), verdict
    ).otherwise(error)
    entries = rules.select("verdict", "host", "path").select(kind, "host", path)
    if blocklist is not None:
        entries = entries.union(blocklist.select(lit(_LISTED), "host", lit("")))
    entries = entries.toDF("kind", "host", "path").where("host != ''")
    return entries.withColumn("host", _lower_ascii(col("host")))


def _candidate_keys(shapes: list[dict]) -> Column:
    """Generate a URL's candidate entries: one per kind, host depth and path length in use."""
    shapes_array = from_json(
        lit(json.dumps(shapes)), "array<struct<kind string, labels int, n int>>"
    )
    return transform(
        F.filter(shapes_array, lambda shape: shape["n"] <= length("path")),
        lambda shape: record(
            kind=shape["kind"],
            host=call_function(
                "substring_index", col("host"), lit("."), -shape["labels"]
            ),
            path=left("path", shape["n"]),
        ),
    )


def _key(entry: Column) -> Column:
    return concat(entry["kind"], lit(" "), entry["host"], entry["path"])


def _resolve_verdict(matches: Column) -> Column:
    def rank_entry(entry: Column) -> Column:
        rule = concat(entry["host"], entry["path"])
        rank = {"length": length(rule), "depth": length(entry["host"])}
        return when(
            entry["kind"] != _LISTED, record(**rank, verdict=entry["kind"], rule=rule)
        )

    def build_result(best: Column) -> Column:
        verdict = coalesce(
            best["verdict"], when(size(matches) > 0, BLOCK).otherwise(ALLOW)
        )
        return record(
            host=col("host"), path=col("path"), rule=best["rule"], verdict=verdict
        )

    return let(array_max(transform(matches, rank_entry)), build_result)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    *,
    entries_per_pass: int = 1_000_000,
) -> DataFrame:
    """Label each ``url`` by ``rules`` (``verdict``, ``host``, ``path``) and a blocklist (``host``).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins; ties go to the longer host, then to a block rule. If no rule matches, the
    URL is blocked if its host or a parent domain is on the blocklist, and allowed otherwise.

    Adds or replaces ``host`` and ``path`` (from ``url_parts``), ``rule`` (the winning rule's host
    and path, or null) and ``verdict``. Null or malformed URLs match nothing and are allowed.
    Duplicate pages get the same verdict; duplicate entries and entries without a host are ignored.

    The cascade's universe contains every candidate key of every page, so lookups are exact and
    pages are neither joined nor shuffled. ``pages`` is read three times and must not change between
    reads. A cascade of ``entries_per_pass`` entries adds a few MB to the query plan; longer lists
    are hash-partitioned and applied in multiple passes.

    Long URLs are not truncated, and empty input returns an empty DataFrame.
    """
    entries, num_entries = checkpoint_and_measure(
        _entries(rules, blocklist), count("*")
    )
    host_depth = size(split("host", r"\.")).alias("labels")
    # Safe to collect: bounded by the maximum host depth times the maximum path length.
    shapes = (
        entries.select("kind", host_depth, length("path").alias("n"))
        .distinct()
        .collect()
    )
    candidates = _candidate_keys([shape.asDict() for shape in shapes])

    output_cols = ("host", "path", "rule", "verdict")
    nested_pages = pages.drop(*output_cols).select(struct("*").alias("page"))
    df = with_struct_fields(nested_pages, url_parts("page.url"))
    entry_keys = entries.select(_key(struct("*")).alias("key"))
    urls = with_struct_fields(pages.select("url"), url_parts("url"))
    universe = urls.select(explode(transform(candidates, _key)).alias("key"))
    universe_size = pages.count() * len(shapes)
    passes = math.ceil(num_entries / entries_per_pass)

    def find_matches(pass_id: int) -> Column:
        def is_in_pass(key: Column) -> Column:
            return (
                pmod(xxhash64(key), lit(passes)) == pass_id if passes > 1 else lit(True)
            )

        in_pass = is_in_pass(col("key"))
        cascade = build_cascade(
            entry_keys.where(in_pass), universe.where(in_pass), universe_size
        )
        return F.filter(
            candidates, lambda e: is_in_pass(_key(e)) & cascade.contains(_key(e))
        )

    df = df.withColumn("fits", find_matches(0))
    for pass_id in range(1, passes):
        df = stage(df).withColumn("fits", concat("fits", find_matches(pass_id)))
    return with_struct_fields(df, _resolve_verdict(col("fits"))).select(
        "page.*", *output_cols
    )
