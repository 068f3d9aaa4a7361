"""Tests for Bloom filter cascades and URL filtering. All hosts are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_if, lit

from tallyframe.llm.bloom import build_cascade
from tallyframe.llm.urls import (
    filter_urls,
    build_rule_table,
    find_suspect_hosts,
    url_parts,
)
from tests.helpers import assert_column_function, assert_rows, make_df, physical_plan


def make_pages_df(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def classify_url_by_brute_force(host, path, rules, blocklist):
    def matches_host(domain):
        return host == domain or host.endswith(f".{domain}")

    matches = [
        (len(h + p), len(h), v, h + p)
        for v, h, p in rules
        if matches_host(h) and path.startswith(p)
    ]
    if matches:
        return max(matches)[3], max(matches)[2]
    return None, "block" if any(map(matches_host, blocklist)) else "allow"


def test_cascade_is_exact_despite_per_level_false_positives(spark):
    universe = spark.range(200_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe.where("id % 40 = 0"), universe, 200_000)
    key = col("key")
    is_member = col("id") % 40 == 0
    error_counts = [
        count_if(predicted != is_member)
        for predicted in (cascade.levels[0].might_contain(key), cascade.contains(key))
    ]
    first_level_errors, cascade_errors = universe.agg(*error_counts).first()
    assert first_level_errors > 1000 and cascade_errors == 0 and len(cascade.levels) > 3
    assert sum(8 * len(level.bitmap) for level in cascade.levels) < 15 * 5000


def test_url_parts_extracts_host_and_path(spark):
    cases = {
        "HTTP://WWW.Éx.Test/A/b?q=/#x": ("www.Éx.test", "/A/b"),
        "a://u@h.test:80?x=b://c/d": ("u@h.test:80", ""),
        "/go?to=http://h.test#/p": ("h.test", ""),
        "x:///p\nq": ("", "/p\nq"),
        **dict.fromkeys([None, "", "h.test/p"], ("", "")),
    }
    assert_column_function(spark, url_parts, cases)


@pytest.mark.parametrize(
    "entries_per_pass", [10**6, 50], ids=["one pass", "several passes"]
)
def test_verdicts_match_brute_force(spark, entries_per_pass):
    rng = random.Random(0)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )

    def random_path():
        return rng.choice(["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))])

    rules = [
        (rng.choice(["allow", "block"]), random_host(2), random_path())
        for _ in range(80)
    ]
    rules += [("allow", "c", "/x"), ("block", "c", "/x"), ("allow", "c", "/x")]
    blocklist = [random_host(3) for _ in range(10)]
    host_paths = [(random_host(1), random_path()) for _ in range(2000)]
    verdicts = filter_urls(
        make_pages_df(spark, [f"https://{h.upper()}{p}?q" for h, p in host_paths]),
        build_rule_table(spark, rules),
        make_df(spark, "host string", zip([*blocklist, None, ""])),
        entries_per_pass=entries_per_pass,
    )
    expected = [
        (i, *parts, *classify_url_by_brute_force(*parts, rules, blocklist))
        for i, parts in enumerate(host_paths)
    ]
    assert_rows(verdicts.drop("url"), expected)
    assert not re.search("Join|Exchange|Python", physical_plan(verdicts))


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    urls = [
        None,
        "",
        "no scheme",
        "http://" + "a." * 50_000 + "bad.test/" + "x" * 10**5,
    ]
    pages = make_pages_df(spark, urls).withColumns(
        dict.fromkeys(["host", "fits", "page"], lit("own"))
    )
    verdicts = filter_urls(
        pages.union(pages), build_rule_table(spark, [("block", "BAD.test", None)])
    )
    expected = [
        *[(None, "allow", "own", "own")] * 3,
        ("bad.test", "block", "own", "own"),
    ]
    assert_rows(verdicts.select("rule", "verdict", "fits", "page"), expected * 2)


def test_accepts_empty_inputs_and_rejects_invalid_rules(spark):
    pages = make_pages_df(spark, ["http://a.test/"])
    assert filter_urls(
        make_pages_df(spark, []), build_rule_table(spark, [("block", "test", "/")])
    ).isEmpty()
    assert filter_urls(pages, build_rule_table(spark, [])).first().verdict == "allow"
    with pytest.raises(PySparkException, match="Not a valid URL rule"):
        filter_urls(pages, build_rule_table(spark, [("deny", "test", "/")]))


def test_suspect_words_match_only_whole_host_tokens(spark):
    pages = make_pages_df(
        spark, ["http://m.Casino-x.test/", "http://roads.test/casino", None]
    )
    assert_rows(find_suspect_hosts(pages), [("m.casino-x.test",)])
