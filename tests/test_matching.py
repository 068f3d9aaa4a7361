"""Tests for location matching, hierarchies and code lookups.

Some results are compared with brute-force implementations. All names are fictional.
"""

import random
import unicodedata
from collections import Counter
from functools import cache

import pytest

from tallyframe.jobs import locations, lookups
from tallyframe.jobs.common import BadInputError
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators import causes, places, trees
from tallyframe.operators.names import match_aliases, suggest_matches
from tallyframe.queries import locations as location_queries
from tallyframe.sources.tables import read_table, text_columns
from tests.helpers import assert_rows, make_df, make_lines_df, table


def gazetteer(spark, *entries):
    """Build a gazetteer DataFrame from (slash-separated path, extra columns) pairs."""
    rows = [
        {
            "entry_no": entry_no,
            **dict(zip(LOCATION_LEVELS, path.split("/"))),
            **extra_columns,
        }
        for entry_no, (path, extra_columns) in enumerate(entries, start=1)
    ]
    return table(spark, "gazetteer", *rows)


def make_location_mapping(spark, *pairs):
    rows = [
        (row_no, *f"{clean}/{canonical}".split("/"))
        for row_no, (clean, canonical) in enumerate(pairs, 1)
    ]
    return table(spark, "location_mapping", *rows)


def get_location_path(row, prefix=""):
    return tuple(row[prefix + level] or None for level in LOCATION_LEVELS)


def resolve_by_brute_force(path, entries):
    resolved, resolved_depth = (None,) * 4, 0
    for level, name in enumerate(path):
        if name is None:
            continue
        candidates = [
            (location, aliases)
            for location, aliases in entries
            if location[level]
            and not any(location[level + 1 :])
            and location[:resolved_depth] == resolved[:resolved_depth]
        ]
        matches = {
            location
            for location, _ in candidates
            if location[level].lower() == name.lower()
        }
        matches = matches or {
            location for location, aliases in candidates if name.lower() in aliases
        }
        if len(matches) != 1:
            return (*resolved, False)
        (resolved,), resolved_depth = matches, level + 1
    return (*resolved, any(path))


def test_blank_level_in_matched_path_constrains_lower_levels(spark):
    gazetteer_df = gazetteer(spark, ("R//D", {}), ("R/S/D/M", {}))
    resolved_df = match_aliases(
        make_df(spark, text_columns(*LOCATION_LEVELS), [(None, None, "d", "m")]),
        gazetteer_df,
    )
    assert_rows(resolved_df.drop(*LOCATION_LEVELS), [("R", None, "D", None, False)])


def test_feed_alias_resolution_matches_brute_force(spark, tables):
    def clean_name(name):
        valid_chars = (
            c for c in name or "" if c == " " or unicodedata.category(c)[0] not in "CZ"
        )
        return "".join(valid_chars).strip(" ") or None

    feed_rows, mapping_rows, gazetteer_rows = (
        read_table(spark, tables, table_name).collect()
        for table_name in ("feed_rows", "location_mapping", "gazetteer")
    )
    mapped_paths = {get_location_path(row, "clean_") for row in mapping_rows}
    entries = [
        (get_location_path(row), {a.lower() for a in row["aliases"] or [] if a})
        for row in gazetteer_rows
    ]
    path_counts = Counter(
        tuple(map(clean_name, get_location_path(row))) for row in feed_rows
    )
    expected = [
        (*p, *resolve_by_brute_force(p, entries), n)
        for p, n in path_counts.items()
        if p not in mapped_paths
    ]
    assert_rows(location_queries.match_location_aliases(spark, tables), expected)


def test_matching_prefers_names_to_aliases_and_outputs_mapping_rows(spark, folder):
    gazetteer_df = gazetteer(
        spark,
        ("N", {}),
        ("N/A/D/Vila", {"aliases": ["V.", None]}),
        ("N/A/E/Vila Nova", {"aliases": ["vila", "V."]}),
    )
    input_df = make_df(
        spark,
        text_columns(*LOCATION_LEVELS),
        [("n", None, "", "VILA"), ("n", None, None, "v."), ("x",) * 4],
    )
    output = locations.match_location_aliases(
        input_df,
        make_location_mapping(spark, ("x/x/x/x", "N///")),
        gazetteer_df,
        folder,
    )
    assert_rows(
        output.read("new_mapping_rows"),
        [(2, "n", None, None, "VILA", "N", "A", "D", "Vila")],
    )
    assert_rows(
        output.read("unmatched").select("municipality", "canonical_region"),
        [("v.", "N")],
    )


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_length_pruning_preserves_top_suggestions(spark):
    rng = random.Random(5)

    def generate_names(count):
        return {
            "".join(rng.choices("abé😀", k=rng.randint(1, 14))) for _ in range(count)
        }

    known_names = sorted(generate_names(80))
    unknown_names = generate_names(60).difference(known_names) | {"zzz", "a" * 40}
    expected = []
    for name in unknown_names:
        scores = [
            1 - edit_distance(name, other) / max(len(name), len(other))
            for other in known_names
        ]
        top_matches = sorted(enumerate(scores, start=1), key=lambda entry: -entry[1])[
            :5
        ]
        expected += [
            (name, rank, *entry) for rank, entry in enumerate(top_matches, start=1)
        ]
    paths_df = make_df(
        spark,
        text_columns(*LOCATION_LEVELS),
        [{"municipality": name} for name in unknown_names],
    )
    suggestions_df = suggest_matches(
        paths_df,
        gazetteer(spark, *[(f"N/A/D/{n}", {}) for n in known_names]),
        "municipality",
    )
    assert_rows(
        suggestions_df.select("municipality", "rank_no", "candidate_entry_no", "score"),
        expected,
    )


def test_canonicalize_rejects_invalid_rows_and_shards_output(spark, folder):
    row = {
        "key": {"region": "n"},
        "data": {"a": 1, "b": 2},
        "Real_Date": "2020-01-01",
        "source": "s",
    }
    invalid_overrides = [
        {"Real_Date": "2020-02-30"},
        {"data": {"a": None}},
        {"key": {"region": "?"}},
    ]
    lines_df = make_lines_df(
        spark,
        {
            "rows": [
                row,
                '{"key": {"reg',
                *[row | override for override in invalid_overrides],
            ]
        },
    )
    inputs = (
        lines_df,
        make_location_mapping(spark, ("n///", "S///"), ("n///", "N///")),
        gazetteer(spark, ("N", {"lat": 1.5})),
    )
    with pytest.raises(BadInputError, match="unmatched"):
        locations.canonicalize_base_rows(*inputs, folder, stop_on=["unmatched"])
    output = locations.canonicalize_base_rows(*inputs, folder, lines_per_shard=1)
    reasons = ["malformed", "bad_date", "no_data", "unmatched"]
    assert_rows(
        output.read("rejected").select("line_no", "reason"), enumerate(reasons, start=2)
    )
    assert_rows(output.read("digest").select("field", "facts"), [("a", 1), ("b", 1)])
    shards_df = spark.read.json(output.paths("shards"))
    assert_rows(
        shards_df.select("region", "lat", "field"), [("N", 1.5, "a"), ("N", 1.5, "b")]
    )
    assert shards_df.select("_metadata.file_path").distinct().count() == 2


def test_mapping_audit_reports_or_raises_on_conflicts(spark, folder):
    mapping_df = make_location_mapping(
        spark, ("n/a//", "N/A//"), ("n/a//", "N///"), ("n///", "N///")
    )
    output = locations.audit_location_mapping(mapping_df, folder)
    assert_rows(
        output.read("problems"), [("n", "a", None, None, 2, 2, True, 2, "state", False)]
    )
    assert_rows(output.read("totals"), [("region", True, 1), ("state", False, 1)])
    with pytest.raises(BadInputError, match="conflicting"):
        locations.audit_location_mapping(mapping_df, folder, stop_on_conflict=True)


@pytest.mark.parametrize(("overwrite", "lat", "refused"), [(False, 1, 2), (True, 2, 1)])
def test_locations_inherit_metadata_only_through_parents(
    spark, folder, overwrite, lat, refused
):
    gazetteer_df = gazetteer(
        spark, ("N", {"lat": 1}), ("N", {"lat": 2}), ("N//D", {}), ("N/A/D", {})
    )
    output = locations.build_location_metadata(gazetteer_df, folder, overwrite)
    metadata_df = output.read("metadata").select(
        "state", "region_id", "region_lat", "district_id"
    )
    assert_rows(
        metadata_df, [(None, 1, lat, None), (None, 1, lat, 2), ("A", None, None, 3)]
    )
    assert_rows(output.read("refused").select("entry_no"), [(refused,)])
    assert_rows(
        locations.build_location_nodes(gazetteer_df, folder)
        .read("orphans")
        .select("node_id"),
        [(4,)],
    )


def test_metadata_overrides_existing_row_values(spark):
    input_df = make_df(
        spark, "state string, code string", [("a", "own"), ("b", "own"), (None, None)]
    )
    metadata_df = make_df(
        spark, "state string, code string", [("a", "listed"), (None, "blank")]
    )
    assert_rows(
        places.attach_metadata(input_df, metadata_df, ["state"]),
        [("a", "listed"), ("b", "own"), (None, "blank")],
    )


def test_flatten_tree_handles_deep_trees_cycles_and_missing_parents(spark, either_join):
    chain = [(node_id, f"n{node_id}", node_id, node_id - 1) for node_id in range(1, 41)]
    invalid_nodes = [
        (50, "a", 1, 51),
        (51, "b", 2, 50),
        (52, "below a cycle", 3, 51),
        (53, "twice", 1, 2),
    ]
    nodes_df = make_df(
        spark,
        "node_id long, name string, type_id long, parent_id long",
        [*chain, *invalid_nodes, (60, "root", 40, 60)],
    )
    expected = [(n, True, n, "n1", "n40" if n == 40 else None) for n in range(1, 41)]
    expected += [(n, False, None, None, None) for n in range(50, 54)]
    expected.append((60, True, 1, None, "root"))
    assert_rows(trees.flatten_tree(nodes_df, {1: "top", 40: "bottom"}), expected)


def code_lists(spark, **titles_by_list):
    entries = [
        (name, *entry)
        for name, titles in titles_by_list.items()
        for entry in titles.items()
    ]
    return table(spark, "code_lists", *[(i, *entry) for i, entry in enumerate(entries)])


CAUSES = {
    "A98-B01": " All ",
    "A99-A99": "One",
    "A99": "Fever",
    "A99.0": "Other",
    "B00": "Rash",
    "B00.0": "Other",
}


def test_duplicate_cause_titles_are_prefixed_with_parent_title(spark, folder):
    lookup_df = lookups.build_cause_lookup(
        code_lists(spark, cause=CAUSES), folder
    ).read("lookup")
    outer_range = ["A98-B01: All"]
    both_ranges = ["A98-B01: All", "A99-A99: One"]
    assert_rows(
        lookup_df.drop("list_name"),
        [
            ("A98", None, None, outer_range),
            ("A99", "A99: Fever", None, both_ranges),
            ("A990", "A99: Fever", "A99.0: Fever: Other", both_ranges),
            ("B00", "B00: Rash", None, outer_range),
            ("B000", "B00: Rash", "B00.0: Rash: Other", outer_range),
            ("B01", None, None, outer_range),
        ],
    )


def test_death_is_counted_once_per_cause_and_chapter(spark):
    certificate = {"linhaa": "*a99.7* A998 **B000*B000", "linhaii": "Z01*Z02*Z03"}
    certificates_df = make_df(
        spark,
        text_columns("linhaa", "causabas", "linhab", "linhaii"),
        [certificate, certificate, {}],
    )
    code_lists_df = code_lists(spark, cause=CAUSES)
    assert_rows(
        causes.resolve_causes(certificates_df, code_lists_df),
        [
            ("a", "parent", "A99", "Fever", 4, 2),
            ("a", "exact", "B000", "Other", 2, 2),
            ("other", "unmatched", None, None, 4, 2),
        ],
    )
    assert_rows(
        causes.count_deaths_by_chapter(certificates_df, code_lists_df, []),
        [("A98-B01: All", 2), (None, 1)],
    )


def test_occupations_with_missing_ancestors_are_kept_and_reported(spark, folder):
    code_lists_df = code_lists(
        spark,
        job={"1": "Health", "123456": "Nurse"},
        job_crosswalk={"11111": "123456", "22222": "1"},
        job_short={"150": "Cook"},
        job_short_group={"090-210": "Services", "100-199": "Later"},
    )
    output = lookups.build_occupation_lookup(code_lists_df, folder)
    assert_rows(
        output.read("lookup").select("code", "title", "major_group"),
        [
            ("123456", "Nurse", "Health"),
            ("11111", "Nurse", "Health"),
            ("150", "Cook", "Services"),
        ],
    )
    assert_rows(
        output.read("missing_ancestors").select("code"), [("123456",), ("11111",)]
    )
