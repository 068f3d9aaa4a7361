"""Tests for Merkle trees, inclusion proofs and document verification. All text is synthetic."""

from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import isnull, lit, size

from tallyframe.llm.manifest import (
    LEAF_COLUMNS,
    build_manifest,
    proof_digest,
    verify_documents,
)
from tallyframe.session import stage
from tallyframe.sources.tables import read_table
from tests.helpers import assert_rows, make_df

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def tree(nodes, arity):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, path in enumerate(paths):
            group_index, position = divmod(leaf_index // arity ** len(path), arity)
            path.append(
                (groups[group_index][:position], groups[group_index][position + 1 :])
            )
        nodes = list(map(digest, groups))
    return nodes[0], paths


def manifest_by_brute_force(rows, arity=3):
    """Yield each row with its source's subroot, the overall root and its proof path."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            source or "",
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [tree(list(map(leaf, group)), arity) for group in source_groups]
    root, subroot_paths = tree([subroot for subroot, _ in subtrees], arity)
    for group, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        yield from (
            (row, subroot, root, path + subroot_path) for row, path in zip(group, paths)
        )


def siblings_digest(path):
    return digest(sibling for left, right in path for sibling in (*left, *right))


def assert_matches_brute_force(manifest, rows, arity=3):
    expected = [
        (*row[:2], leaf(row), subroot, root, siblings_digest(path), len(path))
        for row, subroot, root, path in manifest_by_brute_force(rows, arity)
    ]
    actual = manifest.withColumns(
        {"proof": proof_digest("proof"), "steps": size("proof")}
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize(("arity", "block_nodes"), [(3, 9), (2, 2), (5, 2000)])
def test_manifest_matches_brute_force_for_varied_source_sizes(
    spark, arity, block_nodes
):
    sizes = {None: 2, "": 1, "B": 3, "a": 4, "é": 9, "\uffff": 10, "🙂": 28, "hot": 250}
    rows = [
        (n * 7 - 20, source, "en", n, f"é{n}")
        for source in sizes
        for n in range(sizes[source])
    ]
    documents = make_df(spark, SCHEMA, rows)
    manifest = stage(build_manifest(documents, arity=arity, block_nodes=block_nodes))
    assert_matches_brute_force(manifest, rows, arity)
    assert verify_documents(documents, manifest).where("verified").count() == len(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark, either_join):
    rows = [(None,) * 5, (1, "a", "", 0, ""), (1, "a", None, None, "x" * 10**6)] * 2
    documents = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["leaf", "tree"], lit(1))
    )
    assert_matches_brute_force(build_manifest(documents), rows)


def test_single_leaf_is_the_root(spark):
    row = (1, "a", "en", 1, "x")
    assert_rows(
        build_manifest(make_df(spark, SCHEMA, [row])), [(1, "a", *[leaf(row)] * 3, [])]
    )


def test_only_modified_and_missing_documents_fail_verification(spark):
    rows = [(n, f"s{n % 2}", "en", 3, "a\nb") for n in range(9)] + [
        (None, "s0", "en", 0, "")
    ]
    manifest = stage(
        build_manifest(make_df(spark, SCHEMA, rows)).withColumn("verified", lit("own"))
    )
    tampered_rows = [
        (0, "s0", "en", 3, "ab"),
        (1, "s0", "en", 3, "a\nb"),
        (3, "s1", "de", 1, "x"),
        *rows[3:],
    ]
    result = verify_documents(
        make_df(spark, SCHEMA, [*tampered_rows, (99, *rows[0][1:])]), manifest
    )
    assert_rows(
        result.select("doc_id", "verified", isnull("folded_root")),
        [(doc_id, doc_id not in (0, 1, 2), doc_id == 2) for doc_id, *_ in rows],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert verify_documents(empty_df, build_manifest(empty_df)).isEmpty()


def test_full_table_manifest_matches_brute_force(spark, tables):
    documents = read_table(spark, tables, "documents")
    rows = list(map(tuple, documents.select(*LEAF_COLUMNS).collect()))
    assert_matches_brute_force(build_manifest(documents), rows)
