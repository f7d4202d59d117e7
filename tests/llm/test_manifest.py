"""Tests for the Merkle manifest against reference trees built level by level in one process."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import count_rows, nulls_last
from tillbook.llm.manifest import (
    build_manifest,
    diff_manifests,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
)
from tillbook.sources.scratch import materialise

EXTRA_COLUMNS_DDL = ", source string, lang string, n_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, source, lang, n_chars):
    values = doc_id, source, lang, n_chars, text
    return digest(
        *("-" if val is None else f"{len(str(val).encode())}:{val}" for val in values)
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's proof (the sibling hashes on its path to the root)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, position = divmod(leaf_idx // leaves_per_node, fan_out)
            proof += groups[group_idx][:position] + groups[group_idx][position + 1 :]
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[2]].append((row[0], reference_leaf_hash(*row)))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    source_leaves = [sorted(by_source[source], key=nulls_last) for source in sources]
    trees = [
        reference_merkle_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in source_leaves
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return Counter(
        (doc_id, leaf, subroot, root, digest(*leaf_proof, *subroot_proof))
        for leaves, (subroot, leaf_proofs), subroot_proof in zip(
            source_leaves, trees, subroot_proofs
        )
        for (doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    )


def collect_manifest(manifest):
    manifest = materialise(manifest, "manifest")
    assert manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()
    return count_rows(
        manifest.select(
            "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))
        )
    )


def make_rows_by_source_size(sizes):
    sources = [f"source {i}" for i, size in enumerate(sizes) for _ in range(size)]
    return [
        (7 * n % 10_007 - 50, f"text {n}", source, "aa", n)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "sizes, fan_out, tier_levels",
    [
        ([1], 16, 3),
        ([1, 2, 15, 16, 17, 256, 257, 4_097], 16, 3),
        ([*range(1, 20), 27, 28, 81, 82], 3, 2),
        ([1, 4, 5], 2, 1),
    ],
)
def test_manifest_matches_reference_across_tree_shapes(
    spark, sizes, fan_out, tier_levels
):
    rows = make_rows_by_source_size(sizes)
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL)
    manifest = build_manifest(docs, fan_out=fan_out, tier_levels=tier_levels)
    assert collect_manifest(manifest) == reference_manifest(rows, fan_out)


def test_handles_edge_case_rows_and_skewed_source(spark, as_if_huge):
    sources = [None, "", "Z", "a", "\uffff", "\U0001f600"]
    rows = [(n, text, sources[n], None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (9, prose(0, 60_000), "a", "-", -1),
        (9, "tied", "a", "", 0),
        (None, "x", "a", "b", 1),
    ]
    rows += [*[rows[3]] * 200, *make_rows_by_source_size([400])]
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL).withColumns(
        {"tree": F.lit(1), "position": F.lit(1)}
    )
    assert collect_manifest(build_manifest(docs, tier_levels=1)) == reference_manifest(
        rows
    )


def test_single_source_spans_partitions_and_preserves_passthrough_columns(
    spark, as_if_huge
):
    docs = documents(spark, make_rows_by_source_size([900]), EXTRA_COLUMNS_DDL)
    manifest = build_manifest(docs, tier_levels=1, carry={"twice": 2 * F.col("doc_id")})
    partition_sizes = count_rows(
        manifest.select(F.spark_partition_id(), F.expr("twice = 2 * doc_id"))
    )
    assert max(partition_sizes.values()) <= 150 and all(
        is_match for _, is_match in partition_sizes
    )


def test_verifies_only_unchanged_rows_with_valid_proofs(spark):
    rows = [(n, f"Text {n}", "ab"[n % 2], "aa", n) for n in range(40)]
    manifest = materialise(
        build_manifest(documents(spark, rows, EXTRA_COLUMNS_DDL)), "manifest"
    )
    changed = (1, "text 1", "b", "aa", 1)
    added = (99, "Text 99", "a", "aa", 99)
    tampered_manifest = manifest.withColumns(
        {
            "leaf": F.expr(f"IF(doc_id = 1, '{reference_leaf_hash(*changed)}', leaf)"),
            "proof": F.expr("IF(doc_id = 2, reverse(proof), proof)"),
        }
    )
    docs = documents(
        spark, [rows[0], changed, rows[2], rows[3], added], EXTRA_COLUMNS_DDL
    )
    results_df = verify_documents(docs, tampered_manifest, manifest.head().root)
    assert dict(results_df.collect()) == {
        0: True,
        1: False,
        2: False,
        3: True,
        99: False,
    }


def test_empty_input_returns_no_rows(spark):
    assert build_manifest(documents(spark, [], EXTRA_COLUMNS_DDL)).collect() == []


def test_diff_detects_changed_moved_removed_and_duplicated_rows(spark, as_if_huge):
    def make_row(doc_id, source, text="same"):
        return doc_id, text, source, None, None

    unchanged = [*make_rows_by_source_size([50]), make_row(-1, "a"), make_row(-5, None)]
    old = [*unchanged, make_row(-2, "a"), make_row(-3, "a"), make_row(-4, "gone")]
    new = [
        *unchanged,
        make_row(-2, "a", "edited"),
        make_row(-3, "b"),
        make_row(-5, None),
        make_row(None, "b"),
    ]
    before, after = (
        materialise(
            build_manifest(documents(spark, rows, EXTRA_COLUMNS_DDL)), "manifest"
        )
        for rows in (old, new)
    )
    assert set(diff_manifests(before, after).collect()) == {
        (-2, 1, 1, "changed"),
        (-3, 1, 1, "changed"),
        (-4, 0, 1, "removed"),
        (-5, 1, 0, "added"),
        (None, 1, 0, "added"),
    }
    assert diff_manifests(after, after).isEmpty()
    all_removed_df = diff_manifests(before, after.limit(0)).select(
        "doc_id", "rows_removed"
    )
    assert dict(all_removed_df.collect()) == Counter(doc_id for doc_id, *_ in old)
