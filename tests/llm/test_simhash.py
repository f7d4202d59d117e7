"""Tests for SimHash fingerprints and near-duplicate components against an all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import count_rows
from tillbook.llm import simhash
from tillbook.llm.pigeonring import RingSegments


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_near_duplicate_pair_shares_a_bucket_and_has_a_viable_chain(distance):
    ring = RingSegments(distance)
    bit_flips = (
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    masks = np.array(ring.bucket_masks(), np.uint64)
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert ring.has_viable_chain(differences).all()


def test_chain_filter_prunes_nearly_all_distant_pairs_in_a_bucket():
    ring = RingSegments(2)
    differences = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    assert (
        ring.has_viable_chain(differences & ~np.uint64(ring.bucket_masks()[0])).mean()
        < 0.01
    )


@pytest.mark.parametrize("distance, bucket_limit", [(2, 256), (2, 8), (3, 24)])
def test_edges_preserve_all_pairs_connected_components(spark, distance, bucket_limit):
    rng, fingerprints = random.Random(3), set()
    for bits in (range(64), range(64), range(12), range(0, 64, 5)):
        value = rng.getrandbits(64)
        for _ in range(120):
            for bit in rng.sample(bits, rng.randint(1, 4)):
                value ^= 1 << bit
            fingerprints.add(value - 2**63)
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node long"
    ).coalesce(2)
    edges = simhash.find_near_duplicate_edges(
        nodes_df, distance, bucket_limit
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def rows():
    originals = [prose(seed, 300) for seed in range(12)]
    edited = [f"{text} {prose(n, n % 7)}" for text in originals[:3] for n in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "tWO\nWORDS",
        "É",
        "é",
        *originals,
        *edited,
        prose(1, 70_000),
    ]
    texts += [originals[5]] * 40
    return [*enumerate(texts), (8, "É"), (None, originals[7]), (-5, edited[3])]


def test_simhash_classes_match_all_pairs_reference(spark, as_if_huge, rows):
    fingerprints = {
        text: reference_simhash(text) for text in {text for _, text in rows}
    }
    components = reference_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 2)
    )

    def get_component_id(text):
        member_ids = (
            doc_id
            for doc_id, other in rows
            if fingerprints[other] in components[fingerprints[text]]
        )
        return min(doc_id for doc_id in member_ids if doc_id is not None)

    result_rows = simhash.simhash_classes(documents(spark, rows)).collect()
    assert any(len(members) > 1 for members in components.values())
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    )
    assert actual == Counter(
        (doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in rows
    )


def test_keeps_one_row_per_component(spark, as_if_huge, capsys):
    text, other_text = prose(1, 50), prose(2, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text.upper()),
        (None, text),
        (9, other_text),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, [*rows, (None, "alone")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    deduped_df.explain("formatted")
    text_shuffles = re.findall(
        r"Exchange\nInput.*digest#.*first#", capsys.readouterr().out
    )
    assert len(text_shuffles) == 1
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(3, text), (9, other_text), (5, None), (None, "alone")]
    assert count_rows(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_keeps_unrelated_texts_with_same_doc_id(spark):
    rows = [(1, prose(1, 50)), (1, prose(2, 50))]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [*rows, (2, rows[0][1]), (3, rows[1][1])])
    )
    assert count_rows(deduped_df, "doc_id", "text") == Counter(rows)
