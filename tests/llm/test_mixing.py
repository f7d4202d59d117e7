"""Tests that mixing targets respect source weights and caps, and knapsack selection is optimal."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import LARGE_SCALE_CONF, count_rows, session_settings
from tillbook.llm import mixing
from tillbook.llm.queries import mixing_plan


def create_sized_docs(spark, rows):
    doc_rows = [
        (doc_id, None if size is None else "w " * size, source)
        for doc_id, size, source in rows
    ]
    return documents(spark, doc_rows, ", source string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), max_size=5), st.floats(0, 1)
)
def test_fit_budget_matches_brute_force_optimum(histogram, fraction):
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    budget = int(fraction * (lengths @ counts))
    selected_counts = mixing.fit_budget(lengths, counts, budget, knapsack_size=1_000)
    subsets = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3_001)
    counts = 10**10 // lengths**2
    budget = int(lengths @ counts) // 3
    selected_counts = mixing.fit_budget(lengths, counts, budget, knapsack_size=65_536)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.03)


def test_capped_source_excess_is_redistributed_by_weight(spark):
    # Sources B, a and null split 150 words with weights 3:1:2. B is capped at 20, then null at 60.
    rows = [(1, 10, "B"), (2, 30, None), (3, None, None), (4, 0, "a")]
    rows += [(5, 4, "a"), (6, 6, "a"), (7, 9, "a"), (8, 41, "a")]
    plan = mixing_plan(create_sized_docs(spark, rows))
    assert count_rows(plan, "doc_id", "source_size", "target", "taken") == Counter(
        [
            (1, 10, 20.0, 20),
            (2, 30, 60.0, 60),
            (3, 30, 60.0, 0),
            (4, 60, 70.0, 0),
            (5, 60, 70.0, 8),
            (6, 60, 70.0, 12),
            (7, 60, 70.0, 9),
            (8, 60, 70.0, 41),
        ]
    )


def test_meets_targets_with_skewed_lengths_and_duplicates_regardless_of_partitioning(
    spark,
):
    rng = random.Random(2)
    rows = [(doc_id, rng.randint(1, 60), rng.choice("abc")) for doc_id in range(200)]
    rows += [(1_000 + doc_id, 7, "b") for doc_id in range(150)] + [(5_000, 3, "b")] * 90
    rows += [(None, 5, "b"), (6_000, 3_000, "c")]
    docs = create_sized_docs(spark, rows)
    plan = mixing_plan(docs)
    with session_settings(spark, LARGE_SCALE_CONF):
        assert count_rows(mixing_plan(docs.repartition(5))) == count_rows(plan)
    for source, target, selected_size in (
        plan.groupBy("source", "target").sum("taken").collect()
    ):
        sizes = [size for _, size, row_source in rows if row_source == source]
        subset_sums = {target // sum(sizes) * sum(sizes)}
        for size in sizes:
            subset_sums |= {total + size for total in subset_sums}
        assert abs(selected_size - target) == min(
            abs(total - target) for total in subset_sums
        )

    mixed_df = mixing.apply_mix(docs, plan)
    expected = Counter()
    for row in plan.collect():
        assert row.copies <= 2
        expected[(row.doc_id,)] += row.copies
    assert mixed_df.dtypes == docs.dtypes
    assert count_rows(mixed_df, "doc_id") == +expected


def test_selection_depends_on_seed_and_excludes_unweighted_sources(spark):
    sizes = mixing.measure_documents(
        create_sized_docs(
            spark, [(doc_id, 5, "ab"[doc_id % 2]) for doc_id in range(80)]
        )
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("c", 1.0)], "source string, weight double"
    )
    plans = (mixing.mix_sources(sizes, weights, 0.25, seed=seed) for seed in (1, 2))
    first, second = (
        count_rows(plan.filter("copies > 0"), "doc_id", "source") for plan in plans
    )
    assert first != second
    assert [source for _, source in first] == ["a"] * 20


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, 0, "a")]])
def test_selects_nothing_when_corpus_has_no_words(spark, rows):
    plan = mixing_plan(create_sized_docs(spark, rows))
    assert count_rows(plan, "target", "taken") == Counter([(0.0, 0)] * len(rows))


def test_word_count_handles_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a",
        "a ",
        "\na  b\t \rc\x0b",
        "a\xa0b\x1c",
        "é \n" * 500_000,
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    sizes = mixing.measure_documents(documents(spark, rows, ", source string"))
    expected = [(n, len((text or "").encode().split())) for n, text in enumerate(texts)]
    assert sorted(count_rows(sizes, "doc_id", "size")) == expected
