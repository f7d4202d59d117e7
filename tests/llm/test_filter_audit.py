"""Tests for the filter audit against a per-document, brute-force run of every filter order."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import count_rows
from tillbook.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    compute_order_costs,
    text_filters,
)


def brute_force_audit(rows, good_ids):
    min_id_by_text = {}
    docs_by_part = {}
    expected = Counter()
    for doc_id, text, _ in rows:
        if doc_id is not None:
            min_id_by_text[text or ""] = min(
                doc_id, min_id_by_text.get(text or "", doc_id)
            )
    for doc_id, text, source in rows:
        text = text or ""
        words = text.encode().split()
        failure_flags = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": doc_id is not None and doc_id > min_id_by_text[text],
        }
        failed_filters = {name for name in failure_flags if failure_flags[name]}
        docs_by_part.setdefault(source or "", []).append(
            (failed_filters, doc_id in good_ids)
        )
    for part, docs in docs_by_part.items():
        step_metrics, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [
                    is_good
                    for failed_filters, is_good in remaining
                    if name in failed_filters
                ]
                remaining = [doc for doc in remaining if name not in doc[0]]
                already_removed = sum(
                    name in failed_filters for failed_filters, _ in docs
                ) - len(removed)
                exclusive_failures = sum(
                    failed_filters == {name} for failed_filters, _ in docs
                )
                step_metrics.append(
                    (
                        name,
                        (
                            order,
                            step,
                            len(remaining),
                            len(removed),
                            already_removed,
                            exclusive_failures,
                            sum(removed),
                        ),
                    )
                )
                shapley[name] += len(removed)
        expected.update(
            (part, *metrics, shapley[name], name) for name, metrics in step_metrics
        )
    return expected


def run_audit(spark, rows, labels=()):
    return audit_filters(
        documents(spark, rows, ", source string").withColumns(
            {"mask": F.lit(9), "part": F.lit(9)}
        ),
        dict(zip("ABCDE", text_filters())),
        F.col("source"),
        spark.createDataFrame(labels, "doc_id long, good boolean"),
    )


def test_audit_counts_match_brute_force(spark, as_if_huge):
    rng, texts = Random(0), [*EDGE_CASE_TEXTS, prose(0, 60_000)]
    for seed in range(120):
        text = prose(seed, rng.choice([20, 199, 200, 300]))
        text = rng.choice([text, text.lower(), text.upper()]) + rng.choice(
            ["", "", "|"]
        )
        texts.append(" ".join([text] * rng.choice([1, 1, 3])))
    texts += [*rng.choices(texts, k=60), *[texts[9]] * 100]
    rng.shuffle(texts)
    rows = [
        (n, text, rng.choice(["a", "a", "é", "", None])) for n, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (None, texts[1], "a"),
        (None, "only here", "b"),
        (999, "only here", "b"),
    ]
    labels = [(n, n % 3 == 0) for n in range(200)] + [
        (1, True),
        (2, None),
        (None, True),
    ]
    good_ids = {doc_id for doc_id, is_good in labels if is_good and doc_id is not None}
    assert count_rows(run_audit(spark, rows, labels)) == brute_force_audit(
        rows, good_ids
    )


def test_texts_exactly_at_threshold_pass(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = {
        "": " ".join(unique_words * 2),
        "A": " ".join((unique_words * 2)[:199]),
        "B": " ".join([*unique_words, *unique_words, "w0"]),
        "A, one capital in fifty": "X" + "\U0001f600" * 49,
        "AC": "X" + "\U0001f600" * 48,
    }
    rows = [(n, text, name) for n, (name, text) in enumerate(texts.items())]
    failures_df = run_audit(spark, rows).filter("step = 1 AND removed = 1")
    assert set(count_rows(failures_df, "part", "filter")) == {
        (name, filter_name) for name in texts for filter_name in name.split(",")[0]
    }


def test_audit_supports_custom_filters(spark):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (3, "bb"), (4, "BB"), (5, None), (6, None)]
    )
    filters = {"short": F.length("text") < 2, "copy": DuplicateFilter(F.lower("text"))}
    assert sorted(
        audit_filters(docs, filters, F.lit("all"), separator=">").collect()
    ) == [
        ("all", "copy>short", 1, 4, 2, 0, 1, 3, "copy"),
        ("all", "copy>short", 2, 3, 1, 1, 1, 3, "short"),
        ("all", "short>copy", 1, 4, 2, 0, 1, 3, "short"),
        ("all", "short>copy", 2, 3, 1, 1, 1, 3, "copy"),
    ]


def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(spark):
    plan = (
        run_audit(spark, [(1, "a", "b")])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_empty_input_returns_no_rows(spark):
    assert run_audit(spark, []).collect() == []


@pytest.mark.parametrize("count", [0, 7])
def test_rejects_out_of_range_filter_count(spark, count):
    with pytest.raises(ValueError, match="1 to 6 filters"):
        audit_filters(
            documents(spark, []), dict.fromkeys(range(count), F.lit(True)), F.lit("")
        )


def test_order_cost_sums_filter_costs_weighted_by_input_rows(spark):
    docs = spark.range(100).toDF("doc_id")
    doc_id = F.col("doc_id")
    filters = {"A": doc_id < 50, "B": doc_id % 10 > 0, "C": doc_id < 0}
    audit = audit_filters(docs, filters, part=doc_id % 3)
    assert compute_order_costs(audit, {"A": 1, "B": 2.5}).collect() == [
        *((order, 100 + 50 * 2.5) for order in ("ABC", "ACB", "CAB")),
        *((order, 100 * 2.5 + 10) for order in ("BAC", "BCA", "CBA")),
    ]
