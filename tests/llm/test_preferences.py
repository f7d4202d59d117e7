"""Tests for quality scoring from pairwise preferences and from labels on heavily duplicated rows."""

import pytest

from tests.llm.corpus import documents, prose
from tests.llm.test_classifiers import (
    EDGE_CASE_ROWS,
    make_junk_text,
    create_labels_df,
    scores_by_id,
)
from tillbook.llm.quality import preference_scores, quality_scores

ROWS = [(n, prose(n, 20 + n % 90) if n % 4 else make_junk_text(n)) for n in range(160)]
INVALID_PAIRS = [(None, 1), (1, None), (2, 2), (5_555, 1)]


def create_preferences_df(spark, pairs):
    return spark.createDataFrame(pairs, "winner long, loser long").coalesce(2)


def failed(scored_df):
    return {row.doc_id for row in scored_df.filter("score < 0.5").collect()}


def test_majority_preferences_generalise_to_unlabelled_documents(spark):
    pairs = [
        (junk_id + offset, junk_id)
        for junk_id in range(0, 80, 4)
        for offset in (1, 2, 3)
    ]
    reversed_pairs = [(loser, winner) for winner, loser in pairs]
    preferences_df = create_preferences_df(
        spark, [*pairs * 9, *reversed_pairs, *INVALID_PAIRS]
    )
    scored_df = preference_scores(
        documents(spark, ROWS), preferences_df, drop_share=0.25
    )
    assert failed(scored_df) == set(range(0, 160, 4))


@pytest.mark.parametrize("rows, pairs", [(EDGE_CASE_ROWS, INVALID_PAIRS), ([], [])])
def test_all_documents_pass_without_valid_pairs(spark, rows, pairs):
    scored_df = preference_scores(
        documents(spark, rows), create_preferences_df(spark, pairs), 0.25, 0.3
    )
    assert set(scores_by_id(scored_df, rows).values()) <= {0.3}


def test_duplicate_rows_do_not_dominate_training_sample(spark):
    labels_df = create_labels_df(spark, [(n, int(n % 4 > 0)) for n, _ in ROWS])
    scored_df = quality_scores(documents(spark, ROWS * 60), labels_df, sample_rows=60)
    assert failed(scored_df) == set(range(0, 160, 4))
