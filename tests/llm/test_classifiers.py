"""Tests for the quality, language and toxicity classifiers on held-out texts and edge cases."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import count_rows, session_settings
from tillbook.llm import dictionaries, language, quality, toxicity
from tillbook.llm.bit_filter import BitFilter
from tillbook.llm.learning import (
    get_consistent_labels,
    bottom_k_sample,
    sample_per_label,
    sigmoid,
)

SYLLABLES = {
    "aa": "ta ne ri so lu mi ka do",
    "bb": "sch ung ei ch ver tz ö",
    "cc": "да не ко ли ст ра",
}
# Synthetic insults.
INSULTS = ["grobnik", "zwazzle", "quorfish", "blixter"]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS, 1_000), (1_004, "x"), (None, "x")]
EDGE_CASE_LABELS = [
    (1_000, None),
    (None, 1),
    (1_001, 1),
    (1_001, 0),
    (1_002, 7),
    (5_555, 1),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(2)


def scores_by_id(scored_df, input_rows):
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(input_rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    return {row.doc_id: row.score for row in scored_rows}


def test_drops_conflicting_and_invalid_labels(spark):
    labels = create_labels_df(spark, [*EDGE_CASE_LABELS, (1, 0), (1, 0)])
    assert set(count_rows(get_consistent_labels(labels))) == {(1, 0), (5_555, 1)}


def test_stratified_sample_respects_limit_and_keeps_all_rare_label_rows(spark):
    df = spark.range(3_000).selectExpr("id", "IF(id < 4, 'rare', 'hot') AS label")
    sample = sample_per_label(df, F.xxhash64("id"), {"rare": 4, "hot": 2_996}, 50)
    assert count_rows(sample, "label") == {("rare",): 4, ("hot",): 50}


@pytest.mark.parametrize("count, limit", [(0, 5), (3, 5), (5_000, 1), (5_000, 50)])
def test_bottom_k_sample_matches_full_sort(spark, count, limit):
    df = spark.range(0, count, 1, 20)
    sort_key = F.xxhash64("id")
    assert bottom_k_sample(df, sort_key, count, limit).collect() == df.orderBy(
        sort_key
    ).head(limit)


def make_junk_text(seed):
    words = prose(seed, 60).split()
    variants = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[3]} " * 60,
    ]
    return variants[seed // 4 % 4]


@pytest.fixture(scope="module")
def graded_rows():
    return [
        (n, prose(n, 20 + n % 90) if n % 4 else make_junk_text(n)) for n in range(240)
    ]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 3)) * [1, 5, 0.2]
    true_weights = np.array([1.0, -0.3, 4.0])
    first, second = rng.integers(0, 500, (2, 20_000))
    wins = rng.random(20_000) < sigmoid(
        (features[first] - features[second]) @ true_weights
    )
    pairs = np.where(wins, first, second), np.where(wins, second, first)
    assert quality.fit_bradley_terry(features, *pairs) == pytest.approx(
        true_weights, rel=0.1
    )


def test_quality_separates_held_out_junk_from_prose(spark, graded_rows):
    rows = [*graded_rows, *EDGE_CASE_ROWS, (2_000, prose(1, 300) + " buy$$$" * 50_000)]
    labels = create_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(160)] + EDGE_CASE_LABELS
    )
    scores = scores_by_id(
        quality.quality_scores(documents(spark, rows), labels, 0.3), rows
    )
    assert np.mean([(scores[n] >= 0.3) == (n % 4 > 0) for n in range(160, 240)]) >= 0.97
    assert scores[2_000] < 0.3
    assert scores[1_000] == scores[1_001] and scores[None] == scores[1_004]


def test_strengths_match_reference_fit_on_all_pairs(spark, graded_rows):
    # With a single negative example, each positive example is paired with it four times.
    label_rows = [(0, 0), *((n, 1) for n in range(40) if n % 4)]
    features = np.array(
        quality.text_features([text.encode() for _, text in graded_rows]), float
    )
    std = np.maximum(features[[n for n, _ in label_rows]].std(axis=0), 0.01)
    feature_diffs = (features[[n for n, _ in label_rows[1:]]] - features[0]) / std
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(20_000):
        weights += 1e-3 * (
            4 * sigmoid(-feature_diffs @ weights) @ feature_diffs - weights
        )
    scored_df = quality.quality_scores(
        documents(spark, graded_rows), create_labels_df(spark, label_rows)
    )
    strengths = [row.strength for row in scored_df.orderBy("doc_id").collect()]
    assert strengths == pytest.approx(features / std @ weights, abs=1e-2)


def test_quality_threshold_matches_drop_share_quantile(spark, graded_rows):
    labels = create_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(160)])
    scored_df = quality.quality_scores(
        documents(spark, graded_rows), labels, drop_share=0.6
    )
    assert scored_df.filter("score < 0.5").count() == 144


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_all_texts_when_label_classes_are_missing(spark, rows):
    docs = documents(spark, rows)
    labels = create_labels_df(spark, [(1_004, 0)])
    assert set(scores_by_id(quality.quality_scores(docs, labels), rows).values()) <= {0}
    assert set(
        scores_by_id(quality.quality_scores(docs, labels.limit(0)), rows).values()
    ) <= {0.5}
    scored_df = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    assert all(score < 0.5 for score in scores_by_id(scored_df, rows).values())


def insulting(seed, words):
    rng = random.Random(seed)
    word_list = prose(seed, words).split()
    for insult in rng.sample(INSULTS, 2):
        word_list.insert(rng.randrange(words), insult)
    return " ".join(word_list)


def test_toxicity_detects_held_out_insults_even_at_end_of_long_text(spark):
    rows = [(n, (prose if n % 5 else insulting)(n, 10 + n % 200)) for n in range(400)]
    long_text = prose(1, 60_000)
    rows += [
        *EDGE_CASE_ROWS,
        (2_000, long_text),
        (2_001, f"{long_text} GROBNIK, zwazzle!"),
    ]
    docs = documents(spark, rows)
    labels = create_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)] + EDGE_CASE_LABELS
    )
    model = toxicity.fit_toxicity(docs, labels, sample_rows=150)
    scores = scores_by_id(toxicity.toxicity_scores(docs, model), rows)
    assert {doc_id for doc_id in scores if scores[doc_id] >= 0.5} == {
        *range(0, 400, 5),
        2_001,
    }
    assert set(model.dictionaries.toxic.decode().split()) == set(INSULTS)


def test_detects_toxic_phrase_made_of_non_toxic_words(spark):
    # Synthetic phrase used only for this test.
    phrase = ["crawl", "under", "stones"]

    def make_text(seed):
        rng = random.Random(seed)
        words = prose(seed, 40).split()
        positions = (
            [rng.randrange(40)] * 3 if seed % 4 == 0 else rng.sample(range(0, 40, 2), 3)
        )
        for position, word in zip(positions, phrase):
            words[position] += f" {word}"
        return " ".join(words)

    docs = documents(spark, [(n, make_text(n)) for n in range(600)])
    model = toxicity.fit_toxicity(
        docs, create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    toxic_df = toxicity.toxicity_scores(docs.filter("doc_id >= 400"), model).filter(
        "score >= 0.5"
    )
    assert sorted(count_rows(toxic_df, "doc_id")) == [(n,) for n in range(400, 600, 4)]


def test_windowed_passage_search_matches_full_text_search():
    toxic = b" grobnik  crawl under stones  zwazzle "
    scorer = dictionaries.CompressionScorer(
        dictionaries.CompressionDictionaries(toxic, b"", window_words=8)
    )
    for seed in range(40):
        words = dictionaries.plain_words(prose(seed, seed).encode())
        words[seed // 2 : seed // 2] = b"crawl under stones grobnik".split()
        words.append(b"zwazzle")
        passages = list(scorer.passages(words))
        assert passages == scorer._divided(words, 0, len(words))
        assert (
            b" ".join(passage for _, passage in passages)
            == b"crawl under stones grobnik zwazzle"
        )


def test_dictionaries_respect_size_limit_and_are_not_inflated_by_near_duplicates():
    toxic = [insulting(n, 30).encode() for n in range(60)]
    non_toxic = [prose(n, 100).encode() for n in range(100, 400)]
    size_limited = dictionaries.train_dictionaries(
        toxic, non_toxic, 8, dictionary_bytes=20
    )
    assert len(size_limited.toxic.split()) == 2 and set(
        size_limited.toxic.decode().split()
    ) < set(INSULTS)
    near_duplicates = [f"{prose(7, 200)} {n}".encode() for n in range(40)]
    with_duplicates = dictionaries.train_dictionaries(
        toxic + near_duplicates, non_toxic, 8, 1 << 16
    )
    assert len(with_duplicates.toxic) - len(with_duplicates.ordinary) < 250


def test_toxicity_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, "x" * [10, 100, 10, 999][n % 4]) for n in range(200)])
    labels = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    sample = toxicity._sample_per_label(
        docs, labels, {0: 100, 1: 100}, rows=30, size=550
    )
    assert count_rows(sample, "label") == {(0,): 30, (1,): 5}


def fit_on_repeated_insults(spark, label):
    """Fit a toxicity model, assigning `label` to texts that repeat one insult four times."""
    rows = [(n, (prose if n % 5 else insulting)(n, 10 + n % 200)) for n in range(300)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)]
    for n in range(300, 324):
        repeats = 4 if n % 3 else 1
        rows.append((n, prose(n, 80) + f" {INSULTS[n % 4]}" * repeats))
        label_rows.append((n, label if repeats > 1 else 0))
    rows += [(n, prose(n, 200)) for n in range(400, 1_000)]
    label_rows += [(n, 0) for n in range(400, 1_000)]
    return toxicity.fit_toxicity(
        documents(spark, rows), create_labels_df(spark, label_rows)
    )


@pytest.fixture(scope="module")
def repeat_model(spark):
    return fit_on_repeated_insults(spark, label=1)


def test_toxicity_score_increases_with_each_repeated_insult(repeat_model):
    texts = [(prose(7, 80) + " grobnik" * repeats).encode() for repeats in (1, 2, 3, 4)]
    score_1x, score_2x, score_3x, score_4x = repeat_model.scores(texts)
    assert score_1x < score_2x < score_3x < score_4x
    assert score_1x < 0.5 <= score_4x


def test_detects_dense_toxic_passage_when_its_words_appeared_earlier(repeat_model):
    sparse_text = " ".join(
        f"{insult} {prose(n, 5_000)}" for n, insult in enumerate(INSULTS)
    )
    dense_text = " ".join([sparse_text, *INSULTS])
    sparse_score, dense_score = repeat_model.scores(
        [sparse_text.encode(), dense_text.encode()]
    )
    assert sparse_score < 0.5 <= dense_score


def test_repeats_are_downweighted_when_present_in_non_toxic_texts(spark, repeat_model):
    texts = [(prose(7, 80) + " grobnik" * 4).encode()]
    assert (
        fit_on_repeated_insults(spark, label=0).scores(texts)[0]
        < 0.5
        <= repeat_model.scores(texts)[0]
    )


@pytest.mark.parametrize("weight", [0.1, 0.5, 1.0])
def test_max_span_evidence_matches_brute_force(weight):
    rng = random.Random(0)
    grades = {b"a": 0, b"b": 0, b"c": 1, b"d": 2, b"e": 2, b"f": 3}
    evidence = np.array([-0.7, -1.5, 1.0, 3.0])

    def score_span(span):
        log_odds = [evidence[grades[word]] for word in span]
        return sum(
            x * weight if x > 0 and span[n] in span[:n] else x
            for n, x in enumerate(log_odds)
        )

    for size in [*range(25)] * 4:
        words = rng.choices(list(grades), k=size)
        spans = (
            words[start:end] for end in range(size + 1) for start in range(end + 1)
        )
        hits = [(i, word, grades[word]) for i, word in enumerate(words) if grades[word]]
        actual = toxicity._max_span_evidence(
            toxicity._Graded.of(words, hits), evidence, weight
        )
        assert actual == pytest.approx(max(map(score_span, spans)))


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, prose(n, 4 + n * 3, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    rows += [(1, None, "aa"), (2, "123", "dd"), (3, "qqq xxx", None), rows[0]]
    return language.fit_languages(
        documents(spark, rows, ", lang string"), sample_rows=40
    )


def test_fits_multiple_centroids_for_languages_with_alphabetic_text(language_model):
    assert set(language_model.languages) == set(SYLLABLES)
    assert len(language_model.languages) > len(SYLLABLES)


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    examples = [
        (prose(n, 12, SYLLABLES[lang]), lang) for lang in ("aa", "bb") for n in range(4)
    ]
    rows = [(n, *example) for n, example in enumerate(examples + examples[:1] * 20_000)]
    model = language.fit_languages(documents(spark, rows, ", lang string"))
    assert model.languages == ["aa"] * 4 + ["bb"] * 4
    predictions_df = language.identify_languages(
        documents(spark, rows[:8], ", lang string"), model
    )
    assert count_rows(predictions_df, "lang_pred", "rejected") == {
        ("aa", False): 4,
        ("bb", False): 4,
    }


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, language_model):
    known = [(lang, words) for lang in SYLLABLES for words in (3, 10, 100, 30_000)]
    rows = [
        (n, prose(999 + n, words, SYLLABLES[lang]))
        for n, (lang, words) in enumerate(known)
    ]
    rows += [
        (100, prose(1, 80, "wy qy ph gh by ox ja ee")),
        (101, "これは日本語の文章です" * 9),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    predictions_df = language.identify_languages(docs, language_model)
    scores_by_id(predictions_df, rows + EDGE_CASE_ROWS)
    predictions = {
        row.doc_id: (row.lang_pred, row.rejected) for row in predictions_df.collect()
    }
    assert [predictions[n] for n in range(len(known))] == [
        (lang, False) for lang, _ in known
    ]
    assert all(predictions[n][0] in SYLLABLES and predictions[n][1] for n in (100, 101))
    assert {predictions[n] for n in range(1_000, 1_004)} == {("und", True)}

    accepted_df = language.drop_rejected(docs, language_model)
    assert accepted_df.dtypes == docs.dtypes
    assert count_rows(accepted_df, "doc_id") == count_rows(
        predictions_df.filter("NOT rejected"), "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_predicts_undetermined_without_language_labels(spark, rows):
    docs = documents(spark, rows, ", lang string")
    predictions_df = language.identify_languages(docs, language.fit_languages(docs))
    assert [row.lang_pred for row in predictions_df.collect()] == ["und"] * len(rows)


def test_cosine_similarity_matches_unhashed_tfidf_and_breaks_ties_by_name(spark):
    train_rows = [("tane riso", "bb"), ("Tane, riso!", "aa"), ("да не ко", "cc")]
    query_texts = ["ta ne tane", "не да", "riso да да"]

    def count_ngrams(text):
        padded = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def vectorize(text):
        doc_freq = Counter(
            gram for train_text, _ in train_rows for gram in count_ngrams(train_text)
        )
        idf = {
            gram: 1 + np.log((1 + len(train_rows)) / (1 + doc_freq[gram]))
            for gram in count_ngrams(text)
        }
        weights = {
            gram: (1 + np.log(count)) * idf[gram]
            for gram, count in count_ngrams(text).items()
        }
        return {
            gram: weights[gram] / np.linalg.norm(list(weights.values()))
            for gram in weights
        }

    def predict_language(text):
        similarities = {
            lang: sum(
                weight * vectorize(train_text).get(gram, 0)
                for gram, weight in vectorize(text).items()
            )
            for train_text, lang in train_rows
        }
        return max(sorted(similarities), key=similarities.get), pytest.approx(
            max(similarities.values()), abs=0.01
        )

    model = language.fit_languages(
        documents(spark, [(0, *row) for row in train_rows], ", lang string")
    )
    predictions_df = language.identify_languages(
        documents(spark, list(enumerate(query_texts))), model
    )
    assert [row[1:3] for row in sorted(predictions_df.collect())] == list(
        map(predict_language, query_texts)
    )


def test_supports_more_than_1000_languages(spark):
    rows = [
        (n, chr(0x4E00 + 2 * n) + chr(0x4E01 + 2 * n), f"l{n}") for n in range(1_001)
    ]
    docs = documents(spark, rows, ", lang string")
    predictions_df = language.identify_languages(docs, language.fit_languages(docs))
    assert set(count_rows(predictions_df, "doc_id", "lang_pred")) == {
        (n, lang) for n, _, lang in rows
    }


def test_centroids_are_independent_of_arrow_batch_size(spark):
    docs = documents(
        spark, [(n, prose(n, 40), "ab"[n % 2]) for n in range(30)], ", lang string"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        small_batch_model = language.fit_languages(docs)
    assert np.array_equal(
        small_batch_model.centroids, language.fit_languages(docs).centroids
    )


def test_fit_and_classify_matches_separate_fit_and_predict(spark, monkeypatch):
    langs = [*SYLLABLES] * 30
    rows = [(n, prose(n, 4 + n, SYLLABLES[lang]), lang) for n, lang in enumerate(langs)]
    rows += [
        (100, "これは日本語の文章です" * 9, "ja"),
        (2, "wy qy ph gh " * 20, None),
        rows[0],
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    colliding_columns = dict.fromkeys(
        ["row", "is_suspect", "digest", "label", "score"], F.lit(1)
    )
    docs = documents(spark, rows, ", lang string").withColumns(colliding_columns)
    train_filter = F.col("doc_id") % 4 != 0
    model = language.fit_languages(docs.filter(train_filter))
    classified = language.fit_and_classify_corpus(docs, train_filter)
    for tolerance in (0.5, 1.0):
        predictions_df = language.identify_languages(docs, model, tolerance)
        assert count_rows(classified.identified(tolerance)) == count_rows(
            predictions_df
        )

    expected = count_rows(language.drop_rejected(docs, model))
    assert count_rows(classified.kept()) == expected
    assert count_rows(classified.kept().filter("doc_id IN (0, 2, 100)"), "doc_id") == {
        (0,): 2,
        (2,): 1,
    }
    monkeypatch.setattr(BitFilter, "of", lambda _: BitFilter(np.array([-1])))
    assert count_rows(classified.kept()) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, "text", None), (2, None, "aa")]], ids=["empty", "nulls"]
)
def test_rejects_all_documents_without_training_data(spark, rows):
    classified = language.fit_and_classify_corpus(
        documents(spark, rows, ", lang string"), F.lit(True)
    )
    assert count_rows(classified.identified()) == {
        (row[0], "und", 0.0, True): 1 for row in rows
    }
    assert classified.kept().isEmpty()
