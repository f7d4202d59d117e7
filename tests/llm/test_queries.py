"""Tests for the corpus queries and pipeline on the sample tables."""

import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substrings import brute_force_substring_dedup
from tests.support import count_rows
from tillbook.llm import queries
from tillbook.llm.reference_sql import EXACT_NEIGHBOURS, FILTER_INTERACTIONS
from tillbook.llm.tokens import tokenizer_file
from tillbook.llm.toxicity import fit_toxicity
from tillbook.sources.scratch import materialise


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_neighbours, EXACT_NEIGHBOURS),
        (queries.filter_interactions, FILTER_INTERACTIONS),
    ],
    ids=["exact neighbours", "filter interactions"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "labels"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        expected = conn.sql(sql).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.types, count_rows(actual)) == (
        expected.schema.types,
        count_rows(expected),
    )


def test_approximate_neighbours_meet_recall_target(spark, data_dir):
    vectors_by_id = read_column_by_id(data_dir, "embeddings", "embedding")
    ids = np.array(list(vectors_by_id))
    vectors = np.array(list(vectors_by_id.values()))
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 20 == 0]
        for vec_id in ids[
            np.argsort(
                np.where(ids == query_id, -9, vectors @ vectors_by_id[query_id])
            )[-20:]
        ]
    }
    actual = count_rows(
        queries.approximate_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert actual.total() == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_dedup_digests_and_fingerprints_match_reference(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    texts = read_column_by_id(data_dir, "documents", "text")
    deduped_df = queries.repeated_passages(spark, data_dir).drop("spans")
    assert set(count_rows(deduped_df)) == {
        (*fields, sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_substring_dedup(texts.items(), 20)
    }
    fingerprints = count_rows(
        queries.near_duplicate_classes(spark, data_dir), "doc_id", "fingerprint"
    )
    assert set(fingerprints) == {
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query, table, truth, guess, folds, fold",
    [
        (queries.quality_ranking, "labels", "quality", "predicted", 5, 0),
        (queries.toxic_documents, "labels", "toxic", "predicted", 5, 0),
        (queries.document_languages, "documents", "lang", "lang_pred", 3, 1),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, truth, guess, folds, fold):
    labels = read_column_by_id(data_dir, table, truth)
    rows = query(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(data_dir, "documents", "lang")
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row[guess] == labels[row.doc_id] for row in eval_rows]) >= 0.95


def test_detects_toxic_passage_after_long_benign_prefix(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs_df, labels_df.filter("doc_id % 5 != 0"))
    texts = read_column_by_id(data_dir, "documents", "text")
    held_out = ([], [])
    for doc_id, label in sorted(read_column_by_id(data_dir, "labels", "toxic").items()):
        if doc_id % 5 == 0:
            held_out[label].append(texts[doc_id].encode())
    benign_prefix = b" ".join(held_out[0][:40])
    benign_score, *toxic_scores = model.scores(
        [benign_prefix + b" " + suffix for suffix in [b"", *held_out[1]]]
    )
    assert benign_score < 0.5 and np.mean(np.array(toxic_scores) >= 0.5) >= 0.8


def test_packed_piece_checksums_match_token_ids(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.VOCABULARY)))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in read_column_by_id(data_dir, "documents", "text").items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(row.length for row in pieces) == sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32 == crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )


def test_surrogates_replace_emails_and_card_numbers_with_few_false_positives(
    spark, data_dir
):
    texts = read_column_by_id(data_dir, "documents", "text")
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\d{16}")
    rows = queries.surrogate_texts(spark, data_dir).collect()
    original_pii = set(pii_pattern.findall(" ".join(texts.values())))
    assert (
        len(set(pii_pattern.findall(" ".join(row.text for row in rows))) - original_pii)
        == len(original_pii)
        > 0
    )
    assert all((row.n_replaced > 0) == (row.text != texts[row.doc_id]) for row in rows)
    assert (
        np.mean([any("name" in span.kind for span in row.surrogates) for row in rows])
        <= 0.005
    )


def test_language_filter_keeps_texts_and_warns_without_labels(spark, caplog):
    rows = [
        (n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS[:4], prose(1, 50)])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, rows, ", lang string"), ""
    )
    assert (
        count_rows(filtered_df, "doc_id") == {(4,): 1}
        and "no document has a lang" in caplog.text
    )


def test_each_pipeline_stage_transforms_its_input(spark):
    rows = [(n, prose(n, 40 + n), "aa", "abc"[n % 3]) for n in range(60)]
    # The email address is synthetic.
    rows += [
        (60, f"{prose(60, 90)} jo@example.com", "aa", "a"),
        (61, "これは日本語" * 20, None, "a"),
    ]
    rows += [
        (62, rows[0][1].upper(), "aa", "b"),
        rows[1],
        (63, prose(63, 3_000), None, None),
    ]
    rows += [(n, text, "aa", "a") for n, text in enumerate(EDGE_CASE_TEXTS[:4], 70)]
    extra_schema = ", lang string, source string, n_chars long"
    docs_df = documents(spark, [(*row, 0) for row in rows], extra_schema)
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialise(stage(spark, outputs[-1], "unused"), name))
    _, filtered_df, deduped_df, masked_df, mixed_df, packed_df = outputs

    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    assert {
        doc_id
        for (doc_id,) in count_rows(docs_df, "doc_id")
        - count_rows(filtered_df, "doc_id")
    } == {61, 70, 71, 72, 73}
    assert count_rows(filtered_df, "doc_id") - count_rows(deduped_df, "doc_id") == {
        (62,): 1,
        (1,): 1,
    }
    changed = count_rows(deduped_df, "doc_id", "text") - count_rows(
        masked_df, "doc_id", "text"
    )
    assert [doc_id for doc_id, _ in changed] == [60]
    assert (
        set(count_rows(mixed_df)) <= set(count_rows(masked_df))
        and max(count_rows(mixed_df, "doc_id").values()) == 2
    )
    assert count_rows(packed_df.filter("piece = 0"), "doc_id") == count_rows(
        mixed_df, "doc_id"
    )


def test_pipeline_handles_empty_table(spark, data_dir, tmp_path):
    schema = pq.read_schema(f"{data_dir}/documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
