"""Tests for the pipeline CLI: output, scratch cleanup and precondition checks."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, prose
from tests.support import session_settings
from tillbook.llm.queries import SURROGATE_KEY_SETTING
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import scratch_path, scratch_scope

SURROGATE_KEY_CONF = {SURROGATE_KEY_SETTING: "made up for the test"}


def test_main_writes_packed_output_and_cleans_up_scratch(spark, tmp_path, capsys):
    rows = [(n, prose(n % 30, 60), "aa", "web", 0) for n in range(40)]
    docs_df = documents(spark, rows, ", lang string, source string, n_chars long")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with session_settings(spark, SURROGATE_KEY_CONF), scratch_scope(spark):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
        scratch_dir = scratch_path(spark, "any").rpartition("/")[0]
        assert HadoopFileSystem(spark, scratch_dir).names(scratch_dir) == []
    assert spark.read.parquet(str(tmp_path / "packed")).count() == 45
    assert capsys.readouterr().out.splitlines() == [
        "language_id: 40 rows",
        "simhash_near_dedup: 30 rows",
        "pii: 30 rows",
        "source_mixing: 45 rows",
        "best_fit_packing: 45 rows",
    ]


@pytest.mark.parametrize(
    "settings, reason", [({}, "secret key"), (SURROGATE_KEY_CONF, "exists already")]
)
def test_main_fails_fast_on_missing_key_or_existing_output(
    spark, tmp_path, capsys, settings, reason
):
    with session_settings(spark, settings), pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), str(tmp_path)])
    assert reason in capsys.readouterr().err


def test_write_requires_secret_key(spark, tmp_path):
    with pytest.raises(ValueError, match="secret key"):
        corpus_pipeline.write(spark, str(tmp_path), str(tmp_path / "packed"))
