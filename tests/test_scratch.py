"""Tests for checkpoint directory cleanup on process exit."""

import subprocess
import sys
from pathlib import Path

# Mock a local SparkSession so the subprocess does not have to start a JVM.
SCRIPT = """
import os, sys
from unittest.mock import Mock
from tillbook.sources.scratch import scratch_path

spark, folders = Mock(), [None]
spark.conf.get.return_value = sys.argv[1]
spark.sparkContext = Mock(
    master="local[2]", setCheckpointDir=folders.append, getCheckpointDir=lambda: folders[-1]
)
folder = scratch_path(spark, "label").rsplit("/", 2)[0]
assert os.path.isdir(folder)
print(folder)
"""


def get_scratch_dir(configured_dir: str) -> Path:
    command = [sys.executable, "-c", SCRIPT, configured_dir]
    return Path(
        subprocess.check_output(
            command, cwd=Path(__file__).parents[1], text=True
        ).strip()
    )


def test_local_session_temp_dir_is_removed_on_exit():
    assert not get_scratch_dir("").exists()


def test_configured_dir_is_preserved_on_exit(tmp_path):
    assert get_scratch_dir(str(tmp_path)) == tmp_path and tmp_path.is_dir()
