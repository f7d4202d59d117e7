"""Write DataFrames of numbered lines as text files, and read them back."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.files import HadoopFileSystem

_FOLDER_PREFIX = "file_name="


def write_documents(lines_df: DataFrame, out_dir: str) -> list[str]:
    """Write `line` in `line_no` order to one file per `file_name`, and return the paths.

    Files are written in parallel, each sorted and written by a single task. Staged files are then
    renamed into place, atomically replacing any existing file. Embedded line breaks are replaced
    with spaces to prevent record injection.
    """
    fs = HadoopFileSystem(lines_df.sparkSession, out_dir)
    staging_dir = f"{out_dir}/_staging-{uuid4().hex}"
    try:
        (
            lines_df.repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", F.translate("line", "\r\n", "  ").alias("line"))
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_name")
            .text(staging_dir, compression="none", lineSep="\n")
        )
        file_names = [
            entry.removeprefix(_FOLDER_PREFIX)
            for entry in sorted(fs.names(staging_dir))
            if entry.startswith(_FOLDER_PREFIX)
        ]
        for name in file_names:
            partition_dir = f"{staging_dir}/{_FOLDER_PREFIX}{name}"
            [part_file] = (
                entry for entry in fs.names(partition_dir) if entry.startswith("part-")
            )
            # Rename within staging first so the hidden checksum file is not moved to the output.
            fs.move_over(f"{partition_dir}/{part_file}", f"{partition_dir}/document")
            fs.move_over(f"{partition_dir}/document", f"{out_dir}/{name}")
        return [f"{out_dir}/{name}" for name in file_names]
    finally:
        fs.remove_own_folder(staging_dir)


def read_documents(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read the files in `directory` that match a glob pattern as (`file_name`, `line`) rows."""
    text_df = spark.read.text(directory, lineSep="\n", pathGlobFilter=pattern)
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))
