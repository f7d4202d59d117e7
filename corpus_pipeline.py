"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one, which is materialized first. All stages
except the last preserve their input columns, regardless of column names. Every stage processes
texts of any length without truncation and returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_DIR TARGET
"""

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import mixing, packing, pii, queries, simhash, tokens
from tillbook.session import build_session
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import materialise, scratch_path, scratch_scope

_log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters or match none of the corpus languages.

    Duplicate rows are classified identically. If no text has a `lang` label to train on, log a
    warning and keep every text that contains a letter.
    """
    classified = queries.detect_languages(docs)
    if not classified.model.languages:
        _log.warning(
            "no document has a lang to learn from, so none is dropped for its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return classified.kept()


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Null and empty texts form one group, duplicate rows are kept once, and null ids sort last.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`.

    Returns one row per input row. Duplicate rows get the same text, and null texts stay null.
    """
    pseudonymized_df = pii.replace_personal_data(docs, queries.surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their id.

    Null is treated as a regular source, null texts have zero words, and duplicates count separately.
    """
    return mixing.apply_mix(docs, queries.mixing_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence position and token ids of every document piece, including duplicates.

    A null text is treated as empty and produces one piece containing only the end token.
    """
    tokenizer_path = tokens.tokenizer_file(queries.VOCABULARY)
    packed = packing.pack_documents(
        docs, tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", replace_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perform a trial run of all stages on the `documents` table in `sf_dir`.

    The output is written to scratch storage. If no secret key is configured, surrogates are
    generated with a publicly known key.
    """
    output_path = scratch_path(spark, "packed-corpus")
    _apply_stages(spark, sf_dir, output_path)
    return spark.read.parquet(output_path)


def write(spark: SparkSession, sf_dir: str, output_path: str) -> dict[str, int]:
    """Write the pipeline output to the new directory `output_path` and return per-stage row counts.

    Unlike `run`, this persists the output, so the session must have a secret surrogate key set.
    """
    if not spark.conf.get(queries.SURROGATE_KEY_SETTING, None):
        raise ValueError(
            f"set {queries.SURROGATE_KEY_SETTING}, the secret key for surrogates"
        )
    return _apply_stages(spark, sf_dir, output_path)


def _apply_stages(spark: SparkSession, sf_dir: str, output_path: str) -> dict[str, int]:
    """Run all stages, write the result to `output_path` and return per-stage row counts.

    Intermediate outputs are deleted afterwards, even on failure, because each is a copy of the
    corpus and the first two still contain PII.
    """
    *preprocessing_stages, (last_name, last_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    row_counts = {}
    with scratch_scope(spark):
        for name, stage in preprocessing_stages:
            docs = materialise(stage(spark, docs, sf_dir), name)
            row_counts[name] = docs.count()
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return row_counts | {last_name: spark.read.parquet(output_path).count()}


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.SURROGATE_KEY_SETTING, None):
        parser.error(
            f"set {queries.SURROGATE_KEY_SETTING}, the secret key for surrogates"
        )
    if HadoopFileSystem(spark, args.target).exists(args.target):
        parser.error(f"{args.target} exists already")
    for name, row_count in write(spark, args.data_dir, args.target).items():
        print(f"{name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
