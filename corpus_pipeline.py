"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes ``(spark, docs, data_dir)``. Its output is materialized as Parquet and read back as the
next stage's ``docs``, so losing an executor recomputes at most one stage's tasks. All stages but the
last preserve their input columns, including extra ones, and empty input produces empty output. Every
stage processes very long texts in full, using up to about 30 times the text's size in memory.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from curarium import build_session, publish
from curarium.functions.sql import unique_column_name
from curarium.llm.decontamination import decontaminate
from curarium.llm.language_id import filter_by_language, train_language_model
from curarium.llm.near_duplicates import drop_near_duplicates
from curarium.llm.packing import tokenize_into_pieces, pack_pieces
from curarium.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from curarium.llm.secret_scan import redact_secrets
from curarium.llm.tokens import get_tokenizer_path
from curarium.runtime.scratch import materialize
from curarium.sources.tables import DataDir, read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches, unless the session already sets a size. This does not affect results.

    Each task holds several off-heap copies of a batch, and Spark's default allows batches of up to 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Train a language identifier on ``lang``, and drop texts with no letters or no majority language.

    Rows with a null ``lang`` are filtered the same way. If no row is labelled, only texts without letters are dropped.
    """
    _configure_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles, and keep the smallest id in each cluster.

    Duplicate rows are kept once. Rows with no id or no words are never clustered and are retained.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a ``benchmark`` item, or the whole of a shorter item.

    Rows with null text have no words to match and are retained.
    """
    _configure_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mask_live_secrets(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Redact credentials found in few sources, and update ``n_chars`` where the text changed. No rows are dropped."""
    original_hash_col = unique_column_name("_unmasked_hash", docs.columns)
    redacted_df = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    n_chars = when(
        xxhash64("text") != col(original_hash_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: DataDir
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and its position in a 2,048-token sequence.

    Null text is treated as empty and produces one piece containing only the end token id.
    """
    _configure_arrow_batch_size(spark)
    return pack_pieces(
        tokenize_into_pieces(
            docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: DataDir) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory, and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_folder, out_folder = sys.argv[1:]
    publish(
        run(build_session("corpus pipeline"), data_folder), out_folder, "packed_pieces"
    )
