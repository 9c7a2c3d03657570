"""Corpus preprocessing pipeline: toxicity filtering, near and substring deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve their input columns, including any extra ones. Null text is treated as
empty, rows with the same id and text count as one document, and empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow import files
from dimflow.llm import bpe, decontamination, repeats, simhash, toxicity
from dimflow.llm.corpus import read_corpus_table
from dimflow.scratch import scratch_scope, shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TOKENIZER_BATCH_BYTES = "4m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster. All texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents made up entirely of them, and recompute `n_chars`."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `decoded_sha256` (the hash of the decoded bytes) for each row.

    Token ids and decoded bytes are several times larger than the input text, so this lowers the session's Arrow
    batch size. The setting must still be in effect when the result is evaluated; `run` restores it afterwards.
    """
    spark.conf.set(BATCH_BYTES_SETTING, TOKENIZER_BATCH_BYTES)
    encoded = bpe.encode(docs, bpe.ByteBpe.from_rank_file(), with_decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet.

    Outputs are published atomically to `<location>/<stage name>`. A later run with the same `location` reuses
    existing outputs and resumes from there, so use one location per input. Without a `location`, outputs go to
    the shared folder and are deleted when the application exits.
    """
    location = location or files.TempFolder(spark, shared_folder(spark)).path
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{location}/{name}"
        if not files.exists(spark, output_path):
            staging_path = files.make_staging_path(location)
            with scratch_scope(), ExitStack() as cleanup:
                cleanup.callback(
                    spark.conf.set,
                    BATCH_BYTES_SETTING,
                    spark.conf.get(BATCH_BYTES_SETTING),
                )
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            if not files.publish(spark, staging_path, output_path):
                raise OSError(f"Could not publish {staging_path} as {output_path}")
        docs = spark.read.parquet(output_path)
    return docs
