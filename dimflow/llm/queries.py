"""Queries that run each corpus operator with production settings on a directory of `<table>.parquet` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import (
    bpe,
    decontamination,
    licenses,
    quality,
    repeats,
    simhash,
    toxicity,
    urls,
    warc,
)
from dimflow.llm.corpus import read_corpus_table
from dimflow.scratch import new_location

URL_RULES = [
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
]
HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"


def warc_round_trip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `location` and read back each page's payload size, digest and record type."""
    location = location or new_location(spark, "warc")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), location)
    records = warc.read_records(spark, location)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, bpe.ByteBpe.from_rank_file(rank_file), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, duplicate byte and span counts, and a digest of its deduplicated text."""
    result = repeats.find_repeats(read_corpus_table(spark, data_dir, "documents"))
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third.

    Documents with a null id are never held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    )
    return toxicity.score(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result, and outlier result for its language and source."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license that each document declares, with the matching paragraphs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan(docs, licenses.train(docs)).select(
        "doc_id", "license", "families", "findings"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain most of a benchmark item, and report the matched item and its position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    classified = urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate component."""
    components = simhash.near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
