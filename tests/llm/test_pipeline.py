"""The corpus, "toxic" word and benchmark in these tests are synthetic."""

from hashlib import sha256

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from dimflow.llm import bpe
from tests.llm.support import (
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)


def write_corpus(spark, corpus_dir, docs, labels, items):
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in docs]
    docs = table(
        spark,
        docs,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_all_stages_and_preserves_schema_between_them(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(-1, 60)
    item_text = generate_text("item", 12)
    long_text = generate_text("long", 30_000)
    clean_docs = [
        (doc_id, generate_text(f"clean {doc_id}", 40)) for doc_id in range(100)
    ]
    toxic_docs = [
        (doc_id, f"{generate_text(doc_id, 40)} blorf") for doc_id in range(100, 140)
    ]
    unchanged_docs = [
        *clean_docs,
        (200, long_text),
        (202, f"<{passage}>"),
        (205, None),
        (None, generate_text("unnumbered", 40)),
    ]
    docs = [
        *unchanged_docs,
        *toxic_docs,
        clean_docs[0],
        (201, f"{long_text} again"),
        (203, f"[{passage}]{'-' * 9} {generate_text('own', 40)}"),
    ]
    docs += [(204, f"{generate_text('leak', 30)} {item_text}"), (206, "")]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(135)]

    input_schemas = []

    def with_schema_capture(stage):
        def wrapper(spark, docs, sf_dir):
            input_schemas.append(docs.dtypes)
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_schema_capture(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels, [(1, item_text)])
    )
    decoded_rows = (
        bpe.decode(encoded_df, bpe.ByteBpe.from_rank_file())
        .select("doc_id", "decoded")
        .collect()
    )
    expected = [*unchanged_docs, (203, f"[]{'-' * 9} {generate_text('own', 40)}")]
    assert to_multiset(decoded_rows) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in expected
    )
    assert input_schemas == input_schemas[:1] * 5


def test_final_stage_tokens_decode_to_original_text(spark, tmp_path, monkeypatch):
    docs = list(
        enumerate(
            [generate_text(0, 500), " \N{EARTH GLOBE EUROPE-AFRICA}\r\n\t\0", "", None]
        )
    )
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    digests_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [], [])
    ).select("doc_id", "decoded_sha256")
    assert dict(digests_df.collect()) == {
        doc_id: sha256((text or "").encode()).hexdigest() for doc_id, text in docs
    }
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [(doc_id, generate_text(doc_id, 5)) for doc_id in range(6)],
        [],
        [],
    )
    started_stages = []

    def run_with_filters(**conditions):
        def make_filter_stage(name):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(name)) for name in conditions],
        )
        return corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/stages")

    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters(
            even="doc_id % 2 = 0", positive="assert_true(doc_id < 4, 'stopped') IS NULL"
        )
    resumed_df = run_with_filters(even="doc_id % 2 = 0", positive="doc_id > 0")
    assert sorted(row.doc_id for row in resumed_df.collect()) == [2, 4]
    assert started_stages == ["even", "positive", "positive"]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
