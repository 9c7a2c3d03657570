"""The "toxic" words in these tests are synthetic."""

import math
import zlib

import numpy as np
import pytest

from dimflow.llm import queries, toxicity
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts():
    """Return documents and labels. Toxic ones contain a mock slur or an ordered skip-gram of two harmless words."""
    suffixes = ["blorf", "zib {} quax", "quax {} zib", "zib {}", "quax {}", "{}"]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {suffixes[doc_id % 6].format(generate_text(-doc_id, 1))}",
        )
        for doc_id in range(1200)
    ]
    return docs, [(doc_id, int(doc_id % 6 < 2)) for doc_id, _ in docs]


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_texts()
    return toxicity.train(
        with_conflicting_columns(table(spark, docs)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_ftrl_matches_published_closed_form_update():
    alpha, beta, l1, l2 = 0.5, 1.0, 1.0, 0.1
    optimizer = toxicity.Ftrl(2, alpha, beta, l1, l2)
    z = 0.0
    n = 0.0
    weight = 0.0
    for gradient in [0.5, 0.4, 0.9, -0.2, -3.0, -2.0]:
        optimizer.update(0, optimizer.weights(0), gradient)
        z += gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / alpha * weight
        n += gradient**2
        weight = (
            0
            if abs(z) <= l1
            else -(z - math.copysign(l1, z)) / ((beta + math.sqrt(n)) / alpha + l2)
        )
        assert optimizer.weights(slice(None)).tolist() == pytest.approx(
            [weight, 0], abs=1e-6
        )


def test_learns_unigrams_and_skip_grams_and_scores_edge_case_rows(spark, model):
    toxic_docs = [
        (1, "BLORF!"),
        (1, "BLORF!"),
        (None, "“blorf”"),
        (2, "zib unseen quax"),
        (3, "ok " * 400_000 + "blorf"),
    ]
    clean_docs = [
        (4, None),
        (5, ""),
        (6, "quax unseen zib"),
        (7, generate_text(5000, 40)),
        (8, "zib"),
        (9, "unseen quax"),
    ]
    docs_df = with_conflicting_columns(table(spark, toxic_docs + clean_docs))
    scored_rows = toxicity.score(docs_df, model).collect()
    assert to_multiset(row[:2] for row in scored_rows if row.predicted) == to_multiset(
        toxic_docs
    )
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.7) for row in scored_rows
    )

    clean_df = toxicity.drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns and to_multiset(
        row[:2] for row in clean_df.collect()
    ) == to_multiset(clean_docs)
    assert len(model.weights) < 200


def test_training_is_invariant_to_row_order_duplicates_and_nulls(spark, model):
    docs, labels = make_labelled_texts()
    docs = table(
        spark, [*reversed(docs), *docs[:50], (None, "blorf"), (-1, "blorf")]
    ).repartition(5)
    retrained_model = toxicity.train(
        docs,
        table(spark, [*labels, (0, 0), (None, 0), (-1, None), (-2, 1)], LABELS_SCHEMA),
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.intercept == model.intercept
    )


def test_model_save_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "model.json"))
    docs_df = table(spark, make_labelled_texts()[0][:12])
    loaded_model = toxicity.ToxicityModel.load(spark, path)
    assert (
        toxicity.score(docs_df, loaded_model).collect()
        == toxicity.score(docs_df, model).collect()
    )


def test_document_with_null_id_is_scored_and_not_held_out(spark, tmp_path):
    table(spark, [(None, "blorf")]).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(None, 1)], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.toxicity_scores(spark, str(tmp_path)).collect() == [
        (None, False, 0.5, 0)
    ]


def test_downsampling_preserves_class_prior(spark):
    docs_df = table(spark, [(doc_id, "") for doc_id in range(400)])
    labels_df = table(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(400)], LABELS_SCHEMA
    )
    model = toxicity.train(
        docs_df, labels_df, toxicity.TrainingConfig(max_toxic=40, max_clean=40)
    )
    assert toxicity.score(docs_df, model).first().score == pytest.approx(0.1, abs=0.05)


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = toxicity.train(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert toxicity.score(table(spark, [(1, "blorf")]), model).collect() == [
        (1, "blorf", 0.5, 0)
    ]
    assert toxicity.score(table(spark, []), model).collect() == []


def test_separates_toxic_from_clean_in_held_out_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    rows = queries.toxicity_scores(spark, sf_dir).collect()
    labels = dict(read_sample_rows(sf_dir, "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    toxic_scores, clean_scores = (
        np.array([row.score for row in held_out if labels.get(row.doc_id) == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.7).mean() > 0.8 and (clean_scores >= 0.7).mean() < 0.005
