import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow import Warehouse
from dimflow.analytics import forecast, segments
from dimflow.plans import insights
from dimflow.sources.inputs import read_table
from dimflow.tables import FACTS, FORECAST_ERRORS, SEGMENTS
from tests.samples import INT_MAX
from tests.support import make_df, collect_sorted_rows, session_settings


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_forecast_beats_naive_baseline_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    forecasts = insights.forecast_arrivals(spark, sample_dir, location=str(tmp_path))
    (metrics,) = Warehouse(spark, str(tmp_path)).store[FORECAST_ERRORS].collect()
    assert (
        metrics.n_countries > 500
        and metrics.model_error < 0.8 * metrics.last_total_error
    )

    facts = read_table(spark, sample_dir, FACTS).repartition(5)
    perturbed_facts = facts.withColumn(
        "air", F.when(F.col("year") == metrics.year, 7).otherwise(F.col("air"))
    )
    columns = ("country_id", "predicted_total")
    assert np.allclose(
        collect_sorted_rows(forecast.forecast_latest_year(perturbed_facts), *columns),
        collect_sorted_rows(forecasts, *columns),
    )


def test_forecast_falls_back_to_recent_median_without_training_data(spark):
    series = {
        1: [5, INT_MAX, 7, 1],
        2: [0, 0, 0, 9],
        3: [None, 4, 4, 4],
        4: [4, 4, 4, None],
    }
    rows = [
        (key, 2000 + i, n, n)
        for key, values in series.items()
        for i, n in enumerate(values)
        if n is not None
    ]
    forecasts = forecast.forecast_latest_year(make_df(spark, FACTS, rows))
    assert collect_sorted_rows(forecasts) == [
        (1, 2003, 2, 14, pytest.approx(14)),
        (2, 2003, 18, 0, 0.0),
    ]


def assert_compact_clusters(segmented_df):
    pdf = segmented_df.toPandas()
    points = pdf[list(segments.FEATURES)].to_numpy()
    points = points[:, np.ptp(points, axis=0) > 0]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert ((points - centroids[pdf.segment]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_segments_are_compact_and_independent_of_partitioning(
    spark, sample_dir, tmp_path
):
    segmented_df = insights.cluster_countries(spark, sample_dir, location=str(tmp_path))
    assert_compact_clusters(segmented_df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rerun_df = segments.segment_countries(
            read_table(spark, sample_dir, FACTS).repartition(7), 4
        )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(segmented_df)
    by_segment = segmented_df.toPandas().groupby("segment")
    expected = np.column_stack(
        [range(4), by_segment.size(), by_segment[list(segments.FEATURES)].mean()]
    )
    assert np.allclose(
        collect_sorted_rows(Warehouse(spark, str(tmp_path)).store[SEGMENTS]), expected
    )


def test_segmentation_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 2)
    monkeypatch.setattr(segments, "_seed", lambda cells, weights, k: cells[:k].copy())
    facts = make_df(
        spark,
        FACTS,
        [(key, 2000, round(1.05**key) + 100, 0) for key in range(100, 400)],
    )
    with pytest.raises(RuntimeError, match="still nearer another centre"):
        segments.segment_countries(facts, 4)


def test_extreme_outlier_does_not_cause_empty_segments(spark):
    rows = [(key, 2000, 100_000 + key, 0) for key in range(150)] + [
        (999, 2000, INT_MAX, 0)
    ]
    assert_compact_clusters(segments.segment_countries(make_df(spark, FACTS, rows), 4))


def test_segmentation_groups_identical_countries_and_excludes_zero_arrivals(spark):
    rows = [(1, 2000, 5, 5), (2, 2000, 5, 5), (3, 2000, 0, 0)]
    assert collect_sorted_rows(
        segments.segment_countries(make_df(spark, FACTS, rows), 4)
    ) == [(1, 0.5, 1.0, 0), (2, 0.5, 1.0, 0)]


def test_empty_input_returns_no_forecasts_or_segments(spark, empty_dir):
    assert collect_sorted_rows(insights.forecast_arrivals(spark, empty_dir)) == []
    assert collect_sorted_rows(insights.cluster_countries(spark, empty_dir)) == []
