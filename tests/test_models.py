"""Tests for ML detectors using held-out accuracy, injected anomalies and brute-force reference implementations."""

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from tests.support import (
    REFERENCE_QUERIES,
    assert_same_rows,
    at,
    append_input_rows,
    read_input,
    run_sql,
    get_sample_data_dir,
)
from watchloom.models import spectral
from watchloom.models.classifiers import train_false_alarm_model, with_probability
from watchloom.plans.learning import jobs
from watchloom.plans.live.jobs import stream_model_scoring
from watchloom.plans.reporting.jobs import approx_latency_percentiles
from watchloom.session import MAX_GROUP_ROWS_KEY
from watchloom.sources.store import OutputFolder
from watchloom.sources.versions import VersionStore

PATTERN = np.array([0, 3, 5, 6, 5, 3, 0, -3, -5, -6, -5, -3.0])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_valid = scores.notna() & labels.notna()
    ranks = scores[is_valid].rank()
    is_positive = labels[is_valid].astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def write_series_table(folder: Path, **series: np.ndarray) -> str:
    """Write each service's values as metric samples at five-minute intervals. NaN marks a gap in the series."""
    points = [
        (service, step, value)
        for service, values in series.items()
        for step, value in enumerate(values)
    ]
    rows = [
        dict(
            event_id=event_id,
            ts=at(5 * step),
            service=service,
            metric_name="latency",
            value=value,
            received_at=at(),
        )
        for event_id, (service, step, value) in enumerate(points)
    ]
    return append_input_rows(folder, metric_samples=rows)


@pytest.mark.parametrize(
    "job",
    [jobs.isolation_forest_scores, jobs.random_cut_forest_scores, stream_model_scoring],
)
def test_forests_rank_anomalies_first(spark, job):
    labels = {
        row["sample_id"]: row["is_anomaly"]
        for row in read_input(get_sample_data_dir("sf0.01"), "apm_samples")
    }
    scores_pdf = to_pandas(job(spark, get_sample_data_dir("sf0.01")))
    assert (
        scores_pdf["sample_id"].is_unique
        and scores_pdf["score"].dropna().between(0, 1).all()
    )
    assert (
        compute_roc_auc(scores_pdf["score"], scores_pdf["sample_id"].map(labels)) > 0.95
    )


def test_isolation_scores_ignore_row_order_and_labels(
    spark, fleet, fleet_dir, tmp_path
):
    reversed_dir = append_input_rows(
        tmp_path,
        apm_samples=[
            row | {"is_anomaly": None} for row in reversed(fleet["apm_samples"])
        ],
    )
    assert_same_rows(
        jobs.isolation_forest_scores(spark, reversed_dir),
        jobs.isolation_forest_scores(spark, fleet_dir),
    )


def test_per_service_forest_is_independent_of_other_services_and_sharding(
    spark, fleet, fleet_dir, tmp_path
):
    sharded_session = spark.newSession()
    sharded_session.conf.set(MAX_GROUP_ROWS_KEY, 400)
    api_rows, db_rows = (
        [row for row in fleet["apm_samples"] if row["service"] == name]
        for name in ("api", "db")
    )
    subset_scores = (
        jobs.random_cut_forest_scores(
            sharded_session,
            append_input_rows(tmp_path, apm_samples=api_rows[::-1] + db_rows[:49]),
        )
        .toArrow()
        .to_pylist()
    )
    expected_df = jobs.random_cut_forest_scores(spark, fleet_dir).filter(
        "service = 'api' AND score > 0"
    )
    assert_same_rows(
        [row for row in subset_scores if row["service"] == "api"], expected_df
    )
    assert {row["score"] for row in subset_scores if row["service"] == "db"} == {None}


def test_false_alarm_model_uses_rare_features(spark):
    common_rows = [
        (f"t{n}", [f"common{(n + step) % 1200}" for step in range(6)], n % 2 == 0)
        for n in range(1200)
    ]
    rare_rows = [(f"r{n}", ["rare"], True) for n in range(4)]
    train_df = spark.createDataFrame(
        common_rows + rare_rows, ["incident_id", "traits", "label"]
    )
    model, _ = train_false_alarm_model(train_df, penalties=(0.01,), folds=1)
    test_df = spark.createDataFrame([(["rare"],), ([],)], "traits ARRAY<STRING>")
    rare_probability, baseline_probability = (
        row["p"] for row in with_probability(test_df, model, "p").collect()
    )
    assert rare_probability > baseline_probability + 0.02


def test_seasonal_outliers_flag_only_the_spike(spark, tmp_path):
    values = 50 + np.arange(72) + np.tile(PATTERN, 6)
    values[40], values[20:25] = 900, np.nan
    pdf = to_pandas(
        jobs.seasonal_residual_outliers(
            spark,
            write_series_table(
                tmp_path, spiked=values, flat=np.ones(36), short=np.ones(35)
            ),
        )
    )
    assert pdf["service"].value_counts().to_dict() == {"spiked": 67, "flat": 36}
    assert pdf[pdf["flagged"]]["bucket_start"].tolist() == [at(200)]
    assert (pdf["trend"] + pdf["seasonal"] + pdf["residual"]).tolist() == pytest.approx(
        pdf["value"].tolist()
    )


def test_saliency_matches_direct_fourier_transform(spark, tmp_path):
    values = np.random.default_rng(0).normal(10, 1, 50)
    values[30], values[8:12] = 60, np.nan
    saliency_pdf = to_pandas(
        jobs.spectral_residual_saliency(
            spark,
            write_series_table(
                tmp_path, noisy=values, flat=np.ones(50), short=values[:23]
            ),
        )
    )
    dft_matrix = np.exp(-2j * np.pi * np.outer(np.arange(50), np.arange(50)) / 50)
    spectrum = dft_matrix @ pd.Series(values).ffill().to_numpy()
    smoothed = np.array(
        [
            np.prod(np.abs(spectrum[[k - 1, k, (k + 1) % 50]]) + 1e-8) ** (1 / 3)
            for k in range(50)
        ]
    )
    assert saliency_pdf.sort_values("bucket_start")[
        "saliency"
    ].tolist() == pytest.approx(np.abs(dft_matrix.conj() @ (spectrum / smoothed)) / 50)
    assert saliency_pdf[saliency_pdf["flagged"]]["bucket_start"].tolist() == [at(150)]


def test_neural_detector_finds_unlabelled_spikes(spark, tmp_path):
    rng = np.random.default_rng(0)
    series = {
        f"s{n}": 50 + np.tile(PATTERN, 20) * rng.random() + rng.normal(0, 1, 240)
        for n in range(30)
    }
    for values in series.values():
        values[100] += rng.choice([-25, 25])
    scores_pdf = to_pandas(
        jobs.neural_temporal_detector(spark, write_series_table(tmp_path, **series))
    )
    is_spike = scores_pdf["bucket_start"] == at(500)
    assert (
        compute_roc_auc(scores_pdf["score"], is_spike) > 0.99
        and scores_pdf["flagged"][~is_spike].mean() < 0.01
    )


def test_neural_detector_matches_saved_model_without_shuffle_or_checkpointed_windows(
    spark, tmp_path, monkeypatch
):
    def spy_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    checkpointed_columns = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", spy_checkpoint)
    series = {f"s{n}": np.random.default_rng(n).normal(50, 1, 30 + n) for n in range(3)}
    scores_df = jobs.neural_temporal_detector(
        spark, write_series_table(tmp_path, **series), str(tmp_path / "out")
    )
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "features" not in checkpointed_columns
        and "Exchange" not in plan
        and "window" not in plan
    )
    (model_path,) = (tmp_path / "out/models/saliency_network").rglob("model")
    model = MultilayerPerceptronClassificationModel.load(str(model_path))
    windows = np.concatenate(
        [spectral.build_saliency_windows(values) for values in series.values()]
    )
    expected = [
        model.predictProbability(Vectors.dense(window))[1] for window in windows
    ]
    actual = to_pandas(scores_df).sort_values(["service", "bucket_start"])["score"]
    assert actual.tolist() == pytest.approx(expected, rel=0, abs=1e-9)


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark):
    def run_lloyd_step(labels: np.ndarray) -> tuple[float, np.ndarray]:
        ids = np.unique(labels)
        distances = np.array(
            [
                ((vectors - vectors[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in ids
            ]
        )
        return (
            distances[ids.searchsorted(labels), np.arange(len(labels))].sum(),
            ids[distances.argmin(axis=0)],
        )

    def compute_kmeans_inertia(seed: int) -> float:
        labels = (
            vectors @ np.random.default_rng(seed).permutation(vectors)[:8].T
        ).argmax(axis=1)
        for _ in range(30):
            inertia, labels = run_lloyd_step(labels)
        return inertia

    data_dir = get_sample_data_dir("sf0.01")
    clusters_pdf = to_pandas(jobs.cluster_incidents_by_pattern(spark, data_dir))
    embeddings = {
        row["incident_id"]: row["embedding"]
        for row in read_input(data_dir, "incident_tickets")
    }
    vectors = np.array(
        [
            embeddings[key] / np.linalg.norm(embeddings[key])
            for key in clusters_pdf["incident_id"]
        ]
    )
    inertia, nearest_clusters = run_lloyd_step(clusters_pdf["cluster_id"].to_numpy())
    assert (
        clusters_pdf["cluster_id"].nunique() == 8
        and (nearest_clusters == clusters_pdf["cluster_id"]).mean() >= 0.97
    )
    assert inertia <= 1.25 * min(map(compute_kmeans_inertia, range(10)))

    feedback = sorted(
        read_input(data_dir, "operator_feedback"),
        key=lambda row: (row["submitted_at"], row["feedback_id"]),
    )
    reasons = {
        row["incident_id"]: row["is_false_positive"] is False and row["reason"]
        for row in feedback
    }
    for cluster_id, members in clusters_pdf.groupby("cluster_id"):
        cause_counts = Counter(
            sorted(filter(None, map(reasons.get, members["incident_id"])))
        )
        cause, count = cause_counts.most_common(1)[0]
        assert cluster_id == members["incident_id"].min()
        assert set(zip(members["known_cause"], members["cause_share"])) == {
            (cause, count / cause_counts.total())
        }


def test_density_clusters_merge_iff_they_have_neighbouring_points(spark, tmp_path):
    rng, samples = np.random.default_rng(0), []
    for service in range(60):
        direction = np.exp(2j * np.pi * rng.random())
        distance = rng.uniform(7.9, 8.1)
        rings = np.exp(2j * np.pi * rng.random((2, 40))) + [
            [200 + 50j],
            [200 + 50j + distance * direction],
        ]
        samples += [
            {"service": str(service), "cpu": point.real, "memory": point.imag}
            for point in rings.ravel()
        ]
    data_dir = append_input_rows(
        tmp_path, apm_samples=[row | {"sample_id": n} for n, row in enumerate(samples)]
    )
    expected = run_sql(REFERENCE_QUERIES["density_cluster_anomalies"], data_dir)
    assert 70 < len(expected["cluster_id"].unique()) < 110
    assert_same_rows(jobs.density_cluster_anomalies(spark, data_dir), expected)


def test_few_distinct_embedding_directions_form_one_cluster_each(spark, tmp_path):
    vectors = {
        "a": [1.0] * 32,
        "b": [2.0] * 32,
        "c": [-1.0] * 32,
        "zero": [0.0] * 32,
        "short": [1.0],
        "none": None,
    }
    tickets = [
        {"incident_id": incident_id, "embedding": vector}
        for incident_id, vector in vectors.items()
    ]
    clusters_df = jobs.cluster_incidents_by_pattern(
        spark,
        append_input_rows(tmp_path, incident_tickets=tickets, operator_feedback=[]),
    )
    assert sorted(clusters_df.collect()) == [
        ("a", "a", None, None),
        ("b", "a", None, None),
        ("c", "c", None, None),
    ]


def test_retrained_detector_outperforms_static_thresholds_on_test_split(
    spark, tmp_path
):
    scores_pdf = to_pandas(
        jobs.retrain_and_release_detector(
            spark, get_sample_data_dir("sf0.1"), str(tmp_path)
        )
    )
    flag_rates = (
        scores_pdf[scores_pdf["split"] == "test"]
        .groupby("is_anomaly")["flagged"]
        .mean()
    )
    version_store = VersionStore(
        OutputFolder(spark, str(tmp_path)), "models/anomaly_classifier"
    )
    assert flag_rates[True] > 0.95 and flag_rates[False] < 0.05
    assert scores_pdf["promoted"].all() and version_store.current() == 1
    assert (
        scores_pdf["flagged"]
        == (scores_pdf["score"] > version_store.manifest(1)["cutoff"])
    ).all()


def test_approx_latency_percentiles_are_within_rank_error_bounds(spark):
    logs_pdf = run_sql(
        """SELECT DISTINCT log_id, ts::DATE AS day, service, latency_ms FROM app_logs
           WHERE ts IS NOT NULL AND service IS NOT NULL AND isfinite(latency_ms)""",
        get_sample_data_dir("sf0.1"),
    ).to_pandas()
    groups = dict(
        iter(
            pd.concat([logs_pdf, logs_pdf.assign(service="*")]).groupby(
                ["day", "service"]
            )["latency_ms"]
        )
    )
    for day, service, count, *estimates in approx_latency_percentiles(
        spark, get_sample_data_dir("sf0.1")
    ).collect():
        latencies = np.sort(groups.pop((day, service or "*")))
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = np.clip(
                [
                    np.floor((quantile - 0.002) * count),
                    np.ceil((quantile + 0.002) * count),
                ],
                1,
                count,
            )
            assert (
                latencies[int(ranks[0]) - 1] <= estimate <= latencies[int(ranks[1]) - 1]
            )
    assert not groups
