"""Model training and scoring jobs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.functions.columns import all_not_null
from watchloom.functions.hashing import uniform_draw, assign_weighted_class
from watchloom.functions.numbers import is_finite
from watchloom.functions.times import FIVE_MINUTES, HOUR
from watchloom.models import (
    classifiers,
    clustering,
    density,
    forests,
    seasonal,
    spectral,
)
from watchloom.models.forests import IsolationForest
from watchloom.models.grids import packed_series
from watchloom.operators import feedback
from watchloom.operators.cleaning import APM_MEASURES, clean_apm_samples
from watchloom.operators.series import bucket_means
from watchloom.session import materialize
from watchloom.settings import DEFAULTS, Settings
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table, read_tables
from watchloom.sources.versions import VersionStore

HOLDOUT_FRACTION = 0.25


def _load_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_means(read_table(spark, data_dir, "metric_samples"), FIVE_MINUTES)


def publish_forest(
    model: IsolationForest, features: Sequence[str], versions: VersionStore
) -> int:
    """Publish a fitted isolation forest as a new model version and return the version number."""
    version = versions.next()
    model.save(versions.out.spark, versions.path(version, "model"))
    versions.publish(
        version,
        {
            "features": features,
            "trees": forests.TREES,
            "tree_sample": forests.TREE_SAMPLE,
        },
    )
    return version


def seasonal_residual_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each series into trend, hourly seasonality and residual, and flag residual outliers."""
    period = HOUR // FIVE_MINUTES
    return seasonal.residual_outliers(
        _load_bucket_means(spark, data_dir),
        FIVE_MINUTES,
        period,
        settings.detection.fence_factor,
    )


def spectral_residual_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous buckets in each series using spectral residual saliency."""
    return spectral.flag_salient_buckets(
        _load_bucket_means(spark, data_dir), FIVE_MINUTES
    )


def neural_temporal_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    normal_per_planted: int | None = None,
) -> DataFrame:
    """Train and save a neural network on the series' saliency maps, then score every bucket.

    Training uses all buckets by default. ``normal_per_planted`` caps the normal buckets per injected anomaly.
    """
    buckets = materialize(_load_bucket_means(spark, data_dir).drop("points"))
    series = materialize(packed_series(buckets, FIVE_MINUTES))
    network = spectral.train_network(series, FIVE_MINUTES, normal_per_planted)
    if network is not None:
        versions = VersionStore(OutputFolder(spark, out_dir), "models/saliency_network")
        version = versions.next()
        network.save(versions.path(version, "model"))
        versions.publish(version, {"layers": network.getLayers()})
    return spectral.score_with_network(series, FIVE_MINUTES, network)


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a single isolation forest, save it for later inference, and score all APM samples."""
    samples = clean_apm_samples(read_table(spark, data_dir, "apm_samples"), "service")
    model = IsolationForest.fit(samples, "sample_id", APM_MEASURES)
    publish_forest(
        model,
        APM_MEASURES,
        VersionStore(OutputFolder(spark, out_dir), "models/isolation_forest"),
    )
    return samples.select(
        "sample_id", "service", model.score(*APM_MEASURES).alias("score")
    )


def random_cut_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score APM samples against their service's baseline, using one random cut forest per service."""
    samples = clean_apm_samples(read_table(spark, data_dir, "apm_samples"), "service")
    return forests.score_per_group(samples, "service", "sample_id", APM_MEASURES)


def cluster_incidents_by_pattern(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster similar incidents and label each cluster with its most frequently confirmed root cause."""
    tickets, reviews = read_tables(
        spark, data_dir, "incident_tickets", "operator_feedback"
    )
    return clustering.with_top_confirmed_cause(
        clustering.cluster_tickets(tickets, clusters), reviews
    )


def density_cluster_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius: float = 6.0,
    min_points: int = 4,
) -> DataFrame:
    """Run DBSCAN on each service's CPU and memory anomalies to separate dense clusters from noise."""
    is_anomaly = (
        all_not_null("service")
        & is_finite("cpu", "memory")
        & feedback.exceeds_static_limit(settings.detection.limits)
    )
    anomalies = read_table(spark, data_dir, "apm_samples").filter(is_anomaly)
    points = anomalies.selectExpr(
        "service AS scope", "sample_id AS id", "cpu AS x", "memory AS y"
    ).distinct()
    clustered = density.dbscan(points, radius, min_points)
    return clustered.selectExpr(
        "id AS sample_id", "scope AS service", "role", "cluster_id"
    )


def false_positive_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a false positive classifier on operator feedback, save the model, and score all tickets."""
    tickets, reviews, catalog = read_tables(
        spark, data_dir, "incident_tickets", "operator_feedback", "service_catalog"
    )
    features = feedback.with_latest_review(
        classifiers.extract_ticket_features(tickets, catalog),
        reviews,
        "is_false_positive",
    )
    is_holdout = uniform_draw("incident_id") < HOLDOUT_FRACTION
    features = materialize(
        features.withColumnRenamed("is_false_positive", "label").withColumn(
            "held_out", is_holdout
        )
    )
    labelled = features.filter(all_not_null("label"))
    model, best_params = classifiers.train_false_alarm_model(
        labelled.filter("NOT held_out")
    )
    scored = materialize(
        classifiers.with_probability(features, model, "probability").drop("traits")
    )

    versions = VersionStore(OutputFolder(spark, out_dir), "models/false_alarms")
    version = versions.next()
    holdout = scored.filter("held_out AND label IS NOT NULL")
    model.save(versions.path(version, "model"))
    metrics = {
        "held_out_tickets": holdout.count(),
        "held_out_auc": classifiers.area_under_roc(holdout, "probability", "label"),
    }
    versions.publish(version, best_params | metrics)
    return scored


def retrain_and_release_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the anomaly classifier, save a new version, and promote it if it beats static thresholds on test F1."""
    labelled = read_table(spark, data_dir, "apm_samples").filter(
        all_not_null("trace_id", "is_anomaly")
    )
    samples = clean_apm_samples(labelled, "trace_id", "is_anomaly")
    samples = materialize(
        samples.withColumn(
            "split", assign_weighted_class(uniform_draw("trace_id"), feedback.SPLITS)
        )
    )
    train = samples.filter("split = 'train'")
    validation = samples.filter("split = 'validation'")
    model, best_params = classifiers.train_anomaly_classifier(train, validation)

    versions = VersionStore(OutputFolder(spark, out_dir), "models/anomaly_classifier")
    version = versions.next()
    model.save(versions.path(version, "model"))
    scored = materialize(
        classifiers.with_probability(
            samples, PipelineModel.load(versions.path(version, "model")), "score"
        ).select(
            "sample_id",
            "split",
            "is_anomaly",
            feedback.exceeds_static_limit(settings.detection.limits).alias(
                "old_flagged"
            ),
            "score",
            (F.col("score") > best_params["cutoff"]).alias("flagged"),
        )
    )

    def compute_test_metrics(prediction_col: str) -> dict[str, float]:
        counts = scored.filter("split = 'test'").agg(
            *feedback.confusion_counts(prediction_col, "is_anomaly")
        )
        return (
            counts.withColumns(
                {**feedback.classification_rates(), "f1": feedback.f1_score()}
            )
            .first()
            .asDict()
        )

    model_metrics = compute_test_metrics("flagged")
    baseline_metrics = compute_test_metrics("old_flagged")
    promoted = model_metrics["f1"] > baseline_metrics["f1"]
    versions.publish(
        version,
        best_params
        | {
            "test": model_metrics,
            "static_limits_test": baseline_metrics,
            "promoted": promoted,
        },
    )
    return scored.withColumn("promoted", F.lit(promoted))
