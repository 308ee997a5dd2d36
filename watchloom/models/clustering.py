"""K-means clustering of incident embeddings to find recurring patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.vectors import is_usable, unit_vector
from watchloom.models.training import fit_in_parallel, with_deterministic_order
from watchloom.operators.feedback import get_mode_by_key, with_latest_review
from watchloom.operators.joins import broadcast_if_small, join_skewed
from watchloom.session import materialize


def cluster_tickets(
    tickets: DataFrame, num_clusters: int, restarts: int = 3
) -> DataFrame:
    """Return ``(incident_id, cluster_id)`` for tickets with a usable embedding. A cluster's id is its lowest incident id."""
    vectors = tickets.filter(is_usable("embedding")).select(
        "incident_id", unit_vector("embedding").alias("vector")
    )
    features = array_to_vector("vector").alias("features")
    weighted_vectors = materialize(
        with_deterministic_order(vectors.groupBy("vector").count(), "vector").select(
            features, "count"
        )
    )
    if weighted_vectors.count() <= num_clusters:
        assignments = vectors.withColumnRenamed("vector", "prediction")
    else:
        models = fit_in_parallel(
            [
                (
                    KMeans(k=num_clusters, weightCol="count", tol=0.005, seed=n),
                    weighted_vectors,
                )
                for n in range(restarts)
            ]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = materialize(
            best_model.transform(vectors.select("incident_id", features)).drop(
                "features"
            )
        )
    cluster_ids = assignments.groupBy("prediction").agg(
        F.min("incident_id").alias("cluster_id")
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(cluster_ids), "prediction").drop("prediction")


def with_top_confirmed_cause(clustered: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add the most frequent confirmed reason in each ticket's cluster, and its share of the confirmed reasons."""
    confirmed = with_latest_review(
        clustered, feedback, "is_false_positive", "reason"
    ).filter("NOT is_false_positive")
    causes = get_mode_by_key(confirmed, "cluster_id", "reason").toDF(
        "cluster_id", "known_cause", "cause_share"
    )
    return join_skewed(clustered, broadcast_if_small(causes), ["cluster_id"], "left")
