"""Approximate nearest neighbour search using an inverted file (IVF) index (Sivic and Zisserman, 2003).

K-means partitions the n documents into about sqrt(n) clusters. Each query runs an exact search within its nearest
clusters only. Only the centroids and cluster sizes are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.numbers import COMPARISON_DECIMALS
from watchloom.functions.vectors import unit_vector
from watchloom.models.training import with_deterministic_order
from watchloom.operators.search import find_nearest_neighbours
from watchloom.session import materialize

_KMEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 1 << 22


def _fit_centroids(documents: DataFrame, num_clusters: int) -> np.ndarray:
    features = with_deterministic_order(documents, "doc_id").select(
        array_to_vector(unit_vector("vector")).alias("features")
    )
    model = KMeans(
        k=max(num_clusters, 2), initMode="random", maxIter=_KMEANS_ITERATIONS, seed=0
    ).fit(materialize(features))
    # Round to remove floating-point noise caused by nondeterministic summation order.
    centroids = np.array(model.clusterCenters()).round(COMPARISON_DECIMALS)
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    """Return the IDs of the ``k`` clusters nearest to the ``vector`` column, nearest first."""
    k = min(k, len(centroids))

    def rank_clusters(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            matrix = np.stack(vectors.to_numpy()).astype(np.float64)
            for chunk in np.array_split(
                matrix, len(matrix) * len(centroids) // _SCORES_PER_BATCH + 1
            ):
                distances = -chunk @ centroids.T
                cluster_ids = distances.argpartition(k - 1)[:, :k]
                order = np.take_along_axis(distances, cluster_ids, 1).argsort(
                    kind="stable"
                )
                yield pd.Series(list(np.take_along_axis(cluster_ids, order, 1)))

    return F.pandas_udf(rank_clusters, "array<bigint>")("vector")


def _tune_probe_count(
    query_sample: DataFrame,
    indexed_docs: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of clusters to probe to reach the target ``recall`` on ``query_sample``."""
    required_probes = (
        find_nearest_neighbours(
            query_sample, indexed_docs.withColumn("scope", F.lit(0)), k
        )
        .join(indexed_docs.select("doc_id", "scope"), "doc_id")
        .join(
            query_sample.select(
                "query_id", _nearest_cells(centroids, len(centroids)).alias("cells")
            ),
            "query_id",
        )
        .agg(F.ceil(F.percentile(F.array_position("cells", F.col("scope")), recall)))
    )
    return required_probes.first()[0] or 1


def find_approximate_neighbours(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    probes: int | None = None,
    recall: float = 0.97,
    sample_size: int = 1000,
) -> DataFrame:
    """Like :func:`find_nearest_neighbours` without scopes, but search only each query's ``probes`` nearest clusters.

    All documents are indexed and all queries are processed. If ``probes`` is omitted, it is tuned to reach ``recall``
    relative to an exact search, measured on ``sample_size`` queries sampled by a hash of their ID.
    """
    queries, documents = (
        materialize(df.withColumn("scope", F.lit(0))) for df in (queries, documents)
    )
    if (num_documents := documents.count()) <= k:
        return find_nearest_neighbours(queries, documents, k)
    centroids = _fit_centroids(documents, math.isqrt(num_documents))
    indexed_docs = materialize(
        documents.withColumn("scope", _nearest_cells(centroids, 1)[0])
    )
    cluster_sizes = np.zeros(len(centroids), np.int64)
    for cluster_id, size in indexed_docs.groupBy("scope").count().collect():
        cluster_sizes[cluster_id] = size
    if probes is None:
        query_sample = materialize(
            queries.orderBy(F.xxhash64("query_id"), "query_id").limit(sample_size)
        )
        probes = _tune_probe_count(query_sample, indexed_docs, centroids, k, recall)
    # Probe enough clusters that even the smallest ones contain at least k documents in total.
    probes = max(probes, int(np.sort(cluster_sizes).cumsum().searchsorted(k)) + 1)
    return find_nearest_neighbours(
        materialize(
            queries.withColumn("scope", F.explode(_nearest_cells(centroids, probes)))
        ),
        indexed_docs,
        k,
    )
