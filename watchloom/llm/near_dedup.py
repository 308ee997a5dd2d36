"""Near-duplicate detection and removal using weighted MinHash LSH over TF-IDF shingles.

Documents whose signatures match in a full band share a bucket. Two documents in a bucket are connected by an edge if
their weighted Jaccard similarity meets the threshold, and each connected component is a cluster. Every such edge is
accounted for without capping bucket sizes or generating all pairs:

1. Shingles unique to one document cannot match. A document with too much weight in them is a guaranteed singleton.
2. Documents with identical vectors are collapsed into one node.
3. Each node is compared with the centre of each of its buckets, which connects most clusters in linear time.
4. A bucket that still has multiple components is split into tiles of bounded size, in which nodes outside its largest
   component are compared with all other nodes. Only this step can take superlinear time.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchloom.llm.corpus import (
    Store,
    broadcast_lazy_singleton,
    row_key_columns,
    store,
    temporary_store,
)
from watchloom.llm.shards import Shards
from watchloom.llm.weighted_minhash import (
    ConsistentWeightedSampler,
    Shingles,
    SparseVectors,
    compute_scaled_idf,
)
from watchloom.operators.graph import connected_components
from watchloom.operators.groups import first_row_per_group
from watchloom.operators.joins import join_skewed, never_broadcast

_NODE_SCHEMA = """
    node STRING, slack DOUBLE, size BIGINT, buckets ARRAY<BIGINT>,
    vector STRUCT<features: BINARY, weights: BINARY, total: DOUBLE>"""
_EDGE_SCHEMA = "source STRING, target STRING"
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. The defaults give a false negative rate of 1 in 14,000 for pairs at the threshold.

    ``block_features`` is the approximate number of features on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    seed: int = 0
    block_features: int = 100_000

    @property
    def max_slack(self) -> float:
        """Upper bound on a matching pair's summed slack, where a node's slack is unshared weight / shared weight."""
        return 1 / self.threshold - 1 + _ROUNDING_TOLERANCE

    def links(self, similarities: np.ndarray) -> np.ndarray:
        return similarities >= self.threshold - _ROUNDING_TOLERANCE


def _compute_node_features(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the node columns (null for guaranteed singletons) for every row."""
    shards = Shards.of(docs)
    n_docs = shards.n_docs
    node_schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))
    get_sampler = broadcast_lazy_singleton(
        docs.sparkSession,
        ConsistentWeightedSampler,
        settings.bands,
        settings.rows,
        settings.seed,
    )

    def count_doc_frequencies(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = Shingles.of(shard["text"], settings.shingle_words)
        return shingles.hashes, np.bincount(shingles.codes)

    def build_node(
        features: np.ndarray,
        weights: np.ndarray,
        shared_weight: float,
        unshared_weight: float,
        unique_shingle: np.ndarray,
    ) -> dict:
        vector = {
            "features": features.tobytes(),
            "weights": weights.tobytes(),
            "total": shared_weight + unshared_weight,
        }
        # Include one unshared shingle, if any. No other document has it, so only identical vectors share a node id.
        digest = hashlib.sha256(
            vector["features"] + vector["weights"] + unique_shingle.tobytes()
        ).digest()[:16]
        if unshared_weight:
            # One unique feature with the total unshared weight is sampled as often as all unshared shingles combined.
            features = np.append(features, unique_shingle)
            weights = np.append(weights, unshared_weight)
        buckets = get_sampler().buckets(features, weights.astype(float))
        return dict(
            zip(
                node_schema.names,
                [
                    digest.hex(),
                    unshared_weight / shared_weight,
                    len(features),
                    buckets,
                    vector,
                ],
            )
        )

    def vectorize_shard(shard: pa.Table, doc_frequencies: np.ndarray) -> pa.Table:
        hashes, offsets, codes, counts = Shingles.of(
            shard["text"], settings.shingle_words
        )
        weights = (counts * compute_scaled_idf(doc_frequencies, n_docs)[codes]).astype(
            np.float32
        )
        is_shared = (doc_frequencies > 1)[codes]
        shared_weights = np.add.reduceat(weights * is_shared, offsets[:-1], dtype=float)
        unshared_weights = np.add.reduceat(
            weights * ~is_shared, offsets[:-1], dtype=float
        )
        nodes = [{}] * len(shard)
        for row in np.flatnonzero(
            unshared_weights <= settings.max_slack * shared_weights
        ):
            indices = np.arange(offsets[row], offsets[row + 1])
            shared_indices = indices[is_shared[indices]]
            unique_shingle = hashes[codes[indices[~is_shared[indices]][:1]]]
            nodes[row] = build_node(
                hashes[codes[shared_indices]],
                weights[shared_indices],
                shared_weights[row],
                unshared_weights[row],
                unique_shingle,
            )
        node_table = pa.Table.from_pylist(nodes, node_schema)
        return node_table.append_column("doc_id", shard["doc_id"]).append_column(
            "text_hash", shard["text_hash"]
        )

    return shards.map_with_totals(
        count_doc_frequencies,
        vectorize_shard,
        f"{_NODE_SCHEMA}, doc_id BIGINT, text_hash BIGINT",
    )


def _assign_bucket_centres(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, slack, size, centre)`` for non-centre bucket members. The centre has the lowest slack."""
    members = nodes.select(
        F.explode("buckets").alias("bucket"), "node", "slack", "size"
    )
    centre = F.min(F.struct("slack", "node"))["node"].alias("centre")
    centres = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"), centre)
        .filter("members > 1")
        .drop("members")
    )
    return join_skewed(members, never_broadcast(centres), ["bucket"]).filter(
        "node != centre"
    )


def _find_edges_to_centres(
    members: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets = SparseVectors.of(
                batch["source_vector"]
            ), SparseVectors.of(batch["target_vector"])
            similarities = [
                sources.similarities(row, targets, np.array([row]))[0]
                for row in range(len(batch))
            ]
            yield batch.select(["source", "target"]).filter(
                settings.links(np.array(similarities))
            )

    pairs = members.selectExpr("node AS source", "centre AS target").distinct()
    for side in ("source", "target"):
        pairs = pairs.join(
            never_broadcast(
                nodes.selectExpr(f"node AS {side}", f"vector AS {side}_vector")
            ),
            side,
        )
    return pairs.mapInArrow(verify_pairs, _EDGE_SCHEMA)


def _with_connected_component(
    df: DataFrame, edges: DataFrame, materialize: Store
) -> DataFrame:
    """Add a ``component`` column with the lowest node id in the connected component of each row's ``node``."""
    components = materialize(
        connected_components(edges.withColumn("scope", F.lit(0)), "scope").drop("scope")
    )
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_comparison_tiles(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Hash-partition members of multi-component buckets into blocks, and replicate each to its block's tiles.

    The first blocks contain the minority nodes, those outside the bucket's largest component. A tile ``(low, high)``
    pairs a minority block with itself or a later block.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"),
        F.min("slack").alias("slack"),
        F.bit_xor(F.xxhash64("node")).alias("checksum"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / settings.block_features).alias(
            "stray_blocks"
        ),
        F.ceil(F.max("size") / settings.block_features).alias("other_blocks"),
        F.min("slack").alias("least_slack"),
        F.bit_xor("checksum").alias("checksum"),
    )
    # A small cluster often produces identical buckets across bands, so deduplicate them to process each only once.
    bucket_stats = first_row_per_group(
        bucket_stats.filter("stray_blocks > 0"), ["largest", "checksum"], ["bucket"]
    )
    node_hash = F.xxhash64("node")
    is_minority = F.col("component") != F.col("largest")
    minority_blocks = F.col("stray_blocks")
    other_blocks = F.col("other_blocks")
    return (
        members.join(bucket_stats, "bucket")
        .filter(F.col("slack") + F.col("least_slack") <= settings.max_slack)
        .withColumn(
            "block",
            F.when(is_minority, F.pmod(node_hash, minority_blocks)).otherwise(
                minority_blocks + F.pmod(node_hash, other_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_minority, minority_blocks + other_blocks).otherwise(
                        minority_blocks
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "block", "node", "component", "slack")
    )


def _find_edges_in_tiles(
    tiles: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return enough edges to merge all components that are connected by a matching pair within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        vectors = SparseVectors.of(tile["vector"])
        slack = tile["slack"].to_numpy()
        block = tile["block"].to_numpy()
        components = tile["component"].combine_chunks().dictionary_encode()
        labels = components.indices.to_numpy().copy()
        is_target = block == tile["high"][0].as_py()
        sources, targets = [], []
        for row in np.flatnonzero(block == tile["low"][0].as_py()):
            is_target[row] = False
            candidates = np.flatnonzero(
                is_target
                & (labels != labels[row])
                & (slack + slack[row] <= settings.max_slack)
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        settings.links(vectors.similarities(row, vectors, candidates))
                    ]
                ]
            )
            sources += [labels[row]] * len(matched_labels)
            targets += list(matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[row]
        endpoints = [
            components.dictionary.take(pa.array(indices, pa.int32()))
            for indices in (sources, targets)
        ]
        return pa.table(endpoints, ["source", "target"])

    tiles_with_vectors = tiles.join(
        never_broadcast(nodes.select("node", "vector")), "node"
    )
    return tiles_with_vectors.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_edges, _EDGE_SCHEMA
    )


def _cluster_documents(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, text_hash, class_id, class_size, kept)`` for every row."""
    if not 0 < settings.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    with temporary_store(docs.sparkSession) as materialize:
        node_features = materialize(_compute_node_features(docs, settings))
        candidates = node_features.filter("node IS NOT NULL")
        nodes = materialize(
            first_row_per_group(candidates, ["node"], ["doc_id"]).drop(
                "doc_id", "text_hash"
            )
        )
        members = materialize(_assign_bucket_centres(nodes))
        edges = materialize(_find_edges_to_centres(members, nodes, settings))
        tiles = _build_comparison_tiles(
            materialize(_with_connected_component(members, edges, materialize)),
            settings,
        )
        edges = edges.union(
            materialize(_find_edges_in_tiles(tiles, nodes, settings).distinct())
        )

        sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
        clustered_docs = _with_connected_component(
            candidates.select("doc_id", "text_hash", "node"), edges, materialize
        )
        clusters = clustered_docs.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("class_size")
        )
        label_columns = [
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (sort_key == F.col("first")).alias("kept"),
        ]
        labelled_docs = join_skewed(clustered_docs, clusters, ["component"]).select(
            "doc_id", "text_hash", *label_columns
        )
        singletons = node_features.filter("node IS NULL").selectExpr(
            "doc_id", "text_hash", "doc_id", "1L", "true"
        )
        return store(labelled_docs.union(singletons))


def label_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` per row. A cluster's lowest id is kept and is its ``class_id``.

    Document frequencies are computed over the full text of all rows. Texts with no words, including nulls, form one
    cluster, and a text shorter than a shingle matches only texts with the same words. A null id is kept only if its
    cluster has no non-null id. Rows with the same id and text are all counted and get the same labels.
    """
    return _cluster_documents(docs, settings).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per cluster, the one kept by :func:`label_near_duplicates`, with all its columns."""
    kept_keys = (
        _cluster_documents(docs, settings)
        .filter("kept")
        .select(F.struct("doc_id", "text_hash").alias("identity"))
    )
    keyed_docs = docs.select(
        F.struct(*row_key_columns()).alias("identity"), F.struct("*").alias("row")
    )
    return first_row_per_group(
        keyed_docs.join(kept_keys, "identity", "left_semi"), ["identity"], ["identity"]
    ).select("row.*")
