"""Vector, keyword and hybrid search.

Queries are ``(scope, query_id, ...)`` and documents ``(scope, doc_id, ...)``; a query only searches its own scope.
Each scope is partitioned into tiles of bounded size. A task scores one tile with matrix products and emits only the
top k per query, so the cross product is never shuffled and a large scope is distributed across the whole cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from watchloom.functions.columns import coalesce_to_empty_array
from watchloom.functions.numbers import COMPARISON_DECIMALS, round_for_comparison
from watchloom.operators.groups import Groups, top_n_per_group
from watchloom.operators.joins import broadcast_if_small, join_skewed, with_key_in
from watchloom.session import materialize, max_group_rows

BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75
RRF_RANK_CONSTANT = 60

_QUERIES_PER_BATCH = 512
_RANKINGS = ("keyword", "vector")

TileKernel = Callable[[pd.DataFrame, pd.DataFrame], Iterator[pd.DataFrame]]


def _tile_size(rows: DataFrame) -> int:
    return max(16, max_group_rows(rows.sparkSession) // 64)


def over_tiles(
    queries: DataFrame,
    documents: DataFrame,
    kernel: TileKernel,
    columns: str,
    split_documents: bool = True,
) -> DataFrame:
    """Apply ``kernel`` to each batch of a tile's queries, together with the tile's documents sorted by id."""

    def count_shards(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("scope").agg(
            F.ceil(F.count("*") / _tile_size(rows)).alias(name)
        )

    def group_by_tile(rows: DataFrame, row: str, column: str) -> GroupedData:
        tiled = join_skewed(rows, grid, ["scope"]).selectExpr(
            *rows.columns, f"{row} AS _row", f"{column} AS _column"
        )
        # toDF assigns new attribute ids, which cogroup needs when both sides derive from the same table.
        return tiled.toDF(*tiled.columns).groupBy("scope", "_row", "_column")

    def score_tile(query_pdf: pd.DataFrame, doc_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or doc_pdf.empty:
            return pd.DataFrame()
        doc_pdf = doc_pdf.sort_values("doc_id", ignore_index=True)
        batches = (
            query_pdf.iloc[i : i + _QUERIES_PER_BATCH]
            for i in range(0, len(query_pdf), _QUERIES_PER_BATCH)
        )
        return pd.concat(
            [result for batch in batches for result in kernel(batch, doc_pdf)]
        )

    grid = broadcast_if_small(
        count_shards(queries, "_rows").join(
            count_shards(documents, "_columns"), "scope"
        )
    )
    if not split_documents:
        grid = grid.withColumn("_columns", F.lit(1).cast("long"))
    left = group_by_tile(
        queries,
        "pmod(xxhash64(query_id), _rows)",
        "explode(sequence(0L, _columns - 1))",
    )
    right = group_by_tile(
        documents,
        "explode(sequence(0L, _rows - 1))",
        "pmod(xxhash64(doc_id), _columns)",
    )
    query_type = dict(queries.dtypes)["query_id"]
    doc_type = dict(documents.dtypes)["doc_id"]
    return left.cogroup(right).applyInPandas(
        score_tile, f"query_id {query_type}, doc_id {doc_type}, {columns}"
    )


def _cosine_similarities(queries: pd.DataFrame, documents: pd.DataFrame) -> np.ndarray:
    """Return the cosine similarity of every query-document pair, or ``-inf`` where either vector is null."""

    def normalize(vectors: pd.Series) -> np.ndarray:
        matrix = np.stack(vectors.dropna().to_numpy()).astype(np.float64)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    scores = np.full((len(queries), len(documents)), -np.inf)
    query_mask = queries["vector"].notna().to_numpy()
    doc_mask = documents["vector"].notna().to_numpy()
    if query_mask.any() and doc_mask.any():
        scores[np.ix_(query_mask, doc_mask)] = (
            normalize(queries["vector"]) @ normalize(documents["vector"]).T
        )
    return scores


def compute_term_overlap(
    query_terms: pd.Series, doc_terms: pd.Series, weights: pd.Series | None = None
) -> np.ndarray:
    """For each pair of distinct-term lists, count the shared terms, or sum their document ``weights`` if given."""

    def build_postings(terms: pd.Series) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        flat = pd.Series(np.concatenate(terms.to_numpy()))
        return (
            np.repeat(np.arange(len(terms)), terms.map(len)),
            flat.groupby(flat).indices,
        )

    (query_idx, query_postings), (doc_idx, doc_postings) = build_postings(
        query_terms
    ), build_postings(doc_terms)
    term_weights = (
        np.ones(len(doc_idx)) if weights is None else np.concatenate(weights.to_numpy())
    )
    scores = np.zeros((len(query_terms), len(doc_terms)))
    for term in sorted(query_postings.keys() & doc_postings.keys()):
        scores[query_idx[query_postings[term]]] += np.bincount(
            doc_idx[doc_postings[term]],
            term_weights[doc_postings[term]],
            len(doc_terms),
        )
    return scores


def _keyword_scores(queries: pd.DataFrame, documents: pd.DataFrame) -> np.ndarray:
    """Return the summed weights of each pair's shared terms, or ``-inf`` where there are none."""
    scores = compute_term_overlap(
        queries["terms"], documents["terms"], documents["weights"]
    )
    return np.where(scores > 0, scores, -np.inf)


def top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` finite scores, breaking ties by lowest column."""
    scores = scores.round(COMPARISON_DECIMALS)
    kth = max(scores.shape[1] - count, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & np.isfinite(threshold)
    remaining_slots = count - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def build_scored_pairs(
    queries: pd.DataFrame,
    documents: pd.DataFrame,
    indices: tuple,
    **matrices: np.ndarray,
) -> pd.DataFrame:
    ids = {
        "query_id": queries["query_id"].to_numpy()[indices[0]],
        "doc_id": documents["doc_id"].to_numpy()[indices[1]],
    }
    return pd.DataFrame(
        ids | {name: matrix[indices] for name, matrix in matrices.items()}
    )


def find_nearest_neighbours(
    queries: DataFrame, documents: DataFrame, count: int
) -> DataFrame:
    """Return ``(query_id, doc_id, similarity, rank)`` from an exact k-NN search by cosine similarity of ``vector``."""

    def top_k_in_tile(
        query_pdf: pd.DataFrame, doc_pdf: pd.DataFrame
    ) -> Iterator[pd.DataFrame]:
        similarities = _cosine_similarities(query_pdf, doc_pdf)
        yield build_scored_pairs(
            query_pdf,
            doc_pdf,
            top_k_indices(similarities, count),
            similarity=similarities,
        )

    candidates = over_tiles(queries, documents, top_k_in_tile, "similarity DOUBLE")
    candidates = candidates.withColumn("similarity", round_for_comparison("similarity"))
    return top_n_per_group(
        candidates, ["query_id"], [F.desc("similarity"), "doc_id"], count
    )


def bm25_weights(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(doc_id, terms, weights)``: each document's BM25 weights for the terms that appear in any query.

    ``documents`` must be the whole corpus, and its ``terms`` must list every occurrence of a term.
    """
    doc_count, mean_length = (
        documents.agg(stat).scalar() for stat in (F.count("*"), F.avg(F.size("terms")))
    )
    query_terms = queries.selectExpr("explode(terms) AS term")
    term_frequencies = (
        documents.selectExpr(
            "doc_id", "size(terms) AS length", "explode(terms) AS term"
        )
        .transform(with_key_in, query_terms, "term")
        .groupBy("doc_id", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_frequencies = term_frequencies.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((doc_count - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = BM25_SATURATION * (
        1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * F.col("length") / mean_length
    )
    weight = idf * F.col("tf") * (BM25_SATURATION + 1) / (F.col("tf") + length_norm)
    return (
        join_skewed(term_frequencies, doc_frequencies, ["term"])
        .withColumn("weight", weight)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("entries"))
        .selectExpr("doc_id", "entries.term AS terms", "entries.weight AS weights")
    )


def reciprocal_rank_fusion(
    queries: DataFrame, documents: DataFrame, count: int
) -> DataFrame:
    """Return each query's top documents by reciprocal rank fusion of its exact keyword and vector ranks.

    Queries have distinct ``terms``, documents have :func:`bm25_weights`, and either may have a null ``vector``.
    """
    documents = materialize(
        documents.withColumns(
            {name: coalesce_to_empty_array(name) for name in ("terms", "weights")}
        )
    )
    ranked = Groups.of(documents, ["scope"], _tile_size(documents)).map(
        lambda rows: _rank_within_tiles(queries, rows, count),
        lambda rows: _rank_across_tiles(queries, rows, count),
    )
    score = F.expr(
        " + ".join(
            f"coalesce(1 / ({RRF_RANK_CONSTANT} + {name}_rank), 0)"
            for name in _RANKINGS
        )
    )
    scored = ranked.rows().withColumn("score", score)
    return top_n_per_group(
        scored, ["query_id"], [round_for_comparison("score").desc(), "doc_id"], count
    )


def _keyword_and_vector_scores(
    queries: pd.DataFrame, documents: pd.DataFrame
) -> dict[str, np.ndarray]:
    scores = _keyword_scores(queries, documents), _cosine_similarities(
        queries, documents
    )
    return {
        name: matrix.round(COMPARISON_DECIMALS)
        for name, matrix in zip(_RANKINGS, scores)
    }


def _rank_within_tiles(
    queries: DataFrame, documents: DataFrame, count: int
) -> DataFrame:
    """Rank the documents of scopes that fit in a single task, where the tile-local ranks are already final."""

    def rank_tile(
        query_pdf: pd.DataFrame, doc_pdf: pd.DataFrame
    ) -> Iterator[pd.DataFrame]:
        ranks = {
            f"{name}_rank": np.where(
                np.isfinite(scores), (-scores).argsort(kind="stable").argsort() + 1, 0
            )
            for name, scores in _keyword_and_vector_scores(query_pdf, doc_pdf).items()
        }
        fused = sum((rank > 0) / (RRF_RANK_CONSTANT + rank) for rank in ranks.values())
        yield build_scored_pairs(
            query_pdf,
            doc_pdf,
            top_k_indices(np.where(fused > 0, fused, -np.inf), count),
            **ranks,
        )

    ranked = over_tiles(
        queries,
        documents,
        rank_tile,
        "keyword_rank INT, vector_rank INT",
        split_documents=False,
    )
    return ranked.withColumns(
        {f"{name}_rank": F.nullifzero(f"{name}_rank") for name in _RANKINGS}
    )


def _count_higher_ranked(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_scores: np.ndarray,
) -> np.ndarray:
    """Count the tile's documents that outrank each candidate for its query row; -1 if the candidate has no score.

    Uses one vectorised binary search over the per-query rankings for all candidates.
    """
    doc_idx = np.minimum(np.searchsorted(ids, candidate_ids), len(ids) - 1)
    target = np.where(
        ids[doc_idx] == candidate_ids, scores[rows, doc_idx], candidate_scores
    )
    ranking = (-scores).argsort(kind="stable")
    num_higher = np.zeros(len(rows), np.int64)
    for stride in 1 << np.arange(len(ids).bit_length())[::-1]:
        pivot_rank = np.minimum(num_higher + stride, len(ids))
        pivot = ranking[rows, pivot_rank - 1]
        is_higher = np.where(
            scores[rows, pivot] == target,
            ids[pivot] < candidate_ids,
            scores[rows, pivot] > target,
        )
        num_higher = np.where(is_higher, pivot_rank, num_higher)
    return np.where(np.isfinite(target), num_higher, -1)


def _rank_across_tiles(
    queries: DataFrame, documents: DataFrame, count: int
) -> DataFrame:
    """Rank the documents of larger scopes: select candidates, then count the documents outranking each in every tile.

    A document ranked below ``depth`` in both rankings scores less than the top ``count`` of either, so it is pruned.
    """
    depth = RRF_RANK_CONSTANT + 2 * count

    def select_candidates(
        query_pdf: pd.DataFrame, doc_pdf: pd.DataFrame
    ) -> Iterator[pd.DataFrame]:
        scores = _keyword_and_vector_scores(query_pdf, doc_pdf)
        for name, matrix in scores.items():
            yield build_scored_pairs(
                query_pdf, doc_pdf, top_k_indices(matrix, depth), **scores, score=matrix
            ).assign(ranking=name)

    def count_higher_in_tile(
        query_pdf: pd.DataFrame, doc_pdf: pd.DataFrame
    ) -> Iterator[pd.DataFrame]:
        rows = np.repeat(np.arange(len(query_pdf)), query_pdf["rivals"].map(len))
        ids = doc_pdf["doc_id"].to_numpy()
        candidate_ids = np.concatenate(query_pdf["rivals"].to_numpy())
        num_higher = {
            name: _count_higher_ranked(
                matrix,
                ids,
                rows,
                candidate_ids,
                np.concatenate(query_pdf[f"{name}_scores"].to_numpy()),
            )
            for name, matrix in _keyword_and_vector_scores(query_pdf, doc_pdf).items()
        }
        yield pd.DataFrame(
            {
                "query_id": query_pdf["query_id"].to_numpy()[rows],
                "doc_id": candidate_ids,
                **num_higher,
            }
        )

    top_per_tile = over_tiles(
        queries,
        documents,
        select_candidates,
        "keyword DOUBLE, vector DOUBLE, score DOUBLE, ranking STRING",
    )
    candidates = (
        top_n_per_group(
            top_per_tile, ["query_id", "ranking"], [F.desc("score"), "doc_id"], depth
        )
        .groupBy("query_id")
        .agg(F.collect_set(F.struct("doc_id", *_RANKINGS)).alias("found"))
        .selectExpr(
            "query_id",
            "found.doc_id AS rivals",
            *(f"found.{name} AS {name}_scores" for name in _RANKINGS),
        )
    )
    queries_with_candidates = materialize(queries.join(candidates, "query_id"))
    ranks = (
        F.expr(f"int(sum(nullif({name}, -1)) + 1) AS {name}_rank") for name in _RANKINGS
    )
    return (
        over_tiles(
            queries_with_candidates,
            documents,
            count_higher_in_tile,
            "keyword BIGINT, vector BIGINT",
        )
        .groupBy("query_id", "doc_id")
        .agg(*ranks)
    )
