"""Find each incident's most similar past incidents by symptoms, without shuffling all pairs of incidents.

Every incident is indexed under each sufficiently large subset of its symptoms. The subset and the size of the full
set form a *blocking key*. Consider the incidents in one block that started before incident A, where the subset is A's
intersection with one of them, B. All others in the block are at least as similar to A as B is, so B can be in A's
top ``count`` only if it is among the block's latest ``count``. A therefore needs only ``count`` candidates per
block, and the search is exact and linear in the number of incidents, however many share their symptoms.

Subsets are enumerated once per distinct set. An incident with ``count`` earlier exact matches needs no other
candidates, so only the earliest few incidents of each set probe other blocks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import as_sorted_set, union_all
from watchloom.functions.hashing import fingerprint
from watchloom.operators import search
from watchloom.operators.groups import Groups, MergeableAggregate, top_n_per_group
from watchloom.operators.joins import join_skewed, never_broadcast
from watchloom.session import materialize

# Larger sets have too many subsets to enumerate. They are prefix-filtered on their rarest symptoms and scored in tiles.
MAX_ENUMERATED = 10

# Prevents floating-point error from excluding a set size that is exactly on the threshold.
_EPSILON = 1e-9


def find_similar_past_incidents(
    tickets: DataFrame,
    count: int = 3,
    min_similarity: float = 0.5,
    max_enumerated: int = MAX_ENUMERATED,
) -> DataFrame:
    """Return ``(incident_id, past_incident_id, similarity, rank)``, ranked by Jaccard similarity, then by recency."""
    symptoms = as_sorted_set(F.transform("symptoms", lambda symptom: F.lower(symptom)))
    incidents = tickets.select(
        "incident_id", "started_at", symptoms.alias("symptoms")
    ).filter("size(symptoms) > 0")
    # Incidents with the same symptoms and start time have the same matches, so they share one query.
    incidents = materialize(
        incidents.withColumn("query_id", F.unhex(fingerprint("symptoms", "started_at")))
    )
    queries = incidents.drop("incident_id").distinct()
    earliest_queries = materialize(
        top_n_per_group(queries, ["symptoms"], ["started_at"], count).drop("rank")
    )
    documents = incidents.selectExpr("incident_id AS doc_id", "started_at", "symptoms")

    full_set_key = {"shelf": _blocking_key("symptoms", F.size("symptoms"))}
    blocks = _build_shared_blocks(
        earliest_queries.filter(F.size("symptoms") <= max_enumerated), min_similarity
    )
    indexed = [
        documents.withColumns(full_set_key),
        documents.join(blocks.filter("similarity IS NULL"), "symptoms"),
    ]
    probes = [
        queries.withColumns(full_set_key | {"similarity": F.lit(1.0)}),
        earliest_queries.join(blocks.filter("similarity < 1"), "symptoms"),
    ]
    candidates = [
        _get_latest_in_blocks(union_all([*indexed, *probes]).drop("symptoms"), count)
    ]
    if not earliest_queries.filter(F.size("symptoms") > max_enumerated).isEmpty():
        candidates.append(
            _find_large_set_candidates(
                earliest_queries, documents, count, min_similarity, max_enumerated
            )
        )

    matches = (
        union_all(candidates)
        .groupBy("query_id", "doc_id", "started_at")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = top_n_per_group(
        matches,
        ["query_id"],
        [F.desc("similarity"), F.desc("started_at"), "doc_id"],
        count,
    )
    incident_matches = join_skewed(
        incidents.select("incident_id", "query_id"), top_matches, ["query_id"]
    )
    return incident_matches.selectExpr(
        "incident_id", "doc_id AS past_incident_id", "similarity", "rank"
    )


def _blocking_key(subset: str, size: Column | str) -> Column:
    return F.unhex(F.substring(fingerprint(subset, size), 1, 32))


def _build_shared_blocks(incidents: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(symptoms, shelf, similarity)`` for the blocks each set probes, where ``shelf`` is the blocking key.

    Rows with a null similarity instead list the additional blocks that the set is indexed in. Blocks that cannot
    match two different sets are dropped.
    """
    subsets = (
        incidents.select("symptoms")
        .distinct()
        .selectExpr(
            "*",
            "size(symptoms) AS own",
            "explode(sequence(1, shiftleft(1, size(symptoms)) - 1)) AS mask",
        )
        .withColumn("shared", F.bit_count("mask"))
        .filter(F.col("shared") / F.col("own") >= min_similarity)
        .withColumn(
            "subset",
            F.expr("filter(symptoms, (symptom, place) -> bit_get(mask, place) = 1)"),
        )
    )
    candidate_sizes = (
        f"sequence(shared, int(shared / {min_similarity}d + {_EPSILON}) + shared - own)"
    )
    assignments = materialize(
        subsets.selectExpr(
            "*", f"explode(array_append({candidate_sizes}, NULL)) AS size"
        ).select(
            "symptoms",
            _blocking_key("subset", F.coalesce("size", "own")).alias("shelf"),
            F.expr("shared / (own + size - shared) AS similarity"),
            F.expr("size IS NULL AND shared = own AS is_own_shelf"),
        )
    )
    is_shared = "bool_or(similarity IS NULL) AND count(similarity) > 0 AND min(symptoms) != max(symptoms)"
    shared_keys = (
        assignments.groupBy("shelf").agg(F.expr(f"{is_shared} AS meet")).filter("meet")
    )
    pruned = join_skewed(
        assignments.filter("NOT is_own_shelf").drop("is_own_shelf"),
        shared_keys,
        ["shelf"],
        "left_semi",
    )
    return never_broadcast(materialize(pruned))


def _get_latest_in_blocks(entries: DataFrame, count: int) -> DataFrame:
    """For each query entry, return the latest ``count`` incidents indexed in its block that started before it."""
    is_document = F.isnull("query_id")
    order = ["started_at", is_document, F.desc("doc_id"), "query_id"]
    running_counts = Groups.of(entries, ["shelf"]).running(
        order, place=MergeableAggregate("sum", is_document.cast("int"))
    )
    numbered = materialize(running_counts.rows().filter("place > 0"))
    documents = numbered.filter(is_document).select(
        "shelf", "place", "doc_id", "started_at"
    )
    latest_positions = (
        f"explode(sequence(greatest(place - {count - 1}, 1), place)) AS place"
    )
    probes = numbered.filter(~is_document).selectExpr(
        "shelf", "query_id", "similarity", latest_positions
    )
    return probes.join(never_broadcast(documents), ["shelf", "place"])


def _find_large_set_candidates(
    queries: DataFrame,
    documents: DataFrame,
    count: int,
    min_similarity: float,
    max_enumerated: int,
) -> DataFrame:
    """Return a superset of each query's top matches among the pairs in which either set is too large to enumerate.

    Uses prefix filtering: two similar sets must share one of their rarest symptoms. Sets that share such a symptom
    are scored in tiles of bounded size, and each tile emits only the top ``count`` per query.
    """
    sets = (
        queries.select("symptoms")
        .filter(F.size("symptoms") > min_similarity * max_enumerated)
        .distinct()
    )
    members = sets.withColumn("symptom", F.explode("symptoms"))
    prefix_size = F.expr(
        f"size(symptoms) - int(ceil(size(symptoms) * {min_similarity}d - {_EPSILON})) + 1"
    )
    prefixes = (
        join_skewed(members, members.groupBy("symptom").count(), ["symptom"])
        .groupBy("symptoms")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "symptom"))).alias(
                "by_rarity"
            )
        )
        .select("symptoms", F.inline(F.slice("by_rarity", 1, prefix_size)))
        .filter("count > 1")
        .selectExpr("symptoms", "symptom AS scope")
    )
    prefixes = materialize(prefixes)

    def top_k_in_tile(
        query_pdf: pd.DataFrame, doc_pdf: pd.DataFrame
    ) -> Iterator[pd.DataFrame]:
        doc_pdf = doc_pdf.sort_values("at", ascending=False, kind="stable")
        overlap = search.compute_term_overlap(
            query_pdf["symptoms"], doc_pdf["symptoms"]
        )
        size_sums = np.add.outer(
            query_pdf["symptoms"].map(len).to_numpy(),
            doc_pdf["symptoms"].map(len).to_numpy(),
        )
        similarity = overlap / (size_sums - overlap)
        is_match = (similarity >= min_similarity) & np.greater.outer(
            query_pdf["at"].to_numpy(), doc_pdf["at"].to_numpy()
        )
        indices = search.top_k_indices(np.where(is_match, similarity, -np.inf), count)
        yield search.build_scored_pairs(
            query_pdf, doc_pdf, indices, similarity=similarity
        ).assign(at=doc_pdf["at"].values[indices[1]])

    scoped = (
        df.join(prefixes, "symptoms")
        .withColumn("at", F.unix_micros("started_at"))
        .drop("started_at")
        for df in (queries, documents)
    )
    candidates = search.over_tiles(
        *map(materialize, scoped), top_k_in_tile, "similarity DOUBLE, at BIGINT"
    )
    return candidates.withColumn("started_at", F.timestamp_micros("at"))
