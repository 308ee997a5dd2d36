"""Exact deduplication with hot-key handling, using only built-in DataFrame operations.

A Misra-Gries summary finds every digest that occurs in more than ``hot_key_fraction`` of the rows, possibly with false
positives. An exact count verifies these candidates and selects the document to keep for each. The result is broadcast,
so large duplicate groups are resolved map-side. Only the remaining digests are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.llm.corpus import store, text_or_empty
from watchloom.operators.groups import first_row_per_group
from watchloom.operators.joins import join_skewed

# The summary has 1 / fraction counters, which bounds the broadcast size. Spark rejects fractions below 0.0001.
HOT_KEY_FRACTION = 0.001


def _digest() -> Column:
    return F.sha2(text_or_empty(), 256).alias("digest")


def _aggregate_duplicate_groups(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def find_hot_duplicate_groups(
    digests_df: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` for duplicate digests in more than ``hot_key_fraction`` of the rows."""
    # ``freqItems`` (Misra-Gries) merges one summary per partition in a single task. Coalesce to bound that work.
    coalesced_df = digests_df.coalesce(
        digests_df.sparkSession.sparkContext.defaultParallelism
    )
    candidates_df = coalesced_df.freqItems(["digest"], hot_key_fraction).select(
        F.explode("digest_freqItems").alias("digest")
    )
    groups_df = _aggregate_duplicate_groups(
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
    )
    return store(
        groups_df.filter(
            F.col("group_size") > max(1, hot_key_fraction * digests_df.count())
        )
    )


def label_exact_duplicates(
    docs_df: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` per row, where ``digest`` is the text's hex SHA-256.

    Texts must match exactly, with null treated as empty. Each group keeps its largest ``doc_id``; a null id is kept
    only if there is no other. Rows with the same id and text all count towards ``group_size`` and get the same label.
    """
    digests_df = store(docs_df.select("doc_id", _digest()))
    hot_groups_df = F.broadcast(find_hot_duplicate_groups(digests_df, hot_key_fraction))
    non_hot_df = digests_df.join(hot_groups_df, "digest", "left_anti")
    labelled_df = digests_df.join(hot_groups_df, "digest").unionByName(
        join_skewed(non_hot_df, _aggregate_duplicate_groups(non_hot_df), ["digest"])
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return labelled_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return the rows kept by :func:`label_exact_duplicates` with all input columns, one row per distinct text."""
    hot_groups_df = F.broadcast(
        find_hot_duplicate_groups(
            store(docs_df.select("doc_id", _digest())), hot_key_fraction
        )
    )
    joined_df = docs_df.select("doc_id", _digest(), F.struct("*").alias("row")).join(
        hot_groups_df, "digest", "left"
    )
    candidates_df = joined_df.filter("group_size IS NULL OR doc_id <=> keep_id")
    return first_row_per_group(candidates_df, ["digest"], [F.desc("doc_id")]).select(
        "row.*"
    )
