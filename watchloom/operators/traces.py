"""Extract spans, service maps and span trees from application logs."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import all_not_null
from watchloom.functions.numbers import finite_or_null
from watchloom.functions.severity import is_server_error
from watchloom.operators import graph, topology
from watchloom.operators.groups import Groups, first_row_per_group, map_whole_groups
from watchloom.operators.joins import join_skewed
from watchloom.session import materialize

SPAN_KEYS = ("trace_id", "span_id")

_TREE_SCHEMA = "trace_id STRING, span_id STRING, top_span_id STRING, depth INT, descendants BIGINT, orphaned BOOLEAN"


def spans(logs: DataFrame) -> DataFrame:
    """Return the first log line of each span, ordered by ``log_id``."""
    return first_row_per_group(
        logs.filter(all_not_null(*SPAN_KEYS)), SPAN_KEYS, ["log_id"]
    )


def build_service_map(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate call count, failures and mean latency for each observed or declared caller-callee pair."""
    service_spans = spans(logs).filter(all_not_null("service"))
    parents = service_spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "service AS caller"
    )
    observed = (
        join_skewed(service_spans, parents, ["trace_id", "parent_span_id"])
        .groupBy("caller", F.col("service").alias("callee"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_server_error()).alias("failed_calls"),
            F.avg(finite_or_null("latency_ms")).alias("mean_latency_ms"),
        )
    )
    declared = topology.calls(catalog).withColumn("declared", F.lit(True))
    edges = declared.join(observed, ["caller", "callee"], "full")
    return edges.fillna({"declared": False, "calls": 0, "failed_calls": 0})


def build_span_trees(logs: DataFrame) -> DataFrame:
    """Compute each span's root, depth and descendant count, and whether the root references a missing parent.

    Normal-sized traces are assembled in pandas after a single shuffle; oversized traces use distributed joins.
    """
    traces = Groups.of(
        logs.filter(all_not_null(*SPAN_KEYS)).select(
            *SPAN_KEYS, "parent_span_id", "log_id"
        ),
        ["trace_id"],
    )
    trees = traces.map(
        lambda df: map_whole_groups(
            df, ["trace_id"], _assemble_in_pandas, _TREE_SCHEMA
        ),
        _assemble_by_joins,
    )
    return trees.rows()


def _assemble_in_pandas(lines: pd.DataFrame) -> pd.DataFrame:
    unique_spans = lines.sort_values("log_id").drop_duplicates(list(SPAN_KEYS))
    parent_keys = pd.MultiIndex.from_frame(unique_spans[["trace_id", "parent_span_id"]])
    has_parent_id = unique_spans["parent_span_id"].notna().to_numpy()
    parent_idx = pd.MultiIndex.from_frame(unique_spans[list(SPAN_KEYS)]).get_indexer(
        parent_keys
    )
    parent_idx[~has_parent_id] = -1
    root_idx, depth, descendants = graph.resolve_forest_roots_local(parent_idx)
    root_span_ids = unique_spans["span_id"].to_numpy()[root_idx]
    trees = unique_spans[list(SPAN_KEYS)].assign(
        top_span_id=root_span_ids,
        depth=depth,
        descendants=descendants,
        orphaned=has_parent_id[root_idx],
    )
    return trees[root_idx >= 0]


def _assemble_by_joins(lines: DataFrame) -> DataFrame:
    unique_spans = materialize(spans(lines))
    parents = unique_spans.selectExpr(
        "trace_id", "span_id AS parent_span_id", "span_id AS parent"
    )
    spans_with_parent = unique_spans.join(
        parents, ["trace_id", "parent_span_id"], "left"
    )
    nodes = spans_with_parent.selectExpr("trace_id", "span_id AS node", "parent")
    root_candidates = unique_spans.selectExpr(
        "trace_id", "span_id AS top", "parent_span_id IS NOT NULL AS orphaned"
    )
    trees = graph.resolve_forest_roots(nodes, ["trace_id"]).join(
        root_candidates, ["trace_id", "top"]
    )
    return trees.withColumnsRenamed({"node": "span_id", "top": "top_span_id"})
