"""The service dependency graph declared in the catalog, and failure propagation along it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import (
    collect_sorted,
    coalesce_to_empty_array,
    all_not_null,
    union_all,
)
from watchloom.functions.times import HOUR, bucket_start, to_micros, micros_between
from watchloom.operators import graph
from watchloom.operators.groups import Groups, MergeableAggregate, first_row_per_group
from watchloom.operators.joins import join_skewed
from watchloom.operators.temporal import totals_as_of
from watchloom.session import materialize


def calls(catalog: DataFrame) -> DataFrame:
    """Return the distinct ``(caller, callee)`` edges declared in the catalog, including self-calls."""
    return catalog.selectExpr(
        "service AS caller", "explode(array_distinct(array_compact(callees))) AS callee"
    )


def explode_callees(catalog: DataFrame) -> DataFrame:
    """Return ``(service, ordinal, callee)`` for every non-null entry of a callee list, including duplicates."""
    return catalog.select(
        "service", F.posexplode("callees").alias("ordinal", "callee")
    ).filter(all_not_null("callee"))


def known_services(catalog: DataFrame) -> DataFrame:
    """Return every caller and callee, flagging whether it is ``listed`` in the catalog and whether it is a ``leaf``."""
    listed = catalog.select(
        "service",
        (F.size(F.array_compact(coalesce_to_empty_array("callees"))) == 0).alias(
            "leaf"
        ),
    )
    service_refs = union_all([listed, calls(catalog).selectExpr("callee AS service")])
    return service_refs.groupBy("service").agg(
        F.expr("count(leaf) > 0 AS listed"), F.expr("every(leaf IS NOT FALSE) AS leaf")
    )


def build_edge_table(catalog: DataFrame) -> DataFrame:
    """Return the :func:`explode_callees` rows, plus a row with a null callee for every leaf."""
    leaves = known_services(catalog).filter("leaf").drop("leaf")
    return union_all(
        [explode_callees(catalog).withColumn("listed", F.lit(True)), leaves]
    )


def neighbourhood(
    catalog: DataFrame, origins: DataFrame, direction: str, max_hops: int
) -> DataFrame:
    """Return ``(service, reached, hops)`` for the other services ``upstream`` or ``downstream`` of each origin."""
    edge_columns = {
        "downstream": ("caller", "callee"),
        "upstream": ("callee", "caller"),
    }[direction]
    edges = calls(catalog).select(*edge_columns).toDF("source", "target")
    return graph.find_reachable_nodes(edges, origins.select("service"), max_hops).toDF(
        "service", "reached", "hops"
    )


def neighbourhood_with_self(
    catalog: DataFrame, origins: DataFrame, direction: str, max_hops: int
) -> DataFrame:
    self_rows = (
        origins.filter(all_not_null("service"))
        .selectExpr("service", "service AS reached", "0 AS hops")
        .distinct()
    )
    return self_rows.unionByName(neighbourhood(catalog, origins, direction, max_hops))


def bidirectional_neighbourhood(
    catalog: DataFrame, origins: DataFrame, max_hops: int
) -> DataFrame:
    return union_all(
        neighbourhood(catalog, origins, direction, max_hops).withColumn(
            "direction", F.lit(direction)
        )
        for direction in ("downstream", "upstream")
    )


def direct_neighbours(catalog: DataFrame) -> DataFrame:
    """Return ``(service, callers, callees)``, with the direct callers and callees as sorted arrays."""
    adjacency = union_all(
        calls(catalog).withColumnRenamed(role, "service")
        for role in ("caller", "callee")
    )
    return adjacency.groupBy("service").agg(
        collect_sorted("caller").alias("callers"),
        collect_sorted("callee").alias("callees"),
    )


def all_dependencies(catalog: DataFrame) -> DataFrame:
    paths = graph.compute_shortest_paths(calls(catalog).toDF("source", "target")).toDF(
        "service", "dependency", "hops"
    )
    reverse_paths = paths.selectExpr(
        "dependency AS service", "service AS dependency", "true AS circular"
    )
    return paths.join(reverse_paths, ["service", "dependency"], "left").fillna(False)


def hourly_status(catalog: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the status of every service for each hour in which a ticket was detected."""
    hour = bucket_start("detected_at", HOUR).alias("hour_start")
    critical = (
        tickets.filter(all_not_null("service")).select(hour, "service").distinct()
    )

    def label_neighbours(role: str, neighbour_role: str, status: str) -> DataFrame:
        edges = critical.withColumnRenamed("service", role).join(calls(catalog), role)
        return edges.select(
            "hour_start",
            F.col(neighbour_role).alias("service"),
            F.lit(status).alias("status"),
        )

    statuses = [
        critical.withColumn("status", F.lit("critical")),
        label_neighbours("caller", "callee", "degraded"),
        label_neighbours("callee", "caller", "warning"),
    ]
    # The alphabetical order of these statuses is also their order of precedence.
    unhealthy = (
        union_all(statuses)
        .groupBy("hour_start", "service")
        .agg(F.min("status").alias("status"))
    )
    services = (
        known_services(catalog)
        .select("service")
        .union(critical.select("service"))
        .distinct()
    )
    # The collected array is bounded: at most 8,784 hours for each year of tickets.
    hours = critical.agg(F.collect_set("hour_start")).scalar()
    snapshots = services.withColumn("_hours", hours).select(
        F.explode("_hours").alias("hour_start"), "service"
    )
    return snapshots.join(unhealthy, ["hour_start", "service"], "left").fillna(
        {"status": "healthy"}
    )


def build_call_trees(catalog: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(root, span_no, parent_span_no, service, depth)`` for the spans of one request to each root service.

    All trees are expanded together, breadth first. Sorting by ``trail``, a span's path of callee ordinals, gives
    depth-first order.
    """
    edges = materialize(explode_callees(catalog))
    root_services = roots.select("service").distinct()
    span_dfs = [
        root_services.selectExpr(
            "service AS root",
            "service",
            "array(service) AS visited",
            "array(0) AS trail",
        )
    ]
    child_exprs = (
        "root",
        "callee AS service",
        "visited || array(callee) AS visited",
        "trail || array(ordinal) AS trail",
    )
    path_length = 1
    while not (
        frontier := span_dfs[-1].filter(F.size("trail") == path_length)
    ).isEmpty():
        levels = [frontier]
        for _ in range(graph.HOPS_PER_PASS):
            children = (
                levels[-1]
                .join(edges, "service")
                .filter("NOT array_contains(visited, callee)")
            )
            levels.append(children.selectExpr(*child_exprs))
        span_dfs.append(materialize(union_all(levels[1:]).hint("rebalance")))
        path_length += graph.HOPS_PER_PASS
    spans = materialize(
        Groups.of(union_all(span_dfs).drop("visited"), ["root"])
        .numbered(["trail"], "span_no")
        .rows()
    )
    parents = spans.selectExpr(
        "root", "trail AS parent_trail", "span_no AS parent_span_no"
    )
    return (
        spans.withColumn("parent_trail", F.expr("slice(trail, 1, size(trail) - 1)"))
        .join(parents, ["root", "parent_trail"], "left")
        .selectExpr(
            "root", "span_no", "parent_span_no", "service", "size(trail) - 1 AS depth"
        )
    )


def expand_to_callees(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fan out each row to the direct callees of its ``service``, excluding self-calls, with the callee as ``service``."""
    joined = df.withColumnRenamed("service", "caller").join(
        calls(catalog).filter("caller != callee"), "caller"
    )
    return joined.withColumnRenamed("callee", "service")


def build_failure_chains(
    tickets: DataFrame, catalog: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Link each ticket to the latest earlier ticket of a direct callee within ``max_delay``, then resolve the roots."""
    probes = expand_to_callees(
        tickets.select("incident_id", "service", "started_at"), catalog
    )
    start_events = tickets.groupBy("service", F.col("started_at").alias("ts")).agg(
        F.min("incident_id").alias("parent_id")
    )
    candidates = (
        totals_as_of(
            probes,
            start_events,
            ["service"],
            "started_at",
            strict=True,
            latest=MergeableAggregate("max", "ts"),
        )
        .filter(micros_between("latest", "started_at") <= to_micros(max_delay))
        .transform(
            join_skewed,
            start_events.withColumnRenamed("ts", "latest"),
            ["service", "latest"],
        )
    )
    parents = first_row_per_group(
        candidates, ["incident_id"], [F.desc("latest"), "parent_id"]
    ).select("incident_id", "parent_id")
    links = materialize(
        tickets.select("incident_id").join(parents, "incident_id", "left")
    )
    resolved = graph.resolve_forest_roots(links.toDF("node", "parent")).toDF(
        "incident_id", "root_id", "depth", "descendants"
    )
    chain_sizes = resolved.filter("depth = 0").selectExpr(
        "root_id", "descendants + 1 AS chain_size"
    )
    chains = links.join(resolved, "incident_id").join(chain_sizes, "root_id")
    return chains.select("incident_id", "parent_id", "root_id", "depth", "chain_size")
