"""Jobs that analyse the declared service dependency graph and observed traces."""

from pyspark.sql import DataFrame, SparkSession

from watchloom.functions.columns import as_sorted_set
from watchloom.functions.times import HOUR_PARTS, MINUTE, calendar_parts
from watchloom.operators import impact, topology, traces
from watchloom.operators.cleaning import with_catalog
from watchloom.session import materialize
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table, read_tables
from watchloom.sources.topology_files import read_dependency_map


def load_dependency_map(
    spark: SparkSession,
    map_dir: str,
    out_dir: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Load JSON service-to-callees maps into service and edge tables, preserving call order and leaf services."""
    out = OutputFolder(spark, out_dir)
    dependency_map = read_dependency_map(spark, map_dir, json_lines)
    out.table("topology/services").replace(topology.known_services(dependency_map))
    return out.table("topology/edges").replace(
        topology.build_edge_table(dependency_map)
    )


def topology_status_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute service statuses for each hour with an incident, and write each snapshot with its edges as JSON."""
    catalog, tickets = read_tables(
        spark, data_dir, "service_catalog", "incident_tickets"
    )
    statuses = materialize(topology.hourly_status(catalog, tickets))
    statuses_with_edges = with_catalog(statuses, catalog, "callees").withColumn(
        "callees", as_sorted_set("callees")
    )
    snapshots_table = OutputFolder(spark, out_dir).table(
        "topology/snapshots", HOUR_PARTS, "json"
    )
    snapshots_table.replace_partitions(
        statuses_with_edges.withColumns(calendar_parts("hour_start", HOUR_PARTS))
    )
    return statuses


def expand_call_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each request into its expected spans by depth-first traversal of the declared topology."""
    samples, catalog = read_tables(spark, data_dir, "apm_samples", "service_catalog")
    requests = (
        samples.filter("service IS NOT NULL AND parent_span_id IS NULL")
        .select("sample_id", "service")
        .distinct()
    )
    return (
        requests.toDF("sample_id", "root")
        .join(topology.build_call_trees(catalog, requests), "root")
        .drop("root")
    )


def service_map_from_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the observed call graph from logged spans and compare it with the declared topology."""
    return traces.build_service_map(
        *read_tables(spark, data_dir, "app_logs", "service_catalog")
    )


def assemble_trace_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each trace's span tree, including depths, subtree sizes and broken parent links."""
    return traces.build_span_trees(read_table(spark, data_dir, "app_logs"))


def transitive_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's transitive dependencies and detect dependency cycles."""
    return topology.all_dependencies(read_table(spark, data_dir, "service_catalog"))


def blast_radius(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """List the callers and callees within ``max_hops`` of each incident's service."""
    tickets, catalog = read_tables(
        spark, data_dir, "incident_tickets", "service_catalog"
    )
    affected_services = tickets.join(
        topology.bidirectional_neighbourhood(catalog, tickets, max_hops), "service"
    )
    return affected_services.selectExpr(
        "incident_id", "direction", "reached AS affected_service", "hops"
    )


def cascading_failure_chains(
    spark: SparkSession, data_dir: str, max_delay_minutes: float = 10
) -> DataFrame:
    """Link incidents that propagate from callee to caller, and identify the origin of each cascade."""
    tickets, catalog = read_tables(
        spark, data_dir, "incident_tickets", "service_catalog"
    )
    return topology.build_failure_chains(tickets, catalog, max_delay_minutes * MINUTE)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of the services, requests and users affected by each incident."""
    return impact.compute_blast_radius(
        *read_tables(spark, data_dir, "incident_tickets", "service_catalog", "app_logs")
    )
