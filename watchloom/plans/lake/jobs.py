"""Jobs that load cleaned telemetry into the data lake and maintain its tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import union_all
from watchloom.operators import cleaning, series
from watchloom.operators.groups import first_row_per_group
from watchloom.session import materialize, run_concurrently
from watchloom.settings import DEFAULTS, Settings
from watchloom.sources import envelopes
from watchloom.sources.archive import TieredTable
from watchloom.sources.lake import LakeDatabase, write_transformed
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import (
    SCHEMAS,
    create_file_stream_reader,
    read_table,
    read_tables,
)
from watchloom.streaming.runner import run_stream

ZONE_TABLES = {"metrics": "metric_samples", "logs": "app_logs", "apm": "apm_samples"}
ZONE_IDS = {"metrics": "event_id", "logs": "log_id", "apm": "sample_id"}

DAILY_ACTIVITY_SQL = """
    SELECT day, service,
           count_if(zone = 'metrics') AS metric_rows,
           count_if(zone = 'logs') AS log_rows,
           count_if(zone = 'apm') AS apm_rows,
           count_if(status >= 500) AS error_rows,
           max(cpu) FILTER (WHERE abs(cpu) < double('inf')) AS peak_cpu
    FROM (SELECT 'metrics' AS zone, day, service, NULL AS status, IF(metric_name = 'cpu', value, NULL) AS cpu
          FROM {metrics}
          UNION ALL SELECT 'logs', day, service, status, NULL FROM {logs}
          UNION ALL SELECT 'apm', day, service, NULL, cpu FROM {apm})
    GROUP BY day, service
"""


def transform_raw_metrics(
    spark: SparkSession, raw_dir: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw zone's measurements into ``transformed/metrics``, using the service catalog in ``data_dir``."""
    out = OutputFolder(spark, out_dir)
    is_rejected = ~envelopes.has_no_filing_errors() | F.expr(
        "type != 'log' AND size(reasons) > 0"
    )
    parsed = envelopes.read_raw_zone(spark, raw_dir).withColumn(
        "text", F.when(is_rejected, F.col("text"))
    )
    parsed = materialize(parsed.drop("record", "level"))
    rejected = parsed.filter(is_rejected).select("sequence_no", "reasons", "text")
    out.table("rejected/metrics", format="json").replace(rejected)
    deduplicated = first_row_per_group(
        parsed.filter(envelopes.has_no_filing_errors()), ["event_id"], ["sequence_no"]
    )
    measurements = deduplicated.filter("type != 'log' AND size(reasons) = 0")
    points = cleaning.normalize_envelopes(
        measurements, read_table(spark, data_dir, "service_catalog")
    )
    return write_transformed(out, "metrics", points, ["event_id"])


def etl_logs_to_transformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the logs and write ``transformed/logs``, overwriting only the date partitions present in the input."""
    out = OutputFolder(spark, out_dir)
    logs, catalog = read_tables(spark, data_dir, "app_logs", "service_catalog")
    rejected = (
        logs.filter(~cleaning.has_time_and_service())
        .distinct()
        .withColumn("date", F.to_date("received_at"))
    )
    out.table("rejected/logs", ["date"]).append_new(rejected, ["log_id"])
    return write_transformed(out, "logs", cleaning.normalize_logs(logs, catalog))


def etl_apm_to_transformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot wide APM samples into one row per metric and write them to ``transformed/apm``."""
    out = OutputFolder(spark, out_dir)
    samples, catalog = read_tables(spark, data_dir, "apm_samples", "service_catalog")
    out.table("rejected/apm").append_new(
        samples.filter(~cleaning.has_time_and_service()).distinct(), ["sample_id"]
    )
    return write_transformed(
        out,
        "apm",
        cleaning.normalize_apm(samples, catalog),
        ["sample_id", "metric_name"],
    )


def load_new_metric_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally load new JSON Lines metric files, and return daily aggregates over all stored points."""
    out = OutputFolder(spark, out_dir)
    table = out.table(
        "transformed/metric_points", ["point_date"], distinct_along="event_id"
    )
    file_stream = create_file_stream_reader(spark, settings.stream).json(
        landing_dir, SCHEMAS["metric_samples"], recursiveFileLookup=True
    )
    sample_stream = series.filter_valid_samples(
        file_stream, "unit", "received_at"
    ).withColumn("point_date", F.to_date("ts"))

    def append_batch(batch: DataFrame, _: int) -> None:
        table.append_new(batch, ["event_id"])

    run_stream(sample_stream, out, "metric_load", append_batch, settings.stream)
    return (
        table.read(sample_stream.schema)
        .groupBy("point_date", *series.SERIES_KEYS)
        .agg(
            F.count("*").alias("points"),
            F.avg("value").alias("mean_value"),
            F.max("ts").alias("last_ts"),
            F.expr("count_if(to_date(received_at) > point_date) AS late_points"),
        )
    )


def archive_aged_logs(
    spark: SparkSession,
    live_dir: str,
    out_dir: str | None = None,
    keep_days: int = 1,
    expire: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Move a log table's ``day`` partitions past retention into monthly archives, and count the rows in each tier.

    Each row appears in exactly one of the ``live_logs`` and ``archive_logs`` views. The owner of ``live_dir`` can pass
    an ``expire`` callback, which receives the ``path`` of every live file that is archived and safe to delete.
    """
    logs = TieredTable(
        live_dir,
        StructType.fromDDL(f"{SCHEMAS['app_logs']}, day DATE"),
        OutputFolder(spark, out_dir),
    )
    logs.archive(keep_days)
    if expire is not None:
        expire(logs.retired_paths())
    tiers = {"live": logs.live(), "archive": logs.archived()}
    for tier, df in tiers.items():
        df.createOrReplaceTempView(f"{tier}_logs")
    return (
        union_all(df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items())
        .groupBy("tier", F.date_format("ts", "yyyy-MM").alias("month"), "service")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def catalog_and_query_lake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query: str = DAILY_ACTIVITY_SQL,
) -> DataFrame:
    """Load and register the three zone tables, then run the SQL ``query``.

    The query references the tables through the ``{metrics}``, ``{logs}`` and ``{apm}`` placeholders.
    """
    out = OutputFolder(spark, out_dir)
    lake = LakeDatabase(out)

    def load_zone(zone: str) -> str:
        valid_df = read_table(spark, data_dir, ZONE_TABLES[zone]).filter(
            cleaning.has_time_and_service()
        )
        with_date = valid_df.withColumn("day", F.to_date("ts"))
        table = out.table(f"lake/{zone}", ["day"], distinct_along=ZONE_IDS[zone])
        table.replace_partitions(with_date)
        return lake.register(zone, table, with_date.schema)

    table_names = run_concurrently(
        spark, *(partial(load_zone, zone) for zone in ZONE_TABLES)
    )
    return spark.sql(query.format(**dict(zip(ZONE_TABLES, table_names))))


def union_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union logs, metric samples and APM samples into a single event table."""
    return cleaning.union_events(
        *read_tables(spark, data_dir, "app_logs", "metric_samples", "apm_samples")
    )
