"""Normalize raw telemetry to the unified schema: deduplicated rows, UTC timestamps and canonical names and units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions import records
from watchloom.functions.columns import lookup, all_not_null, union_all
from watchloom.functions.numbers import finite_or_null, is_finite
from watchloom.functions.severity import LOG_LEVELS, normalize_log_level
from watchloom.functions.text import strip
from watchloom.functions.times import parse_iso
from watchloom.operators.groups import Groups

# Maps each source unit to its canonical unit and conversion factor.
UNIT_CONVERSIONS = {
    "MiB": ("MB", 1.048576),
    "GiB": ("MB", 1073.741824),
    "s": ("ms", 1000.0),
}

# Maps each APM measure to its unit.
APM_UNITS = {
    "cpu": "percent",
    "memory": "percent",
    "latency": "ms",
    "throughput": "rps",
}
APM_MEASURES = tuple(APM_UNITS)


def has_time_and_service() -> Column:
    """Return whether ``ts`` and ``service`` are both non-null."""
    return all_not_null("ts", "service")


def clean_logs(logs: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``log_id``, ``ts``, ``service`` and ``columns`` for logs with a timestamp and a service."""
    return (
        logs.filter(has_time_and_service())
        .select("log_id", "ts", "service", *columns)
        .distinct()
    )


def clean_apm_samples(apm_samples: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``sample_id``, ``columns`` and measures for APM samples whose four measures are all finite."""
    return (
        apm_samples.filter(is_finite(*APM_MEASURES))
        .select("sample_id", *columns, *APM_MEASURES)
        .distinct()
    )


def with_catalog(
    df: DataFrame, catalog: DataFrame, *attributes: str, on: str = "service"
) -> DataFrame:
    """Left join catalog ``attributes`` for the service in column ``on``. Spark broadcasts the catalog if it is small."""
    service_attributes = catalog.select(F.col("service").alias(on), *attributes)
    return df.join(service_attributes, on, "left").select(*df.columns, *attributes)


def convert_units(points: DataFrame) -> DataFrame:
    factor = lookup(
        "unit", {unit: factor for unit, (_, factor) in UNIT_CONVERSIONS.items()}, 1.0
    )
    canonical = lookup(
        "unit",
        {unit: canonical for unit, (canonical, _) in UNIT_CONVERSIONS.items()},
        F.col("unit"),
    )
    return points.withColumns({"value": F.col("value") * factor, "unit": canonical})


def normalize_envelopes(measurements: DataFrame, catalog: DataFrame) -> DataFrame:
    points = measurements.selectExpr(
        "event_id", "timestamp", "service AS service_id", "metric_name", "value", "unit"
    )
    return with_catalog(
        convert_units(points), catalog, "environment", "service_group", on="service_id"
    )


def normalize_logs(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    normalized = clean_logs(
        logs, "trace_id", "span_id", "level", "message", "status", "latency_ms"
    ).select(
        "log_id",
        F.col("ts").alias("timestamp"),
        F.to_date("ts").alias("log_date"),
        F.col("service").alias("service_id"),
        "trace_id",
        "span_id",
        F.when(normalize_log_level().isin(*LOG_LEVELS), normalize_log_level()).alias(
            "level"
        ),
        "message",
        "status",
        finite_or_null("latency_ms").alias("latency_ms"),
    )
    return with_catalog(
        normalized, catalog, "environment", "service_group", on="service_id"
    )


def normalize_apm(apm_samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unpivot APM samples to one row per sample and finite measure."""
    measures = (f"double({name}) AS {name}" for name in APM_MEASURES)
    samples = apm_samples.filter(has_time_and_service()).selectExpr(
        "sample_id", "ts AS timestamp", "service AS service_id", *measures
    )
    return (
        with_catalog(samples.distinct(), catalog, "environment", on="service_id")
        .unpivot(
            ["sample_id", "timestamp", "service_id", "environment"],
            list(APM_MEASURES),
            "metric_name",
            "value",
        )
        .filter(is_finite("value"))
        .withColumn("unit", lookup("metric_name", APM_UNITS))
        .select(
            "sample_id",
            "metric_name",
            "timestamp",
            "service_id",
            "value",
            "unit",
            "environment",
        )
    )


def union_events(
    logs: DataFrame, metric_samples: DataFrame, apm_samples: DataFrame
) -> DataFrame:
    """Deduplicate and union logs, metrics and APM samples under a common ``type`` and ``source_id``, values unchanged.

    Duplicates are rare, so a plain ``distinct`` would buffer all rows in each map task for almost no reduction.
    Instead, rows are deduplicated in a sort after the shuffle, except for skewed IDs with too many rows for one task.
    """

    def to_events(
        df: DataFrame, event_type: str, id_column: str, *columns: str
    ) -> DataFrame:
        by_id = Groups.of(
            df.selectExpr(f"{id_column} AS source_id", "ts", "service", *columns),
            ["source_id"],
        )
        return by_id.distinct(["ts"]).rows().selectExpr(f"'{event_type}' AS type", "*")

    return union_all(
        [
            to_events(
                logs, "log", "log_id", "trace_id", "level", "message", "latency_ms"
            ),
            to_events(
                metric_samples, "metric", "event_id", "metric_name", "value", "unit"
            ),
            to_events(
                apm_samples,
                "apm",
                "sample_id",
                "trace_id",
                "latency AS latency_ms",
                "cpu",
                "memory",
                "throughput",
            ),
        ]
    )


def parse_request_fields(
    timestamp_field: str = "timestamp", time_zone: str = "UTC"
) -> dict[str, Column]:
    """Parse ``record`` into the request schema's columns, accepting known field aliases. Invalid values become null."""

    def parse_string(*names: str) -> Column:
        return F.nullif(
            strip(records.as_text(records.coalesce_fields("record", *names))), F.lit("")
        )

    def parse_number(*names: str) -> Column:
        return records.coerce_numeric(records.coalesce_fields("record", *names))

    status = parse_number("status_code", "status")
    return {
        "ts": parse_iso(
            records.as_text(records.field("record", timestamp_field)), time_zone
        ),
        "service": F.lower(parse_string("service")),
        "severity": F.upper(parse_string("severity", "level")),
        "response_time_ms": parse_number("response_time_ms", "latency_ms"),
        "status_code": F.when(status == F.rint(status), status.try_cast("long")),
    }


def profile_fields(raw_records: DataFrame) -> DataFrame:
    """Count records and files by file format, field name and value type."""
    fields = raw_records.select(
        "file_format", "object_key", F.explode("record").alias("field_name", "value")
    )
    group_keys = ["file_format", "field_name", "value_type"]
    return (
        fields.withColumn("value_type", records.value_type(F.col("value")))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("object_key").alias("objects"),
        )
    )
