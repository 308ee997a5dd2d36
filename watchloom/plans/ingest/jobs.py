"""Jobs that ingest untrusted raw files and broker messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions import records
from watchloom.functions.columns import lookup, union_all
from watchloom.functions.times import HOUR, bucket_start
from watchloom.operators import cleaning, filters
from watchloom.operators.groups import Groups
from watchloom.session import materialize
from watchloom.settings import DEFAULTS, Comparison, FilterSettings, Settings
from watchloom.sources import envelopes, raw_files
from watchloom.sources.filtered_zone import output_key, write_filtered
from watchloom.sources.raw_files import LandingFolder
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table, stream_table
from watchloom.streaming.raw_zone import RawZoneWriter
from watchloom.streaming.runner import run_stream

# Maps field names in the filter settings to log table columns.
LOG_COLUMNS = {
    "timestamp": "ts",
    "severity": "level",
    "response_time_ms": "latency_ms",
    "status_code": "status",
}

ALL_SERVICES_SETTINGS = Settings(filter=FilterSettings(service_allow=()))

TRIAL_RULES = tuple(
    Comparison(field, operator, value)
    for field, value in {
        "response_time_ms": 2000,
        "status_code": 200,
        "severity": "INFO",
    }.items()
    for operator in ("==", "!=", *filters.ORDERING_OPERATORS)
)

_MANIFEST_SCHEMA = "object_key STRING, output_key STRING, kept BIGINT"


def _number_records_per_file(df: DataFrame) -> DataFrame:
    return Groups.of(df, ["object_key"]).numbered(["position"], "record_no").rows()


def _filter_into_zone(
    raw_records: DataFrame,
    objects: DataFrame,
    out: OutputFolder,
    settings: FilterSettings,
    **extra_cols: Column,
) -> tuple[DataFrame, DataFrame]:
    """Write the records that pass the filter to the ``filtered`` zone.

    Return those records with ``extra_cols``, and a manifest with the ``kept`` count for each file in ``objects``.
    """
    derived_cols = {
        "output_key": output_key(),
        "line": raw_files.build_json_line(),
        **extra_cols,
    }
    filtered = filters.filter_records(raw_records, settings).withColumns(derived_cols)
    numbered = materialize(
        _number_records_per_file(
            materialize(filtered.select("object_key", "position", *derived_cols))
        )
    )
    files = objects.select("object_key", output_key().alias("output_key"))
    manifest = (
        union_all([files, numbered])
        .groupBy(*files.columns)
        .agg(F.count("line").alias("kept"))
    )
    write_filtered(numbered, manifest, out.root)
    return (
        numbered.select("object_key", "record_no", "output_key", *extra_cols),
        manifest,
    )


def filter_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    encoded_names: bool = False,
) -> DataFrame:
    """Filter a folder of raw JSON and CSV files into the ``filtered`` zone; a rerun overwrites each file's output."""
    landing = LandingFolder(spark, landing_dir, encoded_names)
    objects = landing.objects()
    extra_cols = {
        name: records.as_text(records.field("record", name))
        for name in ("service", "severity", "message")
    }
    extra_cols["response_time_ms"] = records.as_number(
        records.field("record", "response_time_ms")
    )
    raw_records = landing.records(objects, settings.filter.input_format)
    return _filter_into_zone(
        raw_records,
        objects,
        OutputFolder(spark, out_dir),
        settings.filter,
        **extra_cols,
    )[0]


def filter_objects_on_arrival(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter each new file in the ``raw_objects`` table once, and return the retained record count per file."""
    out = OutputFolder(spark, out_dir)

    def filter_batch(objects: DataFrame, batch_id: int) -> None:
        raw_records = raw_files.parse_object_records(
            objects, settings.filter.input_format
        )
        _, manifest = _filter_into_zone(raw_records, objects, out, settings.filter)
        out.table(f"arrivals/batch_id={batch_id}").replace(manifest)

    object_stream = stream_table(spark, data_dir, "raw_objects", settings.stream)
    run_stream(object_stream, out, "arrivals", filter_batch, settings.stream)
    return out.table("arrivals").read(StructType.fromDDL(_MANIFEST_SCHEMA))


def watch_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter each new file in the landing folder once, and return the retained record count per file.

    Spark's file source would skip some files, so each trigger lists the folder and anti-joins against the manifest.
    """
    out = OutputFolder(spark, out_dir)
    landing = LandingFolder(spark, landing_dir)
    manifest_table = out.table("landed_files")
    schema = StructType.fromDDL(_MANIFEST_SCHEMA)

    def filter_new_files(*_: object) -> None:
        new_objects = materialize(
            landing.objects().join(
                manifest_table.read(schema), "object_key", "left_anti"
            )
        )
        if not new_objects.isEmpty():
            raw_records = landing.records(new_objects, settings.filter.input_format)
            manifest_table.append(
                _filter_into_zone(raw_records, new_objects, out, settings.filter)[1]
            )

    trigger_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    run_stream(trigger_stream, out, "landed_files", filter_new_files, settings.stream)
    return manifest_table.read(schema)


def read_typed_records(
    spark: SparkSession,
    landing_dir: str,
    settings: Settings = DEFAULTS,
    encoded_names: bool = False,
) -> DataFrame:
    """Read a folder of JSON and CSV files with differing headers and field names as one typed table."""
    fields = cleaning.parse_request_fields(settings.filter.timestamp_field)
    landing = LandingFolder(spark, landing_dir, encoded_names)
    raw_records = landing.records(landing.objects(), settings.filter.input_format)
    typed_records = materialize(
        raw_records.withColumns(fields).select("object_key", "position", *fields)
    )
    return _number_records_per_file(typed_records).select(
        "object_key", "record_no", *fields
    )


def crawl_raw_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the fields and value types in the raw files, and write the result to the catalog."""
    field_profile = cleaning.profile_fields(
        raw_files.parse_object_records(read_table(spark, data_dir, "raw_objects"))
    )
    return (
        OutputFolder(spark, out_dir)
        .table("catalog/raw_fields", format="json")
        .replace(field_profile)
    )


def filter_rule_outcomes(
    spark: SparkSession, data_dir: str, rules: Sequence[Comparison] = TRIAL_RULES
) -> DataFrame:
    """Dry-run each filter rule independently and count the raw records it would keep and reject."""
    return filters.count_rule_outcomes(
        raw_files.parse_object_records(read_table(spark, data_dir, "raw_objects")),
        rules,
    )


def slow_failed_requests(
    spark: SparkSession, data_dir: str, settings: Settings = ALL_SERVICES_SETTINGS
) -> DataFrame:
    """Apply the record filter to the typed logs, and return request count and max latency per service and path."""
    filtered = filters.filter_typed(
        read_table(spark, data_dir, "app_logs"), settings.filter, LOG_COLUMNS
    )
    requests = (
        filtered.select("log_id", "service", "path", "latency_ms")
        .distinct()
        .groupBy("service", "path")
    )
    return requests.agg(
        F.count("*").alias("requests"), F.max("latency_ms").alias("max_latency_ms")
    )


def envelope_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition broker messages into valid envelopes and dead letters, and return the latter with all their errors."""
    messages = read_table(spark, data_dir, "stream_records")
    validated = envelopes.check_messages(messages)
    classified = validated.selectExpr(
        *messages.columns,
        "reasons",
        "IF(size(reasons) = 0, 'valid', 'dead') AS outcome",
    )
    stored = (
        OutputFolder(spark, out_dir).table("envelopes", ["outcome"]).replace(classified)
    )
    return stored.filter("outcome = 'dead'").select(
        "sequence_no", "stream_name", "reasons", "payload"
    )


def ingest_stream_to_raw_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest deduplicated broker events into the hourly ``raw`` zone, and return counts per zone and hour."""
    raw_zone = RawZoneWriter(OutputFolder(spark, out_dir))
    raw_zone.consume(
        stream_table(spark, data_dir, "stream_records", settings.stream),
        settings.stream,
    )
    return (
        raw_zone.read()
        .groupBy(
            lookup("type", envelopes.ZONES).alias("zone"),
            bucket_start("timestamp", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("events"), F.count_distinct("service").alias("services")
        )
    )
