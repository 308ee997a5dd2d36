"""Join incoming incidents to the failed calls around their start time, regardless of which arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from watchloom.functions.columns import all_not_null, union_all
from watchloom.functions.severity import is_server_error
from watchloom.functions.times import seconds_between
from watchloom.operators.cleaning import has_time_and_service
from watchloom.operators.evidence import AROUND_START, select_incident_starts
from watchloom.operators.temporal import band_join
from watchloom.session import run_concurrently
from watchloom.settings import StreamSettings
from watchloom.sources.store import OutputFolder
from watchloom.streaming import stateful
from watchloom.streaming.runner import (
    ArrivalLog,
    get_hour_partitions_in_range,
    run_stream,
)

_NAME = "incident_errors"
_MATCH_SCHEMA = (
    "incident_id STRING, log_id BIGINT, status BIGINT, offset_seconds DOUBLE"
)


def match_failed_calls(
    tickets_df: DataFrame,
    logs_df: DataFrame,
    out: OutputFolder,
    settings: StreamSettings,
) -> DataFrame:
    """Write each match between an incident and a failed call once, and return all matches so far.

    By default, join state is kept in hourly partitioned tables, so late rows are never dropped, and each batch reads
    only the hours it needs. If a retention is set, state is kept in Spark's state store and expires after that period.
    """
    band = AROUND_START
    tickets_df = select_incident_starts(tickets_df)
    failures_df = logs_df.filter(has_time_and_service() & is_server_error()).select(
        "log_id", "service", "ts", "status"
    )
    tickets_with_ts_df = tickets_df.selectExpr("*", "started_at AS ts")
    ticket_log = ArrivalLog(
        out, f"state/{_NAME}/tickets", "incident_id", tickets_with_ts_df.schema
    )
    failure_log = ArrivalLog(
        out, f"state/{_NAME}/failures", "log_id", failures_df.schema
    )

    def write_matches(matches_df: DataFrame, batch_id: int) -> None:
        offset = seconds_between("started_at", "ts").alias("offset_seconds")
        out.table(f"{_NAME}/batch_id={batch_id}").replace(
            matches_df.select("incident_id", "log_id", "status", offset)
        )

    def join_tickets_to_failures(
        ticket_subset_df: DataFrame, failure_subset_df: DataFrame
    ) -> DataFrame:
        return band_join(
            ticket_subset_df.drop("ts"), failure_subset_df, ["service"], band
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_tickets_df, new_failures_df = run_concurrently(
            out.spark,
            lambda: ticket_log.land(
                batch_df.filter(all_not_null("incident_id")).select(
                    *ticket_log.columns
                ),
                batch_id,
            ),
            lambda: failure_log.land(
                batch_df.filter(all_not_null("log_id")).select(*failure_log.columns),
                batch_id,
            ),
        )
        candidate_failures_df = failure_log.read(
            get_hour_partitions_in_range(new_tickets_df, "ts", band.before, band.after)
        )
        candidate_tickets_df = ticket_log.read(
            get_hour_partitions_in_range(new_failures_df, "ts", band.after, band.before)
        )
        previous_tickets_df = candidate_tickets_df.join(
            new_tickets_df, "incident_id", "left_anti"
        )
        write_matches(
            union_all(
                [
                    join_tickets_to_failures(new_tickets_df, candidate_failures_df),
                    join_tickets_to_failures(previous_tickets_df, new_failures_df),
                ]
            ),
            batch_id,
        )

    if settings.retention is None:
        run_stream(
            union_all([tickets_with_ts_df, failures_df]),
            out,
            _NAME,
            process_batch,
            settings,
        )
    else:
        matches_df = stateful.interval_join_streams(
            tickets_df, failures_df, band, settings.retention, settings.join_salts
        )
        run_stream(matches_df, out, _NAME, write_matches, settings)
    return out.table(_NAME).read(StructType.fromDDL(_MATCH_SCHEMA))
