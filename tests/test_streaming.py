"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries, restarts and replays."""

import json
import zlib
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    REFERENCE_QUERIES,
    as_rows,
    assert_same_rows,
    at,
    append_input_rows,
    read_json_rows,
    run_sql,
)
from watchloom.operators.series import filter_valid_samples
from watchloom.plans.alerting.jobs import alert_on_detected_incidents
from watchloom.plans.ingest.jobs import ingest_stream_to_raw_zone
from watchloom.plans.lake.jobs import transform_raw_metrics
from watchloom.plans.live import jobs
from watchloom.settings import DetectionSettings, Settings
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table
from watchloom.streaming.live_alerts import LiveAlertProcessor, over_limit_and_unusual


def batch_by_arrival_time(rows: list[dict], *split_minutes: float) -> list[list[dict]]:
    bounds = [at(-1e6), *map(at, split_minutes), at(1e6)]
    return [
        [row for row in rows if start <= row["received_at"] < end]
        for start, end in zip(bounds, bounds[1:])
    ]


def delete_last_commit(out_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just before the batch completes."""
    commit = max(out_dir.glob("checkpoints/*/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def resume(spark, tmp_path) -> Callable:
    """Run a job after each input batch, replaying the second-to-last batch, and return the final rows."""

    def run_batches(job: Callable, **batches_by_table: list[list[dict]]) -> list[dict]:
        batches = list(zip(*batches_by_table.values()))
        for batch_number, batch in enumerate(batches, start=1):
            if batch_number == len(batches):
                delete_last_commit(tmp_path / "out")
            result_df = job(
                spark,
                append_input_rows(
                    tmp_path / "data", **dict(zip(batches_by_table, batch))
                ),
                str(tmp_path / "out"),
            )
        return as_rows(result_df)

    return run_batches


def assert_matches_sql(rows: list[dict], query_name: str, tmp_path: Path) -> None:
    expected = run_sql(REFERENCE_QUERIES[query_name], tmp_path / "data")
    assert len(expected) > 0
    assert_same_rows(
        [{name: row[name] for name in expected.column_names} for row in rows], expected
    )


def test_hot_store_expires_points_and_cold_store_retains_them(resume, fleet, tmp_path):
    first, second, third = batch_by_arrival_time(fleet["metric_samples"], 1470, 2900)
    stores = resume(
        jobs.stream_hot_and_cold_store,
        metric_samples=[first, second[::2], third + second[1::2]],
    )
    assert_matches_sql(stores, "stream_hot_and_cold_store", tmp_path)
    assert len(read_json_rows(tmp_path / "out/events/storage.hot.updated")) == 3


def test_sliding_windows_include_late_points(resume, fleet, tmp_path):
    windows = resume(
        jobs.stream_window_aggregates,
        metric_samples=batch_by_arrival_time(fleet["metric_samples"], 1500),
    )
    assert_matches_sql(windows, "stream_window_aggregates", tmp_path)


def test_live_alerts_persist_history_and_open_incidents_across_batches(
    resume, fleet, tmp_path
):
    alerts = resume(
        jobs.stream_samples_to_alerts,
        metric_samples=batch_by_arrival_time(fleet["metric_samples"], 41, 52, 1491),
    )
    assert_matches_sql(alerts, "stream_samples_to_alerts", tmp_path)
    assert len(pq.read_table(tmp_path / "out/live/anomalies")) == sum(
        alert["anomalies"] for alert in alerts
    )
    late_ids = pq.read_table(tmp_path / "out/live/late_points")["event_id"].to_pylist()
    assert len(late_ids) == len(set(late_ids)) > 0


def test_live_alerts_are_rebuilt_after_backfill(resume, fleet, tmp_path):
    alerts = resume(
        jobs.stream_samples_to_alerts,
        metric_samples=batch_by_arrival_time(fleet["metric_samples"], 42)[::-1],
    )
    assert_matches_sql(alerts, "stream_samples_to_alerts", tmp_path)


def cpu(
    service: str, minute: float, value: float, received: float | None = None
) -> dict:
    timestamps = {
        "ts": at(minute),
        "received_at": at(minute if received is None else received),
    }
    keys = {
        "event_id": zlib.crc32(f"{service} {minute}".encode()),
        "service": service,
        "metric_name": "cpu",
    }
    return keys | timestamps | {"value": value}


def make_baseline_samples(service: str, minutes: range) -> list[dict]:
    return [cpu(service, minute, 30.0 + i % 3) for i, minute in enumerate(minutes)]


@pytest.mark.parametrize("empty_start", [False, True])
def test_live_alerts_handle_nulls_duplicates_and_reused_ids_in_any_batch(
    spark, tmp_path, empty_start
):
    spike = cpu("api", 40, 99)
    late = cpu("api", 20.5, 99, received=41)
    clock_skewed = cpu("api", 9000, 31, received=1)
    null_samples = [
        cpu("api", 39.5, 99) | {name: None}
        for name in ("ts", "service", "metric_name", "value", "received_at")
    ]
    first_batch = [
        *make_baseline_samples("api", range(40)),
        spike,
        spike,
        spike | {"ts": at(40.5)},
        late,
        late,
        clock_skewed,
        *null_samples,
    ]
    second_batch = [
        spike,
        spike | {"ts": at(42), "value": 400.0},
        cpu("api", 43, 900) | {"event_id": None},
    ]
    for rows in [[]] * empty_start + [first_batch, second_batch]:
        data_dir = append_input_rows(tmp_path / "data", metric_samples=rows)
        alerts = as_rows(
            jobs.stream_samples_to_alerts(spark, data_dir, str(tmp_path / "out"))
        )
    assert_matches_sql(alerts, "stream_samples_to_alerts", tmp_path)
    assert [alert["anomalies"] for alert in alerts] == [4]
    assert pq.read_table(tmp_path / "out/live/late_points")["event_id"].to_pylist() == [
        late["event_id"]
    ]


def test_backfill_does_not_rescore_or_rewrite_other_services(spark, tmp_path):
    def spy_detector(points_df: DataFrame) -> DataFrame:
        scored_counts.append(points_df.distinct().groupBy("service").count().collect())
        return over_limit_and_unusual(points_df, Settings())

    # The backfilled service reports so rarely that its lookback window spans several days.
    history = (
        make_baseline_samples("sparse", range(-9000, 0, 200))
        + make_baseline_samples("other", range(1440, 1500))
        + [cpu("other", 1500, 99)]
    )
    scored_counts = []
    out = OutputFolder(spark, str(tmp_path))
    files_by_batch = []
    for batch_id, points in enumerate(
        [history, [cpu("sparse", 5, 99), *history[-20:-15]]]
    ):
        samples_df = read_table(
            spark,
            append_input_rows(tmp_path / str(batch_id), metric_samples=points),
            "metric_samples",
        )
        batch_df = filter_valid_samples(samples_df, "received_at")
        processor = LiveAlertProcessor(
            out, "live", batch_df.schema, spy_detector, Settings()
        )
        processor.process(batch_df, batch_id)
        files_by_batch.append({*tmp_path.glob("live/a*/date=2025-01-31/**/*.parquet")})
    assert (
        scored_counts[1] == [("sparse", 31)]
        and files_by_batch[0] == files_by_batch[1] != set()
    )
    assert sorted(row["service"] for row in processor.alerts().collect()) == [
        "other",
        "sparse",
    ]


def test_late_points_update_or_retract_outbox_entries_without_requeuing(
    spark, tmp_path
):
    def ingest_and_get_outbox_keys(*points: dict) -> dict[str, tuple]:
        rules_and_stats_settings = Settings(
            detection=DetectionSettings(contamination=0, deviations=2)
        )
        data_dir = append_input_rows(
            tmp_path,
            metric_samples=list(points),
            context_events=[],
            app_logs=[],
            wiki_pages=[runbook],
        )
        rows = as_rows(
            jobs.stream_metrics_to_outbox(
                spark, data_dir, str(tmp_path / "out"), rules_and_stats_settings
            )
        )
        assert len(pq.read_table(tmp_path / "out/outbox")) == len(rows)
        assert {json.loads(row["payload"])["runbook_url"] for row in rows} == {
            "wiki/api"
        }
        return {
            (row["started_at"].minute, row["channel"]): row["idempotency_key"]
            for row in rows
        }

    runbook = {
        "page_id": 1,
        "crawl_date": at().date(),
        "space": "runbooks",
        "url": "wiki/api",
        "labels": ["api"],
    }
    initial = ingest_and_get_outbox_keys(
        *make_baseline_samples("api", range(40)), cpu("api", 41, 80), cpu("api", 48, 90)
    )
    assert initial.keys() == {(41, "jira"), (41, "slack"), (48, "jira"), (48, "slack")}
    # Late points move the start time earlier, merge the two incidents and raise the severity to critical.
    merged = ingest_and_get_outbox_keys(
        cpu("api", 40, 99, received=49), cpu("api", 45, 95, received=49)
    )
    assert (
        merged.keys() == {(40, "pagerduty"), (40, "slack")}
        and merged[40, "slack"] == initial[41, "slack"]
    )


def test_every_point_is_aggregated_pending_or_quarantined(resume, tmp_path):
    on_time = make_baseline_samples("api", range(131))
    clock_skewed = cpu("fast", 300, 1, received=1)
    late = cpu("api", 100.5, 1, received=125)
    backfill = cpu("api", 20.5, 1)
    batches = [
        [clock_skewed, *on_time[:10]],
        on_time[10:75],
        [*on_time[50:], late, backfill],
    ]
    closed_windows = resume(jobs.stream_closed_windows, metric_samples=batches)
    assert sorted((row["window_start"], row["points"]) for row in closed_windows) == [
        (at(0), 60),
        (at(60), 60),
    ]
    quarantined_ids = pq.read_table(tmp_path / "out/set_aside")["event_id"].to_pylist()
    assert sorted(quarantined_ids) == sorted([late["event_id"], backfill["event_id"]])
    assert (
        len(pq.read_table(tmp_path / "out/state/closed_windows/points"))
        == len(on_time) + 1
    )


def test_access_bursts_do_not_depend_on_order(resume, fleet, tmp_path):
    logs = fleet["app_logs"]
    bursts = resume(jobs.stream_failed_access_bursts, app_logs=[logs[100:], logs[:100]])
    assert_matches_sql(bursts, "stream_failed_access_bursts", tmp_path)


def test_error_join_handles_either_side_arriving_first(resume, fleet, tmp_path):
    batches = {
        name: [fleet[name][::2], fleet[name][1::2]]
        for name in ("incident_tickets", "app_logs")
    }
    assert_matches_sql(
        resume(jobs.stream_incident_error_join, **batches),
        "stream_incident_error_join",
        tmp_path,
    )


def test_older_action_does_not_overwrite_newer_status(resume, fleet, tmp_path):
    actions = fleet["alert_actions"]
    status = resume(
        jobs.stream_alert_status_upsert, alert_actions=[actions[::2], actions[1::2]]
    )
    assert_matches_sql(status, "stream_alert_status_upsert", tmp_path)
    published_ids = [
        event["detail"]["action_id"]
        for event in read_json_rows(tmp_path / "out/events/alert.resolved")
    ]
    assert sorted(published_ids) == sorted(
        {row["action_id"] for row in actions if row["action_type"] == "resolved"}
    )


def test_each_diagnosed_alert_is_queued_once(resume, fleet, tmp_path):
    append_input_rows(
        tmp_path / "data",
        **{name: fleet[name] for name in ("context_events", "app_logs", "wiki_pages")},
    )
    tickets = fleet["incident_tickets"]
    queued_alerts = resume(
        jobs.stream_incidents_to_outbox, incident_tickets=[tickets[:70], tickets[70:]]
    )
    assert_matches_sql(queued_alerts, "diagnosed_alert_channels", tmp_path)
    for alert in queued_alerts:
        payload = json.loads(alert["payload"])
        assert all(
            payload[name] == alert[name]
            for name in ("incident_id", "cause", "runbook_url")
        )
    assert (
        len(read_json_rows(tmp_path / "out/anomalies-rca"))
        == len(read_json_rows(tmp_path / "out/events"))
        == len(tickets)
    )


def test_all_batches_are_scored_with_same_saved_model(resume, fleet, tmp_path):
    samples = [row for row in fleet["apm_samples"] if row["ts"]]
    rekeyed_samples = [row | {"sample_id": -row["sample_id"]} for row in samples]
    scored_rows = resume(
        jobs.stream_model_scoring, apm_samples=[samples, rekeyed_samples + samples[:50]]
    )
    scores = {row["sample_id"]: row["score"] for row in scored_rows}
    assert len(scores) == len(scored_rows) > 1000
    assert all(
        0 < score == scores[-sample_id] < 1 for sample_id, score in scores.items()
    )
    assert set(pq.read_table(tmp_path / "out/scores")["model_version"].to_pylist()) == {
        1
    }
