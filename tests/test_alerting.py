"""Tests for alert storms, rule alerts, retries and queue health, with hand-computed expected results."""

import json

import pyarrow.parquet as pq

from tests.support import as_rows, at, append_input_rows, read_json_rows
from watchloom.plans.alerting import jobs
from watchloom.settings import DeliverySettings, Rule, Settings

CONTEXT = {
    "service_catalog": [
        {
            "service": "api",
            "team": "red",
            "callees": ["db"],
            "on_call": [{"engineer": "bo", "starts_at": at()}],
        }
        | {"routes": [{"incident_type": "hot", "channel": "email", "target": "team"}]}
    ],
    "wiki_pages": [
        dict(
            page_id=1,
            crawl_date=at().date(),
            space="runbooks",
            url="wiki/api",
            labels=["api"],
        )
    ],
    "context_events": [
        {"context_id": 7, "kind": "deploy", "service": "api", "starts_at": at()}
    ],
    "app_logs": [],
}


def test_alert_storm_is_suppressed_and_queued_alerts_are_enriched(spark, tmp_path):
    tickets = [
        dict(
            incident_id=f"{minute:02}",
            service="api",
            incident_type=incident_type,
            started_at=at(),
            detected_at=at(minute),
        )
        for minute, incident_type in {
            1: "a",
            2: "a",
            3: "b",
            4: None,
            5: "c",
            6: "c",
            59: None,
            60: "a",
        }.items()
    ]
    data_dir = append_input_rows(tmp_path, incident_tickets=tickets, **CONTEXT)
    for _ in range(2):
        alerts = as_rows(
            jobs.queue_complete_alerts(spark, data_dir, str(tmp_path)).orderBy(
                "incident_id"
            )
        )
    outcomes = [alert["duplicate_of"] or alert["outcome"] for alert in alerts]
    assert outcomes == [
        "queued",
        "01",
        "queued",
        "queued",
        "capped",
        "05",
        "04",
        "queued",
    ]
    assert sorted(pq.read_table(tmp_path / "outbox")["incident_id"].to_pylist()) == [
        "01",
        "03",
        "04",
        "60",
    ]
    assert sorted(pq.read_table(tmp_path / "held_back")["incident_id"].to_pylist()) == [
        "02",
        "05",
        "06",
        "59",
    ]
    expected_context = {
        "engineer": "bo",
        "runbook_url": "wiki/api",
        "cause": "deploy",
        "blast_radius": ["db"],
    }
    assert (
        json.loads(alerts[0]["payload"]).items()
        >= (expected_context | {"recommended_actions": ["Rollback deploy 7"]}).items()
    )


def test_rule_alerts_are_queued_once_when_late_data_shifts_start_time(spark, tmp_path):
    def append_and_route(*minutes: int) -> list[tuple]:
        points = [
            dict(event_id=n, ts=at(n), service="api", metric_name="cpu", value=99)
            for n in minutes
        ]
        alerts_df = jobs.route_rule_hits(
            spark,
            append_input_rows(tmp_path, metric_samples=points),
            str(tmp_path),
            settings,
        )
        assert set(alerts_df.select("engineer", "runbook_url", "cause").collect()) == {
            ("bo", "wiki/api", "deploy")
        }
        return sorted(
            alerts_df.selectExpr("minute(started_at)", "hits", "target").collect()
        )

    conditions = {"metric": "cpu", "threshold": 90}
    rules = [
        Rule("hot", "threshold", conditions, severity="medium"),
        Rule("silent", "threshold", conditions, alert=False),
    ]
    settings = Settings(rules=rules)
    append_input_rows(tmp_path, **CONTEXT)
    targets = ["#notifications", "team"]
    assert append_and_route(10, 15, 21) == [
        (*run, target) for run in [(10, 2), (21, 1)] for target in targets
    ]
    assert append_and_route(6) == [
        (*run, target) for run in [(6, 3), (21, 1)] for target in targets
    ]
    assert len(pq.read_table(tmp_path / "outbox")) == 4


def attempts(key: int, *timed_outcomes: tuple[float, str | None]) -> list[dict]:
    return [
        dict(
            attempt_id=1000 * key + seconds,
            idempotency_key=key,
            attempted_at=at(seconds=seconds),
            outcome=outcome,
        )
        for seconds, outcome in timed_outcomes
    ]


ENTRIES = [
    dict(
        idempotency_key=key,
        channel="slack",
        priority="low",
        queued_at=at(),
        payload="{}",
    )
    for key in range(7)
]
ATTEMPTS = [
    *attempts(1, (-9, "delivered")),
    *attempts(2, (1, "rejected"), (2, "delivered")),
    *attempts(3, *((seconds, None) for seconds in (1, 2, 3, 4, 300))),
    *attempts(4, (1, "timeout"), (240, "timeout")),
    *attempts(5, (1, "timeout"), (241, "timeout")),
    *attempts(6, (5, "delivered")),
    *attempts(99, (1, "rejected")),
]


def test_retries_back_off_and_delivered_entries_are_removed_from_both_queues(
    spark, tmp_path
):
    def read_queues() -> list[tuple]:
        rows = pq.read_table(tmp_path / "delivery_queues").to_pylist()
        return sorted(
            (row["idempotency_key"], row["queue"], row["dead_reason"], row["payload"])
            for row in rows
        )

    data_dir = append_input_rows(
        tmp_path, outbox_entries=ENTRIES * 2, delivery_attempts=ATTEMPTS * 2
    )
    decisions = as_rows(
        jobs.retry_failed_deliveries(spark, data_dir, str(tmp_path)).orderBy(
            "idempotency_key"
        )
    )
    assert [row["decision"] for row in decisions] == [
        "send",
        "done",
        "done",
        "dead_letter",
        "retry",
        "wait",
        "done",
    ]
    assert [decisions[key]["next_attempt_at"] for key in (0, 3, 4, 5)] == [
        at(),
        None,
        at(5),
        at(5, seconds=1),
    ]
    assert read_queues() == [
        (0, "send", None, "{}"),
        (3, "dead", "exhausted", "{}"),
        (4, "send", None, "{}"),
    ]
    append_input_rows(
        tmp_path,
        delivery_attempts=attempts(3, (9, "delivered"))
        + attempts(4, (299, "delivered")),
    )
    jobs.retry_failed_deliveries(spark, data_dir, str(tmp_path))
    assert read_queues() == [(0, "send", None, "{}")]


def test_queue_health_metrics_and_alarms(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path, outbox_entries=ENTRIES * 2, delivery_attempts=ATTEMPTS * 2
    )
    settings = Settings(delivery=DeliverySettings(max_attempts=6, max_backlog=4))
    for _ in range(2):
        health_df = jobs.monitor_alert_queues(
            spark, data_dir, str(tmp_path), settings
        ).orderBy("bucket_start")
    assert [row[2:] for row in health_df.collect()] == [
        (7, 12, 9, 2, 1, 1, 4, True),
        (0, 1, 1, 0, 0, 0, 4, False),
    ]
    assert len(read_json_rows(tmp_path / "events")) == 1
