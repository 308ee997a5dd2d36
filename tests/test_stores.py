"""Tests for persisted job outputs and their behavior on reruns."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_rows,
    assert_same_rows,
    at,
    append_input_rows,
    read_json_rows,
)
from watchloom.plans.alerting.jobs import alert_on_detected_incidents, dispatch_alerts
from watchloom.plans.diagnosis.jobs import incident_context_payload, write_rca_reports
from watchloom.plans.knowledge.jobs import learn_from_resolved_incidents
from watchloom.plans.lake import jobs as lake
from watchloom.plans.topology.jobs import load_dependency_map
from watchloom.sources.archive import TieredTable
from watchloom.sources.lake import LakeDatabase
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table
from watchloom.sources.versions import VersionStore


def make_log_record(log_id: int, day: float | None, **overrides: object) -> dict:
    return {
        "log_id": log_id,
        "ts": day and at(days=day),
        "service": "api",
        "received_at": at(),
    } | overrides


def test_append_skips_existing_keys_and_upsert_replaces_them(spark, tmp_path):
    def make_df(*rows: tuple):
        return spark.createDataFrame(rows, "id INT, text STRING, part INT")

    table = OutputFolder(spark, str(tmp_path)).table("t", ["part"])
    table.append_new(make_df((1, "old", 0), (2, "old", 0), (3, "old", None)), ["id"])
    table.append_new(make_df((3, "again", None), (4, "new", 1)), ["id"])
    files_before = set((tmp_path / "t/part=1").iterdir())
    table.upsert(make_df((2, "changed", 0)), ["id"])
    assert_same_rows(
        table.read(make_df().schema),
        make_df((1, "old", 0), (2, "changed", 0), (3, "old", None), (4, "new", 1)),
    )
    assert set((tmp_path / "t/part=1").iterdir()) == files_before


def test_upsert_recovers_from_crash_during_partition_swap(spark, tmp_path, monkeypatch):
    def make_df(*ids: int, text: str = "new"):
        return spark.createDataFrame(
            [(n, text, 0) for n in ids], "id INT, text STRING, part INT"
        )

    def crash_during_swap(*_: object) -> None:
        shutil.rmtree(tmp_path / "t/part=0")
        raise SystemExit

    table = OutputFolder(spark, str(tmp_path)).table("t", ["part"], "json")
    table.upsert(make_df(1).union(make_df(2, text="old")), ["id"])
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(type(table), "replace_partitions", crash_during_swap)
        table.upsert(make_df(2), ["id"])
    table.upsert(make_df(3), ["id"])
    assert_same_rows(table.read(make_df().schema), make_df(1, 2, 3))


def test_indexed_upsert_moves_and_deletes_keys_without_rewriting_unchanged_rows(
    spark, tmp_path
):
    def make_df(*rows: tuple):
        return spark.createDataFrame(rows, "id INT, text STRING, day INT, name STRING")

    table = OutputFolder(spark, str(tmp_path)).table(
        "t", ["day", "name"], indexed_by=["id"]
    )
    table.upsert(
        make_df((1, "moves", 1, "a/b=%ü"), (2, "goes", 2, None), (3, "stays", 3, "c")),
        ["id"],
    )
    files_before = set(tmp_path.glob("t/day=3/*/*"))
    table.upsert(make_df((3, "stays", 3, "c"), (4, "new", 3, "c")), ["id"])
    assert files_before < set(tmp_path.glob("t/day=3/*/*"))
    table.upsert(
        make_df((1, "moved", 9, "a")), ["id"], withdrawn=make_df((2, "", 7, ""))
    )
    assert_same_rows(
        table.read(make_df().schema),
        make_df((1, "moved", 9, "a"), (3, "stays", 3, "c"), (4, "new", 3, "c")),
    )


def test_replace_within_preserves_other_partitions_above_listing_limit(
    spark, tmp_path, monkeypatch
):
    def make_df(*days: int):
        return spark.createDataFrame([(day, day) for day in days], "id INT, day INT")

    monkeypatch.setattr("watchloom.sources.store.MAX_LISTED_FOLDERS", 1)
    table = OutputFolder(spark, str(tmp_path)).table("t", ["day"])
    table.replace(make_df(1, 2, 3))
    table.replace_within(make_df(1), make_df(1, 2).select("day"))
    assert_same_rows(table.read(make_df().schema), make_df(1, 3))


def test_ticket_moved_across_midnight_does_not_duplicate_report_event_or_alert(
    spark, tmp_path
):
    empty_tables = dict.fromkeys(
        ["context_events", "app_logs", "service_catalog", "wiki_pages"], []
    )
    for minutes in (5, -5):
        ticket = {
            "incident_id": "INC-1",
            "service": "api",
            "started_at": at(minutes),
            "detected_at": at(minutes),
        }
        data_dir = append_input_rows(
            tmp_path / str(minutes), incident_tickets=[ticket], **empty_tables
        )
        write_rca_reports(spark, data_dir, str(tmp_path))
        assert dispatch_alerts(spark, data_dir, str(tmp_path)).count() == 1
    assert [
        report["started_at"][:16]
        for report in read_json_rows(tmp_path / "anomalies-rca")
    ] == ["2025-01-29T23:55"]
    assert len(read_json_rows(tmp_path / "events")) == 1


def test_rerun_adds_no_knowledge_entries(spark, fleet_dir, tmp_path):
    first, second = (
        as_rows(learn_from_resolved_incidents(spark, fleet_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(second, first)


def test_retried_append_ignores_uncommitted_files(spark, tmp_path):
    spark.range(3).write.parquet(
        str(tmp_path / "t/_temporary/0/task_202501300000_0001_m_000000")
    )
    table = OutputFolder(spark, str(tmp_path)).table("t")
    table.append_new(spark.range(3), ["id"])
    assert_same_rows(table.read(spark.range(3).schema), spark.range(3))


def test_escalated_incident_is_queued_only_for_new_destinations(spark, tmp_path):
    catalog = [
        {
            "service": "api",
            "routes": [{"channel": "email", "target": "team"}],
            "on_call": [{"engineer": "bo", "starts_at": at()}],
        }
    ]
    for severity in ("medium", "high"):
        ticket = {
            "incident_id": 'I "1"',
            "service": "api",
            "severity": severity,
            "summary": "slow",
            "detected_at": at(),
        }
        data_dir = append_input_rows(
            tmp_path / severity,
            incident_tickets=[ticket],
            service_catalog=catalog,
            wiki_pages=[],
        )
        queued_alerts = as_rows(dispatch_alerts(spark, data_dir, str(tmp_path / "out")))
    assert sorted(alert["target"] for alert in queued_alerts) == [
        "#alerts",
        "#notifications",
        "team",
        "ticket",
    ]
    assert len({alert["idempotency_key"] for alert in queued_alerts}) == 4
    for alert in queued_alerts:
        payload = json.loads(alert["payload"])
        assert (payload["incident_id"], payload["summary"], payload["engineer"]) == (
            'I "1"',
            "slow",
            "bo",
        )


@pytest.fixture
def bad_deploy(spark, tmp_path) -> str:
    """Write input tables for a deploy followed 20 minutes later by high CPU, high memory and database errors."""
    samples = [
        dict(
            event_id=100 * metric_index + n,
            ts=at(n),
            service="api",
            metric_name=metric,
            value=99.0 if n >= 40 else 30.0 + n % 3,
        )
        for metric_index, metric in enumerate(["cpu", "memory"])
        for n in range(42)
    ]
    return append_input_rows(
        tmp_path / "data",
        metric_samples=samples,
        context_events=[
            {
                "context_id": 7,
                "kind": "deploy",
                "service": "api",
                "title": "v2",
                "starts_at": at(20),
            }
        ],
        app_logs=[
            make_log_record(
                1,
                41 / 1440,
                level="error",
                status=503,
                message="database query timed out",
            )
        ],
        wiki_pages=[
            {
                "page_id": 1,
                "crawl_date": at().date(),
                "space": "runbooks",
                "url": "wiki/api",
                "labels": ["api"],
            }
        ],
        incident_tickets=[
            {"incident_id": "INC-1", "service": "api", "started_at": at(40)}
        ],
        monitor_signals=[
            {"service": "api", "metric_name": "cpu", "ts": at(45), "flagged": True}
        ],
        service_catalog=[],
    )


def test_bad_deploy_raises_one_alert_recommending_rollback(spark, bad_deploy, tmp_path):
    (alert,) = as_rows(
        alert_on_detected_incidents(spark, bad_deploy, str(tmp_path / "out"))
    )
    assert (alert["cause"], alert["severity"], alert["runbook_url"]) == (
        "deploy",
        "critical",
        "wiki/api",
    )
    assert alert["summary"] == "4 anomalies in cpu, memory" and alert["channels"] == [
        "pagerduty",
        "slack",
    ]
    assert (
        alert["recommended_actions"][0] == "Rollback deploy 7"
        and "database" in alert["recommended_actions"][1]
    )
    assert "v2" in alert["evidence"][0] and "timed out" in alert["evidence"][1]
    assert len(pq.read_table(tmp_path / "out/outbox/severity=critical")) == 2


def test_prompt_includes_incident_id_and_all_keywords(spark, bad_deploy):
    (context,) = as_rows(incident_context_payload(spark, bad_deploy))
    assert context["keywords"] == ["503", "api", "cpu"]
    assert all(word in context["prompt"] for word in ["INC-1", *context["keywords"]])


def test_log_etl_rerun_overwrites_only_affected_dates(spark, tmp_path):
    initial_logs = [
        make_log_record(1, 1),
        make_log_record(2, 2),
        make_log_record(3, None),
        make_log_record(5, 2, service="gone/=%"),
    ]
    runs = {
        "first": initial_logs,
        "second": [make_log_record(4, 2), make_log_record(3, None)],
    }
    for name, logs in runs.items():
        result_df = lake.etl_logs_to_transformed(
            spark,
            append_input_rows(tmp_path / name, app_logs=logs, service_catalog=[]),
            str(tmp_path),
        )
    assert sorted(row["log_id"] for row in result_df.collect()) == [1, 4]
    assert pq.read_table(tmp_path / "rejected/logs")["log_id"].to_pylist() == [3]
    assert (tmp_path / "transformed/logs/date=2025-01-31/service=api").is_dir()
    assert (
        "log_id BIGINT" in read_json_rows(tmp_path / "catalog/tables/logs")[0]["schema"]
    )


def test_catalog_discovers_new_partitions(spark, tmp_path):
    for day in (1, 2):
        data_dir = append_input_rows(
            tmp_path / f"day{day}",
            app_logs=[make_log_record(day, day)],
            metric_samples=[],
            apm_samples=[],
        )
        result_df = lake.catalog_and_query_lake(
            spark,
            data_dir,
            str(tmp_path / "out"),
            "SELECT count(DISTINCT day) FROM {logs}",
        )
        assert result_df.first()[0] == day


def test_catalog_schema_evolves_when_new_partition_adds_column(spark, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    for df in (out.one_row(id=1, day=1), out.one_row(id=2, region="eu", day=2)):
        out.table("zone", ["day"]).replace_partitions(df)
        table_name = LakeDatabase(out).register(
            "zone", out.table("zone", ["day"]), df.schema
        )
    assert sorted(spark.table(table_name).select("id", "region").collect()) == [
        (1, None),
        (2, "eu"),
    ]


def test_metric_load_reads_only_new_files_and_merges_late_rows(spark, tmp_path):
    def write_landing_file(name: str, *points: tuple[int, int, int]) -> None:
        records = (
            {
                "event_id": n,
                "ts": at(days=day).isoformat(),
                "received_at": at(days=received_day).isoformat(),
            }
            | {"service": "api", "metric_name": "cpu", "value": n}
            for n, day, received_day in points
        )
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / name).write_text("\n".join(map(json.dumps, records)))

    def run_load() -> list[tuple]:
        result_df = lake.load_new_metric_files(
            spark, str(tmp_path / "landing"), str(tmp_path / "out")
        )
        return (
            result_df.orderBy("point_date")
            .select("points", "mean_value", "late_points")
            .collect()
        )

    write_landing_file("monday", (1, 0, 0), (1, 0, 0))
    assert run_load() == [(1, 1.0, 0)]
    write_landing_file("tuesday", (1, 0, 0), (2, 0, 1), (3, 1, 1))
    write_landing_file("monday", (9, 0, 0))
    assert run_load() == run_load() == [(2, 1.5, 1), (1, 3.0, 0)]


def test_archiving_handles_failed_runs_reruns_and_late_rows(spark, tmp_path):
    def append_live_logs(name: str, logs: list[dict]):
        logs_df = read_table(
            spark, append_input_rows(tmp_path / name, app_logs=logs), "app_logs"
        ).withColumn("day", F.to_date("ts"))
        logs_df.write.mode("append").partitionBy("day").parquet(str(tmp_path / "live"))
        return TieredTable(
            str(tmp_path / "live"),
            logs_df.schema,
            OutputFolder(spark, str(tmp_path / "out")),
        )

    def get_ids_by_tier() -> list[list[int]]:
        return [
            sorted(row["log_id"] for row in tier.collect())
            for tier in (table.archived(), table.live())
        ]

    table = append_live_logs(
        "first",
        [
            make_log_record(1, 1),
            make_log_record(1, 1),
            make_log_record(2, 2),
            make_log_record(3, 3),
            make_log_record(4, 4),
            make_log_record(5, None),
        ],
    )
    table.archive(keep_days=1)
    (tmp_path / "out/archive/rows/run=1/_SUCCESS").unlink()
    assert get_ids_by_tier() == [[], [1, 1, 2, 3, 4, 5]]
    table.archive(keep_days=1)
    append_live_logs("late", [make_log_record(6, 1)])
    summary_df = lake.archive_aged_logs(spark, table.live_dir, table.out.root)
    assert sorted(
        (row["tier"], row["month"] or "", row["row_count"])
        for row in summary_df.collect()
    ) == [
        ("archive", "2025-01", 3),
        ("archive", "2025-02", 1),
        ("live", "", 1),
        ("live", "2025-02", 2),
    ]
    table.archive(keep_days=1)
    assert get_ids_by_tier() == [[1, 1, 2, 6], [3, 4, 5]]
    assert sorted(
        event["detail"]["rows"] for event in read_json_rows(tmp_path / "out/events")
    ) == [1, 3]


def test_archiving_loses_no_rows_when_file_names_are_reused_or_source_files_expire(
    spark, tmp_path
):
    def write_live_partition(day: int, *log_ids: int) -> None:
        data_dir = append_input_rows(
            tmp_path / str(log_ids[0]),
            app_logs=[make_log_record(log_id, day) for log_id in log_ids],
        )
        partition_dir = tmp_path / f"live/day={at(days=day).date()}"
        shutil.copytree(
            f"{data_dir}/app_logs.parquet",
            partition_dir,
            copy_function=shutil.copy,
            dirs_exist_ok=True,
        )

    def delete_files(paths_df) -> None:
        for (path,) in paths_df.collect():
            Path(path.removeprefix("file:")).unlink()

    def archive_and_get_ids(**options) -> list[list[int]]:
        lake.archive_aged_logs(
            spark, str(tmp_path / "live"), str(tmp_path / "out"), **options
        )
        return [
            sorted(row["log_id"] for row in spark.table(view).collect())
            for view in ("archive_logs", "live_logs")
        ]

    write_live_partition(1, 1)
    write_live_partition(5, 2)
    assert archive_and_get_ids() == [[1], [2]]
    write_live_partition(1, 3, 4, 5)
    assert (
        archive_and_get_ids(expire=delete_files)
        == archive_and_get_ids()
        == [[1, 3, 4, 5], [2]]
    )
    assert pq.read_table(tmp_path / "live")["log_id"].to_pylist() == [2]


def test_dependency_map_preserves_call_order_and_leaf_nodes(spark, tmp_path):
    (tmp_path / "map.json").write_text(
        json.dumps({"a": ["b", None, "c", "b"], "b": []}, indent=2)
    )
    edges = set(map(tuple, load_dependency_map(spark, str(tmp_path)).collect()))
    expected_calls = {("a", 0, "b", True), ("a", 2, "c", True), ("a", 3, "b", True)}
    assert edges == expected_calls | {("b", None, None, True), ("c", None, None, False)}


def test_only_published_and_promoted_versions_become_current(spark, tmp_path):
    versions = VersionStore(OutputFolder(spark, str(tmp_path)), "model")
    assert versions.current() is None
    for promoted in (True, True, False):
        versions.publish(versions.next(), {"promoted": promoted})
    Path(versions.path(4, "half_written")).mkdir(parents=True)
    assert (versions.current(), versions.current(before=2), versions.next()) == (
        2,
        1,
        5,
    )
