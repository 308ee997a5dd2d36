"""Tests for the side outputs that jobs write in addition to their result."""

import pyarrow.parquet as pq
import pytest

from tests.support import at, append_input_rows, read_json_rows
from watchloom.cli import discover_jobs
from watchloom.sources.tables import SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given input tables and collect its result. Omitted tables are empty."""

    def run_job(name: str, **tables: list[dict]) -> list:
        data_dir = append_input_rows(
            tmp_path / "data", **dict.fromkeys(SCHEMAS, []) | tables
        )
        return discover_jobs()[name](spark, data_dir, str(tmp_path)).collect()

    return run_job


@pytest.fixture
def stored(tmp_path):
    def read_rows(table: str, *columns: str) -> list[tuple]:
        return sorted(
            tuple(row.values())
            for row in pq.read_table(
                tmp_path / table, columns=list(columns)
            ).to_pylist()
        )

    return read_rows


def test_rerun_overwrites_snapshot_and_edges(run, tmp_path):
    run(
        "topology_status_snapshots",
        incident_tickets=[{"incident_id": "1", "service": "db", "detected_at": at()}],
    )
    run(
        "topology_status_snapshots",
        service_catalog=[{"service": "api", "callees": ["db", "db"]}],
    )
    snapshot = read_json_rows(
        tmp_path / "topology/snapshots/year=2025/month=1/day=30/hour=0"
    )
    assert sorted((row["status"], row["callees"]) for row in snapshot) == [
        ("critical", []),
        ("warning", ["db"]),
    ]


def test_service_table_includes_undeclared_callees(spark, stored, tmp_path):
    (tmp_path / "maps").mkdir()
    (tmp_path / "maps/map.json").write_text('{"api": ["db"]}')
    discover_jobs()["load_dependency_map"](spark, str(tmp_path / "maps"), str(tmp_path))
    assert stored("topology/services", "service") == [("api",), ("db",)]


def test_graph_has_node_for_every_edge_endpoint(run, stored):
    run(
        "build_knowledge_graph",
        service_catalog=[{"service": "api", "team": "red", "callees": ["db:1"]}],
    )
    assert stored("knowledge/graph/nodes", "kind", "name") == [
        ("service", "api"),
        ("service", "db:1"),
        ("team", "red"),
    ]


def test_page_vectors_include_metadata(run, stored):
    page = dict(
        page_id=1,
        crawl_date=at().date(),
        title="Disks",
        url="wiki/1",
        labels=["db"],
        markup="markdown",
    )
    run("embed_pages_lexical", wiki_pages=[page])
    assert stored("knowledge/page_vectors", "title", "url", "labels", "weights") == [
        ("Disks", "wiki/1", ["db"], [1])
    ]


def test_samples_missing_timestamp_or_service_are_quarantined_once(run, stored):
    samples = [
        {"sample_id": 1, "ts": at()},
        {"sample_id": 2, "service": "a"},
        dict(sample_id=3, ts=at(), service="a"),
    ]
    for _ in range(2):
        run("etl_apm_to_transformed", apm_samples=samples)
    assert stored("rejected/apm", "sample_id") == [(1,), (2,)]


def test_each_envelope_is_valid_or_dead_lettered(run, stored, fleet):
    dead_letters = {
        row["sequence_no"]
        for row in run("envelope_dead_letters", stream_records=fleet["stream_records"])
    }
    sequence_nos = [row["sequence_no"] for row in fleet["stream_records"]]
    assert stored("envelopes", "sequence_no", "outcome") == [
        (n, "dead" if n in dead_letters else "valid") for n in sequence_nos
    ]
    assert 0 < len(dead_letters) < len(sequence_nos)


def test_late_access_failures_are_quarantined_and_not_counted(run, stored):
    denied_logs = [
        dict(
            log_id=n, ts=at(), user_id=1, status=401, received_at=at(10, seconds=n // 5)
        )
        for n in range(6)
    ]
    assert run("stream_failed_access_bursts", app_logs=denied_logs) == []
    assert stored("access/late", "log_id") == [(5,)]
