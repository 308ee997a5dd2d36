"""Tests for the shuffle, per-task memory and collect costs that determine whether jobs scale to large tables."""

import gzip
import json
import math
import random
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from tests.support import at, append_input_rows
from watchloom.operators import groups, series
from watchloom.plans.lake import jobs as lake
from watchloom.plans.live import jobs as live
from watchloom.session import MAX_GROUP_ROWS_KEY, configure, materialize
from watchloom.settings import DEFAULTS
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table
from watchloom.streaming.live_alerts import LiveAlertProcessor, over_limit_and_unusual


def make_metric_sample(event_id: int, minutes: float, **overrides: object) -> dict:
    timestamps = {"ts": at(minutes), "received_at": at(minutes)}
    return (
        {"event_id": event_id, "service": "api", "metric_name": "cpu", "value": 1.0}
        | timestamps
        | overrides
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_dedup_after_single_shuffle(plan: str) -> None:
    post_shuffle, *pre_shuffle = re.split(r"\bExchange\b", plan)
    assert (
        len(pre_shuffle) == 1 and "Window" in post_shuffle and "Aggregate" not in plan
    ), plan


@pytest.fixture
def written_by(monkeypatch) -> Callable[[str], str]:
    """Return a function that looks up the physical plan of the latest write to a named table."""
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer: DataFrameWriter, path: str, *args: str) -> None:
        plans.append((path, get_executed_plan(writer._df)))
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return lambda name: [plan for path, plan in plans if path.endswith(f"/{name}")][-1]


def test_incremental_metric_load_shuffles_once(spark, tmp_path, written_by):
    (landing_dir := tmp_path / "landing").mkdir()
    for day, event_ids in enumerate([(1, 1, 2), (2, 3, 3)]):
        lines = "\n".join(
            json.dumps(make_metric_sample(n, n), default=lambda ts: ts.isoformat())
            for n in event_ids
        )
        (landing_dir / f"{day}.json.gz").write_bytes(gzip.compress(lines.encode()))
        result_df = lake.load_new_metric_files(
            spark, str(landing_dir), str(tmp_path / "out")
        )
        assert [row["points"] for row in result_df.collect()] == [max(event_ids)]
        assert_dedup_after_single_shuffle(written_by("metric_points"))


def test_hot_key_range_partition_count_is_bounded_by_row_count(spark, monkeypatch):
    session = configure(spark.newSession())
    partition_counts = []
    session.conf.set(MAX_GROUP_ROWS_KEY, 400)
    session.conf.set("spark.sql.shuffle.partitions", 50)

    def spy_materialize(df: DataFrame) -> DataFrame:
        partition_counts.extend(
            re.findall(r"rangepartitioning\(.*, (\d+)\)", get_executed_plan(df))
        )
        return materialize(df)

    monkeypatch.setattr(groups, "materialize", spy_materialize)
    df = session.range(1000).selectExpr("id", "id div 1000 AS key")
    numbered_df = groups.Groups.of(df, ["key"]).numbered(["id"], "place").rows()
    assert sorted(numbered_df.select("id", "place").collect()) == [
        (n, n + 1) for n in range(1000)
    ]
    assert partition_counts == ["10"]


def test_closing_hourly_window_avoids_buffering_full_task_input(
    spark, tmp_path, written_by
):
    data_dir = append_input_rows(
        tmp_path,
        metric_samples=[
            make_metric_sample(1, 1),
            make_metric_sample(1, 1),
            make_metric_sample(2, 2),
            make_metric_sample(3, 200),
        ],
    )
    assert [
        row["points"] for row in live.stream_closed_windows(spark, data_dir).collect()
    ] == [2]
    assert_dedup_after_single_shuffle(written_by("closed_windows/points"))


def test_sliding_window_points_are_shuffled_once_and_zstd_compressed(
    spark, tmp_path, written_by
):
    data_dir = append_input_rows(
        tmp_path,
        metric_samples=[
            make_metric_sample(1, 1),
            make_metric_sample(1, 1),
            make_metric_sample(2, 2),
        ],
    )
    windows_df = live.stream_window_aggregates(spark, data_dir, str(tmp_path / "out"))
    assert [row["points"] for row in windows_df.collect()] == [2] * 4
    assert_dedup_after_single_shuffle(written_by("window_points"))
    files = (tmp_path / "out/window_points").rglob("part-*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_each_lake_zone_shuffles_once_and_drops_only_exact_duplicates(
    spark, tmp_path, written_by
):
    rows = [
        make_metric_sample(n, 1, log_id=n, sample_id=n) for n in (1, 1, None, None)
    ] + [make_metric_sample(1, 2, log_id=1, sample_id=1)]
    data_dir = append_input_rows(
        tmp_path, metric_samples=rows, app_logs=rows, apm_samples=rows
    )
    counts_df = lake.catalog_and_query_lake(spark, data_dir).select(
        "metric_rows", "log_rows", "apm_rows"
    )
    assert counts_df.collect() == [(3, 3, 3)]
    for zone in lake.ZONE_TABLES:
        assert_dedup_after_single_shuffle(written_by(f"lake/{zone}"))


def test_union_telemetry_avoids_hash_aggregation(spark, tmp_path):
    rows = [make_metric_sample(n, 1, log_id=n, sample_id=n) for n in (1, 1, 2)]
    events_df = lake.union_telemetry(
        spark,
        append_input_rows(
            tmp_path, metric_samples=rows, app_logs=rows, apm_samples=rows
        ),
    )
    assert get_executed_plan(events_df).count(
        "Exchange"
    ) == 3 and "Aggregate" not in get_executed_plan(events_df)
    assert events_df.count() == 6


def test_union_telemetry_preaggregates_heavily_duplicated_rows_before_shuffle(
    crowded, tmp_path
):
    rows = [make_metric_sample(1, 1)] * 100 + [make_metric_sample(2, 1)] * 2
    events_df = lake.union_telemetry(
        crowded,
        append_input_rows(tmp_path, metric_samples=rows, app_logs=[], apm_samples=[]),
    )
    assert re.search(
        r"Exchange.*\n.*HashAggregate\(keys=\[[^]]*source_id",
        get_executed_plan(events_df),
    )
    assert sorted(events_df.select("type", "source_id").collect()) == [
        ("metric", 1),
        ("metric", 2),
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_union_telemetry_keeps_nulls_and_reused_ids_and_drops_only_exact_duplicates(
    request, session, tmp_path
):
    values = [None, math.nan, math.inf, -0.0, 0.0]
    measures = [{"value": value, "latency_ms": value, "cpu": value} for value in values]
    rows = [
        make_metric_sample(n, 1, log_id=n, sample_id=n, **fields)
        for n in (1, None)
        for fields in measures
    ] * 5
    rows += [
        {},
        {},
        *(
            make_metric_sample(2, 1, log_id=2, sample_id=2, service=name)
            for name in ("api", "API", "", None)
        ),
    ]
    data_dir = append_input_rows(
        tmp_path, metric_samples=rows, app_logs=rows, apm_samples=rows
    )
    events_df = lake.union_telemetry(request.getfixturevalue(session), data_dir)
    actual = events_df.selectExpr(
        "type", "source_id", "service", "string(coalesce(value, latency_ms, cpu))"
    ).collect()
    assert len(actual) == 3 * 13
    for event_type in ("log", "metric", "apm"):
        assert {row[2] for row in actual if row[:2] == (event_type, 2)} == {
            "api",
            "API",
            "",
            None,
        }
        assert {row[3] for row in actual if row[:2] == (event_type, 1)} == {
            None,
            "NaN",
            "Infinity",
            "0.0",
        }


def test_series_dedup_and_history_share_one_sort(spark, tmp_path):
    rows = [
        make_metric_sample(1, 1, value=-0.0),
        make_metric_sample(1, 1, value=0.0),
        make_metric_sample(2, 2),
        make_metric_sample(2, 2, value=2.0),
        make_metric_sample(2, 2),
    ]
    samples_df = read_table(
        spark, append_input_rows(tmp_path, metric_samples=rows), "metric_samples"
    )
    result_df = series.with_history(series.group_into_series(samples_df), 30)
    assert get_executed_plan(result_df).count(
        "Sort ["
    ) == 1 and "Aggregate" not in get_executed_plan(result_df)
    assert sorted(str(row["value"]) for row in result_df.collect()) == [
        "0.0",
        "1.0",
        "2.0",
    ]


@pytest.mark.parametrize("slots", [1, 1000])
def test_last_n_points_are_exact_for_dense_sparse_and_duplicated_series(
    spark, tmp_path, monkeypatch, slots
):
    monkeypatch.setattr(series, "_SERIES_SLOTS", slots)
    times = {
        "dense": range(183),
        "sparse": range(0, 9000, 700),
        "short": [0, 500],
        "burst": [0, *[90] * 9],
    }
    rows = [
        make_metric_sample(n, minutes, service=name)
        for name in times
        for n, minutes in enumerate(times[name])
    ]
    points_df = read_table(
        spark, append_input_rows(tmp_path, metric_samples=rows * 3), "metric_samples"
    )
    expected = [(name, n) for name in times for n in range(len(times[name]))[-5:]]
    assert sorted(
        series.get_last_n_points(points_df, 5).select("service", "event_id").collect()
    ) == sorted(expected)


def test_history_handoff_avoids_buffering_full_task_input(spark, tmp_path, written_by):
    live.stream_samples_to_alerts(
        spark,
        append_input_rows(
            tmp_path, metric_samples=[make_metric_sample(n, n) for n in range(200)]
        ),
    )
    assert not re.search(
        r"Exchange.*\n.*HashAggregate\(keys=\[[^]]*event_id",
        written_by("slot=0/points"),
    )
    assert_dedup_after_single_shuffle(written_by("live/points"))


def test_detector_receives_unshuffled_batch_with_history_for_its_services_only(
    spark, tmp_path
):
    session = configure(spark.newSession())
    detector_calls = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def spy_detector(points_df: DataFrame) -> DataFrame:
        detector_calls.append(
            (
                get_executed_plan(points_df),
                sorted(row["event_id"] for row in points_df.collect()),
            )
        )
        return over_limit_and_unusual(points_df, DEFAULTS)

    for batch_id, rows in enumerate(
        [
            [make_metric_sample(1, 1), make_metric_sample(2, 1, service="db")],
            [make_metric_sample(3, 2)],
        ]
    ):
        samples_df = read_table(
            session,
            append_input_rows(tmp_path / str(batch_id), metric_samples=rows),
            "metric_samples",
        )
        batch_df = series.filter_valid_samples(samples_df, "received_at")
        output = OutputFolder(session, str(tmp_path / "out"))
        LiveAlertProcessor(
            output, "live", batch_df.schema, spy_detector, DEFAULTS
        ).process(batch_df, batch_id)
    assert [event_ids for _, event_ids in detector_calls] == [[1, 2], [1, 3]]
    assert "Exchange" not in detector_calls[0][0].split("FileScan")[0]


def test_micro_batch_steps_share_input_scans(spark, tmp_path):
    def count_rows(record_batches: Iterator) -> Iterator:
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    output = OutputFolder(spark, str(tmp_path / "out"))
    scan_counts = []
    for batch_id, minutes in enumerate([range(100), range(100, 200)]):
        rows = [make_metric_sample(n, n) for n in minutes] + [
            make_metric_sample(-1, 0, received_at=at(minutes[-1]))
        ]
        samples_df = read_table(
            spark,
            append_input_rows(tmp_path / str(batch_id), metric_samples=rows),
            "metric_samples",
        )
        rows_read = spark.sparkContext.accumulator(0)
        batch_df = series.filter_valid_samples(
            samples_df.mapInArrow(count_rows, samples_df.schema), "received_at"
        )
        detector = partial(over_limit_and_unusual, settings=DEFAULTS)
        LiveAlertProcessor(output, "live", batch_df.schema, detector, DEFAULTS).process(
            batch_df, batch_id
        )
        scan_counts.append(rows_read.value / len(rows))
    assert scan_counts[0] <= 5 and scan_counts[1] <= 7, scan_counts


def make_mixed_series(
    spark: SparkSession, folder: Path, max_group_rows: int
) -> groups.Groups:
    """Build noisy, constant and single-point series, using Arrow batches smaller than the lookback window."""
    session = configure(spark.newSession())
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set(MAX_GROUP_ROWS_KEY, max_group_rows)
    values = {
        "noisy": [1e150, *(rng.gauss(5, 1) for _ in range(150))],
        "flat": [0.1] * 45,
        "single": [3.0],
    }
    rows = [
        make_metric_sample(n, n // 3, service=name, value=value)
        for name in values
        for n, value in enumerate(values[name])
    ]
    return series.group_into_series(
        read_table(
            session, append_input_rows(folder, metric_samples=rows), "metric_samples"
        )
    )


@pytest.mark.parametrize("group_limit", [50, 1000])
def test_history_exactly_matches_sliding_window_frame_without_using_one(
    spark, tmp_path, group_limit
):
    grouped_series = make_mixed_series(spark, tmp_path, group_limit)
    window = Window.partitionBy(*series.SERIES_KEYS).orderBy(*series.SERIES_ORDER)
    rolling_stats = (
        agg_fn("value").over(window.rowsBetween(-30, -1))
        for agg_fn in (F.count, F.avg, F.stddev_samp)
    )
    expected_df = grouped_series.rows().select(
        "*", *rolling_stats, F.lag("value").over(window)
    )
    result_df = series.with_history(grouped_series, 30)
    assert "stddev" not in get_executed_plan(result_df)
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_moving_average_uses_one_pass_and_resets_per_series(spark, tmp_path):
    grouped_series = make_mixed_series(spark, tmp_path, 1000)
    result_df = series.with_moving_average(grouped_series, 0.3, 30)
    assert (
        get_executed_plan(result_df).count("Window ")
        == get_executed_plan(grouped_series.rows()).count("Window ") + 1
    )
    for _, points in result_df.toPandas().sort_values("event_id").groupby("service"):
        expected = points["value"].ewm(alpha=0.3, adjust=False).mean().shift()
        pd.testing.assert_series_equal(
            points["expected"], expected, check_names=False, rtol=1e-12, atol=0
        )


@pytest.fixture
def stock_file_system(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_impl = hadoop_conf.get("fs.file.impl")
    hadoop_conf.unset("fs.file.impl")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    yield
    hadoop_conf.set("fs.file.impl", original_impl)
    hadoop_conf.unset("fs.file.impl.disable.cache")


def test_log_partition_is_single_file_and_corruption_is_detected(
    spark, tmp_path, stock_file_system
):
    data_dir = append_input_rows(
        tmp_path, app_logs=[make_metric_sample(1, 1, log_id=1)], service_catalog=[]
    )
    logs_df = lake.etl_logs_to_transformed(spark, data_dir, str(tmp_path))
    (path,) = (tmp_path / "transformed/logs/date=2025-01-30/service=api").iterdir()
    assert logs_df.select("log_id").collect() == [(1,)]
    # Simulate corruption by flipping one bit in the ID column.
    id_column = pq.read_metadata(path).row_group(0).column(0)
    content = bytearray(path.read_bytes())
    content[id_column.data_page_offset + id_column.total_compressed_size - 1] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum"):
        logs_df.collect()
