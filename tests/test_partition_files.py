"""Tests for tables with many small partitions, whose files are written, committed and read directly by Spark tasks."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, append_input_rows
from watchloom.plans.lake import jobs as lake
from watchloom.session import configure, materialize
from watchloom.sources.files import list_files_in_subfolders
from watchloom.sources.store import Table


def partitions(folder: Path) -> list[str]:
    """Return the relative partition path of each committed Parquet file, sorted."""
    return sorted(
        str(path.parent.relative_to(folder)) for path in folder.rglob("part-*.parquet")
    )


@pytest.fixture
def saved_through_hadoop(monkeypatch) -> list[str]:
    saved_paths = []
    original_save = DataFrameWriter.save

    def spy_save(writer: DataFrameWriter, path: str, *args: str) -> None:
        saved_paths.append(path)
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return saved_paths


@pytest.fixture
def loaded_through_hadoop(monkeypatch) -> list[dict]:
    """Record the options of each ``DataFrameReader.load`` call on the transformed zone."""
    load_options = []
    original_load = DataFrameReader.load

    def spy_load(reader: DataFrameReader, paths: list[str], *args, **options):
        if any("/transformed/" in path for path in paths):
            load_options.append(options)
        return original_load(reader, paths, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    return load_options


@pytest.fixture
def by_parity(spark, tmp_path) -> Table:
    exprs = {"part": F.col("id") % 2}
    return Table(
        spark,
        str(tmp_path / "own 100%"),
        list(exprs),
        checksum_files=False,
        partition_values=exprs,
    )


@pytest.fixture
def small_batches(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session


def test_metric_partitions_are_written_idempotently_by_tasks(
    spark, tmp_path, saved_through_hadoop
):
    partition_keys = [(day, service) for day in (30, 31) for service in ("api", "db")]
    base_event = {"type": "metric", "metric_name": "cpu", "value": 1}
    lines = [
        json.dumps(
            base_event
            | {
                "event_id": str(n),
                "service": service,
                "timestamp": f"2025-01-{day}T12:00:00Z",
            }
        )
        for n, (day, service) in enumerate(partition_keys * 2)
    ]
    (raw_path := tmp_path / "raw.json").write_text("\n".join(lines))
    data_dir = append_input_rows(tmp_path, service_catalog=[])
    table_path = tmp_path / "out/transformed/metrics"
    for _ in range(2):
        stored_df = lake.transform_raw_metrics(
            spark, str(raw_path), data_dir, str(tmp_path / "out")
        )
        assert sorted(row["event_id"] for row in stored_df.collect()) == list(
            "01234567"
        )
        assert partitions(table_path) == [
            f"date=2025-01-{day}/service={service}" for day, service in partition_keys
        ]
    assert (
        str(table_path) not in saved_through_hadoop
        and (table_path / "_SUCCESS").exists()
    )


def test_tasks_append_only_new_points_to_apm_partitions(
    spark, tmp_path, saved_through_hadoop
):
    def ingest_samples(*sample_ids: int) -> list[tuple]:
        samples = [
            {
                "sample_id": n,
                "ts": at(days=n),
                "service": "api",
                "cpu": 1.0,
                "latency": 2.0,
            }
            for n in sample_ids
        ]
        data_dir = append_input_rows(tmp_path, apm_samples=samples, service_catalog=[])
        stored_df = lake.etl_apm_to_transformed(spark, data_dir, str(tmp_path / "out"))
        return sorted(stored_df.select("sample_id", "metric_name").collect())

    table_path = tmp_path / "out/transformed/apm"
    assert ingest_samples() == []
    assert ingest_samples(0, 0) == [(0, "cpu"), (0, "latency")]
    assert ingest_samples(1) == [(0, "cpu"), (0, "latency"), (1, "cpu"), (1, "latency")]
    assert partitions(table_path) == [
        "date=2025-01-30/service=api",
        "date=2025-01-31/service=api",
    ]
    assert str(table_path) not in saved_through_hadoop


def test_task_writer_matches_spark_writer_partitions_and_rows(small_batches, tmp_path):
    names = [None, "", "a/b=%ü", "名前 😀", "..", "Api", "api", "a\n[*]:", " ", "%41"]
    df = small_batches.range(600).select(
        "id",
        F.timestamp_micros(F.col("id") * -(10**14) + 1).alias("ts"),
        F.expr("array(double('nan'), NULL, 0.1D)[id % 3] AS value"),
        F.expr("array(DATE'0001-01-01', DATE'2025-01-30', NULL)[id div 250] AS date"),
        F.lit(names)[F.col("id") % len(names)].alias("name"),
    )
    task_table, native_table = (
        Table(
            small_batches,
            str(tmp_path / name),
            ["date", "name"],
            checksum_files=name == "plain",
        )
        for name in ("own 100%", "plain")
    )
    for table in (task_table, native_table):
        table.append(df)
    assert partitions(Path(task_table.path)) == partitions(Path(native_table.path))
    assert task_table.read(df.schema).count() == 600
    assert_same_rows(task_table.read(df.schema), native_table.read(df.schema))


def test_large_partition_is_split_across_tasks_and_row_groups(small_batches, tmp_path):
    small_batches.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = small_batches.range(0, 2000, numPartitions=4).selectExpr(
        "id", "id div 2000 AS part"
    )
    table = Table(small_batches, str(tmp_path), ["part"], checksum_files=False)
    table.append(df)
    row_group_counts = [
        pq.read_metadata(path).num_row_groups for path in tmp_path.glob("part=0/*")
    ]
    assert len(row_group_counts) > 1 and min(row_group_counts) > 1
    assert_same_rows(table.read(df.schema), df)


def test_many_small_partitions_get_one_file_each(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    df = session.range(0, 40_000, numPartitions=4).selectExpr("id", "id % 400 AS part")
    Table(session, str(tmp_path), ["part"], checksum_files=False).append(df)
    assert partitions(tmp_path) == sorted(f"part={n}" for n in range(400))


def test_ignores_uncommitted_files_from_lost_task_attempt(spark, tmp_path, monkeypatch):
    def materialize_twice(written_df):
        materialize(written_df)
        return materialize(written_df.select("*"))

    monkeypatch.setattr(
        "watchloom.sources.partition_files.materialize", materialize_twice
    )
    df = spark.range(6).selectExpr("id", "id % 2 AS part")
    table = Table(spark, str(tmp_path), ["part"], checksum_files=False)
    table.append(df)
    assert len(list(tmp_path.glob("*/.part-*"))) == 2
    assert_same_rows(table.read(df.schema), df)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_reads_apm_points_without_partition_discovery(
    spark, tmp_path, monkeypatch, loaded_through_hadoop, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(
            "watchloom.sources.store.qualified_path", lambda _, path: f"hdfs:{path}"
        )
    services = ["api", "", "a/b=%ü", "_db", ".db", "007", "[*]"]
    samples = [
        {"sample_id": n, "ts": at(days=n % 2), "service": name, "cpu": 1.0}
        for n, name in enumerate(services)
    ]
    for count in (5, 7):
        data_dir = append_input_rows(
            tmp_path, apm_samples=samples[:count], service_catalog=[]
        )
        stored_df = lake.etl_apm_to_transformed(spark, data_dir, str(tmp_path / "out"))
        assert sorted(stored_df.select("sample_id", "service_id").collect()) == list(
            enumerate(services[:count])
        )
    assert all(options.get("recursiveFileLookup") for options in loaded_through_hadoop)
    assert bool(loaded_through_hadoop) != is_mounted


def test_task_reader_matches_spark_reader(spark, by_parity):
    df = spark.range(60_000).select(
        "id",
        F.timestamp_micros(F.col("id") * -(10**12) + 1).alias("ts"),
        F.expr("array(double('nan'), NULL, 0.1D)[id % 3] AS value"),
        F.expr("array('名前 😀', '', NULL)[id % 3] AS name"),
        F.expr("id % 2 AS part"),
    )
    native_table = Table(spark, by_parity.path, by_parity.partition_by)
    by_parity.append(df)
    native_table.append(df.drop("name").withColumn("other", F.lit(1)))
    Path(native_table.path, "part=0/_started").touch()
    actual_df = by_parity.read(df.schema)
    expected_df = native_table.read(df.schema)
    assert actual_df.schema == expected_df.schema
    assert (
        actual_df.count() == expected_df.count() == 120_000
        and actual_df.exceptAll(expected_df).isEmpty()
    )


def test_task_reader_output_is_not_auto_broadcast(spark, by_parity, capsys):
    df = spark.range(6).selectExpr("id", "id % 2 AS part")
    by_parity.append(df)
    joined_df = spark.range(2_000_000).join(by_parity.read(df.schema), "id")
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_task_reader_rejects_corrupt_parquet_page(spark, by_parity):
    df = spark.range(1).selectExpr("id", "id % 2 AS part")
    by_parity.append(df)
    (path,) = Path(by_parity.path).glob("part=0/*")
    column_chunk = pq.read_metadata(path).row_group(0).column(0)
    content = bytearray(path.read_bytes())
    # Flip one bit to simulate data corruption.
    content[column_chunk.data_page_offset + column_chunk.total_compressed_size - 1] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        by_parity.read(df.schema).collect()


def test_listing_task_scans_all_small_folders_in_one_pass(spark, tmp_path, monkeypatch):
    passes = []
    monkeypatch.setattr(
        "watchloom.sources.files.materialize",
        lambda df: passes.append(df) or materialize(df),
    )
    for n in range(8):
        (tmp_path / str(n)).mkdir()
        (tmp_path / f"{n}/file").touch()
    folders_df = spark.range(8, numPartitions=1).selectExpr("string(id) AS path")
    files_df = list_files_in_subfolders(
        folders_df, f"file:{tmp_path}", entries_per_task=2
    )
    assert sorted(files_df.collect()) == [(f"{n}/file", 0) for n in range(8)]
    assert len(passes) == 1
