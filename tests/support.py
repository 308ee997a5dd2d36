"""Test helpers for comparing results and building small input tables."""

import functools
import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchloom import plans
from watchloom.sources.tables import SCHEMAS

START = datetime(2025, 1, 30, tzinfo=UTC)

# Reference SQL queries stored alongside the jobs, keyed by file stem.
REFERENCE_QUERIES = {
    path.stem: path.read_text(encoding="utf-8")
    for path in Path(plans.__file__).parent.glob("*/*.sql")
}


def get_sample_data_dir(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(minutes: float = 0, **more: float) -> datetime:
    return START + timedelta(minutes=minutes, **more)


@functools.cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def read_input(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def append_input_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append the rows to each named table as one Parquet file. Omitted columns are written as null."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_number:04}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)
        os.utime(path, (START.timestamp() + part_number,) * 2)
    return str(data_dir)


def read_json_rows(folder: Path) -> list[dict]:
    """Read all records from Spark's JSON part files under ``folder``, recursively."""
    return [
        json.loads(line)
        for path in folder.rglob("part-*.json")
        for line in path.read_bytes().splitlines()
    ]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for path in (Path(data_dir) / f"{table}.parquet" for table in SCHEMAS):
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def as_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_values_match, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
        if not isinstance(value, float)
    ]
    return repr(exact_values), repr(
        [round(value, 6) for value in row.values() if isinstance(value, float)]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(as_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _values_match(
            left, right
        ), f"{len(actual_rows)} rows, {len(expected_rows)} expected:\n{left}\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, {len(expected_rows)} expected"
