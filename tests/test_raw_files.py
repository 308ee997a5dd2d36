"""Tests for raw file ingestion against Python's standard JSON and CSV parsers. The corrupt files are synthetic."""

import csv
import hashlib
import io
import json
import operator
import random
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_rows,
    assert_same_rows,
    at,
    append_input_rows,
    read_input,
    get_sample_data_dir,
)
from watchloom.functions.text import decode_dropping_invalid
from watchloom.functions.times import parse_iso
from watchloom.operators import filters
from watchloom.plans.ingest import jobs
from watchloom.settings import Comparison, FilterSettings, Settings
from watchloom.sources.files import list_files
from watchloom.sources.raw_files import LandingFolder, parse_object_records

SLOW_LOG_RECORD = {
    "timestamp": "2025-01-30T01:00:00",
    "service": "auth-service",
    "severity": "ERROR",
    "message": "slow",
    "response_time_ms": 2500,
    "status_code": 500,
}
HEADER = ",".join(SLOW_LOG_RECORD)
EDGE_CASE_JSON_LINES = '{"cut": \n\n[1]\n{"a":1} x\n{"a":1}]\n{"a":1,"a":2}\n{"n":NaN}'
EDGE_CASE_CSV_ROWS = 't,auth-service,INFO,"two\r\n\n""lines""",02500\nt,auth-service,INFO,m,2500.5,1\n1,2,3,4,5,6,7'

EDGE_CASE_FILES = {
    "raw/a b+c/mixed.csv": f"\n {json.dumps(SLOW_LOG_RECORD)}\r\n{EDGE_CASE_JSON_LINES}",
    "raw/x/raw/pretty.json": json.dumps(SLOW_LOG_RECORD, indent=1),
    "in/1/same.log": json.dumps(
        SLOW_LOG_RECORD | {"message": None, "client.kind": {"deep": [1]}}
    ),
    "in/2/same.log": f"\n{HEADER}\r\n{EDGE_CASE_CSV_ROWS}",
    "raw/twice.csv": 'a,b,a\n1,x"y,3\n"p"q,,\n""\n"never closed\n,',
    "raw/long.jsonl": "\n".join(
        json.dumps(SLOW_LOG_RECORD | {"response_time_ms": 3000 - n}) for n in range(70)
    ),
    "raw/blank.txt": " \n",
    "raw/empty": "",
    "raw/_underscore.json": json.dumps(SLOW_LOG_RECORD),
    "raw/plain.gz": f"{json.dumps(SLOW_LOG_RECORD)}\n" * 3,
    "raw/marked.jsonl": '\ufeff{"a": 1}\n{"a": 2}\n',
}


def parse(body: bytes) -> tuple[str, list[dict]]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def try_parse_json(line: str) -> object:
        try:
            return json.loads(line, parse_constant=reject_constant)
        except ValueError:
            return None

    text = body.decode("utf-8", "ignore")
    if text.strip().startswith("{"):
        records = [
            parsed
            for parsed in map(try_parse_json, text.split("\n"))
            if isinstance(parsed, dict)
        ]
        return "jsonl" if "\n" in text.strip() else "json", records
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    typed_rows = (
        [int(cell) if cell.isdigit() else cell for cell in row]
        for row in rows
        if len(row) <= len(header)
    )
    return "csv", [dict(zip(header, row + [None] * len(header))) for row in typed_rows]


def is_slow_failure(record: dict) -> bool:
    return (
        {"timestamp", "message", "status_code"} <= record.keys()
        and record.get("severity") in ("INFO", "WARN", "ERROR")
        and record.get("service")
        in ("auth-service", "payment-service", "inventory-service")
        and isinstance(record.get("response_time_ms"), int | float)
        and record["response_time_ms"] > 2000
        and record["status_code"] != 200
    )


def destination(key: str) -> str:
    return (
        key.replace("raw/", "filtered/")
        if "raw/" in key
        else f"filtered/{Path(key).name}"
    )


def build_expected_output(files: dict[str, bytes]) -> dict[str, list[dict]]:
    output = {}
    for key in sorted(files, key=lambda key: hashlib.sha256(key.encode()).digest()):
        output.setdefault(destination(key), []).extend(
            filter(is_slow_failure, parse(files[key])[1])
        )
    return output


def read_output(folder: Path) -> dict[str, list[dict]]:
    output = {}
    for path in sorted(path for path in folder.glob("filtered/**/*") if path.is_file()):
        key = str(path.parent.relative_to(folder))
        output.setdefault(key, []).extend(
            map(json.loads, path.read_bytes().splitlines())
        )
    return output


def land(folder: Path, files: dict[str, bytes]) -> str:
    for key, body in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(body)
    return str(folder)


def to_raw_object_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"object_key": key, "landed_at": at(), "body": body}
        for key, body in files.items()
    ]


@pytest.fixture(scope="module")
def files() -> dict[str, bytes]:
    sample_files = {
        row["object_key"]: row["body"]
        for row in read_input(get_sample_data_dir("sf0.01"), "raw_objects")
        if row["body"]
    }
    return sample_files | {key: text.encode() for key, text in EDGE_CASE_FILES.items()}


@pytest.mark.parametrize("whole_file_bytes", [2**20, 7], ids=["whole", "split"])
def test_records_match_stdlib_parsers(crowded, tmp_path, whole_file_bytes):
    rng = random.Random(0)
    fuzzed = {
        f"noise/{n}": "a,b,c\n"
        + "".join(rng.choices('x7,""\n\r', k=rng.choice([9, 400])))
        for n in range(40)
    }
    files = {key: text.encode() for key, text in (EDGE_CASE_FILES | fuzzed).items()}
    landing = LandingFolder(crowded, land(tmp_path, files))
    records_df = landing.records(landing.objects(), whole_file_bytes=whole_file_bytes)
    actual = sorted(
        records_df.select(
            "object_key", "position", "file_format", F.to_json("record")
        ).collect()
    )
    expected = [
        (key, parse(body)[0], record)
        for key, body in sorted(files.items())
        for record in parse(body)[1]
    ]
    assert [
        (key, file_format, json.loads(text)) for key, _, file_format, text in actual
    ] == expected


def test_decode_drops_invalid_bytes_and_preserves_existing_replacement_characters(
    spark,
):
    rng = random.Random(0)
    fragments = [
        b"a",
        b"\x01",
        b"0",
        b"1",
        b"\xff",
        b"\xc3",
        b"\xe2\x82",
        "é�".encode(),
        b"\x80",
    ]
    bodies = [b"".join(rng.choices(fragments, k=8)) for _ in range(300)]
    df = spark.createDataFrame([(body,) for body in bodies], "body BINARY").select(
        decode_dropping_invalid("body")
    )
    assert [row[0] for row in df.collect()] == [
        body.decode("utf-8", "ignore") for body in bodies
    ]


def test_filtered_zone_mirrors_landing_folder_and_is_overwritten_on_rerun(
    crowded, files, tmp_path
):
    landing_dir = land(tmp_path / "landing", files)
    output_dir = tmp_path / "out"
    filtered_rows = as_rows(
        jobs.filter_landing_folder(crowded, landing_dir, str(output_dir))
    )
    assert read_output(output_dir) == build_expected_output(files)
    assert len(list((output_dir / "filtered/long.jsonl").iterdir())) == 3
    assert_same_rows(
        filtered_rows,
        [
            {"object_key": key, "record_no": record_no, "output_key": destination(key)}
            | {name: record[name] for name in ("service", "severity", "message")}
            | {"response_time_ms": float(record["response_time_ms"])}
            for key, body in files.items()
            for record_no, record in enumerate(
                filter(is_slow_failure, parse(body)[1]), start=1
            )
        ],
    )

    jobs.filter_landing_folder(
        crowded,
        landing_dir,
        str(output_dir),
        Settings(filter=FilterSettings(input_format="json")),
    )
    assert read_output(output_dir)["filtered/x/filtered/pretty.json"] == [
        SLOW_LOG_RECORD
    ]
    assert read_output(output_dir)["filtered/long.jsonl"] == []


def test_incoming_files_are_processed_exactly_once_across_restart(
    spark, files, tmp_path
):
    first_batch = {key: body for key, body in files.items() if key != "in/2/same.log"}
    second_batch = {"in/2/same.log": files["in/2/same.log"]}
    for batch in (first_batch, second_batch):
        data_dir = append_input_rows(
            tmp_path / "data", raw_objects=to_raw_object_rows(batch)
        )
        manifest_df = jobs.filter_objects_on_arrival(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        manifest_df,
        [
            {
                "object_key": key,
                "output_key": destination(key),
                "kept": sum(map(is_slow_failure, parse(body)[1])),
            }
            for key, body in (first_batch | second_batch).items()
        ],
    )
    assert read_output(tmp_path / "out") == build_expected_output(
        first_batch | second_batch
    )


def test_prevents_path_traversal_via_object_key(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path / "data",
        raw_objects=to_raw_object_rows({"raw/../../../../../escaped": b"{}"}),
    )
    jobs.filter_objects_on_arrival(spark, data_dir, str(tmp_path / "out"))
    (output_path,) = tmp_path.rglob("escaped")
    assert output_path.is_relative_to(tmp_path / "out/filtered")


def test_folder_watcher_reports_each_file_once_including_empty_and_underscore_prefixed(
    spark, tmp_path
):
    body = json.dumps(SLOW_LOG_RECORD).encode()
    for batch in (
        {"raw/one": body, "raw/empty": b"", "raw/.uploading": body},
        {"raw/_two": body},
    ):
        manifest_df = jobs.watch_landing_folder(
            spark, land(tmp_path / "landing", batch), str(tmp_path / "out")
        )
    counts = {"one": 1, "empty": 0, "_two": 1}
    assert sorted(manifest_df.collect()) == sorted(
        (f"raw/{name}", f"filtered/{name}", counts[name]) for name in counts
    )
    assert read_output(tmp_path / "out") == {
        f"filtered/{name}": [SLOW_LOG_RECORD] * counts[name] for name in counts
    }


def test_recursive_listing_is_complete_when_tasks_defer_subfolders(spark, tmp_path):
    files = {
        f"{a}/{b}/{name}": b"x" * b for a in range(3) for b in range(3) for name in "pq"
    }
    files_df = list_files(spark, f"file:{land(tmp_path, files)}", entries_per_task=5)
    assert sorted(files_df.collect()) == sorted(
        (path, len(body)) for path, body in files.items()
    )


def test_schema_crawl_counts_fields_by_format_and_type(spark, files, tmp_path):
    type_names = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    record_counts, file_counts = Counter(), Counter()
    for file_format, records in map(parse, files.values()):
        keys = [
            (file_format, name, type_names[type(value)])
            for record in records
            for name, value in record.items()
        ]
        record_counts.update(keys)
        file_counts.update(set(keys))
    actual = jobs.crawl_raw_schema(
        spark, append_input_rows(tmp_path, raw_objects=to_raw_object_rows(files))
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*key, record_counts[key], file_counts[key]) for key in record_counts
    )


def test_rule_outcomes_match_python_comparison_semantics(spark, files, tmp_path):
    def matches_rule(rule: Comparison, record: dict) -> bool:
        comparators = filters.ORDERING_OPERATORS | {
            "==": operator.eq,
            "!=": operator.ne,
        }
        try:
            return comparators[rule.operator](record[rule.field], rule.value)
        except (KeyError, TypeError):
            return False

    edge_cases = [
        Comparison("status_code", "~", 200),
        Comparison("message", "==", None),
        Comparison("client.kind", "!=", "x"),
    ]
    rules = [*jobs.TRIAL_RULES, *edge_cases]
    records = [record for body in files.values() for record in parse(body)[1]]
    counts = [sum(matches_rule(rule, record) for record in records) for rule in rules]
    outcomes = jobs.filter_rule_outcomes(
        spark, append_input_rows(tmp_path, raw_objects=to_raw_object_rows(files)), rules
    ).collect()
    assert outcomes == [
        (rule.field, rule.operator, count, len(records) - count)
        for rule, count in zip(rules, counts)
    ]


def test_filter_distinguishes_null_missing_and_mistyped_fields(spark):
    accepted_cases = {
        "as_is": {},
        "null_status": {"status_code": None},
        "text_status": {"status_code": "200"},
        "null_message": {"message": None},
    }
    rejected_cases = {
        "at_the_limit": {"response_time_ms": 2000},
        "text_time": {"response_time_ms": "2500"},
        "float_status": {"status_code": 200.0},
        "lower_case": {"severity": "error"},
        "other_service": {"service": "user-service"},
    }
    records = {
        name: SLOW_LOG_RECORD | overrides
        for name, overrides in (accepted_cases | rejected_cases).items()
    }
    records |= {
        f"no_{missing}": {
            name: value for name, value in SLOW_LOG_RECORD.items() if name != missing
        }
        for missing in SLOW_LOG_RECORD
    }
    objects_df = spark.createDataFrame(
        [(name, json.dumps(record).encode()) for name, record in records.items()],
        ["object_key", "body"],
    )
    filtered_df = filters.filter_records(
        parse_object_records(objects_df, whole_file_bytes=150), FilterSettings()
    )
    assert {
        row["object_key"] for row in filtered_df.select("object_key").collect()
    } == accepted_cases.keys()


def test_typed_records_resolve_aliases_and_cast_invalid_values_to_null(spark, tmp_path):
    records = [
        {
            "timestamp": "2025-01-30T07:00:00+07:00",
            "service": " Auth ",
            "severity": None,
            "level": "warn",
            "latency_ms": "2.5",
            "status": 200.0,
        },
        {
            "timestamp": "not set",
            "service": 7,
            "severity": " ",
            "response_time_ms": True,
            "latency_ms": 1,
            "status_code": 200.5,
        },
    ]
    files = {
        "a": "\n".join(map(json.dumps, records)).encode(),
        "b": b"status_code,response_time_ms,service\n503,-1.5\n,NaN,x\n",
    }
    assert sorted(
        tuple(row.values())
        for row in as_rows(jobs.read_typed_records(spark, land(tmp_path, files)))
    ) == [
        ("a", 1, at(), "auth", "WARN", 2.5, 200),
        ("a", 2, None, None, None, None, None),
        ("b", 1, None, None, None, -1.5, 503),
        ("b", 2, None, "x", None, None, None),
    ]


def test_typed_records_match_python_reference_conversion(spark, files, tmp_path):
    def try_cast(convert: Callable, record: dict, *aliases: str) -> object:
        try:
            return convert(
                next(
                    str(record[name])
                    for name in aliases
                    if record.get(name) is not None
                ).strip()
                or None
            )
        except (StopIteration, TypeError, ValueError):
            return None

    expected = [
        {
            "object_key": key,
            "record_no": record_no,
            "ts": try_cast(
                lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
                record,
                "timestamp",
            ),
            "service": try_cast(str.lower, record, "service"),
            "severity": try_cast(str.upper, record, "severity", "level"),
            "response_time_ms": try_cast(
                float, record, "response_time_ms", "latency_ms"
            ),
            "status_code": try_cast(
                lambda text: int(float(text)), record, "status_code", "status"
            ),
        }
        for key, body in files.items()
        for record_no, record in enumerate(parse(body)[1], start=1)
    ]
    assert_same_rows(jobs.read_typed_records(spark, land(tmp_path, files)), expected)


def test_parse_iso_uses_given_timezone_when_offset_is_missing(spark):
    texts = [
        "2025-01-30T07:00",
        "2025-01-30T07:00:00.5Z",
        "2025-01-30T07:00-0100",
        "2025-02-30T07:00:00",
        "2025-01-30",
    ]
    (row,) = as_rows(
        spark.range(1).select(
            F.array(*(parse_iso(F.lit(text), "Asia/Bangkok") for text in texts)).alias(
                "times"
            )
        )
    )
    assert row["times"] == [
        at(),
        datetime(2025, 1, 30, 7, 0, 0, 500000, UTC),
        at(hours=8),
        None,
        None,
    ]


def test_parse_iso_accepts_basic_format_reduced_precision_and_decimal_comma(spark):
    cases = {
        "20250130T100000Z": at(hours=10),
        "2025-01-30T10:00:00,5Z": at(hours=10, seconds=0.5),
        "20250130T1030+0530": at(hours=5),
        "2025-01-30T10-02": at(hours=12),
        "20250230T1000": None,
    }
    (row,) = as_rows(
        spark.range(1).select(
            F.transform(F.lit(list(cases)), lambda text: parse_iso(text)).alias("at")
        )
    )
    assert row["at"] == list(cases.values())
