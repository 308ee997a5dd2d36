"""Tests for settings files, the CLI and job query plans."""

import json
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import append_input_rows, get_sample_data_dir
from watchloom import cli
from watchloom.session import shared_dir
from watchloom.settings import Comparison, Rule, Settings
from watchloom.sources.tables import SCHEMAS


def test_settings_override_only_specified_keys():
    settings = Settings.from_dict(
        {
            "filter": {
                "drop_if_missing_fields": ["id"],
                "filter_rules": [{"field": "n", "operator": "<", "value": 1}],
            },
            "rules": [
                {
                    "name": "errors",
                    "kind": "error_rate",
                    "conditions": {},
                    "actions": {"alert": False},
                }
            ],
        }
    )
    assert (settings.filter.required_fields, settings.filter.filter_rules) == (
        ["id"],
        [Comparison("n", "<", 1)],
    )
    assert settings.rules == [Rule("errors", "error_rate", {}, alert=False)]
    assert (
        settings.filter.service_allow == Settings().filter.service_allow
        and settings.voting == Settings().voting
    )


def test_default_rules_can_omit_kind():
    rules = [
        {
            "name": "high_cpu",
            "conditions": {"cpu_usage_threshold": 85, "duration_minutes": 10},
        },
        {
            "name": "failed_access",
            "conditions": {"failed_attempts_threshold": 5, "time_window_minutes": 10},
        },
    ]
    assert Settings.from_dict({"rules": rules}).rules == list(Settings().rules)


@pytest.mark.parametrize(
    "values",
    [{"votes": {}}, {"voting": {"weight": 1}}, {"filter": {"input_format": "xml"}}],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_dict(values)


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(cluster_session)


@pytest.mark.parametrize(
    "name, rows",
    [
        ("alert_on_detected_incidents", 0),
        ("approx_page_search", 0),
        ("false_positive_model", 0),
        ("neural_temporal_detector", 0),
        ("retrain_and_release_detector", 0),
        ("stream_metrics_to_outbox", 0),
    ],
)
def test_ml_jobs_handle_empty_input(spark, tmp_path, name, rows):
    assert (
        cli.discover_jobs()[name](
            spark, append_input_rows(tmp_path, **dict.fromkeys(SCHEMAS, []))
        ).count()
        == rows
    )


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job_name: str) -> str:
        cli.discover_jobs()[job_name](spark, get_sample_data_dir()).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["resample_series", "service_health"])
def test_series_jobs_shuffle_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search("Python|Pandas|received_at", plan)


def test_typed_filter_is_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of("slow_failed_requests"))
    assert (
        "GreaterThan(latency_ms,2000.0)" in pushed_filters
        and "EqualTo(level,ERROR)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    ["incident_business_context", "incident_impact", "annotate_series_for_charts"],
)
def test_time_joins_are_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
