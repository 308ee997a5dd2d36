"""Tests that ordered operations return the same results whether or not a group is split across tasks."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, append_input_rows
from watchloom.operators import detectors, graph, groups, series
from watchloom.operators.groups import Groups, MergeableAggregate
from watchloom.operators.joins import join_skewed
from watchloom.session import configure
from watchloom.sources.tables import read_table


def make_skewed_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame with two hot keys (one null), where most rows share the same ``instant``."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(20)}"]),
            rng.choice([5, 5, n]),
            n,
            rng.choice([None, 1.0, rng.random()]),
        )
        for n in range(400)
    ]
    return spark.createDataFrame(
        rows, "key STRING, instant LONG, id LONG, value DOUBLE"
    )


def test_split_groups_match_unsplit_window_results(spark, crowded):
    def compute_window_stats(session: SparkSession) -> Groups:
        order = ["instant", F.desc("id")]
        return (
            Groups.of(make_skewed_df(session), ["key"])
            .running(
                order,
                total=MergeableAggregate("sum", "value"),
                low=MergeableAggregate("min", "value"),
                high=MergeableAggregate("max", "value"),
            )
            .looking_back(
                order,
                9,
                lambda df, window: df.withColumn(
                    "recent", F.sum("id").over(window.rowsBetween(-9, -1))
                ),
            )
            .with_quantiles("value", lowest=0.0, middle=0.5, upper=0.95, highest=1.0)
        )

    unsplit = compute_window_stats(spark)
    split = compute_window_stats(crowded)
    assert unsplit.oversize is None and split.oversize is not None
    assert_same_rows(split.rows(), unsplit.rows())


def test_falls_back_to_join_when_hot_keys_exceed_list_limit(crowded, monkeypatch):
    monkeypatch.setattr(groups, "MAX_LISTED_KEYS", 1)
    grouped = Groups.of(make_skewed_df(crowded), ["key"])
    assert {row["key"] for row in grouped.oversize.collect()} == {"hot", None}
    assert_same_rows(grouped.rows(), make_skewed_df(crowded))


def test_skew_join_applies_when_one_side_is_aggregated_by_join_key(spark, capsys):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"], "left")
    assert max(joined_df.toArrow()["count"].to_pylist()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_map_whole_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("key").size().reset_index(name="count")

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = make_skewed_df(session).dropna(subset="key")
    assert_same_rows(
        groups.map_whole_groups(df, ["key"], count_per_key, "key STRING, count LONG"),
        df.groupBy("key").count(),
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_connected_components_of_long_randomly_ordered_chains(request, session):
    nodes = random.Random(0).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [("s", a, b) for chain in chains for a, b in zip(chain, chain[1:])] + [
        ("t", 3, 3)
    ]
    edges_df = request.getfixturevalue(session).createDataFrame(
        edges, "scope STRING, source LONG, target LONG"
    )
    expected = [("s", node, min(chain)) for chain in chains for node in chain] + [
        ("t", 3, 3)
    ]
    assert sorted(graph.connected_components(edges_df, "scope").collect()) == sorted(
        expected
    )


@pytest.fixture
def long_series(crowded, tmp_path) -> tuple[np.ndarray, Groups]:
    values = np.random.default_rng(0).normal(5, 1, 700)
    values[3] = 1e150
    rows = [
        dict(event_id=n, ts=at(n // 9), service="s", metric_name="m", value=value)
        for n, value in enumerate(values)
    ]
    return values, series.group_into_series(
        read_table(
            crowded, append_input_rows(tmp_path, metric_samples=rows), "metric_samples"
        )
    )


def test_moving_average_matches_pandas_after_extreme_outlier(long_series):
    values, grouped_series = long_series
    actual = (
        series.with_moving_average(grouped_series, 0.95, 30)
        .orderBy("event_id")
        .select("expected")
        .collect()
    )
    assert [row[0] for row in actual[1:]] == pytest.approx(
        pd.Series(values).ewm(alpha=0.95, adjust=False).mean()[:-1].tolist()
    )


@pytest.mark.parametrize("lookback", [None, 9])
def test_series_detector_scores_oversized_series(long_series, lookback):
    def score_points(points: pd.DataFrame) -> pd.DataFrame:
        score = (
            points["value"].rank()
            if lookback is None
            else points["value"].rolling(lookback + 1, 1).max()
        )
        return pd.DataFrame({"score": score, "flagged": False, "reason": ""})

    values, grouped_series = long_series
    result_df = detectors.apply_detector(
        grouped_series, detectors.SeriesDetector(score_points, lookback=lookback)
    ).orderBy("event_id")
    assert grouped_series.oversize is not None
    assert [row["score"] for row in result_df.collect()] == score_points(
        pd.DataFrame({"value": values})
    )["score"].tolist()
