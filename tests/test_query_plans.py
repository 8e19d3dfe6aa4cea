"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from marquee.metrics import jobs
from marquee.operators.calendar import is_on_dates
from marquee.operators.keys import valid_keys
from marquee.registry import discover_queries
from marquee.schemas import SNAPSHOT
from marquee.snapshot.logs import read_logs
from marquee.snapshot.titles import conform_titles
from marquee.sources.datasets import read_history
from tests.rows import make_title_history, day, history
from tests.support import get_physical_plan

QUERIES = discover_queries()
ANALYSIS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "quality", "trends")
]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plan metadata."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_analysis_queries_avoid_cross_joins_and_python_udfs(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "title_versions",
        "popularity_spikes",
        "catalog_resurgence",
        "smoothed_popularity",
    ],
)
def test_title_lifecycle_queries_shuffle_once(spark, data_dir, name):
    assert count_shuffles(QUERIES[name](spark, data_dir)) == 1


@pytest.mark.parametrize(
    "metric",
    [jobs.TRACKER, jobs.GENRES, jobs.NETWORKS, jobs.CATALOG],
    ids=lambda metric: metric.table.name,
)
def test_metrics_prune_columns_and_key_validation_adds_no_shuffle(
    spark, data_dir, metric
):
    metric_df = metric.compute(read_history(spark, data_dir))
    assert "revenue" not in get_physical_plan(metric_df)
    with valid_keys(metric_df, metric.table.key, metric.table.name) as validated_df:
        assert count_shuffles(validated_df) == count_shuffles(metric_df) == 1


def test_velocity_avoids_windows_and_scans_input_once(spark, data_dir, working):
    assert "Window" not in get_physical_plan(
        jobs.VELOCITY.compute(read_history(spark, data_dir))
    )

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history_df = history(spark, make_title_history(1, [1.0, 2.0, 3.0]))
    jobs.build_metric(
        working,
        jobs.VELOCITY,
        history_df.mapInArrow(count_rows, history_df.schema),
        [day(1), day(2)],
    )
    assert rows_read.value == 3


def test_ratings_are_semi_joined_before_ranking(spark, data_dir):
    plan = get_physical_plan(read_logs(spark, data_dir, [day()]).ratings)
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


def test_snapshot_drops_superseded_rows_before_each_shuffle(spark, data_dir):
    snapshot_df = conform_titles(read_logs(spark, data_dir))
    assert (
        len(re.findall(r"WindowGroupLimit.*Partial", get_physical_plan(snapshot_df)))
        == 3
    )
    assert "overview" not in get_physical_plan(snapshot_df)
    with valid_keys(snapshot_df, SNAPSHOT.key, SNAPSHOT.name) as validated_df:
        assert count_shuffles(validated_df) == count_shuffles(snapshot_df)


def test_date_filter_is_pushed_down_to_unpartitioned_log_as_timestamp_range(
    spark, data_dir
):
    plan = get_physical_plan(
        read_logs(spark, data_dir).trending.where(is_on_dates("ingested_at", [day()]))
    )
    assert (
        "GreaterThanOrEqual(ingested_at,2024-01-15T00:00), LessThan(ingested_at,2024-01-16T00:00)"
        in plan
    )


def test_single_date_metric_prunes_snapshots_to_two_partitions(spark, working):
    table = working.dated(SNAPSHOT)
    table.merge(history(spark, make_title_history(1, [1.0, 2.0, 3.0])))
    plan = get_physical_plan(jobs.TRACKER.rows_on(table.read(), [day(2)]))
    assert re.search(r"PartitionFilters: \[.*IN \(2024-01-16,2024-01-17\)", plan)
