"""Tests for table storage, key validation and scratch paths."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from marquee.operators.keys import KeyViolationError, find_key_violations
from marquee.schemas import CURRENT_RATINGS, RATINGS_LOG, RAW_RATINGS, SNAPSHOT
from marquee.scratch import scratch_path
from marquee.sources.datasets import conform_to_spec
from marquee.sources.tables import SCHEMA_FILE, Written
from tests.rows import make_title_history, day, history, rating, title
from tests.support import make_df, values, write_parquet

KEY_COLUMNS = ("snapshot_date", "tmdb_id")


@pytest.fixture
def table(spark, working):
    snapshot_table = working.dated(SNAPSHOT)
    snapshot_table.merge(
        history(
            spark,
            make_title_history(1, [1.0, 2.0, 3.0])
            + make_title_history(2, [1.0, 2.0, 3.0]),
        )
    )
    return snapshot_table


def test_missing_and_new_tables_read_as_empty(working):
    table = working.dated(SNAPSHOT)
    assert (table.read().collect(), table.dates()) == ([], [])
    table.create()
    table.create()
    assert (table.read().collect(), table.read().dtypes) == (
        [],
        list(SNAPSHOT.columns.items()),
    )
    assert Path(table.path, SCHEMA_FILE).read_text() == SNAPSHOT.ddl


def test_merge_overwrites_only_partitions_in_input(spark, table):
    assert table.merge(history(spark, [title(3, 1)])) == Written(1, (day(1),))
    assert table.merge(history(spark, [])) == Written()
    assert values(table.read(), *KEY_COLUMNS) == [
        (day(0), 1),
        (day(0), 2),
        (day(1), 3),
        (day(2), 1),
        (day(2), 2),
    ]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_clears_empty_partitions_and_ignores_other_dates(
    spark, table, configure, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table.replace(history(spark, [title(3, 0), title(3, 2)]), [day(1), day(2), day(3)])
    assert values(table.read(), *KEY_COLUMNS) == [(day(0), 1), (day(0), 2), (day(2), 3)]
    assert table.dates() == [day(0), day(2)]


def test_replace_can_clear_all_partitions(spark, table):
    table.replace(history(spark, []), table.dates())
    assert (table.read().collect(), table.dates()) == ([], [])


@pytest.mark.parametrize("bad", [[title(5, 1), title(5, 1)], [title(None, 1)]])
def test_invalid_keys_are_rejected_before_any_partition_changes(spark, table, bad):
    files_before = sorted(table.read().inputFiles())
    with pytest.raises(KeyViolationError, match="2024-01-16"):
        table.replace(history(spark, [title(9, 0), *bad]), table.dates())
    assert sorted(table.read().inputFiles()) == files_before


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, working):
    table = working.dated(RAW_RATINGS)
    orphaned_file = f"{table.path}/_temporary/0/task_202401150000_0001_m_000000/ingest_date={day()}/part.parquet"
    write_parquet(orphaned_file, RATINGS_LOG, [rating("tt1", 7.0)])
    table.append(
        make_df(spark, RAW_RATINGS, [{**rating("tt1", 7.0), "ingest_date": day()}])
    )
    assert values(table.read(), "tconst") == ["tt1"]


def test_output_file_count_scales_with_partition_size(spark, working, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    keys_df = spark.range(60_000).selectExpr(
        "id AS tmdb_id", f"DATE'{day()}' + int(id > 99) AS snapshot_date"
    )
    table = working.dated(SNAPSHOT)
    table.replace(conform_to_spec(keys_df, SNAPSHOT), [day(0), day(1)])
    assert len(table.read([day(0)]).inputFiles()) == 1
    assert len(table.read([day(1)]).inputFiles()) >= 4


def test_read_lists_only_requested_partitions(table):
    assert {
        Path(file_path).parent.name
        for file_path in table.read([day(1), day(9)]).inputFiles()
    } == {f"snapshot_date={day(1)}"}


def test_failed_write_keeps_current_version(spark, working):
    table = working.versioned(CURRENT_RATINGS)
    assert not table.exists()
    table.replace(make_df(spark, CURRENT_RATINGS, [{"tconst": "tt1"}]))
    with pytest.raises(KeyViolationError):
        table.replace(make_df(spark, CURRENT_RATINGS, [{"tconst": "tt2"}] * 2))
    assert values(table.read(), "tconst") == ["tt1"]
    table.replace(
        table.read().unionByName(make_df(spark, CURRENT_RATINGS, [{"tconst": "tt3"}]))
    )
    assert values(table.read(), "tconst") == ["tt1", "tt3"]


def test_rows_differing_only_in_null_position_are_conflicting(spark):
    swapped_null_rows = [
        title(1, genres="A", networks=None),
        title(1, genres=None, networks="A"),
    ]
    history_df = history(
        spark, [*swapped_null_rows, title(2), title(2), title(3), title(None)]
    )
    violations = values(
        find_key_violations(history_df, KEY_COLUMNS), "tmdb_id", "problem", "row_count"
    )
    assert violations == [
        (None, "null_key", 1),
        (1, "conflicting", 2),
        (2, "repeated", 2),
    ]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "x").startswith("hdfs:///shared/marquee/app-1/x-")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "x")


def test_null_partition_date_raises_instead_of_dropping_row(spark, working):
    table = working.dated(SNAPSHOT)
    table.replace(history(spark, [title(1)]), [day()])
    with pytest.raises(KeyViolationError, match='"snapshot_date":null'):
        table.replace(history(spark, [title(2), title(3, snapshot_date=None)]), [day()])
    assert values(table.read(), "tmdb_id") == [1]
