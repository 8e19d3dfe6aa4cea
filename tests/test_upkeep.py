"""Tests for raw table compaction and title deletion, including failure recovery."""

import pytest
from pyspark.sql.functions import lit

from marquee.metrics.jobs import build_metrics
from marquee.plans import compaction, queries
from marquee.plans.compaction import CompactionError, compact
from marquee.plans.withdrawal import delete_titles
from marquee.schemas import (
    CONTENT_VELOCITY,
    GENRE_PERFORMANCE,
    METRIC_TABLES,
    RATINGS_LOG,
    RAW_RATINGS,
    SNAPSHOT,
)
from marquee.sources import folders
from tests.rows import at, make_title_history, day, history, rating
from tests.support import (
    assert_metrics_match_snapshots,
    connect_duckdb,
    fail_writes_to,
    make_df,
    stage_totals,
    values,
    write_parquet,
)


def append(table, *offsets):
    rows = [
        {**rating(tconst, 7.0, stamp=at(offset)), "ingest_date": day(offset)}
        for offset in offsets
        for tconst in ("tt1", None)
    ]
    table.append(make_df(table.spark, RAW_RATINGS, rows).coalesce(1))


def files(table, offset):
    return sorted(table.read([day(offset)]).inputFiles())


@pytest.fixture
def scattered(working):
    table = working.dated(RAW_RATINGS)
    for _ in range(3):
        append(table, 0, 1, 2)
    return table


def test_compacts_closed_partitions_idempotently_and_handles_late_rows(scattered):
    rows = values(scattered.read())
    latest_files = files(scattered, 2)
    assert compact(scattered) == [day(0), day(1)]
    assert (values(scattered.read()), files(scattered, 2)) == (rows, latest_files)
    compacted = files(scattered, 1)
    assert len(compacted) == 1 and compact(scattered) == []

    append(scattered, 0)
    assert compact(scattered) == [day(0)]
    assert (
        len(files(scattered, 0)),
        files(scattered, 1),
        scattered.read().count(),
    ) == (1, compacted, len(rows) + 2)


@pytest.mark.parametrize(
    "moves",
    [0, 4, 7],
    ids=["before any move", "among the old files", "among the new files"],
)
def test_interrupted_compaction_resumes_and_preserves_newly_appended_rows(
    scattered, monkeypatch, moves
):
    rows = values(scattered.read())
    original_move = folders.move
    allowed_moves = iter(range(moves))

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise OSError("made-up failure")
        original_move(*args)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(folders, "move", failing_move)
        compact(scattered)
    append(scattered, 0)
    compact(scattered)
    assert set(values(scattered.read())) == set(rows)
    assert values(scattered.read().groupBy("ingest_date").count()) == [
        (day(0), 8),
        (day(1), 6),
        (day(2), 6),
    ]
    assert [len(files(scattered, offset)) for offset in range(3)] == [1, 1, 3]


def test_compaction_keeps_original_files_on_row_mismatch(scattered, monkeypatch):
    original_files = files(scattered, 0)
    original_fingerprints = compaction._fingerprints

    def fingerprints_with_missing_row(df, column):
        return original_fingerprints(
            df.limit(11) if "_compactions" in df.inputFiles()[0] else df, column
        )

    monkeypatch.setattr(compaction, "_fingerprints", fingerprints_with_missing_row)
    with pytest.raises(CompactionError):
        compact(scattered)
    assert files(scattered, 0) == original_files


def test_compaction_scans_source_and_output_once_each(spark, working):
    table = working.dated(RAW_RATINGS)
    for _ in range(2):
        append(table, *[0] * 250, 1)
    rows = values(table.read())
    with stage_totals(spark, "inputRecords") as input_counts:
        assert compact(table) == [day(0)]
    assert [count for count in input_counts if count > 10] == [1_000, 1_000]
    assert values(table.read()) == rows


def test_compaction_keeps_original_files_on_partition_date_mismatch(
    scattered, monkeypatch
):
    original_files = files(scattered, 0)
    original_fingerprints = compaction._fingerprints

    def fingerprints_with_wrong_date(df, column):
        is_compacted = "_compactions" in df.inputFiles()[0]
        return original_fingerprints(
            df.withColumn(column, lit(day(0))) if is_compacted else df, column
        )

    monkeypatch.setattr(compaction, "_fingerprints", fingerprints_with_wrong_date)
    with pytest.raises(CompactionError):
        compact(scattered)
    assert files(scattered, 0) == original_files


def test_compaction_tolerates_observed_metrics_double_counted_by_retry(
    scattered, monkeypatch
):
    class DoubleCountingObservation(compaction.Observation):
        @property
        def get(self):
            return {name: 2 * total for name, total in super().get.items()}

    rows = values(scattered.read())
    monkeypatch.setattr(compaction, "Observation", DoubleCountingObservation)
    assert compact(scattered) == [day(0), day(1)]
    assert values(scattered.read()) == rows


def test_compaction_handles_empty_table_and_empty_files(working):
    table = working.dated(RAW_RATINGS)
    assert compact(table) == []
    append(table, 1)
    for name in ("one", "other"):
        write_parquet(
            f"{table.path}/ingest_date={day(0)}/{name}.parquet", RATINGS_LOG, []
        )
    assert compact(table) == [day(0)]
    assert (files(table, 0), table.read().count()) == ([], 2)


def test_shrinking_partition_is_recompacted_until_target_file_count(working):
    table = working.dated(RAW_RATINGS)
    append(table, 1)
    for file_index in range(40):
        write_parquet(
            f"{table.path}/ingest_date={day(0)}/{file_index}.parquet",
            RATINGS_LOG,
            [rating("tt1", 7.0)],
        )
    assert compact(table, min_file_bytes=8_000) == [day(0)]
    assert folders.list_partition_values(
        table.spark, f"{table.path}/_compactions", "run"
    ) == ["1", "2"]
    assert (len(files(table, 0)), table.read([day(0)]).count()) == (1, 40)


def test_compacting_sample_logs_preserves_all_rows(spark, sample_dir):
    result = queries.compact_raw_logs(spark, sample_dir).collect()
    expected = connect_duckdb(sample_dir).sql(
        " UNION ALL ".join(
            f"SELECT '{log.name}', ingested_at::DATE, count(*), count(DISTINCT t) FROM {log.name} AS t GROUP BY ALL"
            for log in queries.RAW_LOGS
        )
    )
    assert sorted(
        (*row[:2], row.row_count, row.distinct_rows) for row in result
    ) == sorted(expected.fetchall())
    assert all(
        row.files_after == (1 if row.closed else row.files_before) for row in result
    )
    assert (
        sum(not row.closed for row in result) == 4
        and min(row.files_before for row in result) > 1
    )


def test_delete_titles_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, published, monkeypatch
):
    rows = [
        *make_title_history(1, [10.0, 20.0, 30.0], genres="A"),
        *make_title_history(2, [10.0, 15.0, 10.0], genres="A"),
        *make_title_history(3, [..., 90.0, ..., 5.0], genres="A"),
    ]
    snapshots = history(spark, rows)
    tables = [published.dated(spec) for spec in (SNAPSHOT, *METRIC_TABLES)]
    published.dated(SNAPSHOT).merge(snapshots)
    build_metrics(published, snapshots, [day(offset) for offset in range(4)])
    unaffected_files = [files(table, offset) for table in tables for offset in (0, 2)]
    assert published.dated(GENRE_PERFORMANCE).dates() == [day(1)]

    titles = spark.createDataFrame([(3,), (3,), (None,), (99,)], "tmdb_id bigint")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        fail_writes_to(patched, published.dated(CONTENT_VELOCITY).path)
        delete_titles(published, titles)
    assert delete_titles(published, titles)[SNAPSHOT.name].dates == (day(1),)
    assert values(published.dated(SNAPSHOT).read(), "tmdb_id") == [1, 1, 1, 2, 2, 2]
    assert_metrics_match_snapshots(published)
    assert [
        files(table, offset) for table in tables for offset in (0, 2)
    ] == unaffected_files
    assert delete_titles(published, titles) == {}
