"""Helpers for building small test tables and comparing results."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from marquee.metrics.jobs import ALL_METRICS
from marquee.schemas import SNAPSHOT
from marquee.sources.tables import DatedTable

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(spec, rows):
    """Build an Arrow table from dicts using the schema of `spec`. Missing keys become nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, spec, rows):
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_parquet(path, spec, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path)


def _row_sort_key(row):
    """Return a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (index, round(value, 7))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def values(df, *columns):
    """Collect `columns` (all by default) as sorted tuples, or as scalars if exactly one column is given."""
    selected_df = df.select(*(columns or df.columns))
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, allowing for floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, query, data_dir):
    """Assert that `result_df` has the same columns, types and rows as DuckDB returns for `query`."""
    actual = result_df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(query))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df):
    """Return the physical plan as text. Once `df` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def stage_totals(spark, metric):
    """Yield a list that is filled on exit with a task metric (e.g. `inputRecords`) for each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = []
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    totals.extend(getattr(stage, metric)() for stage in stages)


def edit_distance(source, target):
    """Compute the Levenshtein distance over code points with the standard dynamic programming algorithm."""
    previous_costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        costs = [row]
        for column, target_char in enumerate(target, 1):
            costs.append(
                min(
                    previous_costs[column] + 1,
                    costs[-1] + 1,
                    previous_costs[column - 1] + (source_char != target_char),
                )
            )
        previous_costs = costs
    return previous_costs[-1]


def fail_writes_to(monkeypatch, path):
    """Make every write to the table at `path` raise, simulating a job failure."""
    original_write = DatedTable._write

    def failing_write(table, *args):
        if table.path == path:
            raise OSError("made-up failure")
        return original_write(table, *args)

    monkeypatch.setattr(DatedTable, "_write", failing_write)


def assert_metrics_match_snapshots(tables):
    snapshots_df = tables.dated(SNAPSHOT).read()
    for metric in ALL_METRICS:
        assert_same_rows(
            tables.dated(metric.table).read().collect(),
            metric.compute(snapshots_df).collect(),
        )
