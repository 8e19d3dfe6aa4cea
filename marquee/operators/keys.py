"""Primary key validation for Parquet tables, which do not enforce constraints."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

_KEY_ERROR_PREFIX = "null or repeated key "


class KeyViolationError(ValueError):
    """Raised when rows for a keyed table have a null or duplicate primary key."""


def _has_null(key: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in key))


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with its `problem` and `row_count`.

    The problem is `null_key`, `repeated` for exact duplicates, or `conflicting`. Rows are compared by a
    64-bit fingerprint, so only keys and three numbers are shuffled. The fingerprint includes which
    columns are null, because the hash function skips nulls.
    """
    fingerprint = xxhash64(*rows.columns, *(isnull(name) for name in rows.columns))
    violation_type = (
        when(_has_null(key), "null_key")
        .when(col("_alike"), "repeated")
        .otherwise("conflicting")
    )
    return (
        rows.select(*key, fingerprint.alias("_print"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            (F.min("_print") == F.max("_print")).alias("_alike"),
        )
        .filter(_has_null(key) | (col("row_count") > 1))
        .select(*key, violation_type.alias("problem"), "row_count")
    )


def _key_error_message(key: Sequence[str]) -> Column:
    return concat(
        lit(_KEY_ERROR_PREFIX), to_json(struct(*key), {"ignoreNullFields": "false"})
    )


def require_valid_keys(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Eagerly validate `rows`, raising `KeyViolationError` on a null or duplicate key.

    Use this for materialized data, since it reads and shuffles only the key columns.
    """
    violations = find_key_violations(rows.select(*key), key)
    count, example = violations.agg(
        F.count("*"), F.min(_key_error_message(key))
    ).first()
    if count:
        raise KeyViolationError(f"{table_name} refused a {example}, one of {count}")


@contextmanager
def valid_keys(
    rows: DataFrame, key: Sequence[str], table_name: str
) -> Iterator[DataFrame]:
    """Yield `rows` with a lazy check that raises `KeyViolationError` on write if a key is null or duplicated.

    Use this for computed data. The check is part of the query plan, so the rows are computed once without
    caching, and it adds no shuffle if they are already partitioned by a subset of the key. Spark modifies
    the table only after every task has passed the check.
    """
    row_number = F.row_number().over(Window.partitionBy(*reversed(key)).orderBy(lit(0)))
    assertion = assert_true(
        (col("_seen") == 1) & ~_has_null(key), _key_error_message(key)
    )
    try:
        yield rows.withColumn("_seen", row_number).filter(assertion.isNull()).drop(
            "_seen"
        )
    except (PySparkException, Py4JJavaError) as error:
        error_match = re.search(_KEY_ERROR_PREFIX + r"\{.*\}", str(error))
        if error_match is None:
            raise
        raise KeyViolationError(
            f"{table_name} refused a {error_match.group()}"
        ) from error
