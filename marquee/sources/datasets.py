"""Readers for externally managed Parquet datasets."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.types import LongType, StructField, TimestampType

from marquee.functions.dates import micros_to_utc_timestamp
from marquee.schemas import TITLE_HISTORY, TableSpec
from marquee.sources import folders

log = logging.getLogger(__name__)


def dataset_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path to a table's `<table>.parquet` file or directory under `data_dir`."""
    return f"{data_dir}/{spec.name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(spec.ddl).parquet(dataset_path(data_dir, spec))


def read_if_present(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it does not exist."""
    if not folders.exists(spark, dataset_path(data_dir, spec)):
        log.warning("%s has no %s; reading it as empty", data_dir, spec.name)
        return create_empty_df(spark, spec)
    return read_dataset(spark, data_dir, spec)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published snapshots, returning an empty DataFrame if nothing has been published yet."""
    return read_if_present(spark, data_dir, TITLE_HISTORY)


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the schema of `spec`."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in spec.columns.items()
    )
    return spark.range(0).limit(0).selectExpr(*null_exprs)


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _cast_field(field: StructField | None, data_type: str) -> Column:
    if field is None:
        return lit(None).cast(data_type)
    column = col(field.name)
    if data_type in ("date", "timestamp_ntz"):
        if isinstance(field.dataType, TimestampType):
            column = micros_to_utc_timestamp(unix_micros(column))
        elif isinstance(field.dataType, LongType):
            column = micros_to_utc_timestamp(expr(f"{field.name} div 1000"))
    return column.cast(data_type)


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform data written by other tools to the column names, order and types of `spec`.

    Name matching ignores case and underscores, so `snapshotDate` maps to `snapshot_date`. Dates may be
    strings, timestamps or epoch nanoseconds, and are interpreted in UTC. Missing key columns raise
    `ValueError`; other missing columns are filled with nulls.
    """
    source_fields = {_normalize_name(field.name): field for field in df.schema}
    missing_keys = [
        name for name in spec.key if _normalize_name(name) not in source_fields
    ]
    if missing_keys:
        raise ValueError(f"rows for {spec.name} lack the key columns {missing_keys}")
    return df.select(
        *(
            _cast_field(source_fields.get(_normalize_name(name)), data_type).alias(name)
            for name, data_type in spec.columns.items()
        )
    )
