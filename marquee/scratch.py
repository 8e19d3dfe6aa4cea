"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import cycle
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path under `spark.checkpoint.dir` that nothing else uses, in a folder named for the application.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    return f"{_get_checkpoint_dir(spark)}/marquee/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def _write_and_reload(
    rows: DataFrame, path: str, mode: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    (rows.observe(observation, *metric_exprs) if metric_exprs else rows).write.parquet(
        path, mode=mode
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metric_exprs else {}
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size
    statistics for deciding whether to broadcast the result.
    """
    return materialize_with_metrics(rows, label)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the named aggregate metrics observed during the write."""
    return _write_and_reload(
        rows, scratch_path(rows.sparkSession, label), "error", metrics
    )


class IterationCheckpointer:
    """Checkpoints a loop to two alternating directories. Each state must depend only on the previous one."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._paths = cycle([scratch_path(spark, label), scratch_path(spark, label)])

    def store(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_with_metrics`, but overwrite the state from two calls ago, which must not be read again."""
        return _write_and_reload(rows, next(self._paths), "overwrite", metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
