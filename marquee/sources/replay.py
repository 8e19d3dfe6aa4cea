"""Replay the tables in a data directory as incoming files, for reprocessing or testing with real input.

Rows are written to files without modification.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marquee.concurrency import map_concurrently
from marquee.schemas import TableSpec
from marquee.scratch import scratch_path
from marquee.sources import folders
from marquee.sources.datasets import read_dataset
from marquee.sources.landing import Landing

DEFAULT_NUM_DELIVERIES = 3


def replay_landing(
    spark: SparkSession, data_dir: str, sources: Sequence[TableSpec]
) -> Landing:
    """Create a landing zone containing the captured `sources` as JSON and gzipped text files."""
    landing = Landing(spark, scratch_path(spark, "landing"))
    map_concurrently(
        spark,
        lambda source: landing.write(source, read_dataset(spark, data_dir, source)),
        sources,
    )
    return landing


def replay_incremental_files(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[TableSpec],
    num_batches: int = DEFAULT_NUM_DELIVERIES,
) -> Iterator[str]:
    """Replay `sources` into a new input directory in batches, in stored order, yielding its path after each batch.

    Each table has its own subdirectory. Batches are moved in atomically, so a stream never reads a partial file.
    """
    base_path = scratch_path(spark, "arrivals")

    def stage_batches(source: TableSpec) -> None:
        df = read_dataset(spark, data_dir, source).withColumn(
            "_row", col("_metadata.row_index")
        )
        max_file_rows = (df.agg(F.max("_row")).first()[0] or 0) + 1
        batched_df = df.withColumn(
            "delivery", expr(f"_row * {num_batches} div {max_file_rows}")
        ).drop("_row")
        batched_df.write.partitionBy("delivery").parquet(
            f"{base_path}/outbox/{source.name}"
        )
        folders.make_folder(spark, f"{base_path}/inbox/{source.name}")

    map_concurrently(spark, stage_batches, sources)
    for batch_id in range(num_batches):
        for source in sources:
            batch_path = f"{base_path}/outbox/{source.name}/delivery={batch_id}"
            if folders.exists(spark, batch_path):
                folders.move(
                    spark, batch_path, f"{base_path}/inbox/{source.name}/{batch_id}"
                )
        yield f"{base_path}/inbox"
