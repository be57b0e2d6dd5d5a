"""Shared pieces of the streaming jobs: running to completion and batch-keyed storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on disk, instead of on the executors' heap.

    The setting is taken when a query starts, so it is restored for other queries afterwards.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``process(batch, batch_id)``, then stop."""
    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_available_to_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "append") -> None:
    """Write a stream to Parquet with Spark's exactly-once file sink until the available input is consumed."""
    query = (
        stream.writeStream.format("parquet").outputMode(mode).option("path", path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's output under ``root/batch=<id>``; a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored batch outputs under ``root`` (only batches before ``before`` when given)."""
    try:
        df = spark.read.schema(f"{schema}, batch long").parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch long")
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_to_partitioned_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str]) -> None:
    """Write a stream into time-bucket partitions (for example ``dt`` and ``hour``); files roll per micro-batch."""
    query = (
        stream.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
