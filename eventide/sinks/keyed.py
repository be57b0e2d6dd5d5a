"""Keyed sinks: upserts into stored snapshots, additive counters, key-value and document stores, message topics.

Plain Parquet has no MERGE, so an upsert writes a new snapshot: the stored
rows and the new batch are unioned and the latest row per key is kept.  The
snapshot is written under a version folder named by the batch id and becomes
current only after the write commits, so a replayed batch rewrites the same
version instead of applying twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        versions = spark.read.text(f"{root}/_versions").collect()
    except AnalysisException:
        return None
    return max((int(r.value) for r in versions), default=None)


def current_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    v = _latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def upsert_snapshot(batch: DataFrame, root: str, keys: Sequence[str], order: str, batch_id: int) -> None:
    """Merge ``batch`` into the snapshot at ``root`` by ``keys``; the row with the greatest ``order`` wins."""
    spark = batch.sparkSession
    prev = _latest_version(spark, root)
    base = None if prev is None or prev >= batch_id else spark.read.parquet(f"{root}/v={prev}")
    if prev is not None and prev >= batch_id:
        # A replay of an already published batch: rebuild from the version before it.
        older = [v for v in _versions(spark, root) if v < batch_id]
        base = spark.read.parquet(f"{root}/v={max(older)}") if older else None
    merged = batch if base is None else base.unionByName(batch)
    latest = merged.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in batch.columns if c not in keys]), order).alias("_r"))
    latest.select(*keys, "_r.*").write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    spark.createDataFrame([(str(batch_id),)], "value string").write.mode("append").text(f"{root}/_versions")


def _versions(spark: SparkSession, root: str) -> list[int]:
    try:
        return sorted({int(r.value) for r in spark.read.text(f"{root}/_versions").collect()})
    except AnalysisException:
        return []


def additive_upsert(batch: DataFrame, root: str, keys: Sequence[str], measure: str, batch_id: int) -> DataFrame:
    """Add each batch's ``measure`` to stored totals; the batch's counts are stored under its id, so replays add nothing twice."""
    batch.groupBy(*keys).agg(F.sum(measure).alias(measure)).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    stored = batch.sparkSession.read.parquet(root)
    return stored.groupBy(*keys).agg(F.sum(measure).alias(measure))


def sink_key_value(df: DataFrame, key: str, field: str, value: str, order: str, client_factory: Callable[[], object]) -> None:
    """Keep the latest value per key in a hash store: one write per key, one client per partition.

    ``client_factory`` builds a client with an ``hset(name, field, value)``
    method on the executor.
    """
    latest = df.groupBy(key).agg(F.max_by(F.struct(F.col(field).alias("f"), F.col(value).alias("v")), order).alias("r"))

    def write(rows: Iterable[Row]) -> None:
        client = client_factory()
        for r in rows:
            client.hset(str(r[key]), r["r"]["f"], r["r"]["v"])

    latest.foreachPartition(write)


def as_documents(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Rows as JSON documents (``_id``, ``doc``) for a document index; nulls are kept as JSON nulls."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select((F.col(id_col).cast("string") if id_col else F.lit(None).cast("string")).alias("_id"), doc.alias("doc"))


def as_messages(df: DataFrame, key_cols: Sequence[str], topic: str | None = None, topic_col: str | None = None, fmt: str = "json") -> DataFrame:
    """Rows encoded as ``(key, value[, topic])`` records for a message broker (fixed or per-row topic)."""
    payload = F.to_json(F.struct(*df.columns)) if fmt == "json" else F.to_csv(F.struct(*df.columns))
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    out = df.select(key.alias("key"), payload.alias("value"), *([F.col(topic_col).alias("topic")] if topic_col else []))
    if topic:
        out = out.withColumn("topic", F.lit(topic))
    return out


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write to a database table through Spark's JDBC writer (one connection per partition)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
