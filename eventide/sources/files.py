"""File, catalog and database readers.

Every reader takes an explicit schema where the format allows one; inference
is offered only for exploratory batch reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_collection(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A table from in-memory rows (for small reference data)."""
    return spark.createDataFrame(list(rows), schema)


def scan_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row (``value``) per line of a file, folder or glob."""
    return spark.read.text(paths)


def scan_whole_files(spark: SparkSession, glob: str) -> DataFrame:
    """One ``(path, content)`` row per file."""
    return spark.read.text(glob, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    array_columns: Sequence[str] = (),
    array_sep: str = "&",
    header: bool = False,
) -> DataFrame:
    """Typed delimited scan; ``array_columns`` are stored as text and split on a second delimiter."""
    df = spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)
    for c in array_columns:
        df = df.withColumn(c, F.split(F.col(c), array_sep))
    return df


def scan_json(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """JSON Lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_columnar(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """ORC or Parquet scan (filters and projections are pushed into the reader)."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    camel_case: bool = False,
) -> DataFrame:
    """A database table or query, read in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
        )
    df = reader.load()
    if camel_case:
        df = df.toDF(*[snake_to_camel(c) for c in df.columns])
    return df


def snake_to_camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def scan_catalog(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """A catalog table or view by name, or the result of a SQL query."""
    text = name_or_sql.strip()
    if " " in text:
        return spark.sql(text)
    return spark.table(text)


def load_incremental(df: DataFrame, mode: str, day: str, created: str = "create_time", changed: str = "operate_time") -> DataFrame:
    """Daily extract: ``full``, rows ``new`` that day, rows ``new_or_changed`` that day, or everything once (``once``)."""
    d = F.lit(day).cast("date")
    if mode in ("full", "once"):
        return df
    new = F.to_date(created) == d
    if mode == "new":
        return df.where(new)
    if mode == "new_or_changed":
        return df.where(new | (F.to_date(changed) == d))
    raise ValueError(f"unknown extract mode {mode}")


def decode_messages(records: DataFrame, fmt: str, schema: str, skip_bad: bool = True) -> DataFrame:
    """Decode broker records (``value`` as text) from ``text``, ``csv`` or ``json`` into typed columns.

    Broker metadata (partition, offset, timestamp) is kept when present; with
    ``skip_bad`` records that do not decode are dropped.
    """
    meta = [c for c in ("topic", "partition", "offset", "timestamp") if c in records.columns]
    value = F.col("value").cast("string")
    if fmt == "text":
        return records.select(*meta, value.alias("value"))
    if fmt == "json":
        from eventide.sources.logs import is_json_object

        parsed, ok = F.from_json(value, schema), is_json_object(value)
    else:
        parsed = F.from_csv(value, schema)
        ok = F.size(F.split(value, ",")) == len(schema.split(","))
    out = records.select(*meta, parsed.alias("_r"), ok.alias("_ok"))
    if skip_bad:
        out = out.where("_ok")
    return out.select(*meta, "_r.*")


def parse_delimited(lines: DataFrame, schema: str, sep: str, line_col: str = "line") -> DataFrame:
    """Typed rows from delimited log lines plus ``valid``: wrong field counts or unparsable values are flagged, not fatal."""
    names = [f.strip().split()[0] for f in schema.split(",")]
    types = [f.strip().split()[1] for f in schema.split(",")]
    parts = F.split(F.col(line_col), sep)
    cols = [F.get(parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))]
    ok = F.size(parts) == len(names)
    for i, n in enumerate(names):
        ok = ok & (F.get(parts, i).isNull() | F.get(parts, i).try_cast(types[i]).isNotNull())
    return lines.select(*cols, F.coalesce(ok, F.lit(False)).alias("valid"), F.col(line_col).alias("raw"))
