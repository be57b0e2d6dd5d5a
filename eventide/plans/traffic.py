"""Web traffic jobs over raw access log lines.

Watermark semantics follow the stored order of the log: a row's watermark is
the largest event time among the valid lines stored before it, minus the
allowed disorder.  That prefix maximum is computed chunk-parallel
(``operators.ordering``), never in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import prefix_max, prefix_sum
from eventide.operators.sequences import keyed_lags
from eventide.operators.windows import fan_out, pane_counts, top_n
from eventide.session import run_folder
from eventide.sinks.files import create_daily_table, keep_days, list_days, overwrite_partitions, register_partitions, table_folder
from eventide.sources.logs import parse_access_log
from eventide.sources.tables import read_table

# URLs of static files, excluded from page rankings (case-sensitive suffixes).
STATIC_SUFFIX_PATTERN = r"\.(css|js|png|ico)$"


def access_log_ingest(lines: DataFrame) -> DataFrame:
    """One typed row per stored line: raw, valid, ip, user_id, ts, method, url."""
    return parse_access_log(lines).select("raw", "valid", "ip", "user_id", "ts", "method", "url")


ACCESS_LOG_INGEST_SQL = r"""
WITH f AS (SELECT line, string_split(line, ' ') AS p FROM access_log),
t AS (
  SELECT *,
         CASE WHEN len(p) = 7 AND regexp_full_match(p[4], '\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}')
              THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM f
), v AS (
  SELECT *, coalesce(len(p) = 7 AND ts IS NOT NULL AND length(p[6]) > 0 AND starts_with(p[7], '/'), false) AS valid FROM t
)
SELECT line AS raw, valid,
       CASE WHEN valid THEN p[1] END AS ip,
       CASE WHEN valid AND p[2] <> '-' THEN p[2] END AS user_id,
       CASE WHEN valid THEN ts END AS ts,
       CASE WHEN valid THEN p[6] END AS method,
       CASE WHEN valid THEN p[7] END AS url
FROM v
"""


def write_access_layers(parsed: DataFrame, out: str) -> dict[str, int]:
    """Write valid rows as a typed table and invalid lines to a quarantine; return both counts."""
    parsed = parsed.select("raw", "valid", "ip", "user_id", "ts", "method", "url")
    parsed.where("valid").drop("valid").write.mode("overwrite").parquet(f"{out}/access")
    parsed.where("NOT valid").select("raw").write.mode("overwrite").parquet(f"{out}/quarantine")
    spark = parsed.sparkSession
    counts = {
        "valid": spark.read.parquet(f"{out}/access").count(),
        "quarantined": spark.read.parquet(f"{out}/quarantine").count(),
    }
    return counts


def _with_watermark(parsed: DataFrame, delay_s: int) -> DataFrame:
    """Add ``wm_s``: largest valid event second stored before the row, minus ``delay_s``."""
    d = parsed.withColumn("ts_s", F.unix_seconds("ts"))
    d = prefix_max(d, "ts_s", "_prior_max")
    return d.withColumn("wm_s", F.col("_prior_max") - delay_s).drop("_prior_max")


def _page_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid") & (F.col("method") == "GET") & ~F.col("url").rlike(STATIC_SUFFIX_PATTERN))


def hot_pages(
    lines: DataFrame,
    size_s: int = 600,
    slide_s: int = 5,
    n: int = 3,
    delay_s: int = 1,
    lateness_s: int = 60,
) -> DataFrame:
    """Top ``n`` GET pages per sliding window, honouring a watermark with allowed lateness.

    A row counts in one of its windows unless that window's end plus the
    lateness is at or before the row's watermark; it therefore counts in a
    suffix of its windows, whose first index is computed per row and carried
    into the pane counts.

    URLs hit only once in a stretch of the log (no other hit within a window
    length, e.g. one-off tracking URLs) are "isolated": in each of their
    windows they count exactly 1.  Repeated URLs are fanned out to their
    windows with exact counts and ranked; isolated ones are reduced to the
    ``n`` smallest URLs per pane before the fan-out, and a window's final
    ranking takes its best ``n`` from both.  The isolated part is bounded by
    the number of panes, not by the number of rows.
    """
    d = _page_rows(_with_watermark(parse_access_log(lines), delay_s))
    pane = F.floor(F.col("ts_s") / slide_s)
    # First window j (1-based) with (pane + j) * slide + lateness > watermark.
    first = F.greatest(F.lit(1), F.floor((F.col("wm_s") - lateness_s) / slide_s) + 1 - pane)
    first = F.coalesce(first, F.lit(1))
    panes = pane_counts(d, "ts", ["url"], slide_s, first)
    per_row = size_s // slide_s
    near = keyed_lags(panes, ["url"], ["_pane", "_first"], ["_pane"], 1, F.floor(F.col("_pane") / per_row), prefix="prev")
    near = keyed_lags(near, ["url"], ["_pane", "_first"], ["_pane"], 1, F.floor(F.col("_pane") / per_row), lead=True, prefix="next")
    alone = (
        (F.col("_n") == 1)
        & (F.col("prev1__pane").isNull() | (F.col("_pane") - F.col("prev1__pane") >= per_row))
        & (F.col("next1__pane").isNull() | (F.col("next1__pane") - F.col("_pane") >= per_row))
    )
    near = near.withColumn("_alone", alone).drop("prev1__pane", "next1__pane").persist()
    order = [F.col("views").desc(), F.col("url").asc()]
    repeated = fan_out(near.where(~F.col("_alone")), ["url"], size_s, slide_s, out="views")
    best_repeated = top_n(repeated, ["window_end"], order, n).drop("rank")
    few = top_n(near.where("_alone"), ["_pane", "_first"], [F.col("url").asc()], n).drop("rank")
    once = fan_out(few.select("url", "_pane", "_first", F.lit(1).alias("_n")), ["url"], size_s, slide_s, out="views")
    best_once = top_n(once, ["window_end"], order, n).drop("rank")
    ranked = top_n(best_repeated.unionByName(best_once), ["window_end"], order, n)
    return ranked.select("window_end", "rank", "url", "views")


_PARSED_CTE = ACCESS_LOG_INGEST_SQL.replace("SELECT line AS raw", "SELECT rn, line AS raw").replace(
    "WITH f AS (SELECT line, string_split(line, ' ') AS p FROM access_log)",
    "WITH f AS (SELECT row_number() OVER () AS rn, line, string_split(line, ' ') AS p FROM access_log)",
)

HOT_PAGES_SQL = f"""
WITH parsed AS ({_PARSED_CTE}),
w AS (
  SELECT *, epoch(ts)::BIGINT AS s,
         max(epoch(ts)::BIGINT) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM parsed
), rows AS (
  SELECT url, s, wm FROM w
  WHERE valid AND method = 'GET' AND NOT regexp_matches(url, '\\.(css|js|png|ico)$')
), counts AS (
  SELECT url, (s // 5 + j) * 5 AS end_s, count(*) AS views
  FROM rows CROSS JOIN range(1, 121) AS t(j)
  WHERE wm IS NULL OR (s // 5 + j) * 5 + 60 > wm
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, url) AS rank FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, views
FROM ranked WHERE rank <= 3
"""


def late_rows(
    lines: DataFrame,
    size_s: int = 600,
    slide_s: int = 5,
    delay_s: int = 1,
    lateness_s: int = 60,
) -> DataFrame:
    """GET page rows whose windows had all expired when they arrived (the late side output)."""
    d = _page_rows(_with_watermark(parse_access_log(lines), delay_s))
    last_end = F.floor(F.col("ts_s") / slide_s) * slide_s + size_s
    late = d.where(last_end + lateness_s <= F.col("wm_s"))
    return late.select(
        "ip",
        "ts",
        "url",
        F.timestamp_seconds("wm_s").alias("watermark"),
        (F.col("wm_s") - (last_end + lateness_s)).cast("long").alias("late_by"),
    )


LATE_ROWS_SQL = f"""
WITH parsed AS ({_PARSED_CTE}),
w AS (
  SELECT *, epoch(ts)::BIGINT AS s,
         max(epoch(ts)::BIGINT) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM parsed
)
SELECT ip, ts, url, make_timestamp(wm * 1000000) AS watermark, wm - ((s // 5) * 5 + 600 + 60) AS late_by
FROM w
WHERE valid AND method = 'GET' AND NOT regexp_matches(url, '\\.(css|js|png|ico)$')
  AND (s // 5) * 5 + 600 + 60 <= wm
"""


def hourly_partition_commit(lines: DataFrame, delay_s: int = 3600, hour_s: int = 3600) -> DataFrame:
    """Per hourly partition: rows, the valid-line position at which it became committable, and rows after it.

    The running maximum event time only grows, so the lines that raise it
    ("records") are the only candidates for a commit point.  Each record
    commits every hour up to ``floor((max - delay - hour) / hour)``; an hour's
    commit position is the first record that reaches it, found with a suffix
    minimum over the small per-hour table.
    """
    parsed = parse_access_log(lines).where("valid")
    d = parsed.withColumn("ts_s", F.unix_seconds("ts"))
    d = prefix_sum(d, F.lit(1), "position")
    d = prefix_max(d, "ts_s", "_before")
    d = d.withColumn("hour_idx", F.floor(F.col("ts_s") / hour_s))
    records = d.where(F.col("_before").isNull() | (F.col("ts_s") > F.col("_before")))
    reach = records.groupBy(F.floor((F.col("ts_s") - delay_s - hour_s) / hour_s).alias("hour_idx")).agg(
        F.min("position").alias("_first_pos")
    )
    hours = d.groupBy("hour_idx").agg(F.count(F.lit(1)).alias("rows"))
    both = hours.join(reach, "hour_idx", "full")
    suffix = Window.orderBy(F.col("hour_idx").desc()).rowsBetween(Window.unboundedPreceding, 0)
    commits = both.select("hour_idx", "rows", F.min("_first_pos").over(suffix).alias("commit_position")).where(
        F.col("rows").isNotNull()
    )
    after = d.join(commits.select("hour_idx", "commit_position"), "hour_idx").groupBy("hour_idx").agg(
        F.count_if(F.col("position") > F.col("commit_position")).alias("rows_after_commit")
    )
    out = commits.join(after, "hour_idx")
    return out.select(
        F.timestamp_seconds(F.col("hour_idx") * hour_s).alias("hour_start"),
        F.col("rows").cast("long").alias("rows"),
        F.col("commit_position").cast("long").alias("commit_position"),
        F.col("rows_after_commit").cast("long").alias("rows_after_commit"),
    )


HOURLY_PARTITION_COMMIT_SQL = f"""
WITH parsed AS ({_PARSED_CTE}),
v AS (
  SELECT row_number() OVER (ORDER BY rn) AS position, epoch(ts)::BIGINT AS s FROM parsed WHERE valid
), m AS (
  SELECT *, max(s) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) AS run_max FROM v
), h AS (
  SELECT s // 3600 AS hour_idx, count(*) AS rows FROM v GROUP BY 1
), c AS (
  SELECT h.hour_idx, h.rows, (SELECT min(position) FROM m WHERE run_max >= h.hour_idx * 3600 + 7200) AS commit_position FROM h
)
SELECT make_timestamp(c.hour_idx * 3600 * 1000000) AS hour_start, c.rows, c.commit_position,
       (SELECT count(*) FROM v WHERE v.s // 3600 = c.hour_idx AND c.commit_position IS NOT NULL AND v.position > c.commit_position) AS rows_after_commit
FROM c
"""


def write_hourly_partitions(lines: DataFrame, out: str) -> DataFrame:
    """Write valid access rows partitioned by ``dt`` and ``hour`` and record commit points.

    ``lines`` are all lines so far or just the new ones; they carry their stored
    position, by which lines that came before are known, and new files sort
    after old ones.  Open hours are written again from all their lines; hours
    that an earlier run committed are never rewritten, and what arrives for them
    later is only counted.  The commit report stands beside the rows in
    ``_commits/current``.
    """
    spark = lines.sparkSession
    from eventide.streaming.common import read_or_empty

    position = ["pos_file", "pos_row"]
    before = read_or_empty(spark, f"{out}/arrived", "line string, pos_file string, pos_row long")
    lines.select("line", *position).join(before.select(*position), position, "left_anti").select("line", *position).write.mode("append").parquet(f"{out}/arrived")
    lines = spark.read.parquet(f"{out}/arrived")
    committed = read_or_empty(spark, f"{out}/_commits/current", "hour_start timestamp, rows long, commit_position long, rows_after_commit long")
    done = committed.where(F.col("commit_position").isNotNull()).select(F.col("hour_start").alias("_done"))
    parsed = parse_access_log(lines).where("valid").select("ip", "user_id", "ts", "method", "url")
    rows = parsed.join(done, F.date_trunc("hour", F.col("ts")) == F.col("_done"), "left_anti")
    rows = rows.withColumn("dt", F.date_format("ts", "yyyy-MM-dd")).withColumn("hour", F.hour("ts"))
    overwrite_partitions(rows, f"{out}/rows", ["dt", "hour"])
    report = hourly_partition_commit(lines)
    staged = f"{out}/_commits/next"
    report.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(f"{out}/_commits/current")
    return spark.read.parquet(f"{out}/_commits/current")


def log_retention(lines: DataFrame, table: str, days: int = 5) -> DataFrame:
    """Store valid lines in ``table`` by day, drop all but the last ``days`` calendar days, and count what is left.

    Days are written to the table's folder first and registered when complete;
    lines of a day replace that day, so a repeated run changes nothing.  Days
    that have already expired are not written again.
    """
    spark = lines.sparkSession
    create_daily_table(spark, table, "ip STRING, user_id STRING, ts TIMESTAMP, method STRING, url STRING")
    rows = parse_access_log(lines).where("valid").select("ip", "user_id", "ts", "method", "url", F.to_date("ts").alias("day"))
    newest = max([*list_days(spark, table)[-1:], *filter(None, rows.agg(F.max("day")).first())], default=None)
    if newest:
        kept = rows.where(F.datediff(F.lit(newest), "day") < days)
        overwrite_partitions(kept, table_folder(spark, table), ["day"])
        register_partitions(spark, table)
        keep_days(spark, table, days)
        spark.catalog.refreshTable(table)
    return spark.table(table).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


LOG_RETENTION_SQL = f"""
WITH d AS (SELECT CAST(ts AS DATE) AS day FROM ({_PARSED_CTE}) WHERE valid)
SELECT day, count(*) AS rows FROM d WHERE day > (SELECT max(day) FROM d) - 5 GROUP BY day
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_log", position=True)


def access_log_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Parse, write the typed table and the quarantine, and return the parsed rows."""
    parsed = access_log_ingest(read_table(spark, base, "access_log"))
    out = run_folder(spark, "access_log_ingest")
    write_access_layers(parsed, out)
    typed = spark.read.parquet(f"{out}/access").select(
        "raw", F.lit(True).alias("valid"), "ip", "user_id", "ts", "method", "url"
    )
    quarantined = spark.read.parquet(f"{out}/quarantine").select(
        "raw",
        F.lit(False).alias("valid"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("ip", "string"), ("user_id", "string"), ("ts", "timestamp"), ("method", "string"), ("url", "string")]],
    )
    return typed.unionByName(quarantined)


def hot_pages_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_pages(_lines(spark, base))


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return late_rows(_lines(spark, base))


def hourly_partition_commit_report(spark: SparkSession, base: str) -> DataFrame:
    return write_hourly_partitions(_lines(spark, base), run_folder(spark, "hourly_partition_commit"))


def log_retention_report(spark: SparkSession, base: str) -> DataFrame:
    """Keep five days of the access log in a table of its own, whose database lies in the shared folder."""
    folder = run_folder(spark, "log_retention")
    database = f"log_retention_{folder.rsplit('/', 1)[1]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    return log_retention(read_table(spark, base, "access_log"), f"{database}.access_log")
