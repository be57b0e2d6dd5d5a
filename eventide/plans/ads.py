"""Ad click analytics: fraud cap, blacklist, province windows, trends and rankings.

Per-(user, ad, day) click numbering uses the blocked running count, so a bot
hammering one ad is numbered across many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sequences import keyed_running
from eventide.operators.windows import top_n, window_counts
from eventide.session import run_folder
from eventide.sources.tables import read_table

CAP_KEYS = ["user_id", "ad_id", "day"]


def number_clicks(clicks: DataFrame) -> DataFrame:
    """Add ``day`` (UTC) and ``click_no``: the click's 1-based number within its user, ad and day."""
    d = clicks.withColumn("event_time", F.timestamp_seconds("ts")).withColumn("day", F.to_date("event_time"))
    # Minute blocks: even a bot's clicks on one ad in one day spread over many tasks.
    minute = F.floor(F.col("ts") / 60)
    return keyed_running(d, CAP_KEYS, ["ts", "pos_file", "pos_row"], F.lit(1), "click_no", "count", minute)


def ad_click_cap(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """Warnings for (user, ad, day) groups over ``limit`` clicks: the first extra click's time, total and dropped."""
    numbered = number_clicks(clicks)
    totals = numbered.groupBy(*CAP_KEYS).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(F.when(F.col("click_no") == limit + 1, F.col("event_time"))).alias("warn_ts"),
    )
    over = totals.where(F.col("clicks") > limit)
    return over.select(*CAP_KEYS, "warn_ts", "clicks", (F.col("clicks") - limit).alias("dropped"))


def passing_clicks(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """The clicks the fraud cap lets through (the first ``limit`` per user, ad and day)."""
    return number_clicks(clicks).where(F.col("click_no") <= limit)


_NUMBERED = """
WITH n AS (
  SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp(ts * 1000000) AS DATE) ORDER BY ts, rn) AS k
  FROM (SELECT row_number() OVER () AS rn, * FROM ad_click_log)
)
"""

AD_CLICK_CAP_SQL = (
    _NUMBERED
    + """
SELECT user_id, ad_id, day, make_timestamp(min(ts) FILTER (WHERE k = 101) * 1000000) AS warn_ts, count(*) AS clicks, count(*) - 100 AS dropped
FROM n GROUP BY user_id, ad_id, day HAVING count(*) > 100
"""
)


def ad_clicks_by_province(clicks: DataFrame, size_s: int = 3600, slide_s: int = 300, limit: int = 100) -> DataFrame:
    """Clicks per province in sliding windows, counting only clicks that pass the fraud cap."""
    d = passing_clicks(clicks, limit).select("province", "event_time")
    return window_counts(d, "event_time", ["province"], size_s, slide_s, out="clicks")


AD_CLICKS_BY_PROVINCE_SQL = (
    _NUMBERED
    + """
SELECT make_timestamp((ts // 300 + j) * 300 * 1000000) AS window_end, province, count(*) AS clicks
FROM n CROSS JOIN range(1, 13) AS t(j) WHERE k <= 100 GROUP BY ALL
"""
)


def ad_blacklist(clicks: DataFrame, threshold: int = 30) -> DataFrame:
    """Users blocked when a (ad, day) click count reaches ``threshold``: when, and on which ad and day."""
    reached = number_clicks(clicks).where(F.col("click_no") == threshold)
    first = reached.groupBy("user_id").agg(F.min(F.struct("event_time", "ad_id", "day")).alias("b"))
    return first.select(
        "user_id", F.col("b.event_time").alias("blocked_at"), F.col("b.ad_id").alias("ad_id"), F.col("b.day").alias("day")
    )


AD_BLACKLIST_SQL = (
    _NUMBERED
    + """
SELECT user_id, make_timestamp(min(ts) * 1000000) AS blocked_at, arg_min_null(ad_id, (ts, ad_id)) AS ad_id, arg_min_null(day, (ts, ad_id)) AS day
FROM n WHERE k = 30 GROUP BY user_id
"""
)


def ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per day, province, city and ad (a null city is its own group)."""
    d = clicks.withColumn("day", F.to_date(F.timestamp_seconds("ts")))
    return d.groupBy("day", "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_DAILY_COUNTS_SQL = """
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, province, city, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ALL
"""


def ad_click_trend(clicks: DataFrame, bucket_s: int = 10, span_s: int = 60) -> DataFrame:
    """For each window of ``span_s`` sliding by ``bucket_s``: the counts of its buckets, oldest first, and their total."""
    per = span_s // bucket_s
    buckets = clicks.groupBy(F.floor(F.col("ts") / bucket_s).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    # Bucket b is the (per - j + 1)-th bucket of the window ending at bucket b + j.
    fanned = buckets.select("n", "b", F.explode(F.sequence(F.lit(1), F.lit(per))).alias("j"))
    fanned = fanned.select((F.col("b") + F.col("j")).alias("end_b"), (F.lit(per) - F.col("j") + 1).alias("slot"), "n")
    per_window = fanned.groupBy("end_b").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("m"))
    counts = F.transform(F.sequence(F.lit(1), F.lit(per)), lambda i: F.coalesce(F.element_at("m", i), F.lit(0)).cast("long"))
    out = per_window.select(F.timestamp_seconds(F.col("end_b") * bucket_s).alias("window_end"), counts.alias("counts"))
    return out.select("window_end", "counts", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("total"))


AD_CLICK_TREND_SQL = """
WITH b AS (SELECT ts // 10 AS b, count(*) AS n FROM ad_click_log GROUP BY 1),
e AS (SELECT DISTINCT b + j AS end_b FROM b CROSS JOIN range(1, 7) AS t(j)),
g AS (SELECT e.end_b, s.i, coalesce(b.n, 0) AS n FROM e CROSS JOIN range(1, 7) AS s(i) LEFT JOIN b ON b.b = e.end_b - 7 + s.i)
SELECT make_timestamp(end_b * 10 * 1000000) AS window_end, list(n ORDER BY i) AS counts, sum(n)::BIGINT AS total FROM g GROUP BY end_b
"""


def top_ads_per_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_n(counts, ["province"], [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return ranked.select("province", "rank", "ad_id", "clicks")


TOP_ADS_PER_PROVINCE_SQL = """
WITH c AS (SELECT province, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rank FROM c)
SELECT province, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM r WHERE rank <= 3
"""


def ad_click_grouping_sets(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users by (province, city), province, city and overall, in one pass (a cube)."""
    out = clicks.cube("province", "city").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("user_id").alias("users"),
    )
    return out.select("province", "city", "gid", "clicks", "users")


AD_CLICK_GROUPING_SETS_SQL = """
SELECT province, city, CAST(grouping(province, city) AS INTEGER) AS gid, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM ad_click_log GROUP BY GROUPING SETS ((province, city), (province), (city), ())
"""


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_click_log", position=True)


def write_click_cap(clicks: DataFrame, out: str, limit: int = 100) -> DataFrame:
    """Number clicks once, write warnings as a side output and passing clicks for downstream jobs; return warnings."""
    numbered = number_clicks(clicks).persist()
    try:
        passing = numbered.where(F.col("click_no") <= limit).drop("click_no", "event_time", "day")
        passing.write.mode("overwrite").parquet(f"{out}/passing")
        totals = numbered.groupBy(*CAP_KEYS).agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min(F.when(F.col("click_no") == limit + 1, F.col("event_time"))).alias("warn_ts"),
        )
        warnings = totals.where(F.col("clicks") > limit).select(
            *CAP_KEYS, "warn_ts", "clicks", (F.col("clicks") - limit).alias("dropped")
        )
        warnings.write.mode("overwrite").parquet(f"{out}/warnings")
    finally:
        numbered.unpersist()
    return clicks.sparkSession.read.parquet(f"{out}/warnings")


def ad_click_cap_report(spark: SparkSession, base: str) -> DataFrame:
    return write_click_cap(_clicks(spark, base), run_folder(spark, "ad_click_cap"))


def ad_clicks_by_province_report(spark: SparkSession, base: str) -> DataFrame:
    return ad_clicks_by_province(_clicks(spark, base))


def ad_blacklist_report(spark: SparkSession, base: str) -> DataFrame:
    return ad_blacklist(_clicks(spark, base))


def ad_daily_counts_report(spark: SparkSession, base: str) -> DataFrame:
    return ad_daily_counts(_clicks(spark, base))


def ad_click_trend_report(spark: SparkSession, base: str) -> DataFrame:
    return ad_click_trend(_clicks(spark, base))


def top_ads_per_province_report(spark: SparkSession, base: str) -> DataFrame:
    return top_ads_per_province(_clicks(spark, base))


def ad_click_grouping_sets_report(spark: SparkSession, base: str) -> DataFrame:
    return ad_click_grouping_sets(_clicks(spark, base))
