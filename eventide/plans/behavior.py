"""Item behaviour reports over ``user_behavior`` (page views, carts, favourites, buys).

Each function takes the behaviour DataFrame (``user_id, item_id, category_id,
behavior, ts`` with ``ts`` in epoch seconds) and returns a report DataFrame.
The ``*_report(spark, base)`` wrappers read the table from ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import polynomial_slot
from eventide.operators.windows import sessionize, top_n, tumbling_start, window_counts
from eventide.session import run_folder
from eventide.sinks.files import overwrite_partitions
from eventide.sources.tables import read_table

HOUR = 3600


def _views(df: DataFrame) -> DataFrame:
    return df.where(F.col("behavior") == "pv")


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds("ts"))


def hot_items(behavior: DataFrame, size_s: int = HOUR, slide_s: int = 300, n: int = 5) -> DataFrame:
    """The ``n`` most viewed items in every sliding window (views desc, item asc)."""
    pv = _event_time(_views(behavior).select("item_id", "ts"))
    counts = window_counts(pv, "event_time", ["item_id"], size_s, slide_s, out="views")
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rank", "item_id", "views")


HOT_ITEMS_SQL = """
WITH counts AS (
  SELECT item_id, (ts // 300 + j) * 300 AS end_s, count(*) AS views
  FROM user_behavior CROSS JOIN range(1, 13) AS t(j)
  WHERE behavior = 'pv'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS rank FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views
FROM ranked WHERE rank <= 5
"""


def page_views(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Page views per tumbling window."""
    pv = _event_time(_views(behavior).select("ts"))
    start = tumbling_start("event_time", size_s)
    out = pv.groupBy(start.alias("window_start")).agg(F.count(F.lit(1)).alias("pv"))
    return out.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"), "pv")


PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def unique_visitors(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Exact distinct viewing users per tumbling window."""
    pv = _event_time(_views(behavior).select("user_id", "ts"))
    start = tumbling_start("event_time", size_s)
    out = pv.groupBy(start.alias("window_start")).agg(F.count_distinct("user_id").alias("uv"))
    return out.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"), "uv")


UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

# Bitmap width and hash base of the bounded-memory visitor count.
BITMAP_BITS = 29
BITMAP_HASH_BASE = 61


def unique_visitors_bitmap(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Distinct bitmap slots of a fixed polynomial hash of the user id, per window.

    Each window's bitmap is split into Spark's 32768-bit bitmap buckets, so
    every aggregation buffer is a fixed 4 KiB whatever the traffic; the set
    bit counts of the buckets add up to the window's count.
    """
    pv = _event_time(_views(behavior).select("user_id", "ts"))
    slot = polynomial_slot(F.col("user_id").cast("string"), BITMAP_HASH_BASE, BITMAP_BITS)
    d = pv.select(tumbling_start("event_time", size_s).alias("window_start"), slot.alias("slot"))
    buckets = d.groupBy("window_start", F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    out = buckets.groupBy("window_start").agg(F.sum(F.bitmap_count("bits")).alias("uv_slots"))
    return out.select((F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"), "uv_slots")


UNIQUE_VISITORS_BITMAP_SQL = """
WITH s AS (
  SELECT ts // 3600 AS h,
         list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                     lambda acc, c: (acc * 61 + c) % 536870912, 0::BIGINT) AS slot
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(DISTINCT slot) AS uv_slots FROM s GROUP BY h
"""

# Sketch size of the approximate visitor count: 2^16 HLL registers (relative
# error about 0.3%); below about 6,000 distinct users the sketch keeps exact
# coupons, so small windows are counted exactly.
UV_SKETCH_LG_K = 16


def unique_visitors_approx(behavior: DataFrame, size_s: int = HOUR, lg_k: int = UV_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct viewing users per window from mergeable HLL sketches."""
    pv = _event_time(_views(behavior).select("user_id", "ts"))
    start = tumbling_start("event_time", size_s)
    out = pv.groupBy(start.alias("window_start")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return out.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
        F.hll_sketch_estimate("sketch").alias("uv_estimate"),
    )


def category_reach(behavior: DataFrame) -> DataFrame:
    """Actions, distinct users and distinct items per category and behaviour."""
    d = behavior.where(F.col("category_id").isNotNull())
    return d.groupBy("category_id", "behavior").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
    )


CATEGORY_REACH_SQL = """
SELECT category_id, behavior, count(*) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM user_behavior WHERE category_id IS NOT NULL GROUP BY ALL
"""

BEHAVIOR_TYPES = ("pv", "cart", "fav", "buy")


def behavior_pivot(behavior: DataFrame) -> DataFrame:
    """Per item, one count column per behaviour type and the purchase rate."""
    counts = [F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIOR_TYPES]
    out = behavior.groupBy("item_id").agg(*counts)
    rate = F.when(F.col("pv") > 0, F.col("buy") / F.col("pv"))
    return out.select("item_id", *BEHAVIOR_TYPES, rate.cast("double").alias("buy_rate"))


BEHAVIOR_PIVOT_SQL = """
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN (count(*) FILTER (WHERE behavior = 'buy'))::DOUBLE / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM user_behavior GROUP BY item_id
"""


def category_funnel(behavior: DataFrame) -> DataFrame:
    """Per category, the users who viewed, then filled the cart, then bought, and the share of viewers who did.

    A step counts from the earliest time of the step before.  A user's first and
    last times, summed up before any shuffle, nearly always tell how far the user
    came; only for the others are single cart rows looked at.
    """
    steps = behavior.where(F.col("category_id").isNotNull() & F.col("behavior").isin("pv", "cart", "buy"))
    view, cart, buy = (F.when(F.col("behavior") == b, F.col("ts")) for b in ("pv", "cart", "buy"))
    times = [F.min(view).alias("view"), F.min(cart).alias("first_cart"), F.max(cart).alias("last_cart"), F.max(buy).alias("last_buy")]
    users = steps.groupBy("category_id", "user_id").agg(*times).where("view IS NOT NULL")
    # Whoever bought needs a cart row between the first view and the last purchase.
    bought = "last_cart BETWEEN view AND last_buy OR first_cart BETWEEN view AND last_buy"
    counts = users.groupBy("category_id").agg(F.count("*").alias("viewed"), F.count_if(F.col("last_cart") >= F.col("view")).alias("carted"), F.count_if(F.expr(bought)).alias("sure"))
    unclear = users.where("first_cart < view AND view <= last_buy AND last_buy < last_cart")
    carts = behavior.where("behavior = 'cart'").select(F.col("category_id").alias("c"), F.col("user_id").alias("u"), "ts")
    more = unclear.join(carts, F.expr("category_id = c AND user_id <=> u AND ts BETWEEN view AND last_buy"), "left_semi").groupBy("category_id").agg(F.count("*").alias("more"))
    found = counts.join(more, "category_id", "left").select("category_id", "viewed", "carted", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("bought"))
    return found.withColumn("buy_rate", F.col("bought") / F.col("viewed"))


CATEGORY_FUNNEL_SQL = """
WITH v AS (SELECT category_id, user_id, min(ts) AS v FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL),
c AS (SELECT category_id, user_id, min(ts) AS c FROM user_behavior JOIN v USING (category_id, user_id) WHERE behavior = 'cart' AND ts >= v GROUP BY ALL),
b AS (SELECT DISTINCT category_id, user_id, 1 AS b FROM user_behavior JOIN c USING (category_id, user_id) WHERE behavior = 'buy' AND ts >= c)
SELECT category_id, count(*) AS viewed, count(c) AS carted, count(b) AS bought, count(b) / count(*) AS buy_rate
FROM v LEFT JOIN c USING (category_id, user_id) LEFT JOIN b USING (category_id, user_id) GROUP BY category_id
"""


def user_sessions(behavior: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per user, sessions closed by ``gap_s`` of inactivity, with their size and span."""
    d = _event_time(behavior.select("user_id", "item_id", "behavior", "ts"))
    d = sessionize(d, ["user_id"], "event_time", gap_s, out="session_start", order=["item_id", "behavior"])
    out = d.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_id").alias("items"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
    )
    return out.select(
        "user_id",
        "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"),
        "events",
        "items",
        "buys",
    )


USER_SESSIONS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 1800 THEN 1 ELSE 0 END AS brk
  FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 1800) * 1000000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, sid
"""


def cumulative_page_views(behavior: DataFrame, step_s: int = HOUR, steps: int = 24) -> DataFrame:
    """Views and distinct viewers so far in each day, at every step end (cumulating windows).

    Rows are counted once per step (not once per covering window): counts and
    distinct users are taken per step, then accumulated along the day.  The
    distinct users so far are the users whose first view of the day falls in
    an earlier or the current step, so each user adds to exactly one step.
    """
    pv = _event_time(_views(behavior).select("user_id", "ts"))
    pv = pv.select(
        F.to_date("event_time").alias("day"),
        F.floor((F.col("ts") % 86400) / step_s).cast("int").alias("step"),
        "user_id",
    )
    per_step = pv.groupBy("day", "step").agg(F.count(F.lit(1)).alias("pv"))
    first_step = pv.groupBy("day", "user_id").agg(F.min("step").alias("step"))
    new_users = first_step.groupBy("day", "step").agg(F.count(F.lit(1)).alias("new_uv"))
    days = per_step.select("day").distinct()
    grid = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    d = grid.join(per_step, ["day", "step"], "left").join(new_users, ["day", "step"], "left")
    w = Window.partitionBy("day").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return d.select(
        "day",
        (F.col("day").cast("timestamp") + F.make_dt_interval(secs=(F.col("step") + 1) * step_s)).alias("step_end"),
        F.sum(F.coalesce("pv", F.lit(0))).over(w).cast("long").alias("pv_so_far"),
        F.sum(F.coalesce("new_uv", F.lit(0))).over(w).cast("long").alias("uv_so_far"),
    )


CUMULATIVE_PAGE_VIEWS_SQL = """
WITH pv AS (SELECT user_id, ts, ts // 86400 AS d FROM user_behavior WHERE behavior = 'pv'),
steps AS (SELECT DISTINCT d, k FROM pv CROSS JOIN range(1, 25) AS t(k))
SELECT CAST(make_timestamp(s.d * 86400 * 1000000) AS DATE) AS day,
       make_timestamp((s.d * 86400 + s.k * 3600) * 1000000) AS step_end,
       count(p.ts) AS pv_so_far, count(DISTINCT p.user_id) AS uv_so_far
FROM steps s LEFT JOIN pv p ON p.d = s.d AND p.ts < s.d * 86400 + s.k * 3600
GROUP BY s.d, s.k
"""


def sample_bucket(behavior: DataFrame, bucket: int = 1, buckets: int = 32, column: str = "user_id") -> DataFrame:
    """Deterministic bucket ``bucket`` of ``buckets`` on an integer column (non-negative remainder)."""
    return behavior.where(F.pmod(F.col(column), F.lit(buckets)) == bucket - 1)


SAMPLE_BUCKET_SQL = """
SELECT * FROM user_behavior WHERE ((user_id % 32) + 32) % 32 = 0
"""


def sample_rows(behavior: DataFrame, fraction: float = 0.01, seed: int = 42, replace: bool = False) -> DataFrame:
    """Random sample, each row kept independently (Bernoulli) with the given fraction."""
    return behavior.sample(withReplacement=replace, fraction=fraction, seed=seed)


def partitioned_behavior(behavior: DataFrame) -> DataFrame:
    """The behaviour log with its UTC ``dt`` (yyyy-MM-dd) and ``hour`` partition columns."""
    t = F.timestamp_seconds("ts")
    return behavior.withColumn("dt", F.date_format(t, "yyyy-MM-dd")).withColumn("hour", F.hour(t))


def write_behavior_partitions(behavior: DataFrame, path: str) -> DataFrame:
    """Write the log partitioned by ``dt`` and ``hour`` (replacing only the partitions present) and read it back."""
    overwrite_partitions(partitioned_behavior(behavior), path, ["dt", "hour"])
    back = behavior.sparkSession.read.schema(
        "user_id long, item_id long, category_id int, behavior string, ts long, dt string, hour int"
    ).parquet(path)
    return back


BEHAVIOR_PARTITIONED_WRITE_SQL = """
SELECT *, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS dt, CAST(hour(make_timestamp(ts * 1000000)) AS INTEGER) AS hour
FROM user_behavior
"""


def window_early_fire(behavior: DataFrame, size_s: int = HOUR, fire_every_s: int = 600) -> DataFrame:
    """Provisional page-view counts of each tumbling window every ``fire_every_s`` of event time, then the final count.

    Each provisional row counts the window's rows with a time before the
    firing point; the last row of a window (``is_final``) fires at the
    window's end.  Counts are taken per firing step and accumulated, so every
    row is counted once.
    """
    pv = _views(behavior).select("ts")
    steps = size_s // fire_every_s
    d = pv.select(
        (F.floor(F.col("ts") / size_s) * size_s).alias("start_s"),
        F.floor((F.col("ts") % size_s) / fire_every_s).cast("int").alias("step"),
    )
    per_step = d.groupBy("start_s", "step").agg(F.count(F.lit(1)).alias("n"))
    windows = per_step.select("start_s").distinct()
    grid = windows.select("start_s", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    g = grid.join(per_step, ["start_s", "step"], "left")
    w = Window.partitionBy("start_s").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        F.timestamp_seconds("start_s").alias("window_start"),
        F.timestamp_seconds(F.col("start_s") + size_s).alias("window_end"),
        F.timestamp_seconds(F.col("start_s") + (F.col("step") + 1) * fire_every_s).alias("fired_at"),
        F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("pv_so_far"),
        (F.col("step") == steps - 1).alias("is_final"),
    )


WINDOW_EARLY_FIRE_SQL = """
WITH pv AS (SELECT ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT DISTINCT ts // 3600 AS h FROM pv),
g AS (SELECT h, k FROM w CROSS JOIN range(1, 7) AS t(k))
SELECT make_timestamp(g.h * 3600 * 1000000) AS window_start, make_timestamp((g.h + 1) * 3600 * 1000000) AS window_end,
       make_timestamp((g.h * 3600 + g.k * 600) * 1000000) AS fired_at, count(pv.ts) AS pv_so_far, g.k = 6 AS is_final
FROM g LEFT JOIN pv ON pv.ts // 3600 = g.h AND pv.ts < g.h * 3600 + g.k * 600
GROUP BY g.h, g.k
"""


# --- table wrappers -------------------------------------------------------


def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_items(_behavior(spark, base))


def page_views_report(spark: SparkSession, base: str) -> DataFrame:
    return page_views(_behavior(spark, base))


def unique_visitors_report(spark: SparkSession, base: str) -> DataFrame:
    return unique_visitors(_behavior(spark, base))


def unique_visitors_bitmap_report(spark: SparkSession, base: str) -> DataFrame:
    return unique_visitors_bitmap(_behavior(spark, base))


def unique_visitors_approx_report(spark: SparkSession, base: str) -> DataFrame:
    return unique_visitors_approx(_behavior(spark, base))


def category_reach_report(spark: SparkSession, base: str) -> DataFrame:
    return category_reach(_behavior(spark, base))


def behavior_pivot_report(spark: SparkSession, base: str) -> DataFrame:
    return behavior_pivot(_behavior(spark, base))


def user_sessions_report(spark: SparkSession, base: str) -> DataFrame:
    return user_sessions(_behavior(spark, base))


def cumulative_page_views_report(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_page_views(_behavior(spark, base))


def sample_bucket_report(spark: SparkSession, base: str) -> DataFrame:
    return sample_bucket(_behavior(spark, base))


def sample_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return sample_rows(_behavior(spark, base))


def behavior_partitioned_write_report(spark: SparkSession, base: str) -> DataFrame:
    return write_behavior_partitions(_behavior(spark, base), run_folder(spark, "behavior_partitioned_write"))


def window_early_fire_report(spark: SparkSession, base: str) -> DataFrame:
    return window_early_fire(_behavior(spark, base))


def category_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    return category_funnel(read_table(spark, base, "user_behavior"))


def activity_alerts(behavior: DataFrame, factor: int = 2) -> DataFrame:
    """Hours in which a behaviour is ``factor`` times above or below its mean in the same hour of earlier days.

    Hours without rows count 0, so an outage is found too.  Rows are reduced to
    one count per hour and behaviour first.
    """
    kinds = ["pv", "cart", "fav", "buy"]
    counts = behavior.where(F.col("behavior").isin(*kinds)).groupBy(F.floor(F.col("ts") / 3600).alias("hour"), "behavior").agg(F.count(F.lit(1)).alias("n"))
    hours = counts.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).select(F.explode(F.sequence("a", "b")).alias("hour"))
    grid = hours.select("hour", F.explode(F.array(*map(F.lit, kinds))).alias("behavior"))
    earlier = Window.partitionBy("behavior", F.pmod("hour", F.lit(24))).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    d = grid.join(counts, ["hour", "behavior"], "left").select("hour", "behavior", F.coalesce("n", F.lit(0)).alias("actions"))
    d = d.withColumns({"days": F.count("actions").over(earlier), "past": F.sum("actions").over(earlier)})
    # Whole numbers: exactly twice or half as many is no alert.
    level = F.col("actions") * F.col("days")
    kind = F.when(level > F.col("past") * factor, "surge").when(level * factor < F.col("past"), "drop")
    d = d.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "behavior", kind.alias("kind"), "actions", (F.col("past") / F.col("days")).alias("usual"))
    return d.where("kind IS NOT NULL")


ACTIVITY_ALERTS_SQL = """
WITH c AS (SELECT ts // 3600 AS hour, behavior, count(*) AS n FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL),
g AS (SELECT h.hour, b.behavior FROM (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM c) AS h, (VALUES ('pv'), ('cart'), ('fav'), ('buy')) AS b(behavior)),
a AS (SELECT hour, behavior, coalesce(n, 0) AS actions FROM g LEFT JOIN c USING (hour, behavior)),
u AS (SELECT *, avg(actions) OVER (PARTITION BY behavior, hour % 24 ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual FROM a)
SELECT make_timestamp(hour * 3600000000) AS hour_start, behavior, CASE WHEN actions > 2 * usual THEN 'surge' ELSE 'drop' END AS kind, actions, usual
FROM u WHERE actions > 2 * usual OR actions < usual / 2
"""


def activity_alerts_report(spark: SparkSession, base: str) -> DataFrame:
    return activity_alerts(read_table(spark, base, "user_behavior"))
