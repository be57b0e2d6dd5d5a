"""Topic tables of the warehouse: measures of several layers side by side, ready for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.sequences import day_block, keyed_lags
from eventide.plans.applog import RECORDS_SQL, distinct_pages, is_entry
from eventide.plans.warehouse import ORDER_WIDE_SQL, PAYMENT_WIDE_SQL, STATE_SQL, order_wide, payment_wide, product_keys
from eventide.session import run_folder
from eventide.sinks.files import overwrite_partitions
from eventide.sources.cdc import created_images, text_long, text_time
from eventide.sources.tables import read_table


def _total(value: str | Column, kind: str = "long") -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def visitor_stats(lines: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """Hourly page views, visits, unique visitors, bounces and stay time per app version, channel and region.

    A visit starts at an entry page.  A device's first visit of a day makes it a
    visitor, and a visit bounces if no further page follows within
    ``within_ms``.  Both are decided over all pages of a device and counted in
    the hour and group of the visit.  Records without a device count as page
    views and visits only.
    """
    pages = distinct_pages(lines, position=True).select("ts", "place", "common.mid", "common.vc", "common.ch", "common.ar", "page.last_page_id", "page.during_time")
    # Records without a device are no sequence: each is its own key, so they don't meet in one task.
    pages = pages.withColumns({"entry": is_entry(), "alone": F.when(F.col("mid").isNull(), F.xxhash64("place"))})
    d = keyed_lags(pages, ["mid", "alone"], ["ts", "place"], ["ts", "entry"], 1, day_block("ts"), lead=True, prefix="next")
    goes_on = (F.unix_millis("next1_ts") <= F.unix_millis("ts") + within_ms) & ~F.col("next1_entry")
    visit = F.struct("ts", "place")
    first = F.min(F.when(F.col("entry"), visit)).over(Window.partitionBy("mid", "alone", F.to_date("ts")))
    d = d.withColumns({"known": F.col("entry") & F.col("mid").isNotNull(), "first": first, "goes_on": F.coalesce(goes_on, F.lit(False))})
    return d.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "vc", "ch", "ar").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_if("entry").alias("visits"), F.count_if(F.col("known") & (visit == F.col("first"))).alias("visitors"),
        F.count_if(F.col("known") & ~F.col("goes_on")).alias("bounces"), _total("during_time").alias("stay_ms"),
    )


VISITOR_STATS_SQL = f"""
WITH {RECORDS_SQL},
p AS (SELECT *, coalesce(last_page_id, '') = '' AS entry FROM good WHERE kind = 'page' AND ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY line ORDER BY rn) = 1),
w AS (SELECT *, lead(ts) OVER m AS next_ts, lead(entry) OVER m AS next_entry,
             row_number() OVER (PARTITION BY mid, CAST(ts AS DATE), entry ORDER BY ts, rn) AS visit
      FROM p WINDOW m AS (PARTITION BY mid ORDER BY ts, rn))
SELECT date_trunc('hour', ts) AS hour_start, json_extract_string(line, '$.common.vc') AS vc, json_extract_string(line, '$.common.ch') AS ch,
       json_extract_string(line, '$.common.ar') AS ar, count(*) AS page_views, count(*) FILTER (WHERE entry) AS visits,
       count(*) FILTER (WHERE entry AND mid IS NOT NULL AND visit = 1) AS visitors,
       count(*) FILTER (WHERE entry AND mid IS NOT NULL AND NOT coalesce(epoch_ms(next_ts) <= epoch_ms(ts) + 10000 AND NOT next_entry, false)) AS bounces,
       CAST(coalesce(sum(TRY_CAST(json_extract(line, '$.page.during_time') AS BIGINT)), 0) AS BIGINT) AS stay_ms
FROM w GROUP BY ALL
"""

PRODUCT_MEASURES = {"displays": "long", "views": "long", "carts": "long", "orders": "long", "units": "long", "sales": "decimal(28,2)", "paid_sales": "decimal(28,2)"}


def product_stats(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Each SKU's daily impressions, detail views, cart additions, orders, sales and paid sales.

    Every source is reduced to one row per day and SKU before they meet, so no
    two logs are joined and a SKU known to one side only keeps its row.
    """
    one, none, sku = F.lit(1), F.lit(0), "sku_id"
    shown = F.transform(F.filter("displays", lambda e: e["item_type"] == sku), lambda e: F.struct(e["item"].alias("item"), one.alias("displays"), none.alias("views")))
    viewed = F.when((F.col("page.page_id") == "good_detail") & (F.col("page.item_type") == sku), F.array(F.struct(F.col("page.item").alias("item"), none.alias("displays"), one.alias("views"))))
    app = distinct_pages(lines).select("ts", F.explode(F.array(shown, viewed)).alias("seen")).select("ts", F.inline("seen"))
    app = app.groupBy(F.to_date("ts").alias("day"), F.col("item").try_cast("long").alias(sku)).agg(F.sum("displays").alias("displays"), F.sum("views").alias("views"))
    carts = created_images(changes, "cart_info").groupBy(F.to_date(text_time("after", "create_time")).alias("day"), text_long("after", sku).alias(sku)).agg(F.count(one).alias("carts"))
    orders = order_wide(changes).groupBy(F.col("create_date").alias("day"), sku, "order_id").agg(F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("sales"))
    orders = orders.groupBy("day", sku).agg(F.count(one).alias("orders"), F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    paid = payment_wide(changes).groupBy(F.to_date("payment_create_time").alias("day"), sku).agg(F.sum("split_total_amount").alias("paid_sales"))
    d = app
    for part in (carts, orders, paid):
        d = d.unionByName(part, allowMissingColumns=True)
    return d.where("day IS NOT NULL AND sku_id IS NOT NULL").groupBy("day", sku).agg(*[_total(m, kind).alias(m) for m, kind in PRODUCT_MEASURES.items()])


PRODUCT_STATS_SQL = f"""
WITH {RECORDS_SQL},
p AS (SELECT DISTINCT line, ts, page_id FROM good WHERE kind = 'page'),
e AS (SELECT ts, unnest(json_extract(line, '$.displays[*]')) AS e FROM p),
created AS (SELECT DISTINCT seq, after FROM db_changes WHERE table_name = 'cart_info' AND op = 'create'),
wide AS ({ORDER_WIDE_SQL}), paid AS ({PAYMENT_WIDE_SQL}),
u AS (
  SELECT CAST(ts AS DATE) AS day, TRY_CAST(json_extract_string(e, '$.item') AS BIGINT) AS sku_id, 'displays' AS m, NULL AS order_id, 1 AS n, NULL AS amount
  FROM e WHERE json_extract_string(e, '$.item_type') = 'sku_id'
  UNION ALL SELECT CAST(ts AS DATE), TRY_CAST(json_extract_string(line, '$.page.item') AS BIGINT), 'views', NULL, 1, NULL
  FROM p WHERE page_id = 'good_detail' AND json_extract_string(line, '$.page.item_type') = 'sku_id'
  UNION ALL SELECT CAST(try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS DATE), TRY_CAST(after['sku_id'] AS BIGINT), 'carts', NULL, 1, NULL FROM created
  UNION ALL SELECT create_date, sku_id, 'sales', order_id, sku_num, split_total_amount FROM wide
  UNION ALL SELECT CAST(payment_create_time AS DATE), sku_id, 'paid', NULL, NULL, split_total_amount FROM paid
)
SELECT day, sku_id, count(*) FILTER (WHERE m = 'displays') AS displays, count(*) FILTER (WHERE m = 'views') AS views, count(*) FILTER (WHERE m = 'carts') AS carts,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(n) FILTER (WHERE m = 'sales'), 0) AS BIGINT) AS units,
       coalesce(sum(amount) FILTER (WHERE m = 'sales'), 0) AS sales, coalesce(sum(amount) FILTER (WHERE m = 'paid'), 0) AS paid_sales
FROM u WHERE day IS NOT NULL AND sku_id IS NOT NULL GROUP BY day, sku_id
"""


def sales_cube(changes: DataFrame) -> DataFrame:
    """Orders, units and sales for every subset of day, province, category and brand.

    ``level`` adds 8, 4, 2 and 1 for the dimensions that a row is split by, so a
    subtotal differs from a null value.  Lines are first summed per order and
    combination, which is all that the sixteen levels are built from.
    """
    dims = ["day", "province_id", "category3_id", "tm_id"]
    lines = order_wide(changes).withColumnRenamed("create_date", "day").join(product_keys(changes), "sku_id", "left")
    orders = lines.groupBy(*dims, "order_id").agg(F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("sales"))
    d = orders.cube(*dims).agg((15 - F.grouping_id()).cast("int").alias("level"), F.count_distinct("order_id").alias("orders"), _total("units").alias("units"), _total("sales", "decimal(28,2)").alias("sales"))
    return d.select("level", *dims, "orders", "units", "sales")


SALES_CUBE_SQL = f"""
WITH wide AS ({ORDER_WIDE_SQL}), {STATE_SQL},
s AS (SELECT TRY_CAST(id AS BIGINT) AS sku_id, TRY_CAST(row['tm_id'] AS BIGINT) AS tm_id, TRY_CAST(row['category3_id'] AS BIGINT) AS category3_id
      FROM state WHERE table_name = 'sku_info'),
l AS (SELECT w.*, w.create_date AS day, s.tm_id, s.category3_id FROM wide w LEFT JOIN s ON w.sku_id = s.sku_id)
SELECT CAST(15 - grouping_id(day, province_id, category3_id, tm_id) AS INTEGER) AS level, day, province_id, category3_id, tm_id, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units, coalesce(sum(split_total_amount), 0) AS sales
FROM l GROUP BY CUBE (day, province_id, category3_id, tm_id)
"""


# --- table wrappers -------------------------------------------------------


def visitor_stats_report(spark: SparkSession, base: str) -> DataFrame:
    return visitor_stats(read_table(spark, base, "app_log", position=True))


def product_stats_report(spark: SparkSession, base: str) -> DataFrame:
    return product_stats(read_table(spark, base, "app_log"), read_table(spark, base, "db_changes"))


def sales_cube_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the cube with one partition per level and return it, read back."""
    out, cube = run_folder(spark, "sales_cube"), sales_cube(read_table(spark, base, "db_changes"))
    overwrite_partitions(cube, out, ["level"])
    return spark.read.schema(cube.schema).parquet(out).select(*cube.columns)
