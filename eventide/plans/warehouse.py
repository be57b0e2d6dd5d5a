"""Change-fed warehouse: current state, routing, dimensions, wide order and payment rows.

The shop database arrives as a change feed (``db_changes``).  These jobs build
the warehouse layers from it in batch: the normalised feed, current-state
tables, facts and dimensions routed by a config table, wide order lines joined
within time bounds, their dimension enrichment and wide payments, plus the
order reports built on the same images.  Keyed "latest" logic uses ``max_by``
aggregates, which combine map-side, so a hot key never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import global_ordinal
from eventide.operators.sequences import day_block, keyed_lags, keyed_running
from eventide.session import run_folder
from eventide.sinks.files import materialize, overwrite_partitions
from eventide.sources.cdc import change_key, created_images, normalize_changes, text_long, text_money, text_time
from eventide.sources.tables import read_table


def cdc_normalize(changes: DataFrame) -> DataFrame:
    return normalize_changes(changes)


CDC_NORMALIZE_SQL = """
SELECT seq, database, table_name, CASE WHEN op = 'create' THEN 'insert' ELSE op END AS type,
       coalesce(before, MAP {}::MAP(VARCHAR, VARCHAR)) AS before, coalesce(after, MAP {}::MAP(VARCHAR, VARCHAR)) AS after, ts_ms
FROM db_changes
"""


def cdc_materialize(changes: DataFrame) -> DataFrame:
    """Current state per (table, id): the greatest-seq change wins; deleted keys disappear."""
    d = changes.select("table_name", change_key().alias("id"), "seq", "op", "after").where(F.col("id").isNotNull())
    latest = d.groupBy("table_name", "id").agg(
        F.max_by(F.struct("op", "after"), "seq").alias("_last"), F.max("seq").alias("last_seq")
    )
    return latest.where(F.col("_last.op") != "delete").select(
        "table_name", "id", F.col("_last.after").alias("row"), "last_seq"
    )


CDC_MATERIALIZE_SQL = """
WITH k AS (
  SELECT table_name, CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id, seq, op, after FROM db_changes
), l AS (
  SELECT table_name, id, arg_max_null(op, seq) AS op, arg_max_null(after, seq) AS row, max(seq) AS last_seq
  FROM k WHERE id IS NOT NULL GROUP BY ALL
)
SELECT table_name, id, row, last_seq FROM l WHERE op <> 'delete'
"""


def dim_history(changes: DataFrame) -> DataFrame:
    """Every version of every record with the time it held, from the change feed.

    Changes count in order of time, then log position, and of several at one
    time only the last.  A version that is read again unchanged goes on; a
    delete ends it.  The newest version of a live record has no end.
    """
    keyed = changes.select("table_name", change_key().alias("id"), "ts_ms", "seq", "op", "after").where("id IS NOT NULL")
    last = keyed.groupBy("table_name", "id", "ts_ms").agg(F.max_by(F.struct((F.col("op") == "delete").alias("gone"), F.col("after").alias("row")), "seq").alias("c"))
    # Maps cannot be compared, their sorted entries can; a deleted record has none.
    d = last.select("table_name", "id", "ts_ms", F.when(~F.col("c.gone"), F.array_sort(F.map_entries("c.row"))).alias("state"))
    block = day_block(F.timestamp_millis("ts_ms"))
    d = keyed_lags(d, ["table_name", "id"], ["ts_ms"], ["state"], 1, block)
    turns = d.where(~F.col("state").eqNullSafe(F.col("prev1_state"))).drop("prev1_state")
    turns = keyed_lags(turns, ["table_name", "id"], ["ts_ms"], ["ts_ms"], 1, block, lead=True, prefix="next")
    return turns.where("state IS NOT NULL").select(
        "table_name", "id", F.timestamp_millis("ts_ms").alias("valid_from"), F.timestamp_millis("next1_ts_ms").alias("valid_to"), F.map_from_entries("state").alias("row")
    )


DIM_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT seq, table_name, CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id, ts_ms, op = 'delete' AS gone, after FROM db_changes),
c AS (SELECT table_name, id, ts_ms, CASE WHEN NOT gone THEN list_sort(map_entries(after)) END AS state
      FROM k WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY table_name, id, ts_ms ORDER BY seq DESC) = 1),
t AS (SELECT * FROM c QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY table_name, id ORDER BY ts_ms)),
v AS (SELECT *, lead(ts_ms) OVER (PARTITION BY table_name, id ORDER BY ts_ms) AS until FROM t)
SELECT table_name, id, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to, map_from_entries(state) AS row FROM v WHERE state IS NOT NULL
"""


def _rules(config: DataFrame) -> DataFrame:
    # Routing rules are a handful of rows (one per source table and change type).
    return F.broadcast(config.dropDuplicates(["source_table", "operate_type"]))


def route_changes(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Routed changes with the rule's sink, key column and the after image cut to the configured columns."""
    norm = normalize_changes(changes).where(F.col("type") != "delete")
    rules = _rules(config)
    joined = norm.join(
        rules, (norm.table_name == rules.source_table) & (norm.type == rules.operate_type), "inner"
    )
    cols = F.split("sink_columns", ",")
    data = F.map_filter("after", lambda k, v: F.array_contains(cols, k))
    pk = F.when(F.col("sink_pk").isNull() | (F.col("sink_pk") == ""), F.lit("id")).otherwise(F.col("sink_pk"))
    return joined.select("seq", "table_name", "type", "sink_type", "sink_table", data.alias("data"), pk.alias("sink_pk"))


def cdc_route(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Facts (``kafka``) and dimensions (``hbase``) routed by the config table; unconfigured changes and deletes dropped."""
    return route_changes(changes, config).drop("sink_pk")


def dropped_routes(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Report of the (table, type) pairs no rule covers, with their change counts."""
    norm = normalize_changes(changes)
    rules = _rules(config)
    missing = norm.join(
        rules, (norm.table_name == rules.source_table) & (norm.type == rules.operate_type), "left_anti"
    )
    return missing.groupBy("table_name", "type").agg(F.count(F.lit(1)).alias("changes"))


def dropped_keys(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Report of the image keys that routed changes lose because their rule does not list them."""
    norm, rules = normalize_changes(changes).where(F.col("type") != "delete"), _rules(config)
    joined = norm.join(rules, (norm.table_name == rules.source_table) & (norm.type == rules.operate_type))
    lost = F.explode(F.array_except(F.map_keys("after"), F.split("sink_columns", ",")))
    return joined.select("table_name", "type", lost.alias("key")).groupBy("table_name", "type", "key").agg(F.count(F.lit(1)).alias("changes"))


CDC_ROUTE_SQL = """
WITH n AS (SELECT seq, table_name, CASE WHEN op = 'create' THEN 'insert' ELSE op END AS type, coalesce(after, MAP {}::MAP(VARCHAR, VARCHAR)) AS after FROM db_changes),
r AS (SELECT DISTINCT source_table, operate_type, sink_type, sink_table, sink_columns FROM route_config)
SELECT n.seq, n.table_name, n.type, r.sink_type, r.sink_table,
       map_from_entries(list_filter(map_entries(n.after), lambda e: list_contains(string_split(r.sink_columns, ','), e.key))) AS data
FROM n JOIN r ON n.table_name = r.source_table AND n.type = r.operate_type
WHERE n.type <> 'delete'
"""


def dim_upsert(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Dimension rows merged by key: per column, the value of the latest change that supplied it.

    Changes are exploded to (table, key, column) cells and each cell keeps its
    greatest-seq value, so wide rows are never shuffled whole and updates that
    carry only some columns merge correctly.
    """
    routed = route_changes(changes, config).where(F.col("sink_type") == "hbase")
    routed = routed.withColumn("pk", F.col("data")[F.col("sink_pk")]).where(F.col("pk").isNotNull())
    cells = routed.select("sink_table", "pk", "seq", F.explode("data").alias("column", "value"))
    latest = cells.groupBy("sink_table", "pk", "column").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy("sink_table", "pk").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("row"))


DIM_UPSERT_SQL = """
WITH n AS (SELECT seq, table_name, CASE WHEN op = 'create' THEN 'insert' ELSE op END AS type, after FROM db_changes WHERE op <> 'delete'),
r AS (SELECT DISTINCT source_table, operate_type, sink_type, sink_table, sink_columns,
             CASE WHEN sink_pk IS NULL OR sink_pk = '' THEN 'id' ELSE sink_pk END AS pk_col FROM route_config),
d AS (
  SELECT n.seq, r.sink_table, r.pk_col,
         map_from_entries(list_filter(map_entries(n.after), lambda e: list_contains(string_split(r.sink_columns, ','), e.key))) AS data
  FROM n JOIN r ON n.table_name = r.source_table AND n.type = r.operate_type WHERE r.sink_type = 'hbase'
), c AS (
  SELECT sink_table, data[pk_col] AS pk, seq, unnest(map_entries(data)) AS e FROM d WHERE data[pk_col] IS NOT NULL
), l AS (
  SELECT sink_table, pk, e.key AS col, arg_max_null(e.value, seq) AS value FROM c GROUP BY ALL
)
SELECT sink_table, pk, map_from_entries(list(struct_pack(key := col, value := value))) AS row FROM l GROUP BY ALL
"""


def orders_created(changes: DataFrame) -> DataFrame:
    """Typed order headers from ``order_info`` create images."""
    o = created_images(changes, "order_info")
    return o.select(
        text_long("after", "id").alias("order_id"),
        text_long("after", "user_id").alias("user_id"),
        text_long("after", "province_id").alias("province_id"),
        F.col("after")["order_status"].alias("order_status"),
        text_money("after", "total_amount").alias("total_amount"),
        text_money("after", "original_total_amount").alias("original_total_amount"),
        text_money("after", "activity_reduce_amount").alias("activity_reduce_amount"),
        text_money("after", "coupon_reduce_amount").alias("coupon_reduce_amount"),
        text_money("after", "feight_fee").alias("feight_fee"),
        text_time("after", "create_time").alias("create_time"),
        F.col("after")["id"].alias("id_text"),
        "seq",
        "ts_ms",
    )


def order_lines_created(changes: DataFrame) -> DataFrame:
    d = created_images(changes, "order_detail")
    return d.select(
        text_long("after", "id").alias("detail_id"),
        text_long("after", "order_id").alias("order_id"),
        text_long("after", "sku_id").alias("sku_id"),
        F.col("after")["sku_name"].alias("sku_name"),
        text_money("after", "order_price").alias("order_price"),
        text_long("after", "sku_num").alias("sku_num"),
        text_money("after", "split_total_amount").alias("split_total_amount"),
        text_money("after", "split_activity_amount").alias("split_activity_amount"),
        text_money("after", "split_coupon_amount").alias("split_coupon_amount"),
        text_time("after", "create_time").alias("line_create_time"),
    )


def payments_created(changes: DataFrame) -> DataFrame:
    p = created_images(changes, "payment_info")
    return p.select(
        text_long("after", "id").alias("payment_id"),
        text_long("after", "order_id").alias("order_id"),
        text_long("after", "user_id").alias("user_id"),
        text_money("after", "total_amount").alias("total_amount"),
        F.col("after")["payment_type"].alias("payment_type"),
        text_time("after", "create_time").alias("payment_create_time"),
    )


ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "order_price", "sku_num",
    "order_status", "total_amount", "original_total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "feight_fee", "split_total_amount", "split_activity_amount", "split_coupon_amount", "create_time",
    "create_date", "create_hour",
]


def order_wide(changes: DataFrame, bound_s: int = 5) -> DataFrame:
    """Order headers joined to their lines created within ``bound_s`` either side (an interval join on order id)."""
    o = orders_created(changes).drop("id_text", "seq", "ts_ms")
    lines = order_lines_created(changes)
    lo = F.col("o.create_time") - F.make_dt_interval(secs=F.lit(bound_s))
    hi = F.col("o.create_time") + F.make_dt_interval(secs=F.lit(bound_s))
    joined = lines.alias("l").join(
        o.alias("o"),
        (F.col("l.order_id") == F.col("o.order_id")) & F.col("l.line_create_time").between(lo, hi),
        "inner",
    )
    out = joined.select(
        "l.detail_id", "o.order_id", "o.user_id", "o.province_id", "l.sku_id", "l.sku_name", "l.order_price",
        "l.sku_num", "o.order_status", "o.total_amount", "o.original_total_amount", "o.activity_reduce_amount",
        "o.coupon_reduce_amount", "o.feight_fee", "l.split_total_amount", "l.split_activity_amount",
        "l.split_coupon_amount", "o.create_time",
        F.to_date("o.create_time").alias("create_date"), F.hour("o.create_time").alias("create_hour"),
    )
    return out.select(*ORDER_WIDE_COLUMNS)


_CREATED = """
created AS (SELECT DISTINCT seq, table_name, after FROM db_changes WHERE op = 'create' AND after IS NOT NULL)
"""

ORDER_WIDE_SQL = f"""
WITH {_CREATED},
o AS (
  SELECT TRY_CAST(after['id'] AS BIGINT) AS order_id, TRY_CAST(after['user_id'] AS BIGINT) AS user_id,
         TRY_CAST(after['province_id'] AS BIGINT) AS province_id, after['order_status'] AS order_status,
         TRY_CAST(after['total_amount'] AS DECIMAL(18,2)) AS total_amount,
         TRY_CAST(after['original_total_amount'] AS DECIMAL(18,2)) AS original_total_amount,
         TRY_CAST(after['activity_reduce_amount'] AS DECIMAL(18,2)) AS activity_reduce_amount,
         TRY_CAST(after['coupon_reduce_amount'] AS DECIMAL(18,2)) AS coupon_reduce_amount,
         TRY_CAST(after['feight_fee'] AS DECIMAL(18,2)) AS feight_fee,
         try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time
  FROM created WHERE table_name = 'order_info'
), l AS (
  SELECT TRY_CAST(after['id'] AS BIGINT) AS detail_id, TRY_CAST(after['order_id'] AS BIGINT) AS order_id,
         TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id, after['sku_name'] AS sku_name,
         TRY_CAST(after['order_price'] AS DECIMAL(18,2)) AS order_price, TRY_CAST(after['sku_num'] AS BIGINT) AS sku_num,
         TRY_CAST(after['split_total_amount'] AS DECIMAL(18,2)) AS split_total_amount,
         TRY_CAST(after['split_activity_amount'] AS DECIMAL(18,2)) AS split_activity_amount,
         TRY_CAST(after['split_coupon_amount'] AS DECIMAL(18,2)) AS split_coupon_amount,
         try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS line_time
  FROM created WHERE table_name = 'order_detail'
)
SELECT l.detail_id, o.order_id, o.user_id, o.province_id, l.sku_id, l.sku_name, l.order_price, l.sku_num,
       o.order_status, o.total_amount, o.original_total_amount, o.activity_reduce_amount, o.coupon_reduce_amount,
       o.feight_fee, l.split_total_amount, l.split_activity_amount, l.split_coupon_amount, o.create_time,
       CAST(o.create_time AS DATE) AS create_date, CAST(hour(o.create_time) AS INTEGER) AS create_hour
FROM l JOIN o ON l.order_id = o.order_id
 AND l.line_time BETWEEN o.create_time - INTERVAL 5 SECOND AND o.create_time + INTERVAL 5 SECOND
"""

# Reference date for customer ages in the enriched order lines.
ENRICH_AS_OF = "2025-09-09"


def _dimension(state: DataFrame, table: str) -> DataFrame:
    return state.where(F.col("table_name") == table).select(F.col("id").try_cast("long").alias("dim_id"), "row")


def product_keys(changes: DataFrame) -> DataFrame:
    """Category and brand of every current SKU."""
    sku = _dimension(cdc_materialize(changes.where(F.col("table_name") == "sku_info")), "sku_info")
    return sku.select(F.col("dim_id").alias("sku_id"), text_long("row", "category3_id").alias("category3_id"), text_long("row", "tm_id").alias("tm_id"))


def order_enrich(changes: DataFrame, as_of: str = ENRICH_AS_OF) -> DataFrame:
    """Wide order lines with user, province, SKU, SPU, brand and category attributes (left joins, nulls on a miss).

    Dimension tables are the current state of the feed; they are joined by id
    and Spark picks broadcast or sort-merge joins from their measured size.
    """
    state = cdc_materialize(changes)
    return enrich_wide(order_wide(changes), lambda table: _dimension(state, table), as_of)


def enrich_wide(wide: DataFrame, dimension, as_of: str = ENRICH_AS_OF) -> DataFrame:
    """Add dimension attributes to wide order lines; ``dimension(table)`` gives ``(dim_id, row)`` for a source table."""
    wide = wide.select("detail_id", "order_id", "user_id", "province_id", "sku_id")
    user = dimension("user_info").select(
        F.col("dim_id").alias("user_id"),
        F.col("row")["gender"].alias("user_gender"),
        F.floor(F.datediff(F.lit(as_of).cast("date"), F.to_date(F.col("row")["birthday"])) / 365).cast("int").alias("user_age"),
    )
    province = dimension("base_province").select(
        F.col("dim_id").alias("province_id"),
        F.col("row")["name"].alias("province_name"),
        F.col("row")["area_code"].alias("province_area_code"),
        F.col("row")["iso_code"].alias("province_iso_code"),
        F.col("row")["iso_3166_2"].alias("province_3166_2_code"),
    )
    sku = dimension("sku_info").select(
        F.col("dim_id").alias("sku_id"),
        F.col("row")["spu_id"].try_cast("long").alias("spu_id"),
        F.col("row")["tm_id"].try_cast("long").alias("tm_id"),
        F.col("row")["category3_id"].try_cast("long").alias("category3_id"),
    )
    spu = dimension("spu_info").select(F.col("dim_id").alias("spu_id"), F.col("row")["spu_name"].alias("spu_name"))
    brand = dimension("base_trademark").select(F.col("dim_id").alias("tm_id"), F.col("row")["tm_name"].alias("tm_name"))
    category = dimension("base_category3").select(
        F.col("dim_id").alias("category3_id"), F.col("row")["name"].alias("category3_name")
    )
    d = wide.join(user, "user_id", "left").join(province, "province_id", "left").join(sku, "sku_id", "left")
    d = d.join(spu, "spu_id", "left").join(brand, "tm_id", "left").join(category, "category3_id", "left")
    return d.select(
        "detail_id", "order_id", "user_gender", "user_age", "province_name", "province_area_code",
        "province_iso_code", "province_3166_2_code", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
        "category3_name",
    )


STATE_SQL = """
state AS (
  SELECT table_name, id, row FROM (
    SELECT table_name, id, arg_max_null(op, seq) AS op, arg_max_null(after, seq) AS row FROM (
      SELECT table_name, CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id, seq, op, after FROM db_changes
    ) WHERE id IS NOT NULL GROUP BY ALL
  ) WHERE op <> 'delete'
)
"""

ORDER_ENRICH_SQL = (
    "WITH wide AS ("
    + ORDER_WIDE_SQL.strip()
    + "), "
    + STATE_SQL
    + """,
u AS (SELECT TRY_CAST(id AS BIGINT) AS uid, row['gender'] AS g,
             CAST(floor(datediff('day', TRY_CAST(row['birthday'] AS DATE), DATE '2025-09-09') / 365) AS INTEGER) AS age
      FROM state WHERE table_name = 'user_info'),
p AS (SELECT TRY_CAST(id AS BIGINT) AS pid, row FROM state WHERE table_name = 'base_province'),
s AS (SELECT TRY_CAST(id AS BIGINT) AS sid, TRY_CAST(row['spu_id'] AS BIGINT) AS spu_id, TRY_CAST(row['tm_id'] AS BIGINT) AS tm_id,
             TRY_CAST(row['category3_id'] AS BIGINT) AS category3_id FROM state WHERE table_name = 'sku_info'),
sp AS (SELECT TRY_CAST(id AS BIGINT) AS id, row['spu_name'] AS spu_name FROM state WHERE table_name = 'spu_info'),
tm AS (SELECT TRY_CAST(id AS BIGINT) AS id, row['tm_name'] AS tm_name FROM state WHERE table_name = 'base_trademark'),
c3 AS (SELECT TRY_CAST(id AS BIGINT) AS id, row['name'] AS name FROM state WHERE table_name = 'base_category3')
SELECT w.detail_id, w.order_id, u.g AS user_gender, u.age AS user_age, p.row['name'] AS province_name,
       p.row['area_code'] AS province_area_code, p.row['iso_code'] AS province_iso_code, p.row['iso_3166_2'] AS province_3166_2_code,
       s.spu_id, s.tm_id, s.category3_id, sp.spu_name, tm.tm_name, c3.name AS category3_name
FROM wide w LEFT JOIN u ON w.user_id = u.uid LEFT JOIN p ON w.province_id = p.pid LEFT JOIN s ON w.sku_id = s.sid
LEFT JOIN sp ON s.spu_id = sp.id LEFT JOIN tm ON s.tm_id = tm.id LEFT JOIN c3 ON s.category3_id = c3.id
"""
)

PAYMENT_WIDE_COLUMNS = [
    "payment_id", "order_id", "detail_id", "user_id", "total_amount", "payment_type", "payment_create_time",
    "order_create_time", "sku_id", "split_total_amount", "province_id",
]


def payment_wide(changes: DataFrame, before_s: int = 900, after_s: int = 5) -> DataFrame:
    """Payments joined to the wide lines of their order created ``before_s`` before to ``after_s`` after payment."""
    return payment_wide_from(payments_created(changes), order_wide(changes), before_s, after_s)


def payment_wide_from(payments: DataFrame, wide: DataFrame, before_s: int = 900, after_s: int = 5) -> DataFrame:
    """Interval join of typed payments with order-wide rows; the payment's user and amount win."""
    lo = F.col("p.payment_create_time") - F.make_dt_interval(secs=F.lit(before_s))
    hi = F.col("p.payment_create_time") + F.make_dt_interval(secs=F.lit(after_s))
    joined = payments.alias("p").join(
        wide.alias("w"),
        (F.col("p.order_id") == F.col("w.order_id")) & F.col("w.create_time").between(lo, hi),
        "inner",
    )
    return joined.select(
        "p.payment_id", "p.order_id", "w.detail_id", "p.user_id", "p.total_amount", "p.payment_type",
        "p.payment_create_time", F.col("w.create_time").alias("order_create_time"), "w.sku_id",
        "w.split_total_amount", "w.province_id",
    )


PAYMENT_WIDE_SQL = (
    "WITH wide AS ("
    + ORDER_WIDE_SQL.strip()
    + f"""), {_CREATED},
p AS (SELECT TRY_CAST(after['id'] AS BIGINT) AS payment_id, TRY_CAST(after['order_id'] AS BIGINT) AS order_id,
             TRY_CAST(after['user_id'] AS BIGINT) AS user_id, TRY_CAST(after['total_amount'] AS DECIMAL(18,2)) AS total_amount,
             after['payment_type'] AS payment_type, try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS t
      FROM created WHERE table_name = 'payment_info')
SELECT p.payment_id, p.order_id, w.detail_id, p.user_id, p.total_amount, p.payment_type, p.t AS payment_create_time,
       w.create_time AS order_create_time, w.sku_id, w.split_total_amount, w.province_id
FROM p JOIN wide w ON p.order_id = w.order_id
 AND w.create_time BETWEEN p.t - INTERVAL 15 MINUTE AND p.t + INTERVAL 5 SECOND
"""
)


def merge_partial_rows(changes: DataFrame, table: str = "order_info") -> DataFrame:
    """One merged image per id: per column, the first non-null value in feed (seq) order."""
    d = changes.where((F.col("table_name") == table) & F.col("after").isNotNull()).select(
        F.col("after")["id"].alias("id"), "seq", "after"
    )
    cells = d.select("id", "seq", F.explode("after").alias("key", "value"))
    first = cells.groupBy("id", "key").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("seq"))).alias("value")
    )
    merged = first.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("merged"))
    images = d.groupBy("id").agg(F.count_distinct("seq").alias("images"))
    return merged.join(images, "id").select("id", "merged", "images")


MERGE_PARTIAL_ROWS_SQL = """
WITH d AS (SELECT after['id'] AS id, seq, after FROM db_changes WHERE table_name = 'order_info' AND after IS NOT NULL),
c AS (SELECT id, seq, unnest(map_entries(after)) AS e FROM d),
f AS (SELECT id, e.key AS key, arg_min_null(e.value, seq) FILTER (WHERE e.value IS NOT NULL) AS value FROM c GROUP BY ALL),
m AS (SELECT id, map_from_entries(list(struct_pack(key := key, value := value))) AS merged FROM f GROUP BY id),
i AS (SELECT id, count(DISTINCT seq) AS images FROM d GROUP BY id)
SELECT m.id, m.merged, i.images FROM m JOIN i USING (id)
"""

STATUS_AS_OF = "2025-09-05 00:00:00"


def order_status_as_of(changes: DataFrame, as_of: str = STATUS_AS_OF) -> DataFrame:
    """Each order's latest status at or before ``as_of`` (latest change time, then latest seq)."""
    cutoff_ms = F.unix_millis(F.lit(as_of).cast("timestamp"))
    d = changes.where(
        (F.col("table_name") == "order_info") & F.col("after").isNotNull() & (F.col("ts_ms") <= cutoff_ms)
    )
    latest = d.groupBy(F.col("after")["id"].alias("order_id")).agg(
        F.max_by(F.struct(F.col("after")["order_status"].alias("s"), F.col("ts_ms")), F.struct("ts_ms", "seq")).alias("l")
    )
    return latest.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("l.s").alias("order_status"), F.timestamp_millis("l.ts_ms").alias("changed_at")
    )


ORDER_STATUS_AS_OF_SQL = """
SELECT after['id'] AS order_id, arg_max_null(after['order_status'], (ts_ms, seq)) AS order_status,
       make_timestamp(max(ts_ms) * 1000) AS changed_at
FROM db_changes
WHERE table_name = 'order_info' AND after IS NOT NULL AND after['id'] IS NOT NULL
  AND ts_ms <= epoch_ms(TIMESTAMP '2025-09-05 00:00:00')
GROUP BY 1
"""


def order_user_level_asof(changes: DataFrame) -> DataFrame:
    """Temporal join: each order with its user's level as of the order's change time.

    Orders and user versions are unioned per user and ordered by time (versions
    first on ties); a running maximum of the version struct (time, seq, level)
    hands each order the latest version at or before it.  The running maximum
    is blocked by day, so a very active user does not sort in one task.
    """
    orders = changes.where((F.col("table_name") == "order_info") & (F.col("op") == "create")).select(
        F.col("after")["id"].alias("order_id"),
        F.col("after")["user_id"].alias("user_id"),
        "ts_ms",
        F.lit(1).alias("kind"),
        F.lit(None).cast("struct<ts_ms:bigint,seq:bigint,level:string,deleted:boolean>").alias("version"),
        F.lit(None).cast("long").alias("seq"),
    ).dropDuplicates(["order_id"])
    versions = changes.where(F.col("table_name") == "user_info").select(
        F.lit(None).cast("string").alias("order_id"),
        change_key().alias("user_id"),
        "ts_ms",
        F.lit(0).alias("kind"),
        F.struct(
            "ts_ms", "seq", F.col("after")["user_level"].alias("level"), (F.col("op") == "delete").alias("deleted")
        ).alias("version"),
        "seq",
    )
    both = orders.unionByName(versions.where(F.col("user_id").isNotNull()))
    block = day_block(F.timestamp_millis("ts_ms"))
    d = keyed_running(both, ["user_id"], ["ts_ms", "kind", "seq", "order_id"], "version", "asof", "max", block)
    out = d.where(F.col("kind") == 1)
    level = F.when(F.col("asof").isNotNull() & ~F.col("asof.deleted"), F.col("asof.level"))
    return out.select("order_id", "user_id", level.alias("user_level"))


ORDER_USER_LEVEL_ASOF_SQL = """
WITH o AS (SELECT DISTINCT after['id'] AS order_id, after['user_id'] AS user_id, ts_ms FROM db_changes
           WHERE table_name = 'order_info' AND op = 'create'),
v AS (SELECT CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS user_id, ts_ms, seq, op, after['user_level'] AS lvl
      FROM db_changes WHERE table_name = 'user_info'),
m AS (SELECT o.order_id, o.user_id, arg_max_null(CASE WHEN v.op = 'delete' THEN NULL ELSE v.lvl END, (v.ts_ms, v.seq)) AS user_level,
             count(v.ts_ms) AS n
      FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.ts_ms <= o.ts_ms GROUP BY ALL)
SELECT order_id, user_id, user_level FROM m
"""

EXTRACT_DAY = "2025-09-03"


def daily_incremental_extract(changes: DataFrame, day: str = EXTRACT_DAY) -> DataFrame:
    """Rows created or changed on ``day`` per source table, from the feed up to the day's end."""
    start_ms = F.unix_millis(F.lit(day).cast("date").cast("timestamp"))
    end_ms = start_ms + 86_400_000
    d = changes.where(F.col("ts_ms") < end_ms).select("table_name", change_key().alias("id"), "seq", "op", "after", "ts_ms")
    d = d.where(F.col("id").isNotNull())
    keyed = d.groupBy("table_name", "id").agg(
        F.max_by(F.struct("op", "after", "ts_ms"), "seq").alias("last"), F.min_by("ts_ms", "seq").alias("first_ts")
    )
    hit = (F.col("last.ts_ms") >= start_ms) & (F.col("last.op") != "delete")
    return keyed.where(hit).select(
        "table_name",
        "id",
        F.col("last.after").alias("row"),
        F.when(F.col("first_ts") >= start_ms, "new").otherwise("changed").alias("change_type"),
    )


DAILY_INCREMENTAL_EXTRACT_SQL = """
WITH d AS (
  SELECT table_name, CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id, seq, op, after, ts_ms
  FROM db_changes WHERE ts_ms < epoch_ms(TIMESTAMP '2025-09-04 00:00:00')
), k AS (
  SELECT table_name, id, arg_max_null(op, seq) AS op, arg_max_null(after, seq) AS row, arg_max_null(ts_ms, seq) AS last_ts,
         arg_min_null(ts_ms, seq) AS first_ts
  FROM d WHERE id IS NOT NULL GROUP BY ALL
)
SELECT table_name, id, row,
       CASE WHEN first_ts >= epoch_ms(TIMESTAMP '2025-09-03 00:00:00') THEN 'new' ELSE 'changed' END AS change_type
FROM k WHERE last_ts >= epoch_ms(TIMESTAMP '2025-09-03 00:00:00') AND op <> 'delete'
"""


def write_daily_extract(changes: DataFrame, out: str, day: str = EXTRACT_DAY) -> DataFrame:
    """Overwrite the ``dt=day`` partition of the extract folder; rerunning the day gives the same partition."""
    extract = daily_incremental_extract(changes, day).withColumn("dt", F.lit(day))
    overwrite_partitions(extract, out, ["dt"])
    spark = changes.sparkSession
    return spark.read.parquet(out).where(F.col("dt") == day).drop("dt")


def _orders(changes: DataFrame) -> DataFrame:
    """One typed header per order id (its first create image)."""
    o = orders_created(changes)
    return o.groupBy("order_id").agg(F.min_by(F.struct(*[c for c in o.columns if c != "order_id"]), "seq").alias("o")).select(
        "order_id", "o.*"
    ).where(F.col("order_id").isNotNull())


def latest_order_per_user(changes: DataFrame) -> DataFrame:
    """Each user's most recent order (latest create time, ties to the greatest order id)."""
    o = _orders(changes)
    latest = o.groupBy("user_id").agg(
        F.max_by(F.struct("order_id", "create_time", "total_amount"), F.struct("create_time", "order_id")).alias("l")
    )
    return latest.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("l.order_id").alias("order_id"), F.col("l.create_time").alias("create_time"),
        F.col("l.total_amount").alias("total_amount"),
    )


LATEST_ORDER_PER_USER_SQL = f"""
WITH {_CREATED},
o AS (SELECT DISTINCT TRY_CAST(after['id'] AS BIGINT) AS order_id, TRY_CAST(after['user_id'] AS BIGINT) AS user_id,
             try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time,
             TRY_CAST(after['total_amount'] AS DECIMAL(18,2)) AS total_amount
      FROM created WHERE table_name = 'order_info')
SELECT user_id, arg_max_null(order_id, (create_time, order_id)) AS order_id, max(create_time) AS create_time,
       arg_max_null(total_amount, (create_time, order_id)) AS total_amount
FROM o WHERE user_id IS NOT NULL GROUP BY user_id
"""


def order_ntile(changes: DataFrame, groups: int = 5) -> DataFrame:
    """Orders split into ``groups`` equal-sized groups by creation time (the first N mod groups get one more)."""
    o = _orders(changes).select("order_id", "create_time")
    d = global_ordinal(o, [F.col("create_time"), F.col("order_id")], out="ordinal", total="n")
    q = F.floor(F.col("n") / groups)
    r = F.col("n") % groups
    big = r * (q + 1)
    bucket = F.when(F.col("ordinal") <= big, F.ceil(F.col("ordinal") / (q + 1))).otherwise(
        r + F.ceil((F.col("ordinal") - big) / q)
    )
    return d.select("order_id", "create_time", bucket.cast("int").alias("bucket"))


ORDER_NTILE_SQL = f"""
WITH {_CREATED},
o AS (SELECT DISTINCT TRY_CAST(after['id'] AS BIGINT) AS order_id,
             try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time
      FROM created WHERE table_name = 'order_info')
SELECT order_id, create_time, CAST(ntile(5) OVER (ORDER BY create_time, order_id) AS INTEGER) AS bucket FROM o
"""

# Order-count bands: label and the largest order count it holds (None: no limit).
ORDER_COUNT_BANDS = [("1-5", 5), ("6-10", 10), ("11-20", 20), ("21+", None)]


def order_count_bands(changes: DataFrame) -> DataFrame:
    """Customers per order-count band; every band is reported, empty ones with 0."""
    per_user = _orders(changes).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    band = None
    for label, upper in ORDER_COUNT_BANDS:
        cond = F.lit(True) if upper is None else F.col("n") <= upper
        band = F.when(cond, label) if band is None else band.when(cond, label)
    counts = per_user.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customers"))
    spark = changes.sparkSession
    bands = spark.createDataFrame([(label, i) for i, (label, _) in enumerate(ORDER_COUNT_BANDS)], "band string, pos int")
    out = F.broadcast(bands).join(counts, "band", "left")
    return out.select("band", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


ORDER_COUNT_BANDS_SQL = """
WITH o AS (SELECT DISTINCT after['id'] AS id, after['user_id'] AS user_id FROM db_changes
           WHERE table_name = 'order_info' AND op = 'create' AND after IS NOT NULL),
u AS (SELECT user_id, count(*) AS n FROM o GROUP BY user_id),
b AS (SELECT CASE WHEN n <= 5 THEN '1-5' WHEN n <= 10 THEN '6-10' WHEN n <= 20 THEN '11-20' ELSE '21+' END AS band FROM u),
bands AS (SELECT * FROM (VALUES ('1-5'), ('6-10'), ('11-20'), ('21+')) AS t(band))
SELECT bands.band, count(b.band) AS customers FROM bands LEFT JOIN b USING (band) GROUP BY bands.band
"""


def order_amount_stats(changes: DataFrame) -> DataFrame:
    """Per province: order count, mean, population and sample variance and standard deviation of totals."""
    o = created_images(changes, "order_info").groupBy(F.col("after")["id"].alias("id")).agg(
        F.min_by("after", "seq").alias("after")
    )
    d = o.select(F.col("after")["province_id"].alias("province_id"), F.col("after")["total_amount"].try_cast("double").alias("t"))
    return d.groupBy("province_id").agg(
        F.count("t").alias("orders"),
        F.avg("t").alias("mean"),
        F.var_pop("t").alias("var_pop"),
        F.var_samp("t").alias("var_samp"),
        F.stddev_pop("t").alias("stddev_pop"),
        F.stddev_samp("t").alias("stddev_samp"),
    )


ORDER_AMOUNT_STATS_SQL = """
WITH o AS (SELECT DISTINCT after['id'] AS id, after['province_id'] AS province_id, TRY_CAST(after['total_amount'] AS DOUBLE) AS t
           FROM db_changes WHERE table_name = 'order_info' AND op = 'create' AND after IS NOT NULL)
SELECT province_id, count(t) AS orders, avg(t) AS mean, var_pop(t) AS var_pop, var_samp(t) AS var_samp,
       stddev_pop(t) AS stddev_pop, stddev_samp(t) AS stddev_samp
FROM o GROUP BY province_id
"""


# --- table wrappers -------------------------------------------------------


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "db_changes")


def _config(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "route_config")


def cdc_normalize_report(spark: SparkSession, base: str) -> DataFrame:
    return cdc_normalize(_changes(spark, base))


def cdc_materialize_report(spark: SparkSession, base: str) -> DataFrame:
    return cdc_materialize(_changes(spark, base))


def write_dimension_tables(dims: DataFrame, config: DataFrame, out: str) -> list[str]:
    """Create one table per dimension sink, with a string column per configured column, from merged dimension rows."""
    # The routing rules are a handful of rows.
    rules = config.where(F.col("sink_type") == "hbase").select("sink_table", "sink_columns").distinct().collect()
    written = []
    for rule in rules:
        cols = rule.sink_columns.split(",")
        table = dims.where(F.col("sink_table") == rule.sink_table).select(
            *[F.col("row")[c].cast("string").alias(c) for c in cols]
        )
        table.write.mode("overwrite").parquet(f"{out}/{rule.sink_table}")
        written.append(rule.sink_table)
    return written


def write_routes(changes: DataFrame, config: DataFrame, out: str) -> DataFrame:
    """Deliver routed changes and return them, read back.

    ``routed`` has one folder per sink, so each fact table is an output of its
    own; ``dimensions`` has the merged dimension tables, and ``dropped_keys``
    and ``dropped_changes`` report what no rule lets through.
    """
    routed = cdc_route(changes, config)
    overwrite_partitions(routed, f"{out}/routed", ["sink_type", "sink_table"])
    write_dimension_tables(materialize(dim_upsert(changes, config)), config, f"{out}/dimensions")
    dropped_keys(changes, config).write.parquet(f"{out}/dropped_keys")
    dropped_routes(changes, config).write.parquet(f"{out}/dropped_changes")
    return changes.sparkSession.read.schema(routed.schema).parquet(f"{out}/routed").select(*routed.columns)


def cdc_route_report(spark: SparkSession, base: str) -> DataFrame:
    return write_routes(_changes(spark, base), _config(spark, base), run_folder(spark, "cdc_route"))


def dim_upsert_report(spark: SparkSession, base: str) -> DataFrame:
    """Merge dimension rows by key, write one string-typed table per dimension, return the merged rows."""
    config = _config(spark, base)
    dims = dim_upsert(_changes(spark, base), config)
    out = run_folder(spark, "dim_upsert")
    dims.write.mode("overwrite").parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    write_dimension_tables(merged, config, f"{out}/tables")
    return merged


def order_wide_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the wide order lines as a table and return it, read back."""
    out = run_folder(spark, "order_wide")
    order_wide(_changes(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_enrich_report(spark: SparkSession, base: str) -> DataFrame:
    return order_enrich(_changes(spark, base))


def payment_wide_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the wide payment rows as a table and return it, read back."""
    out = run_folder(spark, "payment_wide")
    payment_wide(_changes(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merge_partial_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return merge_partial_rows(_changes(spark, base))


def order_status_as_of_report(spark: SparkSession, base: str) -> DataFrame:
    return order_status_as_of(_changes(spark, base))


def order_user_level_asof_report(spark: SparkSession, base: str) -> DataFrame:
    return order_user_level_asof(_changes(spark, base))


def daily_incremental_extract_report(spark: SparkSession, base: str) -> DataFrame:
    return write_daily_extract(_changes(spark, base), run_folder(spark, "daily_incremental_extract"))


def latest_order_per_user_report(spark: SparkSession, base: str) -> DataFrame:
    return latest_order_per_user(_changes(spark, base))


def order_ntile_report(spark: SparkSession, base: str) -> DataFrame:
    return order_ntile(_changes(spark, base))


def order_count_bands_report(spark: SparkSession, base: str) -> DataFrame:
    return order_count_bands(_changes(spark, base))


def order_amount_stats_report(spark: SparkSession, base: str) -> DataFrame:
    return order_amount_stats(_changes(spark, base))


def dim_history_report(spark: SparkSession, base: str) -> DataFrame:
    return dim_history(read_table(spark, base, "db_changes"))
