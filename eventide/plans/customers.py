"""Reports about single customers: recent spend, remarketing audiences, usual hours, partner exports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.graph import connected
from eventide.operators.ordering import global_ordinal
from eventide.operators.windows import trailing_sums
from eventide.plans.warehouse import ENRICH_AS_OF, ORDER_WIDE_SQL, STATE_SQL, cdc_materialize, order_wide, orders_created, product_keys
from eventide.session import run_folder
from eventide.sinks.files import export_table, materialize, restore_table
from eventide.sources.tables import read_table

DAY = 86_400


def customer_orders(changes: DataFrame) -> DataFrame:
    """Each order as it was created; orders without id, customer or time are left out."""
    created = orders_created(changes).where("order_id IS NOT NULL")
    first = created.groupBy("order_id").agg(F.min_by(F.struct("user_id", "create_time", "total_amount"), "seq").alias("o"))
    return first.select("order_id", "o.*").where("user_id IS NOT NULL AND create_time IS NOT NULL")


def customer_recent_spend(changes: DataFrame, span_s: int = DAY) -> DataFrame:
    """Each order beside the number and total of its customer's orders in the ``span_s`` seconds up to it.

    Both bounds count, and so do all orders of the same second.  An order is
    taken as it was created; orders without id, customer or time are left out.
    """
    orders = customer_orders(changes).withColumn("second", F.unix_seconds("create_time"))
    sums = {"orders_24h": F.lit(1), "spend_24h": F.coalesce("total_amount", F.lit(0).cast("decimal(18,2)"))}
    d = trailing_sums(orders, ["user_id"], "second", span_s, sums)
    return d.select("order_id", "user_id", "create_time", "total_amount", F.col("orders_24h").cast("long").alias("orders_24h"), F.col("spend_24h").cast("decimal(28,2)").alias("spend_24h"))


CUSTOMER_ORDERS_SQL = """
c AS (
  SELECT TRY_CAST(after['id'] AS BIGINT) AS order_id, seq, TRY_CAST(after['user_id'] AS BIGINT) AS user_id,
         try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S') AS create_time, TRY_CAST(after['total_amount'] AS DECIMAL(18,2)) AS total_amount
  FROM db_changes WHERE table_name = 'order_info' AND op = 'create'
),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS r FROM c WHERE order_id IS NOT NULL)
      WHERE r = 1 AND user_id IS NOT NULL AND create_time IS NOT NULL)
"""

CUSTOMER_RECENT_SPEND_SQL = f"""
WITH {CUSTOMER_ORDERS_SQL}
SELECT order_id, user_id, create_time, total_amount, count(*) OVER w AS orders_24h,
       CAST(coalesce(sum(total_amount) OVER w, 0) AS DECIMAL(28,2)) AS spend_24h
FROM o WINDOW w AS (PARTITION BY user_id ORDER BY create_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
"""


def unbought_wishes(behavior: DataFrame) -> DataFrame:
    """Items that a user put into the cart or marked as a favourite but never bought, before or after.

    One aggregation sees wishes and purchases together, so the set difference needs no join.
    """
    def has(kind: str) -> Column:
        return F.max(F.col("behavior") == kind)

    pairs = behavior.where(F.col("behavior").isin("cart", "fav", "buy")).groupBy("user_id", "item_id")
    d = pairs.agg(has("cart").alias("in_cart"), has("fav").alias("favourite"), has("buy").alias("bought"))
    return d.where("NOT bought").drop("bought")


UNBOUGHT_WISHES_SQL = """
WITH w AS (SELECT user_id, item_id FROM user_behavior WHERE behavior IN ('cart', 'fav')
           EXCEPT SELECT user_id, item_id FROM user_behavior WHERE behavior = 'buy')
SELECT user_id, item_id, (user_id, item_id) IN (SELECT (user_id, item_id) FROM user_behavior WHERE behavior = 'cart') AS in_cart,
       (user_id, item_id) IN (SELECT (user_id, item_id) FROM user_behavior WHERE behavior = 'fav') AS favourite
FROM w
"""


def usual_active_time(behavior: DataFrame, least_strength: float = 0.001) -> DataFrame:
    """Each user's mean time of day on the clock's circle, so 23:00 and 01:00 give midnight.

    ``strength`` is 1 for a user who is always active at one time and near 0 for
    one without a usual time, whose hour is null.
    """
    angle = F.pmod("ts", F.lit(DAY)) * (2 * math.pi / DAY)
    d = behavior.groupBy("user_id").agg(F.avg(F.cos(angle)).alias("x"), F.avg(F.sin(angle)).alias("y"), F.count(F.lit(1)).alias("actions"))
    strength = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))
    hour = F.pmod(F.atan2("y", "x") * (12 / math.pi) + 24, F.lit(24.0))
    return d.select("user_id", F.when(strength >= least_strength, hour).alias("usual_hour"), strength.alias("strength"), "actions")


USUAL_ACTIVE_TIME_SQL = """
WITH m AS (SELECT user_id, avg(cos(2 * pi() * (ts % 86400) / 86400)) AS x, avg(sin(2 * pi() * (ts % 86400) / 86400)) AS y, count(*) AS actions
           FROM user_behavior GROUP BY user_id)
SELECT user_id, CASE WHEN sqrt(x * x + y * y) >= 0.001 THEN (atan2(y, x) * 12 / pi() + 24) % 24 END AS usual_hour,
       sqrt(x * x + y * y) AS strength, actions
FROM m
"""


def hashed_text(text: Column) -> Column:
    """Base64 of the SHA-256 of a text; null for null and for an empty text."""
    return F.when(text != "", F.base64(F.unhex(F.sha2(text, 256))))


def audience(changes: DataFrame) -> DataFrame:
    """Current customers as an advertising partner may see them: hashed addresses and numbers, level and gender.

    E-mail addresses lose spaces at the ends and upper case before hashing, phone
    numbers all but their digits.  Customers with neither are left out.
    """
    row = F.col("row")
    customers = cdc_materialize(changes.where(F.col("table_name") == "user_info"))
    email = F.translate(F.trim(row["email"]), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    d = customers.select(
        hashed_text(email).alias("email_hash"), hashed_text(F.regexp_replace(row["phone_num"], "[^0-9]", "")).alias("phone_hash"),
        row["user_level"].alias("user_level"), row["gender"].alias("gender"),
    )
    return d.where("email_hash IS NOT NULL OR phone_hash IS NOT NULL")


AUDIENCE_SQL = """
WITH k AS (SELECT CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id, seq, op, after FROM db_changes WHERE table_name = 'user_info'),
u AS (SELECT id, arg_max_null(op, seq) AS op, arg_max_null(after, seq) AS r FROM k WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT translate(trim(r['email'], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
             regexp_replace(r['phone_num'], '[^0-9]', '', 'g') AS phone, r['user_level'] AS user_level, r['gender'] AS gender
      FROM u WHERE op <> 'delete')
SELECT CASE WHEN email <> '' THEN base64(unhex(sha256(email))) END AS email_hash, CASE WHEN phone <> '' THEN base64(unhex(sha256(phone))) END AS phone_hash,
       user_level, gender
FROM t WHERE coalesce(email, '') <> '' OR coalesce(phone, '') <> ''
"""


def _fifths(df: DataFrame, value: str) -> Column:
    """Score of ``value`` from 1 to 5: one more than the fifths of all rows that are strictly less, rounded down.

    Rows are less than a value in k fifths of all cases exactly if it exceeds
    the row that ends the k-th fifth, so four rows of the sorted table decide.
    """
    d = global_ordinal(df.select(value), [value], total="n")
    ended = F.floor(F.col("ordinal") * 5 / F.col("n")) - F.floor((F.col("ordinal") - 1) * 5 / F.col("n"))
    ends = d.select(value, ended.cast("int").alias("fifths")).where("fifths > 0").collect()  # five rows at most
    score = F.lit(1)
    for end in ends:
        score = score + F.when(F.col(value) > F.lit(end[value]), end["fifths"]).otherwise(0)
    return score.cast("int")


def rfm_scores(changes: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 by how recently, how often and for how much they ordered; equal values score alike."""
    buyers = customer_orders(changes).groupBy("user_id").agg(
        F.max("create_time").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("spend")
    )
    buyers = materialize(buyers)
    scores = {"recency": "last_order", "frequency": "orders", "money": "spend"}
    return buyers.select("*", *[_fifths(buyers, value).alias(name) for name, value in scores.items()])


RFM_SCORES_SQL = f"""
WITH {CUSTOMER_ORDERS_SQL},
u AS (SELECT user_id, max(create_time) AS last_order, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS spend FROM o GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS money
FROM u
"""


def customer_profile(changes: DataFrame, as_of: str = ENRICH_AS_OF) -> DataFrame:
    """Who each current customer is, what they spend, when they ordered and which category and brand they prefer.

    The preferred one is that of which they ordered most units, the smallest id if several are.
    """
    row = F.col("row")
    age = F.floor(F.datediff(F.lit(as_of).cast("date"), row["birthday"].try_cast("date")) / 365).cast("int")
    users = cdc_materialize(changes.where(F.col("table_name") == "user_info")).select(
        F.col("id").try_cast("long").alias("user_id"), row["gender"].alias("gender"), row["user_level"].alias("user_level"), age.alias("age")
    )
    bought = order_wide(changes).where("user_id IS NOT NULL").groupBy("user_id", "order_id", "sku_id").agg(
        F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("spend"), F.min("create_date").alias("first_day"), F.max("create_date").alias("last_day")
    )
    bought = materialize(bought)
    orders = bought.groupBy("user_id", "order_id").agg(F.sum("spend").alias("spend"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    orders = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("spend").alias("spend"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    kinds = ["category3_id", "tm_id"]
    chosen = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in kinds]))
    units = bought.join(product_keys(changes), "sku_id").select("user_id", "units", chosen).where("id IS NOT NULL").groupBy("user_id", "kind", "id").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    most = F.struct("units", -F.col("id"))
    liked = units.groupBy("user_id").agg(*[F.max_by("id", F.when(F.col("kind") == kind, most)).alias(kind) for kind in kinds])
    d = users.where("user_id IS NOT NULL").join(orders, "user_id", "left").join(liked, "user_id", "left")
    none = F.lit(0)
    return d.select(
        "user_id", "gender", "user_level", "age", F.coalesce("orders", none).cast("long").alias("orders"), F.coalesce("spend", none).cast("decimal(28,2)").alias("spend"),
        "first_day", "last_day", *kinds,
    )


CUSTOMER_PROFILE_SQL = f"""
WITH wide AS ({ORDER_WIDE_SQL}), {STATE_SQL},
s AS (SELECT TRY_CAST(id AS BIGINT) AS sku_id, TRY_CAST(row['tm_id'] AS BIGINT) AS tm_id, TRY_CAST(row['category3_id'] AS BIGINT) AS category3_id
      FROM state WHERE table_name = 'sku_info'),
l AS (SELECT w.*, s.tm_id, s.category3_id FROM wide w LEFT JOIN s ON w.sku_id = s.sku_id),
o AS (SELECT user_id, count(DISTINCT order_id) AS orders, sum(split_total_amount) AS spend, min(create_date) AS first_day, max(create_date) AS last_day FROM l GROUP BY 1),
c AS (SELECT user_id, category3_id FROM l WHERE category3_id IS NOT NULL GROUP BY user_id, category3_id
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(sku_num), 0) DESC, category3_id) = 1),
b AS (SELECT user_id, tm_id FROM l WHERE tm_id IS NOT NULL GROUP BY user_id, tm_id
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY coalesce(sum(sku_num), 0) DESC, tm_id) = 1),
u AS (SELECT TRY_CAST(id AS BIGINT) AS user_id, row['gender'] AS gender, row['user_level'] AS user_level,
             CAST(floor(datediff('day', TRY_CAST(row['birthday'] AS DATE), DATE '{ENRICH_AS_OF}') / 365) AS INTEGER) AS age
      FROM state WHERE table_name = 'user_info')
SELECT user_id, gender, user_level, age, coalesce(orders, 0) AS orders, coalesce(spend, 0) AS spend, first_day, last_day, category3_id, tm_id
FROM u LEFT JOIN o USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN b USING (user_id) WHERE user_id IS NOT NULL
"""


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Groups of accounts linked, directly or through others, by successful logins from the same address.

    Each address links its accounts to the smallest of them, so an address that
    a million accounts share gives a million links, not their square.
    """
    pairs = materialize(logins.where("state = 'success' AND ip IS NOT NULL").select("user_id", "ip").distinct())
    hosts = pairs.groupBy("ip").agg(F.min("user_id").alias("host"))
    groups = connected(pairs.join(hosts, "ip").select(F.col("user_id").alias("a"), F.col("host").alias("b"))).withColumnRenamed("id", "user_id")
    group_id = F.coalesce("component", "user_id").alias("group_id")
    accounts = pairs.select("user_id").distinct().join(groups, "user_id", "left").select("user_id", group_id)
    ips = hosts.withColumnRenamed("host", "user_id").join(groups, "user_id", "left").groupBy(group_id).agg(F.count(F.lit(1)).alias("ips"))
    sizes = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")).join(ips, "group_id")
    return accounts.join(sizes, "group_id").select("user_id", "group_id", "accounts", "ips")


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT user_id, ip FROM login_log WHERE state = 'success' AND ip IS NOT NULL),
h AS (SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS host FROM p),
e AS (SELECT user_id AS a, host AS b FROM h UNION SELECT host, user_id FROM h),
r AS (SELECT a AS user_id, a AS reached FROM e UNION SELECT r.user_id, e.b FROM r JOIN e ON e.a = r.reached),
g AS (SELECT user_id, min(reached) AS group_id FROM r GROUP BY 1)
SELECT g.user_id, g.group_id, s.accounts, s.ips
FROM g JOIN (SELECT group_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS ips FROM g JOIN p USING (user_id) GROUP BY 1) AS s USING (group_id)
"""


# --- table wrappers -------------------------------------------------------


def customer_recent_spend_report(spark: SparkSession, base: str) -> DataFrame:
    return customer_recent_spend(read_table(spark, base, "db_changes"))


def unbought_wishes_report(spark: SparkSession, base: str) -> DataFrame:
    return unbought_wishes(read_table(spark, base, "user_behavior"))


def usual_active_time_report(spark: SparkSession, base: str) -> DataFrame:
    return usual_active_time(read_table(spark, base, "user_behavior"))


def audience_export_report(spark: SparkSession, base: str) -> DataFrame:
    """Export the audience as delimited text and return it as the partner can read it."""
    out = run_folder(spark, "audience_export")
    export_table(audience(read_table(spark, base, "db_changes")), out)
    return restore_table(spark, out)


def rfm_scores_report(spark: SparkSession, base: str) -> DataFrame:
    return rfm_scores(read_table(spark, base, "db_changes"))


def customer_profile_report(spark: SparkSession, base: str) -> DataFrame:
    return customer_profile(read_table(spark, base, "db_changes"))


def linked_accounts_report(spark: SparkSession, base: str) -> DataFrame:
    return linked_accounts(read_table(spark, base, "login_log"))
