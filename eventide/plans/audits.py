"""Care for stored data: audit of the books, erasure of personal data, quality profile of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import run_folder
from eventide.sinks.files import overwrite_partitions
from eventide.sources.cdc import change_key, text_long, text_money
from eventide.sources.tables import SCHEMAS, read_table


def order_audit(changes: DataFrame) -> DataFrame:
    """Compare each order's total with its lines and its payments, and find orders or lines that got lost.

    One scan and two aggregations see all three tables, whatever order or
    distance in time their records arrived in.
    """
    kind = F.col("table_name")
    created = changes.where(kind.isin("order_info", "order_detail", "payment_info") & (F.col("op") == "create"))
    order_id = F.when(kind == "order_info", text_long("after", "id")).otherwise(text_long("after", "order_id"))
    amounts = [text_money("after", name).alias(name) for name in ("total_amount", "split_total_amount", "feight_fee")]
    d = created.select(kind, text_long("after", "id").alias("id"), "seq", F.struct(order_id.alias("order_id"), *amounts).alias("r"))
    first = d.where("id IS NOT NULL AND r.order_id IS NOT NULL").groupBy("table_name", "id").agg(F.min_by("r", "seq").alias("r")).select("table_name", "r.*")

    def total(table: str, amount: str) -> Column:
        return F.sum(F.when(kind == table, F.coalesce(amount, F.lit(0)))).cast("decimal(28,2)")

    sums = first.groupBy("order_id").agg(
        total("order_info", "total_amount").alias("order_total"), total("order_detail", "split_total_amount").alias("lines"),
        total("order_info", "feight_fee").alias("fee"), total("payment_info", "total_amount").alias("paid_total"),
    )
    d = sums.withColumn("lines_total", (F.col("lines") + F.coalesce("fee", F.lit(0))).cast("decimal(28,2)"))
    result = (
        F.when(F.col("order_total").isNull(), "no_order").when(F.col("lines_total").isNull(), "no_lines")
        .when(F.col("lines_total") != F.col("order_total"), "lines_differ").when(F.col("paid_total") != F.col("order_total"), "paid_differ").otherwise("ok")
    )
    return d.select("order_id", "order_total", "lines_total", "paid_total", result.alias("result"))


ORDER_AUDIT_SQL = """
WITH c AS (SELECT table_name AS t, TRY_CAST(after['id'] AS BIGINT) AS id, seq, TRY_CAST(after[CASE WHEN table_name = 'order_info' THEN 'id' ELSE 'order_id' END] AS BIGINT) AS order_id,
                  coalesce(TRY_CAST(after['total_amount'] AS DECIMAL(18,2)), 0) AS total, coalesce(TRY_CAST(after['split_total_amount'] AS DECIMAL(18,2)), 0) AS part,
                  coalesce(TRY_CAST(after['feight_fee'] AS DECIMAL(18,2)), 0) AS fee
           FROM db_changes WHERE op = 'create' AND table_name IN ('order_info', 'order_detail', 'payment_info')),
f AS (SELECT * FROM c WHERE id IS NOT NULL AND order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY seq) = 1),
o AS (SELECT order_id, total, fee FROM f WHERE t = 'order_info'),
l AS (SELECT order_id, sum(part) AS part FROM f WHERE t = 'order_detail' GROUP BY 1),
p AS (SELECT order_id, sum(total) AS paid FROM f WHERE t = 'payment_info' GROUP BY 1),
j AS (SELECT order_id, total AS order_total, part + coalesce(fee, 0) AS lines_total, paid AS paid_total FROM o FULL JOIN l USING (order_id) FULL JOIN p USING (order_id))
SELECT *, CASE WHEN order_total IS NULL THEN 'no_order' WHEN lines_total IS NULL THEN 'no_lines' WHEN lines_total <> order_total THEN 'lines_differ'
               WHEN paid_total <> order_total THEN 'paid_differ' ELSE 'ok' END AS result
FROM j
"""

# Per table, the column that names the customer and those that tell who the customer is.
PERSONAL = {
    "user_info": ("id", ["login_name", "nick_name", "name", "phone_num", "email", "birthday"]),
    "order_info": ("user_id", ["consignee", "consignee_tel"]),
}


def deleted_users(changes: DataFrame) -> DataFrame:
    """Ids of users that the feed knows but that do not live at its end."""
    users = changes.where(F.col("table_name") == "user_info")
    images = F.array_distinct(F.array(F.col("before")["id"], F.col("after")["id"]))
    known = users.select("seq", "op", change_key().alias("key"), F.explode(images).alias("erased")).where("erased IS NOT NULL")
    last = F.max_by("op", F.when(F.col("key") == F.col("erased"), F.col("seq")))
    return known.groupBy("erased").agg(last.alias("op")).where("op IS NULL OR op = 'delete'").select("erased")


def erase_deleted_users(changes: DataFrame) -> DataFrame:
    """The whole feed with the personal values of deleted users set to null, everything else as it was.

    Each image is judged by its own customer.  Records of other tables take no
    part in the joins, and images without a customer get a key of their own
    that no user has, so they do not meet in one task.
    """
    gone = deleted_users(changes)
    table = F.col("table_name")
    d = changes.where(table.isin(*PERSONAL))
    for image in ("before", "after"):
        person = F.coalesce(*[F.when(table == name, F.col(image)[who]) for name, (who, _) in PERSONAL.items()])
        key = F.coalesce(person, F.concat(F.lit("no user "), F.col("seq")))
        d = d.join(gone, key == F.col("erased"), "left")
        personal = F.coalesce(*[F.when(table == name, F.array(*map(F.lit, fields))) for name, (_, fields) in PERSONAL.items()])
        cleaned = F.transform_values(image, lambda k, v: F.when(~F.array_contains(personal, k), v))
        d = d.withColumn(image, F.when(F.col("erased").isNull(), F.col(image)).otherwise(cleaned)).drop("erased")
    return d.select(*changes.columns).union(changes.where(~table.isin(*PERSONAL)))


def store_feed(changes: DataFrame, folder: str) -> DataFrame:
    """Store the feed without the personal data of deleted users under ``folder`` and return it, read back.

    Spark's commit replaces an older copy only once the new one is complete,
    and leaves none of its files.
    """
    overwrite_partitions(erase_deleted_users(changes), folder, ["table_name"])
    return changes.sparkSession.read.schema(changes.schema).parquet(folder).select(*changes.columns)


ERASE_DELETED_USERS_SQL = """
WITH u AS (SELECT seq, op, before['id'] AS b, after['id'] AS a FROM db_changes WHERE table_name = 'user_info'),
k AS (SELECT a AS id FROM u UNION SELECT b FROM u),
live AS (SELECT CASE WHEN op = 'delete' THEN b ELSE a END AS id FROM u WHERE id IS NOT NULL GROUP BY 1 HAVING arg_max(op, seq) <> 'delete'),
gone AS (SELECT list(id) AS ids FROM k WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM live)),
p AS (SELECT d.*, coalesce(list_contains(ids, before[who]), false) AS clean_b, coalesce(list_contains(ids, after[who]), false) AS clean_a
      FROM (SELECT *, CASE table_name WHEN 'user_info' THEN 'id' WHEN 'order_info' THEN 'user_id' END AS who,
                   CASE table_name WHEN 'user_info' THEN ['login_name', 'nick_name', 'name', 'phone_num', 'email', 'birthday']
                        WHEN 'order_info' THEN ['consignee', 'consignee_tel'] ELSE [] END AS personal FROM db_changes) AS d, gone)
SELECT seq, database, table_name, op,
       CASE WHEN clean_b THEN map_from_entries(list_transform(map_entries(before), lambda e: {'key': e.key, 'value': CASE WHEN NOT list_contains(personal, e.key) THEN e.value END})) ELSE before END AS before,
       CASE WHEN clean_a THEN map_from_entries(list_transform(map_entries(after), lambda e: {'key': e.key, 'value': CASE WHEN NOT list_contains(personal, e.key) THEN e.value END})) ELSE after END AS after,
       ts_ms
FROM p
"""

RAW_TABLES = [
    "user_behavior", "access_log", "login_log", "order_log", "receipt_log", "ad_click_log", "app_log", "db_changes",
    "route_config", "visit_action", "city_info", "videos",
]


def _value_text(field: T.StructField) -> Column:
    """A text that two values share only if they are equal; a long one becomes its hash, one character longer than any text kept."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.MapType):
        value = F.array_sort(F.map_entries(value))
    if isinstance(field.dataType, (T.MapType, T.ArrayType, T.StructType)):
        value = F.to_json(value)
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0).cast(field.dataType)  # minus zero is zero
    text = value.cast("string")
    return F.when(F.length(text) < 64, text).otherwise(F.sha2(text, 256))


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of a table: rows, nulls, distinct values and the rows of its most frequent value, all exact.

    Every row becomes one cell per column, and equal cells are counted before
    they are shuffled, so the table is read once and a hot value costs nothing.
    """
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _value_text(f).alias("value")) for f in table.schema])
    counts = table.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A column of an empty table still has its row.
    columns = table.sparkSession.createDataFrame([(f.name, None, 0) for f in table.schema], counts.schema)
    held, none = F.col("value").isNotNull(), F.lit(0)
    d = counts.union(columns).groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~held, F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(held, F.col("n"))), none).alias("top_rows"),
    )
    return d.select(F.lit(name).alias("table_name"), "*")


def _profile_sql(table: str, field: T.StructField) -> str:
    value = f"list_sort(map_entries({field.name}))" if isinstance(field.dataType, T.MapType) else f'"{field.name}"'
    counts = f"SELECT {value} AS v, count(*) AS n FROM {table} GROUP BY 1"
    return f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS nulls, count(v) AS distinct_values, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_rows
FROM ({counts})"""


TABLE_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(table, field) for table in RAW_TABLES for field in SCHEMAS[table])


# --- table wrappers -------------------------------------------------------


def order_audit_report(spark: SparkSession, base: str) -> DataFrame:
    return order_audit(read_table(spark, base, "db_changes"))


def erase_deleted_users_report(spark: SparkSession, base: str) -> DataFrame:
    return store_feed(read_table(spark, base, "db_changes"), run_folder(spark, "change_feed"))


def table_profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Profile all raw tables in one result."""
    return reduce(DataFrame.union, [table_profile(read_table(spark, base, name), name) for name in RAW_TABLES])
