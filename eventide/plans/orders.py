"""Order payment monitoring over the order event log and the provider's receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table


def order_timeout(orders: DataFrame, within_s: int = 300) -> DataFrame:
    """Each created order is ``paid`` (a pay within ``within_s`` of the create, bounds inclusive) or ``timeout``."""
    d = orders.distinct()
    creates = d.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min("ts").alias("create_s"))
    pays = d.where(F.col("event_type") == "pay").select("order_id", F.col("ts").alias("pay_s"))
    joined = creates.join(
        pays,
        (creates.order_id == pays.order_id) & pays.pay_s.between(creates.create_s, creates.create_s + within_s),
        "left",
    ).select(creates.order_id, "create_s", "pay_s")
    first = joined.groupBy("order_id", "create_s").agg(F.min("pay_s").alias("pay_s"))
    paid = F.col("pay_s").isNotNull()
    return first.select(
        "order_id",
        F.when(paid, "paid").otherwise("timeout").alias("status"),
        F.timestamp_seconds("create_s").alias("create_ts"),
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.when(~paid, F.timestamp_seconds(F.col("create_s") + within_s)).alias("timeout_ts"),
    )


ORDER_TIMEOUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_log),
c AS (SELECT order_id, min(ts) AS cs FROM d WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT c.order_id, c.cs, min(d.ts) AS ps FROM c LEFT JOIN d ON d.order_id = c.order_id AND d.event_type = 'pay'
      AND d.ts BETWEEN c.cs AND c.cs + 300 GROUP BY ALL)
SELECT order_id, CASE WHEN ps IS NOT NULL THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(cs * 1000000) AS create_ts, make_timestamp(ps * 1000000) AS pay_ts,
       CASE WHEN ps IS NULL THEN make_timestamp((cs + 300) * 1000000) END AS timeout_ts
FROM p
"""


def order_status(orders: DataFrame, deadline_s: int = 900) -> DataFrame:
    """Per order: ``paid`` before the deadline, ``paid_late``, ``timeout`` or ``no_create``.

    In batch the end of input counts as time passing, so every open order
    whose deadline falls before it times out.
    """
    d = orders.where(F.col("event_type").isin("create", "pay"))
    per = d.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("p"),
    )
    status = (
        F.when(F.col("c").isNotNull() & F.col("p").isNotNull() & (F.col("p") < F.col("c") + deadline_s), "paid")
        .when(F.col("c").isNotNull() & F.col("p").isNotNull(), "paid_late")
        .when(F.col("c").isNotNull(), "timeout")
        .otherwise("no_create")
    )
    return per.select(
        "order_id",
        status.alias("status"),
        F.timestamp_seconds("c").alias("create_ts"),
        F.timestamp_seconds("p").alias("pay_ts"),
        F.timestamp_seconds(F.col("c") + deadline_s).alias("deadline"),
    )


ORDER_STATUS_SQL = """
WITH per AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id
)
SELECT order_id,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN c IS NOT NULL THEN 'timeout' ELSE 'no_create' END AS status,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       make_timestamp((c + 900) * 1000000) AS deadline
FROM per
"""


def reconcile_payments(orders: DataFrame, receipts: DataFrame, before_s: int = 3, after_s: int = 5) -> DataFrame:
    """Match payments to receipts by transaction id within ``[pay - before_s, pay + after_s]``; report both unmatched sides.

    One full outer join keyed on the transaction id with the time bounds as
    its condition gives matched pairs and both kinds of orphans in one pass.
    """
    pays = (
        orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
        .distinct()
        .select(F.col("tx_id").alias("p_tx"), "order_id", F.col("ts").alias("pay_s"))
    )
    recs = receipts.distinct().select(F.col("tx_id").alias("r_tx"), "channel", F.col("ts").alias("rec_s"))
    cond = (F.col("p_tx") == F.col("r_tx")) & F.col("rec_s").between(
        F.col("pay_s") - before_s, F.col("pay_s") + after_s
    )
    j = pays.join(recs, cond, "full")
    status = (
        F.when(F.col("p_tx").isNotNull() & F.col("r_tx").isNotNull(), "matched")
        .when(F.col("p_tx").isNotNull(), "unmatched_pay")
        .otherwise("unmatched_receipt")
    )
    return j.select(
        status.alias("status"),
        F.coalesce("p_tx", "r_tx").alias("tx_id"),
        "order_id",
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.timestamp_seconds("rec_s").alias("receipt_ts"),
        "channel",
    )


RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT order_id, tx_id, ts FROM (SELECT DISTINCT * FROM order_log) WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT DISTINCT * FROM receipt_log),
j AS (SELECT p.tx_id AS ptx, p.order_id, p.ts AS ps, r.tx_id AS rtx, r.channel, r.ts AS rs
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5)
SELECT CASE WHEN ptx IS NOT NULL AND rtx IS NOT NULL THEN 'matched' WHEN ptx IS NOT NULL THEN 'unmatched_pay' ELSE 'unmatched_receipt' END AS status,
       coalesce(ptx, rtx) AS tx_id, order_id, make_timestamp(ps * 1000000) AS pay_ts, make_timestamp(rs * 1000000) AS receipt_ts, channel
FROM j
"""


def order_timeout_report(spark: SparkSession, base: str) -> DataFrame:
    return order_timeout(read_table(spark, base, "order_log"))


def order_status_report(spark: SparkSession, base: str) -> DataFrame:
    return order_status(read_table(spark, base, "order_log"))


def reconcile_payments_report(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_payments(read_table(spark, base, "order_log"), read_table(spark, base, "receipt_log"))
