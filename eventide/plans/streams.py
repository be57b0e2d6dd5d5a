"""Entry points of the continuous jobs: each runs its stream over the available input and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import applog
from eventide.session import run_folder
from eventide.streaming import jobs


def app_log_layers_report(spark: SparkSession, base: str) -> DataFrame:
    return jobs.app_log_layers_stream(spark, base, run_folder(spark, "app_log_layers"))


def cdc_stream_materialize_report(spark: SparkSession, base: str) -> DataFrame:
    return jobs.cdc_merge_stream(spark, base, run_folder(spark, "cdc_stream_materialize"))


def hot_items_stream_report(spark: SparkSession, base: str) -> DataFrame:
    return jobs.hot_items_stream(spark, base, run_folder(spark, "hot_items_stream"), end_of_input=True)


def stream_dedup_behavior_report(spark: SparkSession, base: str) -> DataFrame:
    return jobs.dedup_behavior_stream(spark, base, run_folder(spark, "stream_dedup_behavior"))


def payment_wide_stream_report(spark: SparkSession, base: str) -> DataFrame:
    return jobs.warehouse_stream(spark, base, run_folder(spark, "payment_wide_stream"))


def arrival_rate_report(spark: SparkSession, base: str) -> DataFrame:
    return jobs.arrival_rate_stream(spark, base, run_folder(spark, "arrival_rate"))


# Reference results of the continuous jobs, stated over the stored tables.

HOT_ITEMS_STREAM_SQL = """
WITH src AS (SELECT row_number() OVER () AS rn, * FROM user_behavior),
w AS (SELECT *, max(ts) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM src),
c AS (SELECT item_id, (ts // 300 + j) * 300 AS end_s, count(*) AS views FROM w CROSS JOIN range(1, 13) AS t(j)
      WHERE behavior = 'pv' AND (mb IS NULL OR (ts // 300 + j) * 300 * 1000 > mb * 1000 - 200) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, views FROM r WHERE rank <= 5
"""

STREAM_DEDUP_BEHAVIOR_SQL = """
SELECT user_id, item_id, category_id, behavior, ts, count(*) AS copies FROM user_behavior GROUP BY ALL
"""

APP_LOG_LAYERS_SQL = f"""
WITH {applog.RECORDS_SQL}
SELECT 'dirty' AS layer, (SELECT count(*) FROM app_log WHERE NOT {applog._GOOD}) AS rows
UNION ALL SELECT 'start', (SELECT count(*) FROM good WHERE kind = 'start')
UNION ALL SELECT 'page', (SELECT count(*) FROM good WHERE kind = 'page')
UNION ALL SELECT 'display', (SELECT count(*) FROM (SELECT unnest(json_extract(line, '$.displays[*]')) FROM good WHERE kind = 'page'))
"""
