"""Mobile app log cleaning: quarantine, new-visitor correction, launch/page split, impressions, visitors, bounces.

Lines are raw JSON text from the app collector.  A line is good when it is one
strict JSON object; everything else goes to a quarantine unchanged.  Good
records keep their stored position so first-seen rules can break ties by
arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.aggregates import percentiles
from eventide.operators.reshape import flatten_nested
from eventide.operators.sequences import day_block, keyed_lags
from eventide.session import run_folder
from eventide.sources.logs import is_json_object, parse_app_log
from eventide.sources.tables import read_table


def log_quarantine(lines: DataFrame) -> DataFrame:
    """One row: total, good and dirty lines and the dirty rate."""
    good = is_json_object(F.col("line"))
    out = lines.agg(F.count(F.lit(1)).alias("total"), F.count_if(good).alias("good"))
    return out.select(
        "total", "good", (F.col("total") - F.col("good")).alias("dirty"),
        F.when(F.col("total") > 0, (F.col("total") - F.col("good")) / F.col("total")).cast("double").alias("dirty_rate"),
    )


_GOOD = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"

LOG_QUARANTINE_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {_GOOD}) AS good, count(*) FILTER (WHERE NOT {_GOOD}) AS dirty,
       (count(*) FILTER (WHERE NOT {_GOOD}))::DOUBLE / count(*) AS dirty_rate
FROM app_log
"""


def write_quarantine(lines: DataFrame, out: str) -> DataFrame:
    """Write dirty lines unchanged to ``out`` and return the quarantine report."""
    lines.where(~is_json_object(F.col("line"))).select("line").write.mode("overwrite").parquet(out)
    return log_quarantine(lines)


def _kind(rec: Column) -> Column:
    """``start`` for a launch, which has a non-empty start field, else ``page``."""
    return F.when(rec["start"].isNotNull() & (rec["start"] != ""), "start").otherwise("page")


def good_records(lines: DataFrame) -> DataFrame:
    """Good records with typed fields: kind, mid, is_new, ts, page fields, displays and stored position."""
    parsed = parse_app_log(lines).where("good")
    rec = F.col("rec")
    return parsed.select(
        "line",
        "pos_file",
        "pos_row",
        _kind(rec).alias("kind"),
        rec["common"]["mid"].alias("mid"),
        rec["common"]["is_new"].alias("is_new"),
        F.timestamp_millis(rec["ts"]).alias("ts"),
        rec["page"]["page_id"].alias("page_id"),
        rec["page"]["last_page_id"].alias("last_page_id"),
        rec["displays"].alias("displays"),
    )


def _first_flags(records: DataFrame) -> DataFrame:
    """Add ``is_new_fixed``; each device's first marked record is one small row, so a busy device is neither sorted nor split."""
    place = F.struct(F.col("ts").isNull(), "ts", "pos_file", "pos_row")
    marked = F.col("is_new") == "1"
    first = records.where(marked & F.col("mid").isNotNull()).groupBy("mid").agg(F.min(place).alias("_first"))
    d = records.join(first, "mid", "left")
    fixed = F.when(marked & F.col("mid").isNotNull() & ~place.eqNullSafe(F.col("_first")), F.lit("0")).otherwise(F.col("is_new"))
    return d.withColumn("is_new_fixed", fixed).drop("_first")


def fix_new_visitor(lines: DataFrame) -> DataFrame:
    """Only a device's first record marked new keeps ``is_new = '1'``; later ones become ``'0'``."""
    d = _first_flags(good_records(lines))
    page_id = F.when(F.col("kind") == "page", F.col("page_id"))
    return d.select("mid", "ts", page_id.alias("page_id"), "is_new", "is_new_fixed")


RECORDS_SQL = f"""
src AS MATERIALIZED (SELECT * FROM (SELECT row_number() OVER () AS rn, line FROM app_log) WHERE {_GOOD}),
good AS (
  SELECT rn, line,
         CASE WHEN json_extract(line, '$.start') IS NOT NULL AND json_type(json_extract(line, '$.start')) <> 'NULL'
                   AND coalesce(json_extract_string(line, '$.start'), '') <> '' THEN 'start' ELSE 'page' END AS kind,
         json_extract_string(line, '$.common.mid') AS mid, json_extract_string(line, '$.common.is_new') AS is_new,
         make_timestamp(TRY_CAST(json_extract(line, '$.ts') AS BIGINT) * 1000) AS ts,
         json_extract_string(line, '$.page.page_id') AS page_id, json_extract_string(line, '$.page.last_page_id') AS last_page_id
  FROM src
)
"""

FIX_NEW_VISITOR_SQL = f"""
WITH {RECORDS_SQL},
r AS (SELECT *, sum(CASE WHEN is_new = '1' THEN 1 ELSE 0 END) OVER (PARTITION BY mid ORDER BY ts NULLS LAST, rn ROWS UNBOUNDED PRECEDING) AS seen FROM good)
SELECT mid, ts, CASE WHEN kind = 'page' THEN page_id END AS page_id, is_new,
       CASE WHEN mid IS NULL THEN is_new WHEN is_new = '1' AND seen > 1 THEN '0' ELSE is_new END AS is_new_fixed
FROM r
"""


def log_split(lines: DataFrame) -> DataFrame:
    """Good records routed to launches (``start``) and page views (``page``)."""
    return good_records(lines).select("kind", "mid", "ts", "page_id", "last_page_id")


LOG_SPLIT_SQL = f"""
WITH {RECORDS_SQL}
SELECT kind, mid, ts, page_id, last_page_id FROM good
"""


def write_split(lines: DataFrame, out: str) -> dict[str, str]:
    """Write launches and page views (with the corrected visitor flag) to separate tables."""
    d = _first_flags(good_records(lines)).drop("line", "displays")
    paths = {}
    for kind in ("start", "page"):
        paths[kind] = f"{out}/{kind}"
        d.where(F.col("kind") == kind).drop("kind").write.mode("overwrite").parquet(paths[kind])
    return paths


def log_displays(lines: DataFrame) -> DataFrame:
    """One row per impression listed in a page record, tagged with the record's device, time and page."""
    pages = good_records(lines).where(F.col("kind") == "page")
    return pages.select("mid", "ts", "page_id", F.inline("displays")).select(
        "mid", "ts", "page_id", "display_type", "item", "item_type", "order", "pos_id"
    )


LOG_DISPLAYS_SQL = f"""
WITH {RECORDS_SQL},
d AS (SELECT mid, ts, page_id, unnest(json_extract(line, '$.displays[*]')) AS e FROM good WHERE kind = 'page')
SELECT mid, ts, page_id, json_extract_string(e, '$.display_type') AS display_type, json_extract_string(e, '$.item') AS item,
       json_extract_string(e, '$.item_type') AS item_type, TRY_CAST(json_extract(e, '$.order') AS INTEGER) AS "order",
       TRY_CAST(json_extract(e, '$.pos_id') AS INTEGER) AS pos_id
FROM d
"""


def is_entry() -> Column:
    return F.col("last_page_id").isNull() | (F.col("last_page_id") == "")


def daily_first_visit(lines: DataFrame) -> DataFrame:
    """Each device's first entry page of each UTC day."""
    pages = good_records(lines).where((F.col("kind") == "page") & is_entry() & F.col("mid").isNotNull())
    first = pages.groupBy("mid", F.to_date("ts").alias("day")).agg(
        F.min_by(F.struct("ts", "page_id"), F.struct("ts", "pos_file", "pos_row")).alias("f")
    )
    return first.where(F.col("day").isNotNull()).select("mid", "day", F.col("f.ts").alias("ts"), F.col("f.page_id").alias("page_id"))


DAILY_FIRST_VISIT_SQL = f"""
WITH {RECORDS_SQL}
SELECT mid, CAST(ts AS DATE) AS day, min(ts) AS ts, arg_min_null(page_id, (ts, rn)) AS page_id
FROM good WHERE kind = 'page' AND coalesce(last_page_id, '') = '' AND mid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def bounce_visits(lines: DataFrame, within_ms: int = 10_000) -> DataFrame:
    """Entry pages followed directly by another entry page, or by no page within ``within_ms``."""
    pages = good_records(lines).where(F.col("kind") == "page")
    pages = pages.groupBy("line").agg(
        F.min_by(F.struct("mid", "ts", "page_id", "last_page_id"), F.struct("pos_file", "pos_row")).alias("r"),
        F.min(F.struct("pos_file", "pos_row")).alias("p"),
    ).select("r.*", "p.*")
    pages = pages.withColumn("entry", is_entry())
    d = keyed_lags(pages, ["mid"], ["ts", "pos_file", "pos_row"], ["ts", "entry"], 1, day_block("ts"), lead=True, prefix="next")
    near = F.col("next1_ts").isNotNull() & (F.unix_millis("next1_ts") <= F.unix_millis("ts") + within_ms)
    bounce = F.col("entry") & ~(near & ~F.col("next1_entry"))
    return d.where(bounce).select("mid", "ts", "page_id")


BOUNCE_VISITS_SQL = f"""
WITH {RECORDS_SQL},
p AS (SELECT line, min(rn) AS rn FROM good WHERE kind = 'page' GROUP BY line),
g AS (SELECT good.* FROM good JOIN p USING (line, rn)),
l AS (SELECT *, coalesce(last_page_id, '') = '' AS entry,
             lead(ts) OVER w AS nts, lead(coalesce(last_page_id, '') = '') OVER w AS nentry
      FROM g WINDOW w AS (PARTITION BY mid ORDER BY ts NULLS LAST, rn))
SELECT mid, ts, page_id FROM l
WHERE entry AND NOT (nts IS NOT NULL AND epoch_ms(nts) <= epoch_ms(ts) + 10000 AND NOT nentry)
"""

# Full record layout used when flattening: launch details included.
_START = T.StructType(
    [T.StructField(k, T.LongType()) for k in ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")]
    + [T.StructField("entry", T.StringType())]
)


def flatten_app_log(lines: DataFrame) -> DataFrame:
    """Good records flattened to dotted column names (``common.mid``, ``page.page_id``, ...); arrays stay leaves."""
    from eventide.sources.logs import APP_RECORD_SCHEMA

    schema = T.StructType([f if f.name != "start" else T.StructField("start", _START) for f in APP_RECORD_SCHEMA.fields])
    good = lines.where(is_json_object(F.col("line")))
    rec = good.select(F.from_json("line", schema).alias("r")).select("r.*")
    return flatten_nested(rec)


def distinct_pages(lines: DataFrame, position: bool = False) -> DataFrame:
    """Typed page records with a time, exact repeated lines once: ``ts`` and the record's ``common``, ``page`` and ``displays``.

    With ``position`` they carry the ``place`` where the line is stored first.
    """
    once = lines.groupBy("line").agg(F.min(F.struct("pos_file", "pos_row")).alias("place")) if position else lines.select("line").distinct()
    parsed = parse_app_log(once).where("good")
    rec = F.col("rec")
    pages = parsed.where((_kind(rec) == "page") & rec["ts"].isNotNull())
    fields = [rec[name].alias(name) for name in ("common", "page", "displays")]
    return pages.select(F.timestamp_millis(rec["ts"]).alias("ts"), *fields, *(["place"] if position else []))


def app_retention(lines: DataFrame) -> DataFrame:
    """Of the devices first seen on a day, how many are active on each later day.

    A device is reduced to its active days before they are compared with its first.
    """
    rec = F.col("rec")
    seen = parse_app_log(lines).where("good").select(rec["common"]["mid"].alias("mid"), F.to_date(F.timestamp_millis(rec["ts"])).alias("day"))
    days = seen.where("mid IS NOT NULL AND day IS NOT NULL").groupBy("mid").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    active = days.select("cohort_day", F.explode("days").alias("day"))
    d = active.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("devices"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("cohort_day"))
    return d.withColumn("cohort_size", size).withColumn("rate", F.col("devices") / F.col("cohort_size"))


APP_RETENTION_SQL = f"""
WITH {RECORDS_SQL},
a AS (SELECT DISTINCT mid, CAST(ts AS DATE) AS day FROM good WHERE mid IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY mid) AS cohort_day FROM a)
SELECT c.cohort_day, CAST(day - c.cohort_day AS INTEGER) AS days_after, count(*) AS devices, any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS rate
FROM c JOIN (SELECT cohort_day, count(DISTINCT mid) AS n FROM c GROUP BY 1) AS s ON s.cohort_day = c.cohort_day GROUP BY c.cohort_day, day
"""


def page_dwell(lines: DataFrame) -> DataFrame:
    """Hourly views of each app page with the median, 95th percentile and longest stay, all exact."""
    stays = distinct_pages(lines).select(F.date_trunc("hour", "ts").alias("hour_start"), "page.page_id", "page.during_time").where("page_id IS NOT NULL")
    d = percentiles(stays, ["hour_start", "page_id"], "during_time", {"p50_ms": 50, "p95_ms": 95, "max_ms": 100})
    return d.withColumnRenamed("n", "views")


PAGE_DWELL_SQL = f"""
WITH l AS (SELECT DISTINCT line FROM app_log),
g AS MATERIALIZED (SELECT line FROM l WHERE {_GOOD} AND coalesce(json_extract_string(line, '$.start'), '') = ''),
p AS (SELECT date_trunc('hour', make_timestamp(TRY_CAST(json_extract(line, '$.ts') AS BIGINT) * 1000)) AS hour_start,
             json_extract_string(line, '$.page.page_id') AS page_id, TRY_CAST(json_extract(line, '$.page.during_time') AS BIGINT) AS t FROM g)
SELECT hour_start, page_id, count(*) AS views, quantile_disc(t, 0.5) AS p50_ms, quantile_disc(t, 0.95) AS p95_ms, max(t) AS max_ms
FROM p WHERE hour_start IS NOT NULL AND page_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_log", position=True)


def log_quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    return write_quarantine(read_table(spark, base, "app_log"), run_folder(spark, "log_quarantine"))


def fix_new_visitor_report(spark: SparkSession, base: str) -> DataFrame:
    return fix_new_visitor(_lines(spark, base))


def log_split_report(spark: SparkSession, base: str) -> DataFrame:
    """Write launches and page views to their own tables and return both, read back."""
    paths = write_split(_lines(spark, base), run_folder(spark, "log_split"))
    parts = [
        spark.read.parquet(paths[kind]).select(F.lit(kind).alias("kind"), "mid", "ts", "page_id", "last_page_id")
        for kind in ("start", "page")
    ]
    return parts[0].unionByName(parts[1])


def log_displays_report(spark: SparkSession, base: str) -> DataFrame:
    return log_displays(_lines(spark, base))


def daily_first_visit_report(spark: SparkSession, base: str) -> DataFrame:
    return daily_first_visit(_lines(spark, base))


def bounce_visits_report(spark: SparkSession, base: str) -> DataFrame:
    return bounce_visits(_lines(spark, base))


def flatten_app_log_report(spark: SparkSession, base: str) -> DataFrame:
    return flatten_app_log(_lines(spark, base))


def page_dwell_report(spark: SparkSession, base: str) -> DataFrame:
    return page_dwell(read_table(spark, base, "app_log"))


def app_retention_report(spark: SparkSession, base: str) -> DataFrame:
    return app_retention(read_table(spark, base, "app_log"))
