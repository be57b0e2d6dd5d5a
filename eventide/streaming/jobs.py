"""Streaming jobs: deduplication, change-feed merge, app log layers, hot items, the warehouse chain, ad counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import prefix_max
from eventide.operators.sequences import day_block, keyed_running
from eventide.operators.windows import top_n, tumbling_start, window_counts
from eventide.plans.applog import good_records
from eventide.plans.warehouse import route_changes
from eventide.sinks.files import overwrite_partitions
from eventide.sources.cdc import MONEY, TIME_FORMAT, change_key
from eventide.sources.logs import is_json_object
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.common import read_batches, read_or_empty, rocksdb_state, run_available, run_available_to_files, write_batch

BEHAVIOR_COLS = ["user_id", "item_id", "category_id", "behavior", "ts"]


# --- replayed behaviour rows ------------------------------------------------


def dedup_behavior_stream(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keep each distinct behaviour row once (Spark's streaming deduplication state) and count its copies.

    Two queries share the source: ``dropDuplicates`` appends each new row once
    to ``out/kept``; a keyed count in update mode upserts copy counts per batch
    into ``out/copies``.  Both survive restarts through their checkpoints.
    """
    src = stream_table(spark, base, "user_behavior", max_files)
    kept = src.dropDuplicates(BEHAVIOR_COLS)
    counts = src.groupBy(*BEHAVIOR_COLS).agg(F.count(F.lit(1)).alias("copies"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/copies", batch_id)

    with rocksdb_state(spark):
        run_available_to_files(kept, f"{out}/kept", f"{out}/_ck_kept")
        q = (
            counts.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", f"{out}/_ck_copies").trigger(availableNow=True).start()
        )
        q.awaitTermination()
    return dedup_result(spark, out)


def dedup_result(spark: SparkSession, out: str) -> DataFrame:
    kept = spark.read.parquet(f"{out}/kept")
    copies = read_batches(
        spark, f"{out}/copies", "user_id long, item_id long, category_id int, behavior string, ts long, copies long"
    )
    latest = copies.groupBy(*BEHAVIOR_COLS).agg(F.max_by("copies", "batch").alias("copies"))
    cond = None
    for c in BEHAVIOR_COLS:
        eq = kept[c].eqNullSafe(latest[c])
        cond = eq if cond is None else cond & eq
    return kept.join(latest, cond, "left").select(*[kept[c] for c in BEHAVIOR_COLS], latest["copies"])


# --- change feed merged into current-state tables --------------------------

STATE_SCHEMA = "table_name string, id string, op string, row map<string,string>, last_seq long, bucket int"


def cdc_merge_stream(spark: SparkSession, base: str, out: str, buckets: int = 64, max_files: int | None = None) -> DataFrame:
    """Keep current-state tables up to date from the change feed, merging each micro-batch by key.

    State is stored partitioned by a hash bucket of the key; a batch rewrites
    only the buckets it touches.  Deletes stay as tombstones carrying their seq,
    so an older change arriving later cannot resurrect a row, and merging by
    greatest seq makes replays harmless.
    """
    state = f"{out}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("table_name", change_key().alias("id"), "seq", "op", "after").where(F.col("id").isNotNull())
        latest = keyed.groupBy("table_name", "id").agg(F.max_by(F.struct("op", "after", "seq"), "seq").alias("l"))
        latest = latest.select(
            "table_name", "id", F.col("l.op").alias("op"), F.col("l.after").alias("row"), F.col("l.seq").alias("last_seq"),
            F.pmod(F.xxhash64("table_name", "id"), F.lit(buckets)).cast("int").alias("bucket"),
        )
        # The touched bucket ids are at most ``buckets`` small integers.
        touched = [r.bucket for r in latest.select("bucket").distinct().collect()]
        if not touched:
            return
        old = read_or_empty(spark, state, STATE_SCHEMA).where(F.col("bucket").isin(touched))
        merged = old.unionByName(latest).groupBy("table_name", "id", "bucket").agg(
            F.max_by(F.struct("op", "row", "last_seq"), "last_seq").alias("m")
        ).select("table_name", "id", "m.op", "m.row", "m.last_seq", "bucket")
        staging = f"{out}/_staging/batch={batch_id}"
        merged.write.mode("overwrite").parquet(staging)
        overwrite_partitions(spark.read.parquet(staging), state, ["bucket"])

    run_available(stream_table(spark, base, "db_changes", max_files), merge, f"{out}/_ck")
    current = read_or_empty(spark, state, STATE_SCHEMA)
    return current.where(F.col("op") != "delete").select("table_name", "id", "row", "last_seq")


# --- app log layers ----------------------------------------------------------

LAYERS = ("dirty", "start", "page", "display")


def app_log_layers_stream(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> DataFrame:
    """Clean the app log continuously: quarantine, corrected new-visitor flag, launch/page/display tables.

    A device's first new-visitor record is tracked across batches in
    ``out/first_new`` (one row per device and batch); a record marked new
    keeps the flag only when it is its device's first in the batch and no
    earlier batch saw one.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~is_json_object(F.col("line"))).select("line"), f"{out}/dirty", batch_id)
        recs = good_records(batch)
        earlier = read_batches(spark, f"{out}/first_new", "mid string", before=batch_id).select("mid").distinct()
        marked = F.when(F.col("is_new") == "1", 1).otherwise(0)
        d = keyed_running(recs, ["mid"], ["ts", "pos_file", "pos_row"], marked, "_seen", "sum", day_block("ts"))
        d = d.join(earlier.withColumn("_before", F.lit(True)), "mid", "left")
        keep = (F.col("_seen") == 1) & F.col("_before").isNull()
        fixed = F.when(F.col("mid").isNull() | (F.col("is_new") != "1"), F.col("is_new")).when(keep, "1").otherwise("0")
        d = d.withColumn("is_new_fixed", fixed).drop("_seen", "_before").cache()
        write_batch(d.where((F.col("is_new") == "1") & F.col("mid").isNotNull()).select("mid").distinct(), f"{out}/first_new", batch_id)
        for kind in ("start", "page"):
            write_batch(
                d.where(F.col("kind") == kind).select("mid", "ts", "page_id", "last_page_id", "is_new", "is_new_fixed"),
                f"{out}/{kind}", batch_id,
            )
        displays = d.where(F.col("kind") == "page").select("mid", "ts", "page_id", F.inline("displays"))
        write_batch(displays, f"{out}/display", batch_id)
        d.unpersist()

    run_available(stream_table(spark, base, "app_log", max_files, position=True), process, f"{out}/_ck")
    return layer_counts(spark, out)


def layer_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = None
    for layer in LAYERS:
        try:
            n = spark.read.parquet(f"{out}/{layer}").groupBy().count().select(F.lit(layer).alias("layer"), F.col("count").alias("rows"))
        except Exception:
            n = spark.createDataFrame([(layer, 0)], "layer string, rows long")
        counts = n if counts is None else counts.unionByName(n)
    return counts


# --- hot items with per-row event-time progress -------------------------------


def hot_items_stream(
    spark: SparkSession,
    base: str,
    out: str,
    delay_ms: int = 200,
    size_s: int = 3600,
    slide_s: int = 300,
    n: int = 5,
    max_files: int | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Hot items emitted once per window when event time passes its end.

    Event-time progress follows the log's order: a window closes once some
    earlier row's time minus ``delay_ms`` reaches its end, and a row arriving
    after one of its windows closed does not count there.  Each batch stores
    its pane counts per window (``partials``) and the largest time seen
    (``progress``); windows closed by the batch are ranked and written once to
    ``closed``.  Windows still open wait for the next run with the same ``out``
    unless ``end_of_input`` says that no more rows will come.
    """
    delay_us = delay_ms * 1000
    slide_us = slide_s * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(spark, f"{out}/progress", "max_ts long", before=batch_id).agg(F.max("max_ts")).first()[0]
        d = prefix_max(batch, "ts", "_before")
        before = F.greatest(F.col("_before"), F.lit(prior).cast("long")) if prior is not None else F.col("_before")
        d = d.withColumn("_wm_us", before * 1_000_000 - delay_us)
        pane = F.floor(F.col("ts") / slide_s)
        first = F.coalesce(F.greatest(F.lit(1), F.floor(F.col("_wm_us") / slide_us) + 1 - pane), F.lit(1))
        pv = d.where(F.col("behavior") == "pv").withColumn("event_time", F.timestamp_seconds("ts"))
        partial = window_counts(pv, "event_time", ["item_id"], size_s, slide_s, out="views", first_window=first)
        write_batch(partial, f"{out}/partials", batch_id)
        batch_max = batch.agg(F.max("ts")).first()[0]
        seen = [x for x in (prior, batch_max) if x is not None]
        new_max = max(seen) if seen else None
        write_batch(spark.createDataFrame([(new_max,)], "max_ts long"), f"{out}/progress", batch_id)
        if new_max is None:
            return
        lo = None if prior is None else prior * 1_000_000 - delay_us
        hi = new_max * 1_000_000 - delay_us
        _emit_closed(spark, out, f"closed/batch={batch_id}", lo, hi, n)

    run_available(stream_table(spark, base, "user_behavior", max_files, position=True), process, f"{out}/_ck")
    final = read_batches(spark, f"{out}/progress", "max_ts long").agg(F.max("max_ts")).first()[0]
    if end_of_input and final is not None:
        _emit_closed(spark, out, "closed/batch=-1", final * 1_000_000 - delay_us, None, n)
    return read_batches(spark, f"{out}/closed", "window_end timestamp, rank int, item_id long, views long").drop("batch")


def _emit_closed(spark: SparkSession, out: str, target: str, lo_us, hi_us, n: int) -> None:
    """Rank and store windows whose end lies in ``(lo_us, hi_us]`` (open bounds when None)."""
    parts = read_batches(spark, f"{out}/partials", "window_end timestamp, item_id long, views long")
    end_us = F.unix_micros("window_end")
    cond = F.lit(True)
    if lo_us is not None:
        cond = cond & (end_us > F.lit(lo_us))
    if hi_us is not None:
        cond = cond & (end_us <= F.lit(hi_us))
    totals = parts.where(cond).groupBy("window_end", "item_id").agg(F.sum("views").cast("long").alias("views"))
    ranked = top_n(totals, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], n)
    ranked.select("window_end", "rank", "item_id", "views").write.mode("overwrite").parquet(f"{out}/{target}")


# --- warehouse chain ----------------------------------------------------------

def route_stream(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> None:
    """Stage 1: route the change feed by the config table (re-read every batch) into fact folders and dimension cells."""

    def process(batch: DataFrame, batch_id: int) -> None:
        config = read_table(spark, base, "route_config")
        routed = route_changes(batch, config).cache()
        facts = routed.where(F.col("sink_type") == "kafka")
        for (name,) in config.where(F.col("sink_type") == "kafka").select("sink_table").distinct().collect():
            write_batch(facts.where(F.col("sink_table") == name).select("seq", "type", "data"), f"{out}/facts/{name}", batch_id)
        dims = routed.where(F.col("sink_type") == "hbase")
        dims = dims.withColumn("pk", F.col("data")[F.col("sink_pk")]).where(F.col("pk").isNotNull())
        cells = dims.select("sink_table", "pk", "seq", F.explode("data").alias("column", "value"))
        write_batch(cells, f"{out}/dim_cells", batch_id)
        routed.unpersist()

    run_available(stream_table(spark, base, "db_changes", max_files), process, f"{out}/_ck_route")


_FACT_SCHEMA = "seq long, type string, data map<string,string>, batch long"


def _fact_stream(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.readStream.schema(_FACT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/facts/{name}")


def _t(field: str):
    return F.try_to_timestamp(F.col("data")[field], F.lit(TIME_FORMAT))


def order_wide_stream(spark: SparkSession, out: str, bound_s: int = 5, watermark: str = "10 minutes") -> None:
    """Stage 2: stream-stream interval join of order headers and lines, state bounded by event-time watermarks."""
    o = _fact_stream(spark, out, "dwd_order_info").where(F.col("type") == "insert").select(
        "seq",
        F.col("data")["id"].try_cast("long").alias("order_id"),
        F.col("data")["user_id"].try_cast("long").alias("user_id"),
        F.col("data")["province_id"].try_cast("long").alias("province_id"),
        _t("create_time").alias("create_time"),
    ).withWatermark("create_time", watermark).dropDuplicatesWithinWatermark(["seq"])
    line = _fact_stream(spark, out, "dwd_order_detail").where(F.col("type") == "insert").select(
        F.col("seq").alias("line_seq"),
        F.col("data")["id"].try_cast("long").alias("detail_id"),
        F.col("data")["order_id"].try_cast("long").alias("line_order_id"),
        F.col("data")["sku_id"].try_cast("long").alias("sku_id"),
        F.col("data")["split_total_amount"].try_cast(MONEY).alias("split_total_amount"),
        _t("create_time").alias("line_time"),
    ).withWatermark("line_time", watermark).dropDuplicatesWithinWatermark(["line_seq"])
    cond = (F.col("line_order_id") == F.col("order_id")) & F.col("line_time").between(
        F.col("create_time") - F.expr(f"INTERVAL {bound_s} SECONDS"), F.col("create_time") + F.expr(f"INTERVAL {bound_s} SECONDS")
    )
    wide = o.join(line, cond, "inner").select(
        "detail_id", "order_id", "user_id", "province_id", "sku_id", "split_total_amount", "create_time"
    )
    run_available_to_files(wide, f"{out}/order_wide", f"{out}/_ck_order_wide")


def payment_wide_stream(spark: SparkSession, out: str, before_s: int = 900, after_s: int = 5, watermark: str = "30 minutes") -> None:
    """Stage 3: payments joined to wide order lines created from ``before_s`` before to ``after_s`` after payment."""
    p = _fact_stream(spark, out, "dwd_payment_info").where(F.col("type") == "insert").select(
        "seq",
        F.col("data")["id"].try_cast("long").alias("payment_id"),
        F.col("data")["order_id"].try_cast("long").alias("p_order_id"),
        F.col("data")["user_id"].try_cast("long").alias("p_user_id"),
        F.col("data")["total_amount"].try_cast(MONEY).alias("total_amount"),
        F.col("data")["payment_type"].alias("payment_type"),
        _t("create_time").alias("payment_create_time"),
    ).withWatermark("payment_create_time", watermark).dropDuplicatesWithinWatermark(["seq"])
    w = spark.readStream.schema(
        "detail_id long, order_id long, user_id long, province_id long, sku_id long, split_total_amount decimal(18,2), create_time timestamp"
    ).parquet(f"{out}/order_wide").withWatermark("create_time", watermark)
    cond = (F.col("p_order_id") == F.col("order_id")) & F.col("create_time").between(
        F.col("payment_create_time") - F.expr(f"INTERVAL {before_s} SECONDS"),
        F.col("payment_create_time") + F.expr(f"INTERVAL {after_s} SECONDS"),
    )
    joined = p.join(w, cond, "inner").select(
        "payment_id", "order_id", "detail_id", F.col("p_user_id").alias("user_id"), "total_amount", "payment_type",
        "payment_create_time", F.col("create_time").alias("order_create_time"), "sku_id", "split_total_amount", "province_id",
    )
    run_available_to_files(joined, f"{out}/payment_wide", f"{out}/_ck_payment_wide")


def order_enrich_stream(spark: SparkSession, out: str) -> None:
    """Stage 2b: enrich new wide order lines with the dimension tables as they stand when each batch runs."""
    from eventide.plans.warehouse import enrich_wide

    wide = spark.readStream.schema(
        "detail_id long, order_id long, user_id long, province_id long, sku_id long, split_total_amount decimal(18,2), create_time timestamp"
    ).parquet(f"{out}/order_wide")

    def process(batch: DataFrame, batch_id: int) -> None:
        dims = dimension_tables(spark, out).cache()

        def dimension(table: str) -> DataFrame:
            return dims.where(F.col("sink_table") == f"dim_{table}").select(F.col("pk").try_cast("long").alias("dim_id"), "row")

        write_batch(enrich_wide(batch, dimension), f"{out}/order_enriched", batch_id)
        dims.unpersist()

    run_available(wide, process, f"{out}/_ck_order_enrich")


def warehouse_stream(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the linked stages (route, order wide, enrichment, payment wide) over what is available; return payment wide rows."""
    route_stream(spark, base, out, max_files)
    order_wide_stream(spark, out)
    order_enrich_stream(spark, out)
    payment_wide_stream(spark, out)
    return spark.read.parquet(f"{out}/payment_wide")


def dimension_tables(spark: SparkSession, out: str) -> DataFrame:
    """Current dimension rows from the stored cells: per column the latest supplied value."""
    cells = read_batches(spark, f"{out}/dim_cells", "sink_table string, pk string, seq long, column string, value string")
    latest = cells.groupBy("sink_table", "pk", "column").agg(F.max_by("value", "seq").alias("value"))
    return latest.groupBy("sink_table", "pk").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("row"))


# --- ad counters --------------------------------------------------------------


def ad_daily_counts_stream(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running clicks per day, province, city and ad: each batch stores its own counts, keyed by batch id.

    The total is the sum over stored batches, so a batch replayed after a
    restart replaces its own counts instead of adding them twice.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        d = batch.withColumn("day", F.to_date(F.timestamp_seconds("ts")))
        write_batch(d.groupBy("day", "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks")), f"{out}/counts", batch_id)

    run_available(stream_table(spark, base, "ad_click_log", max_files), process, f"{out}/_ck")
    counts = read_batches(spark, f"{out}/counts", "day date, province string, city string, ad_id long, clicks long")
    return counts.groupBy("day", "province", "city", "ad_id").agg(F.sum("clicks").cast("long").alias("clicks"))


def ad_blacklist_stream(spark: SparkSession, base: str, out: str, threshold: int = 30, max_files: int | None = None) -> DataFrame:
    """Blacklist users as clicks stream in; the blacklist survives restarts and filters later clicks.

    Each batch drops clicks of users blocked by earlier batches, numbers the
    remaining clicks per user, ad and day on top of the counts stored by
    earlier batches, and stores the users whose count reaches ``threshold``
    together with its own counts, both keyed by batch id.
    """
    keys = ["user_id", "ad_id", "day"]

    def process(batch: DataFrame, batch_id: int) -> None:
        blocked = read_batches(spark, f"{out}/blacklist", "user_id long", before=batch_id).select("user_id").distinct()
        clicks = batch.join(blocked, "user_id", "left_anti")
        clicks = clicks.withColumn("event_time", F.timestamp_seconds("ts")).withColumn("day", F.to_date("event_time"))
        prior = read_batches(spark, f"{out}/counts", "user_id long, ad_id long, day date, clicks long", before=batch_id)
        prior = prior.groupBy(*keys).agg(F.sum("clicks").alias("_prior"))
        numbered = keyed_running(clicks, keys, ["ts", "pos_file", "pos_row"], F.lit(1), "_k", "count", F.floor(F.col("ts") / 60))
        numbered = numbered.join(prior, keys, "left").withColumn("click_no", F.col("_k") + F.coalesce("_prior", F.lit(0)))
        reached = numbered.where(F.col("click_no") == threshold)
        first = reached.groupBy("user_id").agg(F.min(F.struct("event_time", "ad_id", "day")).alias("b"))
        write_batch(
            first.select("user_id", F.col("b.event_time").alias("blocked_at"), F.col("b.ad_id").alias("ad_id"), F.col("b.day").alias("day")),
            f"{out}/blacklist", batch_id,
        )
        write_batch(clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks")), f"{out}/counts", batch_id)

    run_available(stream_table(spark, base, "ad_click_log", max_files, position=True), process, f"{out}/_ck")
    return read_batches(spark, f"{out}/blacklist", "user_id long, blocked_at timestamp, ad_id long, day date").drop("batch")


# --- order payment status with event-time timers --------------------------------

ORDER_STATUS_OUTPUT = "order_id long, status string, create_ts timestamp, pay_ts timestamp, deadline timestamp, version long"
_ORDER_STATUS_STATE = "create_s long, pay_s long, version long, emitted string"


def _order_status_timer(deadline_s: int, orphan_wait_s: int, grace_s: int, correction_s: int = 86_400):
    import pandas as pd

    def to_ts(seconds):
        return None if seconds is None else pd.Timestamp(int(seconds), unit="s")

    def emit(order_id, status, c, p, version):
        deadline = None if c is None else to_ts(c + deadline_s)
        return pd.DataFrame(
            [(order_id, status, to_ts(c), to_ts(p), deadline, version)],
            columns=["order_id", "status", "create_ts", "pay_ts", "deadline", "version"],
        )

    def fn(key, batches, state):
        order_id = int(key[0])
        c = p = None
        version, emitted = 0, None
        if state.exists:
            c, p, version, emitted = state.get
        if state.hasTimedOut:
            status = "timeout" if c is not None and p is None else ("no_create" if c is None and p is not None else emitted)
            if status == emitted:
                state.remove()
                return
            # The order stays known for a while, so that a late payment or creation still corrects it.
            state.update((c, p, version + 1, status))
            state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + correction_s * 1000)
            yield emit(order_id, status, c, p, version + 1)
            return
        for pdf in batches:
            for kind, ts in zip(pdf["event_type"].tolist(), pdf["ts"].tolist()):
                if kind == "create":
                    c = ts if c is None else min(c, ts)
                elif kind == "pay":
                    p = ts if p is None else min(p, ts)
        status = None
        if c is not None and p is not None:
            status = "paid" if p < c + deadline_s else "paid_late"
            wake = max(c + deadline_s, p) + grace_s
        elif c is not None:
            wake = c + deadline_s
        else:
            wake = p + orphan_wait_s
        if status is not None and status != emitted:
            version += 1
            emitted = status
            yield emit(order_id, status, c, p, version)
        state.update((c, p, version, emitted))
        state.setTimeoutTimestamp(max(int(wake) * 1000, state.getCurrentWatermarkMs() + 1))

    return fn


def order_status_stream(
    spark: SparkSession,
    base: str,
    out: str,
    deadline_s: int = 900,
    delay: str = "2 minutes",
    orphan_wait_s: int = 900,
    max_files: int | None = None,
) -> DataFrame:
    """Order payment status from the order log as a stream, with per-order event-time timers.

    A create arms a timer at its deadline; a pay before the watermark passes it
    settles the order as ``paid`` or ``paid_late``; an expired timer emits
    ``timeout``; a pay whose create never arrives within ``orphan_wait_s`` is
    ``no_create``.  Rows are versioned per order, so the final status is the
    latest version (a late correction supersedes an earlier row).
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    src = stream_table(spark, base, "order_log", max_files).where(F.col("event_type").isin("create", "pay"))
    src = src.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    src = src.dropDuplicatesWithinWatermark(["order_id", "event_type", "tx_id", "ts"])
    statuses = src.groupBy("order_id").applyInPandasWithState(
        _order_status_timer(deadline_s, orphan_wait_s, 60),
        ORDER_STATUS_OUTPUT,
        _ORDER_STATUS_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    run_available_to_files(statuses, f"{out}/status", f"{out}/_ck")
    rows = spark.read.schema(ORDER_STATUS_OUTPUT).parquet(f"{out}/status")
    latest = rows.groupBy("order_id").agg(F.max_by(F.struct("status", "create_ts", "pay_ts", "deadline"), "version").alias("s"))
    return latest.select("order_id", "s.*")


# --- running frames and revised top-n across micro-batches --------------------


def _number_across_batches(batch: DataFrame, batch_id: int, keys: list[str], order: list[str], block, out: str) -> DataFrame:
    """Rows of ``batch`` with ``position``: their running number per key over all batches so far."""
    spark = batch.sparkSession
    key_schema = ", ".join(f"{k} {t}" for k, t in batch.select(*keys).dtypes)
    prior = read_batches(spark, f"{out}/key_counts", f"{key_schema}, rows long", before=batch_id)
    prior = prior.groupBy(*keys).agg(F.sum("rows").alias("_prior"))
    numbered = keyed_running(batch, keys, order, F.lit(1), "_k", "count", block)
    numbered = numbered.join(prior, keys, "left").withColumn("position", F.col("_k") + F.coalesce("_prior", F.lit(0)))
    write_batch(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), f"{out}/key_counts", batch_id)
    return numbered.drop("_k", "_prior")


def failure_changelog_stream(spark: SparkSession, base: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running failure count per user as a changelog of retract (``-``) and add (``+``) rows, across micro-batches.

    Each failure's number continues from the counts stored by earlier batches
    (an OVER frame ending at the current row, kept across batches).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        fails = batch.where(F.col("state") == "fail").select("user_id", "pos_file", "pos_row")
        block = F.struct(F.col("pos_file"), F.floor(F.col("pos_row") / (1 << 20)))
        numbered = _number_across_batches(fails, batch_id, ["user_id"], ["pos_file", "pos_row"], block, out)
        rows = F.array(
            F.struct(F.lit("-").alias("op"), (F.col("position") - 1).alias("fails")),
            F.struct(F.lit("+").alias("op"), F.col("position").alias("fails")),
        )
        log = numbered.select("user_id", F.col("position").cast("long").alias("position"), F.explode(rows).alias("r"))
        log = log.where((F.col("r.op") == "+") | (F.col("position") > 1)).select(
            "user_id", "position", F.col("r.op").alias("op"), F.col("r.fails").cast("long").alias("fails")
        )
        write_batch(log, f"{out}/changelog", batch_id)

    run_available(stream_table(spark, base, "login_log", max_files, position=True), process, f"{out}/_ck")
    return read_batches(spark, f"{out}/changelog", "user_id long, position long, op string, fails long").drop("batch")


def top_items_per_category_stream(spark: SparkSession, base: str, out: str, n: int = 3, max_files: int | None = None) -> DataFrame:
    """Continuously revised top ``n`` viewed items per category.

    Each batch adds its view counts to the stored totals (kept per batch id, so
    replays add nothing twice), re-ranks only the categories it touched and
    stores their new top ``n`` as a revision; the current answer is each
    category's latest revision.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        views = batch.where((F.col("behavior") == "pv") & F.col("category_id").isNotNull())
        counts = views.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
        write_batch(counts, f"{out}/counts", batch_id)
        touched = counts.select("category_id").distinct()
        totals = read_batches(spark, f"{out}/counts", "category_id int, item_id long, views long").where(F.col("batch") <= batch_id)
        totals = totals.join(touched, "category_id", "left_semi").groupBy("category_id", "item_id").agg(
            F.sum("views").cast("long").alias("views")
        )
        ranked = top_n(totals, ["category_id"], [F.col("views").desc(), F.col("item_id").asc()], n)
        write_batch(ranked.select("category_id", "rank", "item_id", "views"), f"{out}/revisions", batch_id)

    run_available(stream_table(spark, base, "user_behavior", max_files), process, f"{out}/_ck")
    revisions = read_batches(spark, f"{out}/revisions", "category_id int, rank int, item_id long, views long")
    latest = revisions.groupBy("category_id").agg(F.max("batch").alias("batch"))
    return revisions.join(latest, ["category_id", "batch"]).drop("batch")


# --- arrival rate -----------------------------------------------------------------


def arrival_rate_stream(spark: SparkSession, base: str, out: str, window_s: int = 15, max_files: int | None = None) -> DataFrame:
    """Behaviour rows received in each window of arrival time, and how many a second that is.

    Rows are stamped with their micro-batch's time, which Spark logs before the
    batch runs.  A batch that is repeated after a crash therefore has the same
    stamp, and its counts replace those it had stored.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy(tumbling_start("arrived", window_s).alias("window_start"))
        write_batch(windows.agg(F.count(F.lit(1)).alias("rows")).coalesce(1), f"{out}/arrivals", batch_id)

    arrivals = stream_table(spark, base, "user_behavior", max_files).select(F.current_timestamp().alias("arrived"))
    run_available(arrivals, process, f"{out}/_ck")
    counts = read_batches(spark, f"{out}/arrivals", "window_start timestamp, rows long").groupBy("window_start").agg(F.sum("rows").alias("rows"))
    end = F.timestamp_seconds(F.unix_seconds("window_start") + window_s)
    return counts.select("window_start", end.alias("window_end"), "rows", (F.col("rows") / window_s).alias("rows_per_second"))
