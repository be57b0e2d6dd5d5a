"""Stateful processors for ``transformWithStateInPandas``: keyed state with event-time timers."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.sources.tables import stream_table
from eventide.streaming.common import rocksdb_state, run_available_to_files

# Processors run inside Python workers; ship this module's code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOGIN_ALERT_SCHEMA = "user_id long, first_fail_ts timestamp, last_fail_ts timestamp, fails long"


class LoginFailureTimer(StatefulProcessor):
    """Per user: a failure opens a timer of ``horizon_ms``, a success cancels it; at expiry, alert on ``min_fails`` held failures.

    State is a list of held failure times and the open timer's expiry; the
    timer is an event-time timer, so it fires when the watermark passes it.
    """

    def __init__(self, horizon_ms: int = 2000, min_fails: int = 3):
        self.horizon_ms = horizon_ms
        self.min_fails = min_fails

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "ts long")
        self.expiry = handle.getValueState("expiry", "at long")

    def _alert(self, key, held: list[int]) -> list[tuple]:
        if len(held) < self.min_fails:
            return []
        return [(key[0], pd.Timestamp(held[0], unit="s"), pd.Timestamp(held[-1], unit="s"), len(held))]

    def _frame(self, rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["user_id", "first_fail_ts", "last_fail_ts", "fails"])

    def _set_timer(self, expiry: int | None) -> None:
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        if expiry is None:
            self.expiry.clear()
            self.held.clear()
        else:
            self.expiry.update((expiry,))
            self.handle.registerTimer(expiry)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["ts", "pos_file", "pos_row"], kind="stable")
        held = [r[0] for r in self.held.get()] if self.held.exists() else []
        expiry = self.expiry.get()[0] if self.expiry.exists() else None
        out: list[tuple] = []
        for state, ts in zip(batch["state"].tolist(), batch["ts"].tolist()):
            if state == "fail":
                if expiry is not None and ts * 1000 >= expiry:
                    out += self._alert(key, held)
                    held, expiry = [], None
                if expiry is None:
                    expiry = ts * 1000 + self.horizon_ms
                held.append(int(ts))
            else:
                held, expiry = [], None
        self._set_timer(expiry)
        if expiry is not None:
            self.held.put([(t,) for t in held])
        yield self._frame(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = [r[0] for r in self.held.get()] if self.held.exists() else []
        self._set_timer(None)
        yield self._frame(self._alert(key, held))

    def close(self) -> None:
        pass


def login_failure_timer_stream(spark: SparkSession, base: str, out: str, delay: str = "2 minutes", max_files: int | None = None) -> DataFrame:
    """The timer-based login alert as a stream, with state and timers kept in the RocksDB state store."""
    src = stream_table(spark, base, "login_log", max_files, position=True)
    src = src.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    src = src.dropDuplicatesWithinWatermark(["user_id", "ip", "state", "ts"])
    alerts = src.select("user_id", "state", "ts", "pos_file", "pos_row", "event_time").groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=LoginFailureTimer(),
        outputStructType=LOGIN_ALERT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )
    # Processors with timers need the RocksDB state store.
    with rocksdb_state(spark):
        run_available_to_files(alerts, f"{out}/alerts", f"{out}/_ck")
    return spark.read.schema(LOGIN_ALERT_SCHEMA).parquet(f"{out}/alerts")
