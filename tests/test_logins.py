import datetime as dt

import pytest
from eventide.sources.tables import read_table


def _timer_brute_force(rows, horizon=2, need=3):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r[2], r[3]))
        held, expiry = [], None
        for _, state, ts, _pos in rs:
            if state == "fail":
                if expiry is not None and ts >= expiry:
                    if len(held) >= need:
                        out.append((user, held[0], held[-1], len(held)))
                    held, expiry = [], None
                if expiry is None:
                    expiry = ts + horizon
                held.append(ts)
            else:
                held, expiry = [], None
        if expiry is not None and len(held) >= need:
            out.append((user, held[0], held[-1], len(held)))
    return sorted(out)


def test_keyed_lags_cross_blocks(spark):
    from pyspark.sql import functions as F

    from eventide.operators.sequences import keyed_lags

    # One key spread over many tiny blocks: lags must reach back across blocks.
    rows = [(1, t) for t in range(0, 40, 3)] + [(2, t) for t in range(5, 20, 7)]
    df = spark.createDataFrame(rows, "k long, t long")
    got = keyed_lags(df, ["k"], ["t"], ["t"], 3, F.floor(F.col("t") / 4))
    got = got.withColumn("nxt", F.lit(None))
    lead = keyed_lags(df, ["k"], ["t"], ["t"], 2, F.floor(F.col("t") / 4), lead=True, prefix="next")
    for r in got.collect():
        seq = sorted(t for k, t in rows if k == r.k)
        i = seq.index(r.t)
        for k in (1, 2, 3):
            assert getattr(r, f"prev{k}_t") == (seq[i - k] if i - k >= 0 else None)
    for r in lead.collect():
        seq = sorted(t for k, t in rows if k == r.k)
        i = seq.index(r.t)
        for k in (1, 2):
            assert getattr(r, f"next{k}_t") == (seq[i + k] if i + k < len(seq) else None)
