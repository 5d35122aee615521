"""Hand-made cases for the time-chunked operators, at their boundaries."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import spark_pandas
from tidewater.operators.chunks import frame_window, with_context_chunks
from tidewater.operators.joins import asof_join, interval_join
from tidewater.operators.sessions import assign_sessions
from tidewater.operators.windows import assign_windows, hop, hop_mergeable

T0 = dt.datetime(2025, 11, 1, 23, 50, tzinfo=dt.timezone.utc)


def ts(minutes=0, seconds=0, micros=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def test_sessions_gap_boundary_and_chunk_merge(spark):
    # gap of exactly 30 min stays; 30 min + 1 us splits; a session crossing
    # the 6-hour chunk boundary (00:00 UTC) stays one session
    rows = [("u", ts(0)), ("u", ts(30)), ("u", ts(60, micros=1)), ("u", ts(70)), ("u", ts(95)),
            ("v", ts(5)), (None, ts(1)), (None, ts(2))]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    out = assign_sessions(df, ["k"], "t", "30 minutes", chunk="6 hours")
    got = spark_pandas(out.groupBy("k", "session_start").agg(F.count("*").alias("n")))
    got = {(r.k, r.session_start.replace(tzinfo=None) if hasattr(r.session_start, "replace") else r.session_start): r.n
           for r in got.itertuples()}
    assert sorted(got.values()) == [1, 2, 2, 3]
    assert len(got) == 4


def test_sessions_many_chunks(spark):
    # one key active every 20 minutes for 3 days: a single session over ~12 chunks
    rows = [("bot", T0 + dt.timedelta(minutes=20 * i)) for i in range(216)]
    out = assign_sessions(spark.createDataFrame(rows, "k string, t timestamp"), ["k"], "t", "30 minutes")
    assert out.select("session_start").distinct().count() == 1


def test_context_chunks_match_brute_force(spark):
    rows = [("a", ts(seconds=s)) for s in (0, 60, 120, 121, 3590, 3600, 3719, 3720, 3721, 7300)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    c = with_context_chunks(df, "t", "1 hour", lookback="2 minutes", lookahead="2 minutes")
    got = sorted(r.n for r in c.withColumn("n", F.count("*").over(frame_window(["k"], "2 minutes", "2 minutes")))
                 .where("_own").select("n").collect())
    times = [r[1] for r in rows]
    want = sorted(sum(1 for u in times if abs((u - t).total_seconds()) <= 120) for t in times)
    assert got == want


def test_interval_join_bounds_inclusive(spark):
    left = spark.createDataFrame([("o1", ts(0))], "k string, lt timestamp")
    right = spark.createDataFrame([("o1", ts(-5)), ("o1", ts(5)), ("o1", ts(5, micros=1)), ("o2", ts(0)),
                                   (None, ts(0))], "k string, rt timestamp")
    out = interval_join(left, right, ["k"], "lt", "rt", "-5 minutes", "5 minutes", chunk="1 minute")
    assert out.count() == 2


def test_asof_join_ties_and_carry(spark):
    facts = spark.createDataFrame([("u", ts(0)), ("u", ts(60 * 24 * 3)), ("w", ts(0)), (None, ts(0))],
                                  "k string, t timestamp")
    versions = spark.createDataFrame([("u", ts(0), 1, "A"), ("u", ts(0), 2, "B"), ("u", ts(-1), 0, "Z"),
                                      ("w", ts(1), 0, "late")], "k string, vt timestamp, o long, r string")
    out = asof_join(facts, versions, ["k"], "t", "vt", ["r"], tiebreak="o", chunk="1 day")
    got = {(r.k, r.t.day if r.t else None): (r._asof.r if r._asof else None) for r in out.collect()}
    assert got[("u", 1)] == "B"      # same instant: version counts, greater tiebreak wins
    assert got[("u", 4)] == "B"      # carried from three chunks earlier
    assert got[("w", 1)] is None     # only a later version exists
    assert got[(None, 1)] is None


def test_assign_windows_inclusive_end(spark):
    df = spark.createDataFrame([(ts(10),)], "t timestamp")   # 00:00 exactly
    half_open = assign_windows(df, "t", "30 minutes", "5 minutes").count()
    inclusive = assign_windows(df, "t", "30 minutes", "5 minutes", inclusive_end=True).count()
    assert (half_open, inclusive) == (6, 7)


def test_hop_mergeable_equals_hop(spark):
    rows = [("a", ts(seconds=37 * i), i % 7) for i in range(200)] + [(None, ts(3), 5)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    a = hop(df, "t", "5 minutes", "1 minute", ["k"], [F.sum("v").alias("s"), F.count("*").alias("n")])
    b = hop_mergeable(df, "t", "5 minutes", "1 minute", ["k"], [F.sum("v").alias("_s"), F.count("*").alias("_n")],
                      [F.sum("_s").alias("s"), F.sum("_n").alias("n")])
    cols = ["k", "window_start", "window_end", "s", "n"]
    pa = spark_pandas(a.select(*cols)).sort_values(cols[:2], na_position="first").reset_index(drop=True)
    pb = spark_pandas(b.select(*cols)).sort_values(cols[:2], na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(pa.astype(str), pb.astype(str))


def test_apply_cdc(spark):
    from tidewater.operators.changelog import apply_cdc
    cur = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    ch = spark.createDataFrame([("a", 10, "U", 1), ("a", 11, "U", 2), ("b", None, "D", 1), ("d", 4, "I", 1),
                                ("c", 30, "U", 1), ("c", None, "D", 2)], "k string, v int, op string, seq int")
    out = apply_cdc(cur, ch, ["k"], "op", [F.col("seq")]).drop("seq")
    assert sorted(tuple(r) for r in out.select("k", "v").collect()) == [("a", 11), ("d", 4)]
