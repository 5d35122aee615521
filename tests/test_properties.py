"""Chunked operators against brute-force versions on random small inputs."""

import datetime as dt
import statistics
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators.frames import trailing_stats
from tidewater.operators.joins import asof_join, interval_join
from tidewater.operators.sessions import assign_sessions

BASE = dt.datetime(2025, 11, 1, 23, 0, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
# offsets in seconds spanning several 1-hour chunks, with repeats and exact-gap steps
offsets = st.lists(st.sampled_from([0, 1, 599, 600, 601, 1800, 3599, 3600, 3601, 5400, 7199, 7200, 9000]) |
                   st.integers(0, 4 * 3600), min_size=1, max_size=30)
keys = st.sampled_from(["a", "b", None])


def at(s):
    return BASE + dt.timedelta(seconds=s)


def order(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def utc(x):
    """Collected timestamps are naive UTC; compare them as aware values."""
    return x.replace(tzinfo=dt.timezone.utc) if x is not None and x.tzinfo is None else x


def brute_sessions(rows, gap):
    out = {}
    for k in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == k)
        start = prev = ts[0]
        for t in ts:
            if (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, start), 0)
            out[(k, start)] += 1
            prev = t
    return out


@SETTINGS
@given(st.lists(st.tuples(keys, offsets.map(lambda o: o[0])), min_size=1, max_size=40))
def test_sessions_match_brute_force(spark, rows):
    data = [(k, at(o)) for k, o in rows]
    df = spark.createDataFrame(data, "k string, t timestamp")
    got = {}
    for r in assign_sessions(df, ["k"], "t", "10 minutes", chunk="1 hour").collect():
        got[(r.k, utc(r.session_start))] = got.get((r.k, utc(r.session_start)), 0) + 1
    assert got == brute_sessions(data, 600)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 4 * 3600)), max_size=15),
       st.lists(st.tuples(keys, st.integers(0, 4 * 3600)), max_size=15))
def test_interval_join_matches_brute_force(spark, left, right):
    l = spark.createDataFrame([(k, at(o)) for k, o in left], "k string, lt timestamp")
    r = spark.createDataFrame([(k, at(o)) for k, o in right], "k string, rt timestamp")
    got = order((x.k, utc(x.lt), utc(x.rt)) for x in interval_join(l, r, ["k"], "lt", "rt", "-10 minutes",
                                                                  "20 minutes", chunk="15 minutes").collect())
    want = order((a, at(x), at(y)) for a, x in left for b, y in right
                 if a is not None and a == b and -600 <= y - x <= 1200)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 3 * 86400)), min_size=1, max_size=12),
       st.lists(st.tuples(keys, st.integers(0, 3 * 86400), st.integers(0, 3)), max_size=12))
def test_asof_join_matches_brute_force(spark, facts, versions):
    f = spark.createDataFrame([(k, at(o)) for k, o in facts], "k string, t timestamp")
    v = spark.createDataFrame([(k, at(o), tb, f"{k}-{o}-{tb}") for k, o, tb in versions],
                              "k string, vt timestamp, tb int, val string")
    got = order((r.k, utc(r.t), r._asof.val if r._asof else None)
                for r in asof_join(f, v, ["k"], "t", "vt", ["val"], tiebreak="tb", chunk="1 day").collect())
    want = []
    for k, o in facts:
        cands = [(vo, tb, f"{vk}-{vo}-{tb}") for vk, vo, tb in versions if vk is not None and vk == k and vo <= o]
        want.append((k, at(o), max(cands)[2] if cands else None))
    assert got == order(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "w"]), st.integers(0, 3 * 86400), st.integers(1, 50)),
                min_size=1, max_size=25))
def test_trailing_statistics_match_brute_force(spark, rows):
    df = spark.createDataFrame([(i, k, at(o), Decimal(v) / 100) for i, (k, o, v) in enumerate(rows)],
                               "id int, k string, t timestamp, v decimal(10,2)")
    got = trailing_stats(df, "id", ["k"], "t", "v", {"h": "2 hours"}).collect()
    assert len(got) == len(rows)
    for r in got:
        k, o, _ = rows[r.id]
        seen = [v / 100 for k2, o2, v in rows if k2 == k and o - 7200 < o2 <= o]
        assert (r.cnt_h, r.mean_h) == (len(seen), pytest.approx(statistics.mean(seen)))
        assert r.std_h == (pytest.approx(statistics.stdev(seen), abs=1e-12) if len(seen) > 1 else None)
