"""Time chunking: spreading one key's timeline over many tasks.

A key that holds a large share of the rows (a bot account, a busy store)
would otherwise be processed by a single task. Rows are assigned to
fixed-length chunks of event time, and operators that need neighbours across
a chunk boundary receive read-only context copies of the rows near it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, micros
from tidewater.operators.sessions import null_safe_join


def with_context_chunks(df: DataFrame, ts: str, chunk: str, lookback: str = "0 s",
                        lookahead: str = "0 s") -> DataFrame:
    """Copy each row to every chunk whose rows may see it within a time frame.

    Adds ``_t`` (epoch microseconds), ``_c`` (chunk) and ``_own`` (true for
    the row's own chunk). A window partitioned by key and ``_c`` with a range
    frame of [-lookback, +lookahead] then sees every neighbour of its own
    rows; results are kept for ``_own`` rows only.
    """
    b, back, ahead = micros(chunk), micros(lookback), micros(lookahead)
    t = epoch_us(ts)
    lo = F.floor((t - F.lit(ahead)) / F.lit(b)).cast("long")
    hi = F.floor((t + F.lit(back)) / F.lit(b)).cast("long")
    return (df.withColumn("_t", t)
              .withColumn("_c", F.explode(F.sequence(lo, hi)))
              .withColumn("_own", F.col("_c") == F.floor(F.col("_t") / F.lit(b)).cast("long")))


def frame_window(keys: Sequence[str], lookback: str, lookahead: str = "0 s"):
    """Range frame over ``_t`` for use with ``with_context_chunks`` output."""
    return (Window.partitionBy(*keys, "_c").orderBy("_t")
            .rangeBetween(-micros(lookback), micros(lookahead)))


def with_neighbour(df: DataFrame, keys: Sequence[str], ts: str, value: Column, out: str, later: bool = False,
                   chunk: str = "1 day") -> DataFrame:
    """Add the last non-null ``value`` of a key's earlier rows, or the first of its later rows.

    A key has one row per time, and ``value`` grows with time: a timestamp or a struct that
    starts with one. Each chunk of a key's timeline is ordered on its own, and one row per
    chunk carries the value over from the chunks beside it.
    """
    best, order = (F.min, F.desc) if later else (F.max, F.asc)
    keys = list(keys)
    d = (df.withColumn("_c", F.floor(epoch_us(ts) / F.lit(micros(chunk))).cast("long")).withColumn("_v", value))
    passed = Window.partitionBy(*keys, "_c").orderBy(order(ts)).rowsBetween(Window.unboundedPreceding, -1)
    chunks_passed = Window.partitionBy(*keys).orderBy(order("_c")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (d.groupBy(*keys, "_c").agg(best("_v").alias("_m"))
               .withColumn("_carried", best("_m").over(chunks_passed)).drop("_m"))
    d = null_safe_join(d.withColumn("_near", best("_v").over(passed)), carried, [*keys, "_c"])
    return d.withColumn(out, F.coalesce("_near", "_carried")).drop("_c", "_v", "_near", "_carried")


def totals_before(moments: DataFrame, events: DataFrame, keys: Sequence[str], at: str, sums: Sequence[str] = (),
                  latest: Sequence[str] = (), chunk: str = "1 day") -> DataFrame:
    """Add to each moment what its key's events came to before it.

    ``at`` is a whole number of microseconds in both tables; an event at the same one doesn't count. Columns of
    ``events`` named in ``sums`` are added up (0 without events), of those in ``latest`` the greatest is taken.
    A null key has no events.

    Each chunk of a key's timeline is passed once, and one row per chunk carries the totals on to later ones, so
    the work grows with the rows, however many of them a key has. Differences of two moments' totals are the totals
    of the time between; sum whole numbers or decimals to keep these exact.
    """
    keys, totals = list(keys), {**dict.fromkeys(sums, F.sum), **dict.fromkeys(latest, F.max)}
    known = F.expr(" and ".join(f"`{k}` is not null" for k in keys))
    zero = {c: F.lit(0) for c in sums}
    line = (moments.where(known).withColumn("_asked", F.lit(True))
            .unionByName(events.where(known).select(*keys, at, *totals), allowMissingColumns=True)
            .withColumn("_c", F.floor(F.col(at) / F.lit(micros(chunk))).cast("long")))
    earlier = Window.partitionBy(*keys, "_c").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    chunks_before = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carried = (line.groupBy(*keys, "_c").agg(*[how(c).alias(c) for c, how in totals.items()])
               .select(*keys, "_c", *[how(c).over(chunks_before).alias(f"_carried_{c}") for c, how in totals.items()]))
    found = line.withColumns({c: how(c).over(earlier) for c, how in totals.items()}).where("_asked").join(carried, [*keys, "_c"])
    both = {c: F.coalesce(c, zero[c]) + F.coalesce(f"_carried_{c}", zero[c]) if c in zero else F.greatest(c, f"_carried_{c}")
            for c in totals}
    found = found.select(*moments.columns, *[both[c].alias(c) for c in totals])
    keyless = moments.where(~known).select("*", *[zero.get(c, F.lit(None)).cast(found.schema[c].dataType).alias(c) for c in totals])
    return found.unionByName(keyless)
