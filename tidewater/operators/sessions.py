"""Gap-based sessions that stay balanced when one key is very active.

Rows of a key form a session while consecutive rows are at most ``gap``
apart (a gap exactly equal to the limit stays in the session). The work runs
in three steps:

1. Within each (key, chunk of event time), sort and cut local sessions.
2. Reduce local sessions to (start, end) and merge neighbours across chunk
   boundaries per key. This step sees one row per local session, not per event.
3. Join the merged session start back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, from_us, micros


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on keys where null equals null, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def assign_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: str,
                    chunk: str = "6 hours", out: str = "session_start") -> DataFrame:
    """Add the start time of each row's session as column ``out``."""
    g, b = micros(gap), micros(chunk)
    keys = list(keys)
    d = df.withColumn("_t", epoch_us(ts)).withColumn("_b", F.floor(F.col("_t") / F.lit(b)).cast("long"))
    w = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev = F.lag("_t").over(w)
    d = d.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(g)), 1).otherwise(0))
    d = d.withColumn("_ls", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = d.groupBy(*keys, "_b", "_ls").agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"))
    wk = Window.partitionBy(*keys).orderBy("_s")
    prev_end = F.lag("_e").over(wk)
    local = local.withColumn("_gnew", prev_end.isNull() | (F.col("_s") - prev_end > F.lit(g)))
    local = local.withColumn(
        "_gs", F.last(F.when(F.col("_gnew"), F.col("_s")), ignorenulls=True)
        .over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    mapping = local.select(*keys, "_b", "_ls", "_gs")
    joined = null_safe_join(d, mapping, keys + ["_b", "_ls"])
    return joined.withColumn(out, from_us(F.col("_gs"))).drop("_t", "_b", "_new", "_ls", "_gs")
