"""Time-aware joins: as-of (versioned lookup) and interval joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, micros
from tidewater.operators.sessions import null_safe_join


def asof_join(facts: DataFrame, versions: DataFrame, keys: Sequence[str], fact_ts: str,
              version_ts: str, value_cols: Sequence[str], tiebreak: str | None = None,
              chunk: str = "1 day", out: str = "_asof") -> DataFrame:
    """Attach to each fact the latest version of its key at or before its time.

    ``versions`` holds (keys, version_ts, tiebreak, value_cols). Among versions
    with the same time the greatest ``tiebreak`` wins. The chosen version is a
    struct column ``out`` with ``value_cols`` (null when the key had no version
    yet, or is null). Facts are never dropped.

    Facts and versions meet per (key, chunk of time): a fact first looks for a
    version earlier in its own chunk, else takes the last version of the
    nearest earlier chunk, found on one row per (key, chunk).
    """
    keys = list(keys)
    b = micros(chunk)
    vals = F.struct(*[F.col(c) for c in value_cols])
    order_tb = F.col(tiebreak) if tiebreak else F.lit(0)
    # a null key equals nothing, so versions without a full key can never be chosen
    keyed = versions
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    v = keyed.select(*keys, epoch_us(version_ts).alias("_t"), order_tb.alias("_tb"), vals.alias("_v"))
    v = v.withColumn("_c", F.floor(F.col("_t") / F.lit(b)).cast("long"))
    full = reduce(lambda a, k: a & F.col(k).isNotNull(), keys, F.lit(True))
    f = facts.where(full).withColumn("_t", epoch_us(fact_ts)).withColumn("_c", F.floor(F.col("_t") / F.lit(b)).cast("long"))
    fact_cols = list(facts.columns)
    # 1. Versions in the same chunk, at or before the fact (versions sort first
    #    on ties). Facts travel through the union with all their columns.
    u = f.withColumn("_kind", F.lit(1)).unionByName(
        v.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_c").orderBy("_t", "_kind", "_tb") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_chunk = u.withColumn("_in", F.last("_v", ignorenulls=True).over(w)) \
        .where(F.col("_kind") == 1).drop("_v", "_tb", "_kind")
    # 2. Last version of each earlier chunk, carried forward per key.
    chunk_last = v.groupBy(*keys, "_c").agg(
        F.max_by("_v", F.struct("_t", "_tb")).alias("_v"))
    fact_chunks = f.select(*keys, "_c").distinct()
    cu = fact_chunks.select(*keys, "_c", F.lit(0).alias("_kind"), F.lit(None).cast(v.schema["_v"].dataType).alias("_v")) \
        .unionByName(chunk_last.select(*keys, "_c", F.lit(1).alias("_kind"), "_v"))
    wk = Window.partitionBy(*keys).orderBy("_c", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = cu.withColumn("_carry", F.last("_v", ignorenulls=True).over(wk)) \
        .where(F.col("_kind") == 0).select(*keys, "_c", "_carry")
    res = null_safe_join(in_chunk, carry, keys + ["_c"], "left")
    # Facts without a full key, which may be many, match nothing and need no sorting.
    keyless = facts.where(~full).select(*fact_cols, F.lit(None).cast(v.schema["_v"].dataType).alias(out))
    return res.select(*fact_cols, F.coalesce("_in", "_carry").alias(out)).union(keyless)


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                  right_ts: str, lower: str, upper: str, chunk: str = "1 hour") -> DataFrame:
    """Inner join on keys where right_ts - left_ts lies in [lower, upper] (both included).

    ``lower`` may be negative ("-5 minutes"). Right rows sit in one time chunk
    each; left rows are copied to the chunks their interval touches, so the
    join is an equi-join on (keys, chunk) plus a range filter, and each pair
    is produced exactly once. Columns of both sides must not overlap apart
    from the keys.
    """
    lo_us, hi_us, b = _signed(lower), _signed(upper), micros(chunk)
    lt = epoch_us(left_ts)
    l2 = left.withColumn("_c", F.explode(F.sequence(
        F.floor((lt + F.lit(lo_us)) / F.lit(b)).cast("long"),
        F.floor((lt + F.lit(hi_us)) / F.lit(b)).cast("long"))))
    r2 = right.withColumn("_c", F.floor(epoch_us(right_ts) / F.lit(b)).cast("long"))
    diff = epoch_us(r2[right_ts]) - epoch_us(l2[left_ts])
    cond = [l2[k] == r2[k] for k in keys] + [l2["_c"] == r2["_c"], diff >= F.lit(lo_us), diff <= F.lit(hi_us)]
    joined = l2.join(r2, cond, "inner")
    return joined.select(*[l2[k] for k in keys],
                         *[l2[c] for c in left.columns if c not in keys],
                         *[r2[c] for c in right.columns if c not in keys])


def _signed(d: str) -> int:
    d = d.strip()
    return -micros(d[1:]) if d.startswith("-") else micros(d.lstrip("+"))
