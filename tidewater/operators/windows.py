"""Event-time windows: tumbling, sliding (hop) and re-windowing.

All windows are aligned to the Unix epoch in UTC and half-open, as Spark's
``window`` function defines them, so they agree between batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, from_us, micros, window_start_us


def _flatten(df: DataFrame, wcol: str = "_w") -> DataFrame:
    cols = [c for c in df.columns if c != wcol]
    return df.select(*cols, F.col(f"{wcol}.start").alias("window_start"),
                     F.col(f"{wcol}.end").alias("window_end"))


def tumble(df: DataFrame, ts: str, size: str, keys: Sequence, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and fixed window; adds window_start and window_end."""
    out = df.groupBy(*keys, F.window(ts, size).alias("_w")).agg(*aggs)
    return _flatten(out)


def hop(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence,
        aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and overlapping window (each row lands in size/slide windows).

    Use for aggregates that cannot be merged from parts (percentiles, sample
    deviations); ``hop_mergeable`` is cheaper for sums, counts and extremes.
    """
    out = df.groupBy(*keys, F.window(ts, size, slide).alias("_w")).agg(*aggs)
    return _flatten(out)


def hop_mergeable(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence,
                  partial: Sequence[Column], final: Sequence[Column], apart: Sequence[str] = ()) -> DataFrame:
    """Sliding windows computed from per-slide partial aggregates.

    Rows are first aggregated per key and slide-sized slot (``partial``), then
    each slot is copied to the size/slide windows holding it and the parts are
    combined (``final``). The copy happens after the first aggregation, so the
    fan-out applies to slots instead of raw rows. Values of the columns ``apart``
    are kept apart in the slots, so ``final`` can take percentiles of them.
    """
    slots = df.groupBy(*keys, *apart, window_start_us(ts, slide).alias("_slot")).agg(*partial)
    return merge_slots(slots.withColumn("_reach", F.lit(slots_in(size, slide))), size, slide, keys, final)


def slots_in(size: str, slide: str) -> int:
    """Number of slides in a window."""
    if micros(size) % micros(slide):
        raise ValueError("window size must be a multiple of the slide")
    return micros(size) // micros(slide)


def slot_newcomers(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Slots for ``merge_slots`` whose sums of ``name`` are the distinct non-null values per window.

    A value that was in an earlier slot counts only in the windows that don't hold that slot (``_reach`` of
    them), so each window counts it once and no window needs to know the values.
    """
    n = slots_in(size, slide)
    seen = df.where(F.col(value).isNotNull()).select(*keys, value, window_start_us(ts, slide).alias("_slot")).distinct()
    before = F.lag("_slot").over(Window.partitionBy(*keys, value).orderBy("_slot"))
    reach = F.least(F.lit(n), F.coalesce((F.col("_slot") - before) / micros(slide), F.lit(n))).cast("int")
    return seen.withColumn("_reach", reach).groupBy(*keys, "_slot", "_reach").agg(F.count("*").alias(name))


def merge_slots(slots: DataFrame, size: str, slide: str, keys: Sequence[str], final: Sequence[Column]) -> DataFrame:
    """Combine slots into the sliding windows that hold them: the newest ``_reach`` ones of each slot."""
    size_us = micros(size)
    fanned = slots.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_reach") - 1))) \
        .withColumn("_ws", F.col("_slot") - F.col("_k") * F.lit(micros(slide)).cast("long"))
    out = fanned.groupBy(*keys, "_ws").agg(*final)
    return (out.withColumn("window_start", from_us(F.col("_ws")))
               .withColumn("window_end", from_us(F.col("_ws") + F.lit(size_us)))
               .drop("_ws"))


def assign_windows(df: DataFrame, ts: str, size: str, slide: str | None = None,
                   inclusive_end: bool = False) -> DataFrame:
    """One row per (row, window holding it), with window_start and window_end.

    Turns an event-to-window range join into an equi-join on window_start.
    With ``inclusive_end`` a row exactly on a boundary also joins the window
    that ends there.
    """
    size_us = micros(size)
    slide_us = micros(slide) if slide else size_us
    t = epoch_us(ts)
    last = F.floor(t / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    lo = t - F.lit(size_us) if inclusive_end else t - F.lit(size_us) + F.lit(1)
    first = F.ceil(lo / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    starts = F.sequence(first, last, F.lit(slide_us))
    out = df.withColumn("_ws", F.explode(starts))
    return (out.withColumn("window_start", from_us(F.col("_ws")))
               .withColumn("window_end", from_us(F.col("_ws") + F.lit(size_us)))
               .drop("_ws"))
