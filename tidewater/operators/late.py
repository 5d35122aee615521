"""Late-data audit: rows that arrive behind their stream partition's watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, from_us, micros
from tidewater.operators.sessions import null_safe_join


def late_rows(df: DataFrame, partition: Sequence[str], arrival: Sequence[str], event_ts: str,
              delay: str, chunk_by: str | None = None, chunk: str = "10 minutes") -> DataFrame:
    """Rows whose event time is behind the watermark when they arrive.

    Within each stream partition, rows are taken in ``arrival`` order; the
    watermark before a row is the greatest event time of all earlier rows
    minus ``delay``. Adds ``watermark`` and ``lateness_ms`` and keeps the late
    rows only. The running maximum is computed per (partition, chunk of the
    ``chunk_by`` time) and the maxima of earlier chunks are carried in from one
    row per chunk, so a busy partition is not sorted in one task.
    """
    partition, arrival = list(partition), list(arrival)
    b = micros(chunk)
    chunk_col = chunk_by or event_ts
    t = df.withColumn("_c", F.floor(epoch_us(chunk_col) / F.lit(b)).cast("long")) \
          .withColumn("_et", epoch_us(event_ts))
    w = Window.partitionBy(*partition, "_c").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in", F.max("_et").over(w))
    chunk_max = t.groupBy(*partition, "_c").agg(F.max("_et").alias("_m"))
    wc = Window.partitionBy(*partition).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("_carry", F.max("_m").over(wc)).select(*partition, "_c", "_carry")
    t = null_safe_join(t, carry, partition + ["_c"], "left")
    wm = F.greatest(F.col("_in"), F.col("_carry")) - F.lit(micros(delay))
    t = t.withColumn("_wm", wm).where(F.col("_wm").isNotNull() & (F.col("_et") < F.col("_wm")))
    return t.withColumn("watermark", from_us(F.col("_wm"))) \
        .withColumn("lateness_ms", F.floor((F.col("_wm") - F.col("_et")) / F.lit(1000)).cast("long")) \
        .drop("_c", "_et", "_in", "_carry", "_wm")
