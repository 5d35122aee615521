"""Trailing per-entity statistics over event-time horizons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.statistics import deviation_of_sums
from tidewater.functions.time import epoch_us, micros
from tidewater.operators.chunks import totals_before


def trailing_stats(df: DataFrame, row_id: str, keys: Sequence[str], ts: str, value: str, horizons: Mapping[str, str],
                   scale: int = 2, chunk: str = "1 day") -> DataFrame:
    """Per row: count of rows and mean and sample deviation of ``value`` over the
    entity's rows in (t - h, t] for each named horizon h (``cnt_<name>``,
    ``mean_<name>``, ``std_<name>``).

    A horizon's totals are those up to the row less those up to its start, so a
    busy entity takes time in proportion to its rows. ``value`` is a decimal of
    ``scale`` places and is summed in whole units of its last place: no digit is
    lost in the subtraction. ``row_id`` is unique.
    """
    unit = (F.col(value) * 10 ** scale).cast("decimal(19,0)")
    rows = df.select(row_id, *keys, epoch_us(ts).alias("_t"), unit.alias("_u"))
    events = rows.select(*keys, F.col("_t").alias("_at"), F.lit(1).cast("long").alias("_rows"),
                         F.col("_u").isNotNull().cast("long").alias("_n"), F.col("_u").cast("decimal(28,0)").alias("_s"),
                         (F.col("_u") * F.col("_u")).cast("decimal(28,0)").alias("_q"))
    # Moment 0 is the row's own, the others are the starts of its horizons; the totals include the moment itself.
    backs = F.array(*[F.lit(b).cast("long") for b in (0, *map(micros, horizons.values()))])
    moments = rows.select(row_id, *keys, "_t", F.posexplode(backs).alias("_m", "_back")) \
        .select(row_id, *keys, "_m", (F.col("_t") - F.col("_back") + 1).alias("_at"))
    sums = ["_rows", "_n", "_s", "_q"]
    found = totals_before(moments, events, keys, "_at", sums, chunk=chunk).groupBy(row_id).agg(*[
        F.max(F.when(F.col("_m") == m, F.struct(*sums))).alias(f"_{m}") for m in range(len(horizons) + 1)])
    out = []
    for m, name in enumerate(horizons, 1):
        rows_in, n, s, q = (F.col(f"_0.{c}") - F.col(f"_{m}.{c}") for c in sums)
        out += [rows_in.alias(f"cnt_{name}"), (s.cast("double") / F.nullif(n, F.lit(0)) / 10 ** scale).alias(f"mean_{name}"),
                (deviation_of_sums(n, s, q) / 10 ** scale).alias(f"std_{name}")]
    return df.join(found.select(row_id, *out), row_id)
