"""Ordered event patterns: a step immediately followed by another within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, micros
from tidewater.operators.chunks import with_context_chunks


def consecutive_pairs(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, first: Column,
                      second: Column, same: Sequence[str], within: str, carry: Sequence[str],
                      chunk: str = "6 hours") -> DataFrame:
    """Pairs (a, b) of consecutive rows per key where a meets ``first``, b meets
    ``second``, both share non-null ``same`` columns, and b is at most ``within``
    after a.

    ``second`` is written over columns prefixed ``next_``. The output has a's
    columns plus ``next_<c>`` for each column in ``carry``. Rows just after a
    time chunk are copied into it as context, so successors across the chunk
    edge are found without sorting a key's whole history in one task.
    """
    keys, carry = list(keys), list(carry)
    c = with_context_chunks(df, ts, chunk, lookahead=within)
    w = Window.partitionBy(*keys, "_c").orderBy("_t", tiebreak)
    nxt = sorted(set(carry) | set(same) | {ts})
    c = c.select("*", *[F.lead(x).over(w).alias(f"next_{x}") for x in nxt])
    cond = F.col("_own") & first & second & (epoch_us(f"next_{ts}") - F.col("_t") <= F.lit(micros(within)))
    for col in same:
        cond = cond & F.col(col).isNotNull() & (F.col(f"next_{col}") == F.col(col))
    return c.where(cond).drop("_t", "_c", "_own")
