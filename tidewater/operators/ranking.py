"""Ranking, top-N, latest-row-per-key and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Used where rows sharing the key are exact redeliveries."""
    return df.dropDuplicates(list(keys))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Newest row per key by ``order`` (a list of columns compared left to right).

    Written as a grouped ``max_by`` over a struct, so partial aggregation runs
    before the shuffle and a hot key costs one row per map task.
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_row"))
    return out.select("_row.*")


def rank_within(df: DataFrame, partition: Sequence, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Dense 1..n numbering per partition (``row_number``), ties broken by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n(df: DataFrame, partition: Sequence, order: Sequence[Column], n: int,
          name: str = "rank") -> DataFrame:
    """Rows ranked 1..n per partition. Spark applies the limit before and
    after the shuffle (WindowGroupLimit), so at most n rows per group and map
    task cross the network."""
    return rank_within(df, partition, order, name).where(F.col(name) <= n)
