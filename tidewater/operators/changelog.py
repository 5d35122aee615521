"""Changelogs: turning keyed update streams into current tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import keep_last


def changelog_to_table(log: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       deleted: Column) -> DataFrame:
    """Current row per key: the latest record by ``order``, dropped when it is a delete."""
    marked = log.withColumn("_deleted", deleted)
    return keep_last(marked, keys, order).where(~F.col("_deleted")).drop("_deleted")


def apply_cdc(current: DataFrame | None, changes: DataFrame, keys: Sequence[str], op: str,
              order: Sequence[Column], deletes: Sequence[str] = ("D", "DELETE", "d", "delete")) -> DataFrame:
    """Apply insert, update and delete change records to a keyed table.

    Per key the newest change by ``order`` wins; a delete removes the key.
    Keys without changes keep their current row. Returns the new table.
    """
    keys = list(keys)
    latest = keep_last(changes, keys, order)
    upserts = latest.where(~F.col(op).isin(*deletes)).drop(op)
    if current is None:
        return upserts
    touched = latest.select(*keys).withColumn("_hit", F.lit(True))
    kept = current.join(touched, keys, "left").where(F.col("_hit").isNull()).drop("_hit")
    return kept.unionByName(upserts.select(*current.columns))
