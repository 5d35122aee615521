"""Keyed state with event-time timers, and the order alerts built on it.

``keyed_process`` runs any function that folds a key's new rows into its state and says when to be called again.
``late_orders`` uses it: an order that waits too long for its payment or shipment gives an alert when its time is
up, also if nothing more is heard of it. ``silent_devices`` does the same for devices that stop sending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidewater.functions.time import micros

# (key, new rows or None when a timer fires, state or None, watermark in ms)
#   -> (rows to emit, state to keep or None to forget the key, time in ms to be called at)
Processor = Callable[[tuple, "pd.DataFrame | None", "dict | None", int], tuple["list[dict] | pd.DataFrame", "dict | None", "int | None"]]


def keyed_process(stream: DataFrame, keys: Sequence[str], processor: Processor, output: str, state: str) -> DataFrame:
    """Rows that ``processor`` emits for the new rows and the timers of each key.

    ``stream`` needs a watermark; a timer fires once it has passed. State without a timer stays.
    ``output`` and ``state`` are the columns of emitted rows and of the state.
    """
    names, columns = StructType.fromDDL(state).names, StructType.fromDDL(output).names

    def step(key, batches, group: GroupState):
        rows = None if group.hasTimedOut else pd.concat(list(batches))
        before = dict(zip(names, group.get, strict=True)) if group.exists else None
        out, after, wake = processor(key, rows, before, group.getCurrentWatermarkMs())
        if after is None:
            if group.exists:
                group.remove()
        else:
            group.update(tuple(after[n] for n in names))
            if wake is not None:
                group.setTimeoutTimestamp(max(wake, group.getCurrentWatermarkMs() + 1))
        if len(out):
            yield pd.DataFrame(out, columns=columns)

    return stream.groupBy(*keys).applyInPandasWithState(step, output, state, "append", GroupStateTimeout.EventTimeTimeout)


STEPS = ("created", "paid", "shipped", "cancelled")
NEVER = np.iinfo(np.int64).max  # the time of a step that is not known


def packed(table: pd.DataFrame) -> bytes:
    """A table as Arrow bytes."""
    rows, sink = pa.Table.from_pandas(table, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def deadlines(limits: dict[str, int], keep: int) -> Processor:
    """Alerts once per order and limit, in microseconds after creation, when a step comes late or not at all.

    A key stands for many orders, whose state is one table: the earliest time of each step, and for each limit whether
    an alert may still be sent. An order is forgotten ``keep`` after its last step, when no copies of its events
    are expected any more.
    """
    def process(key, rows, state, watermark_ms):
        now, parts = watermark_ms * 1000, []
        if state is not None:
            parts.append(pa.ipc.open_stream(state["orders"]).read_all().to_pandas())
        if rows is not None:
            rows = rows[rows["order_id"].notna() & rows["step"].isin(STEPS) & rows["at_us"].notna()]
        if rows is not None and len(rows):
            times = rows["at_us"].astype("int64")
            parts.append(pd.DataFrame({"order_id": rows["order_id"], **{s: times.where(rows["step"] == s, NEVER) for s in STEPS},
                                       **{f"open_{step}": True for step in limits}}))
        if not parts:
            return [], None, None
        orders = pd.concat(parts).groupby("order_id", as_index=False, sort=False).min()
        created, known = orders["created"], orders[list(STEPS)]
        out, forget = [], known.where(known != NEVER, -NEVER).max(axis=1) + keep
        wake = forget.copy()
        for step, limit in limits.items():
            end = created.where(created != NEVER, 0) + limit
            watched = orders[f"open_{step}"] & (created != NEVER)
            late = watched & (end < now) & (orders[[step, "cancelled"]].min(axis=1) > end)
            out.append(pd.DataFrame({"order_id": orders["order_id"], "late": step, "created_us": created})[late])
            orders[f"open_{step}"] &= ~late
            wake = wake.where(~watched | (end < now), np.minimum(wake, end))
        stay = forget >= now
        if not stay.any():
            return pd.concat(out), None, None
        return pd.concat(out), {"orders": packed(orders[stay])}, int(wake[stay].min()) // 1000 + 1

    return process


def late_orders(orders: DataFrame, pay_within: str = "5 minutes", ship_within: str = "1 hour", keep: str = "2 days",
                groups: int = 1024) -> DataFrame:
    """One row per order and missed limit: ``order_id``, ``late`` (paid or shipped) and ``created_at``.

    ``orders`` needs a watermark on order_timestamp; alerts come when it passes a limit. Orders share their state
    and timers in ``groups`` by hash, so that Python is called per group and not per order. A batch writes
    the state of the groups that it touches; a stream keeps the number it began with.
    """
    limits = {"paid": micros(pay_within), "shipped": micros(ship_within)}
    # No filter here: Spark would apply it before the watermark sees the rows.
    steps = orders.select(F.pmod(F.xxhash64("order_id"), F.lit(groups)).alias("group"), "order_id",
                          F.lower("order_status").alias("step"), "order_timestamp", F.unix_micros("order_timestamp").alias("at_us"))
    found = keyed_process(steps, ["group"], deadlines(limits, micros(keep)), "order_id string, late string, created_us long", "orders binary")
    return found.select("order_id", "late", F.timestamp_micros("created_us").alias("created_at"))


def silences(limit: int) -> Processor:
    """A row when a device has been silent for more than ``limit`` microseconds, and another when it is back.

    Readings wait in the state until the watermark has passed them, so their order of arrival doesn't matter.
    """
    def process(key, rows, state, watermark_ms):
        if key[0] is None:
            return [], None, None
        last, told, waiting = (state["last"], state["told"], state["waiting"]) if state else (None, False, [])
        now, out = watermark_ms * 1000, []
        times = sorted({*waiting, *(() if rows is None else rows["at_us"].tolist())})
        for t in times:
            if t > now:
                break
            if last is not None and t - last > limit:
                out.append({"device_id": key[0], "silent_us": last, "back_us": t})
            if last is None or t > last:
                last, told = t, False
        waiting = [t for t in times if t > now]
        if last is not None and not told and now - last > limit:
            told = True
            out.append({"device_id": key[0], "silent_us": last, "back_us": None})
        wake = waiting[:1] + ([last + limit] if last is not None and not told else [])
        return out, {"last": last, "told": told, "waiting": waiting}, min(wake) // 1000 + 1 if wake else None

    return process


def silent_devices(readings: DataFrame, limit: str) -> DataFrame:
    """``device_id``, ``silent_from`` and ``back_at``: a row without the last when an outage is found, one with it at its end.

    ``readings`` needs a watermark on reading_timestamp.
    """
    seen = readings.select("device_id", "reading_timestamp", F.unix_micros("reading_timestamp").alias("at_us"))
    found = keyed_process(seen, ["device_id"], silences(micros(limit)), "device_id string, silent_us long, back_us long",
                          "last long, told boolean, waiting array<long>")
    return found.select("device_id", F.timestamp_micros("silent_us").alias("silent_from"), F.timestamp_micros("back_us").alias("back_at"))
