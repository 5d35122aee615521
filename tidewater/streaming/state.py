"""Custom keyed state with event-time timers (``applyInPandasWithState``).

``close_sessions`` keeps one open browsing session per (session_id, user_id)
in state and emits its summary when the watermark passes the last event plus
the gap, which is when no later event can extend it. Events of one key that
arrive in the same micro-batch are folded in time order, and a gap larger
than the limit closes the open session on the spot.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.time import micros

EPOCH = pd.Timestamp(0, tz="UTC")
SESSION_STATE = ("start long, last long, events long, home int, product int, cart int, checkout int, "
                 "purchase int, pages string, carted string")
SESSION_OUTPUT = ("session_id string, user_id string, session_start timestamp, session_end timestamp, "
                  "total_events long, unique_pages_viewed long, visited_home int, visited_product int, "
                  "added_to_cart int, started_checkout int, completed_purchase int, products_in_cart long")


def _summary(key, s) -> dict:
    return {"session_id": key[0], "user_id": key[1],
            "session_start": pd.Timestamp(s["start"], unit="us", tz="UTC"),
            "session_end": pd.Timestamp(s["last"], unit="us", tz="UTC"),
            "total_events": s["events"], "unique_pages_viewed": len(json.loads(s["pages"])),
            "visited_home": s["home"], "visited_product": s["product"], "added_to_cart": s["cart"],
            "started_checkout": s["checkout"], "completed_purchase": s["purchase"],
            "products_in_cart": len(json.loads(s["carted"]))}


def _segments(rows: pd.DataFrame, gap_us: int, open_last: int | None) -> pd.Series:
    """Segment number per time-sorted row: a new segment after a gap over the limit.
    Segment 0 continues the open session when the first row is within the gap."""
    t = rows["t_us"].to_numpy()
    brk = np.zeros(len(t), dtype=np.int64)
    if len(t) > 1:
        brk[1:] = (np.diff(t) > gap_us).astype(np.int64)
    if open_last is not None and len(t) and t[0] - open_last > gap_us:
        brk[0] = 1
    return pd.Series(np.cumsum(brk), index=rows.index)


def _segment_state(seg: pd.DataFrame, prior: dict | None) -> dict:
    pages = set(seg["page_url"].dropna())
    carted = set(seg.loc[seg["event_type"] == "ADD_TO_CART", "product_id"].dropna())
    s = {"start": int(seg["t_us"].min()), "last": int(seg["t_us"].max()), "events": int(len(seg)),
         "home": int((seg["page_type"] == "HOME").any()), "product": int((seg["page_type"] == "PRODUCT").any()),
         "cart": int((seg["event_type"] == "ADD_TO_CART").any()),
         "checkout": int((seg["page_type"] == "CHECKOUT").any()),
         "purchase": int((seg["event_type"] == "PURCHASE").any())}
    if prior is not None:
        pages |= set(json.loads(prior["pages"]))
        carted |= set(json.loads(prior["carted"]))
        s = {"start": min(s["start"], prior["start"]), "last": max(s["last"], prior["last"]),
             "events": s["events"] + prior["events"],
             **{k: s[k] | prior[k] for k in ("home", "product", "cart", "checkout", "purchase")}}
    s["pages"], s["carted"] = json.dumps(sorted(pages)), json.dumps(sorted(carted))
    return s


def close_sessions(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Session summaries emitted once each session is closed by inactivity (append mode).

    ``clicks`` must carry a watermark on event_timestamp.
    """
    gap_us = micros(gap)
    names = [f.split()[0] for f in SESSION_STATE.split(", ")]

    def step(key, batches, state: GroupState):
        out = []
        if state.hasTimedOut:
            out.append(_summary(key, dict(zip(names, state.get))))
            state.remove()
        else:
            s = dict(zip(names, state.get)) if state.exists else None
            frames = list(batches)
            rows = pd.concat(frames) if frames else pd.DataFrame()
            if len(rows):
                t = pd.to_datetime(rows["event_timestamp"], utc=True)
                rows = rows.assign(t_us=(t - EPOCH) // pd.Timedelta(microseconds=1)).sort_values("t_us")
                seg = _segments(rows, gap_us, None if s is None else s["last"])
                if s is not None and seg.iloc[0] > 0:
                    out.append(_summary(key, s))
                    s = None
                groups = list(rows.groupby(seg, sort=True))
                for i, (_, part) in enumerate(groups):
                    merged = _segment_state(part, s if i == 0 else None)
                    if i < len(groups) - 1:
                        out.append(_summary(key, merged))
                    else:
                        s = merged
            if s is not None:
                state.update(tuple(s[n] for n in names))
                state.setTimeoutTimestamp(max((s["last"] + gap_us) // 1000, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out)

    cols = clicks.select("session_id", "user_id", "event_timestamp", "page_url", "page_type", "event_type",
                         "product_id")
    return cols.groupBy("session_id", "user_id").applyInPandasWithState(
        step, SESSION_OUTPUT, SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout)
