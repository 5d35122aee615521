"""Which visits a purchase is credited to, at the edges of the period and among visits at one time."""

import datetime as dt

from tidewater.plans.campaigns import campaign_purchases, campaign_results
from tidewater.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 11, 1, 12, tzinfo=dt.timezone.utc)


def test_credits_follow_the_period_and_the_order_of_visits(spark):
    rows = [("v1", "u", "/?utm_campaign=old", 0), ("v2", "u", "/a?x=1&utm_campaign=Edge#top", 1), ("v4", "u", "/?utm_campaign=b&y=2", 20),
            ("v3", "u", "/?utm_campaign=a", 20), ("v5", "u", "/?utm_campaign=&utm_campaign=no", 21), ("v6", "w", "/?utm_campaign=w", 22),
            ("v4", "u", "/?utm_campaign=b&y=2", 20), ("p1", "u", "/pay", 31), ("p2", "u", "/pay?utm_campaign=own", 70), ("p3", None, "/pay", 31),
            ("p4", "u", "/pay", 69)]
    columns = SCHEMAS["web_events"].fieldNames()
    events = [dict(event_id=i, user_id=u, session_id="s", page_url=url, event_type="PURCHASE" if i[0] == "p" else "CLICK",
                   event_timestamp=NOON + dt.timedelta(days=day)) for i, u, url, day in rows]
    df = spark.createDataFrame([tuple(e.get(c) for c in columns) for e in events], SCHEMAS["web_events"])
    out = campaign_purchases(df)
    assert {r.event_id: (r.campaign, r.first_campaign, r.visits) for r in out.collect()} == {
        "p1": ("b", "Edge", 3), "p2": ("own", "own", 1), "p3": (None, None, 0), "p4": (None, None, 0)}
    assert {tuple(r) for r in campaign_results(out).collect()} == {("b", 1, 1, 0), ("own", 1, 1, 1), ("Edge", 0, 0, 1)}
