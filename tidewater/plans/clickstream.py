"""Clickstream analytics: sessions, funnel, cart abandonment, exits and patterns.

A browsing session is a run of rows with the same session_id and user_id
(a null user is a value of its own) whose consecutive events are at most
30 minutes apart. Stage flags only count exact upper-case values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day, whole_units_between, window_start_us
from tidewater.operators.sequence import consecutive_pairs
from tidewater.operators.ranking import dedupe, top_n
from tidewater.operators.sessions import assign_sessions
from tidewater.operators.windows import hop, merge_slots, slot_newcomers, slots_in, tumble
from tidewater.sources.tables import read_table

AS_OF = "2026-02-01 00:00:00+00:00"  # reporting instant of the bundled runners
SESSION_GAP = "30 minutes"
FUNNEL_RATES = ["overall_conversion_rate", "home_to_product_rate", "product_to_cart_rate",
                "cart_to_checkout_rate", "checkout_to_purchase_rate"]


def _flag(cond):
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


def session_summaries(clicks: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """One row per browsing session with funnel flags and cart contents."""
    s = assign_sessions(clicks, ["session_id", "user_id"], "event_timestamp", gap)
    pt, et = F.col("page_type"), F.col("event_type")
    return s.groupBy("session_id", "user_id", "session_start").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("total_events"),
        F.count_distinct("page_url").alias("unique_pages_viewed"),
        _flag(pt == "HOME").alias("visited_home"),
        _flag(pt == "PRODUCT").alias("visited_product"),
        _flag(et == "ADD_TO_CART").alias("added_to_cart"),
        _flag(pt == "CHECKOUT").alias("started_checkout"),
        _flag(et == "PURCHASE").alias("completed_purchase"),
        F.count_distinct(F.when(et == "ADD_TO_CART", F.col("product_id"))).alias("products_in_cart"))


def streaming_session_summaries(clicks: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``session_summaries`` for streams: Spark's session window keeps open
    sessions in state and emits each one (append mode) when the watermark
    passes its last event plus the gap. Distinct counts use sets, which
    streaming aggregation supports."""
    pt, et = F.col("page_type"), F.col("event_type")
    s = clicks.groupBy("session_id", "user_id", F.session_window("event_timestamp", gap).alias("_s")).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("total_events"),
        F.size(F.collect_set("page_url")).cast("bigint").alias("unique_pages_viewed"),
        _flag(pt == "HOME").alias("visited_home"),
        _flag(pt == "PRODUCT").alias("visited_product"),
        _flag(et == "ADD_TO_CART").alias("added_to_cart"),
        _flag(pt == "CHECKOUT").alias("started_checkout"),
        _flag(et == "PURCHASE").alias("completed_purchase"),
        F.size(F.collect_set(F.when(et == "ADD_TO_CART", F.col("product_id")))).cast("bigint").alias("products_in_cart"))
    return s.drop("_s")


def session_funnel(clicks: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    return session_funnel_rows(session_summaries(clicks, gap), gap)


def session_funnel_rows(s: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Funnel columns of session summaries."""
    return s.select("session_id", "user_id", "session_start", "session_end",
                    (F.col("session_end") + F.expr(f"INTERVAL {gap}")).alias("window_end"),
                    "total_events", "unique_pages_viewed", "visited_home", "visited_product", "added_to_cart",
                    "started_checkout", "completed_purchase")


def _rate(num, den):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def funnel_metrics(sessions: DataFrame, size: str = "1 hour") -> DataFrame:
    """Hourly funnel totals and conversion rates, bucketed by session start."""
    out = tumble(sessions, "session_start", size, [], [
        F.count_distinct("session_id").alias("total_sessions"),
        F.sum("visited_home").cast("bigint").alias("homepage_visits"),
        F.sum("visited_product").cast("bigint").alias("product_page_visits"),
        F.sum("added_to_cart").cast("bigint").alias("add_to_cart_events"),
        F.sum("started_checkout").cast("bigint").alias("checkout_started"),
        F.sum("completed_purchase").cast("bigint").alias("purchases_completed")])
    return out.select(
        "window_start", "window_end", "total_sessions", "homepage_visits", "product_page_visits",
        "add_to_cart_events", "checkout_started", "purchases_completed",
        _rate("product_page_visits", "total_sessions").alias("home_to_product_rate"),
        _rate("add_to_cart_events", "product_page_visits").alias("product_to_cart_rate"),
        _rate("checkout_started", "add_to_cart_events").alias("cart_to_checkout_rate"),
        _rate("purchases_completed", "checkout_started").alias("checkout_to_purchase_rate"),
        _rate("purchases_completed", "total_sessions").alias("overall_conversion_rate"))


def funnel_analytics(metrics: DataFrame) -> DataFrame:
    """The five funnel rates of each hour as metric rows."""
    long = metrics.unpivot(["window_start", "window_end"], FUNNEL_RATES, "metric_name", "metric_value")
    return long.select("metric_name", "metric_value", "window_start", "window_end")


def _ts(as_of):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def abandoned_carts(sessions: DataFrame, as_of=AS_OF) -> DataFrame:
    """Sessions with a cart add and no purchase, with whole minutes idle at as_of."""
    carts = sessions.where((F.col("added_to_cart") == 1) & (F.col("completed_purchase") == 0))
    return carts.withColumn("minutes_since_last_event", whole_units_between(F.col("session_end"), _ts(as_of), "m"))


def cart_abandonment(clicks: DataFrame, as_of=AS_OF, idle_minutes: int = 10) -> DataFrame:
    c = abandoned_carts(session_summaries(clicks), as_of)
    return c.where(F.col("minutes_since_last_event") > idle_minutes).select(
        "session_id", "user_id", "session_start", "session_end", "minutes_since_last_event", "products_in_cart")


def abandonment_alerts(carts: DataFrame, low: int = 11, high: int = 60) -> DataFrame:
    """One alert per abandoned cart idle between low and high minutes (inclusive)."""
    a = carts.where(F.col("minutes_since_last_event").between(low, high))
    alert_id = F.concat_ws("-", "session_id", F.coalesce("user_id", F.lit("")),
                           F.unix_micros("session_start").cast("string"))
    return a.select(alert_id.alias("alert_id"), "user_id", "session_id", "session_start", "products_in_cart",
                    F.col("minutes_since_last_event").alias("minutes_abandoned"),
                    F.current_timestamp().alias("alert_timestamp"))


def popular_browsed_products(clicks: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Per product page and sliding window: viewing sessions and users, cart adds and their rate."""
    p = clicks.where((F.col("page_type") == "PRODUCT") & F.col("product_id").isNotNull())
    counts = p.groupBy("product_id", window_start_us("event_timestamp", slide).alias("_slot")).agg(
        F.count_if(F.col("event_type") == "ADD_TO_CART").alias("add_to_cart_count"),
        F.count("*").alias("_rows")).withColumn("_reach", F.lit(slots_in(size, slide)))
    for value, name in (("session_id", "view_count"), ("user_id", "unique_viewers")):
        counts = counts.unionByName(slot_newcomers(p, "event_timestamp", size, slide, ["product_id"], value, name),
                                    allowMissingColumns=True)
    out = merge_slots(counts, size, slide, ["product_id"], [
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("view_count", "unique_viewers", "add_to_cart_count", "_rows")])
    return out.select("product_id", "window_start", "window_end", "view_count", "unique_viewers",
                      "add_to_cart_count", (F.col("add_to_cart_count") / F.col("_rows")).alias("cart_add_rate"))


def exit_page_analysis(clicks: DataFrame, size: str = "30 minutes") -> DataFrame:
    """Where sessions end: exits and mean session length per exit page, page type and window.

    A session's first time and exit row come out of one grouped aggregate.
    """
    last = F.max_by(F.struct("page_url", "page_type", "event_timestamp"), F.struct("event_timestamp", "event_id"))
    s = clicks.groupBy("session_id").agg(F.min("event_timestamp").alias("_first"), last.alias("_exit"))
    s = s.select(F.col("_exit.page_url").alias("exit_page"), F.col("_exit.page_type").alias("page_type"),
                 F.col("_exit.event_timestamp").alias("_exit_time"),
                 whole_units_between(F.col("_first"), F.col("_exit.event_timestamp"), "s").alias("_secs"))
    out = tumble(s, "_exit_time", size, ["exit_page", "page_type"], [
        F.count("*").alias("exit_count"), F.avg(F.col("_secs").cast("double")).alias("avg_session_duration_seconds")])
    return out.select("exit_page", "page_type", "window_start", "exit_count", "avg_session_duration_seconds")


def anomalous_users(clicks: DataFrame, size: str = "1 minute", threshold: int = 3) -> DataFrame:
    """Users clicking at least ``threshold`` times in one window."""
    c = clicks.where((F.col("event_type") == "CLICK") & F.col("user_id").isNotNull())
    out = tumble(c, "event_timestamp", size, [F.col("user_id").alias("username")], [F.count("*").alias("click_count")])
    return out.where(F.col("click_count") >= threshold).select("username", "window_start", "window_end", "click_count")


def events_per_user_session(clicks: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Events per user activity session, regardless of session ids."""
    u = clicks.where(F.col("user_id").isNotNull()).select("user_id", "event_timestamp")
    s = assign_sessions(u, ["user_id"], "event_timestamp", gap)
    out = s.groupBy("user_id", "session_start").agg(F.max("event_timestamp").alias("_last"), F.count("*").alias("event_count"))
    return out.select("user_id", "session_start", (F.col("_last") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                      "event_count")


def top_news_per_industry(clicks: DataFrame, accounts: DataFrame, size: str = "1 hour", n: int = 100) -> DataFrame:
    """The n most viewed article pages per viewer industry and hour, newline-joined in rank order."""
    views = clicks.where(F.col("page_flags").contains("ARTICLE")).select("user_id", "page_url", "event_timestamp")
    acc = accounts.where(F.col("industry").isNotNull()).select(F.col("customer_id").alias("user_id"), "industry")
    v = views.join(acc, "user_id")
    counts = tumble(v, "event_timestamp", size, ["industry", "page_url"], [F.count("*").alias("views")])
    ranked = top_n(counts, ["industry", "window_start"], [F.col("views").desc(), F.col("page_url").asc()], n)
    pages = F.transform(F.array_sort(F.collect_list(F.struct("rank", "page_url"))), lambda x: x["page_url"])
    return ranked.groupBy("industry", "window_start", "window_end").agg(
        F.array_join(pages, "\n").alias("top_articles"))


def view_then_cart(clicks: DataFrame, within: str = "10 minutes") -> DataFrame:
    """A product page view immediately followed, in its session, by adding that product to the cart."""
    e = dedupe(clicks, ["event_id"]).select("session_id", "event_id", "page_type", "event_type", "product_id",
                                            "event_timestamp")
    first = (F.col("page_type") == "PRODUCT") & (F.col("event_type") == "PAGE_VIEW")
    second = F.col("next_event_type") == "ADD_TO_CART"
    p = consecutive_pairs(e, ["session_id"], "event_timestamp", "event_id", first, second, ["product_id"], within,
                          ["event_id", "event_type", "product_id"])
    return p.select("session_id", F.col("event_id").alias("view_event_id"), F.col("next_event_id").alias("cart_event_id"),
                    "product_id", F.col("event_timestamp").alias("viewed_at"),
                    F.col("next_event_timestamp").alias("carted_at"),
                    whole_units_between(F.col("event_timestamp"), F.col("next_event_timestamp"), "s")
                    .alias("seconds_between"))


def drop_repeat_events(clicks: DataFrame) -> DataFrame:
    """Each event once, whatever the number of redeliveries."""
    return dedupe(clicks, ["event_id"])


def approx_daily_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors and sessions per UTC day (HyperLogLog++ sketches)."""
    return clicks.groupBy(utc_day("event_timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("visitors"),
        F.approx_count_distinct("session_id", rsd).alias("sessions"))


def _web(spark, tables):
    return read_table(spark, tables, "web_events")


def run_session_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return session_funnel(_web(spark, tables))


def run_funnel_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return funnel_metrics(session_funnel(_web(spark, tables)))


def run_funnel_analytics(spark: SparkSession, tables: str) -> DataFrame:
    return funnel_analytics(funnel_metrics(session_funnel(_web(spark, tables))))


def run_cart_abandonment(spark: SparkSession, tables: str) -> DataFrame:
    return cart_abandonment(_web(spark, tables))


def run_abandonment_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return abandonment_alerts(abandoned_carts(session_summaries(_web(spark, tables))))


def run_popular_browsed_products(spark: SparkSession, tables: str) -> DataFrame:
    return popular_browsed_products(_web(spark, tables))


def run_exit_page_analysis(spark: SparkSession, tables: str) -> DataFrame:
    return exit_page_analysis(_web(spark, tables))


def run_anomalous_users(spark: SparkSession, tables: str) -> DataFrame:
    return anomalous_users(_web(spark, tables))


def run_events_per_user_session(spark: SparkSession, tables: str) -> DataFrame:
    return events_per_user_session(_web(spark, tables))


def run_top_news_per_industry(spark: SparkSession, tables: str) -> DataFrame:
    return top_news_per_industry(_web(spark, tables), read_table(spark, tables, "customer_accounts"))


def run_view_then_cart(spark: SparkSession, tables: str) -> DataFrame:
    return view_then_cart(_web(spark, tables))


def run_drop_repeat_events(spark: SparkSession, tables: str) -> DataFrame:
    return drop_repeat_events(_web(spark, tables))


def run_approx_daily_visitors(spark: SparkSession, tables: str) -> DataFrame:
    return approx_daily_visitors(_web(spark, tables))


_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nw
           FROM web_events WINDOW w AS (PARTITION BY session_id, user_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY session_id, user_id ORDER BY event_timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT session_id, user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS total_events, count(DISTINCT page_url) AS unique_pages_viewed,
       max(CASE WHEN page_type = 'HOME' THEN 1 ELSE 0 END) AS visited_home,
       max(CASE WHEN page_type = 'PRODUCT' THEN 1 ELSE 0 END) AS visited_product,
       max(CASE WHEN event_type = 'ADD_TO_CART' THEN 1 ELSE 0 END) AS added_to_cart,
       max(CASE WHEN page_type = 'CHECKOUT' THEN 1 ELSE 0 END) AS started_checkout,
       max(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) AS completed_purchase,
       count(DISTINCT CASE WHEN event_type = 'ADD_TO_CART' THEN product_id END) AS products_in_cart
FROM s GROUP BY session_id, user_id, sid
"""

SESSION_FUNNEL_SQL = f"""
SELECT session_id, user_id, session_start, session_end, session_end + INTERVAL 30 MINUTE AS window_end,
       total_events, unique_pages_viewed, visited_home, visited_product, added_to_cart, started_checkout,
       completed_purchase
FROM ({_SESSIONS_SQL})
"""

FUNNEL_METRICS_SQL = f"""
WITH s AS ({_SESSIONS_SQL}),
h AS (SELECT epoch_us(session_start) // 3600000000 AS h, count(DISTINCT session_id) AS total_sessions,
             sum(visited_home) AS homepage_visits, sum(visited_product) AS product_page_visits,
             sum(added_to_cart) AS add_to_cart_events, sum(started_checkout) AS checkout_started,
             sum(completed_purchase) AS purchases_completed
      FROM s GROUP BY 1)
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end, total_sessions,
       homepage_visits, product_page_visits, add_to_cart_events, checkout_started, purchases_completed,
       product_page_visits / nullif(total_sessions, 0) AS home_to_product_rate,
       add_to_cart_events / nullif(product_page_visits, 0) AS product_to_cart_rate,
       checkout_started / nullif(add_to_cart_events, 0) AS cart_to_checkout_rate,
       purchases_completed / nullif(checkout_started, 0) AS checkout_to_purchase_rate,
       purchases_completed / nullif(total_sessions, 0) AS overall_conversion_rate
FROM h
"""

FUNNEL_ANALYTICS_SQL = f"""
SELECT metric_name, metric_value, window_start, window_end FROM ({FUNNEL_METRICS_SQL})
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (overall_conversion_rate, home_to_product_rate,
    product_to_cart_rate, cart_to_checkout_rate, checkout_to_purchase_rate))
"""

CART_ABANDONMENT_SQL = f"""
SELECT session_id, user_id, session_start, session_end,
       (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(session_end)) // 60000000 AS minutes_since_last_event,
       products_in_cart
FROM ({_SESSIONS_SQL}) WHERE added_to_cart = 1 AND completed_purchase = 0
  AND (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(session_end)) // 60000000 > 10
"""

ABANDONMENT_ALERTS_SQL = f"""
SELECT user_id, session_id, session_start, products_in_cart, minutes_since_last_event AS minutes_abandoned
FROM ({CART_ABANDONMENT_SQL}) WHERE minutes_since_last_event BETWEEN 11 AND 60
"""

POPULAR_BROWSED_PRODUCTS_SQL = """
WITH x AS (SELECT *, epoch_us(event_timestamp) // 900000000 - k AS q
           FROM web_events, range(0, 4) r(k) WHERE page_type = 'PRODUCT' AND product_id IS NOT NULL)
SELECT product_id, to_timestamp(q * 900) AS window_start, to_timestamp(q * 900 + 3600) AS window_end,
       count(DISTINCT session_id) AS view_count, count(DISTINCT user_id) AS unique_viewers,
       count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS add_to_cart_count,
       count(*) FILTER (WHERE event_type = 'ADD_TO_CART') / count(*) AS cart_add_rate
FROM x GROUP BY ALL
"""

EXIT_PAGE_ANALYSIS_SQL = """
WITH s AS (SELECT session_id, min(event_timestamp) AS f,
                  arg_max_null(page_url, (epoch_us(event_timestamp), event_id)) AS exit_page,
                  arg_max_null(page_type, (epoch_us(event_timestamp), event_id)) AS page_type,
                  max(event_timestamp) AS x
           FROM web_events GROUP BY session_id)
SELECT exit_page, page_type, to_timestamp((epoch_us(x) // 1800000000) * 1800) AS window_start,
       count(*) AS exit_count, avg(((epoch_us(x) - epoch_us(f)) // 1000000)::DOUBLE) AS avg_session_duration_seconds
FROM s GROUP BY ALL
"""

ANOMALOUS_USERS_SQL = """
SELECT user_id AS username, to_timestamp((epoch_us(event_timestamp) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(event_timestamp) // 60000000) * 60 + 60) AS window_end, count(*) AS click_count
FROM web_events WHERE event_type = 'CLICK' AND user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""

EVENTS_PER_USER_SESSION_SQL = """
WITH g AS (SELECT user_id, event_timestamp, CASE WHEN lag(event_timestamp) OVER w IS NULL
                  OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nw
           FROM web_events WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY event_timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count
FROM s GROUP BY user_id, sid
"""

TOP_NEWS_PER_INDUSTRY_SQL = """
WITH v AS (SELECT c.industry, w.page_url, epoch_us(w.event_timestamp) // 3600000000 AS h
           FROM web_events w JOIN customer_accounts c ON w.user_id = c.customer_id
           WHERE w.page_flags LIKE '%ARTICLE%' AND c.industry IS NOT NULL),
n AS (SELECT industry, h, page_url, count(*) AS views FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY industry, h ORDER BY views DESC, page_url) AS rk FROM n)
SELECT industry, to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end,
       string_agg(page_url, chr(10) ORDER BY rk) AS top_articles
FROM r WHERE rk <= 100 GROUP BY ALL
"""

VIEW_THEN_CART_SQL = """
WITH e AS (SELECT DISTINCT session_id, event_id, page_type, event_type, product_id, event_timestamp FROM web_events),
n AS (SELECT *, lead(event_id) OVER w AS cart_event_id, lead(event_type) OVER w AS nt,
             lead(product_id) OVER w AS np, lead(event_timestamp) OVER w AS carted_at
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id))
SELECT session_id, event_id AS view_event_id, cart_event_id, product_id, event_timestamp AS viewed_at, carted_at,
       (epoch_us(carted_at) - epoch_us(event_timestamp)) // 1000000 AS seconds_between
FROM n WHERE page_type = 'PRODUCT' AND event_type = 'PAGE_VIEW' AND nt = 'ADD_TO_CART'
  AND product_id IS NOT NULL AND np = product_id AND epoch_us(carted_at) - epoch_us(event_timestamp) <= 600000000
"""

DROP_REPEAT_EVENTS_SQL = "SELECT DISTINCT * FROM web_events"
