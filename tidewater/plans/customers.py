"""Customer 360: daily web, payment and ticket summaries aligned per customer.

Summaries are per customer and UTC day. The 360 row keeps each customer's
latest day; recency is measured in whole days to the reporting instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_day, whole_units_between
from tidewater.operators.ranking import keep_last
from tidewater.operators.windows import tumble
from tidewater.plans.tickets import customer_support_summary, decode_support_tickets
from tidewater.sources.tables import read_table

AS_OF = "2026-02-01 00:00:00+00:00"  # reporting instant of the bundled runners
NO_RECENCY = 9999


def _ts(as_of):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def customer_web_activity(clicks: DataFrame, as_of=AS_OF, horizon_days: int = 30) -> DataFrame:
    """Per customer and day over the trailing horizon: events, distinct sessions, active days."""
    start = _ts(as_of) - F.expr(f"INTERVAL {horizon_days} DAYS")
    c = clicks.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") > start))
    out = tumble(c, "event_timestamp", "1 day", [F.col("user_id").alias("customer_id")], [
        F.count("*").alias("page_views"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(utc_day("event_timestamp")).alias("active_days")])
    return out.select("customer_id", "window_start", "page_views", "sessions", "active_days")


def customer_transaction_summary(payments: DataFrame) -> DataFrame:
    """Per customer and day: payments, spend, mean and largest payment, categories, last purchase."""
    p = payments.where(F.col("user_id").isNotNull())
    out = tumble(p, "transaction_time", "1 day", [F.col("user_id").alias("customer_id")], [
        F.count("*").alias("transaction_count"), F.sum("amount").alias("total_spend"),
        F.avg(F.col("amount").cast("double")).alias("avg_transaction_value"),
        F.max("amount").alias("max_transaction"), F.count_distinct("product_category").alias("categories_purchased"),
        F.max("transaction_time").alias("last_transaction_date")])
    return out.select("customer_id", "window_start", "transaction_count", "total_spend", "avg_transaction_value",
                      "max_transaction", "categories_purchased", "last_transaction_date")


def customer_360(web: DataFrame, txn: DataFrame, support: DataFrame, as_of=AS_OF) -> DataFrame:
    """Scores and churn flag from the latest aligned day of each customer.

    The three summaries are aligned with a tagged union and one grouped
    aggregate (a three-way full outer join in a single shuffle).
    """
    keys = ["customer_id", "window_start"]
    w = web.select(*keys, "page_views", "sessions", "active_days")
    t = txn.select(*keys, "transaction_count", "total_spend", "avg_transaction_value", "categories_purchased",
                   "last_transaction_date")
    s = support.select(*keys, "total_tickets", "high_priority_tickets", "open_tickets", "last_ticket_date")
    u = w.unionByName(t, allowMissingColumns=True).unionByName(s, allowMissingColumns=True)
    cols = [c for c in u.columns if c not in keys]
    day = u.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])
    latest = keep_last(day.where(F.col("customer_id").isNotNull()), ["customer_id"], [F.col("window_start")])
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    as_of_ts = _ts(as_of)
    since = lambda c: F.coalesce(whole_units_between(F.col(c), as_of_ts, "d").cast("int"), F.lit(NO_RECENCY))
    views, sessions = z("page_views"), z("sessions")
    purchase_days = whole_units_between(F.col("last_transaction_date"), as_of_ts, "d")
    return latest.select(
        "customer_id", F.col("window_start").alias("day"), views.cast("bigint").alias("total_page_views"),
        sessions.cast("bigint").alias("total_sessions"), z("active_days").cast("bigint").alias("active_days"),
        z("transaction_count").cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("total_spend"), F.lit(0).cast("decimal(20,2)")).alias("total_lifetime_value"),
        F.coalesce(F.col("avg_transaction_value"), F.lit(0.0)).alias("avg_order_value"),
        z("categories_purchased").cast("bigint").alias("categories_purchased"),
        since("last_transaction_date").alias("days_since_last_purchase"),
        z("total_tickets").cast("bigint").alias("total_support_tickets"),
        z("high_priority_tickets").cast("bigint").alias("high_priority_tickets"),
        z("open_tickets").cast("bigint").alias("open_tickets"),
        since("last_ticket_date").alias("days_since_last_ticket"),
        F.least(F.lit(100.0), views / 10.0 + 2.0 * sessions).alias("engagement_score"),
        (0.4 * F.coalesce(F.col("total_spend").cast("double"), F.lit(0.0)) / 100.0
         + 0.3 * 2 * z("active_days") + 0.3 * (100 - 10 * z("open_tickets"))).cast("double").alias("customer_health_score"),
        F.coalesce((purchase_days > 90) & (views < 5), F.lit(False)).alias("churn_risk_flag"),
        F.current_timestamp().alias("last_updated"))


# Rule-based segments, tested in order; the first that holds names the segment.
SEGMENT_RULES = [
    ("AT_RISK", "churn_risk_flag"),
    ("CHAMPION", "customer_health_score >= 60 AND engagement_score >= 50 AND transaction_count >= 2"),
    ("HIGH_VALUE", "total_lifetime_value >= 500"),
    ("ENGAGED_BROWSER", "engagement_score >= 30 AND transaction_count = 0"),
    ("NEEDS_ATTENTION", "open_tickets > 0 OR high_priority_tickets > 0"),
    ("DORMANT", "days_since_last_purchase > 60 AND total_page_views = 0"),
]


def customer_segments(profiles: DataFrame, rules=SEGMENT_RULES, default: str = "STANDARD") -> DataFrame:
    """Segment per customer from the 360 profile by the first matching rule."""
    seg = None
    for name, cond in rules:
        c = F.coalesce(F.expr(cond), F.lit(False))
        seg = F.when(c, name) if seg is None else seg.when(c, name)
    return profiles.select("customer_id", "day", seg.otherwise(default).alias("segment"), "engagement_score",
                           "customer_health_score", "total_lifetime_value", "churn_risk_flag")


def _sources(spark, tables, as_of):
    web = customer_web_activity(read_table(spark, tables, "web_events"), as_of)
    txn = customer_transaction_summary(read_table(spark, tables, "payment_transactions"))
    sup = customer_support_summary(decode_support_tickets(read_table(spark, tables, "topic_records")))
    return web, txn, sup


def run_customer_web_activity(spark: SparkSession, tables: str) -> DataFrame:
    return customer_web_activity(read_table(spark, tables, "web_events"))


def run_customer_transaction_summary(spark: SparkSession, tables: str) -> DataFrame:
    return customer_transaction_summary(read_table(spark, tables, "payment_transactions"))


def run_customer_360(spark: SparkSession, tables: str) -> DataFrame:
    return customer_360(*_sources(spark, tables, AS_OF))


def run_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    return customer_segments(run_customer_360(spark, tables))


CUSTOMER_WEB_ACTIVITY_SQL = """
SELECT user_id AS customer_id, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start,
       count(*) AS page_views, count(DISTINCT session_id) AS sessions,
       count(DISTINCT epoch_us(event_timestamp) // 86400000000) AS active_days
FROM web_events WHERE user_id IS NOT NULL AND event_timestamp > TIMESTAMPTZ '2026-01-02 00:00:00+00' GROUP BY ALL
"""

CUSTOMER_TRANSACTION_SUMMARY_SQL = """
SELECT user_id AS customer_id, to_timestamp((epoch_us(transaction_time) // 86400000000) * 86400) AS window_start,
       count(*) AS transaction_count, sum(amount) AS total_spend, avg(amount::DOUBLE) AS avg_transaction_value,
       max(amount) AS max_transaction, count(DISTINCT product_category) AS categories_purchased,
       max(transaction_time) AS last_transaction_date
FROM payment_transactions WHERE user_id IS NOT NULL GROUP BY ALL
"""

def _customer_360_sql():
    from tidewater.plans.tickets import CUSTOMER_SUPPORT_SUMMARY_SQL
    return f"""
WITH w AS ({CUSTOMER_WEB_ACTIVITY_SQL}), t AS ({CUSTOMER_TRANSACTION_SUMMARY_SQL}), s AS ({CUSTOMER_SUPPORT_SUMMARY_SQL}),
k AS (SELECT customer_id, window_start FROM w UNION SELECT customer_id, window_start FROM t
      UNION SELECT customer_id, window_start FROM s),
j AS (SELECT k.customer_id, k.window_start AS day, w.page_views, w.sessions, w.active_days, t.transaction_count,
             t.total_spend, t.avg_transaction_value, t.categories_purchased, t.last_transaction_date,
             s.total_tickets, s.high_priority_tickets, s.open_tickets, s.last_ticket_date,
             row_number() OVER (PARTITION BY k.customer_id ORDER BY k.window_start DESC) AS rn
      FROM k LEFT JOIN w USING (customer_id, window_start) LEFT JOIN t USING (customer_id, window_start)
      LEFT JOIN s USING (customer_id, window_start) WHERE k.customer_id IS NOT NULL)
SELECT customer_id, day, coalesce(page_views, 0) AS total_page_views, coalesce(sessions, 0) AS total_sessions,
       coalesce(active_days, 0) AS active_days, coalesce(transaction_count, 0) AS transaction_count,
       coalesce(total_spend, 0) AS total_lifetime_value, coalesce(avg_transaction_value, 0) AS avg_order_value,
       coalesce(categories_purchased, 0) AS categories_purchased,
       coalesce(((1769904000000000 - epoch_us(last_transaction_date)) // 86400000000)::INT, 9999) AS days_since_last_purchase,
       coalesce(total_tickets, 0) AS total_support_tickets, coalesce(high_priority_tickets, 0) AS high_priority_tickets,
       coalesce(open_tickets, 0) AS open_tickets,
       coalesce(((1769904000000000 - epoch_us(last_ticket_date)) // 86400000000)::INT, 9999) AS days_since_last_ticket,
       least(100.0, coalesce(page_views, 0) / 10.0 + 2.0 * coalesce(sessions, 0)) AS engagement_score,
       0.4 * coalesce(total_spend::DOUBLE, 0) / 100.0 + 0.3 * 2 * coalesce(active_days, 0)
         + 0.3 * (100 - 10 * coalesce(open_tickets, 0)) AS customer_health_score,
       coalesce((1769904000000000 - epoch_us(last_transaction_date)) // 86400000000 > 90
                AND coalesce(page_views, 0) < 5, false) AS churn_risk_flag
FROM j WHERE rn = 1
"""


CUSTOMER_360_SQL = _customer_360_sql()
