"""Fraud detection over card and wallet payments.

Redelivered payments (same transaction_id) are exact copies and count once.
Velocity is the number of a user's payments in the 5-minute tumbling window
holding a payment; a duplicate is a payment repeated by the same user at the
same merchant for the same amount within two minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import window_start_us
from tidewater.operators.chunks import frame_window, with_context_chunks
from tidewater.operators.frames import trailing_stats
from tidewater.operators.ranking import dedupe
from tidewater.operators.windows import tumble
from tidewater.sources.tables import read_table

VELOCITY_WINDOW = "5 minutes"
DUPLICATE_WITHIN = "2 minutes"


def distinct_payments(payments: DataFrame) -> DataFrame:
    return dedupe(payments, ["transaction_id"])


def transaction_velocity(payments: DataFrame, size: str = VELOCITY_WINDOW) -> DataFrame:
    """Count and total of each user's payments per tumbling window."""
    p = distinct_payments(payments).where(F.col("user_id").isNotNull())
    out = tumble(p, "transaction_time", size, ["user_id"],
                 [F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount")])
    return out.select("user_id", "window_start", "window_end", "txn_count", "total_amount")


def fraud_velocity(payments: DataFrame, threshold: int = 10) -> DataFrame:
    """Users with more than ``threshold`` payments in one velocity window."""
    return transaction_velocity(payments).where(F.col("txn_count") > threshold)


DUP_KEYS = ["user_id", "merchant_id", "amount"]


def _with_duplicate_count(p: DataFrame, within: str, chunk: str = "1 hour") -> DataFrame:
    """Adds duplicate_count: payments with the same user, merchant and amount
    within +-``within`` (both ends included), the payment itself counted.
    Null in any of the three keys gives null."""
    c = with_context_chunks(p, "transaction_time", chunk, lookback=within, lookahead=within)
    w = frame_window(DUP_KEYS, within, within)
    c = c.withColumn("_n", F.count("*").over(w)).where("_own")
    keyed = F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull() & F.col("amount").isNotNull()
    return c.withColumn("duplicate_count", F.when(keyed, F.col("_n"))).drop("_t", "_c", "_own", "_n")


def duplicate_transactions(payments: DataFrame, within: str = DUPLICATE_WITHIN) -> DataFrame:
    """Payments that have at least one repeat within the time limit."""
    p = distinct_payments(payments).select("transaction_id", "user_id", "merchant_id", "amount", "transaction_time")
    p = p.where(F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    return _with_duplicate_count(p, within).where(F.col("duplicate_count") > 1)


def rolling_transaction_features(payments: DataFrame, horizons: dict | None = None,
                                 chunk: str = "1 day") -> DataFrame:
    """Per payment, the user's trailing count, mean and sample deviation of
    amounts over each horizon; the trailing set is (t - h, t]."""
    horizons = horizons or {"1h": "1 hour", "24h": "24 hours"}
    p = distinct_payments(payments).where(F.col("user_id").isNotNull()) \
        .select("transaction_id", "user_id", "transaction_time", "amount")
    out = trailing_stats(p, "transaction_id", ["user_id"], "transaction_time", "amount", horizons, chunk=chunk)
    feats = [f"{k}_{n}" for n in horizons for k in ("cnt", "mean", "std")]
    return out.select("transaction_id", "user_id", "transaction_time", *feats)


def score_payments(payments: DataFrame, accounts: DataFrame, size: str = VELOCITY_WINDOW,
                   within: str = DUPLICATE_WITHIN) -> DataFrame:
    """Distinct payments with velocity, duplicate count and account risk attached."""
    p = distinct_payments(payments).select("transaction_id", "user_id", "merchant_id", "amount", "transaction_time")
    # Velocity as a grouped count joined back: partial counts before the
    # shuffle, and a burst of one user is split by the skew-aware join.
    p = p.withColumn("_ws", window_start_us("transaction_time", size))
    counts = p.where(F.col("user_id").isNotNull()).groupBy("user_id", "_ws").agg(F.count("*").alias("velocity"))
    p = p.join(counts, ["user_id", "_ws"], "left").drop("_ws")
    p = _with_duplicate_count(p, within)
    risk = accounts.select(F.col("customer_id").alias("user_id"), F.col("risk_score"))
    return p.join(risk, "user_id", "left")


def classify_fraud(scored: DataFrame, velocity_limit: int = 10, critical_velocity: int = 20,
                   amount_limit: int = 10000, critical_amount: int = 50000,
                   risk_limit: int = 80) -> DataFrame:
    """First reason that holds, and a risk level; payments meeting no rule are dropped."""
    v, a = F.col("velocity"), F.col("amount")
    reason = (F.when(v > velocity_limit, "HIGH_VELOCITY")
              .when(a > amount_limit, "HIGH_AMOUNT")
              .when(F.col("duplicate_count") > 1, "DUPLICATE_TRANSACTION")
              .when(F.col("risk_score") > risk_limit, "HIGH_RISK_USER"))
    level = (F.when((v > critical_velocity) | (a > critical_amount), "CRITICAL")
             .when((v > velocity_limit) | (a > amount_limit), "HIGH")
             .otherwise("MEDIUM"))
    return (scored.withColumn("fraud_reason", reason).where(F.col("fraud_reason").isNotNull())
            .select("transaction_id", "user_id", "amount", "fraud_reason",
                    level.alias("risk_level"), F.current_timestamp().alias("detected_at")))


def fraud_alerts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """One alert per suspicious distinct payment."""
    return classify_fraud(score_payments(payments, accounts))


def rule_review(payments: DataFrame, accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How each fraud rule did against the confirmed outcomes of payments.

    One row per rule that raised alerts, and one (``NONE``) for payments without an
    alert, whose frauds are what the rules missed.
    """
    alerts = fraud_alerts(payments, accounts).select("transaction_id", "fraud_reason")
    judged = (distinct_payments(payments).select("transaction_id", "amount")
              .join(alerts, "transaction_id", "left")
              .join(outcomes.select("transaction_id", "confirmed_fraud"), "transaction_id", "left"))
    fraud, clear = F.col("confirmed_fraud"), ~F.col("confirmed_fraud")
    out = judged.groupBy(F.coalesce("fraud_reason", F.lit("NONE")).alias("fraud_reason")).agg(
        F.count("*").alias("payments"), F.count_if(fraud).alias("frauds"), F.count_if(clear).alias("cleared"),
        F.count_if(fraud.isNull()).alias("undecided"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("fraud_amount"))
    rate = F.col("frauds") / F.nullif(F.col("frauds") + F.col("cleared"), F.lit(0))
    return out.select("fraud_reason", "payments", "frauds", "cleared", "undecided", rate.alias("fraud_rate"), "fraud_amount")


# ---- folder runners -------------------------------------------------------

def run_transaction_velocity(spark: SparkSession, tables: str) -> DataFrame:
    return transaction_velocity(read_table(spark, tables, "payment_transactions"))


def run_fraud_velocity(spark: SparkSession, tables: str) -> DataFrame:
    return fraud_velocity(read_table(spark, tables, "payment_transactions"))


def run_duplicate_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_transactions(read_table(spark, tables, "payment_transactions"))


def run_rolling_transaction_features(spark: SparkSession, tables: str) -> DataFrame:
    return rolling_transaction_features(read_table(spark, tables, "payment_transactions"))


def run_fraud_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return fraud_alerts(read_table(spark, tables, "payment_transactions"),
                        read_table(spark, tables, "customer_accounts"))


def run_rule_review(spark: SparkSession, tables: str) -> DataFrame:
    return rule_review(read_table(spark, tables, "payment_transactions"), read_table(spark, tables, "customer_accounts"),
                       read_table(spark, tables, "payment_outcomes"))


# ---- reference SQL (DuckDB), used by the tests ----------------------------

TRANSACTION_VELOCITY_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, amount, transaction_time
           FROM payment_transactions WHERE user_id IS NOT NULL)
SELECT user_id,
       to_timestamp((epoch_us(transaction_time) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(transaction_time) // 300000000) * 300 + 300) AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount
FROM p GROUP BY ALL
"""

FRAUD_VELOCITY_SQL = f"SELECT * FROM ({TRANSACTION_VELOCITY_SQL}) WHERE txn_count > 10"

DUPLICATE_TRANSACTIONS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, merchant_id, amount, transaction_time
           FROM payment_transactions
           WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND amount IS NOT NULL)
SELECT a.transaction_id, a.user_id, a.merchant_id, a.amount, a.transaction_time,
       count(*) AS duplicate_count
FROM p a JOIN p b ON a.user_id = b.user_id AND a.merchant_id = b.merchant_id AND a.amount = b.amount
 AND abs(epoch_us(a.transaction_time) - epoch_us(b.transaction_time)) <= 120000000
GROUP BY ALL HAVING count(*) > 1
"""

ROLLING_TRANSACTION_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, amount::DOUBLE AS amt, transaction_time,
                  epoch_us(transaction_time) AS t
           FROM payment_transactions WHERE user_id IS NOT NULL)
SELECT transaction_id, user_id, transaction_time,
  count(*) OVER h1 AS cnt_1h, avg(amt) OVER h1 AS mean_1h, stddev_samp(amt) OVER h1 AS std_1h,
  count(*) OVER h24 AS cnt_24h, avg(amt) OVER h24 AS mean_24h, stddev_samp(amt) OVER h24 AS std_24h
FROM p
WINDOW h1 AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       h24 AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

FRAUD_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, merchant_id, amount, transaction_time
           FROM payment_transactions),
v AS (SELECT *, CASE WHEN user_id IS NOT NULL THEN count(*) OVER (
        PARTITION BY user_id, epoch_us(transaction_time) // 300000000) END AS velocity FROM p),
d AS (SELECT a.transaction_id, count(*) AS dup FROM p a JOIN p b
        ON a.user_id = b.user_id AND a.merchant_id = b.merchant_id AND a.amount = b.amount
       AND abs(epoch_us(a.transaction_time) - epoch_us(b.transaction_time)) <= 120000000
      GROUP BY a.transaction_id),
s AS (SELECT v.*, d.dup, c.risk_score FROM v LEFT JOIN d USING (transaction_id)
      LEFT JOIN customer_accounts c ON c.customer_id = v.user_id),
r AS (SELECT *, CASE WHEN velocity > 10 THEN 'HIGH_VELOCITY' WHEN amount > 10000 THEN 'HIGH_AMOUNT'
                     WHEN dup > 1 THEN 'DUPLICATE_TRANSACTION' WHEN risk_score > 80 THEN 'HIGH_RISK_USER' END AS fraud_reason
      FROM s)
SELECT transaction_id, user_id, amount, fraud_reason,
       CASE WHEN coalesce(velocity > 20, false) OR coalesce(amount > 50000, false) THEN 'CRITICAL'
            WHEN coalesce(velocity > 10, false) OR coalesce(amount > 10000, false) THEN 'HIGH'
            ELSE 'MEDIUM' END AS risk_level
FROM r WHERE fraud_reason IS NOT NULL
"""
