"""What was known about a payment at its own moment: the features that the fraud model learns from and is fed with.

A payment's earlier payments are those with a smaller transaction_time. Their outcomes count only once they had been
decided, so a model trained on these features sees nothing that it won't see when it scores a new payment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us
from tidewater.operators.chunks import totals_before
from tidewater.plans.fraud import distinct_payments
from tidewater.sources.tables import read_table


def _is_new(chosen: DataFrame, payments: DataFrame, what: str) -> DataFrame:
    """Adds new_<what> to the chosen payments: no earlier payment of the same user has the same ``what``_id."""
    pair = ["user_id", f"{what}_id"]
    first = payments.where(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()).groupBy(*pair).agg(F.min("_at").alias("_first"))
    return chosen.join(first, pair, "left").withColumn(f"new_{what}", F.col("_first") == F.col("_at")).drop("_first")


def payment_features(payments: DataFrame, outcomes: DataFrame, changed: DataFrame | None = None,
                     keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """One row per distinct payment: time since the user's last one, whether merchant and device are new to the user,
    how many earlier payments of user and merchant had been reviewed and found to be fraud, and the payment's own outcome.

    With ``changed``, distinct transaction_ids, only their rows are made. ``keep`` may store the distinct payments with
    their outcomes, which are read several times."""
    p = distinct_payments(payments).select("transaction_id", "user_id", "merchant_id", "device_id", "transaction_time",
                                           epoch_us("transaction_time").alias("_at"))
    p = keep(p.join(outcomes.select("transaction_id", "confirmed_fraud", "decided_at"), "transaction_id", "left"))
    # A review is known from its decision on, and concerns later payments only.
    reviews = p.where(F.col("confirmed_fraud").isNotNull() & F.col("decided_at").isNotNull()).select(
        "user_id", "merchant_id", F.greatest("_at", epoch_us("decided_at")).alias("_at"),
        F.lit(1).cast("long").alias("reviewed"), F.col("confirmed_fraud").cast("long").alias("frauds"))
    counted = lambda df, who: df.withColumnsRenamed({c: f"{who}_{c}" for c in ("reviewed", "frauds")})
    of_user = reviews.unionByName(p.select("user_id", "_at", F.col("_at").alias("_last")), allowMissingColumns=True)
    out = p if changed is None else p.join(changed, "transaction_id", "left_semi")
    out = _is_new(_is_new(out, p, "merchant"), p, "device")
    out = counted(totals_before(out, of_user, ["user_id"], "_at", ["reviewed", "frauds"], ["_last"]), "user")
    out = counted(totals_before(out, reviews, ["merchant_id"], "_at", ["reviewed", "frauds"]), "merchant")
    return out.select("transaction_id", "user_id", "transaction_time",
                      ((F.col("_at") - F.col("_last")) / 1e6).alias("seconds_since_last"), "new_merchant", "new_device",
                      "user_reviewed", "user_frauds", "merchant_reviewed", "merchant_frauds", "confirmed_fraud")


def run_payment_features(spark: SparkSession, tables: str) -> DataFrame:
    return payment_features(read_table(spark, tables, "payment_transactions"), read_table(spark, tables, "payment_outcomes"))


# ---- reference SQL (DuckDB), used by the tests ----------------------------

PAYMENT_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, merchant_id, device_id, transaction_time FROM payment_transactions),
j AS (SELECT p.*, confirmed_fraud, decided_at FROM p LEFT JOIN payment_outcomes USING (transaction_id)),
u AS (SELECT a.transaction_id, max(b.transaction_time) AS last_time,
             coalesce(bool_or(b.merchant_id = a.merchant_id), false) AS same_merchant,
             coalesce(bool_or(b.device_id = a.device_id), false) AS same_device,
             count(b.confirmed_fraud) FILTER (b.decided_at < a.transaction_time) AS reviewed,
             count(*) FILTER (b.confirmed_fraud AND b.decided_at < a.transaction_time) AS frauds
      FROM j a LEFT JOIN j b ON a.user_id = b.user_id AND b.transaction_time < a.transaction_time GROUP BY a.transaction_id),
m AS (SELECT a.transaction_id, count(b.confirmed_fraud) FILTER (b.decided_at < a.transaction_time) AS reviewed,
             count(*) FILTER (b.confirmed_fraud AND b.decided_at < a.transaction_time) AS frauds
      FROM j a LEFT JOIN j b ON a.merchant_id = b.merchant_id AND b.transaction_time < a.transaction_time
      GROUP BY a.transaction_id)
SELECT transaction_id, user_id, transaction_time,
       (epoch_us(transaction_time) - epoch_us(last_time)) / 1e6 AS seconds_since_last,
       CASE WHEN user_id IS NOT NULL THEN NOT same_merchant END AS new_merchant,
       CASE WHEN user_id IS NOT NULL AND device_id IS NOT NULL THEN NOT same_device END AS new_device,
       u.reviewed AS user_reviewed, u.frauds AS user_frauds, m.reviewed AS merchant_reviewed, m.frauds AS merchant_frauds,
       confirmed_fraud
FROM j JOIN u USING (transaction_id) JOIN m USING (transaction_id)
"""
