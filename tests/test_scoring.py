"""Fraud model against the alert rules on later payments, and the location fence against a brute-force check."""

import os

from pyspark.sql import functions as F

from tidewater.plans import fraud, scoring
from tidewater.sources.tables import read_table


def test_fraud_model_finds_more_than_the_rules(spark):
    """Trained on the first two thirds, it catches more fraud among later payments with as many alerts."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pay, outcomes = (read_table(spark, tables, t) for t in ("payment_transactions", "payment_outcomes"))
    feats = scoring.model_features(pay, outcomes).checkpoint()
    at = F.unix_micros("transaction_time")
    split = feats.select(F.percentile(at, 2 / 3)).first()[0]
    # An outcome decided later than the split wasn't there to learn from.
    decided = outcomes.where(F.unix_micros("decided_at") < split).select("transaction_id")
    model = scoring.train_fraud_model(feats.where(at < split).join(decided, "transaction_id", "left_semi"))
    later = feats.where((at >= split) & F.col("confirmed_fraud").isNotNull()).select("transaction_id", "confirmed_fraud")
    alerts = later.join(fraud.fraud_alerts(pay, read_table(spark, tables, "customer_accounts")), "transaction_id")
    by_rules, sent = alerts.agg(F.count_if("confirmed_fraud"), F.count("*")).first()
    scored = scoring.score_transactions(feats, model)
    assert scored.count() == feats.count() == pay.select("transaction_id").distinct().count()
    assert scored.where(~F.col("fraud_score").between(0, 1)).count() == 0
    best = later.join(scored, "transaction_id").orderBy(F.desc("fraud_score"), "transaction_id").limit(sent)
    assert best.where("confirmed_fraud").count() > 1.2 * by_rules > 0
    flagged = later.join(scored.where("flagged"), "transaction_id").agg(F.count_if("confirmed_fraud"), F.count("*")).first()
    assert flagged[0] / flagged[1] > 2 * by_rules / sent


def test_geofence_matches_brute_force(spark):
    rows = [("t1", "u1", "Lyon, FR"), ("t2", "u1", "Austin, US"), ("t3", "u2", None), ("t4", None, "Oslo, NO"),
            ("t1", "u1", "Lyon, FR")]
    pay = spark.createDataFrame([(a, b, c, "2025-11-01 00:00:00") for a, b, c in rows],
                                "transaction_id string, user_id string, location string, transaction_time string") \
        .withColumn("transaction_time", F.col("transaction_time").cast("timestamp"))
    acc = spark.createDataFrame([("u1", "fr "), ("u2", "US")], "customer_id string, country string")
    rd = spark.createDataFrame([("d1", "T", "Plant A", "2025-11-01 00:00:00"), ("d1", "T", "Plant A", "2025-11-01 00:01:00"),
                                ("d1", "T", "Plant B", "2025-11-01 00:02:00")],
                               "device_id string, sensor_type string, location string, reading_timestamp string") \
        .withColumn("reading_timestamp", F.col("reading_timestamp").cast("timestamp"))
    out = scoring.geofence_check(pay, acc, rd).collect()
    pays = {r.record_id: r.outside_fence for r in out if r.record_type == "payment"}
    assert pays == {"t1": False, "t2": True}             # t1 redelivered counts once; t3, t4 not judged
    sensors = sorted(r.outside_fence for r in out if r.record_type == "sensor_reading")
    assert sensors == [False, False, True]               # usual site is Plant A
