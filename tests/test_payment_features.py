"""Payment features of a batch's changes: only their rows, with all earlier payments counted."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_pandas
from tidewater.plans.payment_features import payment_features
from tidewater.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 11, 1, 12, tzinfo=dt.timezone.utc)


def test_changed_payments_have_the_features_of_a_full_run(spark):
    made = [(f"t{n}", None if n % 7 == 0 else f"u{n % 3}", f"m{n % 4}", f"d{n % 5}", NOON + dt.timedelta(minutes=n // 2)) for n in range(40)]
    names = ["transaction_id", "user_id", "merchant_id", "device_id", "transaction_time"]
    payments = spark.createDataFrame(made + made[:5], ", ".join(f"{n} {SCHEMAS['payment_transactions'][n].dataType.simpleString()}" for n in names))
    outcomes = spark.createDataFrame([(f"t{n}", n % 6 == 0, NOON + dt.timedelta(minutes=n)) for n in range(0, 40, 2)],
                                     "transaction_id string, confirmed_fraud boolean, decided_at timestamp")
    changed = payments.select("transaction_id").distinct().where(F.col("transaction_id").isin("t0", "t13", "t38", "t39"))
    assert changed.count() == 4
    want = payment_features(payments, outcomes).join(changed, "transaction_id", "left_semi")
    assert_same(payment_features(payments, outcomes, changed), spark_pandas(want))
