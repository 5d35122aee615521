"""Model scoring of payments, and location fences.

The fraud model is a set of boosted trees that learns from the confirmed outcomes of payments. Its features are what
was known at a payment's own moment, so a new payment can be scored with the same ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import fraud, payment_features
from tidewater.session import shared_folder
from tidewater.sources.tables import read_table

FEATURES = ["amount", "cnt_1h", "mean_1h", "std_1h", "cnt_24h", "mean_24h", "std_24h", "seconds_since_last", "new_merchant",
            "new_device", "user_reviewed", "user_frauds", "merchant_reviewed", "merchant_frauds"]


def model_features(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per distinct payment: the model's inputs as numbers, -1 where unknown, and the confirmed outcome or null."""
    rolling = fraud.rolling_transaction_features(payments).drop("user_id", "transaction_time")
    amounts = fraud.distinct_payments(payments).select("transaction_id", "amount")
    f = payment_features.payment_features(payments, outcomes).join(amounts, "transaction_id").join(rolling, "transaction_id", "left")
    return f.select("transaction_id", "user_id", "transaction_time", "confirmed_fraud",
                    *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES])


def train_fraud_model(features: DataFrame, trees: int = 20, depth: int = 4) -> PipelineModel:
    """Learns from the rows with an outcome. To judge a model, train it on earlier payments and score later ones."""
    known = features.where(F.col("confirmed_fraud").isNotNull()).withColumn("label", F.col("confirmed_fraud").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            GBTClassifier(maxIter=trees, maxDepth=depth, seed=1)]).fit(known)


def score_transactions(features: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Fraud probability per payment."""
    p = vector_to_array("probability")[1]
    return model.transform(features).select("transaction_id", "user_id", "transaction_time", p.alias("fraud_score"),
                                            (p >= threshold).alias("flagged"))


def run_score_transactions(spark: SparkSession, tables: str) -> DataFrame:
    # Training and scoring both read the features: write them once to the
    # shared checkpoint folder instead of recomputing the rolling windows.
    shared_folder(spark)
    feats = model_features(read_table(spark, tables, "payment_transactions"),
                           read_table(spark, tables, "payment_outcomes")).checkpoint()
    return score_transactions(feats, train_fraud_model(feats))


def geofence_check(payments: DataFrame, accounts: DataFrame, readings: DataFrame) -> DataFrame:
    """Records located outside their registered site.

    Payments: the country code at the end of the location ("town, CC")
    against the payer's account country. Sensor readings: the location
    against the device's usual site (its most frequent location, ties to
    the smallest). Records without a location or a registered site are not
    judged.
    """
    country = F.upper(F.trim(F.substring_index(F.col("location"), ",", -1)))
    acc = accounts.select(F.col("customer_id").alias("user_id"), F.upper(F.trim("country")).alias("site"))
    p = fraud.distinct_payments(payments).select("transaction_id", "user_id", "location", "transaction_time",
                                                 country.alias("place")).join(acc, "user_id")
    p = p.select(F.lit("payment").alias("record_type"), F.col("transaction_id").alias("record_id"),
                 F.col("user_id").alias("entity_id"), "location", "place", "site",
                 F.col("transaction_time").alias("event_time"))
    r = readings.where(F.col("location").isNotNull())
    usual = r.groupBy("device_id", "location").agg(F.count("*").alias("_n")) \
        .groupBy("device_id").agg(F.min_by("location", F.struct(-F.col("_n"), F.col("location"))).alias("site"))
    s = r.join(usual, "device_id").select(
        F.lit("sensor_reading").alias("record_type"),
        F.concat_ws("-", "device_id", "sensor_type", F.unix_micros("reading_timestamp").cast("string")).alias("record_id"),
        F.col("device_id").alias("entity_id"), "location", F.col("location").alias("place"), "site",
        F.col("reading_timestamp").alias("event_time"))
    out = p.unionByName(s).where(F.col("place").isNotNull() & F.col("site").isNotNull())
    return out.withColumn("outside_fence", F.col("place") != F.col("site"))


def run_geofence_check(spark: SparkSession, tables: str) -> DataFrame:
    return geofence_check(read_table(spark, tables, "payment_transactions"),
                          read_table(spark, tables, "customer_accounts"),
                          read_table(spark, tables, "sensor_readings"))
