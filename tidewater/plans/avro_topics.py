"""Chat topics in Avro: typed tables of requests and answers, and records in the newest schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.avro import decode_topic, encode_topic, read_registry, renew_records
from tidewater.sources.tables import read_table


def chat_records(records: DataFrame) -> DataFrame:
    """All sound records of the registered topics as typed columns, and the bytes that they encode back to.

    Columns are named by the fields of keys and values; topics that lack a field have nulls there.
    """
    registry = read_registry(records)
    topics = sorted({subject.rsplit("-", 1)[0] for subject in registry.schemas})
    typed = []
    for topic in topics:
        sound = decode_topic(records, registry, topic).filter("damage is null").drop("damage")
        encoded = encode_topic(sound.withColumn("fields", F.struct("key.*", "value.*")), registry, topic)
        typed.append(encoded.select("topic", "partition", "offset", "timestamp", "fields.*", F.col("key").alias("encoded_key"),
                                    F.col("value").alias("encoded_value")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)


def run_chat_records(spark: SparkSession, tables: str) -> DataFrame:
    return chat_records(read_table(spark, tables, "avro_records"))


def run_renewed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Batch form of the upgrade: sound records alone, in the newest schemas."""
    records = read_table(spark, tables, "avro_records")
    renewed = renew_records(records, read_registry(records)).filter("damage is null")
    return renewed.select("topic", "partition", "offset", "key", "value", "timestamp")
