"""Declared schemas of the retailer's tables and readers for them.

Schemas are declared rather than inferred so that batch reads, streaming
reads and the topic decoders agree on types. Each table is stored as Parquet
under ``<tables>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customer_accounts": _schema(
        ("customer_id", S), ("customer_name", S), ("email", S), ("segment", S), ("country", S),
        ("risk_score", I), ("account_age_days", I), ("industry", S)),
    "product_catalog": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("brand", S), ("cost", MONEY),
        ("min_stock_level", I), ("reorder_quantity", I)),
    "warehouses": _schema(("warehouse_id", S), ("warehouse_name", S), ("region", S), ("capacity", I)),
    "devices": _schema(
        ("device_id", S), ("device_name", S), ("asset_id", S), ("asset_type", S),
        ("manufacturer", S), ("install_date", T.DateType())),
    "sensor_thresholds": _schema(
        ("sensor_type", S), ("asset_type", S), ("min_normal_value", D), ("max_normal_value", D),
        ("critical_min", D), ("critical_max", D)),
    "payment_transactions": _schema(
        ("transaction_id", S), ("user_id", S), ("merchant_id", S), ("store_region", S),
        ("product_category", S), ("amount", MONEY), ("quantity", I), ("currency", S),
        ("payment_method", S), ("card_number", S), ("ip_address", S), ("device_id", S),
        ("location", S), ("channel", S), ("transaction_time", TS)),
    "web_events": _schema(
        ("event_id", S), ("user_id", S), ("session_id", S), ("page_url", S), ("page_type", S),
        ("event_type", S), ("product_id", S), ("page_flags", S), ("referrer_url", S),
        ("user_agent", S), ("ip_address", S), ("event_timestamp", TS)),
    "order_events": _schema(
        ("order_id", S), ("customer_id", S), ("product_id", S), ("quantity", I),
        ("unit_price", MONEY), ("order_status", S), ("order_timestamp", TS)),
    "app_metrics": _schema(
        ("metric_id", S), ("service_name", S), ("endpoint", S), ("response_time_ms", I),
        ("status_code", I), ("error_message", S), ("timestamp", TS)),
    "inventory_moves": _schema(
        ("transaction_id", S), ("warehouse_id", S), ("product_id", S), ("transaction_type", S),
        ("quantity", I), ("transaction_timestamp", TS)),
    "sensor_readings": _schema(
        ("device_id", S), ("sensor_type", S), ("sensor_value", D), ("unit", S), ("location", S),
        ("asset_id", S), ("reading_timestamp", TS)),
    "topic_records": _schema(
        ("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", S), ("timestamp", TS)),
    "avro_records": _schema(
        ("topic", S), ("partition", I), ("offset", L), ("key", T.BinaryType()), ("value", T.BinaryType()), ("timestamp", TS)),
    "payment_outcomes": _schema(("transaction_id", S), ("confirmed_fraud", T.BooleanType()), ("decided_at", TS)),
    "position_reports": _schema(
        ("owner_id", S), ("report_type", S), ("transaction_id", S), ("latitude", D), ("longitude", D),
        ("allowed_radius_km", D), ("reported_at", TS)),
    "help_chunks": _schema(("document_id", S), ("chunk", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}

# Event-time column of each stream table.
EVENT_TIME = {
    "payment_transactions": "transaction_time",
    "web_events": "event_timestamp",
    "order_events": "order_timestamp",
    "app_metrics": "timestamp",
    "inventory_moves": "transaction_timestamp",
    "sensor_readings": "reading_timestamp",
    "topic_records": "timestamp",
    "avro_records": "timestamp",
    "position_reports": "reported_at",
    "payment_outcomes": "decided_at",
}


def table_location(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(tables, name))


def path_status(spark: SparkSession, path: str):
    """File status of a path in any file system that Spark reaches; None if nothing is there."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(target) if files.exists(target) else None


def stream_table(spark: SparkSession, tables: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: every new Parquet file is new input.

    A table stored as a single file is streamed from its folder with a file
    name filter, because a file source needs a folder to watch.
    """
    loc = table_location(tables, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = path_status(spark, loc)
    if status is None:
        raise FileNotFoundError(loc)
    if status.isDirectory():
        return reader.parquet(loc)
    return reader.option("pathGlobFilter", os.path.basename(loc)).parquet(os.path.dirname(loc))
