"""Connectors: message topics, keyed database tables, files, and glue for sinks.

Topic reads and writes use Spark's Kafka source and sink when that package
is on the classpath; the same record columns can come from a folder of
files (``tidewater.streaming.runner.replay``) where it is not.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidewater.sources.topics import parsed

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               group: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic as a stream of records with text key and value and the record time."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting))
    if group:
        r = r.option("kafka.group.id", group)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def decode_json(records: DataFrame, schema: T.StructType | str, strict: bool = False) -> DataFrame:
    """Record values decoded with a declared schema; missing fields are null.

    Unparsable values are dropped (``strict=False``) or fail the job.
    """
    opts = {"mode": "FAILFAST"} if strict else {"mode": "PERMISSIVE"}
    rows = records.withColumn("_v", F.from_json("value", schema, opts))
    if not strict:
        rows = rows.where(F.col("_v").isNotNull() & parsed("value").isNotNull())
    return rows.select(*[c for c in records.columns if c != "value"], "_v.*")


def write_topic(df: DataFrame, servers: str, topic: str, key: str | None, checkpoint: str) -> DataStreamWriter:
    """Rows appended to a topic as JSON values, optionally keyed."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    out = df.select(k.alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint))


def read_dimension(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                   partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                   partitions: int = 8) -> DataFrame:
    """A keyed database table for enrichment, read in parallel ranges when a numeric
    partition column and its bounds are given."""
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_table(url: str, table: str, properties: Mapping[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch body appending each micro-batch to a database table."""
    props = dict(properties or {})

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").jdbc(url, table, properties=props)
    return body


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    r = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "append") -> None:
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Match a sink's columns by position and cast to its types (as INSERT INTO does)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a sink of {len(schema.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Expose DataFrames to SQL users under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def fan_out(sinks: Mapping[str, Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """foreachBatch body feeding one micro-batch to several sinks, computed once."""
    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for write in sinks.values():
                write(batch, batch_id)
        finally:
            batch.unpersist()
    return body
