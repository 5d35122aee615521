"""Stream sources, sinks and the staged-job runner."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.time import micros
from tidewater.operators.sessions import null_safe_join
from tidewater.sources.tables import path_status, stream_table

# Band finalizer: (job, lo_us, hi_us) -> rows whose results became final in
# (lo_us, hi_us]; None means unbounded on that side. It reads its input with
# job.history(lo, hi) over the time range those results depend on.
Finalizer = Callable[["StagedJob", "int | None", "int | None"], DataFrame]


def replay(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a stream: every Parquet file is new input."""
    return stream_table(spark, tables, name, max_files_per_trigger)


def run_until_idle(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop, at most ``timeout_s`` seconds if given."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish within {timeout_s} s")
    if query.exception():
        raise query.exception()


# Timestamps in records keep microseconds and an explicit UTC offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_records(df: DataFrame, key: str | None) -> DataFrame:
    """Rows as topic records: a key column and the row as JSON text."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    return df.select(k.alias("key"), value.alias("value"))


def read_json_records(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Rows back from a folder of JSON topic records."""
    raw = spark.read.schema("key string, value string").json(folder)
    return raw.select(F.from_json("value", schema, JSON_OPTIONS).alias("r")).select("r.*")


class StagedJob:
    """A streaming job that stages its input and finalizes results by watermark.

    ``finalize`` receives the job (for its staged history) and an event-time band
    (microseconds) and returns the rows that became final in that band;
    each output row must become final in exactly one band, so it is written
    exactly once. ``flush`` finalizes everything left when a bounded input
    has been fully read.

    ``slice_rows`` is about how many rows of a micro-batch one task stages.

    A stream joined from several inputs names them: ``source`` is the column that
    tells them apart and ``sources`` its values. The watermark then follows the
    input that is furthest behind, and waits until each has sent a row.
    """

    slice_rows = 500_000

    def __init__(self, spark: SparkSession, folder: str, event_time: str, delay: str, finalize: Finalizer,
                 writer: Callable[[DataFrame, str, int], None] | None = None, source: str | None = None,
                 sources: Sequence[str] = ("",)):
        self.source, self.sources = source, list(sources)
        self.spark, self.folder, self.event_time = spark, folder.rstrip("/"), event_time
        self.delay_us = micros(delay)
        self.finalize = finalize
        self.writer = writer or (lambda df, path, batch_id: df.write.mode("overwrite").parquet(path))
        self.staging = f"{self.folder}/staging"
        self.output = f"{self.folder}/output"
        self.marks = f"{self.folder}/watermarks"

    # -- state ----------------------------------------------------------------
    def _newest(self, batch_id: int) -> dict[str, int]:
        """Newest event time of each input up to a micro-batch."""
        while batch_id >= 0 and path_status(self.spark, f"{self.marks}/batch_id={batch_id}/_SUCCESS") is None:
            batch_id -= 1
        if batch_id < 0:
            return {}
        marks = self.spark.read.schema("source string, newest long").json(f"{self.marks}/batch_id={batch_id}")
        return {r["source"]: r["newest"] for r in marks.collect()}

    def _watermark(self, newest: dict[str, int]) -> int | None:
        if any(s not in newest for s in self.sources):
            return None
        return min(newest[s] for s in self.sources) - self.delay_us

    def history(self, lo_us: int | None = None, hi_us: int | None = None) -> DataFrame:
        """Staged rows with event time in [lo_us, hi_us]; whole days outside are pruned."""
        h = self.spark.read.parquet(self.staging)
        t = F.unix_micros(F.col(self.event_time))
        if lo_us is not None:
            h = h.where((F.col("_day") >= F.to_date(F.timestamp_micros(F.lit(lo_us)))) & (t >= F.lit(lo_us)))
        if hi_us is not None:
            h = h.where((F.col("_day") <= F.to_date(F.timestamp_micros(F.lit(hi_us)))) & (t <= F.lit(hi_us)))
        return h.drop("_day", "_batch")

    # -- micro-batch ----------------------------------------------------------
    def stage(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the staging table (overwriting the same batch on replay)."""
        # Range-partitioning by event time gives each task a contiguous slice of
        # time, so a task writes few day folders and files stay time-clustered.
        # A larger batch gets more slices, not larger ones.
        slices = max(self.spark.sparkContext.defaultParallelism, math.ceil(batch.count() / self.slice_rows))
        staged = batch.withColumn("_day", F.to_date(F.date_trunc("day", F.col(self.event_time))))
        staged = staged.repartitionByRange(slices, self.event_time)
        staged.write.mode("overwrite").partitionBy("_day").parquet(f"{self.staging}/_batch={batch_id}")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.stage(batch, batch_id)
        ts = F.col(self.event_time)
        before = self._newest(batch_id - 1)
        tops = batch.groupBy((F.col(self.source) if self.source else F.lit("")).alias("source")) \
            .agg(F.max(F.unix_micros(ts)).alias("newest")).where("newest is not null").collect()
        newest = before | {r["source"]: max(r["newest"], before.get(r["source"], r["newest"])) for r in tops}
        prev, wm = self._watermark(before), self._watermark(newest)
        self.spark.createDataFrame(list(newest.items()), "source string, newest long").write.mode("overwrite") \
            .json(f"{self.marks}/batch_id={batch_id}")
        if wm is not None and (prev is None or wm > prev):
            self.writer(self.finalize(self, prev, wm), f"{self.output}/batch_id={batch_id}", batch_id)

    def start(self, stream: DataFrame, name: str, trigger: dict | None = None) -> StreamingQuery:
        w = stream.writeStream.queryName(name).foreachBatch(self.on_batch) \
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        return w.trigger(**(trigger or {"availableNow": True})).start()

    def flush(self) -> None:
        """Finalize the rest once a bounded input is exhausted."""
        last = self._latest_batch()
        prev = self._watermark(self._newest(last)) if last is not None else None
        self.writer(self.finalize(self, prev, None), f"{self.output}/batch_id=end", (last or 0) + 1)

    def _latest_batch(self) -> int | None:
        if path_status(self.spark, self.marks) is None:
            return None
        rows = self.spark.read.schema("source string, newest long, batch_id long").json(self.marks) \
            .select(F.max("batch_id").alias("b")).first()
        return None if rows is None or rows["b"] is None else int(rows["b"])


def band(col_us, lo: int | None, hi: int | None):
    """Condition lo < col <= hi on an epoch-microsecond column (None: unbounded)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col_us > F.lit(lo))
    if hi is not None:
        cond = cond & (col_us <= F.lit(hi))
    return cond


@dataclass(frozen=True)
class Snapshot:
    """One version of a keyed table: the folder that holds each hash bucket's current rows."""

    schema: StructType
    buckets: int
    paths: dict[int, str]

    def rows(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets only."""
        chosen = self.paths if buckets is None else [b for b in buckets if b in self.paths]
        if not chosen:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(self.paths[b] for b in chosen))


def upsert_snapshot(spark: SparkSession, folder: str, changes: DataFrame, keys: Sequence[str],
                    version: int, merge: Callable[[DataFrame], DataFrame] | None = None, buckets: int = 16) -> None:
    """Replace the rows of ``changes``' keys in a versioned Parquet table.

    With ``merge``, the stored rows of these keys and the changes go through it together, and
    what it returns takes their place.

    Rows lie in hash buckets of their keys, and a version writes anew only the buckets that its
    changes fall into; the others stay where an earlier version wrote them. One task writes a bucket, so
    ``buckets`` should grow with the table; it is fixed by the first version. Writing version N twice gives the
    same table, so a replayed micro-batch does no harm.
    """
    before = find_snapshot(spark, folder, below=version)
    buckets = before.buckets if before else buckets
    bucket = F.pmod(F.hash(*keys), F.lit(buckets)).alias("_bucket")
    changes = changes.persist()
    try:
        touched = [r["_bucket"] for r in changes.select(bucket).distinct().collect()]
        if before:
            marked = changes.select(*keys).distinct().withColumn("_hit", F.lit(True))
            stored = null_safe_join(before.rows(spark, touched), marked, list(keys), "left")
            others, same = (stored.where(c).drop("_hit") for c in ("_hit is null", "_hit is not null"))
            merged = others.unionByName(merge(same.unionByName(changes)) if merge else changes)
        else:
            merged = merge(changes) if merge else changes
        merged.select("*", bucket).repartition("_bucket").write.partitionBy("_bucket").mode("overwrite") \
            .parquet(f"{folder}/v={version}")
    finally:
        changes.unpersist()
    # A version without changes still tells the table's columns.
    marks = [(version, b, buckets, merged.schema.json()) for b in touched or [None]]
    spark.createDataFrame(marks, MARKS).coalesce(1).write.mode("overwrite").json(f"{folder}/_versions/v={version}")


MARKS = "version long, bucket int, buckets int, columns string"


def find_snapshot(spark: SparkSession, folder: str, below: int | None = None) -> Snapshot | None:
    """The newest version of a keyed table, or the newest before version ``below``; None if there is none."""
    if path_status(spark, f"{folder}/_versions") is None:
        return None
    marks = spark.read.schema(MARKS).json(f"{folder}/_versions")
    if below is not None:
        marks = marks.where(F.col("version") < below)
    newest = marks.groupBy("bucket").agg(F.max(F.struct("version", "buckets", "columns")).alias("m")) \
        .select("bucket", "m.*").collect()  # one row per bucket
    if not newest:
        return None
    last = max(newest, key=lambda r: r["version"])
    return Snapshot(StructType.fromJson(json.loads(last["columns"])), last["buckets"], {
        r["bucket"]: f"{folder}/v={r['version']}/_bucket={r['bucket']}" for r in newest if r["bucket"] is not None})


def read_snapshot(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame:
    """All rows of a keyed table's newest version, or of the newest before version ``below``."""
    found = find_snapshot(spark, folder, below)
    if found is None:
        raise FileNotFoundError(f"no snapshot under {folder}")
    return found.rows(spark)


def snapshot_changes(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """What a version changed in a keyed table: its rows with ``change`` 1 and those before it with -1.

    Only the buckets that the version wrote are read. Rows that it left as they were come with both signs, so
    sums over ``change`` correct totals by the old and the new values.
    """
    old, new = find_snapshot(spark, folder, version), find_snapshot(spark, folder, version + 1)
    written = [b for b, path in new.paths.items() if old is None or old.paths.get(b) != path]
    rows = new.rows(spark, written).withColumn("change", F.lit(1).cast("long"))
    return rows if old is None else rows.unionByName(old.rows(spark, written).withColumn("change", F.lit(-1).cast("long")))


class KeyedUpsertJob(StagedJob):
    """A streaming job that keeps a keyed table current.

    Each micro-batch is staged; ``update(job, batch, batch_id)`` then
    recomputes the rows of the keys the batch touched (reading only those
    keys' staged history) and upserts them into the versioned table under
    ``<folder>/table``.
    """

    def __init__(self, spark: SparkSession, folder: str, event_time: str, keys: Sequence[str],
                 update: Callable[["KeyedUpsertJob", DataFrame, int], DataFrame]):
        super().__init__(spark, folder, event_time, "0 seconds", finalize=lambda *a: None)
        self.keys, self.update = list(keys), update
        self.table = f"{self.folder}/table"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.stage(batch, batch_id)
        changes = self.update(self, batch, batch_id)
        if changes is not None:
            upsert_snapshot(self.spark, self.table, changes, self.keys, batch_id)

    def history_of(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Staged rows whose ``keys`` appear in ``keys_df`` (null equals null)."""
        marked = keys_df.select(*keys).distinct().withColumn("_hit", F.lit(True))
        return null_safe_join(self.history(), marked, list(keys), "inner").drop("_hit")

    def current(self, before_batch: int | None = None) -> DataFrame:
        """The table now, or as it was before a micro-batch, also if that one runs again."""
        return read_snapshot(self.spark, self.table, before_batch)
