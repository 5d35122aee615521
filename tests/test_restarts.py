"""Streaming inputs by URI, inputs that run ahead of each other, replayed batches and strict decoding."""

import os

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_pandas
from tidewater.operators.joins import asof_join
from tidewater.plans import apps, fraud, profiles
from tidewater.sources.tables import read_table, stream_table
from tidewater.sources.topics import is_object, parsed, string_field
from tidewater.streaming import jobs
from tidewater.streaming.runner import KeyedUpsertJob, StagedJob, find_snapshot, read_snapshot, run_until_idle, upsert_snapshot


def split(spark, source, folder, name, time, files):
    """A table in several files, the oldest rows first."""
    path = f"{folder}/{name}.parquet"
    table = read_table(spark, source, name)
    table.repartitionByRange(files, time).sortWithinPartitions(time).write.mode("overwrite").parquet(path)
    for i, part in enumerate(sorted(f for f in os.listdir(path) if f.startswith("part-"))):
        os.utime(os.path.join(path, part), (1e9 + i, 1e9 + i))  # streams take files in order of this time


def test_streams_read_folders_by_uri(spark, sf001, tmp_path):
    split(spark, sf001, tmp_path, "order_events", "order_timestamp", 3)
    counts = []
    for i, folder in enumerate([str(tmp_path), f"file://{tmp_path}"]):
        out = str(tmp_path / f"out{i}")
        run_until_idle(stream_table(spark, folder, "order_events").writeStream.format("parquet")
                       .option("checkpointLocation", out + "-state").trigger(availableNow=True).start(out))
        counts.append(spark.read.parquet(out).count())
    assert counts[0] == counts[1] == read_table(spark, sf001, "order_events").count()
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "app_metrics")


@pytest.mark.parametrize("files", [(3, 1), (1, 3)])
def test_views_wait_for_the_input_that_is_behind(spark, sf001, tmp_path, files, monkeypatch):
    split(spark, sf001, tmp_path, "web_events", "event_timestamp", files[0])
    split(spark, sf001, tmp_path, "topic_records", "timestamp", files[1])
    one_file = lambda s, tables, name, n=None: stream_table(s, tables, name, 1)
    monkeypatch.setattr(jobs, "replay", one_file)
    got = jobs.run_views_by_region_job(spark, str(tmp_path))
    assert_same(got, spark_pandas(profiles.run_views_by_region(spark, sf001)))


def test_watermark_follows_the_slowest_input(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "src string, s long").select("src", F.timestamp_seconds("s").alias("t"))
    bands = []
    job = StagedJob(spark, str(tmp_path), "t", "0 seconds", lambda j, lo, hi: bands.append((lo, hi)),
                    writer=lambda *a: None, source="src", sources=["a", "b"])
    job.on_batch(rows(("a", 100)), 0)
    job.on_batch(rows(("b", 10)), 1)
    job.on_batch(rows(("b", 200)), 2)
    job.on_batch(rows(("b", 200)), 2)
    assert bands == [(None, 10_000_000), (10_000_000, 100_000_000), (10_000_000, 100_000_000)]


def test_json_is_exactly_one_value(spark):
    # Deliberately damaged values, made up for the test.
    values = {'{"a":"1"}': "1", ' {"a":"1"} ': "1", '{"a":"1"} junk': None, '{"a":"1"},{"a":"2"}': None,
              '{"a":"1"},"end"': None, '{"a":"1","a":"2"}': "2", '{"a":"1"': None, "": None, "[1]": None}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(v,) for v in values], "value string").withColumn("j", parsed())
    got = df.select("value", F.when(is_object(F.col("j")), string_field(F.col("j"), "a")).alias("a")).collect()
    assert {r.value: r.a for r in got} == values


def test_long_numbers_do_not_stop_the_sum(spark):
    rows = [("numbers", "all", v) for v in ["3", "-5", "4", "x"]] + [("numbers", "big", "9" * 20)]
    got = apps.sum_odd(spark.createDataFrame(rows, "topic string, key string, value string")).collect()
    assert {r["key"]: r["sum"] for r in got} == {"all": -2, "big": None}


def test_facts_without_key_match_nothing(spark):
    at = lambda df: df.withColumn("t", F.timestamp_seconds("t"))
    facts = at(spark.createDataFrame([(None, 5), ("u", 5), ("u", 1)], "k string, t long"))
    versions = at(spark.createDataFrame([(None, 1, "x"), ("u", 2, "y")], "k string, t long, v string"))
    got = asof_join(facts, versions, ["k"], "t", "t", ["v"]).collect()
    assert {(r.k, r._asof.v if r._asof else None) for r in got} == {(None, None), ("u", "y"), ("u", None)}


def test_rule_review_counts_every_payment_once(spark, sf001):
    rows = fraud.run_rule_review(spark, sf001).collect()
    assert all(r.payments == r.frauds + r.cleared + r.undecided for r in rows)
    payments = read_table(spark, sf001, "payment_transactions").select("transaction_id").distinct().count()
    assert sum(r.payments for r in rows) == payments and any(r.fraud_reason == "NONE" for r in rows)


def test_repeated_batch_sees_the_table_before_it(spark, tmp_path):
    job = KeyedUpsertJob(spark, str(tmp_path), "t", ["k"], lambda *a: None)
    for version, value in enumerate(["old", "new", "new"]):
        upsert_snapshot(spark, job.table, spark.createDataFrame([("a", value)], "k string, v string"), ["k"],
                        min(version, 1))
        if version:
            assert job.current(1).first().v == "old" and job.current().first().v == "new"
    with pytest.raises(FileNotFoundError):
        job.current(0)


def test_upserts_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = lambda pairs: spark.createDataFrame(pairs, "k string, n long")
    summed = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    expected = {f"k{i}": i for i in range(200)} | {None: 5}
    upsert_snapshot(spark, table, rows(list(expected.items())), ["k"], 0)
    first = find_snapshot(spark, table)
    upsert_snapshot(spark, table, rows([("k7", 1), ("k7", 2), (None, 1)]), ["k"], 1, summed)
    second = find_snapshot(spark, table)
    moved = [b for b, path in second.paths.items() if path != first.paths.get(b)]
    assert len(first.paths) == 16 and 1 <= len(moved) <= 2
    assert sum(p.is_dir() for p in (tmp_path / "table" / "v=1").glob("_bucket=*")) == len(moved)
    content = lambda below=None: {r.k: r.n for r in read_snapshot(spark, table, below).collect()}
    assert content() == expected | {"k7": 10, None: 6} and content(1) == expected
    # The same version again, then one without changes.
    upsert_snapshot(spark, table, rows([("k7", 1), ("k7", 2), (None, 1)]), ["k"], 1, summed)
    upsert_snapshot(spark, table, rows([]), ["k"], 2)
    assert content() == expected | {"k7": 10, None: 6}


def test_keyed_table_without_rows_keeps_its_columns(spark, tmp_path):
    upsert_snapshot(spark, str(tmp_path), spark.createDataFrame([], "k string, n long"), ["k"], 0)
    assert read_snapshot(spark, str(tmp_path)).columns == ["k", "n"]
