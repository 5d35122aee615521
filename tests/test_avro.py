"""Avro records: every type there and back, older schemas, damaged bytes, and the bundled topics."""

import json

import pytest
from pyspark.sql import functions as F

from tidewater.plans import avro_topics
from tidewater.sources import avro
from tidewater.sources.tables import read_table

EVERY_TYPE = {"type": "record", "name": "r", "fields": [
    {"name": "flag", "type": "boolean"}, {"name": "n", "type": "int"}, {"name": "big", "type": ["null", "long"]},
    {"name": "f", "type": "float"}, {"name": "d", "type": "double"}, {"name": "raw", "type": "bytes"},
    {"name": "tags", "type": {"type": "array", "items": "string"}}, {"name": "sizes", "type": {"type": "map", "values": "long"}},
    {"name": "mood", "type": {"type": "enum", "name": "m", "symbols": ["low", "high"]}},
    {"name": "id", "type": {"type": "fixed", "name": "i", "size": 3}},
    {"name": "inner", "type": {"type": "record", "name": "s", "fields": [{"name": "x", "type": ["string", "null"]}]}}]}
VALUE = {"flag": True, "n": -65, "big": -(1 << 63), "f": 0.5, "d": 1e300, "raw": b"\xff", "tags": ["é", ""], "sizes": {"a": 1 << 40},
         "mood": "high", "id": b"abc", "inner": {"x": None}}


def test_every_type_there_and_back():
    read, write = avro.compiled(EVERY_TYPE)
    data = write(VALUE)
    assert read(data, 0) == (VALUE, len(data))
    for cut in range(len(data)):  # no beginning of a record passes as the record
        with pytest.raises(avro.DamagedRecord):
            read(data[:cut], 0)


def test_numbers_as_the_format_describes_them():
    known = {0: "00", -1: "01", 1: "02", -64: "7f", 64: "8001", (1 << 63) - 1: "feffffffffffffffff01"}
    assert {n: avro.write_long(n).hex() for n in known} == known
    assert all(avro.read_long(bytes.fromhex(h), 0) == (n, len(h) // 2) for n, h in known.items())
    with pytest.raises(avro.DamagedRecord):
        avro.read_long(bytes([255] * 9 + [2]), 0)


def schema(*fields):
    return {"type": "record", "name": "v", "fields": list(fields)}


def test_older_versions_and_damaged_records(spark):
    a, b = {"name": "a", "type": "string"}, {"name": "b", "type": ["null", "long"], "default": None}
    c = {"name": "c", "type": "string", "default": "new"}
    subjects = [("t-key", 1, 7, schema(a)), ("t-value", 2, 9, schema(c, a)), ("t-value", 1, 8, schema(a, b))]
    rows = [("_schemas", i, None, json.dumps({"subject": s, "version": v, "id": n, "schema": json.dumps(text)}).encode())
            for i, (s, v, n, text) in enumerate(subjects)]
    key = b"\0\0\0\0\x07\x02k"
    old, new = b"\0\0\0\0\x08\x02x\x02\x06", b"\0\0\0\0\x09\x06new\x02x"
    # Deliberately damaged records, made up for the test.
    damaged = [(key, old[:-1]), (key, old + b"\0"), (key, None), (None, old), (key, b"\1" + old[1:]), (key, b"\0\0\0\0\x63\x02x"),
               (key, b"\0\0\0\0\x07\x02x"), (old, old), (key, b""), (key, b"\0\0\0\0\x08\x02\xff\x00")]
    rows += [("t", 10 + i, k, v) for i, (k, v) in enumerate([(key, old), (key, new), *damaged])] + [("other", 99, key, old)]
    records = spark.createDataFrame(rows, "topic string, offset long, key binary, value binary").withColumn("damage_", F.lit(1))
    registry = avro.read_registry(records)
    renewed = {r.offset: r for r in avro.renew_records(records, registry).collect()}
    assert [bytes(renewed[i].value) for i in (10, 11)] == [new, new] and renewed[10].damage is renewed[11].damage is None
    for i, (k, v) in enumerate(damaged, 12):
        assert renewed[i].damage and (renewed[i].key, renewed[i].value) == (k, v)
    assert renewed[99].damage == "unknown schema"
    decoded = avro.decode_topic(records, registry, "t")
    assert [(r.key.a, r.value.c, r.value.a) for r in decoded.filter("damage is null").collect()] == [("k", "new", "x")] * 2
    assert decoded.filter("damage is not null").count() == len(damaged)
    assert {bytes(r.value) for r in avro.encode_topic(decoded.filter("damage is null"), registry, "t").collect()} == {new}
    assert avro.decode_topic(records.limit(0), registry, "t").collect() == []


def test_bundled_topics_encode_back_to_equal_bytes(spark, sf001):
    records = read_table(spark, sf001, "avro_records")
    typed = avro_topics.run_chat_records(spark, sf001)
    assert dict(typed.dtypes)["latency_ms"] == "bigint" and dict(typed.dtypes)["score_1"] == "double"
    renewed = avro_topics.run_renewed_records(spark, sf001)
    place = ["topic", "partition", "offset"]
    both = typed.join(renewed, place)
    assert both.filter("encoded_key = key and encoded_value = value").count() == typed.count() == renewed.count()
    same = renewed.join(records.select(*place, F.col("value").alias("before")), place).filter("value = before").count()
    data = records.filter("topic <> '_schemas'").count()
    assert 0.3 * data < same < renewed.count() and 0.95 * data < renewed.count() < data
