"""Message-topic records: selecting a topic and decoding JSON values.

A topic record has (topic, partition, offset, key, value, timestamp); key and
value are text. Values are parsed into Spark's VARIANT type once, so field
access can tell a JSON string from a number, an object or a missing field,
and a value that is not valid JSON parses to null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic(records: DataFrame, name: str) -> DataFrame:
    return records.where(F.col("topic") == name)


def parsed(value: Column | str = "value") -> Column:
    """VARIANT of a JSON text, null when the text is not exactly one JSON value.

    The parser alone ignores what follows a value. Placed in an array before a
    known text, the value must be followed by that text at once.
    """
    c = F.col(value) if isinstance(value, str) else value
    framed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"end"]')))
    alone = (F.try_variant_get(framed, "$[1]", "string") == "end") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(framed, "$[0]", "variant"))


def is_object(j: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(j).startswith("OBJECT"), F.lit(False))


def string_field(j: Column, name: str) -> Column:
    """A field's value when it is a JSON string; null when missing, null or of another type."""
    v = F.try_variant_get(j, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(j, f"$.{name}", "string"))


def text_field(j: Column, name: str) -> Column:
    """A field as given: strings as they are, other values as their JSON text."""
    return F.try_variant_get(j, f"$.{name}", "string")


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text (with a zone such as Z) as a timestamp; null when unreadable."""
    return F.try_to_timestamp(text)


def json_records(records: DataFrame, name: str) -> DataFrame:
    """Records of one topic with their parsed value as ``_j`` and an ``_object`` flag."""
    # An object may repeat a key; the last value counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    r = topic(records, name).withColumn("_j", parsed("value"))
    return r.withColumn("_object", is_object(F.col("_j")))


def quarantine(records: DataFrame, name: str) -> DataFrame:
    """Records of a topic whose value is null or not a JSON object."""
    r = json_records(records, name)
    return r.where(~F.col("_object")).select("topic", "partition", "offset", F.col("value").alias("raw_value"))
