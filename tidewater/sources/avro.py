"""Avro topics whose records name their schema in a registry.

A framed key or value is a zero byte, the schema id in four big-endian bytes, and an Avro body. The
registry is a topic too: each of its JSON values gives a schema's subject (the data topic with ``-key``
or ``-value``), version, id and text. Schemas are compiled once per task into functions
that read or write one value; records are decoded in Arrow batches and typed in the newest schema.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.sources.topics import parsed, text_field

REGISTRY_TOPIC = "_schemas"
SPARK_TYPES = {"null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
               "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(), "string": T.StringType()}
# Python types whose values a branch of a union can hold.
HOLDS = {"null": type(None), "boolean": bool, "int": int, "long": int, "float": float, "double": (float, int), "bytes": bytes,
         "string": str, "record": dict, "map": dict, "array": list, "enum": str, "fixed": bytes}


class DamagedRecord(ValueError):
    """Bytes that are not a value of their schema."""


Reader = Callable[[bytes, int], tuple[Any, int]]
Writer = Callable[[Any], bytes]


def kind_of(schema) -> str:
    return "union" if isinstance(schema, list) else schema["type"] if isinstance(schema, dict) else schema


def read_long(data: bytes, at: int) -> tuple[int, int]:
    """Variable-length number: seven bits a byte, lowest first, the sign in the lowest bit."""
    n = shift = 0
    while True:
        if at >= len(data) or shift > 63:
            raise DamagedRecord("a number is cut off or too long")
        n |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            if n >> 64:
                raise DamagedRecord("a number needs more than 64 bits")
            return (n >> 1) ^ -(n & 1), at


def read_int(data: bytes, at: int) -> tuple[int, int]:
    n, at = read_long(data, at)
    if not -(1 << 31) <= n < 1 << 31:
        raise DamagedRecord("a number needs more than 32 bits")
    return n, at


def write_long(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = read_long(data, at)
    if not 0 <= size <= len(data) - at:
        raise DamagedRecord("a text or byte value is cut off")
    return data[at:at + size], at + size


def read_text(data: bytes, at: int) -> tuple[str, int]:
    raw, at = read_bytes(data, at)
    try:
        return raw.decode(), at
    except UnicodeDecodeError as e:
        raise DamagedRecord("a text is not UTF-8") from e


def packed(form: str) -> tuple[Reader, Writer]:
    """Numbers of fixed size."""
    size = struct.calcsize(form)

    def read(data, at):
        if at + size > len(data):
            raise DamagedRecord("a number is cut off")
        return struct.unpack_from(form, data, at)[0], at + size

    return read, lambda value: struct.pack(form, value)


def read_boolean(data: bytes, at: int) -> tuple[bool, int]:
    if data[at:at + 1] not in (b"\0", b"\1"):
        raise DamagedRecord("a boolean is neither 0 nor 1")
    return data[at] == 1, at + 1


def with_size(raw: bytes) -> bytes:
    return write_long(len(raw)) + raw


PLAIN: dict[str, tuple[Reader, Writer]] = {
    "null": (lambda data, at: (None, at), lambda value: b""), "boolean": (read_boolean, lambda value: bytes([value])),
    "int": (read_int, write_long), "long": (read_long, write_long), "float": packed("<f"), "double": packed("<d"),
    "bytes": (read_bytes, with_size), "string": (read_text, lambda value: with_size(value.encode()))}


def compiled(schema) -> tuple[Reader, Writer]:
    """Functions that read and write one value of a schema."""
    kind = kind_of(schema)
    if kind in PLAIN:
        return PLAIN[kind]
    if kind == "union":
        branches = [compiled(s) for s in schema]

        def read_branch(data, at):
            branch, at = read_long(data, at)
            if not 0 <= branch < len(branches):
                raise DamagedRecord("a union has no such branch")
            return branches[branch][0](data, at)

        def write_branch(value):
            for i, s in enumerate(schema):
                if isinstance(value, HOLDS[kind_of(s)]) and (kind_of(s) == "boolean" or not isinstance(value, bool)):
                    return write_long(i) + branches[i][1](value)
            raise TypeError(f"no branch of {schema} holds a {type(value).__name__}")

        return read_branch, write_branch
    if kind == "record":
        fields = [(f["name"], *compiled(f["type"])) for f in schema["fields"]]

        def read_record(data, at):
            row = {}
            for name, read, _ in fields:
                row[name], at = read(data, at)
            return row, at

        return read_record, lambda row: b"".join(write(row[name]) for name, _, write in fields)
    if kind == "enum":
        symbols = schema["symbols"]

        def read_symbol(data, at):
            i, at = read_long(data, at)
            if not 0 <= i < len(symbols):
                raise DamagedRecord("an enum has no such symbol")
            return symbols[i], at

        return read_symbol, lambda value: write_long(symbols.index(value))
    if kind == "fixed":
        size = schema["size"]

        def read_fixed(data, at):
            if at + size > len(data):
                raise DamagedRecord("a fixed value is cut off")
            return data[at:at + size], at + size

        return read_fixed, lambda value: value
    if kind in ("array", "map"):
        read_item, write_item = compiled(schema["items" if kind == "array" else "values"])

        def read_blocks(data, at):
            items = []
            while True:
                count, at = read_long(data, at)
                if count == 0:
                    return (items if kind == "array" else dict(items)), at
                if count < 0:  # the block's size in bytes follows
                    count, (_, at) = -count, read_long(data, at)
                for _ in range(count):
                    key = None
                    if kind == "map":
                        key, at = read_text(data, at)
                    before = at
                    item, at = read_item(data, at)
                    if at == before and count > len(data):
                        raise DamagedRecord("a block has more items than bytes")
                    items.append(item if kind == "array" else (key, item))

        def write_blocks(value):
            rows = value if kind == "array" else value.items()
            body = b"".join(write_item(v) if kind == "array" else with_size(v[0].encode()) + write_item(v[1]) for v in rows)
            return (write_long(len(value)) + body if value else b"") + b"\0"

        return read_blocks, write_blocks
    raise ValueError(f"unknown Avro type {kind}")


def spark_type(schema) -> T.DataType:
    """The Spark type that holds a schema's values; a union holds null and one other type."""
    kind = kind_of(schema)
    if kind in SPARK_TYPES:
        return SPARK_TYPES[kind]
    if kind == "union":
        others = [s for s in schema if s != "null"]
        if len(others) != 1:
            raise ValueError(f"a column can't hold the union {schema}")
        return spark_type(others[0])
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in schema["fields"]])
    if kind == "array":
        return T.ArrayType(spark_type(schema["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(schema["values"]))
    return T.StringType() if kind == "enum" else T.BinaryType()


@dataclass
class Registry:
    """Schemas by subject and id, and the id of each subject's newest version."""

    schemas: dict[str, dict[int, Any]] = field(default_factory=dict)
    newest: dict[str, int] = field(default_factory=dict)

    def schema(self, subject: str):
        return self.schemas[subject][self.newest[subject]]


def read_registry(records: DataFrame) -> Registry:
    """The schemas of a registry topic, whose records are few: one per version of a topic's schema."""
    value = parsed(F.col("value").cast("string"))
    rows = (records.filter(F.col("topic") == REGISTRY_TOPIC).select(value.alias("v"))
            .select(text_field(F.col("v"), "subject").alias("subject"), text_field(F.col("v"), "schema").alias("schema"),
                    text_field(F.col("v"), "version").cast("int").alias("version"), text_field(F.col("v"), "id").cast("long").alias("id"))
            .filter("subject is not null and schema is not null and id is not null").orderBy("version").collect())
    found = Registry()
    for row in rows:
        found.schemas.setdefault(row.subject, {})[row.id] = json.loads(row.schema)
        found.newest[row.subject] = row.id
    return found


def upgraded(row: dict, schema) -> dict:
    """A record in a newer schema: fields match by name, new ones take their default, unknown ones go."""
    return {f["name"]: row[f["name"]] if f["name"] in row else default_of(f) for f in schema["fields"]}


def default_of(new_field: dict):
    if "default" not in new_field:
        raise DamagedRecord(f"the older schema lacks {new_field['name']}, which has no default")
    value, kind = new_field["default"], kind_of(new_field["type"])
    return value.encode("latin-1") if kind in ("bytes", "fixed") else value


class Codec:
    """Reads and writes the framed keys or values of one subject."""

    def __init__(self, registry: Registry, subject: str):
        self.readers = {i: compiled(s)[0] for i, s in registry.schemas.get(subject, {}).items()}
        if self.readers:
            self.newest, self.schema = registry.newest[subject], registry.schema(subject)
            self.write = compiled(self.schema)[1]

    def decode(self, data: bytes | None) -> tuple[dict, int]:
        """A record in the newest schema, and the id of the schema that it was written in."""
        if data is None or len(data) < 5 or data[0] != 0:
            raise DamagedRecord("not framed")
        written = int.from_bytes(data[1:5], "big")
        if written not in self.readers:
            raise DamagedRecord("unknown schema")
        row, end = self.readers[written](data, 5)
        if end != len(data):
            raise DamagedRecord("bytes are left over")
        return (row if written == self.newest else upgraded(row, self.schema)), written

    def encode(self, row: dict) -> bytes:
        return b"\0" + self.newest.to_bytes(4, "big") + self.write(row)

    def renew(self, data: bytes | None) -> bytes:
        """The same data in the newest schema; bytes that are in it already stay as they are."""
        row, written = self.decode(data)
        return data if written == self.newest else self.encode(row)


def convert(df: DataFrame, names: list[str], make: Callable[[], Callable[..., list]], schema: T.StructType) -> DataFrame:
    """Replace ``key`` and ``value`` by what a function made once per task gives for ``names``; the last columns are new."""
    rest = [c for c in df.columns if c not in ("key", "value")]

    def run(batches):
        fn = make()
        for batch in batches:
            part = pa.Table.from_batches([batch])
            rows = [fn(*row) for row in zip(*(part[c].to_pylist() for c in names), strict=True)]
            new = schema.fields[len(rest):]
            columns = zip(*rows) if rows else [()] * len(new)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *(
                pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, new, strict=True))], schema.names)

    return df.mapInArrow(run, schema)


def decode_topic(records: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Records of an Avro topic with ``key`` and ``value`` as typed structs of their newest schemas.

    ``damage`` says why a record can't be read; its key and value are then null. It is null for sound records.
    Other columns stay. Both subjects of the topic must be registered.
    """

    def make():
        codecs = [Codec(registry, f"{topic}-{part}") for part in ("key", "value")]

        def decode(*parts):
            try:
                return [*(codec.decode(data)[0] for codec, data in zip(codecs, parts, strict=True)), None]
            except DamagedRecord as e:
                return [None, None, str(e)]

        return decode

    rest = [f for f in records.schema if f.name not in ("key", "value")]
    typed = [T.StructField(part, spark_type(registry.schema(f"{topic}-{part}"))) for part in ("key", "value")]
    return convert(records.filter(F.col("topic") == topic), ["key", "value"], make,
                   T.StructType([*rest, *typed, T.StructField("damage", T.StringType())]))


BINARY = [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]


def encode_topic(rows: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Typed ``key`` and ``value`` structs back as framed bytes in their newest schemas; other columns stay."""

    def make():
        codecs = [Codec(registry, f"{topic}-{part}") for part in ("key", "value")]
        return lambda *row: [codec.encode(value) for codec, value in zip(codecs, row, strict=True)]

    rest = [f for f in rows.schema if f.name not in ("key", "value")]
    return convert(rows, ["key", "value"], make, T.StructType([*rest, *BINARY]))


def renew_records(records: DataFrame, registry: Registry) -> DataFrame:
    """Data records of all Avro topics, rewritten in the newest schemas; ``damage`` says why one can't be.

    Damaged records keep their bytes. Records of topics without registered schemas are damaged.
    """

    def make():
        codecs: dict[str, Codec] = {}

        def renew(topic, *parts):
            try:
                out = []
                for part, data in zip(("key", "value"), parts, strict=True):
                    subject = f"{topic}-{part}"
                    if subject not in codecs:
                        codecs[subject] = Codec(registry, subject)
                    out.append(codecs[subject].renew(data))
                return [*out, None]
            except DamagedRecord as e:
                return [*parts, str(e)]

        return renew

    data = records.filter(F.col("topic") != REGISTRY_TOPIC)
    rest = [f for f in data.schema if f.name not in ("key", "value")]
    return convert(data, ["topic", "key", "value"], make, T.StructType([*rest, *BINARY, T.StructField("damage", T.StringType())]))
