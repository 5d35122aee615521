"""Shared steps of the text operators: Arrow batches, word splitting, stored tables."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidewater.session import shared_folder

# Lower-cases A-Z and turns every ASCII byte that is neither a letter nor a
# digit into a blank. Bytes of other scripts stay, so splitting the result
# gives the words of the text.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` refers to it in a loop."""
    return F.transform(F.array(value), use)[0]


def once(shared: dict, name: str, make: Callable[[], object]):
    """An object built from a broadcast dict on first use in a worker and kept there for later tasks."""
    if name not in shared:
        shared[name] = make()
    return shared[name]


def map_texts(docs: DataFrame, keep: list[str], text: str, fn: Callable[[list], dict], columns: dict[str, str],
              rows: int = 512) -> DataFrame:
    """Apply ``fn`` to the UTF-8 texts of each Arrow batch, a few hundred at a time.

    ``fn`` gets a list of bytes (None for null) and returns a list per output
    column. The ``keep`` columns pass through unchanged; no other column of
    ``docs`` is read, so names there cannot clash.
    """
    source = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    schema = ", ".join([f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep]
                       + [f"`{c}` {t}" for c, t in columns.items()])
    types = {f.name: to_arrow_type(f.dataType) for f in
             StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in columns.items()))}

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                got = fn(part.column(len(keep)).cast(pa.large_binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [pa.array(got[c], t) for c, t in types.items()],
                    names=[*keep, *columns])

    return source.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = shared_folder(spark, "corpus", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def only_ids(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id, which may be null, is among those of ``chosen``; all columns stay."""
    ids = chosen.select(F.col(id_col).alias("__chosen"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["__chosen"]), "left_semi")
