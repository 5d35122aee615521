"""Document fingerprints that tell how much two texts differ.

A fingerprint is an invertible Bloom lookup sketch of the text's passages. Each
passage's digest is added (by exclusive or) to one cell in each of three tables. Subtracting
two fingerprints removes what the texts share; cells that then hold one digest
give it away, and taking it out of its other cells frees further ones. If this
gets stuck because too much differs, the two texts are sketched anew with more cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tidewater.llm.texts import let
from tidewater.sources.tables import read_table

TABLES = 3
# Cells per table: of the fingerprint itself, and of the retries. More are tried as texts need them.
CELLS = (32, 128, 1024)
CHECK_BITS = 24
ROUNDS = 40


def with_check(prefix: Column) -> Column:
    """A digest of 40 given bits and 24 bits computed from them, which mixed cells don't satisfy."""
    return F.shiftleft(prefix, CHECK_BITS).bitwiseOR(F.xxhash64(prefix).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def passage_digests(text: Column) -> Column:
    """Distinct digests of a text's passages, which end at line breaks and sentence ends."""
    parts = F.filter(F.split(text, r"\n|\. "), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: with_check(F.shiftright(F.xxhash64(p), CHECK_BITS))))


def cell_of(digest: Column, table: int, cells: int) -> Column:
    """The digest's cell in one of the tables; every table uses other bits of it."""
    return F.shiftright(digest, CHECK_BITS + 12 * table).bitwiseAND(F.lit(cells - 1))


def xor_all(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a.bitwiseXOR(v))


def sketch(digests: Column, cells: int) -> Column:
    """Cells of the three tables, one after the other."""
    group = min(cells, 32)

    def table(t: int) -> Column:
        def part(g: Column) -> Column:
            own = F.filter(digests, lambda d: F.shiftright(cell_of(d, t, cells), 5) == g) if cells > 32 else digests
            return let(own, lambda ds: F.transform(F.sequence(F.lit(0), F.lit(group - 1)), lambda i: xor_all(
                F.filter(ds, lambda d: cell_of(d, t, cells).bitwiseAND(F.lit(group - 1)) == i))))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(cells // group - 1)), part))

    return F.concat(*(table(t) for t in range(TABLES)))


def differing(difference: Column, cells: int) -> Column:
    """Digests recovered from the difference of two sketches; null if some remain hidden."""
    state = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))

    def peel(s: Column) -> Column:
        single = F.array_distinct(F.filter(
            s["cells"], lambda c: (c != 0) & (c == with_check(F.shiftright(c, CHECK_BITS)))))

        def without(ds: Column) -> Column:
            return F.struct(F.zip_with(s["cells"], sketch(ds, cells), lambda a, b: a.bitwiseXOR(b)).alias("cells"),
                            F.concat(s["found"], ds).alias("found"), (F.size(ds) > 0).alias("going"))

        return let(single, without)

    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, lambda s, _: F.when(s["going"], peel(s)).otherwise(s))
    return let(end, lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' passages that the other has too, from 0 to 1.

    ``a`` and ``b`` hold ``digests`` and the smallest sketch as ``cells``.
    """
    total = F.size(a["digests"]) + F.size(b["digests"])
    subtract = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    tries = [F.array_size(differing(subtract(a["cells"], b["cells"]), CELLS[0]))]
    tries += [F.array_size(differing(subtract(sketch(a["digests"], n), sketch(b["digests"], n)), n)) for n in CELLS[1:]]
    # Texts that differ in more than the largest sketch can hold are compared by their digests.
    tries.append(2 * F.size(F.array_union(a["digests"], b["digests"])) - total)
    return F.when(total == 0, 1.0).otherwise(1 - F.coalesce(*tries) / total)


def fingerprint(text: Column) -> Column:
    """Digests of a text's passages and the cells of its sketch."""
    return let(passage_digests(text), lambda d: F.struct(d.alias("digests"), sketch(d, CELLS[0]).alias("cells")))


def as_text(cells: Column) -> Column:
    """Cells as hexadecimal numbers with dots between; an empty cell as nothing."""
    return F.array_join(F.transform(cells, lambda c: F.when(c == 0, "").otherwise(F.hex(c))), ".")


def with_next_text(docs: DataFrame, bucket_rows: int = 1000, max_buckets: int = 100_000) -> DataFrame:
    """Add ``next_text``: the text of the following document by id; after the last comes the first.

    Documents are dealt into ranges of ids, and the first document of each range is
    copied to the end of the range before it, so no step orders the whole table.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    buckets = max(1, min(max_buckets, rows // bucket_rows))
    width = ((high or 0) - (low or 0)) // buckets + 1
    placed = docs.withColumn("bucket", F.coalesce(F.floor((F.col("doc_id") - (low or 0)) / width), F.lit(-1)))
    # One row per range; their number is bounded, so a single task may order them.
    firsts = placed.groupBy("bucket").agg(F.min("doc_id").alias("doc_id"))
    order = W.partitionBy(F.lit(0)).orderBy("bucket")
    whole = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    guests = firsts.select("bucket", "doc_id", F.coalesce(F.lag("bucket").over(order), F.max("bucket").over(whole))
                           .alias("before"))
    guests = (placed.join(guests.withColumnRenamed("doc_id", "first_id"), "bucket")
              .filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
              .select("doc_id", "text", F.col("before").alias("bucket"), F.lit(True).alias("guest")))
    along = W.partitionBy("bucket").orderBy("guest", "doc_id", F.xxhash64("text"))
    return (placed.select("doc_id", "text", "bucket", F.lit(False).alias("guest")).union(guests)
            .withColumn("next_text", F.lead("text").over(along)))


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, an edited version of it, and compare both and the next document.

    The edited version has the last quarter of the text's characters replaced by as
    many from the start of the next document (by ascending id; after the last comes
    the first). Returns the id column, ``text``, ``edited_text``, ``own`` and ``edited``
    (digests and cells), ``near_edited`` and ``near_next`` (likeness from 0 to 1).

    One row per input row; rows that share an id follow each other. Null texts count as empty, and
    two empty texts are alike. Rows with a null id come before all others.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    along = W.partitionBy("bucket").orderBy("guest", "doc_id", F.xxhash64("text"))
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - quarter),
                      F.substring("next_text", F.lit(1), quarter))
    sketched = (with_next_text(rows).withColumn("own", fingerprint(F.col("text")))
                .withColumn("next", F.lead("own").over(along)).filter(~F.col("guest"))
                .withColumn("edited_text", edited).withColumn("edited", fingerprint(F.col("edited_text"))))
    return sketched.select(F.col("doc_id").alias(id_col), "text", "edited_text", "own", "edited",
                           likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                           likeness(F.col("own"), F.col("next")).alias("near_next"))


def run_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited version and to the next document."""
    return compare_versions(read_table(spark, tables, "documents")).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text(F.col("own.cells")).alias("fingerprint"), as_text(F.col("edited.cells")).alias("edited_fingerprint"),
        "near_edited", "near_next")
