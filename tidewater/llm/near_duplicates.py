"""Near-duplicate documents by MinHash signatures in an inverted index.

A document is the set of its word shingles. Its signature keeps, for each of a number of
hash functions, the least value over the set; two documents agree in a coordinate
with a probability equal to the similarity of their sets. The index posts a document under
each (coordinate, value) pair. Pairs that agree often enough are compared on their full sets.

Three things keep the work in proportion to the input, whatever repeats:

- Documents with equal sets form one class, and one of them stands for all.
- A pair that agrees in at least ``t`` of ``k`` coordinates shares one of each
  document's ``k - t + 1`` rarest values, so only those are posted; values that
  many documents share are skipped unless a document has little else.
- Each posting list's documents are first linked to its most central one alone, whose
  values are the most common: of an original and its edited copies, the original. What
  remains are pairs between groups that this didn't join, and only those are formed.
- Each set also has a bitmap that says for 512 parts of all shingles whether it holds an odd
  number of them. Two sets differ in at least as many shingles as their bitmaps in bits,
  which rules out most pairs of a large group that fall short of the wanted similarity.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tidewater.llm.components import components
from tidewater.llm.texts import map_texts, stored
from tidewater.sources.tables import read_table

# Coordinates that are posted, and how many of them a pair must share. At a
# similarity of 0.8 a pair shares fewer with a probability of 1 in 20 million.
POSTED, SHARED = 28, 10
# Packed coordinates that are counted before the full sets are compared: seven
# 8-bit values in each of eight numbers. 27 or fewer of 56 agree once in 10 million.
PACKED, PER_NUMBER, AGREE = 8, 7, 28

PARTS = 512

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(1, 1 << 63, PACKED * PER_NUMBER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(1, 1 << 63, PACKED * PER_NUMBER, dtype=np.uint64)


def blank_words(text: bytes | None) -> list[bytes]:
    """Words split at white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def shingle_set(text: bytes | None, size: int) -> frozenset:
    """Distinct runs of ``size`` words; of a shorter text the whole sequence."""
    ws = blank_words(text)
    if len(ws) < size:
        return frozenset([tuple(ws)] if ws else [])
    return frozenset(zip(*(ws[i:] for i in range(size))))


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles."""
    h = np.array(list(map(xxhash.xxh3_64_intdigest, blank_words(text))), dtype=np.uint64)
    if not len(h):
        return h
    n = max(1, len(h) - size + 1)
    out = np.full(n, len(h[:size]), np.uint64)
    for i in range(min(size, len(h))):
        out = (out ^ h[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketch(text: bytes | None, size: int) -> tuple:
    """Set size, a digest of the set, the posted values, the packed signature and the bitmap of odd parts."""
    h = shingle_hashes(text, size)
    if not len(h):
        return 0, None, None, None, None
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(h), 4096):  # bounded memory for very long texts
        values = h[part:part + 4096, None] * FACTORS + SHIFTS
        least = np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0))
    low = (least * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(56)).reshape(PACKED, PER_NUMBER)
    packed = (low << (np.arange(PER_NUMBER, dtype=np.uint64) * np.uint64(8))).sum(axis=1)
    digest = xxhash.xxh3_128_digest(h.tobytes())
    odd = np.bincount((h >> np.uint64(40)).astype(np.int64) % PARTS, minlength=PARTS) & 1
    return (len(h), digest, (least[:POSTED] >> np.uint64(16)).astype(np.int64).tolist(), packed.astype(np.int64).tolist(),
            np.packbits(odd.astype(np.uint8)).view(np.int64).tolist())


def agreeing(a: Column, b: Column) -> Column:
    """How many packed coordinates of two signatures are equal, in integer arithmetic.

    A byte of ``x`` is zero where both agree. Adding 0x7F to its low seven bits
    sets the high bit unless they are all zero.
    """
    low, high = F.lit(0x7F7F7F7F7F7F7F), F.lit(0x80808080808080)
    total = F.lit(0)
    for i in range(PACKED):
        x = a[i].bitwiseXOR(b[i])
        filled = (x.bitwiseAND(low) + low).bitwiseOR(x).bitwiseAND(high)
        total = total + PER_NUMBER - F.bit_count(filled)
    return total


def link_duplicates(docs: DataFrame, similarity_pct: int = 80, shingle: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity_pct`` percent.

    One row per input row: the id column, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (the id is
    that smallest one). Documents without words have no shingles and stay alone. Rows
    that share an id count as one document, linked to all that any of its texts
    resembles. A row with a null id joins no group: its component is null and it is kept.
    An empty table gives an empty one.

    The signatures are sized for a similarity of 80 percent, so lower limits are refused.
    """
    if similarity_pct < 80:
        raise ValueError("similarity_pct must be at least 80: shorter signatures would lose links below it")
    names = ["n_shingles", "digest", "posted", "packed", "odd"]
    sketches = stored(map_texts(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), ["doc_id"], "text",
        lambda texts: dict(zip(names, map(list, zip(*(sketch(t, shingle) for t in texts))))) if texts
        else {n: [] for n in names},
        {"n_shingles": "bigint", "digest": "binary", "posted": "array<bigint>", "packed": "array<bigint>",
         "odd": "array<bigint>"}), "sketches")
    # One member stands for each class of equal sets.
    named = sketches.filter("doc_id is not null and digest is not null")
    classes = stored(named.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    nodes = stored(named.join(classes, (named.digest == classes.digest) & (named.doc_id == classes.node))
                   .select("node", "n_shingles", "posted", "packed", "odd").dropDuplicates(["node", "posted"]), "nodes")
    postings = stored(post(nodes), "postings")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("string").alias("text")).filter("text is not null")

    # Each list's documents against its most central one.
    hubs = postings.groupBy("coordinate", "value").agg(F.max_by(
        F.struct("node", "packed", "odd", "n_shingles"), F.struct("common", "node")).alias("hub"))
    first = (postings.join(hubs, ["coordinate", "value"])
             .filter((F.col("node") != F.col("hub.node")) & close("", "hub.", similarity_pct))
             .select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct())
    same = named.join(classes, "digest").filter("doc_id <> node").select(F.col("node").alias("a"),
                                                                         F.col("doc_id").alias("b"))
    links = stored(confirmed(first, texts, similarity_pct, shingle), "first_links")
    groups = stored(components(links), "groups")

    # Pairs between the groups of a list: all that lie outside its largest group, against the others.
    placed = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("coordinate", "value", "component").count()
    mixed = (sizes.groupBy("coordinate", "value")
             .agg(F.count("*").alias("groups"), F.max_by("component", F.struct("count", "component")).alias("largest"))
             .filter("groups > 1").drop("groups"))
    # A pair that meets in several lists is formed in one: that of the least hash both are posted under.
    entry = F.hash("coordinate", "value")
    entries = postings.groupBy("node", "packed").agg(F.collect_set(entry).alias("entries"))
    open_lists = stored(placed.join(mixed, ["coordinate", "value"]).join(entries, ["node", "packed"]), "open_lists")
    x = open_lists.filter("component <> largest").alias("x")
    y = open_lists.alias("y")
    second = (x.join(y, ["coordinate", "value"])
              .filter((F.col("x.component") != F.col("y.component"))
                      & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
                      & close("x.", "y.", similarity_pct)
                      & (F.array_min(F.array_intersect("x.entries", "y.entries")) == entry))
              .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    links = links.union(confirmed(second, texts, similarity_pct, shingle)).union(same)
    groups = stored(components(links), "components")

    own = sketches.select("doc_id", "n_shingles")
    component = F.coalesce("component", "doc_id")
    return (own.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def post(nodes: DataFrame) -> DataFrame:
    """Postings of each document under its rarest shared (coordinate, value) pairs."""
    pairs = nodes.select("node", "n_shingles", "packed", "odd", F.posexplode("posted").alias("coordinate", "value"))
    counts = pairs.groupBy("coordinate", "value").count().filter("count > 1")
    # Values of a single document link nothing. They are its rarest, so they take the first places.
    rarest = W.partitionBy("node", "packed").orderBy("count", "coordinate", "value")
    shared = (pairs.join(counts, ["coordinate", "value"])
              .withColumn("place", F.row_number().over(rarest))
              .withColumn("alone", POSTED - F.count("*").over(W.partitionBy("node", "packed")))
              .withColumn("common", F.sum("count").over(W.partitionBy("node", "packed"))))
    return (shared.filter(F.col("alone") + F.col("place") <= POSTED - SHARED + 1)
            .select("coordinate", "value", "node", "n_shingles", "packed", "odd", "common"))


def close(a: str, b: str, similarity_pct: int) -> Column:
    """Whether set sizes, bitmaps and packed signatures allow the wanted similarity."""
    x, y = F.col(a + "n_shingles"), F.col(b + "n_shingles")
    bits = sum(F.bit_count(F.col(a + "odd")[i].bitwiseXOR(F.col(b + "odd")[i])) for i in range(PARTS // 64))
    # The sets share at most (x + y - apart) / 2 shingles and together have at least (x + y + apart) / 2.
    apart = F.greatest(bits, F.abs(x - y))
    return ((100 * (x + y - apart) >= similarity_pct * (x + y + apart))
            & (agreeing(F.col(a + "packed"), F.col(b + "packed")) >= AGREE))


def confirmed(pairs: DataFrame, texts: DataFrame, similarity_pct: int, shingle: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    kind = pairs.schema["a"].dataType.simpleString()

    def run(batches):
        last, known = None, frozenset()
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].as_py().encode() for c in (2, 3))
                if a != last:
                    last, known = a, shingle_set(a, shingle)
                other = shingle_set(b, shingle)
                common = len(known & other)
                keep.append(100 * common >= similarity_pct * (len(known) + len(other) - common))
            yield batch.select(["a", "b"]).filter(keep)

    return both.mapInArrow(run, f"a {kind}, b {kind}")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return link_duplicates(read_table(spark, tables, "documents"))
