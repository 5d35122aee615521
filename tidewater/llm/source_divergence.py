"""How the word use of each source differs from its language's and from that of other sources.

Only terms that enough documents of a language hold take part. They are found by iceberg prefix
refinement: byte prefixes of the terms are counted level by level, each level extending only the
prefixes that enough documents hold, until whole terms remain. The long tail of rare terms
is thus dropped inside the tasks that read the texts and is neither shuffled nor stored.

Shares are whole numbers in parts per billion, with one added to every count. A divergence is the
chi-squared distance of two shares, rounded down, so equal inputs give equal results everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tidewater.llm.texts import stored
from tidewater.sources.tables import read_table

# Lower-cases A-Z, keeps letters and all characters beyond ASCII, and blanks the rest.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Prefix lengths in bytes of the refinement levels.
WIDTHS = (6, 12)
# Size of the bitmap that tells tasks which prefixes of a level live on. A prefix that shares a bit
# with a living one is counted on for nothing; the exact counts at the end decide.
BITS = 1 << 25
# Bytes of text split into terms at once, rows of documents by terms held in a task before their counts
# are passed on, and cells of a block of terms by sources.
PIECE, HELD, CELLS = 1 << 20, 1_500_000, 2_000_000


def bits_of(lang: str, prefixes: Iterable[bytes]) -> np.ndarray:
    """Places of a language's prefixes in the bitmap of their level."""
    return np.fromiter(map(crc32, prefixes, repeat(crc32(lang.encode()))), np.int64) % BITS


def living(lang: str, terms: list[bytes], levels: list[bytes]) -> np.ndarray:
    """For each term, whether enough documents hold its longest counted prefix."""
    if not levels:
        return np.ones(len(terms), bool)
    # A term that ends before the last width is its own prefix at the level of its length.
    bits = bits_of(lang, map(itemgetter(slice(WIDTHS[len(levels) - 1])), terms))
    level = np.searchsorted(WIDTHS[:len(levels) - 1], np.fromiter(map(len, terms), np.int64))
    return (np.choose(level, [np.frombuffer(bitmap, np.uint8)[bits >> 3] for bitmap in levels]) >> (bits & 7) & 1).astype(bool)


def count_terms(docs: DataFrame, levels: list[bytes], whole: bool) -> DataFrame:
    """Documents and occurrences of the terms, or of their prefixes at the next level, that may still be kept.

    ``docs`` has ``lang``, ``source`` and ``text``. Each task adds up its own documents first, so
    ``lang``, ``source``, ``term``, ``n`` and ``docs`` are partial counts; prefixes are counted by language alone.
    """
    known = docs.sparkSession.sparkContext.broadcast(levels)
    shorter = WIDTHS[len(levels) - 1] if levels and not whole else 0
    groups = ["lang", "source"] if whole else ["lang"]

    def found(batch):
        """Each document's terms with their uses, in one table per piece of the texts."""
        keys = {name: batch.column(i).dictionary_encode() for i, name in enumerate(groups)}
        pieces = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(), dtype=np.int64) // PIECE
        for start, end in pairwise([*np.flatnonzero(np.diff(pieces, prepend=-1)), len(pieces)]):
            texts = batch.column(2).slice(start, end - start).cast(pa.large_binary()).to_pylist()
            letters = pa.array([text.translate(LETTER_BYTES) for text in texts], pa.large_binary())
            split = pc.ascii_split_whitespace(letters.view(pa.large_string()))
            terms = split.flatten().cast(pa.binary())
            terms = (terms if whole else pc.binary_slice(terms, 0, WIDTHS[len(levels)])).dictionary_encode()
            size = max(1, len(terms.dictionary))
            pairs, n = np.unique(pc.list_parent_indices(split).to_numpy() * size + terms.indices.to_numpy(), return_counts=True)
            doc, code = np.divmod(pairs, size)
            yield pa.table({name: key.take(pa.array(doc + start)) for name, key in keys.items()}
                           | {"term": pa.DictionaryArray.from_arrays(code.astype(np.int32), terms.dictionary), "n": n.astype(np.int32)})

    def counted(tables):
        """Counts per group and term, without the terms that too few documents hold."""
        table = pa.concat_tables(tables).unify_dictionaries().combine_chunks()
        table = table.group_by([*groups, "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        lang, term = (table[name].combine_chunks() for name in ("lang", "term"))
        terms, codes = term.dictionary, term.indices.to_numpy()
        long = pc.binary_length(terms).to_numpy() > shorter  # splitting leaves empty terms at blank ends
        for i, name in enumerate(lang.dictionary.to_pylist()):
            rows = np.flatnonzero((lang.indices.to_numpy() == i) & long[codes])
            own = np.unique(codes[rows])
            lives = np.zeros(len(terms), bool)
            lives[own] = living(name, terms.take(pa.array(own)).to_numpy(zero_copy_only=False).tolist(), known.value)
            part = table.take(rows[lives[codes[rows]]])
            same = lambda value, n=len(part): pa.repeat(pa.scalar(value), n)
            yield from pa.table({
                "lang": same(name), "source": part["source"].cast(pa.string()) if whole else same(""),
                "term": part["term"].cast(pa.binary()), "n": part["n_sum"], "docs": part["n_count"]}).combine_chunks().to_batches(50_000)

    def run(batches):
        held = []
        for batch in batches:
            for table in found(batch):
                held.append(table)
                if sum(map(len, held)) > HELD:
                    yield from counted(held)
                    held.clear()
        if held:
            yield from counted(held)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term binary, n bigint, docs bigint")


def living_prefixes(docs: DataFrame, least: int) -> list[bytes]:
    """One bitmap per refinement level of the prefixes that at least ``least`` documents of a language hold."""
    levels: list[bytes] = []
    for _ in WIDTHS:
        kept = (count_terms(docs, levels, whole=False).groupBy("lang", "term")
                .agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least)
                .withColumn("bit", F.crc32(F.concat(F.col("lang").cast("binary"), "term")) % BITS))  # as bits_of has it
        words = (kept.groupBy(F.expr("bit div 64").alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
        bitmap = np.zeros(BITS // 64, np.int64)  # of fixed size, however many prefixes live
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        levels.append(bitmap.astype("<i8").tobytes())
    return levels


def share(count: Column | int, total: Column, terms: Column) -> Column:
    """Parts per billion of a term, rounded down, plus one.

    The long division takes two steps of few digits, so whole numbers hold it up to 10^13 uses of a term.
    """
    div = lambda a, b: F.call_function("div", a, b)
    part, whole = (F.lit(count) + 1) * 100_000, total + terms
    return F.when(terms > 0, div(part, whole) * 10_000 + div(part % whole * 10_000, whole) + 1).otherwise(1).cast("bigint")


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare_block(table: pa.Table) -> pa.Table:
    """Distances between all sources of a language, summed over one block of its terms.

    Rows without a term give each source's share of terms that it lacks.
    """
    source, p = table["source"].to_numpy(), table["p"].to_numpy()
    terms = table["term"].combine_chunks().dictionary_encode()
    base = terms.is_null().to_numpy(zero_copy_only=False)
    row = terms.indices.drop_null().to_numpy()
    numbers, absent = np.sort(source[base]), p[base][np.argsort(source[base])]
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[np.searchsorted(numbers, source[~base]), row] = p[~base]
    sums = [((mine - shares) ** 2 // shares).sum(axis=1) for mine in shares]
    n = len(numbers)
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * (n * n), pa.string()), "a": np.repeat(numbers, n),
                     "b": np.tile(numbers, n), "value": np.concatenate(sums).astype(np.int64)})


def audit_sources(docs: DataFrame, least: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Compare the word use of every source with its language's and with the language's other sources.

    A term is a run of letters, with A-Z in lower case. Each language keeps the terms that at least
    ``least`` of its documents hold. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for ``part`` "pair", the distance to each other source over all kept terms; for "term", the ``top`` kept
    terms that the source uses more than its language does. Ranks start at the greatest value; equal ones
    follow the order of the items' bytes.

    Null texts, languages and sources count as empty ones, repeated rows as documents of their own. A source
    without kept terms is compared as well; in a language without any, all distances are 0. No rows give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    # Tasks have added up their own counts, so one shuffle brings a term's few remaining rows together.
    counts = (count_terms(docs, living_prefixes(docs, least), whole=True).repartition("lang", "term")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = W.partitionBy("term", "lang")  # sorting compares terms first, which seldom tie
    kept = stored(counts.withColumns({"docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term),
                                      "first": F.min("source").over(term) == F.col("source")})
                  .filter(F.col("docs") >= least).drop("docs"), "kept_terms")

    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    groups = stored(docs.select("lang", "source").distinct()
                    .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(languages, "lang", "left").na.fill(0)
                    .withColumn("number", F.row_number().over(W.partitionBy("lang").orderBy("source")).cast("bigint")), "sources")
    cells = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    use = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    over = cells.withColumn("q", use).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
        distance(F.col("p"), F.col("q")).alias("value"))

    size = groups.agg(F.sum("terms")).first()[0] or 0
    blocks = 1 + size // CELLS
    missing = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                            F.lit(None).cast("binary").alias("term"), F.col("number").alias("source"),
                            share(0, F.col("total"), F.col("terms")).alias("p"))
    present = cells.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "term",
                           F.col("number").alias("source"), "p")
    sums = (present.union(missing).groupBy("lang", "block")
            .applyInArrow(compare_block, "lang string, a bigint, b bigint, value bigint")
            .filter("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    name = lambda number, column: groups.select("lang", F.col("number").alias(number), F.col("source").alias(column))
    pairs = (sums.join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(over).filter(F.col("rank") <= top))


def run_source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Word use of all sources of the documents."""
    return audit_sources(read_table(spark, tables, "documents"))
