"""Language of documents and web pages from several pieces of evidence.

For each language, Bayes' rule weighs how likely the text's letter sequences are,
how often pages in that language declare the language code that this one declares, and
how common the language is on its host. A host's shares are drawn towards those of
its address suffix, and these towards the shares over all records, the more so the fewer
records there are. All shares come from grouped sums over the whole table.

A text may also be in none of the known languages. These differ from each other by a known
measure, and a text that fits each of them about as badly as their texts fit one another
counts as "other", which then takes part like a language in all further evidence.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import let, map_texts, stored
from tidewater.sources.tables import read_table

SLOTS = 4096  # hashed sequences of three bytes
OTHER = "other"
# A long text's likelihood counts as that of so many sequences, since neighbours depend on each other.
MOST = 60
# Scripts, comments and tags. As in browsers, those that nothing closes reach to the end of the page.
MARKUP = re.compile(rb"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[/!?a-z][^>]*(?:>|\Z)")


def sequences(text: bytes | None) -> np.ndarray:
    """Counts of a text's hashed byte triples; blanks, digits and ASCII punctuation separate words."""
    b = np.frombuffer(b" " + (text or b"").lower() + b" ", np.uint8).astype(np.uint32)
    letter = (b >= 128) | ((b >= 97) & (b <= 122))
    b = np.where(letter, b, 32).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(SLOTS, np.int64)
    h = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    return np.bincount(h[letter[1:-1]], minlength=SLOTS)


def sum_texts(labelled: DataFrame, languages: list[str], size: int, measure: Callable[[bytes | None, int], np.ndarray],
              text_col: str = "text", lang_col: str = "lang") -> np.ndarray:
    """Sums per language of ``size`` numbers that ``measure`` takes of each text whose language is given.

    Each task sums its texts; what reaches the driver is one number per language and place.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .filter(F.col("lang").isin(languages))

    def run(batches):
        sums = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
                sums[lang] = sums.get(lang, 0) + measure(text, languages.index(lang))
        for lang, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * size, "slot": np.arange(size), "n": counts.astype(np.float64)})

    table = np.zeros((len(languages), size))
    for row in rows.mapInArrow(run, "lang string, slot bigint, n double").groupBy("lang", "slot").agg(F.sum("n")).collect():
        table[languages.index(row[0]), row[1]] += row[2]
    return table


def sequence_shares(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """Log shares of byte triples per language. A language without texts is as good as ruled out."""
    table = sum_texts(labelled, languages, SLOTS, lambda text, _: sequences(text))
    # Sequences that a language's texts lack get a part of their share over all languages.
    overall = table.sum(axis=0) + 0.5
    absent = table.sum(axis=1, keepdims=True) == 0
    table += 200 * overall / overall.sum()
    return np.where(absent & ~absent.all(), -50.0, np.log(table / table.sum(axis=1, keepdims=True)))


def least_fits(labelled: DataFrame, languages: list[str], log_shares: np.ndarray) -> np.ndarray:
    """Per language the mean log share of its sequences below which a text is in another language.

    It lies nine tenths of the way from what the language's own texts reach to what those of its nearest neighbour
    do, and at least three standard deviations below the own texts, so that unusual and mixed ones stay.
    """
    size = len(languages)

    def fit(text: bytes | None, own: int) -> np.ndarray:
        counts = sequences(text)
        fits = log_shares @ counts / max(counts.sum(), 1)
        return min(counts.sum(), MOST) * np.array([*fits, fits[own] ** 2, 1.0])

    sums = sum_texts(labelled, languages, size + 2, fit)
    weight = sums[:, -1]
    means = sums[:, :size] / np.maximum(weight, 1)[:, None]  # row: whose texts; column: by whose shares
    own = np.diag(means).copy()
    others = np.where((weight == 0)[:, None] | np.eye(size, dtype=bool), -np.inf, means)
    nearest = np.maximum(others.max(axis=0), log_shares.mean(axis=1))
    # A few texts say little about the spread, so it starts from that of five texts with a deviation of one.
    spread = np.sqrt((np.maximum(sums[:, size] - weight * own ** 2, 0) + 5 * MOST) / (weight + 5 * MOST))
    return np.minimum(0.1 * own + 0.9 * nearest, own - 3 * spread)


def learn(labelled: DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """What ``identify`` needs to know of the languages, from all texts whose language is given."""
    log_shares = sequence_shares(labelled, languages)
    return log_shares, least_fits(labelled, languages, log_shares)


def shares(scores: Column) -> Column:
    """Probabilities from log scores."""
    return let(F.array_max(scores), lambda top: let(
        F.transform(scores, lambda s: F.exp(s - top)),
        lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, y: a + y))))


def identify(records: DataFrame, model: tuple[np.ndarray, np.ndarray], languages: list[str], id_col: str, text_col: str,
             declared_col: str, host_col: str, markup: bool = False, weight: float = 5.0) -> DataFrame:
    """The most probable language of every record, or "other".

    ``weight`` is how many records a wider group's shares count for.

    One row per input row, repeated rows included: the id column, ``declared``, ``host``,
    ``n_letters``, ``language`` and ``probability``. A text without letters is judged by the
    other evidence alone. Null codes and hosts each form a group like any other value.
    """
    classes = [*languages, OTHER]
    size = len(classes)
    shared = records.sparkSession.sparkContext.broadcast(model)
    rows = records.select(F.col(id_col).alias("id"), F.lower(F.coalesce(declared_col, F.lit(""))).alias("declared"),
                          F.lower(F.coalesce(host_col, F.lit(""))).alias("host"), F.col(text_col).alias("text"))

    def run(texts):
        counts = [sequences(MARKUP.sub(b" ", t) if markup and t else t) for t in texts]
        n = [int(c.sum()) for c in counts]
        log_shares, least = shared.value
        fits = [log_shares @ c / max(k, 1) for c, k in zip(counts, n)]
        return {"n_letters": n, "text_score": [(np.append(f, least[(f - least).argmax()]) * min(k, MOST)).tolist()
                                               for f, k in zip(fits, n)]}

    scored = stored(map_texts(rows, ["id", "declared", "host"], "text", run,
                              {"n_letters": "bigint", "text_score": "array<double>"}), "text_scores")
    suffix = F.regexp_extract("host", r"([^.]*)$", 1)
    by_text = scored.select("declared", "host", suffix.alias("suffix"), shares(F.col("text_score")).alias("p"))
    sums = lambda *by: by_text.groupBy(*by).agg(F.array(*(F.sum(F.col("p")[i]) for i in range(size))).alias("n"))
    total = np.array([x or 0.0 for x in sums().first()["n"]]) + 1.0
    overall = F.array(*(F.lit(float(x)) for x in total / total.sum()))
    add = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    drawn = lambda n, wider: F.zip_with(n, wider, lambda x, w: (x + weight * w) / (add(n) + weight))
    suffixes = sums("suffix").select("suffix", drawn(F.col("n"), overall).alias("wider"))
    hosts = (sums("host", "suffix").join(suffixes, "suffix")
             .select("host", F.transform(drawn(F.col("n"), F.col("wider")), lambda x: F.ln(x)).alias("host_score")))
    # How often each language's records declare this code.
    codes = sums("declared").select("declared", F.zip_with("n", F.array(*(F.lit(float(x)) for x in total)),
                                                           lambda x, t: F.ln((x + 0.01) / (t + 1))).alias("code_score"))
    plus = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = (scored.join(hosts, "host").join(codes, "declared")
             .withColumn("p", shares(plus(plus(F.col("text_score"), F.col("host_score")), F.col("code_score")))))
    best = let(F.col("p"), lambda p: F.struct(F.array_max(p).alias("probability"), F.element_at(
        F.array(*map(F.lit, classes)), F.array_position(p, F.array_max(p)).cast("int")).alias("language")))
    return (fused.withColumn("best", best)
            .select(F.col("id").alias(id_col), "declared", "host", "n_letters", "best.language", "best.probability"))


LANGUAGES = ["de", "en", "es", "fr"]


def identify_documents(docs: DataFrame, languages: list[str] = LANGUAGES) -> DataFrame:
    """Language of every document: ``lang`` is its declared code, ``source`` stands for the host."""
    return identify(docs, learn(docs, languages), languages, "doc_id", "text", "lang", "source")


def run_page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every web page, with letter sequences learned from all documents."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select(
        "page_id", "html", F.regexp_extract("html", r"(?i)<html[^<>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1).alias("host"))
    model = learn(read_table(spark, tables, "documents"), LANGUAGES)
    return identify(pages, model, LANGUAGES, "page_id", "html", "declared", "host", markup=True)
