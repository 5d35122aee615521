"""Secrets in texts: by their usual forms, and by tests of randomness.

Keys and passwords are mostly drawn at random. Each long token of a text is read in
the narrowest encoding that fits it (hexadecimal, base 32, letters and digits, base 64 in
either form) and tested for what random draws show: characters used evenly, neither too few nor too many
changes between the lower and the upper half of the alphabet, and no correlation between neighbours.
Tokens without digits may be long words, so they are also tested for the letter pairs that words are made of.
A token is cleared as ordinary text if the tests reject randomness. Over all tokens of a length
class, the limit for clearing is set so that of the cleared ones only a small share is
expected to be random after all; short tokens, about which the tests say less, thus have a limit of their own,
and so have tokens without digits.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import let
from tidewater.sources.tables import read_table

# Kind, pattern of what leads up to the secret and of the secret itself, least length of the secret.
FORMS = [
    ("assign", r"((?i:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", 8),
    ("access", r"(AKIA)([A-Z0-9]+)", 12),
    ("hex", r"()([0-9a-f]{32,})", 32),
]
TOKEN = r"()([A-Za-z0-9+/_=-]{20,})"
# Encodings from the narrowest on: the characters of each in order of value.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "letters and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "any": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
# A random token without digits is as good as drawn from the other characters of its encoding.
ALPHABETS = list(dict.fromkeys([*(re.sub("[0-9]", "", chars) for chars in ENCODINGS.values() if "Z" in chars or "z" in chars),
                                *ENCODINGS.values()]))
# Frequent letter pairs of English, German, French and Spanish: most pairs of a word, but one in six random ones.
PAIRS = """th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld
ur me ne ri ll ro co io ic li om ma ce ch el il ei ie ge un be au sc di us ht ss em we hr ig ag ns la ai qu ue eu tr pa po
no os ad do ta ca lo ci ac na da so nc ct ec pe pr am im mi ol ul ut ab rt rs rd ts""".split()
# Private-use characters that mark matches. A text's own are replaced by a character that no form contains.
OPEN, MIDDLE, CLOSE = "\ue000", "\ue001", "\ue002"
SPAN = "array<struct<start: bigint, end: bigint, kind: string, value: string>>"
# Length classes of tokens, by their least length.
CLASSES = (20, 24, 32, 48, 96)
# Steps per power of ten in which chances are counted, and the last step.
STEPS, LAST = 8, 240


def sums_before(values: Column) -> Column:
    """The sum of all numbers before each one of a non-empty array.

    Appending copies an array, so the sums are built in blocks: short arrays are copied, never the long one.
    """
    def running(a: Column) -> Column:
        zero = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(a, zero, lambda s, x: F.array_append(s, F.element_at(s, -1) + x))

    def joined(width: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(values), width)
        blocks = F.transform(firsts, lambda first: running(F.slice(values, first, width)))
        return let(blocks, lambda blocks: F.flatten(F.zip_with(
            blocks, F.slice(running(F.transform(blocks, lambda b: F.element_at(b, -1))), 1, F.size(blocks)),
            lambda block, before: F.transform(F.slice(block, 1, F.size(block) - 1), lambda x: x + before))))

    return let(F.ceil(F.sqrt(F.size(values))).cast("int"), joined)


def spans(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Places where a two-part pattern matches, in characters from 0, if its second part is long enough."""
    marked = F.regexp_replace(F.translate(text, OPEN + MIDDLE + CLOSE, "!!!"), F.lit(pattern),
                              F.lit(f"{OPEN}$1{MIDDLE}$2{CLOSE}"))

    def matches(pieces: Column, at: Column) -> Column:
        # Each match adds three pieces: what lies before it, its first and its second part.
        return F.transform(F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(3)), lambda i: F.struct(
            F.get(at, i).alias("start"), F.get(at, i + 2).alias("end"), F.lit(kind).alias("kind"), F.get(pieces, i + 1).alias("value")))

    found = let(F.split(marked, f"[{OPEN}{MIDDLE}{CLOSE}]"), lambda pieces: let(
        sums_before(F.transform(pieces, lambda piece: F.char_length(piece).cast("bigint"))), lambda at: matches(pieces, at)))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.char_length(s["value"]) >= least)).otherwise(
        F.array().cast(SPAN))


def log_tail(z: Column) -> Column:
    """Logarithm of the chance that a normal variable lies further out than ``z`` on either side."""
    return -0.717 * F.abs(z) - 0.416 * z * z


def pair_moments(alphabet: str) -> tuple[float, float]:
    """How often two random characters are a frequent pair, and the covariance of this between overlapping pairs."""
    cases = Counter(alphabet.lower())
    first, second = Counter(), Counter()
    for a, b in PAIRS:
        first[a] += cases[b]
        second[b] += cases[a]
    share = sum(cases[a] * n for a, n in first.items()) / len(alphabet) ** 2
    both = sum(cases[c] * first[c] * second[c] for c in cases) / len(alphabet) ** 3
    return share, both - share * share


def p_drawn(token: Column) -> Column:
    """Chance of a token at least as uneven if its characters were drawn at random from its encoding."""
    def known(chars: str) -> Column:
        share, overlap = pair_moments(chars)
        return F.when(token.rlike(f"^[{chars.replace('-', '')}{'-' if '-' in chars else ''}]+$"), F.struct(
            F.lit(chars).alias("chars"), F.lit(share).alias("share"), F.lit(overlap).alias("overlap")))

    def wordlike(n: Column, share: Column, overlap: Column) -> Column:
        """Frequent letter pairs beyond those of a random token, in standard deviations."""
        pairs = F.regexp_count(F.lower(token), F.lit(f"(?=({'|'.join(PAIRS)}))"))
        return (pairs - (n - 1) * share) / F.sqrt((n - 1) * share * (1 - share) + 2 * (n - 2) * overlap)

    def tests(v: Column, a: Column) -> Column:
        size = F.char_length(a["chars"]).cast("double")
        n = F.size(v).cast("double")
        used = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda a, x: a + F.pow(
            F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)))
        uneven = (used * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        upper = F.transform(v, lambda x: (2 * x >= size).cast("double"))
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
        pairs = lambda a, f: total(F.zip_with(F.slice(a, 1, F.size(a) - 1), F.slice(a, 2, F.size(a) - 1), f))
        changes = pairs(upper, lambda x, y: F.abs(x - y))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        centred = F.transform(v, lambda x: x - (size - 1) / 2)
        serial = pairs(centred, lambda x, y: x * y) / F.sqrt(n - 1) / ((size * size - 1) / 12)
        # Fisher's combination of three or four tests: half the statistic is t.
        t = -(log_tail(F.greatest(uneven, F.lit(0.0))) + log_tail(runs) + log_tail(serial))
        words = -log_tail(F.greatest(wordlike(n, a["share"], a["overlap"]), F.lit(0.0)))
        return F.when(token.rlike("[0-9]"), let(t, lambda t: F.exp(-t) * (1 + t + t * t / 2))).otherwise(
            let(t + words, lambda t: F.exp(-t) * (1 + t + t * t / 2 + t * t * t / 6)))

    return let(F.coalesce(*map(known, ALPHABETS)), lambda a: let(
        F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: (F.position(c, a["chars"]) - 1).cast("double")),
        lambda v: tests(v, a)))


def p_random(token: Column) -> Column:
    """Chance of a token at least as uneven if it, or a long part of it, was drawn at random.

    Equals signs pad a key or part it from its name, so the long parts between them are tested each by itself.
    A token without such parts is tested as a whole.
    """
    # With two signs of padding the shortest part makes a token of the least length.
    parts = F.filter(F.split(token, "="), lambda part: F.char_length(part) >= CLASSES[0] - 2)
    return F.array_max(F.transform(F.when(F.size(parts) > 0, parts).otherwise(F.array(token)), p_drawn))


def tokens(text: Column) -> Column:
    """Long tokens: place, length class (negative without digits) and chance to be as uneven if random."""
    size = lambda t: sum((F.char_length(t["value"]) >= c).cast("int") for c in CLASSES)
    return F.transform(spans(text, "random", TOKEN, CLASSES[0]), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"),
        F.when(t["value"].rlike("[0-9]"), size(t)).otherwise(-size(t)).alias("class"),
        F.least(F.floor(-F.log10(F.greatest(p_random(t["value"]), F.lit(1e-99))) * STEPS), F.lit(LAST)).alias("step")))


def clearing_steps(docs: DataFrame, text_col: str = "text", share: float = 0.01) -> dict[int, int]:
    """Per length class the step of chance from which on a token is cleared as ordinary.

    By the rule of Benjamini and Hochberg: of the tokens cleared at a chance ``p``,
    at most ``share`` are expected to be random. All tokens are counted; the
    counts have a fixed number of rows.
    """
    counts: dict[int, dict[int, int]] = {}
    found = docs.select(F.explode(tokens(F.col(text_col).cast("string"))).alias("t"))
    for row in found.groupBy("t.class", "t.step").count().collect():
        counts.setdefault(row["class"], {})[row["step"]] = row["count"]
    limits = {}
    for size, by_step in counts.items():
        total, cleared, limit = sum(by_step.values()), 0, LAST + 1
        for step in sorted(by_step, reverse=True):
            cleared += by_step[step]
            if 10 ** (-step / STEPS) <= share * cleared / total:
                limit = step
        limits[size] = limit
    return limits


def secret_spans(text: Column, limits: dict[int, int]) -> Column:
    """All secrets of a text: ``start``, ``rank`` of the kind, ``end`` and ``kind``, in this order."""
    plain = lambda found, rank: F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    known = [plain(spans(text, *form), i) for i, form in enumerate(FORMS)]
    limit = lambda t: F.coalesce(*(F.when(t["class"] == c, F.lit(v)) for c, v in sorted(limits.items())), F.lit(0))
    drawn = F.transform(F.filter(tokens(text), lambda t: t["step"] < limit(t)), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return F.array_sort(F.concat(*known, drawn))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of secrets in every whole text.

    One row per input row, repeated rows included: the id column and ``spans`` in order of
    start, then kind. Places are in characters from 0, the end excluded. A null or empty
    text has none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(id_col, secret_spans(text, clearing_steps(docs, text_col)).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark. Null texts stay null."""
    text = F.col(text_col)

    def cut(found: Column) -> Column:
        state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

        def step(s: Column, span: Column) -> Column:
            before = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
            return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(
                span["start"] >= s["at"], F.concat(s["out"], before, F.lit(mark))).otherwise(s["out"]).alias("out"))

        return F.aggregate(found, state, step, lambda s: F.concat(
            s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))

    clean = let(secret_spans(text, clearing_steps(docs, text_col)), cut)
    return docs.withColumn(text_col, F.when(text.isNotNull(), clean))


def run_secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of all documents: counts by form, a digest of the known forms' places, and all places."""
    found = find_secrets(read_table(spark, tables, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind, _, _ in FORMS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("random").alias("n_random"))
