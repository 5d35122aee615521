"""Source audit and ranked search against plain Python versions, on small rows made for the tests."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from tidewater.llm import ranked_search, source_divergence

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
SCHEMA = "doc_id bigint, text string, lang string, source string"


def prose(r, n):
    """Invented words: few common ones, many that share long beginnings, and odd characters."""
    common = ["the", "Of", "été", "ΟΔΟΣ", "don't", "x1y"]
    return " ".join(r.choice(common) if r.random() < 0.5 else "beginning" + "abcdefghij"[r.randrange(10)] * r.randrange(1, 9)
                    for _ in range(n))


def rows(r, n):
    made = [(i, prose(r, r.choice([0, 3, 40, 300])), r.choice(["en", "fr"]), r.choice(["a", "b", "é", "c"])) for i in range(n)]
    odd = [(n, None, None, None), (n + 1, "", "en", None), (n + 2, "The " * 3000, "xx", "a"), (n + 3, "...", "xx", "b"),
           (n + 4, "x" * 20_000, "yy", "a"), (n + 5, "once", "yy", "b"), (None, "the of", "en", "a")]
    return made + odd + made[:3]


def plain_audit(docs):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    groups, df = {}, {}
    for _, text, lang, source in docs:
        found = [t.translate(LOWER) for t in term.findall(text or "")]
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        df.setdefault(lang or "", Counter()).update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in df[lang].items() if n >= 3]
        total = sum(sources.values(), Counter())

        def shares(counts, kept=kept):
            n = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // n for t in kept}

        every = shares(total)
        for name, counts in sources.items():
            p = shares(counts)
            f = lambda q, t, p=p: (p[t] - q[t]) ** 2 // q[t]
            pairs = [(-sum(f(q, t) for t in kept), other.encode()) for other, c in sources.items() if other != name
                     for q in [shares(c)]]
            terms = [(-f(every, t), t.encode()) for t in kept if counts[t] and p[t] > every[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, name, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def test_source_audit_equals_plain_counts(spark, monkeypatch):
    docs = rows(random.Random(1), 60)
    monkeypatch.setattr(source_divergence, "HELD", 20)
    df = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 as n", "'x' as term", "2 as part")
    got = [tuple(r) for r in source_divergence.audit_sources(df).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(docs)
    monkeypatch.setattr(source_divergence, "CELLS", 7)
    assert {tuple(r) for r in source_divergence.audit_sources(df).collect()} == set(got)
    assert source_divergence.audit_sources(df.limit(0)).collect() == []


def test_terms_live_by_their_longest_counted_prefix():
    levels = []
    for living in ([b"short", b"beginn"], [b"beginningabc"]):
        bitmap = np.zeros(source_divergence.BITS, bool)
        bitmap[source_divergence.bits_of("en", living)] = True
        levels.append(np.packbits(bitmap, bitorder="little").tobytes())
    terms = [b"short", b"beginn", b"beginningabc", b"beginningabcdef", b"beginningabd", b"beginni", b"other"]
    assert source_divergence.living("en", terms, levels).tolist() == [True] * 4 + [False] * 3
    assert source_divergence.living("en", terms, levels[:1]).tolist() == [True] * 6 + [False]
    assert not source_divergence.living("fr", terms, levels).any()


def test_a_task_adds_up_terms_across_pieces_of_text(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 16)
    docs = [("en", "a", " The of, the\n"), ("en", "a", ""), ("en", "a", "éta" * 20 + " THE"), ("en", "b", "the"), ("fr", "a", "beginnings"),
            ("fr", "b", "beginner 1 of beginnings"), ("en", "b", "...")]
    df = spark.createDataFrame(docs, "lang string, source string, text string").coalesce(1)
    counts = lambda whole: sorted((r.lang, r.source, bytes(r.term).decode(), r.n, r.docs)
                                  for r in source_divergence.count_terms(df, [], whole).collect())
    assert counts(True) == [("en", "a", "of", 1, 1), ("en", "a", "the", 3, 2), ("en", "a", "éta" * 20, 1, 1), ("en", "b", "the", 1, 1),
                            ("fr", "a", "beginnings", 1, 1), ("fr", "b", "beginner", 1, 1), ("fr", "b", "beginnings", 1, 1),
                            ("fr", "b", "of", 1, 1)]
    assert [(lang, term, docs) for lang, _, term, _, docs in counts(False)] == [
        ("en", "of", 1), ("en", "the", 3), ("en", "étaé", 1), ("fr", "beginn", 2), ("fr", "of", 1)]


def plain_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda text: [t.translate(LOWER) for t in term.findall(text or "")]
    texts = [(i, Counter(split(text))) for i, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, counts in texts:
            m = 100 - 50 + 50 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in set(split(text)))
            if score > 0:
                scores.append((-score, i is None, i))
        out |= {(item, rank): (i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    r = random.Random(2)
    docs = rows(r, 300)
    items = [(i, prose(r, r.choice([1, 5, 30]))) for i in range(12)] + [(90, None), (91, "?!"), (92, "unheard of"), (None, "été")]
    df = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 as n", "'x' as terms", "2 as score", "3 as rank")
    queries = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "FIRST", 40)
    for block in (200_000, 60):
        got = ranked_search.search(df, queries, k=7, block_terms=block).collect()
        assert {(g.item_id, g.rank): (g.doc_id, g.score) for g in got} == plain_search(docs, items, 7)
    assert ranked_search.search(df.limit(0), queries).collect() == []
    assert ranked_search.search(df, queries.limit(0)).collect() == []
