"""Removal of repeated passages against a search of every window, on small rows made for the tests."""

import random

import pytest

from tidewater.llm import repeated_passages


def plain(docs, length):
    """Removed runs and remaining bytes by looking up every window."""
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            w = data[s:s + length]
            if i is not None:
                first[w] = min(first.get(w, i), i)
    out = []
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for s in range(len(data) - length + 1):
            if i is not None and first[data[s:s + length]] < i:
                gone[s:s + length] = [True] * length
        edges = [b for b in range(len(data) + 1) if gone[b] != (b > 0 and gone[b - 1])]
        out.append((i, len(data), tuple(zip(edges[::2], edges[1::2], strict=True)), bytes(c for c, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def corpus(r):
    prose = lambda n: "".join(r.choice("abcdé. \n") for _ in range(n))
    shared = [prose(n) for n in (49, 50, 51, 60, 90, 200, 1000)]
    docs = []
    for i in range(150):
        parts = []
        for _ in range(r.randrange(4)):
            part = r.choice(shared)
            cut = r.randrange(10)
            parts += [prose(r.randrange(80)), part[cut:] if r.random() < 0.5 else part]
        docs.append((i * 7 % 150, "".join(parts)))
    docs += [(i + 200, docs[3][1] + docs[9][1]) for i in range(20)]  # copies
    docs += [(300, "a" * 500), (301, "a" * 49), (302, "a" * 50), (303, "ab" * 300), (304, None), (305, ""), (5, shared[5]),
             (5, "x" + shared[6]), (5, "x" + shared[6]), (None, shared[6]), (None, None), (-4, shared[4] * 2)]
    return docs


@pytest.mark.parametrize(("part", "fewest"), [(2_000_000, 8), (700, 1), (300, 10**9)])
def test_repeats_equal_a_search_of_every_window(spark, monkeypatch, part, fewest):
    # Small parts cut long texts; a low limit splits most triggers by window.
    monkeypatch.setattr(repeated_passages, "PART", part)
    monkeypatch.setattr(repeated_passages, "FEWEST", fewest)
    monkeypatch.setattr(repeated_passages, "SAMPLE", 2)
    monkeypatch.setattr(repeated_passages, "ROWS", 200)
    docs = corpus(random.Random(part))
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as doc", "'x' as kept", "2 as key")
    got = [(r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.spans), bytes(r.kept))
           for r in repeated_passages.remove_repeats(df.repartition(5)).collect()]
    assert sorted(got, key=str) == plain(docs, 50)
    assert sum(bool(g[2]) for g in got) > 40


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_passages.remove_repeats(df).collect() == []
    with pytest.raises(ValueError):
        repeated_passages.remove_repeats(df, length=20)
