"""Corpus operators against plain Python versions, on small rows made for the tests.

All texts, names, keys and passwords here are invented.
"""

import hashlib
import os
import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from tidewater.llm import (decontamination, fingerprints, language, licenses, near_duplicates, quality, secret_scan,
                           token_counts, token_merging, toxicity)
from tidewater.llm.components import components

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcdefghiknorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def prose(n, r=rng):
    return " ".join(r.choice(VOCABULARY) + r.choice(["", "", "", ".", ".\n"]) for _ in range(n))


# Nulls, empty and blank texts, a repeated row, one id with two texts, a very long text and a very long word.
ODD = [(1, None, "en", "a", 0), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 4), (4, "Same text. Here it is", "en", "a", 9),
       (4, "Same text. Here it is", "en", "a", 9), (5, "one", "en", None, 3), (5, "another text of this id", "en", "b", 20),
       (None, "no id at all", "en", "a", 12), (6, "x" * 30_000, "en", "a", 30_000), (7, "été ▁ 漢字 \x00 É", "fr", "a", 9),
       (8, "word " * 20_000, "en", "a", 100_000), (9, "Same text. Here it is", "en", "a", None)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """The odd rows with further columns whose names operators also give to results."""
    df = spark.createDataFrame(ODD, SCHEMA)
    return df.selectExpr("*", "1 as n_words", "'x' as component_id", "2 as spans", "3 as score", "4 as node", "5 as host")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 9)] + [(None, 1, 1), (3, None, None)],
                                 "doc_id bigint, quality int, toxic int")


def operators(labels, items):
    return {
        "tokens": lambda d: token_counts.count_tokens(d, token_counts.rank_scores(MODEL)),
        "quality": lambda d: quality.co_train(d, labels, rounds=1),
        "licenses": licenses.find_licenses,
        "passages": lambda d: decontamination.find_passages(d, items),
        "toxicity": lambda d: toxicity.score(d, toxicity.train(d.select("doc_id", "text").join(labels, "doc_id"))),
        "language": language.identify_documents,
        "duplicates": near_duplicates.link_duplicates,
        "fingerprints": fingerprints.compare_versions,
        "encoding": lambda d: token_merging.encode_documents(d, MODEL),
        "secrets": secret_scan.find_secrets,
    }


@pytest.mark.parametrize("name", operators(None, None))
def test_odd_rows_and_empty_table(spark, odd_docs, labels, name):
    items = spark.createDataFrame([(1, "here it is"), (2, None), (None, "x"), (3, "..."), (1, "here it is")],
                                  "item_id int, text string")
    run = operators(labels, items)[name]
    rows = run(odd_docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in ODD)
    assert run(odd_docs.limit(0)).collect() == []


def test_token_counts_equal_a_unigram_library(spark):
    pieces = token_counts.rank_scores(MODEL)
    vocabulary = [*pieces.items(), ("<unk>", 0.0), *((f"<0x{b:02X}>", -1e3) for b in range(256))]
    lib = Tokenizer(models.Unigram(vocabulary, unk_id=len(pieces), byte_fallback=True))
    lib.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(),
                                                 pre_tokenizers.Metaspace(prepend_scheme="always")])
    texts = [prose(50) for _ in range(40)] + ["naïve 漢字 𝔘x", "internationalization  a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, pieces).collect()}
    assert got == {i: len(lib.encode(t).ids) for i, t in enumerate(texts)}


def test_word_trie_starts_anew_without_changing_counts():
    pieces = token_counts.rank_scores(MODEL)
    large, small = token_counts.WordTrie(pieces), token_counts.WordTrie(pieces, max_nodes=10)
    for _ in range(20):
        words = ["▁" + w for w in prose(20).split()]
        assert large.count(words) == small.count(words)


def test_encoding_equals_sentencepiece():
    lib = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as f:
        own = token_merging.PairVocabulary(f.read(), cache_size=50)
    texts = ["", " ", "  ", " a", "a  b ", "\n \n", "▁▁ x", "<s></s><0x41>", "ab" * 200, "é漢\x00"]
    texts += ["".join(rng.choice(" \n\tabthe▁é漢<s>0x.,") for _ in range(rng.randrange(40))) for _ in range(500)]
    for text, units in zip(texts, own.encode_all(texts), strict=True):
        assert [int(i) for u in units for i in u.split()] == lib.encode(text)
        assert own.decode(units).decode() == lib.decode(lib.encode(text))


def test_template_regions():
    a = licenses.compile_template("x", "granted [free of charge] to {2} holder [now]")
    match = lambda t: a.match(licenses.words(t.encode()), 0)
    assert match("Granted, to holder") == 3 and match("granted free of charge to a b holder now") == 9
    assert match("granted free to holder") is None and match("granted to a b c holder") is None
    with pytest.raises(ValueError):
        licenses.compile_template("x", "{2} words")


def test_license_places(spark):
    df = spark.createDataFrame([(1, "Mit der MIT license; the MIT\nLicense. Released under the MIT License")],
                               "doc_id bigint, text string")
    found = licenses.find_licenses(df).first().matches
    assert [(m.start, m.end) for m in found if m.named] == [(2, 4), (5, 7), (10, 12)]
    assert [(m.start, m.end) for m in found if not m.named] == [(7, 12)]


def test_passages_equal_window_search(spark):
    r = random.Random(2)
    items = [(i, prose(n, r)) for i, n in enumerate([30, 13, 14, 5, 1, 40, 40])] + [(7, "a a a a a")]
    docs = []
    for i in range(80):
        ws = prose(r.randint(0, 60), r).split()
        if i % 2:
            part = r.choice(items)[1].upper().split()
            cut = r.randrange(3)
            ws[len(ws) // 2:len(ws) // 2] = part[cut:] * r.randint(1, 2)
        docs.append((i, " ".join(ws)))
    got = decontamination.find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                        spark.createDataFrame(items, "item_id int, text string"))
    words = lambda t: [w.decode() for w in licenses.words(t.encode())]
    expected = {}
    for i, text in docs:
        ws, hits, ids = words(text), set(), set()
        for k, item in items:
            iw = words(item)
            size = min(13, len(iw))
            for s in range(len(iw) - size + 1):
                for p in range(len(ws) - size + 1):
                    if ws[p:p + size] == iw[s:s + size]:
                        hits |= set(range(p, p + size))
                        ids.add(str(k))
        expected[i] = (len(ws), len(hits), sorted(ids))
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got.collect()} == expected
    assert sum(e[1] > 0 for e in expected.values()) > 20


def test_near_duplicates_equal_all_pairs(spark):
    r = random.Random(3)
    docs = []
    for base in range(12):
        ws = prose(r.randint(3, 120), r).split()
        for _ in range(r.choice([1, 2, 25])):
            copy = list(ws)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(VOCABULARY)
            docs.append(" ".join(copy))
    r.shuffle(docs)
    sets = [near_duplicates.shingle_set(t.encode(), 4) for t in docs]
    parent = list(range(len(docs)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = near_duplicates.link_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"))
    assert {g.doc_id: g.component_id for g in got.collect()} == {i: root(i) for i in range(len(docs))}


def test_near_duplicates_with_a_null_text_beside_a_similar_one(spark):
    text = prose(60)
    rows = [(1, text), (2, None), (2, text + " more"), (3, None)]
    got = near_duplicates.link_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((g.doc_id, g.component_id) for g in got) == [(1, 1), (2, 1), (2, 1), (3, 3)]
    with pytest.raises(ValueError):
        near_duplicates.link_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), similarity_pct=50)


def test_passages_with_a_capital_that_has_two_small_forms(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.ΑΒΓ"), (2, "οδος αβγ"), (3, "xΟΔΟΣ ΑΒΓ")], "doc_id int, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, "ΟΔΟΣ ΑΒΓ")], "item_id int, text string"))
    assert {r.doc_id: r.n_hit for r in found.collect()} == {1: 2, 2: 0, 3: 0}


def test_pipeline_compares_runs_of_five_words(spark):
    # 13 changed words leave 81% of the runs of four words in common, but 77% of those of five.
    text = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join(f"x{j}" if j % 37 == 20 and j < 37 * 13 and i else w for j, w in enumerate(text)), "en", "a", 1)
            for i in range(2)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(x.doc_id for x in kept.collect()) == [0, 1]


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 60: 50}


def test_fingerprints_equal_set_comparison(spark):
    r = random.Random(4)
    docs = [(i * 3, prose(r.choice([0, 5, 60, 900]), r)) for i in range(30)]
    got = {g.doc_id: g for g in fingerprints.compare_versions(
        spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    passages = lambda t: {p for p in re.split(r"\n|\. ", t) if p}
    like = lambda a, b: 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1], strict=True):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert got[i].edited_text == edited
        assert got[i].near_edited == pytest.approx(like(passages(text), passages(edited)))
        assert got[i].near_next == pytest.approx(like(passages(text), passages(after)))


def test_secret_forms_and_random_tokens(spark):
    drawn = hashlib.sha1(b"made up").hexdigest().upper()
    text = f"é Password: 'abc' token = \"{'k9' * 6}\" secret=short AKIA{'Q7' * 8} {drawn} {'ab1' * 12} aaaaaaaaaaaaaaaaaaaaaaa1"
    df = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    spans = {(s.kind, text[s.start:s.end]) for s in secret_scan.find_secrets(df).first().spans}
    assert ("assign", f"token = \"{'k9' * 6}") in spans and ("access", f"AKIA{'Q7' * 8}") in spans
    assert ("random", drawn) in spans and ("hex", "ab1" * 12) in spans
    assert ("random", "a" * 23 + "1") not in spans
    clean = secret_scan.redact(df).first().text
    assert drawn not in clean and clean.startswith("é Password: 'abc' [SECRET]\" secret=short [SECRET]")


def test_random_tokens_of_all_lengths_pass_as_random(spark):
    letters, r = ascii_uppercase + ascii_lowercase, random.Random(8)
    encodings = {"hex": digits + "abcdef", "base32": ascii_uppercase + "234567", "upper": digits + ascii_uppercase,
                 "lower": digits + ascii_lowercase, "letters and digits": letters + digits,
                 "base64": letters + digits + "+/", "base64url": letters + digits + "-_"}
    # Keys made up for the test: bare, padded and behind a name.
    rows = [(name, n, form.format("".join(r.choices(chars, k=n)))) for name, chars in encodings.items()
            for n in (20, 48, 400, 1000, 3000) for form in ("{}", "{}==", "name={}") for _ in range(16)]
    p = spark.createDataFrame(rows, "name string, n int, token string").repartition(8).select(
        "name", "n", secret_scan.p_random(F.col("token")).alias("p"))
    rejected = {(x.name, x.n): x["count"] for x in p.filter("p <= 0.01").groupBy("name", "n").count().collect()}
    assert max(rejected.values(), default=0) <= 6, rejected


def test_random_letters_are_secrets_and_long_words_are_not(spark):
    r = random.Random(9)
    # Keys made up for the test.
    keys = ["".join(r.choices(chars, k=n)) for chars in (ascii_lowercase, ascii_uppercase, ascii_uppercase + ascii_lowercase)
            for n in (20, 24, 60, 800) for _ in range(10)]
    words = ["Donaudampfschifffahrtsgesellschaft", "internationalization", "anticonstitutionnellement", "uncharacteristically",
             "electroencefalografista", "AbstractSingletonProxyFactoryBean", "path/to/some/library/file", "-" * 40, "=" * 40,
             "well-known-long-hyphenated", "get_default_configuration_value", "x" * 30_000]
    df = spark.createDataFrame(list(enumerate(keys + words)), "doc_id int, text string")
    found = {x.doc_id for x in secret_scan.find_secrets(df).collect() if any(s.kind == "random" for s in x.spans)}
    assert len(found & set(range(len(keys)))) >= 0.95 * len(keys)
    assert [w for i, w in enumerate(words, len(keys)) if i in found] == []


def test_languages_are_told_apart(spark):
    words = {"de": "der die und ist nicht ein schön", "en": "the and is not a with thing", "fr": "le la et est pas une être",
             "es": "el los y es no una año"}
    r = random.Random(6)
    rows = [(i, " ".join(r.choices(words[k].split(), k=12)), k if i % 10 else None, f"host{i % 3}", 1)
            for i, k in enumerate(r.choices(list(words), k=200))]
    found = {x.doc_id: x.language for x in language.identify_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    right = sum(found[i] == next(k for k in words if t.split()[0] in words[k].split()) for i, t, *_ in rows)
    assert right >= 195


PROSE = {
    "de": "Der alte Fischer ging am frühen Morgen zum Hafen und sah, dass sein Boot nicht mehr dort lag. Die Leute sagten ihm, "
          "ein starker Wind habe es in der Nacht hinaus auf das Meer getrieben, und niemand wisse, wohin es gefahren sei.",
    "en": "The old fisherman walked to the harbour early in the morning and saw that his boat was no longer there. People told him "
          "that a strong wind had driven it out to sea during the night, and that nobody knew where it had gone.",
    "es": "El viejo pescador fue al puerto por la mañana temprano y vio que su barco ya no estaba allí. La gente le dijo que un "
          "viento fuerte lo había llevado hacia el mar durante la noche, y que nadie sabía adónde había ido.",
    "fr": "Le vieux pêcheur est allé au port tôt le matin et a vu que son bateau n'était plus là. Les gens lui ont dit qu'un vent "
          "fort l'avait poussé vers la mer pendant la nuit, et que personne ne savait où il était parti.",
    "it": "Il vecchio pescatore andò al porto la mattina presto e vide che la sua barca non era più lì. La gente gli disse che un "
          "vento forte l'aveva spinta verso il mare durante la notte, e che nessuno sapeva dove fosse finita.",
    "ru": "Старый рыбак рано утром пошёл в гавань и увидел, что его лодки там больше нет. Люди сказали ему, что ночью сильный "
          "ветер унёс её в море, и никто не знает, куда она уплыла.",
}


def test_pipeline_drops_unknown_languages(spark):
    r = random.Random(7)
    some = lambda k: " ".join(r.choices(PROSE[k].split(), k=40))
    rows = [(i, some(k), k, "web", 1) for i, k in enumerate(list(PROSE) * 20)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(x.doc_id for x in kept) == [i for i, _, k, *_ in rows if k not in ("it", "ru")]


def test_long_pages_lose_their_markup_in_one_pass():
    strip = lambda page: language.MARKUP.sub(b"", page)
    assert strip(b"a<p class='x'>b</p><SCRIPT>if (1 < 2)</script >c<!-- <p> -->d 1 < 2<br") == b"abcd 1 < 2"
    for part in (b"<script ", b"<!-- ", b"<p ", b"</script "):
        assert strip(b"a" + part * 300_000) == b"a"


def test_places_of_many_secrets_in_a_long_text(spark):
    # Keys made up for the test.
    text = "é ".join(f"{hashlib.md5(str(i).encode()).hexdigest()}, token={i:08}" for i in range(20_000))
    df = spark.createDataFrame([(1, text), (2, text[:45]), (3, "none")], "doc_id int, text string")
    for kind, pattern, least in secret_scan.FORMS:
        found = df.select("doc_id", secret_scan.spans(F.col("text"), kind, pattern, least).alias("s")).collect()
        expected = {1: [m.span() for m in re.finditer(pattern, text) if len(m[2]) >= least],
                    2: [m.span() for m in re.finditer(pattern, text[:45]) if len(m[2]) >= least], 3: []}
        assert {x.doc_id: [(s.start, s.end) for s in x.s] for x in found} == expected


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    toxic = toxicity.run_toxicity(spark, data).filter("held_out").collect()
    assert sum(r.predicted for r in toxic if r.doc_id in labels and not labels[r.doc_id].toxic) <= 1
    good = [r for r in quality.run_quality(spark, data).collect() if r.doc_id in labels]
    assert sum(r.kept == bool(labels[r.doc_id].quality) for r in good) >= 0.97 * len(good)


def test_pipeline_on_odd_rows(spark, odd_docs, tmp_path):
    docs = odd_docs
    spark.createDataFrame([(1, "another text of this")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert name == "encoding" or docs.columns == columns
    # Of id 5, which has two texts, one is a benchmark passage.
    assert sorted(r.doc_id or 0 for r in docs.collect() if r.doc_id != 5) == [0, 4, 6, 7, 8]
