"""SentencePiece encoding and decoding for vocabularies of merged symbol pairs.

A text is a sequence of units: a word with the blanks before it, or a line
break. No piece of the vocabulary spans two units, so each is encoded alone:
its characters are symbols, and an agenda ordered by piece score joins the
best adjacent pair until none is left. Symbols outside the vocabulary become
byte pieces. Units repeat, so a worker keeps the ids of those it has seen, up to a
fixed number. Every newly encoded unit is compared with the sentencepiece library,
one call per Arrow batch.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from itertools import repeat
from operator import add

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.texts import map_texts, once
from tidewater.sources.tables import read_table

SPACE = "▁"
NEVER = 1 << 60
SHORT = 48
UNITS = re.compile(r" *[^ \n]+| +|\n")


class PairVocabulary:
    """Encoder and decoder of one SentencePiece model of the pair-merging type.

    ``cache_size`` bounds the units whose ids are remembered.
    """

    def __init__(self, model: bytes, cache_size: int = 250_000):
        self.cache_size = cache_size
        lib = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in plain):
            raise ValueError("pieces of this vocabulary span words, so words cannot be encoded one by one")
        order = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in plain}, reverse=True))}
        self.rank = {pieces[i].replace(SPACE, " "): order[lib.get_score(i)] for i in plain}
        self.ids = {pieces[i].replace(SPACE, " "): i for i in plain}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: pieces[i].replace(SPACE, " ").encode() for i in plain}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.end = lib.eos_id()
        self.encoded: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}

    def merge(self, unit: str) -> list[int]:
        """Ids of one unit."""
        ids = self.ids.get
        out = []
        for s in self.join_short(unit) if len(unit) <= SHORT else self.join_long(unit):
            i = ids(s)
            out.extend([i] if i is not None else [self.byte_ids[b] for b in s.encode()])
        return out

    def join_short(self, unit: str) -> list[str]:
        """Symbols of a short unit: the agenda is a list of pair ranks, searched for its least."""
        symbols, rank = list(unit), self.rank.get
        agenda = list(map(rank, map(add, symbols, symbols[1:]), repeat(NEVER)))
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NEVER)
        return symbols

    def join_long(self, unit: str) -> list[str]:
        """The same for a long unit: the agenda is a heap, and joined neighbours are linked."""
        symbols, rank = list(unit), self.rank.get
        n = len(symbols)
        agenda = [(r, i) for i in range(n - 1) if (r := rank(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(agenda)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while agenda:
            best, left = heapq.heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or rank(symbols[left] + symbols[right]) != best:
                continue  # one of the two was joined with another neighbour meanwhile
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
            for i, j in ((before[left], left), (left, following)):
                if i >= 0 and j < n and (r := rank(symbols[i] + symbols[j])) is not None:
                    heapq.heappush(agenda, (r, i))
        return [s for s in symbols if s]

    def encode_all(self, texts: list[str]) -> list[list[bytes]]:
        """Per text its units' ids, each unit's as decimal numbers joined by blanks."""
        if len(self.encoded) > self.cache_size:  # units that come often return from the older half
            self.older, self.encoded, self.decoded = self.encoded, {}, {}
        new, out = [], []
        for text in texts:
            units = UNITS.findall(" " + text.replace(SPACE, " ")) if text else []
            for unit in set(units).difference(self.encoded):
                if (known := self.older.get(unit)) is None:
                    ids = self.merge(unit)
                    new.append((unit, ids))
                    known = " ".join(map(str, ids)).encode()
                self.encoded[unit] = known
            out.append(list(map(self.encoded.__getitem__, units)))
        self.check(new)
        return out

    def check(self, encoded: list[tuple[str, list[int]]]) -> None:
        """Compare units with the library, which puts a blank before each text."""
        head = self.library.encode("\n")
        theirs = self.library.encode([u[1:] if u[0] == " " else "\n" + u for u, _ in encoded], num_threads=1)
        for (unit, ids), other in zip(encoded, theirs, strict=True):
            if unit == " ":
                continue  # the library encodes an empty text as nothing
            if ids != (other if unit[0] == " " else other[len(head):]):
                raise ValueError(f"ids of {unit!r} differ from the sentencepiece library's")

    def decode(self, units: list[bytes]) -> bytes:
        """UTF-8 text of encoded units, without the blank that encoding puts in front."""
        for ids in set(units).difference(self.decoded):
            self.decoded[ids] = b"".join(self.bytes_of[int(i)] for i in ids.split())
        return b"".join(map(self.decoded.__getitem__, units))[1:]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode whole texts with an end id, and decode the ids again.

    One row per input row, repeated rows included: the id column, ``n_tokens``,
    ``ids`` (decimal ids joined by blanks; left out unless ``with_ids``),
    ``ids_sha256`` and ``decoded_sha256``. A null text counts as empty and has the
    end id alone. An empty table gives an empty result. The model file is read
    where this is called; executors need no copy.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def run(texts):
        vocabulary = once(shared.value, "vocabulary", lambda: PairVocabulary(shared.value["model"]))
        encoded = vocabulary.encode_all([(t or b"").decode() for t in texts])
        end = str(vocabulary.end).encode()
        ids = [b" ".join([*units, end]) for units in encoded]
        out = {"n_tokens": [i.count(b" ") + 1 for i in ids],
               "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
               "decoded_sha256": [hashlib.sha256(vocabulary.decode(units)).hexdigest() for units in encoded]}
        return out | ({"ids": [i.decode() for i in ids]} if with_ids else {})

    columns = {"n_tokens": "bigint", **({"ids": "string"} if with_ids else {}),
               "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(docs, [id_col], text_col, run, columns, rows=128)


def run_encode_documents(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables, "documents"), model_file, with_ids=False)
