"""Token counts under a unigram vocabulary, computed over a trie of words.

A word's best segmentation is the sequence of vocabulary pieces with the
highest summed score. The best score up to a character depends on the
characters before it alone, so words that share a prefix share its scores: each
worker inserts the distinct words it meets into a trie, computes one forward
step per new node and stores the token count where a word ends.
"""

from __future__ import annotations

import math
import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.texts import map_texts, once
from tidewater.sources.tables import read_table

START = "▁"


class WordTrie:
    """Forward scores and token counts of words; ``max_nodes`` bounds its memory."""

    def __init__(self, pieces: dict[str, float], max_nodes: int = 1_000_000):
        self.pieces, self.max_nodes = pieces, max_nodes
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        sizes: dict[str, set[int]] = {}
        for piece in pieces:
            sizes.setdefault(piece[-2:], set()).add(len(piece))
        # Lengths of the pieces that end in two given characters, the longest first.
        self.sizes = {end: sorted(s, reverse=True) for end, s in sizes.items()}
        self.clear()

    def clear(self) -> None:
        # Nodes are numbers. A child is found by its parent's number and the character.
        self.child: dict[int, int] = {}
        self.score, self.tokens = [0.0], [0]
        self.counts: dict[str, int] = {}

    def step(self, word: str, end: int, path: list[int]) -> None:
        """Add the node of ``word[:end]``, given those of its shorter prefixes.

        A character outside the vocabulary costs one token for each of its
        UTF-8 bytes. Of equal scores the longer last piece wins.
        """
        best, tokens = -math.inf, 0
        for size in self.sizes.get(word[max(0, end - 2):end], ()):
            if size <= end and (own := self.pieces.get(word[end - size:end])) is not None:
                before = path[end - size]
                if (total := self.score[before] + own) > best:
                    best, tokens = total, self.tokens[before] + 1
        before, last = path[end - 1], word[end - 1]
        own, size = (self.pieces[last], 1) if last in self.pieces else (self.unknown, len(last.encode()))
        if (total := self.score[before] + own) > best:
            best, tokens = total, self.tokens[before] + size
        self.score.append(best)
        self.tokens.append(tokens)

    def insert(self, word: str) -> int:
        """Tokens of one word."""
        node, path, child = 0, [0], self.child
        for end, char in enumerate(word, 1):
            key = node << 21 | ord(char)
            node = child.get(key)
            if node is None:
                self.step(word, end, path)
                node = child[key] = len(self.score) - 1
            path.append(node)
        self.counts[word] = self.tokens[node]
        return self.tokens[node]

    def count(self, words: list[str]) -> int:
        """Tokens of a text's words. The trie starts anew once it has more than ``max_nodes``."""
        if len(self.score) > self.max_nodes:
            self.clear()
        for word in set(words).difference(self.counts):
            self.insert(word)
        return sum(map(self.counts.__getitem__, words))


def rank_scores(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log probabilities by Zipf's law of their rank.

    Models of merged pairs carry ranks in place of probabilities.
    """
    lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
    ranked = sorted(plain, key=lambda i: (-lib.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {lib.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Words and tokens of every whole text under a scored vocabulary.

    Words are split at white space, which counts no token of its own; each starts
    with the word-start mark. One row per input row, repeated rows included; a
    null, empty or blank text has none of either. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": pieces})

    def run(texts):
        trie = once(shared.value, "trie", lambda: WordTrie(shared.value["pieces"]))
        words = [[START + w for w in t.decode().split()] if t else [] for t in texts]
        return {"n_words": list(map(len, words)), "n_tokens": [trie.count(w) for w in words]}

    return map_texts(docs, [id_col], text_col, run, {"n_words": "bigint", "n_tokens": "bigint"})


def run_count_tokens(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables, "documents"), rank_scores(model_file))
