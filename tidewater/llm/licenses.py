"""License notices found by templates with optional and replaceable regions.

A template is a notice's wording. ``[...]`` encloses words that may be left out,
``{n}`` stands for up to n words of any kind, such as a holder's name. Each
template becomes an automaton over words; it accepts a place of a text where all
other words stand exactly, in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts, words
from tidewater.sources.tables import read_table

# The names by which a text mentions a license.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Wording of notices that put a text or its code under a license.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "[this {6} is] licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this {12} "
            "to deal in the {3} without restriction"),
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-3.0", "[this {4} is] licensed under the [gnu] general public license version 3 [or {3} later [version]]"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under [a] [creative commons] cc by nc [4 0]"),
    ("cc-by-sa", "licensed under [a] [creative commons] cc by sa [4 0]"),
    ("cc-by", "licensed under [a] [creative commons] cc by 4 0"),
    ("proprietary", "all rights reserved"),
]


@dataclass
class Automaton:
    """States of one template: words that lead on, states reached freely, and the last state."""

    label: str
    named: bool
    by_word: list[dict[bytes, int]]
    free: list[list[int]]
    any_word: list[int | None]

    def match(self, text: list[bytes], start: int) -> int | None:
        """End of the longest accepted place that begins at ``start``."""
        states, end, at = self.reach({0}), None, start
        last = len(self.by_word) - 1
        while states:
            if last in states:
                end = at
            if at == len(text):
                break
            word = text[at]
            states = self.reach({t for s in states for t in (self.by_word[s].get(word), self.any_word[s])
                                 if t is not None})
            at += 1
        return end

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for t in self.free[todo.pop()]:
                if t not in states:
                    states.add(t)
                    todo.append(t)
        return states

    def first_words(self) -> set[bytes]:
        return {w for s in self.reach({0}) for w in self.by_word[s]}


def compile_template(label: str, template: str, named: bool = False) -> Automaton:
    """Automaton of one template. A template can't begin with a replaceable region."""
    a = Automaton(label, named, [{}], [[]], [None])

    def add() -> int:
        a.by_word.append({})
        a.free.append([])
        a.any_word.append(None)
        return len(a.by_word) - 1

    opened = []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        here = len(a.by_word) - 1
        if part == "[":
            opened.append(here)
        elif part == "]":
            a.free[opened.pop()].append(here)
        elif part[0] == "{":
            ends = [here]
            for _ in range(int(part[1:-1])):
                nxt = add()
                a.any_word[ends[-1]] = nxt
                ends.append(nxt)
            for s in ends[:-1]:
                a.free[s].append(ends[-1])
        else:
            for word in words(part.encode()):
                here = add()
                a.by_word[here - 1][word] = here
    if any(a.any_word[s] is not None for s in a.reach({0})):
        raise ValueError(f"template {template!r} begins with a replaceable region")
    return a


def find_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: list[tuple[str, str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of every whole text that a template accepts.

    Returns the id column, ``n_words`` and ``matches``: an array of ``label``,
    ``named`` (true for a license's plain name, false for a notice), ``start`` and
    ``end`` in words from 0, in order of start. One row per input row, repeated
    rows included. A null, empty or wordless text has no words and an empty array.
    """
    automata = [compile_template(k, t, True) for k, t in names.items()] + [compile_template(k, t) for k, t in notices]
    by_first: dict[bytes, list[Automaton]] = {}
    for a in automata:
        for word in a.first_words():
            by_first.setdefault(word, []).append(a)
    starts = frozenset(by_first)

    def run(texts):
        counts, found = [], []
        for text in texts:
            ws = words(text)
            counts.append(len(ws))
            matches = []
            if not starts.isdisjoint(ws):
                for i in [i for i, w in enumerate(ws) if w in starts]:
                    for a in by_first[ws[i]]:
                        if (end := a.match(ws, i)) is not None:
                            matches.append({"label": a.label, "named": a.named, "start": i, "end": end})
            found.append(matches)
        return {"n_words": counts, "matches": found}

    return map_texts(docs, [id_col], text_col, run, {
        "n_words": "bigint", "matches": "array<struct<label: string, named: boolean, start: bigint, end: bigint>>"})


def run_license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how often licenses are named, where first and last, all labels, and a score.

    The score is 0 without a match and nears 1 with the words of the longest one.
    """
    found = find_licenses(read_table(spark, tables, "documents"))
    named = F.filter("matches", lambda m: m["named"])
    listed = lambda a: F.array_join(F.array_sort(F.array_distinct(F.transform(a, lambda m: m["label"]))), ",")
    longest = F.array_max(F.transform("matches", lambda m: m["end"] - m["start"]))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["start"])).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.col("matches")).alias("labels"),
        F.coalesce(1 - F.pow(F.lit(0.5), longest), F.lit(0.0)).alias("score"), "matches")
