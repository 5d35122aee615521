"""Removal of passages that an earlier document already holds, byte for byte, by prefix-free parsing.

A rolling hash picks a trigger in every window of ``length`` bytes, and texts are cut into phrases where the
trigger changes. A phrase runs on to the end of its last window, so each window lies in one phrase, and equal
windows have equal triggers wherever they stand. In a repetitive corpus most phrases recur whole:

- A phrase that an earlier document holds is settled by its entry in the dictionary of phrases alone.
- A phrase whose trigger no other phrase shares can't have a window in common with any.
- Only phrases that share a trigger but differ, at the edges of copied passages, are compared window by
  window: their suffixes are sorted, which puts equal windows side by side in the order of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import stored
from tidewater.sources.tables import read_table

# Positions of a window that can hold its trigger; the 64-bit mask of a phrase's windows needs at most 63.
TRIGGERS = 31
# Bytes of text that a task parses at a time, and rows that it groups at a time.
PART, ROWS = 2_000_000, 50_000
# Triggers of more than one in a million phrases, counted in one of 64 documents, are split by window,
# unless a task can group all their phrases at a time.
SAMPLE, SHARE = 64, 1e-6
FEWEST = ROWS // SAMPLE

MIX, MULTIPLY = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def numbers_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number; ``data`` ends with eight spare bytes."""
    return np.ndarray((len(data) - 8,), "<u8", data, 0, (1,))


def digest(at: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> np.ndarray:
    """64-bit hashes of the bytes from ``low`` to ``high``, which are at least 8 and at most ``most``."""
    out = (high - low).astype(np.uint64)
    for step in range(0, most, 8):
        out = (out ^ at[np.minimum(low + step, high - 8)]) * MULTIPLY
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def parse(at: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and trigger hash of all phrases of the texts at ``starts``."""
    order = (at * MIX >> np.uint64(32) << np.uint64(32)) | np.arange(len(at), dtype=np.uint64)
    width = 1
    while width < TRIGGERS:  # the least hash of every TRIGGERS positions, by doubling
        step = min(width, TRIGGERS - width)
        order = np.minimum(order[:-step], order[step:])
        width += step
    full = sizes >= length
    inside = np.zeros(len(at) + 1, np.int32)
    np.add.at(inside, starts[full], 1)
    np.add.at(inside, starts[full] + sizes[full] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int32))
    trigger = (order[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    last = np.append(first[1:], len(windows))[:len(first)] - 1
    trigger = trigger[first]
    return windows[first], windows[last] + length, digest(at, trigger, trigger + length - TRIGGERS + 1, length - TRIGGERS + 1)


def parts_of(batch: pa.RecordBatch, length: int, most: int) -> Iterator[tuple]:
    """Texts of a batch of ids and texts in parts of about ``most`` bytes: ids, offsets, and their joined bytes.

    Longer texts are cut so that every window lies in one piece.
    """
    rows = sorted((i, t) for i, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(),
                                         strict=True) if i is not None and t)
    ids, offsets, texts, size = [], [], [], 0
    for i, text in rows:
        for offset in range(0, max(len(text) - length + 1, 1), most):
            if size > most:
                yield np.array(ids), np.array(offsets), texts
                ids, offsets, texts, size = [], [], [], 0
            ids.append(i)
            offsets.append(offset)
            texts.append(text[offset:offset + most + length - 1])
            size += len(texts[-1])
    if texts:
        yield np.array(ids), np.array(offsets), texts


def seen_before(phrase: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id holds the phrase; documents are in the order of their ids."""
    _, first, same = np.unique(phrase, return_index=True, return_inverse=True)
    return doc[first][same] < doc


def phrases(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """All phrases of the documents: trigger, hash, id and place.

    The place is the first byte times 64 plus the number of windows. It is negative if the task found the phrase in an
    earlier document; those rows get triggers of their own, so a phrase of many documents reaches no task that often.
    Phrases with a ``crowded`` trigger become one row per window, with the window's hash as the trigger.
    """
    shared = docs.sparkSession.sparkContext.broadcast(crowded)

    def rows(key, phrase, doc, place, seen):
        key = np.where(seen, (place * 1_000_003 + doc) * 0x9E3779B97F4A7C1, key)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (key, phrase, doc, np.where(seen, -place, place))],
                                          ["key", "phrase", "doc", "place"])

    def run(batches):
        for batch in batches:
            for ids, offsets, texts in parts_of(batch, length, PART):
                sizes = np.array([len(t) for t in texts])
                starts = np.cumsum(sizes) - sizes
                at = numbers_at(np.frombuffer(b"".join(texts) + bytes(8), np.uint8))
                low, high, key = parse(at, starts, sizes, length)
                if not len(low):
                    continue
                phrase = digest(at, low, high, length + TRIGGERS)
                piece = np.searchsorted(starts, low, "right") - 1
                seen = seen_before(phrase, ids[piece])
                split = np.isin(key, shared.value) & ~seen
                for chosen in (~split, split):
                    a, b, k, p, of, before = (c[chosen] for c in (low, high, key, phrase, piece, seen))
                    if chosen is split and len(a):
                        count = b - a - length + 1
                        a = np.repeat(a, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                        b, of = a + length, np.repeat(of, count)
                        k = p = digest(at, a, b, length + TRIGGERS)
                        before = seen_before(p, ids[of])
                    if len(a):
                        yield rows(k, p, ids[of], (a - starts[of] + offsets[of]) * 64 + b - a - length + 1, before)

    return docs.mapInArrow(run, "key bigint, phrase bigint, doc bigint, place bigint")


def crowded_triggers(docs: DataFrame, length: int) -> np.ndarray:
    """Triggers that many phrases share, found in a sample of the documents.

    They are at most one million, as each has its share of all phrases. Missing one costs time and changes no result.
    """
    sample = phrases(docs.filter(F.pmod(F.xxhash64("doc"), F.lit(SAMPLE)) == 0), length, np.zeros(0, np.int64)).groupBy("key").count()
    total = sample.agg(F.sum("count")).first()[0] or 0
    return np.sort(sample.filter(F.col("count") >= max(FEWEST, SHARE * total)).select("key").toArrow()["key"].to_numpy())


def by_key(rows: DataFrame, fn: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to rows of whole keys, some tens of thousands at a time."""

    def run(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS:
                continue
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # rows before the last key, which may go on
            if whole:
                yield fn(table.slice(0, whole))
            held = table.slice(whole).to_batches()
        if held:
            yield fn(pa.Table.from_batches(held))

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def settle(table: pa.Table) -> pa.RecordBatch:
    """Phrases that an earlier document holds, and those that must be compared with others of their trigger."""
    key, phrase, doc, place = (table[c].to_numpy() for c in ("key", "phrase", "doc", "place"))
    order = np.lexsort((doc, phrase, key))
    key, phrase, doc, place = key[order], phrase[order], doc[order], place[order]
    new_key = np.append(True, key[1:] != key[:-1])
    new_phrase = new_key | np.append(True, phrase[1:] != phrase[:-1])
    seen = (place < 0) | (doc[np.maximum.accumulate(np.where(new_phrase, np.arange(len(key)), 0))] < doc)
    group = np.cumsum(new_key) - 1
    several = np.bincount(group, new_phrase)[group] > 1
    keep = seen | several
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (key, phrase, doc, np.abs(place), seen)],
                                      ["key", "phrase", "doc", "place", "seen"])


def sort_suffixes(length: int) -> Callable[[pa.Table], pa.RecordBatch]:
    """Compares phrases window by window and marks the windows that an earlier document holds."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        texts = table["text"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        counts = sizes - length + 1
        number = np.repeat(np.arange(len(texts)), counts)
        window = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.repeat(np.cumsum(sizes) - sizes, counts) + window
        at = numbers_at(np.frombuffer(b"".join(texts) + bytes(8), np.uint8))
        doc = table["doc"].to_numpy()[number]
        # Bytes compare in order when their numbers start with the first one.
        words = [at[start + min(step, length - 8)].byteswap() for step in range(0, length, 8)]
        order = np.lexsort((doc, *reversed(words)))
        new = np.append(True, np.any([w[order][1:] != w[order][:-1] for w in words], axis=0))
        first = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        found = order[first < doc[order]]
        mask = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(mask, number[found], np.int64(1) << window[found])
        hit = mask != 0
        return pa.RecordBatch.from_arrays([pa.array(table[c].to_numpy()[hit]) for c in ("phrase", "doc", "place")] + [pa.array(mask[hit])],
                                          ["phrase", "doc", "place", "mask"])

    return compare


def with_places(docs: DataFrame, rows: DataFrame, columns: list[str], fn: Callable, schema: str, how: str) -> DataFrame:
    """Apply ``fn`` to the documents, a part at a time, with the rows found for each."""
    found = rows.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("found"))
    joined = docs.join(found, "doc", how).select("doc", "text", "found")

    def run(batches):
        for batch in batches:
            sizes = np.cumsum([len(t or b"") for t in batch.column(1).cast(pa.large_binary()).to_pylist()]) // PART
            ends = np.append(np.flatnonzero(np.diff(sizes)) + 1, batch.num_rows)
            for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                part = batch.slice(start, end - start)
                texts = [t or b"" for t in part.column(1).cast(pa.large_binary()).to_pylist()]
                data = np.frombuffer(b"\n".join(texts) + bytes(72), np.uint8)
                ends_ = np.cumsum([len(t) + 1 for t in texts])
                starts = ends_ - [len(t) + 1 for t in texts]
                lists = part.column(2)
                of = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
                fields = dict(zip(columns, (c.to_numpy() for c in lists.flatten().flatten()), strict=True))
                yield from fn(part.column(0), data, starts, ends_ - 1, of, fields)

    return joined.mapInArrow(run, schema)


def fitting(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of: np.ndarray, fields: dict, length: int) -> tuple:
    """First byte and end in ``data`` of the phrases, and which of them the text really has.

    Documents that share an id get each other's phrases here; the hash tells them apart.
    """
    low = starts[of] + fields["place"] // 64
    high = low + fields["place"] % 64 + length - 1
    fits = high <= ends[of]
    fits[fits] = digest(numbers_at(data), low[fits], high[fits], length + TRIGGERS) == fields["phrase"][fits]
    return low, high, fits


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Ids are whole numbers. Strings are looked for in the given texts, not in what is left of them, and
    don't cross documents. One row per input row: the id column, ``n_bytes``, ``spans`` (start and end of each longest
    removed run, in bytes of the UTF-8 text) and ``kept`` (the remaining bytes, which may begin or end inside a character).
    Null texts count as empty. Rows with equal ids remove nothing from each other; rows without an id stay whole and
    remove nothing. An empty table gives an empty one.
    """
    if not TRIGGERS + 8 <= length <= 64 * 8:
        raise ValueError(f"length must lie between {TRIGGERS + 8} and 512")
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = stored(by_key(phrases(docs, length, crowded_triggers(docs, length)), settle,
                          "key bigint, phrase bigint, doc bigint, place bigint, seen boolean"), "phrases")

    def cut_out(ids, data, starts, ends, of, fields):
        low, high, fits = fitting(data, starts, ends, of, fields, length)
        texts = [data[a:b].tobytes() for a, b in zip(low[fits], high[fits], strict=True)]
        columns = [pa.array(fields[c][fits], pa.int64()) for c in ("key", "phrase", "place")]
        yield pa.RecordBatch.from_arrays([*columns, ids.take(pa.array(of[fits])), pa.array(texts, pa.binary())],
                                         ["key", "phrase", "place", "doc", "text"])

    unsettled = with_places(docs, found.filter("not seen"), ["key", "phrase", "place"], cut_out,
                            "key bigint, phrase bigint, place bigint, doc bigint, text binary", "inner")
    compared = by_key(unsettled, sort_suffixes(length), "phrase bigint, doc bigint, place bigint, mask bigint")
    marked = compared.union(found.filter("seen").select("phrase", "doc", "place", F.lit(-1).cast("bigint")))

    def remove(ids, data, starts, ends, of, fields):
        low, high, fits = fitting(data, starts, ends, of, fields, length)
        bits = np.unpackbits(fields["mask"][fits].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits &= np.arange(64) < (high - low - length + 1)[fits][:, None]
        row, window = np.nonzero(bits)
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, low[fits][row] + window, 1)
        np.add.at(change, low[fits][row] + window + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.flatnonzero(np.diff(gone, prepend=False))  # starts and ends by turns
        runs = edge.reshape(-1, 2)
        owner = np.searchsorted(starts, runs[:, 0], "right") - 1
        runs = runs - starts[owner][:, None]
        spans = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(starts)))), pa.int32()),
            pa.StructArray.from_arrays([pa.array(runs[:, 0], pa.int64()), pa.array(runs[:, 1], pa.int64())], ["start", "end"]))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, ends, strict=True)]
        yield pa.RecordBatch.from_arrays([ids, pa.array(ends - starts, pa.int64()), spans, pa.array(kept, pa.binary())],
                                         ["doc", "n_bytes", "spans", "kept"])

    result = with_places(docs, marked, ["phrase", "place", "mask"], remove, "doc bigint, n_bytes bigint, "
                         "spans array<struct<start: bigint, end: bigint>>, kept binary", "left")
    return result.withColumnRenamed("doc", id_col)


def run_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    return remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
