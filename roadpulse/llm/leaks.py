"""Benchmark leaks: verbatim matches of benchmark passages, found in suffix arrays of the training text.

Each run of documents (a shard) gets a suffix array over its words. The array
is sorted by packed word codes, so a benchmark passage is located by binary
search, and every hit is confirmed on full word hashes. Benchmark items are
handled in blocks of bounded size, each of which is searched for in all shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from roadpulse.llm import texthash
from roadpulse.plans.common import materialize

WINDOW_WORDS = 10
BLOCK_WORDS = 1_000_000
# A suffix key holds the codes of this many words; word codes have CODE_BITS bits and are never 0.
KEY_WORDS, CODE_BITS = 3, 21
SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
NOT_IN_WORDS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def word_class() -> np.ndarray:
    """Bytes of words: digits, letters (A-Z count as a-z) and everything beyond ASCII."""
    inside = texthash.byte_class(NOT_IN_WORDS, inverted=True)
    inside[65:91] = True
    return inside


def suffix_keys(words: np.ndarray, left: np.ndarray, size: int) -> list[np.ndarray]:
    """Packed codes of the next ``size`` words from every position; 0 stands for words after the text's end.

    ``left`` is the number of words from the position to the end of its text.
    """
    code = np.maximum(words >> np.uint64(64 - CODE_BITS), np.uint64(1))
    code = np.concatenate([code, np.zeros(size + KEY_WORDS, dtype=np.uint64)])
    keys = []
    for part in range(0, size, KEY_WORDS):
        key = np.zeros(len(words), dtype=np.uint64)
        for k in range(part, part + KEY_WORDS):
            key = (key << np.uint64(CODE_BITS)) | (code[k:k + len(words)] * (left > k) if k < size else np.uint64(0))
        keys.append(key)
    return keys


def suffix_array(keys: list[np.ndarray]) -> np.ndarray:
    """Positions in the order of their suffixes. Only ties on the first key are sorted by the later ones."""
    order = np.argsort(keys[0], kind="stable")
    head = keys[0][order]
    tied = np.zeros(len(order), dtype=bool)
    same = head[1:] == head[:-1]
    tied[1:] |= same
    tied[:-1] |= same
    at = np.flatnonzero(tied)
    members = order[at]
    order[at] = members[np.lexsort([*(k[members] for k in keys[:0:-1]), head[at]])]
    return order


def _bisect(keys: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = keys[np.minimum(middle, len(keys) - 1)]
        up = open_ & ((value <= wanted) if after else (value < wanted))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


@dataclass
class Passages:
    """Distinct benchmark windows: packed keys as ranges, length, full hash, and the items that hold each."""

    low: list[np.ndarray]
    high: list[np.ndarray]
    size: np.ndarray
    hash: np.ndarray
    item_index: np.ndarray
    items: np.ndarray


def passages(items: list[tuple[int, np.ndarray]], window: int = WINDOW_WORDS) -> Passages:
    """Windows of ``window`` words of each (item id, word hashes); a shorter item is one window."""
    rows = []
    for item, words in items:
        size = min(window, len(words))
        if size:
            first = np.arange(len(words) - size + 1)
            keys = [k[first] for k in suffix_keys(words, np.full(len(words), size), size)]
            keys += [np.zeros(len(first), dtype=np.uint64)] * (-(-window // KEY_WORDS) - len(keys))
            rows.append((keys, np.full(len(first), size), texthash.sequence_hashes(words, first, size), np.full(len(first), item)))
    if not rows:
        none = np.empty(0, dtype=np.int64)
        return Passages([], [], none, none.astype(np.uint64), np.zeros(1, dtype=np.int64), none)
    keys = [np.concatenate([r[0][k] for r in rows]) for k in range(len(rows[0][0]))]
    size, full, item = (np.concatenate([r[k] for r in rows]) for k in (1, 2, 3))
    order = np.lexsort([item, full, size])
    new = np.concatenate(([True], (np.diff(size[order]) != 0) | (full[order][1:] != full[order][:-1])))
    pick = order[new]
    low = [k[pick] for k in keys]
    fill = lambda part: sum((np.where(part * KEY_WORDS + k >= size[pick], np.uint64((1 << CODE_BITS) - 1), np.uint64(0))
                             << np.uint64(CODE_BITS * (KEY_WORDS - 1 - k)) for k in range(KEY_WORDS)), np.uint64(0))
    return Passages(low, [k | fill(part) for part, k in enumerate(low)], size[pick], full[pick],
                    np.append(np.flatnonzero(new), len(order)), item[order])


def occurrences(words: np.ndarray, left: np.ndarray, wanted: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(word position, passage number) of every occurrence of the wanted passages in one shard."""
    nothing = np.empty(0, dtype=np.int64)
    if not len(words) or not len(wanted.size):
        return nothing, nothing
    keys = suffix_keys(words, left, KEY_WORDS * len(wanted.low))
    order = suffix_array(keys)
    low, high = np.zeros(len(wanted.size), dtype=np.int64), np.full(len(wanted.size), len(order))
    for part, key in enumerate(keys):
        ordered = key[order]
        if part == 0:
            low, high = (np.searchsorted(ordered, b, side=s) for b, s in ((wanted.low[0], "left"), (wanted.high[0], "right")))
            continue
        # A range stays sorted by this key only where all earlier words were fixed.
        fixed = np.flatnonzero((low < high) & (wanted.size > part * KEY_WORDS))
        a, b = low[fixed], high[fixed]
        low[fixed] = _bisect(ordered, a, b, wanted.low[part][fixed], False)
        high[fixed] = _bisect(ordered, a, b, wanted.high[part][fixed], True)
    count = np.maximum(high - low, 0)
    number = np.repeat(np.arange(len(count)), count)
    place = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    true = np.zeros(len(place), dtype=bool)
    for size in np.unique(wanted.size):
        at = np.flatnonzero((wanted.size[number] == size) & (left[place] >= size))
        true[at] = texthash.sequence_hashes(words, place[at], int(size)) == wanted.hash[number[at]]
    return place[true], number[true]


def _shards(batches):
    powers, codes, inside = texthash.Powers(), texthash.byte_codes(fold_case=True), word_class()
    for batch in batches:
        for first, texts in texthash.text_slices(batch.column(1), powers):
            begin, end = texts.runs(inside)
            words = texthash.mix(texts.span_hashes(texts.prefix(codes), begin, end))
            yield batch.column(0).slice(first, len(texts)), texts.index_of(begin), words


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """item_id, n_words and the 64-bit word hashes of every benchmark item."""
    def run(batches):
        for ids, word, words in _shards(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(word)), pa.array([words[a:b].tobytes() for a, b in zip(word, word[1:])], pa.binary())],
                names=["item_id", "n_words", "words"])
    return benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(
        run, "item_id long, n_words long, words binary")


def _digests(word: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each text's word sequence."""
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(word[:-1], np.diff(word)).astype(np.uint64)
    total = np.concatenate(([np.uint64(0)], np.cumsum(texthash.mix(words + texthash.mix(place)))))
    return total[word[1:]] - total[word[:-1]]


def _search(documents: DataFrame, wanted: Passages) -> DataFrame:
    """Per document: n_words, a digest of its words, the hit word ranges, and ``items``."""
    sent = documents.sparkSession.sparkContext.broadcast(vars(wanted))

    def run(batches):
        known = Passages(**sent.value)
        for ids, word, words in _shards(batches):
            left = np.repeat(word[1:], np.diff(word)) - np.arange(len(words))
            place, number = occurrences(words, left, known)
            spans, items = [[] for _ in range(len(ids))], [[] for _ in range(len(ids))]
            order = np.argsort(place, kind="stable")
            place, number = place[order], number[order]
            cut = np.searchsorted(place, word)
            for k in np.flatnonzero(np.diff(cut)):
                p, n = place[cut[k]:cut[k + 1]], number[cut[k]:cut[k + 1]]
                reach = np.maximum.accumulate(p + known.size[n])
                new = np.concatenate(([True], p[1:] > reach[:-1]))
                last = np.append(np.flatnonzero(new)[1:] - 1, len(p) - 1)
                spans[k] = [{"begin": a, "end": b} for a, b in zip((p[new] - word[k]).tolist(), (reach[last] - word[k]).tolist())]
                n = np.unique(n)
                items[k] = np.unique(np.concatenate([known.items[known.item_index[m]:known.item_index[m + 1]] for m in n])).tolist()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(word)), pa.array(_digests(word, words).view(np.int64)),
                 pa.array(spans, pa.list_(SPAN)), pa.array(items, pa.list_(pa.int64()))],
                names=["doc_id", "n_words", "digest", "spans", "items"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, digest long, spans array<struct<begin: long, end: long>>, items array<long>")


def _hit_words(spans: Column) -> Column:
    """Number of words in a union of word ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda t, x: F.struct(
        (t["n"] + F.greatest(x["end"] - F.greatest(x["begin"], t["reach"]), F.lit(0))).alias("n"),
        F.greatest(x["end"], t["reach"]).alias("reach")), lambda t: t["n"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: n_words, n_hit, items (sorted ids) and contaminated.

    A document word is hit when it lies in an occurrence of ten words in a row
    of a benchmark item, or of a whole shorter item. Null texts have no words;
    items without id or words match nothing. Repeated rows are judged alike.
    The benchmark is searched for in blocks of about ``block_words`` words; a
    second and later block costs another pass over the documents.
    """
    known = materialize(benchmark_words(benchmark))
    total = known.agg(F.sum("n_words")).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    parts = []
    for k in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).select("item_id", "words").collect()
        parts.append(_search(documents, passages([(r[0], np.frombuffer(r[1], dtype=np.uint64)) for r in rows])))
    found = parts[0]
    if blocks > 1:
        more = reduce(DataFrame.union, parts[1:]).where("size(items) > 0").groupBy(
            F.col("doc_id").alias("id"), F.col("digest").alias("same")).agg(
            F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items"))
        found = found.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left").select(
            "doc_id", "n_words", F.concat("spans", F.coalesce("more_spans", F.array().cast("array<struct<begin: long, end: long>>"))).alias("spans"),
            F.array_distinct(F.concat("items", F.coalesce("more_items", F.array().cast("array<long>")))).alias("items"))
    return found.select(
        "doc_id", "n_words", _hit_words(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items"),
        (F.size("items") > 0).alias("contaminated"))
