"""Word sequences that occur together more often than their parts would suggest.

Texts are parsed prefix-free: a window of ``OVERLAP`` words whose hash is a
multiple of ``TRIGGER`` ends a chunk and begins the next one, so equal passages are
cut alike wherever they stand. Equal chunks are merged into a dictionary with
their number of occurrences, and phrases are counted once in each distinct chunk,
weighted with that number. Neighbouring chunks share a window; a phrase belongs to
the chunk that holds its first word before the shared window.

Most phrases are rare, so they are counted by 64-bit keys, and only frequent ones
are spelled out, each from one chunk that has it. That two phrases share a key, and
one of them is frequent, has a chance of about F * N / 2 ** 64 for F frequent ones
among N.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.llm import texthash
from roadpulse.plans.common import materialize

LONGEST = 4             # words in a phrase
OVERLAP = LONGEST - 1
TRIGGER = 40            # a chunk has about so many words
SLICE_BYTES = 1 << 17   # texts worked on at a time; their hashes fit into a processor's cache
FILTER_BITS = 26
PART_BITS = 11          # phrases are added up in 2,048 groups
HELD = 1 << 21          # phrases that a task holds before it passes on their counts
GROUPS = 256
BREAKS = b".,;:!?\n\x0b\x0c\r"


def _chunks(batches):
    """Chunks of the texts: words in lower case, each followed by a blank, or by a line feed at the end of a piece.

    A text ends with ``OVERLAP`` empty words, so every chunk ends with a window
    that belongs to the next one. A row without chunk has a language's number of words.
    """
    codes, lower, powers = texthash.byte_codes(), texthash.lower_case(), texthash.Powers()
    member, breaks = texthash.byte_class(BREAKS + b" \t", inverted=True), texthash.byte_class(BREAKS)
    for batch in batches:
        langs = batch.column(0)
        for first, texts in texthash.text_slices(batch.column(1), powers, SLICE_BYTES):
            begin, end = texts.runs(member)
            index = texts.index_of(begin)
            if not len(begin):
                continue
            # The empty words at the end of each text that has words.
            filled = np.flatnonzero(np.diff(index))
            closing = np.repeat(index[filled + 1], OVERLAP)
            size = np.insert(end - begin, closing, 0)
            begin, end = np.insert(begin, closing, 0), np.insert(end, closing, 0)
            starts = index[filled] + np.arange(len(filled)) * OVERLAP
            stops = np.append(starts[1:], len(begin))
            before = np.concatenate(([0], np.cumsum(breaks[texts.data])))
            body, cuts = texthash.gather(np.append(lower[texts.data], np.uint8(0)), begin, size + 1)
            ends = np.ones(len(begin), dtype=bool)
            ends[:-1] = before[begin[1:]] > before[end[:-1]]
            ends[size == 0] = True
            ends[(stops - OVERLAP - 1)] = True
            body[cuts[1:] - 1] = np.where(ends, 10, 32)

            words = texthash.Texts(body, cuts[:1], powers)
            window = np.arange(len(begin) - OVERLAP + 1)
            found = texthash.mix(words.span_hashes(words.prefix(codes), cuts[window], cuts[window + OVERLAP]))
            cut = np.zeros(len(begin) + 1, dtype=bool)
            cut[window[found % np.uint64(TRIGGER) == 0]] = True
            # No window may reach over the end of its text, and the closing one always cuts.
            for k in range(OVERLAP):
                cut[stops - k] = False
            cut[starts] = True
            cut[stops - OVERLAP] = True
            at = np.flatnonzero(cut)
            last = np.zeros(len(begin) + 1, dtype=bool)
            last[stops - OVERLAP] = True
            following = np.append(at[1:], 0)
            keep = ~last[at]
            at, following = at[keep], following[keep]
            row = first + filled[np.searchsorted(starts, at, side="right") - 1]
            chunks = texthash.strings(body, cuts[at], cuts[following + OVERLAP])
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(row)), chunks.cast(pa.string()), pa.array(np.ones(len(at), dtype=np.int64))],
                                             names=["lang", "chunk", "n"])
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(first + filled)), pa.nulls(len(filled), pa.string()),
                                              pa.array(stops - starts - OVERLAP)], names=["lang", "chunk", "n"])


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    return np.array([int.from_bytes(texthash.blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in coded.dictionary.to_pylist()], dtype=np.uint64)[coded.indices.to_numpy()]


class _Phrases:
    """The words of a run of chunks, and the phrases that they form."""

    def __init__(self, texts: texthash.Texts, codes: np.ndarray, langs: np.ndarray) -> None:
        self.texts = texts
        self.stop = np.flatnonzero((texts.data == 32) | (texts.data == 10))
        self.begin = np.concatenate(([0], self.stop[:-1] + 1))
        index = texts.index_of(self.begin)
        self.chunk = texthash.owners(index)
        self.own = np.arange(len(self.begin)) < index[1:][self.chunk] - OVERLAP
        self.own &= self.stop > self.begin
        self.joined = texts.data[self.stop] == 32       # the next word is in the same piece
        self.joined[index[1:] - 1] = False
        self.words = texthash.mix(texts.word_hashes(texts.prefix(codes), self.begin, self.stop) ^ langs[self.chunk])

    def keep(self, frequent: np.ndarray) -> None:
        """Leave out phrases that hold a pair whose bit isn't set."""
        near = np.flatnonzero(self.joined)
        slots = (texthash.sequence_hashes(self.words, near, 2) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        self.joined[near] = frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1

    def find(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the phrases of ``size`` words, and the phrases' keys, which differ by language."""
        at = np.flatnonzero(self.own)
        for k in range(size - 1):
            at = at[self.joined[at + k]]
        return at, texthash.sequence_hashes(self.words, at, size)


def _add_up(keys: np.ndarray, n: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, in ascending order, with the sum of its ``n`` and one of its ``ids``."""
    # Sorted as values with their places in the low bits, which is much faster than argsort.
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    keys = keys[order]
    if np.any(keys[1:] < keys[:-1]):        # some keys differ in the low bits only
        again = np.argsort(keys, kind="stable")
        keys, order = keys[again], order[again]
    one = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[one], np.add.reduceat(n[order], one), ids[order[one]]


def _count(sizes, frequent=None):
    """Counts the phrases of the given numbers of words by key, once in each chunk, times the chunk's occurrences.

    ``frequent`` has the bits of all pairs that are frequent enough; phrases that hold another one are left out.
    A row has the counts of one of 2 ** ``PART_BITS`` ranges of keys.
    """
    def rows(found):
        keys, n, ids = _add_up(*(np.concatenate(x) for x in zip(*found)))
        part, first = np.unique(keys >> np.uint64(64 - PART_BITS), return_index=True)
        cuts = pa.array(np.append(first, len(keys)), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (keys.view(np.int64), n, ids))],
                                          names=["part", "keys", "n", "ids"])

    def run(batches):
        codes, powers = texthash.byte_codes(), texthash.Powers()
        found, held = [], 0
        for batch in batches:
            langs, weights, ids = _lang_hashes(batch.column(0)), batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for first, texts in texthash.text_slices(batch.column(1), powers, SLICE_BYTES):
                phrases = _Phrases(texts, codes, langs[first:])
                if frequent is not None:
                    phrases.keep(frequent.value)
                for size in sizes:
                    at, keys = phrases.find(size)
                    row = first + phrases.chunk[at]
                    found.append((keys, weights[row], ids[row]))
                    held += len(keys)
                if held >= HELD:
                    yield rows(found)
                    found, held = [], 0
        if held:
            yield rows(found)
    return run


def _frequent(least):
    """Adds up the rows of one range of keys, and keeps the keys with ``least`` occurrences or more."""
    def run(table):
        keys, n, ids = (np.concatenate([x.flatten().to_numpy() for x in table.column(name).chunks]) for name in ("keys", "n", "ids"))
        keys, n, ids = _add_up(keys.view(np.uint64), n, ids)
        keep = n >= least
        return pa.table({"key": keys[keep].view(np.int64), "n": n[keep], "id": ids[keep]})
    return run


def _spell(batches):
    """The phrases behind the keys that are asked of each chunk, with their counts."""
    codes, powers = texthash.byte_codes(), texthash.Powers()
    for batch in batches:
        langs, lists = batch.column(0), batch.column(2)
        lang_hashes = _lang_hashes(langs)
        for first, texts in texthash.text_slices(batch.column(1), powers, SLICE_BYTES):
            phrases, part = _Phrases(texts, codes, lang_hashes[first:]), lists.slice(first, len(texts))
            asked, owner = part.flatten(), part.value_parent_indices().to_numpy()
            keys = asked.field("key").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            for size in range(1, LONGEST + 1):
                at, found = phrases.find(size)
                place = order[np.minimum(np.searchsorted(keys, found, sorter=order), len(keys) - 1)]
                hit = (keys[place] == found) & (owner[place] == phrases.chunk[at])
                place, one = np.unique(place[hit], return_index=True)
                at = at[hit][one]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(first + phrases.chunk[at])), pa.array(np.full(len(at), size, dtype=np.int32)),
                     texthash.strings(texts.data, phrases.begin[at], phrases.stop[at + size - 1]).cast(pa.string()), asked.field("n").take(pa.array(place))],
                    names=["lang", "words", "phrase", "n"])


def _filter(counts: DataFrame) -> np.ndarray:
    """Bits of all keys in ``counts``, in a table of fixed size."""
    # Spark's bitmaps count from 1.
    slots = counts.select((F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1).alias("slot"))
    parts = slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect()
    table = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for p in parts:
        first = (p.part - 1) * len(p.bits)
        table[first:first + len(p.bits)] = np.frombuffer(p.bits, dtype=np.uint8)
    return table


def count_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words with at least ``least`` occurrences (lang, words, phrase, n), and all words per lang."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    chunks = documents.select(lang.alias("lang"), "text").mapInArrow(_chunks, "lang string, chunk string, n long")
    chunks = materialize(chunks.groupBy("lang", "chunk").agg(F.sum("n").alias("n")).withColumn("id", F.monotonically_increasing_id()))
    texts = chunks.where("chunk is not null")
    frequent = lambda sizes, *bits: materialize(texts.mapInArrow(_count(sizes, *bits), "part int, keys array<long>, n array<long>, ids array<long>").groupBy(
        "part").applyInArrow(_frequent(least), "key long, n long, id long"))
    # A phrase is at most as frequent as any part of it, so the second pass counts only what the first leaves open.
    short = frequent([1, 2])
    longer = frequent([3, 4], documents.sparkSession.sparkContext.broadcast(_filter(short)))
    asked = short.union(longer).groupBy("id").agg(F.collect_list(F.struct("key", "n")).alias("asked"))
    phrases = materialize(texts.join(asked, "id").select("lang", "chunk", "asked").mapInArrow(_spell, "lang string, words int, phrase string, n long"))
    return phrases, chunks.where("chunk is null").select("lang", F.col("n").alias("n_words"))


def collocations(documents: DataFrame, least: int = 30, best: int = 2000, inside: int = 80) -> DataFrame:
    """The ``best`` phrases of two to four words for each language, with their parts' counts and score.

    Needs the columns text and lang; a null language counts as ``und``, a null text
    as empty, and repeated rows count each. Punctuation and line breaks part
    phrases, A-Z are lower-cased. A phrase with ``a`` occurrences is cut into two
    parts with ``l`` and ``r`` occurrences where 2,000,000 * a / (l + r) is lowest.
    Phrases that stand inside a longer one in ``inside`` percent of their
    occurrences or more are left out. ``n`` is the language's number of words.
    """
    phrases, words = count_phrases(documents, least)
    candidates = phrases.where("words > 1")
    part = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"l_part": F.expr("substring_index(phrase, ' ', k)"), "r_part": F.expr("substring_index(phrase, ' ', k - words)")})
    score = F.expr("2000000 * cast(n as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)").cast("long")
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.first("n").alias("a"))

    # The most frequent longer phrase around each shorter one.
    longer = candidates.where("words > 2").select("lang", "n", F.explode(F.expr("""
        flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), first ->
            substring_index(substring_index(phrase, ' ', first + size - 1), ' ', -size))))""")).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most").cast("decimal(20,0)") < inside * F.col("a").cast("decimal(20,0)")))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Ranked within groups of phrases first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
