"""Removal of long byte strings that already occurred earlier in the corpus.

Every string of ``length`` bytes owns one anchor: the fragment inside it with
the smallest hash. Equal strings have equal anchors at equal places, so the
work can be dealt out by anchor, and the strings of one anchor that follow each
other form a cell that is handled as one row. Cells with equal content are
settled by digests. Where cells of one anchor differ, their texts are sorted as
suffixes to the right and to the left of the anchor, by a mergesort that
compares through hashed common extensions; runs in the two orders then tell
which strings are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadpulse.llm import texthash
from roadpulse.plans.common import materialize

LENGTH = 100
FRAGMENT = 32
# Snippets sorted at once in a task.
SORT_ROWS = 50_000


def sliding_minimum(x: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span * 2 <= size:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = size - span
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def cells(texts: texthash.Texts, codes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text number, begin, number of strings, anchor offset, anchor hash, content hash) of every cell."""
    n = len(texts.data)
    if n < length:
        return tuple(np.empty(0, dtype=t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    prefix = texts.prefix(codes)
    place = np.arange(n - FRAGMENT + 1)
    grams = texthash.mix(texts.span_hashes(prefix, place, place + FRAGMENT))
    low = np.uint64(32)
    anchor = sliding_minimum(((grams >> low) << low) | place.astype(np.uint64), length - FRAGMENT + 1)
    starts = np.arange(len(anchor))
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.starts))[:len(anchor)]
    inside = texts.starts[1:][owner] - starts >= length
    anchor, starts, owner = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)[inside], starts[inside], owner[inside]
    if not len(starts):
        return tuple(np.empty(0, dtype=t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(owner) != 0))))
    count = np.diff(np.append(new, len(starts)))
    begin, at = starts[new], anchor[new]
    content = texthash.mix(texts.span_hashes(prefix, begin, begin + count - 1 + length))
    content = texthash.mix(content + ((at - begin) * 4096 + count).astype(np.uint64))
    return owner[new], begin - texts.starts[owner[new]], count, at - begin, grams[at], content


CELL = "gram long, known boolean, content long, doc_id long, begin int, strings int, anchor int"
NAMES = ["gram", "known", "content", "doc_id", "begin", "strings", "anchor"]


def _all_cells(length):
    def run(batches):
        powers, codes = texthash.Powers(), texthash.byte_codes()
        for batch in batches:
            for first, texts in texthash.text_slices(batch.column(1), powers):
                owner, begin, strings, anchor, gram, content = cells(texts, codes, length)
                doc = batch.column(0).slice(first, len(texts)).to_numpy()[owner]
                # Only the first of equal cells in this run of texts is compared with the rest of the corpus.
                order = np.lexsort([begin, doc, content])
                same = np.concatenate(([False], content[order][1:] == content[order][:-1])) if len(order) else order > 0
                head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
                known = np.zeros(len(order), dtype=bool)
                known[order] = same & ((doc[order] != doc[head]) | (begin[order] != begin[head]))
                gram = np.where(known, texthash.mix(content + texthash.mix((doc + begin).astype(np.uint64))), gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(known), pa.array(content.view(np.int64)), pa.array(doc),
                     *(pa.array(x.astype(np.int32)) for x in (begin, strings, anchor))], names=NAMES)
    return run


def _settle(batches):
    """Of cells sorted by anchor and content: later copies, and the first of each content where contents differ.

    One row waits for the next batch, so groups of any size pass in bounded memory.
    """
    waiting, follows = None, False

    def give(rows, differs):
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(differs)], names=[*NAMES, "differs"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks().to_batches()[0]
        gram, known, content, doc, begin = (rows.column(k).to_numpy(zero_copy_only=False) for k in range(5))
        first = np.concatenate(([True], (gram[1:] != gram[:-1]) | (content[1:] != content[:-1]) | known[1:] | known[:-1]))
        heads = np.flatnonzero(first)
        head = heads[np.cumsum(first) - 1]
        copy = known | (~first & ((doc != doc[head]) | (begin != begin[head])))
        beside = (gram[heads][1:] == gram[heads][:-1]) & ~known[heads][1:] & ~known[heads][:-1]
        differs = np.zeros(len(gram), dtype=bool)
        differs[heads] = np.concatenate(([follows], beside)) | np.concatenate((beside, [False]))
        last = heads[-1]
        follows = bool(beside[-1]) if len(beside) else follows
        waiting = rows.slice(last, 1)
        if known[last]:
            waiting, follows = None, False
            differs[last] = False
        else:
            differs[last] = False
        keep = copy | differs
        yield give(rows.filter(pa.array(keep)), differs[keep])
    if waiting is not None and follows:
        yield give(waiting, np.array([True]))


class Suffixes:
    """Suffixes of snippets, read from ``place`` forwards or backwards over ``size`` bytes, compared by hashes."""

    def __init__(self, texts: texthash.Texts, prefix: np.ndarray, place: np.ndarray, size: np.ndarray, forwards: bool) -> None:
        self.texts, self.prefix, self.place, self.size, self.forwards = texts, prefix, place, size, forwards

    def hashed_common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, by binary search over hashed lengths."""
        low, high = np.zeros(len(a), dtype=np.int64), np.minimum(self.size[a], self.size[b])
        x, y = self.place[a], self.place[b]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            ends = ((x, x + middle), (y, y + middle)) if self.forwards else ((x - middle, x), (y - middle, y))
            same = self.texts.span_hashes(self.prefix, *ends[0]) == self.texts.span_hashes(self.prefix, *ends[1])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common extension, checked byte by byte."""
        low, x, y = self.hashed_common(a, b), self.place[a], self.place[b]
        # Hashes may only ever claim too much: compare the bytes, and cut back to the first difference.
        for k in range(int(low.max(initial=0))):
            at = np.flatnonzero(low > k)
            u, v = (x[at] + k, y[at] + k) if self.forwards else (x[at] - 1 - k, y[at] - 1 - k)
            low[at[self.texts.data[u] != self.texts.data[v]]] = k
        return low

    def before(self, a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> np.ndarray:
        """Whether ``a`` sorts before ``b``; ``equal`` is the answer for equal suffixes."""
        low, x, y = self.hashed_common(a, b), self.place[a], self.place[b]
        step = low if self.forwards else -1 - low
        last = len(self.texts.data) - 1
        u = np.where(low < self.size[a], self.texts.data[np.clip(x + step, 0, last)].astype(np.int64), -1)
        v = np.where(low < self.size[b], self.texts.data[np.clip(y + step, 0, last)].astype(np.int64), -1)
        return (u < v) | ((u == v) & equal)

    def order(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Mergesort of each group of suffixes (contiguous, with its ``start`` and ``size`` per suffix).

        Runs double in width; a suffix finds its place in the merged run by
        binary search in the neighbouring run.
        """
        slots, width = np.arange(len(start)), 1
        while width < size.max(initial=0):
            at = np.flatnonzero(size > width)
            begin, total, local = start[at], size[at], at - start[at]
            run = local // width
            left = run % 2 == 0
            low = np.where(left, np.minimum((run + 1) * width, total), (run - 1) * width)
            high = np.where(left, np.minimum((run + 2) * width, total), run * width)
            base, me = low.copy(), slots[at]
            for _ in range(width.bit_length()):
                open_ = np.flatnonzero(low < high)
                middle = (low[open_] + high[open_]) // 2
                # Equal suffixes keep their order: those of the left run come first.
                smaller = self.before(slots[begin[open_] + middle], me[open_], ~left[open_])
                low[open_], high[open_] = np.where(smaller, middle + 1, low[open_]), np.where(smaller, high[open_], middle)
            merged = begin + (run - ~left) * width + (local - run * width) + (low - base)
            slots[merged] = me
            width *= 2
        return slots


def repeated_strings(gram: np.ndarray, rank: np.ndarray, strings: np.ndarray, anchor: np.ndarray, snippets: texthash.Texts,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """(snippet, string number) of every string equal to one of a snippet of lower ``rank`` with the same anchor.

    Snippets are sorted by ``gram``; ``rank`` orders them by document and place.
    """
    new = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
    size = np.diff(np.append(new, len(gram)))
    start, size = np.repeat(new, size), np.repeat(size, size)
    place, prefix = snippets.starts[:-1] + anchor, snippets.prefix(texthash.byte_codes())
    runs = []
    for forwards, reach in ((True, snippets.starts[1:] - place), (False, anchor)):
        suffixes = Suffixes(snippets, prefix, place, reach, forwards)
        order = suffixes.order(start, size)
        common = np.append(-1, suffixes.common(order[:-1], order[1:]))
        common[new] = -1
        runs.append((order, common))
    found = []
    for back in range(int((anchor).max(initial=0)) + 1):
        # Strings that begin ``back`` bytes before the anchor are equal if both their parts lie in one run.
        at = np.flatnonzero((anchor >= back) & (anchor - back < strings))
        if len(at) < 2:
            continue
        keys = []
        for (order, common), need in zip(runs, (length - back, back)):
            key = np.empty(len(order), dtype=np.int64)
            key[order] = np.cumsum(common < need)
            keys.append(key[at])
        by = np.lexsort([rank[at], keys[1], keys[0]])
        later = np.concatenate(([False], (keys[0][by][1:] == keys[0][by][:-1]) & (keys[1][by][1:] == keys[1][by][:-1])))
        found.append(np.column_stack([at[by[later]], (anchor - back)[at[by[later]]]]))
    both = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
    return both[:, 0], both[:, 1]


def _cut_snippets(length):
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]

    def run(batches):
        for batch in batches:
            ids, texts, lists = batch.column(0).to_pylist(), batch.column(1), batch.column(2)
            rows = []
            for k, found in enumerate(lists.to_pylist()):
                text = texts[k].as_py() if found else None
                for c in found or ():
                    rows.append((c["gram"], ids[k], c["begin"], c["strings"], c["anchor"],
                                 text[c["begin"]:c["begin"] + c["strings"] - 1 + length]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 names=["gram", "doc_id", "begin", "strings", "anchor", "snippet"])
    return run


def _sort_snippets(length):
    def work(rows, powers):
        gram, doc, begin, strings, anchor = (rows.column(k).to_numpy().astype(np.int64) for k in range(5))
        rank = np.empty(len(doc), dtype=np.int64)
        rank[np.lexsort([begin, doc])] = np.arange(len(doc))
        snippets = next(texthash.text_slices(rows.column(5).combine_chunks(), powers, 1 << 62))[1]
        at, number = repeated_strings(gram, rank, strings, anchor, snippets, length)
        order = np.lexsort([number, at])
        at, number = at[order], number[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(number) != 1)))) if len(at) else at
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[at[new]]), pa.array((begin[at[new]] + number[new]).astype(np.int32)),
             pa.array(np.diff(np.append(new, len(at))).astype(np.int32))], names=["doc_id", "begin", "strings"])

    def run(batches):
        powers, held, last = texthash.Powers(), [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Repeated rows of a document give the same snippets again; one of each is enough.
            keys = np.column_stack([batch.column(k).to_numpy() for k in range(3)])
            fresh = np.concatenate(([last is None or (keys[0] != last).any()], (keys[1:] != keys[:-1]).any(axis=1)))
            last = keys[-1]
            held.append(batch.filter(pa.array(fresh)))
            if sum(b.num_rows for b in held) >= SORT_ROWS:
                rows = pa.Table.from_batches(held)
                gram = rows.column(0).to_numpy()
                cut = int(np.searchsorted(gram, gram[-1]))  # the last group may go on in the next batch
                if cut:
                    yield work(rows.slice(0, cut), powers)
                held = rows.slice(cut).to_batches()
        if held:
            yield work(pa.Table.from_batches(held), powers)
    return run


def _remove(length):
    def run(batches):
        for batch in batches:
            texts = batch.column(1).fill_null(b"")
            kept, removed, spans = [], [], []
            for k, found in enumerate(batch.column(2)):
                text = texts[k].as_py()
                if not found.is_valid:
                    kept.append(text)
                    removed.append(0)
                    spans.append([])
                    continue
                begin, strings = (found.values.field(f).to_numpy().astype(np.int64) for f in ("begin", "strings"))
                end = np.minimum(begin + strings - 1 + length, len(text))
                change = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, end, -1)
                gone = np.cumsum(change)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append([{"begin": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.compute.binary_length(texts).cast(pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])
    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: n_bytes, n_removed, ``spans`` (removed byte ranges) and ``kept`` (remaining bytes).

    Texts are taken as UTF-8 bytes. A byte goes when it lies in a string of
    ``length`` bytes that also starts earlier: in a document of smaller
    doc_id, or further ahead in the same one. Null texts are empty. Rows that
    share a doc_id must hold the same text and are treated alike; rows without
    doc_id keep their whole text and are not compared. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    settled = materialize(
        texts.where("doc_id is not null").mapInArrow(_all_cells(length), CELL).repartition("gram")
        .sortWithinPartitions("gram", "known", "content", "doc_id", "begin")
        .mapInArrow(_settle, CELL + ", differs boolean").drop("known", "content"))
    wanted = settled.where("differs").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "begin", "strings", "anchor")).alias("cells"))
    partly = (texts.join(wanted, "doc_id", "left")
              .mapInArrow(_cut_snippets(length), "gram long, doc_id long, begin int, strings int, anchor int, snippet binary")
              .repartition("gram").sortWithinPartitions("gram", "doc_id", "begin")
              .mapInArrow(_sort_snippets(length), "doc_id long, begin int, strings int"))
    repeats = settled.where("not differs").select("doc_id", "begin", "strings").union(partly).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "strings")).alias("repeats"))
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>, kept binary")
