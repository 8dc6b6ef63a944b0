"""Ranked search of documents by the terms of a query (MaxScore with pair bounds).

``build_index`` cuts the corpus into segments of a few megabytes and stores, for
each term of a segment, the documents that hold it. ``rank_documents`` weighs the
stored lists for a set of queries and precomputes, for pairs of query terms, the
documents with both and the highest score that the pair reaches together. A
document outside such an intersection gets at most the better of the two terms, and
one inside gets at most the joint maximum, which is less than the sum of both
maxima. Adding up these bounds shows which segments and lists can't reach the best
documents known so far, and only the rest is scored.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from roadpulse.llm import texthash
from roadpulse.plans.common import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 4 << 20
BLOCK_TERMS = 500_000       # query terms that are weighed at a time
PROBED = 8                  # pairs of a query whose documents are scored first


# --- the index

def _postings(batches):
    """One row for each term of a segment, and one without term for its documents."""
    codes, lower, powers = texthash.byte_codes(fold_case=True), texthash.lower_case(), texthash.Powers()
    member = texthash.byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
    for batch in batches:
        for first, texts in texthash.text_slices(batch.column(1), powers, SEGMENT_BYTES):
            begin, end = texts.runs(member)
            index = texts.index_of(begin)
            found = texts.word_hashes(texts.prefix(codes), begin, end, lower)
            _, at, term = np.unique(found, return_index=True, return_inverse=True)
            held, counts = np.unique(term * len(texts) + texthash.owners(index), return_counts=True)
            cuts = np.searchsorted(held, np.arange(len(at) + 1) * len(texts)).astype(np.int32)
            size = np.diff(index)
            names = texthash.strings(lower[texts.data], begin[at], end[at]).cast(pa.string())
            ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column(0).slice(first, len(texts)))
            n, segment = len(at), uuid.uuid4().hex
            lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([
                pa.array([segment] * (n + 1)), pa.concat_arrays([pa.nulls(1, pa.string()), names]),
                pa.concat_arrays([lists([0, 0], held[:0]), lists(cuts, held % max(len(texts), 1))]),
                pa.concat_arrays([lists([0, len(size)], size), lists(cuts, counts)]),
                pa.concat_arrays([ids, pa.nulls(n, pa.list_(pa.int64()))])],
                names=["segment", "term", "places", "counts", "doc_ids"])


def build_index(documents: DataFrame) -> DataFrame:
    """The stored index of ``documents`` (doc_id, text), one row for each segment and term.

    ``places`` are the numbers within the segment of the documents that hold the
    term, ``counts`` how often they do. The row without term has all ``doc_ids``
    and, as ``counts``, their lengths in terms. Terms are runs of digits, letters
    and characters beyond ASCII, with A-Z lower-cased. Null texts have none.
    """
    return materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _postings, "segment string, term string, places array<int>, counts array<int>, doc_ids array<long>"))


# --- queries

class Queries:
    """A block of queries: their terms as numbers, and each query's terms paired up, the most frequent ones first."""

    def __init__(self, rows) -> None:
        """``rows`` have query, term, repeats and weight."""
        self.terms = sorted({r.term for r in rows})
        self.number = {t: k for k, t in enumerate(self.terms)}
        self.weight = np.zeros(len(self.terms), dtype=np.int64)
        of_query: dict[int, list[tuple[int, int, int]]] = {}
        for r in rows:
            self.weight[self.number[r.term]] = r.weight
            of_query.setdefault(r.query, []).append((r.weight, self.number[r.term], r.repeats))
        self.names = sorted(of_query)
        self.parts, pairs, units = [], {}, []
        for q, name in enumerate(self.names):
            found = sorted(of_query[name])
            self.parts.append([(t, n) for _, t, n in found])
            for k in range(0, len(found), 2):
                (_, a, na), (_, b, nb) = found[k], (found[k + 1] if k + 1 < len(found) else (0, -1, 0))
                if b >= 0 and a > b:
                    a, na, b, nb = b, nb, a, na
                units.append((q, a, b, na, nb, pairs.setdefault((a, b), len(pairs)) if b >= 0 else -1))
        self.pairs = np.array(list(pairs), dtype=np.int64).reshape(-1, 2)
        self.units = np.array(units, dtype=np.int64).reshape(-1, 6)
        self.unit_starts = np.searchsorted(self.units[:, 0], np.arange(len(self.names) + 1))


class Lists:
    """Lists of document numbers behind each other, with where each begins."""

    def __init__(self, starts: np.ndarray, places: np.ndarray) -> None:
        self.starts, self.places = starts, places

    def __getitem__(self, k: int) -> np.ndarray:
        return self.places[self.starts[k]:self.starts[k + 1]]


class Segment:
    """The weighed lists of one segment for a block of queries, with the pairs' intersections and joint maxima."""

    ARRAYS = ("starts", "places", "scores", "pair_starts", "pair_places", "pair_peaks")

    def __init__(self, size: int, arrays: dict[str, np.ndarray]) -> None:
        self.size, self.arrays = size, arrays
        self.lists, self.scores = Lists(arrays["starts"], arrays["places"]), arrays["scores"]
        self.both, self.pair_peaks = Lists(arrays["pair_starts"], arrays["pair_places"]), arrays["pair_peaks"]
        filled = np.flatnonzero(np.diff(self.lists.starts))
        self.peaks = np.zeros(len(self.lists.starts) - 1, dtype=np.int64)
        if len(filled):
            self.peaks[filled] = np.maximum.reduceat(self.scores, self.lists.starts[filled])

    @classmethod
    def weigh(cls, queries: Queries, lengths: np.ndarray, found: pa.Table, n_docs: int, n_terms: int) -> Segment:
        """Scores of every posting, by the weight of its term and the length of its document."""
        number = np.array([queries.number[t] for t in found.column("term").to_pylist()], dtype=np.int64)
        order = np.argsort(number)
        column = lambda name: found.column(name).combine_chunks().take(pa.array(order))
        places, counts = column("places"), column("counts")
        sizes = np.zeros(len(queries.terms), dtype=np.int64)
        sizes[number[order]] = places.value_lengths().to_numpy()
        starts = np.concatenate(([0], np.cumsum(sizes)))
        places, counts = places.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        norm = 75 + 25 * lengths.astype(np.int64) * n_docs // max(n_terms, 1)
        scores = np.repeat(queries.weight, sizes) * (1_000_000_000 * counts // (1000 * counts + 12 * norm[places]))

        at, both, peaks = np.full(len(lengths), -1), [], np.zeros(len(queries.pairs), dtype=np.int64)
        last = -1
        for k in np.lexsort((queries.pairs[:, 1], queries.pairs[:, 0])).tolist():
            a, b = queries.pairs[k]
            if a != last:
                at[:] = -1
                at[places[starts[a]:starts[a + 1]]] = np.arange(starts[a], starts[a + 1])
                last = a
            own = at[places[starts[b]:starts[b + 1]]]
            hit = np.flatnonzero(own >= 0)
            both.append((k, places[starts[b] + hit]))
            if len(hit):
                peaks[k] = (scores[own[hit]] + scores[starts[b] + hit]).max()
        both = [p for _, p in sorted(both, key=lambda x: x[0])]
        return cls(len(lengths), {
            "starts": starts, "places": places.astype(np.int32), "scores": scores,
            "pair_starts": np.concatenate(([0], np.cumsum([len(p) for p in both], dtype=np.int64))),
            "pair_places": np.concatenate(both or [places[:0]]).astype(np.int32), "pair_peaks": peaks})

    def bounds(self, queries: Queries) -> np.ndarray:
        """For each pair of each query, the most that a document can get from it: if it holds both, one, or the lesser one."""
        _, a, b, na, nb, pair = queries.units.T
        one, two = na * self.peaks[a], np.where(b >= 0, nb * self.peaks[b], 0)
        less = np.minimum(na, nb)
        joint = less * self.pair_peaks[pair] + (na - less) * self.peaks[a] + (nb - less) * self.peaks[b] if len(self.pair_peaks) else one
        high, low = np.maximum(one, two), np.minimum(one, two)
        return np.stack([np.where(b >= 0, np.maximum(np.minimum(joint, one + two), high), one), np.where(b >= 0, high, one), low], axis=1)

    def score(self, parts: list[tuple[int, int]], chosen: np.ndarray) -> np.ndarray:
        """Full scores of the ``chosen`` documents for a query's terms."""
        at, total = np.full(self.size, -1), np.zeros(len(chosen), dtype=np.int64)
        at[chosen] = np.arange(len(chosen))
        for term, repeats in parts:
            begin = self.lists.starts[term]
            own = at[self.lists[term]]
            hit = np.flatnonzero(own >= 0)
            total[own[hit]] += repeats * self.scores[begin + hit]
        return total

    def floors(self, queries: Queries, k: int) -> np.ndarray:
        """A score that ``k`` documents of this segment reach, for each query: from the best pairs' documents."""
        bounds, out = self.bounds(queries)[:, 0], np.zeros(len(queries.names), dtype=np.int64)
        for q, parts in enumerate(queries.parts):
            first, last = queries.unit_starts[q:q + 2]
            best = first + np.argsort(-bounds[first:last])[:PROBED]
            lists = [self.both[p] if p >= 0 else self.lists[a] for a, p in queries.units[best][:, [1, 5]]]
            chosen = np.unique(np.concatenate(lists))
            if len(chosen) >= k:
                out[q] = np.partition(self.score(parts, chosen), len(chosen) - k)[len(chosen) - k]
        return out

    def candidates(self, queries: Queries, q: int, bounds: np.ndarray, floor: int) -> np.ndarray:
        """Documents that may reach ``floor``: all those on enough lists to bring the bound of the others below it."""
        first, last = queries.unit_starts[q:q + 2]
        units, most = queries.units[first:last], bounds[first:last]
        left, lists = int(most[:, 0].sum()), []
        # First the intersections, then whole lists: of the better terms, then of the lesser ones.
        for step in range(3):
            gain = most[:, step] - most[:, step + 1] if step < 2 else most[:, 2]
            for k in np.argsort(-gain, kind="stable").tolist():
                if left < floor:
                    return np.unique(np.concatenate(lists)) if lists else np.empty(0, dtype=np.int64)
                _, a, b, na, nb, pair = units[k]
                if step == 0:
                    if b < 0:
                        continue
                    lists.append(self.both[pair])
                elif b < 0:
                    if step == 1:
                        lists.append(self.lists[a])
                        gain[k] = most[k, 1]
                else:
                    a_first = na * self.peaks[a] >= nb * self.peaks[b]
                    lists.append(self.lists[a if a_first == (step == 1) else b])
                left -= int(gain[k])
        return np.unique(np.concatenate(lists)) if lists else np.empty(0, dtype=np.int64)


def _weigher(queries, n_docs, n_terms, k):
    def run(postings: pa.Table, headers: pa.Table) -> pa.Table:
        lengths = headers.column("counts")[0].values.to_numpy()
        segment = Segment.weigh(queries.value, lengths, postings, n_docs, n_terms)
        row = {"doc_ids": headers.column("doc_ids")[0].as_py(), "floors": segment.floors(queries.value, k).tolist()}
        row |= {name: np.ascontiguousarray(values).tobytes() for name, values in segment.arrays.items()}
        return pa.Table.from_pylist([row], schema=pa.schema(
            [("doc_ids", pa.list_(pa.int64())), ("floors", pa.list_(pa.int64()))] + [(n, pa.binary()) for n in Segment.ARRAYS]))
    return run


def _searcher(queries, floors, k):
    def run(batches):
        block = queries.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("doc_ids")[row].values
                # Documents without id come first among equal scores.
                order = np.asarray(ids.fill_null(np.iinfo(np.int64).min))
                segment = Segment(len(ids), {n: np.frombuffer(batch.column(n)[row].as_py(), dtype=np.int32 if n.endswith("places") else np.int64)
                                             for n in Segment.ARRAYS})
                bounds = segment.bounds(block)
                reach = np.add.reduceat(bounds[:, 0], block.unit_starts[:-1]) if len(bounds) else np.empty(0)
                for q in np.flatnonzero(reach >= np.maximum(floors, 1)).tolist():
                    chosen = segment.candidates(block, q, bounds, max(int(floors[q]), 1))
                    score = segment.score(block.parts[q], chosen)
                    best = np.flatnonzero(score >= max(int(floors[q]), 1))
                    best = best[np.lexsort((order[chosen[best]], -score[best]))[:k]]
                    if len(best):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(best), block.names[q])), ids.take(pa.array(chosen[best])), pa.array(score[best])],
                            names=["query", "doc_id", "score"])
    return run


def rank_documents(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query (item_id, text): item_id, rank, doc_id, score.

    A document scores, for each term of the query (repeats count again), the
    term's weight times a share that grows with its count and falls with the
    document's length; weights fall with the number of documents that hold the
    term. Equal scores go by ascending doc_id, nulls first. Documents without a
    term of the query aren't listed, and queries without terms have no rows.
    Repeated rows of ``queries`` are answered once, repeated documents each.
    Queries are taken in blocks of some 500,000 terms.
    """
    spark = index.sparkSession
    split = F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(TERM_PATTERN), F.lit(0))
    items = materialize(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()))
    terms = items.select("query", F.explode(split).alias("term")).groupBy("query", "term").agg(F.count("*").alias("repeats"))
    documents = index.where("term is null").selectExpr("size(filter(counts, n -> n > 0)) n", "aggregate(counts, 0L, (a, n) -> a + n) terms")
    n_docs, n_terms = documents.selectExpr("coalesce(sum(n), 0)", "coalesce(sum(terms), 0)").first()
    held = index.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum(F.size("places")).alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("held") + 1)))
    weighed = materialize(terms.join(held, "term").select("query", "term", "repeats", weight.cast("long").alias("weight")))
    blocks = weighed.count() // BLOCK_TERMS + 1
    schema = "doc_ids array<long>, floors array<long>, " + ", ".join(f"{n} binary" for n in Segment.ARRAYS)
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for n in range(blocks):
        part = weighed.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == n)
        block = Queries(part.collect())     # of bounded size, by the choice of blocks
        if not block.names:
            continue
        sent = spark.sparkContext.broadcast(block)
        postings = index.join(part.select("term").distinct(), "term").select("segment", "term", "places", "counts")
        headers = index.where("term is null").selectExpr("segment as segment", "counts as counts", "doc_ids")
        segments = materialize(postings.groupBy("segment").cogroup(headers.groupBy("segment")).applyInArrow(
            _weigher(sent, n_docs, n_terms, k), schema))
        best = segments.select(F.posexplode("floors").alias("q", "floor")).groupBy("q").agg(F.max("floor").alias("floor")).collect()
        floors = np.zeros(len(block.names), dtype=np.int64)
        for r in best:
            floors[r.q] = r.floor
        found = found.union(segments.mapInArrow(_searcher(sent, floors, k), "query long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
