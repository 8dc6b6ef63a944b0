"""Sharding, ranked search and collocations against brute force, on texts made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from roadpulse.llm import collocations, search, sharding

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, n int"


def made_up_documents(n=300, seed=3):
    """Invented texts with copies, a shared passage, one very long text and odd rows."""
    r = random.Random(seed)
    words = ["The", "of", "x9", "näh", "Ångström", "a" * 200, "re-do", "ein", "Haus", "tree", "\x00nul", "blue", "sky", "1984"]
    say = lambda k: "".join(r.choice(words[:r.randint(2, len(words))]) + r.choice([" ", " ", "  ", ". ", ",", "\n", "\t"]) for _ in range(k))
    shared = say(40)
    rows = [(k, say(r.randint(0, 60)), r.choice(["en", "en", "de", None]), r.choice(["hot", "hot", "a", "b", None]), "clash", k) for k in range(n)]
    rows += [(n + k, say(5) + shared + say(5), "en", "hot", "clash", None) for k in range(40)]
    rows += [(n + 50 + k, rows[7][1], "en", "hot", None, None) for k in range(60)]
    rows += [(n + 200, say(9000), "de", "long", None, None), (None, "tree of x9", None, None, None, None), (n + 201, None, "en", "a", None, None),
             (n + 202, "", "", "", None, None), (n + 203, " .,; \n", "en", "a", None, None)] + [rows[3]] * 2
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


def test_curve_visits_neighbours():
    for bits, dimensions in ((4, 2), (3, 3), (2, 4)):
        cells = sorted(itertools.product(range(1 << bits), repeat=dimensions), key=lambda c: sharding.hilbert_position(c, bits))
        assert all(sum(abs(a - b) for a, b in zip(c, d)) == 1 for c, d in zip(cells, cells[1:]))


@pytest.mark.parametrize("file_bytes", [1 << 27, 3000])
def test_shards_hold_every_document_once(spark, documents, tmp_out, monkeypatch, file_bytes):
    monkeypatch.setattr(sharding, "FILE_BYTES", file_bytes)
    rows = sharding.write_shards(documents, tmp_out + "/shards", 5).collect()
    assert sorted(((r.doc_id, r.text, r.lang, r.source, r.n) for r in rows), key=str) == sorted(
        ((i, t, l, s, n) for i, t, l, s, _, n in made_up_documents()), key=str)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(5))
    longest = max(len((r.text or "").encode()) + 16 for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest


def test_shards_are_narrow(spark, tmp_out):
    """A shard holds under half of the 16 combinations of language and source: it is a box about 0.3 wide each way."""
    r = random.Random(1)
    rows = [(k, "x" * r.randint(1, 500), r.choice("abcd"), r.choice("pqrs")) for k in range(4000)]
    out = sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), tmp_out + "/s", 40)
    assert out.select("lang", "source", "shard").distinct().count() <= 40 * 16 / 2


def test_empty_tables(spark, tmp_out):
    none = spark.createDataFrame([], SCHEMA)
    assert sharding.write_shards(none, tmp_out + "/none", 5).count() == 0
    items = spark.createDataFrame([("q", "tree")], "item_id string, text string")
    assert search.rank_documents(search.build_index(none), items).count() == 0
    assert search.rank_documents(search.build_index(spark.createDataFrame([(1, "tree")], "doc_id long, text string")), items.limit(0)).count() == 0
    assert collocations.collocations(none).count() == 0


def best_documents(docs, items, k):
    split = lambda t: Counter(re.findall(search.TERM_PATTERN, (t or "").translate(LOWER)))
    docs = [(i, split(t)) for i, t in docs]
    n, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held, out = Counter(t for _, c in docs for t in c), []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, times in split(text).items() if t in c)
            scores += [(-score, -1 if i is None else i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment_bytes", [4 << 20, 2000])
def test_search_finds_the_best_documents(spark, documents, monkeypatch, segment_bytes):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    rows = made_up_documents()
    items = [(f"i{k}", rows[k * 7][1]) for k in range(12)] + [("rare", "Ångström tree tree TREE"), ("one", "1984"), ("none", "?!"),
                                                            ("unknown", "zebra"), ("null", None), (None, "blue sky")]
    asked = spark.createDataFrame(items + items[:2], "item_id string, text string")
    for k in (3, 20):
        got = search.rank_documents(search.build_index(documents), asked, k).collect()
        assert sorted(((r.item_id, r.rank, -1 if r.doc_id is None else r.doc_id, r.score) for r in got), key=str) == best_documents(
            [(r[0], r[1]) for r in rows], items, k)


def test_bounds_leave_documents_out():
    """Where a pair never meets, the joint bound is below the sum, so lists of frequent terms aren't scored."""
    row = lambda **kw: type("Row", (), kw)
    queries = search.Queries([row(query=0, term=t, repeats=1, weight=w) for t, w in (("a", 10), ("b", 11), ("c", 500))])
    places = {"a": range(0, 50), "b": range(50, 100), "c": range(90, 93)}
    starts = [0, 50, 100, 103]
    segment = search.Segment(100, {
        "starts": search.np.array(starts), "places": search.np.concatenate([list(p) for p in places.values()]),
        "scores": search.np.array([10] * 50 + [11] * 50 + [500] * 3),
        "pair_starts": search.np.array([0, 0]), "pair_places": search.np.array([], dtype=int), "pair_peaks": search.np.array([0])})
    bounds = segment.bounds(queries)
    assert bounds[:, 0].tolist() == [11, 500]
    assert segment.candidates(queries, 0, bounds, 20).tolist() == [90, 91, 92]
    assert segment.score(queries.parts[0], search.np.array([90])).tolist() == [511]


def strongest_phrases(docs, least, best):
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        rows = []
        for p in found.keys() - inner:
            score, k = min((2000000 * found[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r, p.decode(), -a, x, y, n[lang], -s) for r, (s, a, p, x, y) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("trigger,least,best", [(40, 30, 2000), (2, 5, 7), (1, 8, 100)])
def test_collocations(spark, documents, monkeypatch, trigger, least, best):
    monkeypatch.setattr(collocations, "TRIGGER", trigger)
    got = collocations.collocations(documents, least, best).collect()
    want = strongest_phrases([(r[2], r[1]) for r in made_up_documents()], least, best)
    assert want and sorted(tuple(r) for r in got) == want


def test_phrases_are_counted_without_their_texts():
    """Rare phrases, made up here, leave a task as numbers in few rows, not as one row of text each."""
    np, pa = collocations.np, collocations.pa
    chunks = [" ".join(f"w{k * 7 + i}" for i in range(7)) + "\n" * (1 + collocations.OVERLAP) for k in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 2000), pa.array(chunks), pa.array([3] * 2000), pa.array(range(2000))], names=["lang", "chunk", "n", "id"])
    rows = pa.Table.from_batches(collocations._count([1, 2])([batch]))
    assert rows.num_rows <= 1 << collocations.PART_BITS
    counts = np.concatenate([x.flatten().to_numpy() for x in rows["n"].chunks])
    assert len(counts) == 2000 * (7 + 6) and set(counts) == {3}


def test_keys_that_differ_in_low_bits_are_kept_apart():
    np = collocations.np
    keys = np.array([5, 4, 5, 1 << 63, 4, 6, 5], dtype=np.uint64)
    found, n, ids = collocations._add_up(keys, np.arange(7), np.arange(7))
    assert found.tolist() == [4, 5, 6, 1 << 63] and n.tolist() == [5, 8, 5, 3]
    assert keys[ids].tolist() == found.tolist()
