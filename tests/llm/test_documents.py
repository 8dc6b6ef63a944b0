"""Document operators against brute-force versions, on small texts that the tests build."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import near_duplicates as near
from roadpulse.llm import quality, repeats, texthash
from roadpulse.llm.leaks import find_leaks
from roadpulse.llm.near_duplicates import near_duplicates
from roadpulse.llm.repeats import remove_repeats
from roadpulse.llm.trees import fit_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(chance, n, words=400):
    return " ".join(f"w{chance.randrange(words)}é" if chance.random() < 0.1 else f"W{chance.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: plain, copied, edited, sharing passages, tiny, empty, null, periodic and long ones."""
    chance = random.Random(5)
    texts = [prose(chance, chance.randint(1, 300)) for _ in range(60)]
    passage = prose(chance, 60)
    for k in range(20):
        words = texts[k].split(" ")
        for _ in range(chance.randint(0, 6)):
            words[chance.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
        texts.append(f"{prose(chance, 20)}\n{passage} {prose(chance, 10)}")
    texts += [None, "", "  \n\t ", "one", "one", "ONE", "a b c d", "x" * 500, "ab " * 300, "ab " * 300, prose(chance, 20_000), texts[3], texts[3]]
    return list(enumerate(texts))


def frame(spark, rows):
    """The rows as documents, with an extra column that has an operator's name."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)


def test_statistics_match_a_plain_count(corpus):
    column, powers, found = pa.array([t for _, t in corpus]), texthash.Powers(), []
    for _, texts in texthash.text_slices(column, powers, 5000):
        found += quality.statistics(texts)[0].tolist()
    for (_, text), counts in zip(corpus, found, strict=True):
        text = text or ""
        words, seen, duplicates = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                duplicates += line in seen
                seen.add(line)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert counts == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)]


def test_trees_learn_and_keep_constraints():
    chance = np.random.default_rng(1)
    x = chance.random((4000, 3))
    y = (x[:, 0] + 0.5 * np.sin(6 * x[:, 1]) > 0.6).astype(float)
    model = fit_trees(x[:2000], y[:2000], {0: 1})
    assert ((model.score(x[2000:]) > 0) == y[2000:]).mean() > 0.93
    rows = np.repeat(x[:200], 50, axis=0)
    rows[:, 0] = np.tile(np.linspace(0, 1, 50), 200)
    assert (np.diff(model.score(rows).reshape(200, 50), axis=1) >= -1e-9).all()
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0, 0]


def test_quality_judges_held_out_documents(spark, small_dir):
    documents, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality_model(documents, labels.where("doc_id % 2 = 0"))
    rows = quality.judge_quality(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").toPandas()
    assert (rows["kept"] == (rows["quality"] == 1)).mean() > 0.9
    assert quality.judge_quality(documents.limit(0), model).count() == 0


def components(corpus):
    sets = {}
    for i, text in corpus:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicate_groups_match_all_pairs(spark, corpus):
    found = near_duplicates(frame(spark, corpus)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == components(corpus)


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicates(frame(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert near_duplicates(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_crowded_regions_keep_their_links():
    """Many texts around one original are all found next to it in some order."""
    chance, codes = random.Random(3), texthash.byte_codes(True)
    original = [f"w{k}" for k in range(300)]
    texts = [" ".join(w if chance.random() > 0.02 else "other" for w in original) for _ in range(300)]
    (_, sliced), = texthash.text_slices(pa.array(texts), texthash.Powers())
    sets = near.shingle_sets(sliced, codes, texthash.byte_class(texthash.WHITE_SPACE, inverted=True), 5)
    signed = near.signatures(sets, 100)
    agree = (signed[:50, None] == signed[None, :50]).mean(axis=2)
    true = np.array([[len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in sets[:50]] for a in sets[:50]])
    assert np.abs(agree - true).max() < 0.25 and np.abs(agree - true).mean() < 0.06


def test_all_edited_copies_join_their_original(spark):
    """Made-up copies that are close to one original only, whose id lies in the middle of theirs."""
    chance = random.Random(4)
    original = [f"w{k}" for k in range(400)]
    texts = []
    for k in range(1201):
        edited = set(chance.sample(range(400), 10)) if k != 600 else ()
        texts.append(" ".join(f"e{k}" if i in edited else w for i, w in enumerate(original)))
    found = near_duplicates(frame(spark, enumerate(texts))).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_versions_with_closer_copies_are_linked(spark):
    """Two made-up versions of a text reach the similarity only with each other, and each has many closer copies."""
    chance, places = random.Random(6), list(range(10, 390, 10))
    chance.shuffle(places)

    def edit(words, at, mark):
        return [mark if i in at else w for i, w in enumerate(words)]

    one = [f"w{k}" for k in range(400)]
    two = edit(one, places[:11], "other")
    texts = [edit(v, chance.sample(places[11:], 1), f"{name}{k}") for k in range(40) for name, v in (("a", one), ("b", two))]
    found = near_duplicates(frame(spark, enumerate(" ".join(t) for t in [*texts[:40], one, two, *texts[40:]]))).collect()
    assert {r.component_id for r in found} == {0}


def test_confirming_links_shuffles_the_texts_once(spark, tmp_path):
    """Links between listed pairs and those within crowded regions take their texts from the same shuffle."""
    path = str(tmp_path / "documents")
    frame(spark, [(k, f"a b c d e f {k}") for k in range(20)]).write.parquet(path)
    documents = spark.read.parquet(path)
    texts = near.sign_documents(documents).selectExpr("doc_id as node", "signature")
    crowds = spark.range(20).selectExpr("1L as region", "id as node")
    groups = spark.createDataFrame([(1, 0)], "vertex long, component long")
    pairs = spark.range(19).selectExpr("id as a", "id + 1 as b")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        links = near.confirmed_links(documents, pairs).union(near.crowded_links(documents, texts, crowds, groups))
        plan = links._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L?,text#", plan)) == 1


@pytest.mark.parametrize("length", [64, 100])
def test_repeats_match_a_set_of_all_strings(spark, corpus, length):
    seen, wanted = set(), {}
    for i, text in corpus:
        body = (text or "").encode()
        gone = np.zeros(len(body), dtype=bool)
        for k in range(len(body) - length + 1):
            part = body[k:k + length]
            if part in seen:
                gone[k:k + length] = True
            seen.add(part)
        spans = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2)
        wanted[i] = (len(body), int(gone.sum()), [tuple(s) for s in spans.tolist()], np.frombuffer(body, np.uint8)[~gone].tobytes())
    rows = remove_repeats(frame(spark, corpus), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept)) for r in rows} == wanted


def test_repeats_of_odd_rows(spark):
    text = "".join(chr(97 + k % 26) + str(k) for k in range(100))
    rows = remove_repeats(frame(spark, [(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert remove_repeats(frame(spark, [(1, text)]).limit(0)).count() == 0


def test_repeated_rows_keep_what_surrounds_a_shared_passage(spark):
    chance = random.Random(7)
    part = lambda letters, n: "".join(chance.choice(letters) for _ in range(n))
    passage = part("abcdefgh", 150)
    one, two = part("ijkl", 200) + passage + part("ijkl", 200), part("mnop", 200) + passage + part("mnop", 200)
    rows = remove_repeats(frame(spark, [(1, one), (1, one), (2, two)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, 150)]


def test_suffix_order_is_alphabetical():
    chance = random.Random(2)
    parts = ["".join(chance.choice("ab") for _ in range(chance.randint(1, 12))) for _ in range(200)]
    (_, texts), = texthash.text_slices(pa.array(parts), texthash.Powers())
    suffixes = repeats.Suffixes(texts, texts.prefix(texthash.byte_codes()), texts.starts[:-1], np.diff(texts.starts), True)
    order = suffixes.order(np.zeros(200, dtype=np.int64), np.full(200, 200))
    assert [parts[k] for k in order] == sorted(parts)


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_leaks_match_a_plain_search(spark, corpus, block_words):
    chance = random.Random(8)
    items = [(k, " ".join((corpus[k][1] or "x").split()[:chance.randint(1, 40)])) for k in range(0, 60, 5)]
    items += [(100, None), (101, ""), (102, "one"), (103, items[2][1]), (104, "never seen words")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    wanted = {}
    for i, text in corpus:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if inside := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= inside
        wanted[i] = (len(words), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_leaks(frame(spark, corpus), benchmark, block_words).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in rows} == wanted
    assert find_leaks(frame(spark, corpus[:3]), benchmark.limit(0)).where("contaminated").count() == 0


def test_pairs_just_above_the_threshold_are_found(spark):
    """Made-up texts of 150 words and copies with four other words: 126 of 166 shingles are shared, a similarity of 0.759."""
    chance, rows = random.Random(11), []
    for k in range(1500):
        words = [f"w{chance.randrange(5000)}" for _ in range(150)]
        copy = list(words)
        for at in (20, 55, 90, 125):
            copy[at + chance.randrange(8)] = f"new{chance.random()}"
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = sum(r.doc_id % 2 == 1 and r.component_id == r.doc_id - 1 for r in found)
    assert linked >= 1499 and all(r.component_id // 2 == r.doc_id // 2 for r in found)
