"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct text gets a signature. Each tree of the forest is one sorted
order of the texts by its own run of signature values; texts that stand close
together there share the longest prefixes and become candidates. Candidates
whose signatures agree well enough are confirmed on the full shingle sets, and
connected components of the confirmed links give the groups. The closest
candidates of every text go first; of the others only those are confirmed that
could still join two groups. In crowded regions these are found by comparing
all texts of different groups, in blocks that are spread over the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadpulse.llm import texthash
from roadpulse.operators.components import connected_components
from roadpulse.plans.common import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.75
TREES = 20
DEPTH = 5
# Texts must share this many leading values of a tree to be neighbours there.
LEAST_DEPTH = 3
# Rows on either side that are compared in each sorted order; regions of more rows are crowded.
REACH = 12
# Texts of a crowded region that meet the same number of others in one task.
BLOCK = 1000
# Candidates go on when the signatures agree on this share, well below SIMILARITY.
LEAST_AGREEMENT = 0.55


def shingle_sets(texts: texthash.Texts, codes: np.ndarray, inside: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words; one for a shorter text."""
    begin, end = texts.runs(inside)
    word = texts.index_of(begin)
    hashes = texthash.mix(texts.span_hashes(texts.prefix(codes), begin, end))
    first = texthash.windows(word, size)
    shingles = texthash.sequence_hashes(hashes, first, size)
    cuts = np.searchsorted(first, word)
    out = []
    for k in range(len(texts)):
        found = np.sort(shingles[cuts[k]:cuts[k + 1]])
        if len(found):
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif word[k + 1] > word[k]:
            n = int(word[k + 1] - word[k])
            found = texthash.sequence_hashes(hashes, word[k:k + 1], n) + np.uint64(n)
        out.append(found)
    return out


def signatures(sets: list[np.ndarray], values: int) -> np.ndarray:
    """MinHash values, one row per non-empty set, from multiplicative orders of the shingle hashes."""
    factors = texthash.mix(np.arange(1, values + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(sets), values), dtype=np.uint32)
    cuts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))[:-1]
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) if sets else np.empty(0, dtype=np.uint32)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(low * factor, cuts) if sets else 0
    return out


def _over_sets(batches, size, finish):
    powers, codes = texthash.Powers(), texthash.byte_codes(fold_case=True)
    inside = texthash.byte_class(texthash.WHITE_SPACE, inverted=True)
    for batch in batches:
        for first, texts in texthash.text_slices(batch.column(1), powers, texthash.SLICE_BYTES // 4):
            yield finish(batch.column(0).slice(first, len(texts)), shingle_sets(texts, codes, inside, size))


def sign_documents(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, ``content`` (a 128-bit digest of the set), ``signature`` and ``sketch``, all null for an empty set.

    The sketch holds the low four bits of every signature value.
    """
    def finish(ids, sets):
        counts = np.array([len(s) for s in sets], dtype=np.int64)
        full = [s for s in sets if len(s)]
        signed = iter(signatures(full, TREES * DEPTH))
        rows = []
        for s in sets:
            if len(s):
                values = next(signed)
                low = (values & 15).astype(np.uint8)
                rows.append((np.array([texthash.mix(s).sum(), texthash.mix(s ^ np.uint64(texthash.BASE)).sum()]).tobytes(),
                             values.tobytes(), (low[::2] | low[1::2] << 4).tobytes()))
            else:
                rows.append((None, None, None))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(counts), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(3))],
            names=["doc_id", "n_shingles", "content", "signature", "sketch"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _over_sets(batches, size, finish),
        "doc_id long, n_shingles long, content binary, signature binary, sketch binary")


def _agreement(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity: the share of equal signature values, less the equal low bits of unequal ones."""
    differ = sketches[a] ^ sketches[b]
    equal = (((differ & 15) == 0).mean(axis=1) + ((differ >> 4) == 0).mean(axis=1)) / 2
    return (equal - 1 / 16) / (15 / 16)


def _neighbours(batches):
    """Pairs of close texts in one sorted run of (tree, label, node, sketch); the last rows carry over between batches.

    ``closest`` marks links to the first text of a region and to a text's best
    neighbours. Crowded regions give only these, and all their texts as rows of
    ``a`` and ``region``; so do the first and the last region, which may go on
    in another run.
    """
    def members(region, node):
        code = np.zeros(len(node), dtype=np.uint64)
        for part in region.T:
            code = texthash.mix(code * np.uint64(texthash.BASE) + part.astype(np.uint64))
        none = pa.nulls(len(node))
        return pa.RecordBatch.from_arrays(
            [pa.array(node), none.cast(pa.int64()), none.cast(pa.bool_()), pa.array(code.view(np.int64))], names=["a", "b", "closest", "region"])

    kept = opening = None
    for batch in batches:
        if not batch.num_rows:
            continue
        label = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, DEPTH)[:, :LEAST_DEPTH]
        rows = (np.column_stack([batch.column(0).to_numpy(), label]), batch.column(2).to_numpy(),
                np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint8).reshape(-1, TREES * DEPTH // 2))
        region, node, sketch = rows if kept is None else (np.concatenate(x) for x in zip(kept, rows))
        kept = region[-REACH:], node[-REACH:], sketch[-REACH:]
        opening = region[0] if opening is None else opening
        n = len(node)
        if n < 2:
            continue
        new = np.concatenate(([True], (region[1:] != region[:-1]).any(axis=1)))
        start, number = np.flatnonzero(new), np.cumsum(new) - 1
        crowded = (np.diff(np.append(start, n)) > REACH)[number]
        first = np.lexsort([node, number])[start]  # the smallest node of each region
        a, b = [first[number]], [np.arange(n)]
        for k in range(1, min(REACH, n - 1) + 1):
            near = np.flatnonzero(number[k:] == number[:-k])
            a.append(near)
            b.append(near + k)
        near, far = np.concatenate(a), np.concatenate(b)
        like = _agreement(sketch, near, far)
        best = np.zeros((2, n))
        np.maximum.at(best[0], near[n:], like[n:])
        np.maximum.at(best[1], far[n:], like[n:])
        closest = (like >= best[0][near]) | (like >= best[1][far])
        closest[:n] = True
        keep = (like >= LEAST_AGREEMENT) & (node[near] != node[far]) & (closest | ~crowded[near])
        ends = np.sort(np.column_stack([node[near[keep]], node[far[keep]]]), axis=1)
        found = np.unique(np.column_stack([ends, closest[keep]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(found[:, 2] > 0),
                                          pa.nulls(len(found), pa.int64())], names=["a", "b", "closest", "region"])
        inside = crowded | (region == opening).all(axis=1)
        yield members(region[inside], node[inside])
    if kept is not None:
        last = (kept[0] == kept[0][-1]).all(axis=1)
        yield members(kept[0][last], kept[1][last])


def forest_candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b, closest), a < b, of neighbours in some sorted order that may reach SIMILARITY, and crowded regions as (region, node).

    ``closest`` is true if one of them is the best neighbour of the other in some order. Of pairs within a crowded region
    only these are listed. ``texts`` has node, signature and sketch, one row per distinct text.
    """
    orders = texts.select("node", "signature", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("label"), "node", "sketch")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(orders.repartitionByRange(parts, "tree", "label", "node").sortWithinPartitions("tree", "label", "node")
                        .mapInArrow(_neighbours, "a long, b long, closest boolean, region long"))
    return (found.where("region is null").groupBy("a", "b").agg(F.max("closest").alias("closest")),
            found.where("region is not null").select("region", F.col("a").alias("node")).distinct())


def _possible_links(rows: pa.Table):
    """For texts of one block, sorted by group: (text, later ones of other groups with which it may reach SIMILARITY).

    A pair is given only in the first tree in which its texts share a region.
    """
    group, part = rows["group"].to_numpy(), rows["part"].to_numpy()
    values = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint32).reshape(-1, TREES * DEPTH)
    labels = values.reshape(-1, TREES, DEPTH)[:, :, :LEAST_DEPTH]
    tree = int((labels == labels[:1]).all(axis=(0, 2)).argmax())
    two = len(part) and part.min() != part.max()
    for k, after in enumerate(np.searchsorted(group, group, side="right")):
        like = np.count_nonzero(values[after:] == values[k], axis=1)
        far = after + np.flatnonzero(like >= LEAST_AGREEMENT * TREES * DEPTH)
        far = far[part[far] != part[k]] if two else far
        far = far[(labels[far] == labels[k]).all(axis=2).argmax(axis=1) == tree]
        if len(far):
            yield k, far


def _undecided(rows: pa.Table) -> pa.Table:
    """The texts of a block that have a possible link there."""
    rows = rows.sort_by("group")
    wanted = np.zeros(len(rows), dtype=bool)
    for k, far in _possible_links(rows):
        wanted[k] = wanted[far] = True
    return rows.filter(pa.array(wanted))


def _confirm_block(size):
    """Links between groups that have texts in one block which reach SIMILARITY on their full shingle sets.

    Groups that are joined by earlier links of the block are not compared again.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group").combine_chunks()
        batch = pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), rows["text"].combine_chunks()], names=["row", "text"])
        sets = [s for part in _over_sets([batch], size, lambda _, found: found) for s in part]
        length, group = np.array([len(s) for s in sets]), rows["group"].to_numpy()
        values, number = np.unique(np.concatenate(sets), return_inverse=True)
        numbers, marked = np.split(number, np.cumsum(length)[:-1]), np.zeros(len(values), dtype=bool)
        joined, links = group.copy(), [np.empty((0, 2), dtype=np.int64)]
        for k, far in _possible_links(rows):
            far = far[joined[far] != joined[k]]
            if not len(far):
                continue
            marked[numbers[k]] = True
            both = np.add.reduceat(marked[np.concatenate([numbers[j] for j in far])], np.cumsum(length[far]) - length[far], dtype=np.int64)
            marked[numbers[k]] = False
            far = far[both >= SIMILARITY * (length[k] + length[far] - both)]
            others = np.unique(group[far])
            links.append(np.column_stack([np.full(len(others), group[k]), others]))
            joined[np.isin(joined, joined[far])] = joined[k]
        found = np.concatenate(links)
        return pa.table({"ga": found[:, 0], "gb": found[:, 1]})
    return run


def crowded_links(documents: DataFrame, texts: DataFrame, crowds: DataFrame, groups: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(ga, gb): groups linked by two texts of one crowded region, all of whose texts are compared.

    ``crowds`` is given by ``forest_candidates``, and ``groups`` holds the components found so far.
    """
    crowds = materialize(_with_component(crowds, "node", groups, "group"))
    open_ = crowds.groupBy("region").agg(F.count("*").alias("rows"), F.min("group").alias("low"), F.max("group").alias("high")).where(
        "low != high").select("region", F.ceil(F.col("rows") / BLOCK).cast("long").alias("parts"))
    # Every part of a region meets every other one in a block.
    blocks = (crowds.join(open_, "region").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "part", "node", "group"))
    undecided = materialize(blocks.join(texts.select("node", "signature"), "node").select("block", "part", "node", "group", "signature")
                            .groupBy("block").applyInArrow(_undecided, "block long, part long, node long, group long, signature binary"))
    # Read under the same names as in ``confirmed_links``, so that both share one shuffle of the texts.
    bodies = documents.select(F.col("doc_id").cast("long"), "text")
    return (bodies.join(undecided.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id").select("block", "part", "group", "signature", "text")
            .groupBy("block").applyInArrow(_confirm_block(size), "ga long, gb long"))


def confirmed_links(documents: DataFrame, pairs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``pairs`` whose texts a and b reach SIMILARITY on their full shingle sets."""
    def finish(ids, sets):
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum([len(s) for s in sets]))), pa.int32()),
            pa.array(np.concatenate(sets).view(np.int64) if sets else np.empty(0, dtype=np.int64)))
        return pa.RecordBatch.from_arrays([ids, lists], names=["doc_id", "shingles"])
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the documents, so they are never broadcast, not even when few.
    sets = (documents.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
            .mapInArrow(lambda batches: _over_sets(batches, size, finish), "doc_id long, shingles array<long>"))
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select(*pairs.columns, both.alias("both"), (F.size("sa") + F.size("sb")).alias("total"))
            .where(F.col("both") >= SIMILARITY * (F.col("total") - F.col("both"))).select(pairs.columns))


def _with_component(rows: DataFrame, node: str, groups: DataFrame, name: str) -> DataFrame:
    """Adds ``name``, the component of ``node``, or the node itself where it has no links."""
    found = groups.select(F.col("vertex").alias("_vertex"), F.col("component").alias("_component"))
    return rows.join(found, F.col(node) == F.col("_vertex"), "left").withColumn(
        name, F.coalesce("_component", node)).drop("_vertex", "_component")


def linked_groups(documents: DataFrame, texts: DataFrame, pairs: DataFrame, crowds: DataFrame) -> DataFrame:
    """``texts`` with ``class``, the smallest node that confirmed links of ``pairs`` and within ``crowds`` lead to."""
    near = materialize(connected_components(confirmed_links(documents, pairs.where("closest").select("a", "b")), "a", "b"))
    rest = _with_component(_with_component(pairs.where("not closest").select("a", "b"), "a", near, "ga"), "b", near, "gb")
    links = confirmed_links(documents, materialize(rest.where("ga != gb"))).select("ga", "gb")
    bridges = connected_components(links.union(crowded_links(documents, texts, crowds, near)), "ga", "gb")
    return _with_component(_with_component(texts.select("content", "node"), "node", near, "group"), "group", bridges, "class")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest linked doc_id) and kept.

    Texts are compared by their sets of five lower-cased words in a row; a text
    of one to four words has one shingle. Texts without words, and null texts,
    are linked with nothing and kept. Repeated rows share one result each; a
    row without doc_id takes part in no link and keeps a null component.
    ``documents`` needs doc_id and text, other columns are ignored.
    """
    signed = materialize(sign_documents(documents))
    copies = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("content")
              .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")))
    texts = materialize(copies)
    classes = linked_groups(documents, texts, *forest_candidates(texts)).select("content", "class")
    found = signed.select("doc_id", "n_shingles", "content").join(classes, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
