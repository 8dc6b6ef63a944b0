"""Packing of token ids into rows of equal length.

Within each block of documents, pieces are placed by size, largest first, each
into the row that it fills best; a segment tree over the free room of the open
rows finds that row. Overlong documents are cut into full rows and a rest, so
that every token is written exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.byte_bpe import encode_documents

ROW_TOKENS = 2048
BLOCK_TOKENS = 4 << 20


class RoomTree:
    """How many open rows have each amount of free room; finds the least room that is enough."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, size: int) -> int | None:
        """The smallest room of at least ``size`` among the open rows."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit(sizes: np.ndarray, row_tokens: int) -> list[list[int]]:
    """Rows of piece numbers, by best fit in order of falling size; no size is over ``row_tokens``."""
    tree, rows, free = RoomTree(row_tokens), [], {}
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        room = tree.least(size)
        if room is None:
            room = row_tokens
            rows.append([])
            row = len(rows) - 1
        else:
            row = free[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if room > size:
            free.setdefault(room - size, []).append(row)
            tree.add(room - size, 1)
    return rows


COLUMNS = pa.schema([("tokens", pa.binary()), ("positions", pa.binary()), ("lengths", pa.list_(pa.int32())),
                     ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))])
SCHEMA = "tokens binary, positions binary, lengths array<int>, doc_ids array<long>, offsets array<long>"


def _blocks(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Runs of documents with about ``most`` tokens; a longer document is a run of its own."""
    ends, first, runs = np.cumsum(sizes), 0, []
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        runs.append((first, last))
        first = last
    return runs


def _pack(ids: pa.Array, lists: pa.Array, row_tokens: int, padding: int):
    """Packed rows of some documents, block by block."""
    all_sizes = np.asarray(pa.compute.list_value_length(lists).fill_null(0), dtype=np.int64)
    for first, last in _blocks(all_sizes, BLOCK_TOKENS):
        sizes, body = all_sizes[first:last], lists.slice(first, last - first).flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        pieces = -(-sizes // row_tokens)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        offset = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * row_tokens
        length = np.minimum(sizes[doc] - offset, row_tokens)
        names, out = ids.slice(first, last - first).to_pylist(), []
        for row in best_fit(length, row_tokens):
            tokens, positions = np.full(row_tokens, padding, dtype="<i4"), np.zeros(row_tokens, dtype="<i4")
            ends = np.concatenate(([0], np.cumsum(length[row])))
            for piece, a, b in zip(row, ends, ends[1:]):
                at = starts[doc[piece]] + offset[piece]
                tokens[a:b], positions[a:b] = body[at:at + b - a], np.arange(b - a)
            out.append((tokens.tobytes(), positions.tobytes(), ends.tolist(), [names[doc[p]] for p in row], offset[row].tolist()))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), COLUMNS)], schema=COLUMNS)


def pack_tokens(encoded: DataFrame, row_tokens: int = ROW_TOKENS, padding: int = 0) -> DataFrame:
    """Packed rows of the documents in ``encoded`` (doc_id, ids).

    Each row has ``tokens`` (``row_tokens`` ids as little-endian 32-bit
    integers, filled up with ``padding``), ``positions`` (the same layout,
    counting from 0 in every segment), ``lengths`` (cumulative segment lengths,
    from 0), and for each segment ``doc_ids`` and ``offsets`` (where it begins
    in its document), so that documents can be put together again. Documents
    without tokens take no room; repeated rows are packed each, documents without
    id keep a null; other columns are ignored. Documents are packed in blocks of
    about four million tokens, without a shuffle.
    """
    def run(batches):
        for batch in batches:
            yield from _pack(*batch.columns, row_tokens, padding)

    return encoded.selectExpr("cast(doc_id as long) doc_id", "cast(ids as array<int>) ids").mapInArrow(run, SCHEMA)


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], row_tokens: int = ROW_TOKENS, padding: int = 0) -> DataFrame:
    """Encodes whole ``documents`` (doc_id, text) and packs their ids as ``pack_tokens`` does, in the same tasks."""
    def finish(table: pa.Table) -> pa.Table:
        parts = [b for chunk in table.to_batches() for b in _pack(*chunk.columns, row_tokens, padding)]
        return pa.Table.from_batches(parts, schema=COLUMNS)

    return encode_documents(documents, ranks, finish, SCHEMA, store=True)
