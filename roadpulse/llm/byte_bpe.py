"""Byte-level BPE: texts to token ids and back.

Documents are cut into pre-tokens in blocks. A block keeps its texts as numbers
into its own list of distinct words; only these lists are shuffled. All copies
of a word meet in one task, which encodes it once and returns the ids to every
block that asked, where the texts are put together again by position.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadpulse.llm import texthash
from roadpulse.plans.common import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, DIGIT, SPACE, OTHER, LEAD, STRANGE = range(6)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (one base64 token and its id a line).

    Without a path, ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR is read.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, dtype=np.uint8)
    kinds[list(texthash.WHITE_SPACE)] = SPACE
    kinds[48:58] = DIGIT
    kinds[65:91] = kinds[97:123] = LETTER
    kinds[0x80:0xC0] = LETTER       # second bytes; the first byte decides whether they can be taken so
    kinds[0xC0:] = STRANGE
    kinds[0xC3:0xCA] = LEAD         # U+00C0 to U+027F: letters, but for two signs
    return kinds


def token_starts(texts: texthash.Texts, kinds: np.ndarray, pattern) -> np.ndarray:
    """Byte positions at which the matches of PATTERN begin, text by text.

    Texts of ASCII and Latin letters are cut by comparing neighbouring bytes;
    those with other characters go through the compiled ``pattern``.
    """
    data, n = texts.data, len(texts.data)
    if not n:
        return np.empty(0, dtype=np.int64)
    kind = kinds[data]
    strange = kind == STRANGE
    signs = np.flatnonzero(data == 0xC3)
    strange[signs[np.isin(data[np.minimum(signs + 1, n - 1)], (0x97, 0xB7))]] = True
    kind[kind == LEAD] = LETTER
    first = np.zeros(n + 1, dtype=bool)
    first[texts.starts] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or joins the word if it is a blank.
    words = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:n]) + 1
    start[words - 1] = True
    start[words[data[words - 1] == 32]] = False
    # An apostrophe that begins a match takes a short ending along.
    marks = np.flatnonzero((data[:-1] == 39) & start[:-1] & start[1:] & (kind[1:] == LETTER) & ~first[1:n]) if n > 1 else words[:0]
    if len(marks):
        one, two = data[marks + 1], np.where(first[marks + 2], 0, data[np.minimum(marks + 2, n - 1)])
        size = np.where(np.isin(one, np.frombuffer(b"stmd", dtype=np.uint8)), 1, 0)
        for ending in (b"re", b"ve", b"ll"):
            size[(one == ending[0]) & (two == ending[1])] = 2
        marks, size = marks[size > 0], size[size > 0]
        start[marks + 1] = False
        after = marks + 1 + size
        start[after[after < n]] = True
    counts = np.concatenate(([0], np.cumsum(strange)))
    for k in np.flatnonzero(counts[texts.starts[1:]] > counts[texts.starts[:-1]]):
        a, b = texts.starts[k], texts.starts[k + 1]
        sizes = [len(m.encode()) for m in pattern.findall(data[a:b].tobytes().decode())]
        start[a:b] = False
        start[a + np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)] = True
    return np.flatnonzero(start)


def _blocks(batches):
    """Per batch of documents: block number, ids, words per text, the texts as word numbers, and the distinct words.

    The second and third come as one array for each slice of the batch.
    """
    import regex

    pattern, kinds = regex.compile(PATTERN), _byte_kinds()
    powers, codes = texthash.Powers(), texthash.byte_codes()
    for batch in batches:
        numbered, sizes, seen, words = [], [], [], []
        for _, texts in texthash.text_slices(batch.column(1), powers, texthash.SLICE_BYTES // 4):
            start = token_starts(texts, kinds, pattern)
            end = np.append(start[1:], len(texts.data))[:len(start)]
            found = texthash.mix(texts.word_hashes(texts.prefix(codes), start, end))
            distinct, at, number = np.unique(found, return_index=True, return_inverse=True)
            numbered.append(number.astype(np.uint32))
            sizes.append(np.diff(texts.index_of(start)))
            seen.append(distinct)
            words.append(texthash.strings(texts.data, start[at], end[at]))
        if not numbered:
            continue
        distinct, at, merged = np.unique(np.concatenate(seen), return_index=True, return_inverse=True)
        cuts = np.cumsum([0, *(len(d) for d in seen)])
        # Slice by slice, as 64-bit values of all words of a batch at once would take hundreds of megabytes.
        parts = [merged[cuts[k]:cuts[k + 1]].astype(np.uint32)[number] for k, number in enumerate(numbered)]
        del numbered, merged
        often = np.argsort(-sum(np.bincount(p, minlength=len(distinct)) for p in parts), kind="stable")
        rank = np.empty(len(often), dtype=np.uint32)
        rank[often] = np.arange(len(often), dtype=np.uint32)
        ids = np.frombuffer(str(batch.column(0).to_pylist()).encode(), dtype=np.uint8)
        sums, place = [texthash.mix(ids + texthash.mix(np.arange(len(ids), dtype=np.uint64))).sum()], 0
        for p in parts:
            sums.append(texthash.mix(distinct[p] + texthash.mix(np.arange(place, place + len(p), dtype=np.uint64))).sum())
            place += len(p)
        yield int(np.array(sums).sum().view(np.int64)), batch.column(0), sizes, [rank[p] for p in parts], pa.concat_arrays(words).take(pa.array(at[often]))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all lowest bytes first: the higher ones are mostly zero and shrink to little."""
    planes = np.ascontiguousarray(numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T)
    return pa.compress(pa.py_buffer(planes), "zstd", asbytes=True)


def _unpack(body: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(body, count * 4, "zstd"), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _texts_of_blocks(batches):
    return _texts_of(_blocks(batches))


def _words_of_blocks(batches):
    return _words_of(_blocks(batches))


def _texts_of(blocks):
    for block, ids, sizes, numbers, _ in blocks:
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
             pa.array([[s.astype(np.int32) for s in sizes]], pa.list_(pa.list_(pa.int32()))),
             pa.array([[_pack(n) for n in numbers]], pa.list_(pa.binary()))],
            names=["block", "doc_ids", "sizes", "numbers"])


def _words_of(blocks):
    for block, _, _, _, words in blocks:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)), words],
            names=["block", "number", "word"])


def _parts_of_blocks(batches):
    """The rows of ``_texts_of_blocks`` and those of ``_words_of_blocks`` from one pass, as one table."""
    both = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.list_(pa.int32()))),
                      ("numbers", pa.list_(pa.binary())), ("number", pa.int32()), ("word", pa.binary())])
    for found in _blocks(batches):
        for part in (next(_texts_of([found])), next(_words_of([found]))):
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name) if f.name in part.schema.names else pa.nulls(part.num_rows, f.type) for f in both], schema=both)


def _encoder(ranks, width):
    def run(batches):
        import tiktoken

        # The whole word is one piece, as it has been cut out already.
        encoding = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks.value, special_tokens={})
        last, ids = None, b""
        for batch in batches:
            out = []
            for word in batch.column(2).to_pylist():
                if word != last:
                    last, ids = word, np.array(encoding.encode_ordinary(word.decode()), dtype=width).tobytes()
                out.append(ids)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                                             names=["block", "number", "ids"])
    return run


def _assembler(width, finish):
    if finish is None:
        return lambda texts, words: _assemble(texts, words, width)
    return lambda texts, words: finish(_assemble(texts, words, width))


def _assemble(texts: pa.Table, words: pa.Table, width: str) -> pa.Table:
    number, at = np.unique(words.column("number").to_numpy(), return_index=True)
    coded = words.column("ids").combine_chunks().take(pa.array(at)) if len(at) else pa.array([], pa.binary())
    cuts = np.frombuffer(coded.buffers()[1], dtype=np.int32)[:len(coded) + 1] // np.dtype(width).itemsize if len(coded) else np.zeros(1, dtype=np.int32)
    ids = np.frombuffer(coded.buffers()[2], dtype=width).astype(np.int32) if len(coded) else np.empty(0, dtype=np.int32)
    counts, doc_ids, lists = np.diff(cuts).astype(np.int64), [], []
    for k in range(texts.num_rows):
        doc_ids.append(texts.column("doc_ids")[k].values)
        for packed, sizes in zip(texts.column("numbers")[k].values, texts.column("sizes")[k].values):
            ends = np.concatenate(([0], np.cumsum(sizes.values.to_numpy(), dtype=np.int64)))
            numbers = _unpack(packed.as_py(), int(ends[-1]))
            body, offsets = texthash.gather(ids, cuts[numbers].astype(np.int64), counts[numbers])
            lists.append(pa.ListArray.from_arrays(pa.array(offsets[ends], pa.int32()), pa.array(body, pa.int32())))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    return pa.Table.from_arrays([pa.chunked_array(doc_ids, pa.int64()), pa.chunked_array(lists, pa.list_(pa.int32()))], schema=schema)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], finish=None, schema: str = "doc_id long, ids array<int>",
                     store: bool = False) -> DataFrame:
    """doc_id and token ``ids`` of every row, as the tiktoken library would encode the text, without special tokens.

    A null text has no tokens. Repeated rows are encoded each. The rows are read
    twice and must come in the same order both times, as they do from stored
    tables; other inputs should be written or checkpointed first. With ``store``
    they are read once, and the cut texts are written to the shared folder, which
    takes more disk and less time. ``finish`` can turn the Arrow table of a block's
    documents into another one of the given ``schema`` within the same task.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks)
    width = "<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4"
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    text_schema, word_schema = "block long, doc_ids array<long>, sizes array<array<int>>, numbers array<binary>", "block long, number int, word binary"
    if store:
        parts = materialize(rows.mapInArrow(_parts_of_blocks, text_schema + ", number int, word binary"))
        texts = parts.where("numbers is not null").select("block", "doc_ids", "sizes", "numbers")
        words = parts.where("word is not null").selectExpr("block as block", "number", "word")
    else:
        texts, words = rows.mapInArrow(_texts_of_blocks, text_schema), rows.mapInArrow(_words_of_blocks, word_schema)
    words = words.repartition("word").sortWithinPartitions("word").mapInArrow(_encoder(sent, width), "block long, number int, ids binary")
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_assembler(width, finish), schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``bytes``, the text that the ``ids`` stand for, looked up in the table of token bytes.

    The table has one entry per token of the vocabulary, so its size is fixed.
    Null ids give an empty text; unknown ids raise an error. Decoding runs
    without Python workers, so executors need memory for encoding only.
    """
    table = ["-"] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token.hex()
    tokens = F.split(F.lit(",".join(table)), ",")
    # Ids without a token leave a sign that is no hexadecimal digit, so unhex gives null for the whole text.
    digits = F.array_join(F.transform(F.coalesce("ids", F.array().cast("array<int>")), lambda i: F.get(tokens, i)), "", "-")
    return encoded.withColumn("bytes", F.coalesce(F.unhex(digits), F.raise_error(F.lit("token id outside the vocabulary"))))
