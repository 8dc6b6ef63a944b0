"""Quality rules: document statistics judged by gradient-boosted trees.

Words are runs of bytes other than space and \\t-\\r. A null text has none.
Two fixed rules reject a document outright; the rest is left to trees trained
on labelled documents, with a bounded training sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roadpulse.llm import texthash
from roadpulse.llm.trees import Trees, fit_trees

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "mean_word_chars", "symbols_per_char", "dup_lines_per_line", "repeat_share", "distinct_share",
            "upper_share", "digit_share", "punctuation_share", "words_per_line"]
# More symbols, repeated lines or repeated windows never raise a document's score.
MONOTONE = {2: -1, 3: -1, 4: -1}
MIN_WORDS = 50
SAMPLE_ROWS = 20_000


def statistics(texts: texthash.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Counts (COUNTS) and model features (FEATURES) of each text."""
    inside = texthash.byte_class(texthash.WHITE_SPACE, inverted=True)
    prefix = texts.prefix(texthash.byte_codes())
    begin, end = texts.runs(inside)
    word = texts.index_of(begin)
    n_words = np.diff(word)
    owner = texthash.owners(word)
    hashes = texthash.mix(texts.span_hashes(prefix, begin, end))
    salt = texthash.mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))

    first = texthash.windows(word, 3)
    _, inverse, count = np.unique(texthash.sequence_hashes(hashes, first, 3) ^ salt[owner[first]],
                                  return_inverse=True, return_counts=True)
    repeated = np.zeros(len(begin) + 2, dtype=bool)
    for k in range(3):
        repeated[first[count[inverse] > 1] + k] = True
    n_repeat = np.bincount(owner[repeated[:len(begin)]], minlength=len(texts))
    distinct = np.unique(hashes ^ salt[owner], return_index=True)[1]
    n_distinct = np.bincount(owner[distinct], minlength=len(texts))

    line_begin, line_end = texts.runs(texthash.byte_class(b"\n", inverted=True))
    filled = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    line_begin, line_end = line_begin[filled], line_end[filled]
    line = texts.index_of(line_begin)
    line_owner = texthash.owners(line)
    keys = texthash.mix(texts.span_hashes(prefix, line_begin, line_end)) ^ salt[line_owner]
    n_dup = np.diff(line) - np.bincount(line_owner[np.unique(keys, return_index=True)[1]], minlength=len(texts))

    later = np.zeros(256, dtype=bool)
    later[0x80:0xC0] = True
    chars = texts.sums(inside & ~later)
    symbols = texts.sums(texthash.byte_class(SYMBOLS))
    counts = np.stack([n_words, chars, symbols, n_dup, n_repeat], axis=1)
    words, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / words, symbols / letters, n_dup / np.maximum(np.diff(line), 1), n_repeat / words,
        n_distinct / words, texts.sums(texthash.byte_class(bytes(range(65, 91)))) / letters,
        texts.sums(texthash.byte_class(b"0123456789")) / letters,
        texts.sums(texthash.byte_class(b"!?;:,.\"'()[]{}/\\_-+=~^@")) / letters, n_words / np.maximum(np.diff(line), 1),
    ], axis=1)
    return counts, features


def _measured(batches: Iterator[pa.RecordBatch], finish) -> Iterator[pa.RecordBatch]:
    powers = texthash.Powers()
    for batch in batches:
        for first, texts in texthash.text_slices(batch.column(1), powers):
            yield finish(batch.slice(first, len(texts)).column(0), *statistics(texts))


def document_features(documents: DataFrame) -> DataFrame:
    """doc_id and the model features of every document."""
    def run(batches):
        yield from _measured(batches, lambda ids, _, x: pa.RecordBatch.from_arrays(
            [ids, *(pa.array(x[:, k]) for k in range(len(FEATURES)))], names=["doc_id", *FEATURES]))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in FEATURES))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Labels are (doc_id, quality 0/1). Null labels are left out, repeated ones
    averaged. Without usable labels the model keeps every document.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    rows = document_features(labelled).join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", *FEATURES])
    return fit_trees(rows[FEATURES].to_numpy(), (rows["quality"] >= 0.5).to_numpy(), MONOTONE)


def judge_quality(documents: DataFrame, model: Trees, threshold: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``score`` (probability of good quality) and ``kept``.

    ``base_failed`` holds for documents under 50 words and for those with over
    half of their words in three-word windows that the document repeats. Empty
    and null texts fail it. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    def finish(ids, counts, features):
        score = 1 / (1 + np.exp(-model.score(features)))
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > 50 * counts[:, 0])
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(counts[:, k].astype(np.int64)) for k in range(len(COUNTS))), pa.array(failed),
             pa.array(~failed & (score >= threshold)), pa.array(score)],
            names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _measured(batches, finish), schema)
