"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def documents(spark):
    """Two texts that share a passage, each in two equal rows, and two rows without doc_id."""
    chance = random.Random(9)
    words = lambda n: " ".join(f"w{chance.randrange(10_000)}" for _ in range(n))
    passage = words(40)
    one, two = (f"{words(60)} {passage} {words(60)}" for _ in range(2))
    return spark.createDataFrame([(1, one), (1, one), (2, two), (2, two), (None, "a b"), (None, "a b")], "doc_id long, text string")


def ids(docs):
    return sorted(r.doc_id or 0 for r in docs.select("doc_id").collect())


def test_one_of_repeated_rows_is_kept(spark):
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark), "")
    assert ids(kept) == [0, 0, 1, 2]
    assert ids(corpus_pipeline.cut_repeats(spark, kept, "")) == [0, 0, 1, 2]


def test_cutting_repeats_does_not_multiply_rows(spark):
    docs = documents(spark)
    assert ids(corpus_pipeline.cut_repeats(spark, docs, "")) == ids(docs)
