"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of the tables; all but the last return
the columns of ``documents``. ``run`` applies them one after the other and
stores each result as Parquet under ``spark.checkpoint.dir``, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.llm.byte_bpe import encode_documents, read_ranks
from roadpulse.llm.leaks import find_leaks
from roadpulse.llm.near_duplicates import near_duplicates
from roadpulse.llm.quality import judge_quality, train_quality_model
from roadpulse.llm.repeats import remove_repeats
from roadpulse.plans.common import materialize
from roadpulse.sources.tables import table_path


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id has no verdict against it; ids that no verdict names stay."""
    dropped = verdicts.select("doc_id").where("doc_id is not null").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _one_per_id(docs: DataFrame) -> DataFrame:
    """One row of every doc_id; rows without doc_id all stay."""
    # Written first, so that texts are only moved where ids are repeated.
    again = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    copies = docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return docs.join(again, "doc_id", "left_anti").select(docs.columns).union(copies)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the trained judgement."""
    model = train_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _kept(docs, judge_quality(docs, model).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates, and one of fully repeated rows."""
    docs = _one_per_id(docs)
    return _kept(docs, near_duplicates(docs).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages seen earlier out of the texts; documents with nothing left go.

    A character that a cut leaves incomplete goes as well.
    """
    def decoded(batches):
        for batch in batches:
            texts = [t.decode("utf-8", "ignore") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    changed = remove_repeats(_one_per_id(docs)).where("n_removed > 0").select("doc_id", "kept").mapInArrow(decoded, "doc_id long, text string")
    left = docs.join(changed.select("doc_id", F.col("text").alias("_left")), "doc_id", "left")
    left = left.where("_left is null or trim(_left) != ''").withColumn("text", F.coalesce("_left", "text"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(
            F.char_length("_left").cast(docs.schema["n_chars"].dataType)))
    return left.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return _kept(docs, find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and token ids of every remaining document."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
