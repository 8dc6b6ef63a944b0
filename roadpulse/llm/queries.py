"""Named queries over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.

Each takes the session and the folder of the tables, runs one operator over a
whole table and returns compact columns: counts, and SHA-256 digests where the
operator itself gives texts or spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadpulse.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from roadpulse.llm import collocations
from roadpulse.llm.chat import CHAT, format_conversations, read_conversation
from roadpulse.llm.leaks import find_leaks
from roadpulse.llm.main_text import extract_main_text, train_extractor
from roadpulse.llm.near_duplicates import near_duplicates
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.quality import judge_quality, train_quality_model
from roadpulse.llm.repeats import remove_repeats
from roadpulse.llm.search import build_index, rank_documents
from roadpulse.llm.sharding import ROW_BYTES, write_shards
from roadpulse.llm.url_filters import filter_urls, rule_table
from roadpulse.llm.warc import read_archives, write_archives
from roadpulse.plans.common import materialize
from roadpulse.session import scratch_dir
from roadpulse.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and the quality verdict of every document, by trees trained on the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    return judge_quality(documents, train_quality_model(documents, _table(spark, tables_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes seen earlier are removed."""
    return remove_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated", "items")


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    ranks = read_ranks(ranks_path)
    decoded = decode_documents(encode_documents(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every page under URL_RULES."""
    return filter_urls(_table(spark, tables_dir, "pages"), rule_table(spark, URL_RULES))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and reads turns and learned texts back from the result."""
    whole = format_conversations(conversations).select(
        "conv_id", "valid", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: CHAT.unescape(s["text"])), "").alias("learned"))
    turns = whole.withColumn("turns", read_conversation(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and reads the archives back; a revisit has the size of the response it refers to."""
    folder = scratch_dir(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    # Stored without the payloads, as sizes of responses are looked up for the revisits.
    records = materialize(read_archives(spark, folder).select(
        "page_id", F.length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "refers_to"))
    stored = records.where("record_type = 'response'").select(
        F.col("payload_digest"), F.col("own_bytes").alias("stored_bytes")).distinct()
    return records.join(stored, "payload_digest").select(
        "page_id", F.coalesce("own_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def packed_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The token ids of all documents, packed into rows of equal length."""
    return pack_documents(_table(spark, tables_dir, "documents"), read_ranks(ranks_path))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = extract_main_text(_table(spark, tables_dir, "pages"), train_extractor())
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, checksums and places of all documents, taken from the 40 shards that they were written to."""
    text = F.coalesce("text", F.lit(""))
    return write_shards(_table(spark, tables_dir, "documents"), scratch_dir(spark, "shards"), 40).select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for the text of each benchmark item."""
    return rank_documents(build_index(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "benchmark"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
