"""Vehicle location history: flattening, rejects and de-duplicated entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parse import integral_number_text


def _entries(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("uuid").alias("vehicle_id"),
        F.posexplode(F.col("capabilities.current_location")).alias("seq", "e"))


def flatten_history(history: DataFrame) -> DataFrame:
    """One typed row per usable location entry: vehicle_id, seq, date, tick, link_id.

    ``nodeID`` carries the id of the link just travelled. Entries with a tick
    that is not a whole number or a null ``nodeID`` are dropped; a document with
    no array gives no row. Repeats across documents are kept.
    """
    e = _entries(history)
    out = e.select(
        "vehicle_id", F.col("seq").cast("int").alias("seq"), F.col("e.date").alias("date"),
        integral_number_text(F.col("e.tick")).alias("tick"),
        F.col("e.nodeID").cast("bigint").alias("link_id"))
    return out.filter(F.col("tick").isNotNull() & F.col("link_id").isNotNull())


def history_rejects(history: DataFrame, links: DataFrame) -> DataFrame:
    """Entries that cannot give a speed, with the first failing reason.

    bad_tick: tick text null, empty or not a whole number; null_link: no
    ``nodeID``; unknown_link: ``nodeID`` is not a known link id.
    """
    e = _entries(history).select(
        "vehicle_id", F.col("seq").cast("int").alias("seq"),
        F.col("e.tick").alias("tick_text"), F.col("e.nodeID").alias("node_id"))
    known = links.select(F.col("link_id").alias("_known"))
    e = e.join(known, F.col("node_id").cast("bigint") == F.col("_known"), "left")
    reason = (F.when(integral_number_text(F.col("tick_text")).isNull(), F.lit("bad_tick"))
              .when(F.col("node_id").isNull(), F.lit("null_link"))
              .when(F.col("_known").isNull(), F.lit("unknown_link")))
    return e.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_known")


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Identical (vehicle, tick, link) entries count once; the entry's date is kept."""
    return entries.groupBy("vehicle_id", "tick", "link_id").agg(F.min("date").alias("date"))


def location_documents(pings: DataFrame) -> DataFrame:
    """Live pings (vehicle_id, tick, link_id, received_at) as the nested documents that ``flatten_history`` reads.

    One document per vehicle and UTC date, with one entry per distinct tick and
    link, in that order. Copies collapse before documents are built, so a
    document holds at most what a vehicle can report in a day.
    """
    zone = pings.sparkSession.conf.get("spark.sql.session.timeZone")
    date = F.date_format(F.to_utc_timestamp("received_at", zone), "yyyy-MM-dd").alias("date")
    entries = pings.select(F.col("vehicle_id").alias("uuid"), date, "tick", "link_id").distinct()
    days = entries.groupBy("uuid", "date").agg(F.array_sort(F.collect_list(F.struct("tick", "link_id"))).alias("entries"))
    located = F.transform("entries", lambda e: F.struct(F.col("date").alias("date"), e["link_id"].cast("double").alias("nodeID"),
                                                        e["tick"].cast("string").alias("tick")))
    return days.select("uuid", "date", F.struct(located.alias("current_location")).alias("capabilities"))
