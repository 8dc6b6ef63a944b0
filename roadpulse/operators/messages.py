"""Broker and topic messages: channel selection, decoding, stamping, encoding.

Every decoder parses JSON once into text fields and converts each field with
``try_cast``, so ids sent as numbers or as numeric strings both decode, and a
truncated message yields nulls plus ``valid = false`` instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.ids import uuid_from
from roadpulse.functions.parse import double_text, integer_text, utc_timestamp_text, with_json

# Routing keys of simulated location pings: one dot-free word (the vehicle id)
# followed by the capability and source. Case-sensitive, anchored at both ends.
SIMULATED_LOCATION_KEY = r"^[^.]+\.current_location\.simulated\z"

SPEED_TOPIC = "data_stream"
ANOMALY_TOPIC = "anomalies"


def select_channel(messages: DataFrame, pattern: str = SIMULATED_LOCATION_KEY) -> DataFrame:
    """Keep messages whose routing key matches ``pattern`` (a broker topic binding)."""
    return messages.filter(F.col("routing_key").rlike(pattern))


def pings_from_records(records: DataFrame) -> DataFrame:
    """Broker messages that were forwarded to a topic, as the ping jobs take them.

    The record's key is the routing key. Delivery tags grow with the offset
    within a partition, so a vehicle's pings keep their order if its key always
    goes to one partition, as it does by default.
    """
    tag = F.shiftleft(F.col("kafka_partition").cast("long"), 44) + F.col("kafka_offset")
    return records.select(tag.alias("delivery_tag"), F.col("record_key").alias("routing_key"),
                          F.col("record_value").alias("body"), F.col("record_time").alias("received_at"))


def decode_pings(messages: DataFrame) -> DataFrame:
    """Add vehicle_id, tick, link_id (the link just travelled) and valid from the JSON body."""
    out = with_json(messages, "body", schemas.PING_JSON, "_j").select(
        "*",
        F.col("_j.uuid").alias("vehicle_id"),
        integer_text(F.col("_j.tick")).alias("tick"),
        integer_text(F.col("_j.nodeID")).alias("link_id")).drop("_j")
    return out.withColumn(
        "valid", F.col("vehicle_id").isNotNull() & F.col("tick").isNotNull() & F.col("link_id").isNotNull())


def valid_pings(messages: DataFrame) -> DataFrame:
    """Pings on the simulated location channel whose body decodes fully."""
    return decode_pings(select_channel(messages)).filter("valid").drop("valid")


def ping_rejects(messages: DataFrame) -> DataFrame:
    """Channel messages that cannot be used, with the reason, for quarantine."""
    return decoded_rejects(decode_pings(select_channel(messages)))


def decoded_rejects(d: DataFrame) -> DataFrame:
    """The unusable ones among decoded pings, with the reason."""
    return d.filter(~F.col("valid")).withColumn(
        "reason",
        F.when(F.col("vehicle_id").isNull() & F.col("tick").isNull() & F.col("link_id").isNull(),
               F.lit("unparsable"))
        .when(F.col("vehicle_id").isNull(), F.lit("no_vehicle"))
        .when(F.col("tick").isNull(), F.lit("bad_tick"))
        .otherwise(F.lit("bad_link")))


def stamp_measurements(pings: DataFrame) -> DataFrame:
    """Add a measure id stable across runs (hash of the delivery tag) and the ingest time."""
    return pings.withColumn("measure_id", uuid_from("delivery_tag", namespace="measure")) \
                .withColumn("ts", F.col("received_at"))


def decode_speeds(records: DataFrame) -> DataFrame:
    """Speed readings from the speed topic: link_id, speed, ts, measure_id, valid."""
    out = (with_json(records.filter(F.col("topic") == SPEED_TOPIC), "record_value", schemas.SPEED_JSON, "_j")
           .select("*",
                   integer_text(F.col("_j.edge_id")).alias("link_id"),
                   double_text(F.col("_j.avg_speed")).alias("speed"),
                   utc_timestamp_text(F.col("_j.timestamp")).alias("ts"),
                   F.col("_j.timestamp").alias("timestamp"),
                   F.col("_j.measure_id").alias("measure_id"),
                   F.col("_j").isNotNull().alias("_parsed"))
           .drop("_j"))
    return out.withColumn(
        "valid", F.col("link_id").isNotNull() & F.col("speed").isNotNull() & F.col("measure_id").isNotNull())


def decode_anomalies(records: DataFrame) -> DataFrame:
    """Anomaly messages: link_id, ts, timestamp (text as sent), measure_id, valid."""
    out = (with_json(records.filter(F.col("topic") == ANOMALY_TOPIC), "record_value", schemas.ANOMALY_JSON, "_j")
           .select("*",
                   integer_text(F.col("_j.edgeId")).alias("link_id"),
                   utc_timestamp_text(F.col("_j.timestamp")).alias("ts"),
                   F.col("_j.timestamp").alias("timestamp"),
                   F.col("_j.measure_id").alias("measure_id"))
           .drop("_j"))
    return out.withColumn(
        "valid", F.col("link_id").isNotNull() & F.col("ts").isNotNull() & F.col("measure_id").isNotNull())


def valid_anomalies(records: DataFrame) -> DataFrame:
    return decode_anomalies(records).filter("valid").drop("valid")


def iso_text(ts_col: str, session_zone: str = "UTC") -> F.Column:
    """Zone-less ISO-8601 text of the UTC time, with microseconds, as the producers write it.

    ``date_format`` renders in the session time zone, so the instant is first
    shifted by that zone's offset.
    """
    ts = F.col(ts_col) if session_zone == "UTC" else F.to_utc_timestamp(F.col(ts_col), session_zone)
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def encode_speed_messages(readings: DataFrame, name: str = "value") -> DataFrame:
    """Add ``name``: the speed payload {edge_id, avg_speed, timestamp, measure_id}, nulls kept.

    The text ``timestamp`` is sent unchanged where there is one, else the time ``ts``.
    """
    zone = readings.sparkSession.conf.get("spark.sql.session.timeZone")
    sent = F.col("timestamp") if "timestamp" in readings.columns else iso_text("ts", zone)
    payload = F.struct(F.col("link_id").alias("edge_id"), F.col("speed").alias("avg_speed"),
                       sent.alias("timestamp"), F.col("measure_id").alias("measure_id"))
    return readings.withColumn(name, F.to_json(payload, {"ignoreNullFields": "false"}))


def encode_anomaly_messages(flagged: DataFrame) -> DataFrame:
    """Add ``value``: the anomaly payload {edgeId (text), timestamp, measure_id}."""
    payload = F.struct(F.col("link_id").cast("string").alias("edgeId"), F.col("timestamp").alias("timestamp"),
                       F.col("measure_id").alias("measure_id"))
    return flagged.withColumn("value", F.to_json(payload, {"ignoreNullFields": "false"}))


def dedupe_speed_readings(readings: DataFrame) -> DataFrame:
    """One row per measure id: the earliest copy (record_time, partition, offset) and the copy count.

    A single map-side combinable aggregate: retried copies collapse before the
    shuffle, and a busy measure id never needs its rows in one place.
    """
    first = F.min_by(F.struct("link_id", "speed", "ts", "kafka_offset"),
                     F.struct("record_time", "kafka_partition", "kafka_offset"))
    return (readings.groupBy("measure_id")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
            .select("measure_id", "_first.link_id", "_first.speed", "_first.ts", "_first.kafka_offset",
                    "n_copies"))
