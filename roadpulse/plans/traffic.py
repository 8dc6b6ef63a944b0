"""Live pings and topic messages: decoding, speeds, slow readings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sequence import range_chunk, with_previous
from roadpulse.operators import messages as msg
from roadpulse.operators.alerts import top_ranked
from roadpulse.operators.model import slow_readings, train_thresholds
from roadpulse.operators.speeds import TAG_CHUNK, consecutive_steps
from roadpulse.plans.common import VALID_PINGS_CTE, materialize, ping_points, ping_speeds, table


def select_ping_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages on the simulated current-location channel."""
    return msg.select_channel(table(spark, tables_dir, "ping_messages")) \
        .select("delivery_tag", "routing_key", "body", "received_at")


def decode_ping_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ping fields with a validity flag, for every channel message."""
    d = msg.decode_pings(msg.select_channel(table(spark, tables_dir, "ping_messages")))
    return d.select("delivery_tag", "vehicle_id", "tick", "link_id", "received_at", "valid")


def stamp_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable measure id and ingest time for every valid ping."""
    return msg.stamp_measurements(ping_points(spark, tables_dir)) \
        .select("delivery_tag", "vehicle_id", "ts", "measure_id")


def decode_speed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed speed readings from the speed topic, retried copies kept."""
    return msg.decode_speeds(table(spark, tables_dir, "topic_records")) \
        .select("kafka_partition", "kafka_offset", "link_id", "speed", "ts", "measure_id", "valid")


def decode_anomaly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed anomaly records from the anomaly topic."""
    return msg.decode_anomalies(table(spark, tables_dir, "topic_records")) \
        .select("kafka_partition", "kafka_offset", "link_id", "ts", "timestamp", "measure_id", "valid")


def encode_anomaly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed readings as anomaly messages (``value``) and as speed messages (``speed_value``), null fields kept."""
    d = msg.decode_speeds(table(spark, tables_dir, "topic_records")).filter("_parsed")
    return msg.encode_anomaly_messages(msg.encode_speed_messages(d, "speed_value")).select(
        "kafka_partition", "kafka_offset", "value", "speed_value")


def dedupe_speed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measure id: earliest copy and the number of valid copies."""
    d = msg.decode_speeds(table(spark, tables_dir, "topic_records")).filter("valid")
    return msg.dedupe_speed_readings(d)


def batch_slow_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping readings below their link's lower threshold, thresholds trained on the same speeds."""
    speeds = materialize(ping_speeds(spark, tables_dir))
    model = train_thresholds(speeds)
    return slow_readings(speeds, model).select("delivery_tag", "vehicle_id", "tick", "link_id", "speed",
                                               "lower_threshold")


def stale_ping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: pings delivered out of tick order or repeating the previous tick."""
    p = materialize(ping_points(spark, tables_dir).select("vehicle_id", "delivery_tag", "tick"))
    d = with_previous(p, ["vehicle_id"], ["delivery_tag"], range_chunk("delivery_tag", TAG_CHUNK), ["tick"])
    late = F.col("tick") < F.col("prev_tick")
    return d.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("tick") == F.col("prev_tick"), 1)).alias("n_repeat"),
        F.max(F.when(late, F.col("prev_tick") - F.col("tick"))).alias("max_step_back"))


def high_traffic_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 known links by distinct vehicles, then pings, then link id."""
    links = table(spark, tables_dir, "road_links").select("link_id", "from_node", "to_node")
    p = ping_points(spark, tables_dir).join(links.select("link_id"), "link_id", "left_semi")
    per_link = p.groupBy("link_id").agg(F.count_distinct("vehicle_id").alias("n_vehicles"),
                                        F.count(F.lit(1)).alias("n_pings"))
    top = top_ranked(per_link, [F.desc("n_vehicles"), F.desc("n_pings"), F.asc("link_id")], 50)
    return top.join(links, "link_id", "inner").select("rank", "link_id", "from_node", "to_node", "n_vehicles",
                                                      "n_pings")


def approx_distinct_vehicles_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ping count and HyperLogLog++ distinct-vehicle estimate per link."""
    return ping_points(spark, tables_dir).groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.approx_count_distinct("vehicle_id", 0.01).alias("n_vehicles"))


def vehicle_travel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: distinct pings, tick span, links visited, forward steps and distance."""
    p = materialize(ping_points(spark, tables_dir).select("vehicle_id", "tick", "link_id").distinct())
    per_vehicle = p.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_pings"), F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"),
        F.count_distinct("link_id").alias("n_links"))
    steps = consecutive_steps(p, order=("tick", "link_id"))
    lengths = table(spark, tables_dir, "road_links").select("link_id", "length")
    moved = steps.join(lengths, "link_id", "left").groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_steps"), F.sum(F.coalesce(F.col("length"), F.lit(0.0))).alias("distance"))
    d = per_vehicle.join(moved, "vehicle_id", "left")
    return d.select("vehicle_id", "n_pings", "first_tick", "last_tick", "n_links",
                    F.coalesce(F.col("n_steps"), F.lit(0)).cast("bigint").alias("n_steps"),
                    F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"))


def closure_detection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closure: slow readings on the closed link inside the closure window, and the delay to the first."""
    closures = table(spark, tables_dir, "closures").distinct()
    links = table(spark, tables_dir, "road_links")
    link_of = links.groupBy("from_node", "to_node").agg(F.min("link_id").alias("link_id"))
    matched = closures.join(link_of, ["from_node", "to_node"], "inner")
    flagged = batch_slow_readings(spark, tables_dir).select("link_id", "tick")
    in_window = (F.col("tick") >= F.col("start_tick")) & (F.col("tick") < F.col("start_tick") + F.col("duration"))
    j = matched.join(flagged, (matched["link_id"] == flagged["link_id"]) & in_window, "left").drop(flagged["link_id"])
    keys = ["type", "from_node", "to_node", "start_tick", "duration", "slowdown", "link_id"]
    out = j.groupBy(*keys).agg(F.count("tick").alias("n_flagged"), F.min("tick").alias("first_tick"))
    return out.withColumn("delay", F.col("first_tick") - F.col("start_tick"))


SELECT_PING_CHANNEL_SQL = r"""
SELECT delivery_tag, routing_key, body, CAST(received_at AS TIMESTAMP) AS received_at FROM ping_messages
WHERE regexp_full_match(routing_key, '[^.]+\.current_location\.simulated')"""

DECODE_PING_MESSAGES_SQL = "WITH" + VALID_PINGS_CTE + """
SELECT delivery_tag, vehicle_id, tick, link_id, CAST(received_at AS TIMESTAMP) AS received_at,
       vehicle_id IS NOT NULL AND tick IS NOT NULL AND link_id IS NOT NULL AS valid
FROM decoded"""

# Speed-topic records decoded field by field.
SPEED_RECORDS_CTE = r"""
sp AS (
  SELECT kafka_partition, kafka_offset, record_time,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.edge_id') END AS e,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.avg_speed') END AS s,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.timestamp') END AS t,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.measure_id') END AS measure_id
  FROM topic_records WHERE topic = 'data_stream'
), speed_records AS (
  SELECT kafka_partition, kafka_offset, record_time,
         CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS BIGINT) END AS link_id,
         TRY_CAST(s AS DOUBLE) AS speed, TRY_CAST(t AS TIMESTAMP) AS ts, measure_id
  FROM sp
)"""

DECODE_SPEED_MESSAGES_SQL = "WITH" + SPEED_RECORDS_CTE + """
SELECT kafka_partition, kafka_offset, link_id, speed, ts, measure_id,
       link_id IS NOT NULL AND speed IS NOT NULL AND measure_id IS NOT NULL AS valid
FROM speed_records"""

DECODE_ANOMALY_MESSAGES_SQL = r"""
WITH a AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.edgeId') END AS e,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.timestamp') END AS timestamp,
         CASE WHEN json_valid(record_value) THEN json_extract_string(record_value, '$.measure_id') END AS measure_id
  FROM topic_records WHERE topic = 'anomalies'
), d AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS BIGINT) END AS link_id,
         TRY_CAST(timestamp AS TIMESTAMP) AS ts, timestamp, measure_id
  FROM a
)
SELECT kafka_partition, kafka_offset, link_id, ts, timestamp, measure_id,
       link_id IS NOT NULL AND ts IS NOT NULL AND measure_id IS NOT NULL AS valid
FROM d"""

DEDUPE_SPEED_MESSAGES_SQL = "WITH" + SPEED_RECORDS_CTE + """,
v AS (SELECT * FROM speed_records WHERE link_id IS NOT NULL AND speed IS NOT NULL AND measure_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY record_time, kafka_partition, kafka_offset) AS rn,
             count(*) OVER (PARTITION BY measure_id) AS n_copies FROM v)
SELECT measure_id, link_id, speed, ts, kafka_offset, n_copies FROM r WHERE rn = 1"""

# Speeds from valid pings paired per vehicle in (tick, delivery_tag) order.
PING_SPEEDS_CTE = VALID_PINGS_CTE + """,
ping_pairs AS (
  SELECT *, tick - LAG(tick) OVER (PARTITION BY vehicle_id ORDER BY tick, delivery_tag) AS dt FROM pings
), ping_speeds AS (
  SELECT p.delivery_tag, p.vehicle_id, p.tick, p.link_id, l.length / p.dt AS speed
  FROM ping_pairs p JOIN road_links l USING (link_id) WHERE p.dt > 0
), centre AS (
  SELECT link_id, quantile_cont(speed, 0.5) AS median FROM ping_speeds GROUP BY link_id
), model AS (
  SELECT c.link_id, c.median - 3 * 1.4826 * quantile_cont(abs(s.speed - c.median), 0.5) AS lower_threshold
  FROM ping_speeds s JOIN centre c USING (link_id) GROUP BY c.link_id, c.median
), slow AS (
  SELECT s.delivery_tag, s.vehicle_id, s.tick, s.link_id, s.speed, m.lower_threshold
  FROM ping_speeds s JOIN model m USING (link_id) WHERE s.speed < m.lower_threshold
)"""

BATCH_SLOW_READINGS_SQL = "WITH" + PING_SPEEDS_CTE + """
SELECT * FROM slow"""

STALE_PING_REPORT_SQL = "WITH" + VALID_PINGS_CTE + """,
o AS (SELECT vehicle_id, tick, LAG(tick) OVER (PARTITION BY vehicle_id ORDER BY delivery_tag) AS prev FROM pings)
SELECT vehicle_id, count(*) AS n_pings, count(*) FILTER (WHERE tick < prev) AS n_late,
       count(*) FILTER (WHERE tick = prev) AS n_repeat, max(prev - tick) FILTER (WHERE tick < prev) AS max_step_back
FROM o GROUP BY vehicle_id"""

HIGH_TRAFFIC_LINKS_SQL = "WITH" + VALID_PINGS_CTE + """,
per_link AS (
  SELECT link_id, count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_pings
  FROM pings JOIN road_links USING (link_id) GROUP BY link_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY n_vehicles DESC, n_pings DESC, link_id) AS INTEGER) AS rank
  FROM per_link
)
SELECT r.rank, r.link_id, l.from_node, l.to_node, r.n_vehicles, r.n_pings
FROM ranked r JOIN road_links l USING (link_id) WHERE r.rank <= 50"""

VEHICLE_TRAVEL_SUMMARY_SQL = "WITH" + VALID_PINGS_CTE + """,
d AS (SELECT DISTINCT vehicle_id, tick, link_id FROM pings),
s AS (SELECT *, tick - LAG(tick) OVER (PARTITION BY vehicle_id ORDER BY tick, link_id) AS dt FROM d),
moved AS (SELECT s.vehicle_id, count(*) AS n_steps, sum(coalesce(l.length, 0.0)) AS distance
          FROM s LEFT JOIN road_links l USING (link_id) WHERE s.dt > 0 GROUP BY s.vehicle_id),
per AS (SELECT vehicle_id, count(*) AS n_pings, min(tick) AS first_tick, max(tick) AS last_tick,
               count(DISTINCT link_id) AS n_links FROM d GROUP BY vehicle_id)
SELECT p.vehicle_id, p.n_pings, p.first_tick, p.last_tick, p.n_links,
       coalesce(m.n_steps, 0) AS n_steps, coalesce(m.distance, 0.0) AS distance
FROM per p LEFT JOIN moved m USING (vehicle_id)"""

CLOSURE_DETECTION_DELAY_SQL = "WITH" + PING_SPEEDS_CTE + """,
c AS (SELECT DISTINCT * FROM closures),
link_of AS (SELECT from_node, to_node, min(link_id) AS link_id FROM road_links GROUP BY from_node, to_node),
m AS (SELECT c.*, k.link_id FROM c JOIN link_of k USING (from_node, to_node))
SELECT m.type, m.from_node, m.to_node, m.start_tick, m.duration, m.slowdown, m.link_id,
       count(s.tick) AS n_flagged, min(s.tick) AS first_tick, min(s.tick) - m.start_tick AS delay
FROM m LEFT JOIN slow s ON s.link_id = m.link_id AND s.tick >= m.start_tick AND s.tick < m.start_tick + m.duration
GROUP BY m.type, m.from_node, m.to_node, m.start_tick, m.duration, m.slowdown, m.link_id"""


def ping_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated-location messages that cannot be used, with the reason, for quarantine."""
    d = msg.ping_rejects(table(spark, tables_dir, "ping_messages"))
    return d.select("delivery_tag", "routing_key", "body", "received_at", "reason")


PING_MESSAGE_REJECTS_SQL = "WITH" + VALID_PINGS_CTE + """
SELECT d.delivery_tag, c.routing_key, c.body, CAST(d.received_at AS TIMESTAMP) AS received_at,
       CASE WHEN d.vehicle_id IS NULL AND d.tick IS NULL AND d.link_id IS NULL THEN 'unparsable'
            WHEN d.vehicle_id IS NULL THEN 'no_vehicle'
            WHEN d.tick IS NULL THEN 'bad_tick'
            ELSE 'bad_link' END AS reason
FROM decoded d JOIN ch c USING (delivery_tag)
WHERE d.vehicle_id IS NULL OR d.tick IS NULL OR d.link_id IS NULL"""


def closure_speed_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closure: ping speeds on the closed link inside versus outside the closure window.

    Speeds are those of ``batch_slow_readings`` before thresholds (pings paired per
    vehicle by tick and delivery tag). Each distinct closure is matched to the
    lowest link id with its from and to nodes; closures without readings keep
    zero counts. The closures side is small and per-closure sums combine map-side.
    """
    closures = table(spark, tables_dir, "closures").distinct()
    link_of = table(spark, tables_dir, "road_links").groupBy("from_node", "to_node") \
        .agg(F.min("link_id").alias("link_id"))
    matched = closures.join(link_of, ["from_node", "to_node"], "inner")
    speeds = ping_speeds(spark, tables_dir).select("link_id", "tick", "speed")
    inside = (F.col("tick") >= F.col("start_tick")) & (F.col("tick") < F.col("start_tick") + F.col("duration"))
    d = matched.join(speeds, "link_id", "left")
    keys = ["type", "from_node", "to_node", "start_tick", "duration", "slowdown", "link_id"]
    out = d.groupBy(*keys).agg(
        F.count(F.when(inside, F.col("speed"))).alias("n_inside"),
        F.avg(F.when(inside, F.col("speed"))).alias("mean_speed_inside"),
        F.count(F.when(~inside, F.col("speed"))).alias("n_outside"),
        F.avg(F.when(~inside, F.col("speed"))).alias("mean_speed_outside"))
    return out.withColumn("speed_ratio", F.try_divide(F.col("mean_speed_inside"), F.col("mean_speed_outside")))


CLOSURE_SPEED_IMPACT_SQL = "WITH" + PING_SPEEDS_CTE + """,
c AS (SELECT DISTINCT * FROM closures),
link_of AS (SELECT from_node, to_node, min(link_id) AS link_id FROM road_links GROUP BY from_node, to_node),
m AS (SELECT c.*, k.link_id FROM c JOIN link_of k USING (from_node, to_node)),
j AS (SELECT m.*, s.tick, s.speed,
             s.tick >= m.start_tick AND s.tick < m.start_tick + m.duration AS inside
      FROM m LEFT JOIN ping_speeds s ON s.link_id = m.link_id)
SELECT type, from_node, to_node, start_tick, duration, slowdown, link_id,
       count(speed) FILTER (WHERE inside) AS n_inside, avg(speed) FILTER (WHERE inside) AS mean_speed_inside,
       count(speed) FILTER (WHERE NOT inside) AS n_outside,
       avg(speed) FILTER (WHERE NOT inside) AS mean_speed_outside,
       CASE WHEN avg(speed) FILTER (WHERE NOT inside) <> 0
            THEN avg(speed) FILTER (WHERE inside) / avg(speed) FILTER (WHERE NOT inside) END AS speed_ratio
FROM j GROUP BY type, from_node, to_node, start_tick, duration, slowdown, link_id"""
