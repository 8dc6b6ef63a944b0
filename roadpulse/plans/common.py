"""Shared inputs for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.history import distinct_entries, flatten_history
from roadpulse.operators.messages import valid_pings as _valid_pings
from roadpulse.operators.speeds import consecutive_steps, link_speeds
from roadpulse.session import scratch_dir
from roadpulse.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str, row_key: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, name, row_key=row_key)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where a parsed input is read more than once by one plan (the
    skew-safe pairing reads its input twice): raw messages are then parsed
    once, and later reads hit a narrow, already-decoded table.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def ping_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings reduced to the columns later steps need."""
    return valid_pings(spark, tables_dir).select("delivery_tag", "vehicle_id", "tick", "link_id", "received_at")


def valid_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid simulated location pings: delivery_tag, vehicle_id, tick, link_id, received_at, ..."""
    return _valid_pings(table(spark, tables_dir, "ping_messages"))


def history_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated (vehicle, tick, link) history entries with their date."""
    return distinct_entries(flatten_history(table(spark, tables_dir, "location_history")))


def history_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consecutive_steps(materialize(history_entries(spark, tables_dir)), order=("tick", "link_id"))


def history_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds from history: vehicle_id, tick, link_id, date, prev_tick, dt, length, speed."""
    return link_speeds(history_steps(spark, tables_dir), table(spark, tables_dir, "road_links"))


def ping_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds from valid pings paired per vehicle by (tick, delivery_tag).

    Only the first ping of a vehicle at a tick can end a forward step, so
    re-sent copies are dropped by an aggregate before the pairing.
    """
    first = F.min_by(F.struct("link_id", "received_at"), "delivery_tag")
    points = ping_points(spark, tables_dir).groupBy("vehicle_id", "tick").agg(F.min("delivery_tag").alias("delivery_tag"), first.alias("p"))
    steps = consecutive_steps(materialize(points.select("delivery_tag", "vehicle_id", "tick", "p.link_id", "p.received_at")), order=("tick",))
    return link_speeds(steps, table(spark, tables_dir, "road_links"))


# SQL statements of query results, over views named after the tables (DuckDB
# dialect). They state what a query returns and are used by the tests to
# cross-check the DataFrame plans. Shared pieces are written as CTEs.

# Valid simulated-location pings.
VALID_PINGS_CTE = r"""
ch AS (
  SELECT * FROM ping_messages
  WHERE regexp_full_match(routing_key, '[^.]+\.current_location\.simulated')
), dec AS (
  SELECT delivery_tag, received_at,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.uuid') END AS vehicle_id,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.tick') END AS tick_text,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.nodeID') END AS node_text
  FROM ch
), decoded AS (
  SELECT delivery_tag, received_at, vehicle_id,
         CASE WHEN regexp_full_match(tick_text, '[+-]?[0-9]+') THEN TRY_CAST(tick_text AS BIGINT) END AS tick,
         CASE WHEN regexp_full_match(node_text, '[+-]?[0-9]+') THEN TRY_CAST(node_text AS BIGINT) END AS link_id
  FROM dec
), pings AS (
  SELECT * FROM decoded WHERE vehicle_id IS NOT NULL AND tick IS NOT NULL AND link_id IS NOT NULL
)"""

# History entries, de-duplicated, paired per vehicle, and their speeds.
HISTORY_SPEEDS_CTE = r"""
raw AS (
  SELECT uuid AS vehicle_id,
         unnest(capabilities.current_location) AS e,
         generate_subscripts(capabilities.current_location, 1) - 1 AS seq
  FROM location_history
), flat AS (
  SELECT vehicle_id, CAST(seq AS INTEGER) AS seq, e.date AS date,
         CASE WHEN TRY_CAST(trim(e.tick) AS DECIMAL(38, 6)) = floor(TRY_CAST(trim(e.tick) AS DECIMAL(38, 6)))
              THEN CAST(TRY_CAST(trim(e.tick) AS DECIMAL(38, 6)) AS BIGINT) END AS tick,
         CAST(trunc(e.nodeID) AS BIGINT) AS link_id
  FROM raw
), entries AS (
  SELECT vehicle_id, tick, link_id, min(date) AS date
  FROM flat WHERE tick IS NOT NULL AND link_id IS NOT NULL
  GROUP BY vehicle_id, tick, link_id
), paired AS (
  SELECT *, LAG(tick) OVER (PARTITION BY vehicle_id ORDER BY tick, link_id) AS prev_tick FROM entries
), steps AS (
  SELECT *, tick - prev_tick AS dt FROM paired WHERE tick - prev_tick > 0
), speeds AS (
  SELECT s.*, l.length, l.length / s.dt AS speed FROM steps s JOIN road_links l USING (link_id)
)"""

# Valid anomaly records on the network, located at their link's from node.
LOCATED_ANOMALIES_CTE = r"""
anom AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN regexp_full_match(json_extract_string(record_value, '$.edgeId'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(record_value, '$.edgeId') AS BIGINT) END AS link_id,
         TRY_CAST(json_extract_string(record_value, '$.timestamp') AS TIMESTAMP) AS ts,
         json_extract_string(record_value, '$.measure_id') AS measure_id
  FROM topic_records WHERE topic = 'anomalies' AND json_valid(record_value)
), valid_anom AS (
  SELECT * FROM anom WHERE link_id IS NOT NULL AND ts IS NOT NULL AND measure_id IS NOT NULL
), located AS (
  SELECT a.*, l.from_node, l.to_node, l.type, n.lat, n.lon
  FROM valid_anom a JOIN road_links l USING (link_id) JOIN road_nodes n ON n.node_id = l.from_node
), boards AS (
  SELECT uuid AS board_uuid, description AS board_id, lat AS board_lat, lon AS board_lon
  FROM registry_resources
  WHERE list_contains(capabilities, 'traffic_board') AND description IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL
)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle metres on a sphere of radius 6,371,008.8 m, as SQL text."""
    return (f"(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")
