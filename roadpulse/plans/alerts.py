"""Alerting: anomalies located on the network and matched to nearby message boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import alerts as al
from roadpulse.operators.messages import valid_anomalies
from roadpulse.operators.sites import best_sites, warnable
from roadpulse.plans.common import LOCATED_ANOMALIES_CTE, VALID_PINGS_CTE, haversine_sql, materialize, ping_points, table

RADIUS_M = 1000.0


def located_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = valid_anomalies(table(spark, tables_dir, "topic_records"))
    return al.locate(a, table(spark, tables_dir, "road_links"), table(spark, tables_dir, "road_nodes"))


def boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.traffic_boards(table(spark, tables_dir, "registry_resources"))


def locate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly records with both link ends and the from node's coordinates."""
    return located_anomalies(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "measure_id", "link_id", "from_node", "to_node", "lat", "lon")


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.within_radius(located_anomalies(spark, tables_dir), boards(spark, tables_dir), RADIUS_M)


def boards_in_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (anomaly record, board within 1 km of the link's start node)."""
    return anomaly_alerts(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "measure_id", "link_id", "from_node", "to_node", "board_uuid",
        "board_id", "distance_m")


def board_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward and reverse commands per (anomaly record, board in range)."""
    return al.board_commands(anomaly_alerts(spark, tables_dir)).select(
        "kafka_partition", "kafka_offset", "board_uuid", "direction", "message")


def board_alert_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands sent to each board per clock hour, with the distinct anomalies and links behind them."""
    hour = F.date_trunc("hour", "ts").alias("hour_start")
    return anomaly_alerts(spark, tables_dir).groupBy("board_uuid", "board_id", hour).agg(
        (2 * F.count(F.lit(1))).alias("n_commands"), F.count_distinct("measure_id").alias("n_measures"),
        F.count_distinct("link_id").alias("n_links"))


def drivers_warned_per_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert: drivers who passed the board in time, and those who still drove into the slow street."""
    return al.drivers_warned(materialize(anomaly_alerts(spark, tables_dir)), materialize(ping_points(spark, tables_dir)),
                             table(spark, tables_dir, "road_links"), table(spark, tables_dir, "road_nodes"))


def plan_board_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven nodes where boards would have warned the most drivers before they ran into a closed street."""
    covered = warnable(materialize(ping_points(spark, tables_dir)), table(spark, tables_dir, "road_links"), table(spark, tables_dir, "road_nodes"),
                       table(spark, tables_dir, "closures"), RADIUS_M)
    return best_sites(covered, 7)


def anomaly_alert_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct anomalies reaching at least one board, per link type and overall."""
    return al.alert_coverage(located_anomalies(spark, tables_dir), boards(spark, tables_dir),
                             table(spark, tables_dir, "road_links"), RADIUS_M)


def boards_near_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct closure on the map: boards within 1 km of its start node and the nearest distance."""
    keys = ["type", "from_node", "to_node", "start_tick", "duration", "slowdown"]
    closures = table(spark, tables_dir, "closures").distinct()
    nodes = table(spark, tables_dir, "road_nodes").select(F.col("node_id").alias("from_node"), "lat", "lon")
    sites = closures.join(nodes, "from_node", "inner")
    return al.boards_near(sites, boards(spark, tables_dir), keys, RADIUS_M).select(*keys, "n_boards", "nearest_m")


def board_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered boards with a missing id, unknown node, no position or a misplaced position."""
    return al.registry_problems(table(spark, tables_dir, "registry_resources"), table(spark, tables_dir, "road_nodes"))


def publish_board_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registry rows: a board at each closed street's start node that has none yet."""
    closures = table(spark, tables_dir, "closures").select(F.col("from_node").alias("node_id")).distinct()
    sites = table(spark, tables_dir, "road_nodes").join(closures, "node_id", "left_semi")
    return al.new_board_records(sites, table(spark, tables_dir, "registry_resources"))


def register_new_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registry rows for vehicles seen in valid pings but not registered."""
    return al.new_vehicle_records(ping_points(spark, tables_dir).select("vehicle_id"),
                                  table(spark, tables_dir, "registry_resources"))


def link_anomaly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 links by distinct anomalies, with their first and last anomaly time."""
    a = valid_anomalies(table(spark, tables_dir, "topic_records"))
    per_link = a.groupBy("link_id").agg(F.count_distinct("measure_id").alias("n_anomalies"),
                                        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    top = al.top_ranked(per_link, [F.desc("n_anomalies"), F.asc("link_id")], 20)
    return top.select("rank", "link_id", "n_anomalies", "first_ts", "last_ts")


_DIST = haversine_sql("a.lat", "a.lon", "b.board_lat", "b.board_lon")

LOCATE_ANOMALIES_SQL = "WITH" + LOCATED_ANOMALIES_CTE + """
SELECT kafka_partition, kafka_offset, measure_id, link_id, from_node, to_node, lat, lon FROM located"""

BOARDS_IN_RADIUS_SQL = "WITH" + LOCATED_ANOMALIES_CTE + f"""
SELECT a.kafka_partition, a.kafka_offset, a.measure_id, a.link_id, a.from_node, a.to_node,
       b.board_uuid, b.board_id, {_DIST} AS distance_m
FROM located a CROSS JOIN boards b WHERE {_DIST} <= 1000"""

BOARD_COMMANDS_SQL = "WITH" + LOCATED_ANOMALIES_CTE + f""",
alerts AS (SELECT a.*, b.* FROM located a CROSS JOIN boards b WHERE {_DIST} <= 1000)
SELECT kafka_partition, kafka_offset, board_uuid, 'forward' AS direction,
       board_id || '.' || CAST(from_node AS VARCHAR) || '.' || CAST(to_node AS VARCHAR) AS message FROM alerts
UNION ALL
SELECT kafka_partition, kafka_offset, board_uuid, 'reverse' AS direction,
       board_id || '.' || CAST(to_node AS VARCHAR) || '.' || CAST(from_node AS VARCHAR) AS message FROM alerts"""

BOARD_ALERT_LOAD_SQL = "WITH" + LOCATED_ANOMALIES_CTE + f"""
SELECT board_uuid, board_id, date_trunc('hour', ts) AS hour_start, 2 * count(*) AS n_commands,
       count(DISTINCT measure_id) AS n_measures, count(DISTINCT link_id) AS n_links
FROM located a CROSS JOIN boards b WHERE {_DIST} <= 1000 GROUP BY ALL"""

DRIVERS_WARNED_PER_ALERT_SQL = "WITH" + LOCATED_ANOMALIES_CTE + "," + VALID_PINGS_CTE + f""",
alerts AS (SELECT a.*, b.*, n.node_id AS node
           FROM located a CROSS JOIN boards b JOIN road_nodes n ON CAST(n.node_id AS VARCHAR) = b.board_id WHERE {_DIST} <= 1000),
arrivals AS (SELECT p.*, l.to_node FROM pings p JOIN road_links l USING (link_id)),
warned AS (SELECT a.kafka_partition, a.kafka_offset, a.board_uuid, a.link_id, a.ts, p.vehicle_id, min(p.tick) AS passed
           FROM alerts a JOIN arrivals p ON p.to_node = a.node AND p.received_at >= a.ts AND p.received_at < a.ts + INTERVAL 1700 SECOND
           GROUP BY ALL),
entered AS (SELECT DISTINCT w.kafka_partition, w.kafka_offset, w.board_uuid, w.vehicle_id
            FROM warned w JOIN pings p ON p.vehicle_id = w.vehicle_id AND p.link_id = w.link_id AND p.tick > w.passed
             AND p.received_at >= w.ts AND p.received_at < w.ts + INTERVAL 1700 SECOND)
SELECT kafka_partition, kafka_offset, board_uuid, a.board_id, a.link_id, count(w.vehicle_id) AS n_warned, count(e.vehicle_id) AS n_entered
FROM alerts a LEFT JOIN warned w USING (kafka_partition, kafka_offset, board_uuid)
LEFT JOIN entered e USING (kafka_partition, kafka_offset, board_uuid, vehicle_id)
GROUP BY kafka_partition, kafka_offset, board_uuid, a.board_id, a.link_id"""

ANOMALY_ALERT_COVERAGE_SQL = "WITH" + LOCATED_ANOMALIES_CTE + f""",
covered AS (SELECT DISTINCT a.measure_id FROM located a CROSS JOIN boards b WHERE {_DIST} <= 1000),
m AS (SELECT DISTINCT l.measure_id, l.type, c.measure_id IS NOT NULL AS is_covered
      FROM located l LEFT JOIN covered c USING (measure_id))
SELECT type, count(DISTINCT measure_id) AS n_anomalies,
       count(DISTINCT measure_id) FILTER (WHERE is_covered) AS n_covered,
       count(DISTINCT measure_id) FILTER (WHERE is_covered) / count(DISTINCT measure_id) AS share
FROM m GROUP BY type
UNION ALL
SELECT NULL, count(DISTINCT measure_id), count(DISTINCT measure_id) FILTER (WHERE is_covered),
       count(DISTINCT measure_id) FILTER (WHERE is_covered) / count(DISTINCT measure_id)
FROM m"""

_CDIST = haversine_sql("c.lat", "c.lon", "b.board_lat", "b.board_lon")

BOARDS_NEAR_CLOSURES_SQL = "WITH" + LOCATED_ANOMALIES_CTE + f""",
c AS (SELECT DISTINCT x.*, n.lat, n.lon FROM closures x JOIN road_nodes n ON n.node_id = x.from_node)
SELECT c.type, c.from_node, c.to_node, c.start_tick, c.duration, c.slowdown,
       count(b.board_uuid) AS n_boards, min({_CDIST}) AS nearest_m
FROM c LEFT JOIN boards b ON {_CDIST} <= 1000
GROUP BY c.type, c.from_node, c.to_node, c.start_tick, c.duration, c.slowdown"""

BOARD_REGISTRY_CHECK_SQL = f"""
WITH b AS (
  SELECT r.uuid, r.description, r.status, r.lat, r.lon, n.node_id, n.lat AS nlat, n.lon AS nlon
  FROM registry_resources r LEFT JOIN road_nodes n ON CAST(n.node_id AS VARCHAR) = r.description
  WHERE list_contains(r.capabilities, 'traffic_board')
), p AS (
  SELECT *, {haversine_sql("lat", "lon", "nlat", "nlon")} AS d,
         CASE WHEN description IS NULL THEN 'no_id'
              WHEN node_id IS NULL THEN 'unknown_node'
              WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
              WHEN {haversine_sql("lat", "lon", "nlat", "nlon")} > 50 THEN 'misplaced' END AS problem
  FROM b
)
SELECT uuid, description, status, problem, CASE WHEN problem = 'misplaced' THEN d END AS distance_m
FROM p WHERE problem IS NOT NULL"""

REGISTER_NEW_VEHICLES_SQL = "WITH" + VALID_PINGS_CTE + """
SELECT DISTINCT vehicle_id AS uuid, 'Car' AS description, ['current_location'] AS capabilities,
       'active' AS status, -23.0 AS lat, -46.0 AS lon
FROM pings WHERE vehicle_id NOT IN (SELECT uuid FROM registry_resources WHERE uuid IS NOT NULL)"""

LINK_ANOMALY_RANKING_SQL = "WITH" + LOCATED_ANOMALIES_CTE + """,
per AS (SELECT link_id, count(DISTINCT measure_id) AS n_anomalies, min(ts) AS first_ts, max(ts) AS last_ts
        FROM valid_anom GROUP BY link_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_anomalies DESC, link_id) AS INTEGER) AS rank FROM per)
SELECT rank, link_id, n_anomalies, first_ts, last_ts FROM r WHERE rank <= 20"""


def locate_boards_on_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network coordinates of the nodes that registered boards name, with the board's own position."""
    regs = table(spark, tables_dir, "registry_resources") \
        .filter(F.array_contains("capabilities", al.BOARD_CAPABILITY) & F.col("description").isNotNull())
    ids = regs.select(F.col("description").try_cast("bigint").alias("node_id")).filter(F.col("node_id").isNotNull())
    nodes = al.locate_boards(ids, table(spark, tables_dir, "road_nodes"))
    return nodes.select("node_id", "lat", "lon")


LOCATE_BOARDS_ON_NETWORK_SQL = """
SELECT node_id, lat, lon FROM road_nodes
WHERE node_id IN (SELECT TRY_CAST(description AS BIGINT) FROM registry_resources
                  WHERE list_contains(capabilities, 'traffic_board') AND description IS NOT NULL)"""
