"""How well slow-traffic detection works: missed alerts, readings that mislead it, and the choice of its threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.sequence import range_chunk, with_previous
from roadpulse.operators.messages import decode_speeds, valid_anomalies
from roadpulse.operators.model import flag_slow, slow_readings
from roadpulse.operators.speeds import TAG_CHUNK, link_speeds
from roadpulse.plans.common import HISTORY_SPEEDS_CTE, VALID_PINGS_CTE, materialize, ping_points, table
from roadpulse.plans.traffic import SPEED_RECORDS_CTE
from roadpulse.plans.training import threshold_model

FACTORS = (1, 2, 3, 4, 5)


def live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeds as the live job derives them, each ping paired with its vehicle's previous delivery, whose link is kept."""
    pings = materialize(ping_points(spark, tables_dir))
    paired = with_previous(pings, ["vehicle_id"], ["delivery_tag"], range_chunk("delivery_tag", TAG_CHUNK), ["tick", "link_id"])
    steps = paired.withColumn("dt", F.col("tick") - F.col("prev_tick")).filter("dt > 0")
    return link_speeds(steps, table(spark, tables_dir, "road_links"))


def audit_published_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures whose anomaly was not published exactly as often as their reading was found slow.

    ``problem`` is ``unexpected`` without any slow reading, ``missing`` with
    too few published records and ``repeated`` with too many.
    """
    records = table(spark, tables_dir, "topic_records")
    flagged = slow_readings(decode_speeds(records).filter("valid"), threshold_model(spark, tables_dir))
    counted = (flagged.select("measure_id", "link_id", F.lit(1).alias("flagged"), F.lit(0).alias("published"))
               .union(valid_anomalies(records).select("measure_id", "link_id", F.lit(0), F.lit(1)))
               .groupBy("measure_id").agg(F.min("link_id").alias("link_id"), F.sum("flagged").alias("n_flagged"),
                                          F.sum("published").alias("n_published")))
    problem = (F.when(F.col("n_flagged") == 0, "unexpected")
               .when(F.col("n_published") < F.col("n_flagged"), "missing").otherwise("repeated"))
    return counted.filter("n_flagged != n_published").withColumn("problem", problem)


def skipped_link_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose vehicle cannot have come straight from the link it reported before.

    The time since the previous ping then covers more than the one measured
    link, so the speed is too low; ``flagged`` tells whether it would raise an
    alarm. A previous link that is not on the map counts as skipped links, too.
    """
    links = table(spark, tables_dir, "road_links")
    readings = (live_readings(spark, tables_dir)
                .join(links.select("link_id", "from_node"), "link_id")
                .join(links.select(F.col("link_id").alias("prev_link_id"), F.col("to_node").alias("prev_node")), "prev_link_id", "left")
                .filter("prev_node is null or prev_node != from_node"))
    return flag_slow(readings, threshold_model(spark, tables_dir)).select(
        "delivery_tag", "vehicle_id", "prev_link_id", "link_id", "dt", "speed", F.col("anomalous").alias("flagged"))


def score_slow_traffic_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of slow readings against street closures, for each threshold factor.

    A reading is affected if its time on the link meets a closure of that link,
    and flagged if it is slower than the link's median less factor times mad.
    """
    closed = (table(spark, tables_dir, "closures").filter("duration > 0")
              .join(table(spark, tables_dir, "road_links").select("link_id", "from_node", "to_node"), ["from_node", "to_node"])
              .select("link_id", "start_tick", (F.col("start_tick") + F.col("duration")).alias("end_tick")).distinct())
    model = threshold_model(spark, tables_dir).select("link_id", "median", "mad")
    readings = materialize(live_readings(spark, tables_dir).select("link_id", "tick", "dt", "speed").join(model, "link_id", "left"))
    met = ((readings.link_id == closed.link_id) & (closed.start_tick < readings.tick)
           & (closed.end_tick > readings.tick - readings.dt))
    rows = readings.withColumn("affected", F.lit(False)).union(
        readings.join(closed, met, "left_semi").withColumn("affected", F.lit(True)))
    slow = {k: F.col("speed") < F.col("median") - k * F.col("mad") for k in FACTORS}
    counts = rows.agg(
        F.count_if(~F.col("affected")).alias("n_readings"), F.count_if("affected").alias("n_affected"),
        *(F.count_if(~F.col("affected") & slow[k]).alias(f"flagged_{k}") for k in FACTORS),
        *(F.count_if(F.col("affected") & slow[k]).alias(f"hits_{k}") for k in FACTORS))
    per_factor = counts.select("n_readings", "n_affected", F.inline(F.array(*(
        F.struct(F.lit(k).alias("factor"), F.col(f"flagged_{k}").alias("n_flagged"), F.col(f"hits_{k}").alias("n_hits"))
        for k in FACTORS))))
    return per_factor.select("factor", "n_readings", "n_affected", "n_flagged", "n_hits",
                             F.try_divide("n_hits", "n_flagged").alias("precision"),
                             F.try_divide("n_hits", "n_affected").alias("recall"))


# The trained model over history speeds, and live readings with the link reported before.
_MODEL_CTE = HISTORY_SPEEDS_CTE + """,
centre AS (SELECT link_id, quantile_cont(speed, 0.5) AS median FROM speeds GROUP BY link_id),
model AS (SELECT c.link_id, c.median, 1.4826 * quantile_cont(abs(s.speed - c.median), 0.5) AS mad
          FROM speeds s JOIN centre c USING (link_id) GROUP BY c.link_id, c.median)"""
_READINGS_CTE = VALID_PINGS_CTE + """,
live AS (SELECT *, LAG(tick) OVER w AS last_tick, LAG(link_id) OVER w AS prev_link_id
         FROM pings WINDOW w AS (PARTITION BY vehicle_id ORDER BY delivery_tag)),
readings AS (SELECT v.*, v.tick - v.last_tick AS dt, l.length / (v.tick - v.last_tick) AS speed, l.from_node, l.to_node
             FROM live v JOIN road_links l USING (link_id) WHERE v.tick > v.last_tick)"""

AUDIT_PUBLISHED_ANOMALIES_SQL = "WITH" + _MODEL_CTE + "," + SPEED_RECORDS_CTE + r""",
a AS (SELECT json_extract_string(record_value, '$.measure_id') AS measure_id,
             json_extract_string(record_value, '$.edgeId') AS e,
             TRY_CAST(json_extract_string(record_value, '$.timestamp') AS TIMESTAMP) AS ts
      FROM topic_records WHERE topic = 'anomalies' AND json_valid(record_value)),
both_kinds AS (
  SELECT r.measure_id, r.link_id, 1 AS f, 0 AS p FROM speed_records r JOIN model m USING (link_id)
  WHERE r.measure_id IS NOT NULL AND r.speed < m.median - 3 * m.mad
  UNION ALL
  SELECT measure_id, TRY_CAST(e AS BIGINT), 0, 1 FROM a
  WHERE measure_id IS NOT NULL AND ts IS NOT NULL AND regexp_full_match(e, '[+-]?[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL)
SELECT measure_id, min(link_id) AS link_id, CAST(sum(f) AS BIGINT) AS n_flagged, CAST(sum(p) AS BIGINT) AS n_published,
       CASE WHEN sum(f) = 0 THEN 'unexpected' WHEN sum(p) < sum(f) THEN 'missing' ELSE 'repeated' END AS problem
FROM both_kinds GROUP BY measure_id HAVING sum(f) != sum(p)"""

SKIPPED_LINK_READINGS_SQL = "WITH" + _MODEL_CTE + "," + _READINGS_CTE + """
SELECT r.delivery_tag, r.vehicle_id, r.prev_link_id, r.link_id, r.dt, r.speed,
       coalesce(r.speed < m.median - 3 * m.mad, false) AS flagged
FROM readings r LEFT JOIN road_links p ON p.link_id = r.prev_link_id LEFT JOIN model m ON m.link_id = r.link_id
WHERE p.to_node IS DISTINCT FROM r.from_node"""

SCORE_SLOW_TRAFFIC_DETECTOR_SQL = "WITH" + _MODEL_CTE + "," + _READINGS_CTE + """,
judged AS (
  SELECT r.speed, m.median, m.mad, EXISTS (
    SELECT 1 FROM closures c WHERE c.duration > 0 AND c.from_node = r.from_node AND c.to_node = r.to_node
      AND c.start_tick < r.tick AND c.start_tick + c.duration > r.tick - r.dt) AS affected
  FROM readings r LEFT JOIN model m USING (link_id)),
counted AS (
  SELECT k.factor, count(j.affected) AS n_readings, count(*) FILTER (j.affected) AS n_affected,
         count(*) FILTER (j.speed < j.median - k.factor * j.mad) AS n_flagged,
         count(*) FILTER (j.affected AND j.speed < j.median - k.factor * j.mad) AS n_hits
  FROM (SELECT CAST(unnest([1, 2, 3, 4, 5]) AS INTEGER) AS factor) k LEFT JOIN judged j ON true GROUP BY k.factor)
SELECT *, n_hits / nullif(n_flagged, 0) AS precision, n_hits / nullif(n_affected, 0) AS recall FROM counted"""
