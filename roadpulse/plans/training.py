"""Training: location history -> link speeds -> robust per-link thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.history import flatten_history, history_rejects
from roadpulse.operators.model import estimate_speeds
from roadpulse.operators.model import robust_spread as _robust_spread
from roadpulse.operators.model import speed_profile as _speed_profile
from roadpulse.operators.model import train_thresholds, train_thresholds_approx
from roadpulse.plans.common import HISTORY_SPEEDS_CTE, history_speeds, history_steps, materialize, table


def flatten_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per usable location entry of every history document."""
    return flatten_history(table(spark, tables_dir, "location_history")) \
        .select("vehicle_id", "seq", "date", "tick", "link_id")


def ping_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive history entries per vehicle in (tick, link) order with dt > 0."""
    return history_steps(spark, tables_dir).select("vehicle_id", "tick", "link_id", "prev_tick", "dt")


def link_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed on the link entered, for every forward step on a known link."""
    return history_speeds(spark, tables_dir).select("vehicle_id", "tick", "link_id", "dt", "length", "speed")


def speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-link count, exact median and mean of history speeds."""
    return _speed_profile(history_speeds(spark, tables_dir))


def robust_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and scaled MAD of history speeds per (link, day)."""
    return _robust_spread(history_speeds(spark, tables_dir), keys=("link_id", "date")) \
        .select("link_id", "date", "n_speeds", "median", "mad")


def link_speed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History entries that cannot yield a speed, with the reason."""
    return history_rejects(table(spark, tables_dir, "location_history"), table(spark, tables_dir, "road_links")) \
        .select("vehicle_id", "seq", "tick_text", "node_id", "reason")


def threshold_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained model with all its columns (median and n_speeds included)."""
    return train_thresholds(history_speeds(spark, tables_dir))


def train_link_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-link median +- 3 MAD thresholds from location history."""
    return threshold_model(spark, tables_dir).select("link_id", "mad", "lower_threshold", "upper_threshold")


def estimate_link_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual speed of every street, estimated from other streets."""
    return estimate_speeds(table(spark, tables_dir, "road_links"), materialize(threshold_model(spark, tables_dir)))


def approx_link_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thresholds from quantile sketches, for links too busy for exact medians."""
    m = train_thresholds_approx(history_speeds(spark, tables_dir))
    return m.select("link_id", "n_speeds", F.col("median").alias("median_speed"), "mad",
                    "lower_threshold", "upper_threshold")


FLATTEN_HISTORY_SQL = "WITH" + HISTORY_SPEEDS_CTE + """
SELECT vehicle_id, seq, date, tick, link_id FROM flat WHERE tick IS NOT NULL AND link_id IS NOT NULL"""

PING_STEPS_SQL = "WITH" + HISTORY_SPEEDS_CTE + """
SELECT vehicle_id, tick, link_id, prev_tick, dt FROM steps"""

LINK_SPEEDS_SQL = "WITH" + HISTORY_SPEEDS_CTE + """
SELECT vehicle_id, tick, link_id, dt, length, speed FROM speeds"""

SPEED_PROFILE_SQL = "WITH" + HISTORY_SPEEDS_CTE + """
SELECT link_id, count(*) AS n_speeds, quantile_cont(speed, 0.5) AS median_speed, avg(speed) AS mean_speed
FROM speeds GROUP BY link_id"""

ROBUST_SPREAD_SQL = "WITH" + HISTORY_SPEEDS_CTE + """,
centre AS (SELECT link_id, date, count(*) AS n_speeds, quantile_cont(speed, 0.5) AS median
           FROM speeds GROUP BY link_id, date)
SELECT c.link_id, c.date, c.n_speeds, c.median, 1.4826 * quantile_cont(abs(s.speed - c.median), 0.5) AS mad
FROM speeds s JOIN centre c USING (link_id, date)
GROUP BY c.link_id, c.date, c.n_speeds, c.median"""

TRAIN_LINK_THRESHOLDS_SQL = "WITH" + HISTORY_SPEEDS_CTE + """,
centre AS (SELECT link_id, quantile_cont(speed, 0.5) AS median FROM speeds GROUP BY link_id),
spread AS (SELECT c.link_id, c.median, 1.4826 * quantile_cont(abs(s.speed - c.median), 0.5) AS mad
           FROM speeds s JOIN centre c USING (link_id) GROUP BY c.link_id, c.median)
SELECT link_id, mad, median - 3 * mad AS lower_threshold, median + 3 * mad AS upper_threshold FROM spread"""

LINK_SPEED_REJECTS_SQL = "WITH" + HISTORY_SPEEDS_CTE + """
SELECT r.vehicle_id, CAST(r.seq AS INTEGER) AS seq, r.e.tick AS tick_text, r.e.nodeID AS node_id,
       CASE WHEN NOT coalesce(TRY_CAST(trim(r.e.tick) AS DECIMAL(38, 6))
                              = floor(TRY_CAST(trim(r.e.tick) AS DECIMAL(38, 6))), false) THEN 'bad_tick'
            WHEN r.e.nodeID IS NULL THEN 'null_link'
            ELSE 'unknown_link' END AS reason
FROM raw r LEFT JOIN road_links l ON l.link_id = CAST(trunc(r.e.nodeID) AS BIGINT)
WHERE NOT coalesce(TRY_CAST(trim(r.e.tick) AS DECIMAL(38, 6))
                   = floor(TRY_CAST(trim(r.e.tick) AS DECIMAL(38, 6))), false)
   OR r.e.nodeID IS NULL OR l.link_id IS NULL"""
