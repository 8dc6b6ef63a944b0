"""Scenario evaluation over simulated arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import evaluation as ev
from roadpulse.plans.common import table

LABELLED = ["scenario", "round_no", *ev.ARRIVAL_COLUMNS]


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.label_arrivals(table(spark, tables_dir, "arrivals"))


def read_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round results labelled with scenario and round; concatenated copies skipped."""
    return arrivals(spark, tables_dir).select(*LABELLED)


def arrivals_with_first_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals with their departure tick."""
    return ev.with_first_tick(arrivals(spark, tables_dir)).select(*LABELLED, "first_tick")


def scenario_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration and distance per scenario."""
    return ev.scenario_means(arrivals(spark, tables_dir))


def scenario_means_by_last_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration and distance per scenario and final link."""
    return ev.scenario_means(arrivals(spark, tables_dir), by=("last_link",)) \
        .select("scenario", "n_arrivals", "mean_duration", "mean_distance", "last_link")


def scenario_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% bootstrap intervals of mean duration and distance per scenario."""
    return ev.bootstrap_intervals(arrivals(spark, tables_dir))


def affected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrival row of trips whose distance differs somewhere."""
    return ev.affected_trips(arrivals(spark, tables_dir)).select(*LABELLED)


def affected_trip_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per scenario over trips that changed route."""
    return ev.affected_means(arrivals(spark, tables_dir))


def compare_scenario_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per scenario for all trips and for trips that changed route."""
    return ev.compare_outcomes(arrivals(spark, tables_dir))


def distance_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of arrivals per trip distance within each scenario."""
    return ev.distance_mix(arrivals(spark, tables_dir))


def round_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, distinct trips, means and last tick per scenario and round."""
    return ev.round_summary(arrivals(spark, tables_dir))


def trip_scenario_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip, closures-only against closures-with-boards means."""
    return ev.scenario_deltas(arrivals(spark, tables_dir))


# Arrival rows of round files, labelled with scenario and round.
ARRIVALS_CTE = r"""
arr AS (
  SELECT regexp_extract(source_file, '^([^/]+)/rounds/round_([0-9]+)\.csv$', 1) AS scenario,
         CAST(regexp_extract(source_file, '^([^/]+)/rounds/round_([0-9]+)\.csv$', 2) AS INTEGER) AS round_no,
         hour, minute, last_tick, type, trip_id, last_link, duration, distance
  FROM arrivals WHERE regexp_full_match(source_file, '[^/]+/rounds/round_[0-9]+\.csv')
), affected AS (
  SELECT trip_id FROM arr GROUP BY trip_id HAVING count(DISTINCT distance) > 1
)"""

READ_ARRIVALS_SQL = "WITH" + ARRIVALS_CTE + "\nSELECT * FROM arr"

ARRIVALS_WITH_FIRST_TICK_SQL = "WITH" + ARRIVALS_CTE + "\nSELECT *, last_tick - duration AS first_tick FROM arr"

SCENARIO_MEANS_SQL = "WITH" + ARRIVALS_CTE + """
SELECT scenario, count(*) AS n_arrivals, avg(duration) AS mean_duration, avg(distance) AS mean_distance
FROM arr GROUP BY scenario"""

SCENARIO_MEANS_BY_LAST_LINK_SQL = "WITH" + ARRIVALS_CTE + """
SELECT scenario, count(*) AS n_arrivals, avg(duration) AS mean_duration, avg(distance) AS mean_distance, last_link
FROM arr GROUP BY scenario, last_link"""

AFFECTED_TRIPS_SQL = "WITH" + ARRIVALS_CTE + """
SELECT * FROM arr WHERE trip_id IN (SELECT trip_id FROM affected)"""

AFFECTED_TRIP_MEANS_SQL = "WITH" + ARRIVALS_CTE + """
SELECT scenario, count(*) AS n_arrivals, avg(duration) AS mean_duration, avg(distance) AS mean_distance,
       count(DISTINCT trip_id) AS n_trips
FROM arr WHERE trip_id IN (SELECT trip_id FROM affected) GROUP BY scenario"""

COMPARE_SCENARIO_OUTCOMES_SQL = "WITH" + ARRIVALS_CTE + """
SELECT scenario, 'all' AS subset, count(*) AS n_arrivals, avg(duration) AS mean_duration,
       avg(distance) AS mean_distance FROM arr GROUP BY scenario
UNION ALL
SELECT scenario, 'affected', count(*), avg(duration), avg(distance)
FROM arr WHERE trip_id IN (SELECT trip_id FROM affected) GROUP BY scenario"""

DISTANCE_MIX_SQL = "WITH" + ARRIVALS_CTE + """
SELECT scenario, distance, count(*) AS n_arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY scenario) AS share
FROM arr GROUP BY scenario, distance"""

ROUND_SUMMARY_SQL = "WITH" + ARRIVALS_CTE + """
SELECT scenario, round_no, count(*) AS n_arrivals, count(DISTINCT trip_id) AS n_trips,
       avg(duration) AS mean_duration, avg(distance) AS mean_distance, max(last_tick) AS max_last_tick
FROM arr GROUP BY scenario, round_no"""

TRIP_SCENARIO_DELTAS_SQL = "WITH" + ARRIVALS_CTE + """,
e AS (SELECT trip_id, count(*) AS n, avg(duration) AS d, avg(distance) AS x
      FROM arr WHERE scenario = 'events_scenario' GROUP BY trip_id),
b AS (SELECT trip_id, count(*) AS n, avg(duration) AS d, avg(distance) AS x
      FROM arr WHERE scenario = 'pmvs_scenario' GROUP BY trip_id)
SELECT trip_id, e.n AS n_events, b.n AS n_boards, e.d AS mean_duration_events, b.d AS mean_duration_boards,
       b.d - e.d AS delta_duration, b.x - e.x AS delta_distance
FROM e JOIN b USING (trip_id)"""
