"""Incidents: runs of anomalies on one link that follow each other closely.

Time is cut into cells as long as the widest gap within an incident, so all
anomalies of a cell belong together. Cells are small aggregates that can be
merged in any order; incidents are runs of cells of a link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sequence import with_previous, with_running_max_before

GAP_S = 300
CELLS_A_CHUNK = 288     # a day of five-minute cells; longer histories of a link are spread over tasks


def anomaly_cells(anomalies: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """One row per link, cell and measure, from anomalies (link_id, ts, measure_id)."""
    micros, width = F.unix_micros("ts"), F.lit(gap_s * 1_000_000)
    cell = (micros - F.pmod(micros, width)) / width
    return merge_cells(anomalies.select("link_id", F.round(cell).cast("bigint").alias("cell"), "measure_id",
                                        F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")))


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge repeated rows of a link, cell and measure."""
    return cells.groupBy("link_id", "cell", "measure_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def incidents(cells: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """link_id, start_ts, end_ts and n_anomalies (distinct measures) of every incident.

    Anomalies of a link at most ``gap_s`` seconds apart belong to one incident.
    An incident may last any time: its cells are paired and labelled in chunks,
    and only aggregates of it ever meet in one task.
    """
    times = cells.groupBy("link_id", "cell").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    chunk = F.floor(F.col("cell") / CELLS_A_CHUNK)
    paired = with_previous(times, ["link_id"], ["cell"], chunk, ["last_ts"])
    new = F.col("prev_last_ts").isNull() | (F.unix_micros("first_ts") - F.unix_micros("prev_last_ts") > gap_s * 1_000_000)
    marked = with_running_max_before(paired.withColumn("_start", F.when(new, F.col("first_ts"))), ["link_id"], ["cell"], chunk, "_start", "_earlier")
    runs = marked.select("link_id", "cell", F.coalesce("_start", "_earlier").alias("start_ts"))
    return cells.join(runs, ["link_id", "cell"]).groupBy("link_id", "start_ts").agg(
        F.max("last_ts").alias("end_ts"), F.count_distinct("measure_id").alias("n_anomalies"))
