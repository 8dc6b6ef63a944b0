"""From anomalies to roadside message boards, and the board/vehicle registry.

The board search is a distance join. A distance predicate alone plans as a
nested loop, so both sides get grid cells: an anomaly falls in one cell, a
board is listed under every cell its radius can reach, and an equi-join on the
cell followed by an exact great-circle filter finds each pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geo import SphereGrid, haversine_m
from roadpulse.functions.ids import uuid_from

BOARD_CAPABILITY = "traffic_board"
VEHICLE_CAPABILITY = "current_location"
# Position the platform gives a newly registered car.
DEFAULT_CAR_LAT = -23.0
DEFAULT_CAR_LON = -46.0


def locate_boards(node_ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """Coordinates of the nodes chosen for boards (``node_id`` column); unknown ids drop out."""
    return nodes.join(node_ids.select("node_id").distinct(), "node_id", "left_semi")


def traffic_boards(registry: DataFrame) -> DataFrame:
    """Usable boards: board capability, an id (the description) and a position. Status is ignored."""
    return (registry.filter(F.array_contains("capabilities", BOARD_CAPABILITY)
                            & F.col("description").isNotNull()
                            & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.col("uuid").alias("board_uuid"), F.col("description").alias("board_id"),
                    F.col("lat").alias("board_lat"), F.col("lon").alias("board_lon")))


def locate(events: DataFrame, links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add from_node, to_node and the from node's lat, lon; unknown links or nodes drop out."""
    ends = links.select("link_id", "from_node", "to_node")
    where = nodes.select(F.col("node_id").alias("from_node"), "lat", "lon")
    return events.join(ends, "link_id", "inner").join(where, "from_node", "inner")


def within_radius(points: DataFrame, boards: DataFrame, radius_m: float = 1000.0,
                  how: str = "inner") -> DataFrame:
    """Pair each point (lat, lon) with every board within ``radius_m`` great-circle metres.

    Adds board columns and distance_m. With ``how="left"`` points without a
    board keep one row with nulls.
    """
    grid = SphereGrid(radius_m)
    probe = points.withColumn("_cell", grid.probe_cell(F.col("lat"), F.col("lon")))
    cover = boards.withColumn("_cell", F.explode(grid.cover_cells(F.col("board_lat"), F.col("board_lon"))))
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("board_lat"), F.col("board_lon"))
    cond = (probe["_cell"] == cover["_cell"]) & (dist <= F.lit(radius_m))
    joined = probe.join(cover, cond, how)
    return joined.withColumn("distance_m", F.when(F.col("board_uuid").isNotNull(), dist)) \
                 .drop(probe["_cell"]).drop(cover["_cell"])


def board_commands(alerts: DataFrame) -> DataFrame:
    """Two rows per (anomaly, board): forward ``board.from.to`` and reverse ``board.to.from``."""
    fwd = F.concat_ws(".", F.col("board_id"), F.col("from_node").cast("string"), F.col("to_node").cast("string"))
    rev = F.concat_ws(".", F.col("board_id"), F.col("to_node").cast("string"), F.col("from_node").cast("string"))
    both = F.array(F.struct(F.lit("forward").alias("direction"), fwd.alias("message")),
                   F.struct(F.lit("reverse").alias("direction"), rev.alias("message")))
    return alerts.select("*", F.inline(both))


def with_messages(alerts: DataFrame) -> DataFrame:
    """Add forward_message and reverse_message columns (one row per alert)."""
    return (alerts
            .withColumn("forward_message", F.concat_ws(".", F.col("board_id"), F.col("from_node").cast("string"),
                                                       F.col("to_node").cast("string")))
            .withColumn("reverse_message", F.concat_ws(".", F.col("board_id"), F.col("to_node").cast("string"),
                                                       F.col("from_node").cast("string"))))


def alert_coverage(located: DataFrame, boards: DataFrame, links: DataFrame, radius_m: float = 1000.0
                   ) -> DataFrame:
    """Share of distinct anomalies (by measure id) with a board in range, per link type and overall."""
    typed = located.join(links.select("link_id", "type"), "link_id", "inner")
    covered = within_radius(typed.select("measure_id", "lat", "lon").distinct(), boards, radius_m) \
        .select("measure_id").distinct().withColumn("_covered", F.lit(True))
    d = typed.select("measure_id", "type").distinct().join(covered, "measure_id", "left")
    out = d.rollup("type").agg(
        F.count_distinct("measure_id").alias("n_anomalies"),
        F.count_distinct(F.when(F.col("_covered"), F.col("measure_id"))).alias("n_covered"),
        F.grouping("type").alias("_total"))
    return out.select(F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("type")).alias("type"),
                      "n_anomalies", "n_covered",
                      (F.col("n_covered") / F.col("n_anomalies")).alias("share"))


def boards_near(sites: DataFrame, boards: DataFrame, keys: list[str], radius_m: float = 1000.0) -> DataFrame:
    """Per site (lat, lon): n_boards within range (0 allowed) and nearest_m (null if none)."""
    pairs = within_radius(sites, boards, radius_m, how="left")
    return pairs.groupBy(*keys).agg(F.count("board_uuid").alias("n_boards"),
                                    F.min("distance_m").alias("nearest_m"))


def registry_problems(registry: DataFrame, nodes: DataFrame, max_offset_m: float = 50.0) -> DataFrame:
    """Registered boards with a problem: no_id, unknown_node, no_position or misplaced."""
    boards = registry.filter(F.array_contains("capabilities", BOARD_CAPABILITY)) \
                     .select("uuid", "description", "status", "lat", "lon")
    where = nodes.select(F.col("node_id").cast("string").alias("_node_text"),
                         F.col("lat").alias("_node_lat"), F.col("lon").alias("_node_lon"))
    d = boards.join(where, boards["description"] == where["_node_text"], "left")
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("_node_lat"), F.col("_node_lon"))
    problem = (F.when(F.col("description").isNull(), F.lit("no_id"))
               .when(F.col("_node_text").isNull(), F.lit("unknown_node"))
               .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position"))
               .when(dist > F.lit(max_offset_m), F.lit("misplaced")))
    d = d.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return d.select("uuid", "description", "status", "problem",
                    F.when(F.col("problem") == "misplaced", dist).alias("distance_m"))


def new_board_records(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows for board sites (node_id, lat, lon) that have no board yet.

    The uuid is derived from the node id, so a rerun proposes the same rows and,
    once they are appended, proposes none.
    """
    have = registry.filter(F.array_contains("capabilities", BOARD_CAPABILITY)) \
                   .select(F.col("description").alias("_desc")).filter(F.col("_desc").isNotNull())
    cand = sites.select(F.col("node_id").cast("string").alias("description"), "lat", "lon")
    fresh = cand.join(have, cand["description"] == have["_desc"], "left_anti")
    return fresh.select(uuid_from("description", namespace=BOARD_CAPABILITY).alias("uuid"), "description",
                        F.array(F.lit(BOARD_CAPABILITY)).alias("capabilities"), F.lit("active").alias("status"),
                        "lat", "lon")


def new_vehicle_records(vehicle_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows for vehicle ids absent from the registry, as active cars at the default position."""
    ids = vehicle_ids.select(F.col("vehicle_id").alias("uuid")).distinct()
    fresh = ids.join(registry.select("uuid"), "uuid", "left_anti")
    return fresh.select("uuid", F.lit("Car").alias("description"),
                        F.array(F.lit(VEHICLE_CAPABILITY)).alias("capabilities"), F.lit("active").alias("status"),
                        F.lit(DEFAULT_CAR_LAT).alias("lat"), F.lit(DEFAULT_CAR_LON).alias("lon"))


def append_resources(new_rows: DataFrame, registry_path: str) -> None:
    """Append rows to the registry table (insert-only; existing rows stay as they are)."""
    (new_rows.withColumn("created_at", F.current_timestamp())
     .write.mode("append").parquet(registry_path))


def top_ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank; a distributed top-k, then ranking of n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def drivers_warned(alerts: DataFrame, pings: DataFrame, links: DataFrame, nodes: DataFrame, window_s: int = 1700) -> DataFrame:
    """Per alert: vehicles that passed the board within ``window_s`` seconds, and those that still entered the slow street.

    Alerts on boards whose id is no node's are left out. A vehicle passes when it
    reports a link that ends at the board's node, and enters when it later, by
    tick, reports the alert's link. Pings meet alerts in time buckets as long as
    the window; alerts of the same node, link and time are looked up once, and
    per vehicle only its first arrival and its last entry are kept.
    """
    keys = ["kafka_partition", "kafka_offset", "board_uuid", "board_id", "link_id"]
    sites = nodes.select(F.col("node_id").cast("string").alias("board_id"), F.col("node_id").alias("node"))
    placed = alerts.join(sites, "board_id").select(*keys, "node", "ts")
    bucket = lambda time: F.floor(F.unix_seconds(time) / window_s)

    def seen(place: str, reports: DataFrame, tick) -> DataFrame:
        windows = placed.select(place, "ts").distinct().withColumn("bucket", F.explode(F.array(bucket("ts"), bucket("ts") + 1)))
        near = windows.join(reports.withColumn("bucket", bucket("received_at")), [place, "bucket"])
        inside = (F.col("received_at") >= F.col("ts")) & (F.col("received_at") < F.col("ts") + F.make_dt_interval(secs=F.lit(window_s)))
        return near.where(inside).groupBy(place, "ts", "vehicle_id").agg(tick)

    ends = links.select("link_id", F.col("to_node").alias("node"))
    passed = seen("node", pings.join(ends, "link_id").drop("link_id"), F.min("tick").alias("passed"))
    entered = seen("link_id", pings, F.max("tick").alias("entered"))
    warned = placed.select("node", "link_id", "ts").distinct().join(passed, ["node", "ts"]).join(entered, ["link_id", "ts", "vehicle_id"], "left")
    counts = warned.groupBy("node", "link_id", "ts").agg(
        F.count("*").alias("n_warned"), F.count_if(F.col("entered") > F.col("passed")).alias("n_entered"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return placed.join(counts, ["node", "link_id", "ts"], "left").select(*keys, zero("n_warned"), zero("n_entered"))
