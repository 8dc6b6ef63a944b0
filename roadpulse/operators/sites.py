"""Places for traffic boards where they warn the most drivers before a closed street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.alerts import within_radius
from roadpulse.session import cut_lineage


def warnable(pings: DataFrame, links: DataFrame, nodes: DataFrame, closures: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """(vehicle_id, link_id, node): closed links that a vehicle ran into, with the nodes where a board would have warned it.

    Such a node lies within ``radius_m`` of the closed link's start, and the
    vehicle came by after the street was closed and before it got there. Nodes
    near a closed link are listed first, so a vehicle's reports meet these only.
    """
    arrivals = pings.join(links.select("link_id", "from_node", "to_node"), "link_id").select(
        "vehicle_id", "tick", "link_id", "from_node", "to_node").distinct()
    shut = closures.where("type = 'close_street'").select("from_node", "to_node", "start_tick", "duration").distinct()
    # A later arrival at the closed link leaves room for all warnings that an earlier one does.
    met = arrivals.join(shut, ["from_node", "to_node"]).where("tick >= start_tick and tick < start_tick + duration").groupBy(
        "vehicle_id", "link_id", "from_node", "start_tick").agg(F.max("tick").alias("last_tick"))
    starts = nodes.join(shut.select(F.col("from_node").alias("node_id")).distinct(), "node_id", "left_semi").select(
        F.col("node_id").alias("from_node"), "lat", "lon")
    sites = nodes.select(F.col("node_id").alias("board_uuid"), F.col("lat").alias("board_lat"), F.col("lon").alias("board_lon"))
    near = within_radius(starts, sites, radius_m).where("from_node != board_uuid").select("from_node", F.col("board_uuid").alias("node"))
    passed = arrivals.select("vehicle_id", F.col("to_node").alias("node"), "tick").distinct()
    return met.join(near, "from_node").join(passed, ["vehicle_id", "node"]).where("tick >= start_tick and tick < last_tick").select(
        "vehicle_id", "link_id", "node").distinct()


def best_sites(covered: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` nodes chosen one by one, each covering the most (vehicle_id, link_id) that those before don't.

    Ties go to the lowest node. Each step counts what is left on all tasks; the
    driver sees one node at a time.
    """
    spark, left, chosen, total = covered.sparkSession, cut_lineage(covered), [], 0
    for rank in range(1, n + 1):
        best = left.groupBy("node").agg(F.count("*").alias("n_new")).orderBy(F.desc("n_new"), "node").first()
        if best is None:
            break
        total += best.n_new
        chosen.append((rank, best.node, best.n_new, total))
        done = left.where(F.col("node") == best.node).selectExpr("vehicle_id as v", "link_id as l")
        left = cut_lineage(left.join(done, (F.col("vehicle_id") == F.col("v")) & (F.col("link_id") == F.col("l")), "left_anti"))
    return spark.createDataFrame(chosen, "rank int, node_id bigint, n_new bigint, n_total bigint")
