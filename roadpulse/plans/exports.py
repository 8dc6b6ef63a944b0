"""Jobs that write the files other systems consume: the simulator network,
street events, vehicle trips and trip windows, the threshold model, affected
link lists, registry rows, and the evaluation tables.

Each computes its rows once, writes all outputs below ``out`` and returns the
rows. Without ``out`` a new folder below the session's checkpoint folder is
used; nothing is written into the tables folder unless it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import deliveries as dl
from roadpulse.operators.alerts import append_resources
from roadpulse.operators.evaluation import bootstrap_intervals, compare_outcomes
from roadpulse.operators.history import location_documents
from roadpulse.plans import alerts, deliveries, demand, evaluation, network, traffic, training
from roadpulse.plans.common import materialize, ping_points
from roadpulse.session import scratch_dir
from roadpulse.sources import files


def train_link_thresholds(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train thresholds, write the model CSV (replacing an earlier one) and set unusable history entries aside."""
    out = out or scratch_dir(spark, "train_link_thresholds")
    model = materialize(training.train_link_thresholds(spark, tables_dir))
    files.write_model(model, f"{out}/model")
    training.link_speed_rejects(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/rejects")
    return model


def build_road_network(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The network document, its nodes, and the map ways left without a usable segment; returns the links."""
    out = out or scratch_dir(spark, "build_road_network")
    links, nodes, unusable = network.road_network(spark, tables_dir)
    links, nodes = materialize(links), materialize(nodes)
    files.write_network(nodes, links, f"{out}/network")
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    unusable.select("way_id").write.mode("overwrite").parquet(f"{out}/ways_without_segments")
    return links


def extract_area(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The map ways of the area (``ways``) and the nodes that they use (``nodes``); returns the ways."""
    out = out or scratch_dir(spark, "extract_area")
    network.extract_area(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/ways")
    ways = spark.read.parquet(f"{out}/ways")
    network.area_nodes(spark, tables_dir, ways).write.mode("overwrite").parquet(f"{out}/nodes")
    return ways


def build_street_closures(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Street events as headerless ';' CSV: type;from;to;start_tick;duration;slowdown."""
    events = materialize(network.build_street_closures(spark, tables_dir))
    files.write_delimited(events, out or scratch_dir(spark, "build_street_closures"), files.CLOSURE_FILE_COLUMNS)
    return events


def build_trip_demand(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-vehicle trips as headerless ';' CSV: name;origin;destination;link_origin;count;start;mode;uuid."""
    trips = materialize(demand.build_trip_demand(spark, tables_dir))
    files.write_delimited(trips, out or scratch_dir(spark, "build_trip_demand"), files.VEHICLE_TRIP_FILE_COLUMNS)
    return trips


def export_trip_windows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One simulator trip-matrix XML document per 20-minute start window."""
    trips = materialize(demand.export_trip_windows(spark, tables_dir))
    files.write_od_trips(trips, out or scratch_dir(spark, "export_trip_windows"), partition_by="window_begin")
    return trips


def export_links_near_points(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Link ids near closure start nodes, ascending, one per line."""
    near = materialize(network.export_links_near_points(spark, tables_dir))
    files.write_sorted_ids(near, "link_id", out or scratch_dir(spark, "export_links_near_points"))
    return near


def publish_board_registry(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Append boards for closed streets that have none to the registry table at ``registry_path``."""
    new = materialize(alerts.publish_board_registry(spark, tables_dir))
    append_resources(new, registry_path or scratch_dir(spark, "publish_board_registry"))
    return new


def register_new_vehicles(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Insert vehicles seen in pings and absent from the registry, as active cars."""
    new = materialize(alerts.register_new_vehicles(spark, tables_dir))
    append_resources(new, registry_path or scratch_dir(spark, "register_new_vehicles"))
    return new


def compare_scenario_outcomes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Labelled arrivals partitioned by scenario, the comparison means, and bootstrap intervals; returns the means."""
    out = out or scratch_dir(spark, "compare_scenario_outcomes")
    evaluation.read_arrivals(spark, tables_dir).write.mode("overwrite").partitionBy("scenario") \
        .parquet(f"{out}/arrivals")
    arr = spark.read.schema("scenario string, round_no int, duration bigint, distance double, trip_id string").parquet(f"{out}/arrivals")
    compare_outcomes(arr).write.mode("overwrite").parquet(f"{out}/means")
    bootstrap_intervals(arr).write.mode("overwrite").parquet(f"{out}/intervals")
    return spark.read.parquet(f"{out}/means")


def delivery_timing_report(spark: SparkSession, tables_dir: str, out: str | None = None, rounds: list[int] | None = None) -> DataFrame:
    """Delivery timing rows with their class, the gap histogram and the gap density curve; returns the rows."""
    out = out or scratch_dir(spark, "delivery_timing_report")
    deliveries.delivery_timing_report(spark, tables_dir, rounds).write.mode("overwrite").parquet(f"{out}/timing")
    timing = spark.read.parquet(f"{out}/timing")
    gaps = timing.filter(F.col("gap_us").isNotNull())
    dl.histogram(gaps, "gap_us").write.mode("overwrite").parquet(f"{out}/histogram")
    dl.kernel_density(gaps, "gap_us").write.mode("overwrite").parquet(f"{out}/density")
    return timing


def archive_vehicle_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Live pings as a ``location_history`` table that training can read, with unusable pings set aside."""
    out = out or scratch_dir(spark, "archive_vehicle_history")
    location_documents(ping_points(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/location_history.parquet")
    traffic.ping_message_rejects(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/location_history.parquet")


def write_od_summary(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The demand's OD matrix and destination list."""
    demand.od_matrix(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/od_matrix")
    demand.distinct_destinations(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/destinations")


JOBS = {
    "model": train_link_thresholds,
    "network": build_road_network,
    "area": extract_area,
    "closures": build_street_closures,
    "demand": build_trip_demand,
    "trip-windows": export_trip_windows,
    "affected-links": export_links_near_points,
    "register-boards": publish_board_registry,
    "register-vehicles": register_new_vehicles,
    "scenarios": compare_scenario_outcomes,
    "timing": delivery_timing_report,
    "history": archive_vehicle_history,
    "od-summary": write_od_summary,
}
