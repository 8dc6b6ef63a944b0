"""Export jobs write their files in the formats the consumers read."""

import os

from roadpulse.plans import exports, traffic, training
from roadpulse.plans.common import ping_points
from roadpulse.sources import files
from roadpulse.sources.tables import read_table


def _lines(folder):
    return [line.rstrip("\n") for f in sorted(os.listdir(folder)) if f.startswith("part-") for line in open(os.path.join(folder, f))]


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_model_and_rejects(spark, small_dir, tmp_out):
    rows = exports.train_link_thresholds(spark, small_dir, tmp_out)
    columns = ["link_id", "mad", "lower_threshold", "upper_threshold"]
    assert _rows(files.read_model(spark, tmp_out + "/model"), *columns) == _rows(rows, *columns) != []
    assert spark.read.parquet(tmp_out + "/rejects").count() == training.link_speed_rejects(spark, small_dir).count() > 0


def test_network_and_area(spark, small_dir, tmp_out):
    links = exports.build_road_network(spark, small_dir, tmp_out + "/n")
    assert _rows(files.read_network_links(spark, tmp_out + "/n/network"), "link_id", "from_node") == _rows(links, "link_id", "from_node") != []
    nodes = {r.node_id for r in spark.read.parquet(tmp_out + "/n/nodes").collect()}
    assert nodes == {r.node_id for r in files.read_network_nodes(spark, tmp_out + "/n/network").collect()}
    assert nodes == {n for r in links.collect() for n in (r.from_node, r.to_node)}
    assert "way_id" in spark.read.parquet(tmp_out + "/n/ways_without_segments").columns
    ways = exports.extract_area(spark, small_dir, tmp_out + "/a").collect()
    present = {r.node_id for r in read_table(spark, small_dir, "osm_nodes").collect()}
    assert {r.node_id for r in spark.read.parquet(tmp_out + "/a/nodes").collect()} == {n for w in ways for n in w.node_ids} & present


def test_event_and_trip_files(spark, small_dir, tmp_out):
    events = exports.build_street_closures(spark, small_dir, tmp_out + "/c")
    assert _rows(files.read_closures(spark, tmp_out + "/c"), *files.CLOSURE_FILE_COLUMNS) == _rows(events, *files.CLOSURE_FILE_COLUMNS) != []
    trips = exports.build_trip_demand(spark, small_dir, tmp_out + "/d")
    assert _rows(files.read_vehicle_trips(spark, tmp_out + "/d"), "uuid", "origin") == _rows(trips, "uuid", "origin") != []
    windows = exports.export_trip_windows(spark, small_dir, tmp_out + "/w").groupBy("window_begin").count().collect()
    for w in windows:
        folder = f"{tmp_out}/w/window_begin={w.window_begin}"
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
        assert files.read_od_trips(spark, folder).count() == w["count"]
    near = exports.export_links_near_points(spark, small_dir, tmp_out + "/l")
    assert [int(x) for x in _lines(tmp_out + "/l")] == sorted(r.link_id for r in near.collect()) != []


def test_comparison_and_timing(spark, small_dir, tmp_out):
    means = exports.compare_scenario_outcomes(spark, small_dir, tmp_out + "/s")
    arrivals, intervals = spark.read.parquet(tmp_out + "/s/arrivals"), spark.read.parquet(tmp_out + "/s/intervals").collect()
    assert arrivals.count() == sum(r.n_arrivals for r in means.collect() if r.subset == "all") > 0
    assert len(intervals) == 2 * arrivals.select("scenario").distinct().count() and all(r.lower <= r["mean"] <= r.upper for r in intervals)
    whole = {(r.round_no, r.measure_id): r for r in exports.delivery_timing_report(spark, small_dir, tmp_out + "/t").collect()}
    assert spark.read.parquet(tmp_out + "/t/histogram").count() > 0 and spark.read.parquet(tmp_out + "/t/density").count() > 0
    some = exports.delivery_timing_report(spark, small_dir, tmp_out + "/r", rounds=[1, 3]).collect()
    assert some and all(whole[r.round_no, r.measure_id] == r for r in some) and {r.round_no for r in some} == {1, 3}


def test_archived_pings_read_as_history(spark, small_dir, tmp_out):
    documents = exports.archive_vehicle_history(spark, small_dir, tmp_out).collect()
    pings = ping_points(spark, small_dir).collect()
    want = {(p.vehicle_id, p.received_at.strftime("%Y-%m-%d"), p.tick, p.link_id) for p in pings}
    flat = [(r.vehicle_id, r.date, r.tick, r.link_id) for r in training.flatten_history_query(spark, tmp_out).collect()]
    assert sorted(flat) == sorted(want) and len(documents) == len({w[:2] for w in want})
    for d in documents:
        entries = [(int(e.tick), e.nodeID) for e in d.capabilities.current_location]
        assert entries == sorted(entries) and all(e.date == d.date for e in d.capabilities.current_location)
    assert spark.read.parquet(tmp_out + "/rejects").count() == traffic.ping_message_rejects(spark, small_dir).count() > 0


def test_demand_summary(spark, small_dir, tmp_out):
    exports.write_od_summary(spark, small_dir, tmp_out)
    matrix, ends = spark.read.parquet(tmp_out + "/od_matrix"), spark.read.parquet(tmp_out + "/destinations")
    assert matrix.select("destination").distinct().count() == ends.count() > 0


def test_registry_append_is_idempotent(spark, small_dir, tmp_out):
    registry = tmp_out + "/registry"
    read_table(spark, small_dir, "registry_resources").write.parquet(registry)
    before = spark.read.parquet(registry).count()
    exports.register_new_vehicles(spark, small_dir, registry)
    exports.publish_board_registry(spark, small_dir, registry)
    # Point the queries at a copy of the tables whose registry is the appended one.
    tables = tmp_out + "/tables"
    os.makedirs(tables)
    for name in ("ping_messages", "closures", "road_nodes"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    os.symlink(registry, os.path.join(tables, "registry_resources.parquet"))
    from roadpulse.plans import alerts
    assert alerts.register_new_vehicles(spark, tables).count() == 0
    assert alerts.publish_board_registry(spark, tables).count() == 0
    assert spark.read.parquet(registry).count() > before
