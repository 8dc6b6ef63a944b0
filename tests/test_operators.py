"""Hand-computed cases on small rows built here; all values are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import alerts as al
from roadpulse.operators import evaluation as ev
from roadpulse.operators import messages as msg
from roadpulse.operators.speeds import arrival_steps, consecutive_steps, link_speeds

PING = "vehicle_id string, tick long, link_id long, delivery_tag long"


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


def test_consecutive_steps_pairs_by_tick(spark):
    df = spark.createDataFrame(
        [("lone", 7, 1, 1), ("a", 5, 1, 2), ("a", 5, 2, 3), ("a", 9, 3, 4),
         ("b", 10, 1, 5), ("b", 12, 1, 6), ("b", 11, 1, 7), ("b", 15, 1, 8)], PING)
    got = consecutive_steps(df, order=("tick", "delivery_tag"), tick_chunk=3)
    assert rows(got, "vehicle_id", "tick", "dt") == [("a", 9, 4), ("b", 11, 1), ("b", 12, 1), ("b", 15, 3)]


@pytest.mark.parametrize("late,expected", [("overwrite", [2, 4]), ("ignore", [2, 3])])
def test_arrival_steps_late_pings(spark, late, expected):
    df = spark.createDataFrame([("v", 10, 1, 1), ("v", 12, 1, 2), ("v", 11, 1, 3), ("v", 15, 1, 4)], PING)
    got = arrival_steps(df, late=late, tag_chunk=2)
    assert [r.dt for r in got.orderBy("delivery_tag").collect()] == expected


def test_unknown_link_pairs_but_gives_no_speed(spark):
    pings = spark.createDataFrame([("v", 0, 1, 1), ("v", 10, 99, 2), ("v", 22, 2, 3)], PING)
    links = spark.createDataFrame([(1, 50.0), (2, 120.0)], "link_id long, length double")
    got = link_speeds(consecutive_steps(pings, order=("tick", "delivery_tag")), links)
    assert rows(got, "link_id", "speed") == [(2, 10.0)]


def test_decode_speed_ids_as_number_or_text(spark):
    recs = spark.createDataFrame([
        ("data_stream", 0, 1, '{"edge_id": 31, "avg_speed": 1.5, "timestamp": "2026-03-02T08:00:00.100000", '
                              '"measure_id": "m1"}'),
        ("data_stream", 0, 2, '{"edge_id": "31", "avg_speed": 2, "timestamp": "x", "measure_id": "m2"}'),
        ("data_stream", 0, 3, '{"edge_id": 31, "avg_'),
    ], "topic string, kafka_partition int, kafka_offset long, record_value string")
    got = rows(msg.decode_speeds(recs), "kafka_offset", "link_id", "speed", "ts", "valid")
    assert got == [(1, 31, 1.5, dt.datetime(2026, 3, 2, 8, 0, 0, 100000), True), (2, 31, 2.0, None, True),
                   (3, None, None, None, False)]


def test_encode_keeps_null_fields(spark):
    df = spark.createDataFrame([(31, None, None, "m")], "link_id long, speed double, ts timestamp, measure_id string")
    value = msg.encode_speed_messages(df).collect()[0].value
    assert '"avg_speed":null' in value and '"timestamp":null' in value


def test_channel_is_exact(spark):
    keys = ["v1.current_location.simulated", "v1.current_location.real", "v1.temperature.simulated",
            "a.b.current_location.simulated", ".current_location.simulated", "V1.current_location.Simulated"]
    df = spark.createDataFrame([(k,) for k in keys], "routing_key string")
    assert [r.routing_key for r in msg.select_channel(df).collect()] == ["v1.current_location.simulated"]


def test_boards_in_radius_and_commands(spark):
    # Boards 10 m, 990 m and 1,010 m north of the anomaly's start node.
    deg = 180 / (math.pi * 6371008.8)
    anomalies = spark.createDataFrame([("m1", 5, 100, 200, -20.0, -44.0)],
                                      "measure_id string, link_id long, from_node long, to_node long, "
                                      "lat double, lon double")
    boards = spark.createDataFrame([("u1", "b1", -20.0 + 10 * deg, -44.0), ("u2", "b2", -20.0 + 990 * deg, -44.0),
                                    ("u3", "b3", -20.0 + 1010 * deg, -44.0)],
                                   "board_uuid string, board_id string, board_lat double, board_lon double")
    alerts = al.within_radius(anomalies, boards, 1000.0)
    assert rows(alerts, "board_id") == [("b1",), ("b2",)]
    cmds = al.board_commands(alerts)
    assert rows(cmds, "message") == [("b1.100.200",), ("b1.200.100",), ("b2.100.200",), ("b2.200.100",)]


def test_radius_join_equals_brute_force(spark):
    import random
    rnd = random.Random(3)
    pts = [(i, -20 + rnd.uniform(-0.05, 0.05), 179.98 + rnd.uniform(-0.04, 0.04)) for i in range(300)]
    pts = [(i, la, lo - 360 if lo > 180 else lo) for i, la, lo in pts]
    points = spark.createDataFrame(pts, "pid int, lat double, lon double")
    boards = spark.createDataFrame([(f"u{i}", f"b{i}", la, lo) for i, la, lo in pts[:60]],
                                   "board_uuid string, board_id string, board_lat double, board_lon double")
    got = set(rows(al.within_radius(points, boards, 1500.0), "pid", "board_uuid"))
    from roadpulse.functions.geo import haversine_m
    brute = points.crossJoin(boards).filter(
        haversine_m(F.col("lat"), F.col("lon"), F.col("board_lat"), F.col("board_lon")) <= 1500.0)
    assert got == set(rows(brute, "pid", "board_uuid"))
    assert len(got) > 60


def test_register_vehicles_once(spark):
    seen = spark.createDataFrame([("v1",), ("v2",), ("v2",)], "vehicle_id string")
    registry = spark.createDataFrame([("v1", "Car", ["current_location"], "active", 0.0, 0.0)],
                                     "uuid string, description string, capabilities array<string>, status string, "
                                     "lat double, lon double")
    assert rows(al.new_vehicle_records(seen, registry), "uuid") == [("v2",)]


def test_affected_trips(spark):
    arr = spark.createDataFrame([("s", "p", 6.0), ("s", "p", 6.0), ("t", "p", 8.0), ("s", "q", 6.0), ("t", "q", 6.0)],
                                "scenario string, trip_id string, distance double")
    assert ev.affected_trips(arr).count() == 3


def test_bootstrap_interval_close_to_normal_theory(spark):
    import random
    rnd = random.Random(5)
    vals = [(s, float(rnd.randint(100, 900)), float(rnd.choice([1000, 1200, 1500]))) for s in ("x", "y")
            for _ in range(3000)]
    arr = spark.createDataFrame(vals, "scenario string, duration double, distance double")
    out = ev.bootstrap_intervals(arr).collect()
    stats = arr.groupBy("scenario").agg(F.stddev("duration").alias("sd_d"), F.stddev("distance").alias("sd_x"),
                                        F.count("*").alias("n")).collect()
    sd = {(r.scenario, "duration"): (r.sd_d, r.n) for r in stats} | {(r.scenario, "distance"): (r.sd_x, r.n)
                                                                      for r in stats}
    for r in out:
        s, n = sd[(r.scenario, r.measure)]
        h = 1.96 * s / math.sqrt(n)
        assert abs(r.lower - (r.mean - h)) <= 0.25 * h and abs(r.upper - (r.mean + h)) <= 0.25 * h
    assert sorted(map(tuple, out)) == sorted(map(tuple, ev.bootstrap_intervals(arr).collect()))


def test_encoded_timestamp_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(31, 1.0, dt.datetime(2026, 3, 2, 8, 0, 0, 100000), "m")],
                               "link_id long, speed double, ts timestamp, measure_id string")
    before = msg.encode_speed_messages(df).collect()[0].value
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = msg.encode_speed_messages(df).collect()[0].value
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert '"timestamp":"2026-03-02T08:00:00.100000"' in before
    assert before == shifted


def test_union_scenarios_labels_and_keeps_repeats(spark):
    a = spark.createDataFrame([("t1", 40), ("t1", 40)], "trip_id string, duration long")
    b = spark.createDataFrame([("t1", 50)], "trip_id string, duration long")
    got = ev.union_scenarios({"base": a, "closed": b})
    assert sorted(map(tuple, got.select("scenario", "trip_id", "duration").collect())) == \
        [("base", "t1", 40), ("base", "t1", 40), ("closed", "t1", 50)]
