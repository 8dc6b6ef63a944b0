"""Queries without an SQL statement, checked against exact or brute-force results on sf0.01."""

import json
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import alerts, traffic, training


@pytest.fixture(scope="module")
def mid_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(values, got, p, tol):
    """True when ``got`` is a value whose rank lies within tol*n (at least 1) of rank p(n-1)."""
    values = sorted(values)
    n = len(values)
    target = p * (n - 1)
    slack = max(1.0, tol * n)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values) - 1
    return got in values and lo - slack <= target <= hi + slack


def test_approx_thresholds_within_rank_tolerance(spark, mid_dir):
    approx = {r.link_id: r for r in training.approx_link_thresholds(spark, mid_dir).collect()}
    speeds = {}
    for r in training.link_speeds(spark, mid_dir).select("link_id", "speed").collect():
        speeds.setdefault(r.link_id, []).append(r.speed)
    assert set(approx) == set(speeds)
    for link, vals in speeds.items():
        a = approx[link]
        assert a.n_speeds == len(vals)
        assert _rank_ok(vals, a.median_speed, 0.5, 0.01)
        devs = [abs(v - a.median_speed) for v in vals]
        raw = min(devs, key=lambda d: abs(d - a.mad / 1.4826))
        assert raw == pytest.approx(a.mad / 1.4826, rel=1e-9, abs=1e-12)
        assert _rank_ok(devs, raw, 0.5, 0.01)
        assert a.lower_threshold == pytest.approx(a.median_speed - 3 * a.mad)
        assert a.upper_threshold == pytest.approx(a.median_speed + 3 * a.mad)


def test_approx_distinct_vehicles(spark, mid_dir):
    approx = {r.link_id: (r.n_pings, r.n_vehicles)
              for r in traffic.approx_distinct_vehicles_per_link(spark, mid_dir).collect()}
    from roadpulse.plans.common import valid_pings
    exact = {r.link_id: (r.n, r.v) for r in valid_pings(spark, mid_dir).groupBy("link_id").agg(
        F.count("*").alias("n"), F.count_distinct("vehicle_id").alias("v")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k][1] - v) / v for k, (_, v) in exact.items()]
    assert all(approx[k][0] == n for k, (n, _) in exact.items())
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_encoded_messages_parse_back(spark, mid_dir):
    decoded = {(r.kafka_partition, r.kafka_offset): r for r in traffic.decode_speed_messages(spark, mid_dir).collect()}
    encoded = traffic.encode_anomaly_messages(spark, mid_dir).collect()
    assert encoded
    for r in encoded:
        anomaly, speed = json.loads(r.value), json.loads(r.speed_value)
        d = decoded[(r.kafka_partition, r.kafka_offset)]
        assert set(anomaly) == {"edgeId", "timestamp", "measure_id"}
        assert set(speed) == {"edge_id", "avg_speed", "timestamp", "measure_id"}
        assert speed["edge_id"] == d.link_id and speed["avg_speed"] == d.speed
        assert anomaly["edgeId"] == (None if d.link_id is None else str(d.link_id))
        assert anomaly["measure_id"] == speed["measure_id"] == d.measure_id
        assert anomaly["timestamp"] == speed["timestamp"]


def test_encoded_messages_keep_nulls_and_texts(spark):
    """Made-up readings: a text that is no time, fields that are missing, a link id as text."""
    from roadpulse.operators import messages as msg
    bodies = ['{"edge_id": "31", "avg_speed": 2.5, "timestamp": "soon", "measure_id": "m"}', "{}"]
    records = spark.createDataFrame([("data_stream", b) for b in bodies], "topic string, record_value string")
    out = msg.encode_anomaly_messages(msg.encode_speed_messages(msg.decode_speeds(records), "speed_value")).collect()
    assert {(r.value, r.speed_value) for r in out} == {
        ('{"edgeId":"31","timestamp":"soon","measure_id":"m"}', '{"edge_id":31,"avg_speed":2.5,"timestamp":"soon","measure_id":"m"}'),
        ('{"edgeId":null,"timestamp":null,"measure_id":null}', '{"edge_id":null,"avg_speed":null,"timestamp":null,"measure_id":null}')}


def test_board_sites_match_a_plain_search(spark, mid_dir):
    """Every arrival against every closure and every other arrival of the vehicle, in plain Python."""
    import math
    from collections import defaultdict

    from roadpulse.plans.common import ping_points
    from roadpulse.sources.tables import read_table
    rows = lambda name: read_table(spark, mid_dir, name).collect()
    where, links = {n.node_id: (n.lat, n.lon) for n in rows("road_nodes")}, {r.link_id: r for r in rows("road_links")}
    shut = defaultdict(set)
    for c in rows("closures"):
        if c.type == "close_street":
            shut[c.from_node, c.to_node].add((c.start_tick, c.start_tick + c.duration))

    def metres(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in where[n]] for n in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(h))

    reports, warned = defaultdict(set), defaultdict(set)
    for p in ping_points(spark, mid_dir).collect():
        if p.link_id in links:
            reports[p.vehicle_id].add((p.tick, p.link_id))
    for vehicle, seen in reports.items():
        for t, link in seen:
            start = links[link].from_node
            for begin, end in shut.get((start, links[link].to_node), ()):
                if begin <= t < end:
                    for u, other in seen:
                        n = links[other].to_node
                        if begin <= u < t and n != start and n in where and start in where and metres(n, start) <= 1000:
                            warned[n].add((vehicle, link))
    want, done = [], set()
    for rank in range(1, 8):
        best = max(warned, key=lambda n: (len(warned[n] - done), -n), default=None)
        if best is None or not warned[best] - done:
            break
        new = len(warned[best] - done)
        done |= warned[best]
        want.append((rank, best, new, len(done)))
    assert want and [tuple(r) for r in alerts.plan_board_sites(spark, mid_dir).orderBy("rank").collect()] == want
