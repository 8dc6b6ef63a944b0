"""Readers and writers round-trip their formats."""

import os

from pyspark.sql import functions as F
from roadpulse.sources import files
from roadpulse.sources.tables import read_table


def test_model_csv_round_trip(spark, tmp_out):
    model = spark.createDataFrame([(31, 2.9652, 1.1044, 18.8956)],
                                  "link_id long, mad double, lower_threshold double, upper_threshold double")
    path = os.path.join(tmp_out, "model")
    files.write_model(model, path)
    files.write_model(model, path)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header == "mad,upper_threshold,lower_threshold,edgeId"
    assert files.read_model(spark, path).collect()[0].asDict() == model.collect()[0].asDict()


def test_closures_and_trips_csv(spark, small_dir, tmp_out):
    closures = read_table(spark, small_dir, "closures")
    path = os.path.join(tmp_out, "events")
    files.write_delimited(closures, path, files.CLOSURE_FILE_COLUMNS)
    back = files.read_closures(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, closures.collect()))


def test_od_trip_xml_round_trip(spark, small_dir, tmp_out):
    trips = read_table(spark, small_dir, "od_trips").filter(F.col("count").isNotNull())
    path = os.path.join(tmp_out, "trips")
    files.write_od_trips(trips, path)
    back = files.read_od_trips(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, trips.collect()))


def test_history_document(spark, tmp_out):
    # A made-up platform document with one vehicle.
    path = os.path.join(tmp_out, "history.json")
    with open(path, "w") as fh:
        fh.write('{"resources": [{"uuid": "v1", "capabilities": {"current_location": '
                 '[{"date": "2026-03-01", "nodeID": 31.0, "tick": "10"}]}}]}')
    df = files.read_location_history(spark, path)
    assert df.collect()[0].uuid == "v1"
