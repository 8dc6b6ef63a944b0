"""Plan shape: no Python in batch hot paths, no all-pairs joins, exact sequence helpers."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.functions.sequence import exclusive_prefix_sum, with_previous, with_running_max_before
from roadpulse.plans import traffic, training


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_jvm(spark, small_dir):
    for q in (training.train_link_thresholds, traffic.batch_slow_readings, traffic.vehicle_travel_summary):
        plan = _plan(q(spark, small_dir))
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(traffic.high_traffic_links(spark, small_dir))
    assert "ReadSchema: struct<link_id:bigint,from_node:bigint,to_node:bigint>" in plan


def test_sequence_helpers_equal_plain_windows(spark):
    rnd = random.Random(11)
    data = [(rnd.choice("abc"), i, rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    w = Window.partitionBy("k").orderBy("o")
    plain = df.withColumn("prev_v", F.lag("v").over(w)).withColumn(
        "mx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    got = with_previous(df, ["k"], ["o"], F.floor(F.col("o") / 7), ["v"])
    got = with_running_max_before(got, ["k"], ["o"], F.floor(F.col("o") / 13), "v", "mx")
    cols = ["k", "o", "v", "prev_v", "mx"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))
    sums = exclusive_prefix_sum(df.select("o", "v"), "o", "v", "s", 37)
    expect = df.withColumn("s", F.coalesce(F.sum("v").over(Window.orderBy("o").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)))
    assert sorted(map(tuple, sums.select("o", "s").collect())) == sorted(map(tuple, expect.select("o", "s").collect()))


def test_messages_are_parsed_once(spark, small_dir):
    from roadpulse.operators import messages as msg
    from roadpulse.sources.tables import read_table
    pings, records = read_table(spark, small_dir, "ping_messages"), read_table(spark, small_dir, "topic_records")
    for df in (msg.valid_pings(pings), msg.ping_rejects(pings), msg.decode_speeds(records).filter("valid"), msg.valid_anomalies(records)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
