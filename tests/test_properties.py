"""Property checks with generated inputs (all rows are made up by the generators)."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.functions.sequence import with_previous, with_running_max_before

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 300)), min_size=1, max_size=120)


@SLOW
@given(data=rows, width=st.integers(1, 50), partitions=st.integers(1, 5))
def test_pairing_ignores_chunking_and_partitioning(spark, data, width, partitions):
    df = spark.createDataFrame([(k, i, t) for i, (k, t) in enumerate(data)], "k string, o long, t long") \
              .repartition(partitions)
    w = Window.partitionBy("k").orderBy("o")
    plain = df.select("k", "o", F.lag("t").over(w).alias("prev_t"),
                      F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"))
    got = with_previous(df, ["k"], ["o"], F.floor(F.col("o") / width), ["t"])
    got = with_running_max_before(got, ["k"], ["o"], F.floor(F.col("o") / (width + 3)), "t", "mx")
    assert sorted(map(tuple, got.select("k", "o", "prev_t", "mx").collect())) == \
        sorted(map(tuple, plain.collect()))


points = st.lists(st.tuples(st.floats(-60, 60), st.floats(-180, 180)), min_size=1, max_size=40)


@SLOW
@given(probes=points, boards=points, radius=st.sampled_from([500.0, 1000.0, 50000.0]))
def test_radius_join_equals_cross_join(spark, probes, boards, radius):
    from roadpulse.functions.geo import haversine_m
    from roadpulse.operators.alerts import within_radius
    # Cluster the points so that some pairs fall within the radius.
    p = spark.createDataFrame([(i, la / 600, lo / 600) for i, (la, lo) in enumerate(probes)],
                              "pid int, lat double, lon double")
    b = spark.createDataFrame([(f"u{i}", f"b{i}", la / 600, lo / 600) for i, (la, lo) in enumerate(boards)],
                              "board_uuid string, board_id string, board_lat double, board_lon double")
    got = sorted(map(tuple, within_radius(p, b, radius).select("pid", "board_uuid").collect()))
    brute = p.crossJoin(b).filter(
        haversine_m(F.col("lat"), F.col("lon"), F.col("board_lat"), F.col("board_lon")) <= radius)
    assert got == sorted(map(tuple, brute.select("pid", "board_uuid").collect()))


def test_quantiles_of_any_column(spark):
    """Against numpy: few and many distinct values, huge and tiny ones, one row, only nulls; in many ranges."""
    import numpy as np

    from roadpulse.functions.stats import exact_quantiles
    r = np.random.default_rng(1)
    columns = {"spread": r.normal(size=3000) * 10.0 ** r.integers(-9, 300, 3000), "few": r.integers(0, 4, 2000).astype(float),
               "one": np.array([7.5]), "two": np.array([1.0, 2.0]), "none": np.array([])}
    rows = [(c, float(v)) for c, values in columns.items() for v in values] + [("none", None), ("few", None)]
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = exact_quantiles(spark.createDataFrame(rows, "c string, v double"), "c", "v", probs).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {(r.c, r.p): r.value for r in got} == {
        (c, p): pytest.approx(np.quantile(values, p)) for c, values in columns.items() if len(values) for p in probs}
