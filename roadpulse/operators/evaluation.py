"""Scenario comparison over simulated trip arrivals.

Arrivals come from repeated simulation rounds of several scenarios (baseline,
street closures, closures with message boards). ``trip_id`` is not a row key:
identical rows are real repeats and are never de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.shipping import ship_module
from roadpulse.session import cut_lineage

ship_module(__name__)

BLOCK_VALUES = 10_000       # distinct values that share a seed and a task
VALUES_AT_ONCE = 1_000

ARRIVAL_COLUMNS = ["hour", "minute", "last_tick", "type", "trip_id", "last_link", "duration", "distance"]
# Round files: <scenario>/rounds/round_<n>.csv; concatenated copies beside them are skipped.
ROUND_FILE = r"(?:^|/)([^/]+)/rounds/round_([0-9]+)\.csv$"


def label_arrivals(arrivals: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add scenario and round_no from the file path; rows from other files are dropped."""
    d = arrivals.filter(F.col(path_col).rlike(ROUND_FILE))
    return d.select(F.regexp_extract(path_col, ROUND_FILE, 1).alias("scenario"),
                    F.regexp_extract(path_col, ROUND_FILE, 2).cast("int").alias("round_no"),
                    *ARRIVAL_COLUMNS)


def union_scenarios(frames: dict[str, DataFrame]) -> DataFrame:
    """Label per-scenario arrival frames and concatenate them, keeping duplicates."""
    out = None
    for label, df in frames.items():
        d = df.withColumn("scenario", F.lit(label))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out


def with_first_tick(arrivals: DataFrame) -> DataFrame:
    """Add first_tick = last_tick - duration (the departure tick; not clamped)."""
    return arrivals.withColumn("first_tick", F.col("last_tick") - F.col("duration"))


def scenario_means(arrivals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arrivals.groupBy("scenario", *by).agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg("distance").alias("mean_distance"))


def affected_trip_ids(arrivals: DataFrame) -> DataFrame:
    """Trip ids with more than one distinct distance over all scenarios and rounds."""
    return (arrivals.groupBy("trip_id").agg(F.count_distinct("distance").alias("_n"))
            .filter(F.col("_n") > 1).select("trip_id"))


def affected_trips(arrivals: DataFrame) -> DataFrame:
    """All rows of trips that changed route somewhere."""
    return arrivals.join(affected_trip_ids(arrivals), "trip_id", "left_semi")


def affected_means(arrivals: DataFrame) -> DataFrame:
    aff = affected_trips(arrivals)
    return aff.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg("distance").alias("mean_distance"),
        F.count_distinct("trip_id").alias("n_trips"))


def compare_outcomes(arrivals: DataFrame) -> DataFrame:
    """Means per (scenario, subset) for subset "all" and "affected" (trips that changed route)."""
    all_rows = scenario_means(arrivals).withColumn("subset", F.lit("all"))
    aff = scenario_means(affected_trips(arrivals)).withColumn("subset", F.lit("affected"))
    return all_rows.unionByName(aff).select("scenario", "subset", "n_arrivals", "mean_duration", "mean_distance")


def distance_mix(arrivals: DataFrame) -> DataFrame:
    counts = arrivals.groupBy("scenario", "distance").agg(F.count(F.lit(1)).alias("n_arrivals"))
    total = F.sum("n_arrivals").over(Window.partitionBy("scenario"))
    return counts.withColumn("share", F.col("n_arrivals") / total)


def round_summary(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("scenario", "round_no").agg(
        F.count(F.lit(1)).alias("n_arrivals"), F.count_distinct("trip_id").alias("n_trips"),
        F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        F.avg("distance").alias("mean_distance"), F.max("last_tick").alias("max_last_tick"))


# Scenario folder names of the simulation results: street closures only, and closures with message boards.
CLOSURES_SCENARIO = "events_scenario"
BOARDS_SCENARIO = "pmvs_scenario"


def scenario_deltas(arrivals: DataFrame, before: str = CLOSURES_SCENARIO, after: str = BOARDS_SCENARIO
                    ) -> DataFrame:
    """Per trip present in both scenarios: row counts, mean durations and the after-minus-before deltas.

    One aggregate with conditional sums; no self-join.
    """
    is_b, is_a = F.col("scenario") == before, F.col("scenario") == after
    dur = F.col("duration").cast("double")
    d = arrivals.filter(is_b | is_a).groupBy("trip_id").agg(
        F.count(F.when(is_b, 1)).alias("n_events"), F.count(F.when(is_a, 1)).alias("n_boards"),
        F.avg(F.when(is_b, dur)).alias("mean_duration_events"),
        F.avg(F.when(is_a, dur)).alias("mean_duration_boards"),
        F.avg(F.when(is_b, F.col("distance"))).alias("_dist_events"),
        F.avg(F.when(is_a, F.col("distance"))).alias("_dist_boards"))
    d = d.filter((F.col("n_events") > 0) & (F.col("n_boards") > 0))
    return d.select("trip_id", "n_events", "n_boards", "mean_duration_events", "mean_duration_boards",
                    (F.col("mean_duration_boards") - F.col("mean_duration_events")).alias("delta_duration"),
                    (F.col("_dist_boards") - F.col("_dist_events")).alias("delta_distance"))


def _replicate_sums(n_boot: int, seed: int):
    """Poisson-bootstrap partial sums of a block of pooled values.

    Returns, per scenario, measure and replicate, the weighted sum and the
    weight total over the block; their sums over all blocks give each
    replicate's mean. Weights are drawn for many values at once, in an order
    that the values alone decide.
    """
    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ("scenario", "measure", "value")])
        value, count = block.column("value").to_numpy(), block.column("k").to_numpy()
        names = pc.binary_join_element_wise(block.column("scenario").fill_null(""), block.column("measure"), "\0").combine_chunks().dictionary_encode()
        group = names.indices.to_numpy()
        draw, sums = np.random.Generator(np.random.Philox(key=[key[0].as_py(), seed])), np.zeros((2, len(names.dictionary), n_boot))
        for first in range(0, len(value), VALUES_AT_ONCE):
            part = slice(first, first + VALUES_AT_ONCE)
            weights = draw.poisson(count[part, None], (len(value[part]), n_boot)).astype(np.float64)
            starts = np.flatnonzero(np.append(True, np.diff(group[part]) != 0))
            sums[0, group[part][starts]] += np.add.reduceat(weights * value[part, None], starts)
            sums[1, group[part][starts]] += np.add.reduceat(weights, starts)
        rows = np.unique(group, return_index=True)[1].repeat(n_boot)
        return pa.table({"scenario": block.column("scenario").take(pa.array(rows)), "measure": block.column("measure").take(pa.array(rows)),
                         "rep": pa.array(np.tile(np.arange(n_boot, dtype=np.int32), len(names.dictionary))),
                         "wsum": sums[0].ravel(), "wtotal": sums[1].ravel()})

    return run


def bootstrap_intervals(arrivals: DataFrame, measures: Sequence[str] = ("duration", "distance"),
                        n_boot: int = 1000, level: float = 0.95, seed: int = 17) -> DataFrame:
    """Percentile-bootstrap interval of each scenario's mean, per measure.

    Poisson bootstrap: every row gets an independent Poisson(1) weight per
    replicate. Rows with equal values are pooled first -- the sum of k
    Poisson(1) weights is Poisson(k) -- so the work grows with distinct values,
    not rows. Values are dealt to blocks by their hash; each block draws its
    weights from its own seed and keeps only the sums per replicate, which Spark
    adds up. Reruns draw the same weights, whatever the number of tasks.
    """
    vals = None
    for m in measures:
        v = arrivals.select("scenario", F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        vals = v if vals is None else vals.unionByName(v)
    vals = vals.filter(F.col("value").isNotNull())
    stats = vals.groupBy("scenario", "measure").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    counts = cut_lineage(vals.groupBy("scenario", "measure", "value").agg(F.count(F.lit(1)).cast("double").alias("k")))
    blocks = counts.count() // BLOCK_VALUES + 1
    work = counts.withColumn("block", F.pmod(F.xxhash64("scenario", "measure", "value"), F.lit(blocks)))
    partial = work.groupBy("block").applyInArrow(_replicate_sums(n_boot, seed),
                                                 "scenario string, measure string, rep int, wsum double, wtotal double")
    # Rounding drops the last digits, which depend on the order of the sums.
    rep_means = (partial.groupBy("scenario", "measure", "rep")
                 .agg(F.round(F.sum("wsum") / F.sum("wtotal"), 6).alias("rep_mean"))
                 .filter(F.col("rep_mean").isNotNull() & ~F.isnan("rep_mean")))
    alpha = (1 - level) / 2
    bounds = rep_means.groupBy("scenario", "measure").agg(
        F.percentile("rep_mean", F.array(F.lit(alpha), F.lit(1 - alpha))).alias("_q"))
    d = stats.join(bounds, ["scenario", "measure"], "left")
    return d.select("scenario", "measure", "n", "mean",
                    F.least(F.col("_q")[0], F.col("mean")).alias("lower"),
                    F.greatest(F.col("_q")[1], F.col("mean")).alias("upper"))
