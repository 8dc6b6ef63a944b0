"""Exact order statistics that scale with distinct values, not rows.

Speeds on a link are its length divided by whole tick steps, so a link has few
distinct speeds even when it has millions of readings. Counting rows per
(group, value) first -- a map-side combinable aggregate -- and then taking a
frequency-weighted exact percentile keeps every task small for busy links,
with the same result as a median over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import cut_lineage

# Scale that makes the median absolute deviation a consistent estimator of the
# standard deviation under a normal distribution.
MAD_SCALE = 1.4826


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))


def median_and_mad(df: DataFrame, keys: Sequence[str], value: str, scale: float = MAD_SCALE) -> DataFrame:
    """Per group: n, exact median (even counts average the middle two), scaled MAD and mean.

    The median reaches each (group, value) count through a window over the
    group, and the MAD aggregate then runs on the same partitioning, so the
    counts are produced once and shuffled once.
    """
    counts = value_counts(df.filter(F.col(value).isNotNull()), keys, value)
    group = Window.partitionBy(*keys)
    counts = counts.withColumn("_median", F.percentile(F.col(value), F.lit(0.5), F.col("_w")).over(group))
    spread = counts.groupBy(*keys).agg(
        F.sum("_w").alias("n"),
        F.first("_median").alias("median"),
        (F.sum(F.col(value) * F.col("_w")) / F.sum("_w")).alias("mean"),
        F.percentile(F.abs(F.col(value) - F.col("_median")), F.lit(0.5), F.col("_w")).alias("_mad_raw"))
    return spread.withColumn("mad", F.lit(scale) * F.col("_mad_raw")).drop("_mad_raw")


def approx_median_and_mad(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000,
                          scale: float = MAD_SCALE) -> DataFrame:
    """Per group: exact n, approximate median and scaled MAD from quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with a group's size; the rank error is at most ``n / accuracy``.
    """
    vals = df.filter(F.col(value).isNotNull())
    centre = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("median"))
    spread = (vals.join(centre, list(keys))
              .groupBy(*keys)
              .agg(F.first("n").alias("n"), F.first("median").alias("median"),
                   F.percentile_approx(F.abs(F.col(value) - F.col("median")), 0.5, accuracy).alias("_mad_raw")))
    return spread.withColumn("mad", F.lit(scale) * F.col("_mad_raw")).drop("_mad_raw")


def exact_quantiles(values: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles (linear interpolation at rank p(n-1)) per ``key``: key, p, value.

    Rows are counted per distinct value, and the counts are dealt to tasks by
    ranges of (key, value). Sums per range tell which range holds a rank, so no
    task sees more of a column than one range, whatever type or spread it has.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_w"))
    dealt = cut_lineage(counts.repartitionByRange(key, value).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(key, "_range").agg(F.sum("_w").alias("_sum")).select(
        key, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_sum").over(Window.partitionBy(key)).alias("_n"))
    inside = Window.partitionBy("_range", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_inside", F.sum("_w").over(inside)).join(sums, [key, "_range"]).withColumn("_end", F.col("_earlier") + F.col("_inside"))
    wanted = F.array(*(F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("h")) for p in probs))
    holds = lambda rank: (F.col("_end") - F.col("_w") <= rank) & (rank < F.col("_end"))
    near = placed.select(key, value, "_w", "_end", F.explode(F.filter(wanted, lambda t: holds(F.floor(t["h"])) | holds(F.ceil(t["h"])))).alias("t"))
    low, high = F.floor("t.h"), F.ceil("t.h")
    found = near.groupBy(key, "t.p", "t.h").agg(F.max(F.when(holds(low), F.col(value))).alias("_low"), F.max(F.when(holds(high), F.col(value))).alias("_high"))
    return found.select(key, "p", (F.col("_low") + (F.col("h") - F.floor("h")) * (F.col("_high") - F.col("_low"))).alias("value"))


def describe(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per column: count, mean, sample std, min, exact quartiles, max for numeric
    columns; count, distinct count, most frequent value (ties to the smallest) and its
    frequency for text columns. Nulls are ignored."""
    parts = []
    if numeric:
        long = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in numeric))))
        stats = long.groupBy("column").agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                           F.min("v").alias("min"), F.max("v").alias("max"))
        names = {0.25: "q25", 0.5: "q50", 0.75: "q75"}
        quartiles = exact_quantiles(long, "column", "v", list(names)).groupBy("column").agg(
            *(F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in names.items()))
        # A table without rows still has a row for each column.
        every = df.sparkSession.createDataFrame([(c,) for c in numeric], "column string")
        parts.append(every.join(stats, "column", "left").join(quartiles, "column", "left").select(
            "column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max",
            F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq")))
    for c in text:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("cnt"))
        best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(c).alias("val")))
        summary = counts.agg(F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("n_unique"), best.alias("best"))
        parts.append(summary.select(
            F.lit(c).alias("column"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            *[F.lit(None).cast("double").alias(x) for x in ("mean", "std", "min", "q25", "q50", "q75", "max")],
            F.col("n_unique").cast("bigint").alias("n_unique"), F.col("best.val").alias("top"),
            (-F.col("best.neg")).cast("bigint").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integer_percentiles(df: DataFrame, key: str, value: str, probs: Sequence[float], width: int = 1000
                        ) -> DataFrame:
    """Exact percentiles (linear interpolation at rank p(n-1)) of an integer column per ``key``.

    Memory stays bounded however large a group is: rows are counted per
    (key, value // width) bucket; running sums over each key's buckets locate
    the bucket holding every needed rank; only those buckets are ranked value
    by value, and a bucket holds at most ``width`` distinct integers.
    Returns key, p (the probability), value.
    """
    v = (df.select(key, F.col(value).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
         .withColumn("_b", F.floor(F.col("_v") / F.lit(width))))
    buckets = v.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (buckets.withColumn("_end", F.sum("_c").over(upto))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
               .withColumn("_start", F.col("_end") - F.col("_c")))
    # Each bucket row lists the (p, role, rank) targets; keep those whose rank falls in the bucket.
    targets = []
    for p in probs:
        h = F.lit(float(p)) * (F.col("_n") - 1)
        for role, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            targets.append(F.struct(F.lit(float(p)).alias("p"), h.alias("h"), F.floor(h).cast("bigint").alias("lo"),
                                    F.lit(role).alias("role"), rank.cast("bigint").alias("rank")))
    located = (buckets.select(key, "_b", "_start", "_end", F.inline(F.array(*targets)))
               .filter((F.col("_start") <= F.col("rank")) & (F.col("rank") < F.col("_end")))
               .select(key, "_b", "p", "h", "lo", "role", (F.col("rank") - F.col("_start")).alias("_offset")))
    in_bucket = (v.join(located.select(key, "_b").distinct(), [key, "_b"], "left_semi")
                 .groupBy(key, "_b", "_v").agg(F.count(F.lit(1)).alias("_k")))
    within = Window.partitionBy(key, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = in_bucket.withColumn("_vend", F.sum("_k").over(within)) \
                         .withColumn("_vstart", F.col("_vend") - F.col("_k"))
    picked = located.join(in_bucket, [key, "_b"]).filter(
        (F.col("_vstart") <= F.col("_offset")) & (F.col("_offset") < F.col("_vend")))
    out = picked.groupBy(key, "p").agg(
        F.first("h").alias("h"), F.first("lo").alias("lo"),
        F.max(F.when(F.col("role") == "lo", F.col("_v"))).cast("double").alias("_x_lo"),
        F.max(F.when(F.col("role") == "hi", F.col("_v"))).cast("double").alias("_x_hi"))
    return out.select(key, "p", (F.col("_x_lo") + (F.col("h") - F.col("lo")) * (F.col("_x_hi") - F.col("_x_lo")))
                      .alias("value"))
