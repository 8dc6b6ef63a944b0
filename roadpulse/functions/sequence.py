"""Exact "previous row" lookups that survive a key holding a large share of rows.

``lag(...).over(Window.partitionBy(key))`` puts all rows of a key in one task.
A vehicle that holds a tenth of all pings would then be processed, sorted and
buffered by a single task. Here every key is cut into chunks by a column that
never decreases along the ordering (a tick or delivery-tag range). The window
runs per (key, chunk); the first row of a chunk takes its predecessor from the
last row of the nearest earlier chunk, found with a small per-(key, chunk)
aggregate. The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row of the key.

    ``order`` must give a total order within a key, and ``chunk`` must be
    non-decreasing along it. The first row of a key gets nulls. One window
    pass per (key, chunk) yields both the in-chunk predecessor and each
    chunk's last row; the chunk ends (one row per chunk) are paired across
    chunks and joined back.
    """
    d = df.withColumn(_CHUNK, chunk)
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    carried = F.struct(*_cols(carry))
    d = (d.withColumn("_prev_in", F.lag(carried).over(within))
          .withColumn("_is_last", F.lead(F.lit(1)).over(within).isNull()))
    ends = d.filter("_is_last").select(*keys, _CHUNK, carried.alias("_last"))
    across = Window.partitionBy(*keys).orderBy(_CHUNK)
    prior = ends.select(*keys, _CHUNK, F.lag("_last").over(across).alias("_prev_chunk"))

    d = d.join(prior, [*keys, _CHUNK], "inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_chunk"))
    d = d.select("*", *[prev.getField(c).alias(prefix + c) for c in carry])
    return d.drop("_prev_in", "_prev_chunk", "_is_last", _CHUNK)


def with_running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                            value: str, alias: str) -> DataFrame:
    """Add ``alias``: the maximum of ``value`` over the earlier rows of the key (null for the first)."""
    d = df.withColumn(_CHUNK, chunk)
    within = (Window.partitionBy(*keys, _CHUNK).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_max_in", F.max(value).over(within))
    chunk_max = d.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_chunk_max"))
    across = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(*keys, _CHUNK, F.max("_chunk_max").over(across).alias("_max_prior"))
    d = d.join(prior, [*keys, _CHUNK], "inner")
    d = d.withColumn(alias, F.greatest(F.col("_max_in"), F.col("_max_prior")))
    return d.drop("_max_in", "_max_prior", _CHUNK)


def range_chunk(col: str, width: int) -> Column:
    """Chunk id of a non-negative integer ordering column, ``width`` values per chunk."""
    return F.floor(F.col(col) / F.lit(width))


def exclusive_prefix_sum(df: DataFrame, order: str, value: str, alias: str, bucket_width: int) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over all rows with a smaller ``order`` (0 for the first).

    Rows are bucketed by ``order`` ranges; a running sum runs inside each
    bucket and the per-bucket totals (few rows) are summed across buckets, so
    no task holds the whole table. ``order`` must be unique.
    """
    d = df.withColumn(_CHUNK, F.floor(F.col(order) / F.lit(bucket_width)))
    within = Window.partitionBy(_CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = d.groupBy(_CHUNK).agg(F.sum(value).alias("_total"))
    across = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(_CHUNK, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_prior"))
    d = d.join(prior, _CHUNK, "inner")
    return d.withColumn(alias, F.col("_in") + F.col("_prior")).drop("_in", "_prior", _CHUNK)
