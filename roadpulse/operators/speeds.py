"""From consecutive locations to per-link speeds.

A vehicle reports the link it has just travelled and the tick it left it. Two
consecutive reports in tick order give the time spent on the later report's
link, so ``speed = length(later link) / dt`` in metres per tick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sequence import range_chunk, with_previous, with_running_max_before

# Ticks per chunk when pairing by tick: a key is split into ranges of this many
# ticks so a very busy vehicle is spread over many tasks.
TICK_CHUNK = 600
# Delivery tags per chunk when pairing in delivery order.
TAG_CHUNK = 1 << 16


def consecutive_steps(points: DataFrame, order: Sequence[str] = ("tick", "link_id"),
                      tick_chunk: int = TICK_CHUNK) -> DataFrame:
    """Pair each vehicle's points in ``order`` and keep forward steps (dt > 0).

    Adds prev_tick and dt. A first or lone point, and a point tying the
    previous tick, give no row.
    """
    d = with_previous(points, ["vehicle_id"], list(order), range_chunk("tick", tick_chunk), ["tick"])
    return (d.withColumn("dt", F.col("tick") - F.col("prev_tick"))
            .filter(F.col("dt") > 0))


def arrival_steps(pings: DataFrame, late: str = "overwrite", tag_chunk: int = TAG_CHUNK) -> DataFrame:
    """Steps as a live consumer sees pings, in delivery order, with one tick of state per vehicle.

    ``late="overwrite"``: the state is the previous ping's tick, even when that
    ping was late. ``late="ignore"``: the state is the highest tick seen so far.
    A step is emitted when the ping's tick is above the state.
    """
    chunk = range_chunk("delivery_tag", tag_chunk)
    if late == "overwrite":
        d = with_previous(pings, ["vehicle_id"], ["delivery_tag"], chunk, ["tick"], prefix="state_")
    elif late == "ignore":
        d = with_running_max_before(pings, ["vehicle_id"], ["delivery_tag"], chunk, "tick", "state_tick")
    else:
        raise ValueError(f"late must be 'overwrite' or 'ignore', not {late!r}")
    return (d.withColumn("dt", F.col("tick") - F.col("state_tick"))
            .filter(F.col("dt") > 0).drop("state_tick"))


def link_speeds(steps: DataFrame, links: DataFrame) -> DataFrame:
    """Join steps to the later point's link and add length and speed.

    Steps on links missing from the network give no speed (they still paired).
    """
    dims = links.select("link_id", "length")
    return steps.join(dims, "link_id", "inner") \
                .withColumn("speed", F.try_divide(F.col("length"), F.col("dt").cast("double")))
