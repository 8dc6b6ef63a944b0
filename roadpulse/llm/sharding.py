"""Shards of documents that are alike in language, source and size.

Every chosen column is cut into cells of near equal row counts. A Hilbert curve
visits all cells of the grid that the columns span, each next to the one before.
Documents are sorted by their place on this curve, and the sorted run is cut into
shards of near equal size. A shard then covers a narrow range of every column, so
queries that filter on any of them skip most files by the files' own statistics.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadpulse.plans.common import materialize

BITS = 5                # a column has up to 2 ** BITS cells
GRAINS = 1 << 10        # documents of one place on the curve can be parted this often
FILE_BYTES = 128 << 20
ROW_BYTES = 16          # what a document counts besides its text
TEXT_CHARS = 64         # text columns are compared by so many characters


def hilbert_position(cell: tuple[int, ...], bits: int) -> int:
    """Place on the Hilbert curve of a grid cell, given by one number of ``bits`` bits per dimension.

    Skilling's method: undo the turns and flips of each level, from the coarsest on, then read the bits as a Gray code.
    """
    x = list(cell)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for k in range(len(x)):
            if x[k] & high:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[k]) & low
                x[0] ^= swap
                x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    position = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            position = position << 1 | (value ^ flip) >> level & 1
    return position


def _longs(values: list[int]) -> Column:
    """A constant array; written as one text, so that long arrays stay one expression."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _last_not_above(starts: list[int], value: Column) -> Column:
    """Index of the last of the sorted ``starts`` that isn't above ``value``, by a search in two steps."""
    step = isqrt(len(starts)) + 1
    block = F.greatest(F.size(F.filter(_longs(starts[::step]), lambda s: s <= value)) - 1, F.lit(0))
    near = F.slice(_longs(starts), block * step + 1, F.lit(step))
    return F.greatest(block * step + F.size(F.filter(near, lambda s: s <= value)) - 1, F.lit(0))


def running_total(rows: DataFrame, order: str, amount: str) -> DataFrame:
    """Adds ``before``, the sum of ``amount`` over all rows earlier in ``order``, and ``total``, over all rows.

    Rows are dealt to tasks by ranges of ``order``, whose values must be distinct; only one sum per range meets in one task.
    """
    dealt = materialize(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    sums = dealt.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"),
                       F.sum("_sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(sums, "_range").withColumn(
        "before", F.col("_earlier") + F.col("_inside")).drop("_range", "_earlier", "_inside")


def _part(parts: int) -> Column:
    """Which of ``parts`` equal shares of the total the middle of a row of ``running_total`` lies in."""
    return F.expr(f"least({parts - 1}, (2 * before + amount) * {parts} div (2 * total))").cast("long")


def _cell(values: DataFrame, name: str, column: Column) -> Column:
    """Cell number of ``column``: cells hold near equal numbers of rows, equal values share one, nulls have the first."""
    counts = values.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("amount"))
    cells = running_total(counts, "value", "amount").groupBy(_part(1 << BITS).alias("cell")).agg(F.min("value").alias("least"))
    bounds = sorted(r.least for r in cells.select("least").collect())   # one for each cell at most
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= column)) - 1, F.lit(0))


def write_shards(documents: DataFrame, folder: str, shards: int, columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Write whole documents to ``shards`` shards below ``folder``, and return them as read from there.

    Adds ``shard`` (from 0) and ``slot``, the place within the shard without
    gaps; columns of ``documents`` with these names are left out. Besides
    ``columns`` (up to three, of any type that can be sorted) the size of the
    text counts as a dimension. Shards are near equal in the bytes of their
    texts plus 16 a row, and small tables may leave some empty. Null texts count
    as empty, null values come first, repeated rows are kept. Each shard is
    written in files of about 128 MB by several tasks, whatever share of the
    rows one source has. The driver holds two numbers for each file.
    """
    if not 1 <= len(columns) <= 3:
        raise ValueError("between one and three columns can be used")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    text_columns = {f.name for f in documents.schema if f.dataType.typeName() == "string"}
    values = [F.substring(F.col(c), 1, TEXT_CHARS) if c in text_columns else F.col(c) for c in columns] + [size]
    grain = F.pmod(F.xxhash64("doc_id"), F.lit(GRAINS))
    measured = materialize(documents.select(*(v.alias(f"v{k}") for k, v in enumerate(values)), grain.alias("grain")))

    cells = [_cell(measured, f"v{k}", F.col(f"v{k}")) for k in range(len(values))]
    grid = range(1 << BITS * len(cells))
    places = [hilbert_position(tuple(n >> BITS * k & (1 << BITS) - 1 for k in range(len(cells))), BITS) for n in grid]
    number = sum((F.shiftleft(c.cast("int"), BITS * k) for k, c in enumerate(cells)), F.lit(0))
    place = F.get(_longs(places), number) * GRAINS + F.col("grain")

    grains = measured.withColumn("place", place).groupBy("place").agg(
        F.sum(f"v{len(columns)}").alias("amount"), F.count("*").alias("n"))
    placed = materialize(running_total(grains, "place", "amount"))
    total = (placed.select("total").first() or [0])[0]
    files = max(1, -(-total // (shards * FILE_BYTES)))
    starts = placed.groupBy(_part(shards * files).alias("file")).agg(
        F.min("place").alias("start"), F.sum("n").alias("n")).orderBy("file").collect()
    slots, used = [], {}
    for f in starts:
        slots.append(used.get(f.file // files, 0))
        used[f.file // files] = slots[-1] + f.n

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("shard", "slot")]
    schema = documents.select(*kept).schema
    whole = documents.select(F.struct(*kept).alias("document"), F.col("doc_id").alias("id"), grain.alias("grain"),
                             *(v.alias(f"v{k}") for k, v in enumerate(values))).withColumn("place", place)
    whole = whole.withColumn("file", _last_not_above([f.start for f in starts] or [0], F.col("place")))
    whole = whole.withColumn("shard", F.floor(F.get(_longs([f.file for f in starts] or [0]), F.col("file")) / files).cast("int"))
    order = Window.partitionBy("shard", "file").orderBy("place", "id")
    slot = F.row_number().over(order) - 1 + F.get(_longs(slots or [0]), F.col("file"))
    whole.select("document.*", "shard", slot.alias("slot")).write.partitionBy("shard").parquet(folder)
    return documents.sparkSession.read.schema(schema.add("slot", "long").add("shard", "integer")).parquet(folder)

