"""Shards of near equal size by a k-d tree over document metadata.

Starting from one cell, every cell is cut at the weighted median along its
widest dimension until each holds one shard's bytes.  Equal texts stay
together: those that take up much of a shard are given their places first, and
the tree fills the room they leave.  Only a text whose rows fit in no shard is
divided, by id.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

_BITS = 12
_TOP = (1 << _BITS) - 1
#: A cut may miss its weight by this share of the cell.
TOLERANCE = 0.002
#: Equal texts that take up more than this share of a shard are placed before the tree grows.
LARGE_TEXT = 0.02


def text_metadata(text: Column) -> dict[str, Column]:
    """Dimensions read from a text: its size, the share of bytes beyond one a character, and its line breaks."""
    size, breaks = F.octet_length(text), F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return {"size": F.log2(size + 1), "script": (size - F.length(text)) / (size + 1), "lines": F.log2(breaks + 1)}


@dataclass
class Tree:
    """A k-d tree: the range of each dimension, the cuts of each level (cell, dimension, last key of its lower side) and the shard of each leaf.

    ``placed`` has the shard of every text, by its hash, that was placed before.
    """

    ranges: dict[str, tuple[float, float]]
    levels: list[list[tuple[int, str, int]]]
    shards: dict[int, int]
    placed: dict[int, int] = field(default_factory=dict)


def _positions(points: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale every dimension to whole numbers from 0 to ``_TOP``, and start in cell 0; null stands at 0."""
    scale = lambda n, low, high: F.coalesce(F.floor((F.col(n) - low) / (high - low) * _TOP), F.lit(0)) if high > low else F.lit(0).cast("long")
    return points.withColumns({n: scale(n, *ends) for n, ends in ranges.items()} | {"cell": F.lit(0).cast("long")})


def _key(names: list[str]) -> Column:
    """Where a point stands along ``dimension``: its position, then the hashes in ``tie``."""
    along = F.coalesce(*[F.when(F.col("dimension") == n, F.col(n)) for n in names])
    return F.shiftleft(along, 4 * _BITS).bitwiseOR(F.col("tie"))


def _descend(points: DataFrame, cuts: list[tuple[int, str, int]], names: list[str]) -> DataFrame:
    """Move the points of every cell that is cut into one of its two halves."""
    table = F.broadcast(points.sparkSession.createDataFrame(cuts, "cell long, dimension string, last long"))
    child = F.col("cell") * 2 + 1 + (_key(names) > F.col("last")).cast("long")
    return points.join(table, "cell", "left").withColumn("cell", F.coalesce(child, F.col("cell"))).drop("dimension", "last")


def _cut(points: DataFrame, cells: dict[int, tuple[int, float, float]], names: list[str], whole: float) -> list[tuple[int, str, int]]:
    """Where to cut each of ``cells`` (shards it will hold, weight, weight of its lower side): cell, dimension, last key of the lower side.

    The key is the position along the dimension, then a hash of the text, then
    one of the row; a text of less than ``whole`` weight is not divided.  It is found ``_BITS`` bits at a time from sums over that
    many bits, so no cell is sorted or gathered.
    """
    spark = points.sparkSession
    spread = points.groupBy("cell").agg(*[(F.max(n) - F.min(n)).alias(n) for n in names])
    widest = {row.cell: max(names, key=lambda n: row[n]) for row in spread.collect()}
    open_cells = {c: (widest[c], 0, cells[c][2]) for c in cells if c in widest}
    done: list[tuple[int, str, int]] = []
    for shift in range(4 * _BITS, -1, -_BITS):
        if not open_cells:
            break
        rows = [(c, n, prefix, float(goal), cells[c][1] * TOLERANCE) for c, (n, prefix, goal) in open_cells.items()]
        wanted = F.broadcast(spark.createDataFrame(rows, "cell long, dimension string, prefix long, goal double, slack double"))
        inside = points.join(wanted, "cell").withColumn("key", _key(names)).where(F.shiftright("key", shift + _BITS) == F.col("prefix"))
        sums = inside.groupBy("cell", "goal", "slack", F.shiftright("key", shift).alias("bin")).agg(F.sum("weight").alias("weight"))
        upto = F.sum("weight").over(Window.partitionBy("cell").orderBy("bin"))
        sums = sums.withColumn("upto", upto).where("upto - weight <= goal and (upto >= goal or goal - upto <= slack)")
        nearest = F.min_by(F.struct("bin", "upto", "weight", "goal", "slack"), F.abs(F.col("upto") - F.col("goal")))
        crossing = F.min_by(F.struct("bin", "upto", "weight"), F.when(F.col("upto") >= F.col("goal"), F.col("bin")))
        for row in sums.groupBy("cell").agg(nearest.alias("near"), crossing.alias("over")).collect():
            name, goal = open_cells[row.cell][0], open_cells[row.cell][2]
            whole_text = shift == 2 * _BITS and row.over is not None and row.over.weight < whole
            if abs(row.near.upto - goal) <= row.near.slack or shift == 0 or row.over is None or whole_text:
                low = row.over is not None and goal - (row.over.upto - row.over.weight) < abs(row.near.upto - goal)
                last = row.over.bin - 1 if low else row.near.bin
                done.append((row.cell, name, ((last + 1) << shift) - 1))
                del open_cells[row.cell]
            else:
                open_cells[row.cell] = (name, row.over.bin, goal - (row.over.upto - row.over.weight))
    return done


def _whole_texts(points: DataFrame, shards: int, goal: float) -> tuple[dict[int, int], list[float]]:
    """The shard of every large group of equal texts that finds room, by hash of the text, and the room left in each shard.

    The largest group comes first and goes where most room is.  There are at
    most ``1 / LARGE_TEXT`` such groups for each shard.
    """
    groups = points.groupBy("text_hash").agg(F.sum("weight").alias("weight")).where(F.col("weight").between(goal * LARGE_TEXT, goal))
    room, placed = [(-goal, shard) for shard in range(shards)], {}
    for row in groups.orderBy(F.col("weight").desc(), "text_hash").collect():
        most, shard = room[0]
        if row.weight <= -most * (1 + TOLERANCE):
            placed[row.text_hash] = shard
            heapq.heapreplace(room, (most + row.weight, shard))
    return placed, [max(0.0, -left) for left, _ in sorted(room, key=lambda r: r[1])]


def grow_tree(points: DataFrame, dimensions: list[str], target: float) -> Tree:
    """Cut ``points`` until every cell has about ``target`` weight.

    ``points`` has ``weight``, the numeric ``dimensions``, ``text_hash`` and
    ``tie`` (48 bits: a hash of the text, then one of the row).  The driver holds
    the tree, which has one cut per shard, and the large groups placed before.
    """
    ends = points.agg(F.sum("weight"), *[f(n) for n in dimensions for f in (F.min, F.max)]).first()
    total, known = float(ends[0] or 0), [float(x or 0) for x in ends[1:]]
    count = max(1, ceil(total / target - 1e-9))
    tree = Tree(dict(zip(dimensions, zip(known[::2], known[1::2]))), [], {0: 0})
    tree.placed, room = _whole_texts(points, count, total / count) if count > 1 else ({}, [total])
    points = _positions(_without_placed(points, tree).select("weight", "tie", *dimensions), tree.ranges)

    def cell(start: int, shards: int, weight: float) -> tuple[int, float, float]:
        here = sum(room[start : start + shards])
        return shards, weight, weight * sum(room[start : start + shards // 2]) / here if here else 0.0

    rest = float(points.agg(F.sum("weight")).first()[0] or 0) if tree.placed else total
    cells = {0: cell(0, count, rest)}
    while splitting := {c: v for c, v in cells.items() if v[0] > 1 and v[1]}:
        points = stored(points, "points")
        tree.levels.append(_cut(points, splitting, dimensions, LARGE_TEXT * total / count))
        points = _descend(points, tree.levels[-1], dimensions)
        weights = {row.cell: float(row.weight) for row in points.groupBy("cell").agg(F.sum("weight").alias("weight")).collect()}
        for c, _, _ in tree.levels[-1]:
            shards, start = cells.pop(c)[0], tree.shards.pop(c)
            lower = shards // 2
            for half, size, begin in ((2 * c + 1, lower, start), (2 * c + 2, shards - lower, start + lower)):
                cells[half], tree.shards[half] = cell(begin, size, weights.get(half, 0.0)), begin
    return tree


def _placed_table(spark: SparkSession, tree: Tree) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(tree.placed.items()), "text_hash long, placed int"))


def _without_placed(points: DataFrame, tree: Tree) -> DataFrame:
    return points.join(_placed_table(points.sparkSession, tree), "text_hash", "left_anti") if tree.placed else points


def place(points: DataFrame, tree: Tree) -> DataFrame:
    """``points`` with ``shard``, the leaf of ``tree`` they fall in; nothing is shuffled."""
    names = list(tree.ranges)
    points = _positions(points, tree.ranges)
    for cuts in tree.levels:
        points = _descend(points, cuts, names)
    leaves = points.sparkSession.createDataFrame(list(tree.shards.items()), "cell long, shard int")
    points = points.join(F.broadcast(leaves), "cell")
    if tree.placed:
        points = points.join(_placed_table(points.sparkSession, tree), "text_hash", "left")
        points = points.withColumn("shard", F.coalesce("placed", "shard")).drop("placed")
    return points.drop("cell", "tie", "text_hash", *names)


def _sized(docs: DataFrame, rows: Column) -> tuple[DataFrame, list[str]]:
    """Points of ``docs`` for the tree; ``rows`` is what becomes of each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    dimensions = text_metadata(text)
    text_hash = F.xxhash64(text)
    tie = F.shiftleft(F.shiftrightunsigned(text_hash, 40), 24).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 40))
    size = (F.octet_length(text) + 1).cast("long")
    return docs.select(rows.alias("row"), size.alias("weight"), text_hash.alias("text_hash"), tie.alias("tie"), *[c.alias(n) for n, c in dimensions.items()]), list(dimensions)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place within it of every document; shards have near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    points, dimensions = _sized(docs, F.struct(F.col("doc_id"), crc.alias("text_crc32")))
    points = stored(points, "document-sizes")
    total = points.agg(F.sum("weight")).first()[0] or 1
    placed = stored(place(points, grow_tree(points, dimensions, total / shards)).select("row.*", F.col("weight").alias("size"), "shard"), "shards")
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def with_slots(placed: DataFrame, rows_per_part: int = 20_000) -> DataFrame:
    """``placed`` with ``slot``: every shard's rows numbered from 0 without gaps.

    Rows are numbered within parts of a shard, each starting where the parts
    before it end, so no shard is ordered in one task.
    """
    parts = 16 + placed.count() // rows_per_part
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "slot-starts")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("nth", within).join(starts, ["shard", "part"])
    return numbered.withColumn("slot", F.col("start") + F.col("nth") - 1).drop("part", "start", "nth")


def sharded(docs: DataFrame, target_bytes: float) -> DataFrame:
    """``docs`` with ``shard``: cells of about ``target_bytes`` bytes of text each.

    An input column named ``shard`` is replaced; other columns are unchanged.
    """
    columns = [c for c in docs.columns if c != "shard"]
    points, dimensions = _sized(docs, F.struct(*[docs[c] for c in columns]))
    sizes = stored(points.select("weight", "text_hash", "tie", *dimensions), "text-sizes")
    return place(points, grow_tree(sizes, dimensions, target_bytes)).select("row.*", "shard")
