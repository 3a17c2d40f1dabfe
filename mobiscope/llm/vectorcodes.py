"""Vector codes: product quantisation whose codebooks are fitted by Lloyd rounds over cover trees.

Vectors become whole numbers and are cut into parts; each part position has a
codebook, and a vector's code names the nearest entry for each part.  Every
task keeps its vectors in blocks with one cover tree per part position, built
once.  In a round a subtree whose distance to the nearest entry beats that to
any other by more than its diameter is assigned as a whole, with its sum read
off cumulative sums; only the others are opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Whole numbers per unit of a component, and the largest one; components beyond it count as that number.
SCALE = 1024
LIMIT = 1 << 26
#: Vectors of one block of trees.
BLOCK_ROWS = 1024
#: Radius of a child over that of its parent.
SHRINK = 0.6
#: Up to this size of number, squared distances are exact in floating point, which is faster.
_EXACT = 1 << 21


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry."""
    kind = np.float64 if max(np.abs(points).max(), np.abs(entries).max()) < _EXACT else np.int64
    a, b = points.astype(kind), entries.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


class CoverTree:
    """Points in tree order and the nodes over them, parents before children.

    Node ``i`` covers points ``low[i]`` to ``high[i]``; its first point is its
    centre and none is farther than ``radius[i]`` from it.  Children start at
    ``child[i]``, ``children[i]`` in number.  Centres of siblings are farther
    apart than the radius that their parent allows them, and one of them is the
    parent's own centre.
    """

    def __init__(self, order: np.ndarray, points: np.ndarray, nodes: np.ndarray, radius: np.ndarray):
        self.order, self.points, self.radius = order, points, radius
        self.low, self.high, self.child, self.children = nodes
        self.sums = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0, dtype=np.int64)])

    @classmethod
    def grow(cls, points: np.ndarray) -> CoverTree:
        order, centred = np.arange(len(points)), points.astype(np.float64)
        away = lambda rows, centre: np.sqrt(((centred[rows] - centred[centre]) ** 2).sum(axis=1))
        nodes, radius, at = [[0, len(points), 0, 0]], [away(order, 0).max()], 0
        while at < len(nodes):
            low, high = nodes[at][:2]
            if radius[at] > 0:
                rows, allowed = order[low:high], radius[at] * SHRINK
                nearest, owner, count = away(rows, rows[0]), np.zeros(high - low, np.int64), 1
                while nearest.max() > allowed:
                    distance = away(rows, rows[nearest.argmax()])
                    owner[distance < nearest] = count
                    nearest, count = np.minimum(nearest, distance), count + 1
                # Each child's points follow one another, its centre first.
                sort = np.lexsort((nearest, owner))
                order[low:high], nearest, owner = rows[sort], nearest[sort], owner[sort]
                cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1), high - low]
                nodes[at][2:] = len(nodes), len(cuts) - 1
                nodes += [[low + a, low + b, 0, 0] for a, b in zip(cuts, cuts[1:])]
                radius += [nearest[b - 1] for b in cuts[1:]]
            at += 1
        return cls(order, points[order], np.array(nodes).T, np.array(radius))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes whose points all have the same nearest entry, covering every point once, and that entry; ties go to the lower one."""
        open_nodes, settled, nearest = np.zeros(1, np.int64), [], []
        while len(open_nodes):
            squared = squared_distances(self.points[self.low[open_nodes]], entries)
            entry = squared.argmin(axis=1)
            whole = self.radius[open_nodes] == 0
            if len(entries) > 1:
                two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2].astype(np.float64))
                whole |= two[:, 1] - two[:, 0] > 2 * self.radius[open_nodes] + 1e-6 * (1 + two[:, 1])
            else:
                whole[:] = True
            settled.append(open_nodes[whole])
            nearest.append(entry[whole])
            rest = open_nodes[~whole]
            first = np.repeat(self.child[rest] - np.cumsum([0, *self.children[rest][:-1]])[: len(rest)], self.children[rest])
            open_nodes = first + np.arange(len(first))
        return np.concatenate(settled), np.concatenate(nearest)


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks: ``ids``, ``labels``, and for each part position the arrays of its cover tree."""
    tree = "struct<tree_order:binary,points:binary,nodes:binary,radius:binary>"

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = part.column(2).flatten().to_numpy().reshape(len(part), PARTS, -1)
                trees = [CoverTree.grow(values[:, p]) for p in range(PARTS)]
                packed = [
                    {
                        "tree_order": t.order.astype(np.int32).tobytes(),
                        "points": t.points.astype(np.int32).tobytes(),
                        "nodes": np.array([t.low, t.high, t.child, t.children], np.int32).tobytes(),
                        "radius": t.radius.tobytes(),
                    }
                    for t in trees
                ]
                ids, labels = (pa.array([part.column(i).to_pylist()], pa.list_(part.column(i).type)) for i in (0, 1))
                kind = pa.list_(pa.struct([(name, pa.binary()) for name in packed[0]]))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([packed], kind)], ["ids", "labels", "trees"])

    return vectors.mapInArrow(grown, f"ids array<long>, labels array<long>, trees array<{tree}>")


def _read(trees: list[dict[str, bytes]], size: int) -> list[CoverTree]:
    array = lambda raw, kind=np.int32: np.frombuffer(raw, kind).astype(np.int64 if kind == np.int32 else kind)
    return [
        CoverTree(array(t["tree_order"]), array(t["points"]).reshape(-1, size), array(t["nodes"]).reshape(4, -1), array(t["radius"], np.float64))
        for t in trees
    ]


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: every used entry moves to the mean of its parts, rounded down."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(entries.shape[:2], np.int64)
        for batch in batches:
            for row in batch.column(0):
                for p, tree in enumerate(_read(row.as_py(), entries.shape[2])):
                    nodes, nearest = tree.assign(entries[p])
                    np.add.at(sums[p], nearest, tree.sums[tree.high[nodes]] - tree.sums[tree.low[nodes]])
                    np.add.at(counts[p], nearest, tree.high[nodes] - tree.low[nodes])
        part, entry = counts.nonzero()
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    partial = blocks.select("trees").mapInArrow(summed, "part long, entry long, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(codebooks.shape[2])])
    moved = codebooks.copy()
    for part, entry, n, *sums in totals.collect():
        moved[part, entry] = np.array(sums) // n
    return moved


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) that start from the vectors with the smallest ids."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "values").limit(ENTRIES).select("values").collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.array([row[0] for row in first], np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)
    return codebooks


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and ``values``, the vector in whole numbers, of every usable row.

    Rows whose vector is null or has a null or non-finite component are
    dropped, and so are those whose length is not that of the longest one
    that ``PARTS`` divides.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    label = F.col("label").cast("long") if "label" in embeddings.columns else F.lit(None).cast("long")
    usable = embeddings.where(finite & (F.size(vector) > 0) & (F.size(vector) % PARTS == 0))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    usable = usable.where(F.size(vector) == longest)
    return usable.select(F.col("vec_id").cast("long"), label.alias("label"), F.transform(vector, scaled).alias("values"))


def vector_codes(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` of every usable vector, and the codebooks.

    ``error`` is the squared distance between a vector and its entries.  Fewer
    vectors than entries give shorter codebooks; no vectors give empty results.
    """
    spark = embeddings.sparkSession
    vectors = stored(whole_vectors(embeddings), "whole-vectors")
    blocks = stored(_blocks(vectors), "cover-trees")
    codebooks = fit_codebooks(vectors, blocks)
    shared = spark.sparkContext.broadcast(codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for p, tree in enumerate(_read(trees.as_py(), entries.shape[2])):
                    nodes, nearest = tree.assign(entries[p])
                    by_place = np.argsort(tree.low[nodes])
                    chosen = np.repeat(nearest[by_place], (tree.high - tree.low)[nodes[by_place]])
                    codes[tree.order, p] = chosen
                    error[tree.order] += ((tree.points - entries[p][chosen]) ** 2).sum(axis=1)
                columns = [ids.values, labels.values, pa.array([row.tobytes().hex() for row in codes]), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return stored(blocks.mapInArrow(coded, "vec_id long, label long, code string, error long"), "vector-codes"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    codes, codebooks = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
