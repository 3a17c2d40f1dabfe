"""Ranked lexical search: a tree of documents, searched by branch and bound.

Documents are reduced to the terms that some search item has, most frequent
term first.  Ordered that way, documents that begin alike share a path of a
prefix tree.  Every subtree knows how often each term occurs at most in one of
its documents and the least length norm among them, which bounds the score
that any of them can reach.  A depth-first search per item skips subtrees that
cannot enter its best list.  Trees are local to a task; only best lists move.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

#: Documents of one tree, and documents up to which a subtree is scored one by one.
TREE_ROWS = 4096
LEAF_ROWS = 32
#: Items are searched in blocks of about this many bytes of text, which bounds what tasks receive.
ITEM_BYTES = 1 << 17
#: Stands for a missing id, so that documents without one come last among equals.
_NO_ID = (1 << 63) - 1
_SPREAD = 64
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms of the text, repeats included) and, for its terms in ``vocabulary``, ``terms`` and ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = known.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                sizes.append(len(words))
                found.append({index[w]: n for w, n in Counter(words).items() if w in index})
            columns = [pa.array([list(x) for x in part], pa.list_(pa.int32())) for part in (found, map(dict.values, found))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *columns], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary"))
    return rows.mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<int>")


def saturation(counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What an occurrence count is worth under a length norm; grows with the count and falls with the norm."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


class DocumentTree:
    """Documents ordered by their terms, and the subtrees over them.

    Node ``i`` covers documents ``low[i]`` to ``high[i]``.  ``most[t, i]`` is the
    largest count of term ``t`` below it and ``norm[i]`` the least length norm.
    Small neighbouring branches share one leaf.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], size: int):
        keys = [v[0].astype(">u4").tobytes() for v in vectors]
        order = sorted(range(len(ids)), key=lambda i: (keys[i], ids[i]))
        self.ids, norms = ids[order], norms[order]
        self.starts = np.cumsum([0, *(len(vectors[i][0]) for i in order)])
        self.terms, counts = (np.concatenate([vectors[i][part] for i in order]).astype(np.int64) for part in (0, 1))
        self.worth = saturation(counts, np.repeat(norms, np.diff(self.starts)))
        shared = np.zeros(len(order), np.int64)
        for i in range(1, len(order)):
            a, b = vectors[order[i - 1]][0], vectors[order[i]][0]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            shared[i] = differ.argmax() if differ.any() else n
        self.low, self.high, self.children = [0], [len(order)], [()]
        self._branch(0, shared)
        self.norm = np.array([norms[a:b].min() for a, b in zip(self.low, self.high)])
        self.least_id = [int(self.ids[a:b].min()) for a, b in zip(self.low, self.high)]
        self.most = np.zeros((size, len(self.low)), np.int64)
        for i in reversed(range(len(self.low))):
            if self.children[i]:
                self.most[:, i] = self.most[:, self.children[i]].max(axis=1)
            else:
                part = slice(self.starts[self.low[i]], self.starts[self.high[i]])
                np.maximum.at(self.most[:, i], self.terms[part], counts[part])

    def _branch(self, top: int, shared: np.ndarray) -> None:
        """Divide node ``top`` and those below it where the terms that its documents share end."""
        waiting = [top]
        while waiting:
            node = waiting.pop()
            low, high = self.low[node], self.high[node]
            inner = shared[low + 1 : high]
            if high - low <= LEAF_ROWS or self.starts[low + 1] - self.starts[low] == inner.min() == inner.max():
                continue
            ends = [*(np.flatnonzero(inner == inner.min()) + low + 1), high]
            cuts = [low]
            for end, after in zip(ends, [*ends[1:], None]):
                if after is None or after - cuts[-1] > LEAF_ROWS:
                    cuts.append(int(end))
            if len(cuts) > 2:
                self.children[node] = tuple(range(len(self.low), len(self.low) + len(cuts) - 1))
                waiting.extend(self.children[node])
                self.low += cuts[:-1]
                self.high += cuts[1:]
                self.children += [()] * (len(cuts) - 1)

    def search(self, item: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Bring ``best``, a heap of (score, negative id), up to date with this tree's documents.

        ``item`` has the terms sought and ``weights`` the weight of every term, zero for others.
        """
        bounds = (weights[item] @ saturation(self.most[item], self.norm)).tolist()
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] == 0 or len(best) == top and (bounds[node], -self.least_id[node]) < best[0]:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.low[node], self.high[node]
            first, last = self.starts[low], self.starts[high]
            scores = np.add.reduceat(weights[self.terms[first:last]] * self.worth[first:last], self.starts[low:high] - first)
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= least):
                found = int(scores[i]), -int(self.ids[low + i])
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _best_of_block(docs: DataFrame, items: dict[int | None, set[bytes]], top: int) -> DataFrame:
    """The ``top`` documents of every task for each of ``items``: ``item_id``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*items.values())))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    known, total = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row.term] = row["count"]
    # Terms are renumbered from the most to the least frequent.
    place = np.empty(len(holders), np.int64)
    place[np.argsort(-holders, kind="stable")] = np.arange(len(holders))
    weights = np.zeros(len(holders), np.int64)
    weights[place] = [math.floor(1000 * math.log((2 * known + 2) / (2 * int(n) + 1))) for n in holders]
    sought = [(item_id, np.sort(place[[vocabulary[w] for w in words]])) for item_id, words in items.items() if words]
    shared = spark.sparkContext.broadcast((place, weights, sought))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weights, sought = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in sought]
        own = np.zeros_like(weights)
        for batch in batches:
            for start in range(0, len(batch), TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                ids, sizes = part.column(0).to_numpy(), part.column(1).to_numpy()
                vectors = []
                for words, counts in zip(part.column(2), part.column(3)):
                    ranks = place[words.values.to_numpy()]
                    order = np.argsort(ranks)
                    vectors.append((ranks[order], counts.values.to_numpy()[order]))
                tree = DocumentTree(ids, 10 + 90 * sizes * known // total, vectors, len(weights))
                for heap, (_, item) in zip(best, sought):
                    own[item] = weights[item]
                    tree.search(item, own, heap, top)
                    own[item] = 0
        rows = [(item_id, -i, score) for heap, (item_id, _) in zip(best, sought) for score, i in heap]
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(ranked, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A term's weight falls with the number of documents that hold it; a
    document's score adds, for each term of the item, that weight times a share
    that grows with the term's count and falls with the document's length.
    Equal scores rank by ``doc_id``, rows without one last.  Rows of ``items``
    with the same ``item_id`` form one item.  Null and empty texts match
    nothing, and items without a match have no rows.
    """
    spark = docs.sparkSession
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / ITEM_BYTES)
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"), F.pmod(F.xxhash64(F.col("item_id").cast("long")), F.lit(blocks)).alias("block"))
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        sought: dict[int | None, set[bytes]] = {}
        for row in items.where(F.col("block") == block).toLocalIterator():
            sought.setdefault(row.item_id, set()).update(terms(row.text))
        if any(sought.values()):
            best = best.union(stored(_best_of_block(docs, sought, top), "task-rankings"))
    # Lists of many tasks are thinned in slices first, so no item's lists meet in one task unreduced.
    order = F.col("score").desc(), F.col("doc_id")
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD))], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("item_id", "rank", F.nullif(F.col("doc_id"), F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
