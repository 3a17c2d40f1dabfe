"""Ranked search, vector codes and language identification on made-up rows, against plain restatements."""
from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobiscope.llm import languages, ranking, vectorcodes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple[int | None, str | None]], items: list[tuple[int | None, str | None]], top: int) -> list[tuple]:
    bags = [(doc_id, split(text)) for doc_id, text in docs]
    known, total = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    found = []
    for item_id in {i for i, _ in items}:
        sought = {w for i, text in items if i == item_id for w in split(text)}
        weight = {w: math.floor(1000 * math.log((2 * known + 2) / (2 * sum(w in b for _, b in bags) + 1))) for w in sought}
        scores = []
        for doc_id, bag in bags:
            norm = 10 + 90 * len(bag) * known // total
            score = sum(weight[w] * (10**9 * bag.count(w) // (1000 * bag.count(w) + 8 * norm)) for w in sought)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=str_safe)[:top])]
    return sorted(found, key=str)


def str_safe(row: tuple) -> tuple:
    return row[0], row[1], row[2] or 0


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    pick = random.Random(5)
    # Word k is drawn about 1/k as often as the first, like words of a language.
    terms = [f"w{k}" for k in range(200)]
    weights = [1 / (k + 1) for k in range(200)]
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(pick.choices(terms, weights, k=pick.randint(1, 60)))) for i in range(600)]
    rows += [(600 + i, rows[3][1]) for i in range(120)]  # more equal texts than a list holds
    rows += [(None, rows[3][1]), (None, None), (800, None), (801, ""), (802, " -- "), (803, "Été w7,W7 x" * 3000), (5, "w150 w151")]
    return rows


def test_rankings_equal_brute_force(spark, corpus, monkeypatch):
    items = [(1, "W0 w5 w150"), (2, corpus[3][1]), (2, "w199"), (3, None), (4, "absent"), (None, "w7 été w7"), (5, ", ")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in corpus], "doc_id long, text string, score string, rank int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(corpus, items, 10)
    for block in (ranking.ITEM_BYTES, 40):
        monkeypatch.setattr(ranking, "ITEM_BYTES", block)
        assert sorted((tuple(r) for r in ranking.ranked_documents(docs, benchmark).collect()), key=str) == expected


def test_subtrees_are_skipped(monkeypatch):
    pick = np.random.default_rng(1)
    vectors = [(np.flatnonzero(pick.random(40) < 0.3 / (1 + np.arange(40) / 9)), None) for _ in range(900)]
    vectors = [(t, np.ones(len(t), np.int64)) for t, _ in vectors if len(t)]
    tree = ranking.DocumentTree(np.arange(len(vectors)), np.full(len(vectors), 100), vectors, 40)
    leaves = sorted((a, b) for a, b, below in zip(tree.low, tree.high, tree.children) if not below)
    assert leaves[0][0] == 0 and leaves[-1][1] == len(vectors) and all(a[1] == b[0] for a, b in zip(leaves, leaves[1:]))
    weights, opened = np.zeros(40, np.int64), []
    weights[[2, 38]] = 10, 900
    monkeypatch.setattr(ranking.np, "flatnonzero", lambda x, real=np.flatnonzero: opened.append(len(x)) or real(x))
    best: list[tuple[int, int]] = []
    tree.search(np.array([2, 38]), weights, best, 3)
    assert len(best) == 3 and sum(opened) < len(vectors) / 2


def plain_codes(rows: list[tuple[int, list[float] | None]]) -> tuple[dict[int, tuple[str, int]], str]:
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 4
    parts = np.array([v for _, v in kept]).reshape(len(kept), 4, size)
    books = parts[:256].transpose(1, 0, 2).copy()
    nearest = lambda: np.array([((parts[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(4)]).T
    for _ in range(4):
        chosen = nearest()
        for p in range(4):
            for entry in set(chosen[:, p]):
                own = parts[chosen[:, p] == entry, p]
                books[p, entry] = own.sum(axis=0) // len(own)
    chosen = nearest()
    error = [sum(int(((parts[i, p] - books[p, chosen[i, p]]) ** 2).sum()) for p in range(4)) for i in range(len(kept))]
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in row), e) for (i, _), row, e in zip(kept, chosen, error)}, digest


def test_vector_codes_equal_plain_lloyd(spark, scratch_dir):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(30, 12))
    rows: list[tuple] = [(int(i), [float(x) for x in np.float32(centres[i % 30] + pick.normal(0, 0.2, 12))], int(i % 3) or None) for i in range(2500)]
    rows += [(3000 + i, rows[7][1], 1) for i in range(40)] + [(4000, [4000.5, -3000.25] * 6, 2)]
    odd = [(5000, None, 1), (5001, [None] * 12, 1), (5002, [float("nan")] * 12, None), (5003, [float("inf")] * 12, 2), (5004, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    expected, digest = plain_codes([row[:2] for row in rows])
    found = vectorcodes.embedding_codes(spark, scratch_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and {r.codebooks_sha256 for r in found} == {digest}
    by_label = {label: sum(expected[i][1] for i, _, own in rows if own == label) for label in (None, 1, 2)}
    label_of = {i: label for i, _, label in rows}
    assert all(r.label_error == by_label[label_of[r.vec_id]] for r in found)


def test_cover_trees_assign_subtrees_whole():
    pick = np.random.default_rng(3)
    points = np.vstack([pick.integers(0, 20, (300, 3)) + centre for centre in ([0, 0, 0], [5000, 0, 0], [0, 5000, 9000])])
    tree = vectorcodes.CoverTree.grow(points)
    assert sorted(tree.order) == list(range(900))
    for low, high, radius in zip(tree.low, tree.high, tree.radius):
        assert np.sqrt(((tree.points[low:high] - tree.points[low]) ** 2).sum(axis=1)).max() <= radius + 1e-9
    nodes, nearest = tree.assign(points[[0, 300, 600]])
    assert len(nodes) < 10 and sorted((tree.high - tree.low)[nodes].tolist())[-1] > 200
    assert sum((tree.high - tree.low)[nodes]) == 900


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0, 4.0], "x"), (None, [1.0, 2.0, 3.0, 4.0], "y")], "vec_id long, embedding array<double>, code string")
    codes, _ = vectorcodes.vector_codes(few)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [(0, "00000000", 0), (2, "00000000", 0)]
    assert vectorcodes.vector_codes(few.limit(0))[0].count() == 0


# Invented syllables stand for four languages; the last has letters of its own.
SYLLABLES = {"aa": "ba ke lo mi tu", "bb": "sch ung ein rro", "cc": "ba ke zz xo qu", "dd": "бо да ки лу"}


def invented(lang: str, words: int, seed: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=pick.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark, scratch_dir):
    rows: list[tuple] = [(i, invented(lang := sorted(SYLLABLES)[i % 4], 5 + i % 40, i), lang) for i in range(800)]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 -- 7!", "bb"), (903, invented("bb", 3, 1).upper(), None), (904, "ωψφ ωψφ ωψφ ωψφ", None)]
    rows += [(905, invented("cc", 400_000, 2), None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in languages.document_languages(spark, scratch_dir).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    held = [(found[i].lang_pred, lang) for i, _, lang in rows[:800] if found[i].held_out]
    assert len(held) > 150 and sum(a == b for a, b in held) >= 0.98 * len(held)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903].lang_pred == "bb" and found[905].lang_pred == "cc" and not found[904].reliable


def test_character_models_are_distributions(spark):
    sample = spark.createDataFrame([("aa", "abab abba baab", False), ("bb", "bcb bbc ccb", False)], "lang string, text string, spare boolean")
    models = languages.fit(sample.withColumn("doc_id", F.lit(1)))
    table = languages.letter_table()
    for context in ("ab", "ba", "zz", "c"):
        # Chances of every next character, one of them never seen, sum to one.
        before = languages.letters(context, table)[:-1]
        total = 0
        for char in "abc z":
            low = np.append(before, np.uint32(ord(char)))
            total = total + np.exp2(-models.bits(low) * len(low) + models.bits(before) * len(before))
        assert total == pytest.approx([1, 1])


def test_no_texts_and_no_known_language(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert languages.fit(languages.training_texts(docs)) is None
    assert [tuple(r)[:3] for r in languages.identify(docs, None).collect()] == [(1, "und", 0.0)]
    nothing = docs.limit(0)
    assert languages.identify(nothing, languages.fit(languages.training_texts(nothing))).count() == 0
    assert ranking.ranked_documents(nothing, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert ranking.ranked_documents(nothing, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
