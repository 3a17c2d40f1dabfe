"""Operators on made-up texts, compared with plain restatements of what they promise."""
from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from mobiscope.llm import contamination, exact, labels, lengths, licenses, mixing, passages, quality, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string"


def made_up(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with nulls, blanks, copies, near copies, a very long text and a shared passage."""
    rows: list[str | None] = [None, "", " \n\t", "One", "one two", "É CC BY é"]
    base = [made_up(120, s) for s in range(12)]
    shared = made_up(60, 99)
    rows += base + [base[0], base[0].replace(" ", "\n "), base[1] + " end", made_up(30_000, 50)]
    rows += [f"{made_up(40, 60)} {shared} {made_up(20, 61)}", f"{shared} {made_up(90, 62)}", "Released under the MIT License. " + made_up(30, 63)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"src{i % 3}" if i % 7 else None, None, 5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_keep_the_longest_text_and_split_shared_digests(spark, docs, texts, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/docs")
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    keep = {p: min((-len(t or ""), i) for i, t in enumerate(texts) if plain[i] == p)[1] for p in plain}
    # A digest of one value makes every text collide; full comparison must still tell them apart.
    for name, digest in (("sha", exact.text_digest), ("weak", lambda text: F.lit("same"))):
        found = exact.exact_duplicates(spark, f"{scratch_dir}/docs", f"{scratch_dir}/{name}", digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {i: (keep[p], plain.count(p), keep[p] == i) for i, p in enumerate(plain)}


def test_files_dated_long_before_known_ones_join_their_groups(spark, scratch_dir):
    folder, root, known = Path(f"{scratch_dir}/growing"), f"{scratch_dir}/state", set()
    for start, age_days in ((0, 0), (2, 400)):
        rows = spark.createDataFrame([(start, "seen twice"), (start + 1, f"only in {start}")], "doc_id long, text string")
        rows.coalesce(1).write.mode("append").parquet(str(folder))
        for file in set(folder.glob("*.parquet")) - known:
            os.utime(file, (time.time() - age_days * 86400,) * 2)
            known.add(file)
        found = exact.exact_duplicates(spark, str(folder), root).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {0: (0, 2), 1: (1, 1), 2: (0, 2), 3: (3, 1)}


def test_fingerprints_two_bits_apart_share_a_key():
    pick = np.random.default_rng(3)
    prints = pick.integers(-(1 << 63), 1 << 63, 300)
    tables = simhash._golay()
    assert sorted(set(tables[2])) == [1, 6]
    for _ in range(40):
        other = prints ^ (np.int64(1) << pick.integers(0, 64, 300)) ^ (np.int64(1) << pick.integers(0, 64, 300))
        met = np.zeros(300, bool)
        for i, (shift, width) in enumerate(simhash.SEGMENTS):
            then, size = simhash.SEGMENTS[(i + 1) % 3]
            intact = ((prints ^ other) >> shift) & ((1 << width) - 1) == 0
            a, b = (simhash.codewords((p >> then) & ((1 << size) - 1), tables) for p in (prints, other))
            used = [np.where(np.arange(6) < c[1][:, None], c[0], -1 - k) for k, c in enumerate((a, b))]
            met |= intact & (used[0][:, :, None] == used[1][:, None, :]).any(axis=(1, 2))
        assert met.all()


def test_near_duplicate_components_equal_brute_force(docs, texts):
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, root[i]) for i, p in enumerate(prints)}
    assert simhash.one_of_each_group(docs).count() == len(set(root))


def test_rows_are_told_apart_by_text_not_by_id(spark):
    a, b, c, d = (made_up(80, s) for s in range(200, 204))
    rows = [(1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (3, d), (3, d), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text or "") for r in simhash.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (3, d), (None, "")], key=str)

    # Made-up shouting stands for texts of low quality.
    bad = lambda seed: " !! ".join(made_up(60, seed).upper().split())
    known = [(i, bad(i) if i % 3 == 0 else made_up(60, i), int(i % 3 > 0)) for i in range(600)]
    new = [(None, bad(700)), (None, made_up(60, 701)), (900, bad(702)), (900, made_up(60, 703))]
    docs = spark.createDataFrame([k[:2] for k in known] + new, "doc_id long, text string")
    labels = spark.createDataFrame([(k[0], k[2]) for k in known], "doc_id long, quality int")
    kept = {r.text for r in quality.accepted(docs, labels).where("doc_id is null or doc_id = 900").collect()}
    assert kept == {new[1][1], new[3][1]}


def test_contamination_equals_brute_force(spark, docs, texts):
    long_item = " ".join((texts[6] or "").split()[10:40])
    items = [(1, long_item.upper()), (2, "two"), (3, None), (4, "--"), (5, made_up(20, 77))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            span = min(13, len(own))
            for a in range(len(own) - span + 1) if own else ():
                for b in range(len(words) - span + 1):
                    if words[b : b + span] == own[a : a + span]:
                        hit.update(range(b, b + span))
                        ids.add(str(item))
        expected[i] = (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))
    found = contamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    kept = {r.doc_id for r in contamination.without_benchmark(docs, benchmark).collect()}
    assert kept == {i for i, e in expected.items() if not e[3]}


def test_license_phrases_and_notices(spark):
    rows = [(1, "CC-BY, or cc by? MIT license"), (2, None), (3, "license mit"), (4, "Permission is granted, free of charge, to any person obtaining a copy of this software")]
    rows += [(4, "x Redistribution and use in source and binary forms, with or without modification, are permitted")]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found if r.doc_id < 4) == [
        (1, 7, 3, 0, 5, "cc-by,mit", "cc-by,mit"), (2, 0, 0, None, None, "", ""), (3, 2, 0, None, None, "", ""),
    ]
    assert sorted(r.labels for r in found if r.doc_id == 4) == ["bsd", "mit"]


def test_a_repeated_word_pair_is_no_notice(spark):
    rows = [(1, "the terms " * 8), (2, "subject to the the terms of the mozilla public license")]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == {1: ("", 0.0), 2: ("mpl", 1.0)}


def test_notices_are_verified_in_order_and_close_together(spark):
    notice = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    tokens = notice.split()
    pairs = " filler ".join(f"{a} {b} {c}" for a, b, c in zip(tokens, tokens[1:], tokens[2:]))
    changed = notice.replace("source", "any").replace("following", "usual")
    backwards = " ".join(" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 3, -1, -3))
    rows = [(1, notice.upper()), (2, pairs), (3, changed), (4, backwards), (5, f"{made_up(50, 3)} {notice} {notice} {made_up(50, 4)}"), (6, " ".join(tokens[:9]))]
    found = {r.doc_id: (r.labels, r.score) for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i][0] for i in range(1, 7)] == ["bsd", "", "bsd", "", "bsd", ""]
    assert found[1][1] == found[5][1] == 1 and 0.8 <= found[3][1] < 1


def test_language_thresholds(spark):
    langs = {"many": 30, "few": 3, "none": 0}
    rows = [(i + 1000 * n, lang, int(i < toxic), (0.3 if lang == "many" else 0.9) if i < toxic else 0.1) for n, (lang, toxic) in enumerate(langs.items()) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, toxic int, score double").where(~labels.held_out(F.col("doc_id")))
    found = toxicity.language_thresholds(table.select("doc_id", "score"), table.select("doc_id", "lang"), table.select("doc_id", "toxic")).collect()
    assert {r.lang: r.threshold for r in found} == {"many": 0.3, "few": 0.5, "none": 0.5}


def test_water_filling_and_repeats(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 300)], "source string, size long")
    target = {r.source: r.target for r in mixing.water_fill(mixing.weighted_sources(sizes)).collect()}
    # 3465 words: the first and the nameless source are full at 20 and 600; the others share 2845 two to one.
    assert target == pytest.approx({"a": 20, "b": 2845 * 2 / 3, "c": 2845 / 3, None: 600})
    docs = spark.createDataFrame([(i, "w " * (i % 9 + 1), f"s{i % 2}", 1, 2) for i in range(2000)], "doc_id long, text string, source string, size int, target int")
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    total = sum(i % 9 + 1 for i in range(2000))
    own = sum(i % 9 + 1 for i in range(0, 2000, 2))
    goal = min(2 * own, 1.5 * total * 5 / 7)
    assert words["s0"] == pytest.approx(goal, abs=9) and words["s1"] == pytest.approx(1.5 * total - goal, abs=9)


def test_large_documents_are_sampled_like_others(spark):
    # One document has a tenth of its source's words; the source takes half an epoch more than one.
    sizes = [100] + [9] * 100
    docs = spark.createDataFrame([(i, "a", i, n) for i, n in enumerate(sizes)], "doc_id long, source string, text_hash long, n long")
    taken, seeds = 0, range(8)
    for seed in seeds:
        rows = {r.doc_id: r.repeats for r in mixing.epochs_taken(docs, F.col("n"), seed).collect()}
        taken += rows[0] - 1
        assert abs(sum(sizes[i] * n for i, n in rows.items()) - 1500) <= 5 and set(rows.values()) == {1, 2}
    assert 0 < taken < len(seeds)


def test_a_few_large_documents_come_as_near_as_they_can(spark):
    docs = spark.createDataFrame([(i, "a", i, 20) for i in range(5)] + [(9, None, 9, 0)], "doc_id long, source string, text_hash long, n long")
    rows = mixing.epochs_taken(docs, F.col("n")).collect()
    # The target is 150 words: seven or eight documents of twenty.
    assert sum(r.size * r.repeats for r in rows) in (140, 160) and {r.target for r in rows if r.source} == {150.0}


def test_sources_without_ids_meet_their_targets(spark):
    docs = spark.createDataFrame([(None, f"t{i} " * (i // 3 % 9 + 1), f"s{i % 3}") for i in range(2700)], "doc_id long, text string, source string")
    found = mixing.mixed(docs).groupBy("source").agg(F.sum(F.size(F.split("text", " ")) - 1).alias("n")).collect()
    # Each source has 4500 words; the first is full at twice that, and the others share the remaining 11250 two to one.
    assert {r.source: r.n for r in found} == pytest.approx({"s0": 9000, "s1": 7500, "s2": 3750}, abs=9)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [made_up(5 + s % 60, s % 900) for s in range(1500)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    total = sum(len(t) + 1 for t in texts)
    rows = sharding.sharded(docs, total / 6).collect()
    size = [sum(len(r.text) + 1 for r in rows if r.shard == s) for s in range(6)]
    assert len(rows) == 1500 and min(size) > 0.93 * total / 6 and max(size) < 1.07 * total / 6
    assert len({(r.text, r.shard) for r in rows}) == len(set(texts))
    one = spark.createDataFrame([(i, "same text") for i in range(1000)], "doc_id long, text string")
    assert sharding.sharded(one, 2500).groupBy("shard").count().agg(F.min("count"), F.max("count"), F.count("*")).first()[2] == 4


def test_large_groups_of_equal_texts_stay_in_one_shard(spark):
    groups = {"half a shard": 0.5, "most of one": 0.9, "a tenth": 0.1, "more than two": 2.3}
    rows, target = [], 20_000
    for text, share in groups.items():
        rows += [text.ljust(99)] * round(share * target / 100)
    rows += [made_up(20, s)[:99].ljust(99) for s in range(8 * 200 - len(rows))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    found = sharding.sharded(docs, target).groupBy("text", "shard").count().collect()
    shards = [sum(r["count"] for r in found if r.shard == s) for s in range(8)]
    assert sum(shards) == len(rows) and max(shards) <= 206 and min(shards) >= 194
    assert {t: len([r for r in found if r.text.strip() == t]) for t in list(groups)[:3]} == dict.fromkeys(list(groups)[:3], 1)


def test_passages_equal_a_count_of_all_runs_of_words(spark):
    pick, shared = random.Random(8), made_up(80, 70).split()
    texts = []
    for i in range(100):
        # Many texts share the core of a passage, and some a little more on either side, down to one word too few.
        begin, end = pick.randint(0, 16), pick.randint(64, 80)
        texts.append(" ".join([*made_up(pick.randint(0, 9), 100 + i).split(), *shared[begin:end], *made_up(pick.randint(0, 9), 300 + i).split()]))
    long = made_up(400, 71).split()
    for i in range(30):
        copy = list(long)
        for _ in range(i % 7):
            copy[pick.randrange(400)] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(long[:49]), " ".join(long[350:]).upper(), "la " * 130, made_up(60, 72), made_up(200, 73) + " " + " ".join(long[:50]), None]
    runs = [[tuple(w[i : i + 50]) for i in range(len(w) - 49)] for w in [(t or "").lower().split() for t in texts]]
    known = Counter(run for own in runs for run in own)
    expected = set()
    for doc, own in enumerate(runs):
        marked = sorted({i + k for i, run in enumerate(own) if known[run] > 1 for k in range(50)})
        begins = [w for w in marked if w - 1 not in set(marked)]
        expected |= {(doc, b, sum(b <= w < e for w in marked)) for b, e in zip(begins, [*begins[1:], 10**9])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == expected and len(found) == len(expected) > 100


def test_repeated_passages_cover_shared_words(docs, texts):
    found = passages.repeated_passages(docs).collect()
    ids = {i for i, t in enumerate(texts) if (t or "").split()}
    assert {r.doc_id for r in found} < ids and all(r.n_words >= passages.PASSAGE for r in found)
    first = next(i for i, t in enumerate(texts) if t and t.startswith(made_up(40, 60)))
    spans = {r.doc_id: (r.first_word, r.n_words, r.other_id) for r in found if r.doc_id in (first, first + 1)}
    assert spans[first][2] == first + 1 and spans[first][0] in (39, 40) and 60 <= spans[first][1] <= 62


def test_long_blanks_count_as_the_tokenizer_counts_them():
    ranks = {bytes([b]): b for b in range(256)} | {b"  ": 256, b"    ": 257, b" a": 258, b"\n ": 259}
    plain, blanks = (tiktoken.Encoding("x", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (lengths.PATTERN, r"\s+"))
    pick = random.Random(8)
    for _ in range(500):
        text = "".join(pick.choice(["a", "1", "!", " ", "  ", "    ", "\n", "\x1c", "\u3000"]) for _ in range(pick.randint(0, 20)))
        assert lengths.token_count(text, plain, blanks, long_run=2) == len(plain.encode_ordinary(text))
    assert lengths.token_count("a" + " " * 2_000_001 + "a", plain, blanks) == 1 + 500_000 + 1


def test_length_report_answers_any_limit(spark):
    counts = [0, 3, 3, 7, 10]
    rows = lengths.length_histogram(spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "doc_id long, tokens long")).collect()
    for r in rows:
        limit = r.context_limit
        assert r.documents == counts.count(limit) and r.total_tokens == sum(counts)
        assert r.truncated_tokens == sum(min(limit, n) for n in counts)
        assert r.share_at_most == pytest.approx(sum(n <= limit for n in counts) / len(counts))


def test_limits_that_no_document_has_are_answered(spark):
    counts, limits = [0, 3, 3, 7, 10], [1, 3, 5, 9, 2048]
    report = lengths.length_histogram(spark.createDataFrame([(i, n) for i, n in enumerate(counts)], "doc_id long, tokens long"))
    found = {r.context_limit: (r.documents, r.documents_at_least, r.share_at_most, r.truncated_tokens) for r in lengths.at_limits(report, limits).collect()}
    assert sorted(found) == limits
    for n, row in found.items():
        assert row == pytest.approx((counts.count(n), sum(c >= n for c in counts), sum(c <= n for c in counts) / 5, sum(min(c, n) for c in counts)))
    assert [r.share_at_most for r in lengths.at_limits(report.limit(0), [8]).collect()] == [None]


def test_classifiers_tell_held_out_texts_apart(spark):
    pick = random.Random(4)
    rows, marks = [], []
    for i in range(900):
        bad, toxic = pick.random() < 0.3, pick.random() < 0.3
        text = made_up(60, i) + (" grumbleword" if toxic else "")  # an invented word stands for abuse
        rows.append((i, " !! ".join(text.upper().split()) if bad else text, "en"))
        marks.append((i, int(not bad), int(toxic)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    for scores, column in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        held = scores(docs, known).join(known, "doc_id").where(labels.held_out(F.col("doc_id"))).collect()
        right = sum((r.score >= 0.5) == bool(r[column]) for r in held)
        assert len(held) > 100 and right >= 0.95 * len(held)
        assert {r.score for r in scores(docs.limit(5), known.limit(0)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, nothing, scratch_dir):
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    nothing.write.parquet(f"{scratch_dir}/none")
    results = [
        quality.quality_scores(nothing, known), toxicity.toxicity_scores(nothing, known), simhash.near_duplicates(nothing), licenses.license_scan(nothing),
        contamination.contamination(nothing, benchmark), mixing.mixed(nothing), sharding.sharded(nothing, 10.0), passages.repeated_passages(nothing),
        exact.exact_duplicates(spark, f"{scratch_dir}/none", f"{scratch_dir}/root"),
    ]
    assert [r.count() for r in results] == [0] * len(results)
