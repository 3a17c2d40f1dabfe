"""Reports over a folder of tables, column by column against plain restatements."""
from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from mobiscope.llm import contamination, exact, mixing, quality, sharding, simhash, toxicity
from tests.llm.test_text_operators import made_up

BLANK = r"[\x20\x09-\x0D]"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None, str | None]]:
    """Id, text and source: copies, texts without words, letters beyond ASCII and a source that is missing."""
    odd = [None, "", " \n\t", "ÀB c D", "Éa éA \x0b x y", "one", "One two", "İı ẞ Σς word word word word"]
    texts = odd + [made_up(20 + 7 * (i % 40), i) for i in range(300)]
    texts += [texts[20], f" {texts[20]}", texts[21].upper(), texts[21] + " end"]
    return [(i, t, (None, "b", "a", "é", "B")[i % 5]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("reports"))
    docs = spark.createDataFrame([(i, t, "en", s, 1) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    marks = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i, *_ in rows if i % 2]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(10, " ".join(rows[30][1].split()[:15])), (9, rows[30][1]), (2, "one"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def plain_fingerprint(text: str | None) -> str:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints(spark, folder, rows):
    found = {r.doc_id: r for r in simhash.document_components(spark, folder).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: plain_fingerprint(t) for i, t, _ in rows}
    assert [found[i].component_id for i in range(3)] == [0, 0, 0]


def test_digests_of_equal_texts(spark, folder, rows):
    found = exact.document_duplicates(spark, folder).collect()
    plain = {i: hashlib.sha256(re.sub(BLANK, "", t or "").encode()).hexdigest() for i, t, _ in rows}
    assert {r.doc_id: r.text_sha256 for r in found} == plain and len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} >= {0, 1, 20} and all(plain[r.keep_id] == r.text_sha256 for r in found)


def test_items_of_contaminated_documents(spark, folder, rows):
    found = {r.doc_id: r for r in contamination.document_contamination(spark, folder).collect()}
    digest = lambda ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert (found[30].n_items, found[30].items_sha256, found[30].n_hit, found[30].contaminated) == (2, digest(["10", "9"]), found[30].n_words, True)
    assert (found[5].n_items, found[5].items_sha256) == (1, digest(["2"]))
    assert (found[0].n_words, found[0].n_hit, found[0].n_items, found[0].items_sha256, found[0].contaminated) == (0, 0, 0, digest([]), False)
    assert {i for i, r in found.items() if r.n_hit} == {30} | {i for i, t, _ in rows if "one" in (t or "").lower().split()}


def test_shards_and_slots(spark, folder, rows):
    found = sharding.document_shards(spark, folder).collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in found} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows}
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found)


def test_targets_of_sources(spark, folder, rows):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    total = defaultdict(int)
    for i, _, source in rows:
        total[source] += size[i]
    weight = dict(zip(sorted(filter(None, total)) + [None], (5, 2, 1, 5, 2)))
    target, left = {}, 1.5 * sum(total.values())
    while set(total) - set(target):
        free = [s for s in total if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: 2.0 * total[s] for s in free if share[s] > 2 * total[s]}
        target |= over or share
        left -= sum(over.values())
    found = {r.doc_id: r for r in mixing.document_mix(spark, folder).collect()}
    taken = defaultdict(int)
    for i, _, source in rows:
        r = found[i]
        assert (r["size"], r.source_size, r.target) == (size[i], total[source], pytest.approx(target[source]))
        assert 0 <= r.taken <= 2 * size[i]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in total)
    assert {i: r.taken for i, r in found.items()} == {r.doc_id: r.taken for r in mixing.document_mix(spark, folder).collect()}


@pytest.mark.parametrize("report, threshold", [(quality.document_quality, 0.3), (toxicity.document_toxicity, 0.5)])
def test_scores_and_verdicts(spark, folder, rows, report, threshold):
    found = report(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in found) == [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i, *_ in rows]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) for r in found)
