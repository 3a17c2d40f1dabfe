"""The whole corpus pipeline over small made-up tables."""
from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_text_operators import made_up


def test_every_stage_takes_effect(spark, scratch_dir):
    # Made-up shouting stands for texts of low quality.
    bad = lambda seed: " !! ".join(made_up(60, seed).upper().split())
    rows = [(i, bad(i) if i % 5 == 0 else made_up(60 + i % 7, i), "en", f"s{i % 3}", 1) for i in range(700)]
    items = [(1, made_up(40, 9000)), (2, None)]
    copy, passage = made_up(80, 9001), f"{made_up(10, 9002)} {items[0][1]} {made_up(10, 9003)}"
    odd = [(800, copy, "en", "s1", 1), (801, copy + " ", "en", "s1", 1), (802, copy, None, None, None), (803, passage, "en", "s2", 1), (804, bad(9004), "en", "s2", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    marks = [(i, int(i % 5 > 0), 0) for i in range(700)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).select("*", F.length("text").alias("size")).collect()
    assert set(docs.columns) < set(found[0].asDict())
    ids = {r.doc_id for r in found}
    assert len({800, 801, 802} & ids) == 1 and not {803, 804} & ids
    good = {i for i, *_ in rows if i % 5}
    assert ids <= good | {800} and len(ids) > 0.9 * len(good)
    shards = [sum(r.size + 1 for r in found if r.shard == s) for s in range(corpus_pipeline.SHARDS)]
    assert min(shards) > 0.9 * max(shards)
