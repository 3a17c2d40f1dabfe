"""License statements in texts, by diagonal voting of short word runs against templates.

Every run of neighbouring words is hashed and joined to the places where
templates have it.  Hits of one statement lie on one diagonal (place in the
text minus place in the template), or on a few neighbouring ones where words
were added or left out.  A phrase needs every hit on its diagonal.  For a clause
of a notice, neighbouring diagonals are merged and then verified: its words must
stand in the text in order, within a stretch hardly longer than the clause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.notices import NOTICES, PHRASES
from mobiscope.llm.text import ascii_lower, run_hash, word_hashes, words

#: Words of the runs that are looked up for phrases and for notices.
PHRASE_RUN, NOTICE_RUN = 2, 3
#: Words on each side of a run that are compared too, so a changed word does not hide those next to it.
SIDE = 2
#: Share of a clause's words that must stand in a text.
COVERAGE = 0.8
#: How much longer than its clause a stretch of text may be, as a share of the clause.
STRETCH = 0.25
#: Diagonals that are merged; half as many words may be added or left out in a clause.
MERGED = 16


def _run_text(tokens: Column, start: Column, length: int) -> Column:
    return F.concat_ws(" ", *[ascii_lower(F.get(tokens, start + k)) for k in range(length)])


def _near(hashes: Column, start: Column, length: int) -> Column:
    """The word hashes of a run and of the ``SIDE`` words on each side, null beyond the ends."""
    return F.array(*[F.when(start + k >= 0, F.get(hashes, start + k)) for k in range(-SIDE, length + SIDE)])


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word run of each phrase and each clause: its ``place``, the ``run`` hash and its words."""
    clauses = [(clause, label, False) for label, notice in NOTICES.items() for clause in notice.strip().splitlines()]
    rows = [(phrase, label, True) for phrase, label in PHRASES.items()] + clauses
    table = spark.createDataFrame(rows, "text string, label string, phrase boolean").withColumn("template", F.monotonically_increasing_id())
    table = table.withColumn("tokens", words(F.col("text"))).withColumn("size", F.size("tokens"))
    parts = []
    for phrase, length in ((True, PHRASE_RUN), (False, NOTICE_RUN)):
        placed = table.where(F.col("phrase") == phrase).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("size") - length)))
        hashes, place = word_hashes(F.col("tokens")), F.col("place")
        looked_up = run_hash(hashes, place, length).alias("run"), _run_text(F.col("tokens"), place, length).alias("run_text")
        parts.append(placed.select("template", "label", "phrase", "size", "place", *looked_up, _near(hashes, place, length).alias("own_words")))
    return parts[0].union(parts[1])


def _hits(tokens: Column, hashes: Column, known: list[int], length: int) -> Column:
    """Every run of ``length`` words whose hash some template has: its place, hash and words, and the words around it."""
    places = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length)).otherwise(F.array().cast("array<int>"))
    found = F.filter(places, lambda i: run_hash(hashes, i, length).isin(known))
    return F.transform(found, lambda i: F.struct(i.alias("at"), run_hash(hashes, i, length).alias("run"), _run_text(tokens, i, length).alias("run_text"), _near(hashes, i, length).alias("near")))


def _covered_words(hits: Column, size: Column) -> Column:
    """Most words of a clause of ``size`` words that stand in order in one stretch of the text.

    ``hits`` has every run found, in order of the text: its places in text and
    template, and which words of the template stand there and next to it.
    """
    start = F.struct(F.lit(-1).alias("last"), F.array().cast("array<int>").alias("words"))

    def counted(seen: Column, hit: Column) -> Column:
        # Only runs further on in the clause add words.
        more = F.struct(hit["place"].alias("last"), F.array_union(seen["words"], hit["words"]).alias("words"))
        return F.when(hit["place"] > seen["last"], more).otherwise(seen)

    def from_hit(first: Column) -> Column:
        last = first["at"] + F.ceil(size * (1 + STRETCH)) - NOTICE_RUN + 1
        return F.size(F.aggregate(F.filter(hits, lambda hit: hit["at"].between(first["at"], last)), start, counted)["words"])

    return F.array_max(F.transform(hits, from_hit))


def license_scan(docs: DataFrame) -> DataFrame:
    """License statements of every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (smallest and largest of these places,
    words counted from 0; null without one), ``base_labels`` and ``labels``
    (sorted, joined by commas; the latter with those of ``NOTICES``) and
    ``score`` (the best share of a template found, 0 without any).  Null and
    empty texts have no words; repeated rows are scanned one by one.
    """
    templates = _templates(docs.sparkSession)
    known = {phrase: [row.run for row in templates.where(F.col("phrase") == phrase).select("run").distinct().collect()] for phrase in (True, False)}
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("tokens"))
    rows = rows.withColumn("hashes", word_hashes(F.col("tokens")))
    found = [_hits(F.col("tokens"), F.col("hashes"), known[phrase], length) for phrase, length in ((True, PHRASE_RUN), (False, NOTICE_RUN))]
    rows = rows.select("row", "doc_id", F.size("hashes").cast("long").alias("n_words"), F.concat(*found).alias("found"))
    hits = rows.select("row", "doc_id", "n_words", F.explode_outer("found").alias("hit")).select("row", "doc_id", "n_words", "hit.*")
    hits = hits.join(F.broadcast(templates), ["run", "run_text"], "left")
    same = F.filter(F.sequence(F.lit(0), F.size("near") - 1), lambda i: F.get("near", i) == F.get("own_words", i))
    hits = hits.withColumn("words", F.when(~F.col("phrase"), F.transform(same, lambda i: i + F.col("place") - SIDE)))

    # Merged diagonals overlap by half, so a statement that drifts less is whole in one of the two it falls in.
    diagonal = F.col("at") - F.col("place")
    merged = F.array(2 * F.floor(diagonal / MERGED), 2 * F.floor((diagonal + MERGED // 2) / MERGED) + 1)
    hits = hits.withColumn("band", F.explode_outer(F.when(F.col("phrase"), F.array(diagonal.cast("long"))).otherwise(merged)))
    bands = hits.groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "size", "band").agg(F.array_sort(F.collect_list(F.struct("at", "place", "words"))).alias("hits"))
    # A clause can only be covered well enough if many of its runs are there.
    enough = F.size("hits") * NOTICE_RUN >= F.col("size") * COVERAGE
    share = F.when(F.col("phrase"), (F.size("hits") == F.col("size") - PHRASE_RUN + 1).cast("double"))
    share = share.when(enough, _covered_words(F.col("hits"), F.col("size")) / F.col("size")).otherwise(0.0)
    spans = bands.select("row", "doc_id", "n_words", "label", "phrase", "band", share.alias("share"))
    base, any_kind = F.col("phrase") & (F.col("share") == 1), F.col("share") >= COVERAGE
    sorted_labels = lambda where: F.concat_ws(",", F.array_sort(F.collect_set(F.when(where, F.col("label")))))
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("band"))).alias("first_word"),
        F.max(F.when(base, F.col("band"))).alias("last_word"),
        sorted_labels(base).alias("base_labels"),
        sorted_labels(any_kind).alias("labels"),
        F.coalesce(F.max(F.when(any_kind, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of every document."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
