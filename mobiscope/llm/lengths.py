"""Token counts of a corpus: an exact histogram of encoded lengths and what follows from it for any context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

#: How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Unicode white space, as ``\s`` in ``PATTERN`` reads it.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def token_count(text: str, encoding: tiktoken.Encoding, blanks: tiktoken.Encoding, long_run: int = 1000) -> int:
    """Tokens of ``text`` under ``encoding``.

    The look-ahead of ``PATTERN`` runs out of stack on very long white space, so
    such runs are cut out where the pattern would cut them (a blank before a
    word belongs to the word) and merged by ``blanks``, which keeps a run whole.
    """
    total = start = 0
    for run in re.finditer(f"{SPACE}{{{long_run},}}", text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()])) + len(blanks.encode_ordinary(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def with_length(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``tokens`` (its text's length under the rank file ``vocabulary``; null and empty texts have none)."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(vocabulary).read_bytes().splitlines())}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, blanks = (tiktoken.Encoding("corpus", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, r"\s+"))
        for batch in batches:
            lengths = [token_count(t.as_py() or "", encoding, blanks) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What every context limit means for the corpus, one row per length that occurs.

    ``context_limit`` is the length, ``documents`` how many have it,
    ``documents_at_least`` how many are as long or longer, ``share_at_most`` the
    share that fits, ``total_tokens`` the tokens of the whole corpus and
    ``truncated_tokens`` what is left of them when longer documents are cut at
    the limit.  The windows run over distinct lengths, not documents.
    """
    return _report(stored(lengths.groupBy(F.col("tokens").alias("context_limit")).agg(F.count("*").alias("documents")), "length-counts"))


def at_limits(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """The rows of ``histogram`` (as ``length_histogram`` returns it) for any ``limits``, whether or not a document is that long.

    Texts are not counted again.  Of an empty corpus the share that fits is null.
    """
    asked = histogram.sparkSession.createDataFrame([(limit, 0) for limit in sorted(set(limits))], "context_limit long, documents long")
    counts = histogram.select("context_limit", "documents").union(asked).groupBy("context_limit").agg(F.sum("documents").alias("documents"))
    return _report(counts).join(F.broadcast(asked.select("context_limit")), "context_limit", "left_semi")


def _report(counts: DataFrame) -> DataFrame:
    """The columns of ``length_histogram`` from the number of ``documents`` at each ``context_limit``."""
    longer = Window.orderBy(F.col("context_limit").desc())
    tokens = F.col("context_limit") * F.col("documents")
    report = counts.withColumns({"documents_at_least": F.sum("documents").over(longer), "longer_tokens": F.sum(tokens).over(longer)})
    whole = Window.partitionBy()
    report = report.withColumns({"total_tokens": F.max("longer_tokens").over(whole), "all": F.nullif(F.max("documents_at_least").over(whole), F.lit(0))})
    return report.select(
        "context_limit",
        "documents",
        "documents_at_least",
        (1 - (F.col("documents_at_least") - F.col("documents")) / F.col("all")).alias("share_at_most"),
        "total_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("context_limit") * F.col("documents_at_least")).alias("truncated_tokens"),
    )


def document_lengths(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of all documents; ``vocabulary`` defaults to a file in the folder named by TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(with_length(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary))
