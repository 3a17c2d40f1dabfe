"""Near-duplicate groups by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints at most two bits apart are linked.  The 64 bits are cut into three
segments; two differing bits leave one segment intact and another with at most
one error.  A segment's 23-bit word is decoded to the codewords of the binary
Golay code within distance four (one or six of them), and words one bit apart
always share such a codeword.  Keys therefore pair an intact segment with a
codeword of the next one.  Fingerprints that meet another under some key are
linked through the fingerprints one bit away from both, so a crowded key costs
work in proportion to its members, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.graph import components
from mobiscope.llm.store import stored
from mobiscope.llm.text import text_key

#: Differing bits up to which fingerprints are linked; the keys guarantee no more.
MAX_BITS = 2
#: Shift and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lowered), as an unsigned 64-bit number.

    Repeated shingles count each time.  A text with fewer words is one shingle;
    a null, empty or blank text has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = min(shingle_words, len(tokens))
    total, counts = len(tokens) - n + 1, np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        runs = zip(*[tokens[start + k : start + k + min(_CHUNK, total - start)] for k in range(n)])
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, *texts: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long, the 64 bits as they are) and the string columns ``texts`` of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]], ["doc_id", "fingerprint", *texts])

    schema = ", ".join(["doc_id long, fingerprint long", *(f"{name} string" for name in texts)])
    return docs.select(F.col("doc_id").cast("long"), "text", *texts).mapInArrow(hashed, schema)


def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of single bits; error patterns of weight up to four by syndrome (six slots); how many each has."""
    bits = []
    for i in range(23):
        rest = 1 << i
        for top in range(22, 10, -1):
            if rest >> top & 1:
                rest ^= GOLAY << (top - 11)
        bits.append(rest)
    patterns, filled = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for at in combinations(range(23), weight):
            syndrome = 0
            for i in at:
                syndrome ^= bits[i]
            patterns[syndrome, filled[syndrome]] = sum(1 << i for i in at)
            filled[syndrome] += 1
    return np.array(bits), patterns, filled


def codewords(segment: np.ndarray, tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within distance four of each 23-bit word: a (n, 6) array, and how many of its columns count."""
    bits, patterns, filled = tables
    syndrome = np.zeros(len(segment), np.int64)
    for i, value in enumerate(bits):
        syndrome ^= (segment >> i & 1) * value
    return (segment[:, None] ^ patterns[syndrome]) >> 11, filled[syndrome]


def fuzzy_keys(prints: DataFrame) -> DataFrame:
    """Every ``key`` of every ``fingerprint``: which segment is intact, its bits, and a codeword of the next."""
    tables = _golay()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            parts = [(values >> shift) & ((1 << width) - 1) for shift, width in SEGMENTS]
            for i in range(3):
                index, count = codewords(parts[(i + 1) % 3], tables)
                key = ((i << 40) | (parts[i][:, None] << 12) | index)[np.arange(6) < count[:, None]]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.repeat(values, count))], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every distinct fingerprint linked to another one."""
    keys = stored(fuzzy_keys(prints.select("fingerprint").distinct()), "fuzzy-keys")
    met = keys.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    company = keys.join(met.select("key"), "key", "left_semi").select("fingerprint").distinct()
    near = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    between = stored(
        company.select("fingerprint", F.explode(near).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")),
        "between",
    )
    first = between.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a < last")
    links = between.join(first, "middle").select("a", F.col("fingerprint").alias("b"))
    return components(links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))


def _groups(prints: DataFrame, value: Column) -> DataFrame:
    """Every ``fingerprint`` with the ``root`` of its component and the ``least`` ``value`` of its own rows."""
    least = prints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    rooted = least.join(linked_fingerprints(prints).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return stored(rooted.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"), "fingerprint-groups")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included; it is null only where no reachable row has an id.  Rows with
    equal fingerprints are linked, so all blank texts form one component.  An
    empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    prints = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    groups = _groups(prints, F.col("doc_id"))
    smallest = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumn("fingerprint", as_hex(F.col("fingerprint")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the smallest id.

    Rows without an id come last.  Of different texts with that id the one with
    the smallest digest stays, and of rows alike in id and text any one.
    """
    row_key = F.concat_ws(":", text_key(F.col("text")), F.col("doc_id").cast("long"))
    prints = stored(with_fingerprint(docs.select("doc_id", "text", row_key.alias("row_key")), 3, "row_key"), "fingerprints")
    groups = _groups(prints, F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))
    kept = stored(groups.groupBy("root").agg(F.min("least").alias("least")).select("least.row_key"), "kept-rows")
    rows = docs.select(row_key.alias("row_key"), F.struct("*").alias("row"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
