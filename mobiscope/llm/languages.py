"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the next character given the three before it.
All models share sorted arrays of hashed character runs, one array per run
length, with one column of log probabilities per language, so one search
serves every language.  A text gets the language whose model needs the fewest
bits per character.  Texts that need many more bits than the language's own
texts usually do are marked as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.llm.store import stored

#: Characters of the longest run: the one to foretell and those before it.
ORDER = 4
#: Result for texts without a letter.
UNDETERMINED = "und"
#: Share of a language's own texts that may be called unreliable.
REJECTED_SHARE = 0.005
#: Characters after which more text adds no confidence to a score.
_ENOUGH = 50
_PLANE = 1 << 16
_CHUNK = 1 << 20
_STEPS = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: crc32 of its id as text leaves 2 when divided by 4 (false without an id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def letter_table() -> np.ndarray:
    """For each character of the basic plane: itself in lower case if it is a letter, else a blank."""
    table = np.full(_PLANE, 32, np.uint32)
    for code in range(_PLANE):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(text: str | None, table: np.ndarray) -> np.ndarray:
    """Lower-case letters of ``text`` as numbers, with one blank for each run of other characters and one at the end.

    Empty if there is no letter.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = table[np.minimum(codes, _PLANE - 1)]
    for at in np.flatnonzero(codes >= _PLANE):
        low[at] = codes[at] if chr(codes[at]).isalpha() else 32
    low = np.append(low, np.uint32(32))
    blank = low == 32
    kept = low[~(blank & np.append(True, blank[:-1]))]
    return kept if len(kept) > 1 else kept[:0]


def run_hashes(windows: np.ndarray) -> list[np.ndarray]:
    """Hashes of the last 1, 2, ... characters of each row of ``windows``."""
    value, hashes = np.zeros(len(windows), np.uint64), []
    for back in range(windows.shape[1]):
        # Each character counts by its distance from the end, under an odd factor of its own.
        factor = 0x9E3779B97F4A7C15 * (2 * back + 3) ** 5 % (1 << 64) | 1
        value = value + (windows[:, -1 - back].astype(np.uint64) + np.uint64(1)) * np.uint64(factor)
        hashes.append(value)
    return hashes


def windows_of(low: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Every stretch of ``width`` characters of a text that ``width`` blanks precede, in pieces of bounded size.

    Each piece starts with the last stretch of the piece before it.
    """
    padded = np.append(np.full(width, 32, np.uint32), low)
    for start in range(0, len(low), _CHUNK):
        yield np.lib.stride_tricks.sliding_window_view(padded[start : start + _CHUNK + width], width)


@dataclass
class LanguageModels:
    """Character models of ``languages``: sorted ``keys`` by run length, and log probabilities with one column per language.

    ``back[k]`` is what an unseen run costs that starts like a run of ``k``
    characters; ``unknown`` is the log probability of a character never seen.
    ``limits`` has the bits per character beyond which a text is unreliable.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    context_keys: list[np.ndarray]
    back: list[np.ndarray]
    unknown: np.ndarray
    limits: np.ndarray

    def bits(self, low: np.ndarray) -> np.ndarray:
        """Bits per character that each language's model needs for a text of ``letters``."""
        return -sum(self._logs(run_hashes(windows)) for windows in windows_of(low, ORDER)) / len(low) / np.log(2)

    def _logs(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Summed log probabilities of all characters but the first, whose run only serves as context."""
        total, left = np.zeros(len(self.languages)), np.arange(1, len(hashes[0]))
        for n in reversed(range(ORDER)):
            at, found = _find(self.keys[n], hashes[n][left])
            total += self.logs[n][at[found]].sum(axis=0)
            left = left[~found]
            if not len(left):
                return total
            if n:
                # The characters before the last one are the run that ends one place earlier.
                at, found = _find(self.context_keys[n], hashes[n - 1][left - 1])
                total += self.back[n][at[found]].sum(axis=0)
        return total + len(left) * self.unknown


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand in sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _smoothed(runs: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModels:
    """Models from the ``counts`` (run, language) of ``runs``, whose rows hold ``ORDER`` characters.

    The longest runs keep their counts.  A shorter one counts the different
    characters seen before it.  Each count gives up a discount, which the next
    shorter run shares out.
    """
    levels = [(runs, counts.astype(np.float64))]
    for _ in range(ORDER - 1):
        longer, seen = levels[0]
        shorter, group = np.unique(longer[:, 1:], axis=0, return_inverse=True)
        kinds = np.zeros((len(shorter), len(languages)))
        np.add.at(kinds, group.ravel(), seen > 0)
        levels.insert(0, (shorter, kinds))
    letters_known = len(levels[0][0]) + 1
    lower = np.full((1, len(languages)), 1 / letters_known)
    keys, logs, context_keys, back = [], [], [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)))]
    below: np.ndarray = np.zeros((1, 0), np.uint32)
    unknown = None
    for n, (rows, seen) in enumerate(levels):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
        contexts, group = np.unique(rows[:, :-1], axis=0, return_inverse=True) if n else (rows[:1, :0], np.zeros(len(rows), np.int64))
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, group.ravel(), seen)
        np.add.at(kinds, group.ravel(), seen > 0)
        spare = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        # Every run without its first character is a run of the level below.
        place = _row_places(below, rows[:, 1:]) if n else np.zeros(len(rows), np.int64)
        chance = np.maximum(seen - discount, 0) / np.maximum(total[group.ravel()], 1) + spare[group.ravel()] * lower[place]
        if n:
            hashed = _row_hashes(contexts)
            order = np.argsort(hashed)
            context_keys.append(hashed[order])
            back.append(np.log(spare[order]))
        else:
            unknown = np.log(spare[0] / letters_known)
        hashed = _row_hashes(rows)
        order = np.argsort(hashed)
        keys.append(hashed[order])
        logs.append(np.log(chance[order]))
        below, lower = rows, chance
    return LanguageModels(languages, keys, logs, context_keys, back, unknown, np.full(len(languages), np.inf))


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    return run_hashes(rows)[-1]


def _row_places(rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    hashed = _row_hashes(rows)
    order = np.argsort(hashed)
    return order[np.searchsorted(hashed[order], _row_hashes(wanted))]


def fit(sample: DataFrame) -> LanguageModels | None:
    """Models of the languages in ``sample`` (``lang``, ``text``, ``spare``); None if it has no letter.

    Runs are counted by task and summed by Spark.  Rows marked ``spare`` only
    set the limits of reliability.
    """
    table = sample.sparkSession.sparkContext.broadcast(letter_table())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                for windows in windows_of(letters(text.as_py(), table.value), ORDER):
                    runs, n = np.unique(windows[1:], axis=0, return_counts=True)
                    columns = [pa.array([lang.as_py()] * len(n), pa.string()), pa.array(list(runs.astype(np.int64)), pa.list_(pa.int64())), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "n"])

    runs = sample.where("not spare").select("lang", "text").mapInArrow(counted, "lang string, run array<long>, n long")
    rows = runs.groupBy("run", "lang").agg(F.sum("n").alias("n")).toArrow()
    if not len(rows):
        return None
    languages = sorted(set(rows["lang"].to_pylist()))
    column = [languages.index(lang) for lang in rows["lang"].to_pylist()]
    seen = rows["run"].combine_chunks().flatten().to_numpy().reshape(-1, ORDER).astype(np.uint32)
    distinct, place = np.unique(seen, axis=0, return_inverse=True)
    counts = np.zeros((len(distinct), len(languages)), np.int64)
    counts[place.ravel(), column] = rows["n"].to_numpy()
    models = _smoothed(distinct, counts, languages)
    usual = identify(sample.where("spare"), models, "lang").where("lang = lang_pred")
    limits = {row.lang: row.limit for row in usual.groupBy("lang").agg(F.percentile("bits", 1 - REJECTED_SHARE).alias("limit")).collect()}
    models.limits = np.array([limits.get(lang, np.inf) for lang in languages])
    return models


def identify(docs: DataFrame, models: LanguageModels | None, *kept: str) -> DataFrame:
    """The string columns ``kept`` and ``doc_id`` of every row with ``lang_pred``, ``score``, ``bits`` and ``reliable``.

    ``score`` (0 to 1) is how much likelier the language is than all others, and
    ``bits`` what its model needs per character.  Texts that are null or have no
    letter, and all texts where no language is known, get ``UNDETERMINED`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models and tuple(vars(models).values()), letter_table()))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, table = shared.value
        models = LanguageModels(*parts) if parts else None
        for batch in batches:
            rows = []
            for text in batch.column(1):
                low = letters(text.as_py(), table)
                if models is None or not len(low):
                    rows.append((UNDETERMINED, 0.0, None, False))
                    continue
                bits = models.bits(low)
                best = int(bits.argmin())
                odds = np.exp2((bits[best] - bits) * min(len(low), _ENOUGH))
                rows.append((models.languages[best], float(1 / odds.sum()), float(bits[best]), bool(bits[best] <= models.limits[best])))
            kinds = pa.string(), pa.float64(), pa.float64(), pa.bool_()
            found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found, *batch.columns[2:]], ["doc_id", "lang_pred", "score", "bits", "reliable", *kept])

    schema = ", ".join(["doc_id long, lang_pred string, score double, bits double, reliable boolean", *(f"{name} string" for name in kept)])
    return docs.select(F.col("doc_id").cast("long"), "text", *kept).mapInArrow(named, schema)


def training_texts(docs: DataFrame, most: int = 600) -> DataFrame:
    """At most about ``most`` documents of each language that are not held out: ``doc_id``, ``lang``, ``text`` and ``spare``, true for one in five.

    The choice follows a hash of ``doc_id``, the same on every run.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = stored(known.groupBy("lang").count(), "language-counts").select(F.col("lang").alias("of_lang"), "count")
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(_STEPS))
    chosen = known.join(counts, F.col("lang") == F.col("of_lang")).where(place * F.col("count") < most * _STEPS)
    spare = F.pmod(F.xxhash64("doc_id", F.lit("limits")), F.lit(5)) == 0
    return chosen.select("doc_id", "lang", "text", spare.alias("spare"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether its own label was held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(stored(training_texts(docs), "language-sample")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits", "reliable")
