"""The four raw feeds and the landing-zone manifest.

A landed feed is a table of text fields, one row per line of a landed file,
tagged with ``src_file`` (the file) and ``line_no`` (its 1-based line).  Some
files start with a header line whose fields are the feed's header names; such a
line is never data.  The manifest ``landed_files`` lists every landed file with
its feed, the time it was closed (``landed_at``) and its zone: ``archive``
(already loaded) or ``inbox`` (pending).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.sources.tables import path_exists


@dataclass(frozen=True)
class Feed:
    """A raw feed: its table name, manifest name, fields and header names."""

    table: str
    name: str
    fields: tuple[str, ...]
    headers: tuple[str, ...]

    def header_line(self) -> str:
        return ";".join(self.headers)


# Field names of each feed and the header names its files may start with.
EVENTS = Feed("event_feed", "events", ("clientid", "date", "antennaid"), ("ClientId", "Date", "AntennaId"))
CLIENTS = Feed(
    "client_feed",
    "clients",
    ("clientid", "age", "gender", "nationality", "civilstatus", "socioeconomiclevel"),
    ("ClientId", "Age", "Gender", "Nationality", "CivilStatus", "SocioeconomicLevel"),
)
ANTENNAS = Feed("antenna_feed", "antennas", ("antennaid", "intensity", "x", "y"), ("AntennaId", "Intensity", "X", "Y"))
CITIES = Feed(
    "city_feed",
    "cities",
    ("cityname", "population", "x1", "x2", "x3", "x4", "x5"),
    ("CityName", "Population", "X1", "X2", "X3", "X4", "X5"),
)

FEEDS = {f.name: f for f in (CITIES, ANTENNAS, CLIENTS, EVENTS)}
# Load order of the feeds: cities before antennas, which are placed in them.
LOAD_ORDER = ("cities", "antennas", "clients", "events")

MANIFEST = "landed_files"
ZONE_INBOX = "inbox"
ZONE_ARCHIVE = "archive"


def is_header(feed: Feed) -> Column:
    """True for a header line: every field equals its header name exactly."""
    cond = F.lit(True)
    for field, header in zip(feed.fields, feed.headers):
        cond = cond & F.coalesce(F.col(field) == F.lit(header), F.lit(False))
    return cond


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """All lines of a feed, header lines included.

    They come from the feed's table in ``data_dir`` or, where there is none,
    from landed text files in the folder named after the feed.
    """
    if path_exists(spark, table_path(data_dir, feed.table)):
        return read_table(spark, data_dir, feed.table)
    return read_landed_text(spark, f"{data_dir.rstrip('/')}/{feed.name}", feed)


def data_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Drop header lines; every other line, repeats included, is data."""
    return lines.where(~is_header(feed))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MANIFEST)


def with_landing_order(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach ``landed_at`` of each line's file, so lines can be ordered by
    (landed_at, src_file, line_no), the order in which they were delivered.

    The manifest has one row per file, far fewer than lines; the join is a plain
    equi-join that AQE turns into a broadcast once the manifest's real size is
    known to be small.
    """
    files = manifest.select(F.col("file_name").alias("src_file"), "landed_at")
    return lines.join(files, "src_file", "left")


def landing_order_key(*extra: str) -> Column:
    """Struct ordering lines by delivery: landed_at, then src_file, then line_no."""
    return F.struct(F.col("landed_at"), F.col("src_file"), F.col("line_no"), *[F.col(c) for c in extra])


# A quoted field, to be followed by a separator or the end of its line.  Any other quote is plain text.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?=;|\r?\n|\z)'
# One line of a text file with its line break; breaks inside a quoted field do not end it.
TEXT_LINE = rf"(?:{QUOTED_FIELD}|[^;\n]*+)(?:;(?:{QUOTED_FIELD}|[^;\n]*+))*+(?:\n|\z)"
# How the fields of one such line are read.
FIELD_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}


def parse_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Lines of whole landed text files, split into the feed's fields.

    ``files`` has one row per file: ``value`` (its whole text) and
    ``src_file``.  Each line becomes a row with ``line_no`` (1-based), and its
    ``;``-separated fields in order.  A field in quotes may hold separators,
    line breaks and doubled quotes.  An empty field is null, a missing one is
    null and extra ones are ignored.  A file is one row only while it is read:
    landed files are bounded by the landing roll limits.
    """
    lines = files.select("src_file", F.posexplode(F.regexp_extract_all("value", F.lit(TEXT_LINE), 0)).alias("pos", "line"))
    # Only the end of a file gives a line without any character; the last line break does not start a new line.
    lines = lines.where(F.col("line") != "")
    schema = ", ".join(f"{f} string" for f in feed.fields)
    fields = F.from_csv(F.regexp_replace("line", r"\r?\n\z|\r\z", ""), F.lit(schema), FIELD_OPTIONS)
    parsed = lines.select("src_file", (F.col("pos") + 1).cast("int").alias("line_no"), fields.alias("_fields"))
    return parsed.select(*[F.nullif(F.col("_fields")[f], F.lit("")).alias(f) for f in feed.fields], "src_file", "line_no")


def read_landed_text(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """The feed table of a folder of landed ``;``-separated text files: every
    line, header lines included, with ``src_file`` and ``line_no``."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select("value", F.col("_metadata.file_name").alias("src_file"))
    return parse_lines(files, feed)


def stream_landed_text(spark: SparkSession, path: str, feed: Feed, files_per_trigger: int = 4) -> DataFrame:
    """The same lines as a stream of files landing in ``path``, oldest first."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        # Else files dated a week before the newest one would be skipped.
        .option("maxFileAge", "36500d")
        .load(path)
        .select("value", F.col("_metadata.file_name").alias("src_file"))
    )
    return parse_lines(files, feed)
