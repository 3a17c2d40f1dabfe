"""The zones of one deployment: clean tables, quarantines, models and the
archive ledger, all under one root folder given by the caller.

The landing zone itself is the set of raw feed tables plus the manifest of
landed files (``landed_files``).  Loading a file moves it from the inbox to the
archive; here that move is an append to the ``archived_files`` ledger, so a
run that lists its pending files, loads them and records them archived is
repeatable: the next run finds only files landed or left pending since.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiscope.sources import feeds
from mobiscope.sources.tables import path_exists, write_table

log = logging.getLogger(__name__)

ARCHIVE_LEDGER = "archived_files"
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("archived_at", T.TimestampNTZType()),
    ]
)


@dataclass
class Warehouse:
    """Paths of every stored table of one deployment root."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, **options) -> DataFrame:
        """Replace ``table`` with ``df`` and return a reader of what was stored."""
        write_table(df, self.path(table), **options)
        return self.read(table)

    # ------------------------------------------------------------- appends
    def append_run(self, df: DataFrame, table: str) -> None:
        """Add ``df`` to ``table`` as this run's part, in one folder however many files it loads."""
        write_table(df, f"{self.path(table)}/run_id={self.run_id}")

    def read_runs(self, table: str, schema: T.StructType, ledger: str = ARCHIVE_LEDGER, with_own: bool = False) -> DataFrame:
        """The parts of ``table`` whose runs recorded their files in ``ledger``.

        What a run wrote before it failed is never read, so a repeated run
        doubles nothing.  ``with_own`` adds this run's part before it is recorded.
        """
        parts = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])).parquet(self.path(table))
        runs = self.archived(ledger).select("run_id")
        if with_own:
            runs = runs.unionByName(self.spark.range(1).select(F.lit(self.run_id).alias("run_id")))
        return parts.join(runs.distinct(), "run_id", "left_semi").drop("run_id")

    def run_path(self, name: str) -> str:
        """A folder private to this run, for listings and staging."""
        return self.path(f"_runs/{self.run_id}/{name}")

    # ------------------------------------------------------------- archive
    def archived(self, ledger: str = ARCHIVE_LEDGER) -> DataFrame:
        """Files already loaded and archived by earlier runs.

        Each consumer of the landing zone keeps its own ledger: the loads
        share the archive ledger, and every merge job has one of its own.
        """
        if not self.exists(ledger):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self.read(ledger)

    def pending_files(self, manifest: DataFrame, feed: feeds.Feed, ledger: str = ARCHIVE_LEDGER) -> DataFrame:
        """The listing of ``feed``'s pending files, stored once for this run.

        Pending: in the inbox zone of the manifest and not archived since.  The
        listing is written before anything is read, so a file landing later is
        neither loaded nor archived by this run.
        """
        inbox = manifest.where((F.col("feed") == feed.name) & (F.col("zone") == feeds.ZONE_INBOX))
        pending = inbox.join(self.archived(ledger).select("file_name"), "file_name", "left_anti").select(
            "file_name", "feed", "landed_at"
        )
        listing = self.run_path(f"listing_{ledger.replace('/', '_')}_{feed.name}")
        write_table(pending, listing, files=1)
        return self.spark.read.parquet(listing)

    def archive(self, listing: DataFrame, ledger: str = ARCHIVE_LEDGER) -> None:
        """Record exactly the listed files as archived; raises if that fails."""
        rows = listing.select(
            "file_name",
            "feed",
            F.lit(self.run_id).alias("run_id"),
            F.localtimestamp().alias("archived_at"),
        )
        write_table(rows, self.path(ledger), mode="append", files=1)
