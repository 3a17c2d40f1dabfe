"""Load jobs: raw feeds in, clean tables out.

Each job reads feed lines, builds a clean table with the operators, replaces
the stored table and returns a reader of what was stored.  The events job also
writes the profiles, the time quarantine and the load audit; it counts lines
with an ``Observation`` on the same pass that writes the events, so the raw
feed is never scanned just to count it.

Batch loads (``load_all``) take every line of each feed.  Inbox loads
(``ingest_pending_*``) take only files pending in the manifest, list them once,
read exactly those and record exactly those as archived.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiscope.functions import eventtime as et
from mobiscope.functions.pseudonym import Pseudonyms
from mobiscope.operators import dimensions as dims
from mobiscope.operators import anonymity, coverage, enrichment, reach, regions
from mobiscope.operators import events as ev
from mobiscope.operators import profiles as pr
from mobiscope.operators import visitors
from mobiscope.plans import analytics
from mobiscope.plans.inputs import FeedSet
from mobiscope.sources import feeds
from mobiscope.sources.keyed import KeyedTable
from mobiscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EVENTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ev.EVENT_COLUMNS])
REPORT_SCHEMA = "table_name string, rows_written bigint"
TEXT_REPORT_SCHEMA = "feed string, files bigint, lines_read bigint, rows_written bigint"
FEED_REPORT_SCHEMA = "feed string, files bigint, lines_read bigint"


#: Landed files that were taken back; no load reads their lines.
WITHDRAWN_LEDGER = "withdrawn_files"
CLEAN_TABLES = ("cities", "antennas", "clients", "events", "profiles")


def _standing_lines(wh: Warehouse, data_dir: str, feed: feeds.Feed) -> DataFrame:
    """The lines of ``feed`` but for those of withdrawn files."""
    lines = feeds.read_feed(wh.spark, data_dir, feed)
    if not wh.exists(WITHDRAWN_LEDGER):
        return lines
    return lines.join(wh.archived(WITHDRAWN_LEDGER).select(F.col("file_name").alias("src_file")), "src_file", "left_anti")


def _has_data(lines: DataFrame, feed: feeds.Feed) -> bool:
    return not feeds.data_lines(lines, feed).isEmpty()


# ------------------------------------------------------------------ tables


def load_cities(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the cities table and its quarantine from ``lines``."""
    wh.write(dims.city_quarantine(lines), "quarantine/cities", files=1)
    return wh.write(dims.clean_cities(lines), "cities", files=1)


def relocate_antennas(wh: Warehouse, cities: DataFrame | None = None) -> DataFrame:
    """Rebuild the antennas table from the stored sites and the stored cities
    (or ``cities`` when given)."""
    cities = wh.read("cities") if cities is None else cities
    located = dims.locate_sites(wh.read("antenna_sites"), cities)
    return wh.write(located, "antennas")


def load_antennas(wh: Warehouse, lines: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Replace the typed sites, their quarantine and the located antennas table."""
    wh.write(dims.antenna_quarantine(lines), "quarantine/antennas")
    wh.write(dims.typed_antennas(lines), "antenna_sites")
    return relocate_antennas(wh, cities)


def cities_for_location(wh: Warehouse, data_dir: str) -> DataFrame:
    """The stored cities; without a stored table, the cities of the city files
    already archived (loaded by an earlier run), built but not written."""
    if wh.exists("cities"):
        return wh.read("cities")
    log.warning("no cities table is stored; locating antennas against the archived city files")
    manifest = feeds.read_manifest(wh.spark, data_dir)
    loaded = manifest.where((F.col("feed") == feeds.CITIES.name) & (F.col("zone") == feeds.ZONE_ARCHIVE))
    lines = feeds.read_feed(wh.spark, data_dir, feeds.CITIES).join(
        loaded.select(F.col("file_name").alias("src_file")), "src_file", "left_semi"
    )
    return dims.clean_cities(lines)


def load_clients(wh: Warehouse, lines: DataFrame) -> DataFrame:
    wh.write(dims.client_quarantine(lines), "quarantine/clients")
    return wh.write(dims.clean_clients(lines), "clients")


def load_events(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace events, profiles, the time quarantine and the load audit.

    The audit counts ride along the events write as an observation, so the
    raw feed is read once for events and once more only for the (few)
    rejected lines of the quarantine.
    """
    obs = Observation("event_load")
    valid = et.is_valid_event_time("date")
    observed = feeds.data_lines(lines, feeds.EVENTS).observe(
        obs,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(valid).alias("lines_kept"),
    )
    events = ev.clean_events(observed)
    stored = wh.write(events, "events")
    counts = obs.get
    read, kept = int(counts.get("lines_read", 0)), int(counts.get("lines_kept", 0))
    audit = wh.spark.createDataFrame([(read, kept, read - kept)], "lines_read bigint, lines_kept bigint, lines_rejected bigint")
    wh.write(audit, "load_audit", files=1)
    wh.write(ev.time_quarantine(lines), "quarantine/events")
    wh.write(pr.week_hour_profile(stored, pr.PAIR_TOTAL), "profiles")
    if wh.exists("profiles_slot_count"):
        wh.write(pr.week_hour_profile(stored, pr.SLOT_COUNT), "profiles_slot_count")
    return stored


def _count(wh: Warehouse, table: str) -> int:
    return wh.read(table).count()


# ------------------------------------------------------------------ batch


def load_all(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load cities, antennas, clients and events, in that order, from every
    line of each feed; report the rows written per table.

    A feed with no data lines leaves its table as it was.  Tables written
    before a failing feed stay written.
    """
    wh = Warehouse(spark, root)
    report: list[tuple[str, int]] = []
    city_lines = _standing_lines(wh, data_dir, feeds.CITIES)
    antenna_lines = _standing_lines(wh, data_dir, feeds.ANTENNAS)
    cities_loaded = False
    if _has_data(city_lines, feeds.CITIES):
        load_cities(wh, city_lines)
        cities_loaded = True
        report.append(("cities", _count(wh, "cities")))
    if _has_data(antenna_lines, feeds.ANTENNAS):
        load_antennas(wh, antenna_lines)
        report.append(("antennas", _count(wh, "antennas")))
    elif cities_loaded:
        if wh.exists("antenna_sites"):
            relocate_antennas(wh)
            report.append(("antennas", _count(wh, "antennas")))
        else:
            log.warning("cities were replaced but no antennas are stored to relocate")
    client_lines = _standing_lines(wh, data_dir, feeds.CLIENTS)
    if _has_data(client_lines, feeds.CLIENTS):
        load_clients(wh, client_lines)
        report.append(("clients", _count(wh, "clients")))
    event_lines = _standing_lines(wh, data_dir, feeds.EVENTS)
    if _has_data(event_lines, feeds.EVENTS):
        load_events(wh, event_lines)
        report.append(("events", _count(wh, "events")))
        report.append(("profiles", _count(wh, "profiles")))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_text_feeds(spark: SparkSession, text_dir: str, root: str) -> DataFrame:
    """Load all four feeds from ``;``-separated text files under ``text_dir``,
    in a folder per feed (``cities``, ``antennas``, ``clients``, ``events``).

    The tables are those of ``load_all``.  Returns one row per feed with data:
    its files, its lines without header lines, and the rows of its table.
    """
    written = {r.table_name: r.rows_written for r in load_all(spark, text_dir, root).collect()}
    report = []
    for name in [n for n in feeds.LOAD_ORDER if n in written]:
        folder, feed = f"{text_dir.rstrip('/')}/{name}", feeds.FEEDS[name]
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path").count()
        # The events load has counted its lines while writing them.
        audited = name == feeds.EVENTS.name
        lines = Warehouse(spark, root).read("load_audit").first().lines_read if audited else feeds.data_lines(feeds.read_landed_text(spark, folder, feed), feed).count()
        report.append((name, files, lines, written[name]))
    return spark.createDataFrame(report, TEXT_REPORT_SCHEMA)


def withdraw_landed_files(spark: SparkSession, data_dir: str, root: str, files: DataFrame) -> DataFrame:
    """Take back ``files`` (file_name, feed): the clean tables become what they
    would be if these files had never arrived.

    A row that another file also delivered stays, so the tables of the feeds
    named are built again from all other lines.  The files are recorded before,
    so a run that failed can be repeated, and later full and inbox loads leave
    them out.  Scored profiles are renewed by the next scoring.  Returns the
    rows of each clean table before and after.
    """
    wh = Warehouse(spark, root)
    before = {t: _count(wh, t) if wh.exists(t) else 0 for t in CLEAN_TABLES}
    wh.archive(files, WITHDRAWN_LEDGER)
    named = {r.feed for r in files.select("feed").distinct().collect()}
    if "cities" in named:
        load_cities(wh, _standing_lines(wh, data_dir, feeds.CITIES))
    if "antennas" in named:
        load_antennas(wh, _standing_lines(wh, data_dir, feeds.ANTENNAS), cities_for_location(wh, data_dir))
    elif "cities" in named and wh.exists("antenna_sites"):
        relocate_antennas(wh)
    if "clients" in named:
        load_clients(wh, _standing_lines(wh, data_dir, feeds.CLIENTS))
    if "events" in named:
        load_events(wh, _standing_lines(wh, data_dir, feeds.EVENTS))
    report = [(t, before[t], _count(wh, t) if wh.exists(t) else 0) for t in CLEAN_TABLES]
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


# ------------------------------------------------------------------ exports


def enriched_events(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the wide events table: every valid event with the subscriber
    attributes and the site position in force at its time, and return it."""
    wh = Warehouse(spark, root)
    manifest = feeds.read_manifest(spark, data_dir)
    clients = dims.latest_client_candidates(feeds.read_feed(spark, data_dir, feeds.CLIENTS), manifest)
    positions = dims.latest_positions_candidates(feeds.read_feed(spark, data_dir, feeds.ANTENNAS), manifest)
    sites = dims.locate_positions(enrichment.spells(positions.drop("intensity"), "antennaid"), _cities(wh, data_dir))
    events = ev.timed_events(feeds.read_feed(spark, data_dir, feeds.EVENTS), "src_file", "line_no")
    events = events.select("src_file", "line_no", "clientid", "antennaid", F.col("ts").alias("event_time"))
    known = enrichment.with_line_in_force(events, enrichment.spells(clients, "clientid"), "clientid", "event_time")
    return wh.write(enrichment.with_line_in_force(known, sites, "antennaid", "event_time"), "enriched_events")


def pseudonymous_export(spark: SparkSession, data_dir: str, root: str, secret: bytes) -> DataFrame:
    """Write subscribers and events for third parties, with a pseudonym in
    place of every subscriber id, and return the events.

    The same secret gives the same pseudonyms in both tables and in every run.
    """
    wh, names = Warehouse(spark, root), Pseudonyms(spark, secret)
    client_key = names.of(F.col("clientid")).alias("client_key")
    clients = dims.clean_clients(feeds.read_feed(spark, data_dir, feeds.CLIENTS))
    wh.write(clients.select(client_key, *dims.CLIENT_ATTRIBUTES), "export/clients")
    events = ev.clean_events(feeds.read_feed(spark, data_dir, feeds.EVENTS))
    return wh.write(events.select(client_key, "date", "time", "antennaid", "weekhour"), "export/events")


def site_reach_plan(spark: SparkSession, data_dir: str, root: str, sites: int = 20) -> DataFrame:
    """The ``sites`` cell sites that together reach the most subscribers, in order of choice."""
    events = ev.clean_events(feeds.read_feed(spark, data_dir, feeds.EVENTS))
    return reach.reach_plan(Warehouse(spark, root), events, sites)


def commuter_regions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Cities grouped around the centres that their residents work in."""
    return regions.commuter_regions(Warehouse(spark, root), analytics.home_work_city_matrix(spark, data_dir))


def city_coverage_gaps(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The spot in every city that lies farthest from any cell site."""
    fs = FeedSet(spark, data_dir)
    return coverage.coverage_gaps(Warehouse(spark, root), fs.cities, fs.latest_sites)


def anonymous_client_groups(spark: SparkSession, data_dir: str, root: str, least: int = 10) -> DataFrame:
    """Current subscriber attributes, published in groups of at least ``least`` people."""
    return anonymity.anonymous_groups(Warehouse(spark, root), FeedSet(spark, data_dir).latest_clients, least)


# ------------------------------------------------------------------ inbox


def pending_lines(wh: Warehouse, data_dir: str, feed: feeds.Feed) -> tuple[DataFrame, DataFrame]:
    """(listing, lines): the stored listing of pending files and their lines.

    The lines are a semi-join of the feed with the listing, which holds one
    row per file, and Spark plans the join from its stored size.
    """
    manifest = feeds.read_manifest(wh.spark, data_dir)
    listing = wh.pending_files(manifest, feed)
    lines = _standing_lines(wh, data_dir, feed)
    chosen = lines.join(listing.select(F.col("file_name").alias("src_file")), "src_file", "left_semi")
    return listing, chosen


def ingest_pending_events(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load the pending event files only, then archive exactly those.

    With none pending, events and profiles are left unchanged.  Returns the
    events table as stored.
    """
    wh = Warehouse(spark, root)
    listing, lines = pending_lines(wh, data_dir, feeds.EVENTS)
    if listing.isEmpty():
        return wh.read("events") if wh.exists("events") else spark.createDataFrame([], EVENTS_SCHEMA)
    stored = load_events(wh, lines)
    wh.archive(listing)
    return stored


def ingest_pending_feeds(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load every feed's pending files once, cities first, then antennas,
    clients and events; archive exactly the listed files.

    A feed's clean table is rebuilt from its pending lines only.  Antennas are
    relocated whenever cities are rebuilt.  Returns one row per feed with
    pending files: files read and their non-header lines.
    """
    wh = Warehouse(spark, root)
    report: list[tuple[str, int, int]] = []
    for name in feeds.LOAD_ORDER:
        feed = feeds.FEEDS[name]
        listing, lines = pending_lines(wh, data_dir, feed)
        files = listing.count()
        if files == 0:
            continue
        data = feeds.data_lines(lines, feed)
        if name == "cities":
            load_cities(wh, lines)
            if wh.exists("antenna_sites"):
                relocate_antennas(wh)
            else:
                log.warning("cities were replaced but no antennas are stored to relocate")
        elif name == "antennas":
            load_antennas(wh, lines, cities_for_location(wh, data_dir))
        elif name == "clients":
            load_clients(wh, lines)
        else:
            load_events(wh, lines)
        # The events load has counted its lines while writing them.
        read = wh.read("load_audit").first()["lines_read"] if name == "events" else data.count()
        wh.archive(listing)
        report.append((name, files, read))
    return spark.createDataFrame(report, FEED_REPORT_SCHEMA)


def append_pending_events(spark: SparkSession, data_dir: str, root: str, include_archived: bool = False) -> DataFrame:
    """Append the valid lines of pending event files to the events history.

    Each run adds one part to the history, which counts once its files are
    recorded in the archive ledger; so a run repeated after a failure never
    doubles lines, and later runs skip recorded files.  ``include_archived``
    also takes files the manifest already shows archived (a first backfill).
    Returns the whole events table.
    """
    wh = Warehouse(spark, root)
    manifest = feeds.read_manifest(spark, data_dir)
    if include_archived:
        manifest = manifest.withColumn("zone", F.lit(feeds.ZONE_INBOX))
    listing = wh.pending_files(manifest, feeds.EVENTS)
    if not listing.isEmpty():
        lines = _standing_lines(wh, data_dir, feeds.EVENTS)
        chosen = lines.join(listing.select(F.col("file_name").alias("src_file")), "src_file", "left_semi")
        wh.append_run(ev.clean_events(chosen, keep=("src_file",)), "events_history")
        wh.archive(listing)
    if not wh.exists("events_history"):
        return spark.createDataFrame([], EVENTS_SCHEMA)
    return wh.read_runs("events_history", EVENTS_SCHEMA)


def events_by_day(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the events table partitioned by year, month and day.

    Only the days present in this load are replaced (dynamic partition
    overwrite).  Date-bounded reads then touch only their days' folders.
    Returns the rows per stored day.
    """
    wh = Warehouse(spark, root)
    events = ev.clean_events(feeds.read_feed(spark, data_dir, feeds.EVENTS))
    # One task writes a day, or an even part of a large one, not every task a file for every day.
    events = events.hint("rebalance", "year", "month", "day")
    wh.write(events, "events_by_day", partition_by=["year", "month", "day"], dynamic_partitions=True)
    stored = read_events_by_day(wh)
    return stored.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def read_events_by_day(wh: Warehouse) -> DataFrame:
    """The day-partitioned events with their text partition values kept as text."""
    return wh.spark.read.schema(EVENTS_SCHEMA).parquet(wh.path("events_by_day")).select(*ev.EVENT_COLUMNS)


# ------------------------------------------------------------------ merges


def _merge_batch(wh: Warehouse, data_dir: str, feed: feeds.Feed, zone: str, ledger: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(manifest, listing, lines) of the files of ``zone`` not yet in ``ledger``."""
    manifest = feeds.read_manifest(wh.spark, data_dir)
    chosen = manifest.where(F.col("zone") == zone).withColumn("zone", F.lit(feeds.ZONE_INBOX))
    listing = wh.pending_files(chosen, feed, ledger)
    lines = feeds.read_feed(wh.spark, data_dir, feed).join(
        listing.select(F.col("file_name").alias("src_file")), "src_file", "left_semi"
    )
    return manifest, listing, lines


def _cities(wh: Warehouse, data_dir: str) -> DataFrame:
    """The stored cities, or the cities of the whole city feed."""
    if wh.exists("cities"):
        return wh.read("cities")
    return dims.clean_cities(feeds.read_feed(wh.spark, data_dir, feeds.CITIES))


def merge_antenna_positions(spark: SparkSession, data_dir: str, root: str, zone: str = feeds.ZONE_INBOX) -> DataFrame:
    """Upsert the newest readable position of every site named by the files of
    ``zone`` not merged yet; other sites keep their row.

    The state table keeps each site's newest line with its delivery order, so
    a merge is one aggregate over the current rows and the new candidates.
    The returned view places the positions in the current cities, so a new
    cities table relocates every site.
    """
    wh = Warehouse(spark, root)
    state = KeyedTable(spark, wh.path("antenna_positions"), ["antennaid"], parts=8)
    ledger = "merged/antenna_positions"
    manifest, listing, lines = _merge_batch(wh, data_dir, feeds.ANTENNAS, zone, ledger)
    if not listing.isEmpty():
        updates = dims.latest_positions_candidates(lines, manifest)
        state.merge(updates, lambda known, new: dims.merge_latest(known, new, "antennaid"))
        wh.archive(listing, ledger)
    current = state.current()
    if current is None:
        return spark.createDataFrame([], "antennaid string, intensity int, x double, y double, located_in array<string>")
    cities = _cities(wh, data_dir)
    located = dims.locate_positions(current.drop("_order"), cities)
    return located.select("antennaid", "intensity", "x", "y", "located_in")


def merge_client_attributes(spark: SparkSession, data_dir: str, root: str, zone: str = feeds.ZONE_INBOX) -> DataFrame:
    """Upsert each subscriber named by the files of ``zone`` not merged yet
    with its newest line; other subscribers keep their row."""
    wh = Warehouse(spark, root)
    state = KeyedTable(spark, wh.path("client_attributes"), ["clientid"])
    ledger = "merged/client_attributes"
    manifest, listing, lines = _merge_batch(wh, data_dir, feeds.CLIENTS, zone, ledger)
    if not listing.isEmpty():
        updates = dims.latest_client_candidates(lines, manifest)
        state.merge(updates, lambda known, new: dims.merge_latest(known, new, "clientid"))
        wh.archive(listing, ledger)
    current = state.current()
    if current is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'age' else 'string'}" for c in dims.CLIENT_COLUMNS))
    return current.select(*dims.CLIENT_COLUMNS)


def merge_city_reach(spark: SparkSession, data_dir: str, root: str, zone: str = feeds.ZONE_INBOX) -> DataFrame:
    """Add the event files of ``zone`` not merged yet to the stored summaries
    of subscribers per site and day, and estimate each city's reach from these.

    Earlier events are never read again.  Sites are placed in cities by their
    current position, so a site that moved takes all its days along.
    """
    wh = Warehouse(spark, root)
    table = KeyedTable(spark, wh.path("site_day_visitors"), visitors.SITE_DAY)
    ledger = "merged/site_day_visitors"
    _, listing, lines = _merge_batch(wh, data_dir, feeds.EVENTS, zone, ledger)
    if not listing.isEmpty():
        new = visitors.site_day_visitors(ev.clean_events(lines))
        table.merge(new, lambda known, new: new if known is None else visitors.united(new.unionByName(known), *visitors.SITE_DAY))
        wh.archive(listing, ledger)
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "cityname string, date string, week_clients bigint, total_clients bigint")
    located = current.join(FeedSet(spark, data_dir).site_cities, "antennaid")
    return visitors.rolling_reach(visitors.united(located, "cityname", "date"))


def merge_client_history(spark: SparkSession, data_dir: str, root: str, zone: str = feeds.ZONE_INBOX) -> DataFrame:
    """Merge the lines of the files of ``zone`` not merged yet into the
    validity-dated attribute history.

    Subscriber lines are kept, one part a merge, and parts of failed merges
    are never read; the versions of the subscribers the new lines name
    are rebuilt from their lines, which closes each one's previous current
    version at the first changed line, and the others are kept as they were.
    A subscriber has a few master-data lines, so the rebuild is small.
    """
    wh = Warehouse(spark, root)
    state = KeyedTable(spark, wh.path("client_history"), ["clientid"])
    ledger = "merged/client_history"
    manifest, listing, lines = _merge_batch(wh, data_dir, feeds.CLIENTS, zone, ledger)
    if not listing.isEmpty():
        data = feeds.data_lines(lines, feeds.CLIENTS)
        wh.append_run(data, "client_lines")
        stored = wh.read_runs("client_lines", data.schema, ledger, with_own=True)
        touched = data.where(F.col("clientid").isNotNull()).select("clientid").distinct()
        rebuilt = dims.client_history(stored.join(touched, "clientid", "left_semi"), manifest)
        state.merge(rebuilt)
        wh.archive(listing, ledger)
    current = state.current()
    if current is None:
        return dims.client_history(feeds.read_feed(spark, data_dir, feeds.CLIENTS).limit(0), manifest)
    return current
