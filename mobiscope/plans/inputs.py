"""Lazily built inputs shared by the queries over one folder of raw feeds.

``FeedSet`` reads the raw feed tables of a folder and derives the common
intermediate DataFrames (valid events, cities, current antenna positions and
the site-to-city map).  Nothing runs until a query asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.operators import dimensions as dims
from mobiscope.operators import events as ev
from mobiscope.sources import feeds


class FeedSet:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    # raw feeds --------------------------------------------------------
    @cached_property
    def event_lines(self) -> DataFrame:
        return feeds.read_feed(self.spark, self.data_dir, feeds.EVENTS)

    @cached_property
    def client_lines(self) -> DataFrame:
        return feeds.read_feed(self.spark, self.data_dir, feeds.CLIENTS)

    @cached_property
    def antenna_lines(self) -> DataFrame:
        return feeds.read_feed(self.spark, self.data_dir, feeds.ANTENNAS)

    @cached_property
    def city_lines(self) -> DataFrame:
        return feeds.read_feed(self.spark, self.data_dir, feeds.CITIES)

    @cached_property
    def manifest(self) -> DataFrame:
        return feeds.read_manifest(self.spark, self.data_dir)

    # events -------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        """The events table (eleven text columns)."""
        return ev.clean_events(self.event_lines)

    @cached_property
    def timed(self) -> DataFrame:
        """Valid events with ts, date text, DATE, dayofweek, hour, weekhour."""
        return ev.timed_events(self.event_lines)

    # dimensions -----------------------------------------------------------
    @cached_property
    def cities(self) -> DataFrame:
        return dims.clean_cities(self.city_lines)

    @cached_property
    def clients(self) -> DataFrame:
        return dims.clean_clients(self.client_lines)

    @cached_property
    def latest_sites(self) -> DataFrame:
        """Current position and intensity of every cell site."""
        return dims.latest_by_key(dims.latest_positions_candidates(self.antenna_lines, self.manifest), "antennaid").drop("_order")

    @cached_property
    def positions(self) -> DataFrame:
        """Current position of every cell site with ``located_in``."""
        return dims.locate_positions(self.latest_sites, self.cities)

    @cached_property
    def site_cities(self) -> DataFrame:
        """(antennaid, cityname) for every located site.

        The map has one row per (site, containing city): it grows with the
        number of cell sites, not with traffic.  Spark broadcasts it to the
        event side or shuffles both, by measured size.
        """
        return dims.antenna_cities(self.positions)

    @cached_property
    def latest_clients(self) -> DataFrame:
        latest = dims.latest_by_key(dims.latest_client_candidates(self.client_lines, self.manifest), "clientid")
        return latest.drop("_order")
