"""Cleaning of the dimension feeds: cities, cell sites and subscribers.

* Cities: distinct raw lines, five ``lon,lat`` vertices parsed into doubles and
  a stable 64-bit id hashed from the raw text, so reloading the same cities
  gives the same ids and located cell sites never point at stale ones.
* Cell sites: every line typed, paired with every city containing it.
* Subscribers: typed lines, distinct over all six typed fields.

Each feed also has a quarantine of the lines that cannot be read, with the
reason, and the latest-state views used by the analytics: the newest readable
position of each site and the newest attributes of each subscriber.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiscope.functions import text
from mobiscope.operators.spatial import locate_points
from mobiscope.sources.feeds import ANTENNAS, CITIES, CLIENTS, data_lines, landing_order_key, with_landing_order

CITY_COLUMNS = [
    "cityname",
    "population",
    "lat1",
    "lon1",
    "lat2",
    "lon2",
    "lat3",
    "lon3",
    "lat4",
    "lon4",
    "lat5",
    "lon5",
    "cityid",
]
ANTENNA_COLUMNS = ["antennaid", "intensity", "x", "y", "cityid"]
CLIENT_COLUMNS = ["clientid", "age", "gender", "nationality", "civilstatus", "socioeconomiclevel"]
CLIENT_ATTRIBUTES = CLIENT_COLUMNS[1:]
VERTEX_FIELDS = ["x1", "x2", "x3", "x4", "x5"]


# ---------------------------------------------------------------- cities


def city_id(fields: list[str]) -> Column:
    """Stable bigint id of a raw city line, hashed from its exact text.

    Each field is hashed with its null flag, so moving a null between fields
    changes the id.
    """
    parts: list[Column] = []
    for f in fields:
        parts += [F.col(f), F.col(f).isNull()]
    return F.xxhash64(*parts)


def parse_city(lines: DataFrame) -> DataFrame:
    """Typed city rows (one per input row) in the stored column order."""
    cols: list[Column] = [F.col("cityname"), F.col("population")]
    for i, field in enumerate(VERTEX_FIELDS, start=1):
        lon, lat = text.split_lon_lat(field)
        cols += [lat.alias(f"lat{i}"), lon.alias(f"lon{i}")]
    cols.append(city_id(list(CITIES.fields)).alias("cityid"))
    return lines.select(*cols)


def clean_cities(lines: DataFrame) -> DataFrame:
    """The cities table: one row per distinct raw line (exact text)."""
    distinct = data_lines(lines, CITIES).select(*CITIES.fields).distinct()
    return parse_city(distinct)


def city_quarantine(lines: DataFrame) -> DataFrame:
    """City lines whose boundary or population cannot be read."""
    readable = F.lit(True)
    for field in VERTEX_FIELDS:
        lon, lat = text.split_lon_lat(field)
        readable = readable & lon.isNotNull() & lat.isNotNull()
    reason = F.when(~readable, F.lit("geometry")).when(~text.is_digits_text("population"), F.lit("population"))
    return (
        data_lines(lines, CITIES)
        .select("src_file", "line_no", "cityname", "population", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- cell sites


def typed_antennas(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every antenna data line typed: intensity int, x and y doubles."""
    return data_lines(lines, ANTENNAS).select(
        "antennaid",
        text.to_int("intensity").alias("intensity"),
        text.to_double("x").alias("x"),
        text.to_double("y").alias("y"),
        *[F.col(k) for k in keep],
    )


def locate_sites(sites: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per (typed antenna line, city containing it), antennas-table columns."""
    located = locate_points(sites, cities)
    return located.select(*ANTENNA_COLUMNS)


def clean_antennas(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """The antennas table: one row per (antenna line, city containing it)."""
    return locate_sites(typed_antennas(lines), cities)


def antenna_quarantine(lines: DataFrame) -> DataFrame:
    """Antenna lines whose coordinates or intensity cannot be read."""
    coords_ok = text.is_decimal_text("x") & text.is_decimal_text("y")
    intensity_bad = F.col("intensity").isNotNull() & ~F.col("intensity").rlike(r"^[+-]?\d+\z")
    reason = F.when(~coords_ok, F.lit("coordinates")).when(intensity_bad, F.lit("intensity"))
    return (
        data_lines(lines, ANTENNAS)
        .select("src_file", "line_no", "antennaid", "intensity", "x", "y", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_positions_candidates(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Readable antenna lines with their delivery order key ``_order``."""
    readable = data_lines(lines, ANTENNAS).where(
        F.col("antennaid").isNotNull() & text.is_decimal_text("x") & text.is_decimal_text("y")
    )
    typed = with_landing_order(readable, manifest).select(
        "antennaid",
        text.to_int("intensity").alias("intensity"),
        text.to_double("x").alias("x"),
        text.to_double("y").alias("y"),
        landing_order_key().alias("_order"),
    )
    return typed


def latest_by_key(rows: DataFrame, key: str, order: str = "_order") -> DataFrame:
    """Keep, per key, the row with the greatest order value.

    ``max_by`` is an ordinary aggregate: each task keeps one candidate per key
    before the shuffle, so a key delivered a million times costs one row.
    """
    value_cols = [c for c in rows.columns if c != key]
    packed = F.struct(*[F.col(c) for c in value_cols])
    return (
        rows.groupBy(key)
        .agg(F.max_by(packed, F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
    )


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace ``current`` rows with the same key
    when they are newer; keys absent from ``updates`` are unchanged."""
    if current is None:
        return latest_by_key(updates, key)
    return latest_by_key(current.unionByName(updates), key)


def locate_positions(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach ``located_in``: the ascending distinct names of containing cities
    (empty when none)."""
    inside = locate_points(positions.select("x", "y").distinct(), cities.select("cityname", *CITY_COLUMNS[2:12]))
    names = inside.groupBy("x", "y").agg(F.array_sort(F.collect_set("cityname")).alias("located_in"))
    return positions.join(names, ["x", "y"], "left").select(*positions.columns, "located_in").withColumn(
        "located_in", F.coalesce(F.col("located_in"), F.array().cast("array<string>"))
    )


def antenna_cities(positions: DataFrame) -> DataFrame:
    """(antennaid, cityname) pairs of located positions: the site-to-city map."""
    return positions.select("antennaid", F.explode("located_in").alias("cityname"))


# ---------------------------------------------------------------- subscribers


def typed_clients(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every client data line typed: age an integer or null, the rest as text."""
    return data_lines(lines, CLIENTS).select(
        "clientid",
        text.to_int("age").alias("age"),
        "gender",
        "nationality",
        "civilstatus",
        "socioeconomiclevel",
        *[F.col(k) for k in keep],
    )


def clean_clients(lines: DataFrame) -> DataFrame:
    """The clients table: distinct typed rows; a changed subscriber keeps one
    row per version."""
    return typed_clients(lines).distinct()


def client_quarantine(lines: DataFrame) -> DataFrame:
    """Client lines with no id or an age that is not an integer."""
    reason = F.when(F.col("clientid").isNull(), F.lit("clientid")).when(
        F.col("age").isNotNull() & ~text.is_integer_text("age"), F.lit("age")
    )
    return (
        data_lines(lines, CLIENTS)
        .select("src_file", "line_no", "clientid", "age", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_client_candidates(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    typed = typed_clients(lines, keep=("src_file", "line_no")).where(F.col("clientid").isNotNull())
    return with_landing_order(typed, manifest).select(*CLIENT_COLUMNS, landing_order_key().alias("_order"))


def attribute_conflicts(clients: DataFrame) -> DataFrame:
    """Subscribers with two or more distinct typed versions (null id included)."""
    return (
        clients.groupBy("clientid")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def client_history(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validity-dated versions of subscriber attributes.

    Lines of a subscriber are ordered by delivery; a line opens a version when
    its typed attributes differ from the previous line's (nulls equal).  The
    window holds one subscriber's master-data lines, a handful per delivery.
    """
    typed = typed_clients(lines, keep=("src_file", "line_no")).where(F.col("clientid").isNotNull())
    ordered = with_landing_order(typed, manifest)
    w = Window.partitionBy("clientid").orderBy("landed_at", "src_file", "line_no")
    attrs = F.struct(*[F.col(a) for a in CLIENT_ATTRIBUTES])
    prev = F.lag(attrs).over(w)
    starts = ordered.select(
        "clientid", *CLIENT_ATTRIBUTES, "landed_at", "src_file", "line_no",
        (prev.isNull() | ~prev.eqNullSafe(attrs)).alias("_new"),
    ).where("_new")
    w2 = Window.partitionBy("clientid").orderBy("landed_at", "src_file", "line_no")
    return starts.select(
        *CLIENT_COLUMNS,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(w2).alias("valid_to"),
    )
