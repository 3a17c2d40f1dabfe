"""Named analytic queries over the raw feeds.

Every query takes ``(spark, data_dir)`` -- the folder holding the raw feed
tables -- and returns a lazy DataFrame over the whole feeds.  Shared pieces
take a ``FeedSet`` so one query can reuse another's plan.

Scale notes that apply throughout:

* events are aggregated per (antenna, ...) or (client, ...) before they meet a
  dimension, so joins see pre-combined rows, not raw events;
* the site-to-city map is a dimension read from the antenna and city feeds;
  Spark broadcasts it when its measured size is small and otherwise shuffles
  with AQE splitting skewed partitions (one antenna carries a large share of
  all traffic);
* exact distinct counts aggregate distinct keys first; approximate ones merge
  HyperLogLog++ sketches map-side, so only sketches cross the network.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiscope.functions import eventtime as et
from mobiscope.functions import text
from mobiscope.operators import dimensions as dims
from mobiscope.operators import events as ev
from mobiscope.operators import profiles as pr
from mobiscope.operators import sequences as seq
from mobiscope.operators import visitors
from mobiscope.operators.forecast import week_forecast
from mobiscope.plans.inputs import FeedSet
from mobiscope.sources import feeds

# Relative standard deviation of the HyperLogLog++ distinct-count estimates.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Hours of a week, and the radius of the sphere on which distances are measured.
WEEK_HOURS = 168
EARTH_RADIUS_KM = 6371.0
# Share of all traffic that makes a cell site a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def _fs(spark: SparkSession, data_dir: str) -> FeedSet:
    return FeedSet(spark, data_dir)


def _top_by_count(counts: DataFrame, key: str, item: str, count: str) -> DataFrame:
    """Per ``key``: the ``item`` with the largest ``count`` (ties to the smallest
    item), its count and the key's total.  A single aggregate: the struct
    (-count, item) is smallest for the winner."""
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(item).alias("item")))
    return counts.groupBy(key).agg(best.alias("_best"), F.sum(count).alias("_total")).select(
        key,
        F.col("_best.item").alias("item"),
        (-F.col("_best.neg")).alias("count"),
        F.col("_total").alias("total"),
    )


# ------------------------------------------------------------------ events


def week_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-week profile of every (client, antenna) pair, pair-total weighting,
    slot columns h1_00 .. h7_23."""
    return pr.with_sql_slot_names(pr.week_hour_profile(_fs(spark, data_dir).events, pr.PAIR_TOTAL))


def week_hour_profile_slot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose slots hold per-hour event counts."""
    return pr.with_sql_slot_names(pr.week_hour_profile(_fs(spark, data_dir).events, pr.SLOT_COUNT))


def week_hour_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.domain_counts(spark, _fs(spark, data_dir).events)


def densify_week_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.densify(spark, _fs(spark, data_dir).events)


def pair_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pair_event_count(_fs(spark, data_dir).events)


def week_hour_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.slot_counts(_fs(spark, data_dir).events)


def normalized_week_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.normalized_shares(pr.slot_counts(_fs(spark, data_dir).events))


def event_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.load_audit_counts(_fs(spark, data_dir).event_lines)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, kept and rejected lines of every landed event file (zeros for
    files with no data lines)."""
    fs = _fs(spark, data_dir)
    per_file = feeds.data_lines(fs.event_lines, feeds.EVENTS).groupBy("src_file").agg(*ev.audit_columns())
    files = fs.manifest.where(F.col("feed") == feeds.EVENTS.name).select("file_name", "landed_at", "zone")
    joined = files.join(per_file, files.file_name == per_file.src_file, "left")
    return joined.select(
        "file_name",
        "landed_at",
        "zone",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines_read", "lines_kept", "lines_rejected")],
    )


def event_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.time_quarantine(_fs(spark, data_dir).event_lines)


def events_orphan_antennas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antenna ids named by valid events but never listed in the antenna feed."""
    fs = _fs(spark, data_dir)
    per_antenna = (
        fs.events.where(F.col("antennaid").isNotNull())
        .groupBy("antennaid")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("clientid").alias("clients"))
    )
    listed = feeds.data_lines(fs.antenna_lines, feeds.ANTENNAS).select("antennaid").where(F.col("antennaid").isNotNull())
    return per_antenna.join(listed, "antennaid", "left_anti")


def events_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids named by valid events but never listed in the client feed."""
    fs = _fs(spark, data_dir)
    per_client = (
        fs.events.where(F.col("clientid").isNotNull())
        .groupBy("clientid")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("antennaid").alias("antennas"))
    )
    listed = feeds.data_lines(fs.client_lines, feeds.CLIENTS).select("clientid").where(F.col("clientid").isNotNull())
    return per_client.join(listed, "clientid", "left_anti")


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered two or more times: copies and distinct source files."""
    valid = ev.valid_lines(_fs(spark, data_dir).event_lines)
    return (
        valid.groupBy("clientid", "date", "antennaid")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def previous_in_order(rows: DataFrame, order: str, bucket: Column, value: str) -> DataFrame:
    """Attach ``prev_<value>``: ``value`` of the row just before in ``order``.

    A global lag would sort every row in one task; instead rows are lagged
    within buckets of ``bucket`` and each bucket's first row takes the last
    value of the previous non-empty bucket (one summary row per bucket).
    """
    b = rows.withColumn("_b", bucket)
    w = Window.partitionBy("_b").orderBy(order)
    local = b.withColumn("_prev", F.lag(value).over(w))
    last = b.groupBy("_b").agg(F.max_by(value, order).alias("_last"))
    carry = last.select("_b", F.lag("_last").over(Window.orderBy("_b")).alias("_carry"))
    return (
        local.join(carry, "_b", "left")
        .withColumn(f"prev_{value}", F.coalesce("_prev", "_carry"))
        .drop("_b", "_prev", "_carry")
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event file: valid lines, lines whose time is over an hour before the
    latest earlier landing, and the oldest event time.  Files that landed at the
    same moment have the same earlier landing."""
    fs = _fs(spark, data_dir)
    files = fs.manifest.where(F.col("feed") == feeds.EVENTS.name).select("file_name", "landed_at")
    moments = previous_in_order(files.select("landed_at").distinct(), "landed_at", F.to_date("landed_at"), "landed_at")
    ordered = files.join(moments, "landed_at")
    timed = ev.timed_events(fs.event_lines, "src_file")
    per_file = timed.join(ordered, timed.src_file == ordered.file_name, "inner")
    late = F.col("prev_landed_at").isNotNull() & (F.col("ts") < F.col("prev_landed_at") - F.expr("INTERVAL 1 HOUR"))
    return per_file.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(late).alias("late_lines"),
        F.min("ts").alias("oldest_event"),
    )


def antenna_week_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _fs(spark, data_dir).events.where(F.col("antennaid").isNotNull())
    return events.groupBy("antennaid", "weekhour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("date").alias("weeks_active")
    )


def antenna_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour-of-week slot of every cell site and its share of traffic."""
    events = _fs(spark, data_dir).events.where(F.col("antennaid").isNotNull())
    counts = events.groupBy("antennaid", "weekhour").agg(F.count(F.lit(1)).alias("events"))
    top = _top_by_count(counts, "antennaid", "weekhour", "events")
    return top.select(
        "antennaid",
        F.col("total").cast("bigint").alias("total"),
        F.col("item").alias("peak_weekhour"),
        F.col("count").cast("bigint").alias("peak_events"),
        (F.col("count") / F.col("total")).alias("peak_share"),
    )


def antenna_distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _fs(spark, data_dir).events.where(F.col("antennaid").isNotNull())
    return events.groupBy("antennaid").agg(
        F.approx_count_distinct("clientid", DISTINCT_RSD).cast("bigint").alias("clients_estimate")
    )


def heavy_hitter_antennas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell sites carrying at least 1% of all traffic.

    Per-site counts are combined map-side, so the shuffle carries one row per
    site and task; the total comes from the same counts.  The counts are exact,
    which is within any error bound the report allows.
    """
    events = _fs(spark, data_dir).events.where(F.col("antennaid").isNotNull())
    counts = events.groupBy("antennaid").agg(F.count(F.lit(1)).alias("events_estimate"))
    total = counts.agg(F.sum("events_estimate")).scalar()
    return counts.where(F.col("events_estimate") >= HEAVY_HITTER_SHARE * total)


def client_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: events, active days, distinct antennas, first/last seen.

    Events are first combined per (client, date, antenna), which keeps the
    distinct counts from expanding the raw events.
    """
    timed = _fs(spark, data_dir).timed.where(F.col("clientid").isNotNull())
    daily = timed.groupBy("clientid", "date", "antennaid").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return daily.groupBy("clientid").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("antennaid").alias("antennas"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
    )


def _favourite_antenna(fs: FeedSet, when: Column, prefix: str) -> DataFrame:
    timed = fs.timed.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull() & when)
    counts = timed.groupBy("clientid", "antennaid").agg(F.count(F.lit(1)).alias("n"))
    top = _top_by_count(counts, "clientid", "antennaid", "n")
    return top.select(
        "clientid",
        F.col("item").alias(f"{prefix}_antenna"),
        F.col("count").cast("bigint").alias(f"{prefix}_events"),
        (F.col("count") / F.col("total")).alias(f"{prefix}_share"),
    )


def home_antennas(fs: FeedSet) -> DataFrame:
    return _favourite_antenna(fs, et.is_home_time(F.col("dayofweek"), F.col("hour")), "home")


def work_antennas(fs: FeedSet) -> DataFrame:
    return _favourite_antenna(fs, et.is_work_time(F.col("dayofweek"), F.col("hour")), "work")


def client_home_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home cell site: the one most used at night and on weekends."""
    return home_antennas(_fs(spark, data_dir))


def client_work_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work cell site: the one most used in weekday office hours."""
    return work_antennas(_fs(spark, data_dir))


def client_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.stays(_fs(spark, data_dir).timed)


def antenna_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that subscribers stay at each cell site, by hour of the week."""
    return seq.dwell_minutes(client_stays(spark, data_dir))


def antenna_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.transition_counts(seq.transitions(_fs(spark, data_dir).timed))


# ------------------------------------------------------------------ cities


def _events_in_cities(fs: FeedSet, events: DataFrame) -> DataFrame:
    """Attach ``cityname`` to (pre-aggregated) event rows; an event in two
    cities yields two rows, one in none yields nothing."""
    return events.where(F.col("antennaid").isNotNull()).join(fs.site_cities, "antennaid", "inner")


def city_week_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _fs(spark, data_dir)
    combined = fs.events.where(F.col("antennaid").isNotNull()).groupBy("antennaid", "weekhour", "clientid").agg(
        F.count(F.lit(1)).alias("n")
    )
    located = _events_in_cities(fs, combined)
    return located.groupBy("cityname", "weekhour").agg(
        F.sum("n").cast("bigint").alias("events"), F.count_distinct("clientid").alias("clients")
    )


def top_antennas_per_city(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest cell sites of every city by valid events."""
    fs = _fs(spark, data_dir)
    counts = fs.events.where(F.col("antennaid").isNotNull()).groupBy("antennaid").agg(F.count(F.lit(1)).alias("events"))
    located = _events_in_cities(fs, counts)
    w = Window.partitionBy("cityname").orderBy(F.col("events").desc(), F.col("antennaid").asc())
    return (
        located.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("cityname", F.col("rank").cast("int"), "antennaid", "events")
    )


def city_daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _fs(spark, data_dir)
    combined = (
        fs.events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull())
        .groupBy("antennaid", "date", "clientid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    located = _events_in_cities(fs, combined)
    return located.groupBy("cityname", "date").agg(
        F.count_distinct("clientid").alias("clients"), F.sum("n").cast("bigint").alias("events")
    )


def city_daily_active_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers per city and day, from one summary per cell site and day."""
    fs = _fs(spark, data_dir)
    located = _events_in_cities(fs, visitors.site_day_visitors(fs.events))
    city_days = visitors.united(located, "cityname", "date")
    return city_days.select("cityname", "date", F.hll_sketch_estimate("visitors").alias("clients_estimate"))


def client_event_count_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per subscriber in each city."""
    fs = _fs(spark, data_dir)
    per_site = (
        fs.events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull())
        .groupBy("antennaid", "clientid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_client = _events_in_cities(fs, per_site).groupBy("cityname", "clientid").agg(F.sum("n").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_client.groupBy("cityname").agg(F.count(F.lit(1)).alias("clients"), q.alias("_q")).select(
        "cityname",
        "clients",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def home_work_city_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _fs(spark, data_dir)
    sites = fs.site_cities
    homes = home_antennas(fs).join(
        sites.select(F.col("antennaid").alias("home_antenna"), F.col("cityname").alias("home_city")), "home_antenna"
    )
    works = work_antennas(fs).join(
        sites.select(F.col("antennaid").alias("work_antenna"), F.col("cityname").alias("work_city")), "work_antenna"
    )
    pairs = homes.select("clientid", "home_city").join(works.select("clientid", "work_city"), "clientid")
    return pairs.groupBy("home_city", "work_city").agg(F.count_distinct("clientid").alias("clients"))


def city_resident_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per city from inferred homes, against the stated population."""
    fs = _fs(spark, data_dir)
    homes = home_antennas(fs).select("clientid", F.col("home_antenna").alias("antennaid"))
    residents = _events_in_cities(fs, homes).groupBy("cityname").agg(F.count_distinct("clientid").alias("residents"))
    pop = text.digits_to_long("population")
    populations = fs.cities.groupBy("cityname").agg(
        F.min(pop).alias("_lo"), F.max(pop).alias("_hi"), F.count_if(pop.isNull()).alias("_bad")
    ).select(
        "cityname",
        F.when((F.col("_bad") == 0) & (F.col("_lo") == F.col("_hi")), F.col("_lo")).alias("population"),
    )
    joined = populations.join(residents, "cityname", "left")
    residents_col = F.coalesce(F.col("residents"), F.lit(0)).cast("bigint")
    return joined.select(
        "cityname",
        residents_col.alias("residents"),
        F.col("population").cast("bigint"),
        F.when(F.col("population") > 0, residents_col / F.col("population")).alias("penetration"),
    )


def city_visitor_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _fs(spark, data_dir)
    visits = (
        fs.events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull())
        .select("antennaid", "clientid")
        .distinct()
    )
    visitors = _events_in_cities(fs, visits).select("cityname", "clientid").distinct()
    attrs = fs.latest_clients.select("clientid", "gender", "age")
    band = F.when((F.col("age") >= 0) & (F.col("age") <= 119), (F.floor(F.col("age") / 10) * 10).cast("int"))
    return (
        visitors.join(attrs, "clientid", "left")
        .groupBy("cityname", "gender", band.alias("age_band"))
        .agg(F.count_distinct("clientid").alias("visitors"))
    )


def city_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips between cities from consecutive events at sites in
    different cities."""
    fs = _fs(spark, data_dir)
    moves = seq.transitions(fs.timed)
    sites = fs.site_cities
    from_c = sites.select(F.col("antennaid").alias("from_antenna"), F.col("cityname").alias("from_city"))
    to_c = sites.select(F.col("antennaid").alias("to_antenna"), F.col("cityname").alias("to_city"))
    trips = moves.join(from_c, "from_antenna").join(to_c, "to_antenna").where(F.col("from_city") != F.col("to_city"))
    return trips.groupBy("date", "from_city", "to_city").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("clientid").alias("clients")
    )


def client_radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius of gyration of each subscriber's event positions (planar degrees).

    Events are counted per (client, antenna) first; both passes then run over
    those counts with each site's fixed position.
    """
    fs = _fs(spark, data_dir)
    counts = (
        fs.events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull())
        .groupBy("clientid", "antennaid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    placed = counts.join(fs.positions.select("antennaid", "x", "y"), "antennaid")
    centre = placed.groupBy("clientid").agg(
        F.sum("n").alias("events"),
        (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mx"),
        (F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("my"),
    )
    sq = F.col("n") * ((F.col("x") - F.col("mx")) ** 2 + (F.col("y") - F.col("my")) ** 2)
    return (
        placed.join(centre, "clientid")
        .groupBy("clientid", "events")
        .agg(F.sqrt(F.sum(sq) / F.first("events")).alias("rg"))
        .select("clientid", F.col("events").cast("bigint"), "rg")
    )


# ---------------------------------------------------------- dimension views


def client_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.attribute_conflicts(_fs(spark, data_dir).clients)


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = _fs(spark, data_dir)
    return dims.client_history(fs.client_lines, fs.manifest)


def antennas_multi_city(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = _fs(spark, data_dir).positions
    return positions.where(F.size("located_in") >= 2).select(
        "antennaid", "x", "y", F.size("located_in").cast("int").alias("cities")
    )


def antennas_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell sites with no readable position, or lying outside every city."""
    fs = _fs(spark, data_dir)
    ids = feeds.data_lines(fs.antenna_lines, feeds.ANTENNAS).where(F.col("antennaid").isNotNull()).select("antennaid").distinct()
    placed = fs.positions.select("antennaid", "x", "y", "located_in")
    joined = ids.join(placed, "antennaid", "left")
    reason = F.when(F.col("located_in").isNull(), F.lit("no_position")).when(F.size("located_in") == 0, F.lit("outside"))
    return joined.select("antennaid", "x", "y", reason.alias("reason")).where(F.col("reason").isNotNull())


def antenna_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current position, intensity and containing cities of every cell site."""
    return _fs(spark, data_dir).positions.select("antennaid", "intensity", "x", "y", "located_in")


def client_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attributes of every subscriber, from its newest feed line."""
    return _fs(spark, data_dir).latest_clients.select(*dims.CLIENT_COLUMNS)


def antenna_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.antenna_quarantine(_fs(spark, data_dir).antenna_lines)


def city_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.city_quarantine(_fs(spark, data_dir).city_lines)


def client_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.client_quarantine(_fs(spark, data_dir).client_lines)


# Kilometres per degree of arc on a sphere of the mean Earth radius (6371.0088 km).
KM_PER_DEGREE = 6371.0088 * 3.141592653589793 / 180.0


def client_commute_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each subscriber's home and work cell sites.

    For subscribers with both an inferred home and work antenna, each placed
    at its current position: the planar distance in degrees, and an
    equirectangular estimate in kilometres (longitude scaled by the cosine of
    the mean latitude).  One row per subscriber: per-subscriber aggregates
    meet the site positions, a dimension of one row per site.
    """
    fs = _fs(spark, data_dir)
    pos = fs.positions.select("antennaid", "x", "y")
    home = home_antennas(fs).join(
        pos.select(F.col("antennaid").alias("home_antenna"), F.col("x").alias("hx"), F.col("y").alias("hy")), "home_antenna"
    )
    work = work_antennas(fs).join(
        pos.select(F.col("antennaid").alias("work_antenna"), F.col("x").alias("wx"), F.col("y").alias("wy")), "work_antenna"
    )
    pairs = home.select("clientid", "home_antenna", "hx", "hy").join(work.select("clientid", "work_antenna", "wx", "wy"), "clientid")
    dx = F.col("wx") - F.col("hx")
    dy = F.col("wy") - F.col("hy")
    east = dx * F.cos(F.radians((F.col("hy") + F.col("wy")) / 2))
    return pairs.select(
        "clientid",
        "home_antenna",
        "work_antenna",
        F.sqrt(dx * dx + dy * dy).alias("distance_deg"),
        (F.sqrt(east * east + dy * dy) * F.lit(KM_PER_DEGREE)).alias("distance_km"),
    )


def impossible_travel(spark: SparkSession, data_dir: str, least_km: float = 50.0, most_kmh: float = 300.0) -> DataFrame:
    """Subscribers seen at two sites over ``least_km`` apart, sooner after one another than ``most_kmh`` allows.

    A sign of a cloned SIM or a misplaced site.  Moves are found from events at
    sites with a position; only these moves meet the positions.
    """
    fs = _fs(spark, data_dir)
    pos = fs.positions.select("antennaid", "x", "y")
    moves = seq.transitions(fs.timed.join(pos.select("antennaid"), "antennaid", "left_semi"))
    for end in ("from", "to"):
        moves = moves.join(pos.select(F.col("antennaid").alias(f"{end}_antenna"), F.radians("x").alias(f"{end}_x"), F.radians("y").alias(f"{end}_y")), f"{end}_antenna")
    half = lambda a, b: F.sin((F.col(a) - F.col(b)) / 2) ** 2
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half("to_y", "from_y") + F.cos("from_y") * F.cos("to_y") * half("to_x", "from_x")))
    hours = F.expr("CAST(CAST(ts - prev_ts AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double") / 3600
    measured = moves.select("clientid", km.alias("km"), hours.alias("hours"))
    impossible = (F.col("km") > least_km) & (F.col("km") > most_kmh * F.col("hours"))
    found = measured.groupBy("clientid").agg(
        F.count("*").alias("moves"), F.count_if(impossible).alias("impossible_moves"), F.max(F.when(impossible, F.col("km"))).alias("longest_km")
    )
    return found.where("impossible_moves > 0")


def city_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the visitors of each city live: visitors and visit days by home city, null where it is unknown."""
    fs = _fs(spark, data_dir)
    days = fs.events.where(F.col("clientid").isNotNull() & F.col("antennaid").isNotNull()).select("antennaid", "date", "clientid").distinct()
    visits = _events_in_cities(fs, days).select("cityname", "clientid", "date").distinct().groupBy("cityname", "clientid").agg(F.count("*").alias("days"))
    sites = fs.site_cities.select(F.col("antennaid").alias("home_antenna"), F.col("cityname").alias("home_city"))
    homes = home_antennas(fs).select("clientid", "home_antenna").join(sites, "home_antenna").select("clientid", "home_city")
    return visits.join(homes, "clientid", "left").groupBy("cityname", "home_city").agg(
        F.count("*").alias("visitors"), F.sum("days").alias("visit_days")
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers share their pair of home and work site with how many others; those in groups of one stand out."""
    fs = _fs(spark, data_dir)
    home, work = home_antennas(fs).select("clientid", "home_antenna"), work_antennas(fs).select("clientid", "work_antenna")
    groups = home.join(work, "clientid", "full").groupBy("home_antenna", "work_antenna").agg(F.count("*").alias("group_size"))
    sizes = groups.groupBy("group_size").agg(F.sum("group_size").alias("clients"))
    return sizes.withColumn("share", F.col("clients") / F.sum("clients").over(Window.partitionBy()))


def antenna_outages(spark: SparkSession, data_dir: str, least_expected: float = 5.0) -> DataFrame:
    """Spells without any event at a cell site in which its usual week has at least ``least_expected``.

    Events are counted by site and clock hour first.  Hours count from 1970 on
    the wall clock, so every day has 24.
    """
    timed = _fs(spark, data_dir).timed.where(F.col("antennaid").isNotNull())
    hour = F.datediff("day", F.lit("1970-01-01").cast("date")) * 24 + F.col("hour")
    active = timed.groupBy("antennaid", hour.alias("at")).agg(F.count("*").alias("n"))
    spans = active.groupBy("antennaid").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    slots = active.groupBy("antennaid", F.pmod("at", F.lit(WEEK_HOURS)).alias("slot")).agg(F.sum("n").alias("n")).join(spans, "antennaid")
    upto = lambda end: F.floor((F.col(end) - F.col("slot")) / WEEK_HOURS)
    occurs = upto("last") - F.floor((F.col("first") - 1 - F.col("slot")) / WEEK_HOURS)
    usual = slots.select("antennaid", "slot", (F.col("n") / occurs).alias("usual"))
    before = F.lag("at").over(Window.partitionBy("antennaid").orderBy("at"))
    silent = active.select("antennaid", (before + 1).alias("begin"), F.col("at").alias("end")).where("begin < end")
    hours = silent.withColumn("slot", F.explode(F.sequence(F.col("begin"), F.col("end") - 1))).withColumn("slot", F.pmod("slot", F.lit(WEEK_HOURS)))
    expected = hours.join(usual, ["antennaid", "slot"]).groupBy("antennaid", "begin", "end").agg(F.sum("usual").alias("expected"))
    time = lambda at: F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, {at})")
    return expected.where(F.round("expected", 6) >= least_expected).select(
        "antennaid", time("begin").alias("start_time"), time("end").alias("end_time"), (F.col("end") - F.col("begin")).cast("bigint").alias("hours"), "expected"
    )


def antenna_load_forecast(spark: SparkSession, data_dir: str, monday: date = date(2026, 3, 23), weeks: int = 3) -> DataFrame:
    """Expected events of every cell site per hour of the week from ``monday`` on, from the ``weeks`` before."""
    return week_forecast(_fs(spark, data_dir).timed, monday, weeks)
