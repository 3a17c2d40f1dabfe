"""Enriched events, presence, reach, pseudonyms and segment changes on hand-worked and random rows."""
from __future__ import annotations

import hashlib
import hmac
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mobiscope.functions.pseudonym import Pseudonyms
from mobiscope.operators import reach
from mobiscope.operators import sequences as seq
from mobiscope.plans import jobs, segmentation
from mobiscope.sources import feeds
from mobiscope.sources.warehouse import Warehouse
from tests.feeds_builder import MANIFEST_SCHEMA, feed_frame, write_folder

CITY = ("Town", "100", "0,0", "4,0", "4,4", "0,4", "0,2")


def test_events_get_the_line_in_force(spark, scratch_dir):
    at = lambda day, hour=0: datetime(2026, 3, day, hour)
    files = [("k1", "clients", at(2, 12)), ("k2", "clients", at(4)), ("k3", "clients", at(4)), ("a1", "antennas", at(3)), ("a2", "antennas", at(5)), ("e1", "events", at(6)), ("c1", "cities", at(1))]
    client = lambda age, file, line: ("C1", age, "F", "ES", "single", "low", file, line)
    times = ["01/03/2026-00:00:00.000", "02/03/2026-12:00:00.000", "04/03/2026-00:00:00.000", "05/03/2026-00:00:00.001"]
    events = [("C1", t, "A1", "e1", i + 1) for i, t in enumerate(times)]
    events += [("c1", times[0], "A9", "e1", 5), (None, times[3], None, "e1", 6), ("C1", "bad", "A1", "e1", 7), events[0][:3] + ("e1", 8)]
    data = write_folder(spark, f"{scratch_dir}/data", {
        "event_feed": feed_frame(spark, feeds.EVENTS, events),
        "city_feed": feed_frame(spark, feeds.CITIES, [(*CITY, "c1", 1)]),
        # The second line of the site cannot be read, so the first stays in force until the fifth.
        "antenna_feed": feed_frame(spark, feeds.ANTENNAS, [("A1", "5", "1.0", "1.0", "a1", 1), ("A1", "5", "?", "1.0", "a1", 2), ("A1", "5", "9.0", "9.0", "a2", 1)]),
        # Of the lines before the first landing the earliest counts, later the newest.
        "client_feed": feed_frame(spark, feeds.CLIENTS, [client("1", "k1", 1), client("2", "k1", 2), client("3", "k2", 9), client("4", "k3", 1)]),
        "landed_files": spark.createDataFrame([(*f, "archive") for f in files], MANIFEST_SCHEMA),
    })
    found = {r.line_no: (r.age, r.x, r.located_in) for r in jobs.enriched_events(spark, data, f"{scratch_dir}/wh").collect()}
    town = (1.0, ["Town"])
    assert found == {1: (1, *town), 2: (2, *town), 3: (4, *town), 4: (4, 9.0, []), 5: (None, None, None), 6: (None, None, None), 8: (1, *town)}


def test_presence_is_divided_at_clock_hours(spark):
    stays = [
        ("A1", datetime(2026, 3, 1, 23, 30), datetime(2026, 3, 2, 1, 0, 0, 500000)),  # Sunday night into Monday
        ("A1", datetime(2026, 3, 29, 1, 50), datetime(2026, 3, 29, 3, 5)),  # the night clocks change
        ("A1", datetime(2026, 3, 9, 0, 10), datetime(2026, 3, 9, 0, 10)),  # a single instant
        ("A2", datetime(1969, 12, 31, 23, 59), datetime(1970, 1, 1, 0, 1)),
    ]
    table = spark.createDataFrame(stays, "antennaid string, start_time timestamp_ntz, end_time timestamp_ntz")
    found = {(r.antennaid, r.weekhour): r.minutes for r in seq.dwell_minutes(table).collect()}
    expected = {("A1", "7-23"): 30, ("A1", "1-00"): 60, ("A1", "1-01"): 0.5 / 60, ("A1", "7-01"): 10, ("A1", "7-02"): 60, ("A1", "7-03"): 5}
    assert found == pytest.approx(expected | {("A2", "3-23"): 1, ("A2", "4-00"): 1})


def greedy(visits: set[tuple[str, str]], sites: int) -> list[tuple]:
    reached, plan = set(), []
    everyone = len({c for _, c in visits})
    for step in range(1, sites + 1):
        adds = {a: len({c for b, c in visits if b == a} - reached) for a in {a for a, _ in visits}}
        site = min(adds, key=lambda a: (-adds[a], a))
        if not adds[site]:
            break
        reached |= {c for a, c in visits if a == site}
        plan.append((step, site, adds[site], len(reached), len(reached) / everyone))
    return plan


def test_reach_equals_plain_greedy_choice(spark, scratch_dir):
    pick = random.Random(3)
    visits = {(f"A{pick.randint(1, 30) ** 2 % 37}", f"C{int(pick.expovariate(0.02))}") for _ in range(900)}
    visits |= {("B0", f"C{i}") for i in range(5)} | {("B1", "only here")}
    rows = [(c, a) for a, c in visits] * 2 + [(None, "A1"), ("C1", None)]
    events = spark.createDataFrame(rows, "clientid string, antennaid string")
    for sites, look, candidates in ((20, 3, 4), (100, 16, 4096)):
        plan = reach.reach_plan(Warehouse(spark, f"{scratch_dir}/{sites}"), events, sites, look, candidates)
        assert [tuple(r) for r in plan.orderBy("step").collect()] == greedy(visits, sites)
    assert reach.reach_plan(Warehouse(spark, f"{scratch_dir}/none"), events.limit(0)).count() == 0


def test_pseudonyms_are_keyed_hashes_and_hide_the_secret(spark, scratch_dir):
    secret = b"made-up secret for the test"
    ids = ["C1", "c1", "C1 ", "", None, "Ñ" * 400]
    rows = spark.createDataFrame([(i,) for i in ids], "clientid string")
    for key in (secret, secret * 5):
        named = rows.select("clientid", Pseudonyms(spark, key).of(F.col("clientid")).alias("client_key"))
        found = {r.clientid: r.client_key for r in named.collect()}
        assert found == {i: i if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids}
        plan = named._jdf.queryExecution().toString().lower()
        padded = key.ljust(64, b"\0") if len(key) <= 64 else hashlib.sha256(key).digest().ljust(64, b"\0")
        for told in (key, *(bytes(b ^ pad for b in padded) for pad in (0x36, 0x5C))):
            assert told[:20].hex() not in plan and told[:20].decode("latin-1").lower() not in plan and str(list(told[:6]))[1:-1] not in plan
    with pytest.raises(ValueError):
        Pseudonyms(spark, b"")


def test_exports_share_keys_and_hold_no_id(spark, scratch_dir):
    data = write_folder(spark, f"{scratch_dir}/data", {
        "event_feed": feed_frame(spark, feeds.EVENTS, [("C1", "02/03/2026-10:00:00.000", "A1", "e", 1)] * 2 + [("C2", "bad", "A1", "e", 3)]),
        "client_feed": feed_frame(spark, feeds.CLIENTS, [("C1", "41", "F", "ES", "single", "low", "k", 1), (None, "4", None, None, None, None, "k", 2)]),
    })
    events = jobs.pseudonymous_export(spark, data, f"{scratch_dir}/wh", b"made-up").collect()
    clients = Warehouse(spark, f"{scratch_dir}/wh").read("export/clients").collect()
    assert [r.antennaid for r in events] == ["A1", "A1"] and {r.client_key for r in clients} == {events[0].client_key, None}
    assert not any("C1" in str(tuple(r)) for r in [*events, *clients])


def test_segments_of_two_runs_are_matched(spark, scratch_dir):
    # Busy and quiet subscribers at one site; two of them change between the runs.
    events, line = [], 0
    for file, busy in (("e1", {0, 1, 2}), ("e2", {0, 1, 3})):
        for client in range(8):
            for i in range(40 if client in busy else 1):
                line += 1
                events.append((f"C{client}", f"0{2 + i % 5}/03/2026-21:{i:02d}:00.000", "A1", file, line))
    events.append(("C9", "02/03/2026-21:00:00.000", "A1", "e2", line + 1))  # in one run only
    data = write_folder(spark, f"{scratch_dir}/data", {
        "event_feed": feed_frame(spark, feeds.EVENTS, events),
        "landed_files": spark.createDataFrame([("e1", "events", datetime(2026, 3, 8), "archive"), ("e2", "events", datetime(2026, 3, 9), "inbox")], MANIFEST_SCHEMA),
    })
    for seed in (1, 2, 3):
        found = segmentation.segment_transition_rate(spark, data, f"{scratch_dir}/{seed}", seed).collect()
        assert {(r.segment_before, r.segment_after): (r.clients, r.share) for r in found} == {(0, 0): (4, 0.5), (1, 1): (2, 0.25), (0, 1): (1, 0.125), (1, 0): (1, 0.125)}
