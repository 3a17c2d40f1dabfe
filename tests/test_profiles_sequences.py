import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from mobiscope.functions.weekhours import SLOT_LABELS
from mobiscope.operators import events as ev
from mobiscope.operators import profiles as pr
from mobiscope.operators import sequences as seq
from mobiscope.sources import feeds
from tests.feeds_builder import feed_frame

FMT = "%d/%m/%Y-%H:%M:%S.%f"


def _text(t: datetime) -> str:
    return t.strftime(FMT)[:-3]


def test_profile_weightings(spark):
    rows = [
        ("C1", "02/03/2026-11:05:00.000", "A", "f", 2),  # Monday 11h
        ("C1", "02/03/2026-11:45:00.000", "A", "f", 3),  # Monday 11h
        ("C1", "03/03/2026-09:00:00.000", "A", "f", 4),  # Tuesday 09h
        (None, "03/03/2026-09:00:00.000", "A", "f", 5),  # null client: no profile
        ("C2", "bad", "A", "f", 6),
    ]
    events = ev.clean_events(feed_frame(spark, feeds.EVENTS, rows))
    total = pr.week_hour_profile(events, pr.PAIR_TOTAL)
    count = pr.week_hour_profile(events, pr.SLOT_COUNT)
    assert total.columns == ["clientid", "antennaid", *SLOT_LABELS]
    t = total.collect()
    c = count.collect()
    assert len(t) == 1 and len(c) == 1
    assert (t[0]["1-11"], t[0]["2-09"], t[0]["1-10"]) == (3, 3, 0)
    assert (c[0]["1-11"], c[0]["2-09"], c[0]["1-10"]) == (2, 1, 0)
    domain = pr.domain_counts(spark, events).collect()
    assert len(domain) == 168 and sum(r.events for r in domain) == 4


def _brute_stays(events, gap=timedelta(minutes=30)):
    out = []
    by_client = {}
    for c, a, t in events:
        by_client.setdefault(c, []).append((t, a))
    for c, evs in by_client.items():
        evs.sort()
        cur = None
        for t, a in evs:
            if cur and cur[1] == a and t - cur[3] <= gap:
                cur[3] = t
                cur[4] += 1
            else:
                if cur:
                    out.append(tuple(cur))
                cur = [c, a, t, t, 1]
        out.append(tuple(cur))
    return sorted(out)


def _brute_moves(events):
    moves = {}
    by_client = {}
    for c, a, t in events:
        by_client.setdefault(c, []).append((t, a))
    for c, evs in by_client.items():
        evs.sort()
        for (_, a), (_, b) in zip(evs, evs[1:]):
            if a != b:
                moves.setdefault((a, b), [0, set()])
                moves[(a, b)][0] += 1
                moves[(a, b)][1].add(c)
    return sorted((a, b, n, len(cs)) for (a, b), (n, cs) in moves.items())


def test_stays_and_transitions_match_brute_force(spark):
    rng = random.Random(7)
    base = datetime(2026, 3, 2, 0, 0)
    events = []
    for c in ["C1", "C2", "C3"]:
        t = base
        for _ in range(400):
            t += timedelta(minutes=rng.choice([1, 5, 20, 29, 30, 31, 45, 90, 600]), milliseconds=rng.randrange(1000))
            a = rng.choice(["A1", "A2", "A3"])
            events.append((c, a, t))
            if rng.random() < 0.1:  # a repeated line
                events.append((c, a, t))
    # Lines arrive out of order; the result must not depend on it.
    rng.shuffle(events)
    rows = [(c, _text(t), a, "f", i + 2) for i, (c, a, t) in enumerate(events)]
    rows.append((None, _text(base), "A1", "f", 1))
    timed = ev.timed_events(feed_frame(spark, feeds.EVENTS, rows))
    got = sorted(tuple(r) for r in seq.stays(timed).collect())
    exp = [(c, a, s.replace(microsecond=s.microsecond // 1000 * 1000), e, n) for c, a, s, e, n in _brute_stays(events)]
    assert [tuple(x[:2]) + (x[4],) for x in got] == [tuple(x[:2]) + (x[4],) for x in exp]
    assert len(got) == len(exp)
    moves = sorted(tuple(r) for r in seq.transition_counts(seq.transitions(timed)).collect())
    assert moves == _brute_moves(events)


def test_pair_event_count_groups_nulls(spark):
    rows = [("C1", "02/03/2026-11:05:00.000", None, "f", 2), ("C1", "02/03/2026-11:06:00.000", None, "f", 3), (None, "02/03/2026-11:07:00.000", None, "f", 4)]
    events = ev.clean_events(feed_frame(spark, feeds.EVENTS, rows))
    got = sorted((r.clientid or "", r.pair_count) for r in pr.pair_event_count(events).collect())
    assert got == [("", 1), ("C1", 2), ("C1", 2)]
    shares = pr.normalized_shares(pr.slot_counts(events))
    assert shares.count() == 0
    assert events.agg(F.count("*")).first()[0] == 3
