from mobiscope.functions import eventtime as et
from mobiscope.operators import events as ev
from tests.feeds_builder import feed_frame
from mobiscope.sources import feeds

CASES = [
    # (date text, valid, reason)
    ("02/03/2026-09:15:00.123", True, None),
    ("29/03/2026-02:30:00.000", True, None),
    ("31/02/2026-10:00:00.000", False, "calendar"),
    ("32/03/2026-10:00:00.000", False, "calendar"),
    ("02/03/2026-24:00:00.000", False, "calendar"),
    ("02/03/2026-10:60:00.000", False, "calendar"),
    ("2026-03-02T10:00:00.000", False, "format"),
    ("02/03/2026-10:00:00", False, "format"),
    ("02/03/2026-10:00:00.1", False, "format"),
    ("2/3/2026-10:00:00.000", False, "format"),
    (" 02/03/2026-10:00:00.000", False, "format"),
    (None, False, "missing"),
]


def test_validation_and_reasons(spark):
    rows = [(f"C{i}", d, "ANT1", "f1", i + 2) for i, (d, _, _) in enumerate(CASES)]
    rows.append(("ClientId", "Date", "AntennaId", "f1", 1))
    lines = feed_frame(spark, feeds.EVENTS, rows)
    got = {r.clientid: (r.valid, r.reason) for r in lines.select(
        "clientid", et.is_valid_event_time("date").alias("valid"), et.rejection_reason("date").alias("reason")).collect()}
    for i, (_, valid, reason) in enumerate(CASES):
        assert got[f"C{i}"] == (valid, reason), CASES[i]
    audit = ev.load_audit_counts(lines).first()
    assert (audit.lines_read, audit.lines_kept, audit.lines_rejected) == (len(CASES), 2, len(CASES) - 2)


def test_calendar_fields_ignore_session_time_zone(spark):
    lines = feed_frame(spark, feeds.EVENTS, [("C1", "29/03/2026-02:30:05.007", "A", "f", 2), ("C2", "01/03/2026-23:59:59.999", "A", "f", 3)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        rows = {r.clientid: r for r in ev.clean_events(lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    r = rows["C1"]
    assert (r.date, r.time, r.day, r.month, r.year, r.dayofweek, r.hour, r.minute, r.weekhour) == (
        "29/03/2026", "02:30:05.007", "29", "03", "2026", "7", "02", "30", "7-02")
    assert rows["C2"].weekhour == "7-23"
