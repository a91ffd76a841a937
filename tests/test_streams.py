"""Streaming jobs and the monthly merge: restartable, exactly once, equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from comarca.plans.contact import QUARANTINE_REASONS, contact_summary, dedupe_contact_answers, split_quarantine
from comarca.plans.merge import merge_monthly_files
from comarca.sources.tables import SCHEMAS, CONTACT, scan_contact_answers
from comarca.streaming import contact as streams
from comarca.streaming.sinks import CommittedLog

T0 = dt.datetime(2020, 3, 1, 9, 0, 0)

# Export lines made up for the test (session tokens and person ids are not real):
# repeated lines, a shared id, blank and malformed postcodes, a line loaded weeks
# late and one loaded beyond the sixty-day limit.
LINES = [
    ("f1.csv", 2, "b'QUJD=='", "00000001R", "28005", "Piso", 0, 1),
    ("f1.csv", 3, "b'QUJD=='", "00000001R", "28005", "Alarma", 0, 2),
    ("f1.csv", 3, "b'QUJD=='", "00000001R", "28005", "Alarma", 0, 2),
    ("f1.csv", 4, "QUJD", "00000000T", " 28005", "Piso", 1, 3),
    ("f1.csv", 5, "b\"RE==\"", "NA", "28065", "Chalet", 2, 4),
    ("f2.csv", 2, "b'SktM'", "00000000T", "28065", None, 30, 31),
    ("f2.csv", 3, "b'SktM'", "00000002W", "  ", "Piso", 30, 32),
    ("f2.csv", 4, "b'TU5P'", "00000003A", "2800", "Ático", 40, 41),
    ("f2.csv", 5, "b'TU5P'", "00000004G", "28005", "Ático", 45, 45 + 24 * 21),
    ("f3.csv", 2, "b'WFla'", "00000005M", "28005", "Piso", 50, 50 + 24 * 70),
    ("f3.csv", 2, "b'WFla'", "00000005M", "28005", "Piso", 50, 50 + 24 * 70),
]


def table(spark, lines):
    rows = [
        (f, n, s, d, c, q, T0 + dt.timedelta(hours=a), T0 + dt.timedelta(hours=lo), None, None)
        for f, n, s, d, c, q, a, lo in lines
    ]
    return spark.createDataFrame(rows, SCHEMAS[CONTACT])


def deliver(spark, lines, source, name):
    table(spark, lines).coalesce(1).write.parquet(os.path.join(source, name))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def delivered(spark, scratch):
    """Run a stream over two deliveries with a stop in between; return (state, source)."""
    source = os.path.join(scratch, "source")

    def run(start):
        state = os.path.join(scratch, "state")
        ordered = sorted(LINES, key=lambda line: line[7])
        deliver(spark, ordered[:5], source, "part=0")
        start(spark, source, state)
        deliver(spark, ordered[5:], source, "part=1")
        start(spark, source, state)
        start(spark, source, state)
        return state

    return run


def test_summary_stream_equals_batch(spark, delivered):
    state = delivered(streams.contact_summary_stream)
    batch = contact_summary(scan_contact_answers(table(spark, LINES)))
    assert sorted_rows(streams.read_contact_summary(spark, state)) == sorted_rows(batch)


def test_dedupe_stream_keeps_first_line(spark, delivered):
    state = delivered(streams.contact_dedupe_stream)
    batch = dedupe_contact_answers(scan_contact_answers(table(spark, LINES)))
    got = streams.read_contact_dedupe(spark, state).select(*batch.columns)
    assert sorted_rows(got) == sorted_rows(batch)


def test_quarantine_stream_equals_batch(spark, delivered):
    state = delivered(streams.contact_quarantine_stream)
    _, bad = split_quarantine(scan_contact_answers(table(spark, LINES)))
    assert sorted_rows(streams.read_contact_quarantine(spark, state)) == sorted_rows(bad)
    reasons = {r["reason"] for r in bad.collect()}
    assert reasons == set(QUARANTINE_REASONS)


def test_daily_respondents_stream(spark, delivered):
    state = delivered(streams.daily_respondents_stream)
    got = {(r["CP"], r["day"].isoformat()): r["respondents"] for r in streams.read_daily_respondents(spark, state).collect()}
    assert got == {
        ("28005", "2020-03-01"): 2,
        ("28065", "2020-03-02"): 1,
        ("", "2020-03-02"): 1,
        ("2800", "2020-03-03"): 1,
        ("28005", "2020-03-03"): 2,
    }


def test_hourly_stream_drops_lines_beyond_sixty_days(spark, delivered):
    state = delivered(streams.hourly_answers_stream)
    got = {(r["CP"], r["window_start"].hour, r["window_start"].day): r["n_lines"] for r in streams.read_hourly_answers(spark, state).collect()}
    assert got[("28005", 9, 1)] == 2
    assert got[("28005", 10, 1)] == 1
    assert ("28005", 11, 3) not in got
    assert got[("28005", 6, 3)] == 1


def test_answer_dated_in_the_future_removes_no_other_line(spark, scratch):
    # Made-up lines: the first claims an answer half a year after it was loaded.
    lines = [
        ("f1.csv", 2, "b'QUJD=='", "00000001R", "28005", "Piso", 24 * 180, 1),
        ("f2.csv", 2, "b'QUJD=='", "00000001R", "28005", "Piso", 24, 48),
    ]
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    for i, line in enumerate(lines):
        deliver(spark, [line], source, f"part={i}")
        streams.hourly_answers_stream(spark, source, state)
    assert sum(r["n_lines"] for r in streams.read_hourly_answers(spark, state).collect()) == 2


def test_dedupe_stream_orders_by_load_time_before_file_name(spark, scratch):
    # Made-up lines: the file that sorts first was loaded last.
    lines = [
        ("a.csv", 2, "late", "00000001R", "28005", "Piso", 1, 90),
        ("b.csv", 7, "early", "00000001R", "28005", "Piso", 1, 10),
    ]
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    deliver(spark, lines, source, "part=0")
    streams.contact_dedupe_stream(spark, source, state)
    assert [r["session_id"] for r in streams.read_contact_dedupe(spark, state).collect()] == ["early"]


def test_monthly_merge_is_exactly_once(spark, scratch):
    contact = scan_contact_answers(table(spark, LINES))
    state = os.path.join(scratch, "merge")
    merge_monthly_files(contact.where("source_file = 'f1.csv'"), state)
    merge_monthly_files(contact.where("source_file <= 'f2.csv'"), state)
    merge_monthly_files(contact, state)
    again = merge_monthly_files(contact, state)
    assert sorted_rows(again) == sorted_rows(contact_summary(contact))


def test_monthly_merge_ignores_an_uncommitted_attempt(spark, scratch):
    contact = scan_contact_answers(table(spark, LINES))
    state = os.path.join(scratch, "merge")
    merge_monthly_files(contact.where("source_file = 'f1.csv'"), state)
    # An attempt that wrote its triples but failed before its log entry.
    leftover = spark.createDataFrame([("28005", None, "00000099X", "f2.csv")], "CP string, answer string, dni string, source_file string")
    leftover.write.parquet(os.path.join(state, "seen", "attempt=failed"))
    result = merge_monthly_files(contact, state)
    assert sorted_rows(result) == sorted_rows(contact_summary(contact))


def test_hourly_windows_follow_stored_hours_in_any_session_zone(spark, delivered):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        state = delivered(streams.hourly_answers_stream)
        got = {(r["CP"], str(r["window_start"])) for r in streams.read_hourly_answers(spark, state).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ("28005", "2020-03-01 09:00:00") in got
    assert ("28005", "2020-03-03 06:00:00") in got


def test_a_batch_written_twice_counts_once(spark, scratch):
    log = CommittedLog(os.path.join(scratch, "log"))
    schema = "k string, n long"
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    for _ in range(2):
        log.write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 1)
    assert sorted(tuple(r) for r in log.latest(spark, ["k"], schema).collect()) == [("a", 1), ("b", 5), ("c", 1)]
    assert log.rows(spark, schema).count() == 4
