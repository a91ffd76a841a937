"""Spells in a person's answers: pauses, changes of postcode and silence, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from comarca.operators.spells import number_spells
from comarca.plans.journeys import postcode_stays, silent_respondents, visits
from comarca.sources.tables import scan_contact_answers
from comarca.streaming import contact as streams
from tests.builders import contact_rows

NIGHT = dt.datetime(2020, 1, 1, 23, 45)


def answers(spark, *rows):
    """Made-up lines from (person, minutes after 23:45, postcode), loaded when they were given."""
    lines = [(person, NIGHT + dt.timedelta(minutes=minutes), cp) for person, minutes, cp in rows]
    return contact_rows(spark, [{"dni": p, "answered_at": at, "loaded_at": at, "cp": cp, "funnel_q": "Piso"} for p, at, cp in lines])


def test_spells_equal_a_walk_over_the_rows(spark):
    pick = random.Random(5)
    # One key holds half of the rows; times repeat, and many days hold a single row or none.
    rows = [(pick.choice("aaabcd"), NIGHT + dt.timedelta(hours=pick.randrange(24 * 40)), pick.choice("xxy"), i) for i in range(600)]
    want, last, spell = {}, {}, {}
    for key, at, state, i in sorted(rows, key=lambda r: (r[1], r[3])):
        before = last.get(key)
        if before is None or before[1] != state or at - before[0] > dt.timedelta(days=1):
            spell[key] = spell.get(key, 0) + 1
        last[key], want[i] = (at, state), spell[key]
    table = spark.createDataFrame(rows, "key string, at timestamp_ntz, state string, i int")

    def starts(before, this):
        return (before["state"] != this["state"]) | (F.timestamp_diff("HOUR", before["at"], this["at"]) > 24)

    got = number_spells(table, "key", ["at", "i"], starts)
    assert {r.i: r.spell for r in got.collect()} == want and sorted(got.columns) == ["at", "i", "key", "spell", "state"]
    unnamed = spark.createDataFrame([(None, NIGHT, "x", 1), ("a", None, "x", 2)], table.schema)
    assert number_spells(unnamed, "key", ["at", "i"], starts).count() == 0
    assert number_spells(table.limit(0), "key", ["at", "i"], starts).count() == 0


def test_a_pause_of_exactly_half_an_hour_ends_no_visit(spark):
    rows = answers(spark, ("p", 0, None), ("p", 30, None), ("p", 61, None), ("q", 5, None), (None, 0, None))
    got = sorted((r.dni, r.visit, r.n_lines, r.n_answers, r.n_sessions) for r in visits(rows).collect())
    assert got == [("p", 1, 2, 2, 1), ("p", 2, 1, 1, 1), ("q", 1, 1, 1, 1)]


def test_lines_without_a_postcode_do_not_end_a_stay(spark):
    rows = answers(spark, ("p", 0, "28001"), ("p", 1, "2800"), ("p", 2, None), ("p", 2000, " 28001"), ("p", 2001, "28002"), ("p", 9000, "28001"))
    got = sorted((r.dni, r.stay, r.CP, r.n_lines) for r in postcode_stays(rows).collect())
    assert got == [("p", 1, "28001", 2), ("p", 2, "28002", 1), ("p", 3, "28001", 1)]


DAY = 24 * 60
# Days on which each made-up person answers. The last answer of all is on day 200, so silences that began by day 80 count.
PEOPLE = {
    "silent": [0, 5, 50, 80],
    "twice": [0, 1, 2, 70, 71, 72],
    "sixty days apart": [0, 10, 70],
    "rarely": [0, 70],
    "lately": [79, 80, 81],
    "still there": [0, 50, 100, 150, 200],
}


@pytest.mark.parametrize("deliveries", [1, 4])
def test_silence_in_a_stream_equals_the_batch_job(spark, scratch, deliveries):
    lines = sorted((day * DAY, person) for person, days in PEOPLE.items() for day in days)
    rows = answers(spark, *[(person, minutes, None) for minutes, person in lines])
    got = sorted((r.dni, (r.first_at - NIGHT).days, (r.last_at - NIGHT).days, r.n_days) for r in silent_respondents(scan_contact_answers(rows)).collect())
    assert got == [("silent", 0, 80, 4), ("sixty days apart", 0, 70, 3), ("twice", 0, 2, 3), ("twice", 70, 72, 3)]
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    for i in range(deliveries):
        days = 201 // deliveries + 1
        part = rows.where(F.floor(F.timestamp_diff("DAY", F.lit(NIGHT).cast("timestamp_ntz"), F.col("answered_at")) / days) == i)
        part.coalesce(1).write.parquet(os.path.join(source, f"part={i}"))
        streams.silent_respondents_stream(spark, source, state)
    streamed = streams.read_silent_respondents(spark, state).collect()
    assert sorted((r.dni, (r.first_at - NIGHT).days, (r.last_at - NIGHT).days, r.n_days) for r in streamed) == got
