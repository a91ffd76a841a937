"""Answer paths, reach per month, and crime rates by period and size, on rows the tests build."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca import jobs
from comarca.plans.population import months_covered, rate_by_size, rate_uncertainty, similar_places


@pytest.mark.parametrize("folder_name, share", [("sf0.001", 0.01), ("odd", 0.05)])
def test_answer_paths_equal_all_subsequences(spark, data_root, folder_name, share):
    folder = os.path.join(data_root, folder_name)
    cleaned = {r.session_id: r.session_clean for r in jobs.clean_session_ids(spark, folder).collect()}
    sessions = defaultdict(set)
    for r in jobs.scan_contact_answers(spark, folder).where("funnel_q is not null and session_id is not null").collect():
        sessions[cleaned[r.session_id]].add((r.answered_at, r.source_file, r.line_no, r.funnel_q))
    assert max(map(len, sessions.values())) < 16
    counts = defaultdict(int)
    for lines in sessions.values():
        answers = [x[3] for x in sorted(lines)]
        for path in {p for n in range(2, len(answers) + 1) for p in combinations(answers, n)}:
            counts[path] += 1
    want = {p: n for p, n in counts.items() if n * 1000 >= share * 1000 * len(sessions)}
    rows = jobs.frequent_answer_paths(spark, folder, share).collect()
    assert {tuple(r.path): r.n_sessions for r in rows} == want and len(rows) == len(want) > 0
    assert all(r.share == r.n_sessions / len(sessions) for r in rows)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_year_to_date_estimates_are_close(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    people = defaultdict(set)
    contact = jobs.scan_contact_answers(spark, folder).where("cp is not null")
    for r in contact.select("cp", "answered_at", "dni").distinct().collect():
        people[r.cp.strip(), r.answered_at.year, r.answered_at.month].add(r.dni)
    got = {(r.CP, r.month.year, r.month.month): r for r in jobs.year_to_date_respondents(spark, folder).collect()}
    assert set(got) == set(people)
    for (cp, year, month), r in got.items():
        own = people[cp, year, month] - {None}
        since = set().union(*[people.get((cp, year, m), set()) for m in range(1, month + 1)]) - {None}
        assert abs(r.in_month - len(own)) <= max(1, 0.05 * len(own)) and abs(r.year_to_date - len(since)) <= max(1, 0.05 * len(since))


def test_months_of_period_labels(spark):
    labels = {"Enero-junio 2019": 6, "ENERO 2020": 1, "Enero-diciembre 2019": 12, "abril-Junio 2019": 3, "Junio-enero 2019": None, "2019": None, "Enero-": None, "Total": None, None: None}
    rows = spark.createDataFrame([(x,) for x in labels], "label string").select("label", months_covered(F.col("label")).alias("n")).collect()
    assert {r.label: r.n for r in rows} == labels


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_annual_rates_scale_the_reported_ones(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    plain = {(r.Municipio, r.year): r for r in jobs.crime_rate_per_inhabitant(spark, folder).collect()}
    yearly = {(r.Municipio, r.year): r for r in jobs.annual_crime_rates(spark, folder).collect()}
    assert set(plain) == set(yearly) and plain
    for key, r in yearly.items():
        assert r.inhabitants == plain[key].inhabitants and 1 <= r.min_months <= 12
        if r.yearly_offences is not None:
            assert plain[key].offences <= r.yearly_offences * (1 + 1e-9) <= plain[key].offences * 12 / r.min_months * (1 + 2e-9)


def test_size_classes_compare_the_same_places(spark):
    rates = [("a", 2019, 10, 1000), ("a", 2020, 20, 3000), ("b", 2019, 5, 2000), ("b", 2020, 5, 1999), ("c", 2019, 7, 900), ("d", 2019, None, 900), ("d", 2020, 1, 900), ("e", 2019, 3, 60_000), ("e", 2020, 4, 60_000)]
    rows = spark.createDataFrame(rates, "Municipio string, year int, offences long, inhabitants long").withColumn("rate_per_thousand", F.expr("1000.0D * offences / inhabitants"))
    got = sorted(tuple(r) for r in rate_by_size(rows).collect())
    assert got == [(0, 2019, 1, 10, 1000, 10.0), (0, 2020, 1, 20, 3000, 20 / 3), (2000, 2019, 1, 5, 2000, 2.5), (2000, 2020, 1, 5, 1999, 5000 / 1999), (50_000, 2019, 1, 3, 60_000, 0.05), (50_000, 2020, 1, 4, 60_000, 4000 / 60_000)]


def test_intervals_hold_most_resampled_means(spark):
    pick = np.random.RandomState(2)
    # Bands of 1, 2 and many municipalities; incomes repeat, and all of 2021 have one rate.
    rows = [(f"a{i}", 2019, float(i // 4), float(pick.gamma(2, 10))) for i in range(240)]
    rows += [("b0", 2020, 1.0, 5.0), ("b1", 2020, 2.0, 7.0), ("b2", 2020, 2.0, 9.5), *[(f"c{i}", 2021, 1.0, 0.1) for i in range(7)]]
    income = spark.createDataFrame([(f" {name}", "x", year, total) for name, year, total, _ in rows], "Municipios string, CP string, Periodo int, total_imputed double")
    rates = spark.createDataFrame([(name, year, rate) for name, year, _, rate in rows], "Municipio string, year int, rate_per_thousand double")
    got = {(r.Periodo, r.band): r for r in rate_uncertainty(income, rates).collect()}
    bands = defaultdict(list)
    for _, year, total, rate in rows:
        own = [t for _, y, t, _ in rows if y == year]
        bands[year, 1 + 3 * sum(t < total for t in own) // len(own)].append(rate)
    assert set(got) == set(bands)
    for key, own in bands.items():
        r = got[key]
        assert r.n_municipalities == len(own) and r.mean_rate == pytest.approx(np.mean(own))
        if len(set(own)) == 1:
            assert r.low == r.high == r.mean_rate
        else:
            means = pick.choice(own, (100_000, len(own))).mean(1)
            edge = 1e-9
            assert (means < r.low - edge).mean() <= 0.04 and (means <= r.low + edge).mean() >= 0.01
            assert (means > r.high + edge).mean() <= 0.04 and (means >= r.high - edge).mean() >= 0.01


def test_similar_places_form_groups(spark):
    pick = np.random.RandomState(3)
    # Three kinds of place: poor with many alarms, middling, and rich with few.
    kinds = {f"{i:05}": i % 3 for i in range(60)}
    noise = {cp: pick.uniform(-0.01, 0.01, 3).tolist() for cp in kinds}
    income = spark.createDataFrame([(f"m{cp}", cp, 2019, 1e4 * (1 + kind + noise[cp][0])) for cp, kind in kinds.items()], "Municipios string, CP string, Periodo int, total_imputed double")
    rates = spark.createDataFrame([(f"m{cp}", 2019, 30.0 - 10 * kind + noise[cp][1]) for cp, kind in kinds.items()], "Municipio string, year int, rate_per_thousand double")
    shares = spark.createDataFrame([(cp, answer, share) for cp, kind in kinds.items() for answer, share in (("Alarma", 0.5 - 0.2 * kind + noise[cp][2]), ("Piso", 1.0))], "CP string, answer string, share double")
    got = similar_places(income, rates, shares, k=3).collect()
    assert {r.CP: r.group_no - 1 for r in got} == kinds
    assert all(0 < r.distance < 0.2 for r in got)
    one = similar_places(income.limit(1), rates, shares).collect()
    assert [(r.group_no, r.distance) for r in one] == [(1, 0.0)]
    assert similar_places(income.limit(0), rates, shares).count() == 0
