"""Jobs over one small folder of tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from comarca import jobs
from comarca.plans.contact import contact_summary
from comarca.plans.merge import merge_monthly_files
from comarca.sources.tables import CONTACT, CRIME, INCOME, POPULATION, SCHEMAS, scan_contact_answers
from tests.builders import T0, contact_rows, income_rows, report_lines

HOUR = dt.timedelta(hours=1)
FEBRUARY = dt.datetime(2020, 2, 1, 10)

# Export lines made up for the test; tokens and ids are placeholders.
ANSWERS = [
    {"session_id": "b'AA=='", "dni": "P1", "cp": "28005", "funnel_q": "Piso"},
    {"session_id": "AA", "dni": "P1", "cp": "28005 ", "funnel_q": "Alarma", "answered_at": T0 + HOUR, "loaded_at": T0 + 2 * HOUR},
    {"session_id": "BB", "dni": "P1", "cp": "28065", "funnel_q": "Piso", "answered_at": T0 + 24 * HOUR, "loaded_at": T0 + 73 * HOUR},
    {"session_id": "BB", "dni": "P2", "cp": "28065", "funnel_q": None, "answered_at": T0 + 25 * HOUR, "loaded_at": T0 + 26 * HOUR},
    {"session_id": "CC", "dni": "NA", "cp": "99999", "funnel_q": "Chalet", "answered_at": FEBRUARY, "loaded_at": FEBRUARY + HOUR},
]
INCOMES = [
    ("28005 Alcalá", None, None, "2019", "30.000"),
    ("28005 Alcalá", "2800501 Alcalá distrito 01", None, "2019", "34.000"),
    ("28005 Alcalá", None, None, "2020", "36.5"),
    ("28065 Getafe", None, None, "2019", "20.000"),
    ("28065 Getafe", None, None, "2020", "24.000"),
    ("28065 Getafe", None, None, "2020(P)", "inf"),
    ("Sin código", None, None, "2019", "500.000"),
]
REPORT = """Informe de prueba
Primer trimestre

Unidades: hechos
;;;;;
;1.-Robos con fuerza;;TOTAL INFRACCIONES PENALES;;
;Enero-marzo 2019;Enero-marzo 2020;Enero-marzo 2019;Enero-marzo 2020;
REGIÓN;35;27;38;29;
- Municipio de Alcalá;10;8;11;8;
- Municipio de Getafe ;20;15;22;17;
- Municipio de Parla;5;4;5;4;
PARLA;0;;0;0;
Parla;0;0;0;0;
- Municipio de REGIÓN;0;0;0;0;

Notas:
nota 1
nota 2
nota 3
nota 4
Fuente: prueba"""
REGISTER = [
    ("28005", "Alcalá", 2019, 1000),
    ("28005", " Alcalá", 2020, 2000),
    ("28005", " Alcalá", 2020, 2000),
    ("28065", "Getafe", 2019, 4000),
    ("28065", "Getafe", 2020, None),
    ("28106", "Parla", 2019, 0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("small"))
    lines = contact_rows(spark, ANSWERS, "a.csv")
    repeated = lines.where("line_no = 4")
    tables = {
        CONTACT: lines.unionByName(repeated),
        INCOME: income_rows(spark, INCOMES),
        CRIME: report_lines(spark, REPORT),
        POPULATION: spark.createDataFrame(REGISTER, SCHEMAS[POPULATION]),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


DAY = dt.date(2020, 1, 1)
EXPECTED = {
    "late_contact_answers": [("a.csv", 4, T0 + 24 * HOUR, T0 + 73 * HOUR, 49.0)],
    "session_answer_summary": [("AA", 2, 2, 1, 1, T0, T0 + HOUR), ("BB", 2, 1, 2, 1, T0 + 24 * HOUR, T0 + 25 * HOUR), ("CC", 1, 1, 0, 1, FEBRUARY, FEBRUARY)],
    "answer_funnel_by_session": [("AA", "Piso", "Alarma", 2, 2), ("BB", "Piso", "Piso", 1, 1), ("CC", "Chalet", "Chalet", 1, 1)],
    "repeat_respondents": [("P1", 2, 3, T0)],
    "repeated_export_lines": [("a.csv", 4, 2, True)],
    "daily_contact_volume": [(DAY, 2, 1, 1, 2), (dt.date(2020, 1, 2), 2, 1, 2, 1), (dt.date(2020, 2, 1), 1, 1, 0, 1)],
    "monthly_answer_respondents": [("28005", "Alarma", DAY, 1), ("28005", "Piso", DAY, 1), ("28065", "Piso", DAY, 1), ("99999", "Chalet", dt.date(2020, 2, 1), 0)],
    "top_postcodes_by_respondents": [("28005", 1, 2), ("28065", 2, 1), ("99999", 0, 3)],
    "respondents_by_municipality": [("28005", "Alcalá", 1), ("28065", "Getafe", 2)],
    "unmatched_municipalities": [("PARLA", "crime", 1), ("Parla", "crime", 2), ("REGIÓN", "crime", 2)],
    "unmatched_contact_postcodes": [("99999", 0, True)],
    "duplicate_crime_labels": [("Parla", 2, 1, False), ("REGIÓN", 2, 1, False)],
    "crime_region_totals_check": [
        ("report.csv", "Robos_con_fuerza_2019", 35, 35, True),
        ("report.csv", "Robos_con_fuerza_2020", 27, 27, True),
        ("report.csv", "TOTAL_INFRACCIONES_PENALES_2019", 38, 38, True),
        ("report.csv", "TOTAL_INFRACCIONES_PENALES_2020", 29, 29, True),
    ],
    "enriched_municipalities_by_year": [
        ("Alcalá", "28005", 2019, 32.0, 11, 1, 1),
        ("Alcalá", "28005", 2020, 36.5, 8, 1, 1),
        ("Getafe", "28065", 2019, 20.0, 22, 1, 2),
        ("Getafe", "28065", 2020, 24.0, 17, 1, 2),
    ],
    "income_crime_correlation": [(2019, 2, -1.0), (2020, 2, -1.0)],
    "income_crime_regression": [(2019, 2, -11 / 12, 22 + 20 * 11 / 12, 1.0), (2020, 2, -0.72, 17 + 24 * 0.72, 1.0)],
    "income_by_district": [("Alcalá", "28005", "01", 2019, 1, 1, 34.0)],
    "income_change_by_municipality": [("Alcalá", "28005", 32.0, 36.5, 4.5, 14.0625), ("Getafe", "28065", 20.0, 24.0, 4.0, 20.0)],
    "income_rows_quarantine": [
        ("28065 Getafe", None, None, "2020(P)", "inf", "period_invalid"),
        ("28065 Getafe", None, None, "2020(P)", "inf", "total_unparsable"),
        ("Sin código", None, None, "2019", "500.000", "code_missing"),
    ],
    "crime_rate_per_inhabitant": [
        ("Alcalá", 2019, 11, 1000, 11.0),
        ("Alcalá", 2020, 8, 2000, 4.0),
        ("Getafe", 2019, 22, 4000, 5.5),
        ("Getafe", 2020, 17, None, None),
        ("Parla", 2019, 5, 0, None),
    ],
    "crime_rate_by_property_type": [(2019, "Alarma", 1, 1, 11.0), (2019, "Piso", 2, 2, 8.25), (2020, "Alarma", 1, 1, 4.0), (2020, "Piso", 1, 1, 4.0)],
    "expected_crime_rates": [("Alcalá", "28005", 2019, 11.0, 11.0), ("Alcalá", "28005", 2020, 4.0, 4.0), ("Getafe", "28065", 2019, 5.5, 5.5)],
    "crime_rate_by_income": [
        (2019, 1, 1, 20.0, 20.0, 22, 4000, 5.5),
        (2019, 5, 1, 32.0, 32.0, 11, 1000, 11.0),
        (2020, 1, 1, 36.5, 36.5, 8, 2000, 4.0),
    ],
    "municipality_name_crosswalk": [
        ("Alcalá", "28005", "Alcalá", "exact"),
        ("Getafe", "28065", "Getafe", "exact"),
        ("PARLA", None, None, "none"),
        ("Parla", None, None, "none"),
    ],
    "crime_report_validation": [("report.csv", 21, 7, True, 0, 0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_gives_the_rows_worked_out_by_hand(spark, folder, name):
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, folder).collect()), key=str)
    want = sorted(EXPECTED[name], key=str)
    assert len(got) == len(want), got
    for a, b in zip(got, want):
        assert list(a) == [pytest.approx(x) if isinstance(x, float) else x for x in b]


def test_years_kept_and_change_without_the_region(spark, folder):
    assert jobs.filter_income_periods(spark, folder).count() == 6
    change = {(r["Municipio"], r["category"]): (r["change"], r["pct_change"]) for r in jobs.crime_change_by_municipality(spark, folder).collect()}
    assert change[("Getafe", "Robos_con_fuerza")] == (-5, -25.0)
    assert {m for m, _ in change} == {"Alcalá", "Getafe", "Parla", "PARLA"}


def test_folded_names_link_to_codes(spark):
    from comarca.plans.crosswalk import name_crosswalk

    crime = spark.createDataFrame([("ALCALA",), ("- Municipio de  Muñoz",), ("Parla ",)], "Municipio string")
    places = spark.createDataFrame([("1", "Alcalá"), ("2", "alcala"), ("3", "Munoz"), ("4", "Parla"), ("5", "PARLA")], "CP string, name string")
    got = sorted(tuple(r) for r in name_crosswalk(crime, places).collect())
    assert got == [
        ("- Municipio de  Muñoz", "3", "Munoz", "folded"),
        ("ALCALA", "1", "Alcalá", "folded"),
        ("ALCALA", "2", "alcala", "folded"),
        ("Parla", "4", "Parla", "exact"),
    ]


def test_bad_report_files_are_listed(spark, tmp_path):
    other = REPORT.replace("Robos con fuerza", "Hurtos").replace("Parla;5;4;5;4;", "Parla;5;x;5;4;;").replace("PARLA;0;;", "PARLA;0;1.5;")
    lines = report_lines(spark, REPORT, "a.csv").unionByName(report_lines(spark, other, "b.csv"))
    lines.write.parquet(str(tmp_path / f"{CRIME}.parquet"))
    got = sorted(tuple(r) for r in jobs.crime_report_validation(spark, str(tmp_path)).collect())
    assert got == [("a.csv", 21, 7, True, 0, 0), ("b.csv", 21, 7, False, 1, 2)]


def test_exports_hold_the_rows_once(spark, folder, tmp_path):
    out = str(tmp_path / "export")
    want = sorted(map(str, jobs.enriched_municipalities(spark, folder).collect()))
    assert sorted(map(str, jobs.enriched_municipalities_export(spark, folder, out).collect())) == want
    with pytest.raises(Exception, match="already exists"):
        jobs.enriched_municipalities_export(spark, folder, out)
    assert spark.read.csv(out, header=True).count() == len(want)


def test_more_than_a_thousand_answers(spark, tmp_path):
    rows = [("s", f"P{i % 7}", "28005", f"answer {i}") for i in range(1001)] + [("s", "P1", "28065", None)]
    contact = scan_contact_answers(contact_rows(spark, rows))
    summary = {r["CP"]: r for r in contact_summary(contact).collect()}
    assert len(summary["28005"]) == 1003
    assert summary["28005"]["total_DNIs"] == 7 and summary["28005"]["answer_1000"] == 1
    assert summary["28065"]["answer_0"] is None
    merged = merge_monthly_files(contact, str(tmp_path / "merge"))
    assert {r["CP"]: tuple(r) for r in merged.collect()} == {cp: tuple(r) for cp, r in summary.items()}


def test_empty_optional_columns_are_pruned(spark, folder):
    assert jobs.drop_empty_contact_columns(spark, folder).columns == ["source_file", "line_no", "session_id", "dni", "cp", "funnel_q", "answered_at", "loaded_at"]
