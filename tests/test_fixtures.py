"""Hand-derived cases: small reports, contact answers and income rows with known results."""

from __future__ import annotations

import pytest

from comarca.plans.contact import contact_summary
from comarca.plans.enriched import enriched_municipalities, join_contacts, join_income_crime
from comarca.plans.income import impute_rows, income_summary
from comarca.sources.reports import ReportLayout, crime_table, report_columns, trim_report_lines
from comarca.sources.tables import scan_contact_answers, scan_income_rows
from tests.builders import contact_rows, income_rows, report_lines

MINIMAL_REPORT = """Skip line 1
Skip line 2
Skip line 3
Skip line 4
Skip line 5
1.-Test;Unnamed: 1
Enero-marzo 2019;Enero-marzo 2020
Test Municipio;10"""

REPORT = """Informe de prueba
Primer trimestre

Unidades: hechos
;;;;;;;
;1.-Robos con fuerza;;5.1.-Agresión leve;;TOTAL INFRACCIONES PENALES;;
;Enero-marzo 2019;Enero-marzo 2020;Enero-marzo 2019;Enero-marzo 2020;Enero-marzo 2019;Enero-marzo 2020;
REGIÓN;60;45;6;3;66;48;
- Municipio de Alcalá;10;8;1;0;11;8;
- Municipio de Getafe ;20;15;2;1;22;16;
- Municipio de Parla;5;4;0;0;5;4;
- Municipio de Pinto;25;18;3;2;28;20;

Notas:
nota 1
nota 2
nota 3
nota 4
Fuente: prueba"""

# Contact lines made up for the test; ids and tokens are placeholders.
CONTACT = [
    ("b'QUJD=='", "A1", "28005", "Piso"),
    ("b'QUJD=='", "A1", "28005", "Piso"),
    ("b'QUJD=='", "A1", "28005", "Alarma"),
    ("b'REVG='", "B2", "28005", "Piso"),
    ("R0hJ", "C3", "28005", ""),
    ("b'SktM'", "D4", "28065", ""),
    ("b'TU5P'", "", "28999", "Chalet"),
]

INCOME = [
    ("28005 Alcalá", None, None, "2019", "30.000"),
    ("28005 Alcalá", "2800501 Alcalá distrito 01", None, "2019", "34.000"),
    ("28005 Alcalá", "2800501 Alcalá distrito 01", "2800501001 Alcalá sección 01001", "2019", "."),
    ("28005 Alcalá", "2800501 Alcalá distrito 01", "2800501002 Alcalá sección 01002", "2019", ""),
    ("28005 Alcalá", None, None, "2020", "36.500"),
    ("28005 Alcalá", None, None, "2018", "99.000"),
    ("28065 Getafe", None, None, "2019", "20.000"),
    ("28065 Getafe", None, None, "2020", ".."),
    ("28106 Parla", None, None, "2019", "1.234.567"),
    ("28106 Parla", None, None, "2020", "24.000"),
    ("28900 Aldea", None, None, "2019", "31.000"),
    ("Sin código", None, None, "2019", "500.000"),
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_minimal_report_footer_takes_the_only_data_line(spark):
    lines = report_lines(spark, MINIMAL_REPORT)
    table = crime_table(lines)
    assert table.columns == ["Municipio", "Test_2020"]
    assert table.count() == 0


def test_minimal_report_without_footer(spark):
    lines = report_lines(spark, MINIMAL_REPORT)
    table = crime_table(lines, layout=ReportLayout(footer=0))
    assert [tuple(r) for r in table.collect()] == [("Test Municipio", 10)]


def test_report_names_rows_and_counts(spark):
    lines = report_lines(spark, REPORT)
    columns = report_columns(lines)
    assert [name for _, name, _ in columns.measures()] == [
        "Robos_con_fuerza_2019",
        "Robos_con_fuerza_2020",
        "1.-Agresión_leve_2019",
        "1.-Agresión_leve_2020",
        "TOTAL_INFRACCIONES_PENALES_2019",
        "TOTAL_INFRACCIONES_PENALES_2020",
    ]
    table = crime_table(lines, columns)
    assert table.columns == [
        "Municipio",
        "Robos_con_fuerza_2019",
        "Robos_con_fuerza_2020",
        "c1_Agresion_leve_2019",
        "c1_Agresion_leve_2020",
        "TOTAL_INFRACCIONES_PENALES_2019",
        "TOTAL_INFRACCIONES_PENALES_2020",
    ]
    got = rows(table, "Municipio", "Robos_con_fuerza_2019", "TOTAL_INFRACCIONES_PENALES_2020")
    assert got == [("Alcalá", 10, 8), ("Getafe ", 20, 16), ("Parla", 5, 4), ("Pinto", 25, 20), ("REGIÓN", 60, 48)]


def test_trimmed_lines_keep_header_and_data(spark):
    lines = report_lines(spark, REPORT)
    kept = [r["line_no"] for r in trim_report_lines(lines).orderBy("line_no").collect()]
    assert kept == list(range(6, 13))


def test_files_with_different_names_fail(spark):
    other = REPORT.replace("Robos con fuerza", "Robos con violencia")
    lines = report_lines(spark, REPORT, "a.csv").unionByName(report_lines(spark, other, "b.csv"))
    with pytest.raises(ValueError, match="different column names"):
        report_columns(lines)


def test_period_labels_may_differ_between_files(spark):
    other = REPORT.replace("Enero-marzo", "Enero-junio")
    lines = report_lines(spark, REPORT, "a.csv").unionByName(report_lines(spark, other, "b.csv"))
    assert crime_table(lines).count() == 10


def test_contact_summary_counts_zeros_and_nulls(spark):
    summary = contact_summary(scan_contact_answers(contact_rows(spark, CONTACT)))
    assert summary.columns == ["CP", "total_DNIs", "Alarma", "Chalet", "Piso"]
    assert rows(summary, *summary.columns) == [
        ("28005", 3, 1, 0, 2),
        ("28065", 1, None, None, None),
        ("28999", 0, 0, 0, 0),
    ]


def test_income_summary_two_stage_imputation(spark):
    summary = income_summary(scan_income_rows(income_rows(spark, INCOME)))
    got = rows(summary, "Municipios", "CP", "Periodo", "total_imputed")
    assert got == [
        ("Alcalá", "28005", 2019, 32.0),
        ("Alcalá", "28005", 2020, 36.5),
        ("Aldea", "28900", 2019, 31.0),
        ("Getafe", "28065", 2019, 20.0),
        ("Getafe", "28065", 2020, 31.5),
        ("Parla", "28106", 2019, 31.5),
        ("Parla", "28106", 2020, 24.0),
    ]


def test_global_fill_is_the_median_of_step_one_values(spark):
    imputed = impute_rows(scan_income_rows(income_rows(spark, INCOME)))
    fills = {r["fill"] for r in imputed.where("Municipios = 'Getafe' and Periodo = 2020").collect()}
    assert fills == {"global"}
    assert imputed.where("Municipios is null").first()["total_imputed"] is None


def test_enriched_end_to_end(spark):
    crime = crime_table(report_lines(spark, REPORT))
    income = income_summary(scan_income_rows(income_rows(spark, INCOME)))
    contact = contact_summary(scan_contact_answers(contact_rows(spark, CONTACT)))
    table = enriched_municipalities(income, crime, contact)
    assert len(table.columns) == 4 + 1 + 6 + 1 + 3
    got = rows(table, "Municipio", "Periodo", "total_imputed", "Robos_con_fuerza_2019", "total_DNIs", "Piso")
    assert got == [
        ("Alcalá", 2019, 32.0, 10, 3, 2),
        ("Alcalá", 2020, 36.5, 10, 3, 2),
        ("Getafe", 2019, 20.0, 20, 1, None),
        ("Getafe", 2020, 31.5, 20, 1, None),
        ("Parla", 2019, 31.5, 5, None, None),
        ("Parla", 2020, 24.0, 5, None, None),
    ]


def test_join_is_exact_on_case_and_accents(spark):
    income = spark.createDataFrame(
        [("Alcalá", "28005", 2019, 1.0)], "Municipios string, CP string, Periodo int, total_imputed double"
    )
    crime = spark.createDataFrame([("ALCALÁ", 1), ("Alcala", 2), ("Alcalá", 3), ("Alcalá ", 4)], "Municipio string, n bigint")
    got = rows(join_income_crime(income, crime), "Municipio", "n")
    assert got == [("Alcalá", 3), ("Alcalá", 4)]


def test_contact_join_keeps_leading_zeros_and_never_matches_null(spark):
    income = spark.createDataFrame(
        [("Vila", "08001", 2019, 1.0), ("Nada", None, 2019, 2.0)],
        "Municipios string, CP string, Periodo int, total_imputed double",
    )
    contact = contact_summary(
        scan_contact_answers(contact_rows(spark, [("s", "P1", " 08001 ", "Piso"), ("s", "P2", "", "Piso"), ("s", "P3", "8001", "Piso")]))
    )
    got = rows(join_contacts(income, contact), "Municipios", "total_DNIs")
    assert got == [("Nada", None), ("Vila", 1)]


def test_data_line_wider_than_header_fails(spark):
    wide = REPORT.replace("- Municipio de Parla;5;4;0;0;5;4;", "- Municipio de Parla;5;4;0;0;5;4;;9")
    with pytest.raises(ValueError, match="more fields than their header"):
        crime_table(report_lines(spark, wide))
