"""Estimates within their stated error, and audit jobs against brute force on the tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from comarca import jobs
from comarca.functions.text import MISSING_TOKENS
from comarca.operators.profile import column_profile
from comarca.plans.income import parsed_rows
from comarca.sources.tables import INCOME, read_table, scan_income_rows
from tests.compare import rows_of_duckdb


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_respondents_within_bound(spark, folder):
    exact = {r["CP"]: r["total_DNIs"] for r in jobs.respondents_per_postcode(spark, folder).collect()}
    est = {r["CP"]: r["est_DNIs"] for r in jobs.approx_respondents_per_postcode(spark, folder).collect()}
    assert set(est) == set(exact)
    for cp, n in exact.items():
        assert abs(est[cp] - n) <= max(1, 0.05 * n)


def test_approx_answer_respondents_within_bound(spark, folder):
    exact = {(r["CP"], r["answer"]): r["respondents"] for r in jobs.answer_respondents_long(spark, folder).collect()}
    est = {(r["CP"], r["answer"]): r["est_respondents"] for r in jobs.approx_answer_respondents(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(1, 0.05 * n)


def test_approx_quantiles_within_rank_error(spark, folder):
    values = defaultdict(list)
    parsed = jobs.median_reported_income(spark, folder)
    groups = {(r["Municipios"], r["CP"], r["Periodo"]): r["n_values"] for r in parsed.collect()}
    detail = parsed_rows(scan_income_rows(read_table(spark, folder, INCOME)).where("periodo is not null")).where(
        "Municipios is not null and CP is not null and total is not null"
    )
    for r in detail.collect():
        values[(r["Municipios"], r["CP"], r["Periodo"])].append(r["total"])
    got = jobs.approx_income_quantiles(spark, folder).collect()
    assert {(r["Municipios"], r["CP"], r["Periodo"]) for r in got} == {k for k, n in groups.items() if n > 0}
    for r in got:
        vals = sorted(values[(r["Municipios"], r["CP"], r["Periodo"])])
        n = len(vals)
        assert r["n_values"] == n
        for q, p in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_raw_column_profile_matches_brute_force(spark, folder):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.raw_column_profile(spark, folder).collect()}
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    for table, columns in (
        ("contact_answers", ["source_file", "line_no", "session_id", "dni", "cp", "funnel_q", "answered_at", "loaded_at", "notes", "vacia"]),
        ("income_rows", ["municipios", "distritos", "secciones", "periodo", "total"]),
    ):
        for col in columns:
            text = col not in ("line_no", "answered_at", "loaded_at")
            sql = (
                f"SELECT count(*), count(*) - count({col}), "
                + (f"count(*) FILTER (WHERE {col} IN ({tokens})), " if text else "0, ")
                + f"count(DISTINCT {col}), "
                + (f"max(length({col}))" if text else "NULL")
                + f" FROM {table}"
            )
            _, rows = rows_of_duckdb(folder, sql)
            want = tuple(None if v == "<null>" else int(v) for v in rows[0])
            assert got[(table, col)] == want, (table, col)


def test_column_profile_of_every_kind_of_column(spark):
    long = "x" * 40
    rows = [(1, 0.5, True, long + "a", None), (1, None, True, long + "b", None), (2, 0.5, None, "NA", None), (None, 1.5, False, long + "a", None)]
    df = spark.createDataFrame(rows, "`a.b` int, ratio double, flag boolean, value string, n string")
    got = {tuple(r) for r in column_profile(df, "t").collect()}
    assert got == {
        ("t", "a.b", 4, 1, 0, 2, None),
        ("t", "ratio", 4, 1, 0, 2, None),
        ("t", "flag", 4, 1, 0, 2, None),
        ("t", "value", 4, 0, 1, 3, 41),
        ("t", "n", 4, 4, 0, 0, None),
    }


def test_report_validation_counts(spark, folder):
    got = jobs.crime_report_validation(spark, folder).collect()
    assert len(got) == 1
    row = got[0]
    assert row["header_ok"] is True
    assert row["n_data_lines"] == row["n_lines"] - 14
    assert row["bad_field_lines"] == 0


def test_header_names_cover_every_column(spark, folder):
    names = jobs.report_header_names(spark, folder).orderBy("col_index").collect()
    assert names[0]["name"] == "Municipio"
    assert names[7]["name"] == "1.-Lesiones_leves_2019"
    assert names[-1]["second_label"] == f"Unnamed: {len(names) - 1}_level_1"
