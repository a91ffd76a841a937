"""Plan checks: filters and pruning reach the scan, and no Python runs per row."""

from __future__ import annotations

import os
import re

import pytest

from comarca import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["enriched_municipalities", "contact_summary", "income_summary", "crime_table", "session_answer_summary"],
)
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_contact_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.contact_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "notes" not in plan and "answered_at" not in plan


def test_year_filter_reaches_the_income_scan(spark, data_root):
    plan = plan_of(jobs.filter_income_periods(spark, os.path.join(data_root, "sf0.001")))
    assert "StringEndsWith(periodo,2019)" in plan and "StringEndsWith(periodo,2020)" in plan


def test_report_line_scan_prunes_to_the_data_lines(spark, data_root):
    plan = plan_of(jobs.crime_table(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThan(line_no,7)" in plan


def test_column_profile_reduces_one_column_at_a_time(spark, data_root):
    plan = plan_of(jobs.raw_column_profile(spark, os.path.join(data_root, "sf0.001")))
    scans = re.findall(r"ReadSchema: struct<([^>]*)", plan)
    assert len(scans) == 15 and not any("," in columns for columns in scans)
