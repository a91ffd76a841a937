"""Laws the jobs must satisfy on the whole tables, whatever the data holds."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comarca import jobs
from comarca.plans.contact import contact_summary, dedupe_contact_answers
from comarca.sources.tables import CONTACT, read_table, scan_contact_answers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_answer_counts_never_exceed_the_total(spark, folder):
    summary = jobs.contact_summary(spark, folder)
    answers = [c for c in summary.columns if c not in ("CP", "total_DNIs")]
    too_big = summary.where(F.greatest(*[F.coalesce(F.col(a), F.lit(0)) for a in answers]) > F.col("total_DNIs"))
    assert too_big.count() == 0


def test_summary_does_not_depend_on_partitioning(spark, folder):
    raw = read_table(spark, folder, CONTACT)
    one = contact_summary(scan_contact_answers(raw.coalesce(1)))
    many = contact_summary(scan_contact_answers(raw.repartition(13)))
    assert rows(one) == rows(many)


def test_dedupe_is_idempotent(spark, folder):
    once = jobs.dedupe_contact_answers(spark, folder)
    twice = dedupe_contact_answers(once.withColumn("notes", F.lit(None).cast("string")))
    assert rows(once) == rows(twice.select(*once.columns))


def test_first_fill_keeps_group_medians(spark, folder):
    imputed = jobs.impute_income_rows(spark, folder).where("Municipios is not null").collect()
    reported, filled = defaultdict(list), defaultdict(list)
    for r in imputed:
        key = (r["Municipios"], r["Periodo"])
        if r["total"] is not None:
            reported[key].append(r["total"])
        filled[key].append(r["total_imputed"])
    for key, values in reported.items():
        assert statistics.median(filled[key]) == pytest.approx(statistics.median(values))


def test_contact_join_keeps_income_rows(spark, folder):
    assert jobs.income_contact_join(spark, folder).count() == jobs.income_summary(spark, folder).count()


def test_shares_are_fractions(spark, folder):
    shares = jobs.answer_shares_by_postcode(spark, folder)
    assert shares.where((F.col("share") < 0) | (F.col("share") > 1)).count() == 0


def test_audit_counts_add_up(spark, folder):
    audit = jobs.income_imputation_audit(spark, folder)
    total = F.col("n_reported") + F.col("n_group_filled") + F.col("n_global_filled")
    assert audit.where(total != F.col("n_rows")).count() == 0


def test_long_crime_sums_equal_wide_sums(spark, folder):
    wide = jobs.crime_table(spark, folder)
    long = jobs.crime_long_format(spark, folder)
    sums = long.groupBy("category", "year").agg(F.sum("n_offences").alias("s")).collect()
    wide_sums = wide.agg(*[F.sum(c).alias(c) for c in wide.columns if c != "Municipio"]).first().asDict()
    assert len(sums) == len(wide_sums)
    assert sorted(r["s"] for r in sums) == sorted(wide_sums.values())
