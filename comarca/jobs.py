"""Named jobs over a folder of raw tables, one function per job.

Each function takes ``(spark, tables_dir)``, reads the raw tables it needs from
``tables_dir`` (``contact_answers``, ``income_rows``, ``crime_report_lines``, ``population``) and
returns the job's result as a lazy DataFrame. Jobs that write tables (exports,
quarantine tables, merge state) write under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comarca.functions.labels import clean_session_id, district_code, municipal_code, municipal_name, section_code
from comarca.functions.parsing import parse_decimal
from comarca.functions.text import utrim
from comarca.operators.columns import drop_empty_columns
from comarca.operators.profile import column_profile
from comarca.operators.stats import grouped_correlation, grouped_least_squares
from comarca.plans import contact as contact_plan
from comarca.plans import enriched as joins
from comarca.plans import income as income_plan
from comarca.plans import journeys
from comarca.plans import population as rates
from comarca.plans.crosswalk import name_crosswalk
from comarca.plans.exports import read_headed_csv, write_headed_csv
from comarca.plans.merge import merge_monthly_files
from comarca.plans.validation import validate_reports
from comarca.session import work_path
from comarca.sources import reports
from comarca.sources import tables
from comarca.sources.tables import CONTACT, CRIME, INCOME, POPULATION, read_table


# ---------------------------------------------------------------- table readers


def _contact(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_contact_answers(read_table(spark, folder, CONTACT))


def _income(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_income_rows(read_table(spark, folder, INCOME))


def _income_of_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows that can be of the summary's years, filtered at the scan."""
    raw = tables.rows_that_may_be_periods(read_table(spark, folder, INCOME), income_plan.PERIODS)
    return tables.scan_income_rows(raw)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CRIME)


# ---------------------------------------------------------------- scans and cleaning


def scan_contact_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Contact export with missing-value tokens as nulls; values otherwise untouched."""
    return _contact(spark, folder)


def scan_income_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Income export as text with tokens nulled and the year typed when it reads as one."""
    return _income(spark, folder)


def scan_crime_report(spark: SparkSession, folder: str) -> DataFrame:
    """All report files as one wide typed table with raw labels and every named column."""
    return reports.scan_report(_lines(spark, folder)).drop("source_file", "line_no")


def trim_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Header and data lines of every report, preamble, footer and blank lines removed."""
    return reports.trim_report_lines(_lines(spark, folder))


def report_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per report and column position: top label, second label and derived name."""
    headers = reports.report_headers(_lines(spark, folder))
    cells = F.posexplode(F.arrays_zip("top_labels", "second_labels", "names"))
    return headers.select("source_file", cells.alias("col_index", "c")).select(
        "source_file",
        F.col("col_index").cast("int"),
        F.col("c.top_labels").alias("top_label"),
        F.col("c.second_labels").alias("second_label"),
        F.col("c.names").alias("name"),
    )


def drop_empty_contact_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Contact export without the columns that hold no value in any row."""
    return drop_empty_columns(_contact(spark, folder))


def filter_income_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows of the years 2019 and 2020, other columns as raw text."""
    return income_plan.filter_periods(_income_of_periods(spark, folder))


def clean_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw session tokens with their cleaned form and row count."""
    rows = _contact(spark, folder).where(F.col("session_id").isNotNull())
    per = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select("session_id", clean_session_id("session_id").alias("session_clean"), "n_rows")


def split_income_code_name(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct municipality labels split into five-digit code and name."""
    labels = _income(spark, folder).select("municipios").where(F.col("municipios").isNotNull()).distinct()
    return labels.select("municipios", municipal_code("municipios").alias("CP"), municipal_name("municipios").alias("name"))


def extract_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct district and section labels with the number that ends them."""
    income = _income(spark, folder)
    districts = income.select(F.lit("distrito").alias("kind"), F.col("distritos").alias("label"))
    sections = income.select(F.lit("sección").alias("kind"), F.col("secciones").alias("label"))
    labels = districts.unionByName(sections).where(F.col("label").isNotNull()).distinct()
    code = F.when(F.col("kind") == "distrito", district_code("label")).otherwise(section_code("label"))
    return labels.select("kind", "label", code.alias("code"))


def parse_income_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw income totals with their numeric value or null."""
    raw = read_table(spark, folder, INCOME).select("total").where(F.col("total").isNotNull()).distinct()
    return raw.select("total", parse_decimal("total", infinity=True).alias("value"))


def normalize_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contact postcodes with their trimmed join key and row count."""
    rows = _contact(spark, folder).where(F.col("cp").isNotNull())
    per = rows.groupBy("cp").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select("cp", utrim("cp").alias("cp_key"), "n_rows")


def strip_municipality_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Report data labels with the municipality prefix removed."""
    rows = reports.data_lines(_lines(spark, folder))
    label = F.try_element_at("fields", F.lit(1))
    return rows.select(
        "source_file",
        "line_no",
        label.alias("label"),
        reports.strip_municipality_prefix(label).alias("Municipio"),
    )


# ---------------------------------------------------------------- contact jobs


def dedupe_contact_answers(spark: SparkSession, folder: str) -> DataFrame:
    """First export line per (dni, cp, funnel_q)."""
    return contact_plan.dedupe_contact_answers(_contact(spark, folder))


def respondents_per_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct respondents per trimmed postcode."""
    return contact_plan.respondents_per_postcode(_contact(spark, folder))


def answer_respondents_long(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct respondents per postcode and answer, in long form."""
    return contact_plan.answer_respondents(_contact(spark, folder))


def contact_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct respondents per postcode, overall and per answer (one column each)."""
    contact = drop_empty_columns(_contact(spark, folder), keep=contact_plan.USED_COLUMNS)
    return contact_plan.contact_summary(contact)


def daily_contact_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sessions, respondents and answers per day of answer."""
    return contact_plan.daily_volume(_contact(spark, folder))


def late_contact_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded more than 48 hours after the answer."""
    return contact_plan.late_answers(_contact(spark, folder))


def session_answer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned session: lines, answers, people, postcodes and time span."""
    return contact_plan.session_summary(_contact(spark, folder))


def answer_funnel_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned session: first and last answer, and how many answers were given."""
    return contact_plan.answer_funnel(_contact(spark, folder))


def repeat_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """People who answered from more than one postcode."""
    return contact_plan.repeat_respondents(_contact(spark, folder))


def repeated_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines present more than once, and whether the copies are identical."""
    return contact_plan.repeated_lines(read_table(spark, folder, CONTACT))


def monthly_answer_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct respondents per postcode, answer and month."""
    return contact_plan.monthly_answer_respondents(_contact(spark, folder))


def top_postcodes_by_respondents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Postcodes ranked by distinct respondents, places 1 to ``k``, ties kept.

    Every partition keeps its own first ``k`` places before the ranking, so the one
    task that ranks gets few rows.
    """
    summary = contact_plan.respondents_per_postcode(_contact(spark, folder))
    place = F.rank().over(Window.orderBy(F.col("total_DNIs").desc()))
    return summary.select("CP", "total_DNIs", place.alias("place")).where(F.col("place") <= k)


def approx_respondents_per_postcode(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct respondents per postcode."""
    rows = contact_plan.with_postcode(_contact(spark, folder)).where(F.col("CP").isNotNull())
    return rows.groupBy("CP").agg(F.approx_count_distinct("dni", rsd).cast("double").alias("est_DNIs"))


def approx_answer_respondents(spark: SparkSession, folder: str, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct respondents per postcode and answer.

    The sketches start small and grow with what they count, so the many pairs with few
    respondents cost little. 2^14 buckets give a standard error of under 1 %.
    """
    rows = contact_plan.with_postcode(_contact(spark, folder)).where(
        F.col("CP").isNotNull() & F.col("funnel_q").isNotNull()
    )
    return rows.groupBy("CP", F.col("funnel_q").alias("answer")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dni", log_buckets)).cast("double").alias("est_respondents")
    )


def answer_shares_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each postcode's respondents who gave each answer."""
    contact = _contact(spark, folder)
    long = contact_plan.answer_respondents(contact)
    totals = contact_plan.respondents_per_postcode(contact)
    joined = long.join(totals, "CP")
    share = F.when(F.col("total_DNIs") != 0, F.col("respondents") / F.col("total_DNIs"))
    return joined.select("CP", "answer", "respondents", "total_DNIs", share.cast("double").alias("share"))


def repaired_contact_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers without a usable postcode get the last one that their person gave before."""
    return journeys.repaired_postcodes(_contact(spark, folder))


def postcode_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each person kept one postcode."""
    return journeys.postcode_stays(_contact(spark, folder))


def contact_visits_by_inactivity(spark: SparkSession, folder: str, pause_minutes: int = 30) -> DataFrame:
    """Visits of each person, split at pauses instead of by session token."""
    return journeys.visits(_contact(spark, folder), pause_minutes)


def silent_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """People who answered on several days and then not for sixty days."""
    return journeys.silent_respondents(_contact(spark, folder))


def frequent_answer_paths(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Orders of answers that many sessions share."""
    return journeys.frequent_paths(_contact(spark, folder), least_share)


def year_to_date_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """People reached per postcode in each month and since January, from stored monthly sketches."""
    stored = work_path(spark, "monthly_respondents")
    journeys.monthly_sketches(_contact(spark, folder)).write.parquet(stored)
    return journeys.year_to_date(spark.read.parquet(stored))


def contact_answers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route contact lines to a clean and a quarantine table; return the quarantine rows."""
    clean, bad = contact_plan.split_quarantine(_contact(spark, folder))
    out = work_path(spark, "contact_quarantine")
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- income jobs


def income_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Median imputed income per municipality, code and year (2019, 2020)."""
    return income_plan.income_summary(_income_of_periods(spark, folder))


def income_change_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the imputed median income per municipality between 2019 and 2020."""
    return income_plan.income_change(income_summary(spark, folder))


def impute_income_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level income with group-median then overall-median imputation."""
    rows = income_plan.impute_rows(_income_of_periods(spark, folder))
    return rows.select("Municipios", "CP", "Periodo", "total", "total_imputed")


def median_reported_income(spark: SparkSession, folder: str) -> DataFrame:
    """Median reported income per municipality label, code and year, no imputation."""
    return income_plan.median_reported_income(_income(spark, folder))


def income_unit_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Income values far out of scale with their municipality."""
    return income_plan.unit_errors(_income(spark, folder))


def income_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Median reported income per municipality, district and year."""
    return income_plan.income_by_district(_income_of_periods(spark, folder))


def income_imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reported, group-filled and overall-filled row counts per municipality-year."""
    return income_plan.imputation_audit(_income_of_periods(spark, folder))


def approx_income_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th income percentiles per municipality-year."""
    rows = income_plan.parsed_rows(_income(spark, folder).where(F.col("periodo").isNotNull()), infinity=True)
    rows = rows.where(F.col("Municipios").isNotNull() & F.col("CP").isNotNull() & F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.1, 0.5, 0.9], accuracy)
    per = rows.groupBy("Municipios", "CP", "Periodo").agg(q.alias("q"), F.count(F.lit(1)).alias("n_values"))
    return per.select(
        "Municipios",
        "CP",
        "Periodo",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
        F.col("n_values").cast("bigint"),
    )


def income_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows flagged with each rule they break, written to a quarantine table."""
    text = tables.scan_income_rows(read_table(spark, folder, INCOME), typed_period=False)
    out = work_path(spark, "income_quarantine")
    income_plan.income_quarantine(text).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- crime jobs


def crime_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide table of counts per report data line, named by category and year."""
    return reports.crime_table(_lines(spark, folder))


def _crime_long(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    columns = reports.report_columns(lines)
    return joins.crime_long(reports.crime_table_with_lines(lines, columns), columns)


def crime_long_format(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report data line, category and year with the count."""
    return _crime_long(spark, folder).drop("measure_column", "label")


def crime_change_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each crime category between 2019 and 2020 per municipality."""
    return joins.crime_change(_crime_long(spark, folder))


def crime_region_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per report and measure: does the region line equal the sum of the other lines?"""
    return joins.region_totals_check(_crime_long(spark, folder))


def duplicate_crime_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality names on more than one report data line."""
    lines = _lines(spark, folder)
    columns = reports.report_columns(lines)
    measures = [safe for _, _, safe in columns.measures()]
    return joins.duplicate_labels(reports.crime_table_with_lines(lines, columns), measures)


def crime_report_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Structure checks per report file before loading."""
    return validate_reports(_lines(spark, folder))


# ---------------------------------------------------------------- joined jobs


def _build_together(spark: SparkSession, folder: str, *builders) -> list[DataFrame]:
    """Build independent sub-plans in parallel threads.

    Building a sub-plan runs its small discovery jobs (report headers, answer
    names, the global median); Spark schedules jobs from several threads at once,
    so those round trips overlap instead of adding up.
    """
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = [pool.submit(b, spark, folder) for b in builders]
        return [f.result() for f in futures]


def join_income_crime(spark: SparkSession, folder: str) -> DataFrame:
    """Income per municipality-year joined with the crime lines of the same name."""
    income, crime = _build_together(spark, folder, income_summary, crime_table)
    return joins.join_income_crime(income, crime)


def income_contact_join(spark: SparkSession, folder: str) -> DataFrame:
    """Income per municipality-year with the contact counts of its postcode."""
    income, contact = _build_together(spark, folder, income_summary, contact_summary)
    return joins.join_contacts(income, contact)


def enriched_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: income, crime counts and contact counts per municipality and year."""
    income, crime, contact = _build_together(spark, folder, income_summary, crime_table, contact_summary)
    return joins.enriched_municipalities(income, crime, contact)


def enriched_municipalities_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The flagship written as headed comma-separated files under ``out`` and read back typed.

    ``out`` must not exist yet; without it a new folder is made, so a rerun never adds to an earlier export.
    """
    table = enriched_municipalities(spark, folder)
    out = out or work_path(spark, "enriched_export")
    write_headed_csv(table, out)
    return read_headed_csv(spark, out, table.schema)


def _contact_totals(spark: SparkSession, folder: str) -> DataFrame:
    return contact_plan.respondents_per_postcode(_contact(spark, folder))


def enriched_municipalities_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows with their own year's total offences and the contact total."""
    income, long = _build_together(spark, folder, income_summary, _crime_long)
    return joins.enriched_by_year(income, long, _contact_totals(spark, folder))


def unmatched_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Names that the income-crime join drops, from either side."""
    income, crime = _build_together(spark, folder, income_summary, crime_table)
    return joins.unmatched_municipalities(income, crime)


def unmatched_contact_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Contact postcodes that no income row matches."""
    return joins.unmatched_postcodes(_contact_totals(spark, folder), income_summary(spark, folder))


def respondents_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct respondents per municipality, reached through the income code."""
    income = _income(spark, folder)
    places = income.select(municipal_code("municipios").alias("CP"), municipal_name("municipios").alias("Municipios"))
    places = places.where(F.col("CP").isNotNull() & F.col("Municipios").isNotNull()).distinct()
    counts = _contact_totals(spark, folder).withColumnRenamed("total_DNIs", "respondents")
    return places.join(counts, "CP").select("CP", "Municipios", "respondents")


def income_crime_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, Pearson correlation of median income and total offences."""
    by_year = enriched_municipalities_by_year(spark, folder)
    return grouped_correlation(by_year, ["Periodo"], "total_imputed", "crime_total")


def income_crime_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, least-squares line of total offences on median income."""
    by_year = enriched_municipalities_by_year(spark, folder)
    return grouped_least_squares(by_year, ["Periodo"], "total_imputed", "crime_total")


def crime_rate_by_income(spark: SparkSession, folder: str, bands: int = 5) -> DataFrame:
    """Offences per thousand inhabitants by income band and year."""
    income, per_year = _build_together(spark, folder, income_summary, crime_rate_per_inhabitant)
    return rates.rate_by_income_band(income, per_year, bands)


def crime_rate_per_inhabitant(spark: SparkSession, folder: str) -> DataFrame:
    """Offences per thousand inhabitants per municipality and year."""
    return rates.crime_rate(_crime_long(spark, folder), read_table(spark, folder, POPULATION))


def annual_crime_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly offences per thousand inhabitants, whatever months the reports cover."""
    headers = reports.report_headers(_lines(spark, folder))
    return rates.annual_crime_rate(_crime_long(spark, folder), headers, read_table(spark, folder, POPULATION))


def crime_rate_uncertainty_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Mean yearly crime rate of poorer, middle and richer municipalities, with 95% intervals."""
    income, per_year = _build_together(spark, folder, income_summary, annual_crime_rates)
    return rates.rate_uncertainty(income, per_year)


def crime_trend_by_population_size(spark: SparkSession, folder: str) -> DataFrame:
    """Offences per thousand inhabitants by size class of municipality and year."""
    return rates.rate_by_size(crime_rate_per_inhabitant(spark, folder))


def crime_rate_by_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Crime rate where the respondents of each funnel answer live, per year."""
    per_year = crime_rate_per_inhabitant(spark, folder)
    return rates.rate_by_property_type(answer_respondents_long(spark, folder), per_year, read_table(spark, folder, POPULATION))


def expected_crime_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Crime rate per municipality-year, and the rate expected from its income and property types."""
    income, per_year = _build_together(spark, folder, income_summary, crime_rate_per_inhabitant)
    return rates.expected_rates(income, per_year, answer_shares_by_postcode(spark, folder))


def municipality_groups(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Municipality-years grouped by income, crime rate and property types."""
    income, per_year = _build_together(spark, folder, income_summary, crime_rate_per_inhabitant)
    return rates.similar_places(income, per_year, answer_shares_by_postcode(spark, folder), k)


def municipality_name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal codes of every crime report name, despite case, lost accents or a prefix."""
    return name_crosswalk(crime_table(spark, folder), split_income_code_name(spark, folder))


# ---------------------------------------------------------------- profiles and merges


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, missing tokens, distinct values and lengths of every raw column."""
    return column_profile(read_table(spark, folder, CONTACT), CONTACT).unionByName(
        column_profile(read_table(spark, folder, INCOME), INCOME)
    )


def contact_summary_monthly_merge(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Fold the contact export files into a stored summary, each file exactly once.

    ``state`` is the folder holding the merge log and summary; a new one is made
    under the shared work folder when omitted. Files already merged are skipped,
    so the job can be rerun after a failure or when new files arrive.
    """
    return merge_monthly_files(_contact(spark, folder), state or work_path(spark, "contact_monthly"))

