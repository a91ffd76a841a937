"""The flagship table computed from the raw export files instead of the tables.

Crime reports are Latin-1 text files read as raw lines with per-file line numbers;
the income export is ';'-separated UTF-8 with a byte-order mark; the contact
export is ';'-separated UTF-8; options say where a file is written otherwise. All are read with explicit text schemas and then go
through the same plans as the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.contact import contact_summary
from comarca.plans.enriched import enriched_municipalities
from comarca.plans.income import income_summary
from comarca.sources.files import read_contact_export, read_income_export, read_report_lines
from comarca.sources.reports import STANDARD, ReportLayout, crime_table
from comarca.sources.tables import scan_contact_answers, scan_income_rows


def enriched_from_files(
    spark: SparkSession,
    crime_path: str,
    income_path: str,
    contact_path: str,
    crime_layout: ReportLayout = STANDARD,
    income_options: dict | None = None,
    contact_options: dict | None = None,
) -> DataFrame:
    """Income, crime and contact counts per municipality-year from raw files.

    ``crime_layout`` holds the separator, encoding and surrounding lines of the crime reports. The
    options are those of ``read_income_export`` (separator, encoding, lines to skip before the header
    and at the end) and ``read_contact_export`` (separator and encoding).
    """
    crime = crime_table(read_report_lines(spark, crime_path), layout=crime_layout)
    income = scan_income_rows(read_income_export(spark, income_path, **(income_options or {})))
    contact = scan_contact_answers(read_contact_export(spark, contact_path, **(contact_options or {})))
    return enriched_municipalities(income_summary(income), crime, contact_summary(contact))
