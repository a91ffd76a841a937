"""Joins of the three cleaned tables: income with crime by name, then contacts by postcode.

All inputs of these joins are aggregates (one row per municipality-year, report
line or postcode), so their size follows the number of places, not the number of
raw rows. The joins are plain equi-joins: adaptive execution broadcasts a side
whose measured size is under the broadcast threshold and otherwise runs a
sort-merge join, with skew splitting on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import utrim
from comarca.sources.reports import KEY_NAME, REGION_LABEL

INCOME_COLUMNS = ("Municipios", "CP", "Periodo", "total_imputed")


def join_income_crime(income: DataFrame, crime: DataFrame) -> DataFrame:
    """Inner join on the trimmed municipality name; year is not a key.

    Every income row meets every crime line of its name, so a name listed twice in
    the reports doubles its rows. Names compare exactly (case and accents matter);
    null names never match. Output: income columns (``Municipios`` untrimmed),
    ``Municipio`` and the crime counts.
    """
    left = income.withColumn(KEY_NAME, utrim("Municipios")).where(F.col(KEY_NAME).isNotNull())
    measures = [c for c in crime.columns if c != KEY_NAME]
    right = crime.select(utrim(KEY_NAME).alias(KEY_NAME), *measures).where(F.col(KEY_NAME).isNotNull())
    joined = left.join(right, KEY_NAME, "inner")
    return joined.select(*INCOME_COLUMNS, KEY_NAME, *measures)


def join_contacts(df: DataFrame, contact: DataFrame) -> DataFrame:
    """Left join the contact summary on the trimmed ``CP``; unmatched rows get nulls.

    The contact summary has one row per postcode, so rows never multiply.
    """
    counts = [c for c in contact.columns if c != "CP"]
    keyed = df.withColumn("_cp_key", utrim("CP"))
    right = contact.withColumnRenamed("CP", "_cp_key")
    return keyed.join(right, "_cp_key", "left").select(*df.columns, *counts)


def enriched_municipalities(income: DataFrame, crime: DataFrame, contact: DataFrame) -> DataFrame:
    """The flagship table: income per municipality-year, crime counts, contact counts."""
    return join_contacts(join_income_crime(income, crime), contact)


def crime_long(crime_with_lines: DataFrame, columns) -> DataFrame:
    """One row per data line and measure: category, year and the count ``n_offences``.

    ``columns`` is the report layout; categories use the descriptive measure names
    (e.g. ``1.-Lesiones_leves``) without their final ``_<year>``. ``measure_column`` and
    the raw ``label`` of the line are kept for checks.
    """
    measures = columns.measures()
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("measure"),
                    F.lit(safe).alias("column"),
                    F.col(safe).cast("bigint").alias("n_offences"),
                )
                for _, name, safe in measures
            ]
        )
    ).alias("m")
    long = crime_with_lines.select("source_file", "line_no", "label", KEY_NAME, stack)
    measure = F.col("m.measure")
    return long.select(
        "source_file",
        "line_no",
        KEY_NAME,
        F.regexp_extract(measure, r"^(.*)_[^_]*$", 1).alias("category"),
        F.regexp_extract(measure, r"_([^_]*)$", 1).try_cast("int").alias("year"),
        F.col("m.n_offences").alias("n_offences"),
        F.col("m.column").alias("measure_column"),
        "label",
    )


def crime_change(long: DataFrame, first_year: int = 2019, second_year: int = 2020) -> DataFrame:
    """Per (trimmed name, category): counts of two years, their change and percentage change."""
    rows = long.withColumn(KEY_NAME, utrim(KEY_NAME)).where(F.col(KEY_NAME) != REGION_LABEL)

    def year_sum(year: int):
        return F.sum(F.when(F.col("year") == year, F.col("n_offences")))

    per = rows.groupBy(KEY_NAME, "category").agg(
        year_sum(first_year).alias("c2019"), year_sum(second_year).alias("c2020")
    )
    change = F.col("c2020") - F.col("c2019")
    pct = F.when(F.col("c2019") != 0, 100.0 * change / F.col("c2019"))
    return per.select(KEY_NAME, "category", "c2019", "c2020", change.alias("change"), pct.cast("double").alias("pct_change"))


def enriched_by_year(
    income: DataFrame,
    long: DataFrame,
    contact: DataFrame,
    total_category: str = "TOTAL_INFRACCIONES_PENALES",
) -> DataFrame:
    """Income rows with the total offences of their own year and the contact total.

    Income rows whose name has no crime line are dropped; a name present with no
    line of that year keeps the row with ``crime_total`` null and ``n_lines`` 0.
    """
    names = long.select(utrim(KEY_NAME).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    totals = (
        long.where(F.col("category") == total_category)
        .groupBy(utrim(KEY_NAME).alias("_name"), F.col("year").alias("Periodo"))
        .agg(F.sum("n_offences").alias("crime_total"), F.count(F.lit(1)).alias("n_lines"))
    )
    base = income.withColumn("_name", utrim("Municipios"))
    base = base.join(names, "_name", "left_semi")
    with_crime = base.join(totals, ["_name", "Periodo"], "left").select(
        *INCOME_COLUMNS,
        F.col("crime_total").cast("bigint").alias("crime_total"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )
    return join_contacts(with_crime, contact.select("CP", "total_DNIs"))


def unmatched_municipalities(income: DataFrame, crime: DataFrame) -> DataFrame:
    """Trimmed names present on one side of the income-crime join only, with row counts.

    One grouped pass over the union of both name lists, without a join.
    """
    sides = income.select(utrim("Municipios").alias(KEY_NAME), F.lit("income").alias("side")).unionByName(
        crime.select(utrim(KEY_NAME).alias(KEY_NAME), F.lit("crime").alias("side"))
    )
    per = sides.where(F.col(KEY_NAME).isNotNull()).groupBy(KEY_NAME).agg(
        F.count(F.when(F.col("side") == "income", 1)).alias("_income"),
        F.count(F.when(F.col("side") == "crime", 1)).alias("_crime"),
    )
    one_side = per.where((F.col("_income") == 0) | (F.col("_crime") == 0))
    return one_side.select(
        KEY_NAME,
        F.when(F.col("_crime") == 0, F.lit("income")).otherwise(F.lit("crime")).alias("side"),
        F.greatest("_income", "_crime").cast("bigint").alias("n_rows"),
    )


def unmatched_postcodes(contact: DataFrame, income: DataFrame) -> DataFrame:
    """Contact postcodes that no income row's trimmed code matches."""
    codes = income.select(utrim("CP").alias("CP")).where(F.col("CP").isNotNull())
    lost = contact.join(codes, "CP", "left_anti")
    return lost.select("CP", "total_DNIs", F.col("CP").rlike(r"^[0-9]{5}\z").alias("looks_like_code"))


def duplicate_labels(crime_with_lines: DataFrame, measures: list[str]) -> DataFrame:
    """Trimmed names on two or more data lines: counts of lines, files and count variants."""
    rows = crime_with_lines.withColumn(KEY_NAME, utrim(KEY_NAME)).where(F.col(KEY_NAME).isNotNull())
    per = rows.groupBy(KEY_NAME).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct(F.struct(*measures)).alias("_variants"),
    )
    return per.where(F.col("n_lines") >= 2).select(
        KEY_NAME, "n_lines", "n_files", (F.col("_variants") == 1).alias("same_counts")
    )


def region_totals_check(long: DataFrame) -> DataFrame:
    """Per file and measure: the region line's value against the sum of the other lines.

    The region line is the one whose raw label is the region's, so a municipality of
    that name is not taken for it.
    """
    is_region = F.coalesce(F.col("label") == REGION_LABEL, F.lit(False))
    per = long.groupBy("source_file", F.col("measure_column").alias("measure")).agg(
        F.min_by(F.when(is_region, F.col("n_offences")), F.when(is_region, F.col("line_no"))).alias("region"),
        F.sum(F.when(~is_region, F.col("n_offences"))).alias("sum_lines"),
    )
    ok = F.coalesce(F.col("region") == F.col("sum_lines"), F.lit(False))
    return per.select("source_file", "measure", "region", F.col("sum_lines").cast("bigint"), ok.alias("ok"))
