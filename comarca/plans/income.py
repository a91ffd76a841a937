"""Income export pipeline: parse, impute in two stages, take medians.

The chain is: keep the years of interest, split the municipality label into code
and name, parse totals, fill gaps with the (name, year) median, fill what is left
with the median of all filled values, and take the median per (name, code, year).
Group medians are computed as a small table and joined back (adaptive execution
broadcasts it when small), so rows are never gathered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.labels import district_code, municipal_code, municipal_name, section_code
from comarca.functions.parsing import is_unparsable_total, parse_decimal, parse_int
from comarca.operators.median import exact_global_median, exact_median, with_group_median

PERIODS = (2019, 2020)


def filter_periods(scanned: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Rows whose typed ``periodo`` is one of ``periods``; null years go."""
    return scanned.where(F.col("periodo").isin(*periods))


def parsed_rows(scanned: DataFrame, infinity: bool = False) -> DataFrame:
    """Row-level income values: Municipios, CP, Periodo, district, section, total.

    ``infinity`` reads totals spelled ``inf`` as numbers; imputation takes them for missing.
    """
    return scanned.select(
        municipal_name("municipios").alias("Municipios"),
        municipal_code("municipios").alias("CP"),
        F.col("periodo").alias("Periodo"),
        district_code("distritos").alias("district"),
        section_code("secciones").alias("section"),
        parse_decimal("total", infinity).alias("total"),
    )


def impute_rows(scanned: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """One row per kept input row with ``total`` and ``total_imputed``.

    Step 1 fills a null total with the exact median of its (Municipios, Periodo)
    group; rows without a name stay null. Step 2 fills the remaining nulls of
    named rows with the median of all step-1 values, both years pooled. Also
    returns ``fill`` ('reported', 'group', 'global' or null) for audits. The
    medians come from ``reduced_imputation``; only the small per-(Municipios,
    Periodo) table of group medians is joined back to the rows.
    """
    rows = parsed_rows(filter_periods(scanned, periods))
    reduced = reduced_imputation(scanned, periods)
    medians = reduced.select("Municipios", "Periodo", "_group_median", "_overall").distinct()
    joined = rows.join(medians, ["Municipios", "Periodo"], "left")
    named = F.col("Municipios").isNotNull()
    filled = F.when(named, F.coalesce("total", "_group_median", "_overall"))
    fill = (
        F.when(~named, F.lit(None))
        .when(F.col("total").isNotNull(), F.lit("reported"))
        .when(F.col("_group_median").isNotNull(), F.lit("group"))
        .when(F.col("_overall").isNotNull(), F.lit("global"))
    )
    return joined.select(
        "Municipios",
        "CP",
        "Periodo",
        "district",
        "section",
        "total",
        filled.cast("double").alias("total_imputed"),
        fill.alias("fill"),
    )


def reduced_imputation(scanned: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """The two-stage imputation on rows reduced to (Municipios, CP, Periodo, total, n).

    ``n`` counts the rows carrying each value (null totals included), so the group
    medians (window columns over the reduced rows, no join back), the overall
    median of the step-1 values and every later median can use it as a weight and
    the raw rows are read and shuffled once. Adds ``_group_median``, ``_step1`` and
    ``total_imputed``; rows without a name are left out (they never get a value).
    """
    rows = parsed_rows(filter_periods(scanned, periods)).where(F.col("Municipios").isNotNull())
    reduced = rows.groupBy("Municipios", "CP", "Periodo", "total").agg(F.count(F.lit(1)).alias("n"))
    step1 = with_group_median(reduced, "total", ["Municipios", "Periodo"], "_group_median", weight="n")
    step1 = step1.withColumn("_step1", F.coalesce("total", "_group_median"))
    overall = exact_global_median(step1, "_step1", weight="n")
    return step1.withColumn("total_imputed", F.coalesce("_step1", F.lit(overall).cast("double"))).withColumn(
        "_overall", F.lit(overall).cast("double")
    )


def income_summary(scanned: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Median imputed income per (Municipios, CP, Periodo), both keys not null.

    Computed on the reduced rows of ``reduced_imputation`` with row counts as
    weights: one scan, and the (Municipios, Periodo) partitioning of the group
    medians also serves the final per-(Municipios, CP, Periodo) medians. The result
    equals taking the medians over ``impute_rows``.
    """
    keys = ["Municipios", "CP", "Periodo"]
    named = reduced_imputation(scanned, periods).where(F.col("CP").isNotNull())
    return exact_median(named, "total_imputed", keys, alias="total_imputed", weight="n")


def median_reported_income(scanned: DataFrame) -> DataFrame:
    """Median of reported totals per (Municipios, CP, Periodo) of any readable year, no imputation."""
    rows = parsed_rows(scanned.where(F.col("periodo").isNotNull())).where(
        F.col("Municipios").isNotNull() & F.col("CP").isNotNull()
    )
    keys = ["Municipios", "CP", "Periodo"]
    medians = exact_median(rows, "total", keys, alias="median_total", with_counts=True)
    return medians.select(*keys, "median_total", "n_rows", "n_values")


def income_by_district(scanned: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Median reported income per (Municipios, CP, district, Periodo)."""
    rows = parsed_rows(filter_periods(scanned, periods), infinity=True).where(
        F.col("Municipios").isNotNull() & F.col("CP").isNotNull() & F.col("district").isNotNull()
    )
    keys = ["Municipios", "CP", "district", "Periodo"]
    medians = exact_median(rows, "total", keys, alias="median_total", with_counts=True)
    return medians.select(*keys, "n_rows", "n_values", "median_total")


def imputation_audit(scanned: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Per (Municipios, CP, Periodo): how many rows were reported, group- or global-filled.

    Counted from the reduced rows of ``reduced_imputation`` (each weighted by its
    row count), with the group's median income as ``income_summary`` gives it.
    """
    reduced = reduced_imputation(scanned, periods).where(F.col("CP").isNotNull())
    keys = ["Municipios", "CP", "Periodo"]
    n = F.col("n")
    reported = F.col("total").isNotNull()
    group_filled = ~reported & F.col("_group_median").isNotNull()
    global_filled = ~reported & F.col("_group_median").isNull() & F.col("total_imputed").isNotNull()
    audited = reduced.withColumn("_reported", F.when(reported, n).otherwise(0)).withColumn(
        "_group", F.when(group_filled, n).otherwise(0)
    ).withColumn("_global", F.when(global_filled, n).otherwise(0))
    medians = exact_median(audited, "total_imputed", keys, alias="total_imputed", weight="n", with_counts=True)
    counts = audited.groupBy(*keys).agg(
        F.sum("_reported").cast("bigint").alias("n_reported"),
        F.sum("_group").cast("bigint").alias("n_group_filled"),
        F.sum("_global").cast("bigint").alias("n_global_filled"),
    )
    return medians.join(counts, keys).select(
        *keys, "n_rows", "n_reported", "n_group_filled", "n_global_filled", "total_imputed"
    )


def income_quarantine(scanned_text: DataFrame) -> DataFrame:
    """Income rows the summary cannot use, one output row per broken rule.

    ``scanned_text`` is the token-nulled export with ``periodo`` still text.
    Reasons: 'period_invalid', 'code_missing', 'total_unparsable'.
    """
    reasons = F.array(
        F.when(parse_int("periodo").isNull(), F.lit("period_invalid")),
        F.when(municipal_code("municipios").isNull(), F.lit("code_missing")),
        F.when(is_unparsable_total("total"), F.lit("total_unparsable")),
    )
    flagged = scanned_text.withColumn("reason", F.explode(F.filter(reasons, lambda r: r.isNotNull())))
    return flagged.select("municipios", "distritos", "secciones", "periodo", "total", "reason")


def income_change(summary: DataFrame, first_year: int = 2019, second_year: int = 2020) -> DataFrame:
    """Per (Municipios, CP): imputed median income of two years, its change and percentage.

    ``summary`` is the income summary (one row per municipality, code and year);
    a year without a row gives null, and the percentage is null when the first
    year's income is null or 0.
    """
    def year(y: int):
        return F.max(F.when(F.col("Periodo") == y, F.col("total_imputed")))

    per = summary.groupBy("Municipios", "CP").agg(year(first_year).alias("income_2019"), year(second_year).alias("income_2020"))
    change = F.col("income_2020") - F.col("income_2019")
    pct = F.when(F.col("income_2019") != 0, 100.0 * change / F.col("income_2019"))
    return per.select("Municipios", "CP", "income_2019", "income_2020", change.alias("change"), pct.alias("pct_change"))


def unit_errors(scanned: DataFrame, factor: float = 100.0) -> DataFrame:
    """Income rows at least ``factor`` times above or below the median of their municipality.

    The median is over all readable years and area levels of the (Municipios, CP); such rows are most
    likely in another unit. Groups with a median of 0 or less have no scale and give no rows.
    """
    keys = ["Municipios", "CP"]
    rows = scanned.select(
        municipal_name("municipios").alias("Municipios"),
        municipal_code("municipios").alias("CP"),
        F.col("periodo").alias("Periodo"),
        "distritos",
        "secciones",
        "total",
        parse_decimal("total").alias("value"),
    )
    rows = rows.dropna(subset=[*keys, "Periodo", "value"])
    typical = exact_median(rows, "value", keys, alias="typical").where(F.col("typical") > 0)
    far = (F.col("value") >= factor * F.col("typical")) | (F.col("value") * factor <= F.col("typical"))
    found = rows.join(typical, keys).where(far)
    return found.select(*keys, "Periodo", "distritos", "secciones", "total", "value", "typical", (F.col("value") / F.col("typical")).alias("ratio"))
