"""Crime rates per inhabitant, alone and against property types and income."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.text import utrim
from comarca.operators.pivot import discover_values
from comarca.session import ensure_checkpoint_dir
from comarca.sources.reports import KEY_NAME, REGION_LABEL

TOTAL_CATEGORY = "TOTAL_INFRACCIONES_PENALES"
MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre")


def crime_rate(long: DataFrame, population: DataFrame) -> DataFrame:
    """Offences per thousand inhabitants by trimmed municipality name and year.

    Only names and years that both tables have give a row. A repeated register row counts
    once; codes that share a name are added up, and one unknown number of inhabitants makes
    the sum unknown.
    """
    name = utrim(KEY_NAME).alias(KEY_NAME)
    offences = long.where(F.col("category") == TOTAL_CATEGORY).select(name, "year", "n_offences")
    offences = offences.where(F.col(KEY_NAME) != REGION_LABEL).groupBy(KEY_NAME, "year").agg(F.sum("n_offences").alias("offences"))
    people = population.distinct().groupBy(utrim("municipio").alias(KEY_NAME), F.col("periodo").cast("int").alias("year"))
    complete = F.count("habitantes") == F.count(F.lit(1))
    people = people.agg(F.when(complete, F.sum("habitantes")).alias("inhabitants"))
    rate = F.when(F.col("inhabitants") != 0, 1000.0 * F.col("offences") / F.col("inhabitants"))
    return offences.join(people, [KEY_NAME, "year"]).select(KEY_NAME, "year", "offences", "inhabitants", rate.alias("rate_per_thousand"))


def months_covered(label: Column) -> Column:
    """Months of a period label such as 'Enero-junio 2019' (6) or 'Enero 2019' (1); null for any other text."""
    label = F.lower(label)
    months = F.array(*map(F.lit, MONTHS))
    names = "|".join(MONTHS)
    first, last = (F.array_position(months, F.regexp_extract(label, rf"^({names})(?:-({names}))? [0-9]{{4}}$", i)) for i in (1, 2))
    count = F.when(last > 0, last - first + 1).when(first > 0, 1)
    return F.when(count > 0, count).cast("int")


def annual_crime_rate(long: DataFrame, headers: DataFrame, population: DataFrame) -> DataFrame:
    """``crime_rate`` with every count brought to twelve months first.

    ``headers`` has each report file's column names and period labels; a count whose label names no
    period has no yearly value. ``min_months`` is the shortest period behind a rate.
    """
    columns = headers.select("source_file", F.explode(F.arrays_zip("safe_names", "second_labels")).alias("c"))
    periods = columns.select("source_file", F.col("c.safe_names").alias("measure_column"), months_covered(F.col("c.second_labels")).alias("months"))
    name = utrim(KEY_NAME).alias(KEY_NAME)
    counts = long.where(F.col("category") == TOTAL_CATEGORY).join(periods, ["source_file", "measure_column"], "left").select(name, "year", "n_offences", "months")
    yearly = F.sum(F.col("n_offences") * 12.0 / F.col("months")).alias("yearly_offences")
    yearly = counts.groupBy(KEY_NAME, "year").agg(F.min("months").alias("min_months"), yearly)
    people = crime_rate(long, population).select(KEY_NAME, "year", "inhabitants")
    rate = F.when(F.col("inhabitants") != 0, 1000.0 * F.col("yearly_offences") / F.col("inhabitants")).alias("rate_per_thousand")
    return people.join(yearly, [KEY_NAME, "year"]).select(KEY_NAME, "year", "min_months", "yearly_offences", "inhabitants", rate)


def rate_by_size(rates: DataFrame, years: tuple[int, int] = (2019, 2020), bounds: tuple[int, ...] = (0, 2000, 10_000, 50_000)) -> DataFrame:
    """Crime rate by size class and year, over the municipalities with a rate in both years.

    A class is named by its lower bound; the inhabitants of the first year decide it for both.
    """
    known = rates.where(F.col("rate_per_thousand").isNotNull() & F.col("year").isin(*years))
    first = F.max(F.when(F.col("year") == years[0], F.col("inhabitants")))
    both = known.groupBy(KEY_NAME).agg(first.alias("size"), F.collect_list(F.struct("year", "offences", "inhabitants")).alias("rows")).where(F.size("rows") == len(years))
    size_from = F.array_max(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]), lambda b: b <= F.col("size")))
    rows = both.select(size_from.alias("size_from"), F.explode("rows").alias("r")).select("size_from", "r.*")
    return rows.groupBy("size_from", "year").agg(
        F.count(F.lit(1)).alias("n_municipalities"),
        F.sum("offences").alias("offences"),
        F.sum("inhabitants").alias("inhabitants"),
        (1000.0 * F.sum("offences") / F.sum("inhabitants")).alias("rate_per_thousand"),
    )


def rate_by_property_type(respondents: DataFrame, rates: DataFrame, population: DataFrame) -> DataFrame:
    """Mean crime rate by year and answer, weighted by the respondents who gave the answer.

    ``respondents`` counts people per postcode and answer; a postcode is the municipality
    with that code in the register of the year.
    """
    places = population.select(F.col("codigo").alias("CP"), utrim("municipio").alias(KEY_NAME), F.col("periodo").cast("int").alias("year")).distinct()
    known = rates.where(F.col("rate_per_thousand").isNotNull()).select(KEY_NAME, "year", "rate_per_thousand")
    pairs = places.join(known, [KEY_NAME, "year"]).join(respondents, "CP")
    total = F.sum("respondents")
    mean = F.when(total != 0, F.sum(F.col("rate_per_thousand") * F.col("respondents")) / total)
    return pairs.groupBy("year", "answer").agg(F.count(F.lit(1)).alias("n_postcodes"), total.alias("respondents"), mean.alias("mean_rate"))


def profiles(income: DataFrame, rates: DataFrame, shares: DataFrame) -> tuple[DataFrame, list[str]]:
    """Municipality-years with an income, a crime rate and respondents, and their terms: income and answer shares.

    Returns the rows, written down since they are few and read often, and the names of the terms.
    """
    ensure_checkpoint_dir(shares.sparkSession)
    shares = shares.select("CP", "answer", "share").checkpoint()  # few rows, read for the answers and for the shares
    answers = discover_values(shares, "answer")
    per_cp = shares.where(F.col("share").isNotNull()).groupBy("CP").agg(F.map_from_entries(F.collect_list(F.struct("answer", "share"))).alias("shares"))
    known = rates.where(F.col("rate_per_thousand").isNotNull())
    rows = income.where(F.col("total_imputed").isNotNull()).withColumn(KEY_NAME, utrim("Municipios"))
    rows = rows.join(known.withColumnRenamed("year", "Periodo"), [KEY_NAME, "Periodo"]).join(per_cp, "CP")
    terms = [F.col("total_imputed"), *[F.coalesce(F.try_element_at("shares", F.lit(a)), F.lit(0.0)) for a in answers]]
    names = [f"x{i}" for i in range(len(terms))]
    rows = rows.select("Municipios", "CP", "Periodo", "rate_per_thousand", *[t.alias(n) for t, n in zip(terms, names)]).checkpoint()
    return rows, names


def expected_rates(income: DataFrame, rates: DataFrame, shares: DataFrame) -> DataFrame:
    """Crime rate of each municipality-year beside the rate fitted from income and property types.

    A least-squares fit per year explains the rate by a constant, the income and the share of
    each answer in the postcode. Spark adds up the products of the standardised terms; only
    these sums, one row per year, reach the driver, which solves for the coefficients.
    """
    rows, names = profiles(income, rates, shares)
    means = [F.avg(c).alias(f"mean_{c}") for c in (*names, "rate_per_thousand")]
    moments = rows.groupBy("Periodo").agg(*means, *[F.stddev_pop(c).alias(f"spread_{c}") for c in names])
    rows = rows.join(moments, "Periodo")
    scaled = [F.when(F.col(f"spread_{c}") > 0, (F.col(c) - F.col(f"mean_{c}")) / F.col(f"spread_{c}")).otherwise(0.0).alias(c) for c in names]
    rows = rows.select("Municipios", "CP", "Periodo", "rate_per_thousand", "mean_rate_per_thousand", *scaled)
    off = F.col("rate_per_thousand") - F.col("mean_rate_per_thousand")
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.groupBy("Periodo").agg(F.array(*products).alias("xx"), F.array(*[F.sum(F.col(c) * off) for c in names]).alias("xy")).collect()
    weights = []
    for year in sums:
        square = np.zeros((len(names), len(names)))
        square[np.triu_indices(len(names))] = year["xx"]
        square = square + np.triu(square, 1).T
        # Terms may depend on each other; the pseudo-inverse still gives the one fitted value.
        weights.append((year["Periodo"], (np.linalg.pinv(square, rcond=1e-10, hermitian=True) @ np.array(year["xy"])).tolist()))
    fitted = rows.join(rows.sparkSession.createDataFrame(weights, "Periodo int, weights array<double>"), "Periodo")
    expected = sum((F.col("weights")[i] * F.col(c) for i, c in enumerate(names)), F.col("mean_rate_per_thousand"))
    return fitted.select("Municipios", "CP", "Periodo", "rate_per_thousand", expected.alias("expected_rate"))


def rate_by_income_band(income: DataFrame, rates: DataFrame, bands: int = 5) -> DataFrame:
    """Crime per thousand inhabitants by income band and year (band 1 is the poorest).

    Bands part the municipalities of a year at equal shares of their median income; a name
    shared by several codes counts once, with its mean income. The band limits are an
    aggregate per year, so every municipality finds its band on its own.
    """
    rows = income.where(F.col("total_imputed").isNotNull()).groupBy(utrim("Municipios").alias(KEY_NAME), F.col("Periodo").alias("year"))
    rows = rows.agg(F.avg("total_imputed").alias("income")).join(rates.where(F.col("rate_per_thousand").isNotNull()), [KEY_NAME, "year"])
    limits = rows.groupBy("year").agg(F.percentile("income", F.array(*[F.lit(i / bands) for i in range(1, bands)])).alias("limits"))
    band = F.size(F.filter("limits", lambda x: x < F.col("income"))) + 1
    per = rows.join(limits, "year").groupBy(F.col("year").alias("Periodo"), band.alias("income_band"))
    return per.agg(
        F.count(F.lit(1)).alias("n_municipalities"),
        F.min("income").alias("income_min"),
        F.max("income").alias("income_max"),
        F.sum("offences").alias("offences"),
        F.sum("inhabitants").alias("inhabitants"),
        (1000.0 * F.sum("offences") / F.sum("inhabitants")).alias("rate_per_thousand"),
    )


def rate_uncertainty(income: DataFrame, rates: DataFrame, bands: int = 3, draws: int = 4000) -> DataFrame:
    """Mean crime rate by year and income band, with a 95% interval from resampling the municipalities.

    Equal incomes share a band. Every draw picks as many municipalities as the band has, with
    replacement, by hashes of the draw and place, so a rerun gives the same interval. The draws are
    dealt out over the tasks; each holds the rates of one band.
    """
    keys = ["Periodo", "band"]
    known = rates.where(F.col("rate_per_thousand").isNotNull()).select(KEY_NAME, F.col("year").alias("Periodo"), F.col("rate_per_thousand").alias("rate"))
    rows = income.where(F.col("total_imputed").isNotNull()).withColumn(KEY_NAME, utrim("Municipios")).join(known, [KEY_NAME, "Periodo"])
    year = Window.partitionBy("Periodo")
    lower = F.rank().over(year.orderBy("total_imputed")) - 1
    rows = rows.select("Periodo", (1 + F.floor(bands * lower / F.count(F.lit(1)).over(year))).cast("int").alias("band"), "rate")
    per_band = rows.groupBy(*keys).agg(F.array_sort(F.collect_list("rate")).alias("rates"))

    def drawn(i: Column) -> Column:
        return F.get("rates", F.pmod(F.xxhash64("draw", i), F.size("rates")).cast("int"))

    each = per_band.select(*keys, "rates", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")).repartition(*keys, "draw")
    total = F.aggregate(F.sequence(F.lit(1), F.size("rates")), F.lit(0.0), lambda sum_, i: sum_ + drawn(i))
    means = each.select(*keys, (total / F.size("rates")).alias("mean")).groupBy(*keys).agg(F.array_sort(F.collect_list("mean")).alias("means"))
    tail = int(draws * 0.025)
    least, most, size = F.get("rates", F.lit(0)), F.get("rates", F.size("rates") - 1), F.size("rates")
    mean = F.aggregate("rates", F.lit(0.0), lambda sum_, x: sum_ + x) / size
    same = least == most
    return per_band.join(means, keys).select(
        *keys,
        size.cast("bigint").alias("n_municipalities"),
        F.when(same, least).otherwise(mean).alias("mean_rate"),
        F.when(same, least).otherwise(F.get("means", F.lit(tail))).alias("low"),
        F.when(same, least).otherwise(F.get("means", F.lit(draws - 1 - tail))).alias("high"),
    )


def seed_centres(points: np.ndarray, k: int, starts: int = 100) -> np.ndarray:
    """Centres of the best of many k-means runs over a few points, each started from points far apart."""
    pick, best, least = np.random.default_rng(0), points[:k], np.inf
    for _ in range(starts):
        centres = points[pick.integers(len(points), size=1)]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[pick.choice(len(points), p=far / far.sum())]])
        for _ in range(50):
            gaps = ((points[:, None] - centres) ** 2).sum(2)
            nearest = gaps.argmin(1)
            moved = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        if gaps.min(1).sum() < least:
            best, least = centres, gaps.min(1).sum()
    return best


def similar_places(income: DataFrame, rates: DataFrame, shares: DataFrame, k: int = 5, sample: int = 1000, steps: int = 100) -> DataFrame:
    """Group municipality-years with a similar income, crime rate and mix of answers, by k-means.

    Every variable is scaled to mean 0 and standard deviation 1; a constant one counts for nothing. The
    centres start from the best grouping of at most ``sample`` rows and then move over all rows until they
    rest. Groups are numbered from 1 by rising mean income, and there are fewer than ``k`` where there are
    fewer different profiles. ``distance`` is that to the own centre.
    """
    rows, terms = profiles(income, rates, shares)
    terms = ["rate_per_thousand", *terms]
    measures = {"mean": F.avg, "spread": F.stddev_pop, "least": F.min, "most": F.max}
    scale = rows.agg(*[measure(c).alias(f"{name}_{c}") for c in terms for name, measure in measures.items()]).first()
    varied = [c for c in terms if scale[f"least_{c}"] != scale[f"most_{c}"]]
    scaled = [((F.col(c) - scale[f"mean_{c}"]) / scale[f"spread_{c}"]).alias(c) for c in varied]
    rows = rows.select("Municipios", "CP", "Periodo", F.col("x0").alias("income"), F.struct(F.lit(0.0).alias("none"), *scaled).alias("p"))
    names = ["none", *varied]
    k = min(k, rows.select("p").distinct().limit(k).count())
    some = rows.select("p").distinct().orderBy(F.xxhash64("p"), "p").limit(sample).collect() if k else []
    centres = seed_centres(np.array([list(r.p) for r in some]), k) if k else np.zeros((1, len(names)))

    def gaps(centres: np.ndarray) -> Column:
        return F.array(*[sum(((F.col("p")[c] - float(x)) * (F.col("p")[c] - float(x)) for c, x in zip(names, centre)), F.lit(0.0)) for centre in centres])

    for _ in range(steps):
        near = F.array_position(gaps(centres), F.array_min(gaps(centres))).cast("int")
        found = rows.groupBy(near.alias("group")).agg(F.avg("income").alias("income"), *[F.avg(F.col("p")[c]).alias(c) for c in names]).collect()
        moved = centres.copy()
        for r in found:
            moved[r["group"] - 1] = [r[c] for c in names]
        rest = np.allclose(moved, centres, rtol=0, atol=1e-12)
        centres = moved
        if rest:
            break
    order = [r["group"] for r in sorted(found, key=lambda r: (r["income"], r["group"]))]
    rows = rows.withColumn("gaps", gaps(centres))
    near = F.array_position("gaps", F.array_min("gaps")).cast("int")
    number = F.array_position(F.array(*map(F.lit, order or [1])), near).cast("int")
    return rows.select("Municipios", "CP", "Periodo", number.alias("group_no"), F.sqrt(F.array_min("gaps")).alias("distance"))
