"""Link municipality names of the crime reports to municipal codes of the income export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.text import LATIN_ACCENTED, LATIN_PLAIN, WS, utrim
from comarca.sources.reports import KEY_NAME, REGION_LABEL


def folded(name: Column) -> Column:
    """The name in lower case, without diacritics, repeated white space or a report's line prefix."""
    plain = F.regexp_replace(F.translate(name, LATIN_ACCENTED, LATIN_PLAIN), r"\p{M}", "")
    return F.regexp_replace(F.regexp_replace(F.lower(plain), rf"{WS}+", " "), r"^- municipio de ", "")


def name_crosswalk(crime: DataFrame, places: DataFrame) -> DataFrame:
    """Codes and income names of every crime report name, with the kind of match.

    Equal names match 'exact'. A name without such a match is linked by its folded form
    ('folded'), or stands alone ('none'). ``places`` has ``CP`` and ``name``.
    """
    names = crime.select(utrim(KEY_NAME).alias("crime_name")).where(F.col("crime_name") != REGION_LABEL).distinct()
    places = places.select("CP", utrim("name").alias("income_name")).dropna().distinct()
    exact = names.join(places, names["crime_name"] == places["income_name"]).withColumn("match", F.lit("exact"))
    rest = names.join(places, names["crime_name"] == places["income_name"], "left_anti").withColumn("key", folded(F.col("crime_name")))
    loose = rest.join(places.withColumn("key", folded(F.col("income_name"))), "key", "left").drop("key")
    loose = loose.withColumn("match", F.when(F.col("CP").isNull(), "none").otherwise("folded"))
    return exact.unionByName(loose).select("crime_name", "CP", "income_name", "match")
