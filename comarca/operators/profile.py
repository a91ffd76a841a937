"""Column profiles of raw tables: nulls, missing tokens, distinct values, lengths.

Every column is reduced on its own, and twice: first per distinct value with
map-side combining, which collapses repeated values before the shuffle, then to one
row. Distinct counts are thus exact, a hot value adds no skew, and a task holds the
distinct values of one column at a time, however many columns the table has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, IntegralType, StringType, StructField

from comarca.functions.text import is_token


MAX_KEY = 32


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: n_rows, n_null, n_token, n_distinct, max_chars.

    ``df`` is read once per column, so it should be a table stored by columns.
    """
    profiles = reduce(DataFrame.unionByName, [_profile(df, field) for field in df.schema.fields])
    return profiles.select(F.lit(table_name).alias("table_name"), "*")


def _profile(df: DataFrame, field: StructField) -> DataFrame:
    cell, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, StringType)
    if isinstance(field.dataType, (IntegralType, DatetimeType)):
        per_value = df.groupBy(cell.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = F.col("value").isNotNull()
    else:
        # Long texts are told apart by a digest, so that only short keys are held and shuffled.
        text = cell.cast("string")
        size = F.length(text)
        short = F.when(size <= MAX_KEY, text)
        digest = F.when(size > MAX_KEY, F.unhex(F.sha2(text, 256)))
        per_value = df.groupBy(short.alias("value"), digest.alias("digest")).agg(
            F.count(F.lit(1)).alias("n"), F.max(size).alias("size")
        )
        known = F.col("size").isNotNull()
    n = F.col("n")
    return per_value.groupBy(F.lit(field.name).alias("column_name")).agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(known, 0).otherwise(n)).alias("n_null"),
        (F.sum(F.when(is_token("value"), n).otherwise(0)) if is_text else F.lit(0).cast("bigint")).alias("n_token"),
        F.count_if(known).alias("n_distinct"),
        (F.max("size") if is_text else F.lit(None).cast("int")).alias("max_chars"),
    )
