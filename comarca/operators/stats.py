"""Grouped statistics with explicit degenerate-case rules: correlation, least squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _paired(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def grouped_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: ``n`` complete pairs and ``pearson_r``, null when n < 2 or a variance is 0."""
    pairs = _paired(df, x, y)
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select(*keys, F.col("n").cast("bigint"), F.when(defined, F.col("_r")).alias("pearson_r"))


def grouped_least_squares(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: ``n``, ``slope``, ``intercept`` and ``r2`` of y = intercept + slope * x.

    Null coefficients when n < 2 or x has zero variance; when y is constant the fit
    is exact and r2 is 1.
    """
    pairs = _paired(df, x, y)
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(x).alias("_vx"),
    )
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        *keys,
        F.col("n").cast("bigint"),
        F.when(defined, F.col("_slope")).alias("slope"),
        F.when(defined, F.col("_intercept")).alias("intercept"),
        F.when(defined, F.col("_r2")).alias("r2"),
    )
