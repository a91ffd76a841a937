"""Exact, interpolated medians: per group with Spark's percentile, and over a whole table.

Grouped medians use the built-in ``percentile`` on rows first reduced to distinct
values with a count, so what a group gathers are its distinct values, not its rows.
The overall median never gathers all values: counts per value range, computed on the
executors, narrow the range until its distinct values fit a bounded slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNT = "_median_n"


def _median(value: str, count: Column) -> Column:
    return F.percentile(F.col(value).cast("double"), F.lit(0.5), count)


def exact_median(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    alias: str = "median",
    with_counts: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` of ``df``: the exact median of non-null ``value``.

    Nulls are skipped; a group with no value gets null. An even count averages the
    two middle values. Rows with null keys form their own group (filter them first
    when they should not count). ``with_counts`` adds ``n_rows`` (rows of the group)
    and ``n_values`` (non-null values) from the same pass. ``weight`` names an
    integer column giving how many rows each input row stands for.
    """
    if not keys:
        raise ValueError("exact_median needs grouping keys; use exact_global_median")
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*keys, value).agg(n.cast("bigint").alias(_COUNT))
    extra = []
    if with_counts:
        present = F.when(F.col(value).isNotNull(), F.col(_COUNT)).otherwise(0)
        extra = [F.sum(_COUNT).cast("bigint").alias("n_rows"), F.sum(present).cast("bigint").alias("n_values")]
    return counts.groupBy(*keys).agg(_median(value, F.col(_COUNT)).alias(alias), *extra)


def with_group_median(
    df: DataFrame, value: str, keys: Sequence[str], alias: str, weight: str | None = None
) -> DataFrame:
    """``df`` with a column ``alias``: the exact median of ``value`` over each ``keys`` group.

    Meant for a table already reduced to one row per (keys, ..., value) with a
    ``weight`` count: the median reaches every row of its group without a join back.
    """
    n = F.col(weight).cast("bigint") if weight else F.lit(1)
    return df.withColumn(alias, _median(value, n).over(Window.partitionBy(*keys)))


def exact_global_median(
    df: DataFrame, value: str, max_slice: int = 100_000, buckets: int = 1024, weight: str | None = None
) -> float | None:
    """Exact median of all non-null ``value`` in ``df`` as a Python float (None if none).

    Infinities count at their end of the order. While the range that holds the middle
    has more than ``max_slice`` distinct values, a histogram of ``buckets`` equal bins
    finds the bin to go on with; the last slice is collected and ranked. ``weight``
    works as in ``exact_median``.
    """
    v = F.col("v")
    n = F.sum(weight) if weight else F.count(F.lit(1))
    values = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("v")).agg(n.cast("bigint").alias("n"))
    # Mostly the distinct values fit the slice at once, and one job brings them all.
    head = sorted(tuple(r) for r in values.limit(max_slice + 1).collect())
    if len(head) <= max_slice:
        total = sum(n for _, n in head)
        return _middle(total, lambda rank: _pick(head, rank)) if total else None
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        low, high = F.sum(F.when(v == -math.inf, F.col("n"))), F.sum(F.when(v == math.inf, F.col("n")))
        total, below, above = (x or 0 for x in values.agg(F.sum("n"), low, high).first())
        finite = values.where((v > -math.inf) & (v < math.inf))

        def at(rank: int) -> float:
            if rank <= below:
                return -math.inf
            if rank > total - above:
                return math.inf
            return _value_at(finite, rank - below, max_slice, buckets)

        return _middle(total, at)
    finally:
        values.unpersist()


def _middle(total: int, at: Callable[[int], float]) -> float:
    """Mean of the one or two middle values, given the value at each rank."""
    first, second = at((total + 1) // 2), at(total // 2 + 1)
    return first if first == second else first / 2 + second / 2


def _pick(rows: Sequence[tuple[float, int]], rank: int) -> float:
    """The value at ``rank`` (from 1) of sorted (value, count) pairs."""
    for value, count in rows:
        if rank <= count:
            return value
        rank -= count
    raise ValueError("the rank lies outside the values")


def _value_at(values: DataFrame, rank: int, max_slice: int, buckets: int) -> float:
    """The value at ``rank`` (from 1) of finite values ``v`` that occur ``n`` times."""
    v = F.col("v")
    summary = [F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct"), F.min("v").alias("lo"), F.max("v").alias("hi")]
    part = values.agg(*summary).first()
    while part["distinct"] > max_slice and part["lo"] < part["hi"]:
        lo, hi = part["lo"], part["hi"]
        inside = values.where((v >= lo) & (v <= hi))
        width = hi / buckets - lo / buckets  # each end apart: their difference may overflow
        place = F.floor(v / width - lo / width) if width else F.lit(0)
        middle = min(lo / 2 + hi / 2, math.nextafter(hi, lo))
        for bucket in (F.least(F.greatest(place, F.lit(0)), F.lit(buckets - 1)), (v > middle).cast("int")):
            bins = inside.groupBy(bucket.alias("bin")).agg(*summary).orderBy("bin").collect()
            if len(bins) > 1:  # equal bins may all but one be empty; the middle always parts the ends
                break
        for part in bins:
            if rank <= part["n"]:
                break
            rank -= part["n"]
    rows = values.where((v >= part["lo"]) & (v <= part["hi"])).collect()
    return _pick(sorted(tuple(r) for r in rows), rank)
