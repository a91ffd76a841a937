"""Keep-first deduplication that stays balanced under hot keys.

A ``row_number`` window puts every row of a key in one task. Taking the minimum of
a struct whose leading fields are the ordering columns gives the same first row,
but as an aggregate: each map task keeps one candidate per key before the shuffle,
so a key holding a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row that sorts first by ``order``.

    Rows tied on ``order`` must be identical for the choice to be deterministic.
    The output keeps ``df``'s column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    payload = list(order) + [c for c in rest if c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_lines(
    df: DataFrame, *columns, line_keys: Sequence[str] = ("source_file", "line_no")
) -> DataFrame:
    """One row per export line with the given columns (names or expressions).

    The contact table guarantees that rows equal in (source_file, line_no) are
    copies, so a distinct over the line keys and any columns derived from the row
    keeps exactly one row per line. Unlike ``dropDuplicates`` (a sort-based
    aggregate of ``first`` values), this is a hash aggregate with map-side
    combining.
    """
    return df.select(*line_keys, *columns).distinct()
