"""Number the spells in each key's rows: stretches in order of time that a pause or a change ends.

A window over a key alone would sort all rows of a very frequent key in one task. Rows are
compared with their neighbour within a day instead, and only one row per key and day meets
the day before, so a key's work is spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_spells(rows: DataFrame, key: str, order: Sequence[str], starts: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with ``spell``, which counts the spells of each ``key`` from 1.

    ``order`` names the columns that order a key's rows, a time first; its ties are ordered by
    the other columns. ``starts(before, this)`` tells whether a row begins a new spell; it gets
    the row before and the row itself as structs, and must not be null. Rows without a key or
    time are in no spell and left out.
    """
    event = F.struct(*order, *[c for c in rows.columns if c != key and c not in order])
    rows = rows.select(key, F.to_date(order[0]).alias("_day"), event.alias("_event"))
    rows = rows.where(F.col(key).isNotNull() & F.col("_day").isNotNull())
    in_day, by_day = Window.partitionBy(key, "_day").orderBy("_event"), Window.partitionBy(key).orderBy("_day")
    so_far = Window.unboundedPreceding, Window.currentRow

    # The first row of a day has no neighbour in it; the table of days decides about that row.
    rows = rows.withColumn("_before", F.lag("_event").over(in_day))
    rows = rows.withColumn("_starts", F.coalesce(starts(F.col("_before"), F.col("_event")), F.lit(False)).cast("long"))
    rows = rows.withColumn("_number", F.sum("_starts").over(in_day.rowsBetween(*so_far)))

    days = rows.groupBy(key, "_day").agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"), F.sum("_starts").alias("_later"))
    days = days.withColumn("_before", F.lag("_last").over(by_day))
    days = days.withColumn("_opens", F.coalesce(starts(F.col("_before"), F.col("_first")), F.lit(True)).cast("long"))
    at_first = F.sum(F.col("_opens") + F.col("_later")).over(by_day.rowsBetween(*so_far)) - F.col("_later")
    numbered = rows.join(days.select(key, "_day", at_first.alias("_at_first")), [key, "_day"])
    return numbered.select(key, "_event.*", (F.col("_at_first") + F.col("_number")).alias("spell"))
