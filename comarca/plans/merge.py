"""Incremental, exactly-once folding of monthly contact export files into a summary.

Distinct counts cannot be added across files (a person seen in two files counts
once), so the state is the set of distinct (CP, answer, dni) triples already
seen, with ``answer`` null for the per-postcode total. Each run:

1. finds the files not yet in the merge log;
2. attributes every triple of those files to the first file, in name order, that
   holds it, and drops triples already in the committed state (a null-safe
   anti-join), which equals folding the files one at a time in name order;
3. writes the new triples under a fresh attempt folder, then appends the log rows
   for the new files under the same attempt id. The log is the commit point:
   readers use only attempts present in the log, so a run that fails part way
   leaves nothing visible and is simply redone, and nothing is ever deleted.

Every attempt also writes how many new respondents it adds per postcode and answer.
The summary is the sum of these small tables, so its cost follows the postcodes that
files touch, not the respondents seen so far.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from comarca.functions.text import utrim
from comarca.plans.contact import summary_from_counts

_KEYS = ("CP", "answer", "dni")


def _read_or_none(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _triples(scanned: DataFrame) -> DataFrame:
    """(source_file, CP, answer, dni): one total row (answer null) per line, plus one
    answer row per line with an answer."""
    rows = scanned.select("source_file", utrim("cp").alias("CP"), "funnel_q", "dni").where(F.col("CP").isNotNull())
    levels = F.array(
        F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("answer")),
        F.struct(F.lit(False).alias("total"), F.col("funnel_q").alias("answer")),
    )
    kept = F.filter(levels, lambda s: s["total"] | s["answer"].isNotNull())
    exploded = rows.select("source_file", "CP", F.explode(kept).alias("level"), "dni")
    return exploded.select("source_file", "CP", F.col("level.answer").alias("answer"), "dni")


def _committed(spark, state_dir: str, table: str) -> DataFrame | None:
    """Rows of ``table`` (``seen`` or ``counts``) written by attempts in the merge log."""
    log, rows = (_read_or_none(spark, os.path.join(state_dir, name)) for name in ("log", table))
    if log is None or rows is None:
        return None
    return rows.join(log.select("attempt").distinct(), "attempt", "left_semi").drop("attempt")


def merge_monthly_files(scanned: DataFrame, state_dir: str) -> DataFrame:
    """Merge the export files of ``scanned`` not merged yet; return the stored summary."""
    spark = scanned.sparkSession
    new_files, log = scanned.select("source_file").distinct(), _read_or_none(spark, os.path.join(state_dir, "log"))
    if log is not None:
        new_files = new_files.join(log, "source_file", "left_anti")
    attempt = uuid.uuid4().hex

    def path(table: str) -> str:
        return os.path.join(state_dir, table, f"attempt={attempt}")

    if not new_files.isEmpty():
        new_files.write.mode("errorifexists").parquet(path("files"))
        new_files = spark.read.parquet(path("files"))
        fresh = _triples(scanned.join(new_files, "source_file", "left_semi"))
        fresh = fresh.groupBy(*_KEYS).agg(F.min("source_file").alias("source_file"))
        seen = _committed(spark, state_dir, "seen")
        if seen is not None:
            cond = [fresh["CP"] == seen["CP"]] + [fresh[k].eqNullSafe(seen[k]) for k in ("answer", "dni")]
            fresh = fresh.join(seen, cond, "left_anti")
        fresh.write.mode("errorifexists").parquet(path("seen"))
        added = spark.read.parquet(path("seen")).groupBy("CP", "answer").agg(F.count("dni").alias("respondents"))
        added.write.mode("errorifexists").parquet(path("counts"))
        new_files.coalesce(1).write.mode("errorifexists").parquet(path("log"))
    counts = _committed(spark, state_dir, "counts")
    if counts is None:
        raise ValueError("no contact export files to merge")
    counts = counts.groupBy("CP", "answer").agg(F.sum("respondents").alias("respondents"))
    totals = counts.where(F.col("answer").isNull()).select("CP", F.col("respondents").alias("total_DNIs"))
    summary_from_counts(totals, counts.where(F.col("answer").isNotNull())).write.mode("errorifexists").parquet(path("summary"))
    return spark.read.parquet(path("summary"))
