"""Structured Streaming jobs over arriving contact export lines.

The source is a folder of Parquet files with the contact export's columns, picked
up in arrival order. Every job keeps its progress and operator state in a
checkpoint folder, writes through ``foreachBatch`` into a ``CommittedLog``, and can
be stopped and restarted at any point: replayed batches are ignored by readers and
state is restored from the checkpoint, so the final tables equal one uninterrupted
run. ``run_available`` processes everything present and stops (``availableNow``).

State per job:

* summary and daily respondents: the distinct (postcode, answer, person) or
  (postcode, day, person) keys seen, plus one count per output key;
* dedupe: one minimum (loaded_at, source_file, line_no) row per key;
* hourly counts: the distinct lines loaded within the watermark (sixty days),
  after which Spark drops them;
* silent respondents: one row per person who answered within the last sixty days
  and the time that lines may be late, with the days of the answers;
* quarantine: none (a per-line rule).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from comarca.functions.text import utrim
from comarca.plans.contact import answer_levels, contact_quarantine_reasons, summary_from_counts
from comarca.plans.journeys import timely_answers
from comarca.sources.tables import scan_contact_answers
from comarca.streaming.sinks import CommittedLog

CONTACT_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("session_id", StringType()),
        StructField("dni", StringType()),
        StructField("cp", StringType()),
        StructField("funnel_q", StringType()),
        StructField("answered_at", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("notes", StringType()),
        StructField("vacia", StringType()),
    ]
)


# Joins a person's answers within each task before the shuffle, so a very frequent id stays small.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def read_contact_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving contact files as a token-cleaned stream, oldest files first.

    ``files_per_batch`` caps a micro-batch; by default each trigger takes every new
    file. Results do not depend on the order of lines inside a batch.
    """
    reader = spark.readStream.schema(CONTACT_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return scan_contact_answers(reader.parquet(source))


def run_available(writer, checkpoint: str) -> None:
    """Start a ``foreachBatch`` writer, process all available input, then stop."""
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(wall_clock: Column) -> Column:
    """The instant of a zone-less timestamp read as UTC, whatever the session zone.

    Watermarks need zoned timestamps.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock))


def wall_clock_hour(wall_clock: Column) -> Column:
    """The zone-less time at which the hour of a zone-less time began."""
    hours = F.floor(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock) / F.lit(3_600_000_000))
    return F.timestamp_add("HOUR", hours.cast("int"), _epoch())


def _paths(state: str, name: str) -> tuple[str, str]:
    return os.path.join(state, name, "checkpoint"), os.path.join(state, name, "table")


# ---------------------------------------------------------------- postcode summary


def summary_counts_stream(stream: DataFrame) -> DataFrame:
    """Running distinct-respondent counts per (CP, answer); answer null is the total."""
    rows = stream.select(utrim("cp").alias("CP"), "funnel_q", "dni").where(F.col("CP").isNotNull())
    distinct = answer_levels(rows).dropDuplicates(["CP", "answer", "dni"])
    return distinct.groupBy("CP", "answer").agg(F.count("dni").alias("respondents"))


def contact_summary_stream(spark: SparkSession, source: str, state: str) -> None:
    """Keep the per-postcode summary current from ``source``; state under ``state``."""
    checkpoint, table = _paths(state, "contact_summary")
    log = CommittedLog(table)
    counts = summary_counts_stream(read_contact_stream(spark, source))
    run_available(counts.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)


def read_contact_summary(spark: SparkSession, state: str) -> DataFrame:
    """The upserted per-postcode summary, in the batch job's wide layout."""
    _, table = _paths(state, "contact_summary")
    latest = CommittedLog(table).latest(spark, ["CP", "answer"], "CP string, answer string, respondents long")
    totals = latest.where(F.col("answer").isNull()).select("CP", F.col("respondents").alias("total_DNIs"))
    long = latest.where(F.col("answer").isNotNull())
    return summary_from_counts(totals, long)


# ---------------------------------------------------------------- daily respondents


def daily_respondents_stream(spark: SparkSession, source: str, state: str) -> None:
    """Distinct respondents per (CP, day of answer), upserted as lines arrive."""
    checkpoint, table = _paths(state, "daily_respondents")
    stream = read_contact_stream(spark, source)
    rows = stream.select(utrim("cp").alias("CP"), F.to_date("answered_at").alias("day"), "dni").where(
        F.col("CP").isNotNull() & F.col("dni").isNotNull()
    )
    counts = rows.dropDuplicates(["CP", "day", "dni"]).groupBy("CP", "day").agg(F.count("dni").alias("respondents"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(CommittedLog(table).write), checkpoint)


def read_daily_respondents(spark: SparkSession, state: str) -> DataFrame:
    _, table = _paths(state, "daily_respondents")
    return CommittedLog(table).latest(spark, ["CP", "day"], "CP string, day date, respondents long")


# ---------------------------------------------------------------- hourly answer lines


def hourly_answers_stream(spark: SparkSession, source: str, state: str, max_delay_days: int = 60) -> None:
    """Distinct lines per (CP, hour of answer), accepting lines up to ``max_delay_days`` late.

    A line loaded more than ``max_delay_days`` after its answer is dropped by rule. Lines
    loaded twice are dropped within a watermark on the load time, which follows the order
    of arrival, so a wrong answer time never ages out other lines. Each batch writes the
    counts of its own new lines; the reader adds the batches up.
    """
    checkpoint, table = _paths(state, "hourly_answers")
    log = CommittedLog(table)
    stream = read_contact_stream(spark, source)
    delay = F.timestamp_diff("MICROSECOND", F.col("answered_at"), F.col("loaded_at"))
    rows = stream.select(
        "source_file",
        "line_no",
        utrim("cp").alias("CP"),
        wall_clock_hour(F.col("answered_at")).alias("hour"),
        utc_instant(F.col("loaded_at")).alias("load_time"),
        delay.alias("_delay"),
    ).where(F.col("CP").isNotNull() & (F.col("_delay") <= max_delay_days * 86_400_000_000))
    lines = rows.withWatermark("load_time", f"{max_delay_days} days").dropDuplicatesWithinWatermark(["source_file", "line_no"])

    def count(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy("CP", "hour").agg(F.count(F.lit(1)).alias("n_lines")), batch_id)

    run_available(lines.writeStream.outputMode("append").foreachBatch(count), checkpoint)


def read_hourly_answers(spark: SparkSession, state: str) -> DataFrame:
    _, table = _paths(state, "hourly_answers")
    counts = CommittedLog(table).rows(spark, "CP string, hour timestamp_ntz, n_lines long")
    start = F.col("hour").alias("window_start")
    total = counts.groupBy("CP", "hour").agg(F.sum("n_lines").alias("n_lines"))
    return total.select("CP", start, (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_lines")


# ---------------------------------------------------------------- first answers


DEDUPE_KEYS = ("dni", "cp", "funnel_q")


def contact_dedupe_stream(spark: SparkSession, source: str, state: str) -> None:
    """First line per (dni, trimmed cp, funnel_q) by (loaded_at, source_file, line_no).

    A streaming minimum per key: the state holds one row per key, and a key is
    written again only if an earlier line arrives later.
    """
    checkpoint, table = _paths(state, "contact_dedupe")
    stream = read_contact_stream(spark, source)
    rows = stream.select("dni", utrim("cp").alias("cp"), "funnel_q", "loaded_at", "source_file", "line_no", "session_id", "answered_at")
    first = rows.groupBy(*DEDUPE_KEYS).agg(
        F.min(F.struct("loaded_at", "source_file", "line_no", "session_id", "answered_at")).alias("f")
    )
    out = first.select(
        *DEDUPE_KEYS,
        F.col("f.source_file").alias("source_file"),
        F.col("f.line_no").alias("line_no"),
        F.col("f.session_id").alias("session_id"),
        F.col("f.answered_at").alias("answered_at"),
        F.col("f.loaded_at").alias("loaded_at"),
    )
    run_available(out.writeStream.outputMode("update").foreachBatch(CommittedLog(table).write), checkpoint)


def read_contact_dedupe(spark: SparkSession, state: str) -> DataFrame:
    _, table = _paths(state, "contact_dedupe")
    schema = (
        "dni string, cp string, funnel_q string, source_file string, line_no long, "
        "session_id string, answered_at timestamp_ntz, loaded_at timestamp_ntz"
    )
    return CommittedLog(table).latest(spark, list(DEDUPE_KEYS), schema)


# ---------------------------------------------------------------- silent respondents


def silent_respondents_stream(
    spark: SparkSession, source: str, state: str, silence_days: int = 60, least_days: int = 3, max_delay_days: int = 60
) -> None:
    """Report people who answered on several days once they have been silent for ``silence_days``.

    A person's answers form a session window that closes after the silence. It is written when
    the watermark passes its end, so no line up to ``max_delay_days`` late can reopen it.
    """
    checkpoint, table = _paths(state, "silent_respondents")
    answers = timely_answers(read_contact_stream(spark, source), max_delay_days).withColumn("instant", utc_instant(F.col("at")))
    spells = answers.withWatermark("instant", f"{max_delay_days} days").groupBy("dni", F.session_window("instant", f"{silence_days} days"))
    days = F.size(F.collect_set(F.to_date("at"))).cast("long")
    spells = spells.agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), days.alias("n_days"))
    silent = spells.where(F.col("n_days") >= least_days).drop("session_window")
    usual = spark.conf.get(MERGE_EARLY)
    spark.conf.set(MERGE_EARLY, "true")
    try:
        run_available(silent.writeStream.outputMode("append").foreachBatch(CommittedLog(table).write), checkpoint)
    finally:
        spark.conf.set(MERGE_EARLY, usual)


def read_silent_respondents(spark: SparkSession, state: str) -> DataFrame:
    _, table = _paths(state, "silent_respondents")
    schema = "dni string, first_at timestamp_ntz, last_at timestamp_ntz, n_days long"
    return CommittedLog(table).rows(spark, schema).select("dni", "first_at", "last_at", "n_days")


# ---------------------------------------------------------------- quarantine routing


def contact_quarantine_stream(spark: SparkSession, source: str, state: str) -> None:
    """Route each arriving line to the clean table or, with its reasons, to quarantine."""
    checkpoint, _ = _paths(state, "contact_quarantine")
    clean_log = CommittedLog(os.path.join(state, "contact_quarantine", "clean"))
    bad_log = CommittedLog(os.path.join(state, "contact_quarantine", "quarantine"))

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = contact_quarantine_reasons(batch)
        clean_log.write(flagged.where(F.size("reasons") == 0).drop("reasons"), batch_id)
        bad = flagged.select("source_file", "line_no", F.explode("reasons").alias("reason")).dropDuplicates()
        bad_log.write(bad, batch_id)

    run_available(read_contact_stream(spark, source).writeStream.foreachBatch(route), checkpoint)


def read_contact_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Distinct quarantined (source_file, line_no, reason) over the whole stream."""
    log = CommittedLog(os.path.join(state, "contact_quarantine", "quarantine"))
    rows = log.rows(spark, "source_file string, line_no long, reason string")
    return rows.select("source_file", "line_no", "reason").distinct()
