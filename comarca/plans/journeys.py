"""What single people and sessions answered over time: postcodes, visits, silence, common paths, reach per month."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.functions.labels import clean_session_id, is_postcode
from comarca.functions.text import utrim
from comarca.operators.dedupe import distinct_lines
from comarca.operators.spells import number_spells
from comarca.session import ensure_checkpoint_dir

SKETCH_BUCKETS = 14  # log2; estimates are off by less than 1 % as a rule
LINE_ORDER = ("answered_at", "source_file", "line_no")
DAY = 86_400_000_000  # microseconds


def repaired_postcodes(scanned: DataFrame) -> DataFrame:
    """Each export line once, with its own postcode or else the last one its person gave before.

    People are split by day, so one with very many answers is no single task: an answer looks
    back within its day, and then to the last postcode of an earlier day.
    """
    own = utrim("cp")
    lines = distinct_lines(scanned, "dni", "funnel_q", "answered_at", F.when(is_postcode(own), own).alias("own"))
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', answered_at)")
    lines = lines.withColumn("at", micros).withColumn("day", F.to_date("answered_at"))
    given = F.max(F.when(F.col("own").isNotNull(), F.struct("at", "source_file", "line_no", "own")))

    known = lines.where(F.col("dni").isNotNull())
    sooner = Window.partitionBy("dni", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("dni").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy("dni", "day").agg(given.alias("last"))
    days = days.select("dni", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("before"))
    known = known.withColumn("today", given.over(sooner)).join(days, ["dni", "day"])
    known = known.withColumn("earlier", F.coalesce("today.own", "before.own"))
    rows = known.unionByName(lines.where(F.col("dni").isNull()), allowMissingColumns=True)
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("earlier").isNotNull(), "earlier").otherwise("none")
    return rows.select("source_file", "line_no", "dni", "funnel_q", F.coalesce("own", "earlier").alias("CP"), origin.alias("origin"))


def postcode_stays(scanned: DataFrame) -> DataFrame:
    """The periods in which each person kept answering from one postcode, numbered in order of time.

    Lines without a person or a well-formed postcode do not interrupt a stay. An id that many
    people share changes its postcode often and has many short stays.
    """
    own = utrim("cp")
    lines = distinct_lines(scanned.where(F.col("dni").isNotNull() & is_postcode(own)), "dni", own.alias("CP"), "answered_at")
    stays = number_spells(lines, "dni", LINE_ORDER, lambda before, this: before["CP"] != this["CP"])
    return stays.groupBy("dni", F.col("spell").alias("stay"), "CP").agg(
        F.min("answered_at").alias("first_at"), F.max("answered_at").alias("last_at"), F.count(F.lit(1)).alias("n_lines")
    )


def visits(scanned: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each person's lines split into visits wherever more than ``pause_minutes`` pass between two lines.

    Session tokens play no part; ``n_sessions`` counts those of a visit, so tokens that change
    within a visit show. Lines without a person belong to no visit.
    """
    lines = distinct_lines(
        scanned.where(F.col("dni").isNotNull()), "dni", "answered_at", "funnel_q", clean_session_id("session_id").alias("session")
    )

    def after_pause(before: Column, this: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", before["answered_at"], this["answered_at"]) > pause_minutes * 60_000_000

    return number_spells(lines, "dni", LINE_ORDER, after_pause).groupBy("dni", F.col("spell").alias("visit")).agg(
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("funnel_q").alias("n_answers"),
        F.count_distinct("session").alias("n_sessions"),
    )


def timely_answers(scanned: DataFrame, max_delay_days: int) -> DataFrame:
    """Person and time ``at`` of all lines loaded within ``max_delay_days`` of their answer.

    An answer dated after its load counts from the load.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("answered_at"), F.col("loaded_at"))
    rows = scanned.where(F.col("dni").isNotNull() & (delay <= max_delay_days * DAY))
    return rows.select("dni", F.least("answered_at", "loaded_at").alias("at"))


def silent_respondents(scanned: DataFrame, silence_days: int = 60, least_days: int = 3, max_delay_days: int = 60) -> DataFrame:
    """People who answered on ``least_days`` days or more and then fell silent for ``silence_days``.

    One row per such time: a person who comes back and falls silent again has two. A silence
    counts once no line that may still arrive, up to ``max_delay_days`` late, can end it.
    """
    answers = timely_answers(scanned, max_delay_days)
    (latest,) = answers.agg(F.max("at")).first()
    days = answers.groupBy("dni", F.to_date("at").alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_day = Window.partitionBy("dni").orderBy("day")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_day), F.col("first"))
    days = days.withColumn("returns", (pause > silence_days * DAY).cast("int"))
    days = days.withColumn("spell", F.coalesce(F.sum("returns").over(by_day), F.lit(0)))
    spells = days.groupBy("dni", "spell").agg(F.min("first").alias("first_at"), F.max("last").alias("last_at"), F.count(F.lit(1)).alias("n_days"))
    since = F.timestamp_diff("MICROSECOND", F.col("last_at"), F.lit(latest).cast("timestamp_ntz"))
    return spells.where((F.col("n_days") >= least_days) & (since >= (silence_days + max_delay_days) * DAY)).drop("spell")


def frequent_paths(scanned: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Orders of two or more answers that at least ``least_share`` of the answering sessions contain.

    Other answers may lie between those of a path. The search is Spark's PrefixSpan.
    """
    lines = distinct_lines(scanned.dropna(subset=["session_id", "funnel_q"]), clean_session_id("session_id").alias("session"), "answered_at", "funnel_q")
    ensure_checkpoint_dir(scanned.sparkSession)
    answers = F.array_sort(F.collect_list(F.struct("answered_at", "source_file", "line_no", "funnel_q")))
    sessions = lines.groupBy("session").agg(F.transform(answers, lambda a: F.array(a["funnel_q"])).alias("sequence")).select("sequence").checkpoint()
    total, longest = sessions.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    # Half a session less than the least number, so that rounding cannot move the limit.
    support = (math.ceil(least_share * total - 1e-9) - 0.5) / total if total else 0.5
    found = PrefixSpan(minSupport=max(support, 0.0), maxPatternLength=max(longest or 1, 1)).findFrequentSequentialPatterns(sessions)
    found = found.where(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_sessions"), (F.col("freq") / F.lit(float(total or 1))).alias("share"))


def monthly_sketches(scanned: DataFrame) -> DataFrame:
    """One sketch of the distinct people per postcode and month, to be stored and merged later."""
    rows = scanned.select(utrim("cp").alias("CP"), F.trunc(F.to_date("answered_at"), "month").alias("month"), "dni").where(F.col("CP").isNotNull())
    return rows.groupBy("CP", "month").agg(F.hll_sketch_agg("dni", SKETCH_BUCKETS).alias("people"))


def year_to_date(sketches: DataFrame) -> DataFrame:
    """Estimated people per postcode in each month, and from January to that month, from stored sketches."""
    past = sketches.select("CP", F.col("month").alias("past"), F.col("people").alias("past_people"))
    pairs = sketches.join(past, "CP").where((F.year("past") == F.year("month")) & (F.col("past") <= F.col("month")))
    merged = pairs.groupBy("CP", "month").agg(
        F.max(F.when(F.col("past") == F.col("month"), F.hll_sketch_estimate("people"))).alias("in_month"),
        F.hll_sketch_estimate(F.hll_union_agg("past_people")).alias("year_to_date"),
    )
    return merged.select("CP", "month", F.col("in_month").cast("double"), F.col("year_to_date").cast("double"))
