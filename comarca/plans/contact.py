"""Contact-center pipeline: distinct respondents per postcode and per answer.

Answers are reduced once to distinct (postcode, answer, person) triples. That
dedupe is a map-side-combined aggregate hashed on all three columns, so the
postcode holding a tenth of all rows, or the shared test id, is spread over many
tasks. Totals and per-answer counts are then small aggregates of those triples,
and the answers are pivoted into columns by a conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.labels import clean_session_id, is_postcode
from comarca.functions.text import answer_column_name, only_whitespace, utrim
from comarca.operators.dedupe import distinct_lines, keep_first
from comarca.operators.pivot import discover_values, pivot_counts

KEY_COLUMNS = ("dni", "cp", "funnel_q")
# Columns that the counts and their order need; the export's others are optional.
USED_COLUMNS = ("source_file", "line_no", "session_id", "dni", "cp", "funnel_q", "answered_at", "loaded_at")
# Up to so many answers get a flag each in one aggregate; more are counted in long form.
MAX_FLAGS = 50


def with_postcode(scanned: DataFrame) -> DataFrame:
    """Add ``CP``: the postcode trimmed of outer Unicode white space (text kept as is)."""
    return scanned.withColumn("CP", utrim("cp"))


def _keyed_rows(scanned: DataFrame) -> DataFrame:
    """(CP, dni, funnel_q) of rows with a postcode."""
    rows = scanned.select(utrim("cp").alias("CP"), "dni", "funnel_q")
    return rows.where(F.col("CP").isNotNull())


def discover_answers(scanned: DataFrame) -> list[str]:
    """Sorted distinct answers of rows with a postcode (a one-column distinct)."""
    rows = scanned.where(utrim("cp").isNotNull()).select(F.col("funnel_q").alias("answer"))
    return discover_values(rows, "answer")


def respondents_per_postcode(scanned: DataFrame) -> DataFrame:
    """``CP``, ``total_DNIs``: distinct non-null dni per postcode (0 when all are null).

    Distinct (CP, dni) pairs first (a hash aggregate hashed on both columns, so a
    hot postcode is spread by person), then a count per postcode.
    """
    pairs = _keyed_rows(scanned).select("CP", "dni").distinct()
    return pairs.groupBy("CP").agg(F.count("dni").alias("total_DNIs"))


def answer_respondents(scanned: DataFrame) -> DataFrame:
    """``CP``, ``answer``, ``respondents``: distinct non-null dni per postcode and answer."""
    rows = _keyed_rows(scanned).where(F.col("funnel_q").isNotNull())
    triples = rows.select("CP", F.col("funnel_q").alias("answer"), "dni").distinct()
    return triples.groupBy("CP", "answer").agg(F.count("dni").alias("respondents"))


def answer_levels(rows: DataFrame) -> DataFrame:
    """Each (CP, funnel_q, dni) row as a total row (answer null) plus an answer row.

    The answer row is left out when the answer is null, so counts per (CP, answer)
    give the postcode total at answer null and one count per given answer.
    """
    levels = F.array(
        F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("answer")),
        F.struct(F.lit(False).alias("total"), F.col("funnel_q").alias("answer")),
    )
    kept = F.filter(levels, lambda s: s["total"] | s["answer"].isNotNull())
    exploded = rows.select("CP", F.explode(kept).alias("level"), "dni")
    return exploded.select("CP", F.col("level.answer").alias("answer"), "dni")


def contact_summary(scanned: DataFrame, answers: Sequence[str] | None = None) -> DataFrame:
    """One row per postcode: ``total_DNIs`` and one distinct-respondent column per answer.

    Answer columns are named with accents dropped and spaces as '_', in sorted
    order of the answers. A postcode with rows of other answers only gets 0; one
    with no answered row at all gets null in every answer column.

    Answer names come from ``answers`` or from a distinct over the two narrow
    columns involved. Then two code-generated aggregates: per (CP, dni) one flag
    per answer (max of a boolean, combined on the map side so repeats and hot keys
    shrink before the shuffle), then per CP a count of persons and of persons per
    flag. Measured against one pass that explodes rows into (CP, answer, dni)
    levels and pivots a checkpointed count table, this is faster: the explode
    doubles the shuffled rows, while the name discovery reads two short columns.
    """
    values = sorted(answers) if answers is not None else discover_answers(scanned)
    if len(values) > MAX_FLAGS:
        return summary_from_counts(respondents_per_postcode(scanned), answer_respondents(scanned), values)
    names = [answer_column_name(v) for v in values]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"answers give clashing column names: {names}")
    rows = _keyed_rows(scanned)
    answer = F.col("funnel_q")
    flags = rows.groupBy("CP", "dni").agg(
        F.max(answer.isNotNull()).alias("_answered"),
        *[F.max(answer == F.lit(v)).alias(f"_a{i}") for i, v in enumerate(values)],
    )
    person = F.col("dni").isNotNull()
    per_cp = flags.groupBy("CP").agg(
        F.count("dni").alias("total_DNIs"),
        F.max("_answered").alias("_answered"),
        *[F.count(F.when(person & F.col(f"_a{i}"), 1)).alias(n) for i, n in enumerate(names)],
    )
    return per_cp.select(
        "CP",
        F.col("total_DNIs").cast("bigint"),
        *[F.when(F.col("_answered"), F.col(n)).cast("bigint").alias(n) for n in names],
    )


def summary_from_counts(
    totals: DataFrame, long: DataFrame, answers: Sequence[str] | None = None
) -> DataFrame:
    """Assemble the wide summary from totals per CP and counts per (CP, answer)."""
    values = sorted(answers) if answers is not None else discover_values(long, "answer")
    wide = pivot_counts(long, "CP", "answer", "respondents", values, name=answer_column_name, fill=0)
    names = [answer_column_name(v) for v in values]
    return totals.join(wide, "CP", "left").select(
        "CP", F.col("total_DNIs").cast("bigint"), *[F.col(n) for n in names]
    )


def dedupe_contact_answers(scanned: DataFrame) -> DataFrame:
    """First export line per (dni, cp, funnel_q) in (source_file, line_no) order.

    ``cp`` is trimmed before keying; nulls compare equal. Implemented as a min over
    a struct led by the order columns, so a very active person is reduced on the
    map side instead of sorted in one task.
    """
    rows = scanned.select(
        "dni",
        utrim("cp").alias("cp"),
        "funnel_q",
        "source_file",
        "line_no",
        "session_id",
        "answered_at",
        "loaded_at",
    )
    return keep_first(rows, list(KEY_COLUMNS), ["source_file", "line_no"])


def session_summary(scanned: DataFrame) -> DataFrame:
    """Per cleaned session: lines, answers, people, postcodes and time span."""
    lines = distinct_lines(
        scanned,
        clean_session_id("session_id").alias("session"),
        F.col("funnel_q").isNotNull().alias("answered"),
        "dni",
        utrim("cp").alias("CP"),
        "answered_at",
    )
    return lines.groupBy("session").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("answered"), 1)).alias("n_answers"),
        F.count_distinct("dni").alias("n_dni"),
        F.count_distinct("CP").alias("n_cp"),
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
    )


def answer_funnel(scanned: DataFrame) -> DataFrame:
    """Per cleaned session: first and last answer given, and how many answers.

    Answers are the lines with a non-null ``funnel_q``, one per export line; order
    is (answered_at, source_file, line_no). ``first_answer`` and ``last_answer``
    are minimum and maximum structs led by that order (aggregates with map-side
    combining, so a long session is not gathered in one task before reduction);
    ``n_distinct_answers`` counts distinct answer texts.
    """
    lines = distinct_lines(
        scanned.where(F.col("funnel_q").isNotNull()),
        clean_session_id("session_id").alias("session"),
        "answered_at",
        "funnel_q",
    )
    ordered = F.struct("answered_at", "source_file", "line_no", "funnel_q")
    per = lines.groupBy("session").agg(
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
        F.count(F.lit(1)).alias("n_answers"),
        F.count_distinct("funnel_q").alias("n_distinct_answers"),
    )
    return per.select(
        "session",
        F.col("_first.funnel_q").alias("first_answer"),
        F.col("_last.funnel_q").alias("last_answer"),
        "n_answers",
        "n_distinct_answers",
    )


def daily_volume(scanned: DataFrame) -> DataFrame:
    """Per calendar day of answer: lines, sessions, respondents and answered lines."""
    lines = distinct_lines(
        scanned,
        F.to_date("answered_at").alias("day"),
        clean_session_id("session_id").alias("session"),
        "dni",
        F.col("funnel_q").isNotNull().alias("answered"),
    )
    return lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("session").alias("n_sessions"),
        F.count_distinct("dni").alias("n_respondents"),
        F.count(F.when(F.col("answered"), 1)).alias("n_answers"),
    )


def late_answers(scanned: DataFrame, limit_hours: float = 48.0) -> DataFrame:
    """Distinct lines loaded more than ``limit_hours`` after the answer."""
    delay = F.timestamp_diff("MICROSECOND", F.col("answered_at"), F.col("loaded_at")) / 3.6e9
    late = scanned.where(delay > limit_hours)
    return distinct_lines(late, "answered_at", "loaded_at", delay.alias("delay_hours"))


def repeat_respondents(scanned: DataFrame) -> DataFrame:
    """People (dni) seen with two or more distinct trimmed postcodes."""
    rows = with_postcode(scanned).where(F.col("dni").isNotNull() & F.col("CP").isNotNull())
    lines = distinct_lines(rows, "dni", "CP", "answered_at")
    per_person = lines.groupBy("dni").agg(
        F.count_distinct("CP").alias("n_cp"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("answered_at").alias("first_at"),
    )
    return per_person.where(F.col("n_cp") >= 2)


def repeated_lines(raw: DataFrame) -> DataFrame:
    """(source_file, line_no) present in two or more rows, with whether all copies are equal.

    Keys that repeat are found from the two key columns alone; only the rows of
    those keys are then counted and compared in full, so wide free-text columns of
    lines that occur once are never shuffled.
    """
    keys = ["source_file", "line_no"]
    repeated = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    payload = [c for c in raw.columns if c not in keys]
    copies = raw.join(repeated.select(*keys), keys, "left_semi")
    variants = copies.groupBy(*keys, F.struct(*payload).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return variants.groupBy(*keys).agg(F.sum("n").alias("n_copies"), (F.count(F.lit(1)) == 1).alias("identical"))


def monthly_answer_respondents(scanned: DataFrame) -> DataFrame:
    """Distinct respondents per (CP, answer, month of answer)."""
    rows = with_postcode(scanned).where(F.col("CP").isNotNull() & F.col("funnel_q").isNotNull())
    month = F.trunc(F.to_date("answered_at"), "month").alias("month")
    triples = rows.select("CP", F.col("funnel_q").alias("answer"), month, "dni").dropDuplicates()
    return triples.groupBy("CP", "answer", "month").agg(F.count("dni").alias("respondents"))


QUARANTINE_REASONS = ("dni_missing", "cp_missing", "cp_malformed")


def contact_quarantine_reasons(scanned: DataFrame) -> DataFrame:
    """Rows with an array ``reasons`` of the rules each line breaks (possibly empty)."""
    cp = F.col("cp")
    reasons = F.array(
        F.when(F.col("dni").isNull(), F.lit("dni_missing")),
        F.when(cp.isNull() | only_whitespace(cp), F.lit("cp_missing")),
        F.when(cp.isNotNull() & ~only_whitespace(cp) & ~is_postcode(utrim(cp)), F.lit("cp_malformed")),
    )
    return scanned.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def split_quarantine(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined (source_file, line_no, reason) rows, one per line and reason)."""
    flagged = contact_quarantine_reasons(scanned)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad = flagged.select("source_file", "line_no", F.explode("reasons").alias("reason")).dropDuplicates()
    return clean, bad
