"""Structure checks of crime report files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.functions.parsing import INTEGER_PATTERN
from comarca.sources.reports import HEADER_ROWS, STANDARD, ReportLayout, decode_lines, report_headers

HEADER_END = STANDARD.preamble + HEADER_ROWS


def validate_reports(lines: DataFrame, layout: ReportLayout = STANDARD) -> DataFrame:
    """One row per file: line counts, header agreement, bad field counts, unreadable counts.

    ``header_ok`` compares each file's derived column names with those of the first
    file in name order; only that one name list reaches the driver.
    """
    header_end = layout.preamble + HEADER_ROWS
    decoded = decode_lines(lines, layout.encoding)
    per_file = decoded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("_last"),
        F.max(F.when(F.col("line_no") == layout.preamble + 1, F.size(layout.fields(F.col("line"))))).alias("_width"),
    )
    headers = report_headers(lines, layout).select("source_file", "names")
    first = headers.orderBy("source_file").select("names").limit(1).collect()
    first_names = F.array(*[F.lit(n) for n in first[0]["names"]]) if first else F.array()
    body = decoded.join(per_file.select("source_file", "_last", "_width"), "source_file").where(
        (F.col("line_no") > header_end)
        & (F.col("line_no") <= F.col("_last") - layout.footer)
        & (F.length("line") > 0)
    )
    fields = layout.fields(F.col("line"))
    counts = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    unreadable = F.size(F.filter(counts, lambda x: (x != "") & ~x.rlike(INTEGER_PATTERN)))
    per_body = body.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count(F.when(F.size(fields) != F.col("_width"), 1)).alias("bad_field_lines"),
        F.sum(unreadable).alias("bad_counts"),
    )
    out = per_file.join(headers, "source_file", "left").join(per_body, "source_file", "left")
    return out.select(
        "source_file",
        F.col("n_lines").cast("bigint"),
        F.coalesce("n_data_lines", F.lit(0)).cast("bigint").alias("n_data_lines"),
        F.coalesce(F.col("names") == first_names, F.lit(False)).alias("header_ok"),
        F.coalesce("bad_field_lines", F.lit(0)).cast("bigint").alias("bad_field_lines"),
        F.coalesce("bad_counts", F.lit(0)).cast("bigint").alias("bad_counts"),
    )
