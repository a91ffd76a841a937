"""Crime report files: trimming, two-row header naming and the typed wide table.

A report arrives as lines (``source_file``, ``line_no``, ``raw`` bytes). Each file has
a preamble, a two-row header (category labels over period labels), separated data lines
and a footer; ``ReportLayout`` says how long and in what form. Files are handled
independently: per-file lengths come from an aggregate joined back (never a
window over a whole file), and column names are derived from the header cells
with Spark higher-order functions, so only the final list of names (bounded by the
header width) reaches the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.labels import strip_municipality_prefix
from comarca.functions.parsing import parse_int
from comarca.functions.text import ACCENTED, UNACCENTED, WS, utrim

HEADER_ROWS = 2


@dataclass(frozen=True)
class ReportLayout:
    """How a report file is written: lines around header and data, separator, encoding, quotes.

    With ``quoted``, fields may stand between '"', which are doubled inside them.
    """

    preamble: int = 5
    footer: int = 7
    sep: str = ";"
    encoding: str = "ISO-8859-1"
    quoted: bool = False

    def fields(self, line: Column) -> Column:
        """The fields of a decoded line."""
        if not self.quoted:
            return F.split(line, re.escape(self.sep), -1)
        # A separator counts where an even number of quotes follows.
        parts = F.split(line, re.escape(self.sep) + '(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
        return F.transform(parts, lambda x: F.when(x.rlike('(?s)^".*"$'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


STANDARD = ReportLayout()

# Label of the line holding each report's totals.
REGION_LABEL = "REGIÓN"
KEY_NAME = "Municipio"


def decode_lines(lines: DataFrame, encoding: str = STANDARD.encoding) -> DataFrame:
    """Add ``line``: the raw bytes decoded (ISO-8859-1 maps every byte to one character)."""
    return lines.withColumn("line", F.decode(F.col("raw"), encoding))


def with_file_length(lines: DataFrame) -> DataFrame:
    """Add ``n_lines``, the last line number of each line's file.

    The per-file lengths are a small aggregate joined back on ``source_file``;
    adaptive execution broadcasts it when its measured size allows.
    """
    lengths = lines.groupBy("source_file").agg(F.max("line_no").alias("n_lines"))
    return lines.join(lengths, "source_file")


def _body(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    return with_file_length(decode_lines(lines, layout.encoding)).where(
        (F.col("line_no") > layout.preamble) & (F.col("line_no") <= F.col("n_lines") - layout.footer)
    )


def trim_report_lines(lines: DataFrame, layout: ReportLayout = STANDARD) -> DataFrame:
    """Header and data lines of every file: preamble, footer and empty lines removed.

    Blank lines count toward the preamble and footer. Lines are not split, trimmed
    or merged. Output: ``source_file``, ``line_no``, ``line``.
    """
    body = _body(lines, layout)
    return body.where(F.length("line") > 0).select("source_file", "line_no", "line")


def data_lines(lines: DataFrame, layout: ReportLayout = STANDARD) -> DataFrame:
    """Non-empty lines after the two header rows and before the footer, with ``fields``."""
    body = _body(lines, layout)
    body = body.where((F.col("line_no") > layout.preamble + HEADER_ROWS) & (F.length("line") > 0))
    return body.select("source_file", "line_no", "line", layout.fields(F.col("line")).alias("fields"))


def _measure_name(top: Column, second: Column) -> Column:
    """Name of a measure from its top label T and second label S.

    The flattened 'T_S' is split at its first '_'. From the left part everything
    through the first '.' goes, '-', ' ' and '.' are stripped from both ends and
    spaces become '_'; then '_' and the last white-space separated word of the
    right part are appended.
    """
    has_underscore = F.instr(top, "_") > 0
    left = F.when(has_underscore, F.substring_index(top, "_", 1)).otherwise(top)
    rest_of_top = top.substr(F.instr(top, "_") + 1, F.length(top))
    right = F.when(has_underscore, F.concat(rest_of_top, F.lit("_"), second)).otherwise(second)
    dot = F.instr(left, ".")
    category = F.when(dot > 0, left.substr(dot + 1, F.length(left))).otherwise(left)
    category = F.regexp_replace(category, r"^[- .]+|[- .]+$", "")
    words = F.filter(F.split(right, f"{WS}+"), lambda w: w != "")
    return F.concat(F.regexp_replace(category, " ", "_"), F.lit("_"), F.try_element_at(words, F.lit(-1)))


def safe_name_expr(name: Column) -> Column:
    """ASCII column name: accents dropped, other runs of characters as '_', no leading digit."""
    s = F.regexp_replace(F.translate(name, ACCENTED, UNACCENTED), r"[^A-Za-z0-9_]+", "_")
    return F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("c"), s)).otherwise(s)


def report_headers(lines: DataFrame, layout: ReportLayout = STANDARD) -> DataFrame:
    """Per file, the header cells and derived column names as parallel arrays.

    Columns: ``source_file``, ``top_labels``, ``second_labels``, ``names`` (the
    descriptive names, e.g. ``1.-Lesiones_leves_2019``) and ``safe_names`` (the
    column names used in tables, e.g. ``c1_Lesiones_leves_2019``). Index 0 is the
    label column, named ``Municipio``.
    """
    first = layout.preamble + 1
    decoded = decode_lines(lines.where(F.col("line_no").isin(first, first + 1)), layout.encoding)
    rows = decoded.groupBy("source_file").agg(
        F.max(F.when(F.col("line_no") == first, F.col("line"))).alias("top_line"),
        F.max(F.when(F.col("line_no") == first + 1, F.col("line"))).alias("second_line"),
    )
    top = layout.fields(F.coalesce("top_line", F.lit("")))
    second = layout.fields(F.coalesce("second_line", F.lit("")))
    # A top cell that is empty, or that a previous export tool already named
    # 'Unnamed...', belongs to the category on its left.
    rows = rows.select(
        "source_file",
        F.transform(top, lambda x: F.when(utrim(x).startswith("Unnamed"), F.lit("")).otherwise(utrim(x))).alias("_top"),
        F.transform(second, lambda x: utrim(x)).alias("_second"),
    )
    width = F.greatest(F.size("_top"), F.size("_second"))
    idx = F.sequence(F.lit(0), width - 1)
    filled_top = F.transform(
        idx,
        lambda i: F.coalesce(
            F.try_element_at(F.filter(F.slice("_top", F.lit(1), i + 1), lambda y: y != ""), F.lit(-1)),
            F.lit("nan"),
        ),
    )
    second_label = F.transform(
        idx,
        lambda i: F.when(
            F.coalesce(F.try_element_at("_second", i + 1), F.lit("")) == "",
            F.concat(F.lit("Unnamed: "), i.cast("string"), F.lit("_level_1")),
        ).otherwise(F.try_element_at("_second", i + 1)),
    )
    rows = rows.select("source_file", filled_top.alias("top_labels"), second_label.alias("second_labels"))
    names = F.transform(
        F.arrays_zip("top_labels", "second_labels"),
        lambda p, i: F.when(i == 0, F.lit(KEY_NAME)).otherwise(_measure_name(p["top_labels"], p["second_labels"])),
    )
    rows = rows.withColumn("names", names)
    safe = F.transform("names", lambda n, i: F.when(i == 0, n).otherwise(safe_name_expr(n)))
    return rows.withColumn("safe_names", safe)


@dataclass(frozen=True)
class ReportColumns:
    """The agreed column layout of all report files (index 0 is the label)."""

    names: tuple[str, ...]
    safe_names: tuple[str, ...]
    unnamed: tuple[bool, ...]

    def measures(self, include_unnamed: bool = False) -> list[tuple[int, str, str]]:
        """(field position, descriptive name, column name) of each count column."""
        return [
            (i, self.names[i], self.safe_names[i])
            for i in range(1, len(self.names))
            if include_unnamed or not self.unnamed[i]
        ]


def report_columns(
    lines: DataFrame, layout: ReportLayout = STANDARD, strict: bool = True
) -> ReportColumns:
    """The column layout shared by all files; raises when files disagree.

    Period labels may differ between files as long as the derived names agree.
    Two columns of one file with the same name (e.g. two periods of one year)
    also raise, and so, when ``strict``, does a data line with more fields than
    its file's header (``crime_report_validation`` lists such files). The widest
    data line per file is found in the same job as the header names, and at most
    three distinct layouts are brought to the driver.
    """
    headers = report_headers(lines, layout)
    widths = data_lines(lines, layout).groupBy("source_file").agg(F.max(F.size("fields")).alias("_widest"))
    unnamed = F.transform("second_labels", lambda s: s.startswith("Unnamed: "))
    overlong = F.coalesce(F.col("_widest") > F.size("names"), F.lit(False))
    layouts = (
        headers.join(widths, "source_file", "left")
        .select("names", "safe_names", unnamed.alias("unnamed"), overlong.alias("overlong"))
        .distinct()
        .limit(3)
        .collect()
    )
    if not layouts:
        return ReportColumns((KEY_NAME,), (KEY_NAME,), (False,))
    names = {tuple(row["names"]) for row in layouts}
    if len(names) > 1:
        first, second = sorted(names)[:2]
        raise ValueError(f"crime report files yield different column names: {list(first)} vs {list(second)}")
    if strict and any(row["overlong"] for row in layouts):
        raise ValueError("crime report data lines have more fields than their header; run crime_report_validation")
    found = layouts[0]
    safe = tuple(found["safe_names"])
    lowered = [s.lower() for s in safe]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"crime report columns collide after naming: {list(found['names'])}")
    return ReportColumns(tuple(found["names"]), safe, tuple(found["unnamed"]))


def count_cell(fields: Column, position: int) -> Column:
    """Integer count at a field position; null when empty, a token or not an integer.

    The integer pattern already rejects the empty cell and every missing-value
    token, so no separate token check is needed.
    """
    return parse_int(F.try_element_at(fields, F.lit(position + 1)), "bigint")


def scan_report(
    lines: DataFrame,
    columns: ReportColumns | None = None,
    include_unnamed: bool = True,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """All report files as one typed wide table with raw labels.

    Columns: ``source_file``, ``line_no``, ``label`` (first field verbatim) and one
    bigint column per measure, named by its safe name. Duplicate lines and the
    region total lines stay rows.
    """
    columns = columns or report_columns(lines, layout)
    rows = data_lines(lines, layout)
    measures = [count_cell(F.col("fields"), i).alias(safe) for i, _, safe in columns.measures(include_unnamed)]
    return rows.select("source_file", "line_no", F.try_element_at("fields", F.lit(1)).alias("label"), *measures)


def crime_table_with_lines(
    lines: DataFrame,
    columns: ReportColumns | None = None,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """The crime table keeping ``source_file``, ``line_no`` and the raw ``label`` for audits."""
    columns = columns or report_columns(lines, layout)
    wide = scan_report(lines, columns, include_unnamed=False, layout=layout)
    return wide.select(
        "source_file",
        "line_no",
        "label",
        strip_municipality_prefix("label").alias(KEY_NAME),
        *[F.col(safe) for _, _, safe in columns.measures()],
    )


def crime_table(
    lines: DataFrame,
    columns: ReportColumns | None = None,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """One row per data line: ``Municipio`` (prefix removed) and the named counts.

    The unnamed trailing column (a ';' ending every line) is dropped.
    """
    return crime_table_with_lines(lines, columns, layout).drop("source_file", "line_no", "label")


def combined_crime_table(kinds: list[tuple[DataFrame, ReportLayout]]) -> DataFrame:
    """One crime table from the lines of differently written report files, each kind with its layout.

    All files must yield the same column names.
    """
    columns = [report_columns(lines, layout) for lines, layout in kinds]
    found = sorted({c.safe_names for c in columns if len(c.names) > 1})
    if len(found) > 1:
        raise ValueError(f"crime report files yield different column names: {list(found[0])} vs {list(found[1])}")
    tables = [crime_table(lines, own, layout) for (lines, layout), own in zip(kinds, columns) if len(own.names) > 1 or not found]
    return reduce(DataFrame.unionByName, tables)
