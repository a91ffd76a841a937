"""Readers for the raw tables and their token-cleaned scans.

The raw tables are Parquet, one folder of files per table; ``read_table`` names a
table inside a folder. The ``scan_*`` functions apply the read rules that every
job shares: cells equal to a missing-value token are null, codes stay text, and
no type is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType

from comarca.functions.parsing import parse_int
from comarca.functions.text import null_tokens

CONTACT = "contact_answers"
INCOME = "income_rows"
CRIME = "crime_report_lines"
POPULATION = "population"

CONTACT_TEXT_COLUMNS = ("session_id", "dni", "cp", "funnel_q", "notes", "vacia")
INCOME_TEXT_COLUMNS = ("municipios", "distritos", "secciones", "periodo", "total")

_BOM = "\ufeff"


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Stored layouts of the raw tables. Reading with a known schema skips the footer
# inference job and fails fast when a table drifts from it.
SCHEMAS = {
    CONTACT: StructType(
        [
            StructField("source_file", StringType()),
            StructField("line_no", LongType()),
            *_text("session_id", "dni", "cp", "funnel_q"),
            StructField("answered_at", TimestampNTZType()),
            StructField("loaded_at", TimestampNTZType()),
            *_text("notes", "vacia"),
        ]
    ),
    INCOME: StructType(_text(*INCOME_TEXT_COLUMNS)),
    POPULATION: StructType([*_text("codigo", "municipio"), StructField("periodo", LongType()), StructField("habitantes", LongType())]),
    CRIME: StructType(
        [StructField("source_file", StringType()), StructField("line_no", LongType()), StructField("raw", BinaryType())]
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def scan_contact_answers(raw: DataFrame) -> DataFrame:
    """Contact export with missing-value tokens nulled in its text columns.

    Every other value passes unchanged: no trimming, no case change, and codes stay
    text so leading zeros survive. Repeated rows are kept.
    """
    return raw.select(
        *[null_tokens(c).alias(c) if c in CONTACT_TEXT_COLUMNS else F.col(c) for c in raw.columns]
    )


def rows_that_may_be_periods(raw: DataFrame, periods) -> DataFrame:
    """Raw income rows whose ``periodo`` text can read as one of ``periods``.

    Any sign-and-digits text equal to a year ends in that year's digits, so this
    string predicate is a sound pre-filter; unlike the typed comparison it is
    pushed into the Parquet scan.
    """
    cond = None
    for p in periods:
        c = F.col("periodo").endswith(str(p))
        cond = c if cond is None else cond | c
    return raw.where(cond) if cond is not None else raw


def strip_bom(c):
    """The cell without a leading byte-order mark (a prefix test, no regex per row)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.startswith(_BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)


def scan_income_rows(raw: DataFrame, typed_period: bool = True) -> DataFrame:
    """Income export as text with tokens nulled; ``periodo`` typed as int when it reads so.

    A year that does not read as an integer ('2020(P)', decimals) becomes null and
    its row stays. A leading byte-order mark is never part of a value.
    """
    cols = []
    for c in INCOME_TEXT_COLUMNS:
        cell = null_tokens(strip_bom(F.col(c)))
        if c == "periodo" and typed_period:
            cell = parse_int(cell)
        cols.append(cell.alias(c))
    return raw.select(*cols)
