"""Label parsers: municipal codes, area codes, report labels and session tokens.

Regex extraction in Spark returns '' when nothing matches, so each extractor is
guarded by ``rlike`` to return null instead, without erasing a real empty capture.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.text import WS, col_of

# A municipality label: exactly five digits, white space, then the name (which may
# contain any character, line breaks included).
CODE_NAME_PATTERN = rf"(?s)^([0-9]{{5}}){WS}+(.*)\z"

# District and census-section labels end in '<kind> <digits>'; case-sensitive.
DISTRICT_PATTERN = rf"distrito{WS}+([0-9]+)\z"
SECTION_PATTERN = rf"sección{WS}+([0-9]+)\z"

# The prefix of a municipality line in a crime report.
MUNICIPALITY_PREFIX_PATTERN = rf"^- Municipio de{WS}*"

# A postcode usable as a key: exactly five ASCII digits.
POSTCODE_PATTERN = r"^[0-9]{5}\z"


def _extract(c: Column, pattern: str, group: int) -> Column:
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def municipal_code(c: str | Column) -> Column:
    return _extract(col_of(c), CODE_NAME_PATTERN, 1)


def municipal_name(c: str | Column) -> Column:
    return _extract(col_of(c), CODE_NAME_PATTERN, 2)


def district_code(c: str | Column) -> Column:
    return _extract(col_of(c), DISTRICT_PATTERN, 1)


def section_code(c: str | Column) -> Column:
    return _extract(col_of(c), SECTION_PATTERN, 1)


def strip_municipality_prefix(c: str | Column) -> Column:
    """Label without a leading '- Municipio de' and the white space after it."""
    return F.regexp_replace(col_of(c), MUNICIPALITY_PREFIX_PATTERN, "")


def clean_session_id(c: str | Column) -> Column:
    """Strip a byte-literal wrapping and base64 padding from a session token.

    In order: a leading b' or b", one trailing quote, then all trailing '='.
    Nothing is decoded: b'QUJD==' gives QUJD.
    """
    c = col_of(c)
    # Each pattern runs only on tokens it could change: a leading 'b', or a last
    # character that is a quote or '='.
    c = F.when(c.startswith("b"), F.regexp_replace(c, r"^b['\"]", "")).otherwise(c)
    tail = c.endswith("'") | c.endswith('"') | c.endswith("=")
    c = F.when(tail, F.regexp_replace(F.regexp_replace(c, r"['\"]\z", ""), r"=+\z", "")).otherwise(c)
    return c


def is_postcode(c: str | Column) -> Column:
    return col_of(c).rlike(POSTCODE_PATTERN)
