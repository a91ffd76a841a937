"""Text cleaning expressions: missing-value tokens, Unicode trimming, accents.

All helpers return ``Column`` expressions evaluated by the JVM, so they stay inside
whole-stage code generation and never leave the executors.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the exports use for a missing value; a cell equal to one of them
# (exact match) is read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Java regex class for white space in the Unicode sense (the White_Space property:
# tab to carriage return, space, next line, no-break space, the U+2000 block, ...).
WS = r"\p{IsWhite_Space}"

# The same characters as a literal set, for btrim (no regex per row): U+0009 to
# U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Accented Latin letters that occur in ISO-8859-1 and their unaccented forms, in
# the same order, for translate(); used to derive ASCII column names in Spark.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"

# The same for every precomposed Latin letter: each with its base letter.
_BASES = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x1F00))}
LATIN_ACCENTED = "".join(c for c, base in _BASES.items() if base != c and base.isascii())
LATIN_PLAIN = "".join(_BASES[c] for c in LATIN_ACCENTED)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """The cell, or null when it equals one of ``MISSING_TOKENS`` exactly."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_token(c: str | Column) -> Column:
    """True when a string cell equals a missing-value token."""
    return col_of(c).isin(*MISSING_TOKENS)


def utrim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def only_whitespace(c: str | Column) -> Column:
    return col_of(c).rlike(rf"^{WS}*$")


def drop_accents(text: str) -> str:
    """Python version for names that are already on the driver (headers, answers)."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def answer_column_name(answer: str) -> str:
    """Column name for a funnel answer: accents dropped, spaces turned into '_'."""
    return drop_accents(answer).replace(" ", "_")


def safe_column_name(name: str) -> str:
    """ASCII column name: accents dropped, other characters as '_', no leading digit."""
    out = re.sub(r"[^A-Za-z0-9_]+", "_", drop_accents(name))
    return "c" + out if out[:1].isdigit() else out
