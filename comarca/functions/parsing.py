"""Number parsers for raw text cells.

Spark's ``try_cast`` alone is too lenient for the exports (it accepts ``1d``,
``0x1p3`` and ``NaN``), so every cast sits behind a pattern guard that admits
only the literal forms the data model allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.functions.text import col_of, null_tokens

# An optional sign followed by digits: years and report counts.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal literal with '.' as the decimal point and an optional exponent; an infinity
# spelled 'inf' / 'infinity' in any case is admitted only where a caller asks for it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?\z"

# A cell made only of dots is a placeholder for a missing value.
DOTS_PATTERN = r"^\.+\z"


def parse_int(c: str | Column, kind: str = "int") -> Column:
    """Integer value of a sign-and-digits text; null otherwise or on overflow."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(kind))


def is_decimal_literal(c: str | Column, infinity: bool = False) -> Column:
    c = col_of(c)
    return c.rlike(DECIMAL_PATTERN) | c.rlike(INFINITY_PATTERN) if infinity else c.rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column, infinity: bool = False) -> Column:
    """Double value of an income cell; dots-only, tokens and other text give null.

    The dot is always a decimal point: ``31.250`` is 31.25, ``1.234.567`` and
    ``1,5`` are unreadable. ``infinity`` admits ``inf`` and ``infinity``.
    """
    c = null_tokens(c)
    return F.when(~c.rlike(DOTS_PATTERN) & is_decimal_literal(c, infinity), c.try_cast("double"))


def is_unparsable_total(c: str | Column) -> Column:
    """True for a present total that is neither dots-only nor a decimal literal."""
    c = null_tokens(c)
    return c.isNotNull() & ~c.rlike(DOTS_PATTERN) & ~is_decimal_literal(c)
