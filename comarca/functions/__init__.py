"""Column expressions used by every job (all JVM-side built-ins)."""

from comarca.functions.labels import (
    clean_session_id,
    district_code,
    is_postcode,
    municipal_code,
    municipal_name,
    section_code,
    strip_municipality_prefix,
)
from comarca.functions.parsing import is_unparsable_total, parse_decimal, parse_int
from comarca.functions.text import (
    MISSING_TOKENS,
    answer_column_name,
    drop_accents,
    is_token,
    null_tokens,
    safe_column_name,
    utrim,
)

__all__ = [
    "MISSING_TOKENS",
    "answer_column_name",
    "clean_session_id",
    "district_code",
    "drop_accents",
    "is_postcode",
    "is_token",
    "is_unparsable_total",
    "municipal_code",
    "municipal_name",
    "null_tokens",
    "parse_decimal",
    "parse_int",
    "safe_column_name",
    "section_code",
    "strip_municipality_prefix",
    "utrim",
]
