"""Scalar cleaning rules, one edge case per row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comarca.functions import (
    clean_session_id,
    district_code,
    is_unparsable_total,
    municipal_code,
    municipal_name,
    null_tokens,
    parse_decimal,
    parse_int,
    section_code,
    strip_municipality_prefix,
    utrim,
)
from comarca.functions.text import answer_column_name, safe_column_name


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("b'QUJD=='", "QUJD"),
        ('b"QQ=="', "QQ"),
        ("QQ=='", "QQ"),
        ("Q=Q", "Q=Q"),
        ("QQ'=", "QQ'"),
        ("AAAA", "AAAA"),
        ("bXYZ", "bXYZ"),
        ("QQ==\n", "QQ==\n"),
        ("b'QQ'\u2028", "QQ'\u2028"),
        ("=", ""),
    ],
)
def test_clean_session_id(spark, raw, clean):
    assert one(spark, clean_session_id, raw) == clean


@pytest.mark.parametrize(
    "label, code, name",
    [
        ("08001 Vila Nova", "08001", "Vila Nova"),
        ("28005 Alcalá", "28005", "Alcalá"),
        ("28005 Alcalá  ", "28005", "Alcalá  "),
        ("2800 X", None, None),
        ("280051 X", None, None),
        ("Sin código", None, None),
        ("Total región", None, None),
    ],
)
def test_split_code_name(spark, label, code, name):
    assert one(spark, municipal_code, label) == code
    assert one(spark, municipal_name, label) == name


@pytest.mark.parametrize(
    "label, code",
    [
        ("X distrito 01", "01"),
        ("X Distrito 01", None),
        ("X distrito 01 bis", None),
        ("2800501 Alcalá distrito 07", "07"),
    ],
)
def test_district_code(spark, label, code):
    assert one(spark, district_code, label) == code


def test_section_code(spark):
    assert one(spark, section_code, "2800501001 Alcalá sección 01001") == "01001"
    assert one(spark, section_code, "2800501001 Alcalá Sección 01001") is None


@pytest.mark.parametrize(
    "text, value",
    [
        ("31.250", 31.25),
        ("1e3", 1000.0),
        ("31.2e3", 31200.0),
        ("-5", -5.0),
        (".5", 0.5),
        ("5.", 5.0),
        ("1,5", None),
        ("1d", None),
        ("NaN", None),
        ("n.d.", None),
        (".", None),
        ("..", None),
        ("1.234.567", None),
        ("", None),
        ("0x1p3", None),
    ],
)
def test_parse_decimal(spark, text, value):
    assert one(spark, parse_decimal, text) == value


def test_infinity_is_a_number_only_on_request(spark):
    for text, want in (("Infinity", math.inf), ("-inf", -math.inf)):
        assert one(spark, parse_decimal, text) is None
        assert one(spark, lambda c: parse_decimal(c, infinity=True), text) == want
    assert one(spark, is_unparsable_total, "inf") is True


@pytest.mark.parametrize("text, value", [("2019", 2019), ("+2020", 2020), ("2020(P)", None), ("2019.0", None), ("99999999999", None)])
def test_parse_int(spark, text, value):
    assert one(spark, parse_int, text) == value


def test_unicode_trim(spark):
    assert one(spark, utrim, "\t\u00a0Madrid\u3000\u00a0 ") == "Madrid"
    assert one(spark, utrim, "Vila  Nova") == "Vila  Nova"
    assert one(spark, utrim, "   ") == ""


@pytest.mark.parametrize(
    "label, municipio",
    [
        ("- Municipio de Parla", "Parla"),
        (" - Municipio de Parla", " - Municipio de Parla"),
        ("- Municipio de  Getafe ", "Getafe "),
        ("- MUNICIPIO DE X", "- MUNICIPIO DE X"),
        ("REGIÓN", "REGIÓN"),
    ],
)
def test_strip_municipality_prefix(spark, label, municipio):
    assert one(spark, strip_municipality_prefix, label) == municipio


@pytest.mark.parametrize("token", ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"])
def test_missing_tokens_are_null(spark, token):
    assert one(spark, null_tokens, token) is None


@pytest.mark.parametrize("text", ["na", " NA", "NONE", "0", "-"])
def test_other_text_is_kept(spark, text):
    assert one(spark, null_tokens, text) == text


def test_column_names():
    assert answer_column_name("Seguro hogar") == "Seguro_hogar"
    assert answer_column_name("Ático") == "Atico"
    assert safe_column_name("1.-Lesiones_leves_2019") == "c1_Lesiones_leves_2019"
    assert safe_column_name("Daños_intencionados_2020") == "Danos_intencionados_2020"
