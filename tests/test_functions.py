"""Column helpers: names, locale numbers and timestamp formats."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helioguard.functions.numbers import parse_locale_number, round_clip
from helioguard.functions.text import sanitize_name, sensor_key, sensor_key_of
from helioguard.functions.timeparse import parse_day_first_datetime, parse_sample_time


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


NAMES = [
    ("12 Módulo Nº2 [°C]", "col_12_modulo_ndeg2"),
    ("5 Temperatura Módulo [°C]", "col_5_temperatura_modulo"),
    ("1 Irradiancia  Global Horizontal", "col_1_irradiancia_global_horizontal"),
    ("4 TEMPERATURA AMBIENTE", "col_4_temperatura_ambiente"),
    ("Irradiancia m² [W]", "irradiancia_m2"),
    ("Área ³", "area_3"),
    ("[only unit]", "col_raw_[onlyunit"),
    ("col_4_temperatura_ambiente", "col_4_temperatura_ambiente"),
    ("x" * 70 + "_y", "x" * 63),
    ("a" * 62 + "__b", "a" * 62),
]


def test_sanitize_name(spark):
    got = _one_col(spark, [n for n, _ in NAMES], sanitize_name)
    assert got == [e for _, e in NAMES]


def test_sanitize_is_idempotent(spark):
    # The empty-name fallback keeps raw characters, so it is left out of this law.
    once = [n for n in _one_col(spark, [n for n, _ in NAMES], sanitize_name) if not n.startswith("col_raw_")]
    twice = _one_col(spark, once, sanitize_name)
    assert once == twice


def test_sensor_key_matches_python_twin(spark):
    names = ["col_4_otro_nombre", "col_12_corriente_dc", "COL_3_x", "potencia_activa", " Humedad "]
    got = _one_col(spark, names, sensor_key)
    assert got == [sensor_key_of(n) for n in names] == ["col_4", "col_12", "col_3", "potencia_activa", "humedad"]


@pytest.mark.parametrize("text,expected", [
    ("1,5", Decimal("1.5")), ("1.5", Decimal("1.5")), ("1.234,5", None), ("1d", None), ("NaN", None),
    ("-", None), ("#N/D", None), ("", None), ("1e3", Decimal("1000")), (None, None),
    ("1e20", Decimal("9999999999999")), ("-1e20", Decimal("-9999999999999")),
    ("0.00000000000005", Decimal("0")), ("0.00000000000015", Decimal("0.0000000000002")),
    (" 2,25 ", Decimal("2.25")),
])
def test_parse_locale_number(spark, text, expected):
    assert _one_col(spark, [text], parse_locale_number) == [expected]


def test_round_clip_keeps_null(spark):
    got = _one_col(spark, [None, "1e20"], lambda c: round_clip(c.try_cast("decimal(38,2)")))
    assert got[0] is None


@pytest.mark.parametrize("text,fmt,expected", [
    ("2024-03-31 10:00", "iso", "2024-03-31 10:00:00"),
    ("2024-03-31 10:00:05.123", "iso", "2024-03-31 10:00:05.123000"),
    ("2024-02-31 10:00", "iso", None),
    ("03/31/2024 10:00", "month_first", "2024-03-31 10:00:00"),
    ("31/03/2024 10:00:59", "day_first", "2024-03-31 10:00:59"),
    ("31/03/2024 10:00:60", "day_first", None),
    ("Sin dato", "iso", None),
    ("45382.25", "day_first", None),
])
def test_parse_sample_time(spark, text, fmt, expected):
    got = _one_col(spark, [text], lambda c: F.date_format(parse_sample_time(c, fmt), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if expected is None:
        assert got == [None]
    else:
        assert got[0].startswith(expected)


def test_day_first_form_time(spark):
    df = spark.createDataFrame([("27/01/2024", " 12:15 "), ("31/02/2024", "10:00"), ("01/02/2024", None)],
                               "d string, t string")
    got = [r[0] for r in df.select(parse_day_first_datetime(F.col("d"), F.col("t")).cast("string")).collect()]
    assert got == ["2024-01-27 12:15:00", None, None]
