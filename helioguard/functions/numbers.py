"""Locale-aware number parsing and the store's numeric limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Store readings are NUMERIC(26,13): 13 integer digits and 13 decimals.
READING_PRECISION = 26
READING_SCALE = 13
READING = T.DecimalType(READING_PRECISION, READING_SCALE)
POWER = T.DecimalType(12, 2)

# An optional sign, digits with at most one point, an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WIDE = T.DecimalType(38, 25)


def reading_limit(precision: int = READING_PRECISION, scale: int = READING_SCALE) -> int:
    return 10 ** (precision - scale) - 1


def round_clip(value: Column, precision: int = READING_PRECISION, scale: int = READING_SCALE) -> Column:
    """Round half-even to ``scale`` places, then saturate at the numeric limit.

    NULL stays NULL; the clip never turns NULL into a bound.
    """
    target = T.DecimalType(precision, scale)
    limit = F.lit(reading_limit(precision, scale)).cast(target)
    rounded = F.bround(value, scale)
    clipped = (
        F.when(rounded > limit, limit)
        .when(rounded < -limit, -limit)
        .otherwise(rounded.try_cast(target))
    )
    return clipped


def parse_locale_number(text: Column) -> Column:
    """Decimal comma or point text to a reading; anything else is NULL.

    ``1,5`` and ``1.5`` give 1.5; ``1.234,5``, ``NaN``, ``-`` and ``#N/D``
    give NULL; ``1e3`` gives 1000.  The value is rounded half-even to 13
    places and saturates at the store's limit.
    """
    cleaned = F.trim(F.regexp_replace(text, ",", "."))
    limit = reading_limit()
    # Magnitudes of 10^13 and more do not fit the exact path; they saturate.
    approx = cleaned.try_cast(T.DoubleType())
    exact = cleaned.try_cast(_WIDE)
    bound = F.lit(limit).cast(READING)
    return (
        F.when(~cleaned.rlike(NUMBER_PATTERN), F.lit(None).cast(READING))
        .when(approx >= float(limit + 1), bound)
        .when(approx <= -float(limit + 1), -bound)
        .otherwise(round_clip(exact))
    )
