"""Sensor-name sanitising as Spark column expressions.

Plant CSV headers such as ``5 Temperatura Módulo [°C]`` become store column
names such as ``col_5_temperatura_modulo``.  The same rule is applied to
header fields, exclusion-form variable lists and anything else that names a
sensor, so every table agrees on the names.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 63


def _accent_translation() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Spark has no Unicode normaliser, so the decomposition is generated from
    Python's Unicode database and applied with ``translate``; any combining
    marks left over (already-decomposed input) are removed by regex.
    """
    src, dst = [], []
    for cp in range(0x80, 0x3000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_translation()


def strip_accents(col: Column) -> Column:
    """Decompose accented letters and drop the combining marks."""
    return F.regexp_replace(F.translate(col, _ACCENTED, _UNACCENTED), r"\p{Mn}+", "")


def sanitize_name(raw: Column) -> Column:
    """Turn a raw header text into a store column name.

    Lower-case; drop each shortest ``[...]`` part; strip accents; ``ñ`` to
    ``n``, ``°``/``º`` to ``deg``, ``²``/``³`` to ``2``/``3``; runs of other
    characters to one ``_``; trim ``_``.  An empty result becomes ``col_raw_``
    plus the first ten raw characters without spaces; a leading digit gets
    the prefix ``col_``; names are cut to 63 characters.
    """
    s = F.lower(raw)
    s = F.regexp_replace(s, r"\[.*?\]", "")
    s = strip_accents(s)
    s = F.regexp_replace(s, "ñ", "n")
    s = F.regexp_replace(s, "[°º]", "deg")
    s = F.translate(s, "²³", "23")
    s = F.regexp_replace(s, "[^a-z0-9_]+", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    fallback = F.concat(F.lit("col_raw_"), F.replace(F.substring(raw, 1, 10), F.lit(" "), F.lit("")))
    s = F.when(s == "", fallback).otherwise(s)
    s = F.when(s.rlike("^[0-9]"), F.concat(F.lit("col_"), s)).otherwise(s)
    return F.when(
        F.length(s) > MAX_NAME_LENGTH,
        F.regexp_replace(F.substring(s, 1, MAX_NAME_LENGTH), "_+$", ""),
    ).otherwise(s)


def sensor_key(name: Column) -> Column:
    """Key under which waivers address a sensor.

    ``col_<n>`` when the name starts with it (so ``col_4_otro_nombre`` and
    ``col_4_temperatura_ambiente`` share ``col_4``), else the lower-cased name.
    """
    prefix = F.lower(F.regexp_extract(name, r"(?i)^(col_[0-9]+)", 1))
    return F.when(prefix != "", prefix).otherwise(F.lower(F.trim(name)))


def sensor_key_of(name: str) -> str:
    """``sensor_key`` of a name known when the plan is built (a store column)."""
    import re

    match = re.match(r"(?i)^(col_[0-9]+)", name)
    return match.group(1).lower() if match else name.strip().lower()


def trim_space(col: Column) -> Column:
    """Trim every kind of white space at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def safe_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def regex_search(text: Column, pattern: Column) -> Column:
    """Case-insensitive regex search that is false for invalid patterns."""
    return F.when(
        safe_regex(pattern), F.regexp_like(text, F.concat(F.lit("(?i)"), pattern))
    ).otherwise(F.lit(False))
