"""Helpers the text operators share: word splitting in SQL, size-checked broadcasts and staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from helioguard.session import work_folder

# ASCII characters that end a word: everything but digits and letters.
ASCII_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

# Most rows of a lookup table that is sent whole to every executor.  Rows of the
# tables checked against it hold a few hundred bytes, which bounds it at some tens of MB.
BROADCAST_ROWS = 100_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_words(text: Column) -> Column:
    """The words of a text: runs of digits, A-Z (lower-cased) and any non-ASCII characters.

    Null and empty texts have no words.  One character mapping and one split by a
    plain space are several times faster than a regular expression here.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + ASCII_BREAKS,
                         ascii_lowercase + " " * len(ASCII_BREAKS))
    return F.array_remove(F.split(spaced, " "), "")


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table for broadcast after counting that it has at most ``limit`` rows.

    Beyond that it comes back unmarked, and Spark shuffles both sides of the join.
    """
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage and survives lost executors.  Each call uses a new folder.
    """
    path = f"{work_folder(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def hash_screen(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that every long in the column ``hash`` passes and most others fail.

    It is one bitmap of 16 bits for each hash, 64 KB at most, that travels inside the
    expression.  It thins out arrays before they are exploded for a join; beyond some
    50,000 hashes more rows pass, and the join still decides.
    """
    bits = 1024
    while bits < min(16 * hashes.count(), 1 << 19):
        bits *= 2
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    longs = np.zeros(bits // 64, np.int64)
    for row in (hashes.select(F.shiftright(place, 6).alias("at"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks")).collect()):
        longs[row["at"]] = row["marks"]
    bitmap = F.lit(longs)

    def passes(value: Column) -> Column:
        at = value.bitwiseAND(F.lit(bits - 1))
        marks = F.get(bitmap, F.shiftright(at, 6).cast("int"))
        return F.call_function("getbit", marks, at.bitwiseAND(F.lit(63)).cast("int")) == 1

    return passes
