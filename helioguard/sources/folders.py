"""Telemetry files read from the folder in which they land, however long a file is.

``landing`` takes each file as one row that holds its content.  Here files are read as lines
by all tasks, so a file longer than a split is shared by several of them.  Lines are numbered
within their split while they are read, and splits are put in order afterwards from one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioguard.functions.text import trim_space
from helioguard.operators.joins import join_dimension
from helioguard.sources.landing import choose_separators, decoded, readable, split_fields

NEVER = "\u0000"  # no telemetry file holds this character


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in ``<folder>/<plant_id>/``: ``path``, ``plant_id``, ``modification_time`` and ``length``.

    They are listed through the file system, since Spark's readers pass over empty files, which
    must be reported.  Names that begin with ``.`` or ``_`` are files still being written.
    """
    context = spark.sparkContext
    root = context._jvm.org.apache.hadoop.fs.Path(folder)
    listing = root.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while listing.hasNext():
        file = listing.next()
        found.append((file.getPath().toString(), file.getModificationTime(), file.getLen()))
    files = spark.createDataFrame(found, "path string, modified long, length long")
    parts = F.split("path", "/")
    return files.where(~F.element_at(parts, -1).rlike("^[._]")).select(
        "path", F.element_at(parts, -2).alias("plant_id"),
        F.timestamp_millis("modified").cast("timestamp_ntz").alias("modification_time"), "length")


def read_lines(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """Lines of some files of a folder, as bytes, with the ``split`` they stand in and their ``place`` in it.

    Places count on from a number that depends on how files were dealt to tasks.  Write the result
    before using it twice, since a cluster of another size may deal them differently.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return lines.where(path.isin(paths)).select(
        path.alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line"))


def line_dialects(lines: DataFrame, files: DataFrame, widths: DataFrame) -> DataFrame:
    """How each file is written, as ``sniff_dialects`` finds it, and where its splits begin.

    ``splits`` holds for each split what turns a line's place into its number in the file.
    Files without any line are unreadable.
    """
    line = F.col("line").cast("string")
    splits = lines.groupBy("path", "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.min_by("line", "place").alias("header"),
        F.bool_and(F.is_valid_utf8(line)).alias("valid"), F.bool_or(line.contains(NEVER)).alias("broken"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    written = splits.withColumn("shift", shift).groupBy("path").agg(
        F.bool_and("valid").alias("valid"), F.bool_or("broken").alias("broken"),
        F.min_by("header", "split").alias("header"), F.collect_list(F.struct("split", "shift")).alias("splits"))
    valid = F.coalesce("valid", F.lit(True))
    return choose_separators(
        files.join(written, "path", "left").withColumn("valid", valid)
        .withColumn("text", decoded(F.coalesce("header", F.lit(b"")), valid))
        .withColumn("unreadable", F.coalesce("broken", F.lit(True))), widths, ["splits"])


def line_rows(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their number in the file and their fields, as ``text_rows`` gives them."""
    splits = readable(dialects).select("path", "plant_id", "base_name", "modification_time", "separator", "width",
                                       "encoding", F.inline("splits"))
    line: Column = F.regexp_replace(decoded(F.col("line"), F.col("encoding") == "UTF-8"), "\r$", "")
    rows = join_dimension(lines, splits, ["path", "split"]).select(
        "path", "plant_id", "base_name", "modification_time", "separator", "width",
        (F.col("place") + F.col("shift")).alias("line_no"), line.alias("_line"))
    return split_fields(rows.where((F.col("line_no") > 1) & (trim_space(F.col("_line")) != "")))
