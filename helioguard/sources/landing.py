"""Telemetry files that landed in the plants' input folders.

Files are rows of (path, plant_id, modification_time, length, content).
Each file is judged and parsed on its own row: encoding and separator are
sniffed from its header, lines are exploded with their line numbers, one
timestamp format is chosen per file, and sensor fields become readings.
Per-file figures are aggregated from the lines; since a file's lines come
from one row, those aggregations combine almost entirely map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioguard.functions.numbers import READING, parse_locale_number
from helioguard.functions.text import trim_space
from helioguard.functions.timeparse import SAMPLE_FORMATS, parse_sample_time, yyyymmdd
from helioguard.operators.joins import join_dimension

READ_ERROR = "ERROR_LECTURA"
WIDTH_ERROR = "ERROR_COLUMNAS"
DATE_ERROR = "ERROR_PARSE_FECHAS"
ROWS_ERROR = "ERROR_FILAS"
LOADED = "LOADED"


def base_name(path: Column) -> Column:
    return trim_space(F.element_at(F.split(path, "/"), -1))


def new_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """CSV files (by name) whose trimmed base name is not in the plant's ledger."""
    files = landing.select("path", "plant_id", base_name(F.col("path")).alias("base_name"))
    known = ledger.select("plant_id", trim_space(F.col("file_name")).alias("base_name")).distinct() \
        .withColumn("in_ledger", F.lit(True))
    j = files.join(known, ["plant_id", "base_name"], "left")
    is_csv = F.lower(F.col("base_name")).endswith(".csv")
    in_ledger = F.coalesce(F.col("in_ledger"), F.lit(False))
    return j.select("path", "plant_id", "base_name", is_csv.alias("is_csv"), in_ledger.alias("in_ledger"),
                    (is_csv & ~in_ledger).alias("is_new"))


def layout_widths(plant_sensors: DataFrame) -> DataFrame:
    """Header width of each plant's layout (timestamp field included)."""
    return plant_sensors.groupBy("plant_id").agg(F.count_distinct("position").cast("int").alias("width"))


def csv_dialects(landing: DataFrame, new: DataFrame, widths: DataFrame) -> DataFrame:
    """Encoding, separator, layout width and header field count of each new file."""
    return sniff_dialects(landing.join(new.where("is_new").select("path", "base_name"), "path"), widths)


def sniff_dialects(files: DataFrame, widths: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sniff how each file is written; the columns in ``keep`` are passed on.

    UTF-8 when the whole content is valid UTF-8 (a byte-order mark allowed),
    else ISO-8859-1.  The separator is ``,`` when the header holds strictly
    more commas than semicolons, else ``;``, unless only the other one gives
    the layout's width.
    """
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    unreadable = (F.length("content") == 0) | F.col("content").cast("string").contains("\u0000")
    return choose_separators(files.select(
        *keep, "path", "plant_id", "base_name", "modification_time", valid.alias("valid"),
        decoded(F.col("content"), valid).alias("text"), unreadable.alias("unreadable")), widths, [*keep, "text"])


def decoded(content: Column, utf8: Column) -> Column:
    """Bytes as text, UTF-8 or else ISO-8859-1, without a byte-order mark."""
    text = F.when(utf8, F.decode(content, "UTF-8")).otherwise(F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^\ufeff", "")


def choose_separators(files: DataFrame, widths: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Separator and field count of the header that begins each file's ``text``; ``keep`` is passed on."""
    files = join_dimension(files, widths, ["plant_id"], "left")
    header = F.regexp_extract("text", r"^([^\r\n]*)", 1)
    n_comma, n_semi = F.size(F.split(header, ",", -1)), F.size(F.split(header, ";", -1))
    first = F.when(n_comma > n_semi, F.lit(",")).otherwise(F.lit(";"))
    width = F.coalesce(F.col("width"), F.lit(0))
    n_first = F.when(first == ",", n_comma).otherwise(n_semi)
    n_other = F.when(first == ",", n_semi).otherwise(n_comma)
    sep = F.when((n_first < width) & (n_other >= width), F.when(first == ",", F.lit(";")).otherwise(F.lit(",")))\
        .otherwise(first)
    return files.select(
        "path", "plant_id", "base_name", "modification_time",
        F.when(F.col("valid"), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        sep.alias("separator"),
        width.cast("int").alias("width"),
        F.when(sep == ",", n_comma).otherwise(n_semi).cast("int").alias("header_fields"),
        "unreadable", *keep,
    )


def readable(dialects: DataFrame) -> DataFrame:
    """Files that are neither unreadable nor narrower than their layout."""
    return dialects.where(~F.col("unreadable") & (F.col("header_fields") >= F.col("width")))


def text_rows(dialects: DataFrame) -> DataFrame:
    """Non-blank lines after the header, split by the file's separator."""
    lines = readable(dialects).select(
        "path", "plant_id", "base_name", "modification_time", "separator", "width",
        F.posexplode(F.split("text", "\n", -1)).alias("_pos", "_line"))
    line = F.regexp_replace("_line", "\r$", "")
    body = lines.where((F.col("_pos") >= 1) & (trim_space(line) != "")).withColumn("_line", line)
    return split_fields(body.withColumn("line_no", (F.col("_pos") + 1).cast("long")))


def split_fields(body: DataFrame) -> DataFrame:
    """Split each ``_line`` by its file's separator into the time and the sensors' texts.

    ``fields`` holds the positions 1 … width-1 of the layout: surplus fields
    are cut and missing trailing ones are NULL; texts are kept as written.
    """
    parts = F.when(F.col("separator") == ",", F.split("_line", ",", -1)).otherwise(F.split("_line", ";", -1))
    fields = F.when(F.col("width") > 1, F.transform(F.sequence(F.lit(1), F.col("width") - 1), lambda i: F.get(parts, i)))\
        .otherwise(F.array().cast("array<string>"))
    return body.select("path", "plant_id", "base_name", "modification_time", "line_no",
                       F.get(parts, 0).alias("ts_text"), fields.alias("fields"))


def timestamp_formats(rows: DataFrame) -> DataFrame:
    """Per file, the candidate format that parses most lines (earlier wins a tie)."""
    counts = rows.groupBy("path").agg(*[
        F.count_if(parse_sample_time(F.col("ts_text"), fmt).isNotNull()).alias(f"_n{i}")
        for i, fmt in enumerate(SAMPLE_FORMATS)])
    best = F.lit(None).cast("string")
    best_n = F.lit(0).cast("long")
    for i, fmt in enumerate(SAMPLE_FORMATS):
        better = F.col(f"_n{i}") > best_n
        best = F.when(better, F.lit(fmt)).otherwise(best)
        best_n = F.when(better, F.col(f"_n{i}")).otherwise(best_n)
    return counts.select("path", best.alias("format"))


def parse_format(text: Column, fmt: Column) -> Column:
    out = F.lit(None).cast("timestamp_ntz")
    for f in SAMPLE_FORMATS:
        out = F.when(fmt == f, parse_sample_time(text, f)).otherwise(out)
    return out


def parsed_rows(rows: DataFrame) -> DataFrame:
    """Text rows with the file's format, the parsed time and the parsed values."""
    fmts = timestamp_formats(rows)
    j = join_dimension(rows, fmts, ["path"], "left")
    return j.select(
        "path", "plant_id", "base_name", "modification_time", "line_no", "ts_text", "fields", "format",
        parse_format(F.col("ts_text"), F.col("format")).alias("ts"),
        F.transform("fields", lambda x: parse_locale_number(x)).alias("values"),
    )


def is_empty_row(values: Column) -> Column:
    return ~F.exists(values, lambda v: v.isNotNull())


def locale_numbers(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every present sensor field of a line with a timestamp, with its reading."""
    cells = parsed.where(F.col("ts").isNotNull()).select(
        "path", "plant_id", "line_no", F.posexplode("fields").alias("_i", "text"), "values")
    cells = cells.where(F.col("text").isNotNull()).withColumn("position", (F.col("_i") + 1).cast("int"))
    named = join_dimension(cells, catalog.select("plant_id", "position", "sensor"), ["plant_id", "position"], "left")
    return named.select("path", "line_no", "sensor", "text", F.get("values", F.col("_i")).alias("value"))


def empty_rows(parsed: DataFrame) -> DataFrame:
    """Lines with a timestamp whose every sensor value is missing."""
    return parsed.where(F.col("ts").isNotNull() & is_empty_row(F.col("values"))).select("path", "line_no", "ts")


def file_verdicts(dialects: DataFrame, parsed: DataFrame, min_rows: int = 0) -> DataFrame:
    """First failure wins: unreadable, too narrow, no parsable time, too few clean rows."""
    counts = parsed.groupBy("path").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("ts").isNotNull()).alias("parsed_rows"),
        F.count_if(F.col("ts").isNotNull() & ~is_empty_row(F.col("values"))).alias("clean_rows"))
    j = dialects.select("path", "plant_id", "base_name", "unreadable", "header_fields", "width").join(
        counts, "path", "left")
    early = F.col("unreadable") | (F.col("header_fields") < F.col("width"))
    data = F.coalesce("data_lines", F.lit(0))
    parsed_n = F.coalesce("parsed_rows", F.lit(0))
    clean = F.coalesce("clean_rows", F.lit(0))
    kind = (
        F.when(F.col("unreadable"), F.lit(READ_ERROR))
        .when(F.col("header_fields") < F.col("width"), F.lit(WIDTH_ERROR))
        .when((data > 0) & (parsed_n == 0), F.lit(DATE_ERROR))
        .when(clean < min_rows, F.lit(ROWS_ERROR))
    )
    return j.select("path", "plant_id", "base_name", kind.alias("kind"),
                    *[F.when(~early, c).cast("long").alias(n)
                      for c, n in ((data, "data_lines"), (parsed_n, "parsed_rows"), (clean, "clean_rows"))])


def raw_load(parsed: DataFrame, verdicts: DataFrame, layouts: DataFrame, readings: DataFrame,
             sensors: list[str], as_of: str) -> DataFrame:
    """Rows appended to the raw store from accepted files, as pending samples.

    ``raw_id`` continues after the store's highest id, increasing by plant,
    base name and line number: each file gets a block of ids as long as its
    line count, laid out in (plant, base name) order over the small file list.
    """
    accepted = verdicts.where(F.col("kind").isNull()).select("path")
    rows = parsed.join(accepted, "path", "left_semi").where(
        F.col("ts").isNotNull() & ~is_empty_row(F.col("values")))
    spans = rows.groupBy("path", "plant_id", "base_name").agg(F.max("line_no").alias("_span"))
    order = Window.orderBy("plant_id", "base_name", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("path", F.coalesce(F.sum("_span").over(order), F.lit(0)).alias("_offset"))
    top = readings.select(F.coalesce(F.max("raw_id"), F.lit(0))).scalar()
    rows = join_dimension(rows, offsets, ["path"], "inner")
    rows = join_dimension(rows, layouts.select("plant_id", F.col("sensors").alias("_layout")), ["plant_id"], "left")
    t = F.lit(as_of).cast("timestamp_ntz")
    cols = []
    for c in sensors:
        idx = F.array_position(F.coalesce("_layout", F.array().cast("array<string>")), F.lit(c))
        cols.append(F.when(idx > 0, F.get("values", (idx - 1).cast("int"))).cast(READING).alias(c))
    return rows.select(
        (top + F.col("_offset") + F.col("line_no")).cast("long").alias("raw_id"),
        "plant_id", F.col("base_name").alias("file_name"), "line_no", "ts", *cols,
        F.lit("pending").alias("status"), yyyymmdd(t).alias("batch_id"), t.alias("created_at"))


def ledger_commit(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Old ledger plus accepted files, by trimmed base name; rejected files stay out."""
    old = ledger.select("plant_id", trim_space(F.col("file_name")).alias("file_name"))
    new = verdicts.where(F.col("kind").isNull()).select("plant_id", F.col("base_name").alias("file_name"))
    return old.unionByName(new).distinct()


def file_intake(new: DataFrame, verdicts: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per landed file: whether it is new, its verdict and the rows it loaded."""
    rows = loaded.groupBy("plant_id", F.col("file_name").alias("base_name")).agg(F.count("*").alias("_rows"))
    j = new.join(verdicts.select("path", "kind"), "path", "left").join(rows, ["plant_id", "base_name"], "left")
    verdict = F.when(~F.col("is_new"), F.lit(None).cast("string")).when(F.col("kind").isNull(), F.lit(LOADED))\
        .otherwise(F.col("kind"))
    return j.select("path", "plant_id", "is_new", verdict.alias("verdict"),
                    F.when(verdict == LOADED, F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("long")
                    .alias("rows_loaded"))
