"""A folder of CSV files loads as the table that holds the same files, also when files span several splits."""

import os
from contextlib import contextmanager

from pyspark.sql import functions as F

from helioguard.plans.fleet import Fleet, Intake
from helioguard.sources import folders, landing


@contextmanager
def small_splits(spark):
    """Splits of 5,000 bytes, so that even short files have several."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_files(folder, files):
    for path, content in files:
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as out:
            out.write(content)


def test_a_folder_loads_as_its_table_does(spark, sf0001, tmp_path):
    fleet = Fleet(spark, sf0001)
    table = fleet.tables.landing_files
    write_files(tmp_path, [(r.path, r.content) for r in table.select("path", "content").collect()])
    from_table, from_folder = Intake(fleet), Intake(fleet, landing=str(tmp_path / "landing"))
    with small_splits(spark):
        from_folder.lines  # written here, so later steps read them as usual
    assert from_folder.lines.groupBy("path").agg(F.count_distinct("split").alias("n")).agg(F.max("n")).first()[0] > 1
    name = F.element_at(F.split("path", "/"), -1).alias("file")
    for part in ("dialects", "loaded"):
        expected, found = getattr(from_table, part), getattr(from_folder, part)
        columns = [c for c in expected.columns if c in found.columns and c not in ("path", "modification_time")]
        named = [name] if "path" in expected.columns else []
        rows = [sorted(map(str, df.select(*named, *columns).collect())) for df in (expected, found)]
        assert rows[0] and rows[0] == rows[1], part


def test_odd_files(spark, tmp_path):
    long = b"t;a\r\n" + b"".join(b"%d;%d\r\n" % (n, n) for n in range(2, 3000))
    write_files(tmp_path, [
        ("p/long (1).csv", long), ("p/marked [2].csv", b"\xef\xbb\xbft,a\n\n1,\xc3\xb1"), ("p/latin ñ%20.csv", b"t;a\n1;\xf1\n \n2"),
        ("p/empty.csv", b""), ("p/zeros.csv", b"t;a\n1;\x00"), ("p/header.csv", b"t;a"), ("p/old.csv", b"t;a\n1;1")])
    files = folders.landed_files(spark, str(tmp_path))
    ledger = spark.createDataFrame([("p", "old.csv")], "plant_id string, file_name string")
    new = landing.new_files(files, ledger).where("is_new")
    paths = [r.path for r in new.collect()]
    with small_splits(spark):
        lines = folders.read_lines(spark, str(tmp_path), paths).checkpoint()
    widths = spark.createDataFrame([("p", 2)], "plant_id string, width int")
    dialects = folders.line_dialects(lines, files.join(new.select("path", "base_name"), "path"), widths)
    found = {r.base_name: (r.encoding, r.separator, r.unreadable) for r in dialects.collect()}
    assert found == {
        "long (1).csv": ("UTF-8", ";", False), "marked [2].csv": ("UTF-8", ",", False),
        "latin ñ%20.csv": ("ISO-8859-1", ";", False), "empty.csv": ("UTF-8", ";", True),
        "zeros.csv": ("UTF-8", ";", True), "header.csv": ("UTF-8", ";", False)}
    rows = folders.line_rows(lines, dialects).collect()
    assert sorted(r.line_no for r in rows if r.base_name.startswith("long")) == list(range(2, 3000))
    assert all(r.ts_text == r.fields[0] == str(r.line_no) for r in rows if r.base_name.startswith("long"))
    assert sorted((r.base_name, r.line_no, r.ts_text, r.fields) for r in rows if not r.base_name.startswith("long")) == [
        ("latin ñ%20.csv", 2, "1", ["ñ"]), ("latin ñ%20.csv", 4, "2", [None]), ("marked [2].csv", 3, "1", ["ñ"])]
