"""Daily runs on top of their own store: balance, repetition, retried files and late rules."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helioguard.operators import exclusions as exc
from helioguard.plans import daily
from helioguard.plans.fleet import Fleet

DAYS = ("2024-04-01 06:00:00", "2024-04-02 06:00:00")


@pytest.fixture(scope="module")
def store(spark, sf0001):
    return daily.run_recorded_days(spark, sf0001, os.path.join(tempfile.mkdtemp(prefix="helioguard-daily-"), "store"), DAYS)


def test_every_row_is_archived_validated_or_pending(spark, sf0001, store):
    recorded = {r.plant_id: r["count"] for r in
                spark.read.parquet(f"{sf0001}/readings.parquet").groupBy("plant_id").count().collect()}
    runs = store.read("snapshots").collect()
    for plant in {r.plant_id for r in runs}:
        first, last = sorted((r for r in runs if r.plant_id == plant), key=lambda r: r.batch_id)
        arrived = recorded.get(plant, 0) + first.rows_loaded + last.rows_loaded
        settled = sum(r.duplicates + r.rows_success + r.rows_waived + r.rows_error for r in (first, last))
        assert arrived == settled + last.rows_pending
        assert last.run_number == first.run_number + 1


def test_samples_are_settled_once_and_files_load_once(store):
    settled = store.read("samples").where(F.col("status") != "pending")
    assert settled.groupBy("plant_id", "ts").count().where("count > 1").count() == 0
    assert settled.groupBy("raw_id").count().where("count > 1").count() == 0
    assert store.read("duplicates").join(settled, "raw_id", "left_semi").count() == 0
    errors = settled.where("status = 'error'").select("raw_id")
    assert store.violations().select("raw_id").distinct().exceptAll(errors).count() == 0
    assert store.validated().count() + errors.count() == settled.count()


def test_repeating_a_day_changes_nothing(spark, sf0001, store):
    before = store.commits()
    assert daily.run_recorded_days(spark, sf0001, store.path, DAYS).commits() == before


def test_a_run_reads_a_folder_of_files(spark, sf0001, store, tmp_path):
    fleet = Fleet(spark, sf0001, DAYS[0])
    for file in fleet.tables.landing_files.select("path", "content").collect():
        target = tmp_path / file.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file.content)
    own = daily.RunStore(spark, str(tmp_path / "store"))
    arrivals = daily.Arrivals(str(tmp_path / "landing"), *daily.recorded_configuration(fleet.tables, DAYS[0]))
    daily.run_day(fleet, own, arrivals, DAYS[0])
    first = store.read("snapshots").where(F.col("batch_id") == own.commits()[0][0])
    assert first.count() and sorted(map(str, own.read("snapshots").collect())) == sorted(map(str, first.collect()))


def test_a_purge_deletes_marked_samples_once(spark, sf0001, store):
    before = store.validated().select("raw_id", "plant_id", "ts")
    wanted = exc.purge_actions(before, store.read("exclusions", last=True)).where("action = 'TO_DELETE'").select("raw_id", "form_timestamp").collect()
    kept = {r.raw_id for r in before.collect()} - {r.raw_id for r in wanted}
    logged = store.purge(DAYS[1])
    assert wanted and sorted(map(tuple, logged.select("raw_id", "form_timestamp").collect())) == sorted(map(tuple, wanted))
    reopened = daily.RunStore(spark, store.path)
    assert {r.raw_id for r in reopened.validated().collect()} == kept
    assert reopened.purge(DAYS[1]).count() == 0 and reopened.purge_log().count() == len(wanted)


def test_stored_rules_keep_their_ids_and_are_never_dropped(spark):
    columns = ("plant_id string, column_pattern string, rule_type string, rule_id int, min_value decimal(26,13), "
               "max_value decimal(26,13), allowed_values array<decimal(26,13)>, error_message string, is_active boolean, version int")

    def rule(pattern, number, message):
        return ("p", pattern, "range", number, None, None, None, message, True, 1)

    stored = spark.createDataFrame([rule("a", 1, "old"), rule("b", 2, "old")], columns)
    day = spark.createDataFrame([rule("c", 1, "new"), rule("b", 2, "new")], columns)
    found = {r.column_pattern: (r.rule_id, r.error_message) for r in daily.upsert_rules(stored, day).collect()}
    assert found == {"a": (1, "old"), "b": (2, "new"), "c": (3, "new")}


def test_the_last_delivery_of_a_path_counts(spark):
    # Made-up deliveries: one corrected in time, one corrected after the run.
    first = spark.sql("SELECT p AS path, timestamp_ntz'2024-04-01 01:00:00' AS modification_time, 'old' AS content "
                      "FROM VALUES ('a'), ('b') AS t(p)")
    later = spark.sql("SELECT p AS path, CAST(m AS timestamp_ntz) AS modification_time, c AS content, d AS delivery_id FROM VALUES "
                      "('a', '2024-04-01 05:00:00', 'one', 1L), ('a', '2024-04-01 05:00:00', 'two', 2L), "
                      "('b', '2024-04-01 07:00:00', 'late', 3L) AS t(p, m, c, d)")
    found = daily.last_deliveries(first, later, DAYS[0]).collect()
    assert {(r.path, r.content) for r in found} == {("a", "two"), ("b", "old")}


def test_contents_stay_where_they_lie_when_the_last_deliveries_are_chosen(spark, capsys):
    # Made-up deliveries: the second one of a path replaces the first.
    files = spark.sql("SELECT p AS path, timestamp_ntz'2024-04-01 01:00:00' AS modification_time, c AS content, d AS delivery_id "
                      "FROM VALUES ('a', 'old', -1L), ('a', 'new', 1L), ('b', 'only', -1L) AS t(p, c, d)")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        last = daily.last_of_paths(files, DAYS[0])
        last.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert {(r.path, r.content) for r in last.collect()} == {("a", "new"), ("b", "only")}
