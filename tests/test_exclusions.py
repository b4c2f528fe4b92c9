"""Exclusions on small hand-built tables: purge, peak power, excluded samples and repeated sheets."""

import datetime as dt
from decimal import Decimal

import pytest

from helioguard.operators import exclusions as exc, inventory as inv

MARKED, ACCEPTED, POWER = "Exclusión de periodo marcado", "Aceptación de una variable fuera de rango", "Modificación de la potencia pico"
EXCLUSIONS = ("plant_id string, form_timestamp timestamp_ntz, exclusion_start timestamp_ntz, exclusion_end timestamp_ntz, "
              "exclusion_type string, exclusion int, potencia_pico_kw decimal(12,2)")


def at(hour, day=1):
    return dt.datetime(2024, 3, day, hour)


@pytest.fixture(scope="module")
def exclusions(spark):
    return spark.createDataFrame([
        ("a", at(1), at(8), at(10), MARKED, 0, None),
        ("a", at(2), at(10), at(12), f" {MARKED.upper()} ", 0, None),
        ("a", at(3), at(14), at(16), MARKED, 1, None),  # not in force
        ("a", at(4), at(12), at(13), ACCEPTED, 1, None),  # protects all the same
        ("b", at(5), at(8), at(9), POWER, 0, Decimal("50.00")),
        ("b", at(6), at(20), at(21), POWER, 0, Decimal("60.00")),  # begins later
    ], EXCLUSIONS)


def test_purge_spares_what_an_acceptance_covers(spark, exclusions):
    samples = spark.createDataFrame(
        [(n, plant, at(hour)) for n, (plant, hour) in enumerate([("a", 7), ("a", 8), ("a", 10), ("a", 12), ("a", 15), ("b", 8)])],
        "raw_id long, plant_id string, ts timestamp_ntz")
    actions = exc.purge_actions(samples, exclusions)
    assert sorted((r.raw_id, r.form_timestamp.hour, r.action) for r in actions.collect()) == [
        (1, 1, "TO_DELETE"), (2, 1, "TO_DELETE"), (2, 2, "TO_DELETE"), (3, 2, "PROTECTED")]
    log = exc.purge_log(actions, "2024-03-02 06:00:00")
    assert log.count() == 3 and {r.raw_id for r in exc.purge_validated(samples, log).collect()} == {0, 3, 4, 5}


def test_peak_power_is_the_latest_override_or_the_newest_base(spark, exclusions):
    params = spark.createDataFrame(
        [(1, "b", Decimal(10), at(0)), (2, "c", Decimal(30), at(2)), (3, "c", Decimal(20), at(1))],
        "param_id long, plant_id string, potencia_pico_kw decimal(12,2), created_at timestamp_ntz")
    found = {r.plant_id: (r.potencia_pico_kw, r.modified_at, r.origin)
             for r in exc.effective_peak_power(params, exclusions, "2024-03-01 12:00:00").collect()}
    assert found == {"b": (50, at(5), f"EXCLUSION/MODIFICACION ({POWER})"), "c": (20, at(1), "PARAMETRO_BASE")}


def test_excluded_times_count_once_and_within_a_week(spark, exclusions):
    plants = spark.createDataFrame([("a",), ("c",)], "plant_id string")
    readings = spark.createDataFrame([("a", at(h)) for h in (7, 8, 8, 10, 12, 15)], "plant_id string, ts timestamp_ntz")
    for as_of, expected in (("2024-03-02 00:00:00", 3), ("2024-03-08 09:00:00", 2), ("2024-03-20 00:00:00", 0)):
        found = exc.excluded_samples_week(plants, readings, exclusions, as_of).collect()
        assert {r.plant_id: r.excluded_samples for r in found} == {"a": expected, "c": 0}


def test_merged_inventory_widens_days_and_adds_rows(spark):
    def days(*rows):
        return spark.createDataFrame([("a", dt.date(2024, 3, d), low, high, n, at(1)) for d, low, high, n in rows],
                                     "plant_id string, inventory_date date, min_time long, max_time long, row_count long, last_updated timestamp_ntz")

    stored, as_of = days((1, 5, 9, 10), (2, 5, 9, 10)), "2024-03-04 06:00:00"
    merged = inv.merge_inventory(stored, days((2, 3, 7, 4), (3, 1, 2, 1)), as_of).collect()
    assert sorted((r.inventory_date.day, r.min_time, r.max_time, r.row_count, r.last_updated) for r in merged) == [
        (1, 5, 9, 10, at(1)), (2, 3, 9, 14, at(6, 4)), (3, 1, 2, 1, at(6, 4))]
    assert sorted(map(tuple, inv.merge_inventory(stored, stored.limit(0), as_of).collect())) == sorted(map(tuple, stored.collect()))
