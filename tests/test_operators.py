"""Operators on small hand-built tables, one boundary or decision at a time."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helioguard.operators import dedup, exclusions as exc, metrics as met
from helioguard.operators import rules as rl, validation as val

T0 = dt.datetime(2024, 1, 1)
SENSORS = ["col_1_ghi", "col_2_ghi", "col_4_temperatura_ambiente", "col_10_estado", "col_12_corriente_dc"]
READINGS_SCHEMA = ("raw_id long, plant_id string, ts timestamp_ntz, " +
                   ", ".join(f"{s} decimal(26,13)" for s in SENSORS) + ", batch_id long")


def _minute(m):
    return T0 + dt.timedelta(minutes=m)


def _d(x):
    return None if x is None else Decimal(str(x))


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "p", ts, *[_d(v) for v in vals], 20240101) for i, (ts, vals) in enumerate(rows)], READINGS_SCHEMA)


def _rules(spark):
    entries = spark.createDataFrame([
        ("p", 1, 0, "temperatura_ambiente", "range", '{"min": 5, "max": 55}', "rango", None),
        ("p", 1, 1, "temperatura_ambiente", "not_null", None, "falta", True),
        ("p", 1, 2, "estado", "enum", '{"allowed_values": [0, 1, 2]}', None, True),
        ("p", 1, 3, "corriente", "NOT_POSITIVE_IN_RANGE", '{"min": 0}', None, True),
        ("p", 1, 4, "corriente", "rango", '{"min": 0}', None, True),
    ], "plant_id string, version int, entry_no int, column_pattern string, rule_type string, "
       "rule_config string, error_message string, is_active boolean")
    return rl.rule_sync(entries)


def _catalog(spark):
    return spark.createDataFrame([("p", i + 1, s, s) for i, s in enumerate(SENSORS)],
                                 "plant_id string, position int, raw_name string, sensor string")


def _evaluate(spark, rows, waivers=None, **options):
    rules = _rules(spark)
    catalog = _catalog(spark)
    bindings = rl.rule_bindings(rules, catalog)
    ghi = spark.createDataFrame([("p", "col_1_ghi"), ("p", "col_2_ghi")], "plant_id string, sensor string")
    waivers = waivers if waivers is not None else spark.createDataFrame(
        [], "plant_id string, sensor_key string, interval_start timestamp_ntz, interval_end timestamp_ntz")
    profiles = val.plant_profiles(rules, bindings, ghi, waivers, SENSORS)
    readings = _readings(spark, rows)
    return val.evaluate_samples(dedup.first_arrivals(readings), profiles, **options)


def test_rule_sync_last_writer_and_rejects(spark):
    rules = _rules(spark).orderBy("rule_id").collect()
    assert [(r.column_pattern, r.rule_type) for r in rules] == [
        ("temperatura_ambiente", "range"), ("temperatura_ambiente", "not_null"), ("estado", "enum"),
        ("corriente", "NOT_POSITIVE_IN_RANGE")]
    assert rules[0].is_active is True and rules[0].min_value == Decimal(5)


def test_large_profiles_are_salted_with_the_same_result(spark):
    rows = [(_minute(m), (m, m, m - 20, m % 3, m - 9)) for m in range(40)]
    sent, salted = (_evaluate(spark, rows, how="left", max_entries=n) for n in (100, 4))  # one plant, more than four rules
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (sent, salted)]
    assert "strategy=broadcast" in plans[0] and "strategy=broadcast" not in plans[1] and "_salt" in plans[1]
    assert sorted(map(str, sent.collect())) == sorted(map(str, salted.select(sent.columns).collect()))
    assert salted.count() == 40


def test_pattern_binding_literal_and_regex(spark):
    rules = spark.createDataFrame([
        ("p", "temp.*modulo", "range", 1, True), ("p", "temp.+modulo", "range", 2, True),
        ("p", "Potencia_Activa", "range", 3, True), ("p", "[bad*", "range", 4, True)],
        "plant_id string, column_pattern string, rule_type string, rule_id int, is_active boolean")
    catalog = spark.createDataFrame([("p", 1, "x", "col_5_temperatura_modulo"), ("p", 2, "y", "col_6_potencia_activa")],
                                    "plant_id string, position int, raw_name string, sensor string")
    got = {(r.column_pattern, r.sensor) for r in rl.rule_bindings(rules, catalog).collect()}
    assert got == {("temp.*modulo", "col_5_temperatura_modulo"), ("Potencia_Activa", "col_6_potencia_activa")}


def test_range_bounds_and_not_null(spark):
    rows = [(T0.replace(hour=12, minute=i), [None, None, v, 0, 1]) for i, v in enumerate([5, 55, 55.01, None])]
    out = val.rule_failures(_evaluate(spark, rows)).collect()
    fails = sorted((r.raw_id, r.rule_type) for r in out)
    assert fails == [(3, "range"), (4, "not_null")]


def test_enum_and_no_op_rule(spark):
    rows = [(T0.replace(hour=12, minute=i), [None, None, 20, e, -5]) for i, e in enumerate([0, 2, 3, None])]
    fails = sorted((r.raw_id, r.sensor) for r in val.rule_failures(_evaluate(spark, rows)).collect())
    assert fails == [(3, "col_10_estado")]


def test_solar_severity_examples(spark):
    cases = [((12, 0), [50, 50]), ((12, 1), [100.02, 0]), ((12, 2), [None, 60]),
             ((5, 59), [None, None]), ((6, 0), [None, None]), ((17, 59), [None, None]), ((18, 0), [None, None])]
    rows = [(T0.replace(hour=h, minute=m), [g1, g2, 20, 0, 1]) for (h, m), (g1, g2) in cases]
    got = [r.severity for r in _evaluate(spark, rows).orderBy("raw_id").collect()]
    assert got == ["alarm", "error", "error", "alarm", "error", "error", "alarm"]


def test_waivers_inclusive_and_keyed_by_prefix(spark):
    start, end = T0.replace(hour=10), T0.replace(hour=11)
    waivers = spark.createDataFrame([("p", "col_4", start, end), ("p", "col_1", start, end)],
                                    "plant_id string, sensor_key string, interval_start timestamp_ntz, "
                                    "interval_end timestamp_ntz")
    rows = [(start, [None, None, 99, 0, 1]), (end, [None, None, 99, 0, 1]),
            (end + dt.timedelta(seconds=1), [None, None, 99, 0, 1])]
    evaluated = _evaluate(spark, rows, waivers)
    statuses = [r.status for r in val.rule_validation(evaluated).orderBy("raw_id").collect()]
    assert statuses == ["waived", "waived", "error"]


def test_status_counts_law(spark):
    rows = [(T0.replace(hour=3, minute=i), [None, None, v, e, 1]) for i, (v, e) in
            enumerate([(20, 0), (99, 0), (None, 7), (20, 9)])]
    v = val.rule_validation(_evaluate(spark, rows)).collect()
    assert all(r.failures == r.waived_failures + r.unwaived_failures for r in v)
    assert [r.status for r in sorted(v, key=lambda r: r.raw_id)] == ["success", "error", "error", "error"]


def test_dedup_balance_with_hot_key(spark):
    hot = [(T0, [1, 1, 20, 0, 1])] * 30
    rows = hot + [(T0.replace(minute=i + 1), [1, 1, 20, 0, 1]) for i in range(30)]
    raw = _readings(spark, rows)
    kept = dedup.first_arrivals(raw)
    archive = dedup.duplicate_archive(raw, kept, "2024-04-01 06:00:00")
    n_raw, n_kept, n_arch = dedup.check_balance(raw, kept, archive)
    assert (n_raw, n_kept, n_arch) == (60, 31, 29)
    assert kept.where(F.col("ts") == T0).first().raw_id == 1


def test_cadence_labels(spark):
    plants = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "plant_id string")
    rows = []
    for plant, gap in (("a", 59), ("b", 60), ("c", 90)):
        rows += [(plant, T0 + dt.timedelta(seconds=gap * i)) for i in range(5)]
    rows.append(("d", T0))
    kept = spark.createDataFrame(rows, "plant_id string, ts timestamp_ntz")
    got = {r.plant_id: r.cadence for r in met.sampling_cadence(plants, kept).collect()}
    assert got == {"a": "59s", "b": "1m", "c": "2m", "d": "N/A"}
    small = {r.plant_id: r.cadence for r in met.sampling_cadence(plants, kept, n=2).collect()}
    assert small["c"] == "2m"


def test_excluded_duration(spark):
    counts = spark.createDataFrame([("p", 180)], "plant_id string, excluded_samples long")
    r = exc.excluded_duration(counts).first()
    assert (r.excluded_minutes, r.excluded_hours, r.excluded_days) == (180, 3.0, 0.12)


def test_merge_intervals_law(spark):
    spans = [(0, 10), (10, 20), (5, 6), (30, 30), (31, 40)]
    df = spark.createDataFrame([("p", "k", T0 + dt.timedelta(minutes=a), T0 + dt.timedelta(minutes=b)) for a, b in spans],
                               "plant_id string, sensor_key string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.interval_start, r.interval_end) for r in
                 exc.merge_intervals(df, ["plant_id", "sensor_key"], "s", "e").collect())
    assert got == [(_minute(0), _minute(20)), (_minute(30), _minute(30)), (_minute(31), _minute(40))]


def test_complete_day_boundaries(spark):
    plants = spark.createDataFrame([("p",)], "plant_id string")
    h = 3600 * 1_000_000
    inv = spark.createDataFrame([("p", dt.date(2024, 1, 1), 5 * h, 19 * h), ("p", dt.date(2024, 1, 2), 5 * h + 1_000_000, 19 * h)],
                                "plant_id string, inventory_date date, min_time long, max_time long")
    r = met.complete_day_coverage(plants, inv, "2024-01-03 06:00:00").first()
    assert (r.complete_days, r.elapsed_days, r.gap_days, r.complete_pct, r.band) == (1, 2, 1, 50.0, "green")
    jan1 = met.complete_day_coverage(plants, inv, "2024-01-01 06:00:00").first()
    assert (jan1.elapsed_days, jan1.complete_pct) == (0, 0.0)
