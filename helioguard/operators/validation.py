"""Rule validation of kept samples: failures, solar severity, waivers, status.

Each plant's bound rules, irradiance sensors and waiver intervals are folded
into one *profile* row per plant, with one slot per store sensor column.
The profile is joined to the samples by plant (broadcast after a size
check), and a single projection per sample evaluates every rule, the
severity and the waivers.  Only failures are exploded, so the cost follows
the failures rather than samples × sensors, and no shuffle is needed after
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.functions.text import sensor_key_of
from helioguard.operators.joins import BROADCAST_MAX_ROWS, SALT_BUCKETS, join_dimension
from helioguard.operators.rules import active_rules

# Mean irradiance above this (W/m²) means the plant is producing.
GHI_THRESHOLD = 50
# Without irradiance readings, samples in these hours count as daytime.
DAYTIME_FIRST_HOUR = 6
DAYTIME_LAST_HOUR = 17

META_COLUMNS = {"raw_id", "plant_id", "ts", "batch_id", "file_name", "line_no", "created_at",
                "status", "processed_at", "detected_at"}

_RULE = T.StructType([
    T.StructField("column_pattern", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("min_value", T.DecimalType(26, 13)),
    T.StructField("max_value", T.DecimalType(26, 13)),
    T.StructField("allowed_values", T.ArrayType(T.DecimalType(26, 13))),
])
_SPAN = T.StructType([
    T.StructField("start", T.TimestampNTZType()),
    T.StructField("end", T.TimestampNTZType()),
])


def sensor_columns(df: DataFrame) -> list[str]:
    """Reading columns of a store table: its decimal columns that are not metadata."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.DecimalType) and f.name not in META_COLUMNS]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def plant_profiles(rules: DataFrame, bindings: DataFrame, ghi: DataFrame, waivers: DataFrame,
                   sensors: list[str]) -> DataFrame:
    """One row per plant with an active rule: per store column, its rules,
    whether it is an irradiance sensor, and the waiver spans of its key."""
    bound = bindings.join(rules, ["plant_id", "column_pattern", "rule_type"]).select(
        "plant_id", F.lit("rule").alias("_kind"), F.col("sensor").alias("_name"),
        F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _RULE.fields]).alias("_rule"),
        F.lit(None).cast(_SPAN).alias("_span"))
    flags = ghi.select("plant_id", F.lit("ghi").alias("_kind"), F.col("sensor").alias("_name"),
                       F.lit(None).cast(_RULE).alias("_rule"), F.lit(None).cast(_SPAN).alias("_span"))
    spans = waivers.select("plant_id", F.lit("waiver").alias("_kind"), F.col("sensor_key").alias("_name"),
                           F.lit(None).cast(_RULE).alias("_rule"),
                           F.struct(F.col("interval_start").alias("start"), F.col("interval_end").alias("end"))
                           .alias("_span"))
    plants = active_rules(rules).select("plant_id").distinct().select(
        "plant_id", F.lit("plant").alias("_kind"), F.lit(None).cast("string").alias("_name"),
        F.lit(None).cast(_RULE).alias("_rule"), F.lit(None).cast(_SPAN).alias("_span"))
    items = plants.unionByName(bound).unionByName(flags).unionByName(spans)
    key_of = [sensor_key_of(c) for c in sensors]
    aggs = ["max(_kind = 'plant') AS _has_rules"]
    for i, c in enumerate(sensors):
        aggs.append(f"collect_list(CASE WHEN _kind = 'rule' AND _name = {_lit(c)} THEN _rule END) AS _rules_{i}")
        aggs.append(f"coalesce(max(CASE WHEN _kind = 'ghi' THEN _name = {_lit(c)} END), false) AS _ghi_{i}")
        aggs.append(f"collect_list(CASE WHEN _kind = 'waiver' AND _name = {_lit(key_of[i])} THEN _span END)"
                    f" AS _waive_{i}")
    return items.groupBy("plant_id").agg(*[F.expr(a) for a in aggs]).where(F.col("_has_rules")).drop("_has_rules")


def rule_fails_sql(rule: str, value: str) -> str:
    """SQL predicate: does ``value`` fail ``rule`` (a struct with type, bounds and allowed values)?

    range: outside inclusive optional bounds, NULL passes; not_null: NULL
    fails; enum: a present value not in the list (a missing or empty list
    fails every present value); NOT_POSITIVE_IN_RANGE never fails.
    """
    lo, hi, allowed = f"{rule}.min_value", f"{rule}.max_value", f"{rule}.allowed_values"
    return (
        f"CASE WHEN {rule}.rule_type = 'range' THEN ({value} IS NOT NULL AND "
        f"(({lo} IS NOT NULL AND {value} < {lo}) OR ({hi} IS NOT NULL AND {value} > {hi}))) "
        f"WHEN {rule}.rule_type = 'not_null' THEN {value} IS NULL "
        f"WHEN {rule}.rule_type = 'enum' THEN ({value} IS NOT NULL AND ({allowed} IS NULL OR size({allowed}) = 0 "
        f"OR NOT coalesce(array_contains({allowed}, {value}), false))) "
        f"ELSE false END"
    )


def severity_expr(sensors: list[str]) -> tuple[Column, Column]:
    """(ghi_count, severity) of a profiled sample.

    With irradiance readings: error when their sum exceeds 50 per reading
    (exact decimal comparison), else alarm.  Without: error in hours
    6–17, else alarm.
    """
    present = [f"(_ghi_{i} AND {_q(c)} IS NOT NULL)" for i, c in enumerate(sensors)]
    count = " + ".join(f"CASE WHEN {p} THEN 1 ELSE 0 END" for p in present) or "0"
    total = " + ".join(f"CASE WHEN {p} THEN {_q(c)} ELSE CAST(0 AS DECIMAL(26,13)) END"
                       for p, c in zip(present, sensors)) or "CAST(0 AS DECIMAL(26,13))"
    severity = (
        f"CASE WHEN ({count}) > 0 THEN CASE WHEN ({total}) > {GHI_THRESHOLD} * ({count}) THEN 'error' ELSE 'alarm' END "
        f"WHEN hour(ts) BETWEEN {DAYTIME_FIRST_HOUR} AND {DAYTIME_LAST_HOUR} THEN 'error' ELSE 'alarm' END"
    )
    return F.expr(f"CAST(({count}) AS INT)"), F.expr(severity)


def failures_expr(sensors: list[str]) -> Column:
    """Array of failures of a profiled sample, each with its waiver flag."""
    parts = []
    for i, c in enumerate(sensors):
        v = _q(c)
        waived = f"exists(_waive_{i}, s -> s.start <= ts AND ts <= s.end)"
        parts.append(
            f"transform(filter(_rules_{i}, r -> {rule_fails_sql('r', v)}), r -> named_struct("
            f"'column_pattern', r.column_pattern, 'rule_type', r.rule_type, 'rule_id', r.rule_id, "
            f"'sensor', {_lit(c)}, 'value', {v}, 'waived', {waived}))")
    return F.expr("concat(" + ", ".join(parts) + ")")


def profile_entries(profiles: DataFrame) -> int:
    """Plants, rules and waiver spans that the profiles hold together: one profile may hold any number."""
    lists = [F.size(f.name) for f in profiles.schema.fields if isinstance(f.dataType, T.ArrayType)]
    return profiles.select(F.coalesce(F.sum(sum(lists, F.lit(1))), F.lit(0))).first()[0]


def evaluate_samples(kept: DataFrame, profiles: DataFrame, how: str = "inner",
                     max_entries: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Kept samples of plants with active rules, with severity and failures.

    Samples of plants without an active rule are left out (they stay pending), or
    have null failures if ``how`` is ``left``.  Profiles are broadcast if they hold at most
    ``max_entries`` rules and waiver spans; beyond that, samples are shuffled and salted.
    """
    sensors = sensor_columns(kept)
    joined = join_dimension(kept, profiles, ["plant_id"], how, rows=profile_entries(profiles), max_rows=max_entries,
                            salt_buckets=SALT_BUCKETS, salt_source="raw_id")
    ghi_count, severity = severity_expr(sensors)
    # Spark copies a plain expression into every filter on it and would test all rules
    # several times per sample; one that depends on the partition stays where it is.
    failures = F.when(F.spark_partition_id() >= 0, failures_expr(sensors))
    out = joined.select(*kept.columns, ghi_count.alias("ghi_count"), severity.alias("severity"),
                        failures.alias("failures"))
    return out


def status_expr() -> Column:
    """error if any failure is unwaived, else waived if any failure, else success."""
    n = F.size("failures")
    waived = F.size(F.filter("failures", lambda f: f["waived"]))
    return F.when(n - waived > 0, F.lit("error")).when(n > 0, F.lit("waived")).otherwise(F.lit("success"))


def rule_validation(evaluated: DataFrame) -> DataFrame:
    """Per sample: status, severity and failure counts."""
    n = F.size("failures")
    waived = F.size(F.filter("failures", lambda f: f["waived"]))
    return evaluated.select("raw_id", "plant_id", "ts", status_expr().alias("status"), "severity",
                            n.cast("int").alias("failures"), waived.cast("int").alias("waived_failures"),
                            (n - waived).cast("int").alias("unwaived_failures"))


def exploded_failures(evaluated: DataFrame) -> DataFrame:
    return evaluated.select("raw_id", "plant_id", "ts", "severity", F.explode("failures").alias("_f")).select(
        "raw_id", "plant_id", "ts", "severity", "_f.*")


def rule_failures(evaluated: DataFrame) -> DataFrame:
    return exploded_failures(evaluated).select("raw_id", "plant_id", "ts", "column_pattern", "rule_type", "sensor", "value")


def waived_failures(evaluated: DataFrame) -> DataFrame:
    return exploded_failures(evaluated).select("raw_id", "column_pattern", "rule_type", "sensor", "waived")


def violation_log(evaluated: DataFrame, as_of: str) -> DataFrame:
    """Every unwaived failure with the value as 13-place text and the sample's severity."""
    return exploded_failures(evaluated).where(~F.col("waived")).select(
        "raw_id", "plant_id", "ts", "column_pattern", "rule_type", "rule_id", "sensor",
        F.col("value").cast("string").alias("value"), "severity",
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def validated_rows(evaluated: DataFrame, as_of: str) -> DataFrame:
    """Samples whose status is success or waived, with readings and status."""
    sensors = sensor_columns(evaluated)
    return evaluated.withColumn("status", status_expr()).where(F.col("status") != "error").select(
        "raw_id", "plant_id", "ts", *sensors, "status", F.lit(as_of).cast("timestamp_ntz").alias("created_at"))


def raw_status_update(validation: DataFrame, as_of: str) -> DataFrame:
    """Raw-store status after validation: waived samples are recorded as success."""
    return validation.select(
        "raw_id",
        F.when(F.col("status") == "error", F.lit("error")).otherwise(F.lit("success")).alias("status"),
        F.lit(as_of).cast("timestamp_ntz").alias("processed_at"))
