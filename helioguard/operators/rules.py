"""Validation rules: versioned upload, binding to sensors, and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.functions.numbers import READING
from helioguard.functions.text import regex_search

RULE_TYPES = ("range", "not_null", "enum", "NOT_POSITIVE_IN_RANGE")

CONFIG_SCHEMA = T.StructType([
    T.StructField("min", READING),
    T.StructField("max", READING),
    T.StructField("allowed_values", T.ArrayType(READING)),
])

RULE_COLUMNS = ["plant_id", "column_pattern", "rule_type", "rule_id", "min_value", "max_value",
                "allowed_values", "error_message", "is_active", "version"]


def rejected_rule_entries(entries: DataFrame) -> DataFrame:
    """Entries that write nothing: no pattern, or a rule type the engine does not know."""
    bad = F.col("column_pattern").isNull() | F.col("rule_type").isNull() | ~F.col("rule_type").isin(*RULE_TYPES)
    return entries.where(bad).withColumn(
        "reason", F.when(F.col("column_pattern").isNull(), F.lit("missing pattern")).otherwise(F.lit("unknown rule type"))
    )


def rule_sync(entries: DataFrame) -> DataFrame:
    """Apply uploaded rule files in (version, entry) order as upserts on (pattern, type).

    The last writer of a key sets its configuration, message and flag; keys
    missing from later files keep their last value.  ``rule_id`` numbers
    keys per plant in order of first appearance, so ids never change when
    later files add rules.
    """
    valid = entries.where(F.col("column_pattern").isNotNull() & F.col("rule_type").isin(*RULE_TYPES))
    key = ["plant_id", "column_pattern", "rule_type"]
    order = F.struct("version", "entry_no")
    per_key = valid.groupBy(*key).agg(
        F.max_by(F.struct("rule_config", "error_message", "is_active", "version"), order).alias("_last"),
        F.min(order).alias("_first"),
    )
    cfg = F.from_json(F.col("_last.rule_config"), CONFIG_SCHEMA)
    return per_key.select(
        *key,
        F.row_number().over(Window.partitionBy("plant_id").orderBy("_first", "column_pattern", "rule_type"))
        .cast("int").alias("rule_id"),
        cfg["min"].alias("min_value"),
        cfg["max"].alias("max_value"),
        F.array_sort(cfg["allowed_values"]).alias("allowed_values"),
        F.col("_last.error_message").alias("error_message"),
        F.coalesce(F.col("_last.is_active"), F.lit(True)).alias("is_active"),
        F.col("_last.version").alias("version"),
    )


def active_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("is_active"))


def pattern_matches(sensor: Column, pattern: Column) -> Column:
    """A rule applies when its lower-cased pattern is a substring of the sensor,
    or, if the pattern holds ``*`` or ``^``, when it matches as a regex (any case)."""
    lowered = F.lower(pattern)
    is_regex = pattern.contains("*") | pattern.contains("^")
    return F.when(is_regex, regex_search(sensor, lowered)).otherwise(sensor.contains(lowered))


def rule_bindings(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """(plant, rule, sensor) for every active rule and sensor it applies to."""
    sensors = catalog.select("plant_id", "sensor").distinct()
    return (
        active_rules(rules).select("plant_id", "column_pattern", "rule_type")
        .join(sensors, "plant_id")
        .where(pattern_matches(F.col("sensor"), F.col("column_pattern")))
        .select("plant_id", "column_pattern", "rule_type", "sensor")
    )


def unbound_rules(rules: DataFrame, bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active rules of plants with a layout that apply to no sensor."""
    key = ["plant_id", "column_pattern", "rule_type"]
    with_layout = catalog.select("plant_id").distinct()
    return (
        active_rules(rules).select(*key)
        .join(with_layout, "plant_id", "left_semi")
        .join(bindings.select(*key).distinct(), key, "left_anti")
        .withColumn("is_regex", F.col("column_pattern").contains("*") | F.col("column_pattern").contains("^"))
    )
