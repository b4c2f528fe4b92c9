"""Fleet quality tables built on the validation outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.operators.joins import join_dimension
from helioguard.operators.metrics import COMPLETE_END_MICROS, COMPLETE_START_MICROS

def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


QUALITY_COUNTS = ["rows", "duplicates", "success", "waived", "error", "pending", "error_violations", "alarm_violations"]


def plant_day_quality(inventory: DataFrame, kept: DataFrame, validation: DataFrame,
                      violations: DataFrame) -> DataFrame:
    """Per plant and measurement day: rows, duplicates, samples by status, violations."""
    day = F.to_date("ts").alias("inventory_date")
    kept_d = kept.groupBy("plant_id", day).agg(F.count("*").alias("_kept"))
    status_d = validation.groupBy("plant_id", day).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("success", "waived", "error")])
    viol_d = violations.groupBy("plant_id", day).agg(
        F.count_if(F.col("severity") == "error").alias("error_violations"),
        F.count_if(F.col("severity") == "alarm").alias("alarm_violations"))
    key = ["plant_id", "inventory_date"]
    j = inventory.join(kept_d, key, "left").join(status_d, key, "left").join(viol_d, key, "left")
    kept_n = _zero("_kept")
    validated = _zero("success") + _zero("waived") + _zero("error")
    return j.select(
        "plant_id", "inventory_date", F.col("row_count").cast("long").alias("rows"),
        (F.col("row_count") - kept_n).cast("long").alias("duplicates"),
        _zero("success").alias("success"), _zero("waived").alias("waived"), _zero("error").alias("error"),
        (kept_n - validated).alias("pending"),
        _zero("error_violations").alias("error_violations"), _zero("alarm_violations").alias("alarm_violations"),
        ((F.col("min_time") <= COMPLETE_START_MICROS) & (F.col("max_time") >= COMPLETE_END_MICROS)).alias("complete"),
    )


def fleet_daily_summary(day_quality: DataFrame) -> DataFrame:
    """Fleet totals per measurement day for the operations dashboard."""
    return day_quality.groupBy("inventory_date").agg(
        F.count("*").alias("plants"),
        F.count_if("complete").alias("complete_plants"),
        *[F.sum(c).cast("long").alias(c) for c in QUALITY_COUNTS],
    )


def sensor_failure_rates(bindings: DataFrame, pending: DataFrame, failures: DataFrame) -> DataFrame:
    """Per plant and bound sensor: failing and unwaived samples and the failing share."""
    samples = pending.groupBy("plant_id").agg(F.count("*").alias("samples"))
    per_sensor = failures.groupBy("plant_id", "sensor").agg(
        F.count_distinct("raw_id").alias("failing_samples"),
        F.count_distinct(F.when(~F.col("waived"), F.col("raw_id"))).alias("unwaived_samples"))
    base = bindings.select("plant_id", "sensor").distinct().join(samples, "plant_id")
    j = base.join(per_sensor, ["plant_id", "sensor"], "left")
    failing = F.coalesce("failing_samples", F.lit(0)).cast("long")
    share = F.bround(failing.cast("decimal(20,0)") / F.col("samples").cast("decimal(20,0)"), 6)
    return j.select("plant_id", "sensor", F.col("samples").cast("long").alias("samples"),
                    failing.alias("failing_samples"),
                    F.coalesce("unwaived_samples", F.lit(0)).cast("long").alias("unwaived_samples"),
                    share.cast("double").alias("failure_share"))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per plant and batch: rows measured more than a day before the batch date."""
    batch_date = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    late = readings.where(F.to_date("ts") < F.date_sub(batch_date, 1)).withColumn("_bd", batch_date)
    return late.groupBy("plant_id", "batch_id").agg(
        F.count("*").alias("late_rows"), F.min("ts").alias("oldest_ts"), F.first("_bd").alias("_bd")
    ).select("plant_id", "batch_id", "late_rows", "oldest_ts",
             F.datediff("_bd", F.to_date("oldest_ts")).cast("int").alias("max_lag_days"))


def sensor_quantiles_approx(kept: DataFrame, catalog: DataFrame, sensors: list[str],
                            accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each plant's kept readings per sensor."""
    long = kept.unpivot(["plant_id"], sensors, "sensor", "value").where(F.col("value").isNotNull())
    known = catalog.select("plant_id", "sensor").distinct()
    long = join_dimension(long, known, ["plant_id", "sensor"], "left_semi")
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    agg = long.groupBy("plant_id", "sensor").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("plant_id", "sensor", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])
