"""Per-plant quality metrics: coverage, sampling cadence, violation counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.operators.exclusions import count_per_plant

# A day is complete when its data starts by 05:00 and runs to 19:00.
COMPLETE_START_MICROS = 5 * 3600 * 1_000_000
COMPLETE_END_MICROS = 19 * 3600 * 1_000_000
# Gap (days) thresholds of the coverage traffic light.
GREEN_MAX_GAP = 6
AMBER_MAX_GAP = 10
CADENCE_SAMPLE = 5000


def _as_of_date(as_of: str) -> Column:
    return F.to_date(F.lit(as_of).cast("timestamp_ntz"))


def _this_year(inventory: DataFrame, as_of: str) -> DataFrame:
    d = _as_of_date(as_of)
    return inventory.where((F.year("inventory_date") == F.year(d)) & (F.col("inventory_date") < d))


def _pct(part: Column, whole: Column, half_even: bool) -> Column:
    ratio = F.try_divide(part.cast(T.DecimalType(20, 0)) * F.lit(100), whole.cast(T.DecimalType(20, 0)))
    rounded = F.bround(ratio, 2) if half_even else F.round(ratio, 2)
    return F.when(whole > 0, rounded).otherwise(F.lit(0)).cast("double")


def annual_coverage(plants: DataFrame, inventory: DataFrame, as_of: str) -> DataFrame:
    """Days with any data this year before ``as_of``, over elapsed days."""
    loaded = _this_year(inventory, as_of).groupBy("plant_id").agg(F.count("*").alias("loaded_days"))
    target = (F.dayofyear(_as_of_date(as_of)) - 1).cast("int")
    base = count_per_plant(plants, loaded, ["loaded_days"])
    return base.select("plant_id", F.col("loaded_days").cast("int").alias("loaded_days"),
                       target.alias("target_days"),
                       _pct(F.col("loaded_days"), target, half_even=True).alias("coverage_pct"))


def complete_day_coverage(plants: DataFrame, inventory: DataFrame, as_of: str) -> DataFrame:
    """Complete days this year, the gap to elapsed days, percentage and band."""
    complete = _this_year(inventory, as_of).where(
        (F.col("min_time") <= COMPLETE_START_MICROS) & (F.col("max_time") >= COMPLETE_END_MICROS))
    counts = complete.groupBy("plant_id").agg(F.count("*").alias("complete_days"))
    elapsed = (F.dayofyear(_as_of_date(as_of)) - 1).cast("int")
    base = count_per_plant(plants, counts, ["complete_days"]).select(
        "plant_id", F.col("complete_days").cast("int").alias("complete_days"), elapsed.alias("elapsed_days"))
    gap = (F.col("elapsed_days") - F.col("complete_days")).cast("int")
    return base.select(
        "plant_id", "complete_days", "elapsed_days", gap.alias("gap_days"),
        _pct(F.col("complete_days"), F.col("elapsed_days"), half_even=False).alias("complete_pct"),
        F.when(gap <= GREEN_MAX_GAP, "green").when(gap <= AMBER_MAX_GAP, "amber").otherwise("red").alias("band"),
    )


def cadence_label(gap: Column, duplicate_label: bool = False) -> Column:
    """``59s``, ``1m`` (60–89 s), ``2m`` …; ``N/A`` without a gap."""
    minutes = F.floor((gap + F.lit(30)) / F.lit(60)).cast("long")
    label = (
        F.when(gap.isNull(), F.lit("N/A"))
        .when(gap >= 60, F.concat(minutes.cast("string"), F.lit("m")))
        .otherwise(F.concat(gap.cast("string"), F.lit("s")))
    )
    if duplicate_label:
        label = F.when(gap == 0, F.lit("0s (Dupl)")).otherwise(label)
    return label


def latest_times(kept: DataFrame, n: int, keys: list[str] | None = None) -> DataFrame:
    """The ``n`` latest distinct sample times per key (plant by default).

    A rank filter over a window lets Spark keep only the top ``n`` per key
    in every map task before the shuffle, so a hot plant sends at most ``n``
    rows per task.
    """
    keys = keys or ["plant_id"]
    spark = kept.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if threshold < n:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(n))
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return kept.select(*keys, "ts").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def commonest_gap(times: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent gap between consecutive times, in seconds rounded half up;
    the smallest gap wins a tie.  Keys with fewer than two times get none."""
    w = Window.partitionBy(*keys).orderBy("ts")
    micros = F.timestamp_diff("MICROSECOND", F.lag("ts").over(w), F.col("ts"))
    gaps = times.select(*keys, F.round(micros.cast(T.DecimalType(20, 0)) / F.lit(1_000_000), 0).cast("long").alias("gap"))
    counted = gaps.where(F.col("gap").isNotNull()).groupBy(*keys, "gap").agg(F.count("*").alias("_n"))
    return counted.groupBy(*keys).agg(F.min_by("gap", F.struct(-F.col("_n"), F.col("gap"))).alias("gap_seconds"))


def sampling_cadence(plants: DataFrame, kept: DataFrame, n: int = CADENCE_SAMPLE,
                     duplicate_label: bool = False) -> DataFrame:
    """Typical sampling interval of each plant from its latest ``n`` samples."""
    gaps = commonest_gap(latest_times(kept, n), ["plant_id"])
    joined = plants.select("plant_id").join(gaps, "plant_id", "left")
    return joined.select("plant_id", F.col("gap_seconds").cast("long").alias("gap_seconds"),
                         cadence_label(F.col("gap_seconds"), duplicate_label).alias("cadence"))


def violation_counts(plants: DataFrame, violations: DataFrame) -> DataFrame:
    """Violations per plant and severity (a sample failing three checks counts three)."""
    counts = violations.groupBy("plant_id").agg(
        F.count_if(F.col("severity") == "error").alias("error_violations"),
        F.count_if(F.col("severity") == "alarm").alias("alarm_violations"))
    return count_per_plant(plants, counts, ["error_violations", "alarm_violations"])


def affected_row_counts(plants: DataFrame, violations: DataFrame) -> DataFrame:
    """Distinct samples with a violation per plant and severity."""
    per_sample = violations.select("plant_id", "raw_id", "severity").distinct()
    counts = per_sample.groupBy("plant_id").agg(
        F.count_if(F.col("severity") == "error").alias("error_samples"),
        F.count_if(F.col("severity") == "alarm").alias("alarm_samples"))
    return count_per_plant(plants, counts, ["error_samples", "alarm_samples"])


def affected_samples_approx(plants: DataFrame, violations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct affected samples per severity."""
    est = violations.groupBy("plant_id").agg(
        F.approx_count_distinct(F.when(F.col("severity") == "error", F.col("raw_id")), rsd).alias("error_samples_est"),
        F.approx_count_distinct(F.when(F.col("severity") == "alarm", F.col("raw_id")), rsd).alias("alarm_samples_est"))
    joined = plants.select("plant_id").join(est, "plant_id", "left")
    return joined.select("plant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                                       for c in ("error_samples_est", "alarm_samples_est")])


def load_counts(plants: DataFrame, validated_today: DataFrame, inventory_today: DataFrame) -> DataFrame:
    """Rows validated and inventory days touched on the day, per plant."""
    v = validated_today.groupBy("plant_id").agg(F.count("*").alias("validated_rows"))
    d = inventory_today.groupBy("plant_id").agg(F.count("*").alias("inventory_days"))
    return count_per_plant(plants, v.join(d, "plant_id", "full"), ["validated_rows", "inventory_days"])
