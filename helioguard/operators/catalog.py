"""Plant layouts: sensor names by header position and irradiance sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.functions.text import regex_search, sanitize_name

DEFAULT_GHI_PATTERN = "ghi|horizontal"


def plant_registry(plants: DataFrame) -> DataFrame:
    """One clean row per configured plant, with configuration defaults applied."""
    emails = F.coalesce(F.col("emails"), F.array().cast("array<string>"))
    return plants.select(
        "plant_id",
        F.coalesce(F.col("name"), F.lit("Sin Nombre")).alias("name"),
        emails.alias("emails"),
        F.coalesce(F.col("ghi_pattern"), F.lit(DEFAULT_GHI_PATTERN)).alias("ghi_pattern"),
        (F.size(emails) > 0).alias("has_recipients"),
        "input_folder",
    )


def sensor_catalog(plant_sensors: DataFrame) -> DataFrame:
    """Sanitised sensor name of every header field after the timestamp."""
    return plant_sensors.where(F.col("position") >= 1).select(
        "plant_id", "position", "raw_name", sanitize_name(F.col("raw_name")).alias("sensor")
    )


def ghi_sensors(plants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensors whose name matches the plant's irradiance pattern (regex, any case)."""
    patterns = plants.select(
        "plant_id", F.coalesce(F.col("ghi_pattern"), F.lit(DEFAULT_GHI_PATTERN)).alias("_pattern")
    )
    return (
        catalog.select("plant_id", "sensor").distinct()
        .join(patterns, "plant_id")
        .where(regex_search(F.col("sensor"), F.col("_pattern")))
        .select("plant_id", "sensor")
    )


def plant_setup(catalog: DataFrame, ghi: DataFrame) -> DataFrame:
    """Store layout per plant: ordered sensors, irradiance sensors and name collisions."""
    flagged = catalog.join(ghi.withColumn("_ghi", F.lit(True)), ["plant_id", "sensor"], "left")
    grouped = flagged.groupBy("plant_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "sensor", F.coalesce("_ghi", F.lit(False)).alias("ghi"))))
        .alias("_fields")
    )
    sensors = F.transform("_fields", lambda f: f["sensor"])
    return grouped.select(
        "plant_id",
        sensors.alias("sensors"),
        F.transform(F.filter("_fields", lambda f: f["ghi"]), lambda f: f["sensor"]).alias("ghi_sensors"),
        (F.size(F.array_distinct(sensors)) < F.size(sensors)).alias("collision"),
    )
