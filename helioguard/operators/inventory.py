"""Daily load inventory: first and last sample time and row count per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.functions.timeparse import micros_of_day

INVENTORY_KEY = ["plant_id", "inventory_date"]


def daily_inventory(rows: DataFrame, with_update_time: bool = False) -> DataFrame:
    """Per plant and calendar day of ``ts``: earliest and latest time of day
    (microseconds since midnight) and the number of rows, repeats included."""
    aggs = [
        F.min(micros_of_day(F.col("ts"))).alias("min_time"),
        F.max(micros_of_day(F.col("ts"))).alias("max_time"),
        F.count("*").alias("row_count"),
    ]
    if with_update_time:
        aggs.append(F.max("created_at").alias("last_updated"))
    return rows.groupBy("plant_id", F.to_date("ts").alias("inventory_date")).agg(*aggs)


def merge_inventory(stored: DataFrame, delta: DataFrame, as_of: str) -> DataFrame:
    """Fold a load's daily counts into the stored inventory.

    Earlier first time, later last time, summed count; days touched by the
    delta get ``as_of`` as their update time.  Associative and commutative
    in the counts; an empty delta changes nothing.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    both = stored.select(*INVENTORY_KEY, "min_time", "max_time", "row_count", "last_updated",
                         F.lit(False).alias("_delta")).unionByName(
        delta.select(*INVENTORY_KEY, "min_time", "max_time", "row_count", t.alias("last_updated"),
                     F.lit(True).alias("_delta")))
    return both.groupBy(*INVENTORY_KEY).agg(
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.sum("row_count").cast("long").alias("row_count"),
        F.coalesce(F.max(F.when(F.col("_delta"), t)), F.max("last_updated")).alias("last_updated"),
    )


def missing_days(inventory: DataFrame, as_of: str) -> DataFrame:
    """Days without an inventory row from each plant's first day through ``as_of``'s date."""
    end = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    first = inventory.groupBy("plant_id").agg(F.min("inventory_date").alias("_first")).where(F.col("_first") <= end)
    days = first.select("plant_id", F.explode(F.sequence("_first", end)).alias("missing_date"))
    have = inventory.select("plant_id", F.col("inventory_date").alias("missing_date"))
    return days.join(have, ["plant_id", "missing_date"], "left_anti")
