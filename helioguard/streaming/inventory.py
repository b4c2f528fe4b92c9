"""Daily load inventory maintained from a stream of arriving samples.

Each batch writes its own partial daily aggregates; the inventory is the
merge of all partials (min, max, sum, max), which is associative and
commutative, so late samples fold into their day and a replayed batch
simply replaces its own partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.operators import inventory as inv
from helioguard.streaming.store import arrivals, drain, read_table, write_epoch

PARTIAL = T.StructType([
    T.StructField("plant_id", T.StringType()),
    T.StructField("inventory_date", T.DateType()),
    T.StructField("min_time", T.LongType()),
    T.StructField("max_time", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])


def merged_inventory(spark: SparkSession, store: str) -> DataFrame:
    partials = read_table(spark, store, "inventory_partials", PARTIAL)
    return partials.groupBy(*inv.INVENTORY_KEY).agg(
        F.min("min_time").alias("min_time"), F.max("max_time").alias("max_time"),
        F.sum("row_count").cast("long").alias("row_count"), F.max("last_updated").alias("last_updated"))


def inventory_stream(spark: SparkSession, source_dir: str, schema: T.StructType, store: str,
                     max_files: int = 1) -> DataFrame:
    """Run the stream to the end and return the merged daily inventory."""

    def process(batch: DataFrame, epoch: int) -> None:
        write_epoch(inv.daily_inventory(batch, with_update_time=True), store, "inventory_partials", epoch)

    drain(arrivals(spark, source_dir, schema, max_files), process, f"{store}/_checkpoint_inventory")
    return merged_inventory(spark, store)
