"""Deduplication of arriving samples against everything seen before.

Samples arrive in ``raw_id`` order with no lateness limit, so a sample may
repeat a timestamp weeks old.  The keys already kept are a table
partitioned by measurement day; each batch anti-joins only the days it
touches, keeps its own first arrivals and archives the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.operators import dedup
from helioguard.streaming.store import arrivals, drain, read_table, write_epoch

KEYS = T.StructType([
    T.StructField("plant_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
])


def mark_batch(spark: SparkSession, batch: DataFrame, store: str, epoch: int) -> DataFrame:
    """A batch with the column ``kept``, given the keys kept by earlier batches: only keys and ids are shuffled."""
    seen = read_table(spark, store, "kept_keys", KEYS, before_epoch=epoch)
    firsts = batch.groupBy(*dedup.KEY).agg(F.min("raw_id").alias("raw_id"))
    new = firsts.join(dedup.times_on_days_of(batch, seen), dedup.KEY, "left_anti")
    return dedup.mark_ids(batch, dedup.packed_ids(new), "kept")


def record_keys(kept: DataFrame, store: str, epoch: int) -> None:
    write_epoch(kept.select("plant_id", "ts", F.to_date("ts").alias("day")), store, "kept_keys", epoch)


def deduplicate_stream(spark: SparkSession, source_dir: str, schema: T.StructType, store: str,
                       as_of: str, max_files: int = 1) -> DataFrame:
    """Run the stream to the end and return (raw_id, plant_id, ts, kept) for every sample."""

    def process(batch: DataFrame, epoch: int) -> None:
        marked = mark_batch(spark, batch, store, epoch)
        archived = marked.where("NOT kept").drop("kept")
        write_epoch(archived.withColumn("detected_at", F.lit(as_of).cast("timestamp_ntz")), store, "duplicates", epoch)
        write_epoch(marked.select("raw_id", "plant_id", "ts", "kept"), store, "dedup_result", epoch)
        record_keys(marked.where("kept"), store, epoch)

    drain(arrivals(spark, source_dir, schema, max_files), process, f"{store}/_checkpoint_dedup")
    result = T.StructType([T.StructField("raw_id", T.LongType()), T.StructField("plant_id", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType()), T.StructField("kept", T.BooleanType())])
    return read_table(spark, store, "dedup_result", result)

