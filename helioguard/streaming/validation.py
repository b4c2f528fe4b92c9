"""Rule validation of samples as they arrive.

Each micro-batch is deduplicated against every key kept so far, and its
new first arrivals are graded, waived and given a status with the final
rule and exclusion tables.  Outputs are written per batch, so the union
of all batches equals one batch validation of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.operators import validation as val
from helioguard.plans.fleet import Fleet
from helioguard.session import saved
from helioguard.streaming.dedup import mark_batch, record_keys
from helioguard.streaming.store import arrivals, drain, read_table, write_epoch

RESULT = T.StructType([
    T.StructField("raw_id", T.LongType()), T.StructField("plant_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("failures", T.IntegerType()),
    T.StructField("waived_failures", T.IntegerType()), T.StructField("unwaived_failures", T.IntegerType()),
])


def validation_stream(spark: SparkSession, fleet: Fleet, source_dir: str, store: str,
                      max_files: int = 1) -> DataFrame:
    """Run the stream to the end and return the per-sample validation rows.

    Side tables in ``store``: validated, violations, raw_status, duplicates.
    """
    profiles = fleet.profiles.persist()
    schema = fleet.readings.schema
    as_of = fleet.as_of

    def process(batch: DataFrame, epoch: int) -> None:
        marked = mark_batch(spark, batch, store, epoch)
        kept, archived = marked.where("kept").drop("kept"), marked.where("NOT kept").drop("kept")
        evaluated = saved(val.evaluate_samples(kept, profiles))
        validation = val.rule_validation(evaluated)
        write_epoch(validation, store, "validation", epoch)
        write_epoch(val.validated_rows(evaluated, as_of), store, "validated", epoch)
        write_epoch(val.violation_log(evaluated, as_of), store, "violations", epoch)
        write_epoch(val.raw_status_update(validation, as_of), store, "raw_status", epoch)
        write_epoch(archived.withColumn("detected_at", F.lit(as_of).cast("timestamp_ntz")), store, "duplicates", epoch)
        record_keys(kept, store, epoch)

    drain(arrivals(spark, source_dir, schema, max_files), process, f"{store}/_checkpoint_validation")
    return read_table(spark, store, "validation", RESULT)
