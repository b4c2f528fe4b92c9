"""File intake as a stream over the landing folders.

Landed files arrive as rows (path, plant, time, length, content).  Each
micro-batch judges its files against the ledger as it stands (the stored
ledger plus names committed by earlier batches), appends the accepted
rows with fresh ids, records their daily counts, and commits the ledger
entries last, so a batch that fails before its commit is redone whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.operators import inventory as inv
from helioguard.plans.fleet import Fleet, Intake
from helioguard.streaming.inventory import PARTIAL
from helioguard.streaming.store import arrivals, drain, read_table, write_epoch

LEDGER = T.StructType([T.StructField("plant_id", T.StringType()), T.StructField("file_name", T.StringType())])
INTAKE = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("plant_id", T.StringType()),
    T.StructField("is_new", T.BooleanType()), T.StructField("verdict", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])
VERDICTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("plant_id", T.StringType()),
    T.StructField("base_name", T.StringType()), T.StructField("kind", T.StringType()),
])


def raw_schema(fleet: Fleet) -> T.StructType:
    return Intake(fleet).loaded.schema


def intake_stream(spark: SparkSession, fleet: Fleet, source_dir: str, store: str, min_rows: int = 0,
                  max_files: int = 1) -> DataFrame:
    """Run the stream to the end and return one row per landed file.

    Side tables in ``store``: raw_rows, verdicts, inventory_partials and
    ledger_entries (written last in each batch).
    """
    landing_schema = fleet.tables.landing_files.schema
    rows_schema = raw_schema(fleet)
    base_ledger = fleet.tables.file_ledger

    def process(batch: DataFrame, epoch: int) -> None:
        earlier_rows = read_table(spark, store, "raw_rows", rows_schema, before_epoch=epoch)
        ids = fleet.readings.select("raw_id").unionByName(earlier_rows.select("raw_id"))
        ledger = base_ledger.select("plant_id", "file_name").unionByName(
            read_table(spark, store, "ledger_entries", LEDGER, before_epoch=epoch))
        step = Fleet(spark, fleet.tables.root, fleet.as_of,
                     readings=ids.select("raw_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                     for f in fleet.readings.schema.fields if f.name != "raw_id"]))
        intake = Intake(step, min_rows, landing=batch.persist(), ledger=ledger)
        loaded = intake.loaded.persist()
        verdicts = intake.verdicts.persist()
        write_epoch(loaded, store, "raw_rows", epoch)
        write_epoch(verdicts.select("path", "plant_id", "base_name", "kind"), store, "verdicts", epoch)
        write_epoch(intake.intake, store, "intake", epoch)
        write_epoch(inv.daily_inventory(loaded, with_update_time=True), store, "inventory_partials", epoch)
        accepted = verdicts.where(F.col("kind").isNull()).select("plant_id", F.col("base_name").alias("file_name"))
        write_epoch(accepted, store, "ledger_entries", epoch)
        for df in (loaded, verdicts):
            df.unpersist()

    drain(arrivals(spark, source_dir, landing_schema, max_files), process, f"{store}/_checkpoint_intake")
    return read_table(spark, store, "intake", INTAKE)


def stored_rows(spark: SparkSession, fleet: Fleet, store: str) -> DataFrame:
    return read_table(spark, store, "raw_rows", raw_schema(fleet))


def stored_verdicts(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "verdicts", VERDICTS)


def stored_ledger(spark: SparkSession, fleet: Fleet, store: str) -> DataFrame:
    from helioguard.functions.text import trim_space

    base = fleet.tables.file_ledger.select("plant_id", trim_space(F.col("file_name")).alias("file_name"))
    return base.unionByName(read_table(spark, store, "ledger_entries", LEDGER)).distinct()


def stored_inventory(spark: SparkSession, fleet: Fleet, store: str) -> DataFrame:
    partials = read_table(spark, store, "inventory_partials", PARTIAL)
    return inv.merge_inventory(fleet.inventory, partials.drop("last_updated"), fleet.as_of)
