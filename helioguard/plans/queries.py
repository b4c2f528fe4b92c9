"""The fleet's queries.  Each takes a Spark session and the folder holding
the plant tables (plus optional parameters) and returns a DataFrame plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard import DEFAULT_AS_OF
from helioguard.functions.timeparse import yyyymmdd
from helioguard.operators import catalog as cat
from helioguard.operators import dedup, exclusions as exc, inventory as inv
from helioguard.operators import metrics as met, quality as qual, rules as rl, validation as val
from helioguard.plans.fleet import Fleet, Intake, saved
from helioguard.sources import landing

DEFAULT_BATCH = 20240331


# -- layout, registry and rules ------------------------------------------
def plant_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.plant_registry(Fleet(spark, tables_dir).plants)


def sensor_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog


def ghi_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).ghi


def plant_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return cat.plant_setup(f.catalog, f.ghi)


def rule_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).rules


def rule_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).bindings


def unbound_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return rl.unbound_rules(f.rules, f.bindings, f.catalog)


# -- deduplication -------------------------------------------------------
def first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).kept


def duplicate_cleanup(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    archived = dedup.duplicate_archive(f.readings, f.kept, as_of)
    dedup.check_balance(f.readings, f.kept, archived)
    return archived


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return dedup.conflicting_duplicates(f.readings, f.kept, f.sensors)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.late_arrivals(Fleet(spark, tables_dir).readings)


# -- validation ------------------------------------------------------------
def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).pending


def rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.rule_failures(Fleet(spark, tables_dir).evaluated)


def solar_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).evaluated.select("raw_id", "plant_id", "ts", "ghi_count", "severity")


def waived_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.waived_failures(Fleet(spark, tables_dir).evaluated)


def violation_log(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Fleet(spark, tables_dir, as_of).violations


def rule_validation(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Fleet(spark, tables_dir, as_of).validation


def validated_rows(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Fleet(spark, tables_dir, as_of).validated


def raw_status_update(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return val.raw_status_update(Fleet(spark, tables_dir, as_of).validation, as_of)


def sensor_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Fleet(spark, tables_dir)
    failures = val.exploded_failures(f.evaluated)
    return qual.sensor_failure_rates(f.bindings, f.pending, failures)


def sensor_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return qual.sensor_quantiles_approx(f.kept, f.catalog, f.sensors)


# -- exclusions --------------------------------------------------------------
def parsed_exclusion_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).parsed_forms


def exclusion_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).exclusions


def waiver_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exc.waiver_intervals(Fleet(spark, tables_dir).exclusions)


def merged_waiver_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).waivers


def purge_actions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return exc.purge_actions(f.validated, f.exclusions)


def exclusion_purge(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return exc.purge_log(exc.purge_actions(f.validated, f.exclusions), as_of)


def effective_peak_power(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return exc.effective_peak_power(f.tables.plant_params, f.exclusions, as_of)


def excluded_samples_run(spark: SparkSession, tables_dir: str, batch_id: int = DEFAULT_BATCH) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return exc.excluded_samples_run(f.plants, f.readings, f.exclusions, batch_id)


def excluded_samples_week(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return exc.excluded_samples_week(f.plants, f.readings, f.exclusions, as_of)


def excluded_duration(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return exc.excluded_duration(excluded_samples_week(spark, tables_dir, as_of))


def excluded_samples_approx(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return exc.excluded_samples_approx(f.plants, f.readings, f.exclusions, as_of)


def exclusions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exc.exclusions_report(Fleet(spark, tables_dir).exclusions)


# -- inventory and metrics -----------------------------------------------------
def daily_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.daily_inventory(Fleet(spark, tables_dir).readings)


def inventory_merge(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Intake(Fleet(spark, tables_dir, as_of)).inventory_after


def missing_days(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return inv.missing_days(Fleet(spark, tables_dir, as_of).inventory, as_of)


def annual_coverage(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return met.annual_coverage(f.plants, f.inventory, as_of)


def complete_day_coverage(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return met.complete_day_coverage(f.plants, f.inventory, as_of)


def sampling_cadence(spark: SparkSession, tables_dir: str, n: int = met.CADENCE_SAMPLE) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return met.sampling_cadence(f.plants, f.kept, n)


def violation_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return met.violation_counts(f.plants, f.on_as_of_day(f.violations, "created_at"))


def affected_row_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return met.affected_row_counts(f.plants, f.on_as_of_day(f.violations, "created_at"))


def affected_samples_approx(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    return met.affected_samples_approx(f.plants, f.on_as_of_day(f.violations, "created_at"))


def load_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    f = Fleet(spark, tables_dir, as_of)
    intake = Intake(f)
    return met.load_counts(f.plants, f.on_as_of_day(f.validated, "created_at"),
                           f.on_as_of_day(intake.inventory_after, "last_updated"))


def plant_day_quality_of(f: Fleet) -> DataFrame:
    return qual.plant_day_quality(f.inventory, f.kept, f.validation, f.violations)


def plant_day_quality(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return plant_day_quality_of(Fleet(spark, tables_dir, as_of))


def fleet_daily_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return qual.fleet_daily_summary(plant_day_quality(spark, tables_dir, as_of))


# -- landing files -----------------------------------------------------------------
def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Intake(Fleet(spark, tables_dir)).new


def csv_dialects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Intake(Fleet(spark, tables_dir)).dialects.select(
        "path", "plant_id", "encoding", "separator", "width", "header_fields")


def landing_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Intake(Fleet(spark, tables_dir)).text_rows.select("path", "plant_id", "line_no", "ts_text", "fields")


def landing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Intake(Fleet(spark, tables_dir)).parsed.select("path", "line_no", "format", "ts")


def locale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Fleet(spark, tables_dir)
    return landing.locale_numbers(Intake(f).parsed, f.catalog)


def empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.empty_rows(Intake(Fleet(spark, tables_dir)).parsed)


def file_verdicts(spark: SparkSession, tables_dir: str, min_rows: int = 0) -> DataFrame:
    return Intake(Fleet(spark, tables_dir), min_rows).verdicts.select(
        "path", "plant_id", "kind", "data_lines", "parsed_rows", "clean_rows")


def raw_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Intake(Fleet(spark, tables_dir, as_of)).loaded


def ledger_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Intake(Fleet(spark, tables_dir)).ledger_after


def file_intake(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, min_rows: int = 0) -> DataFrame:
    return Intake(Fleet(spark, tables_dir, as_of), min_rows).intake


def batch_of(as_of: str) -> int:
    """Load batch number (yyyymmdd) of a run at ``as_of``."""
    return int(as_of[:10].replace("-", ""))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


# -- the daily run -------------------------------------------------------------------
def _new_runs(f: Fleet, files_loaded: DataFrame) -> DataFrame:
    """One run per plant appended after its recorded runs, with the files it loaded."""
    runs = f.tables.runs
    last = runs.groupBy("plant_id").agg(F.max("run_number").alias("_last"))
    t = F.lit(f.as_of).cast("timestamp_ntz")
    return (f.plants.select("plant_id").join(last, "plant_id", "left").join(files_loaded, "plant_id", "left")
            .select("plant_id", (F.coalesce("_last", F.lit(0)) + 1).cast("long").alias("run_number"),
                    yyyymmdd(t).alias("batch_id"), t.alias("started_at"),
                    F.coalesce("files_loaded", F.lit(0)).cast("int").alias("files_count")))
