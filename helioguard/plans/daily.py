"""Daily runs that continue from their own store.

Each run loads the files that arrived since the last one, upserts the day's rules and
exclusions over the stored ones, and validates new samples together with those still
pending.  Nothing that an earlier run decided is computed again.

A run writes its tables to a folder of its own and becomes visible by one row in the
store's ``commits``, written last.  A run that fails half-way leaves nothing that readers
see, and repeating a committed run does nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioguard.functions.timeparse import yyyymmdd
from helioguard.operators import dedup, exclusions as exc, history as hist, inventory as inv, metrics as met, reports as rep
from helioguard.operators import rules as rl, validation as val
from helioguard.operators.joins import join_dimension
from helioguard.operators.report_files import write_report
from helioguard.plans import queries as q
from helioguard.plans.fleet import Fleet, Intake, saved
from helioguard.session import work_folder
from helioguard.sources import landing
from helioguard.sources.tables import Tables

PENDING = "pending"
HISTORY = ["plant_id", "run_number", "status", "files_count", "last_active", "error_count", "alarm_count", "cadence",
           "exclusions_min", "observation"]
COMMIT = "batch_id long, folder string"


class RunStore:
    """Tables that successive runs wrote under one shared folder.

    ``samples`` holds every validated sample with its status and failures, and once per run
    those still pending; ``duplicates``, ``ledger`` and ``snapshots`` what each run added;
    ``rejected_files`` and ``rejected_rules`` hold what each run refused;
    ``rules``, ``exclusions`` and ``latest`` (each plant's latest sample times) the state after it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits: list[tuple[int, str]] | None = None

    def commits(self) -> list[tuple[int, str]]:
        """Committed runs in order, with their folders: one per day of operation."""
        if self._commits is None:
            self._commits = self._read_log("commits")
        return self._commits

    def _read_log(self, log: str) -> list[tuple[int, str]]:
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.path}/{log}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r.batch_id, r.folder) for r in rows)

    def read(self, table: str, last: bool = False) -> DataFrame:
        """A table over all committed runs, or as the last one left it."""
        folders = [folder for _, folder in self.commits()]
        return self.spark.read.parquet(*(f"{self.path}/{folder}/{table}" for folder in folders[-1 if last else 0:]))

    def commit(self, batch_id: int, folder: str, log: str = "commits") -> None:
        row = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(folder).alias("folder"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/{log}")
        self._commits = None

    def validated(self, last: bool = False) -> DataFrame:
        """Samples, of all runs or the last, that passed or had all failures waived, without those that a purge deleted."""
        rows = self.read("samples", last).where(F.col("status").isin("success", "waived")).drop("failures", "ghi_count")
        log = self.purge_log()
        return rows if log is None else exc.purge_validated(rows, log)

    def purge_log(self) -> DataFrame | None:
        """One row for each sample and marked period that purges deleted; None before the first."""
        folders = [folder for _, folder in self._read_log("purges")]
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders)) if folders else None

    def purge(self, as_of: str) -> DataFrame:
        """Delete validated samples in marked periods of the stored exclusions, unless an acceptance covers them.

        The deleted samples are logged, and the log keeps them out of ``validated`` from then on.  Their
        times stay known, so a later delivery doesn't bring them back.  The log becomes
        visible by one committed row, and what one purge deleted the next no longer finds.
        Returns the rows logged now.
        """
        actions = exc.purge_actions(self.validated(), self.read("exclusions", last=True))
        folder = f"purge-{uuid.uuid4().hex}"
        exc.purge_log(actions, as_of).write.parquet(f"{self.path}/{folder}")
        logged = self.spark.read.parquet(f"{self.path}/{folder}")
        if not logged.isEmpty():
            self.commit(q.batch_of(as_of), folder, "purges")
        return logged

    def write_reports(self) -> list[str]:
        """Write the last run's report files for every plant that isn't inactive; returns their paths.

        They lie in the run's folder, as ``reports/<plant_id>/reporte_<report>_<day>.csv``: samples
        validated, violations, exclusions in force and days without data.  Empty reports have no file.
        """
        batch, folder = self.commits()[-1]
        as_of = f"{batch // 10000}-{batch // 100 % 100:02}-{batch % 100:02} 00:00:00"
        samples, validated = self.read("samples", last=True), self.validated(last=True)
        reports = {
            "validados": (rep.validated_report(validated, val.sensor_columns(validated)), "ts"),
            "errores": (rep.error_report(val.violation_log(samples, as_of), self.read("rules", last=True)), "ts"),
            "exclusiones": (exc.exclusions_report(self.read("exclusions", last=True)), "fecha_formulario"),
            "dias_faltantes": (inv.missing_days(inv.daily_inventory(self.read("samples")), as_of), "missing_date"),
        }
        working = self.read("snapshots", last=True).where(F.col("status") != hist.INACTIVE).select("plant_id")
        return [path for name, (rows, time) in reports.items() for path in write_report(
            rows.join(working, "plant_id", "left_semi"), time, f"{self.path}/{folder}/reports", f"reporte_{name}_{batch}")]

    def violations(self) -> DataFrame:
        """Every failure that no exclusion waives."""
        return val.exploded_failures(self.read("samples")).where(~F.col("waived")).drop("waived")


@dataclass
class Arrivals:
    """What one run finds: landed files, the day's rule entries and exclusion sheets.

    ``files`` is a table that holds the files, or the path of a folder with one folder for each plant.
    """

    files: DataFrame | str
    rule_entries: DataFrame
    exclusion_forms: DataFrame


def last_deliveries(first: DataFrame, later: DataFrame, as_of: str) -> DataFrame:
    """Files as they lie in the landing folders at ``as_of``: of each path the last delivery.

    Only names and times are compared; contents are then fetched for the winners.
    """
    return last_of_paths(deliveries(first, later), as_of)


def deliveries(first: DataFrame, later: DataFrame) -> DataFrame:
    """All deliveries in one table; those that lay there at first have the number -1."""
    return first.withColumn("delivery_id", F.lit(-1).cast("long")).unionByName(later.select(*first.columns, "delivery_id"))


def last_of_paths(files: DataFrame, as_of: str) -> DataFrame:
    """Of the deliveries until ``as_of`` the last one of each path, without its number.

    The list of winners is sent to every task, so that contents stay where they lie.
    """
    at_first = F.col("delivery_id") < 0
    files = files.where(at_first | (F.col("modification_time") <= F.lit(as_of).cast("timestamp_ntz")))
    winners = saved(files.groupBy("path").agg(
        F.max_by("delivery_id", F.struct(~at_first, "modification_time", "delivery_id")).alias("delivery_id")))
    return join_dimension(files, winners, ["path", "delivery_id"], "left_semi", rows=winners.count()).drop("delivery_id")


def upsert_rules(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rules with the day's uploads over them; stored keys keep their ids, new ones follow."""
    key = ["plant_id", "column_pattern", "rule_type"]
    ids = current.select(*key, F.col("rule_id").alias("_old"))
    top = current.groupBy("plant_id").agg(F.max("rule_id").alias("_top"))
    rank = F.row_number().over(Window.partitionBy("plant_id", F.col("_old").isNull()).orderBy("rule_id"))
    written = incoming.join(ids, key, "left").join(top, "plant_id", "left").withColumn(
        "rule_id", F.coalesce("_old", F.coalesce("_top", F.lit(0)) + rank).cast("int"))
    return current.join(incoming, key, "left_anti").select(*rl.RULE_COLUMNS).unionByName(
        written.select(*rl.RULE_COLUMNS))


def snapshot(plants: DataFrame, history: DataFrame, figures: DataFrame, as_of: str) -> DataFrame:
    """The run's history row per plant, with its own figures.

    A plant that loaded files is active and has fresh metrics.  An idle one repeats those of
    the preceding run while one of the last two was active, and has none after that.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    back = F.row_number().over(Window.partitionBy("plant_id").orderBy(F.col("run_number").desc()))
    recent = (history.withColumn("back", back).where(F.col("back") <= hist.PRESERVED_RUNS).groupBy("plant_id")
              .agg(F.bool_or(F.col("status") == hist.ACTIVE).alias("recently"),
                   F.min_by(F.struct(*HISTORY), "back").alias("last")))
    runs = history.groupBy("plant_id").agg(F.count("*").alias("runs"))
    rows = plants.select("plant_id").join(figures, "plant_id", "left").join(recent, "plant_id", "left").join(
        runs, "plant_id", "left").fillna(0)
    active = F.col("files_loaded") >= 1
    status = F.when(active, hist.ACTIVE).when(F.col("recently"), hist.PRESERVED).otherwise(hist.INACTIVE)

    def metric(name: str, fresh: str, none: object, kind: str):
        return (F.when(active, F.col(fresh)).when(F.col("recently"), F.col(f"last.{name}")).otherwise(F.lit(none))
                .cast(kind).alias(name))

    return rows.select(
        *figures.columns, yyyymmdd(t).cast("long").alias("batch_id"), (F.col("runs") + 1).cast("long").alias("run_number"),
        status.alias("status"), F.col("files_loaded").cast("int").alias("files_count"),
        F.when(active, t).otherwise(F.col("last.last_active")).alias("last_active"),
        metric("error_count", "error_violations", 0, "long"), metric("alarm_count", "alarm_violations", 0, "long"),
        F.when(active, met.cadence_label(F.col("gap"))).when(F.col("recently"), F.col("last.cadence"))
        .otherwise("N/A").alias("cadence"),
        metric("exclusions_min", "excluded", 0, "double"),
        F.concat(F.lit("Ejecución "), F.date_format(t, "EEEE")).alias("observation"))


def run_day(fleet: Fleet, store: RunStore, arrivals: Arrivals, as_of: str, min_rows: int = 0) -> None:
    """Run one day for all plants on top of what the store holds.

    An empty store starts from the fleet's recorded readings (all pending), ledger and runs.
    A day that the store has already committed is left as it is.
    """
    batch = q.batch_of(as_of)
    done = store.commits()
    if any(b == batch for b, _ in done):
        return
    spark, first = store.spark, not done
    folder = f"run-{batch}-{uuid.uuid4().hex}"

    def write(table: DataFrame, name: str) -> DataFrame:
        path = f"{store.path}/{folder}/{name}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    rules, exclusions = rl.rule_sync(arrivals.rule_entries), exc.exclusion_sync(
        exc.parse_exclusion_forms(arrivals.exclusion_forms))
    if first:
        ledger, known_ids = fleet.tables.file_ledger.select("plant_id", "file_name"), fleet.readings.select("raw_id")
        history = write(q.history_replay(fleet, fleet.tables.runs), "history")
    else:
        ledger = store.read("ledger")
        known_ids = store.read("snapshots").select(F.col("top_id").alias("raw_id"))
        rules = upsert_rules(store.read("rules", last=True), rules)
        exclusions = exc.upsert_exclusions(store.read("exclusions", last=True), exclusions)
        history = spark.read.parquet(f"{store.path}/{done[0][1]}/history").unionByName(
            store.read("snapshots").select(*HISTORY))
    rules, exclusions = write(rules, "rules"), write(exclusions, "exclusions")

    intake = Intake(fleet, min_rows, arrivals.files, ledger)
    verdicts = saved(intake.verdicts)
    write(verdicts.where(F.col("kind").isNotNull()).select("plant_id", "base_name", "kind"), "rejected_files")
    write(rl.rejected_rule_entries(arrivals.rule_entries), "rejected_rules")
    columns = fleet.readings.columns
    loaded = saved(landing.raw_load(intake.parsed, verdicts, intake.layouts, known_ids, fleet.sensors, as_of)
                   .select(*columns))
    arrived = fleet.readings.unionByName(loaded) if first else loaded
    kept = dedup.first_arrivals(arrived)
    if not first:
        kept = dedup.unseen(kept, store.read("samples"))
    archived = write(dedup.duplicate_archive(arrived, kept, as_of), "duplicates")

    waiting = kept if first else kept.unionByName(
        store.read("samples", last=True).where(F.col("status") == PENDING).select(*columns))
    profiles = saved(val.plant_profiles(rules, rl.rule_bindings(rules, fleet.catalog), fleet.ghi,
                                        exc.merged_waiver_intervals(exclusions), fleet.sensors))
    status = F.when(F.col("failures").isNull(), PENDING).otherwise(val.status_expr())
    samples = write(val.evaluate_samples(waiting, profiles, "left").withColumn("status", status), "samples")

    # Pending samples of earlier runs are among the latest times already.
    times = samples.select("plant_id", "ts")
    if not first:
        times = times.unionByName(store.read("latest", last=True)).distinct()
    latest = write(met.latest_times(times, met.CADENCE_SAMPLE), "latest")

    unwaived = F.size(F.filter("failures", lambda f: ~f["waived"]))
    by_plant = [
        verdicts.where(F.col("kind").isNull()).groupBy("plant_id").agg(F.count("*").cast("int").alias("files_loaded")),
        loaded.groupBy("plant_id").agg(F.count("*").alias("rows_loaded")),
        archived.groupBy("plant_id").agg(F.count("*").alias("duplicates")),
        samples.groupBy("plant_id").agg(
            *(F.count_if(F.col("status") == s).alias(f"rows_{s}") for s in ("success", "waived", "error", PENDING)),
            *(F.sum(F.when((F.col("severity") == s) & F.col("failures").isNotNull(), unwaived).otherwise(0))
              .alias(f"{s}_violations") for s in ("error", "alarm"))),
        exc.excluded_sample_times(loaded, exclusions).groupBy("plant_id").agg(F.count("*").alias("excluded")),
    ]
    figures = reduce(lambda a, b: a.join(b, "plant_id", "left"), by_plant, fleet.plants.select("plant_id")).fillna(0)
    figures = figures.join(met.commonest_gap(latest, ["plant_id"]).withColumnRenamed("gap_seconds", "gap"), "plant_id", "left")
    top = known_ids.unionByName(loaded.select("raw_id")).select(F.coalesce(F.max("raw_id"), F.lit(0))).scalar()
    write(snapshot(fleet.plants, history, figures, as_of).withColumn("top_id", top), "snapshots")
    new_names = verdicts.where(F.col("kind").isNull()).select("plant_id", F.col("base_name").alias("file_name"))
    write(ledger.unionByName(new_names) if first else new_names, "ledger")
    store.commit(batch, folder)


#: Days for which deliveries, rule uploads and exclusion sheets are on record.
RECORDED_DAYS = tuple(f"2024-04-{d:02} 06:00:00" for d in range(1, 7))


def recorded_configuration(tables: Tables, as_of: str) -> tuple[DataFrame, DataFrame]:
    """The rule entries and exclusion sheets that came in for the run at ``as_of``."""
    if as_of == RECORDED_DAYS[0]:
        return tables.rule_entries, tables.exclusion_forms
    return (tables.read("later_rules").where(F.col("upload_date") == as_of[:10]).drop("upload_date"),
            tables.read("later_forms").where(F.col("export_date") == as_of[:10]).drop("export_date"))


def run_recorded_days(spark: SparkSession, tables_dir: str, path: str, days: tuple[str, ...] = RECORDED_DAYS) -> RunStore:
    """Run every day for which deliveries, rule uploads and exclusion sheets are on record."""
    store, fleet = RunStore(spark, path), Fleet(spark, tables_dir, days[0])
    tables = fleet.tables
    for as_of in days:
        files = last_deliveries(tables.landing_files, tables.read("later_files"), as_of)
        run_day(fleet, store, Arrivals(files, *recorded_configuration(tables, as_of)), as_of)
    return store


def _fresh_store(spark: SparkSession) -> str:
    return f"{work_folder(spark)}/daily-runs-{uuid.uuid4().hex}"


def successive_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each recorded day's run loaded, archived and validated, per plant."""
    return run_recorded_days(spark, tables_dir, _fresh_store(spark)).read("snapshots").select(
        "plant_id", "batch_id", "files_loaded", "rows_loaded", "duplicates", "rows_success", "rows_waived", "rows_error",
        "rows_pending", "error_violations", "alarm_violations")


def run_history_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run history that the recorded days' runs append: status and carried metrics per plant."""
    return run_recorded_days(spark, tables_dir, _fresh_store(spark)).read("snapshots").select(
        "plant_id", "batch_id", *HISTORY[1:])
