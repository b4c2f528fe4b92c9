"""The fleet's derived tables, built lazily from one folder of plant tables.

Every property is a DataFrame plan; nothing is computed until an action
runs.  Properties are shared so a job that needs, say, both the violation
log and the validated rows evaluates the rules once per plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioguard import DEFAULT_AS_OF
from helioguard.operators import catalog as cat
from helioguard.operators import inventory as inv
from helioguard.operators import dedup, exclusions as exc, rules as rl, validation as val
from helioguard.session import saved
from helioguard.sources import folders, landing
from helioguard.sources.tables import Tables


class Fleet:
    """Derived tables of all plants at one point in time (``as_of``)."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                 readings: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.as_of = as_of
        self._readings = readings

    # -- inputs ---------------------------------------------------------
    @property
    def readings(self) -> DataFrame:
        return self._readings if self._readings is not None else self.tables.readings

    @property
    def plants(self) -> DataFrame:
        return self.tables.plants

    @cached_property
    def sensors(self) -> list[str]:
        return val.sensor_columns(self.readings)

    # -- layout and rules ----------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return saved(cat.sensor_catalog(self.tables.plant_sensors))

    @cached_property
    def ghi(self) -> DataFrame:
        return saved(cat.ghi_sensors(self.plants, self.catalog))

    @cached_property
    def rules(self) -> DataFrame:
        return saved(rl.rule_sync(self.tables.rule_entries))

    @cached_property
    def bindings(self) -> DataFrame:
        return saved(rl.rule_bindings(self.rules, self.catalog))

    # -- exclusions ------------------------------------------------------
    @cached_property
    def parsed_forms(self) -> DataFrame:
        return exc.parse_exclusion_forms(self.tables.exclusion_forms)

    @cached_property
    def exclusions(self) -> DataFrame:
        return saved(exc.exclusion_sync(self.parsed_forms))

    @cached_property
    def waivers(self) -> DataFrame:
        return saved(exc.merged_waiver_intervals(self.exclusions))

    # -- deduplication and validation -----------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        return dedup.first_arrivals(self.readings)

    @cached_property
    def profiles(self) -> DataFrame:
        return saved(val.plant_profiles(self.rules, self.bindings, self.ghi, self.waivers, self.sensors))

    @cached_property
    def evaluated(self) -> DataFrame:
        return val.evaluate_samples(self.kept, self.profiles)

    @cached_property
    def validation(self) -> DataFrame:
        return val.rule_validation(self.evaluated)

    @cached_property
    def violations(self) -> DataFrame:
        """Violation log, with the batch of the sample it came from."""
        return val.violation_log(self.evaluated, self.as_of)

    @cached_property
    def validated(self) -> DataFrame:
        return val.validated_rows(self.evaluated, self.as_of)

    @cached_property
    def inventory(self) -> DataFrame:
        return inv.daily_inventory(self.readings, with_update_time=True)

    @cached_property
    def pending(self) -> DataFrame:
        return self.evaluated.select("raw_id", "plant_id", "ts")

    def on_as_of_day(self, df: DataFrame, column: str) -> DataFrame:
        return df.where(F.to_date(F.col(column)) == F.to_date(F.lit(self.as_of).cast("timestamp_ntz")))


class Intake:
    """Derived tables of one load of landed files into a fleet's store.

    ``landing`` is a table that holds the files, or the path of the folder in which they lie.
    """

    def __init__(self, fleet: Fleet, min_rows: int = 0, landing: DataFrame | str | None = None,
                 ledger: DataFrame | None = None):
        self.fleet = fleet
        self.min_rows = min_rows
        self.folder = landing if isinstance(landing, str) else None
        self._landing = folders.landed_files(fleet.spark, landing) if self.folder else landing
        self._ledger = ledger

    @property
    def landing(self) -> DataFrame:
        return self._landing if self._landing is not None else self.fleet.tables.landing_files

    @property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.fleet.tables.file_ledger

    @cached_property
    def new(self) -> DataFrame:
        return landing.new_files(self.landing.select("path", "plant_id"), self.ledger)

    @cached_property
    def dialects(self) -> DataFrame:
        widths = landing.layout_widths(self.fleet.tables.plant_sensors)
        if self.folder:
            files = self.landing.join(self.new.where("is_new").select("path", "base_name"), "path")
            return saved(folders.line_dialects(self.lines, files, widths))
        return landing.csv_dialects(self.landing, self.new, widths)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of the folder's new files; files that were loaded before are not opened."""
        paths = [row.path for row in self.new.where("is_new").select("path").collect()]
        return saved(folders.read_lines(self.fleet.spark, self.folder, paths))

    @cached_property
    def text_rows(self) -> DataFrame:
        if self.folder:
            return folders.line_rows(self.lines, self.dialects)
        return landing.text_rows(self.dialects)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed lines of this load's files, kept once: the format choice, the
        verdicts and the appended rows all read them."""
        return saved(landing.parsed_rows(self.text_rows))

    @cached_property
    def verdicts(self) -> DataFrame:
        return landing.file_verdicts(self.dialects, self.parsed, self.min_rows)

    @cached_property
    def layouts(self) -> DataFrame:
        return cat.plant_setup(self.fleet.catalog, self.fleet.ghi)

    @cached_property
    def loaded(self) -> DataFrame:
        f = self.fleet
        return landing.raw_load(self.parsed, self.verdicts, self.layouts, f.readings, f.sensors, f.as_of)

    @cached_property
    def ledger_after(self) -> DataFrame:
        return landing.ledger_commit(self.ledger, self.verdicts)

    @cached_property
    def intake(self) -> DataFrame:
        return landing.file_intake(self.new, self.verdicts, self.loaded)

    @cached_property
    def inventory_after(self) -> DataFrame:
        stored = inv.daily_inventory(self.fleet.readings, with_update_time=True)
        delta = inv.daily_inventory(self.loaded)
        return inv.merge_inventory(stored, delta, self.fleet.as_of)
