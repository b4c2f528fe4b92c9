"""Access to the plant tables stored as Parquet under one folder.

Small configuration tables may hold exact copies of a row; they are
reduced to one row per declared key so that joins never multiply.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Tables whose rows may repeat, with the key that identifies a copy.
COPY_KEYS = {
    "plant_sensors": ["plant_id", "position"],
    "rule_entries": ["plant_id", "version", "entry_no"],
    "exclusion_forms": ["plant_id", "row_no"],
    "runs": ["plant_id", "run_number"],
    "plants": ["plant_id"],
}


class Tables:
    """Lazy DataFrames over ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(keys) if keys else df

    @cached_property
    def plants(self) -> DataFrame:
        return self.read("plants")

    @cached_property
    def plant_sensors(self) -> DataFrame:
        return self.read("plant_sensors")

    @cached_property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    @cached_property
    def file_ledger(self) -> DataFrame:
        return self.read("file_ledger")

    @cached_property
    def rule_entries(self) -> DataFrame:
        return self.read("rule_entries")

    @cached_property
    def exclusion_forms(self) -> DataFrame:
        return self.read("exclusion_forms")

    @cached_property
    def plant_params(self) -> DataFrame:
        return self.read("plant_params")

    @cached_property
    def runs(self) -> DataFrame:
        return self.read("runs")
