"""Jobs see replaced configuration files, and test each sample's rules once."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from helioguard.operators import dedup
from helioguard.plans import queries as q


@pytest.fixture
def tables(sf0001, tmp_path):
    """A copy of the plant tables that a test may change."""
    for name in ("plants", "plant_sensors", "readings", "rule_entries", "exclusion_forms"):
        source = os.path.join(sf0001, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copyfile)(source, tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("table, query", [
    ("rule_entries", q.rule_sync), ("exclusion_forms", q.exclusion_sync), ("plant_sensors", q.sensor_catalog)])
def test_replaced_file_is_read_in_the_same_session(spark, tables, table, query):
    before = query(spark, tables)
    plants = [r.plant_id for r in before.select("plant_id").distinct().orderBy("plant_id").collect()]
    assert len(plants) > 1
    path = f"{tables}/{table}.parquet"
    rows = spark.read.parquet(path).where(F.col("plant_id") == plants[0]).toPandas()
    rows.to_parquet(path, coerce_timestamps="us")
    assert [r.plant_id for r in query(spark, tables).select("plant_id").distinct().collect()] == plants[:1]


@pytest.mark.parametrize("query", [q.violation_log, q.validated_rows])
def test_rules_are_evaluated_once_for_each_sample(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(_rules_0") == 1


def test_unbalanced_duplicates_fail(spark):
    raw = spark.createDataFrame([(1, "p"), (2, "p")], "raw_id long, plant_id string")
    with pytest.raises(RuntimeError, match="out of balance"):
        dedup.check_balance(raw, raw, raw)
