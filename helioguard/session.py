"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Largest dimension that is broadcast, judged from plan statistics and, under
# adaptive execution, from the measured size (Spark's own default).
BROADCAST_LIMIT = "10MB"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "helioguard",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with UTC wall-clock time, adaptive execution and no web UI.

    Timestamps in the store are zone-free; UTC keeps any conversion an
    identity.  Adaptive execution coalesces small shuffle partitions and
    splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMIT)
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", BROADCAST_LIMIT)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream progress write there.  When the
    setting is absent on a local master (tests, laptops) a fresh temporary
    folder is configured; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="helioguard-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared work folder for this job.

    Layouts, rules and exclusions are a few rows per plant, but their plans
    hold several shuffles that every branch of a job would repeat.  Spark's
    cache is no place for them: it finds tables by path and would serve old
    rows to later jobs after a file was replaced.  A checkpoint would compute
    the table twice, once to count it and once to write it.
    """
    path = f"{work_folder(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
