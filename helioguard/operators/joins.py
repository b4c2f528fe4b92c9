"""Join strategies for small dimensions and time intervals.

A dimension whose row count is known (plant profiles, counted together
with their other statistics) is broadcast only when that count is at most
``max_rows``.  Other dimensions (per-file formats and offsets, layouts)
are joined without a hint: adaptive execution measures their real size at
run time, broadcasts them only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``
and otherwise runs a sort-merge join that splits skewed partitions.  A join
can also be salted explicitly, spreading a key that holds a third of all
facts over ``salt_buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000
# Copies of each dimension row when the fact side is salted.
SALT_BUCKETS = 64


def join_dimension(fact: DataFrame, dim: DataFrame, keys: list[str], how: str = "inner",
                   rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS,
                   salt_buckets: int | None = None, salt_source: str | None = None) -> DataFrame:
    """Equi-join a large fact table to a small dimension on ``keys``.

    With a known ``rows`` count at most ``max_rows`` the dimension is
    broadcast.  Otherwise, with ``salt_buckets``, each dimension row is
    replicated that many times and every fact row picks one copy by hashing
    ``salt_source`` (or all its columns); without it the strategy is left
    to adaptive execution.
    """
    if rows is not None and rows <= max_rows:
        return fact.join(F.broadcast(dim), keys, how)
    if not salt_buckets:
        return fact.join(dim, keys, how)
    source = [F.col(salt_source)] if salt_source else [F.col(c) for c in fact.columns]
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*source), F.lit(salt_buckets)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim, keys + ["_salt"], how).drop("_salt")


def day_buckets(intervals: DataFrame, start: str, end: str, name: str = "_day") -> DataFrame:
    """One row per interval and calendar day it touches (empty when end < start)."""
    return intervals.where(F.col(end) >= F.col(start)).withColumn(
        name, F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end))))
    )


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], ts: str,
                  start: str, end: str, how: str = "inner") -> DataFrame:
    """Join points to the intervals of the same key that contain them.

    Both ends are inclusive.  Intervals are split by calendar day so each
    point probes only the intervals touching its own day, and the equality
    on (keys, day) lets Spark use a hash join instead of a nested loop.
    A point matches an interval at most once, whatever its length.
    """
    bucketed = day_buckets(intervals, start, end)
    probe = points.withColumn("_day", F.to_date(F.col(ts)))
    cond: Column = F.col(f"_p.{ts}").between(F.col(f"_i.{start}"), F.col(f"_i.{end}"))
    for k in keys + ["_day"]:
        cond = cond & (F.col(f"_p.{k}") == F.col(f"_i.{k}"))
    joined = probe.alias("_p").join(bucketed.alias("_i"), cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.drop("_day")
    keep = [F.col(f"_p.{c}") for c in points.columns]
    extra = [F.col(f"_i.{c}") for c in intervals.columns if c not in keys and c not in points.columns]
    return joined.select(*keep, *extra)
