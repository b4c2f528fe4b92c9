"""Deduplication of the raw store: the first arrival of each timestamp wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioguard.operators.joins import join_dimension
from helioguard.session import saved

KEY = ["plant_id", "ts"]

# Most groups of 64 ids in a set that is broadcast: some 100 MB, or 256 million ids without gaps.
BROADCAST_WORDS = 4_000_000
# Sets up to this size take some KB, and Spark broadcasts them without being told.
SMALL_WORDS = 1_000


def packed_ids(ids: DataFrame) -> DataFrame:
    """The set of all ``raw_id`` in ``ids``, computed once, with a bit for each.

    The store numbers samples in sequence, so the set is small enough to send to every task, and
    whole samples needn't be shuffled to find theirs.  A set of ids too large or too
    scattered for that is joined by shuffling the samples.
    """
    words = ids.where("raw_id IS NOT NULL").groupBy(F.shiftright("raw_id", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(raw_id & 63 AS INT)))").alias("bits"))
    pages = saved(words.groupBy(F.shiftright("word", 6).alias("_page")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words")))
    size = pages.select(F.coalesce(F.sum(F.size("_words")), F.lit(0))).first()[0]
    if size > BROADCAST_WORDS:
        return pages.hint("merge")
    return F.broadcast(pages) if size > SMALL_WORDS else pages


def mark_ids(rows: DataFrame, packed: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: whether the row's ``raw_id`` is in a packed set."""
    bits = F.try_element_at("_words", F.shiftright("raw_id", 6))
    found = F.call_function("getbit", bits, F.col("raw_id").bitwiseAND(F.lit(63)).cast("int")) == 1
    return (rows.join(packed, F.shiftright("raw_id", 12) == F.col("_page"), "left")
            .select(*rows.columns, F.coalesce(found, F.lit(False)).alias(name)))


def with_ids(rows: DataFrame, packed: DataFrame) -> DataFrame:
    """Rows whose ``raw_id`` is in a packed set."""
    return mark_ids(rows, packed, "_found").where("_found").drop("_found")


def without_ids(rows: DataFrame, packed: DataFrame) -> DataFrame:
    """Rows whose ``raw_id`` isn't in a packed set."""
    return mark_ids(rows, packed, "_found").where("NOT _found").drop("_found")


def first_ids(raw: DataFrame) -> DataFrame:
    """The lowest ``raw_id`` of every (plant, ts).

    A hash aggregation with map-side combining: a timestamp repeated in a
    third of all rows still reaches the reducer as one row per map task.
    """
    return raw.groupBy(*KEY).agg(F.min("raw_id").alias("raw_id")).select("raw_id")


def first_arrivals(raw: DataFrame) -> DataFrame:
    """The lowest ``raw_id`` row of every (plant, ts), all columns unchanged.

    Rows are then selected by ``raw_id`` where they lie, so no task receives a
    whole hot timestamp.
    """
    return with_ids(raw, packed_ids(first_ids(raw)))


def later_arrivals(raw: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Rows that lost deduplication: every row whose raw_id is not kept."""
    ids = first_ids(raw) if kept is None else kept.select("raw_id")
    return without_ids(raw, packed_ids(ids))


def duplicate_archive(raw: DataFrame, kept: DataFrame, as_of: str) -> DataFrame:
    """Later arrivals stamped with the detection time, as the archive stores them."""
    return later_arrivals(raw, kept).withColumn("detected_at", F.lit(as_of).cast("timestamp_ntz"))


def times_on_days_of(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Plant and time of the stored samples on days from which ``rows`` has samples of the same plant.

    New samples touch few days of a long store.  Each plant's days are sent to every task, so only
    these stored times are left to be shuffled and compared.
    """
    days = saved(rows.groupBy("plant_id").agg(F.collect_set(F.to_date("ts")).alias("_days"), F.min("ts").alias("_first"),
                                              F.max("ts").alias("_last")))
    span = days.agg(F.count("*").alias("plants"), F.min("_first").alias("first"), F.max("_last").alias("last")).first()
    times = stored.select(*KEY).where(F.col("ts").between(F.lit(span["first"]), F.lit(span["last"])))
    return (join_dimension(times, days.select("plant_id", "_days"), ["plant_id"], rows=span["plants"])
            .where(F.array_contains("_days", F.to_date("ts"))).select(*KEY))


def unseen(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose plant and time no stored sample has, compared once however often the result is read."""
    new = rows.select("raw_id", *KEY).join(times_on_days_of(rows, stored), KEY, "left_anti")
    return with_ids(rows, packed_ids(new))


def check_balance(raw: DataFrame, kept: DataFrame, archived: DataFrame) -> tuple[int, int, int]:
    """Fail unless input rows equal kept plus archived rows (one Spark job)."""
    counts = (
        raw.select(F.lit(1).alias("_src"))
        .unionByName(kept.select(F.lit(2).alias("_src")))
        .unionByName(archived.select(F.lit(3).alias("_src")))
        .agg(*[F.count_if(F.col("_src") == i).alias(n) for i, n in ((1, "raw"), (2, "kept"), (3, "archived"))])
        .first()
    )
    if counts["raw"] != counts["kept"] + counts["archived"]:
        raise RuntimeError(f"deduplication out of balance: {counts['raw']} rows in, "
                           f"{counts['kept']} kept, {counts['archived']} archived")
    return counts["raw"], counts["kept"], counts["archived"]


def conflicting_duplicates(raw: DataFrame, kept: DataFrame, sensors: list[str]) -> DataFrame:
    """Later arrivals with the sensors whose values differ from the kept row.

    NULL against a value counts as different, two NULLs as equal.
    """
    later = later_arrivals(raw, kept).select("raw_id", "plant_id", "ts", "file_name", *sensors)
    repeated = packed_ids(kept.join(later.select(*KEY).distinct(), KEY, "left_semi"))
    first = with_ids(kept, repeated).select("plant_id", "ts", F.col("raw_id").alias("kept_raw_id"),
                        *[F.col(s).alias(f"_k_{s}") for s in sensors])
    joined = later.join(first, KEY)
    changed = F.filter(
        F.array(*[F.when(~F.col(s).eqNullSafe(F.col(f"_k_{s}")), F.lit(s)) for s in sensors]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "raw_id", "plant_id", "ts", "file_name", "kept_raw_id",
        changed.alias("changed_sensors"),
        (F.size(changed) > 0).alias("conflicting"),
    )
