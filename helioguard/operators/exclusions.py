"""Operator-declared exclusion periods: parsing, upsert, waivers and purges.

An exclusion form row declares a period, a type (marked period, accepted
out-of-range variable, or peak-power change), the variables it concerns and
a flag; flag 0 means the exclusion is in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioguard.functions.numbers import POWER
from helioguard.functions.text import sanitize_name, sensor_key
from helioguard.functions.timeparse import parse_day_first_datetime, parse_day_first_stamp
from helioguard.operators.joins import interval_join

# Exact type labels used by the exclusion sheet, and the report section of each.
MARKED_PERIOD = "Exclusión de periodo marcado"
ACCEPTANCE = "Aceptación de una variable fuera de rango"
POWER_CHANGE = "Modificación de la potencia pico"
REPORT_SECTIONS = [
    (MARKED_PERIOD, "Periodo_Marcado"),
    (ACCEPTANCE, "Variable_Fuera_Rango"),
    (POWER_CHANGE, "Modificacion_Potencia"),
]
# Case-insensitive LIKE patterns that recognise types with lost accents or padding.
MARKED_LIKE = "exclusi%n de periodo marcado"
ACCEPTANCE_LIKE = "%aceptaci%n%"

_KW_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

EXCLUSION_COLUMNS = ["exclusion_id", "plant_id", "form_timestamp", "exclusion_start", "exclusion_end",
                     "exclusion_type", "exclusion", "motivo", "observacion", "potencia_pico_kw",
                     "excluded_variables"]


def normalize_variable_list(text: Column) -> Column:
    """Comma list to sanitised names; order and repeats kept; NULL when empty."""
    items = F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")
    names = F.transform(items, lambda x: sanitize_name(x))
    return F.when(F.size(names) > 0, names)


def parse_exclusion_forms(forms: DataFrame) -> DataFrame:
    """Typed exclusions from sheet rows; rows whose three times do not parse are dropped."""
    kw_text = F.trim(F.col("potencia_pico_kw"))
    kw = F.when(kw_text.rlike(_KW_PATTERN), F.round(kw_text.try_cast(T.DecimalType(38, 10)), 2).try_cast(POWER))
    flag = F.trim(F.col("exclusion"))
    flag_int = F.when(flag.rlike(r"^[+-]?[0-9]+$"), flag.try_cast(T.IntegerType()))
    parsed = forms.select(
        "plant_id",
        "row_no",
        parse_day_first_stamp(F.col("marca_temporal")).alias("form_timestamp"),
        parse_day_first_datetime(F.col("fecha_inicio"), F.col("hora_inicio")).alias("exclusion_start"),
        parse_day_first_datetime(F.col("fecha_fin"), F.col("hora_fin")).alias("exclusion_end"),
        F.col("tipo_exclusion").alias("exclusion_type"),
        F.coalesce(flag_int, F.lit(0)).alias("exclusion"),
        "motivo",
        "observacion",
        F.coalesce(kw, F.lit(0).cast(POWER)).alias("potencia_pico_kw"),
        normalize_variable_list(F.col("variables")).alias("excluded_variables"),
    )
    return parsed.where(
        F.col("form_timestamp").isNotNull() & F.col("exclusion_start").isNotNull() & F.col("exclusion_end").isNotNull()
    )


def exclusion_sync(parsed: DataFrame) -> DataFrame:
    """One exclusion per (plant, submission time); the highest sheet row sets every field.

    ``exclusion_id`` numbers keys per plant by their first sheet row, so
    rows appended to the sheet never renumber existing exclusions.
    """
    key = ["plant_id", "form_timestamp"]
    payload = [c for c in parsed.columns if c not in key + ["row_no"]]
    per_key = parsed.groupBy(*key).agg(
        F.max_by(F.struct(*payload), "row_no").alias("_last"),
        F.min("row_no").alias("_first_row"),
    )
    ids = F.row_number().over(Window.partitionBy("plant_id").orderBy("_first_row", "form_timestamp"))
    return per_key.select(ids.cast("long").alias("exclusion_id"), *key,
                          *[F.col(f"_last.{c}").alias(c) for c in payload]).select(*EXCLUSION_COLUMNS)


def upsert_exclusions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a freshly synced sheet into the stored table; keys are never deleted.

    Incoming keys replace stored ones but keep their stored id; new keys get
    ids after the plant's highest stored id.
    """
    key = ["plant_id", "form_timestamp"]
    old_ids = current.select(*key, F.col("exclusion_id").alias("_old_id"))
    top = current.groupBy("plant_id").agg(F.max("exclusion_id").alias("_top"))
    matched = incoming.join(old_ids, key, "left").join(top, "plant_id", "left")
    fresh_rank = F.row_number().over(
        Window.partitionBy("plant_id", F.col("_old_id").isNull()).orderBy("exclusion_id"))
    new_ids = F.coalesce(F.col("_old_id"), F.coalesce(F.col("_top"), F.lit(0)) + fresh_rank)
    updated = matched.withColumn("exclusion_id", new_ids.cast("long")).select(*EXCLUSION_COLUMNS)
    kept = current.join(incoming.select(*key), key, "left_anti").select(*EXCLUSION_COLUMNS)
    return kept.unionByName(updated)


def in_force(exclusions: DataFrame) -> DataFrame:
    return exclusions.where(F.col("exclusion") == 0)


def waiver_intervals(exclusions: DataFrame) -> DataFrame:
    """Per-sensor waiver intervals from in-force exclusions of any type.

    An exclusion without variables waives nothing (it does not stand for
    every sensor).
    """
    return (
        in_force(exclusions)
        .select("plant_id", "exclusion_start", "exclusion_end", F.explode("excluded_variables").alias("_var"))
        .select("plant_id", sensor_key(F.col("_var")).alias("sensor_key"), "exclusion_start", "exclusion_end")
        .distinct()
    )


def merge_intervals(intervals: DataFrame, keys: list[str], start: str, end: str,
                    out_start: str = "interval_start", out_end: str = "interval_end") -> DataFrame:
    """Merge overlapping or touching intervals per key into disjoint maximal ones.

    Gaps-and-islands: an interval opens a new island when it starts after
    the latest end seen so far in start order.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    return (
        intervals.where(F.col(end) >= F.col(start))
        .withColumn("_island", island)
        .groupBy(*keys, "_island")
        .agg(F.min(start).alias(out_start), F.max(end).alias(out_end))
        .drop("_island")
    )


def merged_waiver_intervals(exclusions: DataFrame) -> DataFrame:
    return merge_intervals(waiver_intervals(exclusions), ["plant_id", "sensor_key"], "exclusion_start", "exclusion_end")


def exclusion_periods(exclusions: DataFrame) -> DataFrame:
    """Disjoint in-force periods per plant, whatever their type or variables."""
    return merge_intervals(in_force(exclusions), ["plant_id"], "exclusion_start", "exclusion_end")


def _type_like(pattern: str) -> Column:
    return F.trim(F.col("exclusion_type")).ilike(pattern)


def purge_actions(validated: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Pair validated samples with each in-force marked period containing them.

    The action is PROTECTED when an acceptance interval of the plant (any
    flag, any variables) also contains the sample, else TO_DELETE.
    """
    samples = validated.select("raw_id", "plant_id", "ts")
    marked = in_force(exclusions).where(_type_like(MARKED_LIKE)).select(
        "plant_id", "form_timestamp", "exclusion_start", "exclusion_end")
    acceptance = merge_intervals(
        exclusions.where(_type_like(ACCEPTANCE_LIKE)), ["plant_id"], "exclusion_start", "exclusion_end",
        "exclusion_start", "exclusion_end")
    pairs = interval_join(samples, marked, ["plant_id"], "ts", "exclusion_start", "exclusion_end", "inner")
    protected = interval_join(pairs.select("raw_id", "plant_id", "ts").distinct(), acceptance, ["plant_id"], "ts",
                              "exclusion_start", "exclusion_end", "left_semi")
    return (
        pairs.join(protected.select("raw_id").withColumn("_protected", F.lit(True)), "raw_id", "left")
        .select("raw_id", "plant_id", "ts", "form_timestamp",
                F.when(F.col("_protected"), F.lit("PROTECTED")).otherwise(F.lit("TO_DELETE")).alias("action"))
    )


def purge_log(actions: DataFrame, as_of: str) -> DataFrame:
    """One DELETE_RANGE log row per (sample, marked period) to delete."""
    return actions.where(F.col("action") == "TO_DELETE").select(
        "plant_id", "form_timestamp", "raw_id",
        F.lit("DELETE_RANGE").alias("operation_type"),
        F.lit("exclusions.py").alias("changed_by"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


def purge_validated(validated: DataFrame, log: DataFrame) -> DataFrame:
    """The validated table without the samples a purge deleted."""
    return validated.join(log.select("raw_id").distinct(), "raw_id", "left_anti")


def effective_peak_power(params: DataFrame, exclusions: DataFrame, as_of: str) -> DataFrame:
    """Peak power in force at ``as_of``: latest current override, else newest base value."""
    t = F.lit(as_of).cast("timestamp_ntz")
    current = exclusions.where(
        (F.col("exclusion_start") <= t)
        & ((F.col("exclusion_end") > t) | F.col("exclusion_type").startswith("Modificación")
           | (F.col("exclusion_start") == F.col("exclusion_end")))
    )
    override = current.groupBy("plant_id").agg(
        F.max_by(F.struct("potencia_pico_kw", "form_timestamp", "exclusion_type"), "form_timestamp").alias("_o"))
    base = params.groupBy("plant_id").agg(
        F.max_by(F.struct("potencia_pico_kw", "created_at"), "param_id").alias("_b"))
    joined = base.join(override, "plant_id", "left")
    has = F.col("_o").isNotNull()
    return joined.select(
        "plant_id",
        t.alias("consulted_at"),
        F.when(has, F.col("_o.potencia_pico_kw")).otherwise(F.col("_b.potencia_pico_kw")).alias("potencia_pico_kw"),
        F.when(has, F.col("_o.form_timestamp")).otherwise(F.col("_b.created_at")).alias("modified_at"),
        F.when(has, F.concat(F.lit("EXCLUSION/MODIFICACION ("), F.col("_o.exclusion_type"), F.lit(")")))
        .otherwise(F.lit("PARAMETRO_BASE")).alias("origin"),
    )


def excluded_sample_times(samples: DataFrame, exclusions: DataFrame, columns: tuple[str, ...] = ("plant_id", "ts")) -> DataFrame:
    """Distinct (plant, ts), or other ``columns``, of ``samples`` inside any in-force exclusion period."""
    periods = exclusion_periods(exclusions)
    return interval_join(samples.select(*columns), periods, ["plant_id"], "ts", "interval_start", "interval_end",
                         "left_semi").distinct()


def count_per_plant(plants: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join per-plant counts to every plant, zero-filling the gaps."""
    joined = plants.select("plant_id").join(counts, "plant_id", "left")
    return joined.select("plant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])


def excluded_samples_run(plants: DataFrame, readings: DataFrame, exclusions: DataFrame, batch_id: int) -> DataFrame:
    """Distinct excluded sample times among rows loaded in one batch, per plant."""
    batch = readings.where(F.col("batch_id") == F.lit(batch_id))
    counts = excluded_sample_times(batch, exclusions).groupBy("plant_id").agg(F.count("*").alias("excluded_samples"))
    return count_per_plant(plants, counts, ["excluded_samples"])


def week_window(readings: DataFrame, as_of: str) -> DataFrame:
    t = F.lit(as_of).cast("timestamp_ntz")
    return readings.where((F.col("ts") >= t - F.expr("INTERVAL 7 DAYS")) & (F.col("ts") <= t))


def excluded_samples_week(plants: DataFrame, readings: DataFrame, exclusions: DataFrame, as_of: str) -> DataFrame:
    """Distinct excluded sample times measured in the seven days up to ``as_of``."""
    times = excluded_sample_times(week_window(readings, as_of), exclusions)
    counts = times.groupBy("plant_id").agg(F.count("*").alias("excluded_samples"))
    return count_per_plant(plants, counts, ["excluded_samples"])


def excluded_samples_approx(plants: DataFrame, readings: DataFrame, exclusions: DataFrame, as_of: str,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the weekly excluded sample count, per plant."""
    window = week_window(readings, as_of).select("plant_id", "ts")
    periods = exclusion_periods(exclusions)
    inside = interval_join(window, periods, ["plant_id"], "ts", "interval_start", "interval_end", "left_semi")
    est = inside.groupBy("plant_id").agg(F.approx_count_distinct("ts", rsd).alias("excluded_samples_est"))
    joined = plants.select("plant_id").join(est, "plant_id", "left")
    return joined.select("plant_id", F.coalesce("excluded_samples_est", F.lit(0)).cast("double").alias("excluded_samples_est"))


def excluded_duration(counts: DataFrame) -> DataFrame:
    """Sample counts read as minutes (one sample a minute), in hours and days too."""
    n = F.col("excluded_samples").cast(T.DecimalType(20, 0))
    return counts.select(
        "plant_id",
        F.col("excluded_samples").cast("long").alias("excluded_minutes"),
        F.bround(n / F.lit(60), 2).cast("double").alias("excluded_hours"),
        F.bround(n / F.lit(1440), 2).cast("double").alias("excluded_days"),
    )


def exclusions_report(exclusions: DataFrame) -> DataFrame:
    """Exclusions in three sections by exact type, newest form first."""
    section = F.lit(None).cast("string")
    for label, name in reversed(REPORT_SECTIONS):
        section = F.when(F.col("exclusion_type") == label, F.lit(name)).otherwise(section)
    rows = exclusions.withColumn("section", section).where(F.col("section").isNotNull())
    return rows.select(
        "plant_id",
        "section",
        F.col("form_timestamp").alias("fecha_formulario"),
        F.col("exclusion_start").alias("inicio_exclusion"),
        F.col("exclusion_end").alias("fin_exclusion"),
        F.col("exclusion_type").alias("tipo_exclusion"),
        "motivo",
        "observacion",
        F.when(F.col("section") == "Modificacion_Potencia", F.col("potencia_pico_kw")).alias("potencia_pico_kw"),
        F.when(F.col("section") == "Variable_Fuera_Rango", F.col("excluded_variables")).alias("variables_excluidas"),
    ).orderBy("plant_id", F.col("fecha_formulario").desc())
