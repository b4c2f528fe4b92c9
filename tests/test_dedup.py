"""First arrivals on small made-up samples."""

import pytest

from helioguard.operators import dedup
from helioguard.streaming.dedup import mark_batch

# Ids far apart, below zero, repeated and missing.
SAMPLES = [(5, "a", 1), (3, "a", 1), (3, "a", 1), (-70, "b", 1), (64, "b", 1), (1 << 40, "b", 2), (None, "b", 3), (4096, "a", 2),
           (4095, "a", 2), (None, "a", 1)]


@pytest.mark.parametrize("words", [0, dedup.BROADCAST_WORDS])
def test_samples_are_told_apart_by_any_ids(spark, monkeypatch, words):
    monkeypatch.setattr(dedup, "BROADCAST_WORDS", words)
    raw = spark.createDataFrame(SAMPLES, "raw_id long, plant_id string, ts long").repartition(3)
    kept = dedup.first_arrivals(raw)
    first = [-70, 3, 3, 4095, 1 << 40]
    assert sorted(r.raw_id for r in kept.collect()) == first
    later = [r.raw_id for r in dedup.later_arrivals(raw, kept).collect()]
    assert sorted(later, key=str) == sorted((s[0] for s in SAMPLES if s[0] not in first), key=str)


def test_whole_samples_are_not_shuffled(spark, capsys, monkeypatch):
    monkeypatch.setattr(dedup, "SMALL_WORDS", 0)
    raw = spark.createDataFrame(SAMPLES, "raw_id long, plant_id string, ts long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dedup.first_arrivals(raw).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_arriving_samples_are_marked_without_a_shuffle(spark, capsys, tmp_path):
    batch = spark.createDataFrame([(5, "a"), (3, "a"), (4, "b")], "raw_id long, plant_id string").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-04-01 10:00:00' AS ts")
    marked = mark_batch(spark, batch, str(tmp_path), 0)
    marked.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert {r.raw_id: r.kept for r in marked.collect()} == {3: True, 4: True, 5: False}


def test_new_samples_are_compared_with_stored_times_of_their_days(spark):
    # Made-up samples: one was stored before, one has a stored time of another plant.
    def samples(*rows):
        return spark.createDataFrame(rows, "raw_id long, plant_id string, t string").selectExpr(
            "raw_id", "plant_id", "CAST(t AS timestamp_ntz) AS ts")

    stored = samples((1, "a", "2024-03-01 10:00:00"), (2, "a", "2024-03-02 10:00:00"), (3, "a", "2024-03-02 11:00:00"),
                     (4, "b", "2024-03-01 10:00:00"), (5, "a", "2024-03-03 10:00:00"))
    new = samples((6, "a", "2024-03-02 10:00:00"), (7, "a", "2024-03-02 12:00:00"), (8, "b", "2024-03-03 10:00:00"))
    assert {r.raw_id for r in dedup.unseen(new, stored).collect()} == {7, 8}
    near = dedup.times_on_days_of(new, stored).collect()
    assert sorted((r.plant_id, r.ts.day, r.ts.hour) for r in near) == [("a", 2, 10), ("a", 2, 11)]
    assert dedup.unseen(new.limit(0), stored).count() == 0 and dedup.unseen(new, stored.limit(0)).count() == 3
