"""Render dialogues of several speakers as chat training texts, once from each speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from helioguard.llm.common import broadcast_if_small, staged

# Turns rendered into one row; longer dialogues continue in further segments.
SEGMENT_TURNS = 256

# A segment with more distinct messages than this many times its turns is divided into parts.
CROWD = 4

# Role whose messages instruct all speakers: it never becomes the assistant.
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Keep a message from forging the marks between turns."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _in_parts(messages: DataFrame, limit: int) -> DataFrame:
    """Distinct messages with the ``part`` of their segment: its first ``limit`` in order have 0, the next 1.

    Ranges of the order are sorted apart and each continues the count of those before it, so
    a segment of any size is numbered without passing through one task.
    """
    order = ["conv_id", "segment", "turn", "name", "body"]
    ranges = staged(messages.select(*order).distinct().repartitionByRange(*order).sortWithinPartitions(*order)
                    .select(*order, F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")),
                    "crowded-segments")
    earlier = Window.partitionBy("in", "at").orderBy("within").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(F.col("conv_id").alias("in"), F.col("segment").alias("at"), F.col("range").alias("within"))
              .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    same = F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("segment") == F.col("at")) & (F.col("range") == F.col("within"))
    return (ranges.join(broadcast_if_small(starts), same)
            .select(*order, F.floor((F.col("before") + F.col("row") - F.col("first")) / limit).alias("part")))


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Render each dialogue once for each participant, who speaks as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.  Other speakers
    appear as users under their names and system messages as such.  Returns one row for each
    dialogue, participant (``speaker``) and ``segment`` of at most ``segment_turns`` turn
    numbers: ``n_messages``, the ``text``, and ``trained``: the spans of it (``start``,
    ``stop`` in characters, end exclusive) that count for the loss, which are the
    participant's own messages with their end marks.  The segments of a speaker in order make
    up the dialogue, so no task ever holds an unbounded one.

    * Messages are ordered by turn, then speaker, then text; exact repeats appear once.
    * A null role speaks as ``unknown``; null texts are empty messages.
    * A message without turn number has no place: it forms a segment of its own, with a
      null ``segment`` and a hash of it as ``part``.
    * A segment with far more distinct messages than turns, as when many share a turn number,
      is divided where it grows too long; ``part`` numbers the pieces in order and is null
      elsewhere.
    * Dialogues of system messages alone have no participant and give no rows.

    Texts are shuffled once, but for those of divided segments.  Most dialogues fit one segment, which names all participants;
    only those of several segments look them up.
    """
    messages = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), _plain(F.coalesce("role", F.lit("unknown"))).alias("name"),
        F.floor(F.col("turn") / segment_turns).alias("segment"), _plain(F.col("text")).alias("body"))
    message_hash = F.xxhash64("turn", "name", "body")
    sizes = staged(messages.groupBy("conv_id", "segment").agg(F.count_distinct(message_hash).alias("size")), "segment-sizes")
    limit = CROWD * segment_turns
    crowded = (sizes.where(F.col("segment").isNotNull() & (F.col("size") > limit))
               .select(F.col("conv_id").alias("in"), F.col("segment").alias("at")))
    divided = (sizes.groupBy("conv_id")
               .agg(((F.count("*") > 1) | (F.max("size") > limit) | F.bool_or(F.col("segment").isNull())).alias("divided"))
               .where("divided").select(F.col("conv_id").alias("of")))
    speakers = (messages.where(F.col("name") != SYSTEM).select("conv_id", "name").distinct()
                .join(divided, F.col("conv_id").eqNullSafe(F.col("of"))).select("of", F.col("name").alias("speaker")))

    dealt = messages.withColumn("part", F.when(F.col("segment").isNull(), message_hash))
    if not crowded.isEmpty():
        crowded = broadcast_if_small(crowded)
        inside = F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("segment") == F.col("at"))
        dealt = dealt.join(crowded, inside, "left_anti").unionByName(
            _in_parts(messages.join(crowded, inside, "left_semi"), limit))
    segments = (dealt.groupBy("conv_id", "segment", "part")
                .agg(F.array_sort(F.collect_set(F.struct("turn", "name", "body"))).alias("messages")))
    present = F.array_distinct(F.transform(F.filter("messages", lambda m: m["name"] != SYSTEM), lambda m: m["name"]))
    views = (segments.join(broadcast_if_small(speakers), F.col("conv_id").eqNullSafe(F.col("of")), "left")
             .withColumn("speaker", F.explode(F.when(F.col("speaker").isNotNull(), F.array("speaker")).otherwise(present))))

    def head(m: Column) -> Column:
        return (F.when(m["name"] == F.col("speaker"), "<|assistant|>\n").when(m["name"] == SYSTEM, "<|system|>\n")
                .otherwise(F.concat(F.lit("<|user "), m["name"], F.lit("|>\n"))))

    parts = F.transform("messages", lambda m: F.struct(
        head(m).alias("head"), F.concat(m["body"], F.lit("<|end|>\n")).alias("said"),
        (m["name"] == F.col("speaker")).alias("own")))
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["head"]) + F.length(p["said"])).alias("at"),
            F.when(p["own"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(p["head"])).alias("start"),
                (seen["at"] + F.length(p["head"]) + F.length(p["said"])).alias("stop")))))
            .otherwise(seen["spans"]).alias("spans")), lambda seen: seen["spans"])
    return (views.withColumn("parts", parts)
            .select("conv_id", "speaker", "segment", "part", F.size("messages").alias("n_messages"),
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["said"])), "").alias("text"),
                    spans.alias("trained")))
