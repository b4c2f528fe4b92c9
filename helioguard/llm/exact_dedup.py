"""Exact deduplication of texts that stays even when one text makes up a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from helioguard.llm.common import staged

# Groups into which the copies of one text are dealt before the last merge.
SALTS = 32

# Texts with the most copies whose marks are broadcast, so that their rows stay where they are.
HOT_TEXTS = 1_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def mark_copies(docs: DataFrame, salts: int = SALTS, digest=text_digest) -> DataFrame:
    """Mark each row as the one that stays of its text, or as a copy.

    Each task first combines its own equal texts, then the winners of all tasks meet
    in ``salts`` groups for each text, then the winners of the salts meet.  Every step
    groups by digest *and* whole text, so a shared digest never merges two texts.

    Returns one row for each input row: ``doc_id``, ``keep_id`` (largest doc_id of the
    text), ``group_size``, ``kept`` and ``text_sha256``.

    * Null text counts as empty.  An empty table gives an empty result.
    * Rows equal in text and doc_id are one document listed twice: all are counted and
      share its mark.
    * A null doc_id never wins over another; if a text has only nulls, all its rows stay.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id"), body.alias("body"), digest(body).alias("digest"))

    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "body", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    texts = (salted.repartition("digest").groupBy("digest", "body")
             .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    winners = staged(
        texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
                                    F.sum("n").alias("group_size"))
        .where("group_size > 1"), "copies")

    marked = _marked(rows.select("doc_id", "digest"), winners.where("texts = 1"), ["digest"])
    disputed = winners.where("texts > 1").select("digest")
    if not disputed.isEmpty():
        # Different texts share a digest: those rows are joined by their whole text.
        exact = texts.join(disputed, "digest", "left_semi").withColumnRenamed("n", "group_size")
        marked = _marked(rows.join(disputed, "digest", "left_anti").select("doc_id", "digest"),
                         winners.where("texts = 1"), ["digest"]).unionByName(
            _marked(rows.join(disputed, "digest", "left_semi"), exact, ["digest", "body"]))
    return marked


def _marked(rows: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row with what was found for its text, the rows of the commonest texts without a shuffle."""
    winners = winners.select(F.struct(*keys).alias("key"), F.struct("keep_id", "group_size").alias("winner"))
    hot = winners.orderBy(F.desc("winner.group_size")).limit(HOT_TEXTS).withColumnRenamed("winner", "hot")
    spread = F.struct(*(F.when(F.col("hot").isNull(), F.col(f"key.{k}")).otherwise(
        F.concat(F.lit("hot "), F.monotonically_increasing_id().cast("string"))).alias(k) for k in keys))
    found = (rows.withColumn("key", F.struct(*keys)).join(F.broadcast(hot), "key", "left").withColumn("key", spread)
             .join(winners, "key", "left").withColumn("winner", F.coalesce("hot", "winner")))
    keep_id = F.when(F.col("winner").isNull(), F.col("doc_id")).otherwise(F.col("winner.keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("winner.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by ``marks`` (``doc_id``, ``text_sha256``, ``kept``), one of each doc_id and text.

    Rows equal in both cannot be told apart by a mark: if they stay, any one of them does.
    Documents without a mark stay.
    """
    marks = staged(marks.select(F.col("doc_id").alias("marked_id"), F.col("text_sha256").alias("marked_text"), "kept")
                   .groupBy("marked_id", "marked_text", "kept").agg(F.count(F.lit(1)).alias("n"))
                   .where("not kept or n > 1"), "marks")
    rows = docs.select(F.struct("*").alias("doc"))  # one name, which no column of the documents can clash with
    digest = text_digest(F.col("doc.text"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("marked_id")) & (digest == F.col("marked_text"))
    staying = rows.join(marks, same, "left_anti")
    repeated = marks.where("kept")
    if not repeated.isEmpty():
        one_each = (rows.join(repeated, same, "left_semi").withColumn("id", F.col("doc.doc_id")).withColumn("digest", digest)
                    .dropDuplicates(["id", "digest"]).select("doc"))
        staying = staying.unionByName(one_each)
    return staying.select("doc.*")


def drop_copies(docs: DataFrame, salts: int = SALTS, digest=text_digest) -> DataFrame:
    """Keep one row of each text, that with the largest doc_id.

    The steps are those of ``mark_copies``.  Here they carry the other columns of the row that
    stays along, so texts are not joined again.  Null text counts as empty; a row without doc_id only
    stays if no copy has one.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), F.col("text").isNull().alias("text"))
    best, order = F.max_by("rest", "order").alias("rest"), F.max("order").alias("order")
    rows = docs.select(body.alias("body"), digest(body).alias("digest"), rest.alias("rest"),
                       F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id").alias("order"))
    salted = rows.withColumn("salt", F.spark_partition_id() % salts).groupBy("digest", "body", "salt").agg(best, order)
    texts = salted.repartition("digest").groupBy("digest", "body").agg(best)
    return texts.select(*(F.col(f"rest.`{c}`") if c != "text" else F.when(~F.col("rest.text"), F.col("body")).alias("text")
                          for c in docs.columns))
