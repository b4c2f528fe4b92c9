"""Corpus queries over a folder of tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds the tables as Parquet.  Those that
learn a model leave out a fixed share of the documents, so that their results can be scored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from helioguard.llm import bpe, chat, decontamination, exact_dedup, language, licenses, packing, periodic, pii, simhash, toxicity, url_filter

# Lower-cased hosts whose pages are on the list of addresses to block.
JUNK_HOSTS = "casino|pills|spam|ads-|-bets|adult-"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _part(parts: int) -> Column:
    """Which of ``parts`` equal shares a document falls into, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every dialogue of ``conversations``, rendered from each participant's side."""
    return chat.rotate_perspectives(_table(spark, tables, "conversations"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    return exact_dedup.mark_copies(_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how much of it stands in passages of ``benchmark``."""
    return decontamination.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` without a fourth of the documents."""
    docs = _table(spark, tables, "documents")
    held_out = _part(4) == 2
    model = toxicity.train(docs, _table(spark, tables, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_column(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every address of ``pages`` by rules and by a list of its junk hosts' pages."""
    pages = _table(spark, tables, "pages")
    host, _ = url_filter.host_and_path(F.col("url"))
    return url_filter.judge_urls(pages, pages.where(host.rlike(JUNK_HOSTS)).select("url"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.group_near_copies(_table(spark, tables, "documents"), shingle=3, bits=2)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned without a third of them."""
    docs = _table(spark, tables, "documents")
    held_out = _part(3) == 1
    model = language.train(docs, ~held_out, language.public_pieces(_vocabulary("piece_bpe_32k.model")))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.language_column(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = _table(spark, tables, "documents")
    found = docs.select("doc_id", pii.personal_data_column(docs, pii.train(docs), F.col("text")).alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("found.base"), 256).alias("base_sha256"),
                        listed("found.spans").alias("spans"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of what they decode to."""
    docs = bpe.encode_documents(_table(spark, tables, "documents"), _vocabulary("word_bpe_49k.json"))
    return docs.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, tables, "documents"))


def text_runs(docs: DataFrame) -> DataFrame:
    """Number of runs in every document, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic.repeated_runs_column(F.col("text")).alias("found")).withColumn(
        "best", periodic.strongest_run("found.runs"))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("found.collapsed", 256).alias("collapsed_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's tokens in as few sequences of 2,048 tokens as possible."""
    pieces = packing.token_pieces(_table(spark, tables, "documents"), _vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
