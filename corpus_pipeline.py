"""Turn raw documents into deduplicated, clean and tokenised training data, stage by stage.

Each stage takes (session, documents, tables folder) and returns the documents it keeps with
all their columns; the last adds their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from helioguard.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from helioguard.llm.common import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a network trained on ``labels`` finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"), F.lit(True))
    return toxicity.drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, bits=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that share a passage with ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of every document and what they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder, each written before the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
