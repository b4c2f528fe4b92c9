"""Near-duplicate documents by SimHash fingerprints, linked through pivot distance tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from helioguard.llm.common import staged
from helioguard.llm.components import connected_components
from helioguard.llm.exact_dedup import drop_marked, text_digest

# Reference fingerprints whose distances are kept for every fingerprint, a byte each.
PIVOTS = 8


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 values.

    Words are separated by ASCII white space, A-Z is lower-cased and repeats count.  Fewer
    words than ``shingle`` make one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, seed) for gram in grams], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # bounds the memory of very long texts
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a string column as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                 for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return simhash(text)


def link_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in at most ``bits`` bits.

    ``prints`` has one column ``fp`` without repeats.  Differences of up to two bits touch
    at most two of the eight bytes, so linked fingerprints agree on the other six for one of
    28 choices.  A group that agrees on six bytes has at most 65,536 members, whatever the
    corpus.  In it, pairs whose distances to some pivot differ by more than ``bits`` are
    discarded (triangle inequality) before their own distance is verified.
    """
    if not 0 <= bits <= 2:
        raise ValueError("the byte groups cover up to two differing bits")
    table = F.lit(0).cast("long")
    for i in range(PIVOTS):
        distance = F.bit_count(F.col("fp").bitwiseXOR(F.xxhash64(F.lit(i)))).cast("long")
        table = table.bitwiseOR(F.shiftleft(distance, 8 * i))
    groups = []
    for n, pair in enumerate(combinations(range(8), 2)):
        free = sum(0xFF << (8 * i) for i in pair)
        mask = ~free if ~free >= -(1 << 63) else ~free + (1 << 64)
        groups.append(F.struct(F.lit(n).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("rest")))
    keyed = (prints.select("fp", table.alias("pivots")).select("fp", "pivots", F.explode(F.array(*groups)).alias("g"))
             .select("g.choice", "g.rest", "fp", "pivots"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.lit(True)
    for i in range(PIVOTS):
        one, other = (F.shiftright(F.col(f"{side}.pivots"), 8 * i).bitwiseAND(F.lit(255)) for side in "ab")
        near &= F.abs(one - other) <= bits
    verified = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= bits
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.rest") == F.col("b.rest"))
    # Each fingerprint has 28 rows here.  Spark's size estimate doesn't count them and would broadcast them all.
    return (a.join(b.hint("merge"), same & (F.col("a.fp") < F.col("b.fp")) & near & verified)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))


def _with_first(prints: DataFrame, order: Column, bits: int) -> DataFrame:
    """Add to each row of ``prints`` the smallest ``order`` of its group of linked fingerprints as ``first``."""
    classes = prints.groupBy("fp").agg(F.min(order).alias("first"))
    components = connected_components(link_fingerprints(classes.select("fp"), bits))
    labelled = (classes.join(components.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
                .withColumn("component", F.coalesce("component", "fp")))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(labelled.drop("first").join(firsts.hint("merge"), "component").select("fp", "first").hint("merge"), "fp")


def group_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group.  Null and empty texts have
    fingerprint zero and link like any other.  Null doc_ids are ignored in that minimum;
    repeated rows get equal results; an empty table gives an empty result.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")), "fingerprints")
    return _with_first(prints, F.col("doc_id"), bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Keep one row of each group, that with the smallest doc_id; one without doc_id only if none has any."""
    prints = staged(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                                fingerprint_column(F.col("text"), shingle).alias("fp")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_sha256") == F.col("first.text_sha256"))
    return drop_marked(docs, _with_first(prints, order, bits).select("doc_id", "text_sha256", kept.alias("kept")))
