"""Judge web addresses by rules and a list of known ones, through a blocked Bloom filter, in SQL expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from helioguard.llm.common import broadcast_if_small, lower_ascii

# Verdict, host and start of the path.  A rule also fits subdomains of its host.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# A block of the filter is four longs; a key sets one bit in each.  With 16 keys to a
# block about one absent key in 400 passes.
LONGS = 4
KEYS_PER_BLOCK = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, closing slash, query or fragment."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))


def _shift_one(spread: str, i: int) -> Column:
    return F.expr(f"shiftleft(1L, cast(shiftright({spread}, {6 * i}) & 63 as int))")


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the column ``key``: one row for each ``block`` in use, with its longs."""
    rows = keys.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"),
                       F.xxhash64("key", F.lit("bits")).alias("spread"))
    return rows.groupBy("block").agg(*(F.bit_or(_shift_one("spread", i)).alias(f"long{i}") for i in range(LONGS)))


def may_be_listed(probes: DataFrame, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """Rows of ``probes`` whose ``key`` passes the filter, and rows whose key is null."""
    rows = (probes.withColumn("spread", F.xxhash64("key", F.lit("bits")))
            .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))))
    passed = F.lit(True)
    for i in range(LONGS):
        passed &= F.col(f"long{i}").bitwiseAND(_shift_one("spread", i)) != 0
    return (rows.join(broadcast_if_small(filter_blocks), "block", "left").where(F.col("key").isNull() | passed)
            .drop("block", "spread", *(f"long{i}" for i in range(LONGS))))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every address of ``pages`` (``page_id``, ``url``).

    Rules and the canonical addresses ``listed`` (column ``url``) form one table of keys.  An
    address looks for each key that could fit it: each domain above its host with each start
    of its path that has a rule's length, and its own canonical form.  A blocked Bloom filter
    lets possible hits through to an exact join, which removes false ones.

    The longest rule that fits decides; without one, a listed address is blocked and any
    other allowed.  Returns one row for each page row: ``page_id``, ``host``, ``path``,
    ``rule`` (null without one), ``verdict`` and ``listed``.  Null addresses and those without
    ``://`` have an empty host and path, fit no rule and are never listed.
    """
    spark = pages.sparkSession
    keys = _rule_keys(spark, rules).unionByName(
        listed.select(canonical_url(*host_and_path(F.col("url"))).alias("page")).where("page <> ''").distinct()
        .select(F.concat(F.lit("page "), "page").alias("key"), F.lit(None).cast("string").alias("rule"),
                F.lit("block").alias("says"), F.lit(0).alias("length")))
    blocks = keys.count() // KEYS_PER_BLOCK + 1

    host, path = host_and_path(F.col("url"))
    depth = max((h.count(".") + 1 for _, h, _ in rules), default=0)
    lengths = sorted({len(p) for _, _, p in rules})
    rows = (pages.select("page_id", F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path"))
            .withColumn("labels", F.split("host", r"\.")))
    fits = [F.when(F.size("labels") >= n, F.concat(
                F.lit("rule "), F.array_join(F.slice("labels", F.size("labels") - n + 1, n), "."),
                F.substring("path", 1, length)))
            for n in range(1, depth + 1) for length in lengths]
    page = F.when(F.col("host") != "", F.concat(F.lit("page "), canonical_url(F.col("host"), F.col("path"))))
    found = F.array_distinct(F.array_compact(F.array(page, *fits)))
    # The null key keeps pages that nothing fits.
    probes = rows.select("page_id", "row", "host", "path",
                         F.explode(F.concat(F.array(F.lit(None).cast("string")), found)).alias("key"))
    hits = may_be_listed(probes, bloom_blocks(keys, blocks), blocks).withColumn(
        "key", F.coalesce("key", F.concat(F.lit("none "), F.col("row").cast("string"))))
    judged = (hits.join(broadcast_if_small(keys), "key", "left").groupBy("row", "page_id", "host", "path")
              .agg(F.max_by(F.struct("rule", "says"), F.when(F.col("rule").isNotNull(), F.col("length"))).alias("best"),
                   F.coalesce(F.bool_or(F.col("says").isNotNull() & F.col("rule").isNull()), F.lit(False)).alias("listed")))
    verdict = F.coalesce("best.says", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"), "listed")


def _rule_keys(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame([(f"rule {host}{path}", host + path, says, len(host + path)) for says, host, path in rules],
                                 "key string, rule string, says string, length int")
