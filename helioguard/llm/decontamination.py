"""Find benchmark passages in training documents by winnowed word fingerprints, in SQL expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from helioguard.llm.common import ascii_words, broadcast_if_small, hash_screen

# Words that must agree in a row, and words of one fingerprinted gram.  Any span of WINDOW
# words holds REACH + 1 grams, so keeping the smallest hash of each REACH + 1 neighbours
# keeps at least one gram of every shared span on both sides.
WINDOW = 10
GRAM = 4
REACH = WINDOW - GRAM

# A packed fingerprint holds the word position in its low bits and the hash above.
POSITION_BITS = 28
POSITIONS = (1 << POSITION_BITS) - 1


def _next(array: str, i: Column, by: int) -> Column:
    return F.get(F.col(array), i + by)


def _least_of_two(array: str, by: int) -> Column:
    return F.transform(array, lambda h, i: F.least(h, _next(array, i, by)))


def _winnowed(texts: DataFrame) -> DataFrame:
    """Add ``prints``: the packed fingerprints of ``words``, the smallest of every REACH + 1 grams."""
    rows = texts.withColumn("_h1", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_h2", F.transform("_h1", lambda h, i: F.xxhash64(h, _next("_h1", i, 1))))
    rows = rows.withColumn("_h4", F.transform("_h2", lambda h, i: (
        F.xxhash64(h, _next("_h2", i, 2)).bitwiseAND(F.lit(~POSITIONS)).bitwiseOR(i.cast("long")))))
    rows = rows.withColumn("_m1", F.slice("_h4", 1, F.greatest(F.size("words") - (GRAM - 1), F.lit(0))))
    for source, target, by in (("_m1", "_m2", 1), ("_m2", "_m4", 2), ("_m4", "_m7", 3)):  # of 2, 4 and 7 grams
        rows = rows.withColumn(target, _least_of_two(source, by))
    return rows.withColumn("prints", F.array_distinct("_m7")).drop("_h1", "_h2", "_h4", "_m1", "_m2", "_m4", "_m7")


def _grams(short: list[int], wanted: Callable[[Column], Column] = lambda hash: F.lit(True)) -> Column:
    """Fingerprints of ``wanted`` hashes with the words around them: ``need`` equal words in a row make a hit.

    Besides the winnowed ones there are all grams of each length in ``short``, for items
    of fewer than WINDOW words, which only match whole.
    """
    def around(packed: Column) -> Column:
        at = packed.bitwiseAND(F.lit(POSITIONS)).cast("int")
        before = F.least(at, F.lit(REACH))
        return F.struct(F.lit(WINDOW).alias("need"), F.shiftright(packed, POSITION_BITS).alias("hash"),
                        at.alias("at"), before.alias("before"),
                        F.slice("words", at - before + 1, before + WINDOW).alias("near"))

    def whole(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n)).otherwise(
            F.array().cast("array<int>"))
        return F.filter(F.transform(starts, lambda i: F.struct(
            F.lit(n).alias("need"), F.xxhash64(F.slice("words", i + 1, n)).alias("hash"), i.alias("at"),
            F.lit(0).alias("before"), F.slice("words", i + 1, n).alias("near"))), lambda g: wanted(g["hash"]))

    prints = F.filter("prints", lambda packed: wanted(F.shiftright(packed, POSITION_BITS)))
    return F.concat(F.transform(prints, around), *map(whole, short))


def _equal_run(step: int) -> Column:
    """How many words agree in a row from the gram's first word on (step 1) or before it (step -1)."""
    first = 0 if step > 0 else 1
    offsets = F.sequence(F.lit(first), F.lit(WINDOW + first))
    equal = F.transform(offsets, lambda j: F.coalesce(
        F.get("near", F.col("before") + j * step) == F.get("item_near", F.col("item_before") + j * step), F.lit(False)))
    return (F.array_position(equal, False) - 1).cast("int")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find which words of each document stand inside a passage shared with a benchmark item.

    A shared passage is WINDOW consecutive words of an item, or all words of a shorter one.
    Fingerprints of both sides are joined on their hash; each hit is then extended over the
    words around it, so hash collisions never count.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns
    one row for each document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside shared
    passages), ``n_items``, ``items_sha256`` (of the sorted item ids) and ``contaminated``.
    Null and empty texts have no words and match nothing; repeated rows and null ids on either
    side are fine (a null item_id counts as an item without name).
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             ascii_words(F.col("text")).alias("words"))
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(f"n between 1 and {WINDOW - 1}")
                   .distinct().collect())
    grams = (_winnowed(items).select("item", F.size("words").alias("size"), F.explode(_grams(short)).alias("g"))
             .where(f"g.need = least(size, {WINDOW})")
             .select("item", "g.need", "g.hash", F.col("g.before").alias("item_before"), F.col("g.near").alias("item_near"))
             .distinct())

    rows = _winnowed(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                 ascii_words(F.col("text")).alias("words")))
    # One row without words keeps documents that share nothing; its hash spreads it evenly.
    blank = F.array(F.struct(F.lit(0).alias("need"), F.xxhash64("row").alias("hash"), F.lit(-1).alias("at"),
                             F.lit(0).alias("before"), F.array().cast("array<string>").alias("near")))
    probes = rows.select("doc_id", "row", F.size("words").alias("n_words"),
                         F.explode(F.concat(blank, _grams(short, hash_screen(grams)))).alias("g")).select("doc_id", "row", "n_words", "g.*")
    runs = (probes.join(broadcast_if_small(grams), ["need", "hash"], "left").where("need = 0 or item is not null")
            .withColumn("right", F.when(F.col("need") > 0, _equal_run(1)))
            .withColumn("left", F.when(F.col("need") > 0, _equal_run(-1))))
    gram = F.least("need", F.lit(GRAM))
    hit = (F.col("right") >= gram) & (F.col("left") + F.col("right") >= F.col("need"))
    span = F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("stop"))
    found = (runs.where((F.col("need") == 0) | hit).groupBy("row", "doc_id")
             .agg(F.max("n_words").cast("long").alias("n_words"),
                  F.array_sort(F.collect_set(F.when(F.col("need") > 0, span))).alias("spans"),
                  F.array_sort(F.collect_set("item")).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], seen["stop"]))).alias("n"),
            F.greatest(seen["stop"], s["stop"]).alias("stop")), lambda seen: seen["n"].cast("long"))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that share no passage with the benchmark.

    All rows that bear the doc_id of a contaminated row go, also where that is null.
    """
    leaked = (find_passages(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("leaked_id")).distinct())
    rows = docs.select(F.struct("*").alias("doc"))  # one name, which no column of the documents can clash with
    return rows.join(leaked, F.col("doc.doc_id").eqNullSafe(F.col("leaked_id")), "left_anti").select("doc.*")
