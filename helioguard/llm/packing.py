"""Pack tokenised documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, BinaryType, StructField, StructType

from helioguard.llm.bpe import as_binary, share_vocabulary, shared_encoder
from helioguard.llm.common import staged
from helioguard.llm.ragged import Ragged, text_parts

# Tokens in a sequence, and the id that ends every document.
CAPACITY = 2048
END = 0

# Fillings that the search for fewer sequences tries, and steps it takes to find one filling.
# They bound its time, not the pieces packed: whatever it has found by then packs all of them.
TRIED_FILLINGS = 20_000
FILLING_STEPS = 400

# What goes beside the largest piece: lengths, each with how often it is used.
Filling = tuple[tuple[int, int], ...]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of every document, closed by ``end`` and cut where it is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian 32-bit integers).  Null and empty texts are the end id alone.
    """
    spec = share_vocabulary(docs, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(spec)
        for batch in batches:
            at = 0
            for texts in text_parts(batch.column(1)):
                tokens = bpe.encode(texts.fill_null(""))
                values, sizes = np.insert(tokens.values, np.cumsum(tokens.counts), end), tokens.counts + 1
                pieces = -(-sizes // capacity)
                rows = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(sizes[rows] - number * capacity, capacity)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(at + rows)), pa.array(number, pa.int32()), pa.array(number * capacity),
                     pa.array(lengths), as_binary(Ragged(values, lengths))], ["doc_id", "piece", "start", "length", "ids"])
                at += len(texts)

    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing goes below; ``counts[n]`` pieces have length n.

    Pieces over half a sequence need one each.  For every length up to the half, those from it on
    that are no longer than the half must fit beside pieces that leave room for them.
    """
    capacity = len(counts) - 1
    lengths, half = np.arange(capacity + 1), capacity // 2
    many, long = np.cumsum(counts), np.cumsum(counts * lengths)
    least = np.arange(1, half + 1)
    beside = many[capacity - least] - many[half]
    free = beside * capacity - (long[capacity - least] - long[half])
    small = long[half] - long[least - 1]
    extra = np.maximum(0, -(-(small - free) // capacity))
    return int(max(many[-1] - many[half] + extra.max(initial=0), -(-long[-1] // capacity)))


def _fillings(counts: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, Filling]]:
    """Undominated fillings of ``room``, those with little waste first, each with its waste.

    One is dominated if a free piece could replace one of its pieces, or none, and waste less,
    or could replace two that are as long together.
    """
    free = counts.tolist()
    below = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0)).tolist()
    steps = 0

    def dominated(filling: Filling, waste: int) -> bool:
        used = dict(filling)

        def is_free(length: int) -> bool:
            return length <= room and free[length] > used.get(length, 0)

        pairs = [a + b for i, (a, n) in enumerate(filling) for b, _ in filling[i + (n == 1):]]
        return any(map(is_free, pairs)) or any(
            is_free(longer) for length in (0, *used) for longer in range(length + 1, min(length + waste, room) + 1))

    def fill(left: int, longest: int, least: int, most: int) -> Iterator[tuple[int, Filling]]:
        nonlocal steps
        steps += 1
        length = below[min(left, longest)]
        while length and steps < FILLING_STEPS:
            for n in range(min(free[length], left // length), 0, -1):
                for waste, rest in fill(left - n * length, length - 1, least, most):
                    yield waste, ((length, n), *rest)
            length = below[length - 1]
        if least <= left <= most:
            yield left, ()

    least, most = 0, 0
    while least <= min(room, most_waste):
        steps = 0
        for waste, filling in fill(room, room, least, min(most, most_waste)):
            if not dominated(filling, waste):
                yield waste, filling
        least, most = most + 1, 2 * most + 1


def _best_fit(counts: np.ndarray) -> list[tuple[Filling, int]]:
    """Fill sequences around the largest piece, always with the piece that leaves the least room."""
    counts, packed = counts.copy(), []
    while counts.any():
        below = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))
        room, longest, filling = len(counts) - 1, len(counts) - 1, []
        while length := int(below[min(room, longest)]):
            n = min(int(counts[length]), room // length)
            filling.append((length, n))
            room, longest = room - n * length, length - 1
        times = min(int(counts[length]) // n for length, n in filling)
        for length, n in filling:
            counts[length] -= n * times
        packed.append((tuple(filling), times))
    return packed


def pack_lengths(counts: np.ndarray, tries: int = TRIED_FILLINGS) -> list[tuple[Filling, int]]:
    """Pack ``counts[n]`` pieces of each length n; ``len(counts) - 1`` tokens fit in a sequence.

    Bin completion: each step fills sequences around the largest piece left, with one undominated
    filling for as many sequences as it can, and goes back to the next filling when the waste
    rules out fewer sequences than the best packing so far, at first that of best fit.
    Returns fillings (lengths, each with its number of uses) and how many sequences have each.
    """
    counts, capacity = counts.astype(np.int64), len(counts) - 1
    bound, total = least_sequences(counts), int((counts * np.arange(capacity + 1)).sum())
    best = _best_fit(counts)
    fewest = sum(times for _, times in best)
    levels: list[tuple[Iterator, int]] = []
    taken: list[tuple[Filling, int, int]] = []
    wasted, down = 0, True
    while fewest > bound and tries > 0:
        tries -= 1
        allowed = (fewest - 1) * capacity - total - wasted
        if down and not counts.any():
            best, fewest = [(filling, times) for filling, times, _ in taken], sum(times for _, times, _ in taken)
            down = False
            continue
        if down:
            largest = int(np.flatnonzero(counts)[-1])
            rest = counts.copy()
            rest[largest] -= 1
            levels.append((_fillings(rest, capacity - largest, allowed), largest))
        elif len(taken) == len(levels):
            filling, times, waste = taken.pop()
            for length, n in filling:
                counts[length] += n * times
            wasted -= waste
            continue
        fillings, largest = levels[-1]
        waste, beside = next(fillings, (None, ()))
        if waste is None:
            levels.pop()
            if not levels:
                break
            down = False
            continue
        uses = dict(beside)
        uses[largest] = uses.get(largest, 0) + 1
        times = min(int(counts[length]) // n for length, n in uses.items())
        down = waste * times <= allowed
        if down:
            for length, n in uses.items():
                counts[length] -= n * times
            taken.append((tuple(uses.items()), times, waste * times))
            wasted += waste * times
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by their column ``length``.

    Only how many pieces have each length decides which lengths share a sequence, so the search
    reads a histogram of at most ``capacity`` rows.  Pieces of one length are then numbered
    across all tasks and take their places by number.  Columns of those names are replaced.
    A piece without a length from 1 to ``capacity`` gets no place.
    """
    rows = staged(pieces.select(F.struct(*pieces.drop("sequence_id", "offset").columns).alias("piece"),
                                F.col("length").cast("long").alias("size"), F.monotonically_increasing_id().alias("row")), "pieces")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(rows.where(F.col("size").between(1, capacity)).groupBy("size", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tasks.groupBy("size").agg(F.sum("n").alias("n")).collect():
        counts[row["size"]] = row["n"]

    places, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filling, times in pack_lengths(counts):
        offset = 0
        for length, n in filling:
            places.append((length << 40 | int(used[length]), sequence, offset, length, n))
            used[length] += n * times
            offset += n * length
        sequence += times
    slots = np.array(sorted(places), np.int64).reshape(-1, 5)

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        keys = sizes.to_numpy(zero_copy_only=False) << 40 | numbers.to_numpy(zero_copy_only=False)
        first, sequences, offsets, lengths, uses = slots[np.searchsorted(slots[:, 0], keys, side="right") - 1].T
        return pa.StructArray.from_arrays([pa.array(sequences + (keys - first) // uses),
                                           pa.array(offsets + (keys - first) % uses * lengths)], ["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("size", "task").orderBy("row")) - 1
    before = tasks.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (rows.join(before, ["size", "task"]).withColumn("number", (F.col("before") + within).cast("long"))
              .select("piece.*", place("size", "number").alias("place")).select("*", "place.*").drop("place"))
    unfit = rows.where(~F.coalesce(F.col("size").between(1, capacity), F.lit(False)))
    return placed.unionByName(unfit.select("piece.*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")))
