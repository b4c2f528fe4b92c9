"""Find stretches of text that repeat themselves with a period, and take the repeats out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

from helioguard.llm.ragged import split_words, text_parts

# A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

# Periods up to this one are found by comparing words at that distance, longer ones by minimizers.
SCANNED = 8

# Texts of so many bytes are searched together.
TOGETHER = 1 << 19

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """One hash from two, whose order counts."""
    total = (one + np.uint64(0xD1B54A32D192ED03)) * np.uint64(0x9E3779B97F4A7C15)
    total ^= np.uint64(0xBF58476D1CE4E5B9) * (other + np.uint64(0x94D049BB133111EB))
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xFF51AFD7ED558CCD)
    return total ^ total >> np.uint64(29)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How far from ``at``, in direction ``step``, words equal those one period ahead."""
    last, size = (len(words) - period if step > 0 else -1), 64
    while at != last:
        stop = min(at + size, last) if step > 0 else max(at - size, last)
        places = np.arange(at, stop, step)
        other = np.flatnonzero(words[places] != words[places + period])
        if len(other):
            return at + step * int(other[0])
        at, size = stop, min(2 * size, 1 << 16)
    return at


def _seeds(grams: np.ndarray, window: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of window minima whose hash next returns ``least`` to ``most`` words on, and that distance."""
    minima = _sliding(grams, window, np.minimum)
    around = np.concatenate([np.zeros(window - 1, np.uint64), minima, np.zeros(window - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(around, window, np.maximum) == grams)
    order = chosen[np.argsort(grams[chosen], kind="stable")]
    distance = np.diff(order)
    paired = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (distance >= least) & (distance <= most))
    return order[paired], distance[paired]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts given as word numbers one after another, ``sizes`` words each.

    A run is a stretch with smallest period q of at least LEAST_WORDS words and LEAST_PERIODS
    times q that can't be extended.  Returns rows of text, start in it, length and period.

    For periods above SCANNED there is a row of scales.  That for periods q from a to b hashes all
    stretches of b words.  Inside a run they are equal only at multiples of q, and the window minima
    of one period stand again in the next, since run and windows leave room for both.  So the
    next equal minimum gives the period, and extending it to both sides gives the run.  Equal
    minima are only compared with the next one.
    """
    order = np.argsort(-sizes, kind="stable")  # long texts first: each scale reads only those with room for it
    starts = np.cumsum(sizes) - sizes
    begins = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    placed = -1 - np.arange(int(sizes.sum()) + len(sizes), dtype=np.int64)  # numbers that stand once part the texts
    into = np.arange(len(words)) + np.repeat((begins[np.argsort(order)] - starts), sizes)
    placed[into] = words
    found = []

    for period in range(1, SCANNED + 1):
        same = np.concatenate([[False], placed[period:] == placed[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        found += [(a, b + period, period) for a, b in edges[np.diff(edges)[:, 0] >= max(LEAST_WORDS, LEAST_PERIODS * period) - period]]

    least, reach, hashes = SCANNED + 1, 1, _mixed(placed.view(np.uint64), placed.view(np.uint64))
    while True:
        texts = int(np.searchsorted(-sizes[order], -LEAST_PERIODS * least, side="right"))
        if not texts:
            break
        end = int(begins[texts - 1] + sizes[order[texts - 1]])
        most = least * 7 // 5
        while 2 * reach <= most:
            hashes, reach = _mixed(hashes[:-reach], hashes[reach:]), 2 * reach
        grams = _mixed(hashes[:end - most + 1], hashes[most - reach:end - reach + 1])
        places, periods = _seeds(grams, 2 * least - most, least, most)
        done: dict[int, int] = {}
        for at, period in sorted(zip(places.tolist(), periods.tolist())):
            if at >= done.get(period, 0):
                stop = _reach(placed, at, period, 1)
                start = _reach(placed, at, period, -1) + 1
                done[period] = max(stop, at + 1)
                if stop + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.append((start, stop + period, period))
        least = most + 1

    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    if len(runs):  # of the periods of one stretch the smallest counts
        runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])]
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    rows = np.stack([order[text], runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapse(texts: pa.Array) -> pa.Array:
    """Runs of each text, and the text without the words that repeat an earlier period of a run."""
    words, sizes = split_words(texts.fill_null(""))
    runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
    starts = np.cumsum(sizes) - sizes
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, starts[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(repeats, starts[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept = np.cumsum(repeats[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(RUN_TYPE))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed), collapsed],
                                      ["runs", "collapsed"])


def repeated_runs_column(text: Column) -> Column:
    """Runs of a text and the text without their repeats, as a struct of ``runs`` and ``collapsed``.

    Words stand between ASCII white space.  ``runs`` lists ``start`` (word number from 0), ``length``
    and ``period`` by start, then period.  ``collapsed`` keeps the first period of each run and all
    words outside of runs, one space apart.  Null and empty texts have no runs and an empty
    ``collapsed``; equal texts give equal results.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (_collapse(texts) for texts in text_parts(batch, TOGETHER))

    return collapse(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, then the smallest start and period; null if there is none.

    Ratios of lengths and periods below 2**26 words stay exact in order as doubles.
    """
    ranked = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("ratio"), r["start"].alias("start"),
                                                  r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)
