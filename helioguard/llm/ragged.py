"""Arrays of rows of different lengths in flat numpy arrays, and texts cut into their distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at once; a longer text makes a part of its own.
PART_BYTES = 4 << 20


@dataclass
class Ragged:
    """Rows of ``counts`` values each, one after another in ``values``."""

    values: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        """The given rows, in that order and as often as they are given."""
        ends = np.cumsum(self.counts)
        counts = self.counts[rows]
        shift = np.repeat(ends[rows] - np.cumsum(counts), counts)
        return Ragged(self.values[np.arange(len(shift)) + shift], counts)

    def grouped(self, sizes: np.ndarray) -> Ragged:
        """Join consecutive rows: the first ``sizes[0]`` become the first row, and so on."""
        ends = np.concatenate([[0], np.cumsum(self.counts)])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return Ragged(self.values, np.diff(ends[bounds]))


def choose(mask: np.ndarray, one: Ragged, other: Ragged) -> Ragged:
    """Deal the rows of ``one`` to the places where ``mask`` holds, and those of ``other`` to the rest."""
    if mask.all():
        return one
    if not mask.any():
        return other
    rows = np.where(mask, np.cumsum(mask) - 1, len(one.counts) + np.cumsum(~mask) - 1)
    return Ragged(np.concatenate([one.values, other.values]), np.concatenate([one.counts, other.counts])).take(rows)


def text_parts(texts: pa.Array, limit: int = PART_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into parts of at most ``limit`` bytes, or of one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


def byte_rows(words: pa.Array, widths: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of words as matrices, one for each width that is the least to hold some of them.

    Gives the places of those words, their lengths and their bytes with zeros behind.  Words
    longer than the last width are left out.
    """
    words = words.cast(pa.large_binary())
    starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    lengths = np.diff(starts)
    least = -1
    for width in widths:
        rows = np.flatnonzero((lengths > least) & (lengths <= width))
        least = width
        if len(rows) and len(data):
            columns = np.arange(width)
            inside = columns < lengths[rows, None]
            yield rows, lengths[rows], np.where(inside, data[np.minimum(starts[rows, None] + columns, len(data) - 1)], 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of texts without nulls, and how many each text has."""
    cut = pc.ascii_split_whitespace(texts)
    words = cut.flatten()
    filled = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    sizes = np.diff(ends[np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])])
    return words.filter(filled), sizes
