"""Packing, run detection and hard negatives on small made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helioguard.llm import hard_negatives, packing, periodic

VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARY, reason="TOKENIZER_DIR names no folder")


def fewest(pieces, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            rest = list(rooms)
            rest[rest.index(room)] -= pieces[i]
            place(i + 1, rest)
        place(i + 1, [*rooms, capacity - pieces[i]])

    pieces.sort(reverse=True)
    place(0, [])
    return best


def packed(counts):
    """Number of sequences of a packing, after seeing that it holds every piece and that all fit."""
    used = np.zeros_like(counts)
    found = packing.pack_lengths(counts)
    for filling, times in found:
        assert sum(length * n for length, n in filling) < len(counts)
        for length, n in filling:
            used[length] += n * times
    assert (used == counts).all()
    return sum(times for _, times in found)


def test_packings_need_as_few_sequences_as_possible():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 20, 31])
        pieces = [rng.randint(1, capacity) for _ in range(rng.randint(0, 10))]
        counts = np.bincount(np.array(pieces, int), minlength=capacity + 1)
        assert packing.least_sequences(counts) <= fewest(pieces, capacity) == packed(counts)
    # Pieces that fill four sequences exactly, in one way only.
    hard = np.bincount([44, 44, 24, 24, 22, 22, 21, 21, 17, 17, 17, 17, 8, 8, 6, 6], minlength=101)
    assert packed(hard) == packing.least_sequences(hard)
    assert packed(np.zeros(11, int)) == 0


@needs_vocabulary
def test_every_token_has_one_place(spark):
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "a b", "a b", "word " * 50, *("some words " * n for n in range(40)), "long text " * 700]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    rows = packing.pack(packing.token_pieces(docs, path, capacity=64), capacity=64).collect()
    ids, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(ids.setdefault(r.doc_id, [])) == r.start and len(r.ids) == 4 * r.length
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {n: library.encode(t or "", add_special_tokens=False).ids + [0] for n, t in enumerate(texts)}
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) == -(-sum(map(len, ids.values())) // 64)
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0
    odd = packing.pack(spark.createDataFrame([(None, "x"), (0, "x"), (99, "x"), (5, None)], "length int, sequence_id string"), capacity=10)
    assert sorted((r.length or 0, r.sequence_id) for r in odd.collect() if r.length != 5) == [(0, None), (0, None), (99, None)]


def test_runs_of_odd_texts(spark):
    word = " ".join("abcdefghijkl") + " "
    texts = {1: None, 2: "", 3: word * 3, 4: "x " * 23, 5: "x " * 24, 6: "start " + word * 5 + "a b end", 7: "long " * 100_000, 8: word * 2}
    docs = spark.createDataFrame([(n, t, "clash") for n, t in texts.items()], "doc_id long, text string, runs string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", periodic.repeated_runs_column(F.col("text")).alias("found")).collect()}
    runs = {n: [tuple(run) for run in f.runs] for n, f in found.items()}
    assert runs == {1: [], 2: [], 3: [(0, 36, 12)], 4: [], 5: [(0, 24, 1)], 6: [(1, 62, 12)], 7: [(0, 100_000, 1)], 8: []}
    assert [found[n].collapsed for n in (1, 3, 5, 6, 7)] == ["", word.strip(), "x", f"start {word}end", "long"]


def test_negatives_of_small_tables(spark, monkeypatch):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0, "a"), (2, [0.9, 0.1], 0, "a"), (3, [0.8], 1, "a"), (4, [0.1, 0.9], 1, "a"),
                                     (5, None, 1, "a"), (6, [0.9, 0.1], None, "a")], "vec_id long, embedding array<float>, label int, row string")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 256 * 230, 256 * 204)]
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 5).count() == 0


def test_closed_leaves_hold_nothing_wanted():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(20_000, 3)) * 50
    tree = hard_negatives.SplitTree(rows[:5000], len(rows), 3, float(np.sqrt((rows ** 2).sum(axis=1).max())))
    leaf, passed = tree.descend(tree.lifted(rows))
    for number, distances, side in passed:
        for child in np.unique(side):
            tree.nodes[number].least[:, child] = distances[side == child].min(axis=0)
            tree.nodes[number].most[:, child] = distances[side == child].max(axis=0)
    searches = rows[:200]
    scores = searches @ rows.T
    high = np.quantile(scores, 0.999, axis=1)
    low = high * 0.95
    opened = set(zip(*map(np.ndarray.tolist, tree.open_leaves(searches, low, high))))
    wanted = {(s, leaf[r]) for s, r in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))}
    assert wanted <= opened and len(opened) < 0.8 * tree.leaves * len(searches)


def test_searches_that_visit_every_leaf_come_in_small_batches():
    rows = np.random.default_rng(4).normal(size=(20_000, 3))
    tree = hard_negatives.SplitTree(rows[:10_000], 400_000, 3, 10.0)
    for node in tree.nodes:  # ranges that rule out nothing
        node.least[:], node.most[:] = 0, np.inf
    tree.blocks = np.ones(tree.leaves, np.int64)
    n = 1_000
    searches = pa.record_batch({"search": pa.array(np.arange(n)), "point": pa.array(rows[:n].tolist()),
                                "low": pa.array(np.full(n, -np.inf)), "high": pa.array(np.full(n, np.inf))})
    visited = list(hard_negatives.visited_blocks(searches, tree, True))
    assert tree.leaves > 50 and max(map(len, visited)) <= hard_negatives.BLOCK_SEARCHES
    pairs = {pair for batch in visited for pair in zip(batch["search"].to_pylist(), batch["leaf"].to_pylist())}
    assert len(pairs) == sum(map(len, visited)) == n * tree.leaves
