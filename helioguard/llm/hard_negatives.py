"""Mine hard negatives: vectors of other labels that score a little below an anchor's positives.

Vectors are found through a multiway tree of split points.  A row belongs to the nearest split
point of each node on its way down.  Each split point keeps the least and largest distance to the
rows of every sibling's subtree, and a search leaves out siblings whose range rules out all
distances that it asks for.  What is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from helioguard.llm.common import staged

# The tree: split points of a node, rows a leaf should hold, and most rows it is fitted on.
SPLITS = 8
LEAF_ROWS = 2_048
SAMPLE_ROWS = 20_000

# Rows and searches that one group compares; larger leaves and sets of searches are divided.
BLOCK_ROWS = 8_192
BLOCK_SEARCHES = 4_096

# Searches that are compared with a block at once.
TOGETHER = 256


@dataclass
class Node:
    """Split points, and for each of them its child: the number of a node, or -1 less that of a leaf.

    ``least`` and ``most`` hold the distances from each split point to the rows of each child.
    """

    points: np.ndarray
    children: list[int]
    least: np.ndarray
    most: np.ndarray


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    squares = (one * one).sum(axis=1)[:, None] + (other * other).sum(axis=1) - 2 * one @ other.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of equal length, with zeros behind shorter ones."""
    lengths = pc.list_value_length(points).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(points), size))
    rows[np.arange(size) < lengths[:, None]] = points.flatten().to_numpy(zero_copy_only=False)
    return rows


class SplitTree:
    """The tree over vectors of ``size`` components whose squares sum to at most ``reach`` squared.

    A further component brings every row to the length ``reach``.  From a search, which has
    zero there, a smaller distance then means a larger inner product and the reverse.
    """

    def __init__(self, sample: np.ndarray, rows: int, size: int, reach: float, seed: int = 5):
        self.size, self.reach, self.leaves, self.nodes = size, reach, 0, []
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(self.lifted(sample), rows / max(len(sample), 1))

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.reach ** 2 - (rows * rows).sum(axis=1), 0))
        return np.concatenate([rows, rest[:, None]], axis=1)

    def _grow(self, sample: np.ndarray, each: float) -> int:
        if len(sample) * each > LEAF_ROWS and len(sample) >= 4 * SPLITS:
            chosen = [int(self._rng.integers(len(sample)))]
            nearest = _distances(sample, sample[chosen])[:, 0]
            while len(chosen) < SPLITS and nearest.max() > 1e-6 * (1 + self.reach):  # always the row farthest from those chosen
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
            if (n := len(chosen)) > 1:
                # A child without rows keeps ranges that rule out everything.
                node = Node(sample[chosen], [], np.full((n, n), np.inf), np.full((n, n), -np.inf))
                self.nodes.append(node)
                number, side = len(self.nodes) - 1, _distances(sample, node.points).argmin(axis=1)
                node.children = [self._grow(sample[side == i], each) for i in range(n)]
                return number
        self.leaves += 1
        return -self.leaves

    def descend(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """The leaf of each lifted row.  Also, for each node passed: its number, all distances there and the children taken."""
        leaf, passed, todo = np.zeros(len(rows), np.int64), [], [(self.root, np.arange(len(rows)))]
        while todo:
            number, at = todo.pop()
            if number < 0:
                leaf[at] = -1 - number
            elif len(at):
                distances = _distances(rows[at], self.nodes[number].points)
                side = distances.argmin(axis=1)
                passed.append((number, distances, side))
                todo += [(child, at[side == i]) for i, child in enumerate(self.nodes[number].children)]
        return leaf, passed

    def open_leaves(self, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of search and leaf that may hold a row whose inner product with the search's point is in its window."""
        lifted = np.concatenate([points, np.zeros((len(points), 1))], axis=1)
        squares = (points * points).sum(axis=1) + self.reach ** 2
        slack = 1e-6 * (1 + np.sqrt(squares))  # keeps rounding from closing a leaf
        inner, outer = (np.sqrt(np.maximum(squares - 2 * np.clip(s, -squares, squares), 0)) for s in (high, low))
        found, todo = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], [(self.root, np.arange(len(points)))]
        while todo:
            number, at = todo.pop()
            if number < 0:
                found.append((at, np.full(len(at), -1 - number)))
            elif len(at):
                node = self.nodes[number]
                distances = _distances(lifted[at], node.points)[:, :, None]
                near = np.maximum(distances - node.most, node.least - distances).max(axis=1)  # no row of the child is nearer
                far = (distances + node.most).min(axis=1)  # and none is farther
                is_open = (near <= (outer + slack)[at, None]) & (far >= (inner - slack)[at, None])
                todo += [(child, at[is_open[:, i]]) for i, child in enumerate(node.children)]
        return tuple(map(np.concatenate, zip(*found)))


def build_index(vectors: DataFrame, scale: int = 256) -> tuple[DataFrame, SplitTree]:
    """Put every usable vector into its leaf; returns the rows and the tree.

    Each component x becomes floor(scale * x).  Rows with a null label or vector, or with a null or
    non-finite component, take no part.  The tree is fitted on at most about SAMPLE_ROWS rows, while
    its ranges cover all.  The rows have a number ``row`` of their own, so ids may repeat.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = staged(vectors.where(F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
                  .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id"), F.col("label").cast("long").alias("label"),
                          scaled.alias("point")), "vectors")
    square = F.aggregate("point", F.lit(0.0), lambda total, x: total + x * x)
    n, size, reach = rows.agg(F.count(F.lit(1)), F.max(F.size("point")), F.max(square)).first()
    share = int(1_000_000 * min(1.0, SAMPLE_ROWS / max(n, 1))) + 1
    sample = (rows.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < share).select("point").limit(2 * SAMPLE_ROWS).toArrow()
              .column(0).combine_chunks())
    tree = SplitTree(_matrix(sample, size or 0), n, size or 0, float(np.sqrt(reach or 0)))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    @F.arrow_udf("long")
    def leaf(points: pa.Array) -> pa.Array:
        tree = shared.value
        return pa.array(tree.descend(tree.lifted(_matrix(points, tree.size)))[0])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for batch in batches:
            found = [(number, i, j, *(pick(distances[side == j, i]) for pick in (np.min, np.max)))
                     for number, distances, side in tree.descend(tree.lifted(_matrix(batch.column(0), tree.size)))[1]
                     for j in np.unique(side).tolist() for i in range(distances.shape[1])]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["node", "split", "child", "least", "most"])

    ranges = (rows.select("point").mapInArrow(measure, "node long, split long, child long, least double, most double")
              .groupBy("node", "split", "child").agg(F.min("least").alias("least"), F.max("most").alias("most")))
    for r in ranges.collect():  # SPLITS squared for each node at most
        tree.nodes[r.node].least[r.split, r.child], tree.nodes[r.node].most[r.split, r.child] = r.least, r.most
    placed = staged(rows.withColumn("leaf", leaf("point")), "leaves")
    blocks = np.zeros(tree.leaves, np.int64)
    for r in placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("n")).collect():
        blocks[r.leaf] = r.n
    tree.blocks = blocks
    return placed.withColumn("block", F.pmod(F.xxhash64("row"), F.get(F.lit(blocks), F.col("leaf").cast("int")))), tree


def visited_blocks(searches: pa.RecordBatch, tree: SplitTree, widely: bool) -> Iterator[pa.RecordBatch]:
    """Each search once for every block that it visits: those of its own leaf or, ``widely``, of all open leaves.

    A search may visit every leaf, so they come in batches of at most BLOCK_SEARCHES rows.
    """
    for first in range(0, len(searches), TOGETHER):
        batch = searches.slice(first, TOGETHER)
        points = _matrix(batch["point"], tree.size)
        if widely:
            search, leaf = tree.open_leaves(points, batch["low"].to_numpy(), batch["high"].to_numpy())
        else:
            search, leaf = np.arange(len(points)), tree.descend(np.pad(points, ((0, 0), (0, 1))))[0]
        times = tree.blocks[leaf]
        block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        search, leaf = np.repeat(search, times), np.repeat(leaf, times)
        for at in range(0, len(search), BLOCK_SEARCHES):
            part = slice(at, at + BLOCK_SEARCHES)
            visited = batch.take(pa.array(search[part]))
            yield pa.record_batch([*visited.columns, pa.array(leaf[part]), pa.array(block[part])],
                                  [*visited.schema.names, "leaf", "block"])


def _compare(rows: pa.Table, searches: pa.Table, size: int, k: int) -> pa.Table:
    """The ``k`` best rows of one block for each search: larger scores first, then smaller ids."""
    rows, found = rows.sort_by("vec_id"), []
    points, labels, numbers = _matrix(rows["point"].combine_chunks(), size), rows["label"].to_numpy(), rows["row"].to_numpy()
    for at in range(0, len(searches) if len(rows) else 0, TOGETHER):
        part = searches.slice(at, TOGETHER)
        anchors = part["anchor"].to_numpy()
        _, first, again = np.unique(anchors, return_index=True, return_inverse=True)
        scores = (_matrix(part["point"].combine_chunks().take(pa.array(first)), size) @ points.T)[again]
        low, high, label, same = (part[name].to_numpy()[:, None] for name in ("low", "high", "label", "same"))
        fits = (scores >= low) & (scores <= high) & ((labels == label) == same) & (numbers != anchors[:, None])
        scores[~fits] = -np.inf
        if len(rows) > k:
            fits &= scores >= np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k, None]
        search, row = np.nonzero(fits)
        order = np.lexsort((row, -scores[search, row], search))
        search, row = search[order], row[order]
        kept = np.arange(len(search)) - np.searchsorted(search, search) < k
        search, row = search[kept], row[kept]
        found.append(pa.table({"search": part["search"].take(pa.array(search)), "row": pa.array(numbers[row]),
                               "vec_id": rows["vec_id"].take(pa.array(row)), "score": pa.array(scores[search, row].astype(np.int64))}))
    if found:
        return pa.concat_tables(found)
    return pa.table({"search": searches["search"].slice(0, 0), "row": rows["row"].slice(0, 0),
                     "vec_id": rows["vec_id"].slice(0, 0), "score": rows["row"].slice(0, 0)})


def best_rows(rows: DataFrame, tree: SplitTree, searches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each search, with their ``rank`` from 1.

    ``searches`` has ``search`` (its number), ``anchor`` (the row it starts from and never finds),
    ``point``, ``label``, ``same`` (whether that label is wanted or ruled out), and ``low`` and ``high``, the
    scores it accepts.  The leaf of the point itself gives k scores at first, below which nothing can
    count any more; then all leaves that the remaining window leaves open are compared.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tree)
    parts = searches.count() // BLOCK_SEARCHES + 1
    result = StructType([StructField("search", LongType()), StructField("row", LongType()), rows.schema["vec_id"],
                         StructField("score", LongType())])

    def compared(searches: DataFrame, widely: bool) -> DataFrame:
        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from visited_blocks(batch, shared.value, widely)

        schema = StructType([*searches.schema, StructField("leaf", LongType()), StructField("block", LongType())])
        visited = searches.mapInArrow(visits, schema).withColumn("part", F.pmod(F.xxhash64("search"), F.lit(parts)))
        dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        keys = ["leaf", "block", "part"]
        return dealt.groupBy(*keys).cogroup(visited.groupBy(*keys)).applyInArrow(
            lambda block, searches: _compare(block, searches, tree.size, k), result)

    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id", "row")
    least = (compared(searches, False).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
             .select("search", F.col("score").alias("reached")))
    narrowed = searches.join(least, "search", "left").withColumn("low", F.greatest("low", "reached")).drop("reached")
    return compared(narrowed, True).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses anchors by those columns.  Scores are
    inner products of components floor(scale * x).  An anchor's positives are the best other rows
    of its label.  Its negatives for one of them are the best rows of other labels that score
    from ``least_percent`` percent of the positive's score up to all of it.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.  Ties go to
    the smaller id.  Rows with a null label, vector or component, or one that isn't finite, take no part;
    shorter vectors count as filled up with zeros.  Repeated rows are vectors of their own.  A
    positive score below zero leaves no room for negatives; an empty table gives none.
    """
    rows, tree = build_index(vectors, scale)
    anchors = rows.where(F.coalesce(is_anchor, F.lit(False)))
    anything = F.lit(float("inf"))
    searches = staged(anchors.select(F.col("row").alias("search"), F.col("row").alias("anchor"), "label", F.lit(True).alias("same"),
                                     (-anything).alias("low"), anything.alias("high"), "point"), "searches")
    found = best_rows(rows, tree, searches, positives).select(
        F.col("search").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = staged(found.where("positive_score >= 0").join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
                   .withColumn("search", F.monotonically_increasing_id()), "positives")
    windows = staged(pairs.join(searches.select("anchor", "label", "point"), "anchor").select(
        "search", "anchor", "label", F.lit(False).alias("same"), F.ceil(F.col("positive_score") * least_percent / 100).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"), "point"), "windows")
    return best_rows(rows, tree, windows, negatives).join(pairs.drop("anchor"), "search").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
