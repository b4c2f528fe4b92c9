"""Score texts for toxicity with a small convolutional network over hashed words, trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from helioguard.llm.ragged import text_parts

# Rows of the word table (0 is padding), numbers for each word, filters of each width.
BUCKETS = 1 << 20
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8

# Labelled documents the network is fitted on at most.
TRAINING_ROWS = 6_000
EPOCHS = 6
BATCH = 64

LETTERS = re.compile(r"[\W\d_]+")


def word_numbers(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the table rows of its words, then padding for the widest filter.

    A word is what stands between white space, in lower case and without other characters than letters.
    """
    for part in text_parts(texts):
        cut = pc.utf8_split_whitespace(pc.utf8_lower(part.fill_null("")))
        chunks = cut.flatten().dictionary_encode()
        words = [LETTERS.sub("", chunk) for chunk in chunks.dictionary.to_pylist()]
        numbers = np.array([1 + crc32(word.encode()) % (BUCKETS - 1) if word else 0 for word in words], np.int32)
        placed, ends = numbers[chunks.indices.to_numpy()], np.cumsum(pc.list_value_length(cut).to_numpy())
        for ids in np.split(placed, ends)[:-1]:
            yield np.concatenate([ids, np.zeros(max(WIDTHS), np.int32)])


@dataclass
class ToxicityModel:
    """Word vectors, filters, output weights, and the score from which a language's text is toxic."""

    words: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    @staticmethod
    def empty(seed: int = 7) -> ToxicityModel:
        rng, n = np.random.default_rng(seed), FILTERS * len(WIDTHS)
        filters = {w: rng.normal(0, 0.2, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        for f in filters.values():
            f[0, :2] = 1  # two filters of each width start from the words' log-odds
        return ToxicityModel(np.zeros((BUCKETS, SIZE), np.float32), filters, np.full(n, -0.5, np.float32),
                             rng.uniform(0.1, 0.4, n).astype(np.float32), -2.0)

    def pooled(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter in every text, and the place where it stands."""
        tops, places = [], []
        for ids in numbers:
            best, where = np.full(FILTERS * len(WIDTHS), -np.inf, np.float32), np.zeros(FILTERS * len(WIDTHS), np.int64)
            for at in range(0, len(ids) - max(WIDTHS) + 1, 16384):  # bounds the memory of very long texts
                part = self.words[ids[at:at + 16384 + max(WIDTHS) - 1]]
                n = len(part) - max(WIDTHS) + 1
                heard = np.concatenate([sum(part[i:i + n] @ f[i * SIZE:(i + 1) * SIZE] for i in range(w))
                                        for w, f in self.filters.items()], axis=1)
                top = heard.argmax(axis=0)
                value = heard[top, np.arange(len(top))]
                where = np.where(value > best, top + at, where)
                best = np.maximum(best, value)
            tops.append(best)
            places.append(where)
        return np.array(tops), np.array(places)

    def loudest(self, ids: np.ndarray) -> np.ndarray:
        """Largest response of every filter in one text, from one product for all filter rows."""
        rows = np.concatenate([f[i * SIZE:(i + 1) * SIZE] for w, f in self.filters.items() for i in range(w)], axis=1)
        best = np.full(FILTERS * len(WIDTHS), -np.inf, np.float32)
        for at in range(0, len(ids) - max(WIDTHS) + 1, 16384):
            heard = self.words[ids[at:at + 16384 + max(WIDTHS) - 1]] @ rows
            n, used, tops = len(heard) - max(WIDTHS) + 1, 0, []
            for width in WIDTHS:
                total = heard[:n, used:used + FILTERS]
                for i in range(1, width):
                    total = total + heard[i:i + n, used + i * FILTERS:used + (i + 1) * FILTERS]
                used += width * FILTERS
                tops.append(total.max(axis=0))
            best = np.maximum(best, np.concatenate(tops))
        return best

    def score(self, ids: np.ndarray) -> float:
        """Probability that a text of these word numbers is toxic."""
        heard = np.maximum(self.loudest(ids) + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(heard @ self.weights + self.offset, -30, 30))))


def _fit(numbers: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train by gradient descent; word vectors start from each word's log-odds of toxic texts."""
    model, rng = ToxicityModel.empty(seed), np.random.default_rng(seed)
    seen = np.ones((2, BUCKETS), np.float32)
    for ids, label in zip(numbers, toxic):
        seen[int(label), np.unique(ids)] += 1
    odds = np.log(seen[1] / (toxic.sum() + 2)) - np.log(seen[0] / (len(toxic) - toxic.sum() + 2))
    base = np.log((len(toxic) - toxic.sum() + 2) / (toxic.sum() + 2))  # odds of a word never seen
    model.words[:, 0] = np.clip(odds - base, -2, 4)
    model.words[0] = 0
    model.words[1:, 1:] = 0.05 * rng.standard_normal((BUCKETS - 1, SIZE - 1), np.float32) * (seen.sum(0)[1:, None] > 2)

    squares = {name: 1e-4 for name in ("words", "bias", "weights", "offset", *WIDTHS)}
    squares["words"] = np.full(BUCKETS, 1e-4, np.float32)

    def step(name, gradient, rate=0.05):
        squares[name] = squares[name] + gradient * gradient
        return rate * gradient / np.sqrt(squares[name])

    for _ in range(EPOCHS):
        order = rng.permutation(len(numbers))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            own = [numbers[i] for i in rows]
            top, places = model.pooled(own)
            heard = np.maximum(top + model.bias, 0)
            error = (1 / (1 + np.exp(-np.clip(heard @ model.weights + model.offset, -30, 30))) - toxic[rows]) / len(rows)
            back = np.outer(error, model.weights) * (heard > 0)
            for n, (width, f) in enumerate(list(model.filters.items())):
                part = slice(n * FILTERS, (n + 1) * FILTERS)
                ids = np.array([[own[r][p:p + width] for p in places[r, part]] for r in range(len(own))])
                g, seen_at = back[:, part], model.words[ids].reshape(len(own), FILTERS, width * SIZE)
                pull = (g[:, :, None] * f.T[None]).reshape(-1, SIZE)
                flat = ids.reshape(-1)
                np.add.at(squares["words"], flat, (pull * pull).mean(axis=1))
                np.subtract.at(model.words, flat, 0.05 * pull / np.sqrt(squares["words"][flat])[:, None])
                model.filters[width] = f - step(width, np.einsum("rf,rfd->df", g, seen_at))
            model.words[0] = 0
            model.bias = model.bias - step("bias", back.sum(axis=0))
            model.weights = model.weights - step("weights", heard.T @ error)
            model.offset = float(model.offset - step("offset", error.sum()))
    return model


def _threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold of the best F1, in the middle between the scores on both sides of it."""
    order = np.argsort(-scores)
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + max(toxic.sum(), 1))))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def train(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled documents where ``learn`` holds, at most about ``rows``, chosen by a hash of doc_id.

    A fifth of them is held back to calibrate a threshold for each language with at least
    20 toxic texts there; others use the common one.  Repeated texts count once.
    """
    labelled = (docs.where(learn & F.col("text").isNotNull()).select("doc_id", "lang", "text")
                .join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id"))
    share = int(1_000_000 * min(1.0, rows / max(labels.count(), 1))) + 1
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).limit(2 * rows)
    sample = list({r.text: r for r in chosen.toLocalIterator()}.values())
    sample.sort(key=lambda r: crc32(r.text.encode()))
    toxic, langs = np.array([r.toxic for r in sample], float), np.array([r.lang or "" for r in sample])
    numbers = list(word_numbers(pa.array([r.text for r in sample], pa.string())))
    del sample  # from here on only numbers are held
    if not 0 < toxic.sum() < len(toxic):
        model = ToxicityModel.empty()
        model.offset = -30.0 if not toxic.sum() else 30.0
        return model
    held = np.arange(len(numbers)) % 5 == 0
    model = _fit([ids for ids, h in zip(numbers, held) if not h], toxic[~held])
    scores, langs = np.array([model.score(ids) for ids, h in zip(numbers, held) if h]), langs[held]
    if toxic[held].sum():
        model.threshold = _threshold(scores, toxic[held])
        model.thresholds = {str(lang): _threshold(scores[langs == lang], toxic[held][langs == lang])
                            for lang in np.unique(langs) if toxic[held][langs == lang].sum() >= 20}
    return model


def toxicity_column(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """Toxicity score of a text between 0 and 1, from its whole text alone; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            found = [model.score(ids) for ids in word_numbers(batch)]
            yield pa.array(found, pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the documents whose score stays below the threshold of their language.

    Null texts count as empty.  A null language, or one with too few toxic texts to calibrate, has
    the common threshold.  An empty table stays empty.
    """
    limit = F.lit(model.threshold)
    for lang, threshold in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return docs.where(toxicity_column(docs, model, F.col("text")) < limit)
