"""Identify the language of texts by word pieces, summed over all ways to cut a word into them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

# Letters of a word that are worked on at once; longer words take several steps.
WORD_LETTERS = 32

# Documents of each language that the piece probabilities are learned from.
SAMPLE_PER_LANGUAGE = 400
ROUNDS = 3

# Result for texts without a letter.
UNDETERMINED = "und"

# Strings a worker remembers the scores of.
REMEMBERED = 500_000


def public_pieces(model_file: str) -> list[str]:
    """Lower-cased letter pieces of a SentencePiece vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


def _letters(chunk: str) -> str:
    return chunk if chunk.isalpha() else "".join(filter(str.isalpha, chunk))


class PieceModel:
    """Piece probabilities for each language; letters outside the vocabulary share one small piece."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self._index = {p: n + 2 for n, p in enumerate(pieces)}  # 0: no such piece, 1: any other letter
        self.chances = np.full((len(pieces) + 2, len(languages)), 1.0 / (len(pieces) + 1))
        self.chances[0] = 0
        self._longest = max(map(len, pieces), default=1)

    def _cuts(self, words: list[str], start: int = 0) -> np.ndarray:
        """For every end after ``start``, length and word: the number of the piece that ends there."""
        longest, find = max(map(len, words)), self._index.get
        cuts = np.zeros((longest - start + 1, min(longest, self._longest) + 1, len(words)), np.int32)
        for n, word in enumerate(words):
            for end in range(start + 1, len(word) + 1):
                cuts[end - start, 1, n] = find(word[end - 1:end], 1)
                for size in range(2, min(end, self._longest) + 1):
                    if piece := find(word[end - size:end]):
                        cuts[end - start, size, n] = piece
        return cuts

    def _forward(self, cuts: np.ndarray, earlier: np.ndarray | None = None) -> np.ndarray:
        """Chance of every word start, summed over all its cuts into pieces.

        ``earlier`` holds the sums before the first end, if the words go on from there.
        """
        known = 1 if earlier is None else len(earlier)
        sums = np.zeros((known + len(cuts) - 1, cuts.shape[2], len(self.languages)))
        sums[:known] = 1 if earlier is None else earlier
        for end in range(1, len(cuts)):
            for size in range(1, min(known - 1 + end, cuts.shape[1] - 1) + 1):
                sums[known - 1 + end] += sums[known - 1 + end - size] * self.chances[cuts[end, size]]
        return sums

    def _log_chance(self, word: str) -> np.ndarray:
        """Log-probability of one long word.  Its sums are carried on from step to step and scaled up before they vanish."""
        sums, scale = np.ones((1, 1, len(self.languages))), np.zeros(len(self.languages))
        for start in range(0, len(word), WORD_LETTERS):
            context = min(start, self._longest)
            cuts = self._cuts([word[start - context:start + WORD_LETTERS]], context)
            sums = self._forward(cuts, sums)[-self._longest - 1:]
            top = sums.max(axis=(0, 1))
            sums, scale = sums / top, scale + np.log(top)
        return np.log(sums[-1, 0]) + scale

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log-probability of words in every language."""
        out = np.zeros((len(words), len(self.languages)))
        order = sorted((i for i, word in enumerate(words) if len(word) <= WORD_LETTERS), key=lambda i: len(words[i]))
        for at in range(0, len(order), 4096):
            part = order[at:at + 4096]
            sums = self._forward(self._cuts([words[i] for i in part]))
            out[part] = np.log(sums[[len(words[i]) for i in part], np.arange(len(part))])
        for i, word in enumerate(words):
            if len(word) > WORD_LETTERS:
                out[i] = self._log_chance(word)
        return out

    def fit(self, counts: list[Counter]) -> None:
        """Expectation maximisation over the word counts of each language."""
        words = sorted(filter(None, set().union(*counts)), key=len)
        parts = [words[at:at + 4096] for at in range(0, len(words), 4096)]
        cuts = [self._cuts(part) for part in parts]
        langs = np.arange(len(counts))
        for _ in range(ROUNDS):
            expected = np.full(self.chances.shape, 0.01)
            for part, cut in zip(parts, cuts):
                ends, rows = np.array([len(w) for w in part]), np.arange(len(part))
                before = self._forward(cut)
                after = np.zeros_like(before)
                after[ends, rows] = np.array([[c[w] for c in counts] for w in part]) / before[ends, rows]
                for end in range(len(cut) - 1, 0, -1):
                    for size in range(1, min(end, cut.shape[1] - 1) + 1):
                        piece = cut[end, size]
                        onward = after[end] * self.chances[piece]
                        after[end - size] += onward
                        used = (before[end - size] * onward).ravel()
                        cells = (piece[:, None] * len(counts) + langs).ravel()
                        expected += np.bincount(cells, used, expected.size).reshape(expected.shape)
            expected[0] = 0
            self.chances = expected / expected.sum(axis=0)


class _Scores(dict):
    """Table rows of the strings between white space; each is scored once for many texts."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model, self._new = model, []
        self._table = np.zeros((0, len(model.languages) + 1))

    def __missing__(self, chunk: str) -> int:
        self._new.append(chunk)
        self[chunk] = row = len(self)
        return row

    def totals(self, texts: list[str]) -> np.ndarray:
        """For every text its log-probability in each language, then its number of letters."""
        if len(self) > REMEMBERED:
            self.clear()
            self._table = self._table[:0]
        rows = []
        for text in texts:
            chunks = text.lower().split()
            rows.append(np.fromiter(map(self.__getitem__, chunks), np.int32, len(chunks)))
        if self._new:
            self._table = np.concatenate([self._table, self._scored(list(map(_letters, self._new)))])
            self._new = []
        return np.array([self._table[r].sum(axis=0) for r in rows])

    def _scored(self, strings: list[str]) -> np.ndarray:
        known = {word: i for i, word in enumerate(dict.fromkeys(strings))}
        values = self.model.log_chances(list(known))[[known[word] for word in strings]]
        return np.column_stack([values, [len(word) for word in strings]])


def train(docs: DataFrame, learn: Column, pieces: list[str], per_language: int = SAMPLE_PER_LANGUAGE) -> PieceModel:
    """Learn piece probabilities from documents where ``learn`` holds and ``lang`` is not null.

    About ``per_language`` different texts of each language are read, chosen by their hash, and
    each counts once; the driver holds only their word counts.  Long words count in parts.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel(pieces, [UNDETERMINED])
    chosen = F.lit(False)
    for lang in languages:
        share = min(1.0, per_language / max(sizes[lang], 1))
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    counts = {lang: Counter() for lang in languages}
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    sample = (labelled.where(chosen).select("lang", "text").distinct()
              .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= 4 * per_language))
    for row in sample.toLocalIterator():
        for chunk in row.text.lower().split():
            letters = _letters(chunk)
            counts[row.lang].update(letters[at:at + WORD_LETTERS] for at in range(0, max(len(letters), 1), WORD_LETTERS))
    model = PieceModel(pieces, languages)
    model.fit([counts[lang] for lang in languages])
    return model


@lru_cache(maxsize=1)
def _worker_scores(model: Broadcast) -> _Scores:
    """What a worker process remembers from task to task."""
    return _Scores(model.value)


def language_column(docs: DataFrame, model: PieceModel, text: Column) -> Column:
    """Most likely language of a text (``lang``) and its probability (``score``).

    Whole texts are scored, every language equally likely beforehand.  Null texts and those
    without a letter give ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _worker_scores(shared)
        model = scores.model
        for texts in batches:
            names, sure = [], []
            for at in range(0, len(texts), 1000):
                for row in scores.totals([t or "" for t in texts[at:at + 1000].to_pylist()]):
                    chances, letters = row[:-1], row[-1]
                    best = int(np.argmax(chances))
                    names.append(model.languages[best] if letters else UNDETERMINED)
                    sure.append(1 / np.exp(chances - chances[best]).sum() if letters else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

    return identify(text)
