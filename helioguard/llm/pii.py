"""Find personal data in texts by exact patterns and a character-level LSTM with CRF transitions, trained in numpy."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, place of the kind in KINDS

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A single card number, whatever stands beside it and whether its check digit is right or not.
ONE_CARD = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")
AT = re.compile(r"@|[(\[]at[)\]]")

# An address has at most 64 characters before its at sign and 255 after it.
BEFORE, AFTER = re.compile(r"\S{0,64}\Z"), re.compile(r"\S{0,255}")


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the ones before it."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Emails, IPv4 addresses, card numbers and phone numbers, in order of start and kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, free := domain.end(), 0))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


# Characters fall into classes: each ASCII sign for itself, letters by case, digits, white
# space, and everything else.
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES = len(SIGNS) + 6
_CLASS_OF = np.full(128, len(SIGNS) + 5, np.uint8)
for _n in range(128):
    _c = chr(_n)
    _CLASS_OF[_n] = (SIGNS.index(_c) if _c in SIGNS else len(SIGNS) + (
        0 if _c.isdigit() else 1 if _c in "abcdef" else 2 if _c.islower() else 3 if _c.isupper() else 4 if _c.isspace() else 5))

# Windows overlap by half.  A character's scores count more the nearer it is to a window's middle.
STRIDE = 48
WINDOW = 2 * STRIDE
MIDDLE = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0
HIDDEN = 16
TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind

# Documents that the network is fitted on at most, and its steps.
TRAINING_ROWS = 3_000
TRAINING_WINDOWS = 40  # of each text, drawn from all of it
STEPS, BATCH = 250, 48

TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")

# Windows that are scored together.
SCORED = 512


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS_OF[np.minimum(codes, 127)]


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign.

    Personal data of every kind has one, so windows without are outside by definition.
    """
    starts, at = [], 0
    while found := TRIGGER.search(text, at):
        last = found.start() // STRIDE
        starts += [n * STRIDE for n in (last - 1, last) if n >= 0 and (not starts or n * STRIDE > starts[-1])]
        at = (last + 1) * STRIDE
    return starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Bidirectional LSTM over character classes, with CRF scores between neighbouring tags."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.p = {f"in{d}": rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN)) for d in (0, 1)}
        self.p |= {f"re{d}": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)) for d in (0, 1)}
        self.p |= {"out": rng.normal(0, 0.2, (2 * HIDDEN, TAGS)), "bias": np.zeros(TAGS), "move": np.zeros((TAGS, TAGS))}
        for d in (0, 1):
            self.p[f"in{d}"][:, HIDDEN:2 * HIDDEN] += 1  # remember at first
        # Inside a kind only follows its own begin or inside.
        self.barred = np.zeros((TAGS, TAGS))
        for kind in range(len(KINDS)):
            inside = 2 + 2 * kind
            self.barred[:, inside] = -1e4
            self.barred[inside - 1:inside + 1, inside] = 0

    def _run(self, x: np.ndarray, d: int) -> tuple[np.ndarray, list]:
        """States of one direction for classes ``x`` (time, rows), and what the way back needs."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, steps = np.zeros((len(x), x.shape[1], HIDDEN)), []
        for t in range(len(x)) if d == 0 else range(len(x) - 1, -1, -1):
            z = self.p[f"in{d}"][x[t]] + h @ self.p[f"re{d}"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, c_before = h, c
            c = f * c + i * new
            h = o * np.tanh(c)
            states[t] = h
            steps.append((t, before, c_before, i, f, o, new, c))
        return states, steps

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        runs = [self._run(x, d) for d in (0, 1)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, [r[1] for r in runs]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log-likelihood for ``tags`` (time, rows)."""
        scores, states, steps = self._scores(x)
        move, rows = self.p["move"] + self.barred, np.arange(x.shape[1])

        def total(a, axis):
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(x)):
            ahead[t] = total(ahead[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(len(x) - 2, -1, -1):
            back[t] = total(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        whole = total(ahead[-1], 1)
        error = np.exp(ahead + back - whole[None, :, None])
        moved = np.zeros((TAGS, TAGS))
        for t in range(1, len(x)):
            moved += np.exp(ahead[t - 1][:, :, None] + move + (scores[t] + back[t])[:, None, :] - whole[:, None, None]).sum(0)
            np.subtract.at(moved, (tags[t - 1], tags[t]), 1)
            error[t, rows, tags[t]] -= 1
        error[0, rows, tags[0]] -= 1
        g = {"move": moved, "bias": error.sum((0, 1)), "out": np.einsum("tbh,tbk->hk", states, error)}
        onto = error @ self.p["out"].T
        for d in (0, 1):
            g[f"in{d}"], g[f"re{d}"] = np.zeros_like(self.p[f"in{d}"]), np.zeros_like(self.p[f"re{d}"])
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t, before, c_before, i, f, o, new, c in reversed(steps[d]):
                dh = dh + onto[t][:, d * HIDDEN:(d + 1) * HIDDEN]
                held = np.tanh(c)
                dc = dc + dh * o * (1 - held ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * held * o * (1 - o),
                                     dc * i * (1 - new ** 2)], axis=1)
                np.add.at(g[f"in{d}"], x[t], dz)
                g[f"re{d}"] += before.T @ dz
                dh, dc = dz @ self.p[f"re{d}"].T, dc * f
        return g

    def fit(self, windows: np.ndarray, tags: np.ndarray, seed: int = 5) -> None:
        """Adam over random batches of windows (rows, time)."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = rng.integers(0, len(windows), BATCH)
            for k, g in self.gradients(windows[rows].T, tags[rows].T).items():
                g = g / BATCH
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] = self.p[k] - 0.03 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        """Scores of every tag for the characters of ``windows`` (rows, time)."""
        return np.concatenate([self._scores(windows[at:at + SCORED].T)[0].transpose(1, 0, 2)
                               for at in range(0, len(windows), SCORED)])

    def best_paths(self, scores: np.ndarray) -> np.ndarray:
        """Most likely tags (rows, time) under scores of (time, rows, tags)."""
        move = self.p["move"] + self.barred
        best, came = scores[0] + self.barred[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + move
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags, rows = np.zeros(scores.shape[:2], np.int8), np.arange(scores.shape[1])
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, rows, tags[t]]
        return tags.T


def _cut(values: np.ndarray, starts: Sequence[int], fill: int) -> np.ndarray:
    padded = np.concatenate([values, np.full(WINDOW, fill, values.dtype)])
    return np.array([padded[s:s + WINDOW] for s in starts], dtype=values.dtype).reshape(-1, WINDOW)


def _joined(scores: np.ndarray) -> np.ndarray:
    """One score for each character of a stretch of windows: the weighted mean where two overlap."""
    total, weight = np.zeros((len(scores) + 1, STRIDE, TAGS)), np.zeros((len(scores) + 1, STRIDE, 1))
    halves = (scores * MIDDLE[:, None]).reshape(-1, 2, STRIDE, TAGS)
    for half, rows in enumerate((slice(None, -1), slice(1, None))):
        total[rows] += halves[:, half]
        weight[rows] += MIDDLE.reshape(2, STRIDE, 1)[half]
    return (total / weight).reshape(-1, TAGS)


def _stretches(text: str) -> list[tuple[int, int]]:
    """Start and number of windows of every stretch of windows that overlap."""
    found: list[tuple[int, int]] = []
    for start in window_starts(text):
        if found and start == found[-1][0] + found[-1][1] * STRIDE:
            found[-1] = (found[-1][0], found[-1][1] + 1)
        else:
            found.append((start, 1))
    return found


def plausible(piece: str, kind: int) -> bool:
    """Whether what the tagger marked can be of its kind: an at sign in some form, or the right digits."""
    numbers = re.findall("[0-9]+", piece)
    digits = "".join(numbers)
    if kind == 0:
        return AT.search(piece, 1, len(piece) - 3) is not None
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    The scores of overlapping windows are joined, and each stretch of them is decoded as one path, so
    a span is never cut where a window ends.  One that reaches an end of its stretch goes on to
    the end of the word.  Spans don't overlap.
    """
    spans: list[list[Span]] = [[] for _ in texts]
    places = sorted(((count, n, start) for n, text in enumerate(texts) for start, count in _stretches(text)))
    classes = {n: char_classes(texts[n]) for _, n, _ in places}
    while places:
        # Stretches of about the same length go together; a very long one goes alone.
        size = max(SCORED // places[-1][0], 1)
        places, part = places[:-size], places[-size:]
        windows = [_cut(classes[n][start:start + (count + 1) * STRIDE], range(0, count * STRIDE, STRIDE), CLASSES - 2)
                   for count, n, start in part]
        scored = np.split(tagger.window_scores(np.concatenate(windows)), np.cumsum([count for count, _, _ in part])[:-1])
        scores = np.full(((part[-1][0] + 1) * STRIDE, len(part), TAGS), -1e4)
        scores[:, :, 0] = 0  # outside, after the end of a stretch
        for row, own in enumerate(scored):
            scores[:(len(own) + 1) * STRIDE, row] = _joined(own)
        for (count, n, start), tags in zip(part, tagger.best_paths(scores)):
            for first in np.flatnonzero(tags % 2):
                inside = tags[first + 1:] == tags[first] + 1
                end = first + 1 + (len(inside) if inside.all() else int(inside.argmin()))
                spans[n].append(_whole(texts[n], start, start + (count + 1) * STRIDE, start + int(first), start + int(end), int(tags[first]) // 2))
    return [_apart([s for s in sorted(own) if plausible(text[s[0]:s[1]], s[2])]) for text, own in zip(texts, spans)]


def _whole(text: str, low: int, high: int, start: int, end: int, kind: int) -> Span:
    """A span of the stretch from ``low`` to ``high``, with the rest of a word that goes on beyond it."""
    if start == low:
        start = max(low - 64, 0) + BEFORE.search(text[max(low - 64, 0):low]).start()
    return start, AFTER.match(text, high).end() if end == high < len(text) else min(end, len(text)), kind


def _apart(spans: list[Span]) -> list[Span]:
    """Spans without those that overlap an earlier one."""
    kept: list[Span] = []
    for span in spans:
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def disguise(piece: str, kind: int, rng: random.Random) -> str:
    """Personal data written in a way that the patterns miss, as people do to hide it or by habit."""
    if kind == 0:
        return piece.replace("@", rng.choice(["(at)", " (at) ", "[at]", " [at] "]))
    if kind == 1:
        return piece.replace(".", rng.choice(["[.]", "(.)"]))
    if kind == 2:
        digits = re.sub("[^0-9]", "", piece)
        return rng.choice([".", "/", " - "]).join(digits[at:at + 4] for at in range(0, len(digits), 4))
    return rng.choice(["", "00"]) + piece[1:]


def labelled_text(text: str, rng: random.Random | None = None) -> tuple[str, np.ndarray]:
    """A text with the tag of every character; with ``rng``, its personal data is disguised."""
    cards = [(*m.span(), 2) for m in ONE_CARD.finditer(text)]
    parts, tags, at = [], [], 0
    for start, end, kind in sorted(pattern_spans(text) + cards):
        if start >= at:
            piece = disguise(text[start:end], kind, rng) if rng else text[start:end]
            parts += [text[at:start], piece]
            tags += [np.zeros(start - at, np.int8), np.full(len(piece), 2 + 2 * kind, np.int8)]
            tags[-1][0] -= 1
            at = end
    return "".join(parts) + text[at:], np.concatenate([*tags, np.zeros(len(text) - at, np.int8)])


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> Tagger:
    """Fit a tagger on texts in which the patterns mark personal data, as they are and disguised.

    About ``rows`` different texts with a digit or an at sign are read, chosen by their hash.
    """
    near = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    share = int(1_000_000 * min(1.0, rows / max(near.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0], 1))) + 1
    chosen = near.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).distinct().limit(2 * rows)
    sample = sorted(r.text for r in chosen.toLocalIterator())
    windows, tags = [], []
    for text in sample:
        rng = random.Random(len(text))
        plain = labelled_text(text)
        for written, marks in [plain, labelled_text(text, rng)] if plain[1].any() else [plain]:
            starts = window_starts(written)
            starts = rng.sample(starts, min(len(starts), TRAINING_WINDOWS))
            windows.append(_cut(char_classes(written), starts, CLASSES - 2))
            tags.append(_cut(marks, starts, 0))
    tagger = Tagger()
    if sum(map(len, windows)):
        tagger.fit(np.concatenate(windows), np.concatenate(tags))
    return tagger


def personal_data_column(docs: DataFrame, tagger: Tagger, text: Column) -> Column:
    """Personal data in a text: ``base`` by the patterns, and ``spans`` with what the tagger adds.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end exclusive) in order of
    start and kind.  A span of the tagger that touches one of the patterns is left out.  Null
    counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"base {span}, spans {span}")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def column(spans: list[list[Span]]) -> pa.Array:
            return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in own] for own in spans], kind)

        for texts in batches:
            base, spans = [], []
            for at in range(0, len(texts), 500):
                part = [t or "" for t in texts[at:at + 500].to_pylist()]
                for own, added in zip(map(pattern_spans, part), tagged_spans(part, shared.value)):
                    base.append(own)
                    free = [a for a in added if all(a[1] <= b[0] or b[1] <= a[0] for b in own)]
                    spans.append(sorted(own + free, key=lambda s: (s[0], s[2])))
            yield pa.StructArray.from_arrays([column(base), column(spans)], ["base", "spans"])

    return find(text)
