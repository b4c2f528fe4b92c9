"""Encode texts with a public word-level BPE vocabulary and decode them again."""

from __future__ import annotations

import functools
import heapq
import json
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

from helioguard.llm.common import staged
from helioguard.llm.lexicon import WIDTHS as LEXICON_WIDTHS, Lexicon, write_lexicon
from helioguard.llm.ragged import PART_BYTES, Ragged, byte_rows, choose, text_parts

# Most frequent words of the corpus that the lexicon holds.
LEXICON_WORDS = 100_000

# Rank of pairs that are never joined.
NEVER = 1 << 30

# Widths of the matrices in which words are merged at once; longer words are merged one by one.
MERGE_WIDTHS = (4, 8, 12, 16, 32, 64, 256)

# Texts of the common characters are split by white space and one pattern.  Others (rare scripts,
# combining marks, unusual white space) go through the vocabulary's own normaliser and splitter.
UNCOMMON = "[^\\t\\n\\r\\x20-\\x7E¡-įı-ɏ‐-‧]"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class PairTable:
    """Rank and result of every pair of tokens that is joined, looked up for many pairs at once."""

    def __init__(self, pairs: np.ndarray, results: np.ndarray):
        self._bits = max(10, int(4 * len(pairs)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NEVER, np.int32)
        self.results = np.append(results, -1).astype(np.int32)
        left = np.arange(len(pairs))
        slots = self._slots(pairs)
        while len(left):
            free = self._keys[slots] < 0
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self._keys[slots[first]], self._ranks[slots[first]] = pairs[left[first]], left[first]
            kept = np.ones(len(left), bool)
            kept[first] = False
            left, slots = left[kept], (slots[kept] + 1) & ((1 << self._bits) - 1)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NEVER for those that are not joined or have an end of -1."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        found = self._ranks[slots]
        other = np.flatnonzero((self._keys[slots] != pairs) & (self._keys[slots] >= 0))
        found[self._keys[slots] != pairs] = NEVER
        while len(other):
            slots_left = slots[other] = (slots[other] + 1) & ((1 << self._bits) - 1)
            keys = self._keys[slots_left]
            hit = keys == pairs[other]
            found[other[hit]] = self._ranks[slots_left[hit]]
            other = other[~hit & (keys >= 0)]
        return found


class WordBpe:
    """Byte-level BPE with word ends, read from the JSON text of a tokenizer file.

    ``lexicon`` answers for frequent words; all others are merged by the vocabulary's ranks.
    Every text is cut into words, and each distinct word of a part of the texts is encoded once.
    """

    def __init__(self, spec: str, lexicon: Lexicon | None = None):
        model = json.loads(spec)
        vocab, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self._library = Tokenizer.from_str(spec)
        self._lexicon = lexicon
        self._added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, self._added)) + ")")
        self._rare = "|".join([UNCOMMON, *map(regex.escape, self._added)])
        tokens = [""] * (1 + max([*vocab.values(), *self._added.values()]))
        for token, n in [*vocab.items(), *self._added.items()]:
            tokens[n] = token
        self._tokens = pa.array(tokens)
        # Printable bytes stand for themselves, the others for characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        char = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
        self._byte = {c: b for b, c in char.items()}
        self._inner = np.array([vocab[char[b]] for b in range(256)], np.int32)
        self._last = np.array([vocab[char[b] + end] for b in range(256)], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._pairs = PairTable(pairs, np.array([vocab[a + b] for a, b in merges]))
        self._rank = dict(zip(pairs.tolist(), range(len(pairs))))

    def _merge_together(self, lengths: np.ndarray, letters: np.ndarray) -> Ragged:
        """Token ids of words of similar length: every step joins each word's pair of lowest rank, leftmost first."""
        n, width = letters.shape
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None] - 1, self._inner[letters], self._last[letters])
        ids[columns >= lengths[:, None]] = -1
        ranks = np.full((n, width), NEVER, np.int32)
        ranks[:, :-1] = self._pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        done, rows = np.full((n, width), -1, np.int32), np.arange(n)
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            going = lowest < NEVER
            if not going.all():
                done[rows[~going]] = ids[~going]
                rows, ids, ranks, at, lowest = rows[going], ids[going], ranks[going], at[going], lowest[going]
            each, behind = np.arange(len(rows)), columns[:-1] > at[:, None]
            ids[:, :-1], ids[:, -1] = np.where(behind, ids[:, 1:], ids[:, :-1]), -1
            ids[each, at] = self._pairs.results[lowest]
            ranks[:, :-1], ranks[:, -1] = np.where(behind, ranks[:, 1:], ranks[:, :-1]), NEVER
            after = np.where(at + 1 < width, ids[each, np.minimum(at + 1, width - 1)], -1)
            ranks[each, at] = self._pairs.ranks(ids[each, at], after)
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._pairs.ranks(ids[inner, at[inner] - 1], ids[inner, at[inner]])
        kept = done >= 0
        return Ragged(done[kept], kept.sum(axis=1))

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one word, by a heap and links between parts, in time that grows little faster than the word."""
        letters = np.frombuffer(word, np.uint8)
        parts = [*self._inner[letters[:-1]].tolist(), int(self._last[letters[-1]])]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        rank = self._rank.get
        heap = [(r, i, one, two) for i, (one, two) in enumerate(zip(parts, parts[1:]))
                if (r := rank(one << 32 | two)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, one, two = heapq.heappop(heap)
            j = after[i]
            if parts[i] != one or j < 0 or parts[j] != two:
                continue
            parts[i], parts[j], after[i] = int(self._pairs.results[r]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else -1
                if right >= 0 and (r := rank(parts[left] << 32 | parts[right])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def merge(self, words: pa.Array) -> Ragged:
        """Token ids of words: join the pair of lowest rank, leftmost first, until none is left."""
        groups, order = [], []
        for places, lengths, letters in byte_rows(words, MERGE_WIDTHS):
            if letters.shape[1] == MERGE_WIDTHS[0]:  # the least width also holds empty words
                places, lengths, letters = places[lengths > 0], lengths[lengths > 0], letters[lengths > 0]
            order.append(places)
            groups.append(self._merge_together(lengths, letters))
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
        long = np.flatnonzero(sizes > MERGE_WIDTHS[-1])
        merged = [self._merge_long(w) for w in words.take(pa.array(long)).cast(pa.binary()).to_pylist()]
        groups.append(Ragged(np.array([i for ids in merged for i in ids], np.int32), np.array([len(m) for m in merged], np.int64)))
        empty = np.flatnonzero(sizes == 0)
        groups.append(Ragged(np.zeros(0, np.int32), np.zeros(len(empty), np.int64)))
        back = np.argsort(np.concatenate([*order, long, empty]), kind="stable")
        return Ragged(np.concatenate([g.values for g in groups]), np.concatenate([g.counts for g in groups])).take(back)

    def _of_words(self, words: pa.Array) -> Ragged:
        """Token ids of distinct words, from the lexicon where it lists them."""
        if self._lexicon is None:
            return self.merge(words)
        rows = self._lexicon.find(words)
        listed = rows >= 0
        return choose(listed, self._lexicon.tokens.take(rows[listed]), self.merge(words.filter(pa.array(~listed))))

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Cut texts into words: distinct words, the word at each place, and the number of places in each text."""
        rare = pc.match_substring_regex(texts, self._rare)
        plain = pc.ascii_split_whitespace(pc.utf8_lower(pc.if_else(rare, "", texts)))
        chunks = plain.flatten().dictionary_encode()
        # A chunk of letters alone is a word; others are cut by the pattern.
        whole = pc.utf8_is_alpha(chunks.dictionary)
        cut = [WORDS.findall(c) for c in chunks.dictionary.filter(pc.invert(whole)).to_pylist()]
        unusual = [self._unusual_words(t) for t in texts.filter(rare).to_pylist()]
        pieces = pa.array([w for words in (*cut, *unusual) for w in words], pa.string()).dictionary_encode()
        letters = chunks.dictionary.filter(whole)
        words = pa.concat_arrays([letters, pieces.dictionary])
        of_piece = len(letters) + pieces.indices.to_numpy().astype(np.int64)
        in_cut = sum(map(len, cut))
        whole = whole.to_numpy(zero_copy_only=False)
        of_chunk = choose(whole, Ragged(np.arange(len(letters)), np.ones(len(letters), np.int64)),
                          Ragged(of_piece[:in_cut], np.array([len(c) for c in cut], np.int64)))
        placed = of_chunk.take(chunks.indices.to_numpy()).grouped(pc.list_value_length(plain).to_numpy())
        rare = rare.to_numpy(zero_copy_only=False)
        if rare.any():
            usual = Ragged(placed.values, placed.counts[~rare])  # rare texts have no chunks
            placed = choose(rare, Ragged(of_piece[in_cut:], np.array([len(u) for u in unusual], np.int64)), usual)
        return words, placed.values, placed.counts

    def _unusual_words(self, text: str) -> list[str]:
        """Words of a text with uncommon characters or added tokens, which stand for themselves."""
        found = []
        for part in self._split_added.split(text):
            if part in self._added:
                found.append(part)
            else:
                pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(part))
                found += [bytes(map(self._byte.__getitem__, piece)).decode() for piece, _ in pieces]
        return found

    def count_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Distinct words of texts without nulls, and how often each occurs."""
        words, places, _ = self._words(texts)
        return words, np.bincount(places, minlength=len(words))

    def encode(self, texts: pa.Array) -> Ragged:
        """Token ids of texts without nulls; added tokens in a text count as such."""
        words, places, sizes = self._words(texts)
        added = pc.index_in(words, value_set=pa.array(list(self._added))).fill_null(-1).to_numpy()
        tokens = self._of_words(words)
        if (added >= 0).any():
            own = np.array(list(self._added.values()), np.int32)[added[added >= 0]]
            tokens = choose(added >= 0, Ragged(own, np.ones(len(own), np.int64)), tokens.take(np.flatnonzero(added < 0)))
        return tokens.take(places).grouped(sizes)

    def decode(self, tokens: Ragged) -> pa.Array:
        """The tokens of each row, separated by spaces, as the vocabulary defines no other decoder."""
        ends = pa.array(np.concatenate([[0], np.cumsum(tokens.counts)]).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(ends, self._tokens.take(pa.array(tokens.values))), " ")


def as_binary(tokens: Ragged) -> pa.Array:
    """Rows of token ids as little-endian 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(4 * tokens.counts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(tokens.counts), [None, pa.py_buffer(ends), pa.py_buffer(tokens.values.astype("<u4"))])


@functools.lru_cache(maxsize=1)
def shared_encoder(spec: Broadcast, lexicon_name: str | None = None) -> WordBpe:
    """The encoder of a worker process, kept from task to task."""
    return WordBpe(spec.value, Lexicon(SparkFiles.get(lexicon_name)) if lexicon_name else None)


def frequent_words(docs: DataFrame, spec: Broadcast, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents: all above some count, ``limit`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(spec)
        for batch in batches:
            for texts in text_parts(batch.column(0), 4 * PART_BYTES):
                words, n = bpe.count_words(texts.fill_null(""))
                yield pa.record_batch([words, pa.array(n)], ["word", "n"])

    counted = staged(docs.select("text").mapInArrow(count, "word string, n long")
                     .where(F.octet_length("word") <= LEXICON_WIDTHS[-1])
                     .groupBy("word").agg(F.sum("n").alias("n")), "words").withColumn("level", F.floor(F.log2("n") * 8))
    # A thousand levels of frequency at most, however large the corpus; whole levels are taken.
    free, least = limit, None
    for level, words in sorted(counted.groupBy("level").count().collect(), reverse=True):
        if (free := free - words) < 0:
            break
        least = level
    return [r.word for r in counted.where(F.col("level") >= least).select("word").collect()] if least is not None else []


def ship_lexicon(docs: DataFrame, spec: Broadcast, limit: int = LEXICON_WORDS) -> str:
    """Compile the corpus's frequent words and hand the file to all executors; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    words = sorted(w.encode() for w in frequent_words(docs, spec, limit))
    write_lexicon(path, words, WordBpe(spec.value).merge(pa.array(words, pa.binary())))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def share_vocabulary(docs: DataFrame, tokenizer_file: str) -> Broadcast:
    """The text of a tokenizer file, for the encoders of all workers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def bpe_column(docs: DataFrame, tokenizer_file: str, limit: int = LEXICON_WORDS) -> Column:
    """A column for ``docs`` with the token ids of ``text`` and what they decode to.

    It is a struct of ``ids`` (binary: little-endian 32-bit integers) and ``decoded``.  Null
    and empty texts have no tokens and decode to an empty text.
    """
    spec = share_vocabulary(docs, tokenizer_file)
    lexicon = ship_lexicon(docs, spec, limit)

    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared_encoder(spec, lexicon)

        def encoded(texts: pa.Array) -> pa.Array:
            tokens = bpe.encode(texts.fill_null(""))
            return pa.StructArray.from_arrays([as_binary(tokens), bpe.decode(tokens)], ["ids", "decoded"])

        for batch in batches:  # in parts, since tokens take several times the room of their text
            yield from map(encoded, text_parts(batch))

    return encode(F.col("text"))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``tokens`` (struct of ``ids`` and ``decoded``) to every document, replacing a column of that name."""
    return docs.withColumn("tokens", bpe_column(docs, tokenizer_file))
