"""Tokens against the tokenizers library, and trained models on held-out made-up rows."""

import os
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helioguard.llm import bpe, language, pii, toxicity

VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not VOCABULARY, reason="TOKENIZER_DIR names no folder")

ODD = [None, "", "a", "aaaaaaa", "ΣΑΣ ΟΔΟΣ", "İstanbul", "x\x1cy\x85z\xa0w", "<|endoftext|>hi <|startoftext|> <|x", "it's we'll I'D",
       "日本語 123", "👍🏽 ok", "\x00\x01\x7f", "a" * 3000, "%%%***" * 50, "don’t “q” …", "१२३ ⅷ", "the the cat", "the the cat"]


@needs_vocabulary
def test_tokens_and_text_equal_the_library(spark):
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(ODD)], "doc_id long, text string")
    for row in bpe.encode_documents(docs, path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert b"".join(i.to_bytes(4, "little") for i in ids) == bytes(row.tokens.ids)
        assert library.decode(ids, skip_special_tokens=False) == row.tokens.decoded
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b@", "@", "c.d", "1", "22", "255", ".", "+", "+4", " ", "-", "(", "4111111111111111", "é", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
        assert sorted(found, key=lambda s: (s[0], s[2])) == [s for s in pii.pattern_spans(text) if s[2] < 2]
    assert [s[2] for s in pii.pattern_spans("4111-1111 11111111, 4111111111111112, +1 (459) 555-9246")] == [2, 3]


def test_tagger_learns_to_mark_addresses(spark):
    # Addresses made up for the test.
    rng = random.Random(2)
    texts = [f"{'word ' * rng.randint(1, 9)}{name}{n}@mail.example.com and more {n} words" for n, name in
             enumerate(rng.choices(["ana", "ben", "eva", "tom"], k=300))] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    tagger = pii.train(docs)
    fresh = "please write to zoe77@mail.example.com for more"
    assert [fresh[s:e] for s, e, _ in pii.tagged_spans([fresh], tagger)[0]] == ["zoe77@mail.example.com"]
    assert docs.select(pii.personal_data_column(docs, tagger, F.col("text")).alias("p")).where("size(p.base) = 1").count() == 300


def test_toxicity_of_held_out_texts(spark):
    # "grumble" and "snarl" stand for insults in these made-up texts.
    rng = random.Random(4)
    rows = []
    for n in range(900):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(40)]
        if n % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["grumble", "snarl"])
        rows.append((n, " ".join(words), ["en", "de"][n % 2], int(n % 4 == 0)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 700)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_column(docs, model, F.col("text")).alias("s")).collect()}
    right = [(scores[r[0]] >= 0.5) == bool(r[3]) for r in rows[700:]]
    assert sum(right) / len(right) > 0.95 and 0 <= scores[None] <= 1
    assert toxicity.train(docs, labels.limit(0), F.lit(True)).score(next(toxicity.word_numbers(pa.array(["any"])))) < 0.01


def test_language_of_held_out_texts(spark):
    words = {"en": ["the", "thing", "with", "house"], "de": ["der", "schon", "nicht", "haus"]}
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices(words[lang], k=12)), lang) for n in range(200) for lang in words]
    docs = spark.createDataFrame([*rows, (500, None, "en"), (501, "12 + 3", "en"), (502, "x", None)], "doc_id long, text string, lang string")
    pieces = ["th", "the", "ing", "sch", "der", "ch", "ou", "au", *"abcdefghijklmnopqrstuvwxyz"]
    model = language.train(docs, F.col("doc_id") < 100, pieces)
    found = docs.select("doc_id", "lang", language.language_column(docs, model, F.col("text")).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in found if 100 <= r.doc_id < 200)
    assert [r.f.lang for r in found if r.doc_id in (500, 501)] == ["und", "und"]


def test_a_text_with_many_copies_is_learned_from_once(spark, monkeypatch):
    # Made-up texts: one stands a thousand times among five others.
    texts = ["often 0"] * 1000 + [f"{letter * 3} 1" for letter in "abcde"]
    docs = spark.createDataFrame([("xx", t) for t in texts] + [("yy", "other 2")], "lang string, text string")
    counts, windows = [], []
    monkeypatch.setattr(language.PieceModel, "fit", lambda self, found: counts.extend(found))
    monkeypatch.setattr(pii.Tagger, "fit", lambda self, found, tags: windows.extend(found))
    language.train(docs, F.lit(True), ["a"], per_language=20)
    assert [{w: n for w, n in c.items() if w} for c in counts] == [
        {"often": 1, "aaa": 1, "bbb": 1, "ccc": 1, "ddd": 1, "eee": 1}, {"other": 1}]
    pii.train(docs, rows=20)
    assert len(windows) == 7


def test_word_chances_sum_all_cuts_into_pieces():
    rng = random.Random(6)
    pieces = sorted({"".join(rng.choices("ab", k=n)) for n in (1, 1, 2, 3, 4, 7, 9, 12) for _ in range(6)})
    model = language.PieceModel(pieces, ["xx", "yy"])
    model.chances[1:] = np.random.default_rng(1).uniform(0.01, 0.2, model.chances[1:].shape)
    number = {p: n + 2 for n, p in enumerate(pieces)}

    def chance(word):  # each first piece, then all cuts of the rest, from the back
        sums = {len(word): np.ones(2)}
        for at in range(len(word) - 1, -1, -1):
            sums[at] = sum(model.chances[number.get(word[at:end], 1)] * sums[end] for end in range(at + 1, len(word) + 1)
                           if end == at + 1 or word[at:end] in number)
        return sums[0]

    words = ["".join(rng.choices("abc", k=n)) for n in (1, 2, 5, 13, 31, 32, 33, 40, 64, 65, 90)]
    assert np.allclose(model.log_chances(words), np.log([chance(w) for w in words]))
    assert np.isfinite(model.log_chances(["c" * 5000])).all()


def test_best_path_beats_every_other():
    tagger = pii.Tagger()
    tagger.p["move"] = np.random.default_rng(2).normal(0, 1, (pii.TAGS, pii.TAGS))
    scores = np.random.default_rng(3).normal(0, 2, (4, 3, pii.TAGS))
    move = tagger.p["move"] + tagger.barred

    def worth(path, row):
        return tagger.barred[0][path[0]] + sum(scores[t, row, tag] for t, tag in enumerate(path)) + sum(move[a, b] for a, b in pairwise(path))

    for row, found in enumerate(tagger.best_paths(scores)):
        assert tuple(found) == max(product(range(pii.TAGS), repeat=4), key=lambda path: worth(path, row))


def test_spans_are_whole_wherever_windows_end():
    class Marker(pii.Tagger):
        """Marks every character but spaces as part of an address."""

        def window_scores(self, windows):
            space = windows == pii.CLASSES - 2
            scores = np.zeros((*windows.shape, pii.TAGS))
            scores[..., 0], scores[..., 1], scores[..., 2] = 5 * space, 4 * ~space, 5 * ~space
            return scores

    for before in (0, 1, 47, 48, 95, 96, 200):
        for name, host in ((3, 5), (60, 20), (20, 240)):
            address = "n" * name + "@" + "m" * host
            texts = [" " * before + address + " then more", "", "1 " * 5000 + address]
            found = pii.tagged_spans(texts, Marker())
            assert [[t[s:e] for s, e, _ in own] for t, own in zip(texts, found)] == [[address], [], [address]]


def test_tagger_finds_data_that_patterns_miss(spark):
    # Addresses and numbers made up for the test.
    rng = random.Random(8)

    def card():
        digits = "".join(rng.choices("0123456789", k=15))
        return next(digits + d for d in "0123456789" if pii.luhn(digits + d))

    def text(n):
        parts = [f"{rng.choice(['ana', 'bob', 'eva'])}{n}@mail.example.com", f"10.0.{n % 256}.{rng.randrange(256)}", card(),
                 f"{card()} {card()}", f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}", f"{rng.randrange(3000)} notes"]
        return " ".join(f"{rng.choice(['or', 'with', 'in', 'from'])} {part}" for part in rng.sample(parts, 6))

    tagger = pii.train(spark.createDataFrame([(text(n),) for n in range(400)], "text string"))
    one, two = card(), card()
    hidden = {f"note 7 from eva9(at)mail.example.com with {one} {two} in 1999": ["eva9(at)mail.example.com", one, two],
              "note 8 from nobody with 1234 or 56 in 2001": []}
    assert all(not pii.pattern_spans(t) for t in hidden)
    assert [[t[s:e] for s, e, _ in own] for t, own in zip(hidden, pii.tagged_spans(list(hidden), tagger))] == list(hidden.values())
