"""Chat rendering, passages, licenses and addresses against plain Python on small made-up rows."""

import hashlib
import re
from collections import defaultdict

from helioguard.llm import chat, decontamination, licenses, queries, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPAN = "one two three four five six seven eight nine ten eleven twelve"

# Made-up texts: nulls, empty and long ones, repeats, shared passages and names of licenses.
TEXTS = [
    (1, f"Start, {SPAN} end."), (2, SPAN.upper()), (3, None), (4, ""), (5, "short item here"), (5, "short item here"),
    (None, f"{SPAN} {SPAN}"), (7, "x " * 5000 + SPAN + " MIT License, mit-license"), (8, "Apache\nLicense été 2"),
    (9, "Licensed under the Apache License, Version 2.0"), (10, "the general public license"), (11, "mit"),
]
ITEMS = [(1, f"zero {SPAN}"), (2, "Item here"), (3, None), (None, "two three four five six seven eight nine ten eleven"), (4, "")]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_passages_equal_a_search_of_every_window(spark):
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i:i + 10])].add("" if item is None else str(item))
    expected = []
    for doc, text in TEXTS:
        w, hit, items = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc, len(w), len(hit), len(items), digest, bool(hit)))
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ordered(decontamination.find_passages(docs, benchmark).collect()) == ordered(expected)
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0
    assert not decontamination.find_passages(docs, benchmark.limit(0)).where("contaminated").count()
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert ordered(r[:1] for r in kept.collect()) == ordered((e[0],) for e in expected if not e[5])


def test_license_phrases_equal_a_search_of_every_place(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    expected = []
    for doc, text in TEXTS:
        w = words(text)
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
              if w[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        expected.append((doc, len(w), len(at), min(places, default=None), max(places, default=None),
                         ",".join(sorted({label for _, label in at}))))
    found = licenses.scan_licenses(docs).collect()
    assert ordered(r[:6] for r in found) == ordered(expected)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_changed_notice_is_found(spark):
    text = "Redistribution and use in any source and binary forms, with or without modification, are permitted"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.n_base) == ("bsd", 0) and row.score < 1


def test_scattered_words_are_no_notice(spark):
    # Made up for the test: every two words of a notice, with another word after them.
    notice = words("Redistribution and use in source and binary forms, with or without modification, are permitted")
    text = " ".join(f"{a} {b} then" for a, b in zip(notice, notice[1:]))
    assert licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == ""


def test_one_changed_word_leaves_a_short_notice_but_not_another_license(spark):
    # Notices made up for the test: each has a word changed, the last two in the name of the license.
    texts = {"Licensed under our Apache License, Version 2.0": "apache", "Licensed with CC BY 4.0": "cc-by",
             "Released under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY-NC 4.0": "cc-by-nc",
             "Redistribution and use in source and binary forms, with or without changes, are permitted": "bsd",
             "Licensed under the Academic License, Version 2.0": "", "Licensed under CC BY-ND 4.0": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_urls_are_judged_by_the_longest_rule_then_the_list(spark):
    urls = {"http://a.example.org/es/1": ("example.org/es/", "block"), "https://EXAMPLE.org/en/12?x": ("example.org/en/1", "block"),
            "http://x.org/": ("org/", "allow"), "http://x.org": (None, "allow"), "http://notexample.com/de/": ("com/de/", "block"),
            "http://www.bad.net/p/": (None, "block"), "http://bad.net/q": (None, "allow"), "no address": (None, "allow"),
            None: (None, "allow"), "": (None, "allow"), "a://b/fr/://com/fr/": (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/p#top",), (None,)], "url string")
    found = url_filter.judge_urls(pages, listed)
    assert ordered((r.page_id, r.rule, r.verdict) for r in found.collect()) == ordered(
        [(i, *v) for i, v in enumerate(urls.values())] * 2)
    assert url_filter.judge_urls(pages, listed.limit(0)).where("listed").count() == 0
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0


def test_pages_of_junk_hosts_are_listed_in_any_case(spark, tmp_path):
    # Made-up addresses; the last two only mention such a host or look like one.
    urls = {"http://free-bets.example.com/a": True, "http://blog.adult-x.example.net/": True, "http://WWW.Spam-Farm.example.com/b": True,
            "http://a.example.net/?to=http://casino-win.example.com": False, "http://alphabets.example.net/": False, None: False}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.listed, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: (junk, "block" if junk else "allow") for i, junk in enumerate(urls.values())}


def test_each_speaker_becomes_the_assistant(spark):
    # A dialogue made up for the test, with a forged mark, a repeat and missing values.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ana", "Hi <|end|>"), (1, 2, "ben", "Hello"), (1, 2, "ben", "Hello"),
             (1, 3, None, None), (2, 0, "system", "alone"), (3, None, "ana", "lost"), (4, 0, "ana", "a"), (4, 5, "ana", "b")]
    found = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 4)
    rows = {(r.conv_id, r.speaker, r.segment): r for r in found.collect()}
    assert set(rows) == {(1, "ana", 0), (1, "ben", 0), (1, "unknown", 0), (3, "ana", None), (4, "ana", 0), (4, "ana", 1)}
    ben = rows[1, "ben", 0]
    assert ben.text == ("<|system|>\nBe kind<|end|>\n<|user ana|>\nHi < |end|><|end|>\n<|assistant|>\nHello<|end|>\n"
                        "<|user unknown|>\n<|end|>\n")
    assert [ben.text[s.start:s.stop] for s in ben.trained] == ["Hello<|end|>\n"]


def test_crowded_turns_are_divided_without_losing_messages(spark):
    # Forty made-up messages under one turn number, each repeated, in a dialogue without id.
    turns = [(None, 0, f"s{i % 2}", f"message {i}") for i in range(40)] * 2 + [(None, 9, "late", "end")]
    found = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 4).collect()
    assert {r.speaker for r in found} == {"s0", "s1", "late"}
    for speaker in ("s0", "s1", "late"):
        rows = [r for r in found if r.speaker == speaker]
        assert sum(r.n_messages for r in rows) == 41 and max(r.n_messages for r in rows) < 40
        own = [r.text[s.start:s.stop] for r in rows for s in r.trained]
        assert sorted(own) == sorted({f"{text}<|end|>\n" for _, _, name, text in turns if name == speaker})
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.rotate_perspectives(empty).count() == 0


def test_parts_of_a_crowded_segment_make_up_the_dialogue_in_order(spark):
    # Made-up dialogues: one with sixty messages in four turns, one that says the same thing a hundred times.
    crowd = [(1, i % 4, f"s{i % 3}", f"message {i:02}") for i in range(60)]
    turns = crowd * 2 + [(2, 0, "ana", "again")] * 100 + [(2, 1, "ben", "yes")]
    found = chat.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5), 4).collect()
    for speaker in ("s0", "s1", "s2"):
        rows = sorted((r for r in found if r.speaker == speaker), key=lambda r: r.part)
        assert [(r.part, r.n_messages) for r in rows] == [(0, 16), (1, 16), (2, 16), (3, 12)]
        said = re.findall("message [0-9]+", "".join(r.text for r in rows))
        assert said == [text for *_, text in sorted(crowd)]
    assert {(r.speaker, r.part, r.n_messages) for r in found if r.conv_id == 2} == {("ana", None, 2), ("ben", None, 2)}
