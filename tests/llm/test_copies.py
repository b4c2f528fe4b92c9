"""Exact and near copies against plain Python on small made-up rows."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from helioguard.llm import components, decontamination, exact_dedup, simhash
from helioguard.llm.common import staged
from helioguard.llm.components import connected_components

TEXTS = [(1, "a b c"), (2, "a b c"), (3, "A b c"), (4, None), (5, ""), (6, "long " * 20_000), (6, "long " * 20_000),
         (7, "a b c "), (None, "a b c"), (None, "no id")]


def marks(rows):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str)


def test_equal_texts_keep_the_largest_id_even_if_digests_collide(spark):
    groups = defaultdict(list)
    for doc, text in TEXTS:
        groups[text or ""].append(doc)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = sorted(((d, best[t or ""], len(groups[t or ""]), d == best[t or ""]) for d, t in TEXTS), key=str)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(4)
    assert marks(exact_dedup.mark_copies(docs).collect()) == expected
    same = exact_dedup.mark_copies(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 0))
    assert marks(same.collect()) == expected
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0
    kept = [r.doc_id for r in exact_dedup.drop_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([2, 3, 5, 6, 7, None], key=str)


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(8)} | set(seeds)
    signed = [p - (p >> 63 << 64) for p in prints]
    expected = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))
    assert {tuple(r) for r in found.collect()} == expected


def test_components_reach_across_long_chains(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, 200), (200, 300), (300, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(61)} | {100: 100, 200: 100, 300: 100}


def test_fingerprints_are_not_broadcast_to_find_links(spark, capsys):
    simhash.link_fingerprints(staged(spark.range(100).withColumnRenamed("id", "fp"), "few")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_are_not_broadcast_to_find_components(spark, capsys, monkeypatch):
    monkeypatch.setattr(components, "staged", lambda table, name: (table.explain(), staged(table, name))[1])
    connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_near_copies_share_a_group(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    groups = defaultdict(set)
    for r in simhash.group_near_copies(docs).collect():
        groups[r.component_id].add(r.doc_id)
    assert groups == {1: {1, 2, 3, 7, None}, 4: {4, 5}, 6: {6}, None: {None}}
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_without_or_with_repeated_ids(spark):
    # Made-up texts: copies without any id, a row listed twice, and one id on two texts.
    unnamed, listed, first, second = (" ".join(f"{name}{i}" for i in range(9)) for name in "abcd")
    docs = spark.createDataFrame([(None, unnamed), (None, unnamed), (3, listed), (3, listed), (None, listed), (5, first),
                                  (5, second), (2, second)], "doc_id long, text string").repartition(3)
    near = simhash.drop_near_copies(docs)
    assert near.columns == docs.columns
    expected = [(None, unnamed), (3, listed), (5, first)]
    assert sorted(map(tuple, near.collect()), key=str) == sorted([*expected, (2, second)], key=str)
    exact = exact_dedup.drop_copies(docs)
    assert sorted(map(tuple, exact.collect()), key=str) == sorted([*expected, (5, second)], key=str)


def test_columns_of_the_documents_never_clash(spark):
    docs = spark.createDataFrame([(n % 3, "same text of some words here", n, "x", None, 1) for n in range(4)],
                                 "doc_id long, text string, marked_id int, marked_text string, leaked_id int, digest int")
    for kept in (exact_dedup.drop_copies(docs), simhash.drop_near_copies(docs)):
        assert kept.columns == docs.columns and kept.count() == 1
    benchmark = docs.select(docs.doc_id.alias("item_id"), "text")
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0
