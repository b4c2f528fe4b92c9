"""Find license notices in documents by diagonal voting of word pairs, in SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from helioguard.llm.common import ascii_words, broadcast_if_small, hash_screen

# Phrases that name a license wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences of public license notices, which may be found with small changes.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
}

# What names the license in a notice: another word there makes it another license.
NAMES = {"apache": "Apache License", "gpl": "General Public License", "mpl": "Mozilla Public License",
         "cc-by": "CC BY 4.0", "cc-by-sa": "CC BY-SA 4.0", "cc-by-nc": "CC BY-NC 4.0"}

# Share of a notice's word pairs that must be found, and how far its words may have shifted in all.
LEAST_SHARE = 0.85
SHIFT = 2

# Word pairs that one changed word breaks.
CHANGED_PAIRS = 2


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each word pair of each template, with its place in the template and whether it is in the name."""
    texts = [(n, text, label, exact, NAMES.get(label, "")) for n, (text, label, exact) in enumerate(
        [(t, name, True) for t, name in phrases.items()] + [(t, name, False) for t, name in notices.items()])]
    words = spark.createDataFrame(texts, "template int, text string, label string, exact boolean, name string").withColumns(
        {"words": ascii_words(F.col("text")), "name": ascii_words(F.col("name"))})
    name_pairs = F.transform("name", lambda w, i: F.concat_ws(" ", w, F.get("name", i + 1)))
    return (words.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), "words",
                         name_pairs.alias("name"), F.greatest(F.size("name") - 1, F.lit(0)).alias("name_pairs"),
                         F.posexplode("words").alias("place", "one"))
            .select("template", "label", "exact", "pairs", "name_pairs", "name", "place", "one",
                    F.get("words", F.col("place") + 1).alias("two"))
            .where("two is not null").withColumn("hash", F.xxhash64("one", "two"))
            .withColumn("named", F.array_contains("name", F.concat_ws(" ", "one", "two")))
            .drop("name"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """Find license phrases and notices in every document.

    Hashes of all rolling word pairs are joined to the templates' pairs.  Each match votes
    for the diagonal (place in the text minus place in the template) on which it lies.  A
    phrase stands where every pair of it voted for one diagonal.  For a notice, neighbouring
    diagonals are merged as long as all lie within SHIFT words, which allows for so many inserted
    or lost words and keeps the rest in order; it counts if
    ``least_share`` of its pairs are found, or if all but those of one changed word are, more
    than half of them and the whole name of the license among them.  Every vote compares the words themselves.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (smallest and largest of their starts, else
    null), ``base_labels``, ``labels`` (with those of notices) and ``score`` (largest share
    of one template found).  Null and empty texts have no words.  Phrases and notices need
    at least two words.
    """
    pairs = template_pairs(docs.sparkSession, phrases, notices)
    known = hash_screen(pairs)
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), ascii_words(F.col("text")).alias("words"))
    rows = rows.withColumn("hashes", F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1))))
    # Most hashes that no template holds are left out here: they would find no partner in the join.
    rows = rows.withColumn("places", F.array_compact(F.transform("hashes", lambda h, i: F.when(known(h), i))))
    blank = F.struct(F.lit(-1).alias("at"), F.xxhash64("row").alias("hash"),
                     F.lit("").alias("first"), F.lit("").alias("second"))
    probes = F.concat(F.array(blank), F.transform("places", lambda i: F.struct(
        i.alias("at"), F.get("hashes", i).alias("hash"), F.get("words", i).alias("first"),
        F.get("words", i + 1).alias("second"))))
    votes = (rows.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.explode(probes).alias("p"))
             .select("doc_id", "row", "n_words", "p.*")
             .join(broadcast_if_small(pairs), "hash", "left")
             .where("at < 0 or (first = one and second = two)")
             .withColumn("diagonal", F.col("at") - F.col("place")))

    keys = ["row", "doc_id", "n_words", "template", "label", "exact", "pairs", "name_pairs"]
    diagonals = votes.groupBy(*keys, "diagonal").agg(
        F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("named"), F.col("place"))).alias("named"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, SHIFT)

    def counted(places: str) -> Column:
        """Different places of a template on one diagonal, or for notices on the next ones too."""
        return F.when(F.col("exact"), F.size(places)).otherwise(F.size(F.array_distinct(F.flatten(F.collect_list(places).over(near)))))

    spans = (diagonals.withColumns({"found": counted("places"), "named": counted("named")})
             .withColumn("share", F.col("found") / F.col("pairs")))
    phrase = F.col("exact") & (F.col("found") == F.col("pairs"))
    one_changed = ((F.col("found") >= F.col("pairs") - CHANGED_PAIRS) & (F.col("share") > 0.5)
                   & (F.col("named") >= F.col("name_pairs")))
    notice = ~F.col("exact") & ((F.col("share") >= least_share) | one_changed)

    def names(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("long").alias("last_word"),
        names(phrase).alias("base_labels"), names(phrase | notice).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")
