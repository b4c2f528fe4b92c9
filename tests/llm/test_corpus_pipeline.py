"""All pipeline stages in a row on small made-up tables."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")
def test_stages_remove_what_they_should(spark, tmp_path):
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))

    clean = {n: words(60) for n in range(200)}
    # "grumble" stands for an insult in these made-up texts.
    toxic = {n: f"{words(10)} grumble {words(10)}" for n in range(200, 300)}
    passage = words(12)
    rows = [(n, text, rng.choice(["en", None])) for n, text in (clean | toxic).items()]
    rows += [(400, clean[1], "en"), (401, clean[2] + " ", None), (402, f"{words(30)} {passage} {words(30)}", "en"), (403, None, None), (404, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    docs.write.parquet(str(tmp_path / "full/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "empty/documents.parquet"))
    for folder in ("full", "empty"):
        spark.createDataFrame([(n, int(n in toxic)) for n in clean | toxic], "doc_id long, toxic int").write.parquet(str(tmp_path / folder / "labels.parquet"))
        spark.createDataFrame([(1, passage), (None, None)], "item_id int, text string").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    ids = {r.doc_id for r in kept}
    assert len(kept) == len(ids) and not ids & {*toxic, 1, 402}
    assert len(ids & {2, 401}) == 1 and len(ids & {403, 404}) == 1 and len(ids & {*clean}) >= 198
    assert all(len(r.tokens.ids) > 0 for r in kept if r.text)
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
