"""Single documents followed through all stages from raw documents to the training mix."""

import random

import corpus_pipeline
from tests.llm.rows import clashing, documents


def test_documents_leave_at_the_stage_meant_for_them(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(800)]
    clean = [" ".join(rng.choices(words, k=120)) for _ in range(300)]
    # "zorp" stands for an insult; it is made up, like all words here.
    toxic = [" ".join(rng.choices(words, k=60) + ["zorp"] * 3 + rng.choices(words, k=60)) for _ in range(200)]
    passage = " ".join(rng.choices(words, k=12))
    leaked = [clean[0] + " " + passage, passage.upper()]
    copies = [clean[5]] * 4
    texts = clean + toxic + leaked + copies + [None, ""]
    docs = clashing(documents(spark, texts, sources=["s"] * len(texts)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i > 300)) for i in range(1, 501) if i % 2]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == docs.columns
    kept = [r["doc_id"] for r in mix.select("doc_id").collect()]
    # One source reaches its target as it is, so every document that stays is taken once.
    last_copy = 502 + len(copies)
    assert sorted(i for i in kept if i <= 504 + len(copies) and texts[i - 1]) == [
        i for i in range(1, 301) if i != 6] + [last_copy]
