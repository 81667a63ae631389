"""The whole pipeline on rows with null and repeated ids, made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tickforge.llm.storage import stored

SYLLABLES = "er th on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve ing ion".split()


def _prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(120))


def test_stages_keep_different_texts_whatever_their_ids(spark, tmp_path):
    leak = _prose(99)
    near = _prose(1).split()
    near[50] = "changed"
    rows = [(1, _prose(1)), (2, _prose(2)), (2, _prose(3)), (None, _prose(4)), (None, _prose(5))]
    rows += [(7, " ".join(near)), (None, _prose(2)), (2, _prose(2)), (8, leak), (None, leak + " end"), (9, "short"), (10, None), (None, None)]
    docs = [(i, text, "en", "s", len(text or ""), "kept") for i, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, row_key string").drop("row_key").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, str(tmp_path)), name.replace(" ", "-"))
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    expected = {(1, _prose(1)), (2, _prose(2)), (2, _prose(3)), (None, _prose(4)), (None, _prose(5))}
    assert {(r.doc_id, r.text) for r in kept.collect()} == expected

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.where(F.col("n_tokens") > 1).count() == kept.count() >= 5
