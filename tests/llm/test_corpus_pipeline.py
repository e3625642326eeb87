"""All stages on a small made-up corpus with odd rows, and the filters on tables of any layout."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnscope.llm import simhash, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def text(rng, n):
    return " ".join(f"w{rng.choice((rng.randrange(40), rng.randrange(3000)))}" for _ in range(n))


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    rng = random.Random(6)
    item = f"{text(rng, 30)}. {text(rng, 8)}."
    texts = [text(rng, rng.randrange(40, 300)) for _ in range(120)]
    texts[0] = text(rng, 2000)  # one more word turns few bits of a long text
    texts += [texts[0], texts[0] + " more", f"{text(rng, 60)} {item} {text(rng, 60)}"]
    labels = [(i, 0) for i in range(60)]
    for i in range(60, 90):  # "vilest" marks the made-up toxic texts
        texts[i] = f"vilest {texts[i]} vilest"
        labels.append((i, 1))
    secret = "token=" + "x1Y2z3" * 5  # made up for the test
    texts[100] += f" {secret}"
    rows = [(t, "src", i) for i, t in enumerate(texts)] + [(None, "src", 900), ("", None, 901), (texts[5], "src", 5)]
    spark.createDataFrame(rows, "text string, source string, doc_id long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, scratch))
        assert set(docs.columns) == {"text", "source", "doc_id"}, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(kept)
    clean = set(range(60)) | set(range(90, 120))
    assert clean <= set(kept) and not {120, 121, 122} & set(kept) and not set(range(60, 90)) & set(kept)
    assert secret not in kept[100] and kept[7] == texts[7]
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_an_empty_corpus_passes_all_stages(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()


def test_filters_keep_the_layout(spark):
    rows = [("a b c d e f", 1.0, 3), ("a b c d e f", 2.0, 4), ("other words in this text", 3.0, None), ("more of them stand here", 4.0, 9)]
    table = spark.createDataFrame(rows, "text string, score double, doc_id long")
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.score for r in kept.collect()) == [1.0, 3.0, 4.0]
    scored = toxicity.score_toxicity(table, toxicity.ToxicityModel())
    assert sorted(scored.columns) == ["doc_id", "score"] and scored.where(F.col("score") < 0.5).count() == 4
