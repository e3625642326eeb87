"""The text jobs over the tables of one folder, each a function of (spark, folder).

Tables: documents (doc_id, text), labels (doc_id, toxic), pages (page_id, url,
html) and benchmark (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm import (
    alignment,
    compression,
    contamination,
    html_text,
    packing,
    periodic,
    ppm,
    repeats,
    secret_spans,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from txnscope.llm.text import held_out
from txnscope.workspace import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out("doc_id", 0))
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out("doc_id", 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and compression verdict of every document."""
    return compression.quality_rules(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    docs = _table(spark, folder, "documents")
    net = secret_spans.train(secret_spans.labelled_findings(docs))
    found = secret_spans.secret_spans(docs, net)

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "model")
    return found.select(
        "doc_id",
        *(count(k) for k in ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    path = _tokenizer("byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), path, limit=1024)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", written.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    done = repeats.remove_repeats(_table(spark, folder, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return contamination.find_leaks(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    path = _tokenizer("word_bpe_49k.json")
    pieces = packing.pack_documents(
        _table(spark, folder, "documents"), path, end=2, length=4096, with_ids=False
    )
    return pieces.drop("ids")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of the documents outside one fold."""
    docs = _table(spark, folder, "documents")
    scored = ppm.score_texts(docs.select("doc_id", "text", (~held_out("doc_id", 1)).alias("train")))
    return scored.select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words of every document, the most periodic one, and what is left.

    ``docs`` has doc_id and text. The hash over all runs takes one line for each:
    start, length and period.
    """
    most = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        # Runs come by start and period, so the first of equal ones stays.
        lambda a, r: F.when(a.isNull() | (r.length * a.period > a.length * r.period), r).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic.collapse_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common their pairs are."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = alignment.align_texts(_table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.count_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the byte strings that occur more than once."""
    done = substrings.remove_repeated_strings(_table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
