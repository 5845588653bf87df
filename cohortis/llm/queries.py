"""The corpus operators applied to the tables in a folder; each function takes ``(spark, root)``."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortis.llm import benchmark_overlap, chunk_dedup, language_mix, pattern_packing, quality_rules, recurrent_lm, secret_scan, simhash_dedup, token_files, vector_dedup, whitening
from cohortis.llm.shared import hash_part, stored, table
from cohortis.session import new_run_dir


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every embedding, by cosine of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(table(spark, root, "embeddings"), least=0.9)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the documents."""
    docs = table(spark, root, "documents").withColumn("held_out", hash_part("doc_id", 4) == 2)
    found = language_mix.identify_languages(docs, docs.where("not held_out"))
    return found.select("doc_id", (hash_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document, by a model of six sevenths of them and by word counts."""
    docs = table(spark, root, "documents")
    scores = recurrent_lm.score_documents(docs, docs.where(hash_part("doc_id", 7) != 2))
    return scores.select("doc_id", (hash_part("doc_id", 7) == 2).alias("held_out"), *scores.columns[1:])


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids begin in the corpus's token files, how many there are, and their checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(table(spark, root, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.document_positions(spark, path)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known shape, a digest of these, and all spans."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", *map(count, ["assign", "access", "hex"]), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles at most three bits apart."""
    return simhash_dedup.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=3)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    labels = table(spark, root, "labels").where(hash_part("doc_id", 5) != 0)
    scores = quality_rules.score_quality(table(spark, root, "documents"), labels)
    return scores.select("doc_id", (hash_part("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark passage that it holds."""
    return benchmark_overlap.benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return pattern_packing.pack(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of every group with equal texts, white space aside."""
    return chunk_dedup.exact_duplicates(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, counted in steps of 1/64 from -1,000,000 on."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(64 * c) + 1_000_000)
    vectors = table(spark, root, "embeddings").where(whitening.finite(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    found, model = whitening.whiten(vectors, wanted=32)
    rows = stored(found, "whitened")
    if model is None:
        model = whitening.Whitening(0, *[np.zeros(0)] * 4, total=0.0)
    sums = [r["total"] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col").cast("long")).alias("total")).orderBy("pos").collect()]
    # Whole numbers throughout: the mean would round. Null where the sum does not fit 64 bits.
    away = F.zip_with(F.col("vector").cast("array<long>"), F.lit(sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.lit([float(v / model.total) for v in model.variances]).cast("array<double>")
    error = whitening.identity_error(rows.select(F.col("whitened").alias("vector")), len(model.variances))
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
