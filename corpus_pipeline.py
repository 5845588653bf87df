"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the tables that
some stages learn from, works on all documents that the one before it kept,
and returns them in the same columns; the last returns the packed pieces.

``docs`` has ``doc_id`` and ``text``; further columns may have any names and
pass through.  Documents may lack an id or share one, and texts may be null,
empty or of any length.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortis.llm.benchmark_overlap import LEAST_WORDS, benchmark_overlaps
from cohortis.llm.pattern_packing import pack
from cohortis.llm.quality_rules import score_quality
from cohortis.llm.queries import tokenizer
from cohortis.llm.secret_scan import mask_secrets
from cohortis.llm.shared import hash_part, scratch_tables, stored, table
from cohortis.llm.simhash_dedup import near_duplicates
from cohortis.session import new_run_dir


def with_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` as column ``doc`` with a unique ``key``, stored so that it stays; and ``key`` as ``doc_id`` with the texts.

    Documents may lack an id or share one, so what is found out about a text is joined back by its key.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), whole.alias("doc")), "keyed-documents")
    return rows, rows.select(F.col("key").alias("doc_id"), "doc.text")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality rules reject.

    Null and empty texts are scored like others; repeated rows stay or go together.
    """
    rows, texts = with_keys(docs)
    labels = table(spark, root, "labels").where(hash_part("doc_id", 5) != 0)
    labels = rows.select("key", "doc.doc_id").join(labels, "doc_id").select(F.col("key").alias("doc_id"), "quality")
    good = score_quality(texts, labels).where("predicted = 1").select(F.col("doc_id").alias("key"))
    return rows.join(good, "key", "left_semi").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    One without an id stays only if none has any; of rows that share the smallest id, one stays.  Texts without words,
    null ones included, are copies of one another.
    """
    rows, texts = with_keys(docs)
    groups = near_duplicates(texts, shingle_words=3, max_bits=3).select(F.col("doc_id").alias("key"), "component_id")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = rows.select("key", "doc.doc_id").join(groups, "key").groupBy("component_id").agg(F.min(by_id)["key"].alias("key"))
    return rows.join(first, "key", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage of eight words or more.

    Shorter ones, such as names and yes-or-no answers, stand in many documents that have nothing to do with the
    benchmark.  Null and empty texts hold none; repeated rows go together.
    """
    rows, texts = with_keys(docs)
    leaks = benchmark_overlaps(texts, table(spark, root, "benchmark"), least_words=LEAST_WORDS)
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks the secrets in every text and counts its characters anew, where ``n_chars`` has them.

    Null texts stay null and keep their count.  Every row stays.
    """
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into training sequences of 1024 tokens; one row per piece.

    Null and empty texts take the place of their end token.  Repeated rows are packed like any others.
    """
    return pack(docs, tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents below ``root``; each one's result is stored before the next begins.

    Then the tables that the stage worked with are deleted, the result of the one before it among them.
    """
    docs, path = table(spark, root, "documents"), None
    for name, stage in STAGES:
        with scratch_tables(spark) as used:
            used += [path] if path else []
            path = new_run_dir(spark, name.replace(" ", "-"))
            stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
