"""The corpus operators over a folder of tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (decontamination, embedding_links, filter_audit, language_id, language_model, packing, quality_rules,
                          secret_scan, simhash, substring_dedup, token_counts, url_filters)
from millrace.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

#: (host, start of the path, verdict)
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _in_fold(parts: int, fold: int = 2) -> Column:
    """Whether a document is held out, by the checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def find_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the plain forms' spans."""
    spans = F.col("found")
    base = F.filter(spans, lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    docs = read_table(spark, base_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return docs.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
                       F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
                       secret_scan.joined_spans(spans).alias("spans"))


def remove_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that earlier documents hold."""
    return substring_dedup.remove_repeats(read_table(spark, base_dir, "documents"), digest=True)


def match_benchmark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document, and which documents hold too much of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.match_benchmark(docs, read_table(spark, base_dir, "benchmark"), result="found")
    match = F.col("found")
    return found.select("doc_id", "found.n_words", decontamination.hit_words(match).alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(match).alias("contaminated"))


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), PACKING_TOKENIZER)


def judge_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality_rules.judge_quality(read_table(spark, base_dir, "documents"))


def count_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    counted = token_counts.count_tokens(read_table(spark, base_dir, "documents"), COUNTING_TOKENIZER)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def detect_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = language_id.language_model(language_id.ngram_counts(docs.where(~_in_fold(4))))
    found = docs.select("doc_id", _in_fold(4).alias("held_out"), language_id.detect_languages(F.col("text"), model).alias("found"))
    main = language_id.main_language(F.col("found"))
    return found.select("doc_id", "held_out", main["lang"].alias("lang_pred"), main["score"].alias("score"))


def filter_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.filter_urls(read_table(spark, base_dir, "pages"), rules)


def score_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scores = language_model.score_documents(docs, ~_in_fold(7))
    return scores.select("doc_id", _in_fold(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def audit_filters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per language.

    A: few words, B: few distinct words, C: many capitals, D: symbols, E: same
    text as an earlier document. Rows of ``labels`` that share an id count as one.
    """
    docs = read_table(spark, base_dir, "documents")
    faults = filter_audit.repeats(docs.select("doc_id", "text", F.col("lang").alias("part"), filter_audit.text_faults(F.col("text")).alias("faults")))
    labels = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    mask = F.col("faults") + F.when(F.col("repeats"), 16).otherwise(0)
    return filter_audit.audit_filters(faults.join(labels, "doc_id", "left").withColumn("mask", mask), "ABCDE")


def link_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of near-duplicates of every embedding and the smallest id of its group."""
    return embedding_links.link_embeddings(read_table(spark, base_dir, "embeddings"))
