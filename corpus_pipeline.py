"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; further columns stay as they are.

Rows are judged one by one, so ids may be missing or shared. Null and empty
texts go in the first stage, repeated rows in the second. No documents give
no sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, packing, quality_rules, secret_scan, simhash
from millrace.llm.common import free_name, stored
from millrace.llm.jobs import PACKING_TOKENIZER
from millrace.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, stored so that it stays the same, and that column's name.

    Ids may be missing or shared, so decisions go by this number.
    """
    row = free_name(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def _only(docs: DataFrame, rows: DataFrame, row: str) -> DataFrame:
    """The documents whose number is listed, without it."""
    return docs.join(rows, row, "left_semi").drop(row)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; null and empty texts do."""
    docs, row = _numbered(docs)
    return _only(docs, quality_rules.judge_quality(docs, id_col=row).where("kept").select(row), row)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with nearly equal fingerprints, keep one with the smallest id, or any if none has an id."""
    docs, row = _numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    found = simhash.near_duplicates(docs.select(place.alias("place"), "text"), id_col="place")
    return _only(docs, found.where("place = component_id").select(F.col("place.row").alias(row)), row)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more, and cut the passages from the others."""
    name = free_name(docs, "found")
    found = decontamination.match_benchmark(docs, read_table(spark, base_dir, "benchmark"), result=name, rest=True)
    kept = found.where(~decontamination.is_contaminated(F.col(name)))
    return _with_text(kept, decontamination.without_matches(F.col("text"), F.col(name))).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets within texts; all documents stay."""
    return _with_text(docs, secret_scan.redacted(F.col("text"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, PACKING_TOKENIZER)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
