"""Clean a document table and pack it into training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of tables.
All but the last return the columns they were given; ``run`` writes every result
as Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.llm.common import WIDE_ROWS, saved, table
from isp_analytics.llm.jobs import TOXIC_SCORE, default_tokenizer, toxicity_of
from isp_analytics.llm.lines import repeated_lines
from isp_analytics.llm.ngram_join import similar_document_groups
from isp_analytics.llm.packing import pack_documents
from isp_analytics.llm.passages import remove_passages, repeated_passages


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scored = toxicity_of(docs.withColumn("_row", F.struct(*docs.columns)), table(spark, tables_dir, "labels"))
    return scored.where(F.col("score") < TOXIC_SCORE).select("_row.*")


def _cut(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """``docs`` without ``parts``; documents of which nothing is left go, those that were empty before stay."""
    marked = docs.withColumn("_had_text", F.length(F.trim("text")) > 0)
    left = remove_passages(marked, parts).where(~F.coalesce("_had_text", F.lit(False)) | (F.length("text") > 0)).drop("_had_text")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line nearly equals."""
    return _cut(docs, repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    groups = similar_document_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    return docs.join(saved(first, "near-copies"), docs["doc_id"].eqNullSafe(F.col("_first")), "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return _cut(docs, repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the documents, one row per piece with its token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-").lower(), WIDE_ROWS)
    return docs
