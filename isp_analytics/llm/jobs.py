"""The corpus operators applied to a folder of tables; each job takes a session and the folder.

Jobs that need a vocabulary take the path of a byte-level BPE tokenizer file; without one they use
``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.llm.bpe import decode_documents, encode_documents
from isp_analytics.llm.byte_language import identify_languages, learn_languages
from isp_analytics.llm.cap_filters import near_duplicate_vectors
from isp_analytics.llm.common import table
from isp_analytics.llm.html_text import extract_main_text
from isp_analytics.llm.lines import repeated_lines
from isp_analytics.llm.ngram_join import similar_document_groups
from isp_analytics.llm.packing import pack_documents
from isp_analytics.llm.passages import repeated_passages
from isp_analytics.llm.periodic_runs import periodic_runs
from isp_analytics.llm.permutation_index import nearest_neighbours
from isp_analytics.llm.sharding import balanced_shards
from isp_analytics.llm.toxicity import labelled_sample, learn_lexicon, score_toxicity

#: One embedding in this many is a query of the neighbour search.
QUERY_STEP = 50

#: Texts with this score or more count as toxic.
TOXIC_SCORE = 0.7


def default_tokenizer() -> str:
    """The tokenizer file used when none is given."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most, copies of a text together."""
    shards = balanced_shards(table(spark, tables_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every 50th one, by cosine."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, by shared five-word sequences."""
    return similar_document_groups(table(spark, tables_dir, "documents"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document, or an earlier part of the same one, holds already."""
    return repeated_passages(table(spark, tables_dir, "documents")).select("doc_id", "start", "stop", "words", "first_doc_id")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that an earlier line nearly equals."""
    return repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "start", "stop", "first_doc_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    path = tokenizer_file or default_tokenizer()
    decoded = decode_documents(encode_documents(table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a toxicity ``score``, learned from the labels that are not held out."""
    return score_toxicity(docs, learn_lexicon(labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document and the verdict that follows from it."""
    scored = toxicity_of(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    toxic = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", toxic.alias("predicted"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links with near copies and its group."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Length and checksum of the ids of each packed piece instead of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packed_pieces(pack_documents(table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer()))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of ``docs``: how many, the longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the one that starts first counts as the longest, then the one with the shorter period.
    """
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    first = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    found = periodic_runs(docs).select("*", first.alias("_longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * length div period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "start", "length", "period", exponent, "runs_sha256", "collapsed_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    measured = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    told = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~measured)))
    return told.select("doc_id", measured.alias("held_out"), "lang_pred", "score")
