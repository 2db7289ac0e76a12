"""Each operator over a whole stored table, as ``fn(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm import (clusters, html, infill, language, lines, mixing, pieces, quantised, search, simhash,
                           substrings, toxicity, winnowing)
from gatewatch.sources.tables import read_table


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in 10 documents or more leave every document."""
    kept = lines.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"), documents=10)
    return kept.select("doc_id", "line_counts.*", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints links of up to 2 bits connect."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, distance=2)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of each text, of an edited one and their likeness."""
    return winnowing.compare_with_edited(read_table(spark, folder, "documents"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as pieces of a public vocabulary, and the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.decode_texts(pieces.encode_texts(docs).drop("text").withColumn("n_pieces", F.size("piece_ids")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("p")
                       ).select("doc_id", "held_out", "p.*")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every text is, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.learn_toxicity(docs, labels)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every byte of a 400-byte passage that occurs twice leaves its document."""
    kept = substrings.remove_repeated_passages(read_table(spark, folder, "documents"), size=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", html.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def texts_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Every text cut in three at lines, with its middle moved to the end."""
    moved = infill.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"), seed=7)
    restored = infill.restore(F.col("text"), F.col("infill.form"))
    return moved.select("doc_id", "infill.*", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, after ten rounds with eight centroids."""
    return clusters.cluster(read_table(spark, folder, "embeddings"), clusters=8, rounds=10, size=64, scale=1024, seed=3)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label that links of cosine 0.93 or more connect."""
    return quantised.near_duplicates(read_table(spark, folder, "embeddings"), cosine=0.93)
