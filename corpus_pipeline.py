"""From raw documents to a training corpus in pieces.

Each stage reads what the one before it kept, and all but the last return the
columns of ``documents``. ``run`` writes every stage to the checkpoint folder
before the next one starts, so a restart of a task never goes back further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm import lines, mixing, pieces, simhash, toxicity
from gatewatch.session import stored
from gatewatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels doesn't find toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that 10 or more of them have."""
    kept = lines.drop_shared_lines(docs, documents=10).drop("line_counts")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return simhash.one_of_each_group(docs, words=3, distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that each source gets its weight."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def in_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as pieces of a public vocabulary, and the text they decode to."""
    encoded = pieces.encode_texts(docs.select("doc_id", "lang", "source", "text")).drop("text")
    return pieces.decode_texts(encoded.withColumn("n_pieces", F.size("piece_ids")), into="text")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_shared_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed),
    ("sentencepiece", in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
