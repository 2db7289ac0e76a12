"""The corpus queries over whole stored tables: columns, held-out rows, thresholds, and the pipeline that chains them."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatewatch.llm import queries
from gatewatch.sources.tables import read_table

COLUMNS = {
    "encoded_pieces": "doc_id bigint, piece_ids array<int>, n_pieces int, decoded string",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score bigint",
    "languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "shared_lines": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "mixed_sources": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, copies bigint",
    "near_duplicates": "doc_id bigint, fingerprint string, component_id bigint",
    "fingerprints": "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                    "near_edited double, near_next double",
    "main_texts": "page_id bigint, url string, text string, n_chars bigint",
    "toxic_texts": "doc_id bigint, held_out boolean, score double, predicted int",
    "texts_to_fill_in": "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                        "output_sha256 string, restored_sha256 string",
    "vector_clusters": "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
                       "centroid_sha256 string",
    "near_duplicate_vectors": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, sf001, name):
    got = getattr(queries, name)(spark, sf001)
    assert ", ".join(f"{c} {t}" for c, t in got.dtypes) == COLUMNS[name]
    table = {"vec_id": "embeddings", "query_id": "embeddings", "page_id": "pages"}.get(got.columns[0], "documents")
    every = read_table(spark, sf001, table)
    if name == "nearest_vectors":
        assert got.count() == 20 * every.where("vec_id % 20 = 0").count()
    else:
        assert sorted(r[0] for r in got.select(got.columns[0]).collect()) == sorted(r[0] for r in every.select(got.columns[0]).collect())


@pytest.mark.parametrize("name,divisor,remainder", [("languages", 3, 1), ("toxic_texts", 5, 0)])
def test_held_out_documents(spark, sf001, name, divisor, remainder):
    rows = getattr(queries, name)(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % divisor == remainder) for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    if name == "toxic_texts":
        assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_each_stage_of_the_pipeline_works_on_what_was_kept(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    kept = {name: None for name, _ in corpus_pipeline.STAGES}
    table = docs
    for name, stage in corpus_pipeline.STAGES:
        table = corpus_pipeline.stored(stage(spark, table, sf001), name)
        kept[name] = table
        assert name == "sentencepiece" or table.dtypes == docs.dtypes
    ids = {name: [r[0] for r in t.select("doc_id").collect()] for name, t in kept.items()}
    assert set(ids["simhash_near_dedup"]) < set(ids["line_dedup"]) == set(ids["toxicity"]) < {r[0] for r in docs.collect()}
    assert len(set(ids["simhash_near_dedup"])) == len(ids["simhash_near_dedup"])
    assert set(ids["source_mixing"]) <= set(ids["simhash_near_dedup"]) and sorted(ids["sentencepiece"]) == sorted(ids["source_mixing"])
    texts = kept["source_mixing"].select("doc_id", F.md5("text")).distinct().collect()
    assert set(texts) == set(kept["sentencepiece"].select("doc_id", F.md5("text")).distinct().collect())
