"""Tests for the built-in queries and the corpus pipeline on realistic and empty tables."""

import html
import math
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.llm.__main__ import main
from starmart.llm.articles import article_texts
from starmart.llm.markup import parse_blocks
from starmart.runtime import materialize
from tests import builders
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.test_duplicates import (
    EMBEDDINGS_SCHEMA,
    expected_text_clusters,
    expected_vector_clusters,
)
from tests.llm.test_extraction import PAGE_SCHEMA
from tests.llm.test_language_model import expected_scores
from tests.llm.test_packing import count_gapless_sequences, get_tokenizer_path
from tests.llm.test_search import brute_force_top_k
from tests.test_queries import simulate_executor_loss


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def assign_fold(key: int, num_folds: int) -> int:
    return zlib.crc32(str(key).encode()) % num_folds


def test_page_texts(spark, sample_dir):
    expected = []
    for page_id, url, page_html in table(sample_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, paragraphs))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_near_duplicate_documents(spark, sample_dir):
    expected = expected_text_clusters(
        dict(table(sample_dir, "documents", "doc_id", "text"))
    )
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_classifiers_are_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, fold, folds
):
    labels = dict(table(sample_dir, "labels", "doc_id", label))
    predictions = collect_rows(query(spark, sample_dir))
    assert all(
        held_out == (assign_fold(doc_id, folds) == fold)
        for doc_id, held_out, _, _ in predictions
    )
    correct = [
        labels[doc_id] == pred
        for doc_id, held_out, _, pred in predictions
        if held_out and doc_id in labels
    ]
    assert np.mean(correct) > 0.94

    flipped_labels = [
        {"doc_id": k, label: v ^ (assign_fold(k, folds) == fold)}
        for k, v in labels.items()
    ]
    builders.write_table(
        tmp_path / "labels.parquet",
        flipped_labels,
        StructType.fromDDL(corpus.LABELS_SCHEMA),
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), predictions)


def test_packed_sequences(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in table(sample_dir, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece)) for n, piece in pieces
        ]
    actual = collect_rows(queries.packed_sequences(spark, sample_dir))
    assert_rows_equal([row[:5] for row in actual], expected)
    num_sequences = count_gapless_sequences(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in actual) / 2048) + 1


def test_document_languages(spark, sample_dir):
    labels = dict(table(sample_dir, "documents", "doc_id", "lang"))
    held_out = collect_rows(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert {row[0] for row in held_out} == {
        doc_id for doc_id in labels if assign_fold(doc_id, 4) == 2
    }
    assert (
        np.mean([labels[doc_id] == language for doc_id, _, language, _ in held_out])
        > 0.99
    )


def test_language_model_scores_after_executor_loss(spark, sample_dir):
    texts = table(sample_dir, "documents", "doc_id", "text")
    scores_df = queries.language_model_scores(spark, sample_dir)
    held_out = [row for row in scores_df.collect() if row.held_out]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )
    simulate_executor_loss(spark)
    assert_rows_equal(
        scores_df,
        expected_scores([(k, text, assign_fold(k, 5) == 1) for k, text in texts], 3),
    )


def test_embedding_queries(spark, sample_dir):
    rows = table(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, sample_dir),
        expected_vector_clusters(rows, 0.93),
    )
    quantized = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector, _ in rows
    }
    matches = brute_force_top_k(
        quantized, [vec_id for vec_id in quantized if vec_id % 50 == 0], 5
    )
    expected = [(*match[:3], int(match[3])) for match in matches]
    assert_rows_equal(queries.closest_embeddings(spark, sample_dir), expected)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    results = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, high_quality, non_toxic, deduped, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in results[:-1]
    )

    labels = table(sample_dir, "labels", "doc_id", "quality", "toxic")
    high_quality, non_toxic, deduped = map(dict, (high_quality, non_toxic, deduped))
    assert (
        np.mean([(doc_id in high_quality) == quality for doc_id, quality, _ in labels])
        > 0.99
    )
    assert (
        np.mean(
            [
                (doc_id in non_toxic) != toxic
                for doc_id, _, toxic in labels
                if doc_id in high_quality
            ]
        )
        > 0.96
    )
    assert deduped.keys() == {
        doc_id
        for doc_id, _, _, is_canonical in expected_text_clusters(non_toxic)
        if is_canonical
    }
    assert set(mixed) < deduped.items() and len(set(mixed)) < len(mixed)
    first_pieces = results[-1].filter(col("piece") == 0).select("doc_id")
    assert_rows_equal(first_pieces, [(doc_id,) for doc_id, _ in mixed])


def test_pipeline_stages_handle_edge_cases_and_preserve_extra_columns(spark, tmp_path):
    builders.write_table(
        tmp_path / "labels.parquet", [], StructType.fromDDL(corpus.LABELS_SCHEMA)
    )
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, "the same", "aa", "web")] * 2,
    ]
    docs = builders.make_df(spark, [*rows, (21, "the same")], corpus.DOCUMENTS_SCHEMA)
    docs = corpus.with_conflicting_columns(docs).withColumns(
        {"rate": lit(-1), "ids": lit(-1)}
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, _, non_toxic, deduped, mixed, packed = results
    assert_rows_equal(non_toxic, docs)
    assert_rows_equal(deduped, docs.filter("doc_id IS DISTINCT FROM 21"))
    assert mixed.columns == docs.columns and set() < set(collect_rows(mixed)) <= set(
        collect_rows(deduped)
    )
    assert_rows_equal(
        packed.filter("piece = 0").select("doc_id"), mixed.select("doc_id")
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["mixed_documents", sample_dir, str(tmp_path / "mixed")])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/mixed"),
        queries.mixed_documents(spark, sample_dir),
    )


def test_pipeline_and_queries_handle_empty_tables(spark, tmp_path):
    schemas = {"documents": corpus.DOCUMENTS_SCHEMA, "labels": corpus.LABELS_SCHEMA}
    for name, schema in (
        schemas | {"pages": PAGE_SCHEMA, "embeddings": EMBEDDINGS_SCHEMA}
    ).items():
        builders.write_table(
            tmp_path / f"{name}.parquet", [], StructType.fromDDL(schema)
        )
    for query in (
        corpus_pipeline.run,
        queries.closest_embeddings,
        queries.document_languages,
    ):
        assert query(spark, str(tmp_path)).isEmpty()


def test_operators_run_on_executors_without_package_installed():
    worker_script = (
        "import pickle, sys; sys.modules['starmart'] = None;"
        "read, parse = pickle.load(sys.stdin.buffer); print(read([parse('<p>found')]))"
    )
    payload = cloudpickle.dumps((article_texts, parse_blocks))
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=payload, timeout=60
    )
    assert b"found" in stdout
