"""Predefined queries that apply each operator to a full table with production settings.

A data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label). Queries that train a model exclude one fold of the documents from training and flag it as
``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, length, transform

from starmart.llm.cosine import cluster_by_cosine
from starmart.llm.extraction import extract_main_text
from starmart.llm.jaccard import cluster_by_jaccard
from starmart.llm.language import identify_languages
from starmart.llm.language_model import score_texts
from starmart.llm.mixing import mix_sources, tempered_weights
from starmart.llm.packing import pack_pieces
from starmart.llm.quality import quality_score, train_quality
from starmart.llm.search import find_top_k_matches
from starmart.llm.tokens import tokenize_into_pieces
from starmart.llm.toxicity import toxicity_score, train_toxicity
from starmart.llm.vectors import is_finite
from starmart.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four Parquet tables in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def balance_sources(docs: DataFrame) -> DataFrame:
    """Resample to the same total size, weighting sources by the square root of character count."""
    return mix_sources(docs, tempered_weights(0.5), size=length("text"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement and a checksum of its ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents in training order, upsampled or downsampled to balance the sources."""
    return balance_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate documents at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and predict each document's probability of high quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _build_predictions(docs, held_out, quality_score(model), QUALITY_THRESHOLD)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, aiming to minimize the sequence count."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier and predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(docs, held_out, toxicity_score(model), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text."""
    predictions = identify_languages(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, 4)
    )
    return predictions.withColumnRenamed("language", "lang_pred")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each document under a trigram model of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(1, 5)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label at cosine similarity 0.93."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize to steps of 1/256 and find every 50th vector's top five inner-product matches."""
    quantized = transform("embedding", lambda value: floor(value.cast("double") * 256))
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    matches = find_top_k_matches(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
    return matches.withColumn("score", col("score").try_cast("long"))
