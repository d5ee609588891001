"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
holds the ``labels`` used to train the classifiers. All stages but the last preserve the schema of
``documents``. Each output is materialized to shared storage so that it survives executor loss.

Every stage processes text without truncation, treats null text as empty, and returns no rows for
empty input. Extra columns, regardless of name, pass unchanged through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from starmart.llm.jaccard import deduplicate_by_cluster, cluster_by_jaccard
from starmart.llm.quality import quality_score, train_quality
from starmart.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    balance_sources,
    pack_documents,
    read_table,
)
from starmart.llm.toxicity import toxicity_score, train_toxicity
from starmart.runtime import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Executors retain the buffers of their largest batch, so memory use would grow across stages.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    Scores depend only on the text, so duplicate rows are kept or dropped together. If there are no
    labels, all rows are kept.
    """
    _set_default_arrow_batch_size(spark)
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model) >= QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity classifier.

    Scores depend only on the text, so duplicate rows are kept or dropped together. If there are no
    labels, all rows are kept.
    """
    _set_default_arrow_batch_size(spark)
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(model) < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Rows with blank text or a null id are always kept. Rows with the same id are kept or dropped
    together.
    """
    _set_default_arrow_batch_size(spark)
    return deduplicate_by_cluster(docs, cluster_by_jaccard(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to balance the sources, and randomize their order.

    Upsampled rows keep their id. Null is treated as a separate source, and sources with no text
    are dropped.
    """
    nested_docs = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    return balance_sources(nested_docs).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    _set_default_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
