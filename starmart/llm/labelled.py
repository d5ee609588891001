"""Shared classifier utilities: training data sampling and the logistic function."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, xxhash64

from starmart.llm.texts import sanitize_text
from starmart.runtime import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str, text: str
) -> DataFrame:
    """Return ``text, label`` rows for at most ``max_rows`` labelled keys, sampled by key hash.

    Labels other than 0 and 1 are ignored, and a key with both is labelled 1. Duplicate keys are
    resolved to one text, chosen by hash, so the limit also applies to the row count. The limit lets
    the sampled keys be broadcast, and only the texts of duplicate keys are shuffled.
    """
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    sampled_keys = (
        labels.select(
            col(key).alias("key"), col(label).try_cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(texts.groupBy("key").count(), "key")
        .orderBy(xxhash64("key"), "key")
        .limit(max_rows)
        .transform(materialize)
    )
    sample = texts.join(broadcast(sampled_keys.filter("count = 1")), "key").select(
        "text", "label"
    )
    if (duplicate_keys := sampled_keys.filter("count > 1")).isEmpty():
        return sample
    selected_text = min_by("text", xxhash64("text")).alias("text")
    deduplicated = (
        texts.join(broadcast(duplicate_keys), "key")
        .groupBy("key", "label")
        .agg(selected_text)
    )
    return sample.unionByName(deduplicated.drop("key"))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(positives: float, total: float) -> float:
    """Return the smoothed log-odds of the positive class, or 0 if there are no labels."""
    return float(np.log((positives + 0.5) / (total - positives + 0.5)))
