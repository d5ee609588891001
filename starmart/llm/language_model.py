"""Score texts with an unpruned n-gram model of the corpus, evaluated as a backoff automaton.

The model grows with the corpus, so it is never collected or broadcast. Texts are partitioned into
blocks, and n-grams are hash-partitioned into shards:

1. Each block sends its n-grams and their local training counts to the shards.
2. Each shard sums the counts and returns the requested global counts to every block.
3. Each block builds the part of the automaton that is reachable from its texts, and traverses it.

A block sends each n-gram once, so even the most frequent n-gram causes no shard skew. With very
many blocks, each would send only a few n-grams to any one shard. Intermediate *relays* then merge
the requests of several blocks for a range of shards, forward them and route the responses back.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starmart.llm.arrays import reduce_segments, unique_counts, run_start_mask
from starmart.llm.automaton import BackoffAutomaton, DirichletSmoothing
from starmart.llm.ngrams import (
    NgramBlock,
    encode_counts,
    encode_varints,
    decode_counts,
    decode_varints,
    words_of,
)
from starmart.llm.repeats import salt_duplicate_hashes
from starmart.llm.texts import chunks, sanitize_text

_REQUEST_SCHEMA = "block long, shard long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, counts binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Extra fingerprint bits beyond those needed to enumerate the corpus's n-grams.
_SPARE_BITS = 19
_WORD_FLAG = np.uint64(1 << 63)
# Number of leading fingerprint bits that determine the shard.
_POSITION_BITS = 31
_MAX_BUFFERED_WORDS = 4_000_000


@dataclass(frozen=True)
class _ShardLayout:
    """N-gram fingerprinting and sharding scheme. Words and phrases each get ``shards`` shards."""

    order: int
    shards: int
    phrase_bits: int

    def block(self, rows: pa.Table) -> NgramBlock:
        """Build an `NgramBlock` from rows that may arrive in any order."""
        return NgramBlock(
            rows["text"].combine_chunks(), ~rows["held_out"].to_numpy(), self.order
        )

    def fingerprints(self, block: NgramBlock) -> np.ndarray:
        """Return the unigram fingerprints (which sort last), then those of each higher order."""
        words, *phrases = block.hashes
        shift = np.uint64(64 - self.phrase_bits)
        return np.concatenate(
            [words | _WORD_FLAG, *(hashes >> shift for hashes in phrases)]
        )

    def request(self, rows: pa.Table) -> pa.Table:
        """Build the count requests for one block, encoded by `packets`."""
        block = self.block(rows)
        keys = self.fingerprints(block)
        counts = np.concatenate(block.counts)
        del block
        sort_indices = keys.argsort()
        keys = keys[sort_indices]
        counts = counts[sort_indices]
        return self.packets(rows["block"][0], keys, counts)

    def packets(
        self, sender_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Delta-encode sorted fingerprints and return them with their counts, one row per shard."""
        phrases, words = np.split(keys, [np.searchsorted(keys, _WORD_FLAG)])
        prefixes = [
            phrases >> self.phrase_bits - _POSITION_BITS,
            words >> 63 - _POSITION_BITS,
        ]
        shard_ids = (
            np.concatenate(prefixes).view(np.int64) * self.shards >> _POSITION_BITS
        )
        starts = np.flatnonzero(run_start_mask(shard_ids))
        deltas = np.diff(keys, prepend=np.uint64(0))
        bounds = np.append(starts, len(keys))
        deltas[starts] = keys[starts]
        columns = {
            "block": pa.repeat(sender_id, len(starts)),
            "shard": shard_ids[starts],
            "gaps": encode_varints(deltas, bounds),
            "counts": encode_counts(counts, bounds),
        }
        return pa.table(columns)

    def corpus_counts(self, block: NgramBlock, responses: pa.Table) -> list[np.ndarray]:
        """Decode the responses to `request` into global counts aligned with the block's levels."""
        sorted_counts = decode_counts(responses.sort_by("shard")["counts"])
        counts = np.empty(len(sorted_counts))
        counts[self.fingerprints(block).argsort()] = sorted_counts
        return np.split(
            counts, np.cumsum([len(hashes) for hashes in block.hashes[:-1]], dtype=int)
        )


class _MergedShardCounts:
    """Distinct fingerprints and their summed counts across the requests for one shard."""

    def __init__(self, requests: pa.Table, in_order: bool):
        deltas, self._bounds = decode_varints(requests["gaps"].combine_chunks())
        deltas[self._bounds[1:-1]] -= reduce_segments(deltas, self._bounds)[:-1]
        self._uses, self.keys = pd.factorize(
            np.cumsum(deltas, out=deltas), sort=in_order
        )
        self.counts = np.bincount(self._uses, decode_counts(requests["counts"]))
        self._senders = requests.select(["block", "shard"])

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request, with the ``totals`` of the requested fingerprints."""
        return self._senders.append_column(
            "counts", encode_counts(totals[self._uses], self._bounds)
        )


def _lookup_global_counts(
    requests_df: DataFrame, layout: _ShardLayout, fan_out: int, relay_tiers: int
) -> DataFrame:
    """Look up the corpus-wide counts of the n-grams in each request."""
    next_layout = replace(layout, shards=layout.shards * fan_out)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        merged = _MergedShardCounts(requests, in_order=False)
        return merged.replies(merged.counts)

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged = _MergedShardCounts(requests, in_order=True)
        return next_layout.packets(requests["relay"][0], merged.keys, merged.counts)

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = decode_counts(responses.sort_by("shard")["counts"])
        return _MergedShardCounts(requests, in_order=True).replies(totals)

    if not relay_tiers:
        return requests_df.groupBy("shard").applyInArrow(
            aggregate_shard, _RESPONSE_SCHEMA
        )
    relay_requests = requests_df.withColumn(
        "relay", expr(f"block div {fan_out}")
    ).groupBy("relay", "shard")
    responses_df = _lookup_global_counts(
        relay_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        next_layout,
        fan_out,
        relay_tiers - 1,
    )
    relay_responses = responses_df.withColumn(
        "range", expr(f"shard div {fan_out}")
    ).groupBy("block", "range")
    return relay_requests.cogroup(relay_responses).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _count_tokens(texts_df: DataFrame) -> tuple[int, int]:
    """Return the total token count and vocabulary size, including one EOS token per text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count_words(buffer: list[np.ndarray]) -> pa.RecordBatch:
            words, counts = unique_counts(np.concatenate(buffer))
            return pa.record_batch({"word": words.view(np.int64), "count": counts})

        buffer = []
        for batch in batches:
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [batch.num_rows]}
            )
            for words in map(words_of, chunks(batch["text"])):
                buffer.append(words.hashes)
                if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
                    yield count_words(buffer)
                    buffer = []
        if buffer:
            yield count_words(buffer)

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    return tuple(word_counts_df.agg(zeroifnull(F.sum("count")), count("*")).first())


def assign_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``block`` column by hashing ``key`` and ``text``, salting duplicates to avoid skew."""
    salted_df = salt_duplicate_hashes(df.withColumn("draw", xxhash64("key", "text")))
    return salted_df.withColumn("block", pmod("draw", num_blocks)).drop("draw")


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = 6 << 20,
    max_fan_out: int = 8192,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows that are not ``held_out``, and score every row with it.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Returns
    ``key``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (total
    training tokens) and two log10 probabilities of the whole text: ``base_score`` from unigrams
    alone and ``score`` from the full model.

    A null text is treated as empty, and a null ``held_out`` as true. Every row is scored and
    counted, even with a null or duplicate key, and other columns are ignored. Without training rows
    all scores are 0. Words are identified by 63-bit hashes, and longer n-grams by fingerprints that
    widen with the corpus to keep the collision rate at or below one in 500,000.

    Each task processes one block of about ``block_bytes`` of text and needs roughly 30 times that
    in memory. It sends to at most ``max_fan_out`` word shards and as many phrase shards. Neither
    setting affects the result.
    """
    texts_df = docs.select(
        col(key).alias("key"),
        coalesce(held_out, lit(True)).alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    train_tokens, vocab_size = _count_tokens(texts_df.where(~col("held_out")))
    num_blocks = math.ceil(
        (texts_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    phrase_bits = max((train_tokens * (order - 1)).bit_length(), 24) + _SPARE_BITS
    num_hops = max(math.ceil(math.log(num_blocks, max_fan_out)), 1)
    fan_out = math.ceil(num_blocks ** (1 / num_hops))
    layout = _ShardLayout(order, fan_out, min(phrase_bits, 63))

    def build_requests(block_rows: pa.Table) -> pa.Table:
        return layout.request(block_rows)

    def score_block(block_rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = layout.block(block_rows)
        counts = layout.corpus_counts(block, responses)
        levels = block.levels
        tokens = block.tokens
        bounds = block.bounds
        del block
        unigram_probs = smoothing.unigram(counts[0], train_tokens, vocab_size)
        automaton = BackoffAutomaton(levels, counts, unigram_probs, smoothing)
        columns = {
            "key": block_rows["key"],
            "held_out": block_rows["held_out"],
            "n_tokens": np.diff(bounds),
            "n_known": reduce_segments((counts[0] > 0)[tokens], bounds),
            "base_score": reduce_segments(np.log10(unigram_probs)[tokens], bounds),
            "score": reduce_segments(automaton.log_probabilities(tokens), bounds),
        }
        return pa.table(columns)

    by_block = assign_blocks(texts_df, num_blocks).groupBy("block")
    responses_df = _lookup_global_counts(
        by_block.applyInArrow(build_requests, _REQUEST_SCHEMA),
        layout,
        fan_out,
        num_hops - 1,
    )
    schema = StructType(
        [
            *texts_df.drop("text").schema.toNullable(),
            *StructType.fromDDL(_SCORES_SCHEMA),
        ]
    )
    return (
        by_block.cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_block, schema)
        .withColumn("train_tokens", lit(train_tokens).cast("long"))
        .select(
            "key",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
        .withColumnRenamed("key", key)
    )
