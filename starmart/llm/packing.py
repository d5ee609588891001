"""Pack document pieces into training sequences with minimum bin slack bin packing.

Pieces of equal length are interchangeable, so the whole corpus is planned from its length
histogram, whose size depends only on the sequence length. Spark then ranks the pieces by length
and maps each rank to a slot in the plan. This yields a single global packing at any scale.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from starmart.llm.repeats import content_hash
from starmart.operators.numbering import add_row_number
from starmart.runtime import materialize


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed ``capacity``.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces tried so far sums to ``s``. Lengths
    are tried in the order of ``length_counts``, stopping early once an exact fit is found.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover the histogram, each with the number of bins that use it.

    Each bin takes the longest remaining piece plus the subset that best fills the rest. Long pieces
    are tried first, which saves short ones for gaps that nothing else fits. A pattern remains
    optimal until its pieces run out, so it is applied in bulk.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        candidates = remaining | {longest: remaining[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(candidates, capacity - longest)
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _place(rank: Column, histogram: Mapping[int, int], capacity: int) -> Column:
    """Map a piece's rank by ascending length to its ``sequence_id`` and ``offset``."""
    slots, num_sequences = [], 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            slots.append((length, num_sequences, offset, count, num_bins * count))
            offset += length * count
        num_sequences += num_bins
    lengths, first_sequence_ids, offsets, pieces_per_bin, piece_counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    first_ranks = np.cumsum(piece_counts) - piece_counts

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        bin_index, position = np.divmod(
            ranks.to_numpy() - first_ranks[slot], pieces_per_bin[slot]
        )
        placements = [
            first_sequence_ids[slot] + bin_index,
            offsets[slot] + position * lengths[slot],
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return lookup_placement(rank)


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, length: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    No sequence exceeds ``capacity``. All input columns are preserved, except that these two
    overwrite columns of the same names. Every row gets its own slot, including duplicates, and ties
    between equal lengths are broken by a hash of the row. Rows whose length is null, non-positive
    or above ``capacity`` cannot be packed and get nulls. Empty input produces no sequences.
    """
    materialized_df = materialize(
        pieces_df.select(
            struct("*").alias("row"),
            col(length).cast("long").alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    is_packable = col("length").between(1, capacity).eqNullSafe(True)
    histogram = dict(
        materialized_df.filter(is_packable).groupBy("length").count().collect()
    )
    sort_keys = ["length", content_hash(col("row")), "serial"]
    ranked_df = add_row_number(materialized_df.filter(is_packable), sort_keys, "rank")
    packed_df = ranked_df.select(
        "row", _place(col("rank"), histogram, capacity).alias("place")
    )
    combined_df = packed_df.unionByName(
        materialized_df.filter(~is_packable).select("row"), allowMissingColumns=True
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("place.sequence_id"))
        .withField("offset", col("place.offset"))
    )
    return combined_df.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame, ids: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``offsets`` and concatenated ``ids``.

    Pieces with a null ``sequence_id`` are dropped. A sequence has at most as many pieces as tokens.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", col(ids).alias("ids"))))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )
