"""Convert a stream of upserts into a changelog of additions and retractions."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Keys that differ only in this many low bits share one state store entry. Bucketing bounds the
# entry size and avoids a Python call per key.
_KEY_BUCKET_BITS = 9


class ChangelogAggregator(NamedTuple):
    """A function that aggregates the changelog rows of up to 512 keys, and its output schema."""

    condense: Callable[[pa.Table], pa.Table]
    schema: StructType | str


def build_changelog(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregator: ChangelogAggregator | None = None,
) -> DataFrame:
    """Emit each key's new latest row with ``sign`` 1 and the row it replaces with ``sign`` -1.

    ``key`` and ``order_by`` must be bigint columns. Rows with a null in any of them are ignored, as
    are rows no newer than one already seen for the key. Each task deduplicates before the shuffle,
    so a hot key does not overload the task that holds its state. Use the update output mode.

    Returning rows from Python is expensive. With an ``aggregator``, only its output is returned.
    """
    sort_columns = [key, *order_by]
    arrow_schema = to_arrow_schema(df.schema)
    signed_schema = df.withColumn("sign", lit(1)).schema.toNullable()
    aggregate, schema = aggregator or ChangelogAggregator(
        lambda changes: changes, signed_schema
    )

    def keep_latest(rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
        rows = rows.sort_by([(name, "ascending") for name in sort_columns])
        return rows.filter(~pd.Index(rows[key].to_numpy()).duplicated(keep="last"))

    def to_arrow(pdf: pd.DataFrame) -> pa.Table:
        return pa.table([pdf[name] for name in arrow_schema.names], schema=arrow_schema)

    def with_sign(rows: pa.Table, sign: int) -> pa.Table:
        return rows.append_column(
            "sign", pa.repeat(pa.scalar(sign, pa.int32()), len(rows))
        )

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        latest = to_arrow(next(pdf_iter))
        for pdf in pdf_iter:
            latest = keep_latest(pa.concat_tables([latest, to_arrow(pdf)]))
        previous = []
        if state.exists:
            stored_batch = pa.ipc.read_record_batch(
                pa.py_buffer(state.get[0]), arrow_schema
            )
            previous = [with_sign(pa.Table.from_batches([stored_batch]), -1)]
        latest = keep_latest(pa.concat_tables([with_sign(latest, 1), *previous]))
        added = latest.filter(latest["sign"].to_numpy() > 0)
        if len(added):
            (state_batch,) = (
                latest.select(arrow_schema.names).combine_chunks().to_batches()
            )
            state.update((state_batch.serialize().to_pybytes(),))
            retracted = [
                rows.filter(pc.is_in(rows[key], added[key])) for rows in previous
            ]
            yield aggregate(pa.concat_tables([added, *retracted])).to_pandas(
                use_threads=False
            )

    return (
        df.dropna(subset=sort_columns)
        .mapInArrow(lambda batches: map(keep_latest, batches), df.schema)
        .withColumn("_neighbours", shiftright(key, _KEY_BUCKET_BITS))
        .groupBy("_neighbours")
        .applyInPandasWithState(
            update_state, schema, "rows binary", "update", GroupStateTimeout.NoTimeout
        )
    )
