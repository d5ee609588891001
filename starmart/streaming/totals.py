"""Apply each micro-batch to stored running totals exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.operators.combine import union_all
from starmart.storage.keyed_table import KeyedTable


def apply_increments_once(
    totals: KeyedTable, increments: DataFrame, batch_id: int
) -> bool:
    """Add increments to the totals by key. Return False if the batch was already applied."""
    if totals.folder.has(str(batch_id)):
        return False
    measures = [name for name in totals.schema.names if name not in totals.keys]
    merged_df = (
        union_all([increments.withColumn("_changed", lit(True)), totals.read()])
        .groupBy(totals.keys)
        .agg(
            F.max("_changed").alias("_changed"),
            *[F.sum(name).alias(name) for name in measures]
        )
    )
    totals.upsert(merged_df.filter("_changed"), label=str(batch_id))
    return True
