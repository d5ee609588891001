"""A merge-on-read Parquet table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart.operators.clean import conform_schema
from starmart.runtime import is_auto_broadcast
from starmart.storage.folders import (
    VersionedFolder,
    exists,
    read_parquet,
    write_parquet,
)

# Number of upserts between compaction checks. A full snapshot is written only if the rows upserted
# since the last snapshot outnumber the rows in it, which bounds write amplification.
SNAPSHOT_INTERVAL = 8


class KeyedTable:
    """A table with one row per key, using null-safe key comparison.

    An upsert is atomic and writes only its own rows and the keys they replace. A read is a single
    scan with an anti-join on those keys, which avoids a shuffle while they can be broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        metadata_fields = StructType.fromDDL("_upsert int, _is_new boolean")
        self._stored_schema = StructType([*self.schema, *metadata_fields])

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current().select(self.schema.names)

    def lookup(self, lookup_df: DataFrame, allow_others: bool = False) -> DataFrame:
        """Return the current rows matching the non-null keys in ``lookup_df``.

        Set ``allow_others`` if the result will be joined to ``lookup_df`` anyway. Unmatched rows
        are then filtered out only if the keys can be broadcast, which avoids shuffling the table.
        With more keys, filtering would scan ``lookup_df`` again and duplicate the caller's join.
        """
        current_df = self.read()
        keys_df = lookup_df.select(self.keys).distinct()
        if allow_others and not is_auto_broadcast(keys_df):
            return current_df.select(*self.keys, *current_df.drop(*self.keys).columns)
        return current_df.join(keys_df, self.keys, "left_semi")

    def upsert(
        self, df: DataFrame, label: str = "", is_new: Column | bool = False
    ) -> None:
        """Insert rows with new keys and replace existing ones. ``df`` must have one row per key.

        ``is_new`` flags rows whose key is known not to exist yet, which makes reads cheaper.
        """
        upsert_id = len(self.folder.versions())
        tagged_df = df.withColumns({"_upsert": lit(upsert_id), "_is_new": lit(is_new)})
        with self.folder.commit(label) as path:
            conformed_df = conform_schema(tagged_df, self._stored_schema)
            written_df = write_parquet(self.folder.spark, path, rows=conformed_df)[
                "rows"
            ]
            replaced_keys = written_df.filter(~col("_is_new")).select(
                *self.keys, "_upsert"
            )
            if (
                upsert_id
                and upsert_id % SNAPSHOT_INTERVAL == 0
                and self._has_outgrown_snapshot()
            ):
                snapshot_df = self._without(self._current(), replaced_keys).unionByName(
                    written_df
                )
                snapshot_df.write.parquet(f"{path}/snapshot")
            elif upsert_id:
                replaced_keys.write.parquet(f"{path}/replaced")

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the data paths, latest snapshot first, and the paths of keys replaced since.

        The first upsert serves as the initial snapshot.
        """
        paths = [version.path for version in self.folder.versions()]
        data_paths, base_id = [f"{path}/rows" for path in paths], 0
        for upsert_id in reversed(
            range(SNAPSHOT_INTERVAL, len(paths), SNAPSHOT_INTERVAL)
        ):
            if exists(
                self.folder.spark, snapshot_path := f"{paths[upsert_id]}/snapshot"
            ):
                data_paths[upsert_id], base_id = snapshot_path, upsert_id
                break
        return data_paths[base_id:], [
            f"{path}/replaced" for path in paths[base_id + 1 :]
        ]

    def _has_outgrown_snapshot(self) -> bool:
        (snapshot_path, *upsert_paths), _ = self._parts()
        return self._scan(upsert_paths).count() > self._scan([snapshot_path]).count()

    def _current(self) -> DataFrame:
        data_paths, replaced_key_paths = self._parts()
        df = self._scan(data_paths)
        return (
            self._without(df, self._scan(replaced_key_paths))
            if replaced_key_paths
            else df
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet(self.folder.spark, paths, self._stored_schema)

    def _without(self, df: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        same_key = [
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys
        ]
        is_later = col("new._upsert") > col("old._upsert")
        return df.alias("old").join(
            replaced_keys.alias("new"), [*same_key, is_later], "left_anti"
        )
