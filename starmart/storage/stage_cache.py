"""Cache stage outputs so that an interrupted build can resume."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.folders import VersionedFolder, entry_names, write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCache:
    """Caches stage outputs under ``folder`` as Parquet, which preserves their column types.

    ``read`` enables reusing cached stages and ``write`` enables saving computed ones. Cached stages
    never expire: after the sources change, run once with ``read=False``.
    """

    spark: SparkSession
    folder: str
    read: bool = True
    write: bool = True

    def is_reusable(self, name: str) -> bool:
        """Return whether ``cached_stage`` would read this stage from the cache."""
        return self.read and self._versions(name).latest() is not None

    def cached_stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's latest committed output, or call ``compute`` on a cache miss."""
        return self.cached_parts(name, lambda: {"rows": compute()})["rows"]

    def cached_parts(
        self, name: str, compute: Callable[[], dict[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like ``cached_stage``, but save and reuse several tables as a single unit."""
        versions = self._versions(name)
        if self.is_reusable(name):
            log.info("reusing the saved stage %s", name)
            path = versions.latest().path
            part_names = entry_names(self.spark, path)
            return {
                part: self.spark.read.parquet(f"{path}/{part}") for part in part_names
            }
        parts = compute()
        if not self.write:
            return parts
        with versions.commit() as path:
            return write_parquet(self.spark, path, **parts)

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")
