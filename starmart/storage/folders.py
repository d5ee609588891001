"""Versioned output folders with atomic commits.

Overwriting a folder deletes the old output before the new one exists. Instead, each write goes to
its own folder and gets a commit marker on completion, and readers only see committed versions. A
job that fails midway therefore leaves the previous output readable. Assumes a single writer.
"""

import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.runtime import run_concurrently

_COMMITS = "_commits"
_VERSION_NAME = re.compile(r"v(\d+)(?:-(.*))?")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(text.encode())


def _list_version_names(spark: SparkSession, path: str) -> list[re.Match]:
    return list(filter(None, map(_VERSION_NAME.fullmatch, entry_names(spark, path))))


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders, returning an empty DataFrame if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def write_parquet(
    spark: SparkSession, path: str, **parts: DataFrame
) -> dict[str, DataFrame]:
    """Write DataFrames concurrently to new folders under ``path`` and read each one back."""

    def write_part(name: str) -> DataFrame:
        parts[name].write.parquet(f"{path}/{name}")
        return read_parquet(spark, [f"{path}/{name}"], parts[name].schema)

    return dict(
        zip(
            parts,
            run_concurrently(spark, *[partial(write_part, name) for name in parts]),
        )
    )


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. The label identifies its input, such as a delivery or a batch."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder of versions (``v000001``, ``v000002``, ...), each containing named parts.

    The folder listing is cached. Other writers' versions are detected by checking whether the next
    version folder exists, so a long-running writer needs a constant number of file system
    operations per version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._lock = threading.RLock()
        self._versions: list[Version] = []
        self._labels: set[str] = set()
        self._last_number = 0
        # True if checking for the next version folder could miss a commit, forcing a full listing.
        self._is_unsettled = True

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _catch_up(self) -> None:
        if self._is_unsettled or exists(
            self.spark, self._version_path(self._last_number + 1)
        ):
            used_numbers = [
                int(match[1]) for match in _list_version_names(self.spark, self.path)
            ]
            self._versions = sorted(
                Version(
                    int(match[1]),
                    unquote(match[2] or ""),
                    self._version_path(int(match[1])),
                )
                for match in _list_version_names(self.spark, f"{self.path}/{_COMMITS}")
            )
            last_committed = self._versions[-1].number if self._versions else 0
            self._labels = {version.label for version in self._versions}
            self._last_number = max([last_committed, *used_numbers])
            self._is_unsettled = self._last_number > last_committed

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        with self._lock:
            self._catch_up()
            return list(self._versions)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(reversed(self.versions()), None)

    def has(self, label: str) -> bool:
        """Return whether a version with this label was committed. Used to detect replays."""
        with self._lock:
            self._catch_up()
            return label in self._labels

    @contextmanager
    def commit(self, label: str = "") -> Iterator[str]:
        """Yield the path of a new version and commit it if the block succeeds."""
        with self._lock:
            self._catch_up()
            number = self._last_number + 1
            version = Version(number, label, self._version_path(number))
            make_folder(self.spark, version.path)
            self._last_number, self._is_unsettled = number, False
        yield version.path
        marker = f"v{number:06d}-{quote(label, safe='')}" if label else f"v{number:06d}"
        fs, marker_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/{_COMMITS}/{marker}"
        )
        with self._lock:
            fs.create(marker_path, False).close()
            self._versions.append(version)
            self._labels.add(label)

    def read_latest(self, part: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet part from the latest version. Use for full snapshots."""
        return read_parquet(
            self.spark, [f"{v.path}/{part}" for v in self.versions()[-1:]], schema
        )

    def read_all(self, part: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet part across all versions. Use for append-only data."""
        return read_parquet(
            self.spark, [f"{v.path}/{part}" for v in self.versions()], schema
        )
