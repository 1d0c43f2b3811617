"""A folder of tables, each replaced whole and atomically.

Every write goes to a new version folder. Only after Spark has written it completely is a commit marker
created; a marker's creation is atomic on every Hadoop file system. Readers take the newest committed
version, so a failed or interrupted run leaves the previous table readable and unchanged. Old versions
are kept; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def next_version(current: str | None) -> str:
    """A version name that sorts after `current`, whatever the clocks of the machines that write say."""
    return f"v{int(current[1:16]) + 1 if current else 1:015d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop-supported file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # file-system helpers through the Hadoop API of the session
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/{_COMMITS}"

    def current_version(self, name: str) -> str | None:
        """The newest committed version of a table, or None if it was never written."""
        commits = self._commit_dir(name)
        fs = self._fs(commits)
        if not fs.exists(self._path(commits)):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(self._path(commits))]
        return max(names) if names else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.table_dir(name)}/{version}")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write `df` as the new version of `name` and commit it; returns the version."""
        version = next_version(self.current_version(name))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/{version}")
        marker = f"{self._commit_dir(name)}/{version}"
        self._fs(marker).create(self._path(marker), False).close()
        return version

    def reserve(self, series: str) -> int:
        """The next number of a series, from 1. No other caller gets the same one, not even at the same time."""
        folder = f"{self.root}/_{series}"
        fs = self._fs(folder)
        while True:
            taken = fs.listStatus(self._path(folder)) if fs.exists(self._path(folder)) else []
            number = 1 + max((int(s.getPath().getName()) for s in taken), default=0)
            marker = self._path(f"{folder}/{number}")
            try:
                fs.create(marker, False).close()
                return number
            except Py4JJavaError:
                if not fs.exists(marker):  # otherwise another run was faster: take the number after it
                    raise

    def write_if_rows(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Replace `name` only when `df` has rows; an empty batch leaves the table as it was."""
        if df.isEmpty():
            return False
        self.write(name, df, partition_by)
        return True


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's outputs under the session's shared checkpoint folder."""
    from skyledger.session import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/skyledger-{label}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


class PartitionedTable:
    """A table split by the values of one column, each value's rows replaced atomically on its own.

    Used for upsert targets: a batch rewrites only the partitions it touches. Each write goes to a new
    version folder (one sub-folder per partition value), then one commit marker per touched value is
    created; readers take, for each value, the newest committed version. Writing a value's rows again
    gives the same table, so a batch that is replayed after a failure changes nothing more.
    """

    def __init__(self, store: TableStore, name: str, column: str):
        self.store = store
        self.name = name
        self.column = column

    @property
    def _dir(self) -> str:
        return self.store.table_dir(self.name)

    def _versions(self) -> dict[str, str]:
        commits = f"{self._dir}/{_COMMITS}"
        fs = self.store._fs(commits)
        root = self.store._path(commits)
        if not fs.exists(root):
            return {}
        out = {}
        for status in fs.listStatus(root):
            part = status.getPath().getName()
            names = [s.getPath().getName() for s in fs.listStatus(status.getPath())]
            if names:
                out[part] = max(names)
        return out

    def values(self) -> set[str]:
        """The values of the partition column that have been written."""
        return {part.partition("=")[2] for part in self._versions()}

    def _paths(self, values: list[str] | None = None) -> list[str]:
        versions = self._versions()
        wanted = None if values is None else {f"{self.column}={v}" for v in values}
        return [
            f"{self._dir}/{version}/{part}"
            for part, version in sorted(versions.items())
            if wanted is None or part in wanted
        ]

    def read(self, schema, values: list[str] | None = None) -> DataFrame:
        """Current rows, of all partitions or of the given values only (without the partition column)."""
        paths = self._paths(values)
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame, values: list[str]) -> str:
        """Replace the partitions `values` with the rows of `df` (which has the partition column)."""
        version = next_version(max(self._versions().values(), default=None))
        df.write.mode("errorifexists").partitionBy(self.column).parquet(f"{self._dir}/{version}")
        for value in values:
            marker = f"{self._dir}/{_COMMITS}/{self.column}={value}/{version}"
            self.store._fs(marker).create(self.store._path(marker), False).close()
        return version
