"""Write outputs as plain folders that any Spark job can read, with no partial output after an interruption.

Data is written to a staging folder next to the target and committed by a rename. Nothing is overwritten or deleted.
Concurrent writers to the same folder are not supported.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargetrace.errors import InputError
from chargetrace.operators.skew import latest_per_group
from chargetrace.sources.folders import Folder


class Snapshot:
    """A folder containing only the latest run's output. Previous versions are archived alongside it in ``_superseded``."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._file_format = file_format
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self._current() is not None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot."""
        if (current_path := self._current()) is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self._spark.read.load(current_path, self._file_format, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the snapshot with ``df``, which may be derived from it, and return the stored data."""
        existing_file = self._folder.first_file_name() if self._folder.exists() else ""
        if existing_file and not existing_file.startswith("part-"):
            raise InputError(
                f"{self.path} holds other files; choose another output folder"
            )
        staging_folder = _write_staging_folder(df, self._folder, self._file_format)
        if self._folder.exists():
            self._folder.rename(
                f"{self._folder.beside('_superseded')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )
        staging_folder.rename(self.path)
        return self.read(df.schema)

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], *recency_columns: str
    ) -> DataFrame:
        """Upsert by ``keys``, keeping the latest row by ``recency_columns``. Incoming rows take precedence on ties."""
        candidates = updates.withColumn("_given", F.lit(True))
        if self.exists():
            candidates = candidates.unionByName(
                self.read().withColumn("_given", F.lit(False))
            )
        return self.replace(
            latest_per_group(candidates, keys, *recency_columns, "_given").drop(
                "_given"
            )
        )

    def _current(self) -> str | None:
        """Return the snapshot path, or the latest archived one if ``replace`` was interrupted between its two renames."""
        if self._folder.exists():
            return self.path
        return max(
            Folder(self._spark, self._folder.beside("_superseded")).glob("[0-9]*"),
            default=None,
        )


class BatchTable:
    """A table partitioned by ``batch_id``. Each partition is written once, independently of the others."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._file_format = file_format
        self.path = str(path)

    def add(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch idempotently and return whether this call wrote it."""
        return write_once(df, self._partition(batch_id), self._file_format)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch's partition exists."""
        return Folder(self._spark, self._partition(batch_id)).exists()

    def next_id(self) -> int:
        """Return the highest stored batch ID plus one, for writers that do not track their own batch IDs."""
        partition_paths = Folder(self._spark, self.path).glob("batch_id=*")
        return 1 + max(
            (int(path.rpartition("=")[2]) for path in partition_paths), default=-1
        )

    def read(self, *batch_ids: int, schema: str | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        paths = [*map(self._partition, batch_ids)] or [self.path]
        return self._spark.read.load(
            paths, self._file_format, schema, basePath=self.path
        )

    def newest(self, keys: Sequence[str]) -> DataFrame:
        """Read the table as a changelog and return the latest row per key by ``batch_id``."""
        return latest_per_group(self.read(), keys, "batch_id").drop("batch_id")

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


def write_once(df: DataFrame, path: str, file_format: str = "parquet") -> bool:
    """Write ``df`` unless the target folder already exists, and return whether it was written."""
    target = Folder(df.sparkSession, path)
    if target.exists():
        return False
    _write_staging_folder(df, target, file_format).rename(path)
    return True


def read_output(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a job's last committed output, even if the job was interrupted while replacing it."""
    return Snapshot(spark, path, file_format).read()


def _write_staging_folder(df: DataFrame, target: Folder, file_format: str) -> Folder:
    path = f"{target.beside('_drafts')}-{uuid.uuid4().hex}"
    df.write.save(path, file_format, ignoreNullFields=False)
    return Folder(df.sparkSession, path)
