"""Persistent Parquet tables updated in atomic, numbered batches.

Each batch is a new folder that becomes visible to readers once its commit marker exists. Write cost depends only on
the batch size, interrupted writes are never visible, and existing files are never modified or deleted. Concurrent
writers are not supported.
"""

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from filingscope.operators.rows import last_per_key
from filingscope.operators.skew import salted_join
from filingscope.sources.files import file_sizes, glob, write_json

_COMMIT_MARKER = "_COMMITTED"
COMPACT_AFTER_BATCHES = 64
BYTES_WORTH_A_FOLDER = 4 << 20


def _folder_name(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]


class BatchTable:
    """An append-only table whose rows are tagged with their ``batch`` number. ``options`` are passed to the writer."""

    def __init__(self, spark: SparkSession, path: str, schema: str, **options):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{schema}, batch int")
        self._options = options

    def _folders(self) -> list[str]:
        folders = [
            marker.removesuffix(f"/{_COMMIT_MARKER}")
            for marker in glob(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        ]
        snapshot_indices = [
            i
            for i, folder in enumerate(folders)
            if "-snapshot-" in _folder_name(folder)
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            # The filter marks the relation as empty, so the optimizer can eliminate joins with this table.
            return self.spark.range(0).filter(lit(False)).to(self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.options(**self._options).parquet(folder)

    def _commit(self, rows: DataFrame, batch: int, kind: str) -> None:
        folder = f"{self.path}/{batch:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        self._save(rows.to(self.schema), folder)
        write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", {"batch": batch})

    def last_batch(self) -> int:
        """Return the last committed batch number, or 0 for a new table."""
        return max(
            (int(_folder_name(folder).split("-")[0]) for folder in self._folders()),
            default=0,
        )

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Commit the rows as ``batch`` (default: the next number). Numbers up to the last committed one are skipped."""
        last_committed = self.last_batch()
        batch = batch or last_committed + 1
        if batch > last_committed:
            self._commit(rows.withColumn("batch", lit(batch)), batch, "batch")

    def history(self) -> DataFrame:
        """Scan all rows from the last snapshot onward without deduplication, including superseded rows."""
        return self._scan(self._folders())

    def read(self) -> DataFrame:
        return self.history()

    def compact(self) -> None:
        """Write the current rows as one snapshot. Folders that sort before it are no longer read."""
        self._commit(self.read(), self.last_batch(), "snapshot")


class CompactingTable(BatchTable):
    """A table for frequent small batches. Auto-compacts so reads open at most ``COMPACT_AFTER_BATCHES`` folders."""

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        super().write(rows, batch)
        if len(self._folders()) > COMPACT_AFTER_BATCHES:
            self.compact()


class LogTable(BatchTable):
    """A table for batches of any size. Auto-compacts only when it has too many folders for its total size.

    The number of folders per read therefore scales with table size rather than age, and the amortized compaction
    cost is at most ``BYTES_WORTH_A_FOLDER`` per batch. A table of large batches is never rewritten.
    """

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        super().write(rows, batch)
        folders = self._folders()
        threshold_bytes = (len(folders) - COMPACT_AFTER_BATCHES) * BYTES_WORTH_A_FOLDER
        folder_sizes = (
            sum(file_sizes(self.spark, f"{folder}/*.parquet").values())
            for folder in folders
        )
        if all(
            total < threshold_bytes for total in accumulate(folder_sizes, initial=0)
        ):
            self.compact()


class UpsertTable(CompactingTable):
    """A table that keeps the latest row per key, ordered by the ``version`` columns and then by batch.

    Keys must be unique within a batch. With ``version`` set, a late-arriving older row never replaces a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.version = list(version)

    def read(self) -> DataFrame:
        folders = self._folders()
        rows = self._scan(folders)
        if len(folders) < 2:
            return rows
        return last_per_key(rows, self.keys, *self.version, "batch").select(
            *self.schema.names
        )


class GroupTable(CompactingTable):
    """A table with multiple rows per key. A batch replaces all rows for its keys; null-key rows are never replaced."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        folders = self._folders()
        rows = self._scan(folders)
        if len(folders) < 2:
            return rows
        latest_batches = (
            self._scan(folders[1:])
            .groupBy(*self.keys)
            .agg(F.max("batch").alias("newest"))
        )
        rows = salted_join(rows, latest_batches, self.keys, "left")
        return rows.filter(col("batch") == coalesce("newest", "batch")).select(
            *self.schema.names
        )
