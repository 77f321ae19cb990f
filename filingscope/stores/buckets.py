"""Bucketed tables for joining large rows without shuffling them."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filingscope.sources.files import (
    estimate_input_bytes,
    glob,
    read_json,
    scratch_folder,
    write_json,
)
from filingscope.stores.batches import BatchTable

_LAYOUT_FILE = "buckets.json"
_MIN_BUCKET_BYTES = 1 << 17
_MAX_BUCKET_BYTES = 1 << 24


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
    """
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedTable(BatchTable):
    """A ``BatchTable`` bucketed by ``key``. A join on ``key`` alone shuffles only the other side.

    The first write fixes the number of ``buckets``, which defaults to the session's shuffle partition count. This is
    also the parallelism of such a join, so choose it for the table's eventual size. Set ``arranged`` to skip the
    shuffle on write when the input comes from a table with the same bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
        arranged: bool = False,
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.key = key
        self._first_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._arranged = arranged

    @cached_property
    def buckets(self) -> int:
        layout_path = f"{self.path}/{_LAYOUT_FILE}"
        if not glob(self.spark, layout_path):
            write_json(self.spark, layout_path, self._first_buckets)
        return read_json(self.spark, layout_path)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows = rows if self._arranged else rows.repartition(self.buckets, self.key)
        with _temp_table_name(rows.sparkSession) as table_name:
            rows.write.bucketBy(self.buckets, self.key).saveAsTable(
                table_name, "parquet", path=folder, **self._options
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return super()._scan(folders)
        parent = folders[0].rpartition("/")[0]
        folder_names = [folder.rpartition("/")[2] for folder in folders]
        location = f"{parent}/{{{','.join(folder_names)}}}".replace(
            "\\", "\\\\"
        ).replace("'", "\\'")
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name).select("*")


def materialize_by_filing(rows: DataFrame) -> DataFrame:
    """Materialize large rows bucketed by ``filing_id``, so repeated joins on that key do not shuffle them again.

    The bucket count scales with the input file size, so that a task can sort one bucket in memory.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    buckets = cores = spark.sparkContext.defaultParallelism
    if input_bytes:
        buckets = min(
            math.ceil(input_bytes / _MIN_BUCKET_BYTES),
            cores * math.ceil(input_bytes / cores / _MAX_BUCKET_BYTES),
        )
    schema = rows.schema.toNullable().toDDL()
    table = BucketedTable(
        spark, scratch_folder(spark), schema, "filing_id", buckets, compression="zstd"
    )
    table.write(rows)
    return table.read().drop("batch")


def filing_table(
    spark: SparkSession,
    path: str,
    schema: str,
    buckets: int | None,
    arranged: bool = False,
) -> BatchTable:
    """Open a filings table, bucketed by ``filing_id`` if ``buckets`` is set. An existing table keeps its layout."""
    unbucketed_table = BatchTable(spark, path, schema)
    if glob(spark, f"{path}/{_LAYOUT_FILE}") or (
        buckets and not unbucketed_table.last_batch()
    ):
        return BucketedTable(spark, path, schema, "filing_id", buckets, arranged)
    return unbucketed_table
