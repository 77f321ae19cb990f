"""Incremental corpus ingestion that loads each delivered file exactly once."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    make_valid_utf8,
    struct,
)

from filingscope.actions import run_concurrently
from filingscope.functions.columns import coalesce_zero
from filingscope.operators.rows import settings_table
from filingscope.settings import DEFAULT_SPLITS
from filingscope.sources.corpus import (
    list_delivered_files,
    read_deliveries,
    uncompressed_name,
)
from filingscope.sources.files import glob, materialize, scratch_scope
from filingscope.sources.schemas import FILINGS_SCHEMA
from filingscope.stores.batches import CompactingTable

log = logging.getLogger(__name__)

_SHELF = ["year", "split"]


@dataclass(frozen=True)
class IngestionResult:
    """Summary of what one ingestion batch loaded and skipped.

    ``changed_files`` counts files whose size has changed since ingestion. ``passed_over`` counts JSON files that are
    not recognized as deliveries, such as those still being transferred.
    """

    number: int
    shelves: list[tuple[int, str]] = field(repr=False)
    files: int
    filings: int
    bad_lines: int
    changed_files: int
    passed_over: int = 0


class IngestedCorpus:
    """Filings stored as Parquet, partitioned by ingestion batch, year and split, with a manifest of source files.

    Each batch writes a new folder and then commits its files to the manifest. Readers open only folders listed in the
    manifest, so an interrupted batch is invisible and the next one retries the same files. Data is append-only and ids
    are stable: ids for a late-arriving file continue from those already assigned in its year and split.
    """

    _MANIFEST = "file string, bytes bigint, year int, split string, filings bigint, bad_lines bigint, landing string"
    _FILINGS = f"{FILINGS_SCHEMA}, source_id bigint, landed_in int"
    _BAD_LINES = "file string, line bigint, raw string, landed_in int"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifest = CompactingTable(
            spark, f"{path}/_manifest", f"{self._MANIFEST}, first_id bigint"
        )

    def manifest(self) -> DataFrame:
        """Return each ingested file with its ``filings`` and ``bad_lines`` counts and its batch id, ``landed_in``."""
        return self._manifest.read().withColumnRenamed("batch", "landed_in")

    def _refuse_shared_ids(self, files: DataFrame) -> None:
        partitions = (
            files.unionByName(self.manifest(), allowMissingColumns=True)
            .select("first_id", *_SHELF)
            .distinct()
        )
        if (
            not partitions.groupBy("first_id")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError(
                "two splits would get the same filing ids; rename the new one"
            )

    def _store(self, source_dir: str, files: DataFrame, batch_id: int) -> None:
        id_offsets = (
            self.manifest()
            .groupBy("first_id")
            .agg(F.sum(col("filings") + col("bad_lines")).alias("taken"))
        )
        offset_files = files.join(id_offsets, "first_id", "left").withColumn(
            "first_id", col("first_id") + coalesce_zero("taken")
        )
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        audit_columns = {
            "landed_at": coalesce("landed_at", now),
            "landed_in": lit(batch_id),
        }
        lines = read_deliveries(source_dir, materialize(offset_files)).withColumns(
            audit_columns
        )
        ingestion_id = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        is_bad = isnotnull("raw")
        folder = f"{self.path}/landing={ingestion_id}"
        filings = lines.filter(~is_bad).drop("file", "line", "raw")
        bad_lines = lines.filter(is_bad).select(
            "file", "line", make_valid_utf8("raw").alias("raw"), "landed_in"
        )
        run_concurrently(
            self.spark,
            lambda: filings.write.partitionBy(*_SHELF).parquet(folder),
            lambda: bad_lines.write.parquet(f"{self.path}/_quarantine/{ingestion_id}"),
        )
        counts = lines.groupBy("file").agg(
            count_if(~is_bad).alias("filings"), count_if(is_bad).alias("bad_lines")
        )
        self._manifest.write(
            files.join(counts, "file", "left")
            .fillna(0)
            .withColumn("landing", lit(ingestion_id)),
            batch_id,
        )

    def land(self, source_dir: str, batch_id: int | None = None) -> IngestionResult:
        """Ingest the new files in ``source_dir`` as batch ``batch_id``, which defaults to the next id.

        Only new files are opened. A file modified after ingestion is only counted and logged, so deliver added lines
        in a new file. Compressing or decompressing a file does not make it new. Nothing is written if no file is new.
        """
        if glob(self.spark, f"{self.path}/year=*"):
            raise ValueError(
                f"{self.path} holds filings without a manifest; land into a new folder"
            )
        last_batch_id = self._manifest.last_batch()
        batch_id = batch_id or last_batch_id + 1
        with scratch_scope(self.spark):
            name = uncompressed_name("file").alias("name")
            ingested = self.manifest().select(
                name, struct("file", "bytes").alias("landed")
            )
            source_files = materialize(
                list_delivered_files(self.spark, source_dir)
                .select("*", name)
                .join(ingested, "name", "left")
            )
            is_delivery = isnotnull("year")
            is_new = isnull("landed")
            has_changed = (col("file") == col("landed.file")) & (
                col("bytes") != col("landed.bytes")
            )
            counts = map(count_if, (is_delivery & is_new, has_changed, ~is_delivery))
            num_new, num_changed, num_skipped = source_files.agg(*counts).first()
            if num_new:
                if batch_id <= last_batch_id:
                    raise ValueError(
                        f"landing {batch_id} is already taken by other files"
                    )
                new_files = source_files.filter(is_delivery & is_new).drop(
                    "name", "landed"
                )
                self._refuse_shared_ids(new_files)
                self._store(source_dir, new_files, batch_id)
        added_by_partition = (
            self.manifest().filter(col("landed_in") > last_batch_id).groupBy(*_SHELF)
        )
        partition_stats = (
            sorted(
                added_by_partition.agg(
                    count("*"), F.sum("filings"), F.sum("bad_lines")
                ).collect()
            )
            if num_new
            else []
        )
        totals = (sum(row[column] for row in partition_stats) for column in (2, 3, 4))
        result = IngestionResult(
            batch_id,
            [tuple(row[:2]) for row in partition_stats],
            *totals,
            num_changed,
            num_skipped,
        )
        log.log(
            (
                logging.WARNING
                if num_changed or num_skipped or result.bad_lines
                else logging.INFO
            ),
            "%s",
            result,
        )
        return result

    def _scan(self, schema: str, folders: list[str], **options) -> DataFrame:
        if not folders:
            return settings_table(self.spark, [], schema)
        columns = [column.split()[0] for column in schema.split(",")]
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*folders)
            .select(*columns)
        )

    def _filings_of(self, files: DataFrame) -> DataFrame:
        partitions = (
            files.filter(col("filings") > 0)
            .select("landing", "year")
            .distinct()
            .collect()
        )
        folders = [
            f"{self.path}/landing={ingestion_id}/year={year}"
            for ingestion_id, year in partitions
        ]
        return self._scan(self._FILINGS, folders, basePath=self.path).fillna(
            {"split": ""}
        )

    def read(self) -> DataFrame:
        """Return all filings with their original ``source_id`` and their ingestion batch id, ``landed_in``."""
        return self._filings_of(self.manifest())

    def requested(
        self, requests: DataFrame, splits: Sequence[str] = DEFAULT_SPLITS
    ) -> DataFrame:
        """Return filings in the given splits for the years in ``requests``. Partitions of other years are pruned."""
        files = self.manifest().join(
            requests.select("year").distinct(), "year", "left_semi"
        )
        return self._filings_of(files).filter(col("split").isin(*splits))

    def quarantined(self) -> DataFrame:
        """Return one row per quarantined line: its ``file``, line number (ignoring blank lines) and raw text."""
        ingestions = (
            self.manifest()
            .filter(col("bad_lines") > 0)
            .select("landing")
            .distinct()
            .collect()
        )
        return self._scan(
            self._BAD_LINES,
            [f"{self.path}/_quarantine/{row.landing}" for row in ingestions],
        )
