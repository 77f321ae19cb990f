"""File system helpers for directories and small files, using the session's Hadoop configuration."""

import json
import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import Context, ContextVar, copy_context
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_FILES_TO_INSPECT = 32
_MIN_REPARTITION_BYTES = 1 << 17
_MIN_SPLIT_BYTES = 1 << 22


class _ScratchScopes:
    """Tracks the folders created in the innermost scratch scope. The state is dropped when pickled for executors."""

    def __init__(self):
        self.made: ContextVar[list[str]] = ContextVar("made")

    def __reduce__(self):
        return _ScratchScopes, ()


_scratch_scopes = _ScratchScopes()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(hadoop_path) or []
    }


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path does not resolve to the ``file`` scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_json(spark: SparkSession, path: str, value) -> None:
    """Atomically write a value, such as a report or model parameters, to a new JSON file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(json.dumps(value).encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingscope-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new persistent path under the shared folder."""
    return out_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def report_folder(folder: str, name: str) -> str:
    """Return a unique, timestamped path for this run's report, alongside those of earlier runs."""
    return f"{folder}/{name}/{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary shared folder, deleted when its ``scratch_scope`` exits or, if unscoped, on application exit."""
    path = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scratch_scopes.made.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable]:
    """Delete the scratch folders created in this scope on exit, even on error. Other threads are unaffected.

    Yields a callable, ``run_in_parent(func, *args)``, whose scratch folders belong to the parent scope. This lets a
    step return its result while cleaning up its intermediate data::

        with scratch_scope(spark) as run_in_parent:
            return run_in_parent(materialize, many_steps(rows))
    """
    created_paths, parent_context = [], copy_context()
    token = _scratch_scopes.made.set(created_paths)
    try:
        yield parent_context.run
    finally:
        _scratch_scopes.made.reset(token)
        for path in created_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            if fs.delete(hadoop_path, True):
                fs.cancelDeleteOnExit(hadoop_path)


def call_outside_scratch_scopes(func: Callable, *args):
    """Call ``func`` so that its scratch folders persist until application exit, regardless of the caller's scope."""
    return Context().run(func, *args)


def save(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(list(partition_by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and write it to a scratch table that survives executor loss.

    This also gives Spark accurate size statistics, so a join broadcasts it only if it is under the threshold.
    """
    return save(rows, f"{scratch_folder(rows.sparkSession)}/rows")


def check_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise if ``path`` holds anything but a previous export in this format, so a mistyped path cannot lose data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        name = status.getPath().getName()
        is_part_file = (
            status.isFile() and name.startswith("part-") and name.endswith(extension)
        )
        if not (is_part_file or name in ("_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier {extension} export"
            )


def _list_input_files_if_few(rows: DataFrame) -> list[tuple]:
    """Return the file system and Hadoop path of each input file, or an empty list if there are too many to inspect."""
    paths = rows.inputFiles()
    return (
        [_get_fs_and_path(rows.sparkSession, unquote(path)) for path in paths]
        if len(paths) <= _MAX_FILES_TO_INSPECT
        else []
    )


def is_input_smaller_than(rows: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the input files are known to total less than ``threshold_bytes``. Triggers no Spark job."""
    files = _list_input_files_if_few(rows)
    return (
        bool(files)
        and sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in files)
        < threshold_bytes
    )


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate the total input size from a sample of files, or return None if there are none. Triggers no Spark job."""
    paths = sorted(rows.inputFiles())
    if not paths:
        return None
    step = math.ceil(len(paths) / _MAX_FILES_TO_INSPECT)
    sample = [
        _get_fs_and_path(rows.sparkSession, unquote(path)) for path in paths[::step]
    ]
    return (
        sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sample)
        * len(paths)
        // len(sample)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the input files are known to be under the session's auto-broadcast join threshold."""
    return is_input_smaller_than(
        rows,
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
    )


def has_fewer_input_rows_than(rows: DataFrame, limit: int) -> bool:
    """Return whether the input is known from Parquet footers to have under ``limit`` rows. Triggers no Spark job."""
    spark = rows.sparkSession
    files = _list_input_files_if_few(rows)
    if not files or not all(
        hadoop_path.getName().endswith(".parquet") for _, hadoop_path in files
    ):
        return False
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    for _, hadoop_path in files:
        with closing(
            reader_cls.open(input_file_cls.fromPath(hadoop_path, hadoop_conf), options)
        ) as reader:
            limit -= reader.getRecordCount()
        if limit <= 0:
            return False
    return True


def ensure_parallelism(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it would leave cores idle. Tables with many files are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if len(scan.inputFiles()) >= cores or is_input_smaller_than(
        scan, _MIN_REPARTITION_BYTES
    ):
        return scan
    # Spark splits a large file across all cores, but a split without a row group yields an empty partition.
    is_large = not is_input_smaller_than(scan, cores * _MIN_SPLIT_BYTES)
    if is_large and scan.select(spark_partition_id()).distinct().count() > 0.75 * cores:
        return scan
    return scan.repartition(cores, key)
