"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from filingscope.sources.schemas import INPUT_TABLES
from filingscope.sql_definitions import build_definition

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(data_dir, build_definition(name))


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, using floats only to break ties."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (not_null, str(type(value)), value) for not_null, value in non_floats
        ], [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_same_rows(got, wanted) -> None:
    got = to_sorted_tuples(got)
    wanted = to_sorted_tuples(wanted)
    for got_row, wanted_row in zip(got, wanted):
        assert len(got_row) == len(wanted_row) and all(
            map(_values_match, got_row, wanted_row)
        ), f"{got_row} != {wanted_row}"
    assert len(got) == len(wanted)


def get_latest_valid_vectors(data_dir: str) -> list[dict]:
    """Return the latest vector for each filing and position, dropping it if it is invalid."""
    rows = sorted(
        read_table(data_dir, "chunk_vectors"), key=lambda row: row["vector_id"]
    )
    latest_by_key = {(row["filing_id"], row["input_pos"]): row for row in rows}
    return [row for row in latest_by_key.values() if is_valid_vector(row["embedding"])]


def is_valid_vector(vector: list | None) -> bool:
    return len(vector or []) == 64 and all(
        x is not None and math.isfinite(x) for x in vector
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Disable automatic broadcast joins and partition coalescing so that small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
