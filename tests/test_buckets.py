"""Tests for the bucketed cache and index, using synthetic companies and filings."""

import pytest

from filingscope.job import ExtractionJob
from filingscope.models.embedders import HashingEmbedder
from filingscope.operators import sieve
from filingscope.settings import Variable
from filingscope.sources.schemas import DIRECTORY_SCHEMA, FILINGS_SCHEMA
from filingscope.stores.batches import BatchTable
from filingscope.stores.buckets import BucketedTable, filing_table
from tests.fakes import RecordingEmbedder
from tests.helpers import LARGE_TABLE_CONF, make_df, session_settings, to_sorted_tuples
from tests.test_worked_examples import filing, make_passage


def exchanged_columns(node) -> str:
    children = [node.children().apply(i) for i in range(node.children().size())]
    node_columns = node.output().toString() if "Exchange" in node.nodeName() else ""
    return node_columns + "".join(map(exchanged_columns, children))


def test_existing_table_keeps_its_original_bucketing(spark, tmp_path):
    for name, initial_buckets in (("plain", None), ("it's bucketed", 3)):
        for requested_buckets in (initial_buckets, 5, None):
            table = filing_table(
                spark, f"{tmp_path}/{name}", "filing_id bigint", requested_buckets
            )
            table.write(spark.range(20).toDF("filing_id"))
        assert (
            isinstance(table, BucketedTable) == bool(initial_buckets)
            and table.read().filter("filing_id = 7").count() == 3
        )
    assert table.buckets == 3 and spark.catalog.listTables() == []


@pytest.mark.parametrize("paid", [False, True])
def test_cached_filings_are_not_shuffled_or_broadcast(
    spark, tmp_path, monkeypatch, paid
):
    monkeypatch.setattr(sieve, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    directory = make_df(
        spark, DIRECTORY_SCHEMA, [(n, str(n), f"T{n}") for n in range(90)]
    )
    filings = make_df(
        spark,
        FILINGS_SCHEMA,
        [filing(n, str(n), section_7=make_passage(90, f"${n}")) for n in range(90)],
    )
    embedder = (
        RecordingEmbedder(HashingEmbedder(), tmp_path / "calls")
        if paid
        else HashingEmbedder()
    )
    variables = [Variable("v", pattern=r"(\d+)")]
    job = ExtractionJob(
        directory, filings, str(tmp_path), variables, embedder=embedder, buckets=2
    )
    resolved, _ = job.ingest(
        make_df(spark, "company string, year int", [(f"T{n}", 2020) for n in range(90)])
    )
    job.extract(resolved.filter("filing_id < 30"))

    exchange_outputs = []
    original_commit = BatchTable._commit

    def recording_commit(table, df, *args) -> None:
        if "vectors-" not in table.path:
            exchange_outputs.append(
                exchanged_columns(df._jdf.queryExecution().executedPlan())
            )
        original_commit(table, df, *args)

    monkeypatch.setattr(BatchTable, "_commit", recording_commit)
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        values = job.extract(resolved.filter("filing_id < 60")).select(
            "filing_id", "values"
        )
    assert to_sorted_tuples(values) == [(n, [str(n)]) for n in range(60)]
    assert len(exchange_outputs) == 2 and all(
        "_stray" in columns for columns in exchange_outputs
    )

    # Add a variable, then change its pattern. With a free embedder, Spark loses the bucket partitioning after scoring
    # in Python, so the changed variable's contexts avoid a shuffle only with a paid embedder.
    edits = [(r"\$(\d)", 0), (r"(\d)\b", -1)][: 1 + paid]
    for pattern, digit_index in edits:
        updated_variables = [*variables, Variable("w", pattern=pattern)]
        job = ExtractionJob(
            directory,
            filings,
            str(tmp_path),
            updated_variables,
            embedder=embedder,
            buckets=2,
        )
        with session_settings(
            spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}
        ):
            values = (
                job.extract(resolved.filter("filing_id < 60"))
                .filter("variable = 'w'")
                .select("filing_id", "values")
            )
        assert to_sorted_tuples(values) == [
            (n, [str(n)[digit_index]]) for n in range(60)
        ]
    assert len(exchange_outputs) == 2 + len(edits)
    assert not any(
        name in columns
        for columns in exchange_outputs
        for name in ("section_", "chunks", "context")
    )
