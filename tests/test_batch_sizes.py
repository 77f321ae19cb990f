"""How much the embedding and scoring steps are handed at once. The filings are made up for the tests."""

import tracemalloc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, regexp_extract

from filingscope.models.embedders import HashingEmbedder
from filingscope.operators.chunking import embed_all, with_embeddings
from filingscope.operators.retrieval import VARIABLES_PER_PASS
from filingscope.plans.corpus import section_drift
from filingscope.plans.extraction import render_prompts, widen_until_found
from filingscope.plans.financials import amendment_changes
from filingscope.plans.indexing import embed_chunks
from filingscope.sources.schemas import FILINGS_SCHEMA
from tests.helpers import (
    make_arrow_table,
    session_settings,
    to_sorted_tuples,
    write_tables,
)

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
MB = 1 << 20
YEARS = range(1981, 2021)
NUM_WORDS = 9000
FILLER = "uncollateralizedsubordinatedintercompanyreceivables " * (NUM_WORDS - 3)


@pytest.fixture(scope="module")
def long_filings(tmp_path_factory) -> str:
    """A filer's reports and amendments, half a megabyte each, in a file so small that one task reads them all."""
    filings = [
        {
            "filing_id": number,
            "cik": "7",
            "year": year,
            "split": "train",
            "section_7": f"{FILLER}sales were {number}",
        }
        for year in YEARS
        for number in (2 * year, 2 * year + 1)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("long"),
        ticker_directory=[(1, "7", "A", "A Corp")],
        filing_requests=[(year, "A", year) for year in YEARS],
        variable_catalog=[
            {
                "variable": "Sales",
                "query": "sales were",
                "pattern": "sales were ([0-9]+)",
            }
        ],
    )
    pq.write_table(
        make_arrow_table(FILINGS_SCHEMA, filings),
        f"{folder}/filings.parquet",
        compression="zstd",
    )
    return folder


@pytest.fixture
def largest_batch(spark, request, monkeypatch, tmp_path_factory) -> Callable[[], int]:
    """The bytes of the largest batch that has reached the embedding step, or the step that the test names."""
    sizes = tmp_path_factory.mktemp("sizes")
    register = arrow_udf
    step = getattr(request, "param", "embed")

    def watching(function, data_type):
        def watched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                (sizes / str(batch.nbytes)).touch()
                yield from function(iter([batch]))

        return register(watched if function.__name__ == step else function, data_type)

    monkeypatch.setattr(F, "arrow_udf", watching)
    return lambda: max(int(size.name) for size in sizes.iterdir())


def test_prompts_are_rendered_from_small_batches(spark, long_filings, largest_batch):
    prompts = render_prompts(spark, long_filings)
    stated = prompts.select(
        "year", "chunks", regexp_extract("context", "sales were ([0-9]+)", 1)
    )
    assert to_sorted_tuples(stated) == [(year, 3, str(2 * year)) for year in YEARS]
    assert largest_batch() < 5 * MB


@pytest.mark.parametrize("batch_rows", ["512", "10000"])
def test_batches_are_kept_small_without_changing_the_session(
    spark, long_filings, largest_batch, batch_rows
):
    with session_settings(spark, {BATCH_ROWS_SETTING: batch_rows}):
        settings = spark.conf.getAll
        assert len(render_prompts(spark, long_filings).collect()) == len(YEARS)
        assert spark.conf.getAll == settings
    assert largest_batch() < 5 * MB


@pytest.mark.parametrize("batch_rows", ["-1", "1", "10000", "1000000"])
def test_every_row_comes_back_once_whatever_its_size(spark, batch_rows):
    passages = [
        None,
        [],
        [("",)],
        [("a b",), ("c",)],
        [("a b",), ("c",)],
        [("word " * 2 * MB,)],
        [("last",)],
    ]
    rows = spark.createDataFrame(
        [(own, None) for own in passages], "parts array<struct<text string>>, id int"
    )
    with session_settings(spark, {BATCH_ROWS_SETTING: batch_rows}):
        embedded = with_embeddings(
            rows.coalesce(1), "vectors", "parts", embed_all
        ).collect()
    assert [row[:2] for row in embedded] == [(own, None) for own in passages]
    assert [list(map(sum, row.vectors)) for row in embedded] == [
        [],
        [],
        [0],
        [2, 1],
        [2, 1],
        [2 * MB],
        [1],
    ]


def test_drift_is_measured_from_small_batches(spark, long_filings, largest_batch):
    drift = section_drift(spark, long_filings).select(
        "year", "previous_year", "word_change", F.round("similarity", 3)
    )
    assert to_sorted_tuples(drift) == [(year, year - 1, 0, 1.0) for year in YEARS[1:]]
    assert largest_batch() < 5 * MB


def test_long_sections_are_counted_in_little_memory_and_lose_no_token():
    embed = HashingEmbedder().open()
    repeats = {
        "Net sales, €5.2 million. ": 400_000,
        "": 1,
        "of 12 ": 3,
        "İt's up 7% ": 900_000,
        "a,b,": 150_000,
    }
    sections = [phrase * times for phrase, times in repeats.items()]
    wanted = [
        (embed([phrase])[0] * times).tolist() for phrase, times in repeats.items()
    ]
    tracemalloc.start()
    try:
        counts = embed(sections)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.tolist() == wanted
    assert counts.sum(axis=1).tolist() == [2_000_000, 0, 6, 4_500_000, 300_000]
    assert peak < 8 * MB


def test_the_index_is_filled_from_small_batches(spark, long_filings, largest_batch):
    per_filing = (
        embed_chunks(spark, long_filings)
        .groupBy("filing_id")
        .agg(count("*"), F.sum("tokens"))
    )
    assert to_sorted_tuples(per_filing.drop("filing_id")) == [
        (20, NUM_WORDS + 19 * 50)
    ] * 2 * len(YEARS)
    assert largest_batch() < 5 * MB


def test_widening_works_on_small_batches(spark, long_filings, largest_batch):
    found = widen_until_found(spark, long_filings).select(
        "filing_id", "rounds", "extracted_values"
    )
    assert to_sorted_tuples(found) == [
        (number, 1, str(number))
        for year in YEARS
        for number in (2 * year, 2 * year + 1)
    ]
    assert largest_batch() < 5 * MB


def test_amendments_are_compared_in_small_batches(spark, long_filings, largest_batch):
    changes = amendment_changes(spark, long_filings).select(
        "year", "first_filing_id", "value"
    )
    assert to_sorted_tuples(changes) == [
        (year, 2 * year, str(2 * year + 1)) for year in YEARS
    ]
    assert largest_batch() < 5 * MB


@pytest.mark.parametrize("largest_batch", ["score"], indirect=True)
def test_amendments_meet_a_long_catalog_in_small_batches_of_vectors(
    spark, tmp_path, monkeypatch, largest_batch
):
    budget, filler = 64 << 10, "a " * 450 * 20
    monkeypatch.setattr("filingscope.operators.rows.BATCH_BYTES", budget)
    filer = {"cik": "7", "split": "train", "section_1": filler}
    search = {"sections": ["section_7"], "pattern": "sales were ([0-9]+)"}
    names = [f"Sales {number:03}" for number in range(VARIABLES_PER_PASS + 1)]
    folder = write_tables(
        tmp_path,
        filings=[
            {
                **filer,
                "filing_id": number,
                "year": year,
                "section_7": f"{filler[:200]}sales were {number}",
            }
            for year in YEARS[:20]
            for number in (2 * year, 2 * year + 1)
        ],
        ticker_directory=[(1, "7", "A", "A Corp")],
        filing_requests=[(year, "A", year) for year in YEARS],
        variable_catalog=[{"variable": name, **search} for name in names],
    )
    with session_settings(spark, {BATCH_ROWS_SETTING: "128"}):
        changes = to_sorted_tuples(
            amendment_changes(spark, folder).select("year", "variable", "value")
        )
    assert changes == [
        (year, name, str(2 * year + 1)) for year in YEARS[:20] for name in names
    ]
    assert largest_batch() < 1.25 * budget
