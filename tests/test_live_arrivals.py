"""Tests for how the streaming service deduplicates incoming filings before extraction. The filings are synthetic."""

import pytest

from filingscope.cached_extraction import CachedExtraction
from filingscope.models.embedders import HashingEmbedder
from filingscope.models.extractors import PatternExtractor
from filingscope.settings import Variable
from filingscope.sources.files import materialize
from filingscope.sources.schemas import DIRECTORY_SCHEMA, FILINGS_SCHEMA, INPUT_TABLES
from filingscope.streaming.results import StreamingResults
from tests.helpers import get_executed_plan, make_df, to_sorted_tuples
from tests.test_worked_examples import filing, make_passage


@pytest.mark.parametrize("deliveries", [1, 2])
def test_deduplication_shuffles_text_only_when_duplicates_exist(
    spark, tmp_path, monkeypatch, deliveries
):
    extraction = CachedExtraction(
        spark, str(tmp_path), HashingEmbedder(), PatternExtractor()
    )
    plans, original_extract = [], extraction.extract

    def extract_spy(filings_df, *args):
        plans.append(get_executed_plan(filings_df))
        return original_extract(filings_df, *args)

    monkeypatch.setattr(extraction, "extract", extract_spy)
    directory_df = make_df(spark, DIRECTORY_SCHEMA, [])
    labels_df = make_df(spark, INPUT_TABLES["ground_truth"], [])
    results = StreamingResults(
        directory_df,
        labels_df,
        [Variable("v", pattern=r"\$(\d+)")],
        extraction,
        f"{tmp_path}/state",
    )
    results._arrivals.write(
        make_df(
            spark,
            FILINGS_SCHEMA,
            [filing(1, section_7=make_passage(90, "$5"))] * deliveries,
        )
    )
    runs_df = materialize(
        make_df(spark, "company string, year int, filing_id bigint", [("A", 2020, 1)])
    )
    assert to_sorted_tuples(results._scores(runs_df)) == [
        ("A", 2020, "v", 1, "5", 0, 0, "ok")
    ]
    assert ["Exchange" in plan for plan in plans] == [deliveries > 1]
