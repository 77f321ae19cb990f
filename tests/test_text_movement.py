"""How often text is shuffled and written before it reaches a model. All filings are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from filingscope.cached_extraction import CachedExtraction
from filingscope.models.embedders import HashingEmbedder
from filingscope.models.extractors import PatternExtractor
from filingscope.settings import Variable
from filingscope.sources.files import materialize
from filingscope.sources.schemas import FILINGS_SCHEMA
from tests.fakes import RecordingEmbedder
from tests.helpers import LARGE_TABLE_CONF, make_df, session_settings, to_sorted_tuples
from tests.test_buckets import exchanged_columns
from tests.test_worked_examples import filing, make_passage

AMOUNT = Variable("Amount", pattern=r"\$(\d+)")


def test_chunk_text_is_not_shuffled_and_is_written_only_to_cache(
    spark, tmp_path, monkeypatch
):
    filings = materialize(
        make_df(
            spark,
            FILINGS_SCHEMA,
            [filing(n, section_7=make_passage(90, f"${n % 7}")) for n in range(20)],
        )
    )
    exchange_columns = []
    text_paths = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path) -> None:
        exchange_columns.append(
            exchanged_columns(writer._df._jdf.queryExecution().executedPlan())
        )
        if {"text", "context"} & set(writer._df.columns):
            text_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    extraction = CachedExtraction(
        spark, str(tmp_path), HashingEmbedder(), PatternExtractor()
    )
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        values = extraction.extract(filings, [AMOUNT]).select("filing_id", "values")
    assert to_sorted_tuples(values) == [(n, [str(n % 7)]) for n in range(20)]
    assert (extraction.vectors.bought, extraction.replies.bought) == (8, 7)
    assert not re.search(r"\b(texts?|chunks|context)#", " ".join(exchange_columns))
    assert text_paths and all("/vectors-" in path for path in text_paths)


@pytest.mark.parametrize("ids", [(1, 1, 1), (1, None, 2)])
def test_each_text_is_sent_once_with_duplicate_or_null_ids(spark, tmp_path, ids):
    texts = [make_passage(90, amount) for amount in ("$5", "$6", "$5")]
    filings = make_df(spark, "filing_id bigint, section_7 string", zip(ids, texts))
    embedder = RecordingEmbedder(HashingEmbedder(), tmp_path / "calls")
    extraction = CachedExtraction(
        spark, f"{tmp_path}/work", embedder, PatternExtractor()
    )
    assert to_sorted_tuples(extraction.extract(filings, [AMOUNT]).select("values")) == [
        (["5"],),
        (["5"],),
        (["6"],),
    ]
    assert embedder.service.texts_sent() == sorted({AMOUNT.search_text, *texts})
    assert extraction.replies.bought == 2
