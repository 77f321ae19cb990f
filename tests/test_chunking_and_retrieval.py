import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, max_by

from filingscope.models.embedders import HashingEmbedder
from filingscope.models.extractors import PatternExtractor
from filingscope.operators.chunking import explode_chunks, with_chunks
from filingscope.operators.extraction import offline_values, adaptive_top_k_values
from filingscope.operators.retrieval import (
    mmr_hits,
    rank_filings,
    rank_indexed_filings,
    top_hits,
)
from filingscope.plans.extraction import (
    extract_values,
    render_prompts,
    widen_until_found,
)
from filingscope.settings import Chunking, Variable
from filingscope.sources.schemas import INDEXED_FILINGS_SCHEMA
from tests.helpers import assert_same_rows, run_sql_definition, make_df


def filings(spark, texts):
    return make_df(spark, "filing_id bigint, section_7 string", enumerate(texts))


@pytest.mark.parametrize(
    ("size", "overlap"), [(500, 50), (500, 0), (7, 3), (12, 8), (1, 0)]
)
def test_chunks_are_sliding_word_windows(spark, size, overlap):
    texts = [
        [f"w{i}" for i in range(count)]
        for count in (1, size, size + 1, 900, 901, 950, 951, 2000)
    ]
    chunked = with_chunks(
        filings(spark, map("\n".join, texts)), Chunking(size, overlap, min_chars=1)
    )
    expected = [
        (
            filing_id,
            f"section_7_{pos}",
            " ".join(words[start:][:size]),
            len(words[start:][:size]),
        )
        for filing_id, words in enumerate(texts)
        for pos, start in enumerate(
            range(0, len(words) if len(words) > size else 1, size - overlap)
        )
    ]
    assert_same_rows(
        explode_chunks(chunked).select("filing_id", "chunk_id", "text", "words"),
        expected,
    )


def test_long_section_is_chunked_without_truncation(spark):
    chunks = explode_chunks(
        with_chunks(filings(spark, ["word " * 450_000 + "x" * 100_000]))
    )
    assert tuple(chunks.agg(F.count("*"), max_by("text", "chunk_pos")).first()) == (
        1001,
        "x" * 100_000,
    )


def test_min_section_length_is_checked_after_cleaning(spark):
    chunked = with_chunks(
        filings(spark, ["x" * 199 + "   ", "x" * 200, None, "a" + " " * 300 + "b"])
    )
    assert [len(row.chunks) for row in chunked.collect()] == [0, 1, 0, 0]


@pytest.mark.parametrize(("size", "overlap"), [(50, 50), (50, 60), (50, -1), (0, 0)])
def test_invalid_chunking_settings_are_rejected(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        Chunking(size, overlap)


def test_top_k_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="top_k"):
        top_hits(0)


def test_hashing_embedder_counts_tokens_per_bucket():
    texts = ["Net income, NET-income: $1,200", "", "???", "Größe İ \N{KELVIN SIGN}_x"]
    for text, vector in zip(texts, HashingEmbedder().open()(texts)):
        buckets = [
            hashlib.md5(token.encode()).digest()[0] % 64
            for token in re.findall("[a-z0-9]+", text.lower())
        ]
        assert list(vector) == [buckets.count(bucket) for bucket in range(64)]


@pytest.fixture(scope="module")
def indexed(spark):
    """Return an indexed filing whose five chunks score 1, 0.6, 0.8, 0.8 and 0 against the query vector (1, 0)."""
    texts = {
        "a": "Net Income overview",
        "b": "net income rose",
        "c": "liquidity",
        "d": "notes",
        "e": "blank",
    }
    chunks = [
        (chunk_id, f"section_{n}", 0, 0, text, 1)
        for (chunk_id, text), n in zip(texts.items(), (1, 7, 7, 8, 8))
    ]
    vectors = [[1.0, 0.0], [3.0, 4.0], [4.0, 3.0], [4.0, 3.0], [0.0, 0.0]]
    return spark.createDataFrame([(1, chunks, vectors)], INDEXED_FILINGS_SCHEMA)


def test_section_and_keyword_filters_fall_back_only_when_nothing_matches(indexed):
    financial_sections = ("section_7", "section_8")
    missing_sections = ("section_7A",)
    cases = [
        (financial_sections, ("net income",), "b"),
        (financial_sections, ("overview",), "dcb"),
        (financial_sections, ("Net Income",), "dcb"),
        (missing_sections, ("net income",), "ab"),
        (missing_sections, ("nowhere",), "adc"),
        (("section_8",), (), "de"),
        ((), (), "adc"),
    ]
    variables = [
        Variable("v", sections=sections, keywords=keywords)
        for sections, keywords, _ in cases
    ]
    hits = rank_indexed_filings(indexed, variables, [[1, 0]] * len(cases)).select(
        array_join(top_hits(3)["chunk_id"], "")
    )
    assert [row[0] for row in hits.collect()] == [expected for *_, expected in cases]


def test_mmr_skips_chunk_with_duplicate_embedding(indexed):
    rankings = rank_indexed_filings(
        indexed, [Variable("v", sections=("section_7", "section_8"))], [[1, 0]]
    )
    assert rankings.select(mmr_hits(2, relevance=0.5)["chunk_id"]).first()[0] == [
        "d",
        "e",
    ]


def test_invalid_pattern_returns_no_values_without_raising(spark):
    patterns = {
        "sound": r"was (\d+)",
        "invalid": "was (",
        "groupless": r"was \d+",
        "absent": None,
    }
    variables = [Variable(name, pattern=pattern) for name, pattern in patterns.items()]
    rankings = rank_filings(
        filings(spark, ["It was 7, was 5 and was 7 again. " * 9]), variables
    )
    values = dict(rankings.select("variable", offline_values()).collect())
    assert values == dict.fromkeys(patterns, []) | {"sound": ["7", "5"]}


def test_adaptive_top_k_is_limited_only_by_candidate_pool_size(spark):
    variables = [
        Variable("last", "filler", pattern=r"(needle)"),
        Variable("absent", "filler", pattern=r"(pin)"),
    ]
    rankings = rank_filings(
        filings(spark, ["needle " + "filler " * 768]), variables, Chunking(1, 0)
    )
    assert [row[0] for row in rankings.select(adaptive_top_k_values()).collect()] == [
        (10, 1536, ["needle"]),
        (10, 1536, []),
    ]


def test_iterative_adaptive_top_k_matches_single_pass(spark, odd_dir):
    actual = widen_until_found(spark, odd_dir, extractor=PatternExtractor()).filter(
        "variable <> 'Anything'"
    )
    assert_same_rows(actual, run_sql_definition(odd_dir, "widen_until_found"))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_extracted_values_include_quote_from_context(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (row["filing_id"], row["variable"]): row
        for row in run_sql_definition(data_dir, "offline_extractions").to_pylist()
    }
    rows = extract_values(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        answers = expected[row[:2]]["answers"]
        context = expected[row[:2]]["context"]
        assert (row.value_count, row.extracted_values) == (
            len(answers),
            ", ".join(answers),
        )
        assert (
            answers[0] in row.quote and row.quote in context
            if answers
            else row.quote is None
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_prompts_include_full_context(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = render_prompts(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_sql_definition(data_dir, "prompt_contexts")
    )
    for row in rows:
        assert row.filing_type in row.system_message
        assert all(
            part in row.user_message
            for part in (row.filing_type, row.variable, row.context)
        )
