"""Scalability tests: hot keys are spread across partitions, with no unnecessary shuffles or recomputation."""

import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from filingscope.inputs import Inputs
from filingscope.models.extractors import PatternExtractor
from filingscope.operators import components
from filingscope.operators.components import connected_components
from filingscope.operators.extraction import execute_calls, offline_values
from filingscope.operators.resolve import match_runs, requested_runs
from filingscope.operators.retrieval import rank_filings
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import HotKeys, with_lag
from filingscope.registry import all_jobs
from filingscope.sources.files import materialize
from filingscope.stores.batches import BatchTable
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    make_df,
    session_settings,
    write_tables,
)


@pytest.fixture
def as_if_large(spark):
    with session_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.debug.maxToStringFields": "1000"}
    ):
        yield


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("identical", [False, True])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, as_if_large, hot_key, identical
):
    is_hot = col("id") % 2 == 0
    skewed_df = spark.range(40_000, numPartitions=32).select(
        when(is_hot, hot_key).otherwise(col("id") % 999).alias("key"),
        when(is_hot & lit(identical), 0).otherwise(col("id")).alias("payload"),
    )
    lookup_df = spark.range(500).select(
        col("id").cast("int").alias("key"), col("id").alias("looked_up")
    )
    salted_df = HotKeys(skewed_df, ["key"], crowded_rows=100).join(
        skewed_df, lookup_df, how="left"
    )
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        get_largest_partition_share(salted_df)
        < 0.25
        < 0.5
        <= get_largest_partition_share(skewed_df.join(lookup_df, "key", "left"))
    )


def test_salted_join_is_written_exactly_once_despite_task_retries(
    spark, as_if_large, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    skewed_df = spark.range(4000, numPartitions=8).select(
        greatest(col("id") % 60, lit(20)).alias("key"), "id"
    )
    lookup_df = spark.range(60).toDF("key")
    joined_df = HotKeys(skewed_df, ["key"], crowded_rows=100).join(
        skewed_df.mapInArrow(fail_first_attempt, skewed_df.schema), lookup_df
    )
    table = BatchTable(spark, str(tmp_path), "key bigint, id bigint")
    table.write(joined_df.mapInArrow(fail_first_attempt, joined_df.schema))
    assert_same_rows(table.read().drop("batch"), skewed_df)


def test_lag_crosses_partition_boundaries(spark, as_if_large):
    rows = [("hot", n) for n in range(900)] + [
        (key, n) for key in ("cold", "mild") for n in range(3)
    ]
    random.Random(0).shuffle(rows)
    lagged_df = with_lag(
        make_df(spark, "key string, n int", rows), ["key"], ["n"], col("n")
    )
    assert_same_rows(lagged_df, [(key, n, n - 1 if n else None) for key, n in rows])
    assert get_largest_partition_share(lagged_df.filter("previous >= 0")) < 0.5


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, as_if_large, monkeypatch
):
    iterations = []
    original_large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges: iterations.append(1) or original_large_star(edges),
    )
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    chain = random.Random(0).sample([f"a{n:04d}" for n in range(2000)], 2000)
    spokes = [f"b{n:04d}" for n in range(1000)]
    edges = [*zip(chain, chain[1:]), *[("hub", spoke) for spoke in spokes]]
    components_df = connected_components(
        make_df(spark, "node string, parent string", edges)
    )
    expected = [(node, "a0000") for node in sorted(chain)[1:]] + [
        (node, "b0000") for node in [*spokes[1:], "hub"]
    ]
    assert_same_rows(components_df, expected)
    assert 1 <= len(iterations) <= 11


def test_extraction_from_raw_text_does_not_shuffle(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    rankings_df = rank_filings(
        semi_join(inputs.filings, inputs.resolved), inputs.variables
    )
    plan = get_executed_plan(rankings_df.select(offline_values().alias("values")))
    assert "ShuffleQueryStage" not in plan and "section_2" not in plan


def test_semi_join_pushes_small_key_set_down_to_scan(spark, odd_dir, as_if_large):
    filings_df = Inputs(spark, odd_dir).filings
    keys_df = materialize(filings_df.select("filing_id").filter("filing_id in (1, 2)"))
    assert "PushedFilters: [In(filing_id" in get_executed_plan(
        semi_join(filings_df, keys_df)
    )


def test_large_request_set_pushes_down_year_and_split_without_shuffling_filings(
    spark, as_if_large, tmp_path
):
    year_splits = [(2019, "train"), (2020, "train"), (2020, "test")]
    data_dir = write_tables(
        tmp_path,
        filings=[
            (3 * n + offset, None, str(n), *year_split, "text")
            for n in range(1500)
            for offset, year_split in enumerate(year_splits)
        ],
        ticker_directory=[(n, str(n), f"T{n}") for n in range(1500)],
        filing_requests=[(n, f"T{n}", 2020) for n in range(1200)],
    )
    selected_df = Inputs(spark, data_dir).chosen_filings.select(
        "filing_id", "section_1"
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_lines = get_executed_plan(selected_df).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "section_1" in line
    )
    assert (
        "EqualTo(year,2020)" in plan_lines[scan_index]
        and "EqualTo(split,train)" in plan_lines[scan_index]
    )
    assert not any("Exchange" in line for line in plan_lines[:scan_index])
    assert_same_rows(selected_df, [(3 * n + 1, "text") for n in range(1200)])


def test_detects_hot_key_in_highly_compressible_data(spark):
    assert HotKeys(
        materialize(spark.range(200_000, numPartitions=1).select(lit(7).alias("key"))),
        ["key"],
    ).found


def test_vectors_are_scored_before_any_shuffle(spark, odd_dir, as_if_large):
    plan = get_executed_plan(all_jobs()["corpus_search"](spark, odd_dir))
    assert "embedding" not in plan[: plan.index("ArrowEvalPython")]


def test_pattern_extractor_replies_are_parsed_without_python_udfs(spark):
    calls_df = make_df(
        spark,
        "variable string, context string, pattern string, hits int",
        [("v", "was 7.", r"was (\d)", 1)],
    )
    replies_df = execute_calls(materialize(calls_df), PatternExtractor())
    assert "Python" not in get_executed_plan(replies_df)
    assert replies_df.select(
        "status", "values", "echoed_variable", "quote"
    ).collect() == [("ok", ["7"], "v", "was 7")]


def test_match_runs_prunes_text_columns_and_pushes_down_filters(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    plan = get_executed_plan(
        match_runs(requested_runs(inputs.requests), inputs.directory, inputs.filings)
    )
    assert "section_" not in plan and "EqualTo(split,train)" in plan


@pytest.mark.parametrize(
    ("name", "cleanings", "python_steps"),
    [
        ("retrieve_chunks", 1, 1),
        ("retrieval_stats", 1, 1),
        ("diverse_retrieval", 1, 2),
        ("widen_until_found", 1, 1),
        ("render_prompts", 1, 1),
        ("hybrid_retrieval", 1, 2),
        ("keyword_coverage", 1, 0),
        ("corpus_coverage", 1, 0),
        ("section_drift", 1, 1),
        ("approx_vocabulary", 1, 0),
        ("label_evidence", 1, 0),
        ("accuracy_summary", 0, 1),
        ("distinct_values", 0, 1),
        ("near_misses", 0, 1),
        ("normalize_values", 0, 1),
        ("segment_changes", 0, 1),
    ],
)
def test_optimizer_does_not_duplicate_expensive_expressions(
    spark, odd_dir, as_if_large, name, cleanings, python_steps
):
    plan = get_executed_plan(all_jobs()[name](spark, odd_dir))
    assert plan.count("[^ -~]") == cleanings
    assert plan.count("ArrowEvalPython") == python_steps
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition|Broadcast", plan
    )


def test_corpus_wide_rankings_apply_partial_limit_before_shuffle(
    spark, odd_dir, as_if_large
):
    for name in ("corpus_search", "review_sample"):
        assert re.search(
            r"WindowGroupLimit .* Partial",
            get_executed_plan(all_jobs()[name](spark, odd_dir)),
        )
