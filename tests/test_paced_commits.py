"""Tests for how the input to a rate-limited model is partitioned across tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from filingscope.settings import Pacing
from filingscope.stores.batches import BatchTable
from filingscope.stores.caches import call_and_commit
from tests.helpers import get_executed_plan, to_sorted_tuples


@pytest.mark.parametrize(("partitions", "is_shuffled"), [(8, False), (1, True)])
def test_batch_is_shuffled_only_when_it_has_too_few_files(
    spark, tmp_path, partitions, is_shuffled
):
    input_df = spark.range(2000, numPartitions=partitions).toDF("filing_id")
    plans = []

    def process_batch(batch_df):
        plans.append(get_executed_plan(batch_df))
        return batch_df.withColumn("task", spark_partition_id())

    table = BatchTable(spark, str(tmp_path), "filing_id bigint, task int")
    call_and_commit(
        table,
        SimpleNamespace(pacing=Pacing(max_tasks=4, filings_per_commit=1000)),
        input_df,
        input_df,
        process_batch,
    )
    assert ["Exchange" in plan for plan in plans] == [is_shuffled] * 2
    assert to_sorted_tuples(table.read().select("filing_id")) == to_sorted_tuples(
        input_df
    )
    assert to_sorted_tuples(table.read().select("batch", "task").distinct()) == [
        (b, task) for b in (1, 2) for task in range(4)
    ]
