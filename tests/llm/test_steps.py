import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

from filingscope.llm.steps import (
    wrap_with_identity,
    join_and_number_duplicates,
    stored,
    with_running_total,
)
from filingscope.operators import sieve, skew
from tests.helpers import LARGE_TABLE_CONF, assert_same_rows, make_df, session_settings


def test_running_total_spans_partitions_of_hot_key(spark):
    rows = [("hot", n) for n in range(900)] + [("cold", n) for n in range(3)]
    random.Random(0).shuffle(rows)
    with session_settings(spark, LARGE_TABLE_CONF):
        totals_df = with_running_total(
            make_df(spark, "key string, n int", rows), "key", ["n"], col("n")
        )
        assert_same_rows(totals_df, [(key, n, sum(range(n))) for key, n in rows])
        partition_sizes_df = (
            totals_df.filter("before >= 0").groupBy(spark_partition_id()).count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 450


def test_skewed_duplicates_are_numbered_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 100)
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    df = spark.range(1800, numPartitions=30).selectExpr(
        "if(id % 3 = 0, id div 6, null) as doc_id"
    )
    wrapped_df = wrap_with_identity(df, struct("doc_id"))
    with session_settings(spark, LARGE_TABLE_CONF):
        counts_df = stored(
            wrapped_df.groupBy("identity").agg(count("*").alias("copies"))
        )
        numbered_df = join_and_number_duplicates(wrapped_df, counts_df, counts_df)
        actual = numbered_df.select(
            "row.doc_id", "copies", "copy", spark_partition_id().alias("task")
        ).collect()
    expected_counts = dict.fromkeys(range(300), 2) | {None: 1200}
    assert_same_rows(
        [row[:3] for row in actual],
        [(key, n, copy) for key, n in expected_counts.items() for copy in range(n)],
    )
    assert max(Counter(row.task for row in actual).values()) < 600


def test_stored_writes_to_checkpoint_dir_without_changing_session_conf(spark):
    original_conf = spark.conf.getAll
    stored_df = stored(spark.range(9).repartition(2))
    assert spark.conf.getAll == original_conf
    assert stored_df.count() == 9 and all(
        original_conf["spark.checkpoint.dir"] in path for path in stored_df.inputFiles()
    )
