"""Streaming jobs that score chat replies and track their health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from filingscope.functions.values import canonical, canonical_forms, holds
from filingscope.inputs import Inputs
from filingscope.operators.replies import (
    REPLY_ORDER,
    latest_replies,
    tokens_used,
    with_parsed_reply,
)
from filingscope.operators.scoring import tallies
from filingscope.operators.skew import HotKeys
from filingscope.sources.files import output_folder, report_folder
from filingscope.sources.schemas import CASE_KEY
from filingscope.stores.batches import UpsertTable
from filingscope.streaming.redelivery import deduplicate_stream
from filingscope.streaming.replay import replay_tables
from filingscope.streaming.sinks import for_each_batch, upsert_into


class LatestScoreTracker:
    """Scores each case's latest reply. Rows are versioned by reply, so a late reply never overwrites a newer one."""

    _SCHEMA = (
        "company string, year int, variable string, replied_at timestamp_ntz, reply_id bigint, "
        "total bigint, matched bigint"
    )

    def __init__(self, labels: DataFrame, folder: str):
        self.labels = labels
        self.folder = folder
        self._crowded = HotKeys(labels, CASE_KEY)
        self._table = UpsertTable(
            labels.sparkSession,
            f"{folder}/scoreboard",
            self._SCHEMA,
            CASE_KEY,
            REPLY_ORDER,
        )

    def writer(self, replies: DataFrame) -> DataStreamWriter:
        return for_each_batch(replies, self.folder, self.update)

    def update(self, replies: DataFrame, batch_id: int) -> None:
        reply_key = [*CASE_KEY, *REPLY_ORDER]
        latest = latest_replies(replies).select(
            *reply_key, canonical_forms("values").alias("forms")
        )
        is_match = holds("forms", canonical("value"))
        label_matches = self._crowded.join(self.labels, latest).select(
            *reply_key, is_match.alias("match")
        )
        # Rows with a null match do not affect the counts, but ensure unlabelled cases appear in the output.
        scoring_rows = label_matches.unionByName(
            latest.select(*reply_key), allowMissingColumns=True
        )
        self._table.write(scoring_rows.groupBy(*reply_key).agg(*tallies()), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select(*CASE_KEY, "reply_id", "total", "matched")


def stream_latest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all replies through a ``LatestScoreTracker`` and return the scores."""
    inputs = Inputs(spark, data_dir)
    tracker = LatestScoreTracker(
        inputs.labels, report_folder(output_folder(spark, out_dir), "scoreboard")
    )
    replay_tables(tracker.writer, inputs.replies)
    return tracker.read()


class ReplyHealthMonitor:
    """Aggregates hourly calls, failures, tokens and maximum latency per model, deduplicating redelivered replies."""

    _SCHEMA = (
        "model string, hour_start timestamp_ntz, replies bigint, failed bigint, unparsable bigint, tokens bigint, "
        "max_latency_ms int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._table = UpsertTable(
            spark, f"{folder}/health", self._SCHEMA, ["model", "hour_start"]
        )

    def writer(self, replies: DataFrame) -> DataStreamWriter:
        columns = (
            "reply_id",
            "model",
            "replied_at",
            "status",
            "latency_ms",
            tokens_used().alias("tokens"),
        )
        hourly_metrics = (
            deduplicate_stream(
                with_parsed_reply(replies).select(*columns), ["reply_id"]
            )
            .groupBy("model", window("replied_at", "1 hour"))
            .agg(
                count("*").alias("replies"),
                count_if(col("status") == "failed").alias("failed"),
                count_if(col("status") == "unparsable").alias("unparsable"),
                F.sum("tokens").alias("tokens"),
                F.max("latency_ms").alias("max_latency_ms"),
            )
        )
        return upsert_into(
            hourly_metrics.withColumn("hour_start", col("window.start")),
            self.folder,
            self._table,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")


def stream_reply_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all replies through a ``ReplyHealthMonitor`` and return the hourly metrics."""
    monitor = ReplyHealthMonitor(
        spark, report_folder(output_folder(spark, out_dir), "health")
    )
    replay_tables(monitor.writer, Inputs(spark, data_dir).replies)
    return monitor.read()
