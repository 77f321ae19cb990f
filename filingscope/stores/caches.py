"""Model output caches keyed by input hash, so identical inputs incur only one model call."""

import hashlib
import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lit,
    map_from_entries,
    md5,
    pmod,
    struct,
    transform,
    xxhash64,
)

from filingscope.functions.matrices import to_vectors, normalize_rows
from filingscope.functions.prompts import CHUNK_SEPARATOR
from filingscope.functions.replies import PARSED_REPLY_SCHEMA
from filingscope.models.embedders import TEXTS_PER_CALL, Embedder, embed_in_batches
from filingscope.models.extractors import Extractor
from filingscope.models.pacing import calling_tasks, get_pacing
from filingscope.operators.chunking import embed_text
from filingscope.operators.extraction import Step, call_key, execute_calls
from filingscope.operators.recorded_vectors import cosines
from filingscope.operators.retrieval import (
    FILING_VARIABLE_KEY,
    pooled_positions,
    rank_per_query,
    rank_indexed_filings,
    rank_scored_filings,
)
from filingscope.operators.rows import (
    first_per_key,
    is_unique_key,
    last_per_key,
    unnest,
)
from filingscope.operators.sieve import bitmap_filter_if_large
from filingscope.operators.skew import salted_join
from filingscope.settings import Variable, fingerprint
from filingscope.sources.files import materialize, save, scratch_folder, scratch_scope
from filingscope.stores.batches import BatchTable, LogTable

TEXT_HASH = "text_md5"
_MIN_CALLS_PER_TASK = 10
_SKEW_FACTOR = 2


def call_and_commit(
    table: BatchTable,
    model: Embedder | Extractor,
    filings: DataFrame,
    inputs: DataFrame,
    call_model: Step,
    rows_per_call: int = 1,
) -> None:
    """Commit ``call_model(inputs)`` to ``table``.

    Without pacing this is a single commit. With pacing, inputs are hash-partitioned by filing, and each partition is
    processed with limited concurrency and committed separately.
    """
    spark, pacing = table.spark, get_pacing(model)
    if pacing is None:
        table.write(call_model(inputs))
        return
    # A task waiting for a core would leave its share of the rate limit unused.
    task_slots = (
        spark.sparkContext.defaultParallelism
        if pacing.calls_per_second
        else pacing.max_tasks
    )
    num_partitions = pacing.commits(filings.count())
    with scratch_scope(spark):
        partitioned = inputs.withColumn(
            "part", pmod(xxhash64("filing_id"), lit(num_partitions))
        )
        staged = save(partitioned, f"{scratch_folder(spark)}/work", "part")
        rows_per_file = staged.groupBy("part", col("_metadata.file_name")).count()
        for partition_id, row_count, max_file_rows in sorted(
            rows_per_file.groupBy("part").agg(F.sum("count"), F.max("count")).collect()
        ):
            num_tasks = min(
                pacing.max_tasks,
                task_slots,
                math.ceil(row_count / rows_per_call / _MIN_CALLS_PER_TASK),
            )
            partition_rows = staged.filter(col("part") == partition_id)
            # Skip the shuffle if there are enough similarly sized files. An evenly split rate limit needs balanced tasks.
            concurrency = min(num_tasks, spark.sparkContext.defaultParallelism)
            can_coalesce = (
                not pacing.calls_per_second
                and max_file_rows * concurrency <= _SKEW_FACTOR * row_count
            )
            with calling_tasks(spark, num_tasks):
                table.write(
                    call_model(
                        partition_rows.coalesce(num_tasks)
                        if can_coalesce
                        else partition_rows.repartition(num_tasks)
                    )
                )


def _with_passage(chunked: DataFrame, name: str, wanted: DataFrame) -> DataFrame:
    """Add column ``name`` with the concatenated chunks at each row's ``positions``, without shuffling the filings."""

    def add_passage(row: Column) -> Column:
        texts = transform(row["positions"], lambda pos: col("texts")[pos])
        return row.withField(name, concat_ws(CHUNK_SEPARATOR, texts))

    # Materialize, or Spark might shuffle the filings to match this aggregation's partitioning.
    rows_by_filing = materialize(
        wanted.groupBy("filing_id").agg(
            collect_list(struct(*wanted.columns)).alias("wanted")
        )
    )
    joined = chunked.select("filing_id", col("chunks.text").alias("texts")).join(
        rows_by_filing, "filing_id"
    )
    return unnest(joined, transform("wanted", add_passage), [], "row").select("row.*")


class _Cache:
    """Base class for model output caches. ``bought`` counts the inputs this instance has sent to its model."""

    def __init__(self, table: BatchTable, key: str, model: Embedder | Extractor):
        self.spark, self.bought = table.spark, 0
        self._table = table
        self._key = key
        self._model = model

    def read(self) -> DataFrame:
        return self._table.read()

    def _buy(
        self,
        inputs: DataFrame,
        cached: DataFrame,
        call_model: Step,
        rows_per_call: int = 1,
        fetch: Step | None = None,
    ) -> None:
        """Call the model once for each key in the materialized ``inputs`` that is missing from ``cached``.

        Only the texts of cache misses are shuffled. No text is shuffled if the inputs omit it and ``fetch`` adds it.
        """
        key = self._key
        with scratch_scope(self.spark):
            if self._table.last_batch():
                cached = bitmap_filter_if_large(cached.select(key), inputs, key)
                if fetch is None:
                    inputs = bitmap_filter_if_large(
                        inputs,
                        inputs.select(key).distinct().join(cached, key, "left_anti"),
                        key,
                    )
            misses = materialize(
                first_per_key(inputs, [key], "filing_id").join(cached, key, "left_anti")
            )
            if miss_count := misses.count():
                model_inputs = fetch(misses) if fetch else misses
                call_and_commit(
                    self._table,
                    self._model,
                    misses.select("filing_id").distinct(),
                    model_inputs,
                    call_model,
                    rows_per_call,
                )
                self.bought += miss_count


class VectorCache(_Cache):
    """Embedding cache that stores each chunk or query ``text`` with its ``vector`` and ``model`` name.

    Entries are keyed by ``text_md5``, the same hash that replies use to reference their context chunks.
    """

    _SCHEMA = f"{TEXT_HASH} string, model string, vector array<float>, text string"

    def __init__(self, spark: SparkSession, path: str, embedder: Embedder):
        table = LogTable(
            spark,
            f"{path}/vectors-{fingerprint(embedder.name)}",
            self._SCHEMA,
            compression="zstd",
        )
        super().__init__(table, TEXT_HASH, embedder)
        self._queries: dict[str, list[float]] = {}

    def _labelled(self, embedded: DataFrame) -> DataFrame:
        return embedded.withColumns(
            {TEXT_HASH: md5("text"), "model": lit(self._model.name)}
        )

    def query_vectors(self, variables: Sequence[Variable]) -> list[list[float]]:
        """Return each variable's query vector, embedding only uncached queries."""
        texts = [variable.search_text for variable in variables]
        if (
            not_in_memory := set(texts) - self._queries.keys()
        ) and self._table.last_batch():
            hashes = ", ".join(
                f"'{hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()}'"
                for text in not_in_memory
            )
            self._queries.update(
                self.read()
                .filter(f"{TEXT_HASH} in ({hashes})")
                .select("text", "vector")
                .collect()
            )
        if misses := sorted(not_in_memory - self._queries.keys()):
            vectors = embed_in_batches(self._model.open(), misses)
            rows = self.spark.createDataFrame(
                pa.table({"text": misses, "vector": to_vectors(vectors)})
            )
            self._table.write(self._labelled(rows).coalesce(1))
            self._queries.update(zip(misses, vectors.tolist()))
            self.bought += len(misses)
        return [self._queries[text] for text in texts]

    def with_vector(
        self,
        texts: DataFrame,
        transform_vector: Callable[[str], Column] = col,
        fetch: Step | None = None,
    ) -> DataFrame:
        """Replace ``text`` with ``vector`` in materialized ``filing_id, text_md5, text`` rows, embedding cache misses.

        ``transform_vector`` is applied before the join, so only its result is shuffled. Rows may contain
        ``positions`` instead of ``text`` if ``fetch`` is given to look up the text.
        """

        def embed(rows: DataFrame) -> DataFrame:
            return self._labelled(
                rows.withColumn("vector", embed_text("text", self._model))
            )

        inputs = texts.select("filing_id", TEXT_HASH, "positions" if fetch else "text")
        self._buy(inputs, self.read(), embed, TEXTS_PER_CALL, fetch)
        vectors = bitmap_filter_if_large(self.read(), texts, TEXT_HASH).select(
            TEXT_HASH, transform_vector("vector").alias("vector")
        )
        return salted_join(texts.drop("text"), vectors, [TEXT_HASH])

    def with_vectors(
        self,
        chunked: DataFrame,
        positions: Column | None = None,
        transform_vector: Callable[[str], Column] = col,
    ) -> DataFrame:
        """Add ``vectors`` for the ``chunks`` of materialized filings. If ``positions`` is set, other chunks get null.

        Filings bucketed by ID are not shuffled. With duplicate IDs a position is ambiguous, so the texts are shuffled.
        """
        chunks = col("chunks")
        fetch = (
            partial(_with_passage, chunked, "text")
            if is_unique_key(chunked, "filing_id")
            else None
        )

        def get_chunk_key(chunk: Column, pos: Column) -> Column:
            return pos if fetch else md5(chunk["text"])

        def build_input(pos: Column) -> Column:
            text = chunks[pos]["text"]
            source = array(pos).alias("positions") if fetch else text.alias("text")
            return struct(
                get_chunk_key(chunks[pos], pos).alias("slot"),
                md5(text).alias(TEXT_HASH),
                source,
            )

        positions = (
            transform(chunks, lambda _, pos: pos) if positions is None else positions
        )
        inputs = unnest(
            chunked, transform(positions, build_input), ["filing_id"], "member"
        )
        with scratch_scope(self.spark) as run_in_parent:
            embedded = self.with_vector(
                materialize(inputs.select("filing_id", "member.*")),
                transform_vector,
                fetch,
            )
            embedded = embedded.repartition("filing_id")
            deduplicated = (
                embedded if fetch else embedded.dropDuplicates(["filing_id", "slot"])
            )
            vector_map = map_from_entries(collect_list(struct("slot", "vector"))).alias(
                "by_slot"
            )
            filing_vectors = run_in_parent(
                materialize, deduplicated.groupBy("filing_id").agg(vector_map)
            )
        vectors = transform(
            chunks, lambda chunk, pos: col("by_slot")[get_chunk_key(chunk, pos)]
        )
        return (
            chunked.join(filing_vectors, "filing_id", "left")
            .withColumn("vectors", vectors)
            .drop("by_slot")
        )

    def rank(self, chunked: DataFrame, variables: Sequence[Variable]) -> DataFrame:
        """Rank the chunks of materialized filings, embedding only those in the candidate pools."""
        if not variables:
            return rank_indexed_filings(chunked, variables)
        query_matrix = normalize_rows(
            np.array(self.query_vectors(variables), np.float64)
        )
        scored = self.with_vectors(
            chunked,
            pooled_positions(variables),
            lambda vector_col: cosines(vector_col, query_matrix),
        )
        return rank_scored_filings(scored, variables, "vectors").drop("vectors")

    def rank_with_vectors(
        self, chunked: DataFrame, variables: Sequence[Variable]
    ) -> DataFrame:
        """Like ``rank``, but also return each filing's ``vectors``, with null for chunks outside the candidate pools."""
        if not variables:
            return rank_indexed_filings(
                chunked.withColumn("vectors", lit(None).cast("array<array<float>>")),
                variables,
            )
        query_matrix = normalize_rows(
            np.array(self.query_vectors(variables), np.float64)
        )

        def with_cosines(vector_col: str) -> Column:
            return struct(
                col(vector_col).alias("vector"),
                cosines(vector_col, query_matrix).alias("cosines"),
            )

        embedded = self.with_vectors(chunked, pooled_positions(variables), with_cosines)
        scored = embedded.withColumn("cosines", col("vectors.cosines")).withColumn(
            "vectors", col("vectors.vector")
        )
        return rank_scored_filings(scored, variables, "cosines").drop("cosines")

    def rank_searches(
        self, searches: DataFrame, chunked: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Apply ``rank_per_query`` to materialized ``with_query_pools`` output, embedding only its queries and pools."""
        hashed = searches.drop("pool").withColumns(
            {TEXT_HASH: md5("query"), "text": col("query")}
        )
        embedded = self.with_vector(hashed).withColumnRenamed("vector", "query_vector")
        candidates = searches.select("filing_id", explode("pool").alias("input_pos"))
        pooled = chunked.join(
            candidates.groupBy("filing_id").agg(
                collect_set("input_pos").alias("pooled")
            ),
            "filing_id",
        )
        indexed = self.with_vectors(pooled, col("pooled"))
        return rank_per_query(materialize(embedded), indexed, *passthrough_cols)


class ReplyCache(_Cache):
    """Cache of raw and parsed replies keyed by ``call_key``, with the ``model`` name and originating run (``asked_in``).

    Failed or unparsable replies are kept for inspection, and the call is retried the next time it is needed.
    """

    _SCHEMA = f"call string, model string, asked_in int, body string, error_code string, {PARSED_REPLY_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str, extractor: Extractor):
        super().__init__(LogTable(spark, path, self._SCHEMA), "call", extractor)

    def answer(
        self,
        calls: DataFrame,
        run_id: int | None = None,
        chunked: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the context of each ``plan_calls`` row with its reply. Calls without hits get status ``not_asked``.

        Pass the materialized ``chunked`` filings used to plan the calls to build contexts only for cache misses.
        """
        calls = calls.withColumn("call", call_key(self._model))
        source = col("context")
        fetch = None
        if chunked is not None and is_unique_key(chunked, "filing_id"):
            calls = calls.drop("context")
            source = col("shown.input_pos").alias("positions")
            fetch = partial(_with_passage, chunked, "context")
        calls = materialize(calls)
        metadata_cols = {
            "model": lit(self._model.model_name),
            "asked_in": lit(run_id).cast("int"),
        }
        calls_with_hits = calls.filter(col("hits") > 0).select(
            "call", *FILING_VARIABLE_KEY, "pattern", source, "hits"
        )
        valid_replies = self.read().filter(col("status") == "ok")
        self._buy(
            calls_with_hits,
            valid_replies,
            lambda rows: execute_calls(rows, self._model).withColumns(metadata_cols),
            fetch=fetch,
        )
        latest_replies = last_per_key(
            bitmap_filter_if_large(self.read(), calls, "call"), ["call"], "batch"
        ).drop("batch")
        replies = salted_join(
            calls.drop("context", "pattern"), latest_replies, ["call"], "left"
        )
        return replies.fillna({"status": "not_asked"}).withColumn(
            "values", coalesce("values", array())
        )
