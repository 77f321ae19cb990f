"""Persistent stores for model output, so that no run pays for the same call twice.

Output is keyed by the filing's ``edition``, a hash of its id and text, so it is never reused for different text with
the same id. A call is repeated only if its result was never committed or its reply was unusable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    struct,
    xxhash64,
)

from filingscope.functions.columns import literal
from filingscope.functions.replies import PARSED_REPLY_SCHEMA
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import Extractor
from filingscope.models.pacing import is_free
from filingscope.operators.chunking import with_chunks, with_vectors
from filingscope.operators.extraction import (
    SHOWN_CHUNKS_SCHEMA,
    Step,
    call_key,
    execute_calls,
)
from filingscope.operators.resolve import EDITION, filter_by_edition, with_edition
from filingscope.operators.retrieval import (
    FILING_VARIABLE_KEY,
    embed_queries,
    rank_indexed_filings,
)
from filingscope.operators.rows import cross_join_settings
from filingscope.operators.sieve import semi_join
from filingscope.settings import Chunking, Variable, fingerprint
from filingscope.sources.files import materialize, scratch_scope
from filingscope.sources.schemas import INDEXED_FILINGS_SCHEMA
from filingscope.stores.batches import UpsertTable
from filingscope.stores.buckets import filing_table, materialize_by_filing
from filingscope.stores.caches import VectorCache, call_and_commit

FILING_KEY = ["filing_id", EDITION]
TERMINAL_STATUSES = ("ok", "not_asked")


class ChunkIndex:
    """Stores filing chunks and vectors, one row per edition, in a separate table per chunking config and embedder.

    Paid embedders are called through a ``VectorCache`` shared by all chunking configs. If the filings come from a
    bucketed cache, pass its bucket count as ``buckets`` to preserve that layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        chunking: Chunking = Chunking(),
        embedder: Embedder = HashingEmbedder(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.chunking = chunking
        self.embedder = embedder
        self.cache = VectorCache(spark, path, embedder)
        schema = f"{INDEXED_FILINGS_SCHEMA}, {EDITION} bigint"
        self._table = filing_table(
            spark, f"{path}/{self._recipe()}/editions", schema, buckets, arranged=True
        )

    def _recipe(self) -> str:
        return fingerprint(self.chunking, self.embedder.name)

    def _completed(self, chunked: DataFrame) -> DataFrame:
        if is_free(self.embedder):
            return with_vectors(chunked, self.embedder)
        return self.cache.with_vectors(materialize_by_filing(chunked))

    def _embed(self, filings: DataFrame) -> None:
        with scratch_scope(self.spark):
            self._table.write(
                self._completed(with_chunks(filings, self.chunking, FILING_KEY))
            )

    def add(self, filings: DataFrame) -> DataFrame:
        """Chunk, embed and store any new filings. Returns index rows for all ``filings``, which must be distinct."""
        filings = with_edition(filings)
        if not self._table.last_batch():
            self._embed(filings)
            return self.read()
        editions = materialize(filings.select(EDITION))
        new_editions = materialize(
            editions.join(self._table.read(), EDITION, "left_anti")
        )
        if not new_editions.isEmpty():
            self._embed(filter_by_edition(filings, new_editions))
        return filter_by_edition(self.read(), editions)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def query_vectors(self, variables: Sequence[Variable]) -> list[list[float]]:
        if is_free(self.embedder):
            return embed_queries(variables, self.embedder)
        return self.cache.query_vectors(variables)

    def rank(self, indexed: DataFrame, variables: Sequence[Variable]) -> DataFrame:
        """Rank the chunks in ``indexed``, a subset of this index's rows, for each variable."""
        return rank_indexed_filings(indexed, variables, self.query_vectors(variables))


class LazyChunkIndex(ChunkIndex):
    """Stores chunks without vectors. A chunk is embedded when it first enters a candidate pool; most never do."""

    def _recipe(self) -> str:
        return fingerprint(self.chunking)

    def _completed(self, chunked: DataFrame) -> DataFrame:
        return chunked

    def rank(self, indexed: DataFrame, variables: Sequence[Variable]) -> DataFrame:
        return self.cache.rank(indexed, variables)


def create_retrieval_index(
    spark: SparkSession,
    path: str,
    chunking: Chunking,
    embedder: Embedder,
    buckets: int | None = None,
) -> ChunkIndex:
    """Create the index type with the lowest retrieval cost for this embedder. Both types return the same hits."""
    return (ChunkIndex if is_free(embedder) else LazyChunkIndex)(
        spark, path, chunking, embedder, buckets
    )


def _get_pending_calls(planned: DataFrame, pending: DataFrame) -> DataFrame:
    """Return pending planned calls with their ``state`` and ``earlier`` replies. Bucketed contexts are not shuffled."""
    case_key = struct(EDITION, "variable")
    pending_case_key = col("_case")
    pending_cases = pending.select(
        col("filing_id").alias("_filing"), case_key.alias("_case"), "state", "earlier"
    )
    # Use between() because Spark would make an equality predicate part of the join key.
    is_pending = (col("filing_id") == col("_filing")) & case_key.between(
        pending_case_key, pending_case_key
    )
    return planned.join(pending_cases, is_pending).drop("_filing", "_case")


class ReplyStore:
    """Stores an extractor's raw and parsed replies, each with the model name and the chunks given as context.

    Replies are keyed by ``recipe`` and ``state``. ``recipe`` is a fingerprint of the variable, the extractor and the
    ``retrieval_settings`` used to build the context. ``state`` is the filing's edition combined with a digest of any
    other data the context depends on. When either changes, the context is retrieved again, and the model is called
    only if it has not already answered the same ``call``. Failed and unparsable replies are retained for inspection,
    and their calls remain pending.
    """

    _SCHEMA = (
        f"filing_id bigint, {EDITION} bigint, state bigint, recipe string, variable string, call string, model string, "
        f"pool_size int, unusable int, hits int, shown {SHOWN_CHUNKS_SCHEMA}, body string, error_code string, {PARSED_REPLY_SCHEMA}"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        variables: Sequence[Variable],
        extractor: Extractor,
        retrieval_settings: tuple,
    ):
        self._extractor = extractor
        self._recipes = {
            variable.name: fingerprint(variable, extractor.name, retrieval_settings)
            for variable in variables
        }
        self._table = UpsertTable(spark, path, self._SCHEMA, ["state", "recipe"])

    def _owed(self, filings: DataFrame, key_filter: DataFrame | None) -> DataFrame:
        """Return editions and variables with no completed reply, with valid ``earlier`` replies from other recipes."""
        recipes = [
            {"variable": variable, "recipe": recipe}
            for variable, recipe in self._recipes.items()
        ]
        requested = cross_join_settings(
            filings, recipes, "variable string, recipe string"
        )
        requested = (
            requested
            if key_filter is None
            else requested.join(key_filter, FILING_VARIABLE_KEY, "left_semi")
        )
        completed = self._table.history().filter(col("status").isin(*TERMINAL_STATUSES))
        case_key = [EDITION, "variable"]
        earlier_replies = completed.groupBy(*case_key).agg(
            collect_set(struct("call", "body")).alias("earlier")
        )
        pending = requested.join(completed, ["state", "recipe"], "left_anti")
        return pending.select("filing_id", *case_key, "state").join(
            earlier_replies, case_key, "left"
        )

    def _ask(self, calls: DataFrame) -> DataFrame:
        metadata_columns = {
            "recipe": literal(self._recipes, "map<string, string>")[col("variable")],
            "call": call_key(self._extractor),
            "model": lit(self._extractor.model_name),
        }
        cached_body = get(
            F.filter("earlier", lambda reply: reply["call"] == col("call")), 0
        )["body"]
        return execute_calls(
            calls.withColumns(metadata_columns),
            self._extractor,
            cached_body if "earlier" in calls.columns else None,
        )

    def _ask_all(self, filings: DataFrame, plan: Step) -> None:
        calls = plan(filings).withColumn("state", col(EDITION))
        call_and_commit(self._table, self._extractor, filings, calls, self._ask)

    def _ask_owed(self, filings: DataFrame, plan: Step, pending: DataFrame) -> None:
        is_new = isnull("earlier") & (col("state") == col(EDITION))
        aggregates = count_if(is_new), count_distinct(EDITION), collect_set("variable")
        num_new_calls, num_editions, variables = pending.agg(*aggregates).first()
        if not variables:
            return

        def plan_pending_calls(pending_filings: DataFrame) -> DataFrame:
            return plan(pending_filings).filter(col("variable").isin(variables))

        pending_filings = filter_by_edition(filings, pending)
        # For new filings or variables, every call is pending and no reply is reusable, so skip joining the contexts.
        if num_new_calls == num_editions * len(variables):
            self._ask_all(pending_filings, plan_pending_calls)
        else:
            pending_calls = _get_pending_calls(
                plan_pending_calls(pending_filings), pending
            )
            call_and_commit(
                self._table, self._extractor, pending_filings, pending_calls, self._ask
            )

    def answer(
        self,
        filings: DataFrame,
        plan: Step,
        key_filter: DataFrame | None = None,
        digests: DataFrame | None = None,
    ) -> DataFrame:
        """Execute and store pending calls, optionally limited to the ``filing_id, variable`` pairs in ``key_filter``.

        ``plan`` maps filings to ``plan_calls`` output and must preserve their edition. If it reads other data about
        them, ``digests`` must provide a ``digest`` of that data per ``filing_id``. Returns the current replies.
        """
        filings = with_edition(filings)
        if not self._table.last_batch() and key_filter is None and digests is None:
            self._ask_all(filings, plan)
            return self.read().drop("state")
        if digests is None:
            states = filings.select(*FILING_KEY, col(EDITION).alias("state"))
        else:
            filing_digests = filings.select(*FILING_KEY).join(
                digests, "filing_id", "left"
            )
            states = filing_digests.select(
                *FILING_KEY, xxhash64(EDITION, "digest").alias("state")
            )
        states = materialize(states)
        with scratch_scope(self._table.spark):
            self._ask_owed(filings, plan, materialize(self._owed(states, key_filter)))
        return semi_join(self.read(), states, "state").drop("state")

    def read(self) -> DataFrame:
        """Return the latest reply per state and current recipe. ``status`` is ``not_asked`` if there was no context."""
        return (
            self._table.read()
            .filter(col("recipe").isin(list(self._recipes.values())))
            .drop("recipe", "batch")
        )
