"""Cached extraction that sends each distinct input to a model only once, even if settings change between runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filingscope.models.embedders import Embedder
from filingscope.models.extractors import Extractor
from filingscope.operators.chunking import with_chunks
from filingscope.operators.extraction import plan_calls
from filingscope.operators.retrieval import top_hits
from filingscope.settings import (
    DEFAULT_TOP_K,
    Chunking,
    Variable,
    validate_top_k,
    fingerprint,
)
from filingscope.stores.buckets import materialize_by_filing
from filingscope.stores.caches import ReplyCache, VectorCache


class CachedExtraction:
    """Extracts values from filings, caching embeddings and model replies under ``folder``.

    Only queries and chunks in a candidate pool are embedded. Chunks are deduplicated across filings and chunking
    settings, and extraction calls are deduplicated by variable and context. After a settings change, only new inputs
    are sent. A different model starts with an empty cache and leaves the previous model's entries intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        embedder: Embedder,
        extractor: Extractor,
        chunking: Chunking = Chunking(),
        top_k: int = DEFAULT_TOP_K,
    ):
        self.chunking = chunking
        self.top_k = validate_top_k(top_k)
        self.vectors = VectorCache(spark, f"{folder}/chunk_index", embedder)
        self.replies = ReplyCache(spark, f"{folder}/reply_cache", extractor)
        self._models = {
            "embedding_model": embedder.name,
            "extraction_model": extractor.model_name,
        }
        self._setup = (chunking, top_k, embedder.name, extractor.name)

    def recipe(self, variable: Variable) -> str:
        """Return a fingerprint of everything that affects a variable's extracted values, except the filing text."""
        return fingerprint(variable, *self._setup)

    def spent(self) -> dict:
        """Return the model names and this instance's usage counts."""
        return self._models | {
            "texts_sent": self.vectors.bought,
            "chat_calls": self.replies.bought,
        }

    def extract(
        self,
        filings: DataFrame,
        variables: Sequence[Variable],
        run_id: int | None = None,
    ) -> DataFrame:
        """Return one reply per variable for each of the distinct filings. New replies are tagged with ``run_id``."""
        chunked = materialize_by_filing(with_chunks(filings, self.chunking))
        rankings = self.vectors.rank(chunked, variables)
        return self.replies.answer(
            plan_calls(rankings, top_hits(self.top_k)), run_id, chunked
        )

    def answer(self, searches: DataFrame, chunked: DataFrame) -> DataFrame:
        """Return one reply per search. Expects materialized ``with_query_pools`` rows with a retrieval ``depth``."""
        rankings = self.vectors.rank_searches(searches, chunked, "chunks")
        without_pattern = rankings.withColumn("pattern", lit(None).cast("string"))
        return self.replies.answer(
            plan_calls(without_pattern, top_hits(col("depth")), "depth")
        )
