"""Jobs that clean, chunk and embed filings, and keep the chunk index up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lit, when

from filingscope.functions.columns import array_sum, coalesce_zero
from filingscope.functions.vectors import format_counts, is_usable, norm
from filingscope.inputs import DEFAULT_CUTOFF, Inputs, before
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.hosted import get_hosted_models
from filingscope.operators.chunking import (
    explode_chunks,
    explode_sections,
    with_chunks,
    with_vectors,
)
from filingscope.operators.recorded_vectors import VECTOR_KEY, get_latest_vectors
from filingscope.operators.resolve import match_runs, requested_runs, resolved_runs
from filingscope.operators.rows import settings_table
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import salted_join_filings
from filingscope.settings import Chunking
from filingscope.sources.exports import read_chunks, write_chunks
from filingscope.sources.files import (
    ensure_parallelism,
    materialize,
    output_folder,
    report_folder,
    save,
)
from filingscope.sources.schemas import INDEXED_FILINGS_SCHEMA, RUN_KEY
from filingscope.stores.batches import GroupTable
from filingscope.stores.model_output import ChunkIndex


def clean_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per filing and target section, flagged ``kept`` if it is long enough to use."""
    return explode_sections(Inputs(spark, data_dir).corpus, ["filing_id"]).select(
        "filing_id",
        "section",
        "section_pos",
        "text",
        length("text").alias("chars"),
        "words",
        "kept",
    )


def chunk_filings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 500,
    overlap: int = 50,
) -> DataFrame:
    """Split every filing into chunks of ``size`` words and overwrite the chunks table.

    The ``overlap`` keeps a sentence intact in one chunk when it crosses the boundary of another.
    """
    chunked = with_chunks(Inputs(spark, data_dir).corpus, Chunking(size, overlap))
    path = f"{output_folder(spark, out_dir)}/chunks"
    write_chunks(explode_chunks(chunked), path)
    return read_chunks(spark, path)


def _open_chunk_index(
    spark: SparkSession, out_dir: str | None, embedder: Embedder
) -> ChunkIndex:
    return ChunkIndex(
        spark, f"{output_folder(spark, out_dir)}/chunk_index", embedder=embedder
    )


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = HashingEmbedder(),
) -> DataFrame:
    """Embed and index every chunk, and return each vector formatted as the offline embedder's token counts."""
    indexed = _open_chunk_index(spark, out_dir, embedder).add(
        Inputs(spark, data_dir).corpus
    )
    return explode_chunks(indexed, "chunk_id").select(
        "filing_id",
        "chunk_id",
        array_sum(col("vector").cast("array<int>")).cast("int").alias("tokens"),
        format_counts(col("vector")).alias("counts"),
        norm("vector").alias("norm"),
    )


def embed_corpus_and_queries(
    inputs: Inputs, out_dir: str | None, embedder: Embedder
) -> DataFrame:
    """Return one row per chunk and per variable query, each with its stored ``embedding``."""
    index = _open_chunk_index(inputs.spark, out_dir, embedder)
    vectors = index.query_vectors(inputs.variables)
    query_rows = [
        {"variable": name, "vector": vector}
        for name, vector in zip(inputs.variable_names, vectors)
    ]
    queries = settings_table(
        inputs.spark, query_rows, "variable string, vector array<float>"
    )
    return (
        explode_chunks(index.add(inputs.corpus), "chunk_id")
        .unionByName(queries, allowMissingColumns=True)
        .select(
            when(isnull("variable"), "chunk").otherwise("query").alias("kind"),
            "filing_id",
            "chunk_id",
            "variable",
            lit(embedder.name).alias("model"),
            col("vector").alias("embedding"),
        )
    )


def embed_chunks_hosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Embed all chunks and queries with a hosted model (the session's by default). Reruns reuse stored results."""
    return embed_corpus_and_queries(
        Inputs(spark, data_dir), out_dir, embedder or get_hosted_models(spark)[0]
    )


def attach_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join recorded vectors to their chunks by position, and flag missing, broken and surplus vectors.

    The output is partitioned by status: ``status=ok`` is the usable index. ``to_embed`` lists the chunks to re-embed.
    """
    inputs = Inputs(spark, data_dir)
    folder = report_folder(output_folder(spark, out_dir), "attached_vectors")
    status = (
        when(isnull("chunk_id"), "surplus")
        .when(isnull("vector_id"), "missing")
        .when(isnull("norm"), "broken")
        .otherwise("ok")
    )
    latest = get_latest_vectors(inputs.vectors).withColumn(
        "norm", when(is_usable("embedding"), norm("embedding"))
    )
    joined = explode_chunks(with_chunks(inputs.corpus)).join(latest, VECTOR_KEY, "full")
    joined = save(
        joined.withColumns({"versions": coalesce_zero("versions"), "status": status}),
        f"{folder}/index",
        "status",
    )
    save(
        joined.filter(col("status").isin("missing", "broken")).select(
            *VECTOR_KEY, "chunk_id"
        ),
        f"{folder}/to_embed",
    )
    return joined.select(
        *VECTOR_KEY, "chunk_id", "vector_id", "versions", "status", "norm"
    )


def run_index(spark: SparkSession, path: str) -> GroupTable:
    """Open the index of each run's chunks and vectors, with the load ``action`` that wrote them."""
    return GroupTable(
        spark,
        path,
        f"company string, year int, action string, {INDEXED_FILINGS_SCHEMA}",
        RUN_KEY,
    )


def load_run_index(
    index: GroupTable, runs: DataFrame, directory: DataFrame, filings: DataFrame
) -> None:
    """Re-resolve the runs, then chunk, embed and upsert only those that are new or whose selected filing changed."""
    indexed = index.read().select(*RUN_KEY, col("filing_id").alias("indexed_id"))
    changed = materialize(
        resolved_runs(match_runs(runs, directory, filings))
        .join(indexed, RUN_KEY, "left")
        .filter(~col("filing_id").eqNullSafe(col("indexed_id")))
        .select(
            *RUN_KEY,
            "filing_id",
            when(isnull("indexed_id"), "inserted")
            .otherwise("replaced")
            .alias("action"),
        )
    )
    embedded = with_vectors(
        with_chunks(semi_join(ensure_parallelism(filings, "filing_id"), changed))
    )
    index.write(salted_join_filings(changed, embedded))


def chunk_index_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Index the filings that landed by ``cutoff``, then incrementally merge the late-arriving ones."""
    inputs = Inputs(spark, data_dir)
    index = run_index(spark, f"{output_folder(spark, out_dir)}/run_index")
    runs = requested_runs(inputs.requests)
    if not index.last_batch():
        load_run_index(
            index,
            runs,
            inputs.directory,
            inputs.filings.filter(before("landed_at", cutoff)),
        )
    load_run_index(index, runs, inputs.directory, inputs.filings)
    action = when(col("batch") == 1, "kept").otherwise(col("action"))
    return explode_chunks(index.read(), "chunk_id", "words").select(
        *RUN_KEY,
        "chunk_id",
        "filing_id",
        "words",
        format_counts(col("vector")).alias("counts"),
        action.alias("action"),
    )
