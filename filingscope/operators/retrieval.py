"""Rank a filing's chunks by relevance to a variable, using array operations within the filing's row.

A *ranking* is a row for one filing and variable with the filing's ``chunks``, the variable's ``pattern``, the flags
``in_scope`` and ``keyword_hit``, and ``ranked``: the ``input_pos, chunk_id, words, score`` of the candidate chunks (the
*pool*), sorted by descending score. Ties are broken in favour of the later chunk.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    inline,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import built_once, let, literal, coalesce_zero, share
from filingscope.functions.matrices import (
    regroup_like,
    iter_list_batches,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from filingscope.functions.prompts import CHUNK_SEPARATOR
from filingscope.functions.vectors import cosine, norm, round_score
from filingscope.models.embedders import Embedder, HashingEmbedder, embed_in_batches
from filingscope.models.extractors import usable_pattern
from filingscope.operators.chunking import (
    embed_all,
    with_chunks,
    with_embeddings,
    with_vectors,
)
from filingscope.operators.rows import unnest, with_arrow_udf_column
from filingscope.operators.skew import salted_join_filings, salted_join
from filingscope.settings import (
    DEFAULT_QUERY,
    DEFAULT_TOP_K,
    Chunking,
    Variable,
    validate_top_k,
)
from filingscope.sources.files import materialize

FILING_VARIABLE_KEY = ["filing_id", "variable"]
VARIABLES_PER_PASS = 256
_ELEMENTS_PER_PRODUCT = 1 << 17
_FLOAT_BYTES = 4


def with_variable_settings(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``known, query, sections, keywords`` for each row's ``variable``, using defaults for unknown variables."""
    entries = catalog.select(
        "variable", struct("query", "sections", "keywords").alias("entry")
    )
    entry = col("entry")
    empty_array = array().cast("array<string>")
    settings = {
        "known": entry.isNotNull(),
        "query": coalesce(entry["query"], format_string(DEFAULT_QUERY, "variable")),
        "sections": coalesce(array_compact(entry["sections"]), empty_array),
        "keywords": coalesce(array_compact(entry["keywords"]), empty_array),
    }
    return (
        salted_join(df, entries, ["variable"], "left")
        .withColumns(settings)
        .drop("entry")
    )


def embed_queries(
    variables: Sequence[Variable], embedder: Embedder = HashingEmbedder()
) -> list[list[float]]:
    return embed_in_batches(
        embedder.open(), [variable.search_text for variable in variables]
    ).tolist()


@built_once
def lowered_texts() -> Column:
    """Return the lower-cased text of each chunk in ``chunks``."""
    return transform("chunks", lambda chunk: lower(chunk["text"])).alias("lowered")


def _filter_with_fallback(
    members: Column, predicate: Callable[[Column], Column]
) -> Column:
    def build_result(filtered: Column) -> Column:
        applied = size(filtered) > 0
        return struct(
            applied.alias("applied"),
            when(applied, filtered).otherwise(members).alias("members"),
        )

    return let(F.filter(members, predicate), build_result)


def _build_candidate_pool(
    sections: Column,
    keywords: Column,
    lowered: Column,
    finish: Callable[[Column, Column], Column],
) -> Column:
    """Filter the row's ``chunks`` by section, then by keyword, and return ``finish(scoped, matched)``.

    Each argument holds the ``members`` left by that filter and whether it was ``applied``: a filter that matches
    nothing is skipped. Keywords are not lower-cased, so one containing an upper-case letter never matches.
    """
    chunks = col("chunks")

    def filter_by_keyword(scoped: Column) -> Column:
        matched = _filter_with_fallback(
            scoped["members"],
            lambda pos: exists(keywords, lambda word: lowered[pos].contains(word)),
        )
        return let(matched, lambda matched: finish(scoped, matched))

    positions = transform(chunks, lambda _, pos: pos)
    return let(
        _filter_with_fallback(
            positions, lambda pos: array_contains(sections, chunks[pos]["section"])
        ),
        filter_by_keyword,
    )


def _members(sections: Column, keywords: Column, lowered: Column) -> Column:
    return _build_candidate_pool(
        sections, keywords, lowered, lambda _, matched: matched["members"]
    )


def pooled_positions(variables: Sequence[Variable]) -> Column:
    """Return the positions of the ``chunks`` in any variable's candidate pool. Only these need embeddings."""
    distinct_scopes = dict.fromkeys(
        (tuple(variable.sections), tuple(variable.keywords)) for variable in variables
    )
    scopes = literal(list(distinct_scopes), "array<array<array<string>>>")

    def union_pools(lowered: Column) -> Column:
        def add_pool(positions: Column, scope: Column) -> Column:
            return array_union(positions, _members(scope[0], scope[1], lowered))

        return aggregate(scopes, array().cast("array<int>"), add_pool)

    return let(lowered_texts(), union_pools)


def _search(
    sections: Column,
    keywords: Column,
    score_fn: Callable[[Column], Column],
    *extra_fields: Column,
) -> Column:
    """Build ``struct<*extra_fields, in_scope, keyword_hit, ranked>`` from the row's ``chunks`` and ``lowered``."""
    chunks = col("chunks")

    def build_hit(pos: Column) -> Column:
        fields = (
            pos.alias("input_pos"),
            chunks[pos]["chunk_id"].alias("chunk_id"),
            chunks[pos]["words"].alias("words"),
        )
        return let(
            score_fn(pos),
            lambda s: struct(round_score(s).alias("order"), *fields, s.alias("score")),
        )

    def rank(scoped: Column, matched: Column) -> Column:
        flags = scoped["applied"].alias("in_scope"), matched["applied"].alias(
            "keyword_hit"
        )
        return struct(
            *extra_fields,
            *flags,
            sort_array(transform(matched["members"], build_hit), asc=False).alias(
                "ranked"
            ),
        )

    return _build_candidate_pool(sections, keywords, col("lowered"), rank)


@built_once
def _search_for_settings() -> Column:
    def search(setting: Column, index: Column) -> Column:
        extra_fields = (
            setting[name].alias(name) for name in ("query_pos", "variable", "pattern")
        )
        return _search(
            setting["sections"],
            setting["keywords"],
            lambda pos: col("scores")[pos][index],
            *extra_fields,
        )

    return transform("settings", search)


def _scores(vectors: Column | str, query_vectors: Sequence[Sequence[float]]) -> Column:
    """Compute each vector's cosine similarity to each query in an Arrow UDF, as SQL has no matrix multiplication.

    With many queries, the scores need far more memory than the input batch, so they are computed and yielded in
    sub-batches.
    """
    if not query_vectors:
        return lit(None).cast("array<array<double>>")
    queries = normalize_rows(np.array(query_vectors, np.float64))
    chunks_per_product = max(_ELEMENTS_PER_PRODUCT // sum(queries.shape), 1)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for filings in iter_list_batches(batch, chunks_per_product):
                chunks = filings.flatten()
                scores = (
                    normalize_rows(to_matrix(chunks)) @ queries.T
                    if len(chunks)
                    else np.zeros((0, 0))
                )
                yield regroup_like(filings, to_vectors(scores))

    return arrow_udf(score, "array<array<double>>").asNondeterministic()(vectors)


def _with_scores(
    indexed: DataFrame, vectors: Column | str, query_vectors: Sequence[Sequence[float]]
) -> DataFrame:
    """Add ``scores`` for precomputed vectors, processing a few megabytes of vectors per batch."""
    scores = _scores(vectors, query_vectors)
    if not query_vectors:
        return indexed.withColumn("scores", scores)
    array_cols = [
        column for column, data_type in indexed.dtypes if data_type.startswith("array")
    ]
    row_bytes = size(vectors).cast("bigint") * len(query_vectors[0]) * _FLOAT_BYTES
    return with_arrow_udf_column(indexed, "scores", scores, array_cols, row_bytes)


def _build_search_setting(
    spark: SparkSession, query_pos: int, variable: Variable
) -> dict:
    # Drop keywords that contain another keyword: they add no matches, and each costs a scan of the text.
    words = dict.fromkeys(variable.keywords)
    keywords = [
        word
        for word in words
        if not any(other != word and other in word for other in words)
    ]
    pattern = usable_pattern(spark, variable.pattern)
    criteria = {"sections": variable.sections, "keywords": keywords, "pattern": pattern}
    return {"query_pos": query_pos, "variable": variable.name, **criteria}


def _rank(
    indexed: DataFrame,
    variables: Sequence[Variable],
    score_block: Callable[[slice], DataFrame],
) -> DataFrame:
    settings = [
        _build_search_setting(indexed.sparkSession, *entry)
        for entry in enumerate(variables)
    ]
    fields = "query_pos int, variable string, sections array<string>, keywords array<string>, pattern string"

    def rank_block(start: int) -> DataFrame:
        block = slice(start, start + VARIABLES_PER_PASS)
        search_cols = {
            "lowered": lowered_texts(),
            "settings": literal(settings[block], f"array<struct<{fields}>>"),
        }
        return (
            score_block(block)
            .withColumns(search_cols)
            .select(*indexed.columns, inline(_search_for_settings()))
        )

    return reduce(
        DataFrame.union,
        map(rank_block, range(0, max(len(settings), 1), VARIABLES_PER_PASS)),
    )


def rank_indexed_filings(
    indexed: DataFrame,
    variables: Sequence[Variable],
    query_vectors: Sequence = (),
    vectors: Column | str = "vectors",
) -> DataFrame:
    """Return a ranking per embedded filing and variable, where ``query_pos`` is the index into ``variables``.

    Without query vectors, ``vectors`` is not required and candidates have null scores. Long variable lists are
    processed in several passes over the filings to keep row size bounded.
    """
    return _rank(
        indexed,
        variables,
        lambda block: _with_scores(indexed, vectors, query_vectors[block]),
    )


def rank_scored_filings(
    scored: DataFrame, variables: Sequence[Variable], scores_col: str
) -> DataFrame:
    """Rank like ``rank_indexed_filings``, reading each candidate's scores for all variables from ``scores_col``."""

    def with_block_scores(block: slice) -> DataFrame:
        sliced = transform(
            scores_col,
            lambda scores: F.slice(scores, block.start + 1, block.stop - block.start),
        )
        return scored.withColumn("scores", sliced)

    return _rank(scored, variables, with_block_scores)


def rank_filings(
    filings: DataFrame,
    variables: Sequence[Variable],
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashingEmbedder(),
    keep: Sequence[str] = ("filing_id",),
) -> DataFrame:
    """Chunk, embed and rank raw filings. Vectors are scored on the fly, or materialized if several passes need them."""
    chunked = with_chunks(filings, chunking, keep)
    queries = embed_queries(variables, embedder)
    if len(variables) > VARIABLES_PER_PASS:
        return rank_indexed_filings(
            materialize(with_vectors(chunked, embedder)), variables, queries
        )
    scored = with_embeddings(
        chunked,
        "scores",
        "chunks",
        lambda texts: _scores(embed_all(texts, embedder), queries),
    )
    return _rank(scored, variables, lambda _: scored).drop("scores")


def with_query_pools(queries: DataFrame, chunked: DataFrame) -> DataFrame:
    """Add ``pool``, the candidate chunk positions, to materialized queries with ``filing_id, sections, keywords``."""
    pool = _members(col("sections"), col("keywords"), col("lowered"))
    return salted_join_filings(queries, chunked.select("*", lowered_texts())).select(
        *queries.columns, pool.alias("pool")
    )


def rejection_reason(pool_size: Column) -> Column:
    """Return why a query with ``variable`` and ``top_k`` cannot be answered, or null if it can.

    A null ``pool_size`` means the filing was not found.
    """
    return (
        when(isnull("variable"), "no_variable")
        .when(col("top_k") < 1, "bad_top_k")
        .when(pool_size.isNull(), "unknown_filing")
        .when(pool_size == 0, "no_chunks")
    )


def rank_per_query(queries: DataFrame, indexed: DataFrame, *keep: str) -> DataFrame:
    """Add ``ranked`` to materialized queries, each with its own ``filing_id, sections, keywords, query_vector``.

    ``keep`` lists filing columns to include in the output.
    """

    def rank(terms: Column, query_norm: Column) -> Column:
        def score(pos: Column) -> Column:
            vector = col("vectors")[pos]
            dot = aggregate(
                terms,
                lit(0.0),
                lambda acc, term: acc + term["weight"] * vector[term["index"]],
            )
            return share(dot, col("norms")[pos] * query_norm)

        return _search(col("sections"), col("keywords"), score)["ranked"]

    # Short queries have sparse vectors, so multiply only the non-zero elements.
    elements = transform(
        "query_vector",
        lambda x, i: struct(i.alias("index"), x.cast("double").alias("weight")),
    )
    terms = F.filter(elements, lambda term: term["weight"] != 0)
    ranked = let(
        terms,
        lambda terms: let(
            norm("query_vector"), lambda query_norm: rank(terms, query_norm)
        ),
    )
    prepared = indexed.select(
        "*", lowered_texts(), transform("vectors", norm).alias("norms")
    )
    return salted_join_filings(queries, prepared).select(
        *queries.columns, *keep, ranked.alias("ranked")
    )


@built_once
def top_hits(top_k: Column | int = DEFAULT_TOP_K) -> Column:
    """Return the first ``top_k`` hits in ``ranked``, or all of them if there are fewer."""
    return F.slice(
        "ranked", 1, validate_top_k(top_k) if isinstance(top_k, int) else top_k
    )


def mmr_hits(top_k: int = DEFAULT_TOP_K, relevance: float = 0.7) -> Column:
    """Greedily select hits from ``ranked`` by maximal marginal relevance (Carbonell and Goldstein, 1998)."""

    def get_vector(hit: Column) -> Column:
        return col("vectors")[hit["input_pos"]]

    def select_next(selected: Column, _: Column) -> Column:
        def score_candidate(hit: Column) -> Column:
            max_similarity = coalesce_zero(
                array_max(
                    transform(
                        selected,
                        lambda other: cosine(get_vector(hit), get_vector(other)),
                    )
                )
            )
            gain = round_score(
                relevance * hit["score"] - (1 - relevance) * max_similarity
            )
            return struct(
                gain.alias("gain"),
                hit["input_pos"].alias("input_pos"),
                hit.alias("hit"),
            )

        remaining = F.filter(
            "ranked",
            lambda hit: ~array_contains(selected["input_pos"], hit["input_pos"]),
        )
        return concat(
            selected, array(array_max(transform(remaining, score_candidate))["hit"])
        )

    empty_hits = array().cast(
        "array<struct<order double, input_pos int, chunk_id string, words int, score double>>"
    )
    return aggregate(top_hits(top_k), empty_hits, select_next)


def explode_hits(
    rankings: DataFrame,
    hits: Column | str,
    keep: Sequence[str | Column] = tuple(FILING_VARIABLE_KEY),
) -> DataFrame:
    """Return one row per hit with the ``keep`` columns, a 1-based ``rank`` and ``input_pos, chunk_id, words, score``."""
    exploded = unnest(rankings, hits, keep, "hit")
    return exploded.select("*", (col("pos") + 1).alias("rank"), "hit.*").drop(
        "pos", "hit", "order"
    )


def build_context(hits: Column) -> Column:
    """Concatenate the hits' full texts in rank order as the prompt context. Return null if there are no hits."""
    texts = transform(hits, lambda hit: col("chunks")[hit["input_pos"]]["text"])
    return when(size(hits) > 0, concat_ws(CHUNK_SEPARATOR, texts))
