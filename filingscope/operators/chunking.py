"""Split filings into overlapping word chunks and embed them.

Each filing is one row, with its chunks in the ``chunks`` array and their embeddings in the parallel ``vectors`` array.
Per-filing processing, through to value extraction, therefore needs no shuffle. ``input_pos`` is a chunk's index in
these arrays.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from filingscope.functions.columns import array_sum, built_once, let
from filingscope.functions.matrices import regroup_like, to_vectors
from filingscope.functions.text import clean_text, word_count
from filingscope.models.embedders import Embedder, HashingEmbedder, embed_in_batches
from filingscope.operators.rows import unnest, with_arrow_udf_column
from filingscope.settings import Chunking


def _section_columns(filings: DataFrame, chunking: Chunking) -> tuple[str | None, ...]:
    columns = {column.lower(): column for column in filings.columns}
    return tuple(columns.get(section.lower()) for section in chunking.sections)


def _raw_texts(columns: tuple[str | None, ...]) -> Column:
    return array(*[col(column) if column else lit("") for column in columns])


def _is_long_enough(cleaned: Column, chunking: Chunking) -> Column:
    # A character is at most four bytes, so checking the byte length first avoids counting characters in long texts.
    return (octet_length(cleaned) >= 4 * chunking.min_chars) | (
        length(cleaned) >= chunking.min_chars
    )


@built_once
def _build_sections(columns: tuple[str | None, ...], chunking: Chunking) -> Column:
    names = array(*map(lit, chunking.sections))

    def build_section(text: Column, pos: Column) -> Column:
        valid = _is_long_enough(text, chunking)
        return struct(
            names[pos].alias("section"),
            pos.alias("section_pos"),
            text.alias("text"),
            valid.alias("kept"),
        )

    return transform(transform(_raw_texts(columns), clean_text), build_section)


def _kept(sections: Column) -> Column:
    return F.filter(sections, lambda section: section["kept"])


def valid_sections(filings: DataFrame, chunking: Chunking = Chunking()) -> Column:
    """Return the cleaned sections that meet the minimum length as ``array<struct<section, section_pos, text>>``."""
    return _kept(_build_sections(_section_columns(filings, chunking), chunking))


def has_chunks(filings: DataFrame, chunking: Chunking = Chunking()) -> Column:
    """Check whether any section meets the minimum length. Sections after the first match are not cleaned."""
    texts = _raw_texts(_section_columns(filings, chunking))
    return exists(
        texts,
        lambda raw: let(
            clean_text(raw), lambda cleaned: _is_long_enough(cleaned, chunking)
        ),
    )


def explode_sections(
    filings: DataFrame, keep: Sequence[str], chunking: Chunking = Chunking()
) -> DataFrame:
    """Return one row per section: ``keep`` columns, ``section, section_pos``, cleaned ``text`` and ``kept, words``."""
    exploded = unnest(
        filings,
        _build_sections(_section_columns(filings, chunking), chunking),
        keep,
        "part",
    )
    return exploded.select(*keep, "part.*", word_count(col("part.text")).alias("words"))


def chunk_count(num_words: Column, chunking: Chunking = Chunking()) -> Column:
    """Count the chunks in a section of ``num_words`` words. The last chunk may lie entirely within the previous one."""
    step = chunking.size - chunking.overlap
    return when(
        num_words > chunking.size, ceil(num_words / step).cast("int")
    ).otherwise(1)


def chunk_totals(
    section_words: Column | str, chunking: Chunking = Chunking()
) -> Column:
    """Compute ``struct<chunks, words>`` from section word counts alone. Overlapping words count once per chunk."""
    step = chunking.size - chunking.overlap

    def get_chunk_lengths(num_words: Column) -> Column:
        starts = sequence(
            lit(0), (chunk_count(num_words, chunking) - 1) * step, lit(step)
        )
        return transform(
            starts, lambda start: least(num_words - start, lit(chunking.size))
        )

    def compute_totals(lengths: Column) -> Column:
        return struct(
            size(lengths).cast("bigint").alias("chunks"),
            array_sum(lengths).alias("words"),
        )

    return let(flatten(transform(section_words, get_chunk_lengths)), compute_totals)


def section_sizes(filings: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Return one row per filing with ``section_words``, the word count of each of its ``valid_sections``."""
    word_counts = transform(valid_sections(filings, chunking)["text"], word_count)
    return filings.select("filing_id", word_counts.alias("section_words"))


@built_once
def chunk_array(sections: Column | str, chunking: Chunking = Chunking()) -> Column:
    """Split ``valid_sections`` output into an ordered array of chunks."""
    # Chunk boundaries fall on multiples of block_words. Concatenating blocks is much cheaper than concatenating words.
    block_words = math.gcd(chunking.size, chunking.overlap)
    step = chunking.size - chunking.overlap
    block_regex = lit(f"[^ ]+(?: [^ ]+){{0,{block_words - 1}}}+")

    def build_chunks(section: Column, blocks: Column, num_words: Column) -> Column:
        def build_chunk(pos: Column) -> Column:
            block_slice = F.slice(
                blocks, pos * (step // block_words) + 1, chunking.size // block_words
            )
            return struct(
                concat_ws("_", section["section"], pos).alias("chunk_id"),
                section["section"].alias("section"),
                section["section_pos"].alias("section_pos"),
                pos.alias("chunk_pos"),
                concat_ws(" ", block_slice).alias("text"),
                least(num_words - pos * step, lit(chunking.size)).alias("words"),
            )

        return transform(
            sequence(lit(0), chunk_count(num_words, chunking) - 1), build_chunk
        )

    def chunk_blocks(section: Column, blocks: Column) -> Column:
        num_words = (size(blocks) - 1) * block_words + word_count(
            try_element_at(blocks, lit(-1))
        )
        return let(
            coalesce(num_words, lit(0)),
            lambda num_words: build_chunks(section, blocks, num_words),
        )

    def chunk_section(section: Column) -> Column:
        return let(
            regexp_extract_all(section["text"], block_regex, 0),
            lambda blocks: chunk_blocks(section, blocks),
        )

    return flatten(transform(sections, chunk_section))


@built_once
def _build_chunks(columns: tuple[str | None, ...], chunking: Chunking) -> Column:
    return chunk_array(_kept(_build_sections(columns, chunking)), chunking).alias(
        "chunks"
    )


def with_chunks(
    filings: DataFrame,
    chunking: Chunking = Chunking(),
    keep: Sequence[str] = ("filing_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``chunks`` for each filing. Missing section columns are treated as empty."""
    return filings.select(
        *keep, _build_chunks(_section_columns(filings, chunking), chunking)
    )


def embed_all(texts: Column | str, embedder: Embedder = HashingEmbedder()) -> Column:
    """Embed each text in an array. Calls are batched across rows, and a failed call fails the job."""

    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embed_fn = embedder.open()
        for batch in batches:
            yield regroup_like(
                batch, to_vectors(embed_in_batches(embed_fn, batch.flatten()))
            )

    # Marked non-deterministic so that the optimizer never repeats a paid call.
    return arrow_udf(embed, "array<array<float>>").asNondeterministic()(texts)


def embed_text(text: Column | str, embedder: Embedder = HashingEmbedder()) -> Column:
    return embed_all(array(text), embedder)[0]


def with_embeddings(
    df: DataFrame, name: str, passages: str, embed: Callable[[Column], Column]
) -> DataFrame:
    """Add column ``name`` with embeddings of ``passages`` (chunks or sections), a few megabytes of text per batch."""
    texts = col(passages)["text"]
    return with_arrow_udf_column(
        df, name, embed(texts), [passages], array_sum(transform(texts, octet_length))
    )


def with_vectors(
    chunked: DataFrame, embedder: Embedder = HashingEmbedder()
) -> DataFrame:
    """Add a ``vectors`` array with one embedding per chunk."""
    return with_embeddings(
        chunked, "vectors", "chunks", lambda texts: embed_all(texts, embedder)
    )


def explode_chunks(chunked: DataFrame, *fields: str) -> DataFrame:
    """Return one row per chunk: the other filing columns, ``input_pos``, the chunk fields and ``vector`` if present.

    Pass only the required ``fields`` to avoid reading the others from a persisted index.
    """
    keep = [column for column in chunked.columns if column not in ("chunks", "vectors")]
    fields = fields or chunked.schema["chunks"].dataType.elementType.names
    arrays = [col(f"chunks.{name}").alias(name) for name in fields]
    if "vectors" in chunked.columns:
        arrays.append(col("vectors").alias("vector"))
    return unnest(chunked, arrays_zip(*arrays), keep, "chunk", "input_pos").select(
        *keep, "input_pos", "chunk.*"
    )
