"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring documents by perplexity.

Spark counts every n-gram in the training text without pruning. Tasks pre-aggregate their counts and shard them by the
hash of the full n-gram, so frequent words and contexts do not cause skew. The continuation counts and context
statistics of each lower order are derived from the order above it. Shards are stored as sorted hash arrays that
scoring tasks memory-map, so scoring needs no shuffle and the model never has to fit on the heap. If the model is too
large for one machine, lookups are routed to its shards instead.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from filingscope.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
)
from filingscope.llm.gram_counts import PACKED_COUNTS_SCHEMA, GramCounts, group_by_shard
from filingscope.llm.hash_arrays import MappedTable, hash_rows, narrowed, pack_shard
from filingscope.llm.routed_lookups import (
    REQUESTS_SCHEMA,
    FetchedTable,
    fetch,
    build_lookup_requests,
)
from filingscope.llm.steps import shuffles_released, stored
from filingscope.sources.files import (
    glob,
    mounted_path,
    read_json,
    scratch_folder,
    write_json,
)

SHARD_TEXT_BYTES = 16 << 20
# Shard count for 64 GB of training text; the shards use roughly the same amount of disk space.
MAX_MAPPED_SHARDS = 4096
UNIGRAM_PSEUDO_COUNT = 0.1
_BLOCK_BYTES = 8 << 20
_SCORED_BLOCK_BYTES = 5 << 20
# Words never contain whitespace, so the hash of a space is safe to use for the end-of-text token.
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))
# ID 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Lower-order n-grams have five columns: the continuation count, the total count of the n-gram's successors when it is
# used as a context, and the number of successors with a count of 1, 2, and 3 or more.
_LOWER_COLUMNS = 5
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
_SHARD_FILES_SCHEMA = "table string, shard int, content binary"
_COUNT_STATS_SCHEMA = (
    "length int, total bigint, kinds bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint"
)
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_log10 double, log10_probability double"

Table = MappedTable | FetchedTable


@dataclass(frozen=True)
class _Folder:
    """A directory that executors can read, either directly from a mounted file system or through ``SparkFiles``."""

    mounted: str | None
    name: str

    @classmethod
    def shared(cls, spark: SparkSession, path: str) -> "_Folder":
        mounted = mounted_path(spark, path)
        if not mounted:
            spark.sparkContext.addFile(path, recursive=True)
        return cls(mounted, path.rpartition("/")[2])

    def table(self, name: str, shard_bits: int, num_columns: int) -> MappedTable:
        root = Path(self.mounted or SparkFiles.get(self.name)).resolve(strict=True)
        return MappedTable(root / f"table={name}", shard_bits, num_columns)


def _word_keys(words: TokenizedTexts) -> np.ndarray:
    """Return the vocabulary lookup keys of the distinct words, followed by the key of the end token."""
    return hash_rows([np.append(words.hashes, _END_HASH)])


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1


@dataclass(frozen=True)
class _Tokens:
    """Flat token IDs, with each text left-padded by ``order - 1`` start tokens. ``places`` indexes the non-padding."""

    ids: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Table, order: int) -> "_Tokens":
        words = split_words(texts)
        counts, word_ids = vocabulary.lookup(_word_keys(words))
        codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.hashes))
        positions = np.arange(len(codes)) + np.repeat(
            np.arange(1, len(texts) + 1) * (order - 1), words.per_text + 1
        )
        ids = np.full(positions[-1] + 1, _START_ID, word_ids.dtype)
        ids[positions] = word_ids[codes]
        return cls(ids, positions, counts[codes], words.per_text + 1)

    def grams(self, length: int) -> list[np.ndarray]:
        """Return the n-gram ending at each position in ``ids``."""
        return [np.roll(self.ids, shift) for shift in reversed(range(length))]


def _build_shard_files(
    table: str, shard: int, length: int, counts: np.ndarray, content: bytes
) -> pa.Table:
    """Return one row with the shard's file content and one with its count-of-counts statistics as JSON."""
    stats = {
        "length": length,
        "total": int(counts.sum()),
        "kinds": int(np.count_nonzero(counts)),
    }
    stats |= {
        f"n{count}": int(np.count_nonzero(counts == count)) for count in range(1, 5)
    }
    shards = pa.array([shard, None], pa.int32())
    return pa.table(
        {
            "table": [table, "census"],
            "shard": shards,
            "content": [content, json.dumps(stats).encode()],
        }
    )


def _write_shard_files(shard_files: DataFrame, path: str) -> dict[int, dict[str, int]]:
    """Write the files byte for byte through Spark's committer and return the summed statistics per n-gram length."""
    spark = shard_files.sparkSession
    with shuffles_released(spark):
        text_rows = shard_files.withColumn("content", col("content").cast("string"))
        text_rows.write.partitionBy("table", "shard").text(path, compression="none")
    stats = spark.read.schema(_COUNT_STATS_SCHEMA).json(
        glob(spark, f"{path}/table=census/*")
    )
    totals = stats.groupBy("length").agg(
        *[F.sum(name).alias(name) for name in stats.columns[1:]]
    )
    return {row.length: row.asDict() for row in totals.collect()}


def _count_words(texts: DataFrame, shard_bits: int) -> DataFrame:
    """Build the vocabulary shard files, which map each word to its count and ID. Frequent words get small IDs."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = split_words(block["text"])
            counts = np.append(
                np.bincount(words.codes, minlength=len(words.hashes)), len(block)
            )
            yield GramCounts(
                [np.append(words.hashes, _END_HASH)], [narrowed(counts)]
            ).parcels(shard_bits)

    def serialize_shard(packed_counts: pa.Table) -> pa.Table:
        shard = packed_counts["shard"][0].as_py()
        words = GramCounts.from_parcels(packed_counts["parcel"], 1)
        ranks = np.argsort(np.argsort(words.counts[0], kind="stable")[::-1])
        ids = narrowed(_FIRST_WORD_ID + (ranks << shard_bits) + shard)
        content = pack_shard(
            hash_rows(words.words), [words.counts[0], ids], shard_bits, np.uint32
        )
        return _build_shard_files("words", shard, 1, words.counts[0], content)

    return group_by_shard(
        texts.mapInArrow(count_partition, PACKED_COUNTS_SCHEMA), 1, shard_bits
    ).applyInArrow(serialize_shard, _SHARD_FILES_SCHEMA)


def _lower_order_counts(ngrams: GramCounts) -> Iterator[GramCounts]:
    """Yield continuation counts for the suffixes of distinct n-grams, then context statistics for their prefixes."""
    is_observed = ngrams.counts[0] > 0
    words = [column[is_observed] for column in ngrams.words]
    counts = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    yield GramCounts(words[1:], [zeros + 1] + [zeros] * (_LOWER_COLUMNS - 1)).summed()
    yield GramCounts(
        words[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2]
    ).summed()


def _reduce_order(
    partial_counts: DataFrame, length: int, shard_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shard files for one n-gram order and the packed partial counts for the next lower order."""

    def serialize_shard(packed_counts: pa.Table) -> pa.Table:
        ngrams = GramCounts.from_parcels(packed_counts["parcel"], length)
        content = pack_shard(
            hash_rows(ngrams.words), ngrams.counts, shard_bits, np.uint8
        )
        return _build_shard_files(
            f"grams{length}",
            packed_counts["shard"][0].as_py(),
            length,
            ngrams.counts[0],
            content,
        )

    def derive_lower_order(packed_counts: pa.Table) -> pa.Table:
        lower_counts = _lower_order_counts(
            GramCounts.from_parcels(packed_counts["parcel"], length)
        )
        return pa.Table.from_batches(
            [ngrams.parcels(shard_bits) for ngrams in lower_counts]
        )

    shards = group_by_shard(partial_counts, length, shard_bits)
    return shards.applyInArrow(
        serialize_shard, _SHARD_FILES_SCHEMA
    ), shards.applyInArrow(derive_lower_order, PACKED_COUNTS_SCHEMA)


def _count_ngrams(
    texts: DataFrame, words: _Folder, order: int, shard_bits: int
) -> DataFrame:
    """Build the shard files for all orders. One shuffle per order feeds both its files and the next lower order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = words.table("words", shard_bits, 2)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            tokens = _Tokens.of(block["text"], vocabulary, order)
            ngrams = [column[tokens.places] for column in tokens.grams(order)]
            yield GramCounts(
                ngrams, [np.ones(len(tokens.places), np.uint8)]
            ).summed().parcels(shard_bits)

    partial_counts = texts.mapInArrow(count_partition, PACKED_COUNTS_SCHEMA)
    shard_files = []
    for length in range(order, 0, -1):
        order_files, partial_counts = _reduce_order(partial_counts, length, shard_bits)
        shard_files.append(order_files)
    return reduce(DataFrame.union, shard_files)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = [
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    ]
    return [0.0, *discounts] if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a persisted model. ``discounts`` starts with unigrams, whose context is ``empty_context``."""

    words_path: str
    grams_path: str
    shard_bits: int
    tokens: int
    vocabulary_size: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> "LanguageModel":
        """Train on the ``text`` column and save the model to a new ``folder`` or an application scratch directory.

        Rows are not deduplicated. Text is split on ASCII whitespace, A-Z are lowercased, and an end token is appended;
        null text yields only the end token. Orders with too few n-grams to estimate discounts use fallback values.
        A model trained on empty input contains only the unknown word, so it assigns every token probability 1.
        Words are identified by 64 hash bits and n-grams by 40 within a shard, so about one in a million unseen
        n-grams collides with an observed one.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        texts = docs.select("text")
        folder = folder or scratch_folder(spark)
        # SparkFiles identifies a remote directory by its base name, so the name must be unique per model.
        words_path, grams_path = (
            f"{folder}/{prefix}-{uuid.uuid4().hex}" for prefix in ("words", "grams")
        )
        shard_bits = max(
            0, math.ceil(math.log2(_total_text_bytes(texts) / shard_text_bytes))
        )

        empty_stats = dict.fromkeys(("total", "kinds", "n1", "n2", "n3", "n4"), 0)
        word_stats = _write_shard_files(
            _count_words(texts, shard_bits), words_path
        ).get(1, empty_stats)
        ngram_stats = _write_shard_files(
            _count_ngrams(texts, _Folder.shared(spark, words_path), order, shard_bits),
            grams_path,
        )
        order_stats = [
            ngram_stats.get(length, empty_stats) for length in range(1, order + 1)
        ]
        discounts = [
            estimate_discounts(stats["n1"], stats["n2"], stats["n3"], stats["n4"])
            for stats in order_stats
        ]
        total, num_distinct, n1, n2 = (
            order_stats[0][name] for name in ("total", "kinds", "n1", "n2")
        )
        empty_context = [total, n1, n2, num_distinct - n1 - n2]
        model = cls(
            words_path,
            grams_path,
            shard_bits,
            word_stats["total"],
            word_stats["kinds"],
            discounts,
            empty_context,
        )
        write_json(spark, f"{folder}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls(**read_json(spark, f"{folder}/model.json"))

    @property
    def order(self) -> int:
        return len(self.discounts)

    def _probabilities(self, tokens: _Tokens, tables: list[Table]) -> np.ndarray:
        """Compute token probabilities by interpolating a uniform base with each order whose context was observed."""
        probabilities = np.full(len(tokens.places), 1 / (self.vocabulary_size + 1))
        context_total, *successor_counts = self.empty_context
        for length, (table, discounts) in enumerate(
            zip(tables, map(np.array, self.discounts)), start=1
        ):
            count_columns = table.lookup(hash_rows(tokens.grams(length)))
            counts = count_columns[0][tokens.places]
            backoff_mass = sum(
                discount * num_types
                for discount, num_types in zip(discounts[1:], successor_counts)
            )
            smoothed_counts = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(
                smoothed_counts,
                context_total,
                out=probabilities,
                where=context_total > 0,
            )
            if length < self.order:
                context_total, *successor_counts = (
                    column[tokens.places - 1] for column in count_columns[1:]
                )
        return probabilities

    @property
    def _widths(self) -> dict[str, int]:
        """The column count of each order's table, keyed by table name and starting with unigrams."""
        widths = [_LOWER_COLUMNS] * (self.order - 1) + [1]
        return {f"grams{length}": width for length, width in enumerate(widths, start=1)}

    def _score_block(
        self, block: pa.RecordBatch, vocabulary: Table, tables: list[Table]
    ) -> pa.RecordBatch:
        tokens = _Tokens.of(block["text"], vocabulary, self.order)
        smoothed_total = self.tokens + UNIGRAM_PSEUDO_COUNT * (self.vocabulary_size + 1)
        token_metrics = {
            "n_known": (tokens.counts > 0).astype(np.int64),
            "unigram_log10": np.log10(
                (tokens.counts + UNIGRAM_PSEUDO_COUNT) / smoothed_total
            ),
            "log10_probability": np.log10(self._probabilities(tokens, tables)),
        }
        doc_offsets = lengths_to_offsets(tokens.per_text)[:-1]
        doc_metrics = {
            name: np.add.reduceat(values, doc_offsets)
            for name, values in token_metrics.items()
        }
        return pa.record_batch(
            {"doc_id": block["doc_id"], "n_tokens": tokens.per_text, **doc_metrics}
        )

    def _score_mapped(self, texts: DataFrame) -> DataFrame:
        """Score texts without a shuffle by memory-mapping the model in every task."""
        vocab_dir, ngram_dir = (
            _Folder.shared(texts.sparkSession, path)
            for path in (self.words_path, self.grams_path)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = vocab_dir.table("words", self.shard_bits, 2)
            tables = [
                ngram_dir.table(name, self.shard_bits, width)
                for name, width in self._widths.items()
            ]
            for block in iter_text_blocks(batches, _SCORED_BLOCK_BYTES):
                yield self._score_block(block, vocabulary, tables)

        return texts.mapInArrow(score_partition, _SCORES_SCHEMA)

    def _score_routed(self, texts: DataFrame) -> DataFrame:
        """Score text blocks by fetching their word IDs, then their n-gram counts. Each lookup task reads one shard."""
        num_blocks = math.ceil(_total_text_bytes(texts) / _SCORED_BLOCK_BYTES)
        fetch_entries = partial(
            fetch,
            shard_bits=self.shard_bits,
            lots=math.ceil(num_blocks / 2**self.shard_bits),
        )
        block_id = pmod(xxhash64(monotonically_increasing_id()), lit(num_blocks)).cast(
            "int"
        )
        by_block = stored(texts.withColumn("block", block_id)).groupBy("block")

        def build_word_requests(key: tuple, block: pa.Table) -> pa.Table:
            words = split_words(block["text"].combine_chunks())
            return build_lookup_requests(
                key[0].as_py(), {"words": _word_keys(words)}, self.shard_bits
            )

        def build_ngram_requests(
            key: tuple, block: pa.Table, entries: pa.Table
        ) -> pa.Table:
            tokens = _Tokens.of(
                block["text"].combine_chunks(),
                FetchedTable(entries, "words", 2),
                self.order,
            )
            hashes = {
                name: hash_rows(tokens.grams(length))
                for length, name in enumerate(self._widths, start=1)
            }
            return build_lookup_requests(key[0].as_py(), hashes, self.shard_bits)

        def score_group(block: pa.Table, entries: pa.Table) -> pa.Table:
            tables = [
                FetchedTable(entries, name, width)
                for name, width in self._widths.items()
            ]
            (batch,) = block.combine_chunks().to_batches()
            return pa.table(
                self._score_block(batch, FetchedTable(entries, "words", 2), tables)
            )

        word_entries = stored(
            fetch_entries(
                by_block.applyInArrow(build_word_requests, REQUESTS_SCHEMA),
                self.words_path,
            )
        )
        ngram_requests = by_block.cogroup(word_entries.groupBy("block")).applyInArrow(
            build_ngram_requests, REQUESTS_SCHEMA
        )
        ngram_entries = stored(fetch_entries(ngram_requests, self.grams_path))
        return by_block.cogroup(
            word_entries.union(ngram_entries).groupBy("block")
        ).applyInArrow(score_group, _SCORES_SCHEMA)

    def score(
        self, docs: DataFrame, max_mapped_shards: int = MAX_MAPPED_SHARDS
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_log10, log10_probability, perplexity`` for each row's full text.

        ``unigram_log10`` is a baseline score from an additively smoothed unigram model. Null or empty text is scored
        on its end token alone. Duplicate rows and null IDs are scored normally, other columns are ignored, and empty
        input returns an empty DataFrame. Models with more than ``max_mapped_shards`` shards are not distributed to
        every executor; lookups are shuffled to the shards instead, which produces the same scores.
        """
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        scores = (
            self._score_mapped(texts)
            if 2**self.shard_bits <= max_mapped_shards
            else self._score_routed(texts)
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("log10_probability") / col("n_tokens"))
        )
