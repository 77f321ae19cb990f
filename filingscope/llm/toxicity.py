"""A toxicity classifier that averages character n-gram embeddings over a text and applies a linear softmax layer.

The embeddings and the softmax are trained jointly. A word is represented only by its hashed n-grams, so a misspelling
unseen in the labelled data still shares most of its vectors with the correctly spelled word.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from filingscope.functions.matrices import to_vectors
from filingscope.llm.batches import lengths_to_offsets, run_starts, iter_text_blocks
from filingscope.llm.steps import stored
from filingscope.llm.text import text_digest, coalesce_empty
from filingscope.sources.files import read_json, scratch_scope, write_json

SUBWORD_LENGTHS = range(3, 7)
BUCKET_BITS = 22
_BOUNDARY = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 1 << 17
# An embedding's step size is proportional to its norm plus this offset, so zero vectors can still be updated.
_SEED_LENGTH = 0.01
_MAX_GROWTH = 0.7
# Misspellings keep only some of a word's n-grams, so training scales each text by a random factor between this and 1.
_FAINTEST = 0.5
_WEIGHTS_RATE, _BIAS_RATE = 0.01, 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the labelled sample, and optimizer hyperparameters.

    Each class is sampled as full texts in a seeded order, up to ``max_examples_per_class`` texts and
    ``max_characters_per_class`` characters in total. Every n-gram in the sample gets a trained embedding.
    """

    max_examples_per_class: int = 4000
    max_characters_per_class: int = 4_000_000
    dimensions: int = 8
    batch_texts: int = 16
    min_epochs: int = 3
    min_steps: int = 300
    learning_rate: float = 8.0
    seed: int = 0


class SubwordHasher:
    """Extracts hashed character n-grams from the words in each text. Both word boundaries count as characters."""

    def __init__(self):
        bmp_chars = map(chr, range(1 << 16))
        folded = [
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in "LMN"
                else _BOUNDARY
            )
            for char in bmp_chars
        ]
        self._folded = np.arange(0x110000, dtype=np.uint32)
        self._folded[: len(folded)] = folded

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of all n-grams, concatenated in text order, and the n-gram count of each text."""
        strings = texts.fill_null("").to_pylist()
        joined = " " + " ".join(strings) + " " * SUBWORD_LENGTHS[-1]
        characters = self._folded[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        num_positions = len(characters) - SUBWORD_LENGTHS[-1]
        is_word_char = characters != _BOUNDARY
        buckets = np.empty((num_positions, len(SUBWORD_LENGTHS)), np.uint32)
        is_valid = np.empty(buckets.shape, bool)
        hashes = np.zeros(num_positions, np.uint32)
        within_word = np.ones(num_positions, bool)
        for length in range(1, SUBWORD_LENGTHS[-1] + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ characters[length - 1 :][:num_positions]
            ) * _HASH_FACTOR
            if length in SUBWORD_LENGTHS:
                within_word &= is_word_char[length - 2 :][:num_positions]
                buckets[:, SUBWORD_LENGTHS.index(length)] = hashes >> (32 - BUCKET_BITS)
                is_valid[:, SUBWORD_LENGTHS.index(length)] = within_word
        valid_indices = np.flatnonzero(is_valid)
        text_offsets = lengths_to_offsets(
            [len(string) + 1 for string in strings]
        ) * len(SUBWORD_LENGTHS)
        return buckets.ravel()[valid_indices], np.diff(
            np.searchsorted(valid_indices, text_offsets)
        )


@dataclass(frozen=True)
class Bags:
    """A batch of texts as a sparse matrix over embedding ``rows``. Row ``i`` has ``holders[i]`` consecutive entries.

    Each entry holds the row's relative frequency (``share``) in one ``text``. ``sizes`` counts each text's n-grams.
    """

    sizes: np.ndarray
    rows: np.ndarray
    holders: np.ndarray
    text: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, hasher: SubwordHasher, texts: pa.Array) -> "Bags":
        """Build the bags of n-grams for the texts, using hash buckets as row indices."""
        buckets, sizes = hasher.of(texts)
        pairs = np.sort(
            buckets.astype(np.int64) << 16 | np.repeat(np.arange(len(texts)), sizes)
        )
        entries = run_starts(pairs)
        bucket = (pairs[entries] >> 16).astype(np.int32)
        text = pairs[entries].astype(np.uint16)
        row_starts = run_starts(bucket)
        frequencies = np.diff(entries, append=len(pairs)) / sizes[text]
        entry_counts = np.diff(row_starts, append=len(bucket)).astype(np.uint16)
        return cls(
            sizes,
            bucket[row_starts],
            entry_counts,
            text,
            frequencies.astype(np.float32),
        )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool ``vectors``, given one per row, over the n-grams of each text."""
        weighted = np.repeat(vectors.T, self.holders, axis=1) * self.share
        return np.stack(
            [np.bincount(self.text, column, len(self.sizes)) for column in weighted],
            axis=1,
        )

    def per_row(self, entries: np.ndarray) -> np.ndarray:
        """Sum the entry values by row."""
        return np.add.reduceat(entries, lengths_to_offsets(self.holders)[:-1])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Return the softmax probability of the second of two classes, given its logit minus that of the first."""
    return np.exp(-np.logaddexp(0, -margin))


@dataclass(frozen=True)
class ToxicityModel:
    """A two-class (clean, toxic) model, where ``embeddings[i]`` is the vector for hash bucket ``buckets[i]``.

    Buckets unseen in training keep their initial zero vectors and are not stored.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        table = pa.table(
            {"bucket": self.buckets, "embedding": to_vectors(self.embeddings)}
        )
        spark.createDataFrame(table).write.parquet(f"{folder}/embeddings")
        write_json(
            spark, f"{folder}/softmax.json", [self.weights.tolist(), self.bias.tolist()]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        weights, bias = (
            np.array(values, np.float32)
            for values in read_json(spark, f"{folder}/softmax.json")
        )
        table = spark.read.parquet(f"{folder}/embeddings").toArrow().sort_by("bucket")
        embeddings = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(weights))
        )
        return cls(table["bucket"].to_numpy(), embeddings, weights, bias)

    def gradients(
        self, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weighted cross-entropy gradients for the batch's embeddings, the weights and the bias."""
        embeddings = self.embeddings.take(bags.rows, axis=0)
        sign = np.array([-1, 1], np.int8)
        margins = (bags.average(embeddings @ self.weights) + self.bias) @ sign
        errors = (sample_weights * (_sigmoid(margins) - labels)).astype(
            embeddings.dtype
        )
        row_errors = bags.per_row(bags.share * errors[bags.text])
        return (
            np.outer(row_errors, self.weights @ sign),
            np.outer(row_errors @ embeddings, sign),
            errors.sum() * sign,
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null, empty or wordless text uses only the bias."""
        # Both steps are linear, so the softmax weights can be applied before averaging, leaving one scalar per
        # bucket to broadcast.
        broadcast = spark.sparkContext.broadcast(
            (self.buckets, np.diff(self.embeddings @ self.weights).ravel())
        )
        bias = float(self.bias[1] - self.bias[0])

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = SubwordHasher()
            margins = np.zeros(1 << BUCKET_BITS, np.float32)
            margins.put(*broadcast.value)
            for block in iter_text_blocks(
                (pa.record_batch({"text": texts}) for texts in batches), _BLOCK_BYTES
            ):
                buckets, sizes = hasher.of(block["text"])
                means = np.zeros(len(sizes))
                nonempty = np.flatnonzero(sizes)
                sums = np.add.reduceat(
                    margins.take(buckets),
                    lengths_to_offsets(sizes)[nonempty],
                    dtype=np.float64,
                )
                means[nonempty] = sums / sizes[nonempty]
                yield pa.array(_sigmoid(means + bias))

        return toxicity(make_valid_utf8(text))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct texts and their labels in seeded order. Labels are sampled first to avoid a corpus shuffle."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    key = xxhash64(lit(config.seed), "doc_id").alias("lot")
    ordered = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .select("*", key)
        .orderBy("lot")
    )
    clean, toxic = (
        ordered.filter(col("toxic") == value).limit(config.max_examples_per_class)
        for value in (0, 1)
    )
    sampled_labels = F.broadcast(stored(clean.union(toxic)))
    texts = docs.select("doc_id", make_valid_utf8(coalesce_empty()).alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = stored(texts.groupBy("lot", "toxic").agg(F.max("text").alias("text")))

    candidates = sorted(
        texts.select("lot", F.hex(text_digest()), F.length("text"), "toxic").collect()
    )
    toxic_digests = {digest for _, digest, _, label in candidates if label}
    char_budget = [config.max_characters_per_class] * 2
    label_by_key = {}
    seen = set()
    for key, digest, num_chars, _ in candidates:
        label = int(digest in toxic_digests)
        if digest not in seen and num_chars <= char_budget[label]:
            seen.add(digest)
            char_budget[label], label_by_key[key] = (
                char_budget[label] - num_chars,
                label,
            )
    sample = (
        texts.filter(f"lot in ({', '.join(map(str, label_by_key)) or 'null'})")
        .toArrow()
        .sort_by("lot")
    )
    sample = sample.take(np.random.default_rng(config.seed).permutation(len(sample)))
    return sample["text"].combine_chunks(), np.array(
        [label_by_key[key] for key in sample["lot"].to_pylist()], np.int64
    )


def _build_minibatches(texts: pa.Array, size: int) -> tuple[np.ndarray, list[Bags]]:
    """Return the hash buckets used by the texts, and minibatches whose rows index into that array."""
    hasher = SubwordHasher()
    is_used = np.zeros(1 << BUCKET_BITS, bool)
    batches = [
        Bags.of(hasher, texts[start : start + size])
        for start in range(0, len(texts), size)
    ]
    for bags in batches:
        is_used[bags.rows] = True
    row_by_bucket = np.cumsum(is_used, dtype=np.int32) - 1
    return np.flatnonzero(is_used).astype(np.int32), [
        replace(bags, rows=row_by_bucket[bags.rows]) for bags in batches
    ]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _sample_weights(bags: Bags) -> np.ndarray:
    """Return each text's loss weight. Unweighted, the high relative frequencies in short texts would dominate."""
    return np.sqrt(bags.sizes + 1, dtype=np.float32)


def _null_gradient_norms(
    batches: Sequence[Bags], rows: int, toxic_rate: float
) -> np.ndarray:
    """Estimate each embedding's full-sample gradient norm assuming its n-grams are independent of the labels."""
    sum_squares = np.zeros(rows, np.float32)
    for bags in batches:
        sum_squares[bags.rows] += bags.per_row(
            np.square(bags.share * _sample_weights(bags)[bags.text])
        )
    return np.sqrt(sum_squares * toxic_rate * (1 - toxic_rate))


def _optimize(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimize the cross-entropy jointly over the embeddings, weights and bias, using minibatches.

    Toxic words make up little of a toxic text, so plain gradient descent would fit the label to the other words.
    Instead, each embedding's gradient is normalized by its expected norm under chance, and its step is proportional to
    its own norm, as in the exponentiated gradient method (Kivinen and Warmuth, 1997). Consistently predictive n-grams
    then come to dominate. The weights and bias are updated with AdaGrad.
    """
    rng = np.random.default_rng(config.seed)
    size = config.batch_texts
    buckets, batches = _build_minibatches(texts, size)
    direction = rng.normal(size=config.dimensions)
    class_counts = np.bincount(labels, minlength=2) + 0.001
    weights = np.outer(direction / np.linalg.norm(direction), [-0.5, 0.5]).astype(
        np.float32
    )
    embeddings = np.zeros((len(buckets), config.dimensions), np.float32)
    model = ToxicityModel(
        buckets, embeddings, weights, np.log(class_counts).astype(np.float32)
    )
    if class_counts.min() < 1:
        return model

    epochs = max(config.min_epochs, math.ceil(config.min_steps / len(batches)))
    rates = (
        config.learning_rate
        / epochs
        / _null_gradient_norms(batches, len(buckets), float(labels.mean()))
    )
    sum_squares = [1e-12, 1e-12]
    for batch_idx in np.concatenate(
        [rng.permutation(len(batches)) for _ in range(epochs)]
    ):
        bags = batches[batch_idx]
        scale_factors = rng.uniform(_FAINTEST, 1, len(bags.sizes)).astype(np.float32)
        scaled = replace(bags, share=bags.share * scale_factors[bags.text])
        row_grads, *softmax_grads = model.gradients(
            scaled, labels[batch_idx * size :][:size], _sample_weights(bags)
        )
        rate = rates[bags.rows]
        rate /= np.maximum(1, rate * _row_norms(row_grads) / _MAX_GROWTH)
        vectors = embeddings.take(bags.rows, axis=0)
        embeddings[bags.rows] = (
            vectors - (rate * (_row_norms(vectors) + _SEED_LENGTH))[:, None] * row_grads
        )
        for i, (params, step_size) in enumerate(
            ((model.weights, _WEIGHTS_RATE), (model.bias, _BIAS_RATE))
        ):
            sum_squares[i] += float(np.square(softmax_grads[i]).sum())
            params -= step_size * softmax_grads[i] / math.sqrt(sum_squares[i])
    return model


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on the ``doc_id, text`` rows that have a label in ``doc_id, toxic``.

    Labels other than 0 and 1, or with a null id, are ignored. An id or text with conflicting labels counts as toxic.
    Identical texts are deduplicated, and an id with several texts uses the lexicographically greatest. With no labels
    every text scores 0.5, and with only one class every text is assigned to that class.
    """
    with scratch_scope(docs.sparkSession):
        sample = _sample_labelled_texts(
            docs, labels.select("doc_id", col("toxic").cast("int")), config
        )
    return _optimize(*sample, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column. Each row is scored independently from its text, with no shuffle.

    Identical texts and duplicate rows therefore get the same score. Other columns pass through, and empty input yields
    empty output. Texts are never truncated, and null text is treated as empty.
    """
    return docs.withColumn("toxicity", model.score(docs.sparkSession))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return, unchanged, the rows whose full text scores strictly below the threshold.

    Null or empty text is scored by the bias alone, so it is kept unless most labelled texts were toxic. Duplicate rows
    are kept or dropped together, other columns pass through, and empty input yields empty output.
    """
    return docs.filter(model.score(docs.sparkSession) < threshold)
