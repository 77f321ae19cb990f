"""The embedding model interface and its deterministic offline implementation."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXTS_PER_CALL = 100
_CHARS_PER_BATCH = 1 << 18

EmbedCall = Callable[[list[str]], Sequence[Sequence[float]]]


class Embedder(Protocol):
    """A picklable embedding model specification. Paid models should also define ``pacing``.

    Unless the model is marked ``free``, jobs that store vectors deduplicate texts before embedding them.
    """

    name: str
    """Identifies the model; stored vectors are reused only under the same name."""

    def open(self) -> EmbedCall:
        """Connect to or load the model, once per task, and return a function that embeds texts in input order."""


def embed_in_batches(embed_fn: EmbedCall, texts: list[str] | pa.Array) -> np.ndarray:
    """Return one vector per text, sending at most ``TEXTS_PER_CALL`` texts per call. Raises on a malformed response.

    Arrow arrays are decoded one batch at a time, since Python strings take several times as much memory.
    """
    vector_batches = []
    for start in range(0, len(texts), TEXTS_PER_CALL):
        batch = texts[start : start + TEXTS_PER_CALL]
        vectors = np.asarray(
            embed_fn(batch.to_pylist() if isinstance(batch, pa.Array) else batch),
            dtype=np.float32,
        )
        if (
            vectors.ndim != 2
            or len(vectors) != len(batch)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"the embedder did not return one finite vector for each of {len(batch)} texts"
            )
        vector_batches.append(vectors)
    return (
        np.concatenate(vector_batches)
        if vector_batches
        else np.empty((0, 0), np.float32)
    )


_TOKEN_BYTES = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
)
_ASCII_SEPARATOR = re.compile(r"[\x00-/:-@\[-`{-\x7f]")


def encode_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the text index and token ID of each token occurrence. Tokens may be empty."""
    normalized = [
        text.lower().encode("ascii", "replace").translate(_TOKEN_BYTES)
        for text in texts
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    encoded = tokens.values.dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(tokens.offsets.to_numpy())
    )
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False),
        text_indices,
        encoded.indices.to_numpy(),
    )


def _iter_text_batches(texts: list[str]) -> Iterator[dict[int, str]]:
    """Yield batches of about ``_CHARS_PER_BATCH`` characters, keyed by text index, without splitting tokens."""
    batch, remaining_chars = {}, _CHARS_PER_BATCH
    for index, text in enumerate(texts):
        start = 0
        while start < len(text):
            separator = _ASCII_SEPARATOR.search(text, start + remaining_chars)
            end = separator.start() if separator else len(text)
            batch[index] = text[start:end]
            start, remaining_chars = end, remaining_chars - (end - start)
            if remaining_chars <= 0:
                yield batch
                batch, remaining_chars = {}, _CHARS_PER_BATCH
    if batch:
        yield batch


def count_tokens(
    texts: list[str], bucket_fn: Callable[[str], int], num_buckets: int
) -> np.ndarray:
    """Return a matrix with one row per text, counting tokens by ``bucket_fn(token)``. Bucket -1 is ignored.

    Tokens take several times as much memory as their text, so long texts are processed in batches.
    """
    counts = np.zeros((len(texts), num_buckets + 1), np.int64)
    for batch in _iter_text_batches(texts):
        vocabulary, text_indices, token_ids = encode_tokens(list(batch.values()))
        columns = np.array(
            [bucket_fn(token) + 1 if token else 0 for token in vocabulary], np.int32
        )
        flat_indices = text_indices * (num_buckets + 1) + columns.take(token_ids)
        counts[list(batch)] += np.bincount(
            flat_indices, minlength=len(batch) * (num_buckets + 1)
        ).reshape(-1, num_buckets + 1)
    return counts[:, 1:]


@dataclass(frozen=True)
class HashingEmbedder:
    """Feature hashing of token counts into fixed-size vectors (Weinberger et al., 2009). Lexical, not semantic."""

    dimensions: int = 64

    free = True

    @property
    def name(self) -> str:
        return f"hashing-{self.dimensions}"

    def open(self) -> EmbedCall:
        @lru_cache(maxsize=1 << 16)
        def get_bucket(token: str) -> int:
            digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
            return int.from_bytes(digest, "little") % self.dimensions

        return lambda texts: count_tokens(texts, get_bucket, self.dimensions)
