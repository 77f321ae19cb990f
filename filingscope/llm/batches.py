"""What tasks do with Arrow batches of text before their own work starts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``block_bytes`` of ``text``, which bounds the arrays built from one slice."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of consecutive stretches of these lengths begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers: the output function of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, end to end. Word ``i`` has the 64-bit hash ``hashes[codes[i]]``."""

    hashes: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Splits at ASCII white space and lower-cases A to Z. A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    pieces = lists.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    encoded = pieces.filter(is_word).dictionary_encode()
    spellings = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return TokenizedTexts(
        hashes=np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        ),
        codes=encoded.indices.to_numpy(),
        per_text=np.diff(lengths_to_offsets(is_word)[lists.offsets.to_numpy()]),
    )
