"""Encoders that convert text to token ids inside Spark tasks."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filingscope.llm.batches import lengths_to_offsets

TOKEN_TYPE = np.dtype("<u4")
BLOCK_BYTES = 1 << 20
_BLOCKS_PER_VOCABULARY = 56
_WORDS_PER_CALL = 64
_PLAIN_WORD = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<punctuation>[!#$%&)*,.:;?]*)\z"


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Encodes each text in full, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, blocks: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in each block."""
        for text in chain.from_iterable(blocks):
            yield np.array(self._ids(text.as_py()), TOKEN_TYPE)


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` many times faster by encoding each distinct word once.

    Requires a tokenizer that lower-cases, drops whitespace, splits letters from punctuation and marks word endings.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix or self._ids(" Ébène?!\tAb\n") != [
            *self._ids("ébène"),
            *self._ids("?!"),
            *self._ids("ab"),
        ]:
            raise ValueError("this tokenizer cannot be applied word by word")
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode letter-only, possibly empty words in batches, splitting the result at end-of-word tokens."""
        batches = (
            words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                np.array(self._ids(" ".join(batch.to_numpy(False))), TOKEN_TYPE)
                for batch in batches
            ]
        )
        word_ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return pa.ListArray.from_arrays(
            word_ends[lengths_to_offsets(pc.binary_length(words).to_numpy() > 0)], ids
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words matching ``_PLAIN_WORD`` as letters followed by punctuation, and other words as a whole."""
        parts = pc.extract_regex(words, _PLAIN_WORD)
        letters = pc.utf8_lower(
            pc.struct_field(parts, "letters").fill_null("")
        ).dictionary_encode()
        remainders = pc.coalesce(
            pc.struct_field(parts, "punctuation"), words
        ).dictionary_encode()
        letter_ids = self._encode_letters(letters.dictionary)
        remainder_ids = pa.array(
            map(self._ids, remainders.dictionary.to_pylist()), letter_ids.type
        )
        interleaved = np.column_stack(
            [letters.indices, remainders.indices.to_numpy() + len(letter_ids)]
        ).ravel()
        part_ids = pa.concat_arrays([letter_ids, remainder_ids]).take(interleaved)
        return pa.ListArray.from_arrays(
            part_ids.offsets.to_numpy()[::2], part_ids.values
        )

    def _encode_span(
        self, span: list[tuple[np.ndarray, pa.DictionaryArray]]
    ) -> Iterator[np.ndarray]:
        """Encode blocks of (per-text word offsets, dictionary-encoded words) using one shared vocabulary."""
        vocabulary = pa.chunked_array(
            [words.dictionary for _, words in span]
        ).dictionary_encode()
        ids_by_word = self._encode_words(vocabulary.chunk(0).dictionary)
        pa.default_memory_pool().release_unused()
        for (word_offsets, words), vocabulary_chunk in zip(
            span, vocabulary.chunks, strict=True
        ):
            token_ids = ids_by_word.take(vocabulary_chunk.indices).take(words.indices)
            yield from np.split(
                token_ids.values.to_numpy(),
                token_ids.offsets.to_numpy()[word_offsets[1:-1]],
            )

    def encode(self, blocks: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        split_blocks = map(pc.ascii_split_whitespace, blocks)
        dict_encoded = (
            (words.offsets.to_numpy(), words.flatten().dictionary_encode())
            for words in split_blocks
        )
        while span := list(islice(dict_encoded, _BLOCKS_PER_VOCABULARY)):
            yield from self._encode_span(span)
            span.clear()
            # Workers are reused across tasks and would otherwise hold this memory while idle.
            pa.default_memory_pool().release_unused()
