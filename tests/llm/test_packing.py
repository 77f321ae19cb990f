import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filingscope.llm import packing
from filingscope.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from filingscope.llm.queries import sequence_layout
from filingscope.llm.recipe import TOKENIZER_FILE
from filingscope.llm.tokenizing import TextEncoder, WordEncoder, read_tokenizer
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(definition) -> tuple:
    return WordEncoder(definition), TextEncoder(definition)


def compute_expected_pieces(definition: str, rows, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(definition)
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece_tokens = ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    start // max_length,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    return pieces


def check_layout(pieces, capacity: Capacity) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or np.square(lengths).sum() <= capacity.attention_share * capacity.tokens**2
        )
    return len(sequences)


@given(
    st.lists(st.integers(1, 32), max_size=60),
    st.sampled_from([(1, 0, 0), (1, 1, 1), (0, 0, 1), (1, 4, 0.5)]),
)
def test_best_fit_selects_feasible_bin_with_smallest_residual_norm(lengths, weights):
    limits, bins, expected = (32, 4, 512), [], {}

    def compute_residual_capacity(bin_lengths: list[int]) -> list[float]:
        return [
            1 - used / limit
            for used, limit in zip(
                (sum(bin_lengths), len(bin_lengths), sum(n * n for n in bin_lengths)),
                limits,
            )
        ]

    for piece, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        residuals = [
            (compute_residual_capacity([*bin_lengths, length]), bin_index)
            for bin_index, bin_lengths in enumerate(bins)
        ]
        feasible = [
            (np.dot(weights, np.square(residual)), bin_index)
            for residual, bin_index in residuals
            if min(residual) >= 0
        ]
        best_bin = min(feasible)[1] if feasible else len(bins)
        bins += [] if feasible else [[]]
        expected[piece] = (best_bin, sum(bins[best_bin]))
        bins[best_bin].append(length)
    assert (
        dict(
            enumerate(
                zip(*best_fit(np.array(lengths, int), Capacity(32, 4, 0.5, weights)))
            )
        )
        == expected
    )


LATIN_CHARS = st.characters(max_codepoint=255)
EDGE_CASE_CHARS = (
    LATIN_CHARS
    | st.characters(codec="utf-8")
    | st.sampled_from(" .,\n\x0b\x1c\x85's\N{COMBINING ACUTE ACCENT}Σ1")
)


@settings(deadline=None)
@given(st.lists(st.lists(st.text(EDGE_CASE_CHARS), min_size=1), max_size=4))
def test_word_and_text_encoders_produce_identical_token_ids(encoders, texts):
    latin1_text = " ".join(f"{chr(code)} a{chr(code)}." for code in range(256))
    blocks = [
        pa.array(block)
        for block in [*texts * 30, ["a<|endoftext|> b", "", latin1_text]]
    ]
    word_encoded, text_encoded = (
        [ids.tolist() for ids in encoder.encode(blocks)] for encoder in encoders
    )
    assert word_encoded == text_encoded


@pytest.mark.parametrize(
    ("file", "encoder"),
    [(TOKENIZER_FILE, WordEncoder), ("byte_bpe_50k.json", TextEncoder)],
)
def test_packing_preserves_edge_case_documents_across_tasks_and_pools(
    spark, monkeypatch, file, encoder
):
    monkeypatch.setattr(packing, "_POOL_PIECES", 50)
    rows = make_edge_case_documents() + [
        (100 + n, generate_text(n, n)) for n in range(150)
    ]
    definition = read_tokenizer(file)
    capacity = Capacity(tokens=256, documents=3, attention_share=0.6)

    def pack(docs):
        return pack_documents(
            docs, definition, 0, capacity, encoder, task_bytes=100_000
        )

    packed = pack(add_conflicting_columns(documents(spark, rows)))
    pieces = packed.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], compute_expected_pieces(definition, rows, 256)
    )
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == check_layout(pieces, capacity)
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.token_ids) for p in pieces
    )
    assert_same_rows(pack(documents(spark, rows[::-1]).repartition(5)), pieces)


def test_duplicate_rows_are_spread_across_tasks_independently_of_partitioning(
    spark, definition
):
    rows = [(None, generate_text(0, 30))] * 600 + [
        (n, generate_text(n, 30)) for n in range(100)
    ]
    packed, repacked = (
        pack_documents(
            documents(spark, rows).repartition(num_partitions),
            definition,
            0,
            task_bytes=40_000,
        ).collect()
        for num_partitions in (2, 5)
    )
    assert_same_rows(
        [piece[:5] for piece in packed], compute_expected_pieces(definition, rows, 2048)
    )
    assert_same_rows(repacked, packed)
    assert (
        max(
            Counter(
                piece.sequence_id >> packing._SEQUENCE_BITS_PER_TASK for piece in packed
            ).values()
        )
        < 300
    )


def test_only_documents_exceeding_sequence_length_are_split(spark, definition):
    pieces = pack_documents(
        documents(spark, [(7, "a " * 7), (8, "a " * 8)]),
        definition,
        0,
        Capacity(tokens=8),
    )
    assert_same_rows(
        pieces.select("doc_id", "start", "length"), [(7, 0, 8), (8, 0, 8), (8, 8, 1)]
    )
    assert pack_documents(documents(spark, []), definition, 0).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        Capacity(documents=0)
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(read_tokenizer("byte_bpe_50k.json"))


def test_sequence_layout_packs_sample_corpus_near_optimally(
    spark, sample_dir, definition
):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    pieces = sequence_layout(spark, sample_dir).collect()
    expected = compute_expected_pieces(definition, rows, 2048)
    assert_same_rows(
        [piece[:5] for piece in pieces],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert check_layout(pieces, Capacity()) <= 1.005 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )
