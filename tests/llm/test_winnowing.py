import random

import pytest
from pyspark.sql.functions import col, concat, lit, lower, size, xxhash64

from filingscope.llm.neighbours import (
    partition_with_overlap,
    build_similarity_report,
    with_next_document,
)
from filingscope.llm.tables import read_table
from filingscope.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    jaccard_similarity,
    rolling_hashes,
    shared_positions,
    window_minima,
)
from tests.helpers import assert_same_rows, get_executed_plan, make_df
from tests.llm.corpora import (
    assert_native_plan,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def applied(spark, column_fn, arrays: list[list[int]]) -> list:
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<bigint>")
    return [row[0] for row in df.select(column_fn(col("numbers"))).collect()]


@pytest.mark.parametrize("gram", [1, 5, 70])
def test_rolling_hashes_match_direct_ngram_hashes(spark, gram):
    def hash_ngram(tokens: list[int]) -> int:
        value = 0
        for token in tokens:
            value = ((value << 1 | value >> 63) ^ token) % 2**64
        return value - (value >> 63 << 64)

    rng = random.Random(0)
    texts = [
        [rng.randrange(-(2**63), 2**63) for _ in range(length)]
        for length in (1, 4, 5, 6, 20, 21, 22, 200)
    ]
    expected = [
        [hash_ngram(text[i : i + gram]) for i in range(max(len(text) - gram, 0) + 1)]
        for text in texts
    ]
    assert (
        applied(spark, lambda tokens: rolling_hashes(tokens, gram), texts) == expected
    )


@pytest.mark.parametrize("window", [1, 4, 9])
def test_each_window_keeps_its_rightmost_minimum(spark, window):
    def winnow(hashes: list[int]) -> list[tuple]:
        positions = range(len(hashes))
        windows = [
            positions[start : start + window]
            for start in range(max(len(hashes) - window, 0) + 1)
        ]
        return [
            (hashes[i], i)
            for i in sorted(
                {min(indices, key=lambda i: (hashes[i], -i)) for indices in windows}
            )
        ]

    rng = random.Random(1)
    arrays = [[7] * 12] + [
        rng.choices(range(-3, 4), k=length) for length in range(1, 40)
    ]
    assert applied(spark, lambda hashes: window_minima(hashes, window), arrays) == list(
        map(winnow, arrays)
    )


def test_shared_passage_of_guaranteed_length_is_detected_at_correct_offset(spark):
    winnowing, pairs = Winnowing(), []
    for n in range(60):
        passage = generate_text(n, winnowing.guaranteed_tokens)
        pairs.append(
            (
                f"{'left ' * n}{passage} {'one ' * n}",
                f"{'right ' * 20}\n{passage.upper()} {'two ' * 9}",
            )
        )
    positions = shared_positions(col("a"), col("b"))
    fingerprints_df = make_df(spark, "a string, b string", pairs).withColumns(
        {side: winnowing.fingerprint(side) for side in "ab"}
    )
    for n, (matches,) in enumerate(fingerprints_df.select(positions).collect()):
        assert matches and all(
            left_pos - n == right_pos - 20 in range(winnowing.window)
            for left_pos, right_pos in matches
        )


def test_jaccard_similarity_reflects_overlap_for_word_and_character_tokens(spark):
    text = generate_text(0, 2000)
    pairs = [
        (text, text),
        (text, f"{generate_text(0, 1500)} {generate_text(1, 500)}"),
        (text, generate_text(1, 2000)),
        (None, ""),
        ("a", ""),
    ]
    for winnowing in (Winnowing(), Winnowing(gram=25, window=10, token_pattern=r"\S")):
        similarity = jaccard_similarity(
            winnowing.fingerprint("a"), winnowing.fingerprint("b")
        )
        actual = [
            row[0]
            for row in make_df(spark, "a string, b string", pairs)
            .select(similarity)
            .collect()
        ]
        assert actual == pytest.approx([1, 0.6, 0, 1, 0], abs=0.03)


def test_fingerprinting_preserves_edge_case_rows_and_does_not_truncate_long_texts(
    spark,
):
    rows = fingerprint_documents(
        add_conflicting_columns(documents(spark, make_edge_case_documents()))
    ).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert len({(row.text, tuple(row.fingerprint)) for row in rows}) == len(
        {row.text for row in rows}
    )
    for row in rows:
        assert bool(row.fingerprint) == bool(words(row.text))
        assert (
            not row.fingerprint
            or row.fingerprint[-1].position >= len(words(row.text)) - 12
        )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_fingerprinting_uses_native_functions_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        fingerprint_documents(read_table(spark, sample_dir, "documents")).select(
            size("fingerprint")
        )
    )
    assert_native_plan(plan)
    assert "Exchange" not in plan


def test_similarity_to_edited_and_next_document_matches_reference_winnowing(
    spark, monkeypatch
):
    monkeypatch.setattr("filingscope.llm.neighbours.BLOCK_ROWS", 4)
    rows = make_edge_case_documents() + [
        (n**9, edited(generate_text(0, 200), n, 9)) for n in range(20, 40)
    ]
    vocabulary_df = make_df(
        spark,
        "word string",
        zip({word for row in rows for word in words(row[1])} | {"more"}),
    )
    hash_by_word = dict(vocabulary_df.select("word", xxhash64(lower("word"))).collect())

    def fingerprint(text: str) -> set[int]:
        tokens = [hash_by_word[word] for word in words(text)]
        hashes = []
        for start in range(max(len(tokens) - 4, bool(tokens))):
            value = 0
            for token in tokens[start : start + 5]:
                value = ((value << 1 | value >> 63) ^ token) % 2**64
            hashes.append(value - (value >> 63 << 64))
        return {
            min(hashes[start : start + 8])
            for start in range(max(len(hashes) - 7, bool(hashes)))
        }

    def jaccard(left: set, right: set) -> float:
        return len(left & right) / len(left | right) if left | right else 1.0

    sorted_docs = sorted(
        ((row[0], row[1] or "") for row in rows),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    expected = [
        (
            doc_id,
            len(text),
            jaccard(fingerprint(text), fingerprint(f"{text} more more")),
            jaccard(fingerprint(text), fingerprint(next_text)),
        )
        for (doc_id, text), (_, next_text) in zip(
            sorted_docs, sorted_docs[1:] + sorted_docs[:1]
        )
    ]
    paired_df = with_next_document(add_conflicting_columns(documents(spark, rows)))
    report_df = build_similarity_report(
        paired_df.withColumn("edited", concat("text", lit(" more more")))
    )
    assert_same_rows(
        report_df.select("doc_id", "n_chars", "near_edited", "near_next"), expected
    )
    assert with_next_document(documents(spark, [])).isEmpty()


def test_overlap_row_count_is_equal_for_hashed_and_sequential_ids(spark):
    for doc_id in (col("id"), xxhash64("id")):
        docs_df = spark.range(3000).select(
            doc_id.alias("doc_id"), lit("text").alias("text")
        )
        assert partition_with_overlap(docs_df).filter("guest").count() == 12
