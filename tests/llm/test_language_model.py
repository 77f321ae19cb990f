import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from filingscope.llm import gram_counts, hash_arrays, language_model
from filingscope.llm.gram_counts import GramCounts
from filingscope.llm.hash_arrays import MappedTable, pack_shard
from filingscope.llm.language_model import LanguageModel, estimate_discounts
from filingscope.llm.queries import language_model_scores
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    read_table,
    session_settings,
)
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    make_edge_case_documents,
    add_conflicting_columns,
)

START, END = " start", " end"


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order: int):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.discounted = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3)]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3)]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        total = self.totals[ngram[:-1]]
        return (
            (self.discounted.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob)
            / total
            if total
            else lower_order_prob
        )

    def scores(self, text: str | None) -> tuple:
        counts = np.array([self.words[ngram[-1]] for ngram in self.grams(text)])
        unigram_log_prob = np.log10(
            (counts + 0.1) / (self.words.total() + 0.1 * (len(self.words) + 1))
        ).sum()
        model_log_prob = sum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return (
            len(counts),
            int(np.count_nonzero(counts)),
            float(unigram_log_prob),
            model_log_prob,
        )


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 30, 20) == pytest.approx([0, 0.5, 1.1, 5 / 3])
    assert (
        estimate_discounts(100, 0, 30, 20)
        == estimate_discounts(100, 1, 90, 1)
        == [0, 0.5, 1, 1.5]
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_sharded_model_matches_reference_scores_on_edge_cases(spark, order):
    train_rows = (
        make_edge_case_documents()
        + list(enumerate(generate_zipf_texts(0, 300)))
        + [(1, "hot pair " * 9000)]
    )
    rows = (
        train_rows
        + list(enumerate(generate_zipf_texts(1, 50)))
        + [(2, "never seen before")]
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        docs = add_conflicting_columns(documents(spark, train_rows).repartition(3))
        scores = LanguageModel.train(docs, order, shard_text_bytes=50_000).score(
            add_conflicting_columns(documents(spark, rows))
        )
    reference = ReferenceKneserNey([row[1] for row in train_rows], order)
    assert_same_rows(
        scores.drop("perplexity"), [(row[0], *reference.scores(row[1])) for row in rows]
    )
    for context in [
        (START,) * (order - 1),
        ("w1",) * (order - 1),
        ("unseen",) * (order - 1),
    ]:
        assert sum(
            reference.probability((*context, word)) for word in [*reference.words, "?"]
        ) == pytest.approx(1)


def test_multi_stage_count_shuffle_matches_reference_scores(spark, monkeypatch):
    monkeypatch.setattr(gram_counts, "FAN_OUT_BITS", 1)
    texts = generate_zipf_texts(0, 300)
    docs = documents(spark, list(enumerate(texts))).repartition(3)
    model = LanguageModel.train(docs, order=2, shard_text_bytes=5000)
    reference = ReferenceKneserNey(texts, 2)
    assert model.shard_bits == 3
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(model.score(docs).drop("perplexity"), expected)


def test_fan_out_and_open_memory_maps_are_bounded_at_terabyte_scale(
    tmp_path, monkeypatch
):
    shard_bits = round(math.log2(2**40 / language_model.SHARD_TEXT_BYTES))
    ngrams = GramCounts(
        [np.arange(200_000, dtype=np.uint64)], [np.ones(200_000, np.uint8)]
    )
    first_stage = ngrams.parcels(shard_bits)
    second_stage = GramCounts.from_parcels(first_stage["parcel"][:1], 1).parcels(
        shard_bits, gram_counts.FAN_OUT_BITS
    )
    assert (
        shard_bits == 16
        and len(first_stage) == 256
        and 200 < len(second_stage)
        and max(second_stage["shard"].to_pylist()) < 256
    )

    monkeypatch.setattr(hash_arrays, "MAX_KEPT_MAPS", 10)
    hashes = np.arange(100, dtype=np.uint64) << np.uint64(64 - shard_bits)
    for shard in range(100):
        (tmp_path / f"shard={shard}").mkdir()
        content = pack_shard(
            hashes[shard : shard + 1],
            [np.array([shard], np.uint64)],
            shard_bits,
            np.uint8,
        )
        (tmp_path / f"shard={shard}/part-0").write_bytes(content)
    table = MappedTable(tmp_path, shard_bits, 1)
    assert (
        table.lookup(hashes)[0].tolist() == list(range(100))
        and len(table._shards) == 10
    )


def test_saved_model_loads_and_scores_when_directory_is_not_mounted(
    spark, tmp_path, monkeypatch
):
    docs = documents(
        spark, [(1, "the cat sat on the mat"), (2, "mat the on sat cat the")]
    )
    model_dir = f"{tmp_path}/my model"
    fluent, scrambled = (
        LanguageModel.train(docs.filter("doc_id = 1"), folder=model_dir)
        .score(docs)
        .collect()
    )
    assert fluent.perplexity == pytest.approx(10 ** (-fluent.log10_probability / 7))
    assert fluent.perplexity < scrambled.perplexity / 3
    monkeypatch.setattr(language_model, "mounted_path", lambda *_: None)
    assert LanguageModel.load(spark, model_dir).score(docs).collect() == [
        fluent,
        scrambled,
    ]


@pytest.mark.parametrize(("order", "shard_text_bytes"), [(1, 10**9), (3, 50_000)])
def test_distributed_lookups_match_reference_scores(
    spark, tmp_path, monkeypatch, order, shard_text_bytes
):
    train_rows = make_edge_case_documents() + list(
        enumerate(generate_zipf_texts(0, 300))
    )
    rows = (
        train_rows
        + list(enumerate(generate_zipf_texts(1, 50)))
        + [(2, "never seen before")] * 200
    )
    model = LanguageModel.train(
        documents(spark, train_rows), order, f"{tmp_path}/my model", shard_text_bytes
    )
    monkeypatch.setattr(language_model, "_SCORED_BLOCK_BYTES", 20_000)
    monkeypatch.delattr(language_model, "_Folder")
    scores = model.score(
        add_conflicting_columns(documents(spark, rows)), max_mapped_shards=0
    )
    reference = ReferenceKneserNey([row[1] for row in train_rows], order)
    assert_same_rows(
        scores.drop("perplexity"), [(row[0], *reference.scores(row[1])) for row in rows]
    )


def test_distributed_lookups_handle_empty_model(spark):
    model = LanguageModel.train(documents(spark, []))
    assert model.score(
        documents(spark, [(1, "a b")]), max_mapped_shards=0
    ).collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert model.score(documents(spark, []), max_mapped_shards=0).isEmpty()


def test_empty_model_assigns_probability_one(spark):
    model = LanguageModel.train(documents(spark, []))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_ngram_count_serialization_supports_mixed_integer_widths():
    rng = np.random.default_rng(0)
    words = [rng.integers(0, 2**64, 500, np.uint64), rng.integers(0, 9, 500, np.uint8)]
    ngrams = GramCounts(words, [rng.integers(1, 2**40, 500, np.uint64)])
    merged = GramCounts.from_parcels(
        [*ngrams.parcels(3)["parcel"], *ngrams.parcels(0)["parcel"]], 2
    )
    assert sorted(zip(*merged.words, *merged.counts)) == sorted(
        zip(*words, 2 * ngrams.counts[0])
    )


def test_mapped_table_distinguishes_hashes_with_same_prefix(tmp_path):
    hashes = np.array(
        [5 << 32 | low_bits for low_bits in (1, 3, 4)] + [2**64 - 1], np.uint64
    )
    (tmp_path / "shard=0").mkdir()
    (tmp_path / "shard=0/part-0").write_bytes(
        pack_shard(hashes, [np.array([7, 8, 7, 2**50], np.uint64)], 0, np.uint32)
    )
    lookup_keys = np.array(
        [2**64 - 1, 0, *(5 << 32 | low_bits for low_bits in range(6))], np.uint64
    )
    assert MappedTable(tmp_path, 0, 1).lookup(lookup_keys)[0].tolist() == [
        2**50,
        0,
        0,
        7,
        0,
        8,
        7,
        0,
    ]


def test_mapped_table_returns_common_and_rare_rows(tmp_path):
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(0, 2**64, 90_000, np.uint64))
    counts = rng.zipf(1.5, (2, 90_000)).astype(np.uint64)
    (tmp_path / "shard=0").mkdir()
    (tmp_path / "shard=0/part-0").write_bytes(
        pack_shard(hashes[::2], counts[:, ::2], 0, np.uint8)
    )
    counts[:, 1::2] = 0
    assert np.array_equal(MappedTable(tmp_path, 0, 2).lookup(hashes), counts)


def test_language_model_scores_match_reference_and_beat_baseline_on_held_out_split(
    spark, sample_dir
):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    held_out = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in docs if doc_id not in held_out], 3
    )
    expected = [
        (n, n in held_out, reference.words.total(), *reference.scores(text))
        for n, text in docs
    ]
    columns = "doc_id held_out train_tokens n_tokens n_known base_score score".split()
    rows = language_model_scores(spark, sample_dir).select(*columns).collect()
    assert_same_rows(rows, expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
