"""Test the toxicity classifier. All texts, insults and misspellings are synthetic."""

import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from filingscope.llm import toxicity
from filingscope.llm.queries import toxicity_scores
from filingscope.llm.toxicity import (
    Bags,
    SubwordHasher,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import assert_same_rows, make_df, read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("nincompoop", "blockhead", "scoundrel")


def generate_toxic_text(seed: int, insults=INSULTS, length: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join(
        [generate_text(seed, length), *rng.choices(insults, k=length // 50)]
    )


TRAINING_TEXTS = [
    (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 150))
    for n in range(300)
]
TRAINING_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [*TRAINING_LABELS, (None, 1), (1, None), (2, 7), (5, 0), (999, 1)]
    return train_toxicity(
        add_conflicting_columns(documents(spark, TRAINING_TEXTS * 2)),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def scores(spark, model, texts) -> list[float]:
    return [
        row.toxicity
        for row in score_toxicity(
            documents(spark, list(enumerate(texts))), model
        ).collect()
    ]


def test_subwords_are_character_ngrams_of_each_word():
    texts = ["Hello, wörld!!", None, "", "a", "HELLO", "ab\nabc abcdefgh"]
    buckets, sizes = SubwordHasher().of(pa.array(texts))
    padded_words = [
        [f" {word} " for word in re.findall(r"\w+", (text or "").lower())]
        for text in texts
    ]
    ngrams = [
        [
            word[i : i + n]
            for word in words
            for i in range(len(word))
            for n in range(3, 7)
            if i + n <= len(word)
        ]
        for words in padded_words
    ]
    assert sizes.tolist() == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), buckets))
    assert len(pairs) == len(set(buckets)) == len(set(sum(ngrams, [])))


def test_classifies_unseen_texts_and_misspellings(spark, model):
    clean = [generate_text(seed, 150) for seed in range(500, 530)]
    toxic = [generate_toxic_text(seed) for seed in range(500, 530)]
    misspelled = [
        generate_toxic_text(seed, ("nincompooop", "bl0ckhead", "scoundrelz"))
        for seed in range(500, 530)
    ]
    assert max(scores(spark, model, clean)) < 0.3
    assert min(scores(spark, model, toxic + misspelled)) > 0.7


def test_long_text_is_scored_without_truncation(spark, model):
    clean_score, toxic_score = scores(
        spark, model, [generate_text(1, 60_000), generate_toxic_text(1, length=60_000)]
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_training_updates_all_ngram_embeddings_and_softmax_weights(model):
    buckets, _ = SubwordHasher().of(pa.array([text for _, text in TRAINING_TEXTS]))
    assert (
        model.buckets.tolist() == sorted(set(buckets))
        and np.abs(model.embeddings).max(axis=1).min() > 0
    )
    untrained = toxicity._optimize(
        pa.array([], pa.string()), np.zeros(0, int), TrainingConfig()
    )
    assert not np.allclose(model.weights, untrained.weights, atol=1e-3)


def compute_reference_probabilities(
    model: ToxicityModel, ngram_ids: list[int]
) -> np.ndarray:
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings.astype(float)))
    mean = sum(
        (embeddings.get(ngram_id, 0) for ngram_id in ngram_ids),
        np.zeros(len(model.weights)),
    ) / max(len(ngram_ids), 1)
    exp_logits = np.exp(mean @ model.weights + model.bias)
    return exp_logits / exp_logits.sum()


def test_score_matches_softmax_of_mean_embedding_at_any_length(spark, model):
    texts = [
        "",
        "a",
        "you blockhead",
        "you blockhead " * 900,
        generate_toxic_text(1),
        generate_text(2, 3000),
    ]
    hasher = SubwordHasher()
    expected = [
        compute_reference_probabilities(model, hasher.of(pa.array([text]))[0].tolist())[
            1
        ]
        for text in texts
    ]
    assert scores(spark, model, texts) == pytest.approx(expected, rel=1e-4)
    assert expected[2] == pytest.approx(expected[3]) and expected[2] > 0.7


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    hasher = SubwordHasher()
    texts = ["ab abc", "", "abc cd cd", "x"]
    labels = np.array([1, 0, 0, 1])
    sample_weights = np.array([1, 2, 0.5, 3])
    bags = Bags.of(hasher, pa.array(texts))
    model = ToxicityModel(
        bags.rows,
        rng.normal(size=(len(bags.rows), 3)),
        rng.normal(size=(3, 2)),
        rng.normal(size=2),
    )
    ngram_ids = [hasher.of(pa.array([text]))[0].tolist() for text in texts]

    def compute_loss() -> float:
        return -sample_weights @ [
            np.log(compute_reference_probabilities(model, ids)[label])
            for ids, label in zip(ngram_ids, labels)
        ]

    gradients = model.gradients(
        replace(bags, rows=np.arange(len(bags.rows))), labels, sample_weights
    )
    for params, gradient in zip(
        (model.embeddings, model.weights, model.bias), gradients
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert scores(spark, loaded, [generate_toxic_text(1), "kind"]) == scores(
        spark, model, [generate_toxic_text(1), "kind"]
    )


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_documents()))
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 < row.toxicity < 0.3 for row in scored_rows
    )
    assert (
        len({row.toxicity for row in scored_rows if not (row.text or "").strip()}) == 1
    )
    mixed_df = add_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (7, generate_toxic_text(7))])
    )
    assert drop_toxic(mixed_df, model, 0.7).collect() == docs_df.collect()
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "wanted"), [([], 0.5), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, wanted):
    model = train_toxicity(
        documents(spark, TRAINING_TEXTS[:9] if labels else []),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert scores(spark, model, [None, generate_toxic_text(3)]) == pytest.approx(
        [wanted] * 2, abs=0.01
    )


def test_training_sample_respects_per_class_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        toxicity,
        "_optimize",
        lambda texts, labels, _: samples.append((texts.to_pylist(), labels)),
    )
    docs_df = documents(spark, TRAINING_TEXTS)
    labels_df = make_df(spark, LABELS_SCHEMA, TRAINING_LABELS)
    train_toxicity(docs_df, labels_df, TrainingConfig(max_examples_per_class=40))
    train_toxicity(docs_df, labels_df, TrainingConfig(max_characters_per_class=9000))
    assert np.bincount(samples[0][1]).tolist() == [40, 40]
    texts, classes = samples[1]
    assert all(
        8000 < char_count <= 9000
        for char_count in np.bincount(classes, list(map(len, texts)))
    )
    assert set(texts) <= {text for _, text in TRAINING_TEXTS}


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def run_report(label_fn) -> list:
        labels = [(n, None, label_fn(n, toxic)) for n, toxic in TRAINING_LABELS]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=TRAINING_TEXTS, labels=labels
        )
        return toxicity_scores(spark, data_dir).collect()

    flipped = run_report(
        lambda n, toxic: 1 - toxic if zlib.crc32(str(n).encode()) % 3 == 1 else toxic
    )
    assert_same_rows(flipped, run_report(lambda _, toxic: toxic))


def test_report_is_accurate_on_held_out_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")}
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.7
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.03
