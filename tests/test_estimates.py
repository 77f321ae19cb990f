"""Validate sketches, confidence intervals and samples against exact counts."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from filingscope.plans.corpus import approx_section_lengths, approx_vocabulary
from filingscope.plans.labels import review_sample
from filingscope.plans.replies import approx_frequent_values
from filingscope.plans.scoring import accuracy_intervals
from tests.helpers import assert_same_rows, run_sql_definition, read_table, write_tables


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write synthetic filings and replies whose word and answer cardinality far exceeds sketch capacity."""
    texts = [
        " ".join(f"w{n * 500 + i}" for i in range(40 + n * n // 30)) for n in range(300)
    ]
    filings = [
        {"filing_id": n, "year": 2020 + n % 2, "section_1": text}
        for n, text in enumerate(texts)
    ]
    answers = [
        [
            "Stock",
            "stock ",
            f"often {n % 2}",
            f"some {n % 9}",
            *(f"a{n} b{m}" for m in range(30)),
        ]
        for n in range(2000)
    ]
    replies = [
        (
            n,
            n,
            f"C{n}",
            2020,
            "v",
            "m",
            json.dumps({"values": values}),
            None,
            1,
            1,
            1,
            datetime(2024, 3, 1),
        )
        for n, values in enumerate(answers)
    ]
    return write_tables(
        tmp_path_factory.mktemp("varied"), filings=filings, model_replies=replies
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "varied_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_retained_texts(data_dir: str) -> dict[tuple, list[str]]:
    year_by_filing = {
        row["filing_id"]: row["year"] for row in read_table(data_dir, "filings")
    }
    texts = defaultdict(list)
    for row in run_sql_definition(data_dir, "clean_sections").to_pylist():
        if row["kept"]:
            texts[year_by_filing[row["filing_id"]], row["section"]].append(row["text"])
    return texts


def test_length_quantiles_have_at_most_one_percent_rank_error(spark, data_dir):
    texts = get_retained_texts(data_dir)
    rows = approx_section_lengths(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(texts)
    for row in rows:
        lengths = np.array([len(text.split()) for text in texts[row[:2]]])
        assert (row.sections, row.max_words) == (len(lengths), lengths.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            assert estimate in lengths
            assert (
                np.mean(lengths < estimate) <= quantile + 0.01
                and np.mean(lengths <= estimate) >= quantile - 0.01
            )


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir):
    texts = get_retained_texts(data_dir)
    rows = sorted(approx_vocabulary(spark, data_dir).collect())
    cumulative_vocab = defaultdict(set)
    assert [row[:2] for row in rows] == sorted(texts)
    for row in rows:
        tokens = re.findall("[a-z0-9]+", " ".join(texts[row[:2]]).lower())
        cumulative_vocab[row.section].update(tokens)
        assert row.tokens == len(tokens)
        assert row[-2:] == pytest.approx(
            (len(set(tokens)), len(cumulative_vocab[row.section])), rel=0.05, abs=2
        )


def test_approx_frequent_values_includes_all_frequent_and_no_rare_values(
    spark, data_dir
):
    estimates = {
        row[:2]: row for row in approx_frequent_values(spark, data_dir).collect()
    }
    for variable, value, count, total in map(
        dict.values, run_sql_definition(data_dir, "text_answer_counts").to_pylist()
    ):
        row = estimates.pop((variable, value), None)
        if row:
            assert (
                row.total == total
                and count >= 0.005 * total
                and abs(row.occurrences - count) <= 0.005 * total
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_accuracy_intervals_match_company_level_bootstrap(spark, data_dir):
    matches_by_variable = defaultdict(lambda: defaultdict(list))
    for row in run_sql_definition(data_dir, "score_replies").to_pylist():
        matches_by_variable[row["variable"]][row["company"]].append(row["match"])
    rows = accuracy_intervals(spark, data_dir).collect()
    assert {row.variable for row in rows} == set(matches_by_variable) - {None}
    for row in rows:
        company_counts = np.array(
            [
                (sum(matches), len(matches))
                for matches in matches_by_variable[row.variable].values()
            ]
        )
        matched, total = company_counts.sum(axis=0)
        assert row[1:4] == (len(company_counts), total, pytest.approx(matched / total))
        assert 0 <= row.low <= row.accuracy <= row.high <= 1
        if len(company_counts) >= 20:
            resampled = (
                np.random.default_rng(1)
                .choice(company_counts, (20_000, len(company_counts)))
                .sum(axis=1)
            )
            bounds = (
                np.quantile(
                    resampled[:, 0] / resampled[:, 1], [0.005, 0.06, 0.94, 0.995]
                )
                + [-0.005, 0.005] * 2
            )
            assert (
                bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
            )


def test_review_sample_draws_equal_strata_of_unlabelled_extractions(spark, data_dir):
    labelled_keys = {
        tuple(row.values())[:3] for row in read_table(data_dir, "ground_truth")
    }
    columns = ["reply_id", "model", "company", "year", "variable", "extracted_values"]
    latest_replies = [
        tuple(map(row.get, columns))
        for row in run_sql_definition(data_dir, "latest_replies").to_pylist()
        if row["answers"]
    ]
    candidates = {row for row in latest_replies if row[2:5] not in labelled_keys}
    stratum_sizes = Counter((row[1], row[4]) for row in candidates)
    rows = review_sample(spark, data_dir).collect()
    assert len({row[:-1] for row in rows} & candidates) == len(rows)
    assert Counter((row.model, row.variable) for row in rows) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row.weight == max(stratum_sizes[row.model, row.variable] / 20, 1)
        for row in rows
    )


@pytest.mark.parametrize("job", [review_sample, accuracy_intervals])
def test_random_results_depend_on_seed_but_not_row_order(
    spark, sample_dir, tmp_path, job
):
    reversed_tables = {
        name: read_table(sample_dir, name)[::-1]
        for name in ("model_replies", "ground_truth")
    }
    baseline = job(spark, sample_dir).collect()
    assert_same_rows(job(spark, write_tables(tmp_path, **reversed_tables)), baseline)
    assert sorted(job(spark, sample_dir, seed=1).collect()) != sorted(baseline)
