from collections import Counter

from pyspark.sql.functions import array_join

from filingscope.llm.quality import Rule, evaluate_quality, filter_by_quality
from filingscope.llm.queries import quality_verdicts
from filingscope.llm.tables import read_table
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    assert_native_plan,
    run_sql_definition,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def compute_reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference_on_edge_cases(spark):
    rows = make_edge_case_documents() + [
        (1, "a b c x a b c"),
        (2, "a a a"),
        (3, "ab c d a bc d"),
        (4, "spam and eggs " * 50_000),
    ]
    counts = evaluate_quality(add_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "quality.counts.*"
    )
    actual = counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        actual, [(row[0], *compute_reference_counts(row[1])) for row in rows]
    )


def test_each_default_rule_flags_only_its_target_violation(spark):
    lines = [generate_text(seed, 10) for seed in range(10)]
    texts = {
        "": "\n".join(lines),
        "too_short": generate_text(0, 49),
        "repeated_phrases": f"{generate_text(0, 30)} " * 2,
        "word_length": " ".join(f"the {'x' * 30}{n}" for n in range(40)),
        "symbols": " ## ".join(lines),
        "few_stop_words": " ".join(f"item{n}" for n in range(60)),
        "repeated_lines": "\n".join([generate_text(0, 200)] + ["more"] * 9),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "cut_off_lines": "… \n".join(lines),
    }
    evaluated = evaluate_quality(documents(spark, list(enumerate(texts.values()))))
    assert [
        row[0] for row in evaluated.select(array_join("quality.failed", ",")).collect()
    ] == list(texts)


def test_filter_uses_inclusive_bounds_and_leaves_rows_unmodified(spark):
    docs = add_conflicting_columns(
        documents(
            spark, [(1, "a# b"), (1, "a# b"), (2, "a# b#"), (None, None), (4, "a b c")]
        )
    )
    rules = [
        Rule("symbols", "n_symbols", per="n_words", most=0.5),
        Rule("long", "n_words", most=2),
    ]
    assert filter_by_quality(docs, rules).collect() == [
        row for row in docs.collect() if row.doc_id in (1, None)
    ]
    assert filter_by_quality(docs, []).count() == 5
    assert (
        filter_by_quality(docs).isEmpty()
        and evaluate_quality(documents(spark, [])).isEmpty()
    )


def test_rules_run_in_single_pass_with_built_in_functions(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    plan = get_executed_plan(
        evaluate_quality(docs).select("quality.counts.*", "quality.failed")
    )
    assert_native_plan(plan)
    assert "Exchange" not in plan and plan.count("sort_array") == 1


def test_quality_verdicts_match_sql_and_sample_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert_same_rows(
        verdicts.drop("kept", "failed_rules"),
        run_sql_definition(sample_dir, "quality_counts"),
    )
    labelled = verdicts.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept and row.base_failed for row in labelled)
    assert sum(
        row.kept != row.quality for row in labelled if not row.base_failed
    ) <= 0.01 * len(labelled)
