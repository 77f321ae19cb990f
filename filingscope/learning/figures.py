"""Train and apply a model that extracts financial figures based on their context words."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    transform,
)

from filingscope.functions.columns import is_finite
from filingscope.functions.values import extract_number
from filingscope.inputs import Inputs
from filingscope.learning.classifier import feature, is_holdout, train, with_probability
from filingscope.operators.chunking import explode_chunks, with_chunks
from filingscope.operators.evidence import NUMBER_START, resolve_labels, word_number
from filingscope.operators.retrieval import FILING_VARIABLE_KEY
from filingscope.operators.rows import (
    cross_join_settings,
    filter_without_pushdown,
    unnest,
)
from filingscope.operators.sieve import semi_join
from filingscope.settings import NET_INCOME, REVENUE
from filingscope.sources.files import (
    materialize,
    output_folder,
    read_json,
    report_folder,
    write_json,
)

WORDS_BEFORE, WORDS_AFTER = 5, 1
THRESHOLD_STEPS = 50


def extract_figure_mentions(filings: DataFrame) -> DataFrame:
    """Extract every finite ``amount`` in each filing, along with its context words.

    ``before`` holds the preceding words, and ``onward`` holds the figure and the words after it. Digits in both are
    masked so that the model learns from the context instead of memorizing the figures.
    """

    def mask_digits(words: Column) -> Column:
        return regexp_replace(lower(words), "[0-9]", "0")

    def build_mention(segment: Column, pos: Column) -> Column:
        # Every segment except the first starts with a figure, so WORDS_BEFORE segments always cover the left context.
        preceding_segments = F.slice(
            "pieces",
            greatest(pos - WORDS_BEFORE, lit(0)) + 1,
            least(pos, lit(WORDS_BEFORE)),
        )
        return struct(
            word_number(substring_index(segment, " ", 1)).alias("amount"),
            mask_digits(
                substring_index(array_join(preceding_segments, " "), " ", -WORDS_BEFORE)
            ).alias("before"),
            mask_digits(substring_index(segment, " ", 1 + WORDS_AFTER)).alias("onward"),
        )

    chunks = explode_chunks(with_chunks(filings), "text").withColumn(
        "pieces", split("text", f" (?={NUMBER_START})")
    )
    mentions = unnest(
        chunks, transform("pieces", build_mention), ["filing_id"], "mention"
    ).select("filing_id", "mention.*")
    return mentions.filter(is_finite(col("amount")))


def build_mention_features() -> Column:
    """Build context features for an ``extract_figure_mentions`` row, crossed with its candidate ``variable``."""

    def build_positional_features(name: str, words: Column) -> Column:
        return transform(words, lambda word, pos: feature(name, "variable", pos, word))

    preceding_words = reverse(split("before", " "))
    bag_of_words = transform(
        preceding_words, lambda word: feature("near", "variable", word)
    )
    return concat(
        build_positional_features("before", preceding_words),
        build_positional_features("onward", split("onward", " ")),
        bag_of_words,
    ).alias("features")


def _find_best_threshold(scored_amounts: DataFrame) -> float:
    """Return the probability threshold that maximizes F1."""
    bucket = floor(col("probability") * THRESHOLD_STEPS)
    histogram = sorted(
        scored_amounts.groupBy(bucket).agg(F.count("*"), count_if("correct")).collect(),
        reverse=True,
    )
    total_positives = sum(positives for _, _, positives in histogram)
    predicted_positives = 0
    true_positives = 0
    best = (0.0, 1.0)
    for bucket_index, count, positives in histogram:
        predicted_positives = predicted_positives + count
        true_positives = true_positives + positives
        best = max(
            best,
            (
                2 * true_positives / (predicted_positives + total_positives),
                bucket_index / THRESHOLD_STEPS,
            ),
        )
    return best[1]


def learned_extractor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variables: Sequence[str] = (REVENUE, NET_INCOME),
) -> DataFrame:
    """Train a model on the labels and extract each labelled filing's figures, without keyword patterns or LLM calls.

    Saves the model and its threshold, and holds out 25% of the filings for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    folder = report_folder(output_folder(spark, out_dir), "figure_extractor")
    labels = resolve_labels(
        inputs.labels.filter(col("variable").isin(*variables)), inputs.resolved
    )
    labelled_figures = labels.select(
        *FILING_VARIABLE_KEY,
        extract_number("value").alias("amount"),
        lit(True).alias("labelled"),
    )
    labelled_figures = filter_without_pushdown(
        labelled_figures, is_finite(col("amount"))
    ).distinct()
    examples = materialize(
        extract_figure_mentions(semi_join(inputs.requested_corpus, labels))
        .join(labelled_figures.select(*FILING_VARIABLE_KEY).distinct(), "filing_id")
        .join(labelled_figures, [*FILING_VARIABLE_KEY, "amount"], "left")
        .select(
            *FILING_VARIABLE_KEY,
            "amount",
            is_holdout("filing_id"),
            isnotnull("labelled").alias("correct"),
            "before",
            "onward",
        )
    ).select("*", build_mention_features())
    model = train(examples.filter("not held_out"), "correct", f"{folder}/model")
    output_cols = [*FILING_VARIABLE_KEY, "amount", "held_out", "correct"]
    scored_amounts = materialize(
        with_probability(examples, model)
        .groupBy(*output_cols)
        .agg(F.max("probability").alias("probability"))
    )
    threshold = _find_best_threshold(scored_amounts.filter("not held_out"))
    write_json(
        spark,
        f"{folder}/extractor.json",
        {"variables": list(variables), "threshold": threshold},
    )
    return scored_amounts.filter(col("probability") >= threshold).select(*output_cols)


def predict_figures(filings: DataFrame, folder: str) -> DataFrame:
    """Predict ``filing_id, variable, amount`` rows using the model that ``learned_extractor`` saved in ``folder``."""
    metadata = read_json(filings.sparkSession, f"{folder}/extractor.json")
    variables = [{"variable": name} for name in metadata["variables"]]
    mentions = cross_join_settings(
        extract_figure_mentions(filings), variables, "variable string"
    )
    predictions = with_probability(
        mentions.select("*", build_mention_features()),
        LogisticRegressionModel.load(f"{folder}/model"),
    )
    return (
        filter_without_pushdown(
            predictions, col("probability") >= metadata["threshold"]
        )
        .select(*FILING_VARIABLE_KEY, "amount")
        .distinct()
    )
