"""Logistic regression on hashed string features, shared by the supervised learning jobs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    flatten,
    floor,
    lit,
    log2,
    transform,
)

from filingscope.operators.rows import settings_table
from filingscope.sources.files import materialize

HASHED_FEATURES = 1 << 15
HELD_OUT_EVERY = 4


def is_holdout(key: str) -> Column:
    """Flag the 25% of keys that are held out from training for evaluation."""
    return (col(key) % HELD_OUT_EVERY == 0).alias("held_out")


def feature(name: str, *values: Column | str) -> Column:
    """Build a binary feature name by concatenating ``name`` and ``values``."""
    return concat_ws("|", lit(name), *values)


def log2_bucket(count: Column | str) -> Column:
    """Bucket a count on a log2 scale: 1, 2-3, 4-7 and so on."""
    return log2(count).cast("int")


def ratio_bucket(ratio: Column) -> Column:
    return floor(ratio * 10)


def add_feature_crosses(group_col: str, features: Column) -> Column:
    """Return the features plus their crosses with ``group_col``, so the model can learn per-group weights."""
    return flatten(
        transform(features, lambda name: array(name, concat_ws("|", group_col, name)))
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="features",
        outputCol="hashed",
        numFeatures=HASHED_FEATURES,
        binary=True,
    ).transform(df)


def train(
    examples: DataFrame, label_col: str, path: str, reg_param: float = 1e-3
) -> LogisticRegressionModel:
    """Fit and save a model that predicts the boolean ``label_col`` from ``features``, an array of feature names.

    Duplicate examples are aggregated into one weighted row, so each optimizer iteration scans far less data.
    """
    # Add one empty example per class so that fitting works with few labels, a single class or no labels.
    prior = [{"features": [], "label": False}, {"features": [], "label": True}]
    weighted_examples = (
        examples.select("features", col(label_col).alias("label"))
        .union(
            settings_table(
                examples.sparkSession, prior, "features array<string>, label boolean"
            )
        )
        .groupBy("features", col("label").cast("double").alias("label"))
        .count()
        .sortWithinPartitions("features", "label")
    )
    estimator = LogisticRegression(
        featuresCol="hashed",
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    estimator.fit(_hash_features(materialize(weighted_examples))).save(path)
    # Reload: the fitted model serializes its session into every task, which fails once the session has used observe().
    return LogisticRegressionModel.load(path)


def with_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the positive-class ``probability`` column. Load saved models with ``LogisticRegressionModel.load``."""
    predictions = model.transform(_hash_features(df))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
