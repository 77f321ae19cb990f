"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from filingscope.llm import recipe
from filingscope.llm.jaccard import JaccardJoin
from filingscope.llm.mixing import SourceMixer
from filingscope.llm.quality import filter_by_quality
from filingscope.llm.shingles import Similarity
from filingscope.llm.steps import stored
from filingscope.llm.tables import read_repartitioned_documents
from filingscope.llm.toxicity import drop_toxic
from filingscope.sources.files import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each text is evaluated independently and without truncation, so duplicate rows get the same result. Empty input
    returns no rows. Documents in a language not covered by the stop word lists are also dropped.
    """
    return filter_by_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier is trained on the corpus labels, regardless of upstream filtering.

    Each text is scored independently and without truncation, so duplicate rows get the same result. Empty input
    returns no rows. Null or empty texts are kept unless most labelled texts are toxic.
    """
    return drop_toxic(
        docs, recipe.build_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group (nulls last).

    Texts are compared without truncation. Rows whose text is null, empty or has no words are always kept, even if
    duplicated. Empty input returns no rows.
    """
    return JaccardJoin(docs, Similarity(words=5, least=0.8)).without_duplicates()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix plan. Null is treated as a separate source.

    Texts are not truncated, and those that are null, empty or have no words are never sampled. Duplicate rows are
    sampled individually. Empty input returns no rows.
    """
    mixer = SourceMixer(docs)
    return mixer.mix(recipe.build_mix_plan(mixer))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its token ids and position.

    A text longer than a sequence is split into several segments. A null or empty text produces a segment containing
    only the end token. Duplicate rows are each packed. Empty input returns no rows.
    """
    return recipe.pack_training_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    if not stages:
        return read_repartitioned_documents(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    with scratch_scope(spark) as run_in_outer_scope:
        return run_in_outer_scope(
            stored, stage(spark, _apply_stages(spark, sf_dir, upstream_stages), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's output is written as Parquet and read back by the next.

    Once a stage's output is written, its input and intermediate tables are deleted.
    """
    return _apply_stages(spark, sf_dir, STAGES)
