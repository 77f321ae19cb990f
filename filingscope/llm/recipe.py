"""Corpus preparation settings shared by the reports and the pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from filingscope.llm.mixing import MixPlan, SourceMixer
from filingscope.llm.negatives import mine_hard_negatives
from filingscope.llm.packing import Capacity, pack_documents
from filingscope.llm.tables import read_table
from filingscope.llm.tokenizing import WordEncoder, read_tokenizer
from filingscope.llm.toxicity import ToxicityModel, train_toxicity
from filingscope.llm.urls import ALLOW, BLOCK, UrlRule

SHARDS = 40
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MAX_PASSES = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_CAPACITY = Capacity(tokens=2048)
ANCHOR_ID_MODULUS = 50


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_toxicity_holdout() -> Column:
    """Flag the third of documents, selected by id checksum, whose labels are held out of classifier training."""
    return _in_fold(3, 1)


def is_language_model_holdout() -> Column:
    """Flag the tenth of documents, selected by id checksum, that are held out of language model training."""
    return _in_fold(10, 0)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_mix_plan(mixer: SourceMixer) -> MixPlan:
    """Build the mix plan, assigning ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return mixer.plan(
        dict(zip(mixer.source_sizes, cycle(SOURCE_WEIGHTS))),
        MIX_BUDGET_SHARE,
        MAX_PASSES,
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return pack_documents(
        docs,
        read_tokenizer(TOKENIZER_FILE, tokenizer_dir),
        END_ID,
        SEQUENCE_CAPACITY,
        WordEncoder,
    )


def mine_training_triples(vectors: DataFrame) -> DataFrame:
    """Mine hard negatives from all rows, using rows whose id is a multiple of ``ANCHOR_ID_MODULUS`` as anchors."""
    return mine_hard_negatives(vectors, col("vec_id") % ANCHOR_ID_MODULUS == 0)
