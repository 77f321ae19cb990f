"""How well fingerprints tell a document's edited version from an unrelated document, in built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    lead,
    length,
    lit,
    percentile_approx,
    sha2,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import literal
from filingscope.llm.steps import stored
from filingscope.llm.text import coalesce_empty
from filingscope.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    jaccard_similarity,
)
from filingscope.operators.skew import with_lag

BLOCK_ROWS = 256
_MAX_BLOCKS = 1 << 16


def _id_range_bucket(docs: DataFrame) -> Column:
    """Numbers ranges of ids that hold about equally many rows, however the ids are spread. Null ids come last."""
    blocks = min(docs.count() // BLOCK_ROWS + 1, _MAX_BLOCKS)
    shares = literal([number / blocks for number in range(1, blocks)], "array<double>")
    bounds = (
        docs.agg(percentile_approx("doc_id", shares, 4 * blocks)).first()[0]
        if blocks > 1
        else None
    )
    ends = literal(bounds or [], "array<bigint>")

    def narrow(below: Column, step: Column) -> Column:
        return when(
            get(ends, below + step - 1) < col("doc_id"), below + step
        ).otherwise(below)

    halvings = lit([1 << power for power in reversed(range(blocks.bit_length()))])
    return when(isnull("doc_id"), blocks).otherwise(aggregate(halvings, lit(0), narrow))


def partition_with_overlap(docs: DataFrame) -> DataFrame:
    """The documents in blocks of neighbouring ids, each block with the first document of the next as its ``guest``."""
    rows = docs.select(
        _id_range_bucket(docs).alias("block"), "doc_id", coalesce_empty().alias("text")
    )
    firsts = stored(
        rows.groupBy("block").agg(F.min(struct("doc_id", "text")).alias("first"))
    )
    host = coalesce("previous", lit(firsts.agg(F.max("block")).first()[0]))
    guests = with_lag(firsts, [], ["block"], col("block")).select(
        host, "first.*", lit(True)
    )
    return rows.withColumn("guest", lit(False)).union(guests).repartition("block")


def with_next_document(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """``doc_id, text, fingerprint`` for every row, with the text and fingerprint of the ``next``. Texts move once.

    Rows follow each other by id and then by text, null ids last, and the first follows the last. So a repeated row is
    followed by its copy. A null text is empty, other columns are ignored, and an empty table gives an empty one.
    """
    order = ["guest", "doc_id", "text"]
    blocks = fingerprint_documents(
        partition_with_overlap(docs).sortWithinPartitions("block", *order), winnowing
    )
    following = lead(struct("text", "fingerprint")).over(
        Window.partitionBy("block").orderBy(*order)
    )
    return (
        blocks.withColumn("next", following)
        .filter(~col("guest"))
        .drop("block", "guest")
    )


def _fingerprint_to_hex(fingerprint: str) -> Column:
    return array_join(
        transform(col(fingerprint)["hash"], lambda value: F.hex(value)), " "
    ).alias(fingerprint)


def build_similarity_report(
    paired: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """How much each row of ``with_next_document`` resembles its ``edited`` text, and how much the next document."""
    return paired.withColumn(
        "edited_fingerprint", winnowing.fingerprint("edited")
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        _fingerprint_to_hex("fingerprint"),
        _fingerprint_to_hex("edited_fingerprint"),
        jaccard_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
            "near_edited"
        ),
        jaccard_similarity(col("fingerprint"), col("next.fingerprint")).alias(
            "near_next"
        ),
    )
