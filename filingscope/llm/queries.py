"""Row-level reports of each operator's results on a directory of corpus tables, using the settings in ``recipe``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    regexp_replace,
    when,
)

from filingscope.llm import recipe
from filingscope.llm.archive import ContentArchive
from filingscope.llm.jaccard import JaccardJoin
from filingscope.llm.language_model import LanguageModel
from filingscope.llm.mixing import SourceMixer
from filingscope.llm.quality import BASE_RULES, compile_rules, evaluate_quality
from filingscope.llm.sharding import assign_shards, record_size
from filingscope.llm.shingles import Similarity
from filingscope.llm.steps import stored
from filingscope.llm.tables import read_table, read_repartitioned_documents
from filingscope.llm.text import coalesce_empty
from filingscope.llm.toxicity import score_toxicity
from filingscope.llm.urls import HostReputation, evaluate_urls
from filingscope.llm.warc import describe_records, read_warc, write_warc
from filingscope.operators.skew import HotKeys
from filingscope.sources.files import scratch_folder

_MARKUP = r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*>"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Identical texts share a shard, and shards are balanced by bytes."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), recipe.SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_reputation(spark: SparkSession, data_dir: str) -> HostReputation:
    """Fit host reputation, labelling a page as bad if its visible text fails any quality rule."""
    failed_rules = compile_rules(regexp_replace("html", _MARKUP, "\n"))["failed"]
    is_bad = when(col("html").isNotNull(), F.size(failed_rules) > 0).alias("bad")
    return HostReputation.fit(
        read_table(spark, data_dir, "pages").select("url", is_bad)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, reputation: HostReputation | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed. With a materialized ``reputation``, page content is not read."""
    reputation = reputation or page_reputation(spark, data_dir)
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), reputation, recipe.URL_RULES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether its label was held out of training."""
    return score_toxicity(
        read_repartitioned_documents(spark, data_dir),
        recipe.build_toxicity_model(spark, data_dir),
    ).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = recipe.pack_training_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts, whether it passes the quality filter, and the rules it fails."""
    counts = col("quality.counts")
    failed_rules = col("quality.failed")
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        *[counts[name].alias(name) for name in count_names],
        arrays_overlap(failed_rules, lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (F.size(failed_rules) == 0).alias("kept"),
        array_join(failed_rules, ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    join_key = array("source").alias("pattern")
    mixer = SourceMixer(docs)
    plan = recipe.build_mix_plan(mixer)
    source_rows = [
        ([source], size, plan.targets[source])
        for source, size in mixer.source_sizes.items()
    ]
    sources = stored(
        spark.createDataFrame(
            source_rows, "pattern array<string>, source_size bigint, target double"
        )
    )
    sampled = mixer.draw(plan).select("doc_id", "size", "drawn_for", join_key)
    joined = HotKeys(docs.select(join_key), ["pattern"]).join(sampled, sources)
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * F.size("drawn_for")).alias("taken"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus and under a unigram baseline."""
    docs = read_repartitioned_documents(spark, data_dir)
    is_holdout = recipe.is_language_model_holdout()
    model = LanguageModel.train(docs.filter(~is_holdout), order=3)
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of near-duplicate documents (Jaccard similarity >= 0.9 on three-word shingles)."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), Similarity(words=3, least=0.9)
    ).components()


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it to WARC files, and return each page's record as read back.

    Pass a new directory as ``out_dir`` to keep the ``archive`` and ``warc`` files.
    """
    base_dir = out_dir or scratch_folder(spark)
    archive = ContentArchive(spark, f"{base_dir}/archive")
    archive.add_pages(read_table(spark, data_dir, "pages"))
    write_warc(archive.records(), f"{base_dir}/warc")
    return describe_records(read_warc(spark, f"{base_dir}/warc")).select(
        col("row_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
