"""Jobs that score the logged replies against the labels and publish the results."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    percentile,
    posexplode_outer,
    try_divide,
    when,
    xxhash64,
)

from filingscope.actions import run_concurrently
from filingscope.functions.matrices import to_vectors
from filingscope.functions.values import canonical, classify_value
from filingscope.inputs import DEFAULT_CUTOFF, Inputs, before
from filingscope.operators.replies import with_parsed_reply
from filingscope.operators.resolve import unlabelled_requested_runs
from filingscope.operators.rows import settings_table
from filingscope.operators.scoring import (
    accuracy_pct,
    overall_accuracy,
    score_latest_replies,
    tallies,
)
from filingscope.operators.skew import salted_join
from filingscope.sources.exports import read_csv_records, write_results_csv
from filingscope.sources.files import (
    ensure_parallelism,
    materialize,
    output_folder,
    report_folder,
    save,
    write_json,
)
from filingscope.sources.schemas import (
    CASE_KEY,
    RESULT_COLUMNS,
    RESULTS_SCHEMA,
    RUN_KEY,
)
from filingscope.stores.batches import GroupTable


def score_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each label against the latest reply for its company, year and variable.

    Overwrites the results CSV, and reports the accuracy and the runs that have replies but no labels.
    """
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    report_path = report_folder(output_path, "runs")
    results = save(
        inputs.reply_scores.select(*RESULT_COLUMNS), f"{report_path}/results"
    )
    run_concurrently(
        spark,
        lambda: write_results_csv(results, f"{output_path}/results_csv"),
        lambda: save(
            unlabelled_requested_runs(
                inputs.replies.select(*RUN_KEY).distinct(), inputs.labels
            ),
            f"{report_path}/rejected",
        ),
        lambda: write_json(
            spark, f"{report_path}/summary.json", overall_accuracy(results)
        ),
    )
    return results


def results_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export with the scored replies, and count the occurrences of each raw CSV record."""
    path = f"{output_folder(spark, out_dir)}/results_csv"
    write_results_csv(Inputs(spark, data_dir).reply_scores, path)
    return (
        read_csv_records(spark, path).groupBy("record").agg(count("*").alias("copies"))
    )


def rescore_runs(
    table: GroupTable, labels: DataFrame, replies: DataFrame, new_replies: DataFrame
) -> None:
    """Replace the results of the runs that have ``new_replies``, scoring each from all its ``replies``."""
    table.write(
        score_latest_replies(
            labels, replies, only=new_replies.select(*RUN_KEY).distinct()
        )
    )


def results_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Load a persistent results table as of ``cutoff``, then rescore and upsert only the runs with newer replies.

    ``written_in`` is 1 for rows from the initial load and 2 for rescored rows.
    """
    inputs = Inputs(spark, data_dir)
    table = GroupTable(
        spark, f"{output_folder(spark, out_dir)}/results", RESULTS_SCHEMA, RUN_KEY
    )
    is_before_cutoff = before("replied_at", cutoff)
    table.write(
        score_latest_replies(inputs.labels, inputs.replies.filter(is_before_cutoff)),
        batch=1,
    )
    rescore_runs(
        table, inputs.labels, inputs.replies, inputs.replies.filter(~is_before_cutoff)
    )
    return table.read().select(
        *RESULT_COLUMNS, least("batch", lit(2)).alias("written_in")
    )


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical form, used for matching, of every distinct label and extracted value."""
    inputs = Inputs(spark, data_dir)
    extracted = with_parsed_reply(
        ensure_parallelism(inputs.replies, "reply_id")
    ).select(explode("values").alias("value"))
    values = inputs.labels.select("value").union(extracted).dropna().distinct()
    return values.withColumn("form", canonical("value")).select(
        col("value").alias("raw_value"),
        classify_value(col("form")).alias("kind"),
        col("form.number").alias("norm_number"),
        col("form.text").alias("norm_text"),
    )


def result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a PASS or FAIL row for every label, with the expected and extracted values and the score of its run."""
    results = materialize(Inputs(spark, data_dir).reply_scores.select(*RESULT_COLUMNS))
    return salted_join(
        results, results.groupBy(*RUN_KEY).agg(*tallies()), RUN_KEY
    ).select(
        *CASE_KEY,
        when(col("match"), "PASS").otherwise("FAIL").alias("status"),
        coalesce("ground_truth", lit("")).alias("expected"),
        "extracted_values",
        concat_ws("/", "matched", "total").alias("run_score"),
    )


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matched labels, total labels and accuracy by run, by variable, by year and overall."""
    group_cols = {
        "run": concat_ws("_", *RUN_KEY),
        "variable": coalesce("variable", lit("")),
        "year": col("year").cast("string"),
        "all": lit("all"),
    }
    levels = create_map(
        *[
            expr
            for level, group_col in group_cols.items()
            for expr in (lit(level), group_col)
        ]
    )
    matches_by_level = Inputs(spark, data_dir).reply_scores.select(
        explode(levels).alias("level", "group_name"), "match"
    )
    # This placeholder does not affect the counts, but keeps the overall row in the report when there are no results.
    placeholder = settings_table(
        spark,
        [{"level": "all", "group_name": "all"}],
        "level string, group_name string",
    )
    return (
        matches_by_level.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("level", "group_name")
        .agg(*tallies())
        .select("*", accuracy_pct())
    )


def accuracy_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a 95% confidence interval for each variable's accuracy with the Poisson bootstrap.

    Whole companies are resampled because their labels are correlated. Each gets a Poisson(1) weight, so no task needs
    to see them all. Companies with the same matched and total counts are interchangeable and are sampled as a group.
    """

    def sample_weights(seeds: pa.Array, company_counts: pa.Array) -> pa.Array:
        rngs = (np.random.default_rng(value % 2**64) for value in seeds.to_pylist())
        return to_vectors(
            np.array(
                [
                    rng.poisson(n, resamples)
                    for rng, n in zip(rngs, company_counts.to_pylist())
                ]
            )
        )

    def weighted_accuracy(weight_col: str) -> Column:
        return try_divide(
            F.sum(col(weight_col) * col("matched")),
            F.sum(col(weight_col) * col("total")),
        )

    results = Inputs(spark, data_dir).reply_scores.dropna(subset=["variable"])
    per_company = results.groupBy("variable", "company").agg(*tallies())
    company_groups = materialize(
        per_company.groupBy("variable", "matched", "total").agg(
            count("*").alias("companies")
        )
    )
    weights = arrow_udf(sample_weights, "array<bigint>")(
        xxhash64(lit(seed), "variable", "matched", "total"), "companies"
    )
    bounds = (
        company_groups.select("*", posexplode_outer(weights).alias("resample", "drawn"))
        .groupBy("variable", "resample")
        .agg(weighted_accuracy("drawn").alias("accuracy"))
        .groupBy("variable")
        .agg(
            percentile("accuracy", 0.025).alias("low"),
            percentile("accuracy", 0.975).alias("high"),
        )
    )
    observed = company_groups.groupBy("variable").agg(
        F.sum("companies").alias("companies"),
        F.sum(col("companies") * col("total")).alias("total"),
        weighted_accuracy("companies").alias("accuracy"),
    )
    widened_bounds = {
        "low": least("low", "accuracy"),
        "high": greatest("high", "accuracy"),
    }
    return observed.join(bounds, "variable").withColumns(widened_bounds)
