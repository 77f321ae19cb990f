"""Jobs that track each company's extracted financials and business segments year over year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    bool_or,
    col,
    collect_list,
    concat,
    count_distinct,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.functions.identifiers import normalize_cik
from filingscope.functions.patterns import capture_to_end
from filingscope.functions.values import (
    amounts_match,
    amount_in_millions,
    canonical,
    canonical_forms,
    finite_numbers,
    names,
)
from filingscope.inputs import Inputs
from filingscope.models.extractors import usable_pattern
from filingscope.operators.chunking import valid_sections
from filingscope.operators.extraction import offline_forms, offline_values
from filingscope.operators.replies import latest_replies
from filingscope.operators.resolve import filter_to_run_years
from filingscope.operators.retrieval import FILING_VARIABLE_KEY, rank_filings
from filingscope.operators.rows import (
    cross_join_settings,
    filter_without_pushdown,
    unnest,
)
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import salted_join
from filingscope.settings import NET_INCOME, REVENUE, SEGMENT
from filingscope.sources.catalog import load_catalog
from filingscope.sources.files import (
    ensure_parallelism,
    materialize,
    output_folder,
    report_folder,
    save,
)
from filingscope.sources.schemas import CASE_KEY, RUN_KEY

_FISCAL_YEAR = "(?i)fiscal ([0-9]{4})(?![0-9])"


def _prior_year_value(value_col: str, *partition_cols: str) -> Column:
    """Return the prior year's value, or null if that year is missing. Assumes one row per key and year."""
    window = Window.partitionBy(*partition_cols).orderBy("year")
    return when(
        lag("year").over(window) + 1 == col("year"), lag(value_col).over(window)
    )


def financial_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return revenue, net income, net margin, revenue growth and segment count by company and year."""
    replies = Inputs(spark, data_dir).replies
    # Replies for other variables only show that the run exists, so null their bodies to skip shuffling and parsing.
    body = when(col("variable").isin(REVENUE, NET_INCOME, SEGMENT), col("body"))
    latest = latest_replies(replies.withColumn("body", body)).select(
        *CASE_KEY, canonical_forms("values").alias("forms")
    )

    def pivot_variable(variable: str, value: Column) -> Column:
        return F.max(when(col("variable") == variable, value))

    first_number = get(finite_numbers(col("forms")), 0)
    financials = latest.groupBy(*RUN_KEY).agg(
        pivot_variable(REVENUE, first_number).alias("revenue"),
        pivot_variable(NET_INCOME, first_number).alias("net_income"),
        coalesce_zero(pivot_variable(SEGMENT, size(names(col("forms"))))).alias(
            "segments"
        ),
    )
    ratios = {
        "net_margin": try_divide("net_income", "revenue"),
        "revenue_growth": try_divide("revenue", _prior_year_value("revenue", "company"))
        - 1,
    }
    return save(
        financials.withColumns(ratios),
        report_folder(output_folder(spark, out_dir), "financial_panel"),
    )


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business segments that each company added or dropped between consecutive years."""
    latest = latest_replies(
        Inputs(spark, data_dir).replies.filter(col("variable") == SEGMENT)
    )
    yearly_segments = latest.select(
        *RUN_KEY, names(canonical_forms("values")).alias("now")
    )

    def diff_segments(left_col: str, right_col: str, change_type: str) -> Column:
        difference = array_except(left_col, right_col)
        return transform(
            difference,
            lambda name: struct(
                name.alias("segment"), lit(change_type).alias("change")
            ),
        )

    return (
        yearly_segments.withColumn("before", _prior_year_value("now", "company"))
        .filter((size("now") > 0) & (size("before") > 0))
        .select(
            *RUN_KEY,
            inline(
                concat(
                    diff_segments("now", "before", "added"),
                    diff_segments("before", "now", "dropped"),
                )
            ),
        )
    )


def prior_year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that reports for consecutive years share at least one extracted number.

    Each report repeats the prior year's figures, so this check needs no labels.
    """
    inputs = Inputs(spark, data_dir)
    variables = [
        variable
        for variable in inputs.variables
        if variable.name in (REVENUE, NET_INCOME)
    ]
    financials = rank_filings(inputs.chosen_filings, variables).select(
        *FILING_VARIABLE_KEY, finite_numbers(offline_forms()).alias("now")
    )
    with_prior_year = inputs.per_run(financials).withColumn(
        "before", _prior_year_value("now", "company", "variable")
    )
    counts = with_prior_year.filter(isnotnull("before")).select(
        *CASE_KEY,
        size("now").alias("current_values"),
        size("before").alias("previous_values"),
        size(array_intersect("now", "before")).alias("shared_values"),
    )
    status = (
        when(least("current_values", "previous_values") == 0, "unknown")
        .when(col("shared_values") > 0, "linked")
        .otherwise("disjoint")
    )
    return counts.withColumn("verdict", status)


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values extracted from a filer's other filings for a requested year but not from the selected filing.

    The end-to-end job reads only the filing that a request resolves to, so it misses these restatements and additions.
    The other filings are matched on normalized CIK and may come from any split.
    """
    inputs = Inputs(spark, data_dir)
    join_keys = ["filer", "year"]
    selected = inputs.resolved.select(
        normalize_cik("cik").alias("filer"), "year", col("filing_id").alias("chosen_id")
    )
    filings = filter_to_run_years(inputs.filings, inputs.resolved, splits=None)
    related = salted_join(
        filings.select("filing_id", normalize_cik("cik").alias("filer"), "year"),
        selected.distinct(),
        join_keys,
    )
    is_selected = col("filing_id") == col("chosen_id")
    filings_to_compare = related.filter(~is_selected).withColumn(
        "filing_id", explode(array("filing_id", "chosen_id"))
    )
    filings_to_compare = materialize(filings_to_compare.distinct())
    rankings = rank_filings(
        semi_join(ensure_parallelism(filings, "filing_id"), filings_to_compare),
        inputs.variables,
    )
    return (
        unnest(rankings, offline_values(), FILING_VARIABLE_KEY, "value")
        .join(filings_to_compare, "filing_id")
        .groupBy(*join_keys, "variable", "chosen_id", canonical("value").alias("form"))
        .agg(
            F.min("value").alias("value"),
            F.min("filing_id").alias("stated_in"),
            count_distinct("filing_id").alias("filings"),
            bool_or(is_selected).alias("is_read"),
        )
        .filter(isnotnull("form") & ~col("is_read"))
        .select(
            *join_keys,
            "variable",
            "value",
            col("chosen_id").alias("first_filing_id"),
            "stated_in",
            "filings",
        )
    )


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last reported revenue and net income by company and fiscal year, flagging restatements.

    Each amount is assigned to the fiscal year named in its sentence. If a report has several amounts for the same
    variable and fiscal year, the first is used.
    """
    inputs = Inputs(spark, data_dir)
    group_keys = ["variable", "fiscal_year"]
    patterns = [
        {"variable": variable.name, "pattern": capture_to_end(pattern)}
        for variable in load_catalog(
            inputs.catalog.filter(col("variable").isin(REVENUE, NET_INCOME))
        )
        if (pattern := usable_pattern(spark, variable.pattern))
    ]
    sentences = flatten(
        transform(
            valid_sections(inputs.filings)["text"], lambda text: split(text, r"\. ")
        )
    )
    fiscal_year_sentences = F.filter(
        sentences, lambda sentence: sentence.rlike(_FISCAL_YEAR)
    )
    sentences_df = unnest(
        inputs.chosen_filings, fiscal_year_sentences, ["filing_id"], "sentence"
    )
    amounts = array_compact(
        transform(regexp_extract_all("sentence", "pattern", 1), amount_in_millions)
    )
    mentions = cross_join_settings(
        sentences_df, patterns, "variable string, pattern string"
    ).select(
        *FILING_VARIABLE_KEY,
        "pos",
        regexp_extract("sentence", _FISCAL_YEAR, 1).cast("int").alias("fiscal_year"),
        get(amounts, 0).alias("amount"),
    )
    first_amount = min_by("amount", "pos").alias("amount")
    reported_amounts = (
        filter_without_pushdown(mentions, isnotnull("amount"))
        .groupBy("filing_id", *group_keys)
        .agg(first_amount)
    )
    # Each company has one report per year, so the collected list stays small.
    history = sort_array(collect_list(struct("year", "amount"))).alias("history")
    first_and_last = {
        "first": element_at("history", 1),
        "last": element_at("history", -1),
    }
    return (
        inputs.per_run(reported_amounts)
        .groupBy("company", *group_keys)
        .agg(history)
        .select(
            "company",
            *group_keys,
            size("history").cast("bigint").alias("reports"),
            *[
                report[field].alias(f"{prefix}_{field}")
                for prefix, report in first_and_last.items()
                for field in ("year", "amount")
            ],
            exists(
                "history",
                lambda report: ~amounts_match(
                    report["amount"], first_and_last["first"]["amount"]
                ),
            ).alias("restated"),
        )
    )
