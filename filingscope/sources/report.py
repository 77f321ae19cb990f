"""Text report for a run: an untruncated PASS or FAIL entry per label, plus accuracy per company and year.

Pages are separated by a blank line. Each company and year has one page, or consecutive pages if its label count
exceeds ``ENTRIES_PER_PAGE``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from filingscope.operators.scoring import accuracy_pct, tallies
from filingscope.operators.skew import salted_join
from filingscope.sources.files import check_replaceable
from filingscope.sources.schemas import RUN_KEY

ENTRIES_PER_PAGE = 10_000
_HEADING_PATTERN = r"(?d)\A== (.*) (-?[0-9]+) ==\n"
_ENTRY_PATTERN = r"(?dm)^(?:\[.*\n.*\n|Overall).*"


def _replace_line_breaks(field: str) -> Column:
    return regexp_replace(coalesce(field, lit("")), r"[\r\n]", " ")


def render_report_pages(results: DataFrame) -> DataFrame:
    """Render materialized results as one row per report ``page``, in order."""
    entry = format_string(
        "[%s] %s\n    Ground Truth     : %s\n    Extracted Values : %s",
        when(col("match"), "PASS").otherwise("FAIL"),
        *map(_replace_line_breaks, ("variable", "ground_truth", "extracted_values")),
    )
    entries = results.select(
        *RUN_KEY,
        "variable",
        entry.alias("entry"),
        monotonically_increasing_id().alias("line"),
    )
    scores = (
        results.groupBy(*RUN_KEY)
        .agg(*tallies())
        .withColumn("pages", ceil(col("total") / ENTRIES_PER_PAGE))
    )
    pages = (
        salted_join(entries, scores, RUN_KEY)
        .groupBy(*scores.columns, (col("line") % col("pages")).alias("number"))
        .agg(
            sort_array(collect_list(struct("variable", "entry")))["entry"].alias(
                "entries"
            )
        )
    )
    quoted_company = regexp_replace(to_json(array("company")), r"\A\[|\]\z", "")
    heading = format_string("== %s %d ==", quoted_company, "year")
    footer = format_string(
        "Overall accuracy: %d/%d (%.1f%%)", "matched", "total", accuracy_pct()
    )
    # A multi-page group gets a separate footer page, because its last page of entries may be empty.
    footer_pages = scores.filter(col("pages") > 1).withColumn("number", col("pages"))
    has_footer = (col("pages") == 1) | (col("number") == col("pages"))
    text = concat_ws("\n", heading, "entries", when(has_footer, footer))
    sorted_pages = pages.unionByName(footer_pages, allowMissingColumns=True).orderBy(
        *RUN_KEY, "number"
    )
    return sorted_pages.select(text.alias("page"))


def write_report(results: DataFrame, path: str) -> None:
    """Write the report as UTF-8 text files ordered by file name, overwriting any previous report."""
    check_replaceable(results.sparkSession, path, ".txt")
    render_report_pages(results).write.mode("overwrite").text(path, lineSep="\n\n")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a saved report into one ``company, year, entry`` row per entry."""
    company, year = (
        regexp_extract("value", _HEADING_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = spark.read.text(path, lineSep="\n\n").select(
        from_json(format_string("[%s]", company), "array<string>")[0].alias("company"),
        year.cast("int").alias("year"),
        regexp_extract_all("value", lit(_ENTRY_PATTERN), 0).alias("entries"),
    )
    return parsed_pages.select(*RUN_KEY, explode("entries").alias("entry"))
