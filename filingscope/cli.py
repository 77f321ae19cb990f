"""Command-line interface. Uses the cluster settings under ``spark-submit`` and starts a local session otherwise."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from filingscope.job import ExtractionJob
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import CLIENT_SETTING, get_hosted_models
from filingscope.operators.rows import settings_table
from filingscope.registry import all_jobs
from filingscope.settings import (
    DEFAULT_FILING_TYPE,
    DEFAULT_SPLITS,
    DEFAULT_TOP_K,
    STANDARD_VARIABLES,
    Chunking,
)
from filingscope.sources.catalog import load_catalog
from filingscope.sources.directory_json import read_directory_json
from filingscope.sources.files import report_folder, save
from filingscope.sources.report import render_report_pages
from filingscope.sources.schemas import CATALOG_SCHEMA
from filingscope.stores.landed_corpus import IngestedCorpus

MAX_DISPLAY_ROWS = 50
LOCAL_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": 8,
}
# Spark's default batches of thousands of rows would hold gigabytes of full-length reports per task.
BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 512,
}


def _get_spark_session() -> SparkSession:
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    settings = BATCH_SETTINGS if is_spark_submit else BATCH_SETTINGS | LOCAL_SETTINGS
    builder = SparkSession.builder.appName("filingscope").config(map=settings)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _run_ingestion(options: argparse.Namespace) -> None:
    summary = IngestedCorpus(_get_spark_session(), options.corpus).land(
        options.downloads
    )
    print(
        "Landed:",
        ", ".join(f"{year}/{split}" for year, split in summary.shelves)
        or "nothing new",
    )
    print(
        f"Files: {summary.files}. Filings: {summary.filings}. Bad lines set aside: {summary.bad_lines}."
    )
    if summary.changed_files:
        print(
            f"Files that changed after they landed, and were not read again: {summary.changed_files}."
        )
    if summary.passed_over:
        print(
            f"Files passed over as unfinished, misplaced or compressed twins: {summary.passed_over}."
        )


def _extract(options: argparse.Namespace) -> None:
    settings = {
        "chunking": Chunking(options.chunk_size, options.overlap),
        "top_k": options.top_k,
    }
    settings |= {"splits": options.splits, "buckets": options.buckets}
    spark = _get_spark_session()
    variables = STANDARD_VARIABLES
    if options.catalog:
        variables = load_catalog(
            spark.read.json(
                options.catalog, CATALOG_SCHEMA, multiLine=True, mode="FAILFAST"
            )
        )
    if options.hosted:
        embedder, chat_model = get_hosted_models(spark)
        settings |= {
            "embedder": embedder,
            "extractor": ChatExtractor(chat_model, options.filing_type),
        }
    runs = [
        {"company": company, "year": year}
        for company in options.company
        for year in options.year
    ]
    requests = settings_table(spark, runs, "company string, year int")
    directory = read_directory_json(spark, options.directory)
    filings = IngestedCorpus(spark, options.corpus).requested(requests, options.splits)
    job = ExtractionJob(directory, filings, options.out, variables, **settings)
    job_result = job.run(requests, options.labels, options.strict)
    report_path = job.report(job_result)
    for row in render_report_pages(job_result.results).toLocalIterator():
        print(row.page, end="\n\n")
    for row in job_result.rejected.toLocalIterator():
        print(f"Not scored: {row.company} {row.year} ({row.reason})")
    print(
        "{matched} of {total} labels matched ({accuracy_pct}%).".format(
            **job_result.summary
        )
    )
    print(
        "Models: {embedding_model}, {extraction_model}.".format(**job_result.summary),
        "See",
        report_path,
        job_result.folder,
    )


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.name]
    job_kwargs = json.loads(options.arguments)
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = options.out
    path = report_folder(options.out, f"{options.name}_result")
    save(job(_get_spark_session(), options.data_dir, **job_kwargs), path).show(
        MAX_DISPLAY_ROWS, truncate=40
    )
    print("See", path)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "filingscope", description="Extract values from company filings and score them."
    )
    subparsers = parser.add_subparsers(required=True)

    land_parser = subparsers.add_parser(
        "land", help="add downloaded filings to the corpus that 'extract' reads"
    )
    land_parser.add_argument(
        "downloads",
        help="folder of <year>/<split>.jsonl or <year>/<split>/*.jsonl files",
    )
    land_parser.add_argument(
        "corpus",
        help="folder of the corpus; files that have landed there are not read again",
    )
    land_parser.set_defaults(command=_run_ingestion)

    extract_parser = subparsers.add_parser(
        "extract", help="run the whole job for some companies and years"
    )
    extract_parser.add_argument(
        "--company", nargs="+", required=True, help="tickers, in any letter case"
    )
    extract_parser.add_argument("--year", nargs="+", type=int, required=True)
    extract_parser.add_argument(
        "--directory",
        required=True,
        help="JSON file that lists tickers and filer numbers",
    )
    extract_parser.add_argument(
        "--corpus", required=True, help="folder written by 'land'"
    )
    extract_parser.add_argument(
        "--labels", required=True, help="CSV file headed company,year,variable,value"
    )
    extract_parser.add_argument(
        "--out",
        required=True,
        help="folder for caches and results; reuse it to reuse the work",
    )
    extract_parser.add_argument(
        "--catalog", help="JSON list of variables, in place of the three standard ones"
    )
    extract_parser.add_argument("--splits", nargs="+", default=DEFAULT_SPLITS)
    extract_parser.add_argument("--chunk-size", type=int, default=Chunking.size)
    extract_parser.add_argument("--overlap", type=int, default=Chunking.overlap)
    extract_parser.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)
    extract_parser.add_argument(
        "--buckets",
        type=int,
        help="lay out a new cache and index in so many buckets by filing",
    )
    extract_parser.add_argument(
        "--hosted", action="store_true", help=f"call the models behind {CLIENT_SETTING}"
    )
    extract_parser.add_argument(
        "--filing-type",
        default=DEFAULT_FILING_TYPE,
        help="the form's name in the prompts",
    )
    extract_parser.add_argument(
        "--strict", action="store_true", help="fail if any request cannot be scored"
    )
    extract_parser.set_defaults(command=_extract)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of input tables and store its result"
    )
    run_parser.add_argument(
        "name", choices=all_jobs(), metavar="name", help="see 'list'"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--out", required=True)
    run_parser.add_argument(
        "--arguments", default="{}", help="the job's other arguments as a JSON object"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("filingscope").setLevel(logging.INFO)
    options.command(options)
