import csv
import json
from datetime import datetime
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, length, raise_error, rand, when

from filingscope.plans.directory import current_directory, merge_downloads
from filingscope.plans.indexing import chunk_filings, chunk_index_merge
from filingscope.plans.labels import label_table, merge_label_lines
from filingscope.plans.scoring import results_upsert
from filingscope.sources import report
from filingscope.sources.corpus import land_corpus, read_corpus
from filingscope.sources.directory_json import validate_downloads
from filingscope.sources.exports import read_csv_records, write_results_csv
from filingscope.sources.files import materialize, shared_folder
from filingscope.sources.label_csv import HEADER, validate_uploads, read_label_csv
from filingscope.sources.schemas import (
    DIRECTORY_SCHEMA,
    DOWNLOADS_SCHEMA,
    FILINGS_SCHEMA,
    LABELS_SCHEMA,
    RESULT_COLUMNS,
    RESULTS_SCHEMA,
    UPLOADS_SCHEMA,
)
from filingscope.stores import batches
from filingscope.stores.batches import BatchTable, GroupTable, UpsertTable
from filingscope.stores.filing_cache import FilingCache
from tests.helpers import assert_same_rows, make_df, to_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def failing(df, column: str):
    """Return a copy of the DataFrame that raises an error when the given column is evaluated."""
    return df.withColumn(
        column, when(rand() >= 0, raise_error("stopped")).otherwise(col(column))
    )


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)])
    with pytest.raises(Exception, match="stopped"):
        table.write(failing(df.repartition(2), "value"), batch=1)
    assert (table.last_batch(), table.read().count()) == (0, 0)
    table.write(df, batch=1)
    table.write(df, batch=1)
    assert to_sorted_tuples(table.read()) == [("a", 1, 1), ("b", 2, 1)]


@pytest.mark.parametrize("compact_after", [1, 64])
def test_compaction_preserves_keyed_table_contents(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", compact_after)
    upsert_table = UpsertTable(
        spark, f"{tmp_path}/one key", KEY_VALUE_SCHEMA, ["key"], ["value"]
    )
    group_table = GroupTable(spark, f"{tmp_path}/many keys", KEY_VALUE_SCHEMA, ["key"])
    for rows in ([("a", 5), ("b", 1), (None, 0)], [("a", 4), ("c", 1)], [("b", 2)]):
        upsert_table.write(make_df(spark, KEY_VALUE_SCHEMA, rows))
        group_table.write(make_df(spark, KEY_VALUE_SCHEMA, rows * 2))
    assert_same_rows(
        upsert_table.read(), [(None, 0, 1), ("a", 5, 1), ("b", 2, 3), ("c", 1, 2)]
    )
    assert_same_rows(
        group_table.read(), [(None, 0, 1), ("a", 4, 2), ("b", 2, 3), ("c", 1, 2)] * 2
    )


def test_cache_hits_do_not_read_directory_or_corpus(spark, tmp_path):
    directory_df = make_df(spark, DIRECTORY_SCHEMA, [(0, "42", "abc", None)])
    rows = [
        (1, "bare", " 42 "),
        (3, "second", "0000000042"),
        (2, "first", "0000000042"),
        (0, "partly", "00042"),
    ]
    filings_df = make_df(spark, FILINGS_SCHEMA, [(*row, 2020, "train") for row in rows])
    cache = FilingCache(spark, str(tmp_path))
    runs_df = make_df(spark, "company string, year int", [("ABC", 2020)])
    assert to_sorted_tuples(
        cache.fill(runs_df, directory_df, filings_df).drop("edition")
    ) == [("ABC", 2020, 2, 2, None)]
    cache_hits_df = cache.fill(
        runs_df, failing(directory_df, "ticker"), failing(filings_df, "cik")
    )
    assert to_sorted_tuples(cache_hits_df.drop("edition")) == [
        ("ABC", 2020, 2, 2, None)
    ]
    cached_filings_df = cache.serve(runs_df, "cache_key", "filename", "is_first").drop(
        "company", "year"
    )
    assert to_sorted_tuples(cached_filings_df) == [
        ("abc_2020", "first", True),
        ("abc_2020", "second", False),
    ]


def test_cache_deduplicates_filings_across_tickers_and_batches(spark, tmp_path):
    directory_df = make_df(
        spark,
        DIRECTORY_SCHEMA,
        [(pos, "42", ticker) for pos, ticker in enumerate("ABC")],
    )
    cache = FilingCache(spark, str(tmp_path))
    filings_df = make_df(spark, FILINGS_SCHEMA, [(7, None, "42", 2020, "train")])
    for tickers in ("BC", "A"):
        cache.fill(
            make_df(
                spark,
                "company string, year int",
                [(ticker, 2020) for ticker in tickers],
            ),
            directory_df,
            filings_df,
        )
        assert to_sorted_tuples(cache.distinct_filings().select("filing_id")) == [(7,)]


def test_directory_validation_preserves_positions_and_reports_rejection_reasons(spark):
    entry = '{"cik_str": 7, "ticker": "a", "ticker": "b"}'
    members = [
        entry,
        json.dumps(entry),
        '{"cik_str": -0, "ticker": "c"}',
        '{"cik_str": 1, "ticker": 5}',
        entry,
    ]
    body = "{" + ", ".join(f'"0": {member}' for member in members) + "}"
    validated_rows = validate_downloads(
        make_df(spark, "body string", [(body,), (body + "]",), ("{}",)])
    ).collect()
    assert [row[:3] for row in validated_rows if not row.reason] == [
        (0, "b", "0000000007"),
        (4, "b", "0000000007"),
    ]
    expected_reasons = [
        "entry_not_an_object",
        "bad_cik",
        "bad_ticker",
        "not_one_json_object",
        "no_entries",
    ]
    assert [row.reason for row in validated_rows if row.reason] == expected_reasons
    assert [row.raw for row in validated_rows if row.raw] == [body + "]"]


@pytest.mark.parametrize("days", [(*order, order[0]) for order in permutations((1, 2))])
def test_merges_are_order_independent_and_idempotent(spark, tmp_path, days):
    directory = current_directory(spark, f"{tmp_path}/directory")
    labels = label_table(spark, f"{tmp_path}/labels")
    labels.write(
        make_df(
            spark, LABELS_SCHEMA, [("A", 2020, "v", "old"), ("A", 2020, None, "kept")]
        )
    )
    for day in days:
        timestamp = datetime(2024, 3, day)
        entries_json = json.dumps({"0": {"cik_str": day, "ticker": "a"}})
        merge_downloads(
            directory,
            make_df(spark, DOWNLOADS_SCHEMA, [(-day, entries_json, timestamp)]),
        )
        upload_df = make_df(
            spark, UPLOADS_SCHEMA, [(-day, HEADER + f"\nA,2020,v,{day}" * 2, timestamp)]
        )
        merge_label_lines(labels, validate_uploads(upload_df))
    assert to_sorted_tuples(directory.read().select("ticker", "cik")) == [
        ("A", "0000000002")
    ]
    assert to_sorted_tuples(labels.read().select("value")) == [
        ("2",),
        ("2",),
        ("kept",),
    ]


@pytest.mark.parametrize("job", [chunk_filings, chunk_index_merge, results_upsert])
def test_rerun_in_same_work_dir_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = job(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_invalid_label_lines_preserve_raw_text(spark):
    uploads_df = make_df(
        spark,
        "body string",
        [(f'{HEADER}\nA,2020,v,1,200\nA,2020,v,"{"x," * 50_000}"',), ("no header",)],
    )
    assert to_sorted_tuples(
        validate_uploads(uploads_df).select("status", "raw", length("value"))
    ) == [
        ("bad_fields", "A,2020,v,1,200", None),
        ("bad_header", "no header", None),
        ("ok", None, 100_000),
    ]


def test_label_csv_values_are_read_as_strings(spark, tmp_path):
    path = tmp_path / "labels.csv"
    lines = [
        HEADER,
        'A,2020,v,"1,200"',
        "A,2020,v,007",
        "",
        "A,2020,v,",
        'A,2020,v,"a ""b"""',
    ]
    path.write_text("\r\n".join(lines), "utf-8-sig")
    assert [row.value for row in read_label_csv(spark, str(path)).collect()] == [
        "1,200",
        "007",
        None,
        'a "b"',
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_label_csv(spark, f"{tmp_path}/missing.csv")


def test_results_csv_overwrites_previous_export_and_uses_minimal_quoting(
    spark, tmp_path
):
    output_dir = tmp_path / "new" / "export"
    write_results_csv(
        make_df(spark, RESULTS_SCHEMA, [("OLD", 1, "", "", "", False)] * 9).repartition(
            5
        ),
        str(output_dir),
    )
    rows = [
        ("#A", 2020, " v ", None, "1, 2", True),
        ("B\\", 2020, "", 'say "x"', "a\r\nb\rc", False),
    ]
    write_results_csv(make_df(spark, RESULTS_SCHEMA, rows), str(output_dir))
    expected = [
        ('#A,2020, v ,,"1, 2",True',),
        ('B\\,2020,,"say ""x""","a\r\nb\rc",False',),
    ]
    assert to_sorted_tuples(read_csv_records(spark, str(output_dir))) == expected
    assert all(
        next(csv.reader(path.read_text().splitlines())) == RESULT_COLUMNS
        for path in output_dir.glob("*.csv")
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_results_csv(make_df(spark, RESULTS_SCHEMA, []), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_read_corpus_prunes_partitions_by_year_and_split(spark, tmp_path):
    partitions = [(2019, "train"), (2020, "train"), (2020, "test")]
    land_corpus(
        make_df(
            spark,
            FILINGS_SCHEMA,
            [(n, None, "", *partition) for n, partition in enumerate(partitions)],
        ),
        f"{tmp_path}/corpus",
    )
    (tmp_path / "corpus/year=2019/split=train/part-9.json").write_text(
        "corrupted for the test"
    )
    requests_df = make_df(spark, "year int", [(2020,), (2020,), (1999,), (None,)])
    assert to_sorted_tuples(
        read_corpus(f"{tmp_path}/corpus", requests_df).select(
            "filing_id", "filename", "cik"
        )
    ) == [(1, None, "")]
    assert (
        read_corpus(f"{tmp_path}/corpus", requests_df, ("train", "test")).count() == 2
    )


def test_paginated_report_includes_all_labels_without_truncation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(report, "ENTRIES_PER_PAGE", 25)
    edge_case_company = 'B "\n\n'
    output_dir = tmp_path / "report"
    rows = [("A", 2020, "v", "x" * 200, "1, 2", i < 45) for i in range(60)]
    report.write_report(
        make_df(spark, RESULTS_SCHEMA, [("OLD", 1, "", "", "", False)]), str(output_dir)
    )
    report.write_report(
        make_df(
            spark,
            RESULTS_SCHEMA,
            [*rows, (edge_case_company, -1, None, "a\r\nb\x85", "", False)],
        ),
        str(output_dir),
    )
    body = f"] v\n    Ground Truth     : {'x' * 200}\n    Extracted Values : 1, 2"
    entries = (
        [f"[PASS{body}"] * 45
        + [f"[FAIL{body}"] * 15
        + ["Overall accuracy: 45/60 (75.0%)"]
    )
    edge_case_entries = [
        "[FAIL] \n    Ground Truth     : a  b\x85\n    Extracted Values : ",
        "Overall accuracy: 0/1 (0.0%)",
    ]
    expected = [("A", 2020, entry) for entry in entries] + [
        (edge_case_company, -1, entry) for entry in edge_case_entries
    ]
    assert_same_rows(report.read_report(spark, str(output_dir)), expected)
    text = "".join(path.read_text() for path in sorted(output_dir.glob("*.txt")))
    assert text.startswith('== "A" 2020 ==\n[') and text.rindex(body) < text.index(
        entries[-1]
    ) < text.index(edge_case_entries[0])


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
