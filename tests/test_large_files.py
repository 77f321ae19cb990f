"""Tests for reading one label file or ticker directory across many tasks. Data is synthetic and partly malformed."""

import csv
import io
import json
import random

import pytest

from filingscope.sources.directory_json import read_directory_json
from filingscope.sources.label_csv import HEADER, read_label_csv
from filingscope.sources.pieces import read_fragments
from tests.helpers import assert_same_rows, session_settings

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "4000"}


def test_label_csv_preserves_quoted_newlines_across_splits(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    for index in range(600):
        value = "".join(
            rng.choices(
                ["x", '"', ",", "\n", "\n\n", "\r\n", 'A,2020,v,"', HEADER],
                k=rng.randrange(6),
            )
        )
        rows = [
            (
                f"T{index}",
                2020,
                rng.choice(["v", "a\nb"]),
                "long\n" * 2000 if index == 300 else value,
            )
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        buffer.write(rng.choice(["", "", "\n", 'STRAY,2020,v,a 5" disk\n']))
    path = tmp_path / "labels.csv"
    path.write_text(f"{HEADER}\n{buffer.getvalue()}", "utf-8-sig", newline="")
    parsed = filter(None, csv.reader(io.StringIO(buffer.getvalue(), newline="")))
    expected = [
        (company, int(year), variable, value or None)
        for company, year, variable, value in parsed
    ]
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert (
            read_fragments(spark, str(path), "\n").select("block").distinct().count()
            > 5
        )
        assert_same_rows(read_label_csv(spark, str(path)), expected)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("ticker,year,variable,value\n", "header"),
        (f"{HEADER}\nA,2020,v,1,200", "MALFORMED"),
    ],
)
def test_label_csv_fails_fast_on_invalid_header_or_row(spark, tmp_path, text, message):
    (tmp_path / "labels.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_label_csv(spark, f"{tmp_path}/labels.csv")


def test_directory_entries_keep_document_order_across_tasks(spark, tmp_path):
    rng = random.Random(0)

    def make_entry(index: int):
        title = "".join(
            rng.choices(
                ['"', "\\", ",", "{", "}", "[", "é", '"}, "1": {'], k=rng.randrange(8)
            )
        )
        valid_entry = {
            "cik_str": index,
            "more": [{"a": [1, 2]}, {}],
            "ticker": f"T{index}",
            "title": title,
        }
        return rng.choice(
            [valid_entry] * 6 + [None, title, [valid_entry, valid_entry], {}]
        )

    entries = [make_entry(index) for index in range(400)] + [
        {"cik_str": 7, "ticker": "LAST", "title": "a,\\" * 4000}
    ]
    path = tmp_path / "tickers.json"
    path.write_text(
        json.dumps(
            {f"{-index},": entry for index, entry in enumerate(entries)}, indent=1
        )
        + "\n"
    )
    expected = [
        (position, f"{entry['cik_str']:010d}", entry["ticker"], entry["title"])
        for position, entry in enumerate(entries)
        if isinstance(entry, dict) and entry
    ]
    with session_settings(spark, SMALL_PARTITION_CONF):
        assert_same_rows(read_directory_json(spark, str(path)), expected)


@pytest.mark.parametrize(
    "text", ['{"0": {"cik_str": 1, "ticker": "A"}', '{"0": {},}', "<html>, sorry"]
)
def test_rejects_malformed_directory_json(spark, tmp_path, text):
    (tmp_path / "tickers.json").write_text(text)
    with pytest.raises(ValueError, match="one whole JSON object"):
        read_directory_json(spark, f"{tmp_path}/tickers.json")
