"""Tests for file ingestion. The filings are synthetic, and some lines are intentionally malformed."""

import gzip
import json
from datetime import datetime
from pathlib import Path

import pytest

from filingscope.inputs import Inputs
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import HostedChat
from filingscope.plans.upkeep import land_and_extract
from filingscope.sources.corpus import position_in_split
from filingscope.stores.batches import BatchTable
from filingscope.stores.landed_corpus import IngestedCorpus, IngestionResult
from tests.fakes import FakeService
from tests.helpers import (
    assert_same_rows,
    make_df,
    session_settings,
    to_sorted_tuples,
    write_tables,
)
from tests.test_worked_examples import make_passage


def write_input_file(folder: Path, name: str, *lines: dict | bytes) -> str:
    (folder / "in" / name).parent.mkdir(parents=True, exist_ok=True)
    encoded_lines = [
        line if isinstance(line, bytes) else json.dumps(line).encode() for line in lines
    ]
    (folder / "in" / name).write_bytes(b"\n".join(encoded_lines))
    return f"{folder}/in"


def get_file_mtimes(corpus: IngestedCorpus) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(corpus.path).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def corpus(spark, tmp_path) -> IngestedCorpus:
    return IngestedCorpus(spark, f"{tmp_path}/corpus")


def test_filing_ids_follow_file_order(spark, tmp_path, corpus):
    for name in ("2019/train", "2020/test"):
        input_dir = write_input_file(
            tmp_path,
            f"{name}.jsonl",
            *[{"cik": number, "section_7A": name} for number in range(300)],
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        corpus.land(input_dir)
    rows = corpus.read().orderBy("filing_id").collect()
    assert len({row.filing_id for row in rows}) == 600
    assert [int(row.cik) for row in rows] == list(range(300)) * 2
    assert all(row.section_7a == f"{row.year}/{row.split}" for row in rows)

    for part in (1, 0):
        write_input_file(
            tmp_path,
            f"2018/odd + split/part-[{part}].json",
            {"cik": part},
            b"",
            {"cik": 9},
        )
    corpus.land(input_dir)
    updated_df = corpus.read()
    assert_same_rows(
        updated_df.filter("year > 2018").select("filing_id", "cik"),
        [(row.filing_id, row.cik) for row in rows],
    )
    added_df = updated_df.filter("year = 2018 and split = 'odd + split'").select(
        position_in_split("filing_id"), "cik"
    )
    assert to_sorted_tuples(added_df) == list(enumerate("0919"))
    requested_df = corpus.requested(
        make_df(spark, "year int", [(2019,), (2020,), (1999,), (None,)])
    )
    assert requested_df.count() == 300 and not any(
        "year=2018" in path for path in requested_df.inputFiles()
    )


def test_ingests_late_file_once_after_failure_and_quarantines_malformed_lines(
    tmp_path, corpus, monkeypatch
):
    duplicate = {
        "source_id": 7,
        "cik": " 1",
        "section_2": "a\r\nb é",
        "landed_at": "2024-03-10T02:00:00.000001",
    }
    malformed = [
        b'{"cik": "cut',
        b"[1]",
        b"null",
        b'{"cik": 1}{"cik": 2}',
        b'{"source_id": "x"}',
        b"{'cik': 1}",
        b'"\xff"',
    ]
    input_dir = write_input_file(
        tmp_path, "2020/train/b.jsonl", duplicate, *malformed, duplicate
    )
    assert corpus.land(input_dir) == IngestionResult(
        1, [(2020, "train")], 1, 2, len(malformed), 0
    )
    initial_rows = to_sorted_tuples(corpus.read())
    mtimes = get_file_mtimes(corpus)
    valid_df = corpus.read().select("source_id", "cik", "section_2", "landed_at")
    assert (
        to_sorted_tuples(valid_df)
        == [(7, " 1", "a\r\nb é", datetime(2024, 3, 10, 2, 0, 0, 1))] * 2
    )

    write_input_file(tmp_path, "2020/train/a.jsonl", {"cik": "late"}, b"{")
    write_input_file(tmp_path, "2020/train/b.jsonl", {"cik": "never read"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "write", lambda *_: 1 / 0)
        corpus.land(input_dir)
    assert to_sorted_tuples(
        corpus.read()
    ) == initial_rows and corpus.quarantined().count() == len(malformed)

    assert corpus.land(input_dir) == IngestionResult(
        2, [(2020, "train")], 1, 1, 1, changed_files=1
    )
    *earlier_rows, late_row = corpus.read().orderBy("filing_id").collect()
    assert to_sorted_tuples(earlier_rows) == initial_rows and (
        late_row.cik,
        late_row.landed_in,
    ) == ("late", 2)
    quarantined = [
        ("2020/train/b.jsonl", line, raw.decode(errors="replace"), 1)
        for line, raw in enumerate(malformed, 2)
    ]
    assert to_sorted_tuples(corpus.quarantined()) == [
        ("2020/train/a.jsonl", 2, "{", 2),
        *quarantined,
    ]
    assert mtimes.items() < (mtimes := get_file_mtimes(corpus)).items()
    assert corpus.land(input_dir).files == 0 and get_file_mtimes(corpus) == mtimes


def test_ingests_file_once_despite_partial_and_compressed_copies(tmp_path, corpus):
    def compress(name: str) -> Path:
        source_path = tmp_path / "in" / name
        Path(f"{source_path}.gz").write_bytes(gzip.compress(source_path.read_bytes()))
        return source_path

    ignored_files = [
        "2020/train/b.jsonl.part",
        "2020/test.jsonl._COPYING_",
        "2020/_temporary/c.json",
        "notes/train.jsonl",
    ]
    for name in ("2019/train.jsonl", "2020/train/a.jsonl", *ignored_files):
        input_dir = write_input_file(tmp_path, name, {"cik": name})
    compress("2019/train.jsonl").unlink()
    uncompressed_path = compress("2020/train/a.jsonl")
    assert corpus.land(input_dir) == IngestionResult(
        1, [(2019, "train"), (2020, "train")], 2, 2, 0, 0, passed_over=5
    )

    uncompressed_path.unlink()
    Path(input_dir, ignored_files[0]).rename(f"{input_dir}/2020/train/b.jsonl")
    assert corpus.land(input_dir) == IngestionResult(
        2, [(2020, "train")], 1, 1, 0, 0, passed_over=3
    )
    expected = [
        ("2019/train.jsonl", 0, 1),
        ("2020/train/a.jsonl", 0, 1),
        (ignored_files[0], 1, 2),
    ]
    assert (
        to_sorted_tuples(
            corpus.read().select("cik", position_in_split("filing_id"), "landed_in")
        )
        == expected
    )


def test_ingestion_fails_on_missing_manifest_or_input_directory(tmp_path, corpus):
    assert corpus.read().isEmpty() and corpus.quarantined().isEmpty()
    with pytest.raises(FileNotFoundError):
        corpus.land(f"{tmp_path}/missing")
    Path(corpus.path, "year=2020").mkdir(parents=True)
    with pytest.raises(ValueError, match="without a manifest"):
        corpus.land(write_input_file(tmp_path, "2020/train.jsonl", {}))


def test_late_filing_is_resolved_and_extracted_incrementally(spark, tmp_path):
    tables = {
        "ticker_directory": [(0, "1", "A"), (1, "2", "B")],
        "filing_requests": [(1, "A", 2020), (2, "B", 2020)],
        "variable_catalog": [("v",)],
        "ground_truth": [("B", 2020, "v", "22")],
    }
    inputs = Inputs(spark, write_tables(tmp_path / "data", **tables))
    expected = []
    for number, company in enumerate("AB", 1):
        service = FakeService(tmp_path / company)
        figure = str(11 * number)
        report = {"cik": number, "section_7": make_passage(90, f"${figure}")}
        input_dir = write_input_file(tmp_path, f"2020/train/{number}.jsonl", report)
        chat = HostedChat(service.connect)
        result_df = land_and_extract(
            inputs, input_dir, f"{tmp_path}/work", extractor=ChatExtractor(chat)
        )
        expected.append((company, 2020, "v", number - 1, figure, number - 1, number))
        assert (
            to_sorted_tuples(result_df.drop("corpus_id")) == expected
            and len(service.calls("chat")) == 1
        )
