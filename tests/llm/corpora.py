"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from filingscope.llm.tables import SCHEMAS
from filingscope.sql_definitions import build_definition
from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """address alpha bands before bits class copies copy count digest drawn_for fingerprint first group head host
id identity is_anchor key length lot n node offset path pattern payload piece planes prefix quality root row run shard
shelf size slot toxic toxicity vector verdict weight word""".split()

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER_CASE))


def generate_text(seed: int, num_words: int) -> str:
    """Generate a random mix of synthetic words and English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(("the", "of", "and"))
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, blank, tiny and long texts, unusual characters, duplicate IDs and rows."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "a a a a",
        "x" * 30_000,
        generate_text(1, 30_000),
    ]
    texts += [
        "É é\N{NO-BREAK SPACE}\x1c\x85 \U0001f4c8 e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ it's 12 <|endoftext|>\x00"
    ]
    texts += [
        "same\nsame\n \n \nsame\r\nsame",
        generate_text(2, 80),
        generate_text(2, 80),
        generate_text(3, 80),
    ]
    rows = [
        (index - 3, text, None, ("a", "B", None)[index % 3], None)
        for index, text in enumerate(texts)
    ]
    rows += [(2**63 - 1, generate_text(4, 60), "en", "", 7)] * 3
    return rows + [
        (None, generate_text(5, 70), None, "a", None),
        (None, None, None, None, None),
        (0, generate_text(6, 9), "", "a", 0),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus a map column with a dot in its name."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("a.b"))


def write_corpus(folder: Path, **tables: list) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_definition(name)).to_arrow_table()


def assert_native_plan(plan: str) -> None:
    assert not re.search("Python|Pandas|Arrow|RDD", plan)
