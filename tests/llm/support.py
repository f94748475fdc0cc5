"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corater.llm.tables import DOCUMENT_COLUMNS

_DOCUMENT_TYPES = pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()
_DOCUMENT_SCHEMA = pa.schema(zip(DOCUMENT_COLUMNS, _DOCUMENT_TYPES, strict=True))

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh sh".split(),
    "de": "sch ein ung keit ver ge ch ie ä ü ß zu ber lich tz".split(),
    "fr": "eau que ment é è ou oi ç elle ier aux tre ê ai".split(),
}

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size words word row key n count score kept digest place first variant content document fingerprint "
    "component_id position origin copies target host path rule verdict suffix features good spans ids _metadata"
).split()


def prose(seed: int, n_words: int = 60, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words from the syllables of ``lang``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).capitalize()


def make_edge_case_texts() -> list[str | None]:
    """Return edge cases for tokenization, case conversion and counting, plus one very long text."""
    return [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "  Two\twords\n",
        "no\u00a0break\u2003spaces\u0085stay\x1cinside\x00words",
        "İSTANBUL ÉTÉ ΟΔΟΣ Straße \u212a J\u030c 語 😀😀 e\u0301 it's IT'S <|endoftext|> 12,345.",
        "same line\nsame line\n \n \nsame line\r\n" * 3,
        "a b c d e " * 7,
        prose(0, 120_000),
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return ``doc_id, text, lang, source`` rows: edge-case texts, nulls in every column, duplicate IDs and rows."""
    rows = [
        (doc_id, text, "en", "a") for doc_id, text in enumerate(make_edge_case_texts())
    ]
    duplicate_rows = [(100, prose(1), "en", "b")] * 3
    return [
        *rows,
        *duplicate_rows,
        (100, prose(2), None, None),
        (None, prose(3), "en", "b"),
        *[(None,) * 4] * 2,
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow documents table from rows of ``doc_id, text`` and optionally ``lang, source``."""
    full_rows = (
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_COLUMNS, row, strict=True)) for row in full_rows],
        _DOCUMENT_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names may conflict with an operator's own."""
    return with_conflicting_columns(spark.createDataFrame(make_documents_table(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_documents(data_dir, rows) -> str:
    """Write ``rows`` to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    pq.write_table(make_documents_table(rows), Path(data_dir, "documents.parquet"))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table's rows with PyArrow, without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, sql: str, table_name: str = "documents") -> pa.Table:
    """Run a DuckDB query against one table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()
