"""Helpers for building small test corpora. All texts, addresses and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fibreledger.llm.definitions import load_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \n",
    "a  b   c\t\td \n e\r\n",
    "it's they'll I'M 'tis x''s",
    "no\xa0break \xa0 wide\u3000 \u3000 x\x85 y\x1c z\u2003 ",
    "a<|endoftext|>b \n\n <|endoftext|> <|endoftext",
    "Ünïcödé ß İ 日本語のテキスト 😀👩‍👩‍👧 ٣٤ ½ ՘a",
    "\x00nul\x7f",
    "!" * 301 + " " * 70 + "0" * 99,
]

SYLLABLES = {
    "aa": ["ka", "ki", "ko", "na", "ni", "mo", "ra", "shi", "ta"],
    "bb": ["str", "ung", "ber", "sch", "ein", "lich", "ge", "pf"],
    "cc": ["да", "не", "ро", "ски", "ль", "по", "ву", "же"],
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or 0) for row in rows
    ]
    return table(spark, padded_rows, DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with the rows distributed across several partitions."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' intermediate and output columns, plus one with a dotted name."""
    column_names = """key size score rank part digest high low node label copies target words host rule ids decoded n_lines
        n_dropped rejected matches draw tiebreak first weight blocked odd.name"""
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in column_names.split()))


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        return sorted(connection.sql(load_sql(name)).fetchall())
