"""Small test corpora. All text is synthetic, and the unusual or corrupted samples are intentional."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use for intermediate results.
CONFLICTING_COLUMNS = (
    "fingerprint component_id node other label draw score size origin doc threshold passes weight digest payload"
    " original shard block length rank position branch up n_turns n_bytes n_tokens metadata item_id col _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = np.random.default_rng(seed)
    syllables = "ba de ki lo mu na pe ri so tu va zé".split()
    word_ids = np.exp(rng.uniform(0, np.log(20_000), n_words)).astype(int)
    words = [
        "".join(syllables[int(digit, 12)] for digit in np.base_repr(word_id, 12))
        for word_id in word_ids
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "ÀÉ İß ΑΣ é a b   c\x1fd\x85e",
    "漢字だけの文章です。🙂🙂 \x00 ﻿",
    "it's  <|endoftext|>they'll<|startoftext|> 'S 12,345.6\n\n\nend  ",
    "x" * 70_000,
    generate_text(0, 2000) * 80,
]


def table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(table(schema, rows)).coalesce(2)
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            "xx",
            f"source {doc_id % 3}",
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], repeat: int | None = None
) -> DataFrame:
    """Create a documents DataFrame with IDs starting at zero, duplicating the row at index ``repeat`` if given."""
    rows = make_document_rows(texts)
    return make_df(
        spark, DOCUMENTS_SCHEMA, rows if repeat is None else [*rows, rows[repeat]]
    )


def read_column(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    arrow_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()
