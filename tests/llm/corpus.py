"""Small synthetic corpora and related test helpers."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starledger.sources.inputs import input_path
from tests.support import collect_dicts, sql_connection

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """row blob spans ids kept score node token start length lines measured failure_bits n_words digest vector
    component_id row_key piece layout turns fingerprint shard block rank""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we zé ñu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (None, generate_text(1, 30)),
    (5, generate_text(2, 40)),
    (5, generate_text(2, 40)),
    (6, generate_text(2, 40)),
    (7, "two texts"),
    (7, "under one id"),
    (
        -8,
        "\ufeff\N{GRINNING FACE} É\u00a0é  中文\u2028\x00 ▁ e\u0301 <|endoftext|>  it's\n \nend ",
    ),
    (2**62, generate_text(3, 30_000)),
    (9, "xy" * 3_000),
]


def make_corpus_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of the documents with all `CONFLICTING_COLUMNS` added."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return with_conflicting_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in documents], schema
        ),
    )


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, adding any `CONFLICTING_COLUMNS` it does not already have."""
    for name in CONFLICTING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
    return spark.createDataFrame(table)


def row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, using only `columns` if given."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    )


def vocabulary_path(name: str) -> str:
    """Return the local path of a vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(vocabulary: str, text: str | None) -> tuple[int, ...]:
    """Encode text directly with the tokenizers library and append the EOS token ID."""
    return *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 1


def decode_token_ids(packed_ids: bytes) -> tuple[int, ...]:
    """Decode little-endian uint32 token IDs from a binary column value."""
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


def connect_duckdb(data_dir: str, table: str):
    """Return a DuckDB connection with the given corpus table registered as a view."""
    connection = sql_connection(data_dir)
    connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocabulary))
