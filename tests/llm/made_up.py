"""Synthetic test texts, and helpers for building small DataFrames and datasets from them."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.tables import TABLE_SCHEMAS
from tests.compare import SPARK_TYPES, assert_same_rows, collect_rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "nul\x00byte and no\xa0break \x1c separator\x85here",
    "İstanbul ÉTÉ straße ǅ 𝒳𝒴 🙂🙂 日本語のテキスト。二文目",
    "it's they'll 'RE ''s 1st ½ ٣ \u0558\u058b <|endoftext|>",
    "line\r\nline\r\n\r\n  \nline\r\n# $1 & <b> 100% * | ",
    "a b c d e a b c d e f a b c d e",
    "x x x x x x",
)
# Names that collide with operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "original",
    "_salt",
    "_id",
    "size",
    "key",
    "digest",
    "unit",
    "message",
    "word",
    "a.b c",
)

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(
            rng.choice("bdgklmnrst") + rng.choice("aeiou")
            for _ in range(rng.choice((1, 1, 2, 3)))
        )
        for _ in range(n_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or duplications to ``text``."""
    rng = random.Random(seed)
    words = text.split()
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            ([f"new{seed}x{edit_index}"], [], [words[pos]] * 2)
        )
    return " ".join(words)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than the schema with nulls."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns with conflicting names, which an operator must neither use nor fail on."""
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_cols), F.lit("extra"))
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df``, projected onto the query's columns, has the same types and rows as the query."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        df = df.select(*expected.columns)
        assert [dtype for _, dtype in df.dtypes] == [
            SPARK_TYPES[str(dtype)] for dtype in expected.types
        ]
        assert_same_rows(collect_rows(df), expected.fetchall())
