"""Readers for the click logs and their auxiliary tables.

The library uses two DataFrame naming conventions: ``log`` is a single table of clicks, and ``clicks``
is a union of several logs, with a ``split`` column and a null label in the test rows.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cartcast.schema import (
    BLOCKED_SHOPS_SCHEMA,
    SPLIT_SCHEMAS,
    SPLITS,
    TABLE_SCHEMAS,
    check_schema,
    to_ddl,
)
from cartcast.session import run_concurrently
from cartcast.sources.text import read_text_splits


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled train log from ``data_dir``."""
    return read_table(spark, data_dir, "train_log")


def read_clicks(
    spark: SparkSession, data_dir: str, splits: tuple[str, ...] = SPLITS
) -> DataFrame:
    """Read and union the logs in ``data_dir``. Filtering on ``split`` prunes entire scans from the query plan."""
    return union_logs(
        {split: read_table(spark, data_dir, f"{split}_log") for split in splits}
    )


def union_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """Union ``logs`` by column name, adding each log's key as ``split``. Missing columns are filled with null."""
    tagged_logs = [
        log.selectExpr(f"'{split}' AS split", "*") for split, log in logs.items()
    ]
    return reduce(
        lambda acc, log: acc.unionByName(log, allowMissingColumns=True), tagged_logs
    )


@dataclass(frozen=True)
class Inputs:
    """Input paths for a job: the logs (Parquet or space-delimited text) and an optional shop blocklist."""

    train: str
    test_a: str
    test_b: str
    blocked_shops: str | None = None
    log_format: Literal["parquet", "text"] = "parquet"

    @classmethod
    def in_folder(cls, data_dir: str) -> "Inputs":
        """Create inputs that point to the Parquet tables in ``data_dir``."""
        table_names = ("train_log", "test_a_log", "test_b_log", "blocked_shops")
        return cls(*(table_path(data_dir, name) for name in table_names))

    def clicks(self, spark: SparkSession) -> DataFrame:
        """Read and union the three logs. Raises ``SchemaError`` on a column name or type mismatch."""
        paths = {split: getattr(self, split) for split in SPLITS}
        if self.log_format == "text":
            return read_text_splits(spark, paths)
        logs = run_concurrently(
            spark,
            *(
                partial(_read_validated, spark, paths[s], SPLIT_SCHEMAS[s])
                for s in SPLITS
            ),
        )
        return union_logs(dict(zip(SPLITS, logs, strict=True)))

    def blocked(self, spark: SparkSession) -> DataFrame:
        """Return the shops to exclude from training, or an empty DataFrame if no blocklist is configured."""
        if self.blocked_shops is None:
            return spark.range(0).toDF("shop_id")
        return _read_validated(spark, self.blocked_shops, BLOCKED_SHOPS_SCHEMA)


def _read_validated(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    return check_schema(spark.read.parquet(path), types, path)
