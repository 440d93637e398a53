"""Small literals for query plans, built without a Python worker or a JVM call per value."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Convert a list or dict to a single literal column of type ``sql_type``."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` and the DDL string ``schema``."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, f"array<struct<{schema}>>"))
    )
