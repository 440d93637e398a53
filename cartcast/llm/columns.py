"""Text column expressions, and helpers that prevent name collisions between input and working columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def sha256_digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a value, for use as a key."""
    return F.unhex(F.sha2(value, 256))


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key for ``column``, so that nulls match each other."""
    return F.to_json(F.array(column))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in a lambda."""
    return F.transform(F.array(value), func)[0]


def pack_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest each row in the struct ``original`` and add ``working_columns`` without name collisions."""
    return df.select(
        F.struct("*").alias("original"),
        *(value.alias(name) for name, value in working_columns.items())
    )


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the struct ``original`` and append ``extra_columns``, which replace any fields of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["original"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("original")[name].alias(name) for name in passthrough_columns),
        *extra_columns
    )
