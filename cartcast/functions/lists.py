"""Expressions for parsing delimited strings such as ``a;b;c`` or ``key:value;key:value``.

Empty and duplicate tokens are preserved, and whitespace is not trimmed. All expressions on a column
share the same ``split``, which Spark evaluates once per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TOKEN = " "


def list_length(column: str) -> Column:
    """Return the number of tokens, or 1 for a null or empty string."""
    return F.expr(f"coalesce(array_size(split({column}, ';')), 1)")


def list_token(column: str, index: int) -> Column:
    """Return the token at 0-based ``index``, or a single space if the list is null or too short."""
    return F.expr(f"coalesce(get(split({column}, ';'), {index}), '{MISSING_TOKEN}')")


def pair_key(column: str, index: int) -> Column:
    """Return the key (the text before the first colon) of the token at ``index``."""
    return F.substring_index(list_token(column, index), ":", 1)


def tokens_sql(column: str) -> str:
    """Build SQL that splits ``column`` into tokens, treating null as an empty string."""
    return f"split(coalesce({column}, ''), ';')"


def valid_tokens_sql(tokens_expr: str) -> str:
    """Build SQL that removes empty and ``-1`` tokens from the array ``tokens_expr``."""
    return f"array_remove(array_remove({tokens_expr}, ''), '-1')"
