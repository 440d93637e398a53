"""Missing value handling. A field is missing if it is null, or -1 in a numeric column.

The string ``-1`` and the empty string count as present, since they are list values delivered by the source.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.schema import FIELDS, NUMERIC_FIELDS, TEXT_FIELDS, UNKNOWN


def present_sql(field: str) -> str:
    """Build a SQL predicate that is true if ``field`` is present, and false or null if it is missing."""
    return f"{field} IS NOT NULL" if field in TEXT_FIELDS else f"{field} <> {UNKNOWN}"


def all_missing(fields: Iterable[str]) -> Column:
    """Check whether all ``fields`` are missing."""
    return F.expr(
        " AND ".join(f"({present_sql(field)}) IS NOT TRUE" for field in fields)
    )


def all_present(fields: Iterable[str]) -> Column:
    """Check whether all ``fields`` are present."""
    return F.expr(" AND ".join(map(present_sql, fields)))


def missing_count(fields: Iterable[str] = FIELDS) -> Column:
    """Count the missing ``fields`` in each row."""
    return F.expr(" + ".join(f"if({present_sql(field)}, 0, 1)" for field in fields))


def missing_names(fields: Iterable[str] = FIELDS) -> Column:
    """Return the comma-separated names of the missing ``fields`` in each row."""
    names_sql = ", ".join(
        f"if({present_sql(field)}, NULL, '{field}')" for field in fields
    )
    return F.expr(f"concat_ws(',', {names_sql})")


def unknown_to_null(
    clicks: DataFrame, fields: Iterable[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Replace the -1 sentinel in numeric ``fields`` with null."""
    return clicks.withColumns(
        {field: F.expr(f"nullif({field}, {UNKNOWN})") for field in fields}
    )


def null_to_unknown(
    clicks: DataFrame, fields: Iterable[str] = FIELDS, sentinel: int = UNKNOWN
) -> DataFrame:
    """Fill nulls in ``fields`` with ``sentinel``, cast to a string for text fields."""
    return clicks.fillna(
        {field: str(sentinel) if field in TEXT_FIELDS else sentinel for field in fields}
    )
