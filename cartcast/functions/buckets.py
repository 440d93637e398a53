"""Bucketing of user star level, occupation and age codes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each user column to {bucket id: codes}; -1 means "unknown".
USER_BUCKETS: dict[str, dict[int, Iterable[int]]] = {
    "user_star_level": {1: (-1, 3000), 2: range(3001, 3009), 3: (3009, 3010)},
    "user_occupation_id": {1: (-1, 2003), 2: (2004, 2005), 3: (2002,)},
    "user_age_level": {
        1: (-1, 1000, 1001),
        2: (1002,),
        3: (1003,),
        4: (1004,),
        5: (1006,),
        6: (1005, 1007),
    },
}


def bucketize(
    column: str, buckets: Mapping[int, Iterable[int]], strict: bool = False
) -> Column:
    """Map each code in ``column`` to its bucket id.

    Nulls are preserved. Unmapped codes return null, or fail the job if ``strict`` is set.
    """
    when_clauses = [
        f"WHEN {column} IN ({', '.join(map(str, codes))}) THEN {bucket_id}"
        for bucket_id, codes in buckets.items()
    ]
    if strict:
        when_clauses.append(
            f"WHEN {column} IS NOT NULL THEN raise_error('no bucket for {column} ' || {column})"
        )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def user_bucket(column: str, strict: bool = False) -> Column:
    """Bucketize a user column with ``USER_BUCKETS``, aliased to the column name plus a trailing underscore."""
    return bucketize(column, USER_BUCKETS[column], strict).alias(f"{column}_")
