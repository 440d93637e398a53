"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

from collections.abc import Iterable, Sequence

from cartcast.schema import FIELDS, TEXT_FIELDS

DAY = "(floor((context_timestamp - 1537200000) / 86400) + 1)::INT"
HOUR = "hour(make_timestamp((context_timestamp + 28800) * 1000000))::INT"
THRESHOLD = "CASE WHEN day IN (2, 3, 4, 6, 7) THEN 2 ELSE 3 END"

POSITIVE_COUNT = "count(*) FILTER (is_trade = 1)"
NEGATIVE_COUNT = "count(*) FILTER (is_trade = 0)"
MIXED_LABEL_RATE = f"CASE WHEN {POSITIVE_COUNT} > 0 AND {NEGATIVE_COUNT} > 0 THEN {POSITIVE_COUNT} / count(*) END"
ODDS = f"CASE WHEN {POSITIVE_COUNT} > 0 AND {NEGATIVE_COUNT} > 0 THEN {POSITIVE_COUNT} / {NEGATIVE_COUNT} END"

# Lookup table name -> (key column, aggregate expression, whether it is computed per day).
STAT_MAP_FORMULAS = {
    "hour_count": ("hour", ODDS, True),
    "collected_level_count": ("item_collected_level", "count(*)", True),
    "gender_trade_rate": ("user_gender_id", MIXED_LABEL_RATE, False),
    "item_price_rate": ("item_price_level", f"coalesce({MIXED_LABEL_RATE}, 0)", False),
    "shop_star_rate": ("shop_star_level", f"coalesce({MIXED_LABEL_RATE}, 0)", False),
}

CLICKS = """(
    SELECT 'train' AS split, * FROM train_log
    UNION ALL SELECT 'test_a', *, NULL FROM test_a_log
    UNION ALL SELECT 'test_b', *, NULL FROM test_b_log)"""
TRAIN_TEST_CLICKS = (
    f"(SELECT * REPLACE (if(split = 'train', 'train', 'test') AS split) FROM {CLICKS})"
)


def with_day_and_hour(relation: str) -> str:
    """Return a subquery that adds ``day`` and ``hour`` columns to ``relation``."""
    return f"(SELECT *, {DAY} AS day, {HOUR} AS hour FROM {relation})"


def local_timestamp_sql(epoch_seconds: str = "context_timestamp") -> str:
    """Return a SQL expression that converts epoch seconds to a local timestamp."""
    return f"make_timestamp(({epoch_seconds} + 28800) * 1000000)"


def local_time_string_sql(epoch_seconds: str = "context_timestamp") -> str:
    """Return a SQL expression that formats epoch seconds as a local time string."""
    return f"strftime({local_timestamp_sql(epoch_seconds)}, '%Y-%m-%d %H:%M:%S')"


def is_missing(field: str) -> str:
    """Return a SQL predicate that is true when ``field`` is null or, for numeric fields, -1."""
    return (
        f"({field} IS NULL)"
        if field in TEXT_FIELDS
        else f"({field} IS NULL OR {field} = -1)"
    )


def union_all(queries: Iterable[str]) -> str:
    """Combine ``queries`` with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def stat_maps_sql(relation: str) -> str:
    """Return SQL that builds the five lookup tables from a labelled ``relation``, with click counts per entry."""
    return union_all(
        f"""SELECT '{name}' AS map_name, {"day" if is_daily else "NULL::INT"} AS day, {key} AS key_value,
                   ({agg_expr})::DOUBLE AS stat, count(*) AS clicks
            FROM {with_day_and_hour(relation)} WHERE {key} IS NOT NULL AND (day BETWEEN 1 AND 7 OR NOT {is_daily})
            GROUP BY {key}{", day" if is_daily else ""}"""
        for name, (key, agg_expr, is_daily) in STAT_MAP_FORMULAS.items()
    )


def correlations_sql(relation: str, columns: Sequence[str]) -> str:
    """Return SQL for the sample size ``n`` and Pearson correlation ``r`` of every ordered pair of ``columns``.

    Each column's minimum is subtracted first so that large, nearby IDs stay distinct when cast to double.
    """
    pair_structs = ", ".join(
        f"{{'column_a': '{a}', 'column_b': '{b}', 'n': count({a} + {b}), 'r': nullif(corr({a}, {b}), 'nan'::DOUBLE)}}"
        for a in columns
        for b in columns
    )
    shifted_columns = ", ".join(
        f"({name} + 0::HUGEINT - min({name}) OVER ())::DOUBLE AS {name}"
        for name in columns
    )
    return f"SELECT unnest([{pair_structs}], recursive := true) FROM (SELECT {shifted_columns} FROM {relation})"


TRAIN_WITH_TIME = with_day_and_hour("train_log")
CLICKS_WITH_TIME = with_day_and_hour(CLICKS)
PLANNED_CLICKS = (
    f"(FROM {CLICKS_WITH_TIME} WHERE if(split = 'train', day BETWEEN 1 AND 7, day = 8))"
)
MISSING_COUNT = "(" + " + ".join(f"{is_missing(field)}::INT" for field in FIELDS) + ")"
