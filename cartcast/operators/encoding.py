"""Label encoding for categorical columns and min-max scaling for continuous columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartcast.functions.literals import nested_literal
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.operators.ranking import with_row_number
from cartcast.session import add_codegen_barrier, run_concurrently

NULL_TEXT = "nan"

_SCALED_PER_METHOD = 8


class Side(NamedTuple):
    """A narrow side table with one row per combination of ``keys`` in a wide log; ``weight`` names the count column."""

    table: DataFrame
    keys: Sequence[str]
    weight: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Side":
        """Build a side table by counting the rows of ``df`` per combination of ``keys``."""
        return cls(df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows")


def cast_to_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the ``columns`` present in ``df`` to strings, replacing nulls with ``NULL_TEXT``."""
    return df.withColumns(
        {name: F.expr(_to_string_sql(name)) for name in columns if name in df.columns}
    )


def build_vocabulary(
    df: DataFrame, columns: Sequence[str], column_groups: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Return one row per column_name and value_text, with its frequency (``uses``) and its ``code``.

    Each column's codes are consecutive from 0 in the code point order of its string values, so ``10`` sorts
    before ``2``. The table stays distributed, whereas ``StringIndexer`` holds every user id in one process.

    ``column_groups`` lists disjoint groups of columns whose value combinations repeat. Each group is pre-aggregated
    in a separate scan before the cast to string, which is faster on columnar storage and yields the same codes.
    """

    def unpivot_keys(side: Side) -> DataFrame:
        string_df = side.table.selectExpr(
            f"{side.weight} AS _rows",
            *(f"{_to_string_sql(key)} AS {key}" for key in side.keys),
        )
        return string_df.unpivot("_rows", None, "column_name", "value_text")

    side_tables = [Side.of(df, group) for group in column_groups]
    if ungrouped := [
        column
        for column in columns
        if not any(column in group for group in column_groups)
    ]:
        side_tables.append(Side(df.withColumn("_rows", F.lit(1)), ungrouped, "_rows"))
    unpivoted_df = reduce(DataFrame.union, map(unpivot_keys, side_tables))
    counts_df = unpivoted_df.groupBy("column_name", "value_text").agg(
        F.expr("coalesce(sum(_rows), 0) AS uses")
    )
    return with_row_number(
        counts_df, ["value_text"], "code", within="column_name", start=0
    )


def fit_codes(
    df: DataFrame, columns: Sequence[str], column_groups: Sequence[Sequence[str]] = ()
) -> dict[str, Lookup]:
    """Build a vocabulary lookup per column, with size estimates so that small ones can be broadcast."""
    return Lookup.per_part(
        build_vocabulary(df, columns, column_groups),
        "column_name",
        columns,
        weight="uses",
    )


def encode(
    df: DataFrame, codes: Mapping[str, Lookup], side_tables: Sequence[Side] = ()
) -> DataFrame:
    """Label-encode each column in ``codes``. Values not seen during fitting become null.

    Each vocabulary that is too large to broadcast would require a shuffle of ``df``. A side table's keys
    are encoded on that narrow table instead, then added to ``df`` in one join along with its other columns.
    A side table's keys must remain unique after ``cast_to_strings``.
    """
    side_by_key = {key: side for side in side_tables for key in side.keys}

    def encode_side_table(side: Side) -> Lookup:
        side_codes = {
            key: codes[key]
            for key in side.keys
            if key in codes and side_by_key[key] is side
        }
        return Lookup.of(
            _join_codes(cast_to_strings(side.table, codes), side_codes, side.keys),
            side.weight,
        )

    lookups = run_concurrently(
        df.sparkSession, *(partial(encode_side_table, side) for side in side_tables)
    )
    # Codes are smaller than strings, so run the broadcast joins first, then join the side table with the most keys.
    broadcast_codes = {
        name: lookup
        for name, lookup in codes.items()
        if name not in side_by_key and lookup.fits_broadcast()
    }
    joined_df = _join_codes(
        cast_to_strings(add_codegen_barrier(df), codes), broadcast_codes, ["row_seq"]
    )
    for side, lookup in sorted(
        zip(side_tables, lookups, strict=True), key=lambda pair: -len(pair[0].keys)
    ):
        joined_df = join_lookup(joined_df, lookup, side.keys)
    remaining_codes = {
        name: lookup
        for name, lookup in codes.items()
        if f"_code_{name}" not in joined_df.columns
    }
    encoded_df = _join_codes(joined_df, remaining_codes, ["row_seq"])
    extra_columns = [
        name
        for side in side_tables
        for name in side.table.columns
        if name not in (*side.keys, side.weight)
    ]
    return encoded_df.selectExpr(
        *(f"_code_{name} AS {name}" if name in codes else name for name in df.columns),
        *extra_columns,
    )


def scale_within(
    df: DataFrame, columns: Sequence[str], group_col: str, groups: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``group_col`` is in ``groups`` and min-max scale ``columns`` to 0..1 per group."""
    result_df = df.filter(F.col(group_col).isin(*groups))
    ranges = {
        row[group_col]: row
        for row in result_df.groupBy(group_col)
        .agg(*_min_max_aggregates(columns))
        .collect()
    }
    group_index = F.array_position(F.lit(list(groups)), F.col(group_col)) - 1
    for offset in range(0, len(columns), _SCALED_PER_METHOD):
        batch = columns[offset : offset + _SCALED_PER_METHOD]
        bounds = [
            [
                ranges[group][column] if group in ranges else (None, None)
                for column in batch
            ]
            for group in groups
        ]
        result_df = _scale_by_position(
            add_codegen_barrier(result_df) if offset else result_df,
            batch,
            bounds,
            group_index,
        )
    return result_df


def min_max_scale(
    df: DataFrame, columns: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    """Scale ``columns`` by their min and max in ``reference_df``; out-of-range values fall outside 0..1."""
    return _min_max_scale(
        df, columns, reference_df.agg(*_min_max_aggregates(columns)).first()
    )


def _to_string_sql(column: str) -> str:
    return f"coalesce(string({column}), '{NULL_TEXT}')"


def _join_codes(
    df: DataFrame, codes: Mapping[str, Lookup], spread_by: Sequence[str]
) -> DataFrame:
    for column, lookup in codes.items():
        table = lookup.table.selectExpr(
            f"value_text AS {column}", f"code AS _code_{column}", "uses AS _uses"
        )
        df = join_lookup(
            df, Lookup(table, lookup.size, "_uses"), [column], spread_by
        ).drop("_uses")
    return df


def _min_max_aggregates(columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"array(double(min({column})), double(max({column}))) AS {column}")
        for column in columns
    ]


def _scale_by_position(
    df: DataFrame,
    columns: Sequence[str],
    bounds: Sequence[Sequence],
    group_index: Column,
) -> DataFrame:
    # Build literal arrays of minimums and spans per group. A constant column gets a span of 1, so it scales to 0.
    minimums = nested_literal(
        [[low for low, _ in row] for row in bounds], "array<array<double>>"
    )
    spans = [
        [1.0 if low == high else high - low for low, high in row] for row in bounds
    ]
    df = df.withColumns(
        {
            "_lows": minimums[group_index],
            "_spans": nested_literal(spans, "array<array<double>>")[group_index],
        }
    )
    scaled_columns = {
        name: F.expr(f"({name} - get(_lows, {i})) / get(_spans, {i})")
        for i, name in enumerate(columns)
    }
    return df.withColumns(scaled_columns).drop("_lows", "_spans")


def _min_max_scale(df: DataFrame, columns: Sequence[str], ranges: Row) -> DataFrame:
    return df.withColumns(
        {column: _min_max_scale_column(column, *ranges[column]) for column in columns}
    )


def _min_max_scale_column(column: str, low: float | None, high: float | None) -> Column:
    """Scale one column, preserving nulls. A constant column becomes 0, whereas Spark ML's scaler gives 0.5."""
    if low is None or high is None:
        return F.expr("double(NULL)")
    if low == high:
        return F.expr(f"if({column} IS NULL, NULL, 0D)")
    return F.expr(f"({column} - ({low!r}D)) / {high - low!r}D")
