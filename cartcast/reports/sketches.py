"""Single-pass approximate statistics for logs that are too large to profile exactly.

Each task shuffles only fixed-size sketches. They are merged in two stages, first into shards, so no
single task has to read every other task's sketches.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.literals import literal_frame
from cartcast.reports.splits import scope_filter_sql, train_or_test
from cartcast.schema import FIELDS, LEVEL_FIELDS, RATING_FIELDS, UNKNOWN

SHARDS = 256

# Sketch sizes. Errors are about 0.8% for distinct counts, 0.04% for ranks and 0.03% of total rows for key counts.
HLL_LOG_BUCKETS = 14
KLL_SIZE = 8192
TRACKED_KEYS = 10_000

_SCOPE_COLUMNS = {
    "all": "all_data",
    "train": "train",
    "test": "test",
    "test_a": "test_a",
    "test_b": "test_b",
}
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def estimate_distinct_counts(
    clicks: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Estimate each field's distinct count with HyperLogLog: per split, for the combined test logs and overall."""
    # Hash first so that nulls and empty strings, which the sketch would skip, count as values.
    shards = _sketch_shards(
        clicks, fields, f"hll_sketch_agg(xxhash64({{0}}), {HLL_LOG_BUCKETS})", "split"
    )
    estimates = shards.groupBy("column_name").agg(
        *(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {scope_filter_sql(scope)})) AS {name}"
            )
            for scope, name in _SCOPE_COLUMNS.items()
        )
    )
    fields_df = literal_frame(clicks.sparkSession, zip(fields), "column_name string")
    return fields_df.join(estimates, "column_name", "left").fillna(0)


def estimate_quartiles(
    clicks: DataFrame, fields: Sequence[str] = (*RATING_FIELDS, *LEVEL_FIELDS)
) -> DataFrame:
    """Estimate each field's quartiles in the train and test logs with KLL sketches. Min and max are exact."""
    agg_template = (
        "struct(count({0}) AS n, double(min({0})) AS low, double(max({0})) AS high,"
        f" kll_sketch_agg_double(double({{0}}), {KLL_SIZE}) AS ranks)"
    )
    merged = (
        _sketch_shards(
            clicks.withColumn("split", train_or_test()), fields, agg_template, "split"
        )
        .filter("sketch.n > 0")
        .groupBy("split", "column_name")
        .agg(
            F.expr("sum(sketch.n) AS n"),
            F.expr("min(sketch.low) AS min_value"),
            F.expr("max(sketch.high) AS max_value"),
            F.expr(f"kll_merge_agg_double(sketch.ranks, {KLL_SIZE}) AS ranks"),
        )
    )
    quartile_exprs = [
        f"kll_sketch_get_quantile_double(ranks, {prob}) AS {name}"
        for name, prob in _QUARTILES.items()
    ]
    estimates = merged.selectExpr(
        "split", "column_name", "n", "min_value", *quartile_exprs, "max_value"
    )
    fields_df = literal_frame(
        clicks.sparkSession,
        product(("train", "test"), fields),
        "split string, column_name string",
    )
    return fields_df.join(estimates, ["split", "column_name"], "left").fillna({"n": 0})


def estimate_frequent_keys(
    log: DataFrame, fields: Sequence[str], min_share: float = 0.003
) -> DataFrame:
    """Find known values of the id ``fields`` whose estimated share of rows is at least ``min_share``."""
    if min_share * TRACKED_KEYS < 10:
        raise ValueError(
            f"a share of {min_share} is too close to the sketch's error; count exactly instead"
        )
    agg_template = f"struct(count(*) AS n, approx_top_k_accumulate(bigint({{0}}), {TRACKED_KEYS}) AS keys)"
    # At most 1 / min_share values can reach the threshold, so requesting twice that many drops none of them.
    candidates = f"approx_top_k_estimate(approx_top_k_combine(sketch.keys, {TRACKED_KEYS}), {int(2 / min_share)})"
    return (
        _sketch_shards(log, fields, agg_template)
        .groupBy("column_name")
        .agg(F.expr("sum(sketch.n) AS n"), F.expr(f"{candidates} AS candidates"))
        .selectExpr("column_name", "n", "inline(candidates) AS (key_value, clicks)")
        .filter(f"key_value <> {UNKNOWN} AND clicks >= {min_share} * n")
        .drop("n")
    )


def _sketch_shards(
    df: DataFrame, fields: Sequence[str], agg_template: str, *by: str
) -> DataFrame:
    """Build one ``sketch`` per group, shard and column_name. ``{0}`` in ``agg_template`` is the field placeholder."""
    sharded = df.selectExpr(*by, *fields, f"spark_partition_id() % {SHARDS} AS shard")
    sketches = sharded.groupBy(*by, "shard").agg(
        *(F.expr(f"{agg_template.format(name)} AS {name}") for name in fields)
    )
    return sketches.unpivot(list(by), list(fields), "column_name", "sketch")
