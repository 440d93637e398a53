"""Tests that samples, sketches and confidence intervals stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.operators.distributions import bootstrap_means
from cartcast.operators.selection import sample
from cartcast.queries import estimates
from cartcast.queries.fragments import (
    CLICKS,
    TRAIN_TEST_CLICKS,
    TRAIN_WITH_TIME,
    is_missing,
)
from cartcast.reports import sketches
from cartcast.schema import FIELDS
from tests.compare import connect, collect_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_values(data_dir, sql):
    with connect(data_dir) as conn:
        return [value for (value,) in conn.sql(sql).fetchall()]


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000).toDF("row_seq")
    sampled_ids = {row_seq for (row_seq,) in collect_rows(sample(df, 0.05))}
    for group in (
        range(100_000),
        range(5000),
        range(0, 100_000, 20),
        range(1, 100_000, 64),
    ):
        assert abs(
            len(sampled_ids.intersection(group)) - 0.05 * len(group)
        ) <= 5 * math.sqrt(0.0475 * len(group))
    assert sampled_ids == {
        row_seq for (row_seq,) in collect_rows(sample(df.repartition(3), 0.05))
    }
    assert (
        len(
            sampled_ids
            & {row_seq for (row_seq,) in collect_rows(sample(df, 0.05, seed=1))}
        )
        < len(sampled_ids) / 10
    )
    assert (sample(df, 0).count(), sample(df, 1).count()) == (0, 100_000)


def test_sample_missing_profile_matches_exact_counts_on_sample(spark, data_dir):
    with connect(data_dir) as conn:
        conn.register("drawn", estimates.sample_rows(spark, data_dir).toArrow())
        assert conn.sql("FROM drawn EXCEPT ALL FROM train_log").fetchall() == []
        expected = {
            conn.sql(
                f"SELECT '{field}', count(*), count(*) FILTER ({is_missing(field)}) AS n, n / count(*) FROM drawn"
            ).fetchall()[0]
            for field in FIELDS
        }
    assert (
        set(collect_rows(estimates.sample_missing_profile(spark, data_dir))) == expected
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    report = collect_rows(estimates.approx_cardinality_report(spark, data_dir))
    assert sorted(row[0] for row in report) == sorted(FIELDS)
    for field, *counts in report:
        for estimate, prefix in zip(
            counts, ("", "train", "test", "test_a", "test_b"), strict=True
        ):
            (exact,) = fetch_sql_values(
                data_dir,
                f"SELECT count(DISTINCT [{field}]) FROM {CLICKS} WHERE split ^@ '{prefix}'",
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    report = collect_rows(estimates.approx_quartiles(spark, data_dir))
    assert len(report) == 24
    for split, field, n, min_value, *quartiles, max_value in report:
        values = sorted(
            fetch_sql_values(
                data_dir,
                f"SELECT {field} FROM {TRAIN_TEST_CLICKS} WHERE split = '{split}' AND {field} NOTNULL",
            )
        )
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1)
                <= probability * n
                <= max_rank + 0.001 * n + 1
            )


def test_approx_frequent_keys_include_heavy_hitters_and_exclude_rare_keys(
    spark, data_dir
):
    report = collect_rows(estimates.approx_frequent_keys(spark, data_dir))
    for field in estimates.KEY_COLUMNS:
        exact = Counter(fetch_sql_values(data_dir, f"SELECT {field} FROM train_log"))
        total = exact.total()
        approx = {key: clicks for name, key, clicks in report if name == field}
        assert not approx.keys() & {None, -1}
        assert approx.keys() >= {
            key for key, clicks in exact.items() if clicks >= 0.004 * total
        } - {None, -1}
        assert all(
            exact[key] >= 0.002 * total
            and abs(approx[key] - exact[key]) <= 0.001 * total
            for key in approx
        )


def test_sketches_merge_across_more_partitions_than_shards(spark):
    df = spark.range(600_000, numPartitions=sketches.SHARDS + 44)
    log_df = df.selectExpr(
        "'train' AS split", "if(id % 250 = 0, 7, id + 10) AS user_id", "id AS level"
    )
    ((_, key, clicks),) = collect_rows(
        sketches.estimate_frequent_keys(log_df, ["user_id"])
    )
    assert (key, clicks) == (7, pytest.approx(2400, abs=600))
    assert sketches.estimate_distinct_counts(
        log_df, ["level"]
    ).first().train == pytest.approx(600_000, rel=0.05)
    assert sketches.estimate_quartiles(log_df, ["level"]).filter(
        "n > 0"
    ).first().median == pytest.approx(300_000, abs=600)


def test_confidence_interval_matches_exhaustive_bootstrap(spark, data_dir):
    report = collect_rows(estimates.group_mean_interval(spark, data_dir))
    labelled_sql = f"FROM {TRAIN_WITH_TIME} WHERE day BETWEEN 1 AND 7"
    assert {row[0] for row in report} == set(
        fetch_sql_values(data_dir, f"SELECT DISTINCT hour {labelled_sql}")
    )
    for hour, day_count, mean_rate, ci_lower, ci_upper in report:
        rates = fetch_sql_values(
            data_dir,
            f"SELECT avg(is_trade) {labelled_sql} AND hour = {hour} GROUP BY day",
        )
        assert (day_count, mean_rate) == (len(rates), pytest.approx(np.mean(rates)))
        resample_means = reduce(np.add.outer, [rates] * len(rates)) / len(rates)
        bounds = np.quantile(resample_means, [0.005, 0.06, 0.94, 0.995])
        assert bounds[0] <= ci_lower <= bounds[1]
        assert bounds[2] <= ci_upper <= bounds[3]


def test_confidence_interval_has_zero_width_for_constant_values(spark):
    df = spark.range(3).select(F.lit(0).alias("hour"), F.lit(0.1).alias("rate"))
    assert collect_rows(bootstrap_means(df, "rate", ["hour"])) == [
        (0, 3, 0.1, 0.1, 0.1)
    ]
