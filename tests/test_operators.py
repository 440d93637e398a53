"""Tests that compare row numbers, quantiles, correlations, encodings and distributions with Python and NumPy."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartcast.operators.correlation import compute_correlations
from cartcast.operators.distributions import frequencies, histogram
from cartcast.operators.encoding import (
    Side,
    encode,
    fit_codes,
    min_max_scale,
    scale_within,
)
from cartcast.operators.ranking import (
    FIVE_NUMBER_QUANTILES,
    exact_quantiles,
    with_row_number,
    with_exclusive_prefix_sum,
)
from cartcast.operators.tfidf import tfidf
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.made_up import BIG_ID, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def table(spark, rows, **column_types):
    return make_df(
        spark, [dict(zip(column_types, row, strict=True)) for row in rows], column_types
    )


def test_row_numbers_restart_per_group_and_large_groups_span_partitions(spark):
    df = spark.range(4000).selectExpr(
        "id", "if(id % 10 = 0, 'few', 'most') AS side", "id % 3 AS score"
    )
    numbered_df = with_row_number(df, [F.desc("score"), "id"], within="side")
    expected = []
    for group in ("few", "most"):
        group_rows = sorted(
            (row for row in collect_rows(df) if row[1] == group),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [(*row, row_number) for row_number, row in enumerate(group_rows, 1)]
    assert_same_rows(collect_rows(numbered_df), expected)
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1600
    )


def test_exclusive_prefix_sum_accumulates_across_partitions(spark):
    prefix_sums_df = with_exclusive_prefix_sum(
        spark.range(500).selectExpr("id", "id % 7 AS weight"), ["id"], "weight"
    )
    assert [row[2] for row in sorted(collect_rows(prefix_sums_df))] == list(
        accumulate((i % 7 for i in range(499)), initial=0)
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.integers(-20, 20), min_size=1, max_size=60), min_size=3, max_size=6
    )
)
def test_exact_quantiles_match_numpy_interpolation(spark, groups):
    counts = [
        (str(name), *entry)
        for name, values in enumerate(groups)
        for entry in Counter(values).items()
    ]
    result_df = exact_quantiles(
        table(spark, counts, name="string", value="double", weight="bigint"), "name"
    )
    probabilities = list(FIVE_NUMBER_QUANTILES.values())
    expected = [
        (str(name), len(values), *np.quantile(values, probabilities).tolist())
        for name, values in enumerate(groups)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_correlations_are_pairwise_complete_and_preserve_large_id_precision(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    offsets = [rng.randrange(50) for _ in range(200)]
    column_data = {
        "id": offsets,
        "time": [1.5e9 + offset + rng.random() for offset in offsets],
        "late": [None if i < 120 else rng.randrange(9) for i in range(200)],
        "flat_when_late": [rng.random() if i < 120 else 0.1 for i in range(200)],
        "once": [1.0] + [None] * 199,
        "never": [None] * 200,
    }
    rows = zip(
        *{**column_data, "id": [BIG_ID + offset for offset in offsets]}.values(),
        strict=True,
    )
    column_types = dict.fromkeys(column_data, "double") | {
        "id": "bigint",
        "late": "bigint",
    }
    result_df = compute_correlations(
        table(spark, rows, **column_types).coalesce(3), list(column_data)
    )

    pandas_df = pd.DataFrame(column_data, dtype=float)
    pandas_df -= pandas_df.min()
    corr = pandas_df.corr()
    expected = [
        (
            a,
            b,
            int((pandas_df[a] + pandas_df[b]).count()),
            None if math.isnan(corr[a][b]) else float(corr[a][b]),
        )
        for a in column_data
        for b in column_data
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    # Each partition starts at a different x, so each task computes with different intermediate values.
    df = spark.range(400, numPartitions=20).selectExpr(
        "if(id % 2 = 0, sin(id), 0.1D) AS x",
        "if(id % 2 = 0, NULL, id) AS y",
        "if(id % 3 = 0, -0.0D, 0.0D) AS zero",
    )
    non_null_df = compute_correlations(df, ["x", "y", "zero"]).where("r IS NOT NULL")
    assert sorted(collect_rows(non_null_df.select("column_a", "column_b"))) == [
        ("x", "x"),
        ("y", "y"),
    ]


def test_category_codes_follow_unicode_code_point_order(spark):
    rows = [(0, 2, "𝒳"), (1, 10, "～"), (2, -1, None), (3, None, "nan"), (4, 10, "")]
    df = table(spark, rows, row_seq="bigint", number="int", word="string")
    codes = fit_codes(df, ["number", "word"])
    expected = [(0, 2, 3), (1, 1, 2), (2, 0, 1), (3, 3, 1), (4, 1, 0)]
    single_join_df = encode(df, codes, [Side.of(df, ["number", "word"])])
    assert physical_plan(single_join_df).count(") SortMergeJoin") == 1
    assert (
        sorted(collect_rows(encode(df, codes)))
        == sorted(collect_rows(single_join_df))
        == expected
    )


def test_min_max_scaling_per_role_and_by_reference_role(spark):
    values_by_role = {"train": [-1, 0, 1], "validation": [0, 1], "test": [5, None]}
    rows = [(role, x) for role, values in values_by_role.items() for x in values]
    df = table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        place="int",
        role="string",
        x="int",
    )

    def collect_values(scaled_df):
        return [x for _, _, x in sorted(collect_rows(scaled_df))]

    assert collect_values(scale_within(df, ["x"], "role", list(values_by_role))) == [
        0,
        0.5,
        1,
        0,
        1,
        0,
        None,
    ]
    assert collect_values(min_max_scale(df, ["x"], df.where("role = 'train'"))) == [
        0,
        0.5,
        1,
        0.5,
        1,
        3,
        None,
    ]
    assert collect_values(min_max_scale(df, ["x"], df.where("role = 'test'"))) == [
        0
    ] * 6 + [None]
    assert collect_values(min_max_scale(df, ["x"], df.where("false"))) == [None] * 7


def test_histogram_handles_constant_and_near_constant_series(spark):
    rows = [("constant", 2.0)] * 5 + [("spike", 0.0)] * 8 + [("spike", 3.0)]
    counts_df = frequencies(
        table(spark, rows, series="string", x="double"), F.col("x"), ["series"]
    )
    assert sorted(collect_rows(histogram(counts_df, "series"))) == [
        ("constant", 0, 2.0, 2.0, 5),
        ("spike", 0, 0.0, 1.0, 8),
        ("spike", 1, 1.0, 2.0, 0),
        ("spike", 2, 2.0, 3.0, 1),
    ]


def test_tfidf_counts_duplicate_and_empty_documents_without_truncating_long_ones(spark):
    documents = ["aa;AA;" + "x;" * 20_000 + "bb", "bb", "bb", "-1", None]
    result_df = tfidf(
        table(spark, enumerate(documents), row_seq="bigint", text="string"), "text"
    )
    rare_weight = 2 * (math.log(6 / 2) + 1)
    common_weight = math.log(6 / 4) + 1
    norm = math.hypot(rare_weight, common_weight)
    expected = [
        (0, "aa", 2, rare_weight / norm),
        (0, "bb", 1, common_weight / norm),
        (1, "bb", 1, 1.0),
        (2, "bb", 1, 1.0),
    ]
    assert_same_rows(collect_rows(result_df), expected)
