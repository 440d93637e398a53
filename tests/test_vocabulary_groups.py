"""Tests for pre-aggregating vocabulary column groups before casting their values to strings."""

from cartcast.features import table
from cartcast.operators import encoding
from cartcast.sources.logs import read_clicks, read_table
from tests.compare import collect_rows


def test_column_grouping_preserves_codes_and_counts(spark):
    df = spark.sql(
        "VALUES (10, 'x', 1), (10, 'x', 2), (2, NULL, 2), (NULL, 'nan', NULL) AS clicks(a, b, c)"
    )
    expected = sorted(collect_rows(encoding.build_vocabulary(df, df.columns)))
    assert ("b", "nan", 2, 0) in expected
    for column_groups in ([["b", "a"]], [["a", "b"], ["c"]]):
        assert (
            sorted(
                collect_rows(encoding.build_vocabulary(df, df.columns, column_groups))
            )
            == expected
        )


def test_feature_matrix_aggregates_before_unpivot(spark, signal_dir, monkeypatch):
    df_class = type(spark.range(0))
    plans, original_unpivot = [], df_class.unpivot

    def unpivot_spy(df, *args):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_unpivot(df, *args)

    monkeypatch.setattr(df_class, "unpivot", unpivot_spy)
    blocked_shops_df = read_table(spark, signal_dir, "blocked_shops")
    table.MatrixBase.of(
        read_clicks(spark, signal_dir), blocked_shops_df, table.STANDARD_FEATURES
    )
    assert plans
    assert all("Aggregate" in plan for plan in plans)
