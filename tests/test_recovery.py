"""Tests that query results are unaffected by executor loss."""

import pytest

from cartcast.queries import get_query_catalog, get_reference_sql
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark):
    """Remove all shuffle outputs and cached blocks, as if the only executor had been replaced."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["sort_click_trails", "describe_columns", "gate_repeat_clicks"]
)
def test_query_recovers_from_executor_loss_after_each_checkpoint(
    spark, odd_dir, monkeypatch, name
):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    executor_losses = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        executor_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    query = get_query_catalog()[name]
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)
    assert executor_losses
