"""Tests that incremental loads of late-arriving data match a full rebuild, even after crashes and replays."""

import pytest

from cartcast.plans.late_clicks import ClickStore, DailyCountStore, StatMapStore
from cartcast.queries import late_clicks
from cartcast.queries.fragments import DAY
from cartcast.schema import SchemaError
from cartcast.sources.logs import read_table
from tests.compare import assert_matches_sql
from tests.stops import SimulatedCrash, stop_at_commit

RECOUNT_SQL = f"""
SELECT row_seq, count(*) OVER (PARTITION BY {DAY}, user_id) AS user_count,
       count(*) OVER (PARTITION BY {DAY}, item_id) AS item_count
FROM (FROM train_log UNION ALL FROM late_log)"""


def deliver_with_crashes_and_replays(spark, data_dir, apply_batch):
    late_df = read_table(spark, data_dir, "late_log")
    batches = {
        "monday": late_df.filter("row_seq < 70"),
        "tuesday": late_df.filter("row_seq >= 70"),
    }
    apply_batch(read_table(spark, data_dir, "train_log"), "train_log")
    with stop_at_commit(), pytest.raises(SimulatedCrash):
        apply_batch(batches["monday"], "monday")
    for batch_id in ("monday", "monday", "tuesday", "monday"):
        apply_batch(batches[batch_id], batch_id)


def test_merge_keeps_first_received_row(spark, odd_dir, tmp_path):
    store = ClickStore(spark, str(tmp_path))
    deliver_with_crashes_and_replays(spark, odd_dir, store.merge)
    store.merge(read_table(spark, odd_dir, "late_log"), "sent_again")
    expected_sql = (
        f"SELECT * EXCLUDE (source) FROM ({late_clicks.MERGE_LATE_CLICKS_SQL})"
    )
    assert_matches_sql(store.table.read().drop("source"), expected_sql, odd_dir)
    with pytest.raises(SchemaError, match="is_trade is missing"):
        store.merge(read_table(spark, odd_dir, "test_a_log"), "unlabelled")


def test_stat_maps_count_each_batch_exactly_once(spark, odd_dir, tmp_path):
    store = StatMapStore(spark, str(tmp_path))
    deliver_with_crashes_and_replays(spark, odd_dir, store.add)
    expected_sql = (
        f"SELECT * EXCLUDE (status) FROM ({late_clicks.REFRESH_STAT_MAPS_SQL})"
    )
    assert_matches_sql(
        store.table.read().select("map_name", "day", "key_value", "stat", "clicks"),
        expected_sql,
        odd_dir,
    )


def test_daily_counts_match_full_recount(spark, odd_dir, tmp_path):
    store = DailyCountStore(spark, str(tmp_path))
    deliver_with_crashes_and_replays(spark, odd_dir, store.add)
    assert_matches_sql(
        store.table.read().select("row_seq", "user_count", "item_count"),
        RECOUNT_SQL,
        odd_dir,
    )
    assert store.table.read_commit("tuesday").filter("day NOT IN (2, 3, 11)").isEmpty()
