"""Tests for dropping heavy users from synthetic logs with too many users to broadcast."""

from collections import Counter

import pytest

from cartcast.features.cleaning import drop_heavy_users
from cartcast.operators.lookup import BROADCAST_LIMIT_SETTING
from tests import made_up
from tests.compare import physical_plan, collect_rows

USERS = [user_id for user_id in range(300) for _ in range(1 + user_id % 20)]


@pytest.mark.parametrize(
    ("row_seq", "max_clicks", "stays_in_place"),
    [
        pytest.param(lambda i: i - 1000, 14, True, id="around_zero"),
        pytest.param(lambda i: 2 * i - 2**63, 17, True, id="lowest_with_gaps"),
        pytest.param(lambda i: i * 10**6, 14, False, id="sparse"),
        pytest.param(lambda i: i % 3000, 14, False, id="repeated"),
        pytest.param(lambda i: i or None, 14, False, id="null"),
    ],
)
def test_drop_heavy_users_avoids_shuffle_when_row_seq_is_dense_unique_key(
    spark, configure, row_seq, max_clicks, stays_in_place
):
    configure(
        {BROADCAST_LIMIT_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    clicks = [
        (row_seq(i), user_id, made_up.timestamp_at(1))
        for i, user_id in enumerate(USERS)
    ]
    column_types = dict.fromkeys(("row_seq", "user_id", "context_timestamp"), "bigint")
    log_df = made_up.make_df(
        spark,
        [dict(zip(column_types, click, strict=True)) for click in clicks],
        column_types,
    )
    filtered_df = drop_heavy_users(log_df, max_clicks)
    assert (") Exchange" not in physical_plan(filtered_df)) == stays_in_place
    clicks_with_counts = [(*click, 1 + click[1] % 20) for click in clicks]
    assert Counter(collect_rows(filtered_df)) == Counter(
        click for click in clicks_with_counts if click[-1] <= max_clicks
    )
