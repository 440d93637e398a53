"""Tests for column expressions, using hand-computed expected values."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartcast.days import DaySplit, assign_roles
from cartcast.functions import rates
from cartcast.functions.buckets import user_bucket
from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.functions.lists import list_length, list_token, pair_key
from cartcast.functions.missing import (
    missing_count,
    missing_names,
    null_to_unknown,
    unknown_to_null,
)
from cartcast.sources.logs import read_clicks, union_logs
from tests import made_up
from tests.compare import physical_plan, collect_rows
from tests.made_up import timestamp_at


def make_single_column_df(spark, name, sql_type, values):
    return made_up.make_df(spark, [{name: value} for value in values], {name: sql_type})


@pytest.mark.parametrize(
    "clock", [DEFAULT_CALENDAR, LogCalendar(date(2018, 2, 27), -5 * 3600 - 1800)]
)
def test_time_parts_match_python_datetime(spark, clock):
    # The last two values, one per calendar, map to 02:30 inside the session time zone's DST gap.
    timestamps = [
        timestamp_at(1) - 1,
        timestamp_at(1),
        timestamp_at(7, 23, 3599),
        timestamp_at(40, 7, 309),
        -1,
        1_520_706_600,
        1_520_755_200,
    ]
    expected = []
    for timestamp in timestamps:
        local_dt = datetime.fromtimestamp(
            timestamp, timezone(timedelta(seconds=clock.utc_offset_seconds))
        )
        day = (local_dt.date() - clock.first_day).days + 1
        expected.append(
            (
                f"{local_dt:%Y-%m-%d %H:%M:%S}",
                day,
                local_dt.hour,
                local_dt.minute,
                local_dt.weekday() or 7,
            )
        )
    assert (
        collect_rows(
            make_single_column_df(spark, clock.column, "bigint", timestamps).select(
                *clock.parts()
            )
        )
        == expected
    )


def test_day_is_null_for_out_of_range_timestamps(spark):
    timestamps_df = make_single_column_df(
        spark, DEFAULT_CALENDAR.column, "bigint", [2**63 - 1, -(2**63)]
    )
    assert [
        day
        for day, _ in collect_rows(
            timestamps_df.select(DEFAULT_CALENDAR.day(), DEFAULT_CALENDAR.hour())
        )
    ] == [None, None]


def test_assign_roles_excludes_dropped_days_and_defaults_to_validation(spark):
    log_df = made_up.make_log_df(
        spark, *({"context_timestamp": timestamp_at(day)} for day in range(10))
    )
    clicks_df = assign_roles(
        union_logs({"train": log_df, "test_a": log_df}),
        DaySplit(train=(1, 2, 4), dropped=(1, 5)),
    )
    assert sorted(collect_rows(clicks_df.select("day", "role"))) == [
        (2, "train"),
        (3, "validation"),
        (4, "train"),
        (6, "validation"),
        (7, "validation"),
        (8, "test"),
    ]


@pytest.mark.parametrize(
    "roles", [{"train": (9,)}, {"test": (7,)}, {"validation": (6,)}, {"labelled": ()}]
)
def test_day_split_rejects_inconsistent_roles(roles):
    with pytest.raises(ValueError, match="day"):
        DaySplit(**roles)


def test_day_filters_are_pushed_down_and_columns_are_pruned(spark, small_dir):
    plan = physical_plan(assign_roles(read_clicks(spark, small_dir)).select("row_seq"))
    assert plan.count(f"GreaterThanOrEqual(context_timestamp,{timestamp_at(8)})") == 2
    assert f"LessThan(context_timestamp,{timestamp_at(8)})" in plan
    assert (
        plan.count("ReadSchema: struct<row_seq:bigint,context_timestamp:bigint>") == 3
    )


def test_list_functions_count_empty_tokens_and_pad_with_space(spark):
    lists_df = make_single_column_df(
        spark, "items", "string", ["a:1,2;b:3;c", "a;", "-1", "", None, ":x"]
    )
    parsed_df = lists_df.select(
        list_length("items"), list_token("items", 1), pair_key("items", 0)
    )
    expected = [
        (3, "b:3", "a"),
        (2, "", "a"),
        (1, " ", "-1"),
        (1, " ", ""),
        (1, " ", " "),
        (1, " ", ""),
    ]
    assert collect_rows(parsed_df) == expected


def test_age_buckets_are_non_monotonic_and_exclude_unmapped_codes(spark):
    ages_df = make_single_column_df(
        spark,
        "user_age_level",
        "int",
        [-1, 1001, 1002, 1004, 1005, 1006, 1007, 1008, None],
    )
    assert [
        row[0] for row in collect_rows(ages_df.select(user_bucket("user_age_level")))
    ] == [1, 1, 2, 4, 6, 5, 6, None, None]
    with pytest.raises(PySparkException, match="no bucket for user_age_level 1008"):
        ages_df.select(user_bucket("user_age_level", strict=True)).collect()


def test_rate_functions_differ_for_single_class_groups(spark):
    counts_df = spark.sql(
        "VALUES (4, 1), (2, 0), (2, 2), (0, 0) AS counts(clicks, purchases)"
    )
    assert collect_rows(
        counts_df.select(
            rates.conversion_rate(),
            rates.mixed_rate(),
            rates.mixed_rate(0.0),
            rates.odds(),
        )
    ) == [
        (0.25, 0.25, 0.25, 1 / 3),
        (0.0, None, 0.0, None),
        (1.0, None, 0.0, None),
        (None, None, 0.0, None),
    ]


def test_round_half_even_uses_double_arithmetic(spark):
    df = make_single_column_df(spark, "x", "double", [0.0125, 0.0135, 0.5015, None])
    assert collect_rows(df.select(rates.round_half_even(F.col("x"), 3))) == [
        (0.012,),
        (0.014,),
        (0.501,),
        (None,),
    ]


def test_log_loss_clips_extreme_scores_and_rejects_nulls(spark):
    loss = rates.summed_log_loss(F.col("p"), F.lit(1))
    losses = [
        row[0]
        for row in collect_rows(
            make_single_column_df(spark, "p", "double", [0.5, 0.0]).select(loss)
        )
    ]
    assert losses == pytest.approx([math.log(2), -math.log(1e-15)])
    with pytest.raises(PySparkException, match="null score"):
        make_single_column_df(spark, "p", "double", [None]).select(loss).collect()


def test_only_null_and_numeric_minus_one_are_missing(spark):
    overrides = {
        "item_category_list": "-1",
        "item_property_list": None,
        "item_city_id": -1,
        "user_age_level": None,
    }
    log_df = made_up.make_log_df(
        spark, {**overrides, "predict_category_property": "", "item_pv_level": -2}
    )
    expected_names = "item_property_list,item_city_id,user_age_level"
    assert collect_rows(log_df.select(missing_count(), missing_names())) == [
        (3, expected_names)
    ]
    assert collect_rows(unknown_to_null(log_df).select(*overrides)) == [
        ("-1", None, None, None)
    ]
    assert collect_rows(null_to_unknown(log_df).select(*overrides)) == [
        ("-1", "-1", -1, -1)
    ]
