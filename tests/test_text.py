"""Tests for text I/O: full logs, unvalidated deliveries, and submission files."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartcast.queries.model import constant_baseline
from cartcast.schema import LABEL, LOG_LINES_SCHEMA
from cartcast.sources.deliveries import DeliveryStore, parse_lines
from cartcast.sources.tables import Table
from tests import made_up
from tests.compare import collect_rows
from tests.made_up import LABELLED_HEADER, UNLABELLED_HEADER, make_line

# Edge-case and deliberately malformed lines, each paired with its expected validation verdict.
LINE_VERDICTS = [
    (
        make_line(item_id=2**63 - 1, user_id=-(2**63), item_pv_level="0" * 30 + "7"),
        "accepted",
    ),
    (
        make_line(item_brand_id=None, item_property_list=None, shop_score_service=None),
        "accepted",
    ),
    (make_line(item_category_list='"a\tb', shop_score_service=-1) + "\r", "accepted"),
    (None, "bad_field_count"),
    ("", "bad_field_count"),
    (make_line() + " ", "bad_field_count"),
    (make_line().replace(" ", "\t"), "bad_field_count"),
    (make_line().rpartition(" ")[0], "bad_field_count"),
    (LABELLED_HEADER, "bad_value"),
    (make_line() + "\r\r", "bad_value"),
    (make_line() + "\u2028", "bad_value"),
    *(
        (make_line(item_id=value), "bad_value")
        for value in (None, 2**63, "7.1e+18", "+1", "１", "1\t", "-")
    ),
    *((make_line(item_pv_level=value), "bad_value") for value in (2**31, "9.0", "n/a")),
    *(
        (make_line(shop_score_service=value), "bad_value")
        for value in ("NaN", "0,97", "1.", ".5", "1e-3")
    ),
    *((make_line(is_trade=value), "bad_value") for value in (None, 2, "01", "-0")),
]


def make_lines_df(spark, files, first_id=0):
    return made_up.make_df(
        spark, made_up.make_line_records(files, first_id), LOG_LINES_SCHEMA
    )


def test_parse_lines_assigns_expected_verdicts(spark):
    parsed_df = parse_lines(
        make_lines_df(
            spark, {"a.txt": [LABELLED_HEADER, *(text for text, _ in LINE_VERDICTS)]}
        )
    )
    verdicts = collect_rows(parsed_df.orderBy("line_id").select("line_text", "verdict"))
    assert verdicts == [(LABELLED_HEADER, "header"), *LINE_VERDICTS]
    boundary_values_df = parsed_df.filter("line_id = 3").select(
        "item_id", "user_id", "item_pv_level"
    )
    assert collect_rows(boundary_values_df) == [(2**63 - 1, -(2**63), 7)]


def test_load_quarantines_invalid_lines_and_skips_ingested_files(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    first_batch = {
        "a.txt": [LABELLED_HEADER, make_line(), make_line(), "cut short"],
        "b.txt": [make_line()],
    }
    store.load(make_lines_df(spark, first_batch)).load(
        make_lines_df(spark, first_batch)
    )
    store.load(
        make_lines_df(
            spark,
            {
                **first_batch,
                "c.txt": [UNLABELLED_HEADER, make_line().rpartition(" ")[0]],
            },
        )
    )
    assert sorted(
        collect_rows(store.clicks().select("line_id", "file_name", "day", LABEL))
    ) == [
        (3, "a.txt", 1, 0),
        (6, "a.txt", 1, 0),
        (18, "c.txt", 1, None),
    ]
    assert sorted(collect_rows(store.quarantine())) == [
        ("a.txt", 9, "cut short", "bad_field_count"),
        ("b.txt", 12, make_line(), "bad_header"),
    ]


def test_baseline_writes_both_logs_in_order_and_replaces_previous_output(
    spark, small_dir, odd_dir, tmp_path
):
    constant_baseline(spark, small_dir, str(tmp_path))
    scores = sorted(collect_rows(constant_baseline(spark, odd_dir, str(tmp_path))))
    (commit_dir,) = Table(spark, str(tmp_path / "baseline")).folders()
    (part_file,) = Path(commit_dir.removeprefix("file:")).glob("part-*")
    expected = "instance_id predicted_score\n" + "".join(
        f"{instance_id} 0.5\n" for _, _, instance_id, _ in scores
    )
    assert part_file.read_bytes() == expected.encode()
