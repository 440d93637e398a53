"""End-to-end tests that verify the output files of jobs and CLI commands."""

import json
import math
import re
from dataclasses import replace

import pytest

from cartcast.cli import main
from cartcast.queries import get_query_catalog, get_reference_sql
from cartcast.queries.model import score_with_saved_model
from cartcast.schema import SchemaError
from cartcast.sources.deliveries import DeliveryStore
from cartcast.sources.logs import Inputs, read_table
from cartcast.sources.tables import Table
from tests import made_up
from tests.compare import assert_matches_sql, collect_rows


def read_text_output(output_dir):
    """Return the shared header and the data lines from all part files in a directory."""
    parts = [
        part.read_bytes().decode().removesuffix("\n").split("\n")
        for part in sorted(output_dir.glob("part-*"))
    ]
    (header,) = {lines[0] for lines in parts}
    return header, [line for lines in parts for line in lines[1:]]


def get_scorable_clicks(clicks):
    test_day_clicks = [
        click
        for click in clicks
        if click["context_timestamp"] < made_up.timestamp_at(9)
    ]
    scorable_clicks = [
        click
        for click in test_day_clicks
        if click["shop_review_positive_rate"] is not None
    ]
    return sorted(scorable_clicks, key=lambda click: click["row_seq"])


def test_profile_writes_every_report(spark, small_dir, tmp_path):
    main(["profile", "--data", small_dir, "--output", str(tmp_path)])
    report_names = {report_dir.name for report_dir in tmp_path.iterdir()} - {"overview"}
    assert len(report_names) == 9
    for name in report_names:
        assert_matches_sql(
            Table(spark, str(tmp_path / name)).read(),
            get_reference_sql(get_query_catalog()[name]),
            small_dir,
        )


def test_load_ingests_multi_partition_files_exactly_once(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    input_dir = tmp_path / "inbox"
    store = DeliveryStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()
    for file_name, ids in (("a.txt", range(100)), ("b.txt", range(100, 105))):
        lines = [
            made_up.LABELLED_HEADER,
            *(made_up.make_line(instance_id=click_id) for click_id in ids),
            "cut short",
        ]
        (input_dir / file_name).write_bytes("\r\n".join(lines).encode())
        main(["load", "--files", str(input_dir), "--output", store.path])
    assert [
        row.instance_id
        for row in store.clicks().orderBy("file_name", "line_id").collect()
    ] == list(range(105))
    assert (
        collect_rows(store.quarantine().select("line_text", "reason"))
        == [("cut short", "bad_field_count")] * 2
    )


def test_jobs_reject_log_with_mismatched_schema(spark, small_dir):
    inputs = Inputs.in_folder(small_dir)
    with pytest.raises(SchemaError, match="is_trade is missing"):
        replace(inputs, train=inputs.test_a).clicks(spark)


def test_query_command_writes_result_and_list_command_shows_query(
    spark, small_dir, tmp_path, capsys
):
    main(["query", "fit_stat_maps", "--data", small_dir, "--output", str(tmp_path)])
    stored_df, result_df = (
        Table(spark, str(tmp_path / name)).read()
        for name in ("stat_maps", "results/fit_stat_maps")
    )
    assert stored_df.count() == result_df.count() > 0
    main(["list"])
    assert re.search(
        r"^fit_stat_maps +Fit and store", capsys.readouterr().out, re.MULTILINE
    )
