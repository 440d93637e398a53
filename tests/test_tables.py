"""Tests for atomic, idempotent table commits and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cartcast.schema import SchemaError
from cartcast.session import run_concurrently
from cartcast.sources.scratch import checkpoint, scratch_space, get_shared_folder, stage
from cartcast.sources.tables import Table
from tests.compare import physical_plan, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"), partition_by=["day"])


@pytest.fixture
def rows(spark):
    return lambda first_id, last_id, text_expr: spark.range(
        first_id, last_id + 1
    ).selectExpr("id % 2 AS day", "id", f"{text_expr} AS text")


def read_table_rows(table):
    return sorted(
        collect_rows(Table(table.spark, table.path).read().select("id", "text"))
    )


def test_replace_supersedes_rows_without_deleting_files(table, rows):
    original_files = set(Path(table.append(rows(0, 1, "'old'")).path).rglob("*"))
    assert read_table_rows(table.replace(rows(5, 5, "'new'"))) == [(5, "new")]
    assert original_files <= set(Path(table.path).rglob("*"))


def test_named_commit_is_idempotent_after_compaction(table, rows):
    table.append(rows(0, 0, "'a'"), "batch-1").append(
        rows(1, 1, "'b'"), "batch-11"
    ).compact()
    assert read_table_rows(table.append(rows(0, 0, "'a'"), "batch-1")) == [
        (0, "a"),
        (1, "b"),
    ]
    assert collect_rows(table.read_commit("batch-11")) == [(1, 1, "b")]


def test_upsert_keeps_latest_row_per_key(table, rows):
    table.append(rows(0, 2, "'a'")).upsert(rows(1, 3, "'b'"), ["id"]).upsert(
        rows(2, 2, "'c'"), ["id"]
    )
    assert read_table_rows(table) == [(0, "a"), (1, "b"), (2, "c"), (3, "b")]
    assert read_table_rows(table) == read_table_rows(
        Table(table.spark, table.path).compact()
    )
    assert len(table.folders()) == 1
    assert all("/day=" in file for file in table.read().inputFiles())


def test_failed_write_is_not_committed_and_can_be_retried(table, rows):
    table.append(rows(0, 0, "'a'"))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(rows(1, 9, "if(id = 9, raise_error('stopped'), 'b')"), "second")
    assert read_table_rows(table) == [(0, "a")]
    assert read_table_rows(table.replace(rows(1, 1, "'b'"), "second")) == [(1, "b")]


def test_commit_with_truncated_marker_is_ignored(table, rows):
    table.append(rows(0, 0, "'a'"), "first")
    next(Path(table.path).glob("*/_commit.json")).write_bytes(b"")
    assert not table.exists()
    assert read_table_rows(table.append(rows(0, 0, "'a'"), "first")) == [(0, "a")]


def test_empty_commit_preserves_schema(table, rows):
    empty_df = table.replace(rows(0, -1, "'a'")).read()
    assert (empty_df.dtypes, empty_df.count()) == (rows(0, 0, "'a'").dtypes, 0)


def test_day_filter_prunes_partitions_across_commits(table, rows):
    day_df = (
        table.append(rows(0, 3, "'a'"))
        .append(rows(4, 7, "'b'"))
        .read()
        .filter("day = 1")
    )
    assert "PartitionFilters: [isnotnull(day" in physical_plan(day_df)
    assert day_df.count() == 4


def test_raises_on_missing_table_invalid_commit_name_and_schema_mismatch(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="commit name"):
        table.append(rows(0, 0, "'a'"), "../elsewhere")
    with pytest.raises(SchemaError, match="text is int, not string"):
        table.append(rows(0, 0, "'a'")).append(rows(1, 1, "7"))


def test_scratch_space_cleans_up_only_its_own_intermediates(spark):
    existing_df = checkpoint(spark.range(1))
    checkpoint_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_space():
        with scratch_space():
            (staged_df,) = run_concurrently(
                spark, lambda: stage(checkpoint(existing_df))
            )
            result_df = checkpoint(staged_df, is_result=True)
            assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 3
        assert (
            len(set(checkpoint_dir.iterdir()) - existing_paths)
            == result_df.count()
            == 1
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert existing_df.count() == 1


def make_stub_session(master, conf):
    """Create a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_required_except_in_local_mode():
    for master in ("yarn", "local[2]"):
        assert (
            get_shared_folder(
                make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
            )
            == "hdfs:///shared"
        )
    assert Path(get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))
