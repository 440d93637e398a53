"""File-based tables with atomic, idempotent writes."""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartcast.schema import check_schema
from cartcast.sources import files

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_commit.json"


@dataclass(frozen=True)
class Table:
    """A table that stores each write in a new subfolder, ``commit=<number>~<kind>~<name>``.

    A write is committed once its marker file exists, so readers never see partial writes. A write
    whose name is already committed is skipped, which makes reruns and replayed micro-batches
    idempotent. Nothing is deleted: a replace only supersedes the earlier commits.

    Files are Parquet, or delimited text if ``csv_options`` are given. Concurrent writers are not
    supported. Readers need only the table's path.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    csv_options: Mapping[str, str] | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._commits())

    def has_commit(self, name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return any(self._commits(_validate_name(name)))

    def replace(self, rows: DataFrame, name: str | None = None) -> "Table":
        """Overwrite the table's contents with ``rows``."""
        return self._commit(rows, "replace", name)

    def append(self, rows: DataFrame, name: str | None = None) -> "Table":
        """Append ``rows`` to the table."""
        return self._commit(rows, "append", name)

    def upsert(
        self, rows: DataFrame, key_cols: Sequence[str], name: str | None = None
    ) -> "Table":
        """Insert ``rows``, replacing existing rows that match on ``key_cols``. Keys must not be null."""
        return self._commit(rows, "upsert", name, key_cols)

    def compact(self, max_commits: int = 0) -> "Table":
        """Compact the active commits into one with the same layout, if there are more than ``max_commits``."""
        if 0 < len(self.folders()) <= max_commits:
            return self
        rows = self.read()
        layout = self._marker(next(self._commits()))
        Table(
            self.spark, self.path, layout["partition_by"], layout["csv_options"]
        ).replace(rows)
        return self

    def folders(self) -> list[str]:
        """Return the commit folders that make up the current snapshot, oldest first."""
        active_commits = []
        for folder in self._commits():
            active_commits.append(folder)
            if _parse_commit_kind(folder) == "replace":
                break
        return active_commits[::-1]

    def read(self) -> DataFrame:
        """Read the table's current snapshot. Supports partition pruning."""
        if not (folders := self.folders()):
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        base_commits = [
            folder for folder in folders if _parse_commit_kind(folder) != "upsert"
        ]
        upsert_commits = [
            folder for folder in folders if _parse_commit_kind(folder) == "upsert"
        ]
        if not upsert_commits:
            return self._scan(base_commits).drop("commit")

        key_cols = self._marker(upsert_commits[-1])["key"]
        updates_df = self._scan(upsert_commits)
        df = (
            _get_latest_per_key(updates_df, key_cols)
            if len(upsert_commits) > 1
            else updates_df
        )
        if base_commits:
            df = df.unionByName(
                self._scan(base_commits).join(
                    updates_df.select(*key_cols), key_cols, "left_anti"
                )
            )
        return df.drop("commit")

    def read_commit(self, name: str) -> DataFrame:
        """Read the rows written by the named commit."""
        if not (commits := list(self._commits(_validate_name(name)))):
            raise FileNotFoundError(f"{self.path} has no commit named {name}")
        return self._scan(commits).drop("commit")

    def _commit(
        self, rows: DataFrame, kind: str, name: str | None, key_cols: Sequence[str] = ()
    ) -> "Table":
        if name is not None and self.has_commit(name):
            logger.info("%s already holds %s", self.path, name)
            return self
        if kind != "replace" and (latest_commit := next(self._commits(), None)):
            schema = StructType.fromJson(self._marker(latest_commit)["schema"])
            rows = check_schema(
                rows,
                {field.name: field.dataType.simpleString() for field in schema},
                self.path,
            )

        last_attempt = next(files.glob_paths(self.spark, f"{self.path}/commit=*"), None)
        commit_number = _parse_commit_number(last_attempt) + 1 if last_attempt else 1
        folder = f"{self.path}/commit={commit_number:010d}~{kind}~{name or ''}"
        rows.write.partitionBy(*self.partition_by).save(
            folder, **_storage_options(self.csv_options)
        )
        layout = {"partition_by": self.partition_by, "csv_options": self.csv_options}
        files.write_json(
            self.spark,
            f"{folder}/{_COMMIT_MARKER}",
            {**layout, "key": key_cols, "schema": rows.schema.jsonValue()},
        )
        return self

    def _commits(self, name: str = "*") -> Iterator[str]:
        """Iterate over committed folders, newest first. Lazy, so that a write doesn't check every earlier commit."""
        attempts = files.glob_paths(self.spark, f"{self.path}/commit=*~{name}")
        return (
            folder
            for folder in attempts
            if files.exists(self.spark, f"{folder}/{_COMMIT_MARKER}")
        )

    def _marker(self, folder: str) -> dict:
        return files.read_json(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _scan(self, folders: list[str]) -> DataFrame:
        metadata = self._marker(folders[-1])
        schema = StructType.fromJson(metadata["schema"]).add("commit", StringType())
        df = self.spark.read.load(
            folders,
            schema=schema,
            basePath=self.path,
            **_storage_options(metadata["csv_options"]),
        )
        return df.selectExpr(*schema.names)


def _storage_options(csv_options: Mapping[str, str] | None) -> dict[str, str]:
    return (
        {"format": "csv", **csv_options}
        if csv_options
        else {"format": "parquet", **files.COMPACT_PARQUET}
    )


def _get_latest_per_key(updates_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    row_num = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("commit"))
    )
    return updates_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
        raise ValueError(
            f"a commit name may hold letters, digits, '_', '.' and '-', unlike {name!r}"
        )
    return name


def _parse_commit_number(folder: str) -> int:
    return int(folder.rpartition("commit=")[2].split("~")[0])


def _parse_commit_kind(folder: str) -> str:
    return folder.split("~")[-2]
