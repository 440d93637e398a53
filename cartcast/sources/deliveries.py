"""Validate and ingest raw click files, provided as a table of line_id, file_name and line_text.

Fields are delimited by single spaces, without quoting or trimming. A file's header must match the
field names exactly, with or without the label; otherwise the whole file is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.operators.lookup import Lookup, anti_join, join_lookup
from cartcast.schema import FIELD_TYPES, FIELDS, LABEL, REQUIRED_FIELDS
from cartcast.sources.scratch import scratch_space
from cartcast.sources.tables import Table

REJECTION_REASONS = ("bad_header", "bad_field_count", "bad_value")

_TYPES = {**FIELD_TYPES, LABEL: "int"}
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": "-?[0-9]+(?:[.][0-9]+)?",
    "string": "[^ ]+",
}


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    first_line = F.min(F.struct("line_id", "line_text")).alias("first")
    return lines.groupBy("file_name").agg(first_line).select("file_name", "first.*")


def parse_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Parse each line into typed fields and add its validation status as ``verdict``.

    The status is ``header``, ``accepted`` or one of ``REJECTION_REASONS``. The typed fields are only
    meaningful for accepted lines. Empty fields become null, but ``REQUIRED_FIELDS`` and the label
    must not be empty.

    If ``lines`` may contain a partial file, ``header_lines`` must include that file's first line, as
    returned by ``get_first_lines``.
    """
    all_lines = (
        lines
        if header_lines is None
        else lines.select(*header_lines.columns).union(header_lines)
    )
    with_header = join_lookup(
        _strip_carriage_return(lines),
        _build_header_lookup(_strip_carriage_return(all_lines)),
        ["file_name"],
        spread_by=["line_id"],
    )
    parsed = with_header.withColumn("_fields", F.split("_text", " ")).selectExpr(
        "*",
        *(
            f"{_cast_field_sql(index, sql_type)} AS {name}"
            for index, (name, sql_type) in enumerate(_TYPES.items())
        ),
    )
    verdict_sql = f"""
        CASE WHEN _field_count IS NULL THEN 'bad_header'
             WHEN line_id = _header_id THEN 'header'
             WHEN NOT array_size(_fields) <=> _field_count THEN 'bad_field_count'
             WHEN _text RLIKE r'{_build_line_pattern()}' AND {_all_casts_valid_sql()} THEN 'accepted'
             ELSE 'bad_value'
        END AS verdict"""
    return parsed.selectExpr(*lines.columns, verdict_sql, *_TYPES)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, accepted line count and rejected line counts by reason."""
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.expr("bool_or(verdict = 'header') AS header_ok"),
            F.expr("count(*) AS line_count"),
            *(
                F.expr(f"count_if(verdict = '{verdict}') AS {verdict}")
                for verdict in ("accepted", *REJECTION_REASONS)
            ),
        )
    )


@dataclass(frozen=True)
class DeliveryStore:
    """Storage for parsed clicks and quarantined lines.

    Both are partitions of one table, so each line is parsed once and an interrupted write can't
    commit a delivery to one without the other.
    """

    spark: SparkSession
    path: str
    clock: LogCalendar = DEFAULT_CALENDAR

    @property
    def table(self) -> Table:
        """The table of all loaded lines, partitioned by verdict and day."""
        return Table(self.spark, self.path, partition_by=["verdict", "day"])

    @scratch_space()
    def load(self, lines: DataFrame) -> "DeliveryStore":
        """Load files idempotently, skipping any whose name is already in the store."""
        if self.table.exists():
            lines = anti_join(
                lines, self.table.read(), "file_name", spread_by=["line_id"]
            )
        return self.append(lines)

    def append(
        self,
        lines: DataFrame,
        commit_id: str | None = None,
        header_lines: DataFrame | None = None,
    ) -> "DeliveryStore":
        """Parse and append lines that are known to be new. A given ``commit_id`` is applied only once.

        See ``parse_lines`` for ``lines`` and ``header_lines``.
        """
        is_accepted = F.expr("verdict = 'accepted'")
        columns = {
            "day": F.when(is_accepted, self.clock.day()),
            "line_text": F.when(~is_accepted, F.col("line_text")),
        }
        self.table.append(
            parse_lines(lines, header_lines).withColumns(columns), commit_id
        )
        return self

    def clicks(self) -> DataFrame:
        """Return one typed row per accepted line."""
        return (
            self.table.read()
            .filter("verdict = 'accepted'")
            .select("line_id", "file_name", "day", *_TYPES)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines, each with its rejection ``reason``."""
        rejected = self.table.read().filter(F.col("verdict").isin(*REJECTION_REASONS))
        return rejected.selectExpr(
            "file_name", "line_id", "line_text", "verdict AS reason"
        )


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    strip_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("_text", F.expr(strip_sql))


def _build_header_lookup(stripped_lines: DataFrame) -> Lookup:
    """Build a lookup of each file's first line id and field count (null if the header is invalid)."""
    when_clauses = " ".join(
        f"WHEN min(if(_text = '{' '.join(names)}', line_id, NULL)) THEN {len(names)}"
        for names in (FIELDS, _TYPES)
    )
    file_stats = stripped_lines.groupBy("file_name").agg(
        F.expr("count(*) AS _lines"),
        F.expr("min(line_id) AS _header_id"),
        F.expr(f"CASE min(line_id) {when_clauses} END AS _field_count"),
    )
    return Lookup.of(file_stats, weight="_lines")


def _cast_field_sql(index: int, sql_type: str) -> str:
    field = f"get(_fields, {index})"
    return (
        f"nullif({field}, '')"
        if sql_type == "string"
        else f"try_cast({field} AS {sql_type})"
    )


def _build_line_pattern() -> str:
    """Build the regex for a valid line. Casts alone would accept values such as ``+1`` and ``NaN``."""
    field_patterns = [
        (
            _TYPE_PATTERNS[sql_type]
            if name in REQUIRED_FIELDS
            else f"(?:{_TYPE_PATTERNS[sql_type]})?"
        )
        for name, sql_type in FIELD_TYPES.items()
    ]
    return rf"\A{' '.join(field_patterns)}(?: [01])?\z"


def _all_casts_valid_sql() -> str:
    """Return a SQL predicate checking that only empty fields became null. Any other null is an integer overflow."""
    null_checks = ", ".join(f"{name} IS NULL" for name in _TYPES)
    return f"size(array_remove(array({null_checks}), true)) = size(array_remove(_fields, ''))"
