"""Local time expressions over epoch seconds, independent of the system and session time zones."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
DAY = 24 * SECONDS_PER_HOUR


@dataclass(frozen=True)
class LogCalendar:
    """Calendar that maps log timestamps to 1-based local day numbers at a fixed UTC offset.

    ``column`` names the epoch seconds column. Each date or time part is aliased to its standard column name.
    """

    first_day: date = date(2018, 9, 18)
    utc_offset_seconds: int = 8 * SECONDS_PER_HOUR
    column: str = "context_timestamp"

    def start_of(self, day: int) -> int:
        """Return local midnight at the start of ``day``, in epoch seconds."""
        return (
            (self.first_day - date(1970, 1, 1)).days + day - 1
        ) * DAY - self.utc_offset_seconds

    def day(self) -> Column:
        """Return the day number: 0 or negative before the first day, null on int overflow."""
        return F.expr(f"try_cast({self._days_passed()} + 1 AS int) AS day")

    def hour(self) -> Column:
        """Return the local hour (0-23)."""
        return F.expr(f"int({self._second_of_day()} div {SECONDS_PER_HOUR}) AS hour")

    def minute(self) -> Column:
        """Return the minute of the local hour (0-59)."""
        return F.expr(f"int({self._second_of_day()} div 60 % 60) AS min")

    def weekday(self) -> Column:
        """Return the day of the week, from 1 (Tuesday) to 7 (Monday)."""
        return F.expr(
            f"int(pmod({self._days_passed()} + {self.first_day.weekday()} - 1, 7) + 1) AS dow"
        )

    def local_time(self, column: str | None = None, name: str = "time_") -> Column:
        """Return the local time as a string, e.g. ``2018-09-18 07:05:09``."""
        local_seconds = f"{column or self.column} + {self.utc_offset_seconds}"
        # Avoid date_format: it converts through the session time zone and shifts times that fall in a DST gap.
        return F.expr(
            f"string(timestampadd(SECOND, {local_seconds}, TIMESTAMP_NTZ '1970-01-01')) AS {name}"
        )

    def parts(self) -> list[Column]:
        """Return the ``time_``, ``day``, ``hour``, ``min`` and ``dow`` columns."""
        return [
            self.local_time(),
            self.day(),
            self.hour(),
            self.minute(),
            self.weekday(),
        ]

    def on_days(self, days: Iterable[int]) -> Column:
        """Build a filter for clicks on any of ``days``, using timestamp ranges to allow predicate pushdown."""
        selected_days = set(days)
        start_days = sorted(
            day for day in selected_days if day - 1 not in selected_days
        )
        end_days = sorted(day for day in selected_days if day + 1 not in selected_days)
        range_predicates = [
            f"({self.column} >= {self.start_of(start_day)} AND {self.column} < {self.start_of(end_day + 1)})"
            for start_day, end_day in zip(start_days, end_days, strict=True)
        ]
        return F.expr(" OR ".join(range_predicates) or "false")

    def during(self, day: int, hour: int) -> str:
        """Build a SQL filter for clicks in ``hour`` of ``day``, using a timestamp range to allow predicate pushdown."""
        start = self.start_of(day) + hour * SECONDS_PER_HOUR
        return (
            f"({self.column} >= {start} AND {self.column} < {start + SECONDS_PER_HOUR})"
        )

    def _days_passed(self) -> str:
        return f"floor((double({self.column}) - {self.start_of(1)}) / {DAY})"

    def _second_of_day(self) -> str:
        return f"pmod({self.column} % {DAY} + {self.utc_offset_seconds}, {DAY})"


DEFAULT_CALENDAR = LogCalendar()
