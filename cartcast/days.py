"""Day-based train, validation and test splits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar

ROLES = ("train", "validation", "test")


@dataclass(frozen=True)
class DaySplit:
    """Assignment of log days to the train, validation and test roles.

    If ``validation`` is empty, it defaults to the labelled days that are not in ``train``.
    Days in ``dropped`` are excluded even if they are listed under a role.
    """

    labelled: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    train: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    validation: tuple[int, ...] = ()
    dropped: tuple[int, ...] = ()
    test: tuple[int, ...] = (8,)
    clock: LogCalendar = DEFAULT_CALENDAR

    def __post_init__(self) -> None:
        if not self.labelled:
            raise ValueError("a day plan needs at least one labelled day")
        if unlabelled_days := sorted(
            {*self.train, *self.validation, *self.dropped} - set(self.labelled)
        ):
            raise ValueError(f"days {unlabelled_days} are not among the labelled days")
        if overlapping_days := sorted(
            set(self.test) & set(self.labelled) | set(self.train) & set(self.validation)
        ):
            raise ValueError(f"days {overlapping_days} have two roles")

    @property
    def fitted(self) -> tuple[int, ...]:
        """The training days, excluding dropped days."""
        return tuple(day for day in self.train if day not in self.dropped)

    @property
    def held_out(self) -> tuple[int, ...]:
        """The validation days, excluding dropped days."""
        return tuple(
            day
            for day in self.validation or self.labelled
            if day not in (*self.train, *self.dropped)
        )

    def role(self) -> Column:
        """Return the role of each click in the unioned logs, or null if its day has no role in its split."""
        is_labelled = F.col("split") == "train"
        return (
            F.when(is_labelled & self.clock.on_days(self.fitted), "train")
            .when(is_labelled & self.clock.on_days(self.held_out), "validation")
            .when(~is_labelled & self.clock.on_days(self.test), "test")
            .alias("role")
        )

    def has_role(self) -> Column:
        """Return a predicate for clicks that have a role, using timestamp ranges for Parquet pushdown."""
        in_train_or_validation = self.clock.on_days((*self.fitted, *self.held_out))
        return F.when(F.col("split") == "train", in_train_or_validation).otherwise(
            self.clock.on_days(self.test)
        )


DEFAULT_DAY_SPLIT = DaySplit()


def assign_roles(clicks: DataFrame, days: DaySplit = DEFAULT_DAY_SPLIT) -> DataFrame:
    """Filter the unioned logs to clicks that have a role, and add role, time_, day, hour, min and dow."""
    return clicks.filter(days.has_role()).select("*", days.role(), *days.clock.parts())
