"""Remove duplicate ids, price outliers, sparse rows and blocked shops from the labelled log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.clock import DEFAULT_CALENDAR, LogCalendar
from cartcast.functions.missing import missing_count
from cartcast.functions.rates import label_counts
from cartcast.operators.duplicates import flag_repeats, deduplicate_keep_first
from cartcast.operators.lookup import (
    count_lookup,
    anti_join,
    join_lookup,
    build_key_lookup,
)
from cartcast.operators.row_numbers import PackedNumbers
from cartcast.schema import LABEL

HEAVY_USER_CLICKS = 14


@dataclass(frozen=True)
class CleaningRules:
    """Row-level rules for excluding labelled clicks from training."""

    outlier_price_levels: tuple[int, ...] = (16, 17)
    unbuyable_price_levels: tuple[int, ...] = (0,)
    sparse_from_missing: int = 5

    def price_outlier(self) -> Column:
        """Return a non-null predicate for outlier price levels and purchases at implausible price levels."""
        price_level = F.col("item_price_level")
        implausible_purchase = price_level.isin(*self.unbuyable_price_levels) & (
            F.col(LABEL) == 1
        )
        return F.coalesce(
            price_level.isin(*self.outlier_price_levels) | implausible_purchase,
            F.lit(False),
        )

    def sparse(self) -> Column:
        """Return a predicate for rows with at least ``sparse_from_missing`` missing fields."""
        return missing_count() >= self.sparse_from_missing


DEFAULT_CLEANING_RULES = CleaningRules()


def drop_invalid_clicks(
    clicks: DataFrame,
    blocked_shops: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Remove price outliers, sparse rows and clicks on blocked shops."""
    return anti_join(clicks, blocked_shops, "shop_id").filter(
        ~(rules.price_outlier() | rules.sparse())
    )


def clean_clicks(
    clicks: DataFrame,
    blocked_shops: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Deduplicate by id, then drop invalid clicks. An id whose first row is invalid is dropped entirely."""
    return drop_invalid_clicks(deduplicate_keep_first(clicks), blocked_shops, rules)


def audit_cleaning(
    clicks: DataFrame,
    blocked_shops: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    clock: LogCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count clicks and purchases by day and outcome (the first rule that rejects a row, or ``kept``)."""
    flagged_df = join_lookup(
        flag_repeats(clicks), build_key_lookup(blocked_shops, "shop_id"), ["shop_id"]
    )
    outcome = (
        F.when(F.col("is_repeat"), "duplicate")
        .when(rules.price_outlier(), "price")
        .when(rules.sparse(), "sparse")
        .when(F.col("listed"), "blocked_shop")
        .otherwise("kept")
    )
    return flagged_df.groupBy(clock.day(), outcome.alias("outcome")).agg(
        *label_counts()
    )


def drop_heavy_users(
    clicks: DataFrame,
    max_clicks: int = HEAVY_USER_CLICKS,
    clock: LogCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Drop a user's clicks on days when they exceed ``max_clicks``, and add ``user_count`` to the remaining rows.

    If the user counts are too large to broadcast, only the click keys are shuffled for the join. Full rows are
    shuffled only if the bit-packed counts are also too large, or if row_seq doesn't uniquely identify a row.
    """
    dated_df = clicks.select("*", clock.day())
    user_counts = count_lookup(dated_df, ["day", "user_id"], "user_count", at_least=2)
    counted_df = join_lookup(dated_df, user_counts, ["day", "user_id"]).fillna(
        {"user_count": 1}
    )
    if not user_counts.fits_broadcast():
        count_cap = max(max_clicks, 0) + 1
        packed_counts = PackedNumbers.of(
            counted_df, F.least("user_count", F.lit(count_cap)), largest=count_cap
        )
        if packed_counts.is_usable():
            counted_df = packed_counts.attach(dated_df, "user_count")
    return counted_df.filter(F.col("user_count") <= max_clicks).drop("day")
