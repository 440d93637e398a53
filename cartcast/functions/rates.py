"""Conversion rates, odds and log loss, computed from a group's ``clicks`` and ``purchases``.

Counts are additive across partitions, days and deliveries, but rates are not. Jobs therefore
aggregate the two counts and defer the division to the last step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.schema import LABEL

PROBABILITY_EPSILON = 1e-15

_BOTH_LABELS = "purchases > 0 AND purchases < clicks"


def label_counts() -> list[Column]:
    """Return aggregate expressions that count ``clicks`` and ``purchases`` over labelled rows."""
    return [F.expr("count(*) AS clicks"), F.expr(f"count_if({LABEL} = 1) AS purchases")]


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated ``clicks`` and ``purchases``."""
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("clicks", "purchases")
    ]


def has_both_labels() -> Column:
    """Check whether a group has both converting and non-converting clicks."""
    return F.expr(_BOTH_LABELS)


def conversion_rate() -> Column:
    """Return purchases per click, or null if there are no clicks."""
    return F.expr("try_divide(purchases, clicks)")


def mixed_rate(one_label: float | None = None) -> Column:
    """Return the conversion rate, falling back to ``one_label`` if all or none of the clicks converted."""
    return F.when(has_both_labels(), conversion_rate()).otherwise(one_label)


def odds(one_label: float | None = None) -> Column:
    """Return purchases per non-converting click, falling back to ``one_label`` if all or none converted."""
    return F.when(
        has_both_labels(), F.expr("try_divide(purchases, clicks - purchases)")
    ).otherwise(one_label)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round ``value`` half to even at ``decimals`` places, using double arithmetic to match NumPy."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def clip_probability(probability: Column) -> Column:
    """Clip a probability to [epsilon, 1 - epsilon] so its log loss is finite. Nulls are preserved."""
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return F.when(probability.isNotNull(), clipped)


def summed_log_loss(
    probability: Column, purchases: Column, clicks: Column | int = 1
) -> Column:
    """Return the total log loss of ``clicks`` rows that share the same predicted purchase probability.

    A null probability fails the job, since an average would skip it and overstate model performance.
    """
    clipped = F.coalesce(
        clip_probability(probability), F.raise_error("cannot evaluate a null score")
    )
    return -(purchases * F.log(clipped) + (clicks - purchases) * F.log(1 - clipped))
