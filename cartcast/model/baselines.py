"""Baseline scorers that need no training, for comparison with the model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.functions import rates
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.schema import LABEL

NEUTRAL_SCORE = 0.5
BASELINE_KEYS = ("item_price_level", "shop_star_level", "user_gender_id")


def predict_constant(clicks: DataFrame, score: float = NEUTRAL_SCORE) -> DataFrame:
    """Assign the same ``predicted_score`` to every click."""
    return clicks.withColumn("predicted_score", F.lit(score))


def predict_by_key_rate(clicks: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Score each click by the purchase rate of its ``key`` in the labelled log, falling back to the log's base rate."""
    key_rates = log.groupBy(key).agg(F.avg(LABEL).alias("predicted_score"))
    return join_lookup(clicks, Lookup.of(key_rates), [key]).fillna(
        {"predicted_score": base_rate(log)}
    )


def base_rate(log: DataFrame) -> float:
    """Return the overall purchase rate, or 0.5 if the log is empty."""
    return log.agg(F.coalesce(F.avg(LABEL), F.lit(NEUTRAL_SCORE))).first()[0]


def evaluate_baselines(
    log: DataFrame,
    days: DaySplit = DEFAULT_DAY_SPLIT,
    keys: Sequence[str] = BASELINE_KEYS,
) -> DataFrame:
    """Compute the validation log loss of a constant score, the base rate and the purchase rate by each of ``keys``.

    Rows with the same key value get the same score, so losses are computed from counts without joining to the clicks.
    """
    is_train = days.clock.on_days(days.fitted)
    is_held_out = days.clock.on_days(days.held_out)
    base_score = F.lit(base_rate(log.filter(is_train)))
    unpivoted = log.filter(is_train | is_held_out).unpivot(
        [is_train.alias("fitted"), LABEL], list(keys), "key", "value"
    )
    group_stats = unpivoted.groupBy("key", "value").agg(
        F.expr(f"avg(if(fitted AND value IS NOT NULL, {LABEL}, NULL)) AS fitted_rate"),
        F.expr("count_if(NOT fitted) AS clicks"),
        F.expr(f"count_if(NOT fitted AND {LABEL} = 1) AS purchases"),
    )
    metrics = [
        _scorer_metrics("constant", F.lit(NEUTRAL_SCORE), keys[0]),
        _scorer_metrics("base_rate", base_score, keys[0]),
        *(
            _scorer_metrics(key, F.coalesce("fitted_rate", base_score), key)
            for key in keys
        ),
    ]
    return group_stats.agg(F.array(*metrics).alias("scorers")).select(
        F.inline("scorers")
    )


def _scorer_metrics(scorer: str, probability: Column, key: str) -> Column:
    """Aggregate a scorer's row count and log loss over one key's groups, which cover each held-out row exactly once."""
    matches_key = F.col("key") == key
    row_count = F.coalesce(F.sum(F.when(matches_key, F.col("clicks"))), F.lit(0))
    loss = F.sum(
        F.when(
            matches_key,
            rates.summed_log_loss(probability, F.col("purchases"), F.col("clicks")),
        )
    )
    return F.struct(
        F.lit(scorer).alias("scorer"),
        row_count.alias("row_count"),
        F.try_divide(loss, row_count).alias("loss"),
    )
