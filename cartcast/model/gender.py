"""Imputation of unknown genders from the other user profile fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.functions.missing import all_present
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.schema import UNKNOWN
from cartcast.sources.scratch import checkpoint

PROFILE_FIELDS = ("user_age_level", "user_star_level", "user_occupation_id")


def fill_gender(
    log: DataFrame,
    days: DaySplit = DEFAULT_DAY_SPLIT,
    profile_cols: Sequence[str] = PROFILE_FIELDS,
) -> DataFrame:
    """Return the clicks with no missing ``profile_cols``, adding the day and the known, predicted and filled gender.

    The prediction is the most frequent gender among training clicks with the same profile, or among
    all training clicks for an unseen profile; ties go to the lowest code. With so few possible
    profiles, no classifier on these fields can fit the training data better than this lookup table.
    """
    known_gender = F.expr(f"nullif(user_gender_id, {UNKNOWN}) AS known_gender")
    clicks = log.filter(all_present(profile_cols)).select(
        "*", days.clock.day(), known_gender
    )
    train_clicks = clicks.filter(days.clock.on_days(days.fitted)).filter(
        "known_gender IS NOT NULL"
    )
    gender_counts = checkpoint(
        train_clicks.groupBy(*profile_cols, "known_gender").agg(
            F.count("*").alias("votes")
        )
    )

    gender_mode = F.expr(
        "min(struct(-votes, known_gender)).known_gender AS predicted_gender"
    )
    global_mode = (
        gender_counts.groupBy("known_gender")
        .agg(F.sum("votes").alias("votes"))
        .agg(gender_mode)
    )
    return (
        join_lookup(
            clicks,
            Lookup.of(gender_counts.groupBy(*profile_cols).agg(gender_mode)),
            profile_cols,
        )
        .withColumn(
            "predicted_gender", F.coalesce("predicted_gender", global_mode.scalar())
        )
        .withColumn("filled_gender", F.coalesce("known_gender", "predicted_gender"))
    )
