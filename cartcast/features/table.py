"""Build the feature table and the model's input matrix."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import ROLES, DEFAULT_DAY_SPLIT, DaySplit
from cartcast.features import stat_maps
from cartcast.features.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    drop_invalid_clicks,
)
from cartcast.features.counts import (
    DEFAULT_REPEAT_THRESHOLDS,
    ITEM_DAILY_COUNTS,
    SHOP_VISIT_KEYS,
    USER_DAILY_COUNTS,
    RepeatClickThresholds,
    find_visits_over_threshold,
    compute_visit_counts,
    with_repeat_depth,
    with_group_total,
)
from cartcast.functions.buckets import user_bucket
from cartcast.functions.lists import list_length, list_token, pair_key
from cartcast.operators.duplicates import deduplicate_keep_first
from cartcast.operators.encoding import (
    Side,
    cast_to_strings,
    encode,
    fit_codes,
    min_max_scale,
    scale_within,
)
from cartcast.operators.lookup import Lookup, count_lookup, join_lookup
from cartcast.schema import LABEL, TEXT_FIELDS
from cartcast.session import run_concurrently
from cartcast.sources.scratch import checkpoint, stage

IDENTITY = ("split", "row_seq", "role", "instance_id", LABEL)
TIME_PARTS = ("time_", "day", "hour", "min")

# Model features in matrix column order: categorical (encoded) first, then continuous (scaled).
CATEGORICAL = (
    "item_id",
    "item_brand_id",
    "item_city_id",
    "user_id",
    "user_age_level",
    "user_occupation_id",
    "context_page_id",
    "shop_id",
    "effe_th",
    "category_1",
    "category_2",
    "property_0",
    "property_1",
    "property_2",
    "predict_category_0",
)
CONTINUOUS = (
    "shop_review_num_level",
    "shop_review_positive_rate",
    "shop_score_service",
    "shop_star_rate",
    "item_count",
    "item_sales_level",
    "item_pv_level",
    "len_item_category",
    "len_item_property",
    "len_predict_category_property",
    "collected_level_count",
    "item_price_rate",
    "user_count",
    "user_star_level_",
    "user_shop_count",
    "user_shop_count_count",
    "gender_trade_rate",
    "dow",
    "hour_count",
)
FEATURES = (*CATEGORICAL, *CONTINUOUS)

_ITEM_FEATURES = tuple(
    name
    for name in CATEGORICAL
    if name.startswith(("item_", "shop_", "category_", "property_"))
)
_CONTEXT_FEATURES = tuple(
    name for name in CATEGORICAL if name not in (*_ITEM_FEATURES, "user_id")
)
_ITEM_DAY = ITEM_DAILY_COUNTS["item_count"]
_SINGLE_CLICK_COUNTS = {
    "user_count": 1,
    "item_count": 1,
    "user_shop_count": 0,
    "user_shop_count_count": 0,
}
_RATED = "shop_review_positive_rate IS NOT NULL"
_UNUSED_FIELDS = ("context_id", "shop_score_delivery", "shop_score_description")


@dataclass(frozen=True)
class FeaturePlan:
    """Configuration for transforming raw clicks into model input.

    By default, lookups are fitted on all labels and each role is scaled by its own range. For an unbiased
    validation loss, set ``leak_free`` (fit lookups on earlier days only) and ``scale_by_train``.
    """

    days: DaySplit = DEFAULT_DAY_SPLIT
    rules: CleaningRules = DEFAULT_CLEANING_RULES
    gate: RepeatClickThresholds = DEFAULT_REPEAT_THRESHOLDS
    leak_free: bool = False
    scale_by_train: bool = False

    @property
    def basics(self) -> "FeaturePlan":
        """This plan with default lookup and scaling options. Plans with equal ``basics`` can share a ``MatrixBase``."""
        return FeaturePlan(self.days, self.rules, self.gate)


STANDARD_FEATURES = FeaturePlan()


class MatrixBase(NamedTuple):
    """Cleaned clicks, counts and category codes: the matrix inputs independent of lookup and scaling options."""

    timed: DataFrame
    sides: Sequence[Side]
    codes: Mapping[str, Lookup]

    @classmethod
    def of(
        cls, clicks: DataFrame, blocked_shops: DataFrame, plan: FeaturePlan
    ) -> "MatrixBase":
        """Compute the base from raw clicks.

        The visit dimension has nearly one row per click, and the item dimension requires shuffling the clicks.
        Each is built only if the lookups it would combine are too large to broadcast, or if an id is null,
        since only dimension joins are null-safe.
        """
        prepared_df = _prepare_clicks(clicks, blocked_shops, plan)
        codes, visits_over_threshold, item_counts, has_all_ids = run_concurrently(
            clicks.sparkSession,
            lambda: fit_codes(
                prepared_df.filter(_RATED),
                CATEGORICAL,
                [_ITEM_FEATURES, _CONTEXT_FEATURES, ["user_id"]],
            ),
            lambda: find_visits_over_threshold(prepared_df, plan.gate),
            lambda: count_lookup(prepared_df, _ITEM_DAY, "item_count", at_least=2),
            prepared_df.filter(
                "user_id IS NULL OR item_id IS NULL OR shop_id IS NULL"
            ).isEmpty,
        )
        if has_all_ids and visits_over_threshold.fits_broadcast():
            counted_df = with_repeat_depth(
                prepared_df.drop("effe_th"), plan.gate, visits_over_threshold
            )
            user_dimension = _build_user_dimension(prepared_df)
        else:
            counted_df = prepared_df
            user_dimension = Side(
                compute_visit_counts(prepared_df, plan.gate), SHOP_VISIT_KEYS, "depth"
            )
        if has_all_ids and all(
            lookup.fits_broadcast()
            for lookup in (item_counts, *map(codes.get, _ITEM_FEATURES))
        ):
            return cls(
                join_lookup(counted_df, item_counts, _ITEM_DAY).fillna(
                    {"item_count": 1}
                ),
                [user_dimension],
                codes,
            )
        return cls(
            counted_df, [user_dimension, _build_item_dimension(prepared_df)], codes
        )


def list_features() -> list[Column]:
    """Return the lengths and leading tokens of the three list columns, skipping the constant root category."""
    return [
        list_length("item_category_list").alias("len_item_category"),
        list_length("item_property_list").alias("len_item_property"),
        list_length("predict_category_property").alias("len_predict_category_property"),
        *(
            list_token("item_category_list", index).alias(f"category_{index}")
            for index in (1, 2)
        ),
        *(
            list_token("item_property_list", index).alias(f"property_{index}")
            for index in (0, 1, 2)
        ),
        pair_key("predict_category_property", 0).alias("predict_category_0"),
    ]


def feature_table(
    clicks: DataFrame, blocked_shops: DataFrame, plan: FeaturePlan = STANDARD_FEATURES
) -> DataFrame:
    """Build unscaled features for each cleaned labelled click and each test click on the configured days.

    Lookups are fitted before cleaning, and counts are computed after it. Both test logs are counted
    together. Rows without a shop review rate contribute to the counts and are then dropped.
    """
    prepared_df, maps = run_concurrently(
        clicks.sparkSession,
        lambda: _prepare_clicks(clicks, blocked_shops, plan),
        lambda: _fit_map_lookup(clicks, plan),
    )
    # Most users and items have one click per day, so omitting them makes the lookups much smaller.
    visit_counts, item_counts = run_concurrently(
        clicks.sparkSession,
        lambda: Lookup.of(
            compute_visit_counts(prepared_df, plan.gate).filter(
                "user_count > 1 OR user_shop_count > 0"
            ),
            "depth",
        ),
        lambda: count_lookup(prepared_df, _ITEM_DAY, "item_count", at_least=2),
    )
    counted_df = join_lookup(
        join_lookup(prepared_df, visit_counts, SHOP_VISIT_KEYS), item_counts, _ITEM_DAY
    ).fillna(_SINGLE_CLICK_COUNTS)
    return _with_lookups(counted_df, maps, plan).selectExpr(
        *IDENTITY, *TIME_PARTS, *FEATURES
    )


def feature_matrix(
    clicks: DataFrame,
    blocked_shops: DataFrame,
    plan: FeaturePlan = STANDARD_FEATURES,
    keep: Sequence[str] = IDENTITY,
    base: MatrixBase | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of ``feature_table``, followed by its encoded and scaled features.

    All roles share one vocabulary. Counts and codes too large to broadcast are combined into narrow user and
    item dimensions, so each click is shuffled at most twice regardless of user and item cardinality. Pass
    ``base`` to reuse one computed from the same clicks for a plan with the same ``basics``.
    """
    (prepared_df, dimensions, codes), maps = run_concurrently(
        clicks.sparkSession,
        lambda: base or MatrixBase.of(clicks, blocked_shops, plan),
        lambda: _fit_map_lookup(clicks, plan),
    )
    encoded_df = stage(
        encode(_with_lookups(prepared_df, maps, plan), codes, dimensions).selectExpr(
            *keep, *FEATURES
        )
    )
    if plan.scale_by_train:
        return min_max_scale(
            encoded_df, CONTINUOUS, encoded_df.filter("role = 'train'")
        )
    return scale_within(encoded_df, CONTINUOUS, "role", ROLES)


def summarize_roles(features: DataFrame) -> DataFrame:
    """Return the row count and time range for each role."""
    # Cast to a timestamp because min/max on a string column requires a sort-based aggregation.
    time_bounds = [
        F.expr(f"string({agg_func}(CAST(time_ AS timestamp_ntz)))")
        for agg_func in ("min", "max")
    ]
    return (
        features.groupBy("role")
        .agg(F.count("*"), *time_bounds)
        .toDF("role", "row_count", "first_time", "last_time")
    )


def _fit_map_lookup(clicks: DataFrame, plan: FeaturePlan) -> Lookup:
    fit = stat_maps.fit_past_maps if plan.leak_free else stat_maps.fit_maps
    return Lookup.of(fit(clicks.filter("split = 'train'"), plan.days))


def _prepare_clicks(
    clicks: DataFrame, blocked_shops: DataFrame, plan: FeaturePlan
) -> DataFrame:
    parsed_df = stage(_parse_clicks(clicks, blocked_shops, plan))
    return parsed_df.select("*", *plan.days.clock.parts()).select(
        "*", plan.gate.threshold()
    )


def _parse_clicks(
    clicks: DataFrame, blocked_shops: DataFrame, plan: FeaturePlan
) -> DataFrame:
    """Clean and parse clicks. List columns dominate row size, so they are reduced before joins that may shuffle."""

    def parse(df: DataFrame) -> DataFrame:
        filtered_df = df.filter(plan.days.has_role())
        return filtered_df.select("*", plan.days.role(), *list_features()).drop(
            *TEXT_FIELDS, *_UNUSED_FIELDS
        )

    labelled_df = clicks.filter("split = 'train'")
    cleaned_df = deduplicate_keep_first(
        parse(drop_invalid_clicks(labelled_df, blocked_shops, plan.rules)),
        among=labelled_df,
    )
    return cleaned_df.unionByName(parse(clicks.filter("split <> 'train'")))


def _build_user_dimension(prepared_df: DataFrame) -> Side:
    """Build a dimension with the click count for each day and user."""
    dimension = Side.of(
        cast_to_strings(prepared_df, ["user_id"]), USER_DAILY_COUNTS["user_count"]
    )
    return dimension._replace(
        table=dimension.table.withColumn("user_count", F.col(dimension.weight))
    )


def _build_item_dimension(prepared_df: DataFrame) -> Side:
    """Build a dimension of distinct item feature combinations per day, with each item's daily click count."""
    dimension = Side.of(
        cast_to_strings(prepared_df, _ITEM_FEATURES), ("day", *_ITEM_FEATURES)
    )
    return dimension._replace(
        table=with_group_total(
            checkpoint(dimension.table),
            _ITEM_DAY,
            dimension.weight,
            "item_count",
            dimension.keys,
        )
    )


def _with_lookups(prepared_df: DataFrame, maps: Lookup, plan: FeaturePlan) -> DataFrame:
    if plan.leak_free:
        enriched_df = stat_maps.join_past_stat_maps(prepared_df, maps)
    else:
        enriched_df = stat_maps.join_stat_maps(prepared_df, maps, plan.days)
    return enriched_df.filter(_RATED).select("*", user_bucket("user_star_level"))
