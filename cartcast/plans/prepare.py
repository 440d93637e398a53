"""Jobs that persist each stage from raw clicks to model input for downstream jobs.

Each job overwrites its table under ``output_dir`` and returns the written rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit, assign_roles
from cartcast.features.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    clean_clicks,
)
from cartcast.features.stat_maps import fit_maps
from cartcast.features.table import (
    STANDARD_FEATURES,
    FeaturePlan,
    feature_matrix,
    feature_table,
    summarize_roles,
)
from cartcast.operators.encoding import build_vocabulary
from cartcast.sources.scratch import scratch_space
from cartcast.sources.tables import Table

logger = logging.getLogger(__name__)


@scratch_space()
def store_clean_log(
    log: DataFrame,
    blocked_shops: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Write the cleaned labelled log to ``clean_log``."""
    return _overwrite_table(
        clean_clicks(log, blocked_shops, rules), f"{output_dir}/clean_log"
    )


def write_clicks_by_day(
    clicks: DataFrame, output_dir: str, days: DaySplit = DEFAULT_DAY_SPLIT
) -> DataFrame:
    """Write the full click records for the configured days, with role and time features, to ``clicks_by_day``."""
    return _overwrite_table(
        assign_roles(clicks, days), f"{output_dir}/clicks_by_day", ["day"]
    )


def write_stat_maps(
    log: DataFrame, output_dir: str, days: DaySplit = DEFAULT_DAY_SPLIT
) -> DataFrame:
    """Fit the five stat maps and write them to ``stat_maps``."""
    return _overwrite_table(fit_maps(log, days), f"{output_dir}/stat_maps")


@scratch_space()
def store_vocabulary(
    clicks: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the label encodings for ``columns`` to ``vocabulary``."""
    return _overwrite_table(
        build_vocabulary(clicks, columns), f"{output_dir}/vocabulary"
    )


@scratch_space()
def store_features(
    clicks: DataFrame,
    blocked_shops: DataFrame,
    output_dir: str,
    plan: FeaturePlan = STANDARD_FEATURES,
) -> DataFrame:
    """Write the ``features`` table, partitioned by role and day, and log each role's row count and time range."""
    features = _overwrite_table(
        feature_table(clicks, blocked_shops, plan),
        f"{output_dir}/features",
        ["role", "day"],
    )
    for role_summary in summarize_roles(features).collect():
        logger.info("%s: %d rows from %s to %s", *role_summary)
    return features


@scratch_space()
def store_matrix(
    clicks: DataFrame,
    blocked_shops: DataFrame,
    output_dir: str,
    plan: FeaturePlan = STANDARD_FEATURES,
) -> DataFrame:
    """Write the encoded and scaled model input to ``matrix``, partitioned by role."""
    return _overwrite_table(
        feature_matrix(clicks, blocked_shops, plan), f"{output_dir}/matrix", ["role"]
    )


def _overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    return Table(df.sparkSession, path, partition_by).replace(df).read()
