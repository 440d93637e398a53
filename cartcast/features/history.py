"""SCD Type 2 history and forward filling for item, user and shop attributes in the unioned logs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.missing import all_present, missing_count, present_sql
from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.operators.ranking import with_row_number
from cartcast.schema import FIELDS, RATING_FIELDS, SPLITS
from cartcast.session import run_concurrently

ENTITY_ATTRIBUTES = {
    entity: tuple(
        name
        for name in FIELDS
        if name.startswith(f"{entity}_") and name != f"{entity}_id"
    )
    for entity in ("item", "user", "shop")
}
FILLABLE_FIELDS = {
    "item_id": ("item_brand_id", "item_city_id", "item_sales_level"),
    "user_id": ENTITY_ATTRIBUTES["user"],
    "shop_id": RATING_FIELDS,
}


def build_scd2_history(
    clicks: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one row per run of consecutive clicks on a ``key`` with equal ``attributes``.

    Returns the key, ``version`` (1-based, in time order), ``valid_from``, ``valid_to`` (null for the current
    version), ``clicks`` and the attributes. Only a hash of the attributes goes through the sort. Adjacent rows
    are matched by a self-join on row number, because a window would send all of a large shop's clicks to one task.
    """
    # Adding 0 normalizes -0.0 to 0.0.
    attribute_cols = [
        F.col(name) + 0 if name in RATING_FIELDS else F.col(name) for name in attributes
    ]
    attribute_hash = F.unhex(F.sha2(F.to_json(F.struct(*attribute_cols)), 256)).alias(
        "state"
    )
    hashed_df = clicks.select(
        key,
        F.col("context_timestamp").alias("valid_from"),
        "split",
        "row_seq",
        attribute_hash,
    )
    sort_keys = [
        key,
        "valid_from",
        F.array_position(F.lit(list(SPLITS)), F.col("split")),
        "row_seq",
    ]
    ordered_df = with_row_number(hashed_df, sort_keys, "place", start=0)
    previous_rows = ordered_df.selectExpr("place + 1 AS place", key, "state")
    run_starts = with_row_number(
        ordered_df.join(previous_rows, previous_rows.columns, "left_anti").drop(
            "state"
        ),
        ["place"],
        "run",
    )

    run_stats = run_starts.groupBy(key).agg(
        F.min("run").alias("first_run"), F.count("*").alias("runs")
    )
    next_runs = run_starts.selectExpr(
        "run - 1 AS run", "place AS end", "valid_from AS next_from"
    )
    runs = join_lookup(
        run_starts, Lookup.of(run_stats, weight="runs"), [key], ["run"]
    ).join(next_runs, "run", "left")
    return runs.join(
        clicks.select("split", "row_seq", *attributes), ["split", "row_seq"]
    ).selectExpr(
        key,
        "run - first_run + 1 AS version",
        "valid_from",
        "if(run - first_run + 1 < runs, next_from, NULL) AS valid_to",
        f"coalesce(end, {ordered_df.count()}) - place AS clicks",
        *attributes,
    )


def fill_forward(
    clicks: DataFrame, fields_by_key: Mapping[str, Sequence[str]] = FILLABLE_FIELDS
) -> DataFrame:
    """Forward-fill missing fields with the last known value per key, using the lowest value on timestamp ties.

    Fields with no known value yet are left unchanged. Adds ``filled_count`` and the remaining ``missing_count``.
    """
    fields = [name for names in fields_by_key.values() for name in names]
    jobs = [
        partial(_build_fill_lookup, clicks, key, names)
        for key, names in fields_by_key.items()
    ]
    joined_df = clicks.withColumn("missing_before", missing_count(fields))
    for key, fill_lookup in zip(
        fields_by_key, run_concurrently(clicks.sparkSession, *jobs), strict=True
    ):
        joined_df = join_lookup(joined_df, fill_lookup, [key, "context_timestamp"])
    fill_exprs = {
        name: F.expr(f"if({present_sql(name)}, {name}, coalesce(known_{name}, {name}))")
        for name in fields
    }
    filled_df = joined_df.withColumns(fill_exprs).withColumn(
        "missing_count", missing_count(fields)
    )
    return filled_df.selectExpr(
        *clicks.columns,
        "missing_before - missing_count AS filled_count",
        "missing_count",
    )


def _build_fill_lookup(clicks: DataFrame, key: str, fields: Sequence[str]) -> Lookup:
    """Build a lookup of the last known values for each key and timestamp with a missing field.

    Clicks are first aggregated to one row per key and second, so the log's time span bounds each window partition.
    """
    per_second_df = clicks.groupBy(key, "context_timestamp").agg(
        F.every(all_present(fields).eqNullSafe(True)).alias("complete"),
        *(
            F.expr(f"min(if({present_sql(name)}, {name}, NULL)) AS {name}")
            for name in fields
        ),
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("context_timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_known_cols = [
        F.last(name, ignorenulls=True).over(running_window).alias(f"known_{name}")
        for name in fields
    ]
    last_known_df = per_second_df.select(
        key, "context_timestamp", "complete", *last_known_cols
    )
    return Lookup.of(last_known_df.filter("NOT complete").drop("complete"))
