"""Nearest-neighbour conversion rate estimates for cold-start items with no labelled clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import rates
from cartcast.functions.lists import valid_tokens_sql, tokens_sql
from cartcast.operators.lookup import count_lookup, join_lookup
from cartcast.schema import LABEL
from cartcast.sources.scratch import checkpoint

_CANDIDATE_JOIN_KEYS = ["item_category_list", "item_price_level"]


def new_item_rates(
    clicks: DataFrame, neighbours: int = 10, block_items: int = 512
) -> DataFrame:
    """Estimate each test-only item's conversion rate as the pooled rate of its nearest labelled neighbours.

    Candidates must share the category list, price level and at least one property. They are ranked by the
    Jaccard similarity of their properties, then by id. Items with no candidates fall back to the base rate.
    """
    items = checkpoint(_get_latest_items(clicks))
    new_items = items.filter("clicks = 0").select(
        "item_id", *_CANDIDATE_JOIN_KEYS, "properties"
    )
    similarity_window = Window.partitionBy("item_id").orderBy("distance", "other")
    candidates = _top_neighbours_per_block(
        new_items, items.filter("clicks > 0"), neighbours, block_items
    )
    nearest_items = candidates.withColumn(
        "rank", F.row_number().over(similarity_window)
    ).filter(F.col("rank") <= neighbours)
    base_rate = (
        items.agg(*rates.summed_counts()).select(rates.conversion_rate()).first()[0]
    )
    return (
        new_items.select("item_id")
        .join(nearest_items, "item_id", "left")
        .groupBy("item_id")
        .agg(
            F.expr("int(count(other)) AS neighbours"),
            F.min_by("other", "rank").alias("nearest_item_id"),
            F.expr("-min(distance) AS similarity"),
            *rates.summed_counts(),
        )
        .withColumn(
            "estimated_rate", F.coalesce(rates.conversion_rate(), F.lit(base_rate))
        )
    )


def _get_latest_items(clicks: DataFrame) -> DataFrame:
    """Return each item's latest attributes, preferring labelled clicks, and its labelled click and purchase counts."""
    is_labelled = F.col("split") == "train"
    recency_key = F.struct(is_labelled, "context_timestamp", "split", "row_seq")
    items = clicks.groupBy("item_id").agg(
        F.max_by(
            F.struct(*_CANDIDATE_JOIN_KEYS, "item_property_list"), recency_key
        ).alias("latest"),
        F.count_if(is_labelled).alias("clicks"),
        F.count_if(is_labelled & (F.col(LABEL) == 1)).alias("purchases"),
    )
    properties_sql = f"array_distinct({valid_tokens_sql(tokens_sql('latest.item_property_list'))}) AS properties"
    return items.selectExpr(
        "item_id",
        "clicks",
        "purchases",
        *(f"latest.{name}" for name in _CANDIDATE_JOIN_KEYS),
        properties_sql,
    )


def _top_neighbours_per_block(
    new_items: DataFrame, labelled_items: DataFrame, top_k: int, block_items: int
) -> DataFrame:
    """Score each new item against candidate blocks with the same join key, exploding only the ``top_k`` per block."""
    counted_df = join_lookup(
        labelled_items,
        count_lookup(labelled_items, _CANDIDATE_JOIN_KEYS, "n_items"),
        _CANDIDATE_JOIN_KEYS,
        ["item_id"],
    ).filter("n_items > 0")
    block_id = F.expr(
        f"pmod(xxhash64(item_id), ceil(n_items / {block_items})) AS block"
    )
    candidate = F.struct(
        F.col("item_id").alias("other"), "properties", "clicks", "purchases"
    )
    blocks = counted_df.groupBy(*_CANDIDATE_JOIN_KEYS, block_id).agg(
        F.collect_list(candidate).alias("candidates")
    )
    overlap_sql = "transform(candidates, known -> size(array_intersect(known.properties, properties)))"
    scores_sql = f"""zip_with(candidates, {overlap_sql}, (known, shared) -> struct(
        -shared / greatest(size(properties) + size(known.properties) - shared, 1) AS distance,
        known.other AS other, known.clicks AS clicks, known.purchases AS purchases))"""
    top_k_sql = f"slice(sort_array(filter({scores_sql}, known -> known.distance < 0)), 1, {top_k})"
    # Adaptive query execution splits skewed partitions on both sides of the join.
    return new_items.join(blocks, _CANDIDATE_JOIN_KEYS).selectExpr(
        "item_id", f"inline({top_k_sql})"
    )
