"""Queries for entity history, forward filling, search match features and cold-start conversion rates."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cartcast.features import history
from cartcast.features.search import with_search_matches
from cartcast.features.similar_items import new_item_rates
from cartcast.queries.fragments import CLICKS, is_missing
from cartcast.schema import FIELDS, LABEL
from cartcast.session import run_concurrently
from cartcast.sources.logs import read_clicks
from cartcast.sources.scratch import resolve_output_folder, scratch_space
from cartcast.sources.tables import Table


def build_entity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 history tables for item, user and shop attributes."""
    output_folder = resolve_output_folder(spark, output_dir)

    @scratch_space()
    def write_history(entity: str) -> DataFrame:
        versions = history.build_scd2_history(
            read_clicks(spark, data_dir),
            f"{entity}_id",
            history.ENTITY_ATTRIBUTES[entity],
        )
        entity_history = (
            Table(spark, f"{output_folder}/{entity}_history").replace(versions).read()
        )
        return entity_history.withColumnRenamed(f"{entity}_id", "entity_id").selectExpr(
            f"'{entity}' AS entity", "*"
        )

    tables = run_concurrently(
        spark, *(partial(write_history, entity) for entity in history.ENTITY_ATTRIBUTES)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


BUILD_ENTITY_HISTORY_SQL = "\nUNION ALL BY NAME\n".join(f"""(
    SELECT '{entity}' AS entity, id AS entity_id, version::BIGINT AS version, min(context_timestamp) AS valid_from,
           lead(min(context_timestamp)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS clicks,
           unnest(any_value(state))
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY place) AS version
          FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY place) AS is_new
                FROM (SELECT id, context_timestamp, struct_pack(*COLUMNS('^{entity}_')) AS state,
                             (context_timestamp, split <> 'train', split, row_seq) AS place
                      FROM (SELECT * RENAME ({entity}_id AS id) FROM {CLICKS}))))
    GROUP BY id, version)""" for entity in ("item", "user", "shop"))


def fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing item, user and shop fields with each entity's last known value."""
    fields = [name for names in history.FILLABLE_FIELDS.values() for name in names]
    filled_clicks = history.fill_forward(read_clicks(spark, data_dir))
    return filled_clicks.select(
        "split", "row_seq", *fields, "filled_count", "missing_count"
    )


_REPAIRED = """
    item_brand_id item_city_id item_sales_level user_gender_id user_age_level user_occupation_id user_star_level
    shop_review_positive_rate shop_score_service shop_score_delivery shop_score_description
""".split()
_DONORS = ", ".join(
    f"""if({is_missing(name)}, (
        SELECT {name} FROM {CLICKS} WHERE {name[:4]}_id = click.{name[:4]}_id AND {name} <> -1
           AND context_timestamp <= click.context_timestamp AND {is_missing(f"click.{name}")}
        ORDER BY context_timestamp DESC, {name} LIMIT 1), NULL) AS donor_{name}"""
    for name in _REPAIRED
)
FILL_FROM_HISTORY_SQL = f"""
SELECT split, row_seq, {", ".join(f"coalesce(donor_{name}, {name}) AS {name}" for name in _REPAIRED)},
       {" + ".join(f"(donor_{name} IS NOT NULL)::INT" for name in _REPAIRED)} AS filled_count,
       {" + ".join(f"{is_missing(name)}::INT" for name in _REPAIRED)} - filled_count AS missing_count
FROM (SELECT *, {_DONORS} FROM {CLICKS} AS click)"""


def search_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each clicked item matches the categories and properties predicted from the search query."""
    return with_search_matches(read_clicks(spark, data_dir)).drop(*FIELDS, LABEL)


SEARCH_MATCH_FEATURES_SQL = f"""
SELECT split, row_seq, len(list_intersect(predicted, categories))::INT AS category_hits,
       list_position(predicted, categories[-1]) AS leaf_position, len(wanted)::INT AS predicted_properties,
       len(list_intersect(wanted, string_split(coalesce(item_property_list, ''), ';')))::INT AS property_hits,
       property_hits / nullif(predicted_properties, 0) AS property_share
FROM (SELECT *, [name FOR name IN string_split(coalesce(item_category_list, ''), ';') IF name NOT IN ('', '-1')]
                AS categories,
             string_split(coalesce(predict_category_property, ''), ';') AS pieces,
             [regexp_extract(piece, '^[^:]*') FOR piece IN pieces] AS predicted,
             flatten([string_split(regexp_extract(piece, ':(.*)', 1), ',') FOR piece IN pieces]) AS listed,
             list_distinct([name FOR name IN listed IF name NOT IN ('', '-1')]) AS wanted
      FROM {CLICKS})"""


def estimate_new_item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversion rate of each item seen only in the test logs from its ten nearest neighbours."""
    return new_item_rates(read_clicks(spark, data_dir))


ESTIMATE_NEW_ITEM_RATES_SQL = f"""
WITH items AS (
    SELECT item_id, item_category_list, item_price_level,
           count(is_trade) OVER item AS n, sum(is_trade) OVER item AS pos,
           list_distinct([name FOR name IN string_split(item_property_list, ';') IF name NOT IN ('', '-1')]) AS names
    FROM {CLICKS} WINDOW item AS (PARTITION BY item_id)
    QUALIFY row_number() OVER (item ORDER BY split = 'train' DESC, context_timestamp DESC, split DESC, row_seq DESC) = 1
), nearest AS (
    SELECT fresh.item_id, known.item_id AS other, known.n, known.pos,
           len(list_intersect(fresh.names, known.names)) / len(list_distinct(fresh.names || known.names)) AS alike
    FROM items AS fresh JOIN items AS known USING (item_category_list, item_price_level)
    WHERE fresh.n = 0 AND known.n > 0 AND list_has_any(fresh.names, known.names)
    QUALIFY row_number() OVER (PARTITION BY fresh.item_id ORDER BY alike DESC, other) <= 10
)
SELECT item_id, count(other)::INT AS neighbours, first(other ORDER BY alike DESC, other) AS nearest_item_id,
       max(alike) AS similarity, coalesce(sum(n), 0)::BIGINT AS clicks, coalesce(sum(pos), 0)::BIGINT AS purchases,
       coalesce(sum(pos) / sum(n), (SELECT avg(is_trade) FROM train_log)) AS estimated_rate
FROM (SELECT item_id FROM items WHERE n = 0) LEFT JOIN nearest USING (item_id) GROUP BY item_id"""
