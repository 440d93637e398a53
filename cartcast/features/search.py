"""Features that compare a clicked item with the categories and properties predicted from the search query."""

from pyspark.sql import DataFrame

from cartcast.functions.lists import valid_tokens_sql, tokens_sql


def with_search_matches(clicks: DataFrame) -> DataFrame:
    """Add category_hits, leaf_position, predicted_properties, property_hits and property_share, without a shuffle.

    The hit columns count the distinct predicted categories and properties that match the item. leaf_position is
    the 1-based index of the first prediction of the item's leaf category. Empty tokens and ``-1`` are treated as missing.
    """
    predictions_sql = tokens_sql("predict_category_property")
    property_list_sql = (
        "if(contains(piece, ':'), substring(piece, instr(piece, ':') + 1), '')"
    )
    properties_sql = f"flatten(transform({predictions_sql}, piece -> split({property_list_sql}, ',')))"
    parsed_df = clicks.selectExpr(
        "*",
        f"{valid_tokens_sql(tokens_sql('item_category_list'))} AS _categories",
        f"transform({predictions_sql}, piece -> substring_index(piece, ':', 1)) AS _predicted",
        f"array_distinct({valid_tokens_sql(properties_sql)}) AS _wanted",
    )
    return parsed_df.selectExpr(
        *clicks.columns,
        "size(array_intersect(_predicted, _categories)) AS category_hits",
        "int(nullif(array_position(_predicted, try_element_at(_categories, -1)), 0)) AS leaf_position",
        "size(_wanted) AS predicted_properties",
        f"size(array_intersect(_wanted, {tokens_sql('item_property_list')})) AS property_hits",
    ).selectExpr(
        "*", "try_divide(property_hits, predicted_properties) AS property_share"
    )
