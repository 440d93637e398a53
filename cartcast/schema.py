"""Column names and types of the click log and its auxiliary tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

LABEL = "is_trade"
UNKNOWN = -1
TEST_SPLITS = ("test_a", "test_b")
SPLITS = ("train", *TEST_SPLITS)

# Click fields and their SQL types, in the column order of the delivered files.
FIELD_TYPES = {
    "instance_id": "bigint",
    "item_id": "bigint",
    "item_category_list": "string",
    "item_property_list": "string",
    "item_brand_id": "bigint",
    "item_city_id": "bigint",
    "item_price_level": "int",
    "item_sales_level": "int",
    "item_collected_level": "int",
    "item_pv_level": "int",
    "user_id": "bigint",
    "user_gender_id": "int",
    "user_age_level": "int",
    "user_occupation_id": "int",
    "user_star_level": "int",
    "context_id": "bigint",
    "context_timestamp": "bigint",
    "context_page_id": "int",
    "predict_category_property": "string",
    "shop_id": "bigint",
    "shop_review_num_level": "int",
    "shop_review_positive_rate": "double",
    "shop_star_level": "int",
    "shop_score_service": "double",
    "shop_score_delivery": "double",
    "shop_score_description": "double",
}

FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "string")
NUMERIC_FIELDS = tuple(name for name in FIELDS if name not in TEXT_FIELDS)
RATING_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "double")
LEVEL_FIELDS = tuple(name for name in FIELDS if name.endswith("_level"))
REQUIRED_FIELDS = (
    "instance_id",
    "item_id",
    "user_id",
    "context_id",
    "context_timestamp",
    "shop_id",
)

# row_seq is a row's position in its log. Unlike instance_id, it is unique within the log.
UNLABELLED_LOG_SCHEMA = {"row_seq": "bigint", **FIELD_TYPES}
LABELLED_LOG_SCHEMA = {**UNLABELLED_LOG_SCHEMA, LABEL: "int"}
LOG_LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
BLOCKED_SHOPS_SCHEMA = {"shop_id": "bigint", "remark": "string"}

SPLIT_SCHEMAS = {
    "train": LABELLED_LOG_SCHEMA,
    "test_a": UNLABELLED_LOG_SCHEMA,
    "test_b": UNLABELLED_LOG_SCHEMA,
}
TABLE_SCHEMAS = {
    **{f"{split}_log": types for split, types in SPLIT_SCHEMAS.items()},
    "late_log": LABELLED_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "blocked_shops": BLOCKED_SHOPS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when an input's columns or types don't match the expected schema."""


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def check_schema(
    df: DataFrame, expected: Mapping[str, str], source_name: str
) -> DataFrame:
    """Return ``df`` in the expected column order, or raise ``SchemaError`` on a name or type mismatch."""
    actual = dict(df.dtypes)
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [f"{name} is unexpected" for name in actual if name not in expected]
    errors += [
        f"{name} is {actual[name]}, not {sql_type}"
        for name, sql_type in expected.items()
        if actual.get(name, sql_type) != sql_type
    ]
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.selectExpr(*expected)
