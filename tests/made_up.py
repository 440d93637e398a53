"""Synthetic click records and input files for the tests, including malformed ones."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartcast.schema import (
    FIELD_TYPES,
    FIELDS,
    LABEL,
    LABELLED_LOG_SCHEMA,
    REQUIRED_FIELDS,
    TABLE_SCHEMAS,
    TEXT_FIELDS,
)

START_TIMESTAMP = 1_537_200_000
BIG_ID = 2**62
LABELLED_HEADER = " ".join((*FIELDS, LABEL))
UNLABELLED_HEADER = " ".join(FIELDS)
EDGE_CASE_TEXTS = (
    "",
    "-1",
    "nan",
    " ",
    "aa;",
    ";;",
    "aa;AA;aa;b",
    "x y;ÉTÉ",
    'say "hi"',
    "～:1",
    "𝒳𝒴;日本語:1,2",
    "a\\",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_DEFAULT_VALUES = {"bigint": 1, "int": 5, "double": 0.5, "string": "10;20"}
_CATEGORY_CODES = {
    "item_price_level": (0, 3, 4, 5, 6, 7, 8, 9, 16, 17),
    "user_gender_id": (0, 0, 1, 2),
    "user_age_level": range(1000, 1009),
    "user_occupation_id": range(2001, 2006),
    "user_star_level": range(3000, 3012),
    "shop_star_level": range(4999, 5004),
}


def timestamp_at(day: int, hour: int = 0, second: int = 0) -> int:
    """Convert a local day and time to epoch seconds."""
    return START_TIMESTAMP + (day - 1) * 86_400 + hour * 3600 + second


def clicks(*row_overrides: Mapping, first_seq: int = 0) -> list[dict]:
    """Build one complete click record per mapping, with sequential row numbers and unique ids unless overridden."""
    defaults = {
        name: _DEFAULT_VALUES[sql_type] for name, sql_type in FIELD_TYPES.items()
    }
    return [
        {
            **defaults,
            "row_seq": seq,
            "instance_id": seq,
            "context_timestamp": timestamp_at(1),
            LABEL: 0,
            **overrides,
        }
        for seq, overrides in enumerate(row_overrides, first_seq)
    ]


def make_arrow_table(
    rows: Iterable[Mapping], schema: Mapping[str, str] = LABELLED_LOG_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: Mapping[str, str] = LABELLED_LOG_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_log_df(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    return make_df(spark, clicks(*row_overrides))


def write_data_dir(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def format_line(click: Mapping, labelled: bool = True) -> str:
    names = (*FIELDS, LABEL) if labelled else FIELDS
    return " ".join("" if click[name] is None else str(click[name]) for name in names)


def make_line(**overrides: object) -> str:
    return format_line(clicks(overrides)[0])


def make_line_records(
    files: Mapping[str, Sequence[str | None]], first_id: int = 0
) -> list[dict]:
    """Convert file contents to ``log_lines`` records with non-consecutive line ids."""
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_id": first_id + 3 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with hot keys, duplicate ids, extreme numbers, edge-case strings and many missing values."""
    rng = random.Random(1)
    train = _make_edge_case_log(rng, 900, range(-1, 10))
    lines = [format_line(click) for click in train[:60]]
    lines += [
        None,
        "",
        LABELLED_HEADER,
        make_line(item_id=2**63),
        make_line(item_pv_level="９"),
        make_line(is_trade=2),
        make_line() + " ",
    ]
    files = {
        "train_1.txt": [LABELLED_HEADER, *lines],
        "Train_1.txt": [
            f"{text}\r"
            for text in (
                UNLABELLED_HEADER,
                *(format_line(click, False) for click in train[:20]),
            )
        ],
        "capitals.txt": [LABELLED_HEADER.upper(), make_line()],
        "unread.txt": [None, LABELLED_HEADER, make_line()],
        "": [LABELLED_HEADER],
    }
    return {
        "train_log": train,
        "test_a_log": _make_edge_case_log(rng, 60, (7, 8, 8, 8, 9)),
        "test_b_log": _make_edge_case_log(rng, 90, (7, 8, 8, 8, 9)),
        "late_log": _make_edge_case_log(rng, 50, (2, 3, 11)),
        "log_lines": make_line_records(files)[::-1],
        "blocked_shops": [
            {"shop_id": shop, "remark": None}
            for shop in (BIG_ID + 1, BIG_ID + 1, 12345)
        ],
    }


def make_signal_tables() -> dict[str, list[dict]]:
    """Build click logs with a 30% conversion rate at the lowest price levels and 2% at all others."""
    rng = random.Random(2)

    def generate_click(days: Sequence[int]) -> dict:
        price_level = rng.randrange(1, 11)
        return {
            "context_timestamp": timestamp_at(
                rng.choice(days), rng.randrange(3), rng.randrange(3600)
            ),
            "item_price_level": price_level,
            "item_pv_level": rng.choice((None, 3, 4)),
            "shop_review_positive_rate": None if rng.random() < 0.02 else 0.9,
            **{
                key: rng.randrange(BIG_ID, BIG_ID + 300)
                for key in ("item_id", "user_id", "shop_id")
            },
            LABEL: int(rng.random() < (0.3 if price_level < 3 else 0.02)),
        }

    test_b = clicks(
        *(
            {**generate_click([8]), "instance_id": BIG_ID + index // 2}
            for index in range(300)
        ),
        generate_click([9]),
    )
    return {
        "train_log": clicks(*(generate_click(range(1, 8)) for _ in range(7000))),
        "test_a_log": clicks(*(generate_click([8]) for _ in range(100))),
        "test_b_log": test_b[::-1],
    }


def _make_edge_case_log(
    rng: random.Random, n_rows: int, days: Sequence[int]
) -> list[dict]:
    def generate_value(name: str, missing_rate: float) -> object:
        if name not in REQUIRED_FIELDS and rng.random() < missing_rate:
            return None if name in TEXT_FIELDS else rng.choice((None, -1))
        if name in _CATEGORY_CODES:
            return rng.choice(_CATEGORY_CODES[name])
        return rng.choice(
            {
                "bigint": (
                    BIG_ID,
                    BIG_ID + rng.randrange(30),
                    rng.choice((-1, -7, 2, 10, 2**63 - 1)),
                ),
                "int": (-2, 0, 1, 2, rng.randrange(40), 2**31 - 1),
                "double": (0.0, 1e-9, rng.random()),
                "string": EDGE_CASE_TEXTS,
            }[FIELD_TYPES[name]]
        )

    def generate_click(row_seq: int) -> dict:
        missing_rate = rng.choice((0.03, 0.03, 0.03, 0.1, 0.7))
        return {
            **{name: generate_value(name, missing_rate) for name in FIELDS},
            "row_seq": row_seq,
            "instance_id": (
                BIG_ID if rng.random() < 0.1 else BIG_ID + rng.randrange(3000)
            ),
            "context_timestamp": timestamp_at(
                rng.choice(days), rng.choice((0, 2, 23)), rng.choice((0, 61, 3599))
            ),
            LABEL: int(rng.random() < 0.2),
        }

    return [
        generate_click(row_seq) for row_seq in rng.sample(range(-5, 3 * n_rows), n_rows)
    ]
