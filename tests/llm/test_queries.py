"""Tests for the predefined queries on typical, edge-case and empty tables."""

import hashlib
import struct

import pyarrow.parquet as pq
import pytest

from cartcast.llm import queries
from cartcast.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from tests.compare import physical_plan, collect_rows
from tests.llm.made_up import assert_columns_match_sql

EXPECTED_SCHEMAS = {
    queries.masked_token_counts: "doc_id bigint, n_tokens bigint, n_edits int, n_tokens_masked bigint",
    queries.token_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.near_duplicate_components: "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
}


@pytest.fixture(params=["small_dir", "odd_texts_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, no_texts_dir, query):
    result = query(spark, no_texts_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries.URL_RULE_MATCHES_SQL),
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
    ],
    ids=["urls", "near_duplicates", "quality"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_columns_match_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.quality_verdicts])
def test_native_query_plans_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    df_class, plans = type(spark.range(0)), []

    def capture_plan(method):
        def wrapper(df):
            plans.append(physical_plan(df, "simple"))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    plans.append(physical_plan(query(spark, small_dir), "simple"))
    assert len(plans) > 2
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if keyword in "".join(plans)
    ]


def test_round_trip_digests(spark, data_dir, texts, whole_text_encoder):
    expected = []
    for doc_id, text in sorted(texts.items()):
        ids = whole_text_encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text.encode()),
            )
        )
    assert sorted(collect_rows(queries.token_round_trip(spark, data_dir))) == expected


def test_masked_token_counts_match_full_retokenization(
    spark, data_dir, texts, whole_text_encoder
):
    expected = []
    for doc_id, text in sorted(texts.items()):
        masked, spans = text, sorted(
            find_pattern_spans(text), key=lambda span: -span.start
        )
        for kind, start, end in spans:
            masked = f"{masked[:start]}[{kind.upper()}]{masked[end:]}"
        n_tokens, n_tokens_masked = (
            len(whole_text_encoder.encode_ordinary(version))
            for version in (text, masked)
        )
        expected.append((doc_id, n_tokens, len(spans), n_tokens_masked))
    assert (
        sorted(
            collect_rows(
                queries.masked_token_counts(spark, data_dir).drop("n_chars_encoded")
            )
        )
        == expected
    )


def test_personal_data_counts_and_digests(spark, data_dir, texts):
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span.kind == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert row.base_sha256 == sha256(serialized_spans.encode())
        assert row.spans.startswith(serialized_spans)
