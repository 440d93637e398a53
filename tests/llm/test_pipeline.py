"""End-to-end and per-stage tests for the corpus pipeline. The toxic words and email address are synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from cartcast.llm.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    write_data_dir,
)
from tests.llm.test_toxicity import make_document_text

TEXT_WITH_PII = f"{generate_text(3, 40)} write to kim@mail.example today"


@pytest.fixture
def planted_dir(tmp_path):
    texts = {doc_id: make_document_text(doc_id) for doc_id in range(250)}
    texts |= {
        1001: make_document_text(1),
        1002: generate_text(2000, 300),
        1003: mutate_text(generate_text(2000, 300), 0, 2),
        1004: TEXT_WITH_PII,
    }
    documents = [
        (doc_id, text, "en", "abc"[doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    return write_data_dir(
        tmp_path,
        documents=documents,
        labels=[(n, 1, int(n % 5 == 0)) for n in range(200)],
    )


def test_pipeline_handles_injected_cases_and_preserves_clean_documents(
    spark, planted_dir, tmp_path, whole_text_encoder
):
    tokens = corpus_pipeline.run(spark, planted_dir, str(tmp_path / "out")).collect()
    *stage_dfs, _ = (
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted((tmp_path / "out").iterdir())
    )
    assert all(
        df.dtypes == read_table(spark, planted_dir, "documents").dtypes
        for df in stage_dfs
    )
    non_toxic, deduplicated, masked, mixed = (
        df.orderBy("doc_id").collect() for df in stage_dfs
    )

    assert [row.doc_id for row in non_toxic] == [
        *(n for n in range(250) if n % 5),
        1001,
        1002,
        1003,
        1004,
    ]
    assert deduplicated == [row for row in non_toxic if row.doc_id not in (1001, 1003)]
    assert masked[:-1] == deduplicated[:-1]
    assert (masked[-1].text, masked[-1].n_chars) == (
        TEXT_WITH_PII.replace("kim@mail.example", "[EMAIL]"),
        len(TEXT_WITH_PII) - 9,
    )

    def count_words(rows, sources="abc"):
        return sum(len(row.text.split()) for row in rows if row.source in sources)

    assert set(mixed) <= set(masked)
    assert count_words(mixed, "a") == 2 * count_words(masked, "a")
    assert count_words(mixed, "b") == pytest.approx(2 * count_words(mixed, "c"), abs=10)
    assert count_words(mixed) == pytest.approx(1.5 * count_words(masked), abs=10)
    expected = [
        (row.doc_id, whole_text_encoder.encode_ordinary(row.text)) for row in mixed
    ]
    assert sorted((row.doc_id, row.ids) for row in tokens) == expected


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_extra_columns(
    spark, tmp_path, name, apply_stage
):
    rows = [
        (index % 3 or None, text)
        for index, text in enumerate((*EDGE_CASE_TEXTS, generate_text(0, 50_000)))
    ] * 2
    data_dir = write_data_dir(tmp_path, documents=rows)
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "ids"
    )
    result = apply_stage(spark, docs, data_dir)
    assert name == "tokens" or result.columns == docs.columns
    expected_counts = {"near_duplicates": range(15, 16), "mixing": range(27, 52)}.get(
        name, [len(rows)]
    )
    assert len(result.collect()) in expected_counts


def test_token_ids_decode_to_original_text(spark, odd_texts_dir):
    docs = read_table(spark, odd_texts_dir, "documents")
    tokens = corpus_pipeline.tokenize(spark, docs, odd_texts_dir).collect()
    expected = [
        (row.doc_id, sha256((row.text or "").encode()).hexdigest())
        for row in docs.collect()
    ]
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokens) == sorted(
        expected
    )


def test_empty_corpus_produces_no_tokens(spark, no_texts_dir):
    assert corpus_pipeline.run(spark, no_texts_dir).collect() == []
