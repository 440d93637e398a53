"""Tests for the size limits on Python UDF batches and training samples."""

import pyarrow as pa
from pyspark.sql import functions as F

from cartcast.llm.samples import sample_texts
from cartcast.llm.tasks import iter_slices, streaming_slice_udf
from tests.compare import collect_rows
from tests.llm.made_up import make_df


def test_slices_preserve_rows_and_only_single_rows_exceed_max_bytes():
    texts = ["short"] * 50 + ["long" * 1000] + [None, ""] * 100
    slices = [column for (column,) in iter_slices([pa.array(texts)], max_bytes=100)]
    assert pa.concat_arrays(slices).to_pylist() == texts
    assert [len(array) for array in slices if array.nbytes > 100] == [1]


def test_sample_selects_distinct_texts_with_smallest_hashes_within_limits(spark):
    docs = make_df(
        spark, [(doc_id, f"text {doc_id % 2000:05}") for doc_id in range(5000)]
    )
    expected = sorted(collect_rows(docs.select(F.xxhash64("text"), "text").distinct()))[
        :30
    ]
    assert (
        sorted(collect_rows(sample_texts(docs, max_rows=30, max_chars=1000)))
        == expected
    )
    assert (
        sorted(
            collect_rows(sample_texts(docs.repartition(5), max_rows=30, max_chars=105))
        )
        == expected[:10]
    )


def test_streaming_udf_yields_result_before_reading_next_slice(spark):
    processed_slices = []
    identity_udf = streaming_slice_udf(
        lambda texts: processed_slices.append(texts) or texts, "string", max_bytes=100
    )
    texts = pa.array([f"text {index}" for index in range(100)])
    results = identity_udf.func(iter([texts]))
    first = next(results)
    assert processed_slices == [first] and first.nbytes <= 100
    assert pa.concat_arrays([first, *results]) == texts
