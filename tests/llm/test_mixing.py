"""Tests for source mixing: per-source targets, balanced sampling and determinism."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import cube
from cartcast.llm.mixing import MixSettings, assign_cyclic_weights, mix, plan_mix
from tests.compare import collect_rows
from tests.llm.made_up import make_df, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.uniform(size=12)
    doc_counts = [1] * 11 + [3]
    token_counts = [5, 5, 5, 0, 0, 9, 30, 200, 7, 11, 64, 90]
    samples = np.array(
        [
            cube.run_flight_phase(probs.tolist(), doc_counts, token_counts, 2, rng)
            for _ in range(4000)
        ]
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 2
    assert samples @ token_counts == pytest.approx(probs @ token_counts)
    assert samples @ doc_counts == pytest.approx(probs @ doc_counts)
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.03)


def test_landing_phase_rounds_to_match_token_total():
    probs = np.array([1, 0.5, 0.5, 0.25, 0.25, 0])
    token_counts = np.array([99, 100, 60, 8, 104, 99])
    assert cube.run_landing_phase(
        probs, np.ones(6), token_counts, np.random.default_rng(0)
    ).tolist() == [1, 1, 0, 1, 0, 0]


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"B": 10, "a": 40, "z": 0, "～": 50, "𝒳": 200, None: 100}
    docs = make_df(
        spark, [(1, "w " * size, source) for source, size in sizes.items()], DOCS_SCHEMA
    )
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(collect_rows(weights_df)) == dict(
        zip(sizes, (5, 2, 1, 5, 2, 1), strict=True)
    )
    targets = dict(collect_rows(plan_mix(docs, weights_df).select("source", "target")))
    assert targets == pytest.approx(
        {"B": 20, "a": 80, "z": 0, "～": 100, "𝒳": 800 / 3, None: 400 / 3}
    )


@pytest.mark.usefixtures("as_if_large")
def test_multi_block_plan_meets_token_and_doc_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3 + ["cool", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for n in range(1500)
    ]
    weights_df = spark.createDataFrame(
        [("hot", 3.0), ("cool", 2.0), (None, 1.0)], "source string, weight double"
    )
    settings = MixSettings(budget=0.9, block_units=64)
    plans = [
        plan_mix(
            make_df(spark, rows, DOCS_SCHEMA).repartition(n_partitions),
            weights_df,
            settings,
        )
        for n_partitions in (2, 7)
    ]
    assert sorted(collect_rows(plans[0].select("doc_id", "copies"))) == sorted(
        collect_rows(plans[1].select("doc_id", "copies"))
    )
    totals_df = (
        plans[0]
        .groupBy("source_size", "target")
        .agg(F.count("*"), F.sum("taken"), F.sum("copies"))
    )
    for source_size, target, n_docs, sampled_tokens, copies in collect_rows(totals_df):
        assert sampled_tokens == pytest.approx(target, abs=10)
        assert copies == pytest.approx(n_docs * target / source_size, abs=2)
    assert plans[0].filter("abs(copies - target / source_size) >= 1").isEmpty()


def test_mix_replicates_edge_case_rows_unchanged_according_to_plan(spark):
    rows = [
        (None, None, None),
        (None, "a b", None),
        (1, "a b c", "s"),
        (1, "a b c", "s"),
        (1, "", "s"),
    ]
    rows += [
        (2, "w " * 200_000, "long"),
        (3, "not wanted", "unweighted"),
        *((n, "tie", "s") for n in range(10, 30)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "copies", "weight"
    )
    weights_df = spark.createDataFrame(
        [("s", 1), ("long", 10_000), (None, 5)], "source string, weight int"
    )
    planned_copies = Counter()
    for doc_id, source, copies in collect_rows(
        plan_mix(docs, weights_df).select("doc_id", "source", "copies")
    ):
        planned_copies[doc_id, source] += copies
    mixed_rows = collect_rows(mix(docs, weights_df))
    assert set(mixed_rows) <= set(collect_rows(docs))
    assert Counter((row[0], row[2]) for row in mixed_rows) == planned_copies
    assert (planned_copies[None, None], planned_copies[3, "unweighted"]) == (4, 0)
