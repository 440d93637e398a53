"""Tests that the Jaccard join finds exactly the same pairs as a brute-force comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cartcast.llm import skipping
from cartcast.llm.components import connected_components
from cartcast.llm.jaccard_join import TaskLimits, drop_near_duplicates, jaccard_join
from cartcast.llm.shingles import SimilaritySettings, find_candidate_texts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.test_recovery import simulate_executor_loss

SMALL_TASK_LIMITS = TaskLimits(family_sets=4, family_shingles=400, list_entries=3)


def make_corpus():
    """Build near-duplicate clusters, a chain of edits, growing prefixes and texts dominated by a shared passage."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for cluster_id, (n_words, cluster_size) in enumerate(
        [(150, 60), (40, 10), (3000, 4), (90, 1), (12, 6)]
    ):
        texts += [
            mutate_text(generate_text(cluster_id, n_words), seed, seed % 5)
            for seed in range(cluster_size)
        ]
    edited_text = generate_text(20, 200)
    prefix_words = generate_text(21, 130).split()
    passage = generate_text(22, 80)
    for step in range(25):
        edited_text = mutate_text(edited_text, step, 2)
        texts += [
            edited_text,
            " ".join(prefix_words[: 40 + 3 * step]),
            f"{passage} {generate_text(100 + step, step)}",
        ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def brute_force(rows, width, threshold_pct):
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
            if words
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


@pytest.mark.parametrize(
    ("width", "percent", "limits"), [(3, 90, TaskLimits()), (1, 50, SMALL_TASK_LIMITS)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, limits):
    joined_df = jaccard_join(
        make_df(spark, make_corpus()), SimilaritySettings(width, percent / 100), limits
    )
    assert sorted(collect_rows(joined_df)) == brute_force(make_corpus(), width, percent)


@pytest.mark.usefixtures("as_if_large")
def test_result_is_unaffected_by_group_splitting_and_executor_loss(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    assert sorted(
        collect_rows(
            jaccard_join(make_df(spark, make_corpus()), limits=SMALL_TASK_LIMITS)
        )
    ) == brute_force(make_corpus(), 5, 80)


def test_deduplication_handles_threshold_boundary_and_null_or_duplicate_ids(spark):
    words = [f"w{i}" for i in range(14)]
    at_threshold, full_text, below_threshold = (
        " ".join(words[:length]) for length in (12, 14, 10)
    )
    expected_rows = [
        (1, at_threshold),
        (3, below_threshold),
        (4, "same row"),
        (4, "other"),
        (9, "named"),
        (None, "unnamed"),
    ]
    expected_rows += [(6, None), (6, None), (7, " ")]
    duplicate_rows = [
        (2, full_text),
        (4, "same row"),
        (5, "SAME  row"),
        (None, "named"),
        (None, "unnamed"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, duplicate_rows + expected_rows), "component_id"
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(collect_rows(result_df.select("doc_id", "text")), expected_rows)


def test_candidate_filter_prunes_texts_with_many_unique_shingles(spark):
    passage = generate_text(0, 30)
    texts = [f"{passage} {generate_text(seed, 60)}" for seed in range(1, 200)]
    assert (
        find_candidate_texts(
            make_df(spark, enumerate([*texts, texts[0] + " more"])),
            SimilaritySettings(),
        ).count()
        == 2
    )


def test_block_skipping_keeps_all_pairs_that_pass_position_filter():
    rng = random.Random(0)
    entries = [
        {"family": n, "size": rng.randint(90, 110), "position": rng.randrange(12)}
        for n in range(200)
    ]
    expected = [
        (left["family"], right["family"])
        for left, right in combinations(entries, 2)
        if 19 * min(entry["size"] - entry["position"] for entry in (left, right))
        >= 9 * (left["size"] + right["size"])
    ]
    assert skipping.probe_list((9, 10), entries, entries) == expected


def test_delta_encoded_overlaps_match_direct_intersections():
    texts = [
        *(mutate_text(generate_text(0, 400), seed, 2) for seed in range(30)),
        generate_text(1, 10),
    ]
    shingle_sets = [SimilaritySettings().shingles(text.encode()) for text in texts]
    delta_rows = skipping.chain_family(
        [
            {"set_id": n, "copies": 1, "shingles": s.tobytes()}
            for n, s in enumerate(shingle_sets)
        ]
    )
    members = [
        dict(zip(("set_id", "copies", "size", "derived", "added", "removed"), row))
        for row in delta_rows
    ]
    assert sum(member["derived"] for member in members) == 29
    ordered_sets = [shingle_sets[member["set_id"]] for member in members]
    expected = [
        [len(np.intersect1d(left, right)) for right in ordered_sets]
        for left in ordered_sets
    ]
    assert skipping.count_overlaps(members, members).tolist() == expected


def test_connected_components_of_sorted_path_star_and_self_loop(spark):
    edges = [
        *((node, node + 1) for node in range(100)),
        *((500, leaf) for leaf in range(200, 300)),
        (-1, -1),
    ]
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert sorted(
        size for _, size in collect_rows(components_df.groupBy("component").count())
    ) == [1, 101, 101]
