"""Tests for the compression-based toxicity classifier on held-out texts. The toxic words are synthetic."""

import random
import zlib

import pytest

from cartcast.llm.queries import train_toxicity_model, toxicity_scores
from cartcast.llm.tables import read_table
from cartcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_data_dir,
)

TOXIC_WORDS = ("zorf", "Quibbix", "vexwhy", "JYXPO")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_document_text(doc_id):
    """Generate document text, inserting three toxic words if ``doc_id`` is a multiple of five."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(20, 200)).split()
    for _ in range(3 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(doc_id, make_document_text(doc_id)) for doc_id in range(300)]
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    docs += [
        (1000 + 5 * index, f"{make_document_text(0)} lighthouse keeper {index}")
        for index in range(30)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs] + [
        (None, 1),
        (-1, None),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_df(spark, docs), "toxic"),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_texts(model):
    assert [model.judge(make_document_text(n))[2] >= 0.5 for n in range(300, 600)] == [
        n % 5 == 0 for n in range(300, 600)
    ]
    assert model.judge("the lighthouse and the other lighthouse")[1] == 0


def test_scores_last_window_of_very_long_text(model):
    n_windows, n_flagged, _ = model.judge(f"{generate_text(1, 160_000)} zorf")
    assert (n_windows, n_flagged) == (10_001, 1)


@pytest.mark.parametrize("n_words", [100, 20_000, 160_000])
def test_detects_short_toxic_passage_regardless_of_text_length(model, n_words):
    clean_text = generate_text(1, n_words)
    _, n_flagged, score = model.judge(f"{clean_text} {' '.join(TOXIC_WORDS)}")
    assert n_flagged == 1
    assert model.judge(clean_text)[2] < 0.5 <= score


def test_drops_only_toxic_rows_and_preserves_edge_case_rows(spark, model):
    non_toxic_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *non_toxic_rows,
                (1, make_document_text(305)),
                (1, make_document_text(305)),
            ],
        ),
        "score",
    )
    assert_same_rows(
        collect_rows(drop_toxic(docs, model)),
        collect_rows(docs.filter("doc_id IS NULL")),
    )
    assert (
        score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count()
        == len(non_toxic_rows) + 2
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]], ids=["none", "ordinary"])
def test_predicts_non_toxic_when_trained_without_toxic_labels(spark, labels):
    model = fit_toxicity(
        make_df(spark, [(1, "a b"), (2, None)]), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        model.judge(text)[2] < 0.5
        for text in ("", "a", make_document_text(0), generate_text(0, 50_000))
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_model(held_out_label):
        labels = [
            (
                n,
                1,
                int(n % 5 == 0) if zlib.crc32(str(n).encode()) % 5 else held_out_label,
            )
            for n in range(100)
        ]
        docs = [(n, make_document_text(n)) for n in range(100)]
        return train_toxicity_model(
            spark, write_data_dir(tmp_path, documents=docs, labels=labels)
        )

    assert train_model(0) == train_model(1)


def test_held_out_precision_and_recall_on_corpus(spark, large_dir):
    scored_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in collect_rows(
            scored_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix.get((0, 1), 0) <= 0.03 * confusion_matrix[1, 1]
    # Allow for label noise: about one in fifteen texts labelled toxic in this table contains no toxic word.
    assert confusion_matrix.get((1, 0), 0) <= 0.1 * confusion_matrix[1, 1]
