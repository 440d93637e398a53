"""Tests for PII patterns, inference and tagging. All names, addresses, numbers and credentials are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartcast.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from cartcast.llm.personal_examples import generate_synthetic_examples
from cartcast.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from cartcast.llm.skip_chain import Graph, SkipChain
from cartcast.llm.tables import read_table
from tests.compare import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
REFERENCE_IP_PATTERN = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_tagger(read_table(spark, small_dir, "documents"))


def extract_spans(text, spans):
    return [(kind, text[start:end]) for kind, start, end in spans]


def embed_mentions(mentions):
    return " ".join(
        f"{generate_text(seed, 20)} {mention} {generate_text(-seed, 20)}"
        for seed, mention in enumerate(mentions)
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "🙂a@b.example_c@d.example",
            [("email", "a@b.example"), ("email", "_c@d.example")],
        ),
        (
            "192.0.2.1.9 and 999.1.2.3.4 and 0000001.2.3.255",
            [("ip", "192.0.2.1"), ("ip", "0000001.2.3.255")],
        ),
        (
            "4111-1111 11111111, 4111111111111112, 7777 4111111111111111",
            [("card", "4111-1111 11111111")],
        ),
        (
            "+1 (202) 555-0100. or +1 555-0100 or +٣٣٣٣٣٣٣٣٣٣",
            [("phone", "+1 (202) 555-0100")],
        ),
        ("+192.0.200.100", [("ip", "192.0.200.100"), ("phone", "+192.0.200.100")]),
        ("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1", []),
    ],
    ids=["email", "ip", "card", "phone", "overlap", "long"],
)
def test_find_pattern_spans(text, expected):
    assert extract_spans(text, find_pattern_spans(text)) == expected


@given(
    st.lists(st.sampled_from(["a", "1", "1.", "300", ".", "@", "a@b.c", "_", " "])).map(
        "".join
    )
)
def test_linear_time_search_matches_reference_regexes(text):
    expected = [
        ("email", *match.span()) for match in re.finditer(REFERENCE_EMAIL_PATTERN, text)
    ]
    expected += [
        ("ip", *m.span())
        for m in re.finditer(REFERENCE_IP_PATTERN, text)
        if max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        span for span in find_pattern_spans(text) if span.kind in ("email", "ip")
    ] == expected


@pytest.mark.parametrize(
    ("skips", "tolerance"),
    [([], 1e-5), ([(0, 3), (3, 6), (1, 5)], 0.02)],
    ids=["chain", "loops"],
)
def test_marginals_match_brute_force_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChain(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)) / 2, np.eye(3) - 1)
    exact = np.zeros((3, 7))
    for labels in map(np.array, product(range(3), repeat=7)):
        score = (
            crf.emission[range(7), labels].sum()
            + crf.chain[labels[:-1], labels[1:]].sum()
        )
        exact[labels, range(7)] += np.exp(
            score + sum(crf.skip[labels[i], labels[j]] for i, j in skips)
        )
    graph = Graph(
        np.arange(7)[None], *np.array(skips, int).reshape(-1, 2).T, np.zeros(7, bool)
    )
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


@pytest.mark.parametrize(
    ("opening", "expected"),
    [
        ("We met Dr. Vega at noon.", [("name", "Vega"), ("name", "Véga")]),
        (
            "Write to vega.lopez@mail.example soon.",
            [("email", "vega.lopez@mail.example"), ("name", "Véga")],
        ),
        ("We saw Vega at night.", []),
    ],
)
def test_cued_label_propagates_to_distant_similar_mention(tagger, opening, expected):
    text = f"{opening} {generate_text(0, 3000)} and then Véga was gone for good."
    assert extract_spans(text, tagger.spans([text])[0]) == expected


def test_belief_propagation_runs_to_convergence():
    emission = np.array([[0.0, 0.0], [0.0, 5.0]])
    crf = SkipChain(emission, 20 * (np.eye(2) - 1), np.zeros((2, 2)))
    graph = Graph(
        np.array([[1] + [0] * 99]), *np.zeros((2, 0), int), np.zeros(100, bool)
    )
    assert crf.marginals(graph)[1] == pytest.approx(1 / (1 + np.exp(-5)), abs=1e-3)


@pytest.mark.parametrize(
    ("before", "after"), [(0, 30), (0, 200), (200, 0), (1000, 1000)]
)
@pytest.mark.parametrize(
    ("cue", "word", "kind"),
    [("Dr. ", "Vega", "name"), ("username: ", "kolibu42", "account")],
)
def test_single_cue_propagates_to_all_uncued_mentions(
    tagger, cue, word, kind, before, after
):
    text = embed_mentions([word] * before + [cue + word] + [word] * after)
    assert extract_spans(text, tagger.spans([text])[0]) == [(kind, word)] * (
        before + 1 + after
    )


def test_repeated_word_without_cue_is_not_tagged(tagger):
    assert tagger.spans([embed_mentions(["Vega"] * 2000)]) == [[]]


@pytest.mark.parametrize(
    ("opening", "word", "expected"),
    [
        ("Dr. Li", "Li", [("name", "Li")] * 31),
        ("Mr. Wu", "Wu", [("name", "Wu")] * 31),
        ("Dr. Maria Wu", "Wu", [("name", "Maria Wu")] + [("name", "Wu")] * 30),
        (
            "li.wang@mail.example",
            "Li",
            [("email", "li.wang@mail.example")] + [("name", "Li")] * 30,
        ),
        ("Dr. Vega", "Wu", [("name", "Vega")]),
    ],
)
def test_short_name_is_tagged_only_in_text_with_matching_cue(
    tagger, opening, word, expected
):
    text = embed_mentions([opening] + [word] * 30)
    cued_spans, uncued_spans = tagger.spans([text, embed_mentions([word] * 30)])
    assert extract_spans(text, cued_spans) == expected
    assert uncued_spans == []


def test_common_word_does_not_suppress_name_with_same_spelling(tagger):
    text = embed_mentions(["Dr. Baker"] + ["baker", "Baker"] * 5)
    assert extract_spans(text, tagger.spans([text])[0]) == [("name", "Baker")] * 6


def test_batched_texts_are_tagged_independently(tagger):
    texts = [
        "a letter from Dr.",
        "Vega is a star",
        "",
        "\x00",
        "ask Dr. Vega",
        "password=hunter2024",
    ]
    assert tagger.spans(texts) == [tagger.spans([text])[0] for text in texts]


def test_held_out_precision_and_recall(tagger):
    examples = generate_synthetic_examples(
        [generate_text(seed, 400) for seed in range(100)], 600, seed=99
    )
    expected, predicted = set(), set()
    for index, (text, spans) in enumerate(examples):
        pattern_ranges = [
            range(start, end) for _, start, end in find_pattern_spans(text)
        ]
        expected |= {
            (index, span)
            for span in spans
            if not any(span.start in offsets for offsets in pattern_ranges)
        }
        predicted |= {
            (index, span)
            for span in tagger.spans([text])[0]
            if span.kind not in PATTERN_KINDS
        }
    assert len(expected & predicted) > max(0.95 * len(predicted), 0.8 * len(expected))


def test_secret_miss_rate_and_false_positive_rate_on_corpus(spark, large_dir, tagger):
    tagged_df = find_personal_data(
        read_table(spark, large_dir, "documents").repartition(8), tagger
    )
    miss_rate, false_positive_rate = tagged_df.selectExpr(
        "avg(int(NOT array_contains(spans.kind, 'secret'))) FILTER (WHERE text RLIKE 'password=|token = |AKIA')",
        "avg(int(size(spans) > 0)) FILTER (WHERE text NOT RLIKE '[0-9@=]|AKIA')",
    ).first()
    assert miss_rate < 0.1
    assert false_positive_rate < 0.002


def test_masking_keeps_every_row_and_merges_overlaps(spark, tagger):
    long_text = generate_text(0, 100_000)
    expected_by_input = {text: text for text in EDGE_CASE_TEXTS} | {
        "call +192.0.200.100 or a@b.example now": "call [PHONE] or [EMAIL] now",
        f"{long_text} password=0a1b2c3d4e5f6a7b8c": f"{long_text} password=[SECRET]",
    }
    docs = with_conflicting_columns(
        make_df(
            spark, [(None, text) for text in [*expected_by_input, *expected_by_input]]
        ),
        "spans",
    )
    result = mask_personal_data(docs, tagger).select("text", "spans")
    assert (
        collect_rows(result)
        == [(text, "extra") for text in expected_by_input.values()] * 2
    )
