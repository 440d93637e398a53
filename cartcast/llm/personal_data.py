"""Detect and mask personal data (PII).

Regexes detect fixed-format PII. A skip-chain CRF adds names, accounts and secrets, which can only be
identified from context: after seeing "Dr. Vega" once, it also tags "Vega" on its own later in the text.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import sanitize_text
from cartcast.llm.personal_examples import Example, generate_synthetic_examples
from cartcast.llm.personal_patterns import SPANS_TYPE, Span, find_pattern_spans
from cartcast.llm.personal_tagger import Tagger
from cartcast.llm.samples import sample_texts
from cartcast.llm.tasks import row_udf, slice_udf
from cartcast.llm.token_counts import EDITS_TYPE, Edit, splice


def fit_tagger(
    docs: DataFrame,
    labelled_examples: Sequence[Example] = (),
    max_rows: int = 1000,
    max_chars: int = 2_000_000,
    n_synthetic: int = 8000,
) -> Tagger:
    """Train a tagger on ``n_synthetic`` passages with synthetic mentions, plus any ``labelled_examples``.

    Passages come from a sample of ``docs`` limited to ``max_rows`` texts and ``max_chars`` characters,
    and provide in-domain negative examples. Generated passages are used once the sample is exhausted.
    """
    texts = [
        text for _, text in sorted(sample_texts(docs, max_rows, max_chars).collect())
    ]
    return Tagger.fit(
        [*generate_synthetic_examples(texts, n_synthetic), *labelled_examples]
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace ``spans`` with the ``kind``, ``start`` and exclusive ``end`` (in code points) of detected PII.

    Spans are sorted by kind (email, ip, card, phone, name, account, secret), then by start. Spans of
    the first four kinds may overlap each other. Each ``text`` is tagged independently and in full,
    without a shuffle. Null or empty text has no spans.
    """
    find_spans_udf = slice_udf(
        lambda texts: tagger.spans(texts.to_pylist()), SPANS_TYPE
    )
    return docs.withColumn("spans", find_spans_udf(sanitize_text()))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    All rows are preserved. Overlapping spans are merged into one mask, and null text stays null.
    """

    def mask_batch(batch: pa.Array) -> list[str | None]:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, tagger.spans(texts), strict=True)
        return [
            splice(text, _build_mask_edits(spans)) if spans else None
            for text, spans in texts_with_spans
        ]

    return docs.withColumn(
        "text", F.coalesce(slice_udf(mask_batch, "string")(sanitize_text()), "text")
    )


def pattern_mask_edits(text: Column) -> Column:
    """Build edits for ``apply_edits`` that mask only the regex matches in a non-null text column."""
    return row_udf(
        lambda value: _build_mask_edits(find_pattern_spans(value)), EDITS_TYPE
    )(text)


def _build_mask_edits(spans: Sequence[Span]) -> list[Edit]:
    masks: list[Edit] = []
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if masks and start < masks[-1].end:
            masks[-1] = masks[-1]._replace(end=max(end, masks[-1].end))
        else:
            masks.append(Edit(start, end, f"[{kind.upper()}]"))
    return masks
