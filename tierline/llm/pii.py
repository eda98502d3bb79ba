"""Detect and mask PII using patterns first, then a skip-chain tagger for entities with no fixed format."""

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.batches import apply_text_udf
from tierline.llm.pii_examples import generate_synthetic_examples
from tierline.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    may_have_spans,
    find_pattern_spans,
)
from tierline.llm.skip_chain import LABELS, SkipChainTagger

KINDS = tuple(dict.fromkeys([*PATTERN_KINDS, *LABELS[1:]]))

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)
_SPANS_DDL = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_DEFAULT_EXAMPLE_COUNT = 2000


@cache
def default_tagger() -> SkipChainTagger:
    """Return a tagger trained on synthetic examples. Prefer training on your own annotated data if available."""
    return SkipChainTagger.fit(generate_synthetic_examples(_DEFAULT_EXAMPLE_COUNT))


def find_personal_data(
    docs: DataFrame, tagger: SkipChainTagger | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full text of each row of ``docs``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``by_pattern`` flag.
    Spans are sorted by start, then by kind in ``KINDS`` order. Spans from different patterns can
    overlap; the tagger only adds spans outside the pattern matches.

    Null text is treated as empty and has no spans. Rows are processed independently, so null ids and
    duplicate rows are handled like any other. Empty input returns no rows, and other columns are ignored.
    """
    find_spans = partial(_build_span_column, tagger=tagger or default_tagger())
    return docs.select("doc_id", apply_text_udf(find_spans, _SPANS_DDL).alias("spans"))


def mask_personal_data(
    docs: DataFrame, tagger: SkipChainTagger | None = None
) -> DataFrame:
    """Replace each PII span in ``docs`` with its kind, such as ``[email]``. Null text becomes an empty string."""
    return docs.withColumn(
        "text",
        apply_text_udf(
            partial(_mask_texts, tagger=tagger or default_tagger()), "string"
        ),
    )


def _detect_spans(
    texts: list[str], prefilter_mask: list[bool], tagger: SkipChainTagger
) -> list[list[tuple[Span, bool]]]:
    pattern_spans = [
        list(find_pattern_spans(text)) if may_match else []
        for text, may_match in zip(texts, prefilter_mask)
    ]
    return [
        sorted(
            [*((span, True) for span in matched), *((span, False) for span in tagged)],
            key=lambda detection: (detection[0].start, KINDS.index(detection[0].kind)),
        )
        for matched, tagged in zip(pattern_spans, tagger.tag(texts, pattern_spans))
    ]


def _build_span_column(texts: pa.Array, tagger: SkipChainTagger) -> pa.Array:
    detections = _detect_spans(texts.to_pylist(), may_have_spans(texts), tagger)
    return pa.array(
        [[(*span, by_pattern) for span, by_pattern in spans] for spans in detections],
        _SPANS_TYPE,
    )


def _mask_texts(texts: pa.Array, tagger: SkipChainTagger) -> pa.Array:
    raw_texts, masked_texts = texts.to_pylist(), []
    for text, spans in zip(
        raw_texts, _detect_spans(raw_texts, may_have_spans(texts), tagger)
    ):
        parts, cursor = [], 0
        for (kind, start, end), _ in spans:
            if end > cursor:
                parts += [text[cursor:start], f"[{kind}]"]
                cursor = end
        masked_texts.append("".join([*parts, text[cursor:]]))
    return pa.array(masked_texts, pa.string())
