"""Detect and mask personally identifiable information (PII).

Regexes with validation detect well-formed email addresses, IP addresses, card and phone numbers. A
conditional random field (CRF) over word shapes adds context-dependent PII, such as names after a
title, local phone numbers, obfuscated addresses and credentials.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from lanternway.llm.batches import (
    map_text_batches,
    sanitize_text,
    with_columns_evaluated_once,
)
from lanternway.llm.crf import OUTSIDE_LABEL, Crf, fit_crf
from lanternway.llm.pii_examples import generate_examples
from lanternway.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from lanternway.llm.shapes import ShapeTokenizer
from lanternway.operators.ranking import sample_rows

SPANS_DDL = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "by_pattern": pa.bool_(),
}


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger. Label `n` corresponds to `kinds[n - 1]`."""

    kinds: list[str]
    shaper: ShapeTokenizer
    field: Crf

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans of consecutive tokens with the same PII label, for each text."""
        tokens = self.shaper.tokens(texts)
        labels = self.field.decode(tokens.stream)
        boundaries = np.flatnonzero(np.diff(labels)) + 1
        is_entity = labels[boundaries[:-1]] != OUTSIDE_LABEL
        first_tokens = np.searchsorted(tokens.at, boundaries[:-1][is_entity])
        last_tokens = np.searchsorted(tokens.at, boundaries[1:][is_entity] - 1)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for first, last in zip(first_tokens, last_tokens):
            kind = self.kinds[labels[tokens.at[first]] - 1]
            span = kind, int(tokens.start[first]), int(tokens.end[last])
            spans_by_text[tokens.text_no[first]].append(span)
        return spans_by_text


def train_tagger(examples: DataFrame, *, max_rows: int = 20_000) -> PiiTagger:
    """Train a tagger on rows of `text` and `spans`, each span `(kind, start, end)` in code points.

    Larger inputs are downsampled to `max_rows`. Null text and null spans are treated as empty. A
    tagger trained without examples detects nothing.
    """
    is_valid_span = "each.kind IS NOT NULL AND each.start < each.end"
    clean_df = examples.select(sanitize_text("text").alias("text"), "spans")
    clean_df = clean_df.selectExpr(
        "text", f"coalesce(filter(spans, each -> {is_valid_span}), array()) AS spans"
    )
    sample = (
        sample_rows(clean_df, ["text", "spans"], max_rows, seed=0).toArrow().to_pydict()
    )
    kinds = sorted({span["kind"] for spans in sample["spans"] for span in spans}) or [
        "other"
    ]

    tokenizer = ShapeTokenizer()
    tokens = tokenizer.tokens(sample["text"])
    split_indices = np.searchsorted(tokens.text_no, range(1, len(sample["text"])))
    token_arrays = tokens.stream[tokens.at], tokens.start, tokens.end
    arrays_by_text = (np.split(values, split_indices) for values in token_arrays)
    sequences = []
    for spans, token_types, starts, ends in zip(sample["spans"], *arrays_by_text):
        labels = np.full(len(token_types), OUTSIDE_LABEL)
        for span in spans:
            labels[(starts < span["end"]) & (ends > span["start"])] = 1 + kinds.index(
                span["kind"]
            )
        sequences.append((token_types, labels))
    return PiiTagger(
        kinds, tokenizer, fit_crf(sequences, tokenizer.features, 1 + len(kinds))
    )


def train_default_tagger(spark: SparkSession) -> PiiTagger:
    """Train a tagger on the built-in synthetic examples."""
    return train_tagger(spark.createDataFrame(generate_examples()))


def detect_pii(
    docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add a `spans` column of `(kind, start, end, by_pattern)`, in code points with exclusive end.

    Spans are sorted by kind (regex kinds first), then by start. All regex spans are included; a
    tagger span is included unless a regex span contains it. Does not shuffle.

    Null or empty text has no spans, and long texts are not truncated. All rows, including
    duplicates, keep their other columns, including nulls; an existing `spans` column is
    overwritten. Empty input returns an empty DataFrame.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts.to_pylist(), tagger), pa.list_(pa.struct(_SPAN_FIELDS))
        )

    spans_expr = map_text_batches(text_col, detect_batch, SPANS_DDL)
    return with_columns_evaluated_once(docs, spans_expr, lambda spans: {"spans": spans})


def mask_pii(
    docs: DataFrame, tagger: PiiTagger, *, text_col: str = "text"
) -> DataFrame:
    """Replace the spans found by `detect_pii` with placeholders like `[EMAIL]` and add `n_masked`.

    Overlapping spans are merged into one placeholder, named after the first span. Null text stays
    null; other edge cases are handled as in `detect_pii`.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        spans_by_text = _detect_spans(texts, tagger)
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ]
        fields = [
            pa.array(masked, pa.string()),
            pa.array(map(len, spans_by_text), pa.int32()),
        ]
        return pa.StructArray.from_arrays(fields, ["changed", "n_masked"])

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            text_col: coalesce(result["changed"], text_col),
            "n_masked": result["n_masked"],
        }

    mask_expr = map_text_batches(text_col, mask_batch, "changed STRING, n_masked INT")
    return with_columns_evaluated_once(docs, mask_expr, build_output_columns)


def _detect_spans(
    texts: list[str], tagger: PiiTagger
) -> list[list[tuple[str, int, int, bool]]]:
    kind_rank = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    }
    merged = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        pattern_spans = find_pattern_spans(text)
        intervals = sorted((start, end) for _, start, end in pattern_spans)
        max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
        extra_spans = [
            span
            for span in tagger_spans
            if max_ends[bisect_right(intervals, (span[1] + 1,))] < span[2]
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in extra_spans
        ]
        merged.append(sorted(spans, key=lambda span: (kind_rank[span[0]], *span[1:])))
    return merged


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
