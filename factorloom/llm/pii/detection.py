"""Detect and redact PII in a corpus. Texts are processed within their partitions, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.filtering import sample_by_hash
from factorloom.llm.pii.examples import build_labelled_examples
from factorloom.llm.pii.network import BiLstmCrf
from factorloom.llm.pii.patterns import PII_KINDS, Span, extract_digits, pattern_spans
from factorloom.llm.pii.tagger import (
    LabelledText,
    TaggerSettings,
    fit_network,
    tag_texts,
)
from factorloom.llm.tasks import Columns, map_texts, select_texts

_EXCERPT_LENGTH = 120
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
# Minimum requirements for each PII kind, regardless of formatting.
_MAILBOX_AND_DOMAIN = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?[\w-]+ ?(?:\.|[\[(]dot[\])]) ?\w", re.IGNORECASE
)
_ADDRESS_PART = re.compile(r"[0-9A-Fa-f]+")
_DIGIT_COUNT_RANGES = {"card": range(12, 20), "phone": range(9, 16)}


def train_tagger(
    documents: DataFrame,
    annotated: Sequence[LabelledText] = (),
    max_excerpts: int = 1_500,
    num_synthetic: int = 20_000,
    settings: TaggerSettings = TaggerSettings(),
) -> BiLstmCrf:
    """Train the tagger on ``annotated`` texts, excerpts of ``documents`` and ``num_synthetic`` synthetic values.

    One excerpt is taken from each document, around its first digit or @ if it has one, and at most
    ``max_excerpts`` are sampled by hash. If ``documents`` is empty, only the other two sources are used.
    """
    anchor = "ifnull(nullif(regexp_instr(text, '[0-9@]'), 0), length(text) DIV 2)"
    excerpt_expr = f"substring(text, greatest({anchor} - {_EXCERPT_LENGTH // 3}, 1), {_EXCERPT_LENGTH}) AS excerpt"
    excerpts_df = select_texts(documents).selectExpr("doc_id", excerpt_expr)
    sample = (
        sample_by_hash(excerpts_df, max_excerpts, "doc_id")
        .toArrow()["excerpt"]
        .unique()
    )
    return fit_network(
        [
            *annotated,
            *build_labelled_examples(sample.to_pylist(), num_synthetic, settings.seed),
        ],
        settings,
    )


def find_personal_data(documents: DataFrame, tagger: BiLstmCrf) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of email addresses, IP addresses, card and phone numbers for each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``learned`` flag
    that is true if it came from the tagger. All strict pattern spans are included; a tagger span is added
    only if it covers additional characters. Spans are sorted by start, then kind in the order above, then end.

    Long texts are not truncated, and a null or empty text has no spans. Duplicate rows and null ids are
    preserved, empty input yields an empty result, and other columns are ignored.
    """

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "spans": _detect_spans(tagger, batch["text"].to_pylist()),
        }

    return map_texts(
        select_texts(documents), detect_batch, f"doc_id long, spans {_SPANS_TYPE}"
    )


def redact(documents: DataFrame, tagger: BiLstmCrf) -> DataFrame:
    """Return the ``find_personal_data`` columns plus ``text`` with each span masked by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, which uses the kind of the first span.
    """

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        spans = _detect_spans(tagger, texts)
        return {
            "doc_id": batch["doc_id"],
            "spans": spans,
            "text": list(map(_mask_spans, texts, spans)),
        }

    return map_texts(
        select_texts(documents),
        redact_batch,
        f"doc_id long, spans {_SPANS_TYPE}, text string",
    )


def _detect_spans(tagger: BiLstmCrf, texts: list[str]) -> list[list[tuple]]:
    return list(
        map(_merge_spans, texts, map(pattern_spans, texts), tag_texts(tagger, texts))
    )


def _merge_spans(text: str, strict: list[Span], learned: list[Span]) -> list[tuple]:
    covered = bytearray(len(text))
    for _, start, end in strict:
        covered[start:end] = b"\1" * (end - start)
    spans = [(*span, False) for span in strict]
    for kind, start, end in learned:
        if 0 in covered[start:end] and _is_plausible(kind, text[start:end]):
            spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _is_plausible(kind: str, value: str) -> bool:
    """Check that a tagged value meets the minimum requirements for its kind.

    Over billions of characters, even an accurate tagger produces some false positives.
    """
    if kind == "email":
        return _MAILBOX_AND_DOMAIN.search(value) is not None
    if kind == "ip":
        parts = _ADDRESS_PART.findall(value)
        return (
            len(parts) == 8
            or len(parts) == 4
            and all(len(part) <= 3 and part.zfill(3) <= "255" for part in parts)
        )
    return len(extract_digits(value)) in _DIGIT_COUNT_RANGES[kind] and not any(
        map(str.isalpha, value)
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
