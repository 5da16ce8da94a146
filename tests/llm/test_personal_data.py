"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import queries
from factorloom.llm.pii import find_personal_data, redact, tagger, train_tagger
from factorloom.llm.pii.examples import NON_PII_TEMPLATES, PII_TEMPLATES, fill_template
from factorloom.llm.pii.network import BiLstmCrf, viterbi
from factorloom.llm.pii.patterns import PII_KINDS, pattern_spans
from factorloom.llm.stages import read_table
from tests.compare import assert_rows_equal
from tests.llm.builders import make_documents_df, read_table_rows, words

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def network(spark, small_data_dir) -> BiLstmCrf:
    return train_tagger(read_table(spark, small_data_dir, "documents"))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a.@+- (é0", "a@b.c", "255", "256", "0001", "1.2.3", "0" * 6, "٣"]
        ),
        max_size=16,
    )
)
def test_linear_time_search_matches_reference_regexes(parts):
    assert sorted(pattern_spans("".join(parts))) == sorted(
        find_reference_spans("".join(parts))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstmCrf(
        *(
            rng.normal(0, 0.5, p.shape)
            for p in BiLstmCrf.random(rng, 5, 3, width=2, hidden=3).parameters()
        )
    )
    windows = rng.integers(0, 5, (6, 4))
    tags = rng.integers(0, 3, (6, 4))
    loss, gradients = model.loss_and_gradients(windows, tags)
    for parameter, gradient in zip(model.parameters(), gradients):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            numerical_gradient = (
                model.loss_and_gradients(windows, tags)[0] - loss
            ) / 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)
            parameter[index] -= 1e-6


def test_inference_and_training_use_same_emission_scores():
    rng = np.random.default_rng(5)
    model = BiLstmCrf.random(rng, 5, 3, width=2, hidden=3)
    windows = rng.integers(0, 5, (9, 1))
    tags = rng.integers(0, 3, 9)
    scores = model.emissions(windows)[:, :, 0]
    # An untrained model has zero transition scores, so positions are independent.
    expected = np.log(np.exp(scores).sum(axis=1)).sum() - scores[range(9), tags].sum()
    assert model.loss_and_gradients(windows, tags[:, None])[0] == pytest.approx(
        expected, rel=1e-5
    )
    assert np.allclose(model.emissions(windows, margin=2)[:, :, 0], scores[2:-2])


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for scores in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = list(itertools.product(range(3), repeat=len(scores)))
        path_scores = [
            scores[range(len(path)), path].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in paths
        ]
        expected += paths[np.argmax(path_scores)]
    assert viterbi(emissions, lengths, transitions).tolist() == expected


def test_pruning_non_pii_regions_preserves_best_path(network, monkeypatch):
    rng = random.Random(2)
    templates = [
        *NON_PII_TEMPLATES,
        *itertools.chain(*PII_TEMPLATES.values()),
        *["W"] * 300,
    ]
    texts = [
        " ".join(
            fill_template(rng.choice(templates), rng, words(rng, 5)) for _ in range(n)
        )
        for n in range(0, 300, 7)
    ]
    spans_with_pruning = tagger.tag_texts(network, texts)
    monkeypatch.setattr(
        tagger,
        "_may_lie_in_span",
        lambda _, positions, __: np.ones(len(positions), bool),
    )
    assert (
        spans_with_pruning == tagger.tag_texts(network, texts)
        and sum(map(len, spans_with_pruning)) > 300
    )


def test_detects_full_span_across_window_boundaries(network):
    filler = " ".join(words(random.Random(3), 200))
    phone_number = "(555) 010-4477"
    starts = range(295, 330)
    spans = tagger.tag_texts(
        network, [f"{filler[: start - 1]} {phone_number} {filler}" for start in starts]
    )
    assert spans == [[("phone", start, start + len(phone_number))] for start in starts]


def test_detects_unseen_pii_and_ignores_non_pii_numbers(spark, network):
    rng, rows, expected = random.Random(4), [], []
    for doc_id in range(1000):
        kind = rng.choice([*PII_KINDS, None])
        value = fill_template(
            rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), rng, words(rng, 5)
        )
        prefix = " ".join(words(rng, 20)) + " "
        rows.append((doc_id, f"{prefix}{value} {' '.join(words(rng, 20))}"))
        expected.append(kind and (kind, len(prefix), len(prefix) + len(value)))
    spans_by_doc = dict(
        find_personal_data(make_documents_df(spark, rows), network).collect()
    )
    exact_matches = [
        span in [tuple(detected[:3]) for detected in spans_by_doc[doc_id]]
        for doc_id, span in enumerate(expected)
        if span
    ]
    regex_matches = [
        span in find_reference_spans(text)
        for (_, text), span in zip(rows, expected)
        if span
    ]
    assert np.mean(exact_matches) > 0.93 and np.mean(regex_matches) < 0.5
    assert (
        np.mean(
            [
                bool(spans_by_doc[doc_id])
                for doc_id, span in enumerate(expected)
                if not span
            ]
        )
        < 0.02
    )


def test_handles_edge_case_rows(spark, network):
    long_text = "a" * 200_000 + " " + "1" * 20_000 + " 😀 ann@example.com"
    rows = [
        (1, None),
        (2, ""),
        (None, "10.0.0.1"),
        *[(3, "+0 0000 0000 0000")] * 2,
        (4, long_text),
    ]
    pattern_spans_expr = "array_join(transform(filter(spans, s -> NOT s.learned), s -> s.kind || s.start), ',')"
    assert_rows_equal(
        find_personal_data(make_documents_df(spark, rows), network).selectExpr(
            "doc_id", pattern_spans_expr
        ),
        [
            (1, ""),
            (2, ""),
            (None, "ip0"),
            *[(3, "phone0,card1")] * 2,
            (4, f"email{len(long_text) - 15}"),
        ],
    )
    assert find_personal_data(make_documents_df(spark, []), network).isEmpty()
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'FF20' AS string) || '10.0.0.1' AS text"
    )
    assert find_personal_data(invalid_utf8_df, network).first().spans[-1][:3] == (
        "ip",
        2,
        10,
    )


def test_redaction_masks_overlapping_spans_once(spark, network):
    text = "write to ann@example.com or call +0 0000 0000 0000 or (555) 010-4477 today"
    masked = redact(make_documents_df(spark, [(1, text)]), network).first().text
    assert masked == "write to [EMAIL] or call [PHONE] or [PHONE] today"


def test_query_returns_all_pattern_spans_and_ignores_plain_text(spark, data_dir):
    rows_by_doc = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        row, expected_spans = rows_by_doc.pop(doc_id), [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(s.startswith(kind) for s in expected_spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", text) or not row.spans
        )
    assert not rows_by_doc
