"""Train the BiLSTM-CRF on labelled spans and use it to tag texts of any length.

Each text is split into overlapping windows, which the LSTM processes in batches. Each character takes
its scores from the window in which it is farthest from an edge. The CRF then decodes a single best
path over the whole text, so a span can cross any number of window boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from factorloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from factorloom.llm.optimizer import Adam
from factorloom.llm.pii.network import BiLstmCrf, viterbi
from factorloom.llm.pii.patterns import PII_KINDS, Span
from factorloom.llm.words import Characters, build_symbol_table

# BIO tagging: tag 0 is outside any span. For kind k, tag 2k + 1 begins a span and tag 2k + 2 continues it.
NUM_TAGS = 1 + 2 * len(PII_KINDS)

# Symbols below 128 are ASCII codes. These two are fallbacks for non-ASCII letters and other non-ASCII characters.
_OTHER_LETTER, _OTHER_SIGN = 128, 129
# Each window scores _STRIDE characters, with _MARGIN characters of context on either side.
_STRIDE, _MARGIN = 320, 32
_WINDOWS_PER_BATCH = 1000

LabelledText = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class TaggerSettings:
    """Tagger hyperparameters. Training runs ``steps`` batches of ``batch`` windows of ``window`` characters."""

    embedding: int = 6
    hidden: int = 12
    window: int = 72
    batch: int = 48
    steps: int = 700
    rate: float = 0.05
    seed: int = 0


def fit_network(
    examples: Sequence[LabelledText], settings: TaggerSettings = TaggerSettings()
) -> BiLstmCrf:
    """Train the network on randomly sampled windows of the labelled texts. Deterministic for a given input."""
    characters = Characters([text for text, _ in examples] + ["\n" * settings.window])
    symbols = _symbol_table().take(characters.codes)
    tags = np.zeros(len(characters.codes), np.int64)
    for offset, (_, spans) in zip(characters.offsets, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * PII_KINDS.index(kind) + 2
            tags[offset + start] -= 1

    rng = np.random.default_rng(settings.seed)
    network = BiLstmCrf.random(
        rng, _OTHER_SIGN + 1, NUM_TAGS, settings.embedding, settings.hidden
    )
    # Initialize all letters to the same embedding, so the network learns value formats before specific spellings.
    network.embedding[:, ord("a") : ord("z") + 1] = network.embedding[
        :, [_OTHER_LETTER]
    ]
    optimizer = Adam(network.parameters())
    for step in range(settings.steps):
        positions = np.arange(settings.window)[:, None] + rng.integers(
            0, len(tags) - settings.window, settings.batch
        )
        _, gradients = network.loss_and_gradients(symbols[positions], tags[positions])
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        learning_rate = settings.rate * min(1, 2 * (1 - step / settings.steps))
        optimizer.step(
            [gradient / max(grad_norm, 1) for gradient in gradients], learning_rate
        )
    return network


def tag_texts(network: BiLstmCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Return the PII spans of each text, decoded from the Viterbi path over the whole text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    window_counts = -(-lengths // _STRIDE)
    emissions = _stitched_emissions(network, texts, window_counts)

    positions = concat_ranges(lengths_to_offsets(window_counts)[:-1] * _STRIDE, lengths)
    candidates = np.flatnonzero(
        _may_lie_in_span(emissions, positions, network.transitions)
    )
    text_offsets = lengths_to_offsets(lengths)
    text_idx = np.searchsorted(text_offsets, candidates, "right") - 1
    _, segment_lengths = find_runs(candidates - np.arange(len(candidates)), text_idx)
    window_idx, window_pos = np.divmod(positions[candidates], _STRIDE)
    tags = viterbi(
        emissions[window_pos, :, window_idx], segment_lengths, network.transitions
    )

    spans: list[list[Span]] = [[] for _ in texts]
    kinds = (tags + 1) // 2
    for run_start, length in zip(
        *find_runs(kinds, np.cumsum(tags % 2), segment_ids(segment_lengths))
    ):
        if kinds[run_start]:
            start = int(candidates[run_start] - text_offsets[text_idx[run_start]])
            spans[text_idx[run_start]].append(
                Span(PII_KINDS[kinds[run_start] - 1], start, start + int(length))
            )
    return spans


@cache
def _symbol_table() -> np.ndarray:
    def to_symbol(character: str) -> int:
        if character.isdecimal():
            return ord("0")
        if character.isspace():
            return ord("\n" if character in "\r\n" else " ")
        if character.isascii():
            return ord(character.lower())
        return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN

    return build_symbol_table(to_symbol, np.uint8)


def _stitched_emissions(
    network: BiLstmCrf, texts: Sequence[str], window_counts: np.ndarray
) -> np.ndarray:
    """Return emission scores for the centre of each window as (position, tag, window), padding texts with newlines."""
    characters = Characters(
        [
            ("\n" * _MARGIN + text).ljust(count * _STRIDE + 2 * _MARGIN, "\n")
            for text, count in zip(texts, window_counts)
        ]
    )
    symbols = _symbol_table().take(characters.codes)
    starts = (
        characters.offsets[segment_ids(window_counts)]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * _STRIDE
    )
    emissions = np.empty((_STRIDE, NUM_TAGS, len(starts)), np.float32)
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = symbols.take(
            np.arange(_STRIDE + 2 * _MARGIN)[:, None] + starts[batch]
        )
        emissions[:, :, batch] = network.emissions(windows, _MARGIN)
    return emissions


def _may_lie_in_span(
    emissions: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask that is False where the best path provably has tag 0, so Viterbi can skip those positions.

    A run of non-zero tags is on the best path only if it scores at least as high as tag 0 over the same
    positions. Using the best tag and best transition for each character gives an upper bound on that gain.
    """
    baseline = transitions[0, 0]
    inner_gain, entry_gain, exit_gain = (
        x.max() - baseline
        for x in (transitions[1:, 1:], transitions[0, 1:], transitions[1:, 0])
    )
    gains = (emissions[:, 1:].max(axis=1) - emissions[:, 0] + inner_gain).T.ravel()[
        positions
    ]
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=float)])
    max_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return max_run_gain >= inner_gain - entry_gain - exit_gain - 1e-3
