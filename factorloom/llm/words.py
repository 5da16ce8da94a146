"""Vectorized tokenization of text batches into arrays of code points and word hashes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

from factorloom.llm.arrays import hash_integers, lengths_to_offsets, concat_ranges

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def build_symbol_table(
    char_to_symbol: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Build a lookup table that maps every Unicode code point to its symbol."""
    return np.fromiter(map(char_to_symbol, map(chr, range(sys.maxunicode + 1))), dtype)


@cache
def spaced_alphabet() -> np.ndarray:
    """Return a symbol table that splits on ASCII whitespace and lowercases only A-Z."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] = symbols[ord("a") : ord("z") + 1]
    symbols[list(map(ord, ASCII_WHITE_SPACE))] = 0
    return symbols


@cache
def alphanumeric_alphabet() -> np.ndarray:
    """Return a symbol table whose words are lowercased runs of Unicode letters, marks and digits."""
    return build_symbol_table(
        lambda character: (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else 0
        )
    )


class Characters:
    """The concatenated code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = lengths_to_offsets(self.lengths + 1)
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )


class Words:
    """A tokenized batch of texts. A word is a run of characters that map to nonzero symbols.

    ``starts`` and ``ends`` are positions in ``characters``. Text ``i`` has ``counts[i]`` words, starting
    at word index ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[str], symbol_table: np.ndarray):
        self.characters = Characters(texts)
        symbols = symbol_table.take(self.characters.codes)
        boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.characters.offsets)
        self.counts = np.diff(self.offsets)

        # A word's hash is the sum of its symbols, each multiplied by a pseudorandom weight for its position in the word.
        segment_lengths = np.diff(self.starts, prepend=0, append=len(symbols))
        terms = hash_integers(np.arange(segment_lengths.max())).take(
            concat_ranges(np.zeros_like(segment_lengths), segment_lengths)
        )
        terms *= symbols
        self._sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return hash_integers(self._sums[ends] - self._sums[self.starts])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each inclusive word range, relative to its own text."""
        text_offsets = self.characters.offsets[self.text_of(first_words)]
        return (
            self.starts[first_words] - text_offsets,
            self.ends[last_words] - text_offsets,
        )
