"""Tokenizer loading and text encoding inside Spark tasks."""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, field
from importlib.metadata import version
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.memory import kept_while_used

# Token ids are serialized to a binary value as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Schema and size limit of the per-worker cache of encoded words. The limit fits about 700,000 words.
_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_MEMORY_BYTES = 32 << 20
# Encoding words in batches is twice as fast as one call per word. This rare word delimits them within a batch.
_WORD_SEPARATOR = "`"
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) file.

    The contents are serialized with the tasks, so only the driver needs the file. ``version`` is a
    digest of the contents and the library version, which together determine the tokenization.
    """

    library: str
    version: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read the file ``name`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer file.")
        content = path.read_bytes()
        digest = hashlib.sha256(f"{library} {version(library)}\n".encode() + content)
        return cls(library, digest.hexdigest()[:32], content)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as ``TOKEN_ID_DTYPE`` bytes, without added special tokens, truncation or padding."""
        return _get_encoder(self).encode(texts)


@kept_while_used
def _get_encoder(file: TokenizerFile) -> _SentencePieceEncoder | _TextEncoder:
    if file.library == "sentencepiece":
        return _SentencePieceEncoder(file.content)
    word_encoder = _WordEncoder(file.content)
    return (
        word_encoder
        if word_encoder.agrees_with_whole_texts()
        else _TextEncoder(file.content)
    )


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        return [
            np.array(self._processor.encode(text), TOKEN_ID_DTYPE).tobytes()
            for text in texts
        ]


class _TextEncoder:
    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


class _WordEncoder(_TextEncoder):
    """Caching word-level encoder for tokenizers that use an end-of-word suffix, fold case and drop whitespace.

    A text's ids are its words' ids concatenated. About 95% of words are cache hits, which cost far less than encoding.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._known = _WORD_IDS_SCHEMA.empty_table()
        self._divider = self._ids(_WORD_SEPARATOR)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]

    def agrees_with_whole_texts(self) -> bool:
        probe = "".join(f"It{char}S {char * 2}é1" for char in map(chr, range(128)))
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        return (
            has_word_suffix
            and len(self._divider) == 1
            and self.encode([probe]) == super().encode([probe])
        )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(map(self._simplified, texts), pa.large_string())
        )
        words = word_lists.flatten().dictionary_encode()
        ids_by_word = self._look_up(words.dictionary).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(word_lists.offsets, ids_by_word)
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids_by_word.type)).to_pylist()

    def _simplified(self, text: str) -> bytes:
        """Lowercase ASCII letters and split off trailing punctuation and digits, halving the distinct word count.

        The text is left unchanged if this could affect a special token or a combining accent.
        """
        original = text.encode()
        lowered = original.lower()
        if any(
            token in lowered for token in self._special
        ) or not unicodedata.is_normalized("NFC", lowered.decode()):
            return original
        codes = np.frombuffer(lowered, np.uint8)
        is_letter = codes - ord("a") < 26
        split_points = (
            np.flatnonzero(
                is_letter[:-1] & ~is_letter[1:] & (codes[1:] - ord("!") < 94)
            )
            + 1
        ).tolist()
        return b" ".join(
            [lowered[start:end] for start, end in pairwise([0, *split_points, None])]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding any cache misses."""
        positions = pc.index_in(self._known["word"], value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        misses = words.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_entries = pa.table(
            [misses, list(chain.from_iterable(map(self._encode_words, batches)))],
            schema=_WORD_IDS_SCHEMA,
        )

        ids = pa.concat_tables([self._known.filter(positions.is_valid()), new_entries])[
            "ids"
        ].combine_chunks()
        # No eviction is needed: frequent words appear early, so words seen after the cache fills up are mostly rare.
        if misses and self._known.nbytes + new_entries.nbytes <= _MEMORY_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = self._ids("".join(f"{word} {_WORD_SEPARATOR} " for word in words))
        ends = (
            np.flatnonzero(ids == self._divider[0]) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return super().encode(words)
        id_bytes = ids.tobytes()
        return [
            id_bytes[start + TOKEN_ID_DTYPE.itemsize : end]
            for start, end in zip([-TOKEN_ID_DTYPE.itemsize, *ends], ends)
        ]
