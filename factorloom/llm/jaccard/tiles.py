"""Helpers and output schema for tiles, the size-bounded groups of sets that a single task compares."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from factorloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from factorloom.llm.tasks import Columns, from_list_array

# The cost of one set in a tile. The constant bounds the number of sets, and the size term bounds their tokens.
LOAD_EXPR = "(size(tokens) + 256)"

# A tile emits one row per linked set rather than per pair. Each row has the number of documents linked
# to the set, its family's label, and the label of a family in the same connected component.
_LABEL_TYPE = "struct<doc_id: long, centre: long>"
LINKS_SCHEMA = f"key long, links long, label {_LABEL_TYPE}, joined {_LABEL_TYPE}"


class TileSets:
    """The ``tokens`` and ``weights`` of a tile's rows, with tokens encoded as dense ids starting at 0."""

    def __init__(self, tile: pa.Table):
        self.lengths, token_hashes = from_list_array(tile["tokens"])
        self.offsets = lengths_to_offsets(self.lengths)
        unique_hashes, self.tokens = np.unique(token_hashes, return_inverse=True)
        self.weight_of = np.zeros(len(unique_hashes), np.int64)
        self.weight_of[self.tokens] = from_list_array(tile["weights"])[1]
        self._marks = np.zeros_like(self.weight_of)

    def tokens_of(self, row: int) -> np.ndarray:
        """Return the token ids of the set at ``row``."""
        return self.tokens[self.offsets[row] : self.offsets[row + 1]]

    def overlaps(
        self, row: int, other_rows: np.ndarray, lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the weighted overlap of ``row`` with each of ``other_rows``, or with their first ``lengths`` tokens."""
        row_tokens = self.tokens_of(row)
        lengths = self.lengths[other_rows] if lengths is None else lengths
        self._marks[row_tokens] = self.weight_of[row_tokens]
        overlap_weights = segment_sums(
            self._marks.take(
                self.tokens.take(concat_ranges(self.offsets[other_rows], lengths))
            ),
            lengths,
        )
        self._marks[row_tokens] = 0
        return overlap_weights


def build_link_columns(
    tile: pa.Table,
    rows: np.ndarray,
    link_counts: np.ndarray,
    component_rows: np.ndarray,
) -> Columns:
    """Build the ``LINKS_SCHEMA`` columns for ``rows``, given each row's link count and component representative."""
    return {
        "key": tile["key"].take(rows),
        "links": link_counts[rows],
        "label": tile["label"].take(rows),
        "joined": tile["label"].take(component_rows[rows]),
    }
