"""Detect exact and edited copies of benchmark items in training documents.

Rare word n-grams from the items serve as seeds. The passage around each seed hit in a document is
aligned with the item using Smith-Waterman, which tolerates word substitutions, deletions and insertions.
Words are compared in lowercase, without punctuation.

An n-gram is rare if it is unlikely to occur by chance, given the corpus-wide frequencies of its words.
Using the frequency of the n-gram itself would miss exactly the items that have leaked most often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slices_by_budget,
    segment_sums,
    rolling_hashes,
)
from factorloom.llm.tasks import (
    Columns,
    clean_text,
    map_batches,
    map_texts,
    iter_text_chunks,
    select_texts,
)
from factorloom.llm.words import Words, alphanumeric_alphabet
from factorloom.session import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Maximum number of seed hits, or cells of an alignment row, processed per batch.
_MAX_ALIGNMENT_CELLS = 1 << 18
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, points long, similarity double, start long, end long"
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    Seeds are the n-grams of ``seed_words`` words whose probability at any given position is at most
    ``seed_chance``. The rarer half of each item's n-grams are always seeds, however many items share them.

    An alignment's similarity is its score divided by the score of an exact copy. It is a leak if the
    similarity is at least ``min_similarity`` and it scores at least as much as ``min_words`` matching words
    (or the whole item, if shorter). Scoring as much as ``sure_words`` matching words is a leak at any item length.

    Text is shared if its n-grams occur in more than ``template_repeats`` items across the whole benchmark.
    Shared spans of up to ``template_words`` words form an item's template, provided that they make up at most
    ``template_share`` of the item and it has at least ``min_words`` unshared words. Matching only the template
    is not a leak. All other shared text, such as a passage used by many questions, counts in full.

    Items are broadcast in blocks of about ``block_bytes``, so a larger benchmark takes multiple passes.
    """

    seed_words: int = 3
    seed_chance: float = 1e-8
    template_repeats: int = 20
    min_similarity: float = 0.5
    min_words: int = 6
    sure_words: int = 13
    block_bytes: int = 16 << 20
    template_words: int = 25
    template_share: float = 2 / 3


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Return one row per document row and item of ``benchmark_df`` (``item_id``, ``text``) leaked into it.

    The output has ``doc_id``, ``item_id``, and the ``points`` (score), ``similarity``, ``start`` and ``end``
    (code points, end exclusive) of the best alignment. Ties resolve to the first alignment. Long texts and
    items are not truncated. A text or item that is null, empty or shorter than a seed matches nothing.
    Items are deduplicated, null ids are preserved, and other columns are ignored. The result is empty
    if either input is empty.
    """
    texts_df = select_texts(documents_df)
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    total_bytes = items_df.selectExpr("ifnull(sum(octet_length(text) + 8), 0)").first()[
        0
    ]
    num_blocks = max(1, math.ceil(total_bytes / settings.block_bytes))
    items_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    shared_ngrams_df = _find_shared_ngrams(items_df, settings)
    if num_blocks > 1:
        shared_ngrams_df = materialize(shared_ngrams_df)

    def process_block(block: int) -> DataFrame:
        ngrams = (
            shared_ngrams_df.filter(F.array_contains("blocks", block))
            .select("ngram")
            .toArrow()["ngram"]
        )
        shared_index = SortedHashIndex(np.sort(ngrams.to_numpy().view(np.uint64)))
        block_items = items_df.filter(F.col("block") == block).toArrow()
        return _find_block_leaks(
            texts_df,
            _BenchmarkBlock(block_items, shared_index, texts_df, settings),
            settings,
        )

    return reduce(DataFrame.unionByName, map(process_block, range(num_blocks)))


def flag_contaminated(documents_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_leaks`` to one row per distinct ``doc_id``, including null.

    Returns ``contaminated``, the number of leaked items ``n_items``, and the ``item_id``, ``similarity``,
    ``start`` and ``end`` of the best match. Clean documents have similarity 0 and null in the other match columns.
    """
    best_match = F.min_by(
        F.struct("item_id", "similarity", "start", "end"),
        F.expr("(-similarity, item_id, start, end)"),
    )
    leaked_item = F.when(F.col("points").isNotNull(), F.struct("item_id"))
    combined_df = leaks_df.unionByName(
        select_texts(documents_df).selectExpr("doc_id", "0D AS similarity"),
        allowMissingColumns=True,
    )
    summary_df = combined_df.groupBy("doc_id").agg(
        F.size(F.collect_set(leaked_item)).alias("n_items"), best_match.alias("closest")
    )
    return summary_df.selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "CAST(n_items AS long) AS n_items",
        "closest.*",
    )


def align_pairs(
    items: np.ndarray,
    item_lengths: np.ndarray,
    passages: np.ndarray,
    passage_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run batched Smith-Waterman and return the score and first and last passage word of each pair's best alignment.

    The pairs' words must be concatenated in descending order of item length, and no passage may be empty.
    All scoring matrices advance together, one row at a time. Each cell packs its score into the high bits
    and its alignment's start column into the low bits, so no traceback is needed.
    """
    pair_ids = segment_ids(passage_lengths)
    offsets = lengths_to_offsets(passage_lengths)
    column = np.arange(offsets[-1]) - offsets[pair_ids]
    score_unit = 1 << int(passage_lengths.max()).bit_length()
    item_start = lengths_to_offsets(item_lengths)[pair_ids]
    # This bias lets a running maximum apply all gap penalties along a row without carrying into the next pair.
    gap_bias = (
        np.arange(offsets[-1]) * -GAP
        + lengths_to_offsets(item_lengths * MATCH + 1)[pair_ids]
    ) * score_unit

    cells, best = column + 1, np.zeros_like(column)
    for row in range(item_lengths[0]):
        active = slice(offsets[np.count_nonzero(item_lengths > row)])
        diagonal = np.where(column[active] == 0, 0, np.roll(cells[active], 1))
        diagonal += np.where(
            passages[active] == items[item_start[active] + row],
            MATCH * score_unit,
            MISMATCH * score_unit,
        )
        cells = np.maximum(
            np.maximum(diagonal, cells[active] + GAP * score_unit), column[active] + 1
        )
        cells = np.maximum.accumulate(cells + gap_bias[active]) - gap_bias[active]
        np.maximum(best[active], cells, out=best[active])

    ends = np.lexsort((-(best // score_unit), pair_ids))[offsets[:-1]]
    return best[ends] // score_unit, best[ends] % score_unit, column[ends]


class _BenchmarkBlock:
    """A block of benchmark items stored as word hashes, longest first, with a template mask and a seed index."""

    def __init__(
        self,
        block: pa.Table,
        shared_ngrams: SortedHashIndex,
        texts_df: DataFrame,
        settings: LeakSettings,
    ):
        words = Words(block["text"].to_pylist(), alphanumeric_alphabet())
        order = np.argsort(-words.counts, kind="stable")
        self.ids = block["item_id"].take(order)
        self.lengths = words.counts[order]
        self.offsets = lengths_to_offsets(self.lengths)
        self.words = words.hashes()[concat_ranges(words.offsets[order], self.lengths)]

        ngrams = rolling_hashes(self.words, settings.seed_words)
        positions = concat_ranges(
            self.offsets[:-1], np.maximum(self.lengths - settings.seed_words + 1, 0)
        )
        is_shared = np.zeros(len(self.words), bool)
        is_shared[positions[shared_ngrams.find(ngrams[positions])[0]]] = True
        self._template = self._template_words(is_shared, settings)

        log_frequencies = np.log(_corpus_frequencies(texts_df, self.words))
        # The rarer half of an item's n-grams may all be shared, so also select seeds from its unshared n-grams.
        seeds = np.union1d(
            *(
                self._rare(candidates, log_frequencies, settings)
                for candidates in (positions, positions[~is_shared[positions]])
            )
        )
        hashes = ngrams[seeds]
        hash_order = np.argsort(hashes)
        self._seed_places, self._telling = seeds[hash_order], ~(
            is_shared & self._template
        )
        self._seed_starts, self._seed_counts = find_runs(hashes[hash_order])
        self._seeds = SortedHashIndex(hashes[hash_order][self._seed_starts])

    def _template_words(
        self, shared_starts: np.ndarray, settings: LeakSettings
    ) -> np.ndarray:
        """Return a mask of the words in each item's template, given a mask of shared n-gram start positions."""
        is_shared = np.logical_or.reduce(
            [np.roll(shared_starts, shift) for shift in range(settings.seed_words)]
        )
        run_lengths = find_runs(segment_ids(self.lengths), is_shared)[1]
        in_short_span = is_shared & np.repeat(
            run_lengths <= settings.template_words, run_lengths
        )
        has_template = (
            segment_sums(in_short_span, self.lengths)
            <= settings.template_share * self.lengths
        )
        has_template &= segment_sums(~is_shared, self.lengths) >= settings.min_words
        return in_short_span & np.repeat(has_template, self.lengths)

    def _rare(
        self, positions: np.ndarray, log_frequencies: np.ndarray, settings: LeakSettings
    ) -> np.ndarray:
        item_idx = np.searchsorted(self.offsets, positions, "right") - 1
        counts = np.bincount(item_idx, minlength=len(self.lengths))
        log_probs = sum(
            log_frequencies[positions + shift] for shift in range(settings.seed_words)
        )
        median = log_probs[np.lexsort((log_probs, item_idx))][
            (lengths_to_offsets(counts)[:-1] + counts // 2)[item_idx]
        ]
        return positions[
            log_probs <= np.maximum(median, math.log(settings.seed_chance))
        ]

    def passages(
        self, words: Words, hashes: np.ndarray, seed_words: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate passages around seed hits, sorted by item, in batches of whole texts. Overlaps are merged.

        Each passage has an item index, a start word, a length, and a flag for whether it contains a non-template seed.
        """
        hit_positions, seed_idx = self._seeds.find(rolling_hashes(hashes, seed_words))
        within_text = words.text_of(hit_positions) == words.text_of(
            hit_positions + seed_words - 1
        )
        hit_positions = hit_positions[within_text]
        seed_idx = seed_idx[within_text]
        hit_offsets = np.searchsorted(hit_positions, words.offsets)
        counts = self._seed_counts[seed_idx]
        for text_slice in slices_by_budget(
            segment_sums(counts, np.diff(hit_offsets)), _MAX_ALIGNMENT_CELLS
        ):
            batch = slice(hit_offsets[text_slice.start], hit_offsets[text_slice.stop])
            merged = np.zeros((4, 0), np.int64)
            for hits in slices_by_budget(counts[batch], _MAX_ALIGNMENT_CELLS):
                merged = _merge_overlaps(
                    *np.hstack(
                        [
                            merged,
                            self._around(
                                words, hit_positions[batch][hits], seed_idx[batch][hits]
                            ),
                        ]
                    )
                )
            yield merged[0], merged[1], merged[2] - merged[1], merged[3] > 0

    def aligned(
        self,
        item_idx: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        template_only: bool = False,
    ) -> np.ndarray:
        """Run ``align_pairs`` on the given items, or only their templates, against passages of ``hashes``."""
        alignments = np.zeros((3, len(item_idx)), np.int64)
        for batch in slices_by_budget(
            np.maximum(lengths, self.lengths[item_idx]), _MAX_ALIGNMENT_CELLS
        ):
            item_lengths = self.lengths[item_idx[batch]]
            positions = concat_ranges(self.offsets[item_idx[batch]], item_lengths)
            item_words = (
                self.words[positions] * self._template[positions]
                if template_only
                else self.words[positions]
            )
            passage_words = hashes[concat_ranges(starts[batch], lengths[batch])]
            alignments[:, batch] = align_pairs(
                item_words, item_lengths, passage_words, lengths[batch]
            )
        return alignments

    def _around(
        self, words: Words, hit_positions: np.ndarray, seed_idx: np.ndarray
    ) -> np.ndarray:
        seed_positions = self._seed_places[
            concat_ranges(self._seed_starts[seed_idx], self._seed_counts[seed_idx])
        ]
        hit_positions = np.repeat(hit_positions, self._seed_counts[seed_idx])
        item_idx = np.searchsorted(self.offsets, seed_positions, "right") - 1
        text_idx = words.text_of(hit_positions)
        # A match offsets only a limited number of gap penalties, so an alignment through the seed spans at most this many passage words per item word.
        max_expansion = 1 + MATCH // -GAP
        starts = np.maximum(
            hit_positions - (seed_positions - self.offsets[item_idx]) * max_expansion,
            words.offsets[text_idx],
        )
        ends = np.minimum(
            hit_positions
            + (self.offsets[item_idx + 1] - seed_positions) * max_expansion,
            words.offsets[text_idx + 1],
        )
        return np.array([item_idx, starts, ends, self._telling[seed_positions]])


def _merge_overlaps(
    item_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    has_non_template_seed: np.ndarray,
) -> np.ndarray:
    order = np.lexsort((starts, item_idx))
    item_idx = item_idx[order]
    starts = starts[order]
    ends = ends[order]
    has_non_template_seed = has_non_template_seed[order]
    item_shift = item_idx * ends.max()
    prev_max_end = np.maximum.accumulate(np.concatenate([[0], ends + item_shift]))[:-1]
    group_starts = np.flatnonzero(starts + item_shift >= prev_max_end)
    return np.array(
        [
            item_idx[group_starts],
            starts[group_starts],
            *np.maximum.reduceat([ends, has_non_template_seed], group_starts, axis=1),
        ]
    )


def _find_shared_ngrams(items_df: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return each ``ngram`` that occurs in more than ``template_repeats`` items, with the ``blocks`` of those items."""

    def extract_distinct_ngrams(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"].to_pylist(), alphanumeric_alphabet())
        counts = np.maximum(words.counts - settings.seed_words + 1, 0)
        ngrams = rolling_hashes(words.hashes(), settings.seed_words)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        item_idx = segment_ids(counts)
        order = np.lexsort((ngrams, item_idx))
        distinct_idx = order[find_runs(item_idx[order], ngrams[order])[0]]
        return {
            "ngram": ngrams[distinct_idx].view(np.int64),
            "block": chunk["block"].take(item_idx[distinct_idx]),
        }

    grouped_ngrams = map_texts(
        items_df, extract_distinct_ngrams, "ngram long, block long"
    ).groupBy("ngram")
    ngram_counts_df = grouped_ngrams.agg(
        F.count("*").alias("items"), F.collect_set("block").alias("blocks")
    )
    return ngram_counts_df.filter(F.col("items") > settings.template_repeats)


def _corpus_frequencies(texts_df: DataFrame, word_hashes: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each word in ``word_hashes``, with add-one smoothing to avoid zeros."""
    distinct_hashes, inverse_idx = np.unique(word_hashes, return_inverse=True)
    vocabulary = SortedHashIndex(distinct_hashes)
    oov_idx = len(distinct_hashes)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(oov_idx + 1, np.int64)
        for chunk in iter_text_chunks(batches, 1 << 19):
            hashes = np.sort(
                Words(chunk["text"].to_pylist(), alphanumeric_alphabet()).hashes()
            )
            starts, run_lengths = find_runs(hashes)
            matched_runs, word_idx = vocabulary.find(hashes[starts])
            totals[word_idx] += run_lengths[matched_runs]
            totals[oov_idx] += len(hashes) - run_lengths[matched_runs].sum()
        yield {"word": np.flatnonzero(totals), "count": totals[totals > 0]}

    partial_counts_df = map_batches(
        texts_df.select("text"), count_words, "word long, count long"
    )
    word_counts = (
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    )
    smoothed_counts = 1 + np.bincount(
        word_counts["word"].to_numpy(), word_counts["count"].to_numpy(), oov_idx + 1
    )
    return (smoothed_counts / smoothed_counts.sum())[inverse_idx]


def _find_best_matches(
    items: _BenchmarkBlock, words: Words, settings: LeakSettings
) -> Iterator[np.ndarray]:
    """Yield the item index, score, and first and last word of the best match for each item leaked into each text."""
    hashes = words.hashes()
    for item_idx, starts, lengths, has_non_template_seed in items.passages(
        words, hashes, settings.seed_words
    ):
        scores, first, last = items.aligned(item_idx, hashes, starts, lengths)
        item_lengths = items.lengths[item_idx]
        text_idx = words.text_of(starts)
        required_words = np.maximum(
            settings.min_similarity * item_lengths,
            np.minimum(settings.min_words, item_lengths),
        )
        is_leak = scores >= MATCH * np.minimum(required_words, settings.sure_words)

        # A passage with only template seeds must beat the template's score by more than one chance word match.
        ambiguous = np.flatnonzero(is_leak & ~has_non_template_seed)
        template_alignments = items.aligned(
            item_idx[ambiguous],
            hashes,
            starts[ambiguous],
            lengths[ambiguous],
            template_only=True,
        )
        is_leak[ambiguous] = scores[ambiguous] > template_alignments[0] + MATCH

        order = np.lexsort((starts, -scores, text_idx, item_idx))
        order = order[is_leak[order]]
        best = order[find_runs(item_idx[order], text_idx[order])[0]]
        yield np.array([item_idx, scores, starts + first, starts + last])[:, best]


def _find_block_leaks(
    texts_df: DataFrame, block: _BenchmarkBlock, settings: LeakSettings
) -> DataFrame:
    broadcast_block = texts_df.sparkSession.sparkContext.broadcast(block)

    def find_partition_leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        items = broadcast_block.value
        for chunk in iter_text_chunks(batches, 1 << 19):
            words = Words(chunk["text"].to_pylist(), alphanumeric_alphabet())
            for item_idx, scores, first, last in _find_best_matches(
                items, words, settings
            ):
                start, end = words.spans(first, last)
                yield {
                    "doc_id": chunk["doc_id"].take(words.text_of(first)),
                    "item_id": items.ids.take(item_idx),
                    "points": scores,
                    "similarity": scores / (MATCH * items.lengths[item_idx]),
                    "start": start,
                    "end": end,
                }

    return map_batches(texts_df, find_partition_leaks, _LEAKS_SCHEMA)
