"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their stems, and noisy-or combines the scores:

    P(document is clean) = (1 - leak) * product over sentences of (1 - P(sentence is toxic))

Training uses only document-level labels, but the fitted sentence scores locate the toxic content. The
leak term accounts for toxic documents that no feature explains. Sentence scores also include a learned
document-length term, since long texts contain some suspicious words by chance alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    slices_by_budget,
    segment_sums,
)
from factorloom.llm.filtering import sample_by_hash
from factorloom.llm.optimizer import Adam
from factorloom.llm.tasks import (
    Columns,
    to_list_array,
    from_list_array,
    map_batches,
    map_texts,
    select_texts,
)
from factorloom.llm.words import Words, alphanumeric_alphabet
from factorloom.operators.lookups import broadcast_if_small
from factorloom.session import cached, materialize

# Prefix lengths used as stems, so that the model generalises to unseen word forms.
_STEM_LENGTHS = (4, 5, 6, 7)
# Word count at which the document-length term is zero.
_TYPICAL_WORD_COUNT = 250
# Number of null-model lookup table entries per doubling of a feature's occurrence count.
_CHANCE_STEPS = 8
_SENTENCE_ENDS = [ord(char) for char in "\n.!?。！？"]
_BAGS_SCHEMA = "text_hash long, toxic boolean, log_length double, sentences long, widths array<int>, features array<int>"
_SCORES_SCHEMA = "doc_id long, score double, toxic boolean, offending array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Training samples at most ``max_documents`` labelled documents by id hash. Feature selection keeps the
    top ``max_features`` words and stems that are overrepresented in toxic documents, with a log-likelihood
    ratio of at least ``min_evidence``. If these features occur at most ``max_occurrences`` times in total, the
    model is fitted on the driver. Otherwise Spark aggregates the same gradients, with one job per step.
    A feature's L2 penalty is ``penalty`` divided by its evidence, which favours a stem shared by many toxic
    documents over a word that appears in a few of them by chance.
    """

    max_documents: int = 20_000
    max_features: int = 20_000
    max_occurrences: int = 2_000_000
    min_evidence: float = 7.0
    penalty: float = 3.0
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters. A sentence's logit sums ``bias``, feature ``weights`` and a length term; ``leak`` is a logit."""

    features: SortedHashIndex
    weights: np.ndarray
    bias: float
    length_weight: float
    leak: float


class _Sentences:
    """Texts split into sentences on newlines and terminal punctuation. Every sentence has at least one word."""

    def __init__(self, texts: Sequence[str]):
        self.words = Words(texts, alphanumeric_alphabet())
        terminators = np.flatnonzero(
            np.isin(self.words.characters.codes, _SENTENCE_ENDS, kind="sort")
        )
        boundaries = np.concatenate(
            [[0], np.searchsorted(self.words.starts, terminators)]
        )
        boundaries = boundaries[find_runs(boundaries)[0]]
        self.first_words = boundaries[:-1]
        self.lengths = np.diff(boundaries)
        self.counts = np.diff(np.searchsorted(self.first_words, self.words.offsets))
        self.log_lengths = np.log((1 + self.words.counts) / _TYPICAL_WORD_COUNT)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and hash of every word and stem."""
        lengths = self.words.ends - self.words.starts
        positions = [np.arange(len(lengths))]
        hashes = [self.words.hashes()]
        for stem_length in _STEM_LENGTHS:
            positions.append(np.flatnonzero(lengths >= stem_length))
            # Offset the hash so that a stem doesn't collide with an identically spelled word.
            hashes.append(self.words.hashes(stem_length)[positions[-1]] + np.uint64(1))
        return np.concatenate(positions), np.concatenate(hashes)

    def occurrences(self, features: SortedHashIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for ``features``, sorted by sentence."""
        positions, hashes = self.features()
        matches, feature_idx = features.find(hashes)
        sentence_idx = (
            np.searchsorted(self.first_words, positions[matches], "right") - 1
        )
        return np.divmod(
            np.unique(sentence_idx * len(features) + feature_idx), max(len(features), 1)
        )


class _TrainingBags(NamedTuple):
    """Training documents as bags of sentences. A bag's featureless sentences share a score, so they are only counted."""

    toxic: np.ndarray
    log_lengths: np.ndarray
    plain_sentences: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_occurrence: np.ndarray
    feature_of_occurrence: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and null labels are ignored. Duplicate ids or texts count once and are treated as toxic if
    any of their labels is toxic. With no labelled documents, the model classifies nothing as toxic.
    """
    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    texts_df = select_texts(documents)
    matched_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    sampled_df = sample_by_hash(matched_df, settings.max_documents, "doc_id")
    examples_df = texts_df.join(
        broadcast_if_small(sampled_df, settings.max_documents), "doc_id"
    )
    examples_df = materialize(
        examples_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    features, evidence, n_occurrences = _select_features(examples_df, settings)
    bags_df = _build_bags(examples_df, features)
    penalties = settings.penalty / evidence
    if n_occurrences <= settings.max_occurrences:
        local_bags = _unpack_bags(bags_df.toArrow().sort_by("text_hash"))
        weights, intercepts = _fit_weights(
            partial(_gradient, local_bags), penalties, settings.steps
        )
    else:
        n_tasks = math.ceil(n_occurrences / settings.max_occurrences)
        partitioned_df = bags_df.repartition(
            min(n_tasks, bags_df.sparkSession.sparkContext.defaultParallelism),
            "text_hash",
        )
        with cached(partitioned_df.sortWithinPartitions("text_hash")) as cached_bags_df:
            gradient_fn = partial(
                _summed_gradient, cached_bags_df, settings.max_occurrences
            )
            weights, intercepts = _fit_weights(gradient_fn, penalties, settings.steps)
    return ToxicityModel(
        SortedHashIndex(features.hashes[weights > 0]),
        weights[weights > 0],
        *intercepts.tolist(),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``toxic`` and the ``offending`` sentences for each input row.

    A document is toxic if its score is at least ``threshold``. Its offending sentences are those that reach
    the threshold individually, or its highest-scoring one if none do. Each has ``start`` and ``end`` offsets in
    code points and its own ``score``. Null or empty texts have no sentences and score the leak probability.
    Long texts are not truncated. Duplicate rows and null ids are preserved, empty input produces empty
    output, and other columns are ignored.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        sentences = _Sentences(chunk["text"].to_pylist())
        doc_idx = segment_ids(sentences.counts)
        sentence_idx, feature_idx = sentences.occurrences(model.features)
        weight_sums = np.bincount(
            sentence_idx, model.weights[feature_idx], len(doc_idx)
        )
        hazards = _softplus(
            model.bias
            + model.length_weight * sentences.log_lengths[doc_idx]
            + weight_sums
        )
        scores = -np.expm1(
            -segment_sums(hazards, sentences.counts) - _softplus(model.leak)
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        cutoffs = np.where(
            scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        is_offending = (weight_sums > 0) & (sentence_scores >= cutoffs[doc_idx])
        first_words = sentences.first_words[is_offending]
        starts, ends = sentences.words.spans(
            first_words, first_words + sentences.lengths[is_offending] - 1
        )
        offending = pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[is_offending]], ["start", "end", "score"]
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": scores,
            "toxic": scores >= threshold,
            "offending": to_list_array(
                segment_sums(is_offending, sentences.counts), offending
            ),
        }

    return map_texts(select_texts(documents), score_chunk, _SCORES_SCHEMA)


def _softplus(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to the hazard -log(1 - p). Hazards are additive under noisy-or."""
    return np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))


def _count_features(chunk: pa.RecordBatch) -> Columns:
    """Sum each feature's log-scaled term frequency (TF) by class, and count its total occurrences in the chunk.

    Each document contributes 1 + floor(log2(TF)), since abusive terms tend to repeat while incidental ones don't.
    """
    sentences = _Sentences(chunk["text"].to_pylist())
    positions, hashes = sentences.features()
    features, feature_idx, occurrences = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    pairs = np.sort(
        feature_idx * len(chunk) + segment_ids(sentences.words.counts)[positions]
    )
    run_starts, term_freqs = find_runs(pairs)
    feature_idx, doc_idx = np.divmod(pairs[run_starts], len(chunk))
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    log_tf = 1 + np.log2(term_freqs).astype(np.int64)
    return {
        "feature": features.view(np.int64),
        "toxic": np.bincount(feature_idx, log_tf * is_toxic).astype(np.int64),
        "clean": np.bincount(feature_idx, log_tf * ~is_toxic).astype(np.int64),
        "occurrences": occurrences,
    }


def _expected_votes(mean_tf: np.ndarray) -> np.ndarray:
    """Return the expected log-scaled term frequency when raw counts are Poisson-distributed with these means."""
    means = np.geomspace(0.01, 64, 200)
    term_freqs = np.arange(1, 200)
    probabilities = np.exp(
        np.log(means)[:, None] * term_freqs
        - means[:, None]
        - np.cumsum(np.log(term_freqs))
    )
    expected_log_tf = probabilities @ (1 + np.floor(np.log2(term_freqs)))
    return np.interp(mean_tf, [0, *means], [0, *expected_log_tf]) + np.log2(
        np.maximum(mean_tf / means[-1], 1)
    )


def _null_model_stats(examples_df: DataFrame) -> dict[str, Column]:
    """Return a feature's expected statistics if its ``occurrences`` were uniformly distributed over the text.

    ``chance`` is the expected toxic share of its log-scaled term frequency (log TF). It equals the toxic share of
    the text for rare words and approaches the toxic share of documents for common words, whose log TF barely grows
    with length. ``together`` is the mean log TF per document containing the feature; it corrects for the fact that
    repeats within a document are not independent observations.
    """
    histogram = (
        examples_df.groupBy("toxic", F.length("text").alias("length")).count().toArrow()
    )
    histogram = histogram.sort_by([("toxic", "ascending"), ("length", "ascending")])
    is_toxic, lengths, counts = (column.to_numpy() for column in histogram.columns)
    total_chars = int(lengths @ counts) + 2
    lookup_tables = {"chance": [], "together": []}
    for step in range(total_chars.bit_length() * _CHANCE_STEPS + 1):
        rate_per_char = 2 ** (step / _CHANCE_STEPS) / total_chars
        log_tf = counts * _expected_votes(lengths * rate_per_char)
        doc_freq = counts @ -np.expm1(-lengths * rate_per_char)
        total_log_tf = log_tf.sum() + 2 * rate_per_char
        lookup_tables["chance"].append(
            (log_tf[is_toxic].sum() + rate_per_char) / total_log_tf
        )
        lookup_tables["together"].append(total_log_tf / (doc_freq + 2 * rate_per_char))
    table_idx = F.round(F.log2("occurrences") * _CHANCE_STEPS).cast("int")
    return {
        name: F.lit(np.array(table))[table_idx] for name, table in lookup_tables.items()
    }


def _select_features(
    examples_df: DataFrame, settings: ToxicitySettings
) -> tuple[SortedHashIndex, np.ndarray, int]:
    """Return the selected features, their log-likelihood ratios and their total occurrence count."""
    counts_df = map_texts(
        examples_df,
        _count_features,
        "feature long, toxic long, clean long, occurrences long",
        1 << 20,
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean", "occurrences")]
    stats_df = (
        counts_df.groupBy("feature")
        .agg(*agg_exprs)
        .withColumns(_null_model_stats(examples_df))
    )
    null_rate = F.col("chance")
    toxic_rate = F.expr("toxic / (toxic + clean)")
    clean_term = F.coalesce(
        F.col("clean") * F.log((1 - toxic_rate) / (1 - null_rate)), F.lit(0)
    )
    evidence = (
        (F.col("toxic") * F.log(toxic_rate / null_rate) + clean_term)
        / F.col("together")
    ).alias("evidence")

    overrepresented_df = stats_df.filter(toxic_rate > null_rate).select(
        "feature", "occurrences", evidence
    )
    significant_df = overrepresented_df.filter(
        F.col("evidence") >= settings.min_evidence
    )
    top_k = (
        significant_df.orderBy(F.desc("evidence"), "feature")
        .limit(settings.max_features)
        .toArrow()
    )
    hashes = top_k["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return (
        SortedHashIndex(hashes[order]),
        top_k["evidence"].to_numpy()[order],
        int(top_k["occurrences"].to_numpy().sum()),
    )


def _build_bags(examples_df: DataFrame, features: SortedHashIndex) -> DataFrame:
    def featurize_chunk(chunk: pa.RecordBatch) -> Columns:
        sentences = _Sentences(chunk["text"].to_pylist())
        sentence_idx, feature_idx = sentences.occurrences(features)
        run_starts, feature_counts = find_runs(sentence_idx)
        doc_offsets = lengths_to_offsets(sentences.counts)
        return {
            "text_hash": chunk["text_hash"],
            "toxic": chunk["toxic"],
            "log_length": sentences.log_lengths,
            "sentences": sentences.counts,
            "widths": to_list_array(
                np.diff(np.searchsorted(sentence_idx[run_starts], doc_offsets)),
                feature_counts,
            ),
            "features": to_list_array(
                np.diff(np.searchsorted(sentence_idx, doc_offsets)), feature_idx
            ),
        }

    return map_texts(
        examples_df.withColumn("text_hash", F.xxhash64("text")),
        featurize_chunk,
        _BAGS_SCHEMA,
    )


def _unpack_bags(bags: pa.Table) -> _TrainingBags:
    n_with_features, feature_counts = from_list_array(bags["widths"])
    n_featureless = bags["sentences"].to_numpy() - n_with_features
    is_toxic = bags["toxic"].to_numpy()
    log_lengths = bags["log_length"].to_numpy()
    return _TrainingBags(
        is_toxic,
        log_lengths,
        n_featureless,
        segment_ids(n_with_features),
        segment_ids(feature_counts),
        from_list_array(bags["features"])[1],
    )


def _gradient(
    bags: _TrainingBags, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, then the intercepts."""
    doc_idx = bags.document_of_sentence
    n_docs = len(bags.toxic)
    bias, length_weight, leak = intercepts
    base_log_odds = bias + length_weight * bags.log_lengths
    log_odds = base_log_odds[doc_idx] + np.bincount(
        bags.sentence_of_occurrence, weights[bags.feature_of_occurrence]
    )
    hazard = np.bincount(
        doc_idx, _softplus(log_odds), n_docs
    ) + bags.plain_sentences * _softplus(base_log_odds)
    hazard += _softplus(leak)

    d_hazard = np.where(bags.toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
    d_log_odds = d_hazard[doc_idx] * _sigmoid(log_odds)
    d_weights = np.bincount(
        bags.feature_of_occurrence,
        d_log_odds[bags.sentence_of_occurrence],
        len(weights),
    )
    d_base = np.bincount(
        doc_idx, d_log_odds, n_docs
    ) + d_hazard * bags.plain_sentences * _sigmoid(base_log_odds)
    return np.append(
        d_weights,
        [d_base.sum(), d_base @ bags.log_lengths, d_hazard.sum() * _sigmoid(leak)],
    )


def _summed_gradient(
    bags: DataFrame, max_occurrences: int, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """Sum the gradient across partitions. Each task unpacks about ``max_occurrences`` occurrences at a time."""

    def sum_partition_gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(len(weights) + len(intercepts))
        for batch in batches:
            for row_slice in slices_by_budget(
                pc.list_value_length(batch["features"]).to_numpy(), max_occurrences
            ):
                total += _gradient(
                    _unpack_bags(pa.table(batch[row_slice])), weights, intercepts
                )
        yield {"gradient": to_list_array(np.array([len(total)]), total)}

    partial_sums = map_batches(
        bags, sum_partition_gradient, "gradient array<double>"
    ).toArrow()["gradient"]
    return from_list_array(partial_sums)[1].reshape(len(partial_sums), -1).sum(axis=0)


def _fit_weights(
    gradient_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    penalties: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the document labels; return the weights and intercepts (bias, length weight, leak).

    Weights are constrained to be non-negative, so that one word cannot offset the toxicity of another.
    """
    prior = np.array([-9.0, 0.0, -4.0])
    weights = np.zeros(len(penalties))
    intercepts = prior.copy()
    optimizer = Adam([weights, intercepts])
    for step in range(steps):
        d_weights, d_intercepts = np.split(
            gradient_fn(weights, intercepts), [len(weights)]
        )
        # Warm up the L2 penalty: weights near zero barely affect the scores, so the full penalty would pin them there.
        d_penalty = penalties * weights * min(1, 4 * step / steps) ** 3
        optimizer.step(
            [d_weights + d_penalty, d_intercepts + intercepts - prior],
            rate=0.3 * (1 - step / steps),
        )
        np.maximum(weights, 0, out=weights)
    return weights, intercepts


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
