"""Cluster highly similar sets into *families*, so that only each *centre* needs an index lookup.

Members lie within half the maximum Jaccard distance of their centre. By the triangle inequality, all
members are linked to each other, so no pairwise comparisons are needed within a family of any size.

With the threshold written as p/q, sets X and Y are linked if

    (p + q) * |intersection(X, Y)| >= p * |X| + p * |Y|.

A member's overlap with any set is at most its centre's overlap plus added(X), the weight of its tokens
that are not in the centre. Two families can therefore be linked only if (p + q) times their centres'
overlap is at least the sum of their ``demand`` values. A family's ``demand`` is its share of the required
overlap: the minimum of p * |X| - (p + q) * added(X) over its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import segment_sums
from factorloom.llm.jaccard.tiles import LOAD_EXPR
from factorloom.llm.tasks import Columns, from_list_array, map_batches
from factorloom.operators.lookups import salted_join
from factorloom.session import materialize


def family_radius(threshold: Fraction) -> Fraction:
    """Return the maximum Jaccard distance from a member to its centre. The second term keeps ``demand`` positive."""
    return min((1 - threshold) / 2, threshold / 4)


def assign_members(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to a family, adding its ``centre`` key and the weight of tokens not in the centre (``added``).

    Each token casts a weighted vote for the highest-centrality set that contains it. A set is assigned
    to its top-voted candidate if that is within the family radius, and becomes its own centre otherwise.
    The assignment affects only performance.
    """
    tokens_df = sets_df.selectExpr(
        "key", "centrality", "inline(arrays_zip(tokens, weights)) AS (token, weight)"
    )
    candidates_df = tokens_df.groupBy("token").agg(
        F.max_by("key", F.struct("centrality", "key")).alias("centre")
    )
    votes_df = (
        salted_join(tokens_df.drop("centrality"), candidates_df, "token", "key")
        .groupBy("key", "centre")
        .sum("weight")
    )
    best_centres_df = votes_df.groupBy("key").agg(
        F.max_by("centre", F.struct("sum(weight)", "centre")).alias("centre")
    )

    centre_sets_df = sets_df.selectExpr(
        "key AS centre", "size AS centre_size", "tokens AS centre_tokens"
    )
    pairs_df = salted_join(
        materialize(best_centres_df), centre_sets_df, "centre", "key"
    ).join(sets_df, "key")
    overlaps_df = _add_overlap_weights(pairs_df.drop("remaining", "centrality"))

    radius = family_radius(threshold)
    union_size = F.col("size") + F.col("centre_size") - F.col("common")
    within_radius = (
        union_size - F.col("common")
    ) * radius.denominator <= union_size * radius.numerator
    centre = F.when(within_radius, F.col("centre")).otherwise(F.col("key"))
    added = F.when(within_radius, F.col("added")).otherwise(0)
    return materialize(
        overlaps_df.withColumns({"centre": centre, "added": added}).drop(
            "centre_size", "common"
        )
    )


def summarize_families(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per family, with the ``tokens``, ``weights`` and ``remaining`` of its ``centre``.

    ``label`` identifies the family and sorts by its smallest ``doc_id``. ``copies`` is its document count,
    ``load`` is the total load of its members, and ``is_single`` is true if the centre is the only member.
    ``demand`` is defined in the module docstring. ``min_overlap`` is a lower bound on the overlap between
    the centre and the centre of any linked family.
    """
    p, q = threshold.as_integer_ratio()
    families_df = members_df.groupBy("centre").agg(
        F.min(F.struct("doc_id", "centre")).alias("label"),
        F.sum("copies").alias("copies"),
        F.sum(F.expr(LOAD_EXPR)).alias("load"),
        F.expr("every(key = centre)").alias("is_single"),
        F.expr(f"min({p} * size - {p + q} * added)").alias("demand"),
        F.expr(
            f"min(floor({float(threshold - family_radius(threshold))}D * size) - added)"
        ).alias("min_overlap"),
    )
    return materialize(
        families_df.join(
            sets_df.selectExpr("key AS centre", "tokens", "weights", "remaining"),
            "centre",
        )
    )


def _add_overlap_weights(pairs_df: DataFrame) -> DataFrame:
    """Replace ``centre_tokens`` with the weight of the set's tokens in the centre (``common``) and not in it (``added``)."""
    passthrough_schema = pairs_df.drop("centre_tokens").schema

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pairs = zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("tokens", "centre_tokens")
                )
            )
            is_common = np.concatenate(
                [
                    np.isin(member, centre, assume_unique=True, kind="sort")
                    for member, centre in pairs
                ]
            )
            lengths, weights = from_list_array(batch["weights"])
            overlaps = {
                "common": segment_sums(weights * is_common, lengths),
                "added": segment_sums(weights * ~is_common, lengths),
            }
            yield {name: batch[name] for name in passthrough_schema.names} | overlaps

    return map_batches(
        pairs_df,
        compute_overlaps,
        f"{passthrough_schema.toDDL()}, common long, added long",
    )
