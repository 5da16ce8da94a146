"""Answer-level skipping: derive each family member's links incrementally from those of its centre.

A family is a cluster of sets around a centre. For a ``host`` family, the ``guest`` rows are its join
candidates: the members of the families related to its centre. The centre's overlap with each guest is
computed once, then adjusted per member using only the few tokens in which it differs from the centre:

    |member & guest| = |centre & guest| + |(member - centre) & guest| - |(centre - member) & guest|
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from factorloom.llm.jaccard.tiles import LINKS_SCHEMA, TileSets, build_link_columns
from factorloom.llm.tasks import Columns, map_groups
from factorloom.operators.lookups import salted_join
from factorloom.session import materialize


def derive_member_links(
    related_df: DataFrame,
    families_df: DataFrame,
    members_df: DataFrame,
    threshold: Fraction,
    tile_load: int,
) -> DataFrame:
    """Return the links (``LINKS_SCHEMA``) between the members of each ``host`` and those of its related families.

    Members and guests are each hash-partitioned into buckets with a load of about ``tile_load``. A tile holds one member bucket, one guest bucket and the centre.
    """
    guest_load_df = (
        related_df.join(families_df, "centre")
        .groupBy("host")
        .agg(F.sum("load").alias("guest_load"))
    )
    hosts_df = guest_load_df.join(
        families_df.selectExpr("centre AS host", "load"), "host"
    ).selectExpr(
        "host",
        f"ceil(load / {tile_load}) AS member_parts",
        f"ceil(guest_load / {tile_load}) AS guest_parts",
    )
    hosts_df = materialize(hosts_df)
    host_families_df = hosts_df.selectExpr("*", "host AS centre")
    roles_df = host_families_df.withColumn("role", F.lit("member")).unionByName(
        salted_join(related_df, hosts_df, "host", "centre").withColumn(
            "role", F.lit("guest")
        )
    )
    labelled_df = roles_df.join(families_df.select("centre", "label"), "centre")
    member_tokens_df = members_df.select(
        "centre", "key", "size", "copies", "tokens", "weights"
    )
    sets_df = salted_join(member_tokens_df, labelled_df, "centre", "key")
    centres_df = host_families_df.join(
        families_df.selectExpr(
            "centre", "label", "tokens", "weights", "'centre' AS role"
        ),
        "centre",
    )

    def assign_buckets(df: DataFrame, role: str) -> DataFrame:
        buckets_expr = f"IF(role = '{role}', array(pmod(xxhash64(key), {role}_parts)), sequence(0, {role}_parts - 1))"
        return df.withColumn(f"{role}_parts", F.explode(F.expr(buckets_expr)))

    tiles_df = reduce(
        assign_buckets,
        ("member", "guest"),
        sets_df.unionByName(centres_df, allowMissingColumns=True),
    )
    return map_groups(
        tiles_df,
        ["host", "member_parts", "guest_parts"],
        lambda tile: _derive_tile_links(tile, threshold),
        LINKS_SCHEMA,
    )


def _derive_tile_links(tile: pa.Table, threshold: Fraction) -> Columns:
    p, q = threshold.as_integer_ratio()
    sets = TileSets(tile)
    roles = tile["role"].to_numpy()
    sizes, copies = (tile[name].fill_null(0).to_numpy() for name in ("size", "copies"))
    (centre,), members, guests = (
        np.flatnonzero(roles == name) for name in ("centre", "member", "guest")
    )

    guest_tokens = sets.tokens[
        concat_ranges(sets.offsets[guests], sets.lengths[guests])
    ]
    postings = segment_ids(sets.lengths[guests])[np.argsort(guest_tokens)]
    posting_lengths = np.bincount(guest_tokens, minlength=len(sets.weight_of))
    posting_offsets = lengths_to_offsets(posting_lengths)
    signed_weights = sets.weight_of.copy()
    signed_weights[sets.tokens_of(centre)] *= -1

    centre_overlaps = sets.overlaps(centre, guests)
    link_counts = np.zeros(len(tile), np.int64)
    for member in members:
        diff_tokens = np.setxor1d(
            sets.tokens_of(member), sets.tokens_of(centre), assume_unique=True
        )
        affected_guests = postings[
            concat_ranges(posting_offsets[diff_tokens], posting_lengths[diff_tokens])
        ]
        overlap_deltas = np.bincount(
            affected_guests,
            np.repeat(signed_weights[diff_tokens], posting_lengths[diff_tokens]),
            len(guests),
        )
        linked_guests = guests[
            (p + q) * (centre_overlaps + overlap_deltas.astype(np.int64))
            >= p * (sizes[member] + sizes[guests])
        ]
        link_counts[member] = copies[linked_guests].sum()
        link_counts[linked_guests] += copies[member]
    return build_link_columns(
        tile, np.flatnonzero(link_counts), link_counts, np.full(len(tile), centre)
    )
