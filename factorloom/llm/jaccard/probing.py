"""Index-level skipping: find candidate pairs of centres using an inverted index of their rarest tokens.

The overlap of two centres is at most the weight remaining from their first common token onward. This
gives each posting a ``reach``: the maximum partner ``demand`` it can still satisfy, which decreases with
the token's position. Each posting list is split into blocks of equal demand (equal size, for singleton
families), each sorted by position. A probe skips blocks whose demand exceeds its own reach, and stops
scanning every other block at the first entry with insufficient reach.

Posting lists are partitioned by their smallest centre key, called their ``home``. Similar sets appear in
many lists but few homes, and are shuffled once per home. An oversized home is split into tiles.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from factorloom.llm.jaccard.tiles import (
    LINKS_SCHEMA,
    LOAD_EXPR,
    TileSets,
    build_link_columns,
)
from factorloom.llm.tasks import Columns, from_list_array, map_groups
from factorloom.operators.lookups import salted_join
from factorloom.session import materialize


class BlockIndex:
    """Inverted index whose posting lists are split into blocks of equal demand, each sorted by descending reach."""

    def __init__(self, token: np.ndarray, demand: np.ndarray, reach: np.ndarray):
        self._entries = np.lexsort((-reach, demand, token))
        token = token[self._entries]
        demand = demand[self._entries]
        reach = reach[self._entries]
        self._block_starts, block_lengths = find_runs(token, demand)
        # Pack two sort keys into one composite key, so a single binary search covers many lists or blocks.
        self._span = 1 + max(demand.max(), reach.max())
        self._block_keys = (token * self._span + demand)[self._block_starts]
        self._entry_keys = segment_ids(block_lengths) * self._span - reach

    def probe(
        self, tokens: np.ndarray, max_demands: np.ndarray, min_reach: int
    ) -> np.ndarray:
        """Return, token by token, the entries with demand <= that token's ``max_demands`` and reach >= ``min_reach``."""
        first_blocks = np.searchsorted(self._block_keys, tokens * self._span)
        blocks = concat_ranges(
            first_blocks,
            np.searchsorted(
                self._block_keys, tokens * self._span + max_demands, "right"
            )
            - first_blocks,
        )
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, blocks * self._span - min_reach, "right"
        )
        return self._entries[concat_ranges(starts, ends - starts)]


def probe_centres(
    families_df: DataFrame, threshold: Fraction, tile_load: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links between singleton families (``LINKS_SCHEMA``) and the remaining candidate family pairs.

    In each candidate pair, ``host`` is the family with the higher load and ``centre`` is the other one.
    """
    scale = sum(threshold.as_integer_ratio())
    tiles_df = _assign_tiles(
        families_df, _find_probe_positions(families_df, scale), tile_load
    )
    schema = f"{LINKS_SCHEMA}, hosts array<long>"
    matches_df = materialize(
        map_groups(
            tiles_df,
            ["home", "low", "high"],
            lambda tile: _probe_tile(tile, scale),
            schema,
        )
    )
    return matches_df.filter("links > 0").drop("hosts"), matches_df.selectExpr(
        "key AS centre", "explode(hosts) AS host"
    )


def _find_probe_positions(families_df: DataFrame, scale: int) -> DataFrame:
    """Return, per centre and ``home``, the ``positions`` of the prefix tokens that could match another posting."""
    prefix_expr = (
        "filter(arrays_zip(tokens, remaining), entry -> entry.remaining >= min_overlap)"
    )
    postings_df = families_df.selectExpr(
        "centre",
        "demand",
        f"{LOAD_EXPR} AS load",
        f"posexplode({prefix_expr}) AS (position, entry)",
    )
    postings_df = postings_df.selectExpr(
        "*", "entry.tokens AS token", f"{scale} * entry.remaining - demand AS reach"
    )
    token_stats_df = postings_df.groupBy("token").agg(
        F.min("centre").alias("home"),
        F.count("*").alias("length"),
        F.min("demand").alias("least_demand"),
        F.max("reach").alias("best_reach"),
    )
    joined_df = salted_join(
        postings_df,
        token_stats_df.filter("length > 1 AND least_demand <= best_reach"),
        "token",
        "centre",
    )
    matchable_df = joined_df.filter("reach >= least_demand AND demand <= best_reach")
    positions = F.sort_array(F.collect_list("position")).alias("positions")
    return materialize(matchable_df.groupBy("centre", "home", "load").agg(positions))


def _assign_tiles(
    families_df: DataFrame, positions_df: DataFrame, tile_load: int
) -> DataFrame:
    """Hash-partition each home into parts of about ``tile_load``, with one tile per part and per pair of parts."""
    homes_df = positions_df.groupBy("home").agg(
        F.ceil(F.sum("load") / tile_load).alias("parts"), F.count("*").alias("visitors")
    )
    joined_df = salted_join(
        positions_df.drop("load"), homes_df.filter("visitors > 1"), "home", "centre"
    ).join(families_df, "centre")
    replicated_df = joined_df.selectExpr(
        "*",
        "pmod(xxhash64(centre), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tiles_df = replicated_df.selectExpr(
        "*",
        "centre AS key",
        "least(part, other) AS low",
        "greatest(part, other) AS high",
    )
    return tiles_df.drop("centre", "other", "parts", "visitors", "min_overlap")


def _probe_tile(tile: pa.Table, scale: int) -> Columns:
    sets = TileSets(tile)
    key, demand, part, copies, load, is_single = (
        tile[name].to_numpy()
        for name in ("key", "demand", "part", "copies", "load", "is_single")
    )
    entry_counts, position = from_list_array(tile["positions"])
    entry_rows = segment_ids(entry_counts)
    entry_offsets = lengths_to_offsets(entry_counts)
    token = sets.tokens[sets.offsets[entry_rows] + position]
    reach = (
        scale
        * from_list_array(tile["remaining"])[1][sets.offsets[entry_rows] + position]
        - demand[entry_rows]
    )
    index = BlockIndex(token, demand[entry_rows], reach)
    is_diagonal_tile = tile["low"][0] == tile["high"][0]

    link_counts = np.zeros(len(tile), np.int64)
    component_rows = np.arange(len(tile))
    hosts: list[list[int]] = [[] for _ in key]
    for row in range(len(tile)):
        row_entries = slice(entry_offsets[row], entry_offsets[row + 1])
        hits = index.probe(
            token[row_entries], np.minimum(reach[row_entries], demand[row]), demand[row]
        )
        candidates, first_hit = np.unique(entry_rows[hits], return_index=True)
        # Process each pair once: from its higher-demand centre, in one tile, in the home of its first common token.
        owns_pair = ((demand[candidates] < demand[row]) | (candidates < row)) & (
            is_diagonal_tile | (part[candidates] != part[row])
        )
        candidates = candidates[owns_pair][
            sets.overlaps(
                row, candidates[owns_pair], position[hits[first_hit[owns_pair]]]
            )
            == 0
        ]
        matches = candidates[
            scale * sets.overlaps(row, candidates) >= demand[row] + demand[candidates]
        ]

        is_singleton_pair = is_single[matches] & is_single[row]
        if len(linked_rows := matches[is_singleton_pair]):
            link_counts[row] += copies[linked_rows].sum()
            link_counts[linked_rows] += copies[row]
            component_rows[np.isin(component_rows, component_rows[linked_rows])] = (
                component_rows[row]
            )
        for other_row in matches[~is_singleton_pair]:
            smaller_row, larger_row = sorted(
                (row, other_row), key=lambda family: (load[family], key[family])
            )
            hosts[smaller_row].append(key[larger_row])

    output_rows = np.flatnonzero(link_counts + np.fromiter(map(len, hosts), np.int64))
    return {
        **build_link_columns(tile, output_rows, link_counts, component_rows),
        "hosts": [hosts[row] for row in output_rows],
    }
