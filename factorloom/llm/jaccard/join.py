"""End-to-end Jaccard similarity self-join using set-relation skipping (Wang et al., PVLDB 2017).

1. ``sets``: count all shingles and reduce each distinct document to its shared, weighted tokens.
2. ``families``: cluster highly similar sets around centres.
3. ``probing``: look up the centres in an inverted index, skipping blocks of postings by position.
4. ``deriving``: derive the members' links from the results for their centres.
5. ``components``: compute the connected components of the families.

Every link is found and counted, but no step enumerates the pairs within a group of duplicates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.filtering import exclude_documents
from factorloom.llm.jaccard.components import connected_components
from factorloom.llm.jaccard.deriving import derive_member_links
from factorloom.llm.jaccard.families import assign_members, summarize_families
from factorloom.llm.jaccard.probing import probe_centres
from factorloom.llm.jaccard.sets import count_shingles, build_weighted_sets
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import broadcast_if_small, salted_join
from factorloom.session import materialize


def similarity_components(
    documents_df: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tile_load: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set contains its distinct
    shingles of ``width`` words, or a single shingle of all its words if it is shorter. Two rows are linked
    if the Jaccard similarity of their sets is greater than or equal to ``threshold``. ``n_links`` is the
    number of rows linked to this one, and ``component_id`` is the smallest ``doc_id`` in its connected
    component.

    Null, empty or blank text has an empty set and no links. Long texts are not truncated. Rows with a
    duplicate id are compared independently, so identical ones are linked. A row with a null id has no
    links and no component. Empty input gives empty output, and other columns are ignored. ``tile_load``
    bounds the number of tokens a task compares at once and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    rows_df, shares_df = count_shingles(documents_df, width)
    sets_df = build_weighted_sets(rows_df, shares_df, float(ratio))
    members_df = assign_members(sets_df, ratio)
    families_df = summarize_families(members_df, sets_df, ratio)
    singleton_links_df, candidates_df = probe_centres(families_df, ratio, tile_load)
    links_df = singleton_links_df.unionByName(
        materialize(
            derive_member_links(
                candidates_df, families_df, members_df, ratio, tile_load
            )
        )
    )

    roots_df = connected_components(
        links_df.select("label", "joined")
    ).withColumnRenamed("node", "label")
    family_results_df = families_df.join(roots_df, "label", "left").selectExpr(
        "centre",
        "coalesce(root, label).doc_id AS component_id",
        "copies - 1 AS inner_links",
    )
    outer_links_df = links_df.groupBy("key").agg(F.sum("links").alias("outer_links"))
    set_results_df = salted_join(
        members_df.select("centre", "key", "digest"), family_results_df, "centre", "key"
    )
    set_results_df = set_results_df.join(outer_links_df, "key", "left").drop(
        "key", "centre"
    )

    row_digests_df = rows_df.selectExpr(
        "key", "doc_id", "size", "IF(doc_id IS NOT NULL, digest, NULL) AS digest"
    )
    return salted_join(
        row_digests_df, set_results_df, "digest", "key", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "ifnull(inner_links, 0) + ifnull(outer_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents_df: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` of each component from ``similarity_components``.

    If several rows have that id, only the one whose text sorts last is kept. All rows with a null id are kept.
    """
    components_df = similarity_components(documents_df, threshold, width).filter(
        "doc_id IS NOT NULL"
    )
    id_stats_df = aggregate(
        components_df,
        ["doc_id"],
        "any(doc_id = component_id) AS stays",
        "count(*) AS n",
    )
    affected_ids_df = materialize(id_stats_df.filter("NOT stays OR n > 1"))
    deduped_df = exclude_documents(documents_df, affected_ids_df)

    duplicate_ids_df = affected_ids_df.filter("stays").select("doc_id")
    if num_duplicate_ids := duplicate_ids_df.count():
        duplicates_df = documents_df.join(
            broadcast_if_small(duplicate_ids_df, num_duplicate_ids),
            "doc_id",
            "left_semi",
        )
        selected_row = F.max_by(
            F.struct("*"), F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
        ).alias("row")
        deduped_df = deduped_df.unionByName(
            duplicates_df.groupBy("doc_id").agg(selected_row).select("row.*")
        )
    return deduped_df
