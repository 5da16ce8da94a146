import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from factorloom.llm import queries, queries_sql
from factorloom.llm.jaccard import drop_near_duplicates, similarity_components
from factorloom.llm.jaccard.components import connected_components
from factorloom.llm.jaccard.probing import BlockIndex
from factorloom.operators.lookups import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.builders import make_documents_df, apply_random_edits, words
from tests.metering import metered


def brute_force_clusters(
    rows: list[tuple], threshold: float = 0.75, shingle_size: int = 5
) -> list[tuple]:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    degrees = [0] * len(rows)
    components = [{n} for n in range(len(rows))]
    min_similarity = Fraction(str(threshold))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    return [
        (row[0], len(shingles[n]), min(rows[m][0] for m in components[n]), degrees[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate dense and sparse clusters, edit chains, nested copies and shared passages, with many pairs near the threshold."""
    rng, texts = random.Random(seed), []
    passage = words(rng, 40)
    for length in (12, 60, 200):
        cluster = [words(rng, length) + passage * (length == 60)]
        for _ in range(90):
            cluster.append(
                apply_random_edits(
                    rng,
                    rng.choice([cluster[0], cluster[-1], rng.choice(cluster)]),
                    rng.choice([0, 1, 1, 2, 4]),
                )
            )
        texts += cluster + [
            cluster[0][:end] for end in range(length // 2, length, max(1, length // 30))
        ]
    texts += [passage + words(rng, rng.randrange(12)) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randrange(40)) for _ in range(60)]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("threshold", "width", "tile_load"),
    [(0.75, 5, 1 << 18), (0.75, 5, 3000), (0.4, 2, 20_000)],
)
def test_degrees_and_components_match_brute_force(spark, threshold, width, tile_load):
    rows = make_near_duplicate_corpus(seed=tile_load)
    components_df = similarity_components(
        make_documents_df(spark, rows).repartition(3), threshold, width, tile_load
    )
    assert_rows_equal(components_df, brute_force_clusters(rows, threshold, width))


def test_handles_edge_case_rows(spark):
    long_doc = words(random.Random(0), 150_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One  TWO",
        "one\x0btwo",
        "one two three",
        "É",
        "é",
        "one two",
        "a",
        "a\0",
    ]
    at_threshold = ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    below_threshold = ["p q r s t u", "p q r s t u v"]
    texts += [
        *at_threshold,
        *below_threshold,
        *(" ".join(part) for part in (long_doc, long_doc[30_000:], long_doc[:100_000])),
    ]
    rows = [*enumerate(texts), (4, "One  TWO"), (4, "another text")]
    components_df = similarity_components(
        make_documents_df(spark, [*rows, (None, "one two")])
    )
    assert_rows_equal(components_df, [*brute_force_clusters(rows), (None, 1, None, 0)])
    assert similarity_components(make_documents_df(spark, [])).isEmpty()


def test_counts_large_near_duplicate_cluster_without_materializing_pairs(spark):
    base_text = " ".join(words(random.Random(1), 60))
    cluster_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{base_text} ' || IF(id % 3 = 0, 'same', string(id)) AS text"
    )
    with metered(spark) as metrics:
        assert_rows_equal(
            similarity_components(cluster_df).drop("doc_id").distinct(),
            [(57, 0, 29_999)],
        )
    assert metrics.shuffled < 40 * 30_000


def test_probe_returns_exactly_the_entries_passing_positional_filter():
    rng = np.random.default_rng(2)
    token = rng.integers(0, 6, 500)
    demand = rng.integers(1, 12, 500)
    reach = rng.integers(1, 20, 500)
    index = BlockIndex(token, demand, reach)
    probe_tokens = np.array([4, 0, 5])
    for probe_demand in range(1, 12):
        probe_reaches = rng.integers(1, 20, 3)
        masks = [
            (token == t) & (demand <= r) & (reach >= probe_demand)
            for t, r in zip(probe_tokens, probe_reaches)
        ]
        assert (
            sorted(index.probe(probe_tokens, probe_reaches, probe_demand))
            == np.flatnonzero(np.any(masks, axis=0)).tolist()
        )


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(3).sample(range(60), 60)
    edges_df = create_local_df(
        spark, [*zip(path, path[1:]), (70, 70), (81, 80), (80, 81)], "a long, b long"
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 60)), (81, 80)],
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, "a b"),
        (5, "A b"),
        (5, "A b"),
        (2, None),
        (3, ""),
        (None, "a b"),
        (9, "c"),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)),
        make_documents_df(spark, rows[2:]),
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir), queries_sql.NEAR_DUPLICATES, data_dir
    )
