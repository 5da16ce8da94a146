import math

import numpy as np
import pytest

from factorloom.llm.__main__ import main
from factorloom.llm.neighbours import Shard, build_index, search
from tests.builders import INF, NAN
from tests.compare import assert_rows_equal
from tests.llm.builders import make_documents_df, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows: list[tuple], k: int = 20) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    results = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [
            neighbour for neighbour in np.lexsort((ids, -scores)) if neighbour != query
        ][:k]
        results += [
            (int(ids[query]), rank, int(ids[neighbour]), float(scores[neighbour]))
            for rank, neighbour in enumerate(top_k, 1)
        ]
    return results


def compute_recall(actual: list[tuple], exact: list[tuple]) -> float:
    scores = {(query, neighbour): score for query, _, neighbour, score in exact}
    hits = [
        (score, scores[query, neighbour])
        for query, _, neighbour, score in actual
        if (query, neighbour) in scores
    ]
    assert len(actual) == len(exact) and all(
        math.isclose(*pair, abs_tol=1e-12) for pair in hits
    )
    return len(hits) / len(exact)


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed vectors with widely varying norms and a mean far from zero. A third of them are identical."""
    rng = np.random.default_rng(0)
    vectors = (
        1 + rng.normal(size=(3000, 48)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    return list(enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(spark, lopsided):
    return build_index(make_documents_df(spark, lopsided, EMBEDDINGS_SCHEMA))


def test_search_has_high_recall_at_any_block_size_and_is_exact_with_infinite_bound(
    spark, lopsided, index
):
    queries_df = make_documents_df(spark, lopsided[::20], EMBEDDINGS_SCHEMA)
    exact = brute_force_knn(lopsided)
    assert compute_recall(search(index, queries_df).collect(), exact) > 0.99
    assert (
        compute_recall(search(index, queries_df, block_rows=100).collect(), exact)
        > 0.99
    )
    assert_rows_equal(
        search(index, queries_df, confidence=math.inf, block_rows=700), exact
    )


def test_estimates_are_unbiased_respect_error_bound_and_prune_most_candidates(index):
    shard = Shard(index.rows.toArrow(), index.quantizer, 20)
    query_vectors = np.random.default_rng(1).normal(size=(100, 48))
    query_vectors /= np.linalg.norm(query_vectors, axis=1, keepdims=True)
    estimates = query_vectors @ index.quantizer.rotation @ shard.signs.T * shard.scale
    errors = (
        estimates - query_vectors @ (shard.vectors - index.quantizer.mean).T
    ) / shard.error
    assert (
        abs(errors.mean()) < 0.05
        and 0.9 < errors.std() < 1.1
        and (errors < -2.5).mean() < 0.01
    )
    assert (
        len(shard.shortlist(np.full(100, -1), query_vectors, 2.5)[0])
        < 0.1 * estimates.size
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [-INF, 1.0]]
    valid_rows = [
        (-20, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 0.0, 5.0]),
        *[(3, [-1.0, 0.0])] * 2,
        (4, [2.0**127, 1.0]),
    ]
    invalid_queries = [(20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    df = make_documents_df(
        spark, [*invalid_queries, *valid_rows, (None, [9.0])], EMBEDDINGS_SCHEMA
    )
    expected = [
        (-20, 1, 4, 2.0**127),
        (-20, 2, 1, 2.0),
        (-20, 3, 2, 2.0),
        (-20, 4, 3, -1.0),
    ]
    assert_rows_equal(search(build_index(df), df.filter("vec_id % 20 = 0")), expected)
    empty_df = make_documents_df(spark, [], EMBEDDINGS_SCHEMA)
    assert (
        search(build_index(empty_df), df).isEmpty()
        and search(build_index(df), empty_df).isEmpty()
    )


def test_cli_query_has_high_recall(spark, data_dir, tmp_path):
    main(
        [
            "nearest_neighbours",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "found"),
        ]
    )
    exact = brute_force_knn(
        read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        compute_recall(spark.read.parquet(str(tmp_path / "found")).collect(), exact)
        > 0.99
    )
