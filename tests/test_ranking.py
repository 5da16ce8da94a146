import math
from collections import defaultdict

import numpy as np

from factorloom.operators import ranking
from factorloom.operators.lookups import create_local_df
from factorloom.operators.ranking import (
    compute_bucket_totals,
    rank_correlation,
    with_rank_counts,
)
from factorloom.operators.signals import (
    sort_by_rank,
    rank_signals,
    get_top_signals,
    with_label,
)
from factorloom.operators.slicing import with_slices
from tests.builders import month
from tests.compare import assert_rows_equal
from tests.conftest import configured
from tests.metering import metered

SCORED_SCHEMA = "trade_date DATE, ticker STRING, predicted_return_z DOUBLE"


def _make_skewed_values() -> list[float]:
    """Return skewed values: about a third equal 0.3, and another third equal the next representable float."""
    normal_values = np.random.default_rng(4).normal(size=300).tolist()
    return (
        [0.3] * 300
        + [math.nextafter(0.3, 1)] * 300
        + normal_values
        + [0.0, -0.0, 1e300, -1e300]
    )


def test_with_rank_counts_counts_smaller_and_tied_values(spark, at_any_size):
    rows = [("hot", x) for x in _make_skewed_values()] + [
        ("cold", 0.3),
        ("cold", 5.0),
        ("alone", 1.0),
    ]
    expected = []
    for group, x in rows:
        group_values = [y for other_group, y in rows if other_group == group]
        expected.append(
            (
                group,
                x,
                sum(y < x for y in group_values),
                sum(y <= x for y in group_values),
            )
        )
    assert_rows_equal(
        with_rank_counts(
            create_local_df(spark, rows, "g STRING, x DOUBLE"), ["g"], ["x"]
        ),
        expected,
    )


def test_rank_counts_split_large_tie_across_tasks_and_materialize_once(
    spark, as_if_huge, monkeypatch
):
    skewed_df = spark.range(20_000).selectExpr(
        "0 AS g",
        *(f"double(IF(id % 2 = 0, 9999.5, id)) AS {column}" for column in "xy"),
    )
    materialized_dfs = []
    original_materialize = ranking.materialize
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.factorloom.rowsPerTask": 1000,
    }
    with configured(spark, no_aqe_conf), metered(spark) as metrics:
        counts_pdf = with_rank_counts(skewed_df, ["g"], ["x", "y"]).toPandas()
    assert len(materialized_dfs) == 1 and 0 < metrics.largest_task < 5000
    for column in "xy":
        assert (
            counts_pdf[f"{column}_below"] == counts_pdf[column].rank(method="min") - 1
        ).all()
        assert (
            counts_pdf[f"{column}_up_to"] == counts_pdf[column].rank(method="max")
        ).all()


def test_bucket_totals_match_brute_force_ranking(spark, at_any_size):
    rows = [("hot", x, float(n)) for n, x in enumerate(_make_skewed_values())] + [
        ("cold", 0.3, 1.0),
        ("cold", 5.0, 2.0),
    ]
    measures_by_bucket = defaultdict(list)
    for group, x, measure in rows:
        group_values = [y for other_group, y, _ in rows if other_group == group]
        measures_by_bucket[
            group, 1 + 10 * sum(y < x for y in group_values) // len(group_values)
        ].append(measure)
    totals_df = compute_bucket_totals(
        create_local_df(spark, rows, "g STRING, x DOUBLE, m DOUBLE"),
        ["g"],
        "x",
        "m",
        buckets=10,
    )
    assert_rows_equal(
        totals_df,
        [
            (*key, len(measures), sum(measures))
            for key, measures in measures_by_bucket.items()
        ],
    )


def test_slices_preserve_order_and_bound_sort_size_under_skew(spark):
    values = _make_skewed_values()
    sliced_rows = with_slices(
        create_local_df(spark, [(x,) for x in values], "x DOUBLE"), "x", len(values), 30
    ).collect()
    slice_ids = [row.slice for row in sorted(sliced_rows)]
    assert slice_ids == sorted(slice_ids)
    for slice_id in set(slice_ids):
        slice_values = [row.x for row in sliced_rows if row.slice == slice_id]
        assert (
            len(set(slice_values)) == 1
            if slice_id % 2
            else len(slice_values) < 3 * len(values) / 30
        )


def test_rank_correlation_averages_ties_and_is_null_for_zero_variance(
    spark, at_any_size
):
    rows = [
        *(("rising", x, x**3) for x in (1.0, 2.0, 9.0)),
        *(("tied", x, y) for x, y in ((1.0, 1.0), (1.0, 2.0), (2.0, 3.0))),
        *(("flat", 1.0, y) for y in (1.0, 2.0)),
        ("alone", 1.0, 1.0),
    ]
    assert_rows_equal(
        rank_correlation(
            create_local_df(spark, rows, "g STRING, x DOUBLE, y DOUBLE"),
            ["g"],
            "x",
            "y",
        ),
        [
            ("rising", 3, 1.0),
            ("tied", 3, math.sqrt(0.75)),
            ("flat", 2, None),
            ("alone", 1, None),
        ],
    )


def _make_scores_tied_at_rank_ten(spark):
    scores = [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 1]
    return create_local_df(
        spark,
        [(month(1), f"T{i:02}", float(score)) for i, score in enumerate(scores)],
        SCORED_SCHEMA,
    )


def test_tickers_tied_at_rank_ten_are_both_labeled_buy(spark, at_any_size):
    signals = sort_by_rank(rank_signals(_make_scores_tied_at_rank_ten(spark))).collect()
    assert [row.rank_order for row in signals] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
    ]
    assert [row.signal_label for row in signals] == ["BUY"] * 11 + ["HOLD"]


def test_cutoff_based_labels_match_rank_based_labels(spark, at_any_size):
    scored_df = _make_scores_tied_at_rank_ten(spark).unionByName(
        create_local_df(spark, [(month(2), "ONLY", -5.0)], SCORED_SCHEMA)
    )
    assert_rows_equal(with_label(scored_df), rank_signals(scored_df).drop("rank_order"))


def test_top_signals_break_ties_by_ticker(spark):
    top_df = get_top_signals(_make_scores_tied_at_rank_ten(spark))
    assert_rows_equal(
        top_df.select("list_position", "ticker"),
        [(i + 1, f"T{i:02}") for i in range(10)],
    )
