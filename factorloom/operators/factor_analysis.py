"""Evaluate how well each feature predicts next month's return and how correlated the features are."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from factorloom.functions.aggregates import safe_stddev
from factorloom.functions.scalars import all_not_null, row_sum
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import create_local_df
from factorloom.operators.ranking import compute_bucket_totals, rank_correlation
from factorloom.schemas import FEATURES, LABEL

_CROSS_SECTION_KEY = ("trade_date", "feature_no")
_FEATURE_NAME_EXPR = (
    f"array({', '.join(map(repr, FEATURES))})[feature_no] AS feature_name"
)


def _unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot to one row per feature value, dropping null values and null returns.

    Features are identified by index, which is cheaper to sort than a name.
    """
    unpivot_expr = f"posexplode(array({', '.join(FEATURES)})) AS (feature_no, value)"
    return features.selectExpr("trade_date", "target_raw", unpivot_expr).filter(
        all_not_null(["value", "target_raw"])
    )


def factor_rank_ic(features: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and t-statistic of each feature's monthly rank IC."""
    ic_by_date = rank_correlation(
        _unpivot_features(features), _CROSS_SECTION_KEY, "value", "target_raw"
    )
    all_features = create_local_df(
        features.sparkSession, [(name,) for name in FEATURES], "feature_name STRING"
    )
    summary = aggregate(
        ic_by_date.selectExpr(_FEATURE_NAME_EXPR, "rank_ic").unionByName(
            all_features, allowMissingColumns=True
        ),
        ["feature_name"],
        "count(rank_ic) AS date_count",
        "avg(rank_ic) AS mean_ic",
        f"{safe_stddev('rank_ic')} AS stddev_ic",
    )
    return summary.selectExpr(
        "*", "try_divide(mean_ic * sqrt(date_count), stddev_ic) AS t_stat"
    )


def factor_decile_returns(features: DataFrame) -> DataFrame:
    """Compute the mean return per date, feature and decile. Tied values share a decile."""
    deciles = compute_bucket_totals(
        _unpivot_features(features),
        _CROSS_SECTION_KEY,
        "value",
        "target_raw",
        buckets=10,
    )
    return deciles.selectExpr(
        "trade_date",
        _FEATURE_NAME_EXPR,
        "bucket AS decile",
        "row_count",
        "total / row_count AS mean_return",
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and label, using rows where both are non-null.

    Rows are aggregated once, grouped by null pattern. Each column pair then pools the few groups in
    which both are non-null, which is far cheaper than a separate aggregate for each of the 28 pairs.
    Central moments are used throughout to avoid precision loss for columns with a large mean.
    """
    columns = sorted([*FEATURES, LABEL])
    pairs = list(combinations(columns, 2))
    stats = ("avg", "var_pop", "min", "max")
    stats_by_null_pattern = aggregate(
        features,
        [
            row_sum(
                [
                    f"IF({name} IS NULL, 0, {1 << bit})"
                    for bit, name in enumerate(columns)
                ]
            )
        ],
        "count(*) AS n",
        *(f"{stat}({name}) AS {stat}_{name}" for name in columns for stat in stats),
        *(f"covar_pop({a}, {b}) AS {a}_with_{b}" for a, b in pairs),
    )

    def format_stat_columns(a: str, b: str) -> str:
        return ", ".join(f"{stat}_{name}" for name in (a, b) for stat in stats)

    stack_args = ", ".join(
        f"'{a}', '{b}', n, {a}_with_{b}, {format_stat_columns(a, b)}" for a, b in pairs
    )
    pair_stats = stats_by_null_pattern.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (name_a, name_b, n, ab, {format_stat_columns('a', 'b')})"
    )
    pair_window = "OVER (PARTITION BY name_a, name_b)"
    centered = pair_stats.filter("ab IS NOT NULL").selectExpr(
        "*",
        *(
            f"avg_{x} - sum(n * avg_{x}) {pair_window} / sum(n) {pair_window} AS shift_{x}"
            for x in "ab"
        ),
    )
    all_pairs = create_local_df(
        features.sparkSession, pairs, "name_a STRING, name_b STRING"
    )

    denominator_expr = " * ".join(
        f"sqrt(sum(n * (var_pop_{x} + shift_{x} * shift_{x})))" for x in "ab"
    )
    correlation_expr = (
        f"try_divide(sum(n * (ab + shift_a * shift_b)), {denominator_expr})"
    )
    return aggregate(
        centered.unionByName(all_pairs, allowMissingColumns=True),
        ["name_a", "name_b"],
        "coalesce(sum(n), 0) AS pair_count",
        f"IF(min(min_a) < max(max_a) AND min(min_b) < max(max_b), {correlation_expr}, NULL) AS correlation",
    )
