"""DuckDB SQL reference queries for the parts of ``factorloom.queries.models`` that need only ridge regression."""

from factorloom.queries.shared_sql import (
    FEATURE_LIST,
    FEATURES,
    HAS_FEATURES,
    RIDGE_SCORE,
    STORED,
    query,
    select_ranked_signals,
    ridge_ctes,
    ridge_prediction_subquery,
    splits,
)

_LABELLED_CTE = (
    f"labelled AS (SELECT * FROM stored WHERE {HAS_FEATURES} AND target_z IS NOT NULL)"
)
_COEFFICIENT_EXPRS = (
    f"unnest({['intercept', *FEATURES]}) AS term, unnest(b) AS coefficient"
)
_BOTH_SPLITS_CTE = f"""both_splits AS (
    SELECT trade_date, ticker, 'train' AS split_name, {FEATURE_LIST}, target_z FROM training
    UNION ALL SELECT trade_date, ticker, 'score', {FEATURE_LIST}, NULL FROM scoring)"""

TRAINING_SPLIT = query(STORED, splits(), _BOTH_SPLITS_CTE, "SELECT * FROM both_splits")

RIDGE_COEFFICIENTS = query(
    STORED,
    splits(),
    ridge_ctes(),
    f"SELECT {_COEFFICIENT_EXPRS}, training_rows FROM ridge",
)

RIDGE_SIGNALS = query(
    STORED,
    splits(),
    ridge_ctes(),
    select_ranked_signals(ridge_prediction_subquery("scoring")),
)

RIDGE_SCORES = query(
    STORED,
    splits(),
    ridge_ctes(),
    _BOTH_SPLITS_CTE,
    f"SELECT trade_date, ticker, split_name, predicted_return_z AS score FROM {ridge_prediction_subquery('both_splits')}",
)

RIDGE_WALK_FORWARD = query(
    STORED,
    _LABELLED_CTE,
    ridge_ctes(
        """(SELECT *, 1 AS penalty
              FROM (SELECT DISTINCT trade_date AS model FROM stored) JOIN labelled ON trade_date < model)"""
    ),
    f"""scored AS (
    SELECT *, {RIDGE_SCORE} AS predicted_return_z FROM stored JOIN ridge ON model = trade_date WHERE {HAS_FEATURES})""",
    select_ranked_signals("scored", more=", training_rows"),
)

MONTHLY_FACTOR_REGRESSIONS = query(
    STORED,
    _LABELLED_CTE,
    ridge_ctes("(SELECT *, trade_date AS model, 1 AS penalty FROM labelled)"),
    f"SELECT model AS trade_date, {_COEFFICIENT_EXPRS}, training_rows AS row_count FROM ridge",
)

RIDGE_PENALTY_SEARCH = query(
    STORED,
    _LABELLED_CTE,
    """trials AS (
    SELECT *, concat(fold, '/', penalty) AS model
    FROM (SELECT fold, unnest([1, 10, 100, 1000, 10000]) AS penalty
          FROM (SELECT DISTINCT year(trade_date) AS fold FROM labelled)))""",
    ridge_ctes("(SELECT * FROM trials JOIN labelled ON year(trade_date) < fold)"),
    f"""errors AS (
    SELECT penalty, count(*) AS validation_rows, avg(pow(target_z - ({RIDGE_SCORE}), 2)) AS validation_mse
    FROM trials JOIN ridge USING (model) JOIN labelled ON year(trade_date) = fold GROUP BY penalty)""",
    "SELECT *, row_number() OVER (ORDER BY validation_mse, penalty) = 1 AS is_best FROM errors",
)
