"""DuckDB SQL reference queries for ``factorloom.queries.signals``."""

from itertools import combinations

from factorloom.queries.shared_sql import (
    FEATURES,
    PREDICTIONS,
    RAW,
    STANDARDIZED,
    STORED,
    UNSCALED,
    winsorize_ctes,
    query,
    select_ranked_signals,
)


def _pearson_expr(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _spearman_query(source: str, group_by: str) -> str:
    rank_exprs = ", ".join(
        f"rank() OVER (PARTITION BY {group_by} ORDER BY {column})"
        f" + (count(*) OVER (PARTITION BY {group_by}, {column}) - 1) / 2 AS {column}_rank"
        for column in ("x", "y")
    )
    return f"""SELECT {group_by}, count(*) AS pair_count, {_pearson_expr('x_rank', 'y_rank')} AS rank_ic
FROM (SELECT *, {rank_exprs} FROM {source}) GROUP BY {group_by}"""


_OUTCOMES_CTE = """outcomes AS (
    SELECT s.trade_date, s.ticker, r.return_adj_generic AS outcome,
           CAST(row_number() OVER (PARTITION BY s.trade_date, s.ticker ORDER BY r.trade_date) AS INTEGER) AS horizon
    FROM signals s JOIN raw r ON r.ticker = s.ticker AND r.trade_date > s.trade_date)"""

_FEATURE_RETURNS_CTE = "feature_returns AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT trade_date, '{name}' AS feature_name, {name} AS x, target_raw AS y
    FROM stored WHERE {name} IS NOT NULL AND target_raw IS NOT NULL"""
        for name in FEATURES
    )
)

ENSEMBLE_MEAN = query(PREDICTIONS, "SELECT * FROM predictions")

ENSEMBLE_RANKING = query(PREDICTIONS, "SELECT * FROM signals")

TOP_SIGNALS = query(
    PREDICTIONS,
    """SELECT trade_date,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY rank_order, ticker) AS INTEGER) AS list_position,
       ticker, predicted_return_z, rank_order
FROM signals QUALIFY list_position <= 10""",
)

MOMENTUM_SIGNALS = query(
    RAW,
    winsorize_ctes(),
    UNSCALED,
    STANDARDIZED,
    select_ranked_signals("standardized WHERE mom_12m_z IS NOT NULL", "mom_12m_z"),
)

SIGNAL_BACKTEST = query(
    RAW,
    PREDICTIONS,
    _OUTCOMES_CTE,
    """by_date AS (
    SELECT trade_date, count(*) FILTER (WHERE signal_label = 'BUY') AS buy_count,
           avg(outcome) FILTER (WHERE signal_label = 'BUY') AS buy_return,
           avg(outcome) FILTER (WHERE signal_label = 'HOLD') AS hold_return
    FROM signals LEFT JOIN (SELECT * FROM outcomes WHERE horizon = 1) USING (trade_date, ticker)
    GROUP BY trade_date)""",
    "compounded AS (SELECT *, product(1 + coalesce(buy_return, 0)) OVER (ORDER BY trade_date) AS wealth FROM by_date)",
    "SELECT *, wealth / greatest(1, max(wealth) OVER (ORDER BY trade_date)) - 1 AS drawdown FROM compounded",
)

SIGNAL_TURNOVER = query(
    PREDICTIONS,
    "numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS n FROM signals)",
    "bought AS (SELECT ticker, n FROM numbered WHERE signal_label = 'BUY')",
    """streaks AS (
    SELECT b.ticker, b.n, b.n - max(s.n) + 1 AS streak
    FROM bought b JOIN (SELECT * FROM bought ANTI JOIN (SELECT ticker, n + 1 AS n FROM bought) USING (ticker, n)) s
        ON s.ticker = b.ticker AND s.n <= b.n
    GROUP BY b.ticker, b.n)""",
    """SELECT trade_date, ticker,
       CASE WHEN earlier.streak IS NULL THEN 'enter' WHEN now.streak IS NULL THEN 'leave' ELSE 'stay' END AS movement,
       coalesce(now.streak, earlier.streak) AS streak
FROM streaks now FULL JOIN (SELECT ticker, n + 1 AS n, streak FROM streaks) earlier USING (ticker, n)
JOIN (SELECT DISTINCT n, trade_date FROM numbered) USING (n)""",
)

SIGNAL_DECAY = query(
    RAW,
    PREDICTIONS,
    _OUTCOMES_CTE,
    """SELECT horizon, signal_label, count(*) AS outcome_count, avg(outcome) AS mean_return,
       avg(CAST(outcome > 0 AS INTEGER)) AS gain_share
FROM signals JOIN outcomes USING (trade_date, ticker)
WHERE horizon <= 12 AND outcome IS NOT NULL GROUP BY horizon, signal_label""",
)

MODEL_RANK_IC = query(
    RAW,
    PREDICTIONS,
    _OUTCOMES_CTE,
    """pairs AS (
    SELECT trade_date, unnest(['ridge', 'forest', 'boosted', 'ensemble']) AS model_name,
           unnest([ridge_score, forest_score, boosted_score, predicted_return_z]) AS x, outcome AS y
    FROM predictions JOIN outcomes USING (trade_date, ticker) WHERE horizon = 1 AND outcome IS NOT NULL)""",
    _spearman_query("pairs", "trade_date, model_name"),
)

FACTOR_RANK_IC = query(
    STORED,
    _FEATURE_RETURNS_CTE,
    f"by_date AS ({_spearman_query('feature_returns', 'trade_date, feature_name')})",
    f"""SELECT feature_name, count(rank_ic) AS date_count, avg(rank_ic) AS mean_ic, stddev(rank_ic) AS stddev_ic,
       avg(rank_ic) * sqrt(count(rank_ic)) / nullif(stddev(rank_ic), 0) AS t_stat
FROM (SELECT unnest({list(FEATURES)}) AS feature_name) LEFT JOIN by_date USING (feature_name) GROUP BY feature_name""",
)

FACTOR_DECILE_RETURNS = query(
    STORED,
    _FEATURE_RETURNS_CTE,
    """placed AS (
    SELECT *, rank() OVER (PARTITION BY trade_date, feature_name ORDER BY x) - 1 AS smaller,
           count(*) OVER (PARTITION BY trade_date, feature_name) AS n
    FROM feature_returns)""",
    """SELECT trade_date, feature_name, CAST(1 + (10 * smaller) // n AS INTEGER) AS decile, count(*) AS row_count,
       avg(y) AS mean_return
FROM placed GROUP BY 1, 2, 3""",
)

FEATURE_CORRELATIONS = query(
    STORED,
    " UNION ALL ".join(
        f"""SELECT '{a}' AS name_a, '{b}' AS name_b, count(*) AS pair_count, {_pearson_expr(a, b)} AS correlation
FROM stored WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in combinations(sorted([*FEATURES, "target_z"]), 2)
    ),
)

SERVED_SIGNALS = query(
    PREDICTIONS,
    "latest AS (SELECT * FROM signals QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))",
    """SELECT symbol, ticker, trade_date, predicted_return_z, rank_order, signal_label,
       coalesce(trade_date = (SELECT max(trade_date) FROM signals), false) AS is_current
FROM (SELECT symbol, coalesce(isin, symbol) AS ticker FROM tracked_symbols) LEFT JOIN latest USING (ticker)""",
)
