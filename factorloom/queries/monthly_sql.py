"""DuckDB SQL reference queries for the parts of ``factorloom.queries.monthly`` that don't depend on tree models."""

from factorloom.queries.shared_sql import (
    DELTAS,
    INGESTED,
    RAW,
    engineered,
    query,
    splits,
)

MONTHLY_DELTA = query(DELTAS, "SELECT * FROM delta")

MONTHLY_INGEST = query(INGESTED, "SELECT * FROM ingested")

FEATURE_TABLE = query(RAW, engineered(), "SELECT * FROM engineered")

DATABASE_ROUNDTRIP = query(
    RAW, "SELECT *, max(trade_date) OVER () AS latest_trade_date FROM raw"
)

_MONTHLY_RUN_CTES = (INGESTED, engineered("ingested"), splits("engineered"))
_COUNT_EXPRS = "count(*) AS row_count, count(DISTINCT ticker) AS ticker_count"
_STAGE_TO_CTE = {
    "delta": "delta",
    "appended": "appended",
    "raw": "ingested",
    "features": "engineered",
    "training": "training",
    "scored": "scoring",
}
_TABLE_TO_CTE = {"raw": "ingested", "features": "engineered", "signals": "scoring"}

STAGE_COUNTS = query(
    *_MONTHLY_RUN_CTES,
    " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, {_COUNT_EXPRS}, max(trade_date) AS latest_date FROM {cte_name}"
        for stage, cte_name in _STAGE_TO_CTE.items()
    ),
)

STORED_COUNTS = query(
    *_MONTHLY_RUN_CTES,
    " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, trade_date, {_COUNT_EXPRS} FROM {cte_name} GROUP BY trade_date"
        for table, cte_name in _TABLE_TO_CTE.items()
    ),
)
