"""Schema definitions for the input feeds and the tables maintained by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()

KEY = ("trade_date", "ticker")
PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_FIELDS = (*PRICES, "volume")

# The seven unscaled model inputs, in the order the models expect.
FACTORS = ("log_size", "turnover", "rev_1m", "mom_6m", "mom_12m", "vol_3m", "vol_6m")
FEATURES = tuple(f"{factor}_z" for factor in FACTORS)
LABEL = "target_z"
MODEL_SCORES = ("ridge_score", "forest_score", "boosted_score")


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


_KEY_SCHEMA = schema_of(trade_date=DATE, ticker=STRING)
_BAR_VALUE_TYPES = {**_double_fields(*PRICES), "volume": LONG}
_RAW_VALUE_TYPES = {
    "security_type": STRING,
    "generic": DOUBLE,
    "volume": LONG,
    "return_generic": DOUBLE,
    "return_adj_generic": DOUBLE,
}

# Input feeds.
UNIVERSE = schema_of(symbol=STRING, isin=STRING)
QUOTES = schema_of(
    quote_id=LONG,
    symbol=STRING,
    quoted_at=TIME,
    price=DOUBLE,
    adj_price=DOUBLE,
    volume=LONG,
    published_at=TIME,
)
DOWNLOADS = schema_of(
    download_id=LONG,
    run_date=DATE,
    trade_date=DATE,
    bars=ArrayType(schema_of(symbol=STRING, **_BAR_VALUE_TYPES)),
)
BARS = schema_of(trade_date=DATE, symbol=STRING, **_BAR_VALUE_TYPES)
BAR_HISTORY = schema_of(bar_id=LONG, symbol=STRING, trade_date=DATE, **_BAR_VALUE_TYPES)
BAR_LINES = schema_of(line_id=LONG, file_name=STRING, line_text=STRING)
DELIVERIES = schema_of(
    record_id=LONG, run_date=DATE, trade_date=DATE, ticker=STRING, **_RAW_VALUE_TYPES
)
SCORES = schema_of(_KEY_SCHEMA, **_double_fields(*MODEL_SCORES))
HISTORY_EXPORT = schema_of(
    row_id=LONG,
    ticker=STRING,
    tradedate=TIME,
    **{name.replace("_", ""): dtype for name, dtype in _RAW_VALUE_TYPES.items()},
)

# The three tables written by the monthly run. ``generic`` is the closing price.
RAW = schema_of(_KEY_SCHEMA, **_RAW_VALUE_TYPES)
FEATURE_TABLE = schema_of(_KEY_SCHEMA, **_double_fields("target_raw", *FEATURES, LABEL))
SIGNALS = schema_of(
    _KEY_SCHEMA, predicted_return_z=DOUBLE, rank_order=LONG, signal_label=STRING
)

# The same tables with lineage columns, which are null if the writer did not supply them.
RAW_BY_RUN = schema_of(RAW, run_date=DATE)
RAW_BY_RECORD = schema_of(RAW_BY_RUN, record_id=LONG)
RAW_WITH_LATE_FLAG = schema_of(RAW_BY_RUN, was_late=BooleanType())
RAW_REKEYED = schema_of(RAW, old_ticker=STRING)
SIGNALS_BY_RUN = schema_of(SIGNALS, run_date=DATE)

# Auxiliary tables.
BARS_BY_FILE = schema_of(BARS, file_name=STRING)
BAD_LINES = schema_of(file_name=STRING, status=STRING, bad_line=STRING)
SYMBOL_REJECTS = schema_of(
    run_date=DATE, symbol=STRING, bar_count=LONG, complete_count=LONG, reason=STRING
)
FAILED_RECORDS = schema_of(DELIVERIES, failed_rules=STRING)
REJECTED_ROWS = schema_of(RAW, row_id=LONG, status=STRING)
SERVED_SIGNALS = StructType(
    [*schema_of(symbol=STRING), *SIGNALS, *schema_of(is_current=BooleanType())]
)
CLIP_BOUNDS = schema_of(lower_bound=DOUBLE, upper_bound=DOUBLE)
MODEL_INPUTS = schema_of(_KEY_SCHEMA, **_double_fields(*FEATURES, LABEL))
COEFFICIENTS = schema_of(term=STRING, coefficient=DOUBLE, training_rows=LONG)

# Tables maintained by incremental jobs.
MERGEABLE_BARS = schema_of(
    symbol=STRING,
    trade_date=DATE,
    **_BAR_VALUE_TYPES,
    quote_count=LONG,
    load_count=LONG,
    opened_at=TIME,
    opening_id=LONG,
    closed_at=TIME,
    closing_id=LONG,
)
BARS_BY_PUBLICATION = schema_of(MERGEABLE_BARS, published_month=DATE)
SEEN_QUOTES = schema_of(trade_date=DATE, quote_id=LONG)
RECENT_BARS = schema_of(
    symbol=STRING,
    trade_date=DATE,
    download_id=LONG,
    entry_no=LONG,
    close_price=DOUBLE,
    adj_close=DOUBLE,
)
LATEST_RETURNS = schema_of(
    symbol=STRING,
    ticker=STRING,
    trade_date=DATE,
    previous_date=DATE,
    **_double_fields("generic", "return_generic", "return_adj_generic"),
)
LATEST_FACTORS = schema_of(
    ticker=STRING,
    trade_date=DATE,
    **{factor: LONG if factor == "turnover" else DOUBLE for factor in FACTORS},
)


class SchemaMismatchError(ValueError):
    """Raised when a feed's columns do not match its declared schema."""


def validate_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` in schema column order, or raise an error listing every missing, extra or mistyped column."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'no such column')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)
