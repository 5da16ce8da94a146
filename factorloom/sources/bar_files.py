"""Read and parse landed CSV files of bars.

The files are read as text and parsed here because Spark's CSV reader is lenient about date and
number formats and does not report why it rejected a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.scalars import finite_or_null
from factorloom.schemas import PRICES

FIELDS = ("trade_date", "symbol", *PRICES, "volume")

# Valid field formats. An empty numeric field or a NaN price represents a missing value.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PRICE_PATTERN = r"\A(|NaN|-?[0-9]+(\.[0-9]+)?)\z"
_VOLUME_PATTERN = r"\A[0-9]{0,18}\z"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line of the files in ``input_dir``."""
    return (
        spark.read.schema("line_text STRING")
        .text(input_dir)
        .selectExpr("_metadata.file_name", "line_text")
    )


def unpack_archived_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write archived lines to a new ``output_dir`` as JSON Lines and read them back.

    Each JSON record holds one line and its source file name. This preserves embedded line breaks and
    byte order marks, and avoids creating a directory or file per file name.
    """
    records_df = lines_df.select("file_name", "line_text")
    records_df.write.json(output_dir)
    return lines_df.sparkSession.read.schema(records_df.schema).json(
        output_dir, mode="FAILFAST"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line into one row, skipping headers and empty lines.

    ``status`` is 'ok' or the first validation error: 'bad_shape', 'bad_date', 'bad_symbol' or
    'bad_number'. Valid lines have typed fields; invalid lines keep their raw text in ``bad_line`` instead.
    """
    raw_exprs = {name: f"get(fields, {index})" for index, name in enumerate(FIELDS)}
    date_expr = f"try_cast({raw_exprs['trade_date']} AS DATE)"
    numeric_checks = [
        *(f"{raw_exprs[price]} RLIKE r'{_PRICE_PATTERN}'" for price in PRICES),
        f"{raw_exprs['volume']} RLIKE r'{_VOLUME_PATTERN}'",
    ]
    status_expr = f"""CASE
        WHEN size(fields) != {len(FIELDS)} THEN 'bad_shape'
        WHEN NOT {raw_exprs['trade_date']} RLIKE r'{_DATE_PATTERN}' OR {date_expr} IS NULL THEN 'bad_date'
        WHEN {raw_exprs['symbol']} = '' THEN 'bad_symbol'
        WHEN NOT ({' AND '.join(numeric_checks)}) THEN 'bad_number'
        ELSE 'ok' END"""
    typed_exprs = {
        "trade_date": date_expr,
        "symbol": raw_exprs["symbol"],
        **{
            price: finite_or_null(f"try_cast({raw_exprs[price]} AS DOUBLE)")
            for price in PRICES
        },
        "volume": f"try_cast({raw_exprs['volume']} AS BIGINT)",
    }
    return (
        lines_df.filter("line_text != '' AND NOT startswith(line_text, 'trade_date,')")
        .selectExpr("file_name", "line_text", "split(line_text, ',') AS fields")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "file_name",
            "status",
            *(
                f"IF(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in typed_exprs.items()
            ),
            "IF(status = 'ok', NULL, line_text) AS bad_line",
        )
    )
