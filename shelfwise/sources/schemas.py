"""Declared schemas of the inputs, the intermediate frames and the report table."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw weekly sales export: every version repeats the product's whole history.
# Dates arrive as text and are parsed strictly later.
RAW_SALES = StructType(
    [
        StructField("product_id", StringType()),
        StructField("snapshot_week", StringType()),
        StructField("period", StringType()),
        StructField("sales", DoubleType()),
    ]
)

# Typed sales rows after parsing.
SALES = StructType(
    [
        StructField("product_id", StringType()),
        StructField("snapshot_week", DateType()),
        StructField("period", DateType()),
        StructField("sales", DoubleType()),
    ]
)

# Raw rows whose date text could not be read, with the reason.
SALES_QUARANTINE = StructType(RAW_SALES.fields + [StructField("reason", StringType())])

# Buy-box observations: share of the time each seller won a product's buy box.
BUY_BOX = StructType(
    [
        StructField("product_id", StringType()),
        StructField("seller_name", StringType()),
        StructField("period", DateType()),
        StructField("marketplace", StringType()),
        StructField("reporting_range", StringType()),
        StructField("buy_box_percent", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# The fixed eight-column report, as stored. Dates are yyyy-MM-dd text.
REPORT = StructType(
    [
        StructField("product_id", StringType()),
        StructField("seller_name", StringType()),
        StructField("buy_box_percent", DoubleType()),
        StructField("period", StringType()),
        StructField("anchor", DoubleType()),
        StructField("lost_sales", DoubleType()),
        StructField("flag", DoubleType()),
        StructField("report_run_date", StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]

# The report of several markets: the same columns after those of the market.
MARKET_REPORT = StructType(
    [StructField("marketplace", StringType()), StructField("reporting_range", StringType())]
    + REPORT.fields
)

# Requests to run the report, as received.
REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)
