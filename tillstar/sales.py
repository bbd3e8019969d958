"""The invoice-line domain: raw columns, types, reject reasons, placeholders and calendar labels.

Everything here is a parameter of the generic operators, so another sheet layout or another language
for the labels only needs different constants.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight text fields of one spreadsheet row, in sheet order (columns A to H).
RAW_FIELDS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Physical identity of a source row: the landing file and the sheet row number (2 = first data row).
POSITION = ["source_file", "row_seq"]

# Natural key of a fact line.
FACT_KEY = ["invoice_no", "stock_code", "source_file", "row_seq"]

# Reject reasons, in the order the rules are applied (first match wins).
TYPE_ERROR = "TYPE_ERROR"
DUPLICATE = "DUPLICATE"
BAD_QUANTITY = "BAD_QUANTITY"
BAD_PRICE = "BAD_PRICE"
REASONS = [TYPE_ERROR, DUPLICATE, BAD_QUANTITY, BAD_PRICE]

# Placeholders for blank descriptive fields of valid lines.
NO_DESCRIPTION = "NO_DESCRIPTION"
UNKNOWN_COUNTRY = "UNKNOWN"

# Run states in the run log.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Calendar labels of the date dimension: English month names (January first) and ISO weekday names
# (Monday first).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Text layout of invoice times in the source sheet and in reports.
INVOICE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MONEY = T.DecimalType(20, 4)
PRICE = T.DecimalType(18, 4)
PERCENT = T.DecimalType(9, 4)
METRIC_VALUE = T.DecimalType(24, 4)

# Declared column lengths of the fact, checked before a load publishes.
MAX_LENGTHS = {"invoice_no": 20, "stock_code": 50, "batch_id": 64}

RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("staged_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)
RUN_COUNTERS = ["source_rows", "staged_rows", "valid_rows", "rejected_rows", "duplicate_rows", "fact_rows"]

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reject_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_seq", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)

FACT_COLUMNS = [
    "sale_sk", "invoice_no", "stock_code", "source_file", "row_seq", "product_sk", "country_sk",
    "date_sk", "customer_id", "quantity", "unit_price", "line_total", "is_cancellation",
    "invoice_date", "batch_id", "created_at", "updated_at",
]
PRODUCT_COLUMNS = ["product_sk", "stock_code", "description", "created_at", "updated_at"]
COUNTRY_COLUMNS = ["country_sk", "country", "created_at", "updated_at"]
DATE_COLUMNS = [
    "date_sk", "day_date", "day", "month", "month_name", "quarter", "year", "weekday_name",
    "created_at", "updated_at",
]
KPI_COLUMNS = [
    "batch_id", "computed_at", "gross_revenue", "cancelled_value", "net_revenue", "units_sold",
    "units_cancelled", "sale_invoices", "cancelled_invoices", "avg_ticket", "cancellation_rate_pct",
    "fact_lines", "null_customer_lines",
]

# Empty-table schemas of the versioned warehouse tables (a warehouse without earlier loads).
TABLE_DDL = {
    "sales_fact": (
        "sale_sk bigint, invoice_no string, stock_code string, source_file string, row_seq bigint, "
        "product_sk bigint, country_sk bigint, date_sk bigint, customer_id bigint, quantity int, "
        "unit_price decimal(18,4), line_total decimal(20,4), is_cancellation boolean, "
        "invoice_date timestamp_ntz, batch_id string, created_at timestamp, updated_at timestamp"
    ),
    "product_dim": "product_sk bigint, stock_code string, description string, created_at timestamp, updated_at timestamp",
    "country_dim": "country_sk bigint, country string, created_at timestamp, updated_at timestamp",
    "date_dim": (
        "date_sk bigint, day_date date, day smallint, month smallint, month_name string, quarter smallint, "
        "year smallint, weekday_name string, created_at timestamp, updated_at timestamp"
    ),
    "kpi_snapshot": (
        "batch_id string, computed_at timestamp, gross_revenue decimal(20,4), cancelled_value decimal(20,4), "
        "net_revenue decimal(20,4), units_sold bigint, units_cancelled bigint, sale_invoices bigint, "
        "cancelled_invoices bigint, avg_ticket decimal(20,4), cancellation_rate_pct decimal(9,4), "
        "fact_lines bigint, null_customer_lines bigint"
    ),
}
