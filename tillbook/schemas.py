"""Schemas and validation limits. Every read specifies its schema, so no job scans its input to infer one."""

SALE_TRANSACTIONS = (
    "id bigint, product string, category string, quantity int, unit_price double, sale_date string, "
    "uploaded_at timestamp"
)
TEXT_LINES = "file_path string, line_no bigint, line string"
DOWNLOADS_SCHEMA = "fetch_id bigint, ingest_date date, category string, url string, http_status int, body string, error string"
FIGURES_SCHEMA = "category string, sales double, date string, year int, month int"
SERIES_HIERARCHY_SCHEMA = "category string, parent_category string"
TOPIC_MESSAGES_SCHEMA = (
    "topic_partition bigint, msg_offset bigint, produced_at timestamp, value binary"
)
MONTHLY_TOTALS_SCHEMA = "category string, total_quantity bigint, total_revenue double, transaction_count bigint, year int, month int"

# Supported header fields of a sales CSV file and their types.
UPLOAD_FIELD_TYPES = {
    "id": "bigint",
    "product": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "sale_date": "date",
    "till_no": "int",
    "channel": "string",
    "discount_pct": "double",
}

# Fields of a JSON message on the topic and their types.
MESSAGE_FIELD_TYPES = {
    "year": "int",
    "month": "int",
    "category": "string",
    "sales": "double",
    "date": "string",
}

CATEGORY_MONTH_KEY = ["category", "year", "month"]
MONTH_PARTITION_COLUMNS = ["year", "month"]

# Width of the warehouse's category column.
MAX_CATEGORY_BYTES = 64

# Valid ranges for a published figure: years are inclusive, sales (millions of dollars) are exclusive.
# The lower sales bound filters out the seasonal factor tables that some files include below the figures.
FIRST_YEAR, LAST_YEAR = 1992, 2030
SALES_FLOOR, SALES_CEILING = 1_000, 10_000_000
