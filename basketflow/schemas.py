"""Fixed schemas and column lists of the line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight source columns of an invoice line, in fingerprint order.
SOURCE_COLUMNS = [
    "invoiceno", "stockcode", "description", "quantity",
    "invoicedate", "unitprice", "customerid", "country",
]
TEXT_COLUMNS = ["invoiceno", "stockcode", "description", "country"]

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("invoiceno", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("unitprice", T.DecimalType(18, 6)),
    T.StructField("customerid", T.LongType()),
    T.StructField("country", T.StringType()),
])

DELIVERY_COLUMNS = ["extract_id", "exported_at"]

RETAIL_LINES_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields
    + [T.StructField("extract_id", T.LongType()), T.StructField("exported_at", T.TimestampNTZType())]
)

# The six model inputs, in the order the model consumes them.
MODEL_INPUTS = [
    "total_spent_30", "avg_order_30", "unique_products_30",
    "days_since_last_order", "customer_lifetime_days", "total_orders_count",
]

FEATURE_COLUMNS = [
    "orders_count_30", "orders_count_7", "total_spent_30", "avg_order_30",
    "unique_products_30", "active_days_30", "active_days_7", "days_since_last_order",
    "std_order_value", "avg_days_between_orders", "customer_lifetime_days",
    "total_orders_count", "total_spent_lifetime", "avg_order_lifetime", "order_frequency_ratio",
]

WAREHOUSE_COLUMNS = [
    "row_hash", "invoiceno", "stockcode", "description", "quantity",
    "invoicedate", "unitprice", "customerid", "country", "revenue",
]
