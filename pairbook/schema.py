"""Column names and types shared by every job.

An order is six positional fields; a trade is the five-column record the
matcher publishes. Both are flat, so results compare exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six order fields, in the positional order of a headerless order line.
ORDER_FIELDS = ["order_id", "user_name", "order_time", "order_type", "quantity", "price"]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("order_time", T.LongType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.LongType()),
    ]
)

ORDER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)

# The published trade record, in its column order.
TRADE_FIELDS = [
    "match_order_id",
    "first_order_id",
    "order_time_matched",
    "quantity_matched",
    "order_price",
]

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("match_order_id", T.StringType()),
        T.StructField("first_order_id", T.StringType()),
        T.StructField("order_time_matched", T.LongType()),
        T.StructField("quantity_matched", T.IntegerType()),
        T.StructField("order_price", T.LongType()),
    ]
)

# Sides are compared exactly: case, spaces and empty text all count.
BUY = "BUY"
SELL = "SELL"
