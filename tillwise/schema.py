"""Transaction schemas, column defaults and business rules."""

from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# IDs are read from files as strings because exports contain values such as "guest" and IDs with leading zeros.
CORE_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("date", TimestampType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("client_id", StringType()),
    ]
)
EXTENDED_SCHEMA = StructType(
    [
        *CORE_SCHEMA.fields,
        StructField("client_segment", StringType()),
        StructField("discount_pct", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
    ]
)

CORE_COLUMNS = tuple(CORE_SCHEMA.names)
EXTENDED_COLUMNS = tuple(EXTENDED_SCHEMA.names)
NUMERIC_COLUMNS = ("price", "quantity", "discount_pct", "total_amount")
# For raw rows from files with different schemas, this field lists the columns missing from the row's source file.
MISSING_COLUMNS_FIELD = "absent_columns"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_SEGMENT = "standard"
DEFAULT_LOCATION = "Unknown"


class SegmentOrderRules(NamedTuple):
    """Quantity limit and allowed discounts for a client segment. Repeating a discount increases its probability."""

    max_quantity: int
    discounts: tuple[int, ...]


SEGMENT_ORDER_RULES = {
    "standard": SegmentOrderRules(max_quantity=3, discounts=(0, 0, 0, 5)),
    "premium": SegmentOrderRules(max_quantity=7, discounts=(0, 0, 5, 10)),
    "business": SegmentOrderRules(max_quantity=20, discounts=(0, 5, 10, 15, 20)),
}
