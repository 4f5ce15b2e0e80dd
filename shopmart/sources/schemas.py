"""Declared schemas of the shop's exports. Types are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_FLOAT = FloatType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The seven tables that the shop exports, with their columns in file order. Timestamps are UTC.
EXPORT_SCHEMAS = {
    "users": _build_schema(
        id=_ID,
        first_name=_STRING,
        last_name=_STRING,
        email=_STRING,
        age=_INT,
        gender=_STRING,
        country=_STRING,
        state=_STRING,
        city=_STRING,
        traffic_source=_STRING,
        created_at=_TIMESTAMP,
    ),
    "products": _build_schema(
        id=_ID,
        cost=_FLOAT,
        category=_STRING,
        name=_STRING,
        brand=_STRING,
        retail_price=_FLOAT,
        department=_STRING,
        sku=_STRING,
        distribution_center_id=_ID,
    ),
    "orders": _build_schema(
        order_id=_ID,
        user_id=_ID,
        status=_STRING,
        gender=_STRING,
        created_at=_TIMESTAMP,
        shipped_at=_TIMESTAMP,
        delivered_at=_TIMESTAMP,
        returned_at=_TIMESTAMP,
        num_of_item=_INT,
    ),
    "order_items": _build_schema(
        id=_ID,
        order_id=_ID,
        product_id=_ID,
        inventory_item_id=_ID,
        status=_STRING,
        created_at=_TIMESTAMP,
        shipped_at=_TIMESTAMP,
        delivered_at=_TIMESTAMP,
        returned_at=_TIMESTAMP,
        sale_price=_FLOAT,
    ),
    "inventory_items": _build_schema(
        id=_ID,
        product_id=_ID,
        created_at=_TIMESTAMP,
        sold_at=_TIMESTAMP,
        cost=_FLOAT,
        product_category=_STRING,
        product_name=_STRING,
        product_brand=_STRING,
        product_retail_price=_FLOAT,
        product_department=_STRING,
        product_sku=_STRING,
        product_distribution_center_id=_ID,
    ),
    "distribution_centers": _build_schema(
        id=_ID, name=_STRING, latitude=_FLOAT, longitude=_FLOAT
    ),
    "events": _build_schema(
        id=_ID,
        user_id=_ID,
        sequence_number=_INT,
        session_id=_STRING,
        created_at=_TIMESTAMP,
        ip_address=_STRING,
        city=_STRING,
        state=_STRING,
        postal_code=_STRING,
        browser=_STRING,
        traffic_source=_STRING,
        uri=_STRING,
        event_type=_STRING,
    ),
}

# The export schemas, plus user account updates and unparsed event feed lines.
SCHEMAS = {
    **EXPORT_SCHEMAS,
    "user_updates": EXPORT_SCHEMAS["users"],
    "event_feed": _build_schema(line_id=_ID, csv_line=_STRING),
}

# Identifies the batch a row arrived in; batches arrive in ascending order.
BATCH_COLUMN = "batch_no"


def get_schema_with_batch(table: str) -> StructType:
    return StructType([*SCHEMAS[table], StructField(BATCH_COLUMN, _INT)])


class SchemaChanged(ValueError):
    """Raised when incoming columns do not match the declared or stored schema."""
