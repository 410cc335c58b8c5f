"""Schema definitions for the shop's tables.

The source system enforces no key constraints: every column is nullable, and ids or entire rows may be duplicated.
Timestamps are timezone-naive values in UTC.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_WHOLE = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS = {
    "customers": _build_schema(
        id=_WHOLE,
        first_name=_TEXT,
        last_name=_TEXT,
        gender=_TEXT,
        address=_TEXT,
        zip_code=_TEXT,
    ),
    "login_attempts": _build_schema(
        id=_WHOLE,
        customer_id=_WHOLE,
        login_successful=BooleanType(),
        attempted_at=_TIME,
    ),
    "coupons": _build_schema(id=_WHOLE, discount_percent=_WHOLE),
    "shop_orders": _build_schema(
        id=_WHOLE, customer_id=_WHOLE, status=_TEXT, created_at=_TIME
    ),
    "order_items": _build_schema(
        order_id=_WHOLE,
        line_no=IntegerType(),
        product_id=_WHOLE,
        amount=_WHOLE,
        coupon_id=_WHOLE,
    ),
    "products": _build_schema(
        id=_WHOLE,
        name=_TEXT,
        price=DecimalType(12, 2),
        supplier_id=_WHOLE,
        category_id=_WHOLE,
    ),
    "product_categories": _build_schema(id=_WHOLE, name=_TEXT),
    "suppliers": _build_schema(id=_WHOLE, name=_TEXT, country=_TEXT),
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "order_updates": _build_schema(
        update_id=_WHOLE,
        order_id=_WHOLE,
        customer_id=_WHOLE,
        status=_TEXT,
        created_at=_TIME,
        updated_at=_TIME,
    ),
    "text_files": _build_schema(file_name=_TEXT, modified_at=_TIME, content=_TEXT),
    "binary_files": _build_schema(
        file_name=_TEXT, modified_at=_TIME, content=BinaryType()
    ),
}
