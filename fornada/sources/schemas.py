"""Explicit schemas for all input tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ADDRESS_FIELDS = ("address", "city", "postal_code")

# Header columns of raw till exports (EXPORT_FIELDS) and load-ready till files (TILL_FIELDS).
EXPORT_FIELDS = (
    "sale_id",
    "product_name",
    "product_qty",
    "product_unit_price",
    "sale_date",
    "customer_name",
    "customer_email",
)
TILL_FIELDS = (*EXPORT_FIELDS, "product_sku", "customer_nif")

_ADDRESS = dict.fromkeys(ADDRESS_FIELDS, _TEXT)
_ITEM = _struct_type(
    product=_struct_type(sku=_TEXT, name=_TEXT, price=_DOUBLE, material=_TEXT), qty=_INT
)

SCHEMAS = {
    "shop_customers": _struct_type(
        nif=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        phone=_TEXT,
        registered_at=_TIME,
    ),
    "shop_addresses": _struct_type(
        id=_LONG, **_ADDRESS, created_at=_TIME, customer_nif=_LONG
    ),
    "shop_products": _struct_type(
        id=_LONG,
        sku=_TEXT,
        name=_TEXT,
        description=_TEXT,
        price=_DOUBLE,
        created_at=_TIME,
    ),
    "shop_document_types": _struct_type(id=_LONG, name=_TEXT),
    "shop_orders": _struct_type(
        id=_LONG, created_at=_TIME, customer_nif=_LONG, document_type_id=_LONG
    ),
    "shop_order_items": _struct_type(
        id=_LONG, quantity=_INT, product_id=_LONG, order_id=_LONG
    ),
    "incoming_order_items": _struct_type(
        entry_no=_LONG, order_id=_LONG, product_id=_LONG, quantity=_INT
    ),
    "order_documents": _struct_type(
        doc_seq=_LONG,
        customer=_struct_type(nif=_LONG, name=_TEXT, email=_TEXT, **_ADDRESS),
        items=ArrayType(_ITEM),
        total=_DOUBLE,
        date=_TEXT,
        document_type=_TEXT,
    ),
    "till_rows": _struct_type(line_no=_LONG, **dict.fromkeys(TILL_FIELDS, _TEXT)),
    "till_export_lines": _struct_type(line_no=_LONG, file_name=_TEXT, line_text=_TEXT),
    "master_customers": _struct_type(
        nif=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        **_ADDRESS,
        phone=_TEXT
    ),
    "master_products": _struct_type(
        id=_LONG,
        name=_TEXT,
        sku=_TEXT,
        price=_DOUBLE,
        description=_TEXT,
        material=_TEXT,
    ),
    "loyalty_cards": _struct_type(
        card_id=_LONG,
        nif=_LONG,
        name=_TEXT,
        email=_TEXT,
        phone=_TEXT,
        **_ADDRESS,
        signed_at=_TIME
    ),
}
