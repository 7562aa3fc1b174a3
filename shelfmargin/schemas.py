"""Schema definitions for the source tables and the published summary."""

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(15, 4)
MONEY_SUM = DecimalType(25, 4)
MONEY_WIDE = DecimalType(38, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "purchases": _build_schema(
        vendor_number=BIGINT,
        vendor_name=TEXT,
        brand=BIGINT,
        description=TEXT,
        purchase_price=MONEY,
        quantity=BIGINT,
        dollars=MONEY,
        po_number=BIGINT,
        receiving_date=DATE,
        loaded_at=TIMESTAMP,
    ),
    "purchase_prices": _build_schema(
        vendor_number=BIGINT,
        brand=BIGINT,
        price=MONEY,
        purchase_price=MONEY,
        volume=TEXT,
    ),
    "retail_sales": _build_schema(
        vendor_no=BIGINT,
        vendor_name=TEXT,
        brand=BIGINT,
        sales_quantity=BIGINT,
        sales_price=MONEY,
        sales_dollars=MONEY,
        excise_tax=MONEY,
        sales_date=DATE,
        store=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    "vendor_invoice": _build_schema(
        vendor_number=BIGINT,
        quantity=BIGINT,
        dollars=MONEY,
        freight=MONEY,
        po_number=BIGINT,
        invoice_date=DATE,
        loaded_at=TIMESTAMP,
    ),
}

# Table names used by the source systems, where they differ from ours.
EXPORT_NAMES = {"retail_sales": "sales"}

# Archive tables for a CSV delivery: file headers, and raw records with their ID and source file.
ARCHIVE_SCHEMAS = {
    "csv_files": _build_schema(file_path=TEXT, header_line=TEXT),
    "csv_records": _build_schema(record_id=BIGINT, file_path=TEXT, record_text=TEXT),
}

# Join keys of each source table, used to build the summary.
SOURCE_KEYS = {
    "purchases": ["vendor_number", "brand"],
    "purchase_prices": ["vendor_number", "brand"],
    "retail_sales": ["vendor_no", "brand"],
    "vendor_invoice": ["vendor_number"],
}

SUMMARY_SCHEMA = _build_schema(
    vendor_number=BIGINT,
    vendor_name=TEXT,
    description=TEXT,
    brand=BIGINT,
    purchase_price=MONEY,
    actual_price=MONEY,
    volume=MONEY,
    total_purchase_quantity=BIGINT,
    total_purchase_dollars=MONEY,
    total_sales_quantity=BIGINT,
    total_sales_dollars=MONEY,
    total_excise_tax=MONEY,
    total_additional_charges=MONEY,
    total_sales_price=MONEY,
    gross_profit=MONEY,
    profit_margin=MONEY,
    stock_turnover=MONEY,
    sales_to_purchase_ratio=MONEY,
)
SUMMARY_KEY = ["vendor_number", "brand"]
SUMMARY_MAX_TEXT_LENGTH = 255


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def normalize_column_name(name: str) -> str:
    """Lowercase a name and strip separators, so that ``VendorNo`` matches ``vendor_no``."""
    return re.sub(r"[\W_]", "", name).lower()


def get_delivery_schema(table: str) -> StructType:
    """Return the CSV delivery schema of a source table: all columns except ``loaded_at``."""
    return StructType(
        [field for field in SOURCE_SCHEMAS[table] if field.name != "loaded_at"]
    )
