"""Readers for the four source tables: purchases, price list, sales and invoices."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmargin.schemas import (
    ARCHIVE_SCHEMAS,
    EXPORT_NAMES,
    SOURCE_SCHEMAS,
    normalize_column_name,
    quote_identifier,
)
from shelfmargin.sources.files import FileSystem, escape_glob
from shelfmargin.sources.store import TableError
from shelfmargin.sources.warehouse import Warehouse

# Source columns that are not required to build the summary.
OPTIONAL_COLUMNS = (
    "po_number",
    "store",
    "receiving_date",
    "sales_date",
    "invoice_date",
    "loaded_at",
)


def get_table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source or archive table with its declared schema.

    ``folder`` either contains ``<table>.parquet`` or is a warehouse root.
    """
    schema = (SOURCE_SCHEMAS | ARCHIVE_SCHEMAS)[table]
    path = get_table_path(folder, table)
    if FileSystem(spark).exists(path):
        return spark.read.schema(schema).parquet(escape_glob(path))
    warehouse = Warehouse(spark, folder)
    stored_df = warehouse.read(resolve_source_table_names(warehouse).get(table, table))
    return conform_to_schema(stored_df, schema, OPTIONAL_COLUMNS)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select, rename and cast columns to match a schema.

    Name matching ignores case and separators, so ``VendorNumber`` maps to ``vendor_number``.
    Missing optional columns are filled with nulls; any other missing column raises ValueError.
    """
    source_names = {normalize_column_name(name): name for name in df.columns}
    columns = []
    for target_field in schema:
        name = source_names.get(normalize_column_name(target_field.name))
        if name is None and target_field.name not in optional:
            raise ValueError(f"No column for {target_field.name} among {df.columns}")
        value = F.lit(None) if name is None else F.col(quote_identifier(name))
        columns.append(value.cast(target_field.dataType).alias(target_field.name))
    return df.select(columns)


def split_by_load_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into rows loaded before the cutoff date and the rest, including null load times."""
    loaded_at = F.col("loaded_at")
    start = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    return df.filter(loaded_at < start), df.filter(
        (loaded_at >= start) | loaded_at.isNull()
    )


def resolve_source_table_names(warehouse: Warehouse) -> dict[str, str]:
    """Map each source table to its name in the warehouse, falling back to its export name."""
    names = {table: table for table in SOURCE_SCHEMAS}
    for table, export_name in EXPORT_NAMES.items():
        if not warehouse.exists(table) and warehouse.exists(export_name):
            names[table] = export_name
    return names


@dataclass(frozen=True)
class Sources:
    """The source tables with their declared schemas. No uniqueness constraints are assumed.

    When read from a warehouse, ``writes`` maps each table's path to its latest version number.
    """

    purchases: DataFrame
    purchase_prices: DataFrame
    retail_sales: DataFrame
    vendor_invoice: DataFrame
    writes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, since: Mapping[str, int] | None = None
    ) -> "Sources":
        """Read the source tables from a warehouse.

        Pass an earlier ``writes`` mapping as ``since`` to read only the rows appended after
        those versions. The price list is always read in full.
        """
        tables, versions = {}, {}
        for table, name in resolve_source_table_names(warehouse).items():
            path = f"{warehouse.root}/{name}"
            versions[path] = warehouse.version(name).number
            if since is None or table == "purchase_prices":
                tables[table] = warehouse.read(name)
            else:
                tables[table] = warehouse.read_since(name, since.get(path, -1))
            if warehouse.version(name).number != versions[path]:
                raise TableError(f"Another job wrote to {name} meanwhile")
        return replace(cls.from_tables(tables.get), writes=versions)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read each table with :func:`read_table`."""
        return cls(
            **{table: read_table(spark, folder, table) for table in SOURCE_SCHEMAS}
        )

    @classmethod
    def from_tables(
        cls, read: Callable[[str], DataFrame], names: Mapping[str, str] | None = None
    ) -> "Sources":
        """Read the tables with ``warehouse.read``, ``database.read`` or ``spark.table``.

        ``names`` overrides the stored table names, e.g. ``{"retail_sales": "sales"}``.
        """
        names = names or {}
        return cls(
            **{
                table: conform_to_schema(
                    read(names.get(table, table)), schema, OPTIONAL_COLUMNS
                )
                for table, schema in SOURCE_SCHEMAS.items()
            }
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {table: getattr(self, table) for table in SOURCE_SCHEMAS}

    def split_at(self, cutoff: date) -> tuple["Sources", "Sources"]:
        """Split into rows loaded before the cutoff and the rest. Both keep the full price list."""
        earlier, later = {}, {}
        for table in ("purchases", "retail_sales", "vendor_invoice"):
            earlier[table], later[table] = split_by_load_date(
                getattr(self, table), cutoff
            )
        return replace(self, **earlier, writes={}), replace(self, **later, writes={})
