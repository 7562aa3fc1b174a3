"""Common table storage interface for the warehouse and database backends."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfmargin.schemas import quote_identifier


class TableError(Exception):
    """Raised when a table is not in the state a job requires."""


class NoSuchTableError(TableError):
    def __init__(self, table: str, place: str):
        super().__init__(f"No table {table} in {place}")


class TableExistsError(TableError):
    def __init__(self, table: str):
        super().__init__(f"Table {table} already exists")


class TableStore(Protocol):
    """A store of named tables with atomic writes."""

    def exists(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...

    def create(self, table: str, rows: DataFrame) -> None: ...

    def replace(self, table: str, rows: DataFrame) -> None: ...

    def append(self, table: str, rows: DataFrame) -> None: ...


def get_rejects_table_name(table: str) -> str:
    """Return the name of the table that stores the rejected rows for ``table``."""
    return f"{table}_rejects"


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to a schema by name. Missing columns become null; extra columns raise an error."""
    extra_columns = [name for name in rows.columns if name not in schema.names]
    if extra_columns:
        raise ValueError(f"The table has no columns {extra_columns}")
    select_exprs = []
    for field in schema:
        source_expr = (
            quote_identifier(field.name) if field.name in rows.columns else "NULL"
        )
        select_exprs.append(
            f"cast({source_expr} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        )
    return rows.selectExpr(select_exprs)
