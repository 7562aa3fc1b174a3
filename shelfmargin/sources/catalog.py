"""Helpers for Spark catalog tables, which expose data to SQL users and BI tools."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.schemas import quote_identifier
from shelfmargin.scratch import new_scratch_path
from shelfmargin.sources.files import FileSystem, escape_glob


def load_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return all non-temporary tables in a database, keyed by name."""
    tables = (
        spark.sql(f"SHOW TABLES IN {quote_identifier(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return {
        row.tableName: spark.table(qualify_table_name(database, row.tableName))
        for row in tables
    }


def qualify_table_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def register_parquet(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register existing Parquet data as an external table, without copying it."""
    location = escape_glob(unquote(FileSystem(spark).uri(path)))
    spark.catalog.createTable(
        qualify_table_name(database, table), path=location, source="parquet"
    )


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty database, yield its name and drop it on exit."""
    name = f"shelfmargin_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=new_scratch_path(spark, "database"),
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
