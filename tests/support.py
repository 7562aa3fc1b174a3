"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmargin.schemas import MONEY, SOURCE_SCHEMAS

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCAST_SETTINGS = {
    **NO_COALESCE_SETTINGS,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def get_data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for table in [*SOURCE_SCHEMAS, "csv_files", "csv_records", "pages"]:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def make_source_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema.

    Omitted columns are null, except `loaded_at`, which has a fixed default. Money columns accept
    any numeric type.
    """
    schema = SOURCE_SCHEMAS[table]
    records = []
    for row in rows:
        money_values = {
            name: Decimal(str(value))
            for name, value in row.items()
            if name in schema.names
            and schema[name].dataType == MONEY
            and value is not None
        }
        records.append({"loaded_at": datetime(2025, 1, 1), **row, **money_values})
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the four source tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_SCHEMAS:
        pq.write_table(
            make_source_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_archive(folder: Path, files: Mapping[str, list[str]]) -> str:
    """Write the CSV archive tables from a mapping of file path to header and records."""
    folder.mkdir(parents=True, exist_ok=True)
    headers = [
        {"file_path": path, "header_line": next(iter(lines), None)}
        for path, lines in files.items()
    ]
    raw_records = [(path, text) for path, lines in files.items() for text in lines[1:]]
    records = [
        {"record_id": 3 * index, "file_path": path, "record_text": text}
        for index, (path, text) in enumerate(raw_records)
    ]
    file_schema = pa.schema({"file_path": pa.string(), "header_line": pa.string()})
    record_schema = pa.schema(
        {"record_id": pa.int64(), "file_path": pa.string(), "record_text": pa.string()}
    )
    pq.write_table(
        pa.Table.from_pylist(headers, file_schema), folder / "csv_files.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(records[::-1], record_schema),
        folder / "csv_records.parquet",
    )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, list[str]]) -> str:
    """Write text files from a mapping of relative path to lines."""
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_values = [
        _format_value(value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _format_value(value) -> str:
    return f"{value + 0:.4f}" if isinstance(value, Decimal) else str(value)
