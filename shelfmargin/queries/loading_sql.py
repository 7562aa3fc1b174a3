"""DuckDB SQL equivalents of the CSV jobs, parsing the archived records directly."""

from shelfmargin.queries import audit_sql, summary_sql
from shelfmargin.queries.summary_sql import NUMBER_PATTERN, PUBLISHED_SUMMARY
from shelfmargin.schemas import SOURCE_SCHEMAS, get_delivery_schema
from shelfmargin.sources.csv_file import NULL_TOKENS

_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "decimal(15,4)": r"[+-]?[0-9]{1,11}(\.[0-9]{1,4})?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": "(?s).*",
}


def _fields(line_expr: str) -> str:
    raw_fields = (
        f"""regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    return (
        f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""
    )


_RECORDS = f"""
SELECT file_path, record_id, record_text, {_fields("header_line")} AS header,
    [if(t IN {NULL_TOKENS}, NULL, t) FOR t IN {_fields("record_text")}] AS fields
FROM csv_records JOIN csv_files USING (file_path) WHERE header_line IS NOT NULL
"""


def _validated_records_sql(table: str) -> str:
    cast_exprs, invalid_positions = [], []
    for field in get_delivery_schema(table):
        name = field.name
        data_type = field.dataType.simpleString()
        position = f"list_position(header, '{name}')"
        matches_type = (
            f"regexp_full_match(fields[{position}], '{_TYPE_PATTERNS[data_type]}')"
        )
        cast_exprs.append(
            f"if({matches_type}, TRY_CAST(fields[{position}] AS {data_type}), NULL) AS {name}"
        )
        invalid_positions.append(
            f"if(fields[{position}] IS NOT NULL AND {name} IS NULL, {position}, NULL)"
        )
    return f"""
SELECT *, CASE WHEN record_text = '' THEN 'blank'
    WHEN len(fields) > len(header) THEN 'too_many_fields'
    WHEN misfit IS NOT NULL THEN 'bad_value' ELSE 'accepted' END AS verdict
FROM (
    SELECT *, header[least({", ".join(invalid_positions)})] AS misfit
    FROM (SELECT *, {", ".join(cast_exprs)} FROM ({_RECORDS}) WHERE file_path = '{table}.csv'))
"""


def accepted_records_sql(table: str) -> str:
    """Build SQL that selects the records in a source table's CSV file that pass validation."""
    columns = ", ".join(get_delivery_schema(table).names)
    return f"SELECT {columns} FROM ({_validated_records_sql(table)}) WHERE verdict = 'accepted'"


FOLDER_OUTCOMES = f"""
SELECT file_path, file_path[:-5] AS table_name, if(loads, 'loaded', 'failed') AS status,
    if(loads, records, 0) AS rows_loaded, if(loads, width, 0)::INT AS column_count,
    if(loads, records * width - filled, 0)::BIGINT AS null_cells
FROM (
    SELECT file_path, width, width IS NOT NULL AND coalesce(max(len(fields)), 0) <= width AS loads,
        count(record_id) AS records, coalesce(sum(list_count(fields)), 0) AS filled
    FROM (SELECT file_path, len({_fields("header_line")}) AS width FROM csv_files)
    LEFT JOIN (FROM ({_RECORDS}) WHERE record_text <> '') USING (file_path)
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%' GROUP BY file_path, width)
"""

INFERRED_COLUMNS = f"""
WITH columns AS (
    SELECT file_path, unnest(header) AS column_name,
        generate_subscripts(header, 1)::INT AS column_position
    FROM (SELECT file_path, {_fields("header_line")} AS header FROM csv_files)
    JOIN ({FOLDER_OUTCOMES}) USING (file_path) WHERE status = 'loaded'),
cells AS (
    SELECT columns.*, record_id, fields[column_position] AS cell
    FROM columns LEFT JOIN (FROM ({_RECORDS}) WHERE record_text <> '') USING (file_path))
SELECT file_path, column_position, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *'))
            AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, ' *{NUMBER_PATTERN} *')) THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(cell) AS non_null_rows, count(record_id) - count(cell) AS null_rows
FROM cells GROUP BY file_path, column_position, column_name
"""

RECORD_VERDICTS = " UNION ALL ".join(f"""
    SELECT file_path, verdict, if(verdict = 'bad_value', misfit, '') AS bad_column,
        count(*) AS record_count
    FROM ({_validated_records_sql(table)}) GROUP BY ALL""" for table in SOURCE_SCHEMAS)

DELIVERED_PURCHASES = accepted_records_sql("purchases")

_DELIVERED_TABLE_CTES = ", ".join(
    f"{table} AS ({accepted_records_sql(table)})" for table in SOURCE_SCHEMAS
)

DELIVERY_SUMMARY = f"WITH {_DELIVERED_TABLE_CTES} {PUBLISHED_SUMMARY}"

APPENDED_SALES_BY_MONTH = f"""
SELECT date_trunc('month', sales_date)::DATE AS sales_month, count(*) AS row_count,
    count(delivered) AS appended_rows, sum(sales_quantity)::BIGINT AS sales_quantity,
    sum(sales_dollars)::DECIMAL(25,4) AS sales_dollars, sum(excise_tax)::DECIMAL(25,4) AS excise_tax
FROM (FROM retail_sales
    UNION ALL BY NAME SELECT *, true AS delivered FROM ({accepted_records_sql("retail_sales")}))
GROUP BY 1
"""

MERGED_PRICE_LIST = f"""
WITH changes AS (
    SELECT vendor_number, brand, price, purchase_price, volume FROM ({_validated_records_sql("purchase_prices")})
    WHERE verdict = 'accepted' AND vendor_number IS NOT NULL AND brand IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY vendor_number, brand))
SELECT *, 'kept' AS origin FROM purchase_prices ANTI JOIN changes USING (vendor_number, brand)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN purchase_prices USING (vendor_number, brand)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN purchase_prices USING (vendor_number, brand)
"""

_OLD_AND_NEW_COLUMNS = ", ".join(
    f"o.{name} AS old_{name}, n.{name} AS new_{name}"
    for name in (
        "purchase_price",
        "actual_price",
        "volume",
        "total_purchase_dollars",
        "gross_profit",
        "profit_margin",
        "stock_turnover",
    )
)

PRICE_CHANGE_EFFECTS = f"""
SELECT vendor_number, brand,
    CASE WHEN o.brand IS NULL THEN 'inserted' WHEN n.brand IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    {_OLD_AND_NEW_COLUMNS}
FROM ({PUBLISHED_SUMMARY}) o
FULL JOIN (WITH purchase_prices AS ({MERGED_PRICE_LIST}) {PUBLISHED_SUMMARY}) n
    USING (vendor_number, brand)
WHERE o IS DISTINCT FROM n
"""

_CHOSEN_VENDOR_SUBQUERY = "(FROM chosen)"
_EXPLORATION_QUERIES = [
    ("vendor_drilldown", audit_sql.VENDOR_DRILLDOWN, "sales_dollars"),
    ("vendor_invoice_slice", audit_sql.VENDOR_INVOICE_SLICE, "dollars"),
    ("freight_by_vendor", summary_sql.FREIGHT_BY_VENDOR, "total_additional_charges"),
    ("purchase_ranking", summary_sql.PURCHASE_RANKING, "total_purchase_dollars"),
    ("sales_by_vendor_brand", summary_sql.SALES_BY_VENDOR_BRAND, "total_sales_dollars"),
    ("priced_summary_kpis", summary_sql.PRICED_SUMMARY_KPIS, "gross_profit"),
]
_VENDOR_EXPR_BY_QUERY = {
    "vendor_drilldown": _CHOSEN_VENDOR_SUBQUERY,
    "sales_by_vendor_brand": "vendor_no",
}

EXPLORED_AMOUNTS = f"""
WITH {_DELIVERED_TABLE_CTES}, chosen AS (
    SELECT coalesce(first(vendor_number ORDER BY invoices DESC, vendor_number), 4466) FROM (
        SELECT vendor_number, count(*) AS invoices FROM vendor_invoice
        WHERE vendor_number <> 4466 GROUP BY ALL))
""" + " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, vendor AS vendor_number, count(*) AS row_count,
        sum({amount_col})::DECIMAL(38,4) AS amount
    FROM (SELECT *, {_VENDOR_EXPR_BY_QUERY.get(report, "vendor_number")} AS vendor
        FROM ({sql.replace("4466", _CHOSEN_VENDOR_SUBQUERY)}))
    GROUP BY vendor""" for report, sql, amount_col in _EXPLORATION_QUERIES
)

INGESTED_COLUMNS = f"""
SELECT file_path[:-5] AS table_name, column_name, column_position,
    CASE inferred_type WHEN 'bigint' THEN 'integer' WHEN 'double' THEN 'float'
        WHEN 'string' THEN 'text' ELSE inferred_type END AS type_family,
    non_null_rows + null_rows AS table_rows, non_null_rows
FROM ({INFERRED_COLUMNS})
"""
