"""DuckDB SQL equivalents of the data quality reports."""

from shelfmargin.queries.summary_sql import (
    PRICED_PURCHASE_TOTALS,
    PRICED_VENDOR_BRAND_SUMMARY,
    PUBLISHED_SUMMARY,
    SUMMARY_KPIS,
    VENDOR_BRAND_SUMMARY,
    parse_number_sql,
    collapse_whitespace_sql,
)
from shelfmargin.schemas import SOURCE_SCHEMAS


def _column_profile_sql(table: str) -> str:
    return f"""
SELECT table_name, column_name, ordinal_position::INT AS column_position,
    CASE WHEN data_type = 'BIGINT' THEN 'integer' WHEN data_type = 'VARCHAR' THEN 'text'
        ELSE lower(split_part(data_type, '(', 1)) END AS type_family,
    type_family IN ('integer', 'decimal') AS is_numeric,
    (SELECT count(*) FROM {table}) AS table_rows, non_null_rows,
    (SELECT count(*) FROM {table}) - non_null_rows AS null_rows
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
    INTO NAME column_name VALUE non_null_rows) USING (column_name)
WHERE table_name = '{table}'
"""


SOURCE_CATALOG_PROFILE = " UNION ALL ".join(map(_column_profile_sql, SOURCE_SCHEMAS))

VENDOR_DRILLDOWN = """
SELECT * FROM (
    SELECT brand, sum(purchase_price)::DECIMAL(25,4) AS paid_price_sum,
        sum(quantity)::BIGINT AS purchase_quantity, sum(dollars)::DECIMAL(25,4) AS purchase_dollars
    FROM purchases WHERE vendor_number = 4466 GROUP BY ALL)
FULL JOIN (
    SELECT brand, sum(sales_quantity)::BIGINT AS sales_quantity,
        sum(sales_price)::DECIMAL(25,4) AS sales_price_sum,
        sum(excise_tax)::DECIMAL(25,4) AS excise_tax,
        sum(sales_dollars)::DECIMAL(25,4) AS sales_dollars
    FROM retail_sales WHERE vendor_no = 4466 GROUP BY brand) USING (brand)
FULL JOIN (
    SELECT brand, sum(price)::DECIMAL(25,4) AS list_price_sum,
        sum(purchase_price)::DECIMAL(25,4) AS list_cost_sum
    FROM purchase_prices WHERE vendor_number = 4466 GROUP BY ALL) USING (brand)
WHERE brand IS NOT NULL
"""

VENDOR_INVOICE_SLICE = """
SELECT vendor_number, po_number, invoice_date, quantity, dollars, freight
FROM vendor_invoice WHERE vendor_number = 4466
"""

SUMMARY_KEY_VIOLATIONS = f"""
SELECT vendor_number, brand, count(*) AS row_count, count(DISTINCT vendor_name) AS name_count,
    count(DISTINCT description) AS description_count,
    count(DISTINCT (purchase_price, actual_price, volume)) AS price_count,
    count(DISTINCT (total_sales_quantity, total_sales_dollars, total_excise_tax, total_sales_price))
        AS sales_total_count
FROM ({SUMMARY_KPIS}) GROUP BY ALL HAVING count(*) > 1
"""

SUMMARY_NULL_COUNTS = f"""
SELECT coalesce(name, '(all)') AS column_name, sum(row_count - filled)::BIGINT AS null_cells,
    sum(filled)::BIGINT AS filled_cells
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({VENDOR_BRAND_SUMMARY}))
    ON COLUMNS(* EXCLUDE row_count) INTO NAME name VALUE filled)
GROUP BY ROLLUP (name)
"""


def _duplicate_counts_sql(table_name: str, relation: str, content_cols: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, row_count, distinct_rows,
    row_count - distinct_rows AS duplicate_rows, distinct_rows - contents AS resent_rows
FROM (SELECT (SELECT count(*) FROM {relation}) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) AS distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT {content_cols} FROM {relation})) AS contents)
"""


_FILLED_SUMMARY = f"""(
SELECT coalesce(COLUMNS('name|description|volume'), '0'),
    coalesce(COLUMNS(* EXCLUDE (vendor_name, description, volume)), 0)
FROM ({VENDOR_BRAND_SUMMARY}))"""

DUPLICATE_ROW_COUNTS = " UNION ALL ".join(
    [
        _duplicate_counts_sql("purchases", "purchases", "* EXCLUDE loaded_at"),
        _duplicate_counts_sql("purchase_prices", "purchase_prices", "*"),
        _duplicate_counts_sql("retail_sales", "retail_sales", "* EXCLUDE loaded_at"),
        _duplicate_counts_sql(
            "vendor_invoice", "vendor_invoice", "* EXCLUDE loaded_at"
        ),
        _duplicate_counts_sql("summary", _FILLED_SUMMARY, "*"),
    ]
)

PURCHASE_LINES_CLEANED = f"""
SELECT DISTINCT vendor_number, coalesce({collapse_whitespace_sql("vendor_name")}, '0') AS vendor_name, brand,
    coalesce({collapse_whitespace_sql("description")}, '0') AS description,
    coalesce(purchase_price, 0) AS purchase_price, coalesce(quantity, 0) AS quantity,
    coalesce(dollars, 0) AS dollars, po_number, receiving_date
FROM purchases WHERE COLUMNS('vendor_number|brand|po_number|receiving_date') IS NOT NULL
"""

TEXT_VALUES_BEFORE_AFTER = f"""
SELECT column_name, raw_value, clean_value, raw_value <> clean_value AS changed, row_count,
    count(*) OVER (PARTITION BY column_name, clean_value) AS spelling_count
FROM (
    SELECT column_name, raw_value, {collapse_whitespace_sql("raw_value")} AS clean_value, count(*) AS row_count
    FROM (UNPIVOT ({PRICED_PURCHASE_TOTALS}) ON vendor_name, description
        INTO NAME column_name VALUE raw_value)
    GROUP BY ALL)
"""

VOLUME_CAST_CHECK = f"""
SELECT volume_text, volume,
    CASE WHEN volume_text IS NULL THEN 'missing' WHEN volume IS NULL THEN 'invalid'
        ELSE 'number' END AS verdict,
    count(*) AS row_count
FROM (SELECT volume AS volume_text, {parse_number_sql("volume")} AS volume FROM purchase_prices)
GROUP BY ALL
"""

SUMMARY_COVERAGE_RECONCILIATION = f"""
WITH published AS ({PUBLISHED_SUMMARY}),
lines AS (
    SELECT 'purchases' AS table_name, vendor_number AS v, brand AS b, quantity, dollars
    FROM purchases
    UNION ALL
    SELECT 'retail_sales', vendor_no, brand, sales_quantity, sales_dollars FROM retail_sales),
judged AS (
    SELECT *, CASE WHEN v IS NULL OR b IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM purchases WHERE vendor_number = v AND brand = b) THEN 'never_bought'
        WHEN NOT EXISTS (FROM purchase_prices WHERE vendor_number = v AND brand = b) THEN 'unlisted'
        WHEN NOT EXISTS (FROM published WHERE vendor_number = v AND brand = b) THEN 'rejected'
        ELSE 'published' END AS outcome
    FROM lines)
SELECT table_name, outcome, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(dollars), 0)::DECIMAL(25,4) AS dollars
FROM judged GROUP BY table_name, outcome
"""


def _variant_totals_sql(variant: str, summary_query: str) -> str:
    return f"""
SELECT vendor_number, brand, count(*) AS {variant}_rows,
    sum(total_purchase_dollars) AS {variant}_purchases, sum(total_sales_dollars) AS {variant}_sales
FROM ({summary_query}) WHERE vendor_number IS NOT NULL GROUP BY ALL"""


SUMMARY_VARIANT_DIFF = f"""
SELECT vendor_number, brand,
    CASE WHEN priced_rows = 0 THEN 'only_listed' WHEN listed_rows = 0 THEN 'only_priced'
        WHEN listed_rows <> priced_rows THEN 'row_count' ELSE 'amounts' END AS difference,
    listed_rows, priced_rows, listed_purchases, priced_purchases, listed_sales, priced_sales
FROM (
    SELECT coalesce(COLUMNS(*), 0) FROM ({_variant_totals_sql("listed", VENDOR_BRAND_SUMMARY)})
    FULL JOIN ({_variant_totals_sql("priced", PRICED_VENDOR_BRAND_SUMMARY)})
    USING (vendor_number, brand))
WHERE listed_rows <> priced_rows OR listed_purchases <> priced_purchases
    OR listed_sales <> priced_sales
"""

INVOICE_ORDER_RECONCILIATION = """
SELECT *, CASE WHEN invoice_count = 0 THEN 'not_invoiced' WHEN line_count = 0 THEN 'not_received'
    WHEN received_quantity = invoiced_quantity AND received_dollars = invoiced_dollars
    THEN 'matched' ELSE 'mismatch' END AS status
FROM (
    SELECT coalesce(COLUMNS(*), 0) FROM (
        SELECT vendor_number, po_number, count(*) AS line_count,
            sum(quantity)::BIGINT AS received_quantity,
            sum(dollars)::DECIMAL(25,4) AS received_dollars
        FROM purchases GROUP BY ALL)
    FULL JOIN (
        SELECT vendor_number, po_number, count(*) AS invoice_count,
            sum(quantity)::BIGINT AS invoiced_quantity,
            sum(dollars)::DECIMAL(25,4) AS invoiced_dollars, sum(freight)::DECIMAL(25,4) AS freight
        FROM vendor_invoice GROUP BY vendor_number, po_number) USING (vendor_number, po_number)
    WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL)
"""
