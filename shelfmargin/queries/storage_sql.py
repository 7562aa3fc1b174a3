"""DuckDB SQL equivalents of the storage jobs, each computed as a full refresh."""

from shelfmargin.queries.summary_sql import FREIGHT_BY_VENDOR, PUBLISHED_SUMMARY
from shelfmargin.schemas import SOURCE_KEYS

_IS_NEW = "loaded_at >= TIMESTAMP '2025-12-01'"

KEY_DISTRIBUTIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{",".join(keys)}' AS layout_key,
        coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
        coalesce(max(n), 0) AS largest_key_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {", ".join(keys)})"""
    for table, keys in SOURCE_KEYS.items()
)

SUMMARY_CHANGES = f"""
WITH earlier AS (
    WITH purchases AS (FROM purchases WHERE NOT {_IS_NEW}),
        retail_sales AS (FROM retail_sales WHERE NOT {_IS_NEW}),
        vendor_invoice AS (FROM vendor_invoice WHERE NOT {_IS_NEW})
    {PUBLISHED_SUMMARY})
SELECT vendor_number, brand,
    CASE WHEN o.brand IS NULL THEN 'inserted' WHEN n.brand IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    o.gross_profit AS old_gross_profit, n.gross_profit AS new_gross_profit,
    o.profit_margin AS old_profit_margin, n.profit_margin AS new_profit_margin,
    o.total_additional_charges AS old_charges, n.total_additional_charges AS new_charges
FROM earlier o FULL JOIN ({PUBLISHED_SUMMARY}) n USING (vendor_number, brand)
WHERE o IS DISTINCT FROM n
"""

BACKFILLED_MONTHLY_SALES = f"""
SELECT *, max(added_lines) OVER (PARTITION BY sales_month) > 0 AS month_rewritten FROM (
    SELECT date_trunc('month', sales_date)::DATE AS sales_month, vendor_no, count(*) AS line_count,
        count(*) FILTER ({_IS_NEW}) AS added_lines,
        coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity,
        coalesce(sum(sales_dollars), 0)::DECIMAL(25,4) AS sales_dollars
    FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY 1, 2)
"""

VENDOR_PURCHASES_AND_FREIGHT = f"""
SELECT vendor_number, count(*) AS row_count, count(DISTINCT vendor_name) AS name_count,
    sum(quantity)::BIGINT AS quantity, sum(dollars)::DECIMAL(25,4) AS dollars,
    min(total_additional_charges) AS freight
FROM purchases LEFT JOIN ({FREIGHT_BY_VENDOR}) USING (vendor_number) GROUP BY vendor_number
"""
