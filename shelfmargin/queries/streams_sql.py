"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from shelfmargin.queries.loading_sql import accepted_records_sql
from shelfmargin.queries.summary_sql import ratio_or_zero

DELIVERED_SALES = accepted_records_sql("retail_sales")

VENDOR_BRAND_KPIS = f"""
SELECT *, (sales_dollars - purchase_dollars)::DECIMAL(25,4) AS gross_profit,
    {ratio_or_zero("100 * gross_profit", "sales_dollars")} AS profit_margin,
    {ratio_or_zero("sales_quantity", "purchase_quantity")} AS stock_turnover,
    {ratio_or_zero("sales_dollars", "purchase_dollars")} AS sales_to_purchase_ratio
FROM (
    SELECT coalesce(COLUMNS(*), 0) FROM (
        SELECT vendor_number, brand, sum(quantity)::BIGINT AS purchase_quantity,
            sum(dollars)::DECIMAL(25,4) AS purchase_dollars
        FROM purchases WHERE vendor_number IS NOT NULL AND brand IS NOT NULL GROUP BY 1, 2)
    LEFT JOIN (
        SELECT vendor_no AS vendor_number, brand, sum(sales_quantity)::BIGINT AS sales_quantity,
            sum(sales_dollars)::DECIMAL(25,4) AS sales_dollars
        FROM retail_sales GROUP BY 1, 2) USING (vendor_number, brand))
"""

DAILY_VENDOR_SALES = """
SELECT vendor_no, sales_date, count(*) AS line_count,
    coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity,
    coalesce(sum(sales_dollars), 0)::DECIMAL(25,4) AS sales_dollars,
    coalesce(sum(excise_tax), 0)::DECIMAL(25,4) AS excise_tax,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(sales_dollars) FILTER (is_late), 0)::DECIMAL(25,4) AS late_dollars
FROM (SELECT *, loaded_at::DATE - sales_date > 7 AS is_late FROM retail_sales)
WHERE vendor_no IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_INVOICE_TOTALS = """
SELECT vendor_number, count(*) AS invoice_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(dollars), 0)::DECIMAL(25,4) AS dollars,
    coalesce(sum(freight), 0)::DECIMAL(25,4) AS freight
FROM (SELECT DISTINCT * EXCLUDE loaded_at FROM vendor_invoice) GROUP BY 1
"""

PURCHASE_PRICE_ALERTS = """
SELECT vendor_number, brand, po_number, receiving_date, quantity, purchase_price, list_cost,
    CASE WHEN entries IS NULL THEN 'unlisted' WHEN coalesce(purchase_price, 0) <= 0 THEN 'no_price'
        WHEN purchase_price > list_cost THEN 'above_list' END AS alert
FROM purchases LEFT JOIN (
    SELECT vendor_number, brand, count(*) AS entries, max(purchase_price) AS list_cost
    FROM purchase_prices GROUP BY ALL) USING (vendor_number, brand)
WHERE alert IS NOT NULL
"""
