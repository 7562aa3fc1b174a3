"""DuckDB SQL equivalents of the least squares models."""

BULK_DISCOUNT_REGRESSION = """
WITH centred AS (
    SELECT vendor_number, brand, min(quantity) OVER w < max(quantity) OVER w AS varies,
        ln(quantity) - avg(ln(quantity)) OVER w AS x,
        ln(purchase_price) - avg(ln(purchase_price)) OVER w AS y
    FROM purchases
    WHERE vendor_number IS NOT NULL AND brand IS NOT NULL AND quantity > 0 AND purchase_price > 0
    WINDOW w AS (PARTITION BY vendor_number, brand))
SELECT * EXCLUDE fit, if(abs(fit) < 1e-9, 0, fit) AS slope,
    100 * (pow(2, slope) - 1) AS doubling_percent
FROM (
    SELECT vendor_number, count(*) AS line_count, count(DISTINCT brand) AS brand_count,
        sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS fit
    FROM centred GROUP BY vendor_number)
"""

BRAND_PRICE_ELASTICITY = """
SELECT brand, line_count, price_count, if(varies AND abs(slope) >= 1e-9, slope, 0) AS elasticity,
    CASE WHEN varies THEN if(explained < 1e-9, 0, explained) END AS r_squared
FROM (
    SELECT brand, count(*) AS line_count, count(DISTINCT sales_price) AS price_count,
        min(sales_quantity) < max(sales_quantity) AS varies,
        regr_slope(ln(sales_quantity), ln(sales_price)) AS slope,
        regr_r2(ln(sales_quantity), ln(sales_price)) AS explained
    FROM retail_sales WHERE brand IS NOT NULL AND sales_quantity > 0 AND sales_price > 0
    GROUP BY brand HAVING price_count > 1)
"""
