"""DuckDB SQL equivalents of the business reports."""

from shelfmargin.queries.profile_sql import density_sql, histogram_sql
from shelfmargin.queries.summary_sql import (
    PROFITABLE_PREDICATE,
    PROFITABLE_ROWS,
    PUBLISHED_SUMMARY,
    collapse_whitespace_sql,
    ratio_or_zero,
    units,
)

_UNSOLD_VALUE = "(total_purchase_quantity - total_sales_quantity) * purchase_price"


def _divide_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers, rounds half to even and scales the result by 0.01."""
    quotient = f"(abs({numerator}) // abs({denominator}))"
    twice_remainder = f"2 * (abs({numerator}) % abs({denominator}))"
    magnitude = (
        f"{quotient} + ({twice_remainder} + {quotient} % 2 > abs({denominator}))::INT"
    )
    return f"((sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(30,0) * 0.01)"


def _amount_label_sql(amount: str) -> str:
    return f"""CASE
    WHEN {amount} >= 1000000 THEN ' ' || {_divide_half_even_sql(units(amount), "100000000")} || ' M'
    WHEN {amount} >= 1000 THEN ' ' || {_divide_half_even_sql(units(amount), "100000")} || ' K'
    ELSE {_divide_half_even_sql(units(amount), "100")}::VARCHAR END"""


def _top_ten_sql(source_sql: str, order_by: str) -> str:
    row_number_expr = f"row_number() OVER (ORDER BY {order_by})::INT"
    return (
        f"SELECT *, {row_number_expr} AS place FROM ({source_sql}) QUALIFY place <= 10"
    )


def _vendor_totals_sql(source_sql: str) -> str:
    return f"""
SELECT vendor_name, sum(total_purchase_dollars)::DECIMAL(25,4) AS total_purchase_dollars,
    sum(gross_profit)::DECIMAL(25,4) AS gross_profit,
    sum(total_sales_dollars)::DECIMAL(25,4) AS total_sales_dollars
FROM ({source_sql}) GROUP BY vendor_name
"""


BRAND_PERFORMANCE = f"""
SELECT brand, sum(total_sales_dollars)::DECIMAL(25,4) AS total_sales_dollars,
    sum({units("profit_margin")}) / (10000 * count(*)) AS mean_margin
FROM ({PROFITABLE_ROWS}) GROUP BY brand
"""

BRAND_PROMOTION_FLAGS = f"""
SELECT *, if(total_sales_dollars <= low_sales_threshold AND mean_margin >= high_margin_threshold,
        'Needs Promotion', 'Normal') AS promotion_flag,
    total_sales_dollars < 8000 AS below_sales_cap
FROM (
    SELECT *, quantile_cont(total_sales_dollars::DOUBLE, 0.15) OVER () AS low_sales_threshold,
        quantile_cont(mean_margin, 0.85) OVER () AS high_margin_threshold
    FROM ({BRAND_PERFORMANCE}))
"""

PROMOTION_CANDIDATES = f"""
SELECT brand, total_sales_dollars, mean_margin,
    row_number() OVER (ORDER BY total_sales_dollars, brand) AS place
FROM ({BRAND_PROMOTION_FLAGS}) WHERE promotion_flag = 'Needs Promotion'
"""

TOP_BRANDS_BY_SALES = f"""
SELECT brand, total_sales_dollars, {_amount_label_sql("total_sales_dollars")} AS sales_label, place
FROM ({_top_ten_sql(BRAND_PERFORMANCE, "total_sales_dollars DESC, brand")})
"""

BRAND_SALES_PARETO_CURVE = f"""
SELECT brand, total_sales_dollars, row_number() OVER best AS place,
    sum(total_sales_dollars) OVER best AS running_sales,
    100 * total_sales_dollars / nullif(sum(total_sales_dollars) OVER (), 0) AS sales_share,
    100 * running_sales / nullif(sum(total_sales_dollars) OVER (), 0) AS running_share
FROM ({BRAND_PERFORMANCE}) WINDOW best AS (ORDER BY total_sales_dollars DESC, brand)
"""

TOP_VENDORS_BY_SALES = f"""
SELECT vendor_name, total_sales_dollars, {_amount_label_sql("total_sales_dollars")} AS sales_label, place
FROM ({_top_ten_sql(_vendor_totals_sql(PROFITABLE_ROWS), "total_sales_dollars DESC, vendor_name")})
"""

LOW_PERFORMING_VENDORS = f"""
SELECT vendor_name, total_sales_dollars, total_purchase_dollars, gross_profit, place
FROM ({_top_ten_sql(_vendor_totals_sql(PUBLISHED_SUMMARY), "total_sales_dollars, vendor_name")})
"""

VENDOR_PROFIT_MARGINS = f"""
SELECT vendor_name, total_sales_dollars, gross_profit,
    {ratio_or_zero("100 * gross_profit", "total_sales_dollars")} AS profit_margin
FROM ({_vendor_totals_sql(PUBLISHED_SUMMARY)})
"""

VENDOR_PURCHASE_SHARES = f"""
SELECT * EXCLUDE (part, whole), {_divide_half_even_sql("part", "whole")}::DECIMAL(12,2) AS purchase_share
FROM (
    SELECT *, 10000 * {units("total_purchase_dollars")} AS part,
        nullif(sum({units("total_purchase_dollars")}) OVER (), 0) AS whole
    FROM ({_vendor_totals_sql(PROFITABLE_ROWS)}))
"""

_SHARE_ORDER = "purchase_share DESC, total_purchase_dollars DESC, vendor_name"

PURCHASE_PARETO = f"""
SELECT vendor_name, place, total_purchase_dollars, purchase_share,
    sum(purchase_share) OVER (ORDER BY place)::DECIMAL(12,2) AS cumulative_share,
    {_amount_label_sql("total_purchase_dollars")} AS purchase_label, {_amount_label_sql("gross_profit")} AS profit_label,
    {_amount_label_sql("total_sales_dollars")} AS sales_label
FROM ({_top_ten_sql(VENDOR_PURCHASE_SHARES, _SHARE_ORDER)})
"""

PROCUREMENT_CONCENTRATION = f"""
WITH top AS ({PURCHASE_PARETO})
SELECT *, (SELECT coalesce(sum(purchase_share), 0) FROM top)::DECIMAL(12,2) AS top_ten_share FROM (
    SELECT place, vendor_name, false AS is_other, purchase_share FROM top
    UNION ALL
    SELECT (count(*) + 1)::INT, 'Other Vendors', true,
        (100 - coalesce(sum(purchase_share), 0))::DECIMAL(12,2)
    FROM top)
"""

VENDOR_SCORECARD = f"""
WITH summary AS ({PUBLISHED_SUMMARY}),
names AS (
    SELECT vendor_number, vendor_name FROM summary GROUP BY vendor_number, vendor_name
    QUALIFY row_number() OVER (PARTITION BY vendor_number ORDER BY count(*) DESC, vendor_name) = 1)
SELECT *, rank() OVER (ORDER BY sales_dollars DESC) AS sales_place FROM names JOIN (
    SELECT vendor_number, count(*) AS brand_count,
        count(*) FILTER ({PROFITABLE_PREDICATE}) AS profitable_brands,
        count(*) FILTER (brand IN (SELECT brand FROM ({PROMOTION_CANDIDATES}))) AS promotion_brands,
        sum(total_purchase_dollars)::DECIMAL(25,4) AS purchase_dollars,
        sum(total_sales_dollars)::DECIMAL(25,4) AS sales_dollars,
        sum(gross_profit)::DECIMAL(25,4) AS gross_profit, min(total_additional_charges) AS freight,
        {ratio_or_zero("100 * sum(gross_profit)", "sum(total_sales_dollars)")} AS profit_margin,
        {ratio_or_zero("sum(total_sales_quantity)", "sum(total_purchase_quantity)")}
            AS stock_turnover,
        sum({_UNSOLD_VALUE}) AS unsold_value
    FROM summary GROUP BY vendor_number) USING (vendor_number)
"""

VENDOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT vendor_number, nullif(lower({collapse_whitespace_sql("vendor_name")}), '') AS name FROM (
        SELECT vendor_number, vendor_name FROM purchases
        UNION SELECT vendor_no, vendor_name FROM retail_sales)
    WHERE vendor_number IS NOT NULL),
reach(vendor_number, other) AS (
    SELECT vendor_number, vendor_number FROM names
    UNION
    SELECT r.vendor_number, b.vendor_number
    FROM reach r JOIN names a ON a.vendor_number = r.other JOIN names b ON b.name = a.name)
SELECT r.vendor_number, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(name) FILTER (other = r.vendor_number) AS name_count, min(name) AS group_name
FROM reach r JOIN names ON names.vendor_number = other GROUP BY r.vendor_number
"""

ORDER_SIZE_BUCKETS = f"""
SELECT * EXCLUDE size_number, ['Small', 'Medium', 'Large'][size_number] AS order_size, size_number
FROM (
    SELECT vendor_number, brand, total_purchase_quantity,
        {units("total_purchase_dollars")} / nullif(10000 * total_purchase_quantity, 0)
            AS unit_purchase_price,
        1 + (3 * smaller > others)::INT + (3 * smaller > 2 * others)::INT AS size_number
    FROM (
        SELECT *, rank() OVER (ORDER BY total_purchase_quantity) - 1 AS smaller,
            count(*) OVER () - 1 AS others
        FROM ({PROFITABLE_ROWS})))
"""

BULK_PRICE_EFFECT = f"""
SELECT order_size, size_number, count(*) AS row_count, min(total_purchase_quantity) AS min_quantity,
    max(total_purchase_quantity) AS max_quantity, avg(unit_purchase_price) AS mean_unit_price,
    q1, median, q3, min(unit_purchase_price) FILTER (inside) AS whisker_low,
    max(unit_purchase_price) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, quantile_cont(unit_purchase_price, 0.25) OVER w AS q1,
        quantile_cont(unit_purchase_price, 0.5) OVER w AS median,
        quantile_cont(unit_purchase_price, 0.75) OVER w AS q3,
        unit_purchase_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ({ORDER_SIZE_BUCKETS}) WINDOW w AS (PARTITION BY order_size))
GROUP BY ALL
"""

FREIGHT_ALLOCATION = f"""
SELECT vendor_number, brand, gross_profit,
    total_additional_charges * coalesce(weight / nullif(sum(weight) OVER w, 0), 1 / count(*) OVER w)
        AS allocated_freight,
    gross_profit - allocated_freight AS profit_after_freight,
    {ratio_or_zero("100 * profit_after_freight", "total_sales_dollars")} AS margin_after_freight
FROM (SELECT *, greatest(total_purchase_dollars, 0) AS weight FROM ({PUBLISHED_SUMMARY}))
WINDOW w AS (PARTITION BY vendor_number)
"""

LOW_TURNOVER_VENDORS = _top_ten_sql(
    f"""
    SELECT vendor_name, sum({units("stock_turnover")}) / (10000 * count(*)) AS mean_turnover,
        count(*) AS slow_rows
    FROM ({PROFITABLE_ROWS}) WHERE stock_turnover < 1 GROUP BY vendor_name""",
    "mean_turnover, vendor_name",
)

_UNSOLD_BY_VENDOR = f"""
SELECT vendor_name, sum({_UNSOLD_VALUE}) AS unsold_value,
    sum(sum({_UNSOLD_VALUE})) OVER () AS total_unsold_value
FROM ({PROFITABLE_ROWS}) GROUP BY vendor_name
"""

UNSOLD_CAPITAL_BY_VENDOR = f"""
SELECT vendor_name, unsold_value, {_amount_label_sql("unsold_value")} AS unsold_label, place,
    total_unsold_value, {_amount_label_sql("total_unsold_value")} AS total_label
FROM ({_top_ten_sql(_UNSOLD_BY_VENDOR, "unsold_value DESC, vendor_name")})
"""

NEVER_SOLD_STOCK = f"""
SELECT vendor_number, brand, s.vendor_name, s.description, total_purchase_quantity,
    (total_purchase_quantity * s.purchase_price)::DECIMAL(38,4) AS unsold_value,
    min(receiving_date) FILTER (quantity > 0) AS first_received,
    max(receiving_date) FILTER (quantity > 0) AS last_received
FROM ({PUBLISHED_SUMMARY}) s JOIN purchases USING (vendor_number, brand)
WHERE total_sales_quantity = 0 AND total_purchase_quantity > 0 GROUP BY ALL
"""

UNSOLD_STOCK_AGING = """
WITH lots AS (
    SELECT vendor_number, brand, receiving_date, sum(quantity) AS bottles,
        coalesce(sum(dollars), 0) AS cost
    FROM purchases
    WHERE COLUMNS('vendor_number|brand|receiving_date') IS NOT NULL AND quantity > 0 GROUP BY ALL),
sold AS (
    SELECT vendor_no AS vendor_number, brand, sum(sales_quantity) AS sold
    FROM retail_sales GROUP BY ALL),
remainders AS (
    SELECT *, least(bottles, sum(bottles) OVER w - greatest(coalesce(sold, 0), 0)) AS rest
    FROM lots LEFT JOIN sold USING (vendor_number, brand)
    WINDOW w AS (PARTITION BY vendor_number, brand ORDER BY receiving_date))
SELECT vendor_number, date_trunc('month', receiving_date)::DATE AS received_month,
    count(DISTINCT brand) AS brand_count, sum(rest)::BIGINT AS unsold_quantity,
    sum(cost::DOUBLE * rest / bottles) AS unsold_value
FROM remainders WHERE rest > 0 GROUP BY ALL
"""

SALES_COHORTS = f"""
SELECT cohort, vendor_number, brand, total_sales_dollars, profit_margin, threshold FROM (
    UNPIVOT (
        SELECT *, quantile_cont(total_sales_dollars::DOUBLE, 0.75) OVER () AS top,
            quantile_cont(total_sales_dollars::DOUBLE, 0.25) OVER () AS low
        FROM ({PROFITABLE_ROWS}))
    ON top, low INTO NAME cohort VALUE threshold)
WHERE if(cohort = 'top', total_sales_dollars >= threshold, total_sales_dollars <= threshold)
"""

_COHORT_MARGINS = f"""
SELECT cohort, profit_margin AS value, {units("profit_margin")} AS units FROM ({SALES_COHORTS})
"""

COHORT_MARGIN_DISTRIBUTIONS = f"""
SELECT cohort, 'histogram' AS series, bin_number AS point_number, (bin_low + bin_high) / 2 AS x,
    row_count::DOUBLE AS height
FROM ({histogram_sql(_COHORT_MARGINS, "cohort")})
UNION ALL
SELECT cohort, 'density', point_number, x, height FROM ({density_sql(_COHORT_MARGINS, "cohort")})
"""

MONTHLY_SALES_TREND = """
WITH months AS (
    SELECT date_trunc('month', sales_date)::DATE AS sales_month, count(*) AS line_count,
        coalesce(sum(sales_quantity), 0)::BIGINT AS sales_quantity,
        coalesce(sum(sales_dollars), 0)::DECIMAL(25,4) AS sales_dollars
    FROM retail_sales WHERE sales_date IS NOT NULL GROUP BY 1)
SELECT m.*,
    100 * (m.sales_dollars - p.sales_dollars) / nullif(p.sales_dollars, 0) AS growth_percent,
    avg(m.sales_dollars) OVER (PARTITION BY month(m.sales_month))
        / nullif(avg(m.sales_dollars) OVER (), 0) AS seasonal_index
FROM months m LEFT JOIN months p ON p.sales_month + INTERVAL 1 MONTH = m.sales_month
"""

VENDOR_MONTHLY_KPIS = f"""
SELECT *, sum(gross_profit) OVER w AS profit_to_date,
    {ratio_or_zero("100 * profit_to_date", "sum(sales_dollars) OVER w")} AS margin_to_date,
    {ratio_or_zero("sum(sales_quantity) OVER w", "sum(purchase_quantity) OVER w")}
        AS turnover_to_date
FROM (
    SELECT *, (sales_dollars - purchase_dollars)::DECIMAL(25,4) AS gross_profit FROM (
        SELECT vendor_number, kpi_month, coalesce(COLUMNS('quantity|dollars'), 0) FROM (
            SELECT vendor_number, date_trunc('month', receiving_date)::DATE AS kpi_month,
                sum(quantity)::BIGINT AS purchase_quantity,
                sum(dollars)::DECIMAL(25,4) AS purchase_dollars
            FROM purchases GROUP BY 1, 2)
        FULL JOIN (
            SELECT vendor_no AS vendor_number, date_trunc('month', sales_date)::DATE AS kpi_month,
                sum(sales_quantity)::BIGINT AS sales_quantity,
                sum(sales_dollars)::DECIMAL(25,4) AS sales_dollars
            FROM retail_sales GROUP BY 1, 2) USING (vendor_number, kpi_month)))
WHERE vendor_number IS NOT NULL AND kpi_month IS NOT NULL
WINDOW w AS (PARTITION BY vendor_number ORDER BY kpi_month)
"""

DASHBOARD_PANELS = f"""
SELECT 'sales_trend' AS panel, strftime(sales_month, '%Y-%m') AS label,
    sales_dollars::DOUBLE AS amount
FROM ({MONTHLY_SALES_TREND})
UNION ALL SELECT 'top_vendors', vendor_name, total_sales_dollars FROM ({TOP_VENDORS_BY_SALES})
UNION ALL SELECT 'low_vendors', vendor_name, total_sales_dollars FROM ({LOW_PERFORMING_VENDORS})
UNION ALL SELECT 'profit_margins', vendor_name, profit_margin FROM ({VENDOR_PROFIT_MARGINS})
UNION ALL SELECT 'promotion_brands', brand::VARCHAR, total_sales_dollars
FROM ({PROMOTION_CANDIDATES})
"""
