"""Unoptimized DuckDB SQL for the summary reports: join the line items, then aggregate."""

from collections.abc import Callable

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({trim_sql(expr)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def parse_number_sql(expr: str) -> str:
    value = f"TRY_CAST({trim_sql(expr)} AS DOUBLE)"
    is_number = f"regexp_full_match({trim_sql(expr)}, '{NUMBER_PATTERN}')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE, 0)"


def units(amount: str) -> str:
    """Return SQL that scales an amount by 10,000 to a fixed-point integer."""
    return f"(({amount})::DECIMAL(30,4) * 10000)::HUGEINT"


def _unguarded_ratio_sql(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / ({denominator})::DOUBLE"


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    scaled_num = units(numerator)
    scaled_den = units(denominator)
    magnitude = (
        f"(20000 * abs({scaled_num}) + abs({scaled_den})) // (2 * abs({scaled_den}))"
    )
    scaled_ratio = f"if({scaled_den} = 0, 0, sign({scaled_num}) * sign({scaled_den}) * ({magnitude}))"
    return f"TRY_CAST({scaled_ratio}::DECIMAL(33,0) * 0.0001 AS DECIMAL(15,4))"


def _kpi_ratios_sql(divide: Callable[[str, str], str]) -> str:
    profit = "total_sales_dollars - total_purchase_dollars"
    return f"""
    {divide(f"100 * ({profit})", "total_sales_dollars")} AS profit_margin,
    {divide("total_sales_quantity", "total_purchase_quantity")} AS stock_turnover,
    {divide("total_sales_dollars", "total_purchase_dollars")} AS sales_to_purchase_ratio"""


_PURCHASE_SUMS = """
    sum(p.quantity)::BIGINT AS total_purchase_quantity,
    sum(p.dollars)::DECIMAL(25,4) AS total_purchase_dollars"""

_SALES_SUMS = """
    sum(sales_quantity)::BIGINT AS total_sales_quantity,
    sum(sales_dollars)::DECIMAL(25,4) AS total_sales_dollars,
    sum(excise_tax)::DECIMAL(25,4) AS total_excise_tax,
    sum(sales_price)::DECIMAL(25,4) AS total_sales_price"""

_NULL_FILLED_COLUMNS = """
    coalesce(vendor_number, 0) AS vendor_number,
    coalesce(vendor_name, '0') AS vendor_name,
    coalesce(description, '0') AS description,
    coalesce(purchase_price, 0) AS purchase_price,
    coalesce(actual_price, 0) AS actual_price,
    coalesce(total_purchase_quantity, 0) AS total_purchase_quantity,
    coalesce(total_purchase_dollars, 0) AS total_purchase_dollars,
    coalesce(total_sales_quantity, 0) AS total_sales_quantity,
    coalesce(total_sales_dollars, 0) AS total_sales_dollars,
    coalesce(total_excise_tax, 0) AS total_excise_tax,
    coalesce(total_additional_charges, 0) AS total_additional_charges,
    coalesce(total_sales_price, 0) AS total_sales_price"""

FREIGHT_BY_VENDOR = """
SELECT vendor_number, sum(freight)::DECIMAL(25,4) AS total_additional_charges
FROM vendor_invoice GROUP BY ALL
"""

SALES_BY_VENDOR_BRAND = f"""
SELECT vendor_no, brand, {_SALES_SUMS}
FROM retail_sales GROUP BY ALL ORDER BY total_sales_dollars NULLS FIRST
"""

SALES_SUMMARY = f"""
SELECT vendor_no AS vendor_number, brand, vendor_name, {_SALES_SUMS} FROM retail_sales GROUP BY ALL
"""

LISTED_PURCHASE_TOTALS = f"""
SELECT vendor_number, vendor_name, description, brand, l.purchase_price, l.price AS actual_price,
    volume, {_PURCHASE_SUMS}
FROM purchases p JOIN purchase_prices l USING (vendor_number, brand) GROUP BY ALL
"""

PURCHASE_RANKING = """
SELECT *, rank() OVER (ORDER BY total_purchase_dollars DESC NULLS LAST) AS place FROM (
    SELECT p.vendor_number, vendor_name, brand, p.purchase_price, volume, l.price AS actual_price,
        sum(quantity)::BIGINT AS total_quantity,
        sum(dollars)::DECIMAL(25,4) AS total_purchase_dollars
    FROM purchases p JOIN purchase_prices l USING (brand) WHERE p.purchase_price > 0 GROUP BY ALL)
ORDER BY place
"""


def _summary_join_sql(purchases_sql: str, sales_sql: str) -> str:
    return f"""
SELECT p.*, total_sales_quantity, total_sales_dollars, total_excise_tax, total_additional_charges,
    total_sales_price
FROM ({purchases_sql}) p
LEFT JOIN ({sales_sql}) s ON s.vendor_no = p.vendor_number AND s.brand = p.brand
LEFT JOIN ({FREIGHT_BY_VENDOR}) f ON f.vendor_number = p.vendor_number
"""


VENDOR_BRAND_SUMMARY = _summary_join_sql(
    LISTED_PURCHASE_TOTALS,
    f"SELECT vendor_no, vendor_name, brand, {_SALES_SUMS} FROM retail_sales GROUP BY ALL",
)

PRICED_PURCHASE_TOTALS = f"""
SELECT p.vendor_number, vendor_name, description, brand, p.purchase_price, l.price AS actual_price,
    volume, {_PURCHASE_SUMS}
FROM purchases p JOIN purchase_prices l USING (brand) WHERE p.purchase_price > 0 GROUP BY ALL
"""

PRICED_VENDOR_BRAND_SUMMARY = f"""
{_summary_join_sql(PRICED_PURCHASE_TOTALS, SALES_BY_VENDOR_BRAND)}
ORDER BY total_purchase_dollars DESC NULLS LAST
"""

SUMMARY_KPIS = f"""
SELECT * REPLACE ({trim_sql("vendor_name")} AS vendor_name,
        {trim_sql("description")} AS description,
        coalesce({parse_number_sql("volume")}, 0) AS volume),
    (total_sales_dollars - total_purchase_dollars)::DECIMAL(25,4) AS gross_profit,
    {_kpi_ratios_sql(ratio_or_zero)}
FROM (SELECT DISTINCT * REPLACE ({_NULL_FILLED_COLUMNS}, coalesce(volume, '0') AS volume)
    FROM ({VENDOR_BRAND_SUMMARY}))
"""

PRICED_SUMMARY_KPIS = f"""
SELECT * REPLACE ({collapse_whitespace_sql("vendor_name")} AS vendor_name,
        {collapse_whitespace_sql("description")} AS description),
    (total_sales_dollars - total_purchase_dollars)::DECIMAL(25,4) AS gross_profit,
    {_kpi_ratios_sql(_unguarded_ratio_sql)}
FROM (SELECT DISTINCT * REPLACE ({_NULL_FILLED_COLUMNS}, coalesce({parse_number_sql("volume")}, 0) AS volume)
    FROM ({PRICED_VENDOR_BRAND_SUMMARY}))
ORDER BY total_purchase_dollars DESC
"""

PUBLISHED_SUMMARY = f"""
SELECT * FROM (
    SELECT vendor_number, vendor_name, description, brand, purchase_price, actual_price,
        TRY_CAST(volume::VARCHAR AS DECIMAL(15,4)) AS volume,
        total_purchase_quantity,
        TRY_CAST(total_purchase_dollars AS DECIMAL(15,4)) AS total_purchase_dollars,
        total_sales_quantity,
        TRY_CAST(total_sales_dollars AS DECIMAL(15,4)) AS total_sales_dollars,
        TRY_CAST(total_excise_tax AS DECIMAL(15,4)) AS total_excise_tax,
        TRY_CAST(total_additional_charges AS DECIMAL(15,4)) AS total_additional_charges,
        TRY_CAST(total_sales_price AS DECIMAL(15,4)) AS total_sales_price,
        TRY_CAST(gross_profit AS DECIMAL(15,4)) AS gross_profit,
        {_kpi_ratios_sql(_rounded_ratio_sql)}
    FROM ({SUMMARY_KPIS})
    QUALIFY count(*) OVER (PARTITION BY vendor_number, brand) = 1)
WHERE COLUMNS(*) IS NOT NULL AND length(vendor_name) <= 255 AND length(description) <= 255
"""

SUMMARY_REJECTED_ROWS = f"""
SELECT *, concat_ws(',',
    if(count(*) OVER (PARTITION BY vendor_number, brand) > 1, 'duplicate_key', NULL),
    if(length(vendor_name) > 255 OR length(description) > 255, 'text_too_long', NULL),
    if(list_max([abs(x) FOR x IN [*COLUMNS('price|volume|dollars|tax|charges|profit|over|ratio')]])
        >= 99999999999.99995, 'number_out_of_range', NULL)) AS reasons
FROM ({SUMMARY_KPIS}) QUALIFY reasons <> ''
"""

PROFITABLE_PREDICATE = (
    "gross_profit > 0 AND profit_margin > 0 AND total_sales_quantity > 0"
)

PROFITABLE_ROWS = f"SELECT * FROM ({PUBLISHED_SUMMARY}) WHERE {PROFITABLE_PREDICATE}"


def _min_spelling_sql(column: str, partition_keys: str) -> str:
    return f"min({column}) OVER (PARTITION BY {partition_keys}) AS {column}"


_NORMALIZED_VENDOR_NAME = "lower(rtrim(vendor_name, ' '))"
_PURCHASE_GROUP_KEYS = (
    f"vendor_number, brand, {_NORMALIZED_VENDOR_NAME}, lower(rtrim(description, ' '))"
)
_PRICE_GROUP_KEYS = (
    "vendor_number, brand, price, purchase_price, lower(rtrim(volume, ' '))"
)
_SALES_GROUP_KEYS = f"vendor_no, brand, {_NORMALIZED_VENDOR_NAME}"

CASELESS_SUMMARY = f"""
WITH purchases AS (
    SELECT * REPLACE ({_min_spelling_sql("vendor_name", _PURCHASE_GROUP_KEYS)},
        {_min_spelling_sql("description", _PURCHASE_GROUP_KEYS)})
    FROM purchases),
purchase_prices AS (
    SELECT * REPLACE ({_min_spelling_sql("volume", _PRICE_GROUP_KEYS)}) FROM purchase_prices),
retail_sales AS (
    SELECT * REPLACE ({_min_spelling_sql("vendor_name", _SALES_GROUP_KEYS)}) FROM retail_sales)
{PUBLISHED_SUMMARY}
"""
