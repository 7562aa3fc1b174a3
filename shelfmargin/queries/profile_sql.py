"""DuckDB SQL equivalents of the exact profiles, using full sorts and direct kernel summation."""

from shelfmargin.queries.summary_sql import (
    PROFITABLE_PREDICATE,
    PROFITABLE_ROWS,
    PUBLISHED_SUMMARY,
    units,
)


def _unpivot_sql(source_sql: str) -> str:
    """Build SQL that unpivots the numeric summary columns, adding each value scaled by 10,000."""
    return f"""
SELECT *, {units("value")} AS units FROM (
    UNPIVOT (
        SELECT vendor_number AS row_vendor, brand AS row_brand, {PROFITABLE_PREDICATE} AS profitable,
            COLUMNS(* EXCLUDE (vendor_name, description))::DECIMAL(24,4)
        FROM ({source_sql}))
    ON COLUMNS(* EXCLUDE (row_vendor, row_brand, profitable)) INTO NAME column_name VALUE value)
"""


def histogram_sql(values_sql: str, group_by: str) -> str:
    return f"""
WITH v AS ({values_sql}),
ranges AS (
    SELECT {group_by}, min(units) - margin AS lo, max(units) + margin AS hi
    FROM (SELECT *, if(min(units) OVER w = max(units) OVER w, 5000, 0) AS margin
        FROM v WINDOW w AS (PARTITION BY {group_by}))
    GROUP BY {group_by}, margin),
counts AS (
    SELECT {group_by}, least(30, (units - lo) * 30 // (hi - lo) + 1)::INT AS bin_number, count(*) AS n
    FROM v JOIN ranges USING ({group_by}) GROUP BY ALL)
SELECT {group_by}, bin_number, (30 * lo + (bin_number - 1) * (hi - lo)) / 300000 AS bin_low,
    (30 * lo + bin_number * (hi - lo)) / 300000 AS bin_high, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(1, 31))::INT AS bin_number FROM ranges)
LEFT JOIN counts USING ({group_by}, bin_number)
"""


def density_sql(values_sql: str, group_by: str) -> str:
    return f"""
WITH v AS (SELECT {group_by}, value::DOUBLE AS value FROM ({values_sql})),
shapes AS (
    SELECT {group_by}, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM v GROUP BY ALL HAVING lo < hi),
grid AS (
    SELECT *, lo + (point_number - 1) * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_number FROM shapes))
SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM (
    SELECT {group_by}, point_number, x,
        sum((hi - lo) / 30 * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN v USING ({group_by}) GROUP BY ALL)
"""


_UNPIVOTED_VALUES = _unpivot_sql(PUBLISHED_SUMMARY)

_VALUES_BY_POPULATION = f"""
SELECT *, unnest(if(profitable, ['all', 'profitable'], ['all'])) AS population FROM ({_UNPIVOTED_VALUES})
"""

_NUMERIC_COLUMNS = f"""
SELECT column_name FROM (DESCRIBE {PUBLISHED_SUMMARY}) WHERE column_type <> 'VARCHAR'
"""

_VALUES_WITH_IQR_FENCES = f"""
WITH v AS ({_UNPIVOTED_VALUES})
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM v JOIN (
    SELECT column_name, quantile_cont(units::DOUBLE, 0.25) AS q1,
        quantile_cont(units::DOUBLE, 0.5) AS median, quantile_cont(units::DOUBLE, 0.75) AS q3
    FROM v GROUP BY ALL) USING (column_name)
"""

SUMMARY_DESCRIBE = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value)::DOUBLE AS min_value, quantile_cont(value::DOUBLE, 0.25) AS q1,
    quantile_cont(value::DOUBLE, 0.5) AS median, quantile_cont(value::DOUBLE, 0.75) AS q3,
    max(value)::DOUBLE AS max_value
FROM ({_NUMERIC_COLUMNS}) LEFT JOIN ({_UNPIVOTED_VALUES}) USING (column_name) GROUP BY ALL
"""

SUMMARY_HISTOGRAMS = histogram_sql(_VALUES_BY_POPULATION, "population, column_name")

SUMMARY_DENSITY_CURVES = density_sql(_VALUES_BY_POPULATION, "population, column_name")

SUMMARY_BOX_STATS = f"""
SELECT column_name, min(q1) / 10000 AS q1, min(median) / 10000 AS median, min(q3) / 10000 AS q3,
    min(value::DOUBLE) FILTER (units >= lower_fence) AS whisker_low,
    max(value::DOUBLE) FILTER (units <= upper_fence) AS whisker_high,
    count(*) FILTER (units < lower_fence) AS low_outliers,
    count(*) FILTER (units > upper_fence) AS high_outliers
FROM ({_VALUES_WITH_IQR_FENCES}) GROUP BY column_name
"""

SUMMARY_OUTLIERS = f"""
SELECT column_name, row_vendor AS vendor_number, row_brand AS brand, value::DOUBLE AS outlier_value,
    if(units < lower_fence, 'low', 'high') AS side,
    if(units < lower_fence, lower_fence, upper_fence) / 10000 AS fence
FROM ({_VALUES_WITH_IQR_FENCES}) WHERE units NOT BETWEEN lower_fence AND upper_fence
"""

TOP_VALUE_COUNTS = f"""
SELECT column_name, text_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value)::INT AS place
FROM (UNPIVOT ({PROFITABLE_ROWS}) ON vendor_name, description
    INTO NAME column_name VALUE text_value)
GROUP BY column_name, text_value QUALIFY place <= 15
"""

CORRELATION_MATRIX = f"""
WITH v AS ({_unpivot_sql(PROFITABLE_ROWS)}),
names AS ({_NUMERIC_COLUMNS}),
found AS (
    SELECT x.column_name AS column_x, y.column_name AS column_y, count(*) AS n,
        CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS r
    FROM v x JOIN v y USING (row_vendor, row_brand) GROUP BY 1, 2)
SELECT column_x, column_y, coalesce(n, 0) AS pair_count, if(abs(r) < 1e-9, 0, r) AS correlation
FROM (SELECT column_name AS column_x, unnest((SELECT list(column_name) FROM names)) AS column_y
    FROM names)
LEFT JOIN found USING (column_x, column_y)
"""

VENDOR_SALES_QUANTILES = """
SELECT vendor_no, count(*) AS value_count,
    quantile_cont(amount, 0.15) AS p15, quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.85) AS p85
FROM (SELECT vendor_no, sales_dollars::DOUBLE AS amount FROM retail_sales)
WHERE vendor_no IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""
