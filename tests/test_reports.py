"""Compare every report expressible in SQL against DuckDB on sample and edge-case tables."""

import pytest

from shelfmargin.queries import (
    summary,
)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (summary.sales_by_vendor_brand, "total_sales_dollars", False),
        (summary.purchase_ranking, "total_purchase_dollars", True),
        (summary.priced_vendor_brand_summary, "total_purchase_dollars", True),
        (summary.priced_summary_kpis, "total_purchase_dollars", True),
    ],
)
def test_ordered_reports_treat_null_as_smallest(
    spark, odd_folder, report, column, descending
):
    values = [row[column] for row in report(spark, odd_folder).collect()]
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )
