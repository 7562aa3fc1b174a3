"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from shelfmargin.queries import audit, business, models
from tests.support import assert_same_rows, write_sources

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)
NEXT_JANUARY = date(2025, 1, 1)


def make_row_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write source tables for two vendors.

    Vendor 1 has a gross profit of 60 on brand 1 and a loss of 50 on brand 2.
    Vendor 2 supplied free goods and has no sales.
    """
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        purchases=make_row_dicts(
            "vendor_number vendor_name brand quantity dollars po_number receiving_date",
            (1, "Acme", 1, 10, 100, 1, date(2024, 1, 5)),
            (1, "Acme", 1, 10, 200, 2, date(2024, 2, 29)),
            (1, "Acme", 2, 20, 100, 2, date(2024, 2, 29)),
            (2, "Brut", 3, 4, 0, 3, date(2024, 1, 31)),
            (2, "Brut", 4, 2, None, 3, date(2024, 1, 31)),
        ),
        purchase_prices=make_row_dicts(
            "vendor_number brand purchase_price",
            (1, 1, 15),
            (1, 2, 5),
            (2, 3, 2),
            (2, 4, 1),
        ),
        retail_sales=make_row_dicts(
            "vendor_no brand sales_quantity sales_dollars sales_date",
            (1, 1, 4, 120, date(2024, 1, 9)),
            (1, 1, 6, 180, date(2024, 2, 1)),
            (1, 2, 5, 50, date(2024, 4, 30)),
            (1, 1, 2, 60, date(2025, 1, 2)),
        ),
        vendor_invoice=make_row_dicts(
            "vendor_number po_number quantity dollars freight",
            (1, 1, 10, 100, 4),
            *[(1, 2, 30, 300, 8)] * 2,
            (2, 9, 1, 1, 7),
        ),
    )


def test_scorecard_counts_freight_once_per_vendor(spark, shop):
    assert_same_rows(
        business.vendor_scorecard(spark, shop).collect(),
        [
            (
                1,
                "Acme",
                2,
                1,
                1,
                400,
                410,
                10,
                20,
                100 * 10 / 410,
                17 / 40,
                8 * 15 + 15 * 5,
                1,
            ),
            (2, "Brut", 2, 0, 0, 0, 0, 0, 7, 0.0, 0.0, 4 * 2 + 2 * 1, 2),
        ],
    )


def test_freight_is_allocated_by_spend_with_equal_split_fallback(spark, shop):
    assert_same_rows(
        business.freight_allocation(spark, shop).collect(),
        [
            (1, 1, 60, 15.0, 45.0, 12.5),
            (1, 2, -50, 5.0, -55.0, -110.0),
            (2, 3, 0, 3.5, -3.5, 0.0),
            (2, 4, 0, 3.5, -3.5, 0.0),
        ],
    )


def test_stock_aging_depletes_lots_in_fifo_order(spark, shop):
    assert_same_rows(
        business.unsold_stock_aging(spark, shop).collect(),
        [(1, FEBRUARY, 2, 8 + 15, 160.0 + 75.0), (2, JANUARY, 2, 6, 0.0)],
    )


def test_monthly_growth_is_null_without_previous_calendar_month(spark, shop):
    assert_same_rows(
        business.monthly_sales_trend(spark, shop).collect(),
        [
            (JANUARY, 1, 4, 120, None, 90 / 102.5),
            (FEBRUARY, 1, 6, 180, 50.0, 180 / 102.5),
            (APRIL, 1, 5, 50, None, 50 / 102.5),
            (NEXT_JANUARY, 1, 2, 60, None, 90 / 102.5),
        ],
    )


def test_cumulative_kpis_include_months_without_purchases(spark, shop):
    assert_same_rows(
        business.vendor_monthly_kpis(spark, shop).collect(),
        [
            (1, JANUARY, 10, 100, 4, 120, 20, 20, 100 * 20 / 120, 4 / 10),
            (1, FEBRUARY, 30, 300, 6, 180, -120, -100, 100 * -100 / 300, 10 / 40),
            (1, APRIL, 0, 0, 5, 50, 50, -50, 100 * -50 / 350, 15 / 40),
            (1, NEXT_JANUARY, 0, 0, 2, 60, 60, 10, 100 * 10 / 410, 17 / 40),
            (2, JANUARY, 6, 0, 0, 0, 0, 0, 0.0, 0.0),
        ],
    )


def test_reconciliation_flags_duplicate_invoices_without_join_fanout(spark, shop):
    assert_same_rows(
        audit.invoice_order_reconciliation(spark, shop).collect(),
        [
            (1, 1, 1, 10, 100, 1, 10, 100, 4, "matched"),
            (1, 2, 2, 30, 300, 2, 60, 600, 16, "mismatch"),
            (2, 3, 2, 6, 0, 0, 0, 0, 0, "not_invoiced"),
            (2, 9, 0, 0, 0, 1, 1, 1, 7, "not_received"),
        ],
    )


def test_bulk_discount_is_invariant_to_price_scale(spark, tmp_path):
    purchases = make_row_dicts(
        "vendor_number brand quantity purchase_price",
        *[(1, 1, 1, 8), (1, 1, 4, 4), (1, 2, 9, 900), (1, 2, 81, 300)],
        *[(2, 1, 1, 5), (2, 1, 7, 5)],
        *[(3, 1, 2, 5), (3, 2, 3, 6), (3, 2, -3, 1)],
    )
    result_df = models.bulk_discount_regression(
        spark, write_sources(tmp_path, purchases=purchases)
    )
    assert_same_rows(
        result_df.collect(),
        [
            (1, 4, 2, -0.5, 100 * (0.5**0.5 - 1)),
            (2, 2, 1, 0.0, 0.0),
            (3, 2, 2, None, None),
        ],
    )


def test_price_elasticity_is_invariant_to_price_scale(spark, tmp_path):
    points = [(1, 4), (1, 16), (2, 1), (2, 4)]
    sales = make_row_dicts(
        "brand sales_price sales_quantity",
        *[(1, price, quantity) for price, quantity in points],
        *[(2, price * Decimal("7.5"), quantity) for price, quantity in points],
        *[(3, 1, 2), (3, 5, 2), (4, 1, 1), (4, 1, 9)],
    )
    result_df = models.brand_price_elasticity(
        spark, write_sources(tmp_path, retail_sales=sales)
    )
    assert_same_rows(
        result_df.collect(),
        [(1, 4, 2, -2.0, 0.5), (2, 4, 2, -2.0, 0.5), (3, 2, 2, 0.0, None)],
    )
