"""Test the summary's business rules on hand-crafted rows."""

import logging
import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from shelfmargin.queries import audit, audit_sql, summary
from shelfmargin.sources.tables import Sources
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    write_sources,
)


def make_purchase_row(brand, quantity=10, dollars=50, **overrides):
    defaults = {
        "vendor_number": 1,
        "vendor_name": "ACME",
        "description": "Gin",
        "purchase_price": 5,
    }
    return {
        **defaults,
        "brand": brand,
        "quantity": quantity,
        "dollars": dollars,
        **overrides,
    }


def listed(brand, **overrides):
    return {
        "vendor_number": 1,
        "brand": brand,
        "price": 10,
        "purchase_price": 5,
        "volume": "750",
        **overrides,
    }


def sold(brand, quantity=8, dollars=80, **overrides):
    defaults = {"vendor_no": 1, "vendor_name": "ACME", "brand": brand}
    return {
        **defaults,
        "sales_quantity": quantity,
        "sales_dollars": dollars,
        **overrides,
    }


def collect_kpis_by_brand(df):
    return {row.brand: tuple(row[-4:]) for row in df.collect()}


def test_summary_variants_handle_unsold_free_and_unlisted_brands(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        purchases=[
            make_purchase_row(1),
            make_purchase_row(2),
            make_purchase_row(3, dollars=0, purchase_price=0),
            make_purchase_row(4),
        ],
        purchase_prices=[
            listed(1),
            listed(2),
            listed(3),
            listed(4, vendor_number=2),
            listed(5),
        ],
        retail_sales=[sold(1), sold(3, 2, 20), sold(4), sold(5)],
    )
    baseline_kpis = (30, 37.5, 0.8, 1.6)
    assert collect_kpis_by_brand(summary.summary_kpis(spark, folder)) == {
        1: baseline_kpis,
        2: (-50, 0, 0, 0),
        3: (20, 100, 0.2, 0),
    }
    assert collect_kpis_by_brand(summary.priced_summary_kpis(spark, folder)) == {
        1: baseline_kpis,
        2: (-50, -math.inf, 0, 0),
        4: baseline_kpis,
    }


@pytest.fixture
def borderline(tmp_path):
    """Write edge-case source data: brands below 10 are published and the rest are rejected."""
    large_amount = 60_000_000_000
    cases = [
        ([make_purchase_row(1)], [listed(1)], [sold(1), sold(1, vendor_name="Acme")]),
        (
            [
                make_purchase_row(2, description=None),
                make_purchase_row(2, description="0"),
            ],
            [listed(2)],
            [],
        ),
        ([make_purchase_row(3)], [listed(3, price=None), listed(3, price=0)], []),
        (
            [make_purchase_row(4, 0, None)],
            [listed(4, price=None), listed(4, price=0), listed(4, price=0)],
            [],
        ),
        (
            [make_purchase_row(5, description=" " + "😀" * 255)],
            [listed(5), listed(5)],
            [],
        ),
        (
            [make_purchase_row(6, 20_000, -20_000)],
            [listed(6, volume="0.00005")],
            [sold(6, 1, 3)],
        ),
        (
            [make_purchase_row(10)],
            [listed(10)],
            [sold(10), sold(10, 9, vendor_name="Acme")],
        ),
        (
            [make_purchase_row(11), make_purchase_row(11, description="Gin ")],
            [listed(11)],
            [],
        ),
        (
            [make_purchase_row(12)],
            [listed(12, price=None), listed(12, price=0), listed(12, price=0)],
            [],
        ),
        ([make_purchase_row(13, description="x" * 256)], [listed(13)], []),
        ([make_purchase_row(14, dollars=large_amount)], [listed(14), listed(14)], []),
        (
            [make_purchase_row(15, dollars=large_amount)],
            [listed(15)],
            [sold(15, dollars=0.0001)],
        ),
        (
            [make_purchase_row(16, vendor_name="x" * 256)],
            [listed(16, volume="1e11")],
            [],
        ),
    ]
    purchases, prices, sales = (sum(row_lists, []) for row_lists in zip(*cases))
    return write_sources(
        tmp_path / "sources",
        purchases=purchases,
        purchase_prices=prices,
        retail_sales=sales,
    )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (audit.summary_key_violations, audit_sql.SUMMARY_KEY_VIOLATIONS),
        (audit.summary_null_counts, audit_sql.SUMMARY_NULL_COUNTS),
        (audit.duplicate_row_counts, audit_sql.DUPLICATE_ROW_COUNTS),
        (audit.summary_variant_diff, audit_sql.SUMMARY_VARIANT_DIFF),
    ],
    ids=["keys", "nulls", "repeats", "variants"],
)
def test_audits_count_duplicates_created_by_filling_nulls(
    spark, borderline, report, sql
):
    assert_matches_sql(report(spark, borderline), sql, borderline)


def test_publishable_summary_rounds_half_away_from_zero(spark, borderline):
    row = (
        summary.build_publishable_summary(spark, borderline).filter("brand = 6").first()
    )
    assert (row.volume, row.stock_turnover, row.sales_to_purchase_ratio) == (
        Decimal("0.0001"),
        Decimal("0.0001"),
        Decimal("-0.0002"),
    )


def test_strict_volume_cast_error_includes_invalid_value(spark, tmp_path):
    valid_prices = [listed(1, volume=" 750 "), listed(2, volume=None)]
    folder = write_sources(tmp_path / "good", purchase_prices=valid_prices)
    assert len(audit.volume_cast_check(spark, folder, strict=True).collect()) == 2
    folder = write_sources(
        tmp_path / "bad", purchase_prices=[*valid_prices, listed(3, volume="750mL")]
    )
    with pytest.raises(PySparkException, match="volume is not a number: '750mL'"):
        audit.volume_cast_check(spark, folder, strict=True).collect()


def test_from_tables_conforms_names_and_inferred_types_to_schema(spark):
    sources = Sources.from_folder(spark, get_data_folder("sf0.001"))

    def read_exported_table(name):
        df = getattr(sources, "retail_sales" if name == "sales" else name).drop(
            "loaded_at"
        )
        inferred_types = {"decimal(15,4)": "double", "date": "string"}
        return df.select(
            [
                F.col(column)
                .cast(inferred_types.get(dtype, dtype))
                .alias(column.title().replace("_", ""))
                for column, dtype in df.dtypes
            ]
        )

    conformed = Sources.from_tables(read_exported_table, {"retail_sales": "sales"})
    for name, df in conformed.by_name().items():
        assert_same_rows(
            df.drop("loaded_at").collect(),
            getattr(sources, name).drop("loaded_at").collect(),
        )
    with pytest.raises(ValueError, match="No column for brand"):
        Sources.from_tables(lambda name: read_exported_table(name).drop("Brand"))
