from pathlib import Path

import pytest

from shelfmargin.cli import REPORTS, main
from shelfmargin.queries.summary_sql import FREIGHT_BY_VENDOR, PUBLISHED_SUMMARY
from shelfmargin.schemas import SOURCE_SCHEMAS
from tests.odd_data import CSV_FILES
from tests.support import assert_matches_sql, get_data_folder, settings, write_files

EXPORT_FILES = {
    "purchases.csv": [
        "VendorNumber,VendorName,Brand,Description,PurchasePrice,Quantity,Dollars",
        "1,ACME ,2,Gin,5.0,10,50.0",
    ],
    "purchase_prices.csv": [
        "Brand,Price,Volume,PurchasePrice,VendorNumber",
        "2,9.99,750,5.0,1",
    ],
    "sales.csv": [
        "VendorNo,VendorName,Brand,SalesQuantity,SalesPrice,SalesDollars,ExciseTax",
        "1,ACME,2,8,10,80,0.79",
    ],
    "vendor_invoice.csv": ["VendorNumber,Quantity,Dollars,Freight", "1,10,50.0,3.47"],
}


def test_exports_load_with_declared_schemas_and_support_vendor_drilldown(
    spark, tmp_path, warehouse, capsys
):
    extra_columns = {
        "purchases.csv": "PONumber,ReceivingDate",
        "purchase_prices.csv": "Size,verdict",
    }
    extra_columns |= {
        "sales.csv": "Store,SalesDate",
        "vendor_invoice.csv": "PONumber,InvoiceDate",
    }
    files = {
        name: [f"{header},{extra_columns[name]}", f"{record},3,2026-01-31"]
        for name, (header, record) in EXPORT_FILES.items()
    }
    folder = write_files(tmp_path / "in", files)
    assert (
        main(["validate", folder]),
        main(["validate", folder, "--as-exported"]),
    ) == (1, 0)
    assert main(["load", folder, "--as-exported", "--warehouse", warehouse.root]) == 0
    upsert_args = ["upsert-prices", f"{folder}/purchase_prices.csv", "--as-exported"]
    assert main([*upsert_args, "--warehouse", warehouse.root]) == 0
    price_row = warehouse.read("purchase_prices").first()
    assert (price_row.Size, price_row.verdict, price_row.origin) == (
        "3",
        "2026-01-31",
        "updated",
    )
    assert (
        main(["report", "vendor_drilldown", warehouse.root, "--set", "vendor=1"]) == 0
    )
    assert "|2|5.0000|10|50.0000|8|10.0000|" in capsys.readouterr().out.replace(" ", "")
    with pytest.raises(SystemExit, match="takes vendor"):
        main(["report", "vendor_drilldown", warehouse.root, "--set", "brand=1"])


def test_validate_fails_on_missing_columns_or_folder(spark, tmp_path):
    header_only_files = {
        f"{table}.csv": CSV_FILES[f"{table}.csv"][:1] for table in SOURCE_SCHEMAS
    }
    invalid_files = {
        **header_only_files,
        "purchases.csv": ["VendorNumber,Quantity", "abc,12 cs"],
    }
    assert main(["validate", write_files(tmp_path / "good", header_only_files)]) == 0
    assert main(["validate", write_files(tmp_path / "narrow", invalid_files)]) == 1
    assert main(["validate", str(tmp_path / "absent")]) == 1


def test_errors_return_nonzero_exit_code(spark, tmp_path, warehouse, capsys):
    folder = write_files(
        tmp_path / "in",
        {name: CSV_FILES[name] for name in ("ragged.csv", "retail_sales.csv")},
    )
    assert main(["ingest", folder, "--warehouse", warehouse.root]) == 1
    assert main(["validate", folder]) == 1
    assert main(["show", "absent", "--warehouse", warehouse.root]) == 1
    assert (
        "|retail_sales.csv|bad_value|sales_price|1|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, warehouse):
    folder = write_files(tmp_path / "in", CSV_FILES)
    warehouse_args = ["--warehouse", warehouse.root]
    append_args = [
        "append",
        "retail_sales",
        f"{folder}/retail_sales.csv",
        "--load",
        "again",
    ]
    upsert_args = ["upsert-prices", f"{folder}/purchase_prices.csv"]
    for command in (
        ["load", folder],
        append_args,
        upsert_args,
        ["arrange"],
        append_args,
        ["compact", "purchases"],
    ):
        assert main([*command, *warehouse_args]) == 0
    assert warehouse.read("retail_sales").count() == 6
    assert warehouse.layout("purchases").cluster_by == ["vendor_number", "brand"]
    assert (
        main(["publish", *warehouse_args]) == main(["dashboard", *warehouse_args]) == 0
    )
    assert warehouse.read("feed_top_vendors").collect() == [("ACME", 160, "160.00", 1)]


def test_report_is_written_to_output_folder(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    output = str(tmp_path / "freight")
    assert main(["report", "freight_by_vendor", folder, "--output", output]) == 0
    assert_matches_sql(spark.read.parquet(output), FREIGHT_BY_VENDOR, folder)


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and report.__doc__ for name, report in REPORTS.items())


def test_docs_list_every_report():
    docs_text = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert [name for name in REPORTS if f"`{name}`" not in docs_text] == []
