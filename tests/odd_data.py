"""Small synthetic source tables and CSV files that cover edge cases."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_archive, write_sources

NAMES = [
    "ACME",
    " ACME\t",
    "acme",
    "A\u00a0 CME",
    "0",
    "",
    "\u3000",
    "ÉTÉ",
    "été",
    "😀 Ltd",
    "～",
    None,
]
DESCRIPTIONS = [
    "Gin",
    " Gin ",
    "Dry  Gin",
    'a "b",\nc',
    "",
    "0",
    None,
    "😀" * 255,
    "x" * 256,
    " " * 300,
]
VOLUMES = [
    "750",
    " 750 ",
    "750.0",
    "1e3",
    ".5",
    "5.",
    "750mL",
    "NaN",
    "1e999",
    "1e20",
    "",
    "0",
    None,
]
AMOUNTS = [0, 0.0001, 0.5, 1, 2.5, 10, 1000, -7.25, 99_999_999_999.9999, None]

PURCHASES_HEADER = (
    "brand,vendor_number,description,vendor_name,"
    "quantity,dollars,purchase_price,po_number,receiving_date"
)
SALES_HEADER = (
    "store,vendor_no,brand,vendor_name,"
    "sales_quantity,sales_price,sales_dollars,excise_tax,sales_date"
)

CSV_FILES = {
    "purchases.csv": [
        PURCHASES_HEADER,
        '1,7,"Gin, ""dry""\n\nsecond line",ACME ,10,50,5,1,2026-01-31',
        '2,7,12" tray\\,ACME,+4,8.1234,2,1,2026-01-31',
        '2,7,12" tray\\,ACME,+4,8.1234,2,1,2026-01-31',
        "",
        '3,"7","NA",#N/A N/A,1',
        '""',
        " ",
        "4,7,Rum,ACME,12 cs,1.23456,1,1,2026-02-30",
        "4,7,Rum,ACME,1,1,1,1,2026-02-30",
        "4,7,Rum,ACME,9223372036854775808,1,1,1,2026-2-3",
        "4,7,Rum,ACME,1,123456789012,1,1,2026-02-03",
        "4,7,Rum,ACME,1,1,1,1,2026-02-03,",
        PURCHASES_HEADER,
    ],
    "purchase_prices.csv": [
        '"volume",price,purchase_price,brand,vendor_number',
        "750,10,5,1,7",
        " 750 ,4,2,2,7",
        "Unknown,4,2,3,7",
        "1,1,1,1,1",
        "2,2,2,1,1",
        ",NULL,,1,1",
        "3,3,.3,1,1",
        "1,1,1,,1",
    ],
    "retail_sales.csv": [
        SALES_HEADER,
        "1,7,1,ACME,8,10,80,0.5,2026-02-01",
        '1,7,2,"ACME,\nInc",1,4,4,0,2025-11-30',
        "1,7,2,ACME,1,4,5,0,",
        "1,7,2,ACME,1, 4,5,0,2026-02-01",
    ],
    "vendor_invoice.csv": [
        "vendor_number,quantity,dollars,freight,po_number,invoice_date"
    ],
    "_hidden [1] 100%.csv": [
        "a b,c.d,`e`,f,g,h",
        " 1 ,1,TRUE,1,,1e3",
        "-2,2.5,false,true",
        "",
        "NA,3,,x,,9223372036854775808",
    ],
    ".csv": ["only", "x", "null"],
    "ragged.csv": ["a,b", "1,2", "1,2,"],
    "empty.csv": [],
    "sales 12:30.csv": ["a", "1"],
    "old.csv/part-1.txt": ["a", "1"],
    "LOUD.CSV": ["a", "1"],
    "inner/purchases.csv": ["a", "1"],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write mostly valid source data with ties, duplicates, nulls and edge-case values mixed in."""
    rng = random.Random(seed)

    def maybe_replace(value, alternatives=(None,), probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else value

    def generate_dates(column: str) -> dict:
        event_date = date(2024, 1, 1) + timedelta(
            days=rng.choice([0, 0, 31, 95, 370, 400, 640, 690, 720])
        )
        loaded_at = datetime.combine(event_date, datetime.min.time()) + timedelta(
            days=rng.choice([0, 7, 8, 10])
        )
        return {column: maybe_replace(event_date), "loaded_at": loaded_at}

    tables = {
        "purchases": [],
        "purchase_prices": [],
        "retail_sales": [],
        "vendor_invoice": [],
    }

    def add_row(table: str, **row) -> None:
        tables[table].extend([row] * maybe_replace(1, [2, 3], 0.1))

    for item in range(260):
        vendor = maybe_replace(item % 23, [1], 0.3)
        brand = item % 211
        name = NAMES[vendor] if vendor < len(NAMES) else f"Vendor {vendor % 20}"
        description = maybe_replace(f"Wine {item % 40}", DESCRIPTIONS, 0.2)
        cost = rng.choice([1, 2, 2, 5, 8])
        for _ in range(maybe_replace(1, [0, 2], 0.1)):
            add_row(
                "purchase_prices",
                vendor_number=maybe_replace(vendor),
                brand=maybe_replace(brand),
                price=maybe_replace(3 * cost, AMOUNTS),
                purchase_price=maybe_replace(cost, AMOUNTS),
                volume=maybe_replace("750", VOLUMES, 0.2),
            )
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            quantity = rng.choice([-2, 0, 1, 2, 3, 6, 12, 24])
            order_line = {
                "vendor_number": maybe_replace(vendor),
                "quantity": maybe_replace(quantity),
                "dollars": maybe_replace(quantity * cost, AMOUNTS),
                "po_number": maybe_replace(item),
            }
            add_row(
                "purchases",
                vendor_name=maybe_replace(name, NAMES, 0.02),
                brand=maybe_replace(brand),
                description=maybe_replace(description, DESCRIPTIONS),
                purchase_price=maybe_replace(cost, AMOUNTS, 0.2),
                **order_line,
                **generate_dates("receiving_date"),
            )
            if vendor % 5 and rng.random() < 0.7:
                add_row(
                    "vendor_invoice",
                    freight=maybe_replace(1 + quantity / 4, [0, 90, None]),
                    **order_line,
                    **generate_dates("invoice_date"),
                )
        for _ in range(rng.choice([0, 1, 2, 4, 6])):
            quantity = rng.choice([-1, 0, 1, 1, 2, 5, 9])
            add_row(
                "retail_sales",
                vendor_no=maybe_replace(vendor),
                vendor_name=maybe_replace(name, NAMES, 0.01),
                brand=maybe_replace(brand),
                sales_quantity=maybe_replace(quantity),
                sales_price=maybe_replace(3 * cost, AMOUNTS, 0.2),
                sales_dollars=maybe_replace(3 * cost * quantity, AMOUNTS),
                excise_tax=maybe_replace(0.25),
                store=maybe_replace(1),
                **generate_dates("sales_date"),
            )
    write_archive(folder, CSV_FILES)
    return write_sources(folder, **tables)
