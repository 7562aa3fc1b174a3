"""Test that streams match a single batch run despite incremental input and restarts."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmargin.queries import streams_sql
from shelfmargin.schemas import SOURCE_KEYS
from shelfmargin.sources.store import TableError
from shelfmargin.sources.tables import read_table
from shelfmargin.streaming import feeds
from shelfmargin.streaming.csv_ingest import start_csv_ingest
from shelfmargin.streaming.sinks import StreamTarget
from tests.interruptions import stopping_after, stopping_before
from tests.odd_data import CSV_FILES
from tests.support import assert_matches_sql, make_source_table, write_files


def start_feed(spark, feed, input_dir, static_dir, target):
    def read_stream(table):
        return feeds.read_table_stream(spark, input_dir, table)

    match feed:
        case "daily":
            return feeds.start_daily_vendor_sales(read_stream("retail_sales"), target)
        case "kpis":
            return feeds.start_vendor_brand_kpis(
                read_stream("purchases"), read_stream("retail_sales"), target
            )
        case "freight":
            return feeds.start_invoice_freight(read_stream("vendor_invoice"), target)
    return feeds.start_price_alerts(
        read_stream("purchases"),
        read_table(spark, static_dir, "purchase_prices"),
        target,
    )


def write_input_batch(source_dir: str, input_dir: Path, batch_index: int) -> None:
    """Write every third row of each table to a file dated a month before the previous batch."""
    for table in ("purchases", "retail_sales", "vendor_invoice"):
        arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
        path = input_dir / f"{table}.parquet" / "_arriving"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.take(np.arange(batch_index, len(arrow_table), 3)), path
        )
        mtime = path.stat().st_mtime - batch_index * 30 * 86_400
        os.utime(path, (mtime, mtime))
        path.rename(path.with_name(f"piece-{batch_index}.parquet"))


@pytest.mark.parametrize(
    ("feed", "sql"),
    [
        pytest.param("daily", streams_sql.DAILY_VENDOR_SALES, id="daily"),
        pytest.param("kpis", streams_sql.VENDOR_BRAND_KPIS, id="kpis"),
        pytest.param("freight", streams_sql.DISTINCT_INVOICE_TOTALS, id="freight"),
        pytest.param("alerts", streams_sql.PURCHASE_PRICE_ALERTS, id="alerts"),
    ],
)
def test_feeds_recover_from_failures_before_and_after_write(
    spark, tmp_path, warehouse, odd_folder, feed, sql
):
    input_dir = tmp_path / "arrivals"
    target = StreamTarget(warehouse, "live")

    def run_stream():
        start_feed(spark, feed, str(input_dir), odd_folder, target).awaitTermination()

    write_input_batch(odd_folder, input_dir, 0)
    run_stream()
    for batch_index, inject_failure in enumerate(
        [stopping_after, stopping_before], start=1
    ):
        write_input_batch(odd_folder, input_dir, batch_index)
        with inject_failure("live"), pytest.raises(StreamingQueryException):
            run_stream()
    run_stream()
    assert_matches_sql(target.read(), sql, odd_folder)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("feed", ["kpis", "freight"])
def test_small_batch_writes_only_changed_rows(spark, tmp_path, warehouse, feed):
    target = StreamTarget(warehouse, "live")
    for vendors in (range(2000), range(50)):
        for table, key_columns in SOURCE_KEYS.items():
            rows = [
                {key_columns[0]: vendor, "brand": 1, "quantity": len(vendors)}
                for vendor in vendors
            ]
            (folder := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_source_table(table, rows), folder / f"{len(vendors)}.parquet"
            )
        start_feed(spark, feed, str(tmp_path), None, target).awaitTermination()
    data_files = Path(warehouse.root, "live").glob("*/part-*")
    assert sum(pq.read_metadata(path).num_rows for path in data_files) == 2050
    quantity_column = "quantity" if feed == "freight" else "purchase_quantity"
    assert dict(target.read().groupBy(quantity_column).count().collect()) == {
        2000: 1950,
        2050: 50,
    }


def test_running_feed_ingests_new_files(spark, tmp_path, warehouse, odd_folder):
    target = StreamTarget(warehouse, "live", interval="100 milliseconds")
    write_input_batch(odd_folder, tmp_path, 0)
    query = start_feed(spark, "freight", str(tmp_path), odd_folder, target)
    try:
        for batch_index in (1, 2):
            query.processAllAvailable()
            write_input_batch(odd_folder, tmp_path, batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(target.read(), streams_sql.DISTINCT_INVOICE_TOTALS, odd_folder)


def test_csv_files_are_ingested_exactly_once_regardless_of_column_order(
    spark, tmp_path, warehouse, odd_folder
):
    header, first_line, *remaining_lines = CSV_FILES["retail_sales.csv"]
    input_dir = tmp_path / "drop [zone]"
    target = StreamTarget(warehouse, "sales")

    def run_stream():
        start_csv_ingest(str(input_dir), "retail_sales", target).awaitTermination()

    write_files(input_dir, {"empty.csv": []})
    run_stream()
    assert target.read().isEmpty()
    reordered_lines = [
        ",".join(reversed(line.split(","))) for line in (header, first_line)
    ]
    write_files(
        input_dir,
        {"a 1%.csv": reordered_lines, "b.csv": [header, *remaining_lines[1:]]},
    )
    with stopping_after("sales_rejects"), pytest.raises(StreamingQueryException):
        run_stream()
    write_files(input_dir, {"c.csv": [header, remaining_lines[0]]})
    run_stream()
    assert_matches_sql(target.read(), streams_sql.DELIVERED_SALES, odd_folder)
    assert [
        row.record_text for row in warehouse.read("sales_rejects").collect()
    ] == remaining_lines[-1:]

    write_files(input_dir, {"d.csv": ["store", "1"]})
    with pytest.raises(StreamingQueryException, match="header lacks"):
        run_stream()


def test_stream_path_with_glob_characters_is_rejected_to_avoid_duplicate_reads(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="wildcards"):
        feeds.read_table_stream(spark, str(tmp_path / "copy[1]"), "purchases")


def test_target_rejects_orphaned_table_or_checkpoint(spark, warehouse):
    warehouse.append("streamed", spark.range(1), load=3)
    checkpoint_only_target = StreamTarget(warehouse, "absent")
    Path(checkpoint_only_target.checkpoint).mkdir(parents=True)
    for target in (StreamTarget(warehouse, "streamed"), checkpoint_only_target):
        with pytest.raises(TableError, match="is gone"):
            target.prepare(spark.range(1))
