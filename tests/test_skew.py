"""Test that hot keys do not change results or cause partition skew."""

import random

import pytest
from pyspark.sql import functions as F

from shelfmargin.operators import components, skew
from shelfmargin.operators.components import connected_components
from shelfmargin.operators.skew import (
    Lookup,
    range_partition_by_key,
    hot_key_join,
    salted_join,
)
from shelfmargin.plans import totals
from shelfmargin.plans.summary import build_listed_summary, build_priced_summary
from shelfmargin.queries import (
    audit,
    business,
    business_sql,
    streams,
    streams_sql,
    summary,
    summary_sql,
)
from shelfmargin.scratch import materialize
from shelfmargin.session import create_small_df
from shelfmargin.sources.tables import Sources
from tests.support import (
    NO_COALESCE_SETTINGS,
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    get_physical_plan,
    settings,
    write_sources,
)


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return a DataFrame in which 40% of the rows have key 0 and 40% have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 5 < 2, 0).when(row_id % 5 == 4, row_id)
    return spark.range(20_000, numPartitions=64).select(
        key.alias("key"), row_id.alias("other")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_balances_hot_keys_with_duplicate_rows(spark, how):
    df = make_skewed_df(spark).drop("other")
    lookup_df = spark.range(10_000).selectExpr("id div 2 AS key", "id AS found")
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = hot_key_join(df, Lookup(lookup_df, ["key"], how))
        assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())
        assert (
            largest_partition_fraction(joined_df)
            < 0.3
            < largest_partition_fraction(df.join(lookup_df, "key", how))
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_rows", "hot_matches"), [(1, 20_000), (150, 150), (0, 20_000)]
)
def test_hot_key_join_balances_skew_in_lookup_or_join_output(
    spark, how, hot_rows, hot_matches
):
    df = spark.range(-hot_rows, 300).selectExpr(
        "nullif(greatest(id, -1), 7) AS key", "id AS a"
    )
    lookup_df = spark.range(-hot_matches, 200).selectExpr(
        "greatest(id, -1) AS key", "id AS b"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = hot_key_join(df, Lookup(lookup_df, ["key"], how))
        assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())
        assert largest_partition_fraction(joined_df) < 0.3


def test_duplicate_lookup_rows_do_not_produce_spurious_unmatched_rows(spark):
    df = spark.range(2).selectExpr("id AS key", "map(id, id) AS extra")
    lookup_df = spark.range(6000, numPartitions=1).selectExpr("0L AS key", "1 AS found")
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = hot_key_join(df, Lookup(lookup_df, ["key"]))
        counts = joined_df.groupBy("key", "found").count().collect()
    assert sorted(counts) == [(0, 1, 6000), (1, None, 1)]


def test_lookup_is_small_only_if_files_fit_broadcast_threshold(spark):
    materialized_lookup = Lookup(materialize(spark.range(10_000)), ["id"])
    assert materialized_lookup.is_small()
    assert not Lookup(spark.range(10**15), ["id"]).is_small()
    for threshold in ("2k", "-1"):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert not materialized_lookup.is_small()


def test_salted_join_balances_hot_key(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS found")
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = salted_join(df, lookup_df, ["key"], spread_by=["other"])
        assert_same_rows(
            joined_df.collect(), df.join(lookup_df, "key", "left").collect()
        )
        assert largest_partition_fraction(joined_df) < 0.3


def test_range_partitioning_splits_hot_key(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        partition_ids = (
            range_partition_by_key(make_skewed_df(spark).drop("other"), ["key"])
            .select(F.spark_partition_id())
            .collect()
        )
    assert max(map(partition_ids.count, set(partition_ids))) < 0.2 * len(partition_ids)


def test_key_with_many_variants_is_rejected_and_counted_without_join_explosion(
    spark, tmp_path
):
    variants = range(5000)
    folder = write_sources(
        tmp_path,
        purchases=[
            {"vendor_number": 1, "brand": 1, "description": str(n)} for n in variants
        ],
        purchase_prices=[
            {"vendor_number": 1, "brand": 1, "price": n} for n in variants
        ],
        retail_sales=[
            {"vendor_no": 1, "brand": 1, "vendor_name": str(n), "sales_quantity": n}
            for n in variants
        ],
    )
    combination_count = len(variants) ** 3
    assert summary.build_publishable_summary(spark, folder).collect() == []
    assert (
        audit.summary_key_violations(spark, folder).first().row_count
        == combination_count
    )
    assert (
        audit.summary_variant_diff(spark, folder).first().listed_rows
        == combination_count
    )
    assert ("volume", combination_count, 0) in audit.summary_null_counts(
        spark, folder
    ).collect()


def test_summaries_are_balanced_for_key_with_many_descriptions(spark, tmp_path):
    key = {"vendor_number": 1, "brand": 1, "purchase_price": 1}
    folder = write_sources(
        tmp_path,
        purchases=[{**key, "description": str(n)} for n in range(8000)],
        purchase_prices=[key],
        retail_sales=[{"vendor_no": 1, "brand": 1, "sales_quantity": 3}],
        vendor_invoice=[{"vendor_number": 1, "freight": 2}],
    )
    sources = Sources.from_folder(spark, folder)
    with settings(spark, NO_BROADCAST_SETTINGS):
        for df in (
            build_listed_summary(totals.Totals.of(sources)),
            build_priced_summary(sources),
        ):
            counts_df = df.groupBy(
                "total_sales_quantity", "total_additional_charges"
            ).count()
            assert counts_df.collect() == [(3, 2, 8000)]
            assert largest_partition_fraction(df) < 0.3


@pytest.mark.parametrize(("prices", "spellings"), [(10_000, 1), (1, 10_000)])
def test_join_output_is_balanced_for_key_with_many_prices_or_vendor_names(
    spark, tmp_path, prices, spellings
):
    key = {"vendor_number": 1, "brand": 1, "purchase_price": 1}
    folder = write_sources(
        tmp_path,
        purchases=[{**key, "description": str(n)} for n in range(100)],
        purchase_prices=[{**key, "price": n} for n in range(prices)],
        retail_sales=[
            {"vendor_no": 1, "brand": 1, "vendor_name": str(n), "sales_quantity": n}
            for n in range(spellings)
        ],
    )
    sources = Sources.from_folder(spark, folder)
    aggregates = totals.Totals.of(sources)
    with settings(spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": 16}):
        sales_lookup = Lookup(
            aggregates.sold.drop("vendor_name"), ["vendor_number", "brand"]
        )
        listed_df = totals.listed_purchase_totals(
            aggregates.purchased, aggregates.listed, sales_lookup
        )
        assert (
            listed_df.count() == 1_000_000
            and largest_partition_fraction(listed_df) < 0.3
        )
        if prices > 1:
            by_price_df = totals.purchase_totals_by_price(
                sources.purchases, totals.PURCHASE_LABELS
            )
            priced_df = totals.priced_purchase_totals(
                by_price_df, sources.purchase_prices
            )
            assert (
                priced_df.count() == 1_000_000
                and largest_partition_fraction(priced_df) < 0.3
            )


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (summary.summary_publish, summary_sql.PUBLISHED_SUMMARY),
        (summary.priced_summary_kpis, summary_sql.PRICED_SUMMARY_KPIS),
        (business.vendor_identity_groups, business_sql.VENDOR_IDENTITY_GROUPS),
        (streams.stream_purchase_price_alerts, streams_sql.PURCHASE_PRICE_ALERTS),
    ],
    ids=["published", "priced", "groups", "alerts"],
)
def test_results_are_unchanged_when_every_key_is_salted(
    spark, odd_folder, monkeypatch, report, sql
):
    def mark_all_keys_hot(df, lookup):
        keys_df = lookup.table.select(lookup.keys).distinct()
        return keys_df.withColumns(
            {"_row_slices": F.lit(3), "_lookup_slices": F.lit(2)}
        )

    monkeypatch.setattr(skew, "_hot_keys", mark_all_keys_hot)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_matches_sql(report(spark, odd_folder), sql, odd_folder)


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = random.Random(8).sample(range(10, 310), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 700)],
        (1, 1),
        (2, 3),
        (3, 2),
        (4, None),
    ]
    iterations = []
    original_large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges_df: iterations.append(1) or original_large_star(edges_df),
    )
    result = connected_components(
        create_small_df(spark, edges, "a long, b long"), "a", "b"
    ).collect()
    assert sorted(result) == [
        (3, 2),
        *[(node, 10) for node in range(11, 310)],
        *[(node, 500) for node in [*range(501, 700), 900]],
    ]
    assert len(iterations) <= 10


@pytest.mark.parametrize(
    "report",
    [
        summary.summary_kpis,
        summary.priced_summary_kpis,
        summary.profitable_rows,
        audit.summary_variant_diff,
        business.top_vendors_by_sales,
        business.cohort_margin_intervals,
        business.unsold_stock_aging,
    ],
)
def test_plans_have_no_cross_joins_python_udfs_or_rdd_scans(spark, report):
    plan = get_physical_plan(report(spark, get_data_folder("sf0.001")))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "ExistingRDD")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        drilldown_plan = get_physical_plan(
            audit.vendor_drilldown(spark, get_data_folder("sf0.001"))
        )
        published_plan = get_physical_plan(
            summary.build_publishable_summary(spark, get_data_folder("sf0.001"))
        )
        priced_plan = get_physical_plan(
            summary.priced_vendor_brand_summary(spark, get_data_folder("sf0.001"))
        )
    assert "GreaterThan(purchase_price,0.0000)" in priced_plan
    assert drilldown_plan.count("EqualTo(vendor_number,4466)") == 2
    assert (
        "EqualTo(vendor_no,4466)" in drilldown_plan
        and "vendor_name" not in drilldown_plan
    )
    assert published_plan.count("FileScan") == 4 and "loaded_at" not in published_plan
