"""Brand-level sales rankings, segmentation and promotion candidates.

The functions take summary rows; the reports pass only the profitable ones.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmargin.functions.aggregates import alias_columns, sum_money
from shelfmargin.functions.numbers import format_compact_amount, percent, ratio
from shelfmargin.operators.clustering import k_means, standardize
from shelfmargin.operators.quantiles import exact_quantiles
from shelfmargin.operators.ranking import top_k, with_running_totals
from shelfmargin.schemas import MONEY_WIDE
from shelfmargin.scratch import materialize, materialize_with_metrics
from shelfmargin.session import run_concurrently

NEEDS_PROMOTION = "Needs Promotion"

# The rank error of an approximate percentile is at most the inverse of its accuracy.
_SKETCH_ACCURACY = 4000


def brand_performance(summary: DataFrame) -> DataFrame:
    """Aggregate total sales and unweighted mean profit margin per brand, across vendors."""
    return summary.groupBy("brand").agg(
        sum_money("total_sales_dollars").alias("total_sales_dollars"),
        ratio(sum_money("profit_margin"), F.count("profit_margin")).alias(
            "mean_margin"
        ),
    )


def promotion_flags(
    summary: DataFrame,
    sales_quantile: float = 0.15,
    margin_quantile: float = 0.85,
    sales_cap: int = 8000,
) -> DataFrame:
    """Flag low-sales, high-margin brands for promotion.

    A brand is flagged if its sales are at or below ``sales_quantile`` and its margin is at or
    above ``margin_quantile``. ``below_sales_cap`` selects the brands for a zoomed-in chart and
    has no effect on the flags.
    """
    brands = materialize(brand_performance(summary))
    quantile_levels = {
        "total_sales_dollars": sales_quantile,
        "mean_margin": margin_quantile,
    }

    def compute_threshold(column: str) -> Row:
        return exact_quantiles(
            brands, column, {"threshold": quantile_levels[column]}
        ).first()["threshold"]

    sales_threshold, margin_threshold = run_concurrently(
        brands.sparkSession, compute_threshold, quantile_levels
    )
    has_low_sales = F.col("total_sales_dollars") <= sales_threshold["lower"]
    has_high_margin = F.col("mean_margin") >= margin_threshold["upper"]
    flags = _with_promotion_flag(
        brands,
        sales_threshold["value"],
        margin_threshold["value"],
        has_low_sales & has_high_margin,
    )
    return flags.withColumn("below_sales_cap", F.col("total_sales_dollars") < sales_cap)


def approximate_promotion_flags(
    summary: DataFrame, sales_quantile: float = 0.15, margin_quantile: float = 0.85
) -> DataFrame:
    """Flag brands for promotion using single-pass approximate quantiles (rank error <= 0.03%)."""
    brands = materialize(brand_performance(summary))
    sales = F.col("total_sales_dollars").cast("double")
    margin = F.col("mean_margin")
    sales_threshold, margin_threshold = brands.agg(
        F.percentile_approx(sales, sales_quantile, _SKETCH_ACCURACY),
        F.percentile_approx(margin, margin_quantile, _SKETCH_ACCURACY),
    ).first()
    return _with_promotion_flag(
        brands,
        sales_threshold,
        margin_threshold,
        (sales <= sales_threshold) & (margin >= margin_threshold),
    )


def filter_flagged_brands(flags: DataFrame) -> DataFrame:
    """Filter the output of :func:`promotion_flags` to the brands that need promotion."""
    return flags.filter(F.col("promotion_flag") == NEEDS_PROMOTION)


def promotion_candidates(flags: DataFrame) -> DataFrame:
    """Return the flagged brands, ranked by ascending sales."""
    candidates = filter_flagged_brands(flags).select(
        "brand", "total_sales_dollars", "mean_margin"
    )
    order_by = ["total_sales_dollars", "brand"]
    return with_running_totals(candidates, order_by, {"place": F.lit(1)}).orderBy(
        "place"
    )


def top_brands_by_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by sales with compact labels, breaking ties by lowest brand ID."""
    top_brands = top_k(brand_performance(summary), _sales_desc_order(), k)
    label = format_compact_amount(F.col("total_sales_dollars")).alias("sales_label")
    return top_brands.select("brand", "total_sales_dollars", label, "place")


def sales_pareto_curve(summary: DataFrame) -> DataFrame:
    """Rank all brands by descending sales, with running totals and shares of total sales."""
    sales = F.col("total_sales_dollars")
    brands = brand_performance(summary).select("brand", sales)
    brands, metrics = materialize_with_metrics(brands, total=F.sum(sales))
    total = F.lit(metrics["total"]).cast(MONEY_WIDE)
    running_columns = {"place": F.lit(1), "running_sales": sales}
    return with_running_totals(
        brands, _sales_desc_order(), running_columns
    ).withColumns(
        {
            "running_sales": F.col("running_sales").cast(MONEY_WIDE),
            "sales_share": percent(sales, total, "null"),
            "running_share": percent(F.col("running_sales"), total, "null"),
        }
    )


def segment_brands(summary: DataFrame, k: int = 4) -> DataFrame:
    """Cluster the brands by standardized log sales and margin, instead of by fixed thresholds."""
    brands_with_sales = brand_performance(summary).filter(
        F.col("total_sales_dollars") > 0
    )
    features = {
        "sales_score": F.log("total_sales_dollars"),
        "margin_score": F.col("mean_margin"),
    }
    brands = standardize(
        brands_with_sales.select("brand", *alias_columns(features)), list(features)
    )
    column_renames = {
        "cluster": "segment",
        "centre_x": "centre_sales",
        "centre_y": "centre_margin",
    }
    return k_means(brands, *features, k).withColumnsRenamed(column_renames)


def _sales_desc_order() -> list[Column]:
    return [F.desc("total_sales_dollars"), F.asc("brand")]


def _with_promotion_flag(
    brands: DataFrame,
    sales_threshold: float,
    margin_threshold: float,
    needs_promotion: Column,
) -> DataFrame:
    return brands.withColumns(
        {
            "low_sales_threshold": F.lit(sales_threshold).cast("double"),
            "high_margin_threshold": F.lit(margin_threshold).cast("double"),
            "promotion_flag": F.when(needs_promotion, NEEDS_PROMOTION).otherwise(
                "Normal"
            ),
        }
    )
