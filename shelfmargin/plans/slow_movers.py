"""Predict which products will sell fewer units than were purchased, from purchase-side features.

The model is a logistic regression on log-transformed features and a target encoding of the
vendor (its share of slow-moving rows). Training uses a leave-one-out encoding to avoid target
leakage.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import count_or_zero
from shelfmargin.operators.regression import linear_prediction
from shelfmargin.operators.skew import salted_join
from shelfmargin.schemas import SUMMARY_KEY
from shelfmargin.scratch import materialize_with_metrics

_BASE_FEATURES = [
    "purchase_price",
    "actual_price",
    "volume",
    "total_purchase_quantity",
    "total_purchase_dollars",
    "total_additional_charges",
]
_FEATURE_COLUMNS = [*_BASE_FEATURES, "vendor_share"]

# Smoothing strength: with this many training rows, a vendor's rate and the prior weigh equally.
_PRIOR_ROWS = 20


def score_slow_movers(summary: DataFrame, held_out: Column) -> DataFrame:
    """Score every summary row with purchases, training on the rows that are not held out."""
    is_slow = F.col("total_sales_quantity") < F.col("total_purchase_quantity")
    examples = summary.filter(F.col("total_purchase_quantity") > 0).select(
        *SUMMARY_KEY,
        is_slow.alias("is_slow"),
        held_out.alias("held_out"),
        F.when(~held_out, is_slow.cast("int")).alias("label"),
        *[
            (F.signum(name) * F.log1p(F.abs(name))).alias(name)
            for name in _BASE_FEATURES
        ],
    )
    examples, metrics = materialize_with_metrics(examples, slow_share=F.avg("label"))
    base_rate = 0.5 if metrics["slow_share"] is None else metrics["slow_share"]

    if metrics["slow_share"] in (None, 0, 1):
        scored = examples.withColumn("slow_probability", F.lit(base_rate))
    else:
        scored = _fit_and_score(examples, base_rate)
    return scored.select(*SUMMARY_KEY, "is_slow", "held_out", "slow_probability")


def _fit_and_score(examples: DataFrame, base_rate: float) -> DataFrame:
    vendor_counts = examples.groupBy("vendor_number").agg(
        (count_or_zero(F.sum("label")) + _PRIOR_ROWS * base_rate).alias("slow"),
        (F.count("label") + _PRIOR_ROWS).alias("known"),
    )
    examples = salted_join(
        examples, vendor_counts, ["vendor_number"], spread_by=["brand"]
    )
    slow_count = F.col("slow")
    labelled_count = F.col("known")

    training = (
        examples.dropna(subset="label")
        .withColumn(
            "vendor_share", (slow_count - F.col("label")) / (labelled_count - 1)
        )
        .select("label", array_to_vector(F.array(_FEATURE_COLUMNS)).alias("features"))
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=25).fit(training)

    log_odds = linear_prediction(
        [model.intercept, *model.coefficients.toArray().tolist()], _FEATURE_COLUMNS
    )
    scored = examples.withColumn("vendor_share", slow_count / labelled_count)
    return scored.withColumn("slow_probability", 1 / (1 + F.exp(-log_odds)))
