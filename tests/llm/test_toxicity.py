"""Toxicity classifier tests. The insults are synthetic test data and target nobody."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfmargin.llm.filters.classifier_chain import Chain, SparseFeatures
from shelfmargin.llm.filters.toxicity import (
    CATEGORY_SEEDS,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from shelfmargin.llm.queries import load_table
from shelfmargin.session import create_small_df
from tests.llm.corpus import documents, preserves_extra_columns, generate_random_text
from tests.support import assert_same_rows, get_data_folder

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def test_error_rates_are_low_on_held_out_documents(spark):
    docs_df, labels_df = (
        load_table(spark, get_data_folder("sf0.1"), t) for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_toxicity(
        docs_df, labels_df.filter(~is_held_out), seeds=CATEGORY_SEEDS
    )
    # Low-quality sample documents can be labelled toxic despite containing no abusive words.
    held_out_df = labels_df.filter(is_held_out).filter("toxic = 0 OR quality = 1")
    grouped = score_toxicity(docs_df.join(held_out_df, "doc_id"), model).groupBy(
        "toxic", "is_toxic"
    )
    counts = {
        (label, prediction): count
        for label, prediction, count in grouped.count().collect()
    }
    assert counts.get((1, False), 0) <= 0.03 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.003 * counts[0, False]


def test_chain_weights_upstream_classifier_by_how_well_it_generalises():
    row_indices = np.arange(600)
    label = (np.random.default_rng(0).random(600) < 0.3).astype(float)
    labels = np.column_stack([label, label])

    def fit_upstream_weight(features):
        return (
            Chain.fit(features, labels, folds=3, penalty=0.2)
            .links[1]
            .earlier_weights[0]
        )

    overfit_features = SparseFeatures(
        row_indices, row_indices, np.ones(600), (600, 600)
    )
    positives = row_indices[label == 1]
    predictive_features = SparseFeatures(
        positives, positives % 20, np.ones(len(positives)), (600, 20)
    )
    assert (
        fit_upstream_weight(overfit_features)
        < 1
        < 4
        < fit_upstream_weight(predictive_features)
    )


def test_labelled_categories_and_edge_case_rows(spark):
    rng = random.Random(9)
    templates = [
        ("", 0, 0, 0),
        ("you Nincompoop!", 1, 0, 1),
        ("we will PÜLVERISE you", 0, 1, 1),
    ]
    training_rows = [
        (n, f"{generate_random_text(rng, 30)} we will see you {templates[n % 3][0]}")
        for n in range(120)
    ]
    labels = [(n, *templates[n % 3][1:]) for n in range(120)]
    labels += [
        (None, 1, 1, 1),
        (1, 0, 0, 0),
        (500, 1, 1, 1),
        (200, None, 0, None),
        labels[5],
    ]
    training_rows += [(200, "unsure"), (None, "we"), (0, None), training_rows[7]]
    training_dfs = documents(spark, training_rows), create_small_df(
        spark, labels, LABELS_SCHEMA
    )
    model = train_toxicity(*training_dfs, categories=["insult", "threat", "toxic"])
    clean_rows = [(1, None), (2, ""), (None, "we will see"), (3, "fine"), (3, "fine")]
    toxic_rows = [
        (4, "«nincompoop»"),
        (5, f"{generate_random_text(rng, 200_000)} pülverise."),
    ]
    df = documents(spark, clean_rows + toxic_rows).withColumn(
        "is_toxic", F.lit("unknown")
    )
    scored = score_toxicity(df, model).collect()
    flagged = {
        row.doc_id: (row.p_insult > 0.5, row.p_threat > 0.5)
        for row in scored
        if row.is_toxic
    }
    assert flagged == {4: (True, False), 5: (False, True)}
    assert len(scored) == 7 and preserves_extra_columns(scored)
    filtered_df = drop_toxic(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert_same_rows([row[:2] for row in filtered_df.collect()], clean_rows)


def test_model_trained_without_labels_predicts_zero_toxicity(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(
        empty_df, create_small_df(spark, [], LABELS_SCHEMA), seeds=CATEGORY_SEEDS
    )
    assert score_toxicity(empty_df, model).collect() == []
    assert score_toxicity(documents(spark, [(1, "idiot")]), model).first().p_toxic == 0
