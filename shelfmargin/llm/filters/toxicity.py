"""Toxicity scoring with a classifier chain over whole-document term features.

Spark takes a bounded sample of the labeled documents and selects the most predictive terms. The
chain is fitted on the resulting small matrix and then scores the corpus without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmargin.llm.base.rows import doc_id, unwrap_rows, text_or_empty, wrap_rows
from shelfmargin.llm.base.steps import store, store_with_metrics
from shelfmargin.llm.base.tasks import Batches, slice_batches, map_batches
from shelfmargin.llm.filters.classifier_chain import Chain, SparseFeatures
from shelfmargin.llm.filters.terms import Terms

# Common English keywords for each category of abuse. They are only used to categorize documents
# that are already labeled toxic; toxicity itself is learned from the labels.
CATEGORY_SEEDS = {
    "threat": "die hurt kill murder shoot stab",
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid",
    "contempt": "disgusting filth garbage pathetic scum trash vermin worthless",
}

_SLICE_BYTES = 2**20
# Bottom-k sketch size: training documents with the same k smallest word hashes are duplicates.
_SKETCH_WORDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain with its categories and its vocabulary of sorted term hashes."""

    categories: tuple[str, ...]
    terms: np.ndarray
    chain: Chain

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        return self.chain.probabilities(Terms.of(texts).features(self.terms))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, str] | None = None,
    max_rows: int = 20_000,
    max_terms: int = 512,
    folds: int = 3,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a classifier chain on at most ``max_rows`` labeled documents and ``max_terms`` terms.

    ``labels`` has ``doc_id`` and a 0/1 column for each of the ``categories``, the last of which is
    the overall toxicity label. If no fine-grained labels are available, ``seeds`` (such as
    :data:`CATEGORY_SEEDS`) prepends weakly labeled categories to the chain: a toxic document
    belongs to a category if it contains one of that category's seed words.

    Documents are sampled by id hash and deduplicated. Null labels are treated as unknown,
    conflicting labels resolve to 1, and rows with no id or no words are dropped. A category with
    no positive examples always gets probability 0.
    """
    seeds = seeds or {}
    label_aggs = [F.max(F.col(name).cast("double")) for name in categories]
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy(doc_id())
        .agg(F.array(label_aggs).alias("labels"))
        .filter(F.array_max("labels").isNotNull())
        .join(documents.select(doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select(doc_id(), text_or_empty()).join(
        F.broadcast(store(sampled_labels)), "doc_id"
    )
    sample, metrics = store_with_metrics(
        _deduplicate_texts(texts),
        rows=F.count("*"),
        positives=F.count_if("is_positive"),
    )
    vocabulary = _select_top_terms(
        sample, metrics["rows"], metrics["positives"], max_terms
    )
    features, label_matrix = _build_training_matrix(
        sample, vocabulary, list(seeds.values()), len(categories)
    )
    chain = Chain.fit(features, label_matrix, folds, penalty)
    return ToxicityModel((*seeds, *categories), vocabulary, chain)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_<category>`` probability column for each category and an ``is_toxic`` flag.

    ``is_toxic`` is true when the last category's probability exceeds ``threshold``.

    The output has one row per input row, including duplicates. Existing columns are preserved
    unless an output column has the same name. Texts are never truncated, and a null text is
    treated as empty. A text with no vocabulary terms gets the baseline probabilities learned for
    such texts in training.
    """
    scored = _with_scores(documents, model)
    probability_columns = {
        f"p_{name}": F.col("scores")[index]
        for index, name in enumerate(model.categories)
    }
    return unwrap_rows(
        scored, **probability_columns, is_toxic=_exceeds_threshold(threshold)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, preserving the input schema."""
    return unwrap_rows(
        _with_scores(documents, model).filter(~_exceeds_threshold(threshold))
    )


def _exceeds_threshold(threshold: float) -> Column:
    return F.element_at("scores", -1) > threshold


def _with_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[list]:
        with_text = (
            batch.append_column("text", batch["row"].field("text")) for batch in batches
        )
        for batch in slice_batches(with_text, "text", _SLICE_BYTES):
            yield [batch["row"], model.probabilities(batch["text"]).tolist()]

    wrapped = wrap_rows(documents)
    scores_schema = StructType.fromDDL("scores array<double>")
    return map_batches(
        wrapped, score_batches, StructType([*wrapped.schema, *scores_schema])
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Keep one text per id and per group of near duplicates with the same labels.

    Otherwise, ordinary words in duplicated texts would appear predictive.
    """

    def compute_sketches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            rows, hashes = Terms.of(batch["text"], with_stems=False).distinct()
            is_bottom_k = (
                np.arange(len(rows)) - np.searchsorted(rows, rows) < _SKETCH_WORDS
            )
            sketches = np.bincount(rows[is_bottom_k], hashes[is_bottom_k], len(batch))
            yield [sketches.astype(np.int64), batch["labels"], batch["text"]]

    max_text = F.max("text").alias("text")
    unique_by_id = texts.groupBy("doc_id", "labels").agg(max_text)
    sketched = map_batches(
        unique_by_id, compute_sketches, "sketch long, labels array<double>, text string"
    )
    deduplicated = (
        sketched.filter(F.col("sketch") > 0).groupBy("sketch", "labels").agg(max_text)
    )
    row_key = F.xxhash64("sketch", F.col("labels").cast("string"))
    return deduplicated.withColumns(
        {"sketch": row_key, "is_positive": F.array_max("labels") == 1}
    )


def _select_top_terms(
    sample: DataFrame, num_rows: int, num_positives: int, max_terms: int
) -> np.ndarray:
    """Select the terms most overrepresented in toxic documents, by the chi-squared statistic."""

    def count_terms(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            rows, hashes = Terms.of(batch["text"]).distinct()
            is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)[rows]
            for label in (False, True):
                terms, counts = np.unique(
                    hashes[is_positive == label], return_counts=True
                )
                yield [terms, counts, counts * label]

    term_counts = (
        map_batches(sample, count_terms, "term long, rows long, positives long")
        .groupBy("term")
        .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    )
    excess_positives = F.col("positives") - F.col("rows") * (
        num_positives / max(num_rows, 1)
    )
    chi2_score = (
        excess_positives
        * excess_positives
        / (F.col("rows") * (num_rows + 1 - F.col("rows")))
    )
    ranked_terms = term_counts.filter(
        (excess_positives > 0) & (F.col("positives") > 1)
    ).orderBy(chi2_score.desc(), "term")
    return np.sort(
        np.array([row.term for row in ranked_terms.take(max_terms)], np.int64)
    )


def _build_training_matrix(
    sample: DataFrame,
    vocabulary: np.ndarray,
    seeds: list[str],
    num_provided_labels: int,
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the sample's feature matrix and its seed-derived and provided labels."""
    seed_hashes = [
        Terms.of(pa.array([words]), with_stems=False).hashes for words in seeds
    ]

    def extract_features(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            terms, provided_labels = Terms.of(batch["text"]), np.array(
                batch["labels"].to_pylist(), float
            )
            seed_masks = [
                terms.features(seed).times(np.ones(len(seed))) > 0
                for seed in seed_hashes
            ]
            labels = np.column_stack(
                [
                    *(mask * provided_labels[:, -1] for mask in seed_masks),
                    provided_labels,
                ]
            )
            rows, *entries, _ = terms.features(vocabulary)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            list_columns = [
                pa.ListArray.from_arrays(offsets, values) for values in entries
            ]
            yield [batch["sketch"], labels.tolist(), *list_columns]

    schema = (
        "sketch long, labels array<double>, columns array<int>, values array<double>"
    )
    table = map_batches(sample, extract_features, schema).toArrow().sort_by("sketch")
    labels, columns, values = (
        pc.list_flatten(list_column).to_numpy() for list_column in table.columns[1:]
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    features = SparseFeatures(
        rows, columns.astype(np.int64), values, (len(table), len(vocabulary))
    )
    return features, labels.reshape(-1, len(seeds) + num_provided_labels)
