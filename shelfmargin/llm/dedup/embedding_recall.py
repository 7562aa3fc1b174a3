"""Measure the link recall of a lattice index on a table of embeddings.

The *queries* are the rows whose id is divisible by ``every``. They are compared with all rows by
brute force, one query block against one row block at a time. The cost is O(queries * rows), so on
a large table choose ``every`` to sample a few thousand queries.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import explode_sequence
from shelfmargin.llm.base.steps import store_with_metrics
from shelfmargin.llm.base.tasks import (
    Batches,
    align_batches_to_groups,
    map_batches,
    find_run_starts,
)
from shelfmargin.llm.dedup.embeddings import is_valid_vector, unit_vectors_by_dimension
from shelfmargin.session import get_shuffle_partitions

_QUERY_BATCH_SIZE = 256


def compute_link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    min_cosine: float = 0.95,
    every: int = 100,
) -> float | None:
    """Return the fraction of the queries' true links in ``components``, or None if none exist.

    ``components`` must be the output of ``embedding_components`` for the same table and threshold.
    It has no false positives, so comparing link counts is enough to compute recall.
    """
    exact_df = count_exact_links(embeddings, min_cosine, every)
    found_df = components.filter(_is_query(every))
    true_links, found_links = (
        df.agg(F.sum("n_links")).first()[0] for df in (exact_df, found_df)
    )
    return (found_links or 0) / true_links if true_links else None


def count_exact_links(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    every: int = 100,
    block_rows: int = 4096,
) -> DataFrame:
    """Count, for each query, the other rows with a cosine similarity of at least ``min_cosine``.

    Returns ``vec_id`` and ``n_links``. Rows with a null id or an invalid vector are excluded, and
    other columns are ignored. Duplicate queries each produce a row, and vectors of different
    dimensions never link.
    """
    input_df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_df = input_df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    nodes_df, row_counts = store_with_metrics(
        valid_df.withColumn("node", F.monotonically_increasing_id()),
        query_block=F.count_if(_is_query(every)),
        row_block=F.count("*"),
    )
    num_blocks = {
        name: max(math.ceil(n / block_rows), 1) for name, n in row_counts.items()
    }

    def assign_blocks(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        block = F.pmod(F.hash("node"), F.lit(num_blocks[hash_col])) + 1
        return df.withColumn(hash_col, block).withColumn(
            explode_col, explode_sequence(num_blocks[explode_col])
        )

    queries_df = assign_blocks(
        nodes_df.filter(_is_query(every)), "query_block", "row_block"
    )
    tiles_df = (
        queries_df.withColumn("asks", F.lit(True))
        .unionByName(
            assign_blocks(nodes_df, "row_block", "query_block").withColumn(
                "asks", F.lit(False)
            )
        )
        .withColumn(
            "tile",
            F.shiftleft(F.col("query_block").cast("long"), 32) + F.col("row_block"),
        )
        .repartition(get_shuffle_partitions(embeddings.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    count_fn = partial(_count_links, min_cosine=min_cosine)
    counts_df = map_batches(tiles_df, count_fn, "node long, vec_id long, n_links long")
    return (
        counts_df.groupBy("node", "vec_id")
        .agg(F.sum("n_links").alias("n_links"))
        .drop("node")
    )


def _is_query(every: int) -> Column:
    return F.col("vec_id") % every == 0


def _count_links(batches: Batches, min_cosine: float) -> Iterator[list]:
    for batch in align_batches_to_groups(batches, "tile"):
        for start, end in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
        ):
            yield from _count_links_in_tile(batch.slice(start, end - start), min_cosine)


def _count_links_in_tile(tile: pa.RecordBatch, min_cosine: float) -> Iterator[list]:
    nodes = tile["node"].to_numpy()
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    for rows, unit_vectors in unit_vectors_by_dimension(tile["embedding"]):
        queries = np.flatnonzero(is_query[rows])
        candidates = np.flatnonzero(~is_query[rows])
        candidate_vectors = unit_vectors[candidates].T
        candidate_nodes = nodes[rows[candidates]]
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            chunk = queries[offset : offset + _QUERY_BATCH_SIZE]
            query_nodes = nodes[rows[chunk]]
            is_linked = (unit_vectors[chunk] @ candidate_vectors >= min_cosine) & (
                query_nodes[:, None] != candidate_nodes
            )
            yield [query_nodes, tile["vec_id"].take(rows[chunk]), is_linked.sum(axis=1)]
