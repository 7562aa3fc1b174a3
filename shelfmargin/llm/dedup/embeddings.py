"""Near-duplicate detection for embeddings, using lattice hashing and exact cosine verification.

1. Identical vectors are deduplicated into one row with a count.
2. Each vector is hashed to its home cell and probe cells in every table. Only the cell ids are
   shuffled at first; vectors are then joined only to cells that contain candidate pairs.
3. Within a cell, every vector is compared with those whose home cell it is. Large cells are split
   into tiles of bounded size, which are distributed across tasks.
4. Tasks emit link counts and a spanning forest, never the pairs. A pair is counted only in the
   first table where it collides, which each task can determine from the two vectors alone.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import explode_sequence
from shelfmargin.llm.base.steps import store
from shelfmargin.llm.base.tasks import (
    Batches,
    align_batches_to_groups,
    map_batches,
    find_run_starts,
)
from shelfmargin.llm.dedup.lattice import LatticeTables
from shelfmargin.operators.components import connected_components
from shelfmargin.operators.skew import Lookup, hot_key_join
from shelfmargin.session import get_shuffle_partitions

_VECTOR_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2**20


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: LatticeTables = LatticeTables(),
    tile_side: int = 512,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows link if their ``embedding`` values collide in the ``index`` and their cosine
    similarity, in double precision, is at least ``min_cosine``; identical vectors always link. A
    component is identified by its smallest id, and that row is marked ``kept``. ``tile_side`` does
    not affect the result.

    Each input row produces one output row, and other columns are ignored. A row has no links if its
    id is null (it then has a null component and is kept), or if its vector is null, empty or zero
    or has a null or non-finite element. Vectors of different dimensions never link. Duplicate rows
    link to each other, and rows with the same id belong to the same component.
    """
    vec_id = F.col("vec_id").cast("long")
    vector = F.when(
        vec_id.isNotNull() & is_valid_vector(F.col("embedding")), F.col("embedding")
    )
    input_df = embeddings.select(vec_id.alias("vec_id"), vector.alias("vector"))
    valid_df = input_df.filter(F.col("vector").isNotNull())
    distinct_df = store(
        valid_df.groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    partial_links_df = store(
        _compare_in_tiles(distinct_df, index, min_cosine, tile_side)
    )
    links_df = partial_links_df.groupBy("node").agg(F.sum("links").alias("links"))
    counts_df = distinct_df.join(links_df, "node", "left").fillna({"links": 0})
    vector_lookup = Lookup(
        counts_df, ["vector"], "inner", unique=True, row_counts="copies"
    )
    n_links = (F.col("links") + F.col("copies") - 1).alias("n_links")
    members_df = store(
        hot_key_join(valid_df, vector_lookup).select("vec_id", "first_id", n_links)
    )
    edges_df = partial_links_df.select("first_id", "root").union(
        members_df.select("vec_id", "first_id")
    )
    roots_df = connected_components(edges_df, "first_id", "root").toDF("vec_id", "root")
    invalid_df = input_df.filter(F.col("vector").isNull()).select(
        "vec_id", F.lit(0).alias("n_links")
    )
    labelled_df = (
        members_df.drop("first_id")
        .unionByName(invalid_df)
        .join(roots_df, "vec_id", "left")
    )
    return labelled_df.select(
        "vec_id",
        "n_links",
        F.coalesce("root", "vec_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero and contains only finite, non-null values.

    Spark orders NaN above infinity, so the minimum and maximum are enough to check finiteness.
    """
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    is_finite = (min_value > -np.inf) & (max_value < np.inf)
    return (
        is_finite & ((min_value != 0) | (max_value != 0)) & ~F.exists(vector, F.isnull)
    )


def _compare_in_tiles(
    distinct_df: DataFrame, index: LatticeTables, min_cosine: float, tile_side: int
) -> DataFrame:
    """Return partial ``links`` counts per node, each with the id of a reachable ``root``."""
    num_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    vectors_df = distinct_df.select("node", "vector").repartition(
        num_partitions, "node"
    )
    schema = "node long, table int, cell long, home boolean"
    probes_df = store(
        map_batches(vectors_df, partial(_hash_vectors, index=index), schema)
    )
    cell_counts_df = probes_df.groupBy("cell").agg(
        F.count("*").alias("visitors"), F.count_if("home").alias("residents")
    )
    candidate_cells_df = store(
        cell_counts_df.filter((F.col("visitors") > 1) & (F.col("residents") > 0))
    )
    cell_lookup = Lookup(
        candidate_cells_df, ["cell"], "inner", unique=True, row_counts="visitors"
    )
    tiles_df = _assign_tiles(hot_key_join(probes_df, cell_lookup), tile_side).join(
        distinct_df, "node"
    )
    compare_fn = partial(_compare_vectors, index=index, min_cosine=min_cosine)
    return map_batches(
        tiles_df.repartition(num_partitions, "tile").sortWithinPartitions("tile"),
        compare_fn,
        "node long, first_id long, root long, links long",
    )


def _assign_tiles(probes_df: DataFrame, tile_side: int) -> DataFrame:
    """Hash each cell's rows into slices and assign each pair of slices to its own tile."""
    num_slices = F.ceil(F.col("visitors") / tile_side).cast("int")
    slice_id = F.col("slice")
    other_slice_id = F.col("other")
    return (
        probes_df.withColumn("slice", F.pmod(F.hash("node"), num_slices) + 1)
        .withColumn("other", explode_sequence(num_slices))
        .select(
            F.xxhash64(
                "cell",
                F.least(slice_id, other_slice_id),
                F.greatest(slice_id, other_slice_id),
            ).alias("tile"),
            F.sign(slice_id - other_slice_id).cast("byte").alias("side"),
            "node",
            "table",
            "home",
        )
    )


def unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised matrix."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = vectors.take(rows).flatten().to_numpy().astype(float).reshape(-1, dim)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_vectors(batches: Batches, index: LatticeTables) -> Iterator[list]:
    for batch in batches:
        for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(offset, _VECTOR_BATCH_SIZE)
            for rows, unit_vectors in unit_vectors_by_dimension(chunk["vector"]):
                cells = np.stack(
                    [index.cells(unit_vectors, table) for table in range(index.tables)],
                    1,
                )
                row, table, probe = np.indices(cells.shape).reshape(3, -1)
                yield [chunk["node"].take(rows[row]), table, cells.ravel(), probe == 0]


def _compare_vectors(
    batches: Batches, index: LatticeTables, min_cosine: float
) -> Iterator[list]:
    for batch in align_batches_to_groups(batches, "tile"):
        for rows, unit_vectors in unit_vectors_by_dimension(batch["vector"]):
            members = batch.drop_columns("vector").take(rows)
            tables = members["table"].to_numpy()
            copies = members["copies"].to_numpy()
            for probe_rows, home_rows in _find_similar_pairs(
                members, unit_vectors, min_cosine
            ):
                is_first = _is_first_collision(
                    index, unit_vectors, tables, probe_rows, home_rows
                )
                yield _summarise_links(
                    members, copies, probe_rows[is_first], home_rows[is_first]
                )


def _find_similar_pairs(
    members: pa.RecordBatch, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs within each tile.

    The second vector of a pair is in its home cell and sorts after the first by (first_id, node).
    """
    tile, side, first_id, node = (
        members[name].to_numpy() for name in ("tile", "side", "first_id", "node")
    )
    is_home = members["home"].to_numpy(zero_copy_only=False)
    pair_buffer, num_pairs = [], 0
    for start, end in pairwise([*find_run_starts(tile).tolist(), len(tile)]):
        block = unit_vectors[start:end]
        pair_buffer.append(np.array((block @ block.T >= min_cosine).nonzero()) + start)
        num_pairs += pair_buffer[-1].shape[1]
        if num_pairs >= _PAIR_BATCH_SIZE or end == len(tile):
            left, right = np.hstack(pair_buffer)
            tie_break = (first_id[left] == first_id[right]) & (node[left] < node[right])
            in_order = (first_id[left] < first_id[right]) | tie_break
            is_valid = in_order & is_home[right] & (side[left] == -side[right])
            yield left[is_valid], right[is_valid]
            pair_buffer, num_pairs = [], 0


def _is_first_collision(
    index: LatticeTables,
    unit_vectors: np.ndarray,
    tables: np.ndarray,
    probe_rows: np.ndarray,
    home_rows: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that do not collide in any earlier hash table."""
    is_first = np.ones(len(probe_rows), bool)
    pending = np.arange(len(probe_rows))
    cells = np.empty((len(unit_vectors), 1 + index.probes), np.int64)
    for table in range(index.tables):
        pending = pending[tables[probe_rows[pending]] > table]
        left = probe_rows[pending]
        right = home_rows[pending]
        rows_to_hash = np.flatnonzero(np.bincount(np.append(left, right)))
        for offset in range(0, len(rows_to_hash), _VECTOR_BATCH_SIZE):
            chunk = rows_to_hash[offset : offset + _VECTOR_BATCH_SIZE]
            cells[chunk] = index.cells(unit_vectors[chunk], table)
        collides = (cells[left] == cells[right, :1]).any(axis=1)
        is_first[pending[collides]] = False
        pending = pending[~collides]
    return is_first


def _summarise_links(
    members: pa.RecordBatch, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list:
    """Return each node in the pairs with its id, smallest reachable id and link count."""
    endpoints = np.append(left, right)
    nodes, first_idx, inverse = np.unique(
        members["node"].to_numpy()[endpoints], return_index=True, return_inverse=True
    )
    link_counts = np.bincount(inverse, copies[np.append(right, left)]).astype(np.int64)
    ids = members["first_id"].to_numpy()[endpoints[first_idx]]
    labels = _label_components(len(nodes), inverse[: len(left)], inverse[len(left) :])
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return [nodes, ids, min_ids[labels], link_counts]


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, by hooking and pointer jumping."""
    labels = np.arange(num_nodes)
    while not np.array_equal(labels[left], labels[right]):
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
