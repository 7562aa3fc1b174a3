"""Joins and partitioning that stay balanced when keys are skewed.

Salts depend only on a row's values and its partition ID, never on randomness or row order, so a
retried task sends every row to the same partition.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfmargin.functions.numbers import explode_sequence
from shelfmargin.scratch import materialize
from shelfmargin.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    create_small_df,
)
from shelfmargin.sources.files import FileSystem

# A key that produces fewer rows than this is never worth salting.
_LEAST_HOT_ROWS = 5_000
# Salts are hashed to partitions, so each must cover few rows for collisions to even out.
_SALTS_PER_SHARE = 8
_NULL_KEY_SALTS = 2**20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    num_salts: int = 16,
) -> DataFrame:
    """Run a salted inner or left join with a much coarser table, such as one row per vendor.

    The lookup is replicated once per salt, and ``rows`` is salted by a hash of ``spread_by``.
    Spark still broadcasts the lookup if it is small. Otherwise each side gets its own shuffle,
    which adaptive query execution needs in order to split a skewed partition further.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.lit(num_salts)) + 1
    )
    replicated_df = lookup.withColumn("_salt", explode_sequence(num_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


class Lookup(NamedTuple):
    """A lookup table and its join keys; ``how`` is ``"left"`` or ``"inner"``.

    Two optional hints make hot key detection cheaper. ``unique`` declares that the table has no
    duplicate keys. ``row_counts`` names a column of such a table that holds each key's row count
    on the other side of the join. A table that is much larger than its input files, as after an
    explode, must be materialized first, or both :meth:`is_small` and Spark underestimate its size.
    """

    table: DataFrame
    keys: list[str]
    how: str = "left"
    unique: bool = False
    row_counts: str | None = None

    def is_small(self) -> bool:
        """Return whether the table has input files and they fit within the broadcast threshold."""
        spark = self.table.sparkSession
        fs, remaining_bytes = FileSystem(spark), get_broadcast_threshold(spark)
        uris = self.table.inputFiles()
        return bool(uris) and all(
            (remaining_bytes := remaining_bytes - fs.size_at(uri)) >= 0 for uri in uris
        )


def hot_key_join(rows: DataFrame, *lookups: Lookup, store: bool = False) -> DataFrame:
    """Join lookups that are too large to replicate, salting the keys that are hot on either side.

    Detecting hot keys scans ``rows``, so set ``store`` to materialize an expensive input first.
    Both steps are skipped for lookups that are small enough for Spark to broadcast.
    """
    shuffle_flags = [not lookup.is_small() for lookup in lookups]
    joined_df = key_source_df = (
        materialize(rows) if store and any(shuffle_flags) else rows
    )
    for lookup, needs_shuffle in zip(lookups, shuffle_flags):
        hot_keys_df = _hot_keys(key_source_df, lookup) if needs_shuffle else None
        if hot_keys_df is None:
            joined_df = joined_df.join(lookup.table, lookup.keys, lookup.how)
        else:
            joined_df = _join_on_grid(joined_df, lookup, hot_keys_df)
        key_source_df = key_source_df if lookup.unique else joined_df
    return joined_df


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every key with over half a partition's rows, and few others.

    This scans ``rows``. They are counted in a few hash buckets per shuffle partition, so the scan
    shuffles little data even if all keys are distinct.
    """
    num_buckets = 2 * _SALTS_PER_SHARE * get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(F.struct(*keys)), F.lit(num_buckets))
    buckets_df = rows.select(bucket.alias("cell"))
    hot_buckets_df = _hot_keys(
        buckets_df, Lookup(buckets_df.distinct(), ["cell"], unique=True)
    )
    return (
        F.lit(False)
        if hot_buckets_df is None
        else bucket.isin([row.cell for row in hot_buckets_df.collect()])
    )


def range_partition_by_key(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort by the keys into balanced partitions. A hot key may span adjacent partitions."""
    return (
        rows.withColumn("_scatter", _scatter(rows))
        .orderBy(*keys, "_scatter")
        .drop("_scatter")
    )


def _join_on_grid(rows: DataFrame, lookup: Lookup, hot: DataFrame) -> DataFrame:
    """Salt both sides of each hot key and join every pair of salts exactly once."""
    keys = lookup.keys

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        num_salts = F.when(_has_null_key(keys), _NULL_KEY_SALTS).otherwise(
            F.col(f"{salt_col}s")
        )
        return (
            df.withColumn("_scatter", _scatter(df))
            .join(F.broadcast(hot), keys, "left")
            .fillna(1, [f"{salt_col}s", f"{other_salt_col}s"])
            .withColumn(salt_col, F.pmod("_scatter", num_salts) + 1)
            .withColumn(other_salt_col, explode_sequence(F.col(f"{other_salt_col}s")))
            .drop("_scatter", "_row_slices")
        )

    left_df = salt_and_replicate(rows, "_row_slice", "_lookup_slice")
    right_df = salt_and_replicate(lookup.table, "_lookup_slice", "_row_slice")
    right_df = right_df.withColumnRenamed("_lookup_slices", "_found")
    joined_df = left_df.join(
        right_df, [*keys, "_row_slice", "_lookup_slice"], lookup.how
    )
    # A key with several lookup salts always has matches, so drop the null-padded rows that come
    # from joining to an empty salt.
    should_keep = F.col("_found").isNotNull() | (F.col("_lookup_slices") == 1)
    return joined_df.filter(should_keep).drop(
        "_row_slice", "_lookup_slice", "_lookup_slices", "_found"
    )


def _hot_keys(rows: DataFrame, lookup: Lookup) -> DataFrame | None:
    """Find keys whose join output exceeds half a shuffle partition, with each side's salt count.

    There are at most twice as many hot keys as shuffle partitions, regardless of table size.
    """
    spark, keys = rows.sparkSession, lookup.keys
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    counts_df = _count_rows_per_key(rows, lookup)
    pair_count = F.greatest("_rows", F.lit(1.0)) * F.greatest("_matches", F.lit(1.0))
    observation = Observation()
    join_sizes_df = counts_df.withColumn("_pairs", pair_count).observe(
        observation, F.sum("_pairs").alias("pairs")
    )
    candidates = (
        join_sizes_df.filter(F.col("_pairs") >= _LEAST_HOT_ROWS)
        .orderBy(F.desc("_pairs"))
        .take(max_hot_keys)
    )
    threshold = observation.get["pairs"] / max_hot_keys if candidates else 0
    hot_keys = [
        (
            *key,
            *_choose_salt_grid(
                math.ceil(_SALTS_PER_SHARE * join_size / threshold),
                row_count,
                match_count,
            ),
        )
        for *key, row_count, match_count, join_size in candidates
        if join_size > threshold
    ]
    if not hot_keys:
        return None
    return create_small_df(spark, hot_keys, counts_df.schema).toDF(
        *keys, "_row_slices", "_lookup_slices"
    )


def _count_rows_per_key(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Count each key's rows on the left side (``_rows``) and in the lookup (``_matches``)."""
    keys = lookup.keys
    single_match = F.lit(1).cast("long").alias("_matches")
    if lookup.row_counts:
        return lookup.table.select(
            *keys, F.col(lookup.row_counts).alias("_rows"), single_match
        )
    if lookup.unique:
        return rows.groupBy(keys).agg(F.count("*").alias("_rows"), single_match)
    lookup_keys_df = lookup.table.filter(~_has_null_key(keys)).select(
        *keys, F.lit(False).alias("_is_row")
    )
    all_keys_df = rows.select(*keys, F.lit(True).alias("_is_row")).unionByName(
        lookup_keys_df
    )
    return all_keys_df.groupBy(keys).agg(
        F.count_if("_is_row").alias("_rows"),
        F.count_if(~F.col("_is_row")).alias("_matches"),
    )


def _choose_salt_grid(cells: int, row_count: int, match_count: int) -> tuple[int, int]:
    """Choose each side's salt count to give ``cells`` salt pairs with minimal row replication."""
    lookup_salts = round(math.sqrt(cells * match_count / max(row_count, 1)))
    lookup_salts = max(1, min(lookup_salts, cells, match_count))
    return math.ceil(cells / lookup_salts), lookup_salts


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, [F.col(key).isNull() for key in keys])


def _scatter(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, so duplicates in different partitions hash apart."""
    is_hashable = not any(
        "map<" in dtype or "variant" in dtype for _, dtype in rows.dtypes
    )
    hash_input = rows["*"] if is_hashable else F.struct(rows["*"]).cast("string")
    return F.xxhash64(hash_input, F.spark_partition_id())
