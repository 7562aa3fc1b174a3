"""Run pipeline stages whose outputs persist across applications, so long runs can be resumed.

Each output is written atomically to a warehouse table, with lineage metadata recording the upstream
versions it was built from. An output is reused only while its lineage still matches.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.llm.base.steps import freeing_shuffles
from shelfmargin.operators.combining import union_all
from shelfmargin.scratch import scratch_scope
from shelfmargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    warehouse: Warehouse,
    input_version: str,
) -> DataFrame:
    """Run the stages in order, skipping those already completed for this ``input_version``.

    Rerunning a stage invalidates all downstream stages. A stage's intermediate tables are deleted
    as soon as its output is written.
    """
    spark, lineage = warehouse.spark, input_version
    for name, stage in stages:
        notes = {"made_from": lineage}
        is_current = warehouse.exists(name) and warehouse.version(name).notes == notes
        if not is_current:
            with scratch_scope(spark), freeing_shuffles(spark):
                warehouse.replace(name, stage(spark, docs, data_dir), notes=notes)
        version = warehouse.version(name)
        log.info(
            "%s: %s %d rows", name, "reused" if is_current else "stored", version.rows
        )
        docs = warehouse.read(name)
        lineage = f"{lineage}, {name} {version.number}"
    return docs


def compute_files_digest(*dfs: DataFrame) -> str:
    """Return a digest of the paths, sizes and modification times of the source files."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = union_all(
        df.select(F.xxhash64(*metadata_cols).alias("file")) for df in dfs
    )
    return str(file_hashes.distinct().agg(F.bit_xor("file")).first()[0])
