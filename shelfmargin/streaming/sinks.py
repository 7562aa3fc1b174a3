"""Exactly-once delivery of micro-batches to warehouse tables.

On restart, Spark replays the last uncommitted batch with the same batch ID. That ID is used as the
warehouse load ID, so a table that has already committed the batch skips it.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmargin.scratch import scratch_scope
from shelfmargin.session import create_small_df
from shelfmargin.sources.files import FileSystem
from shelfmargin.sources.store import TableError
from shelfmargin.sources.table_log import TableLayout
from shelfmargin.sources.warehouse import Warehouse

# Without a watermark, state is never evicted, so it must be stored on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamTarget:
    """The sink table of a streaming query. Its checkpoint is stored in the same warehouse.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available data
    and stops.
    """

    warehouse: Warehouse
    table: str
    interval: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.root}/_checkpoints/{self.table}"

    def read(self) -> DataFrame:
        return self.warehouse.read(self.table)

    def prepare(
        self, template_df: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Create an empty table if needed, so it can be read before any data arrives.

        Raise TableError if a previous run left only the table or only the checkpoint, since
        resuming with just one of them would silently lose rows.
        """
        spark = self.warehouse.spark
        has_checkpoint = FileSystem(spark).exists(self.checkpoint)
        if self.warehouse.has_load(self.table, 0) and not has_checkpoint:
            raise TableError(
                f"{self.table} was streamed to, but {self.checkpoint} is gone"
            )
        if not self.warehouse.exists(self.table):
            if has_checkpoint:
                raise TableError(f"{self.checkpoint} belongs to a table that is gone")
            self.warehouse.create(
                self.table, create_small_df(spark, [], template_df.schema), layout
            )

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each cached micro-batch and its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                with scratch_scope(self.warehouse.spark):
                    write_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _apply_default_settings(df.sparkSession, _STATE_STORE_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def start_upserts(
        self,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> StreamingQuery:
        """Upsert a streaming aggregate, keeping one row per key and writing only changed keys."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A replayed batch must still be fully evaluated, or its state would not be committed.
            if batch_df.count():
                self.warehouse.merge(self.table, batch_df, keys, batch_id)

        self.prepare(aggregated_df, TableLayout(partition_by))
        return self.start(aggregated_df, upsert_batch, "update")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set; a query copies them when it starts."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
