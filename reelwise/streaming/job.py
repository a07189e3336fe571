"""Base class for streaming jobs: file source, checkpointing and exactly-once writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelwise.session import SHUFFLE_PARTITIONS, default_settings, task_count
from reelwise.sources import files
from reelwise.sources.deliveries import N_DELIVERIES, split_by_arrival_time
from reelwise.sources.published import Table, merge_all
from reelwise.sources.scratch import materialize, scratch_scope
from reelwise.sources.tables import SCHEMAS

# Events are deduplicated however late they arrive, so a watermark must not evict their IDs. State
# therefore grows with the feed, and RocksDB keeps it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark uses 200 state partitions and one listing task per file in a batch.
TASK_COUNT_SETTINGS = (
    SHUFFLE_PARTITIONS,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
FILES_PER_BATCH = 10_000
# By default Spark silently ignores files over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that reads new files from a folder and updates tables under ``output``.

    On restart, Spark replays any unfinished batch from the checkpoint. Each table tracks the
    batches it has committed, so the retry completes the remaining writes without duplicates.
    """

    input_table = "rating_feed"
    arrival_column = "received_at"
    output_mode = "append"
    merges_in_order = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        """Return the rows to merge into each table for one transformed micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @contextmanager
    def running(
        self, inbox: str, interval: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Stream ``inbox`` during the block, triggering every ``interval`` or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        parallelism_conf = dict.fromkeys(
            TASK_COUNT_SETTINGS, str(task_count(self.spark))
        )
        with default_settings(self.spark, STATE_SETTINGS | parallelism_conf):
            reader = self.spark.readStream.options(
                maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=MAX_FILE_AGE
            )
            query = (
                self.transform(self.read(reader, inbox))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output}/_checkpoint")
                .foreachBatch(self.publish_batch)
                .trigger(**trigger)
                .start()
            )
            try:
                yield query
            finally:
                query.stop()

    def run(self, inbox: str, interval: str | None = None) -> None:
        """Process files added since the last run, and keep polling if ``interval`` is set."""
        with self.running(inbox, interval) as query:
            query.awaitTermination()

    def replay(
        self,
        log_df: DataFrame,
        inbox: str | None = None,
        n_deliveries: int = N_DELIVERIES,
    ) -> DataFrame:
        """Backfill from a recorded log and return the result.

        The log is split by arrival time into deliveries that are written to ``inbox`` (default:
        ``<output>/inbox``). After each delivery the job resumes from its checkpoint, processes the
        new files and stops, like a scheduled run.
        """
        inbox = inbox or f"{self.output}/inbox"
        for delivery_df in split_by_arrival_time(
            log_df, self.arrival_column, n_deliveries
        ):
            self.deliver(delivery_df, inbox)
            self.run(inbox)
        return self.result()

    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Read the files in ``inbox`` as a stream with an explicit schema."""
        return reader.schema(SCHEMAS[self.input_table]).parquet(inbox)

    def deliver(self, rows: DataFrame, inbox: str) -> None:
        """Write recorded rows to ``inbox`` in the format that `read` expects."""
        rows.write.mode("append").parquet(inbox)

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables.

        Materializing the batch first runs its stateful operators only once and moves the remaining
        work to the job's own session, where AQE can choose join strategies and handle skewed keys.
        """
        stream_id = files.read_json(self.spark, f"{self.output}/_checkpoint/metadata")[
            "id"
        ]
        notes = {"stream": stream_id}
        with scratch_scope(self.spark):
            updates = self.updates(materialize(batch, reader=self.spark))
            # A new checkpoint restarts batch IDs at 0, so its batches would be skipped as retries.
            if any(
                table.notes().get("stream", stream_id) != stream_id for table in updates
            ):
                raise RuntimeError(
                    f"the tables of {self.output} belong to another checkpoint"
                )
            if self.merges_in_order:
                for table, rows in updates.items():
                    table.merge(rows, batch_id, notes)
            else:
                merge_all(updates, batch_id, notes)

    def table(self, name: str, **table_options) -> Table:
        """Return the output table ``name``, passing ``table_options`` to `Table`."""
        return Table(self.spark, f"{self.output}/{name}", **table_options)

    def files_of_batch(self, batch_id: int) -> DataFrame:
        """Read the ``path`` of every file in a batch from the checkpoint, including empty files."""
        checkpoint = f"{self.output}/_checkpoint"

        def read_end_offset(batch: int) -> int:
            offsets = files.read_text(self.spark, f"{checkpoint}/offsets/{batch}")
            return json.loads(offsets.splitlines()[-1])["logOffset"]

        first = read_end_offset(batch_id - 1) + 1 if batch_id else 0
        last = read_end_offset(batch_id)
        log_paths = [
            f"{checkpoint}/sources/0/{{{n},{n}.compact}}"
            for n in range(first, last + 1)
        ]
        source_log_df = self.spark.read.schema("path string, batchId bigint").json(
            log_paths
        )
        return source_log_df.filter(F.col("batchId").between(first, last)).select(
            "path"
        )
