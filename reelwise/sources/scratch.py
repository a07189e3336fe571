"""Scratch space in shared storage, so intermediate results survive executor loss.

All data goes in one new folder under ``spark.checkpoint.dir``. Only folders allocated by this
module are ever deleted: when their scope exits or, at the latest, when the application ends.
"""

import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwise.session import default_settings, is_local
from reelwise.sources import files

RELEASE_INTERVAL_SECONDS = 15

_application_folders: dict[tuple[str, str | None], str] = {}
_released_at: dict[str, float] = {}
_lock = threading.RLock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (sc.applicationId, configured_dir)
    with _lock:
        if cache_key not in _application_folders:
            base_dir = (
                configured_dir or sc.getCheckpointDir() or _get_local_temp_dir(spark)
            )
            folder = f"{base_dir.rstrip('/')}/reelwise-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to scratch space so MLlib can truncate lineage."""
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(
                f"{_get_application_folder(spark)}/checkpoints"
            )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders allocated inside the block."""
    folder = new_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_folder(spark, folder)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return default_settings(spark, cleanup_conf)


def release_unused(spark: SparkSession) -> None:
    """Trigger a driver GC so Spark cleans up unreferenced shuffle files and cached blocks.

    Spark only detects these during garbage collection, which it otherwise forces every 30 minutes.
    """
    _released_at[spark.sparkContext.applicationId] = time.monotonic()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def releasing_unused(spark: SparkSession) -> Iterator[None]:
    """Call `release_unused` periodically during the block; overlapping blocks share the calls."""
    app_id = spark.sparkContext.applicationId
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(RELEASE_INTERVAL_SECONDS):
            if (
                time.monotonic() - _released_at.get(app_id, 0)
                >= RELEASE_INTERVAL_SECONDS
            ):
                release_unused(spark)

    cleanup_thread = threading.Thread(target=run_cleanup_loop, daemon=True)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()


def _write_and_read(frame: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    # By default Parquet buffers 100 rows before checking the page size, however large the rows are.
    frame.write.option("parquet.page.size.row.check.min", 1).parquet(folder)
    return reader.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch space and read it back, using the ``reader`` session if given.

    This truncates lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    reader = reader or frame.sparkSession
    return _write_and_read(frame, new_folder(reader, "step"), reader)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of the block and delete its files on exit."""
    folder = new_folder(frame.sparkSession, "step")
    try:
        yield _write_and_read(frame, folder, frame.sparkSession)
    finally:
        _delete_folder(frame.sparkSession, folder)


class LoopState:
    """Materializes each iteration's state and deletes that of the previous iteration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_folder(spark, "loop")
        self._steps = 0

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize the next state. DataFrames that read the previous state become invalid."""
        state_df = _write_and_read(
            frame, f"{self._folder}/{self._steps + 1}", self._spark
        )
        _delete_folder(self._spark, f"{self._folder}/{self._steps}")
        self._steps += 1
        return state_df
