"""Split recorded logs into batches and files for backfills and replays."""

from urllib.parse import urlsplit

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches
from reelwise.sources import files

N_DELIVERIES = 3
SAFE_FILE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_.-]{0,199}\.csv\z"
# Map Hadoop URI schemes to their pyarrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int = N_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` equal time intervals of ``arrival_col``, earliest first."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts == max_ts or n_batches == 1:
        return [df]
    split_times = [
        min_ts + (max_ts - min_ts) * i / n_batches for i in range(1, n_batches)
    ]
    bounds = [F.lit(ts.isoformat()).cast("timestamp_ntz") for ts in split_times]
    arrival = F.col(arrival_col)
    inner_conditions = [
        (arrival >= start) & (arrival < end) for start, end in zip(bounds, bounds[1:])
    ]
    return [
        df.filter(condition)
        for condition in (arrival < bounds[0], *inner_conditions, arrival >= bounds[-1])
    ]


def safe_file_name() -> Column:
    """Return ``file_name`` if it is a portable, non-hidden CSV name, otherwise a hash of it."""
    name = F.col("file_name")
    hashed_name = F.concat(F.sha2(name, 256), F.lit(".renamed"))
    return F.when(name.rlike(SAFE_FILE_NAME_PATTERN), name).otherwise(hashed_name)


def write_as_files(deliveries: DataFrame, folder: str) -> None:
    """Write each ``body`` to ``folder`` from the executors, named by `safe_file_name`.

    Files are committed by rename, so a streaming reader never sees a partial file and task retries
    are idempotent. The folder must be on a file system that pyarrow can write to.
    """
    files.make_folder(deliveries.sparkSession, folder)
    parsed_uri = urlsplit(files.full_uri(deliveries.sparkSession, folder))
    uri = parsed_uri._replace(
        scheme=ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
    ).geturl()

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    output_files = deliveries.select(safe_file_name().alias("name"), "body")
    output_files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
