"""Versioned output tables with atomic, crash-safe commits.

Each write puts Parquet files in a new folder (a part), then adds a numbered manifest under
``_versions`` that lists the table's current parts. Readers use the latest manifest, so they never
see uncommitted data. Nothing is overwritten or deleted, so every earlier version stays readable.
Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.session import run_concurrently, task_count
from reelwise.sources import files
from reelwise.sources.tables import small_table

MAX_PARTS = 12


class Table:
    """A versioned table. Upserts require ``key``; ``schema`` allows reads before the first write.

    A ``bucketed`` table partitions its large parts by a hash of the key, one bucket per task, so
    that `find` scans only the buckets that can contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = schema
        self._bucketed = bucketed
        self._latest_seen: int | None = None

    def version(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        latest = self._latest_seen
        if latest is None:
            latest = files.count_entries(self.spark, f"{self.path}/_versions")
        while files.exists(self.spark, self._record_path(latest + 1)):
            latest += 1
        self._latest_seen = latest
        return latest

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        manifest = self._record(version)
        if manifest:
            return self._combine(manifest, manifest["parts"])
        if self._schema is None or version:
            raise FileNotFoundError(f"no such table or version at {self.path}")
        return small_table(self.spark, [], self._schema)

    def find(
        self,
        lookup_df: DataFrame,
        on: Sequence[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Return the rows matching ``lookup_df`` on the key, or on the key subset ``on``.

        Parts are filtered before they are merged, so a small lookup avoids shuffling the table.
        The lookup columns must have the same types as the table's key columns.
        """
        manifest = self._record(version)
        on = list(on or self.key)
        keys = lookup_df.select(*on).distinct()
        if not manifest:
            return self.read(version).join(keys, on, "left_semi")
        parts = (
            self._narrowed(manifest["parts"], keys)
            if on == self.key
            else manifest["parts"]
        )
        if len(parts) == 1:
            return self._scan(manifest, parts).join(keys, on, "left_semi")
        return _get_latest_records(
            self._aged(manifest, parts).join(keys, on, "left_semi"), self.key
        )

    def changes(self, version: int) -> DataFrame:
        """Return only the rows written by the commit that created ``version``."""
        manifest = self._record(version)
        return self._scan(manifest, [manifest["written"]])

    def notes(self, version: int | None = None) -> dict:
        """Return the writer-supplied metadata for ``version`` (default: latest)."""
        return self._record(version).get("notes", {})

    def has_batch(self, batch: int | None) -> bool:
        """Return whether ``batch`` has already been merged. Batch IDs increase from 0."""
        return batch is not None and batch <= self._record().get("last_batch", -1)

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the committed data."""
        self._commit(rows, keep_parts=False, notes=notes)
        return self.read()

    def merge(
        self, rows: DataFrame, batch: int | None = None, notes: Mapping | None = None
    ) -> None:
        """Upsert ``rows`` if the table has a key; otherwise append them.

        Only ``rows`` are written, so the cost scales with the batch rather than the table. For an
        upsert they must be unique by key. An already merged ``batch`` is skipped, and an empty
        write with no batch ID or notes adds no version to an existing table.
        """
        if not self.has_batch(batch):
            self._commit(rows, keep_parts=True, batch=batch, notes=notes)

    def _record(self, version: int | None = None) -> dict:
        resolved_version = self.version() if version is None else version
        return files.read_json(self.spark, self._record_path(resolved_version)) or {}

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _commit(
        self,
        rows: DataFrame,
        keep_parts: bool,
        batch: int | None = None,
        notes: Mapping | None = None,
    ) -> None:
        version = self.version() + 1
        previous = self._record(version - 1) if keep_parts else {}
        if (
            previous
            and _parse_schema(previous).simpleString() != rows.schema.simpleString()
        ):
            raise ValueError(f"{self.path} does not have the columns {rows.dtypes}")
        new_part = self._write_part(rows, version, is_large=not previous)
        if (
            previous
            and batch is None
            and not notes
            and self._scan(previous, [new_part]).isEmpty()
        ):
            return
        manifest = {
            "schema": rows.schema.jsonValue(),
            "key": previous.get("key") or self.key,
            "written": new_part,
            "parts": [*previous.get("parts", []), new_part],
            "last_batch": previous.get("last_batch", -1) if batch is None else batch,
            "notes": {**previous.get("notes", {}), **(notes or {})},
        }
        if len(manifest["parts"]) > MAX_PARTS:
            manifest["parts"] = self._compacted(manifest, version)
        files.create_json(self.spark, self._record_path(version), manifest)

    def _write_part(self, rows: DataFrame, version: int, is_large: bool) -> dict:
        name = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        folder, n_buckets = f"{self.path}/{name}", None
        if self._bucketed and is_large:
            n_buckets = task_count(self.spark)
            bucketed_df = rows.withColumn("bucket_", self._bucket(n_buckets))
            bucketed_df.hint("rebalance", "bucket_").write.partitionBy(
                "bucket_"
            ).parquet(folder)
        else:
            rows.write.parquet(folder)
        size = files.size_in_bytes(self.spark, folder)
        return {"folder": name, "bytes": size, "n_buckets": n_buckets}

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(n_buckets))

    def _narrowed(self, parts: list[dict], keys: DataFrame) -> list[dict]:
        """Prune each bucketed part to the ``subfolders`` that can contain ``keys``."""

        @cache
        def get_bucket_dirs(n_buckets: int) -> set[str]:
            buckets = keys.select(self._bucket(n_buckets)).distinct().collect()
            return {f"bucket_={bucket}" for (bucket,) in buckets}

        def prune_buckets(part: dict) -> dict:
            existing = files.subfolder_names(
                self.spark, f"{self.path}/{part['folder']}"
            )
            return {
                **part,
                "subfolders": get_bucket_dirs(part["n_buckets"]).intersection(existing),
            }

        return [
            prune_buckets(part) if part.get("n_buckets") else part for part in parts
        ]

    def _compacted(self, manifest: dict, version: int) -> list[dict]:
        """Compact the newest parts into one, stopping at a part larger than their combined size."""
        parts = manifest["parts"]
        start = len(parts) - 2
        while start and parts[start - 1]["bytes"] <= sum(
            part["bytes"] for part in parts[start:]
        ):
            start -= 1
        compacted_df = self._combine(manifest, parts[start:]).hint("rebalance")
        return [*parts[:start], self._write_part(compacted_df, version, is_large=True)]

    def _scan(self, manifest: dict, parts: list[dict]) -> DataFrame:
        folders = [
            f"{self.path}/{part['folder']}/{subfolder}"
            for part in parts
            for subfolder in part.get("subfolders", [""])
        ]
        reader = self.spark.read.schema(_parse_schema(manifest))
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _aged(self, manifest: dict, parts: list[dict]) -> DataFrame:
        """Union ``parts``, adding an ``_age`` column that is 0 for the newest part."""
        scans = (self._scan(manifest, [part]) for part in reversed(parts))
        scans_with_age = (
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(scans)
        )
        return reduce(DataFrame.union, scans_with_age)

    def _combine(self, manifest: dict, parts: list[dict]) -> DataFrame:
        """Return the latest row per key. The oldest, largest part is only anti-joined."""
        key = manifest["key"]
        if not key or len(parts) == 1:
            return self._scan(manifest, parts)
        updates_df = self._aged(manifest, parts[1:])
        unchanged_df = self._scan(manifest, parts[:1]).join(
            updates_df, key, "left_anti"
        )
        return _get_latest_records(updates_df, key).unionByName(unchanged_df)


def _parse_schema(manifest: dict) -> StructType:
    return StructType.fromJson(manifest["schema"])


def _get_latest_records(df: DataFrame, key: list[str]) -> DataFrame:
    row = F.struct(*df.drop("_age").columns)
    return df.groupBy(*key).agg(F.min_by(row, "_age").alias("_row")).select("_row.*")


def find_tables(spark: SparkSession, path: str) -> Iterator[Table]:
    """Yield the table at ``path`` or, if there is none, all tables nested under it."""
    names = files.subfolder_names(spark, path)
    if "_versions" in names:
        yield Table(spark, path)
        return
    for name in names:
        if not name.startswith("_"):
            yield from find_tables(spark, f"{path}/{name}")


def publish(folder: str, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Concurrently replace one table per report under ``folder`` and return the committed data."""
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str) -> DataFrame:
        return Table(spark, f"{folder}/{name}").replace(reports[name])

    return dict(zip(reports, run_concurrently(spark, write_report, reports)))


def merge_all(
    updates: Mapping[Table, DataFrame],
    batch: int | None = None,
    notes: Mapping | None = None,
) -> None:
    """Merge updates into multiple tables concurrently."""
    spark = next(iter(updates)).spark
    run_concurrently(
        spark, lambda table: table.merge(updates[table], batch, notes), updates
    )
