"""Streaming ingestion of rating CSV files from a watched folder."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelwise.functions.ratings import STATUS_OK
from reelwise.operators.frames import union_all
from reelwise.plans.preparation import IngestTables
from reelwise.sources import csv_files
from reelwise.sources.deliveries import write_as_files
from reelwise.sources.published import Table
from reelwise.sources.scratch import materialize
from reelwise.streaming.job import StreamJob


class CsvFolderLoader(StreamJob):
    """Ingests each new CSV file once into ``ratings`` and ``quarantine``, and records a receipt.

    Files must be added atomically, for example by a rename.
    """

    input_table = "rating_files"
    arrival_column = "delivered_at"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.loaded = IngestTables(spark, output)
        self.receipts = self.table(
            "receipts",
            schema="file_name string, n_accepted bigint, n_rejected bigint, avg_rating double",
        )
        self._arrived: DataFrame | None = None

    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return reader.text(inbox, lineSep="\n")

    def deliver(self, rows: DataFrame, inbox: str) -> None:
        write_as_files(rows, inbox)

    def transform(self, stream: DataFrame) -> DataFrame:
        return csv_files.with_file_metadata(
            stream, _decode_file_name(F.col("_metadata.file_name"))
        )

    def publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Empty files add no rows to the batch but still need a receipt.
        file_name = _decode_file_name(F.substring_index("path", "/", -1))
        self._arrived = self.files_of_batch(batch_id).select(file_name)
        super().publish_batch(csv_files.with_scan_position(batch), batch_id)

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        parsed_df = materialize(
            csv_files.parse_ratings(csv_files.assign_line_numbers(batch))
        )
        receipts_df = (
            union_all([parsed_df, self._arrived])
            .groupBy("file_name")
            .agg(
                F.count_if(F.col("status") == STATUS_OK).alias("n_accepted"),
                F.count_if(F.col("status") != STATUS_OK).alias("n_rejected"),
                F.avg("rating").alias("avg_rating"),
            )
        )
        return {**self.loaded.shares(parsed_df), self.receipts: receipts_df}

    def result(self) -> DataFrame:
        return self.receipts.read()


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a URI-encoded file name from Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
