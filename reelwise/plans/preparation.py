"""Jobs that transform raw data into input tables for training and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import STATUS_OK, RATING_COLUMNS, is_in_rating_range
from reelwise.functions.splits import COMPARISON_HOLDOUTS, DEFAULT_HOLDOUT, Holdout
from reelwise.operators import splitting
from reelwise.operators.frames import union_all
from reelwise.operators.indexing import INDEX_SCHEMA, index_new_ids, assign_dense_ids
from reelwise.operators.joins import skew_aware_join, skew_aware_join_all
from reelwise.operators.quality import collapse_pairs
from reelwise.plans.intake import CheckedRatings
from reelwise.session import run_concurrently
from reelwise.sources.csv_files import parse_ratings
from reelwise.sources.published import Table, merge_all, publish
from reelwise.sources.scratch import materialize, scratch_scope
from reelwise.sources.tables import SCHEMAS

MAX_FILES_IN_ERROR = 5

_RECEIPT_SCHEMA = "file_name string, digest bigint"


class IngestTables:
    """Target tables for CSV ingestion: typed ``ratings`` and a ``quarantine`` for invalid lines."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        lineage_schema = "file_name string, line_no bigint"
        self.ratings = Table(
            spark, f"{output}/ratings", schema=f"{lineage_schema}, {SCHEMAS['ratings']}"
        )
        self.quarantine = Table(
            spark,
            f"{output}/quarantine",
            schema=f"{lineage_schema}, status string, text string",
        )

    def shares(self, parsed: DataFrame) -> dict[Table, DataFrame]:
        """Split parsed lines into valid and invalid rows, keyed by target table."""
        is_valid = F.col("status") == STATUS_OK
        return {
            self.ratings: parsed.filter(is_valid).select(
                "file_name", "line_no", *RATING_COLUMNS
            ),
            self.quarantine: parsed.filter(~is_valid).drop(*RATING_COLUMNS),
        }

    def all_lines(self) -> DataFrame:
        """Return every ingested line with its status and, if valid, its parsed values."""
        valid_lines = self.ratings.read().withColumn("status", F.lit(STATUS_OK))
        lines = union_all([valid_lines, self.quarantine.read()])
        return lines.select("file_name", "line_no", "status", *RATING_COLUMNS)


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Ingest lines from CSV files and return all lines ingested so far.

    Each file's checksum is recorded first, and the entire load is rejected if a previously seen
    file has changed. A file is written to each table atomically, and each table skips files it
    already contains, so reruns are idempotent and complete an interrupted load.
    """
    spark = lines.sparkSession
    tables = IngestTables(spark, output)

    def exclude_ingested_files(table: Table, df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, table.read().select("file_name").distinct(), "file_name", "left_anti"
        )

    with scratch_scope(spark):
        _record_file_receipts(
            lines, Table(spark, f"{output}/digests", schema=_RECEIPT_SCHEMA)
        )
        rows_by_table = tables.shares(materialize(parse_ratings(lines)))
        merge_all(
            {
                table: exclude_ingested_files(table, df)
                for table, df in rows_by_table.items()
            }
        )
    return tables.all_lines()


def _record_file_receipts(lines: DataFrame, digest_table: Table) -> None:
    digest = F.bit_xor(
        F.when(F.col("text") != "", F.xxhash64("line_no", "text")).otherwise(0)
    )
    existing = digest_table.read().withColumnRenamed("digest", "earlier")
    incoming = lines.groupBy("file_name").agg(digest.alias("digest"))
    incoming = materialize(incoming.join(existing, "file_name", "left"))
    if changed := incoming.filter(F.col("digest") != F.col("earlier")).take(
        MAX_FILES_IN_ERROR
    ):
        names = ", ".join(row.file_name for row in changed)
        raise ValueError(
            f"loaded before with other lines; deliver under a new name: {names}"
        )
    digest_table.merge(incoming.filter(F.isnull("earlier")).drop("earlier"))


def publish_clean_ratings(ratings: CheckedRatings, output: str) -> DataFrame:
    """Deduplicate by user and movie, overwrite the ``ratings`` table and return the written rows."""
    return Table(ratings.spark, f"{output}/ratings").replace(
        collapse_pairs(ratings.rows)
    )


def extend_id_index(df: DataFrame, output: str) -> DataFrame:
    """Index the ids in ``df`` that are missing from ``id_index``, and return the full index.

    The first call creates the index; ids from later calls are marked ``is_added``.
    """
    index = Table(df.sparkSession, f"{output}/id_index", schema=INDEX_SCHEMA)
    with scratch_scope(df.sparkSession):
        new_ids = index_new_ids(index.read(), df)
        index.merge(new_ids.withColumn("is_added", F.lit(index.version() > 0)))
    return index.read()


def index_text_keys(imported: DataFrame, output: str) -> DataFrame:
    """Publish integer id mappings for ``viewers`` and ``titles``; return valid rows with both ids."""
    valid_df = imported.dropna(subset=["viewer", "title"]).filter(
        is_in_rating_range(F.col("rating"))
    )
    keys = {"viewers": ("viewer", "user_index"), "titles": ("title", "movie_index")}
    id_mappings = run_concurrently(
        valid_df.sparkSession,
        lambda key: assign_dense_ids(valid_df, *key),
        keys.values(),
    )
    published = publish(output, dict(zip(keys, id_mappings)))
    indexed = skew_aware_join_all(
        valid_df, {"viewer": published["viewers"], "title": published["titles"]}
    )
    return indexed.select("viewer", "title", "rating", "user_index", "movie_index")


def publish_splits(
    ratings: DataFrame, output: str, holdouts: Sequence[Holdout] = COMPARISON_HOLDOUTS
) -> DataFrame:
    """Publish a train and a test table per split, and their ``sizes``.

    Returns the written rows with their train/test label for every split.
    """
    labelled = splitting.with_split_labels(ratings, holdouts)
    tables = {
        f"{column}_{label}": labelled.filter(F.col(column) == label)
        for column in map(splitting.side_column, holdouts)
        for label in ("train", "test")
    }
    published = publish(
        output, {**tables, "sizes": splitting.compute_split_sizes(ratings, holdouts)}
    )
    first_split = splitting.side_column(holdouts[0])
    return published[f"{first_split}_train"].union(published[f"{first_split}_test"])


def publish_folds(
    ratings: DataFrame, output: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Publish the training rows with their fold as ``folds``, and return a summary of each fold."""
    folds = Table(ratings.sparkSession, f"{output}/folds")
    return splitting.summarize_folds(
        folds.replace(splitting.assign_training_folds(ratings, holdout))
    )
