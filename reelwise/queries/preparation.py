"""Ratings ingestion, validation, cleaning and indexing."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.adapters import purchases_to_ratings
from reelwise.operators.quality import audit
from reelwise.plans import preparation
from reelwise.plans.current_ratings import run_feed_merge
from reelwise.queries import inputs
from reelwise.queries.sql_parts import (
    CSV_LINES_CTE,
    LATEST_EVENTS_CTE,
    PARSED_LINES_CTE,
    VALID_RATINGS_CTE,
)
from reelwise.sources.csv_files import infer_columns, split_bodies_into_lines
from reelwise.sources.scratch import new_folder
from reelwise.sources.tables import read_table


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files and return each line as accepted or with a rejection reason."""
    lines = split_bodies_into_lines(read_table(spark, data_dir, "rating_files"))
    return preparation.ingest_lines(lines, new_folder(spark, "ingest"))


CSV_INGEST_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed"


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and inferred types of each source file to detect schema drift early."""
    return infer_columns(
        split_bodies_into_lines(read_table(spark, data_dir, "rating_files"))
    )


CSV_SCHEMA_REPORT_SQL = rf"""
WITH {CSV_LINES_CTE}, cells AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
        unnest(fields) AS field, line_no
    FROM lines JOIN headers USING (file_name) WHERE line <> '' AND len(fields) = len(names))
SELECT file_name, column_no, column_name, count(cell) AS n_values,
    CASE
        WHEN n_values = 0 THEN 'string'
        WHEN NOT bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'string'
        WHEN bool_or(contains(cell, '.')) THEN 'double'
        WHEN count(try_cast(cell AS INT)) = n_values THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) = n_values THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM (SELECT *, if(line_no > 1, nullif(field, ''), NULL) AS cell FROM cells)
GROUP BY file_name, column_no, column_name
"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with data quality issues that would break or bias training."""
    return audit(read_table(spark, data_dir, "ratings"))


RATINGS_QUALITY_AUDIT_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT count(*) AS n_rows, count(*) - count(user_id) AS null_user,
    count(*) - count(movie_id) AS null_movie, count(*) - count(rating) AS null_rating,
    count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5) AS off_scale,
    (SELECT count(*) FROM valid) AS n_valid,
    (SELECT count(*) FROM valid
        WHERE try_cast(user_id AS INT) IS NULL OR try_cast(movie_id AS INT) IS NULL) AS wide_id,
    (SELECT count(*) - count(DISTINCT (user_id, movie_id, rating)) FROM valid) AS extra_copies,
    (SELECT count(*) FROM (
        SELECT 1 FROM valid GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1)
    ) AS conflicting_pairs
FROM ratings
"""


def one_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deduplicated table with the mean rating for each user-movie pair."""
    return preparation.publish_clean_ratings(
        *inputs.start_job(spark, data_dir, "clean")
    )


ONE_RATING_PER_PAIR_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_rows,
    count(DISTINCT rating) > 1 AS is_conflict
FROM valid GROUP BY user_id, movie_id
"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the export and return the current rating for each user-movie pair."""
    ratings = inputs.ratings(spark, data_dir)
    feed = inputs.feed(spark, data_dir)
    output_dir = new_folder(spark, "current-ratings")
    return run_feed_merge(ratings, feed, output_dir, with_movie_totals=False).ratings()


_MERGED = f"""{VALID_RATINGS_CTE}, {LATEST_EVENTS_CTE},
starting AS (SELECT user_id, movie_id, avg(rating) AS rating FROM valid GROUP BY ALL),
merged AS (
    SELECT user_id, movie_id, rating, event_id FROM deciding WHERE NOT withdrawn
    UNION ALL
    SELECT *, NULL FROM starting ANTI JOIN deciding USING (user_id, movie_id))"""

RATINGS_UPSERT_SQL = f"WITH {_MERGED} SELECT * FROM merged"


def movie_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean before and after an incremental feed merge."""
    ratings = inputs.ratings(spark, data_dir)
    feed = inputs.feed(spark, data_dir)
    return run_feed_merge(
        ratings, feed, new_folder(spark, "movie-summary")
    ).movie_drift()


MOVIE_SUMMARY_REFRESH_SQL = f"""
WITH {_MERGED}
SELECT movie_id, count(earlier) AS n_before, avg(earlier) AS avg_before,
    count(later) AS n_after, avg(later) AS avg_after
FROM (
    SELECT movie_id, rating AS earlier, NULL AS later FROM starting
    UNION ALL SELECT movie_id, NULL, rating FROM merged)
GROUP BY movie_id
"""


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense index of the exported IDs, then extend it with new IDs from the feed."""
    output_dir = new_folder(spark, "id-index")
    preparation.extend_id_index(read_table(spark, data_dir, "ratings"), output_dir)
    return preparation.extend_id_index(inputs.feed(spark, data_dir), output_dir)


ID_INDEX_SQL = """
WITH ids AS (
    SELECT unnest(['user', 'movie']) AS side, unnest([user_id, movie_id]) AS source_id, in_feed
    FROM (
        SELECT user_id, movie_id, false AS in_feed FROM ratings
        UNION ALL SELECT user_id, movie_id, true FROM rating_feed))
SELECT side, source_id,
    row_number() OVER (PARTITION BY side ORDER BY min(in_feed), source_id)::INT - 1 AS dense_id,
    min(in_feed) AS is_added
FROM ids WHERE source_id IS NOT NULL GROUP BY side, source_id
"""


def text_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add integer viewer and title indices to the imported ratings for training."""
    imported_ratings = read_table(spark, data_dir, "imported_ratings")
    return preparation.index_text_keys(imported_ratings, new_folder(spark, "text-keys"))


TEXT_KEY_INDEX_SQL = """
SELECT viewer, title, rating, dense_rank() OVER (ORDER BY viewer)::INT - 1 AS user_index,
    dense_rank() OVER (ORDER BY title)::INT - 1 AS movie_index
FROM imported_ratings WHERE viewer IS NOT NULL AND title IS NOT NULL AND rating BETWEEN 0.5 AND 5
"""


def ratings_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order line items to customer-part ratings based on the quantity purchased."""
    line_items, orders = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders")
    )
    return purchases_to_ratings(line_items, orders)


RATINGS_FROM_PURCHASES_SQL = """
SELECT o_custkey AS user_id, l_partkey AS movie_id, ceil(max(l_quantity) / 10)::INT AS rating
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity BETWEEN 1 AND 50
GROUP BY o_custkey, l_partkey
"""
