"""Load and prepare query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.factor_model import FactorModel
from reelwise.operators.feed import get_valid_rating_events
from reelwise.operators.quality import distinct_users, filter_valid_ratings
from reelwise.plans.intake import CheckedRatings, admit
from reelwise.plans.models import read_factor_tables
from reelwise.sources.scratch import new_folder
from reelwise.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported ratings with non-null IDs and an in-range value, keeping duplicates."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def start_job(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[CheckedRatings, str]:
    """Return validated ratings and a new output directory containing the validation report."""
    output_dir = new_folder(spark, job_name)
    return admit(read_table(spark, data_dir, "ratings"), output_dir), output_dir


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating feed."""
    return read_table(spark, data_dir, "rating_feed")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated rating events from the feed."""
    return get_valid_rating_events(feed(spark, data_dir))


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct target users for recommendations."""
    return distinct_users(read_table(spark, data_dir, "target_users"))


def saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the saved model from the factor tables in the data directory."""
    return read_factor_tables(spark, data_dir)


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with the saved model, excluding cold-start users and movies."""
    return saved_model(spark, data_dir).predict(ratings(spark, data_dir))
