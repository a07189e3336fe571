"""Streaming inference jobs: rating scoring, error monitoring and recommendation serving."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.metrics import classification_metrics, confusion_counts
from reelwise.functions.ratings import RATING_COLUMNS
from reelwise.operators.evaluation import error_sums, errors_from_sums
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.feed import (
    add_to_totals,
    get_valid_rating_events,
    deduplicate_by_key,
)
from reelwise.operators.popularity import popularity_ranking
from reelwise.operators.serving import answer_requests
from reelwise.operators.vector_search import Catalogue
from reelwise.sources.published import Table
from reelwise.streaming.job import StreamJob


class EventScoring(StreamJob):
    """Appends each incoming rating to ``scores`` with its prediction or the reason it has none."""

    def __init__(self, spark: SparkSession, output: str, model: FactorModel) -> None:
        super().__init__(spark, output)
        self.model = model
        self.scores = self.table("scores")

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_valid_rating_events(stream).select("event_id", *RATING_COLUMNS)

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        return {self.scores: self.model.for_pairs(batch).score(batch)}

    def result(self) -> DataFrame:
        return self.scores.read()


class DailyError(StreamJob):
    """Maintains the model's daily error, precision and recall in ``days``.

    The table stores the sums behind each metric, so late events update their day incrementally.
    """

    def __init__(self, spark: SparkSession, output: str, model: FactorModel) -> None:
        super().__init__(spark, output)
        self.model = model
        self.days = self.table("days", key=("rated_day",))

    def transform(self, stream: DataFrame) -> DataFrame:
        rated_day = F.to_date("rated_at").alias("rated_day")
        return get_valid_rating_events(stream).select(rated_day, *RATING_COLUMNS)

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        scores_by_day = self.model.for_pairs(batch).score(batch).groupBy("rated_day")
        sums = scores_by_day.agg(
            F.count("*").alias("n_events"), *error_sums(), *confusion_counts()
        )
        if self.days.version():
            sums = add_to_totals(self.days.find(sums), sums, self.days.key)
        return {
            self.days: sums.withColumns(errors_from_sums() | classification_metrics())
        }

    def result(self) -> DataFrame:
        return self.days.read().select(
            "rated_day",
            "n_events",
            "n_scored",
            "rmse",
            "mae",
            "precision_score",
            "recall_score",
        )


class RequestServing(StreamJob):
    """Appends one response per request to ``answers``. Builds the movie catalogue once per job."""

    input_table = "rec_requests"
    arrival_column = "requested_at"

    def __init__(
        self, spark: SparkSession, output: str, model: FactorModel, ratings: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.model = model
        self.movies = Catalogue(model.movies, "movie_id")
        self.ranking = popularity_ranking(ratings)
        self.answers = self.table("answers")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_key(stream, "request_id")

    def updates(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        user_factors = self.model.for_users(batch).users
        return {
            self.answers: answer_requests(
                batch, user_factors, self.movies, self.ranking
            )
        }

    def result(self) -> DataFrame:
        return self.answers.read()
