"""Factor model lifecycle: training, persistence, refinement and deployment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.metrics import rmse
from reelwise.functions.ratings import RATING_COLUMNS
from reelwise.functions.splits import DEFAULT_HOLDOUT, Holdout
from reelwise.operators.alternation import AlternatingLeastSquares, FitMetrics
from reelwise.operators.factor_model import FactorModel, predict_with_models, infer_rank
from reelwise.operators.joins import skew_aware_join
from reelwise.operators.least_squares import REG_PARAM
from reelwise.operators.training import (
    EVALUATION_SETTINGS,
    NumberedRatings,
    Settings,
    fit,
    release_fits,
)
from reelwise.plans.intake import CheckedRatings
from reelwise.sources.published import Table
from reelwise.sources.scratch import materialize, scratch_scope
from reelwise.sources.tables import read_table, small_table

REFINEMENT_ITERATIONS = 10


def save_model(table: Table, model: FactorModel, metadata: Mapping) -> FactorModel:
    """Save the user and movie factors as one new version of ``table`` and reload the model."""
    table.replace(model.vectors(), {**metadata, "factor_rank": model.rank})
    return load_model(table)


def load_model(table: Table, version: int | None = None) -> FactorModel:
    """Load a saved model, defaulting to the latest version."""
    return FactorModel.from_vectors(
        table.read(version), table.notes(version)["factor_rank"]
    )


def run_training(
    ratings: CheckedRatings,
    output: str,
    settings: Settings = EVALUATION_SETTINGS,
    holdout: Holdout | None = None,
) -> FactorModel:
    """Fit a model on all ratings, or on the training set of ``holdout``, and save it as ``model``.

    If the latest saved model used the same ratings and settings, it is loaded instead.
    """
    table = Table(ratings.spark, f"{output}/model")
    metadata = {**settings.as_dict(), "trained_on": ratings.name(holdout)}
    if table.notes() == metadata:
        return load_model(table)
    train_df = ratings.rows.filter(holdout.trains()) if holdout else ratings.rows
    with scratch_scope(ratings.spark):
        model = save_model(table, NumberedRatings.of(train_df).fit(settings), metadata)
    release_fits(ratings.spark, ratings.n_rows)
    return model


def run_refinement(
    ratings: CheckedRatings,
    initial_factors: DataFrame,
    output: str,
    iterations: int = REFINEMENT_ITERATIONS,
    holdout: Holdout = DEFAULT_HOLDOUT,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Warm-start ALS from the given movie factors and return train and test RMSE per iteration.

    Ratings of movies missing from ``initial_factors`` are excluded. Each iteration is checkpointed
    as a table version under ``iterations``, so an interrupted job can resume. The final factors are
    saved as ``model``, and the metrics as ``convergence``.
    """
    spark = ratings.spark
    rank = infer_rank(initial_factors)
    run_params = {
        "trained_on": ratings.name(holdout),
        "started_from": initial_factors.agg(
            F.bit_xor(F.xxhash64("movie_id", "features"))
        ).first()[0],
        "reg_param": reg_param,
    }
    checkpoints = Table(
        spark, f"{output}/iterations/{'_'.join(map(str, run_params.values()))}"
    )
    ratings_df = skew_aware_join(
        ratings.rows, initial_factors.select("movie_id"), "movie_id", "left_semi"
    )
    ratings_df = materialize(ratings_df.withColumn("held_out", ~holdout.trains()))

    def get_movie_factors(iteration: int) -> DataFrame:
        return checkpoints.read(iteration) if iteration else initial_factors

    with AlternatingLeastSquares(ratings_df, rank, reg_param) as als:
        for n_completed in range(checkpoints.version(), iterations):
            with scratch_scope(spark):
                movie_factors, metrics = als.advance(get_movie_factors(n_completed))
                checkpoints.replace(movie_factors, metrics._asdict())

        user_factors = als.users_for(get_movie_factors(iterations - 1))
        model = FactorModel(user_factors, get_movie_factors(iterations), rank)
        save_model(
            Table(spark, f"{output}/model"),
            model,
            {**run_params, "max_iter": iterations},
        )
    curve = [
        (version, *FitMetrics(**checkpoints.notes(version)))
        for version in range(1, iterations + 1)
    ]
    schema = "round_no int, train_rmse double, test_rmse double, n_scored bigint"
    return Table(spark, f"{output}/convergence").replace(
        small_table(spark, curve, schema)
    )


class ModelRegistry:
    """Versioned ``models`` and a single-row ``in_service`` table pointing to the deployed version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.models = Table(spark, f"{folder}/models")
        self._in_service = Table(spark, f"{folder}/in_service")

    def register(self, model: FactorModel, metadata: Mapping) -> int:
        """Save a model as a new version without deploying it, and return the version number."""
        save_model(self.models, model, metadata)
        return self.models.version()

    def put_in_service(self, version: int) -> None:
        """Switch to a version in one step; switching to an earlier one rolls back."""
        if not 1 <= version <= self.models.version():
            raise ValueError(f"there is no model version {version}")
        pointer = small_table(self.spark, [(version,)], "version int")
        self._in_service.replace(pointer, {"version": version})

    def version_in_service(self) -> int | None:
        """Return the deployed version, or None if no model is deployed."""
        return self._in_service.notes().get("version")

    def model_in_service(self) -> FactorModel:
        """Load the currently deployed model."""
        version = self.version_in_service()
        if version is None:
            raise FileNotFoundError(f"no model of {self.models.path} is in service")
        return load_model(self.models, version)

    def adopt(self, model: FactorModel) -> None:
        """Register and deploy an external model if no model is deployed yet."""
        if self.version_in_service() is None:
            self.put_in_service(self.register(model, {"adopted": True}))


def read_factor_tables(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a model from the ``user_factors`` and ``movie_factors`` tables in ``data_dir``."""
    movie_factors = read_table(spark, data_dir, "movie_factors")
    return FactorModel(
        read_table(spark, data_dir, "user_factors"),
        movie_factors,
        infer_rank(movie_factors),
    )


def open_model(spark: SparkSession, path: str) -> FactorModel:
    """Load ``path`` as a saved model, a registry's deployed model or factor tables, in that order."""
    if (table := Table(spark, path)).version():
        return load_model(table)
    if (registry := ModelRegistry(spark, path)).version_in_service():
        return registry.model_in_service()
    return read_factor_tables(spark, path)


def run_promotion(
    ratings: CheckedRatings,
    later_ratings: DataFrame,
    registry: ModelRegistry,
    settings: Settings = EVALUATION_SETTINGS,
) -> DataFrame:
    """Train and register a candidate, promoting it only if it beats the deployed model's RMSE.

    Both are evaluated on the rows of ``later_ratings`` whose user and movie exist in both models.
    """
    candidate = fit(ratings.rows, settings)
    models = {"saved": registry.model_in_service(), "candidate": candidate}
    comparison = predict_with_models(
        materialize(later_ratings.select(*RATING_COLUMNS)), models
    ).agg(
        F.count("*").alias("n_scored"),
        rmse("saved").alias("saved_rmse"),
        rmse("candidate").alias("candidate_rmse"),
        F.coalesce(rmse("candidate") < rmse("saved"), F.lit(False)).alias("promoted"),
    )
    comparison = materialize(comparison)
    metrics = comparison.first().asDict()
    metadata = {**settings.as_dict(), "trained_on": ratings.name(), **metrics}
    version = registry.register(candidate, metadata)
    if metrics["promoted"]:
        registry.put_in_service(version)
    return comparison
