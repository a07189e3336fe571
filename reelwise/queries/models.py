"""Factor model training, evaluation, tuning, refinement and recommendation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.least_squares import fold_in
from reelwise.operators.vector_search import flatten
from reelwise.plans import assessment, models, recommendations, tuning
from reelwise.plans.study import Study
from reelwise.queries import inputs
from reelwise.sources.scratch import new_folder
from reelwise.sources.tables import read_table


def factor_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, save the model and return its reloaded factor vectors."""
    return models.run_training(*inputs.start_job(spark, data_dir, "training")).vectors()


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the ratings and predict the held-out 20%."""
    return assessment.predict_held_out(inputs.ratings(spark, data_dir))


def split_assessment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of the 70/30 and 80/20 splits."""
    return assessment.run_split_assessment(*inputs.start_job(spark, data_dir, "splits"))


def error_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80/20 split and compute regression and classification test metrics."""
    return assessment.run_error_metrics(*inputs.start_job(spark, data_dir, "metrics"))


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error and predictions across models that differ only in their random seed."""
    return assessment.compare_seeds(inputs.ratings(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure error on a fixed test set as the training set grows, to see if more data helps."""
    return assessment.errors_by_training_share(inputs.ratings(spark, data_dir))


def tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 27 parameter combinations on three folds and test the best on a holdout."""
    return tuning.run_tuning(*inputs.start_job(spark, data_dir, "tuning")).select(
        *tuning.PARAMETERS, "n_scored", "cv_rmse", "is_best", "place", "test_rmse"
    )


def budgeted_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters by successive halving, using a ninth of the full grid's iterations."""
    return tuning.run_successive_halving(*inputs.start_job(spark, data_dir, "halving"))


def personal_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, recommend to target users and compare with their history and the popular movies."""
    ratings, output_dir = inputs.start_job(spark, data_dir, "recommendations")
    targets = inputs.targets(spark, data_dir)
    return recommendations.run_personal_recommendations(ratings, targets, output_dir)


def full_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five study stages and return the recommendations with the tuned hyperparameters."""
    ratings, output_dir = inputs.start_job(spark, data_dir, "study")
    study = Study(ratings, inputs.targets(spark, data_dir), output_dir)
    user_recs = study.run()
    tuned_params = study.serving_settings().as_dict()
    return user_recs.withColumns(
        {name: F.lit(tuned_params[name]) for name in tuning.PARAMETERS}
    )


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines of a study with a stricter threshold and custom splits and ranks."""
    ratings, output_dir = inputs.start_job(spark, data_dir, "report")
    param_grid = {"factor_rank": (6, 8, 12), "reg_param": (0.1,), "max_iter": (10,)}
    targets = inputs.targets(spark, data_dir)
    study = Study(
        ratings,
        targets,
        output_dir,
        param_grid,
        train_percents=(60, 90),
        threshold=4,
        length=5,
    )
    study.run()
    return study.report()


def implicit_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on likes as implicit feedback; return factors and each user's top ten unrated movies."""
    return recommendations.run_implicit_feedback(
        *inputs.start_job(spark, data_dir, "implicit")
    )


def nightly_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all ratings and publish ten unrated movies per user that meet minimum support."""
    return flatten(
        recommendations.run_nightly(*inputs.start_job(spark, data_dir, "nightly"))
    )


def text_key_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten titles per viewer in the imported ratings, using the original string keys."""
    imported_ratings = read_table(spark, data_dir, "imported_ratings")
    return recommendations.recommend_by_text_keys(
        imported_ratings, new_folder(spark, "text-keys")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the saved model on the feed."""
    ratings, output_dir = inputs.start_job(spark, data_dir, "promotion")
    registry = models.ModelRegistry(spark, output_dir)
    registry.adopt(inputs.saved_model(spark, data_dir))
    return models.run_promotion(ratings, inputs.load_events(spark, data_dir), registry)


def warm_start_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the saved movie factors and track train/test error over ten iterations."""
    ratings, output_dir = inputs.start_job(spark, data_dir, "refinement")
    initial_factors = read_table(spark, data_dir, "movie_factors")
    return models.run_refinement(ratings, initial_factors, output_dir).drop("n_scored")


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors from the ratings of users missing from the saved model, without retraining."""
    return fold_in(inputs.ratings(spark, data_dir), inputs.saved_model(spark, data_dir))
