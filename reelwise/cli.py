"""Rating analytics, recommender evaluation and serving on Spark."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.ratings import DEFAULT_TOP_K, RELEVANCE_THRESHOLD
from reelwise.functions.splits import (
    COMPARISON_TRAIN_PERCENTS,
    Holdout,
    build_comparison_holdouts,
)
from reelwise.operators.evaluation import all_metrics, summary_table
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.feed import get_valid_rating_events
from reelwise.operators.quality import filter_valid_ratings
from reelwise.operators.segments import N_SEGMENTS
from reelwise.operators.training import EVALUATION_SETTINGS, SERVING_SETTINGS, Settings
from reelwise.operators.vector_search import flatten
from reelwise.plans import models, preparation, tuning
from reelwise.plans.assessment import run_scoring
from reelwise.plans.current_ratings import run_feed_merge
from reelwise.plans.intake import FORMATS, CheckedRatings, admit, read_ratings
from reelwise.plans.recommendations import (
    publish_lists,
    run_implicit_feedback,
    run_nightly,
    run_segmentation,
)
from reelwise.plans.study import STAGES, Study
from reelwise.queries.catalog import all_queries
from reelwise.session import build_session
from reelwise.sources.csv_files import read_file_lines
from reelwise.sources.published import Table, find_tables
from reelwise.sources.tables import SCHEMAS, read_parquet, small_table
from reelwise.streaming.csv_folder import CsvFolderLoader
from reelwise.streaming.learning import OnlineLearning
from reelwise.streaming.ratings import (
    DailyDistribution,
    LatestRatings,
    TrendingMovies,
    UserProfiles,
)
from reelwise.streaming.serving import DailyError, EventScoring, RequestServing

MAX_DISPLAY_ROWS = 60

# Each streaming job, with the inputs that it needs beside its stream.
STREAM_JOBS = {
    "csv-files": (CsvFolderLoader, ()),
    "latest-ratings": (LatestRatings, ()),
    "daily-distribution": (DailyDistribution, ()),
    "trending": (TrendingMovies, ()),
    "user-profiles": (UserProfiles, ("ratings",)),
    "scoring": (EventScoring, ("model",)),
    "daily-error": (DailyError, ("model",)),
    "requests": (RequestServing, ("model", "ratings")),
    "learning": (OnlineLearning, ("model", "ratings")),
}


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile, compare splits, measure errors, tune and recommend, in one restartable run."""
    targets = None
    if args.targets:
        targets = read_parquet(spark, args.targets, "target_users")
    elif args.users:
        targets = small_table(spark, zip(args.users), SCHEMAS["target_users"])
    stages = args.stages or [
        s for s in STAGES if targets is not None or s != "recommendations"
    ]
    choices = (
        _param_grid_from_args(args),
        args.split_seed,
        args.train_percents,
        args.threshold,
        args.length,
    )
    run = Study(_load_validated_ratings(spark, args), targets, args.output, *choices)
    run.run(stages)
    return run.report()


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files into a typed ratings table, and quarantine their bad lines."""
    lines = preparation.ingest_lines(read_file_lines(spark, args.files), args.output)
    return lines.groupBy("status").count()


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish one rating per user and movie."""
    return preparation.publish_clean_ratings(
        _load_validated_ratings(spark, args), args.output
    )


def index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or extend the dense numbering of user and movie ids."""
    return preparation.extend_id_index(_read_raw_ratings(spark, args), args.output)


def split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the 70/30 and 80/20 splits, and the folds of the latter."""
    rows = _load_validated_ratings(spark, args).rows
    preparation.publish_splits(
        rows, args.output, build_comparison_holdouts(args.split_seed)
    )
    return preparation.publish_folds(rows, args.output, Holdout(seed=args.split_seed))


def merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new, changed and withdrawn ratings into the current ratings and movie totals."""
    feed = read_parquet(spark, args.feed, "rating_feed")
    return run_feed_merge(
        filter_valid_ratings(_read_raw_ratings(spark, args)), feed, args.output
    ).movie_summary()


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on all ratings and save it."""
    return models.run_training(
        _load_validated_ratings(spark, args), args.output, _settings_from_args(args)
    ).vectors()


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search for the best settings, over the full grid or by successive halving."""
    search = tuning.run_successive_halving if args.halving else tuning.run_tuning
    return search(
        _load_validated_ratings(spark, args),
        args.output,
        _param_grid_from_args(args),
        Holdout(seed=args.split_seed),
    )


def refine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit a saved model one iteration at a time, reporting its errors after each."""
    start = _load_model(spark, args).movies
    return models.run_refinement(
        _load_validated_ratings(spark, args), start, args.output, args.iterations
    )


def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a candidate, and put it in service if it predicts the feed better."""
    registry = models.ModelRegistry(spark, args.output)
    if args.model:
        registry.adopt(_load_model(spark, args))
    later = get_valid_rating_events(read_parquet(spark, args.feed, "rating_feed"))
    return models.run_promotion(
        _load_validated_ratings(spark, args), later, registry, _settings_from_args(args)
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a saved model's predictions for ratings, and summarise their quality."""
    predictions = run_scoring(
        _load_validated_ratings(spark, args).rows, _load_model(spark, args), args.output
    )
    return summary_table(all_metrics(predictions))


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a saved model's lists for all its users, without the movies they have rated."""
    seen = (
        filter_valid_ratings(_read_raw_ratings(spark, args)) if args.ratings else None
    )
    return flatten(
        publish_lists(_load_model(spark, args), args.output, seen, args.length)
    )


def nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain, and publish unseen, well-supported movies for every user."""
    return flatten(
        run_nightly(
            _load_validated_ratings(spark, args), args.output, _settings_from_args(args)
        )
    )


def implicit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on likes alone, and publish unrated movies for every user who has a like."""
    return run_implicit_feedback(
        _load_validated_ratings(spark, args), args.output, _settings_from_args(args)
    )


def segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group a saved model's users by taste, and publish each group's favorite movies."""
    return run_segmentation(_load_model(spark, args), args.output, args.segments)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_class, needs = STREAM_JOBS[args.job]
    for name in needs:
        if getattr(args, name) is None:
            raise SystemExit(f"the job {args.job} needs --{name}")
    loaders = {
        "model": lambda: _load_model(spark, args),
        "ratings": lambda: filter_valid_ratings(_read_raw_ratings(spark, args)),
    }
    job = job_class(spark, args.output, **{name: loaders[name]() for name in needs})
    if args.backfill:
        job.replay(read_parquet(spark, args.backfill, job.input_table), args.inbox)
    job.run(args.inbox, args.interval)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    result = all_queries()[args.name](spark, args.data)
    return Table(spark, args.output).replace(result) if args.output else result


def show(spark: SparkSession, args: Namespace) -> None:
    """Print a published table, or all those below a folder."""
    for table in find_tables(spark, args.path):
        print(table.path)
        _show_table(table.read(args.version))


def _read_raw_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_ratings(spark, args.ratings, args.format)


def _load_validated_ratings(spark: SparkSession, args: Namespace) -> CheckedRatings:
    return admit(_read_raw_ratings(spark, args), args.output)


def _load_model(spark: SparkSession, args: Namespace) -> FactorModel:
    return models.open_model(spark, args.model)


def _settings_from_args(args: Namespace) -> Settings:
    return Settings(args.factor_rank, args.reg_param, args.max_iter, args.seed)


def _param_grid_from_args(args: Namespace) -> dict[str, Sequence]:
    return {name: getattr(args, name) for name in tuning.GRID}


def _show_table(table: DataFrame) -> None:
    """Print the first rows in reading order: by a closing ``place``, or by the first columns."""
    leading = table.columns[:2]
    order = ["place"] if "place" in table.columns[2:] else leading
    table.orderBy(*order).show(MAX_DISPLAY_ROWS, truncate=False)


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_settings_args(parser: ArgumentParser, defaults: Settings) -> None:
    for name, value in defaults.as_dict().items():
        parser.add_argument(
            _to_cli_flag(name), type=type(value), default=value, help=f"default {value}"
        )


def _add_grid_args(parser: ArgumentParser) -> None:
    for name, values in tuning.GRID.items():
        kind = type(values[0])
        parser.add_argument(
            _to_cli_flag(name), nargs="+", type=kind, default=values, help="to try"
        )


def _add_length_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--length", type=int, default=DEFAULT_TOP_K, help="movies per list"
    )


def _add_model_arg(parser: ArgumentParser, required: bool = True) -> None:
    kinds = "a saved model, the output of promote, or a data folder with factor tables"
    parser.add_argument("--model", required=required, help=kinds)


def _add_feed_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--feed", required=True, help="Parquet files of feed events")


def _add_split_seed_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--split-seed", type=int, help="split at random, not by the standing rule"
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands; each stores its function as ``command``."""
    parser = ArgumentParser(prog="reelwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=command)
        return subparser

    def add_job(command: Callable, needs_ratings: bool = True) -> ArgumentParser:
        job = add(command)
        job.add_argument(
            "--ratings", required=needs_ratings, help="path or name of the ratings"
        )
        job.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the ratings"
        )
        job.add_argument("--output", required=True, help="folder for the job's tables")
        return job

    sub = add_job(study)
    sub.add_argument("--stages", nargs="+", choices=STAGES, help="default: all")
    whom = sub.add_mutually_exclusive_group()
    whom.add_argument("--targets", help="Parquet files with the user_id of each target")
    whom.add_argument("--users", nargs="+", type=int, help="the ids of the targets")
    sub.add_argument(
        "--train-percents",
        nargs="+",
        type=int,
        default=COMPARISON_TRAIN_PERCENTS,
        help="splits to compare",
    )
    sub.add_argument(
        "--threshold",
        type=float,
        default=RELEVANCE_THRESHOLD,
        help="least relevant rating",
    )
    _add_length_arg(sub)
    _add_grid_args(sub)
    _add_split_seed_arg(sub)

    sub = add(ingest)
    sub.add_argument(
        "--files", required=True, help="a CSV file, a folder of them, or a glob"
    )
    sub.add_argument("--output", required=True, help="folder for the job's tables")

    add_job(clean)
    add_job(index)
    _add_split_seed_arg(add_job(split))
    _add_feed_arg(add_job(merge_feed))
    _add_settings_args(add_job(train), EVALUATION_SETTINGS)
    _add_settings_args(add_job(nightly), SERVING_SETTINGS)
    _add_settings_args(add_job(implicit), EVALUATION_SETTINGS)
    _add_model_arg(add_job(score))

    sub = add(segment)
    sub.add_argument("--segments", type=int, default=N_SEGMENTS, help="how many groups")
    sub.add_argument("--output", required=True, help="folder for the job's tables")
    _add_model_arg(sub)

    sub = add_job(recommend, needs_ratings=False)
    _add_length_arg(sub)
    _add_model_arg(sub)

    sub = add_job(tune)
    sub.add_argument("--halving", action="store_true", help="drop poor settings early")
    _add_grid_args(sub)
    _add_split_seed_arg(sub)

    sub = add_job(refine)
    sub.add_argument("--iterations", type=int, default=models.REFINEMENT_ITERATIONS)
    _add_model_arg(sub)

    sub = add_job(promote)
    sub.add_argument(
        "--model", help="a saved model to put in service first, if none is"
    )
    _add_feed_arg(sub)
    _add_settings_args(sub, EVALUATION_SETTINGS)

    sub = add_job(stream, needs_ratings=False)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("--inbox", required=True, help="the folder to watch")
    sub.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    sub.add_argument(
        "--backfill", help="a recorded log, as Parquet, to put in the inbox first"
    )
    _add_model_arg(sub, required=False)

    sub = add(query)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in all_queries().items()
    )
    sub.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    sub.add_argument("--data", required=True, help="folder that holds the input tables")
    sub.add_argument("--output", help="publish the result as this table")

    sub = add(show)
    sub.add_argument("path")
    sub.add_argument("--version", type=int, help="default: the latest")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        _show_table(result)
