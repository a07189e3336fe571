"""Deterministic train/test splits and validation folds based on user and movie ids.

Assigning rows by id alone needs no shuffle, keeps duplicate pairs in the same split, and is stable
across file layouts and table growth.

The default split uses modulo arithmetic that any other tool can reproduce. It is skewed if the
user or movie ids share a factor with 3 or 10; pass a seed for such data.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

N_FOLDS = 3
COMPARISON_TRAIN_PERCENTS = (70, 80)


def pair_modulo_bucket(modulus: int) -> Column:
    """Return ``(31 * user_id + 17 * movie_id) mod modulus``, reducing first to avoid overflow."""
    user = F.pmod("user_id", F.lit(modulus))
    movie = F.pmod("movie_id", F.lit(modulus))
    return ((31 * user + 17 * movie) % modulus).cast("int")


def pair_random_bucket(n_buckets: int, seed: int) -> Column:
    """Hash the seed and the user-movie pair to a uniform bucket in ``[0, n_buckets)``."""
    ids = [F.col(name).cast("bigint") for name in ("user_id", "movie_id")]
    return F.pmod(
        F.xxhash64(F.lit(seed), F.lit(n_buckets), *ids), F.lit(n_buckets)
    ).cast("int")


@dataclass(frozen=True)
class Holdout:
    """A train/test split: modulo-based by default, or hash-based if ``seed`` is given."""

    train_percent: int = 80
    seed: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.train_percent < 100:
            raise ValueError("train_percent must lie between 0 and 100")
        if self.seed is None and self.train_percent % 10:
            raise ValueError("a split without a seed moves in steps of 10 percent")

    @property
    def label(self) -> str:
        """The split ratio shown in reports, such as ``80/20``."""
        return f"{self.train_percent}/{100 - self.train_percent}"

    @property
    def name(self) -> str:
        """A unique, path-safe identifier for this split."""
        return f"train{self.train_percent}" + (
            "" if self.seed is None else f"seed{self.seed}"
        )

    def trains(self) -> Column:
        """Check whether a row is in the training set."""
        if self.seed is None:
            return pair_modulo_bucket(10) < self.train_percent // 10
        return pair_random_bucket(100, self.seed) < self.train_percent

    def side(self) -> Column:
        """Label each row as ``train`` or ``test``."""
        return F.when(self.trains(), "train").otherwise("test")

    def fold(self) -> Column:
        """Return the zero-based validation fold of a training row."""
        return (
            pair_modulo_bucket(N_FOLDS)
            if self.seed is None
            else pair_random_bucket(N_FOLDS, self.seed)
        )


def build_comparison_holdouts(seed: int | None = None) -> tuple[Holdout, ...]:
    """Build the two holdout splits compared during evaluation."""
    return tuple(Holdout(percent, seed) for percent in COMPARISON_TRAIN_PERCENTS)


DEFAULT_HOLDOUT = Holdout()
COMPARISON_HOLDOUTS = build_comparison_holdouts()
