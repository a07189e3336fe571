"""Single-machine reference implementations used to validate the iterative operators."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

Vectors = dict[int, np.ndarray]


def fit_ridge_vectors(
    ratings: pd.DataFrame,
    key: str,
    fixed_key: str,
    fixed_factors: Vectors,
    reg_param: float = 0.1,
) -> Vectors:
    """Fit a factor vector per ``key`` by ridge regression against ``fixed_factors``."""
    features = np.array([fixed_factors[fixed_id] for fixed_id in ratings[fixed_key]])
    targets = ratings["rating"].to_numpy()
    factors = {}
    for entity_id, rows in ratings.groupby(key).indices.items():
        penalty = reg_param * len(rows) * np.eye(features.shape[1])
        gram = features[rows].T @ features[rows]
        factors[entity_id] = np.linalg.solve(
            gram + penalty, features[rows].T @ targets[rows]
        )
    return factors


def run_als_iteration(
    train: pd.DataFrame, movies: Vectors, reg_param: float = 0.1
) -> tuple[Vectors, Vectors]:
    """Run one alternating least squares (ALS) iteration: user factors, then movie factors."""
    users = fit_ridge_vectors(train, "user_id", "movie_id", movies, reg_param)
    return users, fit_ridge_vectors(train, "movie_id", "user_id", users, reg_param)


def fit(
    train: pd.DataFrame, rank: int = 10, reg_param: float = 0.1, iterations: int = 10
) -> tuple[Vectors, Vectors]:
    """Fit an ALS model from an independent random initialization."""
    rng = np.random.default_rng(1)
    movies = {
        movie: rng.normal(size=rank) / rank**0.5
        for movie in sorted(set(train["movie_id"]))
    }
    for _ in range(iterations):
        users, movies = run_als_iteration(train, movies, reg_param)
    return users, movies


def prediction_errors(
    ratings: pd.DataFrame, users: Vectors, movies: Vectors
) -> np.ndarray:
    """Return the residuals for ratings whose user and movie both have factors."""
    rows = zip(ratings["user_id"], ratings["movie_id"], ratings["rating"])
    return np.array(
        [r - users[u] @ movies[m] for u, m, r in rows if u in users and m in movies]
    )


def root_mean_square(values) -> float | None:
    """Return the root mean square of ``values``, or None if empty."""
    return float(np.sqrt(np.mean(np.square(values)))) if len(values) else None


def cross_validated_errors(train: pd.DataFrame, *hyperparams) -> list[np.ndarray]:
    """Return the residuals on each ``fold`` after running `fit` on the other folds."""
    fold_masks = (train["fold"] == fold for fold in range(3))
    return [
        prediction_errors(train[mask], *fit(train[~mask], *hyperparams))
        for mask in fold_masks
    ]


def mean_percentile_rank(
    recommendations: dict,
    train: pd.DataFrame,
    candidates=None,
    hyperparams=(15, 0.1, 15),
) -> float:
    """Return the mean fraction of a user's candidates that `fit` ranks above a recommendation."""
    users, movies = fit(train, *hyperparams)
    ranks = []
    for user, movie_ids in recommendations.items():
        scores = (
            np.array([movies[m] for m in (candidates or {}).get(user, movies)])
            @ users[user]
        )
        ranks += [
            np.mean(scores > movies[movie] @ users[user] + 1e-12) for movie in movie_ids
        ]
    return np.mean(ranks)


def filter_scorable(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Return the test rows whose user and movie both appear in the training set."""
    return test[
        test["user_id"].isin(train["user_id"])
        & test["movie_id"].isin(train["movie_id"])
    ]


def movie_mean_rmse(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Return the RMSE of a baseline that predicts each movie's mean training rating."""
    rows = filter_scorable(test, train)
    means = train.groupby("movie_id")["rating"].mean()
    return root_mean_square(rows["rating"] - rows["movie_id"].map(means))


def fit_biases(
    ratings: pd.DataFrame, iterations: int = 10, damping: int = 5
) -> list[tuple]:
    """Fit damped biases and return (side, id, rating count, global mean + bias) rows."""
    global_mean = ratings["rating"].mean()
    bias = {"user": defaultdict(float)}
    for _ in range(iterations):
        for side, other in (("movie", "user"), ("user", "movie")):
            offsets = [bias[other][key] for key in ratings[f"{other}_id"]]
            residuals = (ratings["rating"] - global_mean - offsets).groupby(
                ratings[f"{side}_id"]
            )
            bias[side] = (residuals.sum() / (residuals.size() + damping)).to_dict()
    return [
        (side, key, n, global_mean + bias[side][key])
        for side in bias
        for key, n in Counter(ratings[f"{side}_id"]).items()
    ]


def explain_recommendations(ratings: pd.DataFrame, movies: Vectors) -> list[tuple]:
    """Return each user's top 10 unrated movies and the rated movie contributing most to each.

    Rows are (user, rank, movie, score, top contributing movie, contribution).
    """
    ids, rows = sorted(movies), []
    movie_factors = np.array([movies[movie] for movie in ids])
    for user, group in ratings.groupby("user_id"):
        rated = sorted(set(group["movie_id"]))
        features = np.stack(group["movie_id"].map(movies))
        targets = (group["movie_id"].to_numpy()[:, None] == rated) * group[
            ["rating"]
        ].to_numpy()
        regularized_gram = features.T @ features + 0.1 * len(group) * np.eye(
            features.shape[1]
        )
        contributions = movie_factors @ np.linalg.solve(
            regularized_gram, features.T @ targets
        )
        scores = contributions.sum(axis=1)
        ranked = np.argsort(-scores.round(9), kind="stable")
        for rank, i in enumerate(ranked[~np.isin(ids, rated)[ranked]][:10], start=1):
            top_idx = contributions[i].round(9).argmax()
            rows.append(
                (
                    user,
                    rank,
                    ids[i],
                    scores[i],
                    rated[top_idx],
                    contributions[i, top_idx],
                )
            )
    return rows


def implicit_loss(liked: np.ndarray, users: np.ndarray, movies: np.ndarray) -> float:
    """Return the regularized squared loss on a binary like matrix, with likes weighted double."""
    penalty = liked.sum(axis=1) @ users**2 + liked.sum(axis=0) @ movies**2
    return ((1 + liked) * (liked - users @ movies.T) ** 2).sum() + 0.1 * penalty.sum()


def fit_implicit(liked: np.ndarray, rank: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Run ten ALS iterations to minimize `implicit_loss`."""

    def solve(rows: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
        gram = fixed_factors.T @ fixed_factors
        vecs = (fixed_factors[row > 0] for row in rows)
        systems = (
            (gram + v.T @ v + 0.1 * len(v) * np.eye(rank), 2 * v.sum(axis=0))
            for v in vecs
        )
        return np.array([np.linalg.solve(*system) for system in systems])

    movies = np.random.default_rng(1).normal(size=(liked.shape[1], rank)) / rank**0.5
    for _ in range(10):
        users = solve(liked, movies)
        movies = solve(liked.T, users)
    return users, movies


def k_means_error(points: np.ndarray, k: int) -> float:
    """Run Lloyd's algorithm and return the mean squared distance to the nearest center."""
    centers = np.random.default_rng(1).choice(points, k, replace=False)
    for _ in range(50):
        distances = ((points[:, None] - centers) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        centers = np.array(
            [points[nearest == cluster].mean(axis=0) for cluster in set(nearest)]
        )
    return distances.min(axis=1).mean()


def _build_edges(ratings: pd.DataFrame) -> list[tuple]:
    return [
        (("user", u), ("movie", m))
        for u, m in zip(ratings["user_id"], ratings["movie_id"])
    ]


def k_core(ratings: pd.DataFrame, min_pairs: int = 10) -> list[tuple]:
    """Return (side, id, degree in the core, initial degree) for each node in the k-core."""
    edges = set(_build_edges(ratings))
    initial_degrees = degrees = Counter(node for edge in edges for node in edge)
    while min(degrees.values(), default=min_pairs) < min_pairs:
        edges = {
            edge for edge in edges if all(degrees[node] >= min_pairs for node in edge)
        }
        degrees = Counter(node for edge in edges for node in edge)
    return [(*node, degree, initial_degrees[node]) for node, degree in degrees.items()]


def connected_components(ratings: pd.DataFrame) -> list[tuple]:
    """Return (minimum movie id, user count, movie count, rating count) for each component."""
    neighbours = defaultdict(list)
    for user, movie in _build_edges(ratings):
        neighbours[user].append(movie)
        neighbours[movie].append(user)
    unvisited, rows = set(neighbours), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += unvisited.intersection(neighbours[node])
            unvisited.difference_update(neighbours[node])
        movies = [node for node in component if node[0] == "movie"]
        n_ratings = sum(len(neighbours[movie]) for movie in movies)
        rows.append(
            (min(movies)[1], len(component) - len(movies), len(movies), n_ratings)
        )
    return rows
