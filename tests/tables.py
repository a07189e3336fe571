"""Input tables for tests. All rows, names and malformed text are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelwise.queries.sql_parts import VALID_RATINGS_CTE
from reelwise.sources.tables import SCHEMAS, small_table
from tests.comparison import connect

FEED_START = datetime(2025, 3, 3)
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
USERS = [LARGEST_ID, SMALLEST_ID, -7, 2**31, *range(56)]
MOVIES = [LARGEST_ID, SMALLEST_ID, -3, 2**31, *range(86)]
INVALID_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 0.49, 5.01, 99.0]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

HEADER = "movieId,rating,userId"
CSV_BODIES = {
    "plain.csv": f"{HEADER}\n1,4,7\n2,3.50,7\n2,3.50,7\n",
    "same text, another name.csv": f"{HEADER}\n1,4,7\n2,3.50,7\n2,3.50,7\n",
    "crlf_unended.csv": f"{HEADER}\r\n1,5,8\r\n\r\n3,0.5,8",
    "cut_inside_line_end.csv": f"{HEADER}\r\n1,5,8\r\n3,1,8\r",
    "marked.csv": "﻿ USERID , extra,Rating,movieid\r\n 009 ,,4.35, 12 \r\n9,x,2,13\r\n",
    "marked_unended.csv": f"﻿{HEADER}\n4,4,4\r",
    "marked_twice.csv": f"\ufeff\ufeff{HEADER}\n4,4,4\n",
    "empty.csv": "",
    "only_a_mark.csv": "﻿",
    "header_only.csv": HEADER,
    "blank_first_line.csv": f"\n{HEADER}\n1,2,3\n",
    "column_missing.csv": "movieId,rating\n1,2\n",
    "column_twice.csv": "movieId,rating,userId,USERID\n1,2,3,3\n",
    "unnamed_columns.csv": f",{HEADER},\n{-(2**31)},1,2,3,{2**31}\n5,1,2,3,{SMALLEST_ID - 1}\n",
    "../_odd name+%41.csv.gz": f"{HEADER}\n1,1,1\n",
    "bad_lines.csv": "\n".join(
        [
            HEADER,
            HEADER,
            " ",
            "1,4",
            "1,4,7,",
            '"1",4,7',
            "1,4\r,7",
            "\t1,4,7",
            "1,4,7 ",
            "-1,4,7",
            "1.0,4,7",
            ",4,7",
            "١,4,7",
            f"{'9' * 18},4,{'0' * 18}",
            f"{'9' * 19},4,7",
            *(
                f"1,{text},7"
                for text in ("", "NaN", "1e0", ".5", "5.", "+4", "0.49", "5.0", "5.1")
            ),
            f"1,{'0' * 400}3,7",
            f"1,{'7' * 400},7",
        ]
    ),
}


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return small_table(spark, rows, SCHEMAS[table_name])


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[Sequence]]
) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return connection.execute(sql).df()


def read_valid_ratings(data_dir: str) -> pd.DataFrame:
    """Read valid ratings with the ``digit`` and ``fold`` columns of the default split."""
    return query_duckdb(data_dir, f"WITH {VALID_RATINGS_CTE} SELECT * FROM valid")


def read_saved_vectors(data_dir: str, entity: str) -> dict[int, np.ndarray]:
    """Read the saved model's user or movie factor vectors, keyed by ID."""
    factors = pq.read_table(f"{data_dir}/{entity}_factors.parquet").to_pydict()
    return dict(zip(factors[f"{entity}_id"], map(np.array, factors["features"])))


def make_event(
    event_id, user_id, movie_id, rating, day=0.0, delay_hours=0.0, withdrawn=False
) -> tuple:
    """Build a feed event with an event time ``day`` days after ``FEED_START`` (a Monday)."""
    rated_at = FEED_START + timedelta(days=day)
    received_at = rated_at + timedelta(hours=delay_hours)
    return event_id, user_id, movie_id, rating, withdrawn, rated_at, received_at


def make_low_rank_ratings(n_users: int = 80, n_movies: int = 50) -> list[tuple]:
    """Sample ratings from a noisy low-rank matrix, with user and movie IDs beyond 32 bits."""
    rng = np.random.default_rng(5)
    preferences = rng.normal(size=(n_users, 2)) @ rng.normal(size=(2, n_movies))
    noisy_scores = 3 + 0.8 * preferences + rng.normal(0, 0.2, preferences.shape)
    ratings = np.clip(np.round(2 * noisy_scores) / 2, 0.5, 5)
    rated_pairs = zip(*np.nonzero(rng.random(preferences.shape) < 0.6))
    return [
        (int(u) * (2**29 - 1), int(m) * -(2**30 + 3), float(ratings[u, m]))
        for u, m in rated_pairs
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small versions of all input tables, covering edge cases and invalid data."""
    rng = random.Random(11)
    return {
        "ratings": _make_ratings(rng),
        "rating_feed": _make_feed(rng),
        "rec_requests": _make_requests(rng),
        "imported_ratings": _make_imported_ratings(rng),
        "user_factors": _make_vectors(rng, [*USERS[:50], 900, 901]),
        "movie_factors": _make_vectors(rng, [*MOVIES[:80], 900]),
        "target_users": [
            (user_id,) for user_id in (*USERS[::3], 0, 0, 1, 55, None, 900, 999, 1008)
        ],
        "rating_files": [
            (name, FEED_START + timedelta(hours=hour), body)
            for hour, (name, body) in enumerate(CSV_BODIES.items())
        ],
        "orders": [(1, 10), (2, 10), (3, None), (4, LARGEST_ID)],
        "lineitem": [
            (order_key, part_key, quantity)
            for order_key in (1, 2, 3, 4, 5)
            for part_key, quantity in zip(
                (1, 1, 2, 3, 4, 5, 6, 7, None),
                (10, 10 * order_key, 1, 50, 50.5, 0, None, math.nan, 5),
            )
        ],
    }


def _random_rating(rng: random.Random) -> float:
    return rng.choice([0.5, 1.0, 2.0, 2.25, 2.75, 3.0, 3.0, 4.0, 4.5, 5.0])


def _make_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.choice(USERS), rng.choice(MOVIES[:30]), _random_rating(rng))
        for _ in range(1900)
    ]
    # User 0 has rated every movie; users 1 and 55 have rated almost all of them.
    for user_id, movie_ids in ((0, MOVIES * 3), (1, MOVIES[:-4]), (55, MOVIES[:-15])):
        rows += [(user_id, movie_id, _random_rating(rng)) for movie_id in movie_ids]
    rows += [(3, 5, 4.0)] * 10_001
    rows += [
        (user_id, 0, rating)
        for user_id, rating in enumerate((4.35, 0.55, 1.15, 4.95, 0.75), 1004)
    ]
    rows += [(2, 2, rating) for rating in INVALID_RATINGS]
    return rows + [(None, 1, 3.0), (77, None, 3.0), (None, None, None), (78, 777, None)]


def _make_feed(rng: random.Random) -> list[tuple]:
    events = [
        make_event(
            event_id,
            rng.choice([0, 0, None, 900, 999, *USERS[:20]]),
            rng.choice([None, 900, 901, *MOVIES[:8] * 4, *MOVIES]),
            rng.choice(INVALID_RATINGS) if rng.random() < 0.1 else _random_rating(rng),
            day=rng.randrange(-2, 44) / 2,
            delay_hours=rng.choice([-1, 0, 0, 0, 24, 24 + 1e-9, 300]),
            withdrawn=rng.random() < 0.15,
        )
        for event_id in (SMALLEST_ID, LARGEST_ID, *range(-50, 650))
    ]
    isolated_late_event = make_event(700, 4, 4, 2.0, day=90, delay_hours=48)
    return [*events, *rng.choices(events, k=60), isolated_late_event]


def _make_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            request_id,
            rng.choice([0, 0, 0, None, 900, 999, *USERS[:10]]),
            rng.choice([None, None, -1, 0, 1, 2, 3, 7, 16, 31, 50, 5000, 2**31 - 1]),
            FEED_START + timedelta(days=rng.randrange(30) / 2),
        )
        for request_id in range(-5, 120)
    ]
    return requests + rng.choices(requests, k=15)


def _make_imported_ratings(rng: random.Random) -> list[tuple]:
    keys = ["", " ", "a", "A", "a ", "é", "é", "￿", "\U0001f3ac", "x" * 600, "1", "01"]
    rows = [
        (rng.choice(keys), rng.choice(keys), _random_rating(rng)) for _ in range(150)
    ]
    return rows + [
        (None, "a", 3.0),
        ("b", None, 3.0),
        *(("c", "d", rating) for rating in INVALID_RATINGS),
    ]


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate random vectors, including duplicates, scalar multiples and two zero vectors."""
    vectors = {key: [rng.uniform(-0.3, 1.5) for _ in range(8)] for key in ids}
    base_vector = [value + 0.3 for value in vectors[ids[0]]]
    vectors.update({key: base_vector for key in ids[::6]})
    vectors.update(
        {
            ids[7]: [2 * value for value in base_vector],
            ids[8]: [0.0] * 8,
            ids[9]: [0.0] * 8,
        }
    )
    vectors.update({ids[10]: [1.0, 1.0, 1.0, 0, 0, 0, 0, 0], ids[11]: [-1.0] * 8})
    vectors.update({key: [value * 0.7 for value in base_vector] for key in ids[13:15]})
    return list(vectors.items())
