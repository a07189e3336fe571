"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.tables import small_table
from tests.comparison import SPARK_TYPES, assert_same_rows, connect

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = ["ba", "de", "fi", "go", "hu", "ka", "lé", "mi", "no", "pü", "ra", "se"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept label length size block part node digest blob row key item offset source_index "
    "times findings id keys vector leaf _salt"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, a few of them common and most rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


LONG_TEXT = generate_text(400_000, seed=0)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\v\f", "en", "a", 6),
    (4, "one", None, "a", 3),
    (5, generate_text(60, 5), "en", None, 1),
    (5, generate_text(60, 5), "en", None, 1),
    (6, generate_text(60, 5), "de", "b", None),
    (None, generate_text(60, 5), "en", "b", 9),
    (2**63 - 1, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (-(2**63), "𝔘nicode  你好 \x00 ǅ İ \U0001f600", "zh", "é", 20),
]
EDGE_CASE_TEXTS = [
    (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], sources=("a",)
) -> DataFrame:
    """Build a documents DataFrame with ids from 0, assigning ``sources`` round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return small_table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame of edge cases.

    Covers nulls in every input column, empty and very long texts, duplicate texts, a duplicate
    row and extra columns.
    """
    return with_conflicting_columns(
        small_table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


def make_labels(
    spark: SparkSession, column: str, rows: Iterable[Sequence]
) -> DataFrame:
    return small_table(spark, rows, f"doc_id bigint, {column} int")


def make_embeddings(
    spark: SparkSession, rows: Iterable[Sequence], dtype: str = "float"
) -> DataFrame:
    df = small_table(spark, rows, f"vec_id bigint, embedding array<{dtype}>")
    return with_conflicting_columns(df)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run on a dataset's documents."""
    with connect(data_dir) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.execute(sql)
        assert df.dtypes == [
            (n, SPARK_TYPES[str(dtype)]) for n, dtype, *_ in result.description
        ]
        assert_same_rows(df, result.fetchall())
