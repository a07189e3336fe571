"""Test backoff scores against reference SQL and a pure-Python implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from reelwise.llm import language_model, queries
from reelwise.llm.language_model import compute_backoff_scores
from tests.comparison import assert_same_rows
from tests.llm import corpus


def words_of(text: str) -> tuple[str, ...]:
    return tuple(word.decode().lower() for word in text.encode().split())


def count_ngrams(texts: list[str], order: int) -> Counter:
    return Counter(
        words[end - n : end]
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def reference_score(
    text: str, counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    words = words_of(text)
    log_score = 0.0
    n_unknown = 0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while ngram and counts[ngram] == excluded_counts[ngram]:
            ngram, log_score = ngram[1:], log_score + math.log10(0.4)
        count, context_count = (
            counts[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
        )
        log_score += math.log10(
            count / context_count if ngram else 1 / (context_count + 1)
        )
        n_unknown += not ngram
    return (
        len(words),
        n_unknown,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def test_query_matches_reference_sql(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    corpus.assert_matches_sql(scores, queries.LANGUAGE_MODEL_SCORES_SQL, sample_dir)


@pytest.mark.parametrize("order, passes", [(1, 1), (5, 2)])
def test_scores_with_separate_training_corpus(spark, monkeypatch, order, passes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    train = [
        f"The same five words open {corpus.generate_text(200, seed)}"
        for seed in range(50)
    ]
    texts = [
        train[0],
        train[1][:300] + train[2],
        corpus.generate_text(200, 99),
        "never seen",
        "",
    ]
    docs = corpus.documents(spark, texts)
    train_docs = corpus.documents(spark, train)
    counts = count_ngrams(train, order)
    expected = [
        (key, *reference_score(t, counts, Counter(), order))
        for key, t in enumerate(texts)
    ]
    assert_same_rows(
        compute_backoff_scores(docs, train_docs, order, passes=passes), expected
    )


def test_edge_case_rows_get_leave_one_out_scores(spark):
    counts = count_ngrams([text for _, text in corpus.EDGE_CASE_TEXTS], 2)
    expected = [
        (key, *reference_score(text, counts, count_ngrams([text], 2), 2))
        for key, text in corpus.EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        compute_backoff_scores(
            corpus.make_edge_case_documents(spark), order=2, passes=1
        ),
        expected,
    )


def test_handles_empty_input_or_training_corpus(spark):
    empty_docs = corpus.documents(spark, [])
    docs = corpus.documents(spark, ["a"])
    assert compute_backoff_scores(empty_docs, passes=1).isEmpty()
    assert compute_backoff_scores(empty_docs, docs, passes=1).isEmpty()
    assert_same_rows(
        compute_backoff_scores(docs, empty_docs, passes=1),
        [(0, 1, 1, math.log10(0.4), 2.5)],
    )


def test_words_and_counts_are_serialized_as_binary(spark):
    blocks, _ = language_model._assign_blocks(corpus.documents(spark, ["a b a b a c"]))
    words = language_model._tokenize_blocks(blocks)
    joined = language_model._join_ngram_counts(words, None, 1, 1, range(1))
    assert {dtype for _, dtype in words.dtypes + joined.dtypes} == {"int", "binary"}
    (row,) = joined.collect()
    assert sorted(np.frombuffer(row.counts, np.int64)) == [0, 2, 3, 6]
