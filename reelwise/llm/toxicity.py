"""A toxicity classifier on bags of character n-grams (Joulin et al., 2017).

Each text is represented by the mean of its subword embeddings, which a linear softmax layer maps
to a probability; both layers are trained jointly. A misspelled or inflected word shares most
n-grams with the form seen in training, so it gets a similar vector.

Toxic terms are only one or two words in a hundred, so averaging over all subwords would dilute the
signal. Only subwords that are predictive of the label get their own embedding. The rest share a
background embedding, whose weight in the mean grows with the square root of the text length.
"""

import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.metrics import sum_where
from reelwise.functions.vectors import Batches, flatten_lists
from reelwise.llm.labelled import select_binary_labels, sample_labels
from reelwise.llm.texts import (
    CHUNK_BYTES,
    Words,
    chunk_batches,
    select_id_and_text,
    iter_ngram_hashes,
    run_indices,
    positions_within_runs,
    to_byte_buffer,
    split_words,
)
from reelwise.sources.scratch import materialize

MAX_TRAINING_DOCS = 10_000
SHORTEST, LONGEST = 3, 7
BUCKET_BITS = 23
MIN_VOCABULARY, MAX_VOCABULARY = 100, 4096
# Separate G-tests are run for at least one, two and three occurrences of a subword. The threshold
# on their sum is the 99.9th percentile of a chi-square distribution with three degrees of freedom.
REPEAT_LEVELS = 3
MIN_G_STATISTIC = 16.27
SAMPLE_TASKS = 6
BACKGROUND_WEIGHT = 4.0
EMBEDDING_DIM = 8
STEPS = 600
BATCH_DOCS = 256
LEARNING_RATE = 0.1
PENALTY = 1e-5


class ToxicityModel(NamedTuple):
    """Row 0 of ``embeddings`` is the background, and row i + 1 is for bucket ``buckets[i]``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (toxicity probability) per row, including duplicates.

        The score depends only on the text. Null and empty texts get the background score.
        """
        model = docs.sparkSession.sparkContext.broadcast(tuple(self))
        return select_id_and_text(docs).mapInArrow(
            partial(_score_batches, model), "doc_id bigint, score double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_training_docs: int = MAX_TRAINING_DOCS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier on the full text of at most ``max_training_docs`` labelled documents.

    Labels other than 0 and 1 are ignored. For duplicate ids, the text that sorts first is used.
    With no labels every score is 0.5; with a single class, every text is assigned to that class.
    """
    matched_labels = select_binary_labels(labels, label_column).join(
        select_id_and_text(docs), "doc_id", "left_semi"
    )
    labelled = select_id_and_text(docs).join(
        sample_labels(matched_labels, max_training_docs), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = materialize(deduplicated.repartition(SAMPLE_TASKS)).coalesce(SAMPLE_TASKS)

    buckets = _select_discriminative_buckets(sample)
    schema = "doc_id bigint, label int, rows array<smallint>, weights array<float>"
    bags = (
        sample.mapInArrow(partial(_build_embedding_bags, buckets), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel(
        buckets, *_train(bags.combine_chunks(), len(buckets) + 1, seed)
    )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram in the vocabulary."""
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary.cast(pa.string())), string.punctuation
    )
    delimited = pc.binary_join_element_wise("<", normalized, ">", "")
    lengths = pc.utf8_length(delimited).to_numpy()
    code_points = np.frombuffer(
        to_byte_buffer(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    ngram_hashes = iter_ngram_hashes(
        code_points, np.append(0, np.cumsum(lengths)), LONGEST
    )
    buckets = np.stack(
        [(hashes >> 64 - BUCKET_BITS).astype(np.int32) for hashes in ngram_hashes], 1
    )
    is_complete = positions_within_runs(lengths)[:, None] >= np.arange(
        SHORTEST - 1, LONGEST
    )
    return (
        np.repeat(run_indices(lengths), is_complete.sum(axis=1)),
        buckets[:, SHORTEST - 1 :][is_complete],
    )


def _count_features_per_text(
    words: Words, word_idx: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate per-word features into distinct (text, feature) pairs and their counts."""
    features_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))
    n_features = features_per_word[words.indexes]
    feature_idx = np.repeat(
        (np.cumsum(features_per_word) - features_per_word)[words.indexes], n_features
    ) + positions_within_runs(n_features)
    text_idx = np.repeat(run_indices(words.lengths), n_features)
    pairs, counts = np.unique(
        text_idx << BUCKET_BITS | features[feature_idx], return_counts=True
    )
    return *np.divmod(pairs, 1 << BUCKET_BITS), counts


def _count_texts_per_bucket(n_texts: int, batches: Batches) -> Batches:
    """Count the ``clean`` and ``toxic`` texts with over ``times`` occurrences of a ``bucket``."""
    totals = np.zeros((2, REPEAT_LEVELS, 1 << BUCKET_BITS), np.min_scalar_type(n_texts))
    for chunk in chunk_batches(batches, CHUNK_BYTES // LONGEST):
        words = split_words(chunk["text"])
        text_idx, bucket, count = _count_features_per_text(
            words, *_hash_subwords(words.vocabulary)
        )
        repeat_level = positions_within_runs(
            capped_count := np.minimum(count, REPEAT_LEVELS)
        )
        label = chunk["label"].to_numpy()[text_idx]
        indices = (
            np.repeat(label, capped_count),
            repeat_level,
            np.repeat(bucket, capped_count),
        )
        np.add.at(
            totals.ravel(),
            np.ravel_multi_index(indices, totals.shape),
            totals.dtype.type(1),
        )
    repeat_level, bucket = np.nonzero(totals.any(axis=0))
    clean, toxic = totals[:, repeat_level, bucket].astype(np.int32)
    yield pa.record_batch(
        {"bucket": bucket, "times": repeat_level, "clean": clean, "toxic": toxic}
    )


def _select_discriminative_buckets(sample: DataFrame) -> np.ndarray:
    """Select the buckets most overrepresented in toxic texts, ranked by summed G-statistic."""
    n_texts, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    schema = "bucket bigint, times bigint, clean int, toxic int"
    counts = sample.mapInArrow(partial(_count_texts_per_bucket, n_texts), schema)

    def score_level(repeat_level: int) -> Column:
        toxic, clean = (
            sum_where(F.col("times") == repeat_level, name)
            for name in ("toxic", "clean")
        )
        return _g_statistic(toxic, clean, F.lit(n_toxic), F.lit(n_texts - n_toxic))

    scored = counts.groupBy("bucket").agg(
        sum(map(score_level, range(REPEAT_LEVELS))).alias("evidence")
    )
    top_buckets = (
        scored.filter("evidence > 0")
        .orderBy(F.desc("evidence"), "bucket")
        .limit(MAX_VOCABULARY)
    )
    buckets, g_statistics = (
        column.to_numpy() for column in top_buckets.toArrow().columns
    )
    return buckets[
        : max(np.count_nonzero(g_statistics >= MIN_G_STATISTIC), MIN_VOCABULARY)
    ]


def _g_statistic(
    toxic: Column, clean: Column, total_toxic: Column, total_clean: Column
) -> Column:
    """Return the likelihood-ratio statistic if the rate is higher in toxic texts, otherwise 0."""

    def weighted_entropy(count_a: Column, count_b: Column) -> Column:
        """Return the binary entropy of two counts, multiplied by their sum."""
        total_term, *count_terms = (
            F.zeroifnull(n * F.log(n)) for n in (count_a + count_b, count_a, count_b)
        )
        return total_term - sum(count_terms)

    conditional_entropy = weighted_entropy(toxic, clean) + weighted_entropy(
        total_toxic - toxic, total_clean - clean
    )
    statistic = 2 * (weighted_entropy(total_toxic, total_clean) - conditional_entropy)
    return F.when(toxic * total_clean > clean * total_toxic, statistic).otherwise(0.0)


def _make_embedding_lookup(
    buckets: np.ndarray,
) -> Callable[[Words], tuple[np.ndarray, np.ndarray]]:
    """Build a lookup returning the word index and embedding row of each in-vocabulary subword."""
    bucket_to_row = np.zeros(1 << BUCKET_BITS, np.int16)
    bucket_to_row[buckets] = np.arange(len(buckets)) + 1

    def lookup_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
        word_idx, bucket = _hash_subwords(words.vocabulary)
        row_idx = bucket_to_row[bucket]
        return word_idx[row_idx > 0], row_idx[row_idx > 0]

    return lookup_rows


def _background_weights(words: Words) -> np.ndarray:
    return BACKGROUND_WEIGHT * np.sqrt(words.lengths + 1)


def _build_embedding_bags(buckets: np.ndarray, batches: Batches) -> Batches:
    """Yield each text's embedding ``rows`` and their mean-pooling ``weights``.

    The remaining weight belongs to the background embedding.
    """
    lookup_rows = _make_embedding_lookup(buckets)
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"])
        text_idx, row_idx, count = _count_features_per_text(words, *lookup_rows(words))
        total_weight = _background_weights(words) + np.bincount(
            text_idx, count, len(chunk)
        )
        offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1)).astype(np.int32)
        columns = {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "rows": pa.ListArray.from_arrays(offsets, row_idx.astype(np.int16)),
            "weights": pa.ListArray.from_arrays(
                offsets, (count / total_weight[text_idx]).astype(np.float32)
            ),
        }
        yield pa.record_batch(columns)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    bags: pa.Table, n_embeddings: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer with mini-batch Adam on the cross-entropy loss."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_embeddings, EMBEDDING_DIM))
    output = rng.normal(0, 0.3, (EMBEDDING_DIM, 2))
    moments = [np.zeros((2, *layer.shape)) for layer in (embeddings, output)]
    for step in range(1, STEPS + 1) if len(bags) else []:
        batch = bags.take(rng.integers(len(bags), size=BATCH_DOCS))
        bag_weights = np.zeros((BATCH_DOCS, n_embeddings))
        bag_weights[flatten_lists(batch["rows"])] = flatten_lists(batch["weights"])[1]
        bag_weights[:, 0] = 1 - bag_weights.sum(axis=1)
        pooled = bag_weights @ embeddings
        logit_grads = (
            _softmax(pooled @ output) - np.eye(2)[batch["label"].to_numpy()]
        ) / BATCH_DOCS
        gradients = bag_weights.T @ (logit_grads @ output.T), pooled.T @ logit_grads
        for layer, gradient, (first_moment, second_moment) in zip(
            (embeddings, output), gradients, moments
        ):
            gradient += PENALTY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            layer -= LEARNING_RATE * (1 - step / STEPS) * direction
    return embeddings, output


def _score_batches(broadcast: Broadcast, batches: Batches) -> Batches:
    buckets, embeddings, output = broadcast.value
    lookup_rows = _make_embedding_lookup(buckets)
    # The output layer is linear, so it can be applied before mean pooling.
    logits = embeddings @ output
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"])
        word_idx, row_idx = lookup_rows(words)
        sum_per_word = partial(np.bincount, word_idx, minlength=len(words.vocabulary))
        logit_sums = np.stack(
            [words.sum_per_text(sum_per_word(column[row_idx])) for column in logits.T],
            axis=1,
        )
        background_weight = _background_weights(words)[:, None]
        total_weight = background_weight + words.sum_per_text(sum_per_word())[:, None]
        scores = _softmax((logit_sums + background_weight * logits[0]) / total_weight)[
            :, 1
        ]
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})
