"""Feature extraction for the two views used by the document quality classifier.

The *content* view captures word frequencies and word shapes. The *page* view has no lexical
features: it covers the source, language, size and layout statistics.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches
from reelwise.llm.texts import (
    Words,
    chunk_batches,
    from_byte_buffer,
    hash_strings,
    select_id_and_text,
    run_indices,
    to_byte_buffer,
    split_words,
)

VIEWS = ("content", "page")
METADATA_COLUMNS = ("source", "lang")
WORD_BUCKETS = 64
CATEGORY_BUCKETS = 32
# Features are stored as float16, which is precise enough for a linear model.
STORAGE_DTYPE = np.dtype("<f2")

# Character classes, in order: other (lowercase and all non-ASCII bytes), uppercase, digits,
# sentence punctuation, symbols, newlines, and other whitespace.
_CHAR_CLASSES = (
    b"",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    b" \t\r\v\f",
)
_N_WORD_CHAR_CLASSES = 5
_BYTE_TO_CHAR_CLASS = sum(
    class_id * np.isin(np.arange(256), list(chars))
    for class_id, chars in enumerate(_CHAR_CLASSES)
)


def build_quality_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_words`` and both `VIEWS`. Null or missing metadata is a category."""
    category_buckets = (
        F.pmod(
            F.xxhash64(F.lit(name), *{name} & set(docs.columns)),
            F.lit(CATEGORY_BUCKETS),
        )
        for name in METADATA_COLUMNS
    )
    rows = select_id_and_text(
        docs,
        *(
            bucket.alias(name)
            for bucket, name in zip(category_buckets, METADATA_COLUMNS)
        )
    )
    return rows.mapInArrow(
        _extract_views, "doc_id bigint, has_words boolean, content binary, page binary"
    )


def view_to_matrix(encoded: pa.Array) -> np.ndarray:
    """Decode a binary view column into a feature matrix with one row per document."""
    return (
        to_byte_buffer(encoded)[0]
        .view(STORAGE_DTYPE)
        .reshape(len(encoded), -1)
        .astype(np.float64)
    )


def _extract_views(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        words = split_words(chunk["text"])
        columns = {"doc_id": chunk["doc_id"], "has_words": words.lengths > 0}
        for name, features in zip(
            VIEWS,
            (_extract_content_features(words), _extract_page_features(chunk, words)),
        ):
            encoded = np.ascontiguousarray(features, STORAGE_DTYPE)
            offsets = np.arange(len(chunk) + 1) * encoded[0].nbytes
            columns[name] = from_byte_buffer(encoded, offsets, pa.binary())
        yield pa.record_batch(columns)


def _sqrt_frequencies(
    lengths: np.ndarray, categories: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return the square root of each category's relative frequency in runs of the given lengths."""
    counts = np.bincount(
        run_indices(lengths) * n_categories + categories,
        minlength=len(lengths) * n_categories,
    )
    return np.sqrt(counts.reshape(-1, n_categories) / np.maximum(lengths, 1)[:, None])


def _extract_content_features(words: Words) -> np.ndarray:
    """Extract features for hashed words, first/last character classes and consecutive repeats."""
    data, offsets = to_byte_buffer(words.vocabulary)
    char_classes = np.append(_BYTE_TO_CHAR_CLASS[data], 0)
    word_shapes = (
        char_classes[offsets[:-1]] * _N_WORD_CHAR_CLASSES
        + char_classes[offsets[1:] - 1]
    )
    buckets = (hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_BUCKETS).astype(
        np.int64
    )
    is_repeat = np.diff(words.indexes, prepend=-1) == 0
    is_repeat[words.bounds[:-1][words.lengths > 0]] = False
    return np.hstack(
        [
            _sqrt_frequencies(words.lengths, buckets[words.indexes], WORD_BUCKETS),
            _sqrt_frequencies(
                words.lengths, word_shapes[words.indexes], _N_WORD_CHAR_CLASSES**2
            ),
            _sqrt_frequencies(words.lengths, is_repeat, 2),
        ]
    )


def _count_distinct_words(words: Words) -> np.ndarray:
    doc_word_keys = np.sort(run_indices(words.lengths) << 32 | words.indexes)
    return np.bincount(
        doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] >> 32,
        minlength=len(words.lengths),
    )


def _extract_page_features(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    """Extract features for metadata, page/line/word sizes, repetitiveness and character classes."""
    data, offsets = to_byte_buffer(chunk["text"])
    n_bytes = np.diff(offsets)
    n_lines = pc.count_substring(chunk["text"], "\n").to_numpy() + 1
    compressed_sizes = np.array(
        [len(zlib.compress(page, 1)) for page in np.split(data, offsets[1:-1])]
    )
    log_sizes = np.log1p(
        [n_bytes, n_lines, n_bytes / n_lines, n_bytes / np.maximum(words.lengths, 1)]
    )
    compression_ratio = np.minimum(compressed_sizes / np.maximum(n_bytes, 1), 1)
    return np.column_stack(
        [
            *(
                np.eye(CATEGORY_BUCKETS)[chunk[name].to_numpy()] / 4
                for name in METADATA_COLUMNS
            ),
            *log_sizes / 8,
            compression_ratio,
            np.log(compression_ratio) / 2,
            _count_distinct_words(words) / np.maximum(words.lengths, 1),
            _sqrt_frequencies(n_bytes, _BYTE_TO_CHAR_CLASS[data], len(_CHAR_CLASSES)),
        ]
    )
