"""Helpers for reading documents and for splitting and hashing their words on the executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches
from reelwise.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tasks process this much text at a time, which bounds memory regardless of the Arrow batch size.
CHUNK_BYTES = 2 << 20
MAX_BROADCAST_IDS = 1_000_000


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping null ids."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce("text", F.lit(""))
    return docs.filter(doc_id.isNotNull()).select(
        doc_id, text.alias("text"), *extra_cols
    )


def materialize_distinct_ids(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Materialize the distinct ids in ``key``, with a broadcast hint if there are few enough.

    Spark's auto-broadcast threshold ignores that the alternative is to shuffle every text.
    """
    ids = materialize(df.select(key).distinct())
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def chunk_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


class Words(NamedTuple):
    """Texts as a flat array of ``vocabulary`` indices; text i is ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array | np.ndarray
    indexes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per vocabulary entry, over the words of each text."""
        return np.bincount(
            run_indices(self.lengths), values[self.indexes], len(self.lengths)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.values)
    indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Arrow emits an empty word for leading or trailing whitespace.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    adjusted_offsets = offsets - np.searchsorted(empty_positions, offsets)
    return Words(
        encoded.dictionary, np.delete(indices, empty_positions), adjusted_offsets
    )


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and its byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output step, a bijective mix of unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_byte_buffer(strings)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((positions_within_runs(np.diff(offsets)) << 8 | data).view(np.uint64)),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def split_and_hash_words(texts: pa.Array) -> Words:
    """Apply `split_words` and replace the vocabulary with hashes of the lowercased words."""
    words = split_words(texts)
    return words._replace(vocabulary=hash_strings(pc.utf8_lower(words.vocabulary)))


def iter_ngram_hashes(
    symbols: np.ndarray, offsets: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 1 to ``max_n``.

    N-grams never cross the run boundaries in ``offsets``; near the start of a run they are truncated.
    """
    starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = np.zeros(len(symbols), np.uint64)
    for _ in range(max_n):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = 0
        hashes = mix64(prefix_hashes + symbols)
        yield hashes
