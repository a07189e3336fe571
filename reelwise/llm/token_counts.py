"""Exact token counts in a single pass over the texts, without a shuffle.

A few thousand pre-tokens make up most of any text. Their token counts are broadcast in a fixed-size
hash table; all other pre-tokens are encoded on demand through a per-worker cache.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches
from reelwise.llm.texts import chunk_batches, hash_strings, select_id_and_text
from reelwise.llm.tokenizer import PreTokenEncoder, broadcast_tokenizer, get_encoder

TABLE_SLOTS = 1 << 18
# Maximum number and size of the texts sampled to populate the table. The sample affects only the
# cache hit rate, never the counts.
SAMPLE_TEXTS = 2_000
SAMPLE_TEXT_BYTES = 16_384

_SLOT_DTYPE = np.dtype([("fingerprint", np.uint64), ("length", np.uint16)])


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, table_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    Counts match the tokenizer library's for the whole text, without added special tokens,
    truncation or padding. A special token's string inside a text counts as that token. Null and
    empty texts have zero bytes and zero tokens.
    """
    texts = select_id_and_text(docs)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encoder = PreTokenEncoder(*tokenizer.value["file"])
    table = _build_token_count_cache(_sample(texts), encoder, table_slots)
    count_fn = partial(
        _count_batch_tokens, tokenizer, docs.sparkSession.sparkContext.broadcast(table)
    )
    return texts.mapInArrow(count_fn, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def _sample(texts: DataFrame) -> pa.Array:
    sampled = texts.sample(
        fraction=min(1.0, SAMPLE_TEXTS / max(texts.count(), 1)), seed=0
    )
    short_texts = sampled.filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    return (
        short_texts.select("text")
        .limit(SAMPLE_TEXTS)
        .toArrow()["text"]
        .combine_chunks()
    )


def _build_token_count_cache(
    sample: pa.Array, encoder: PreTokenEncoder, n_slots: int
) -> np.ndarray:
    """Build a direct-mapped cache of token counts; collisions keep the most frequent pre-token."""
    pre_tokens = encoder.split(sample)
    by_frequency = pre_tokens.vocabulary.take(
        np.argsort(-np.bincount(pre_tokens.indexes))
    )
    keys = hash_strings(by_frequency)
    slots, first_indices = np.unique(keys % n_slots, return_index=True)
    table = np.zeros(n_slots, _SLOT_DTYPE)
    table["fingerprint"][slots] = keys[first_indices]
    table["length"][slots] = encoder.lengths(by_frequency.take(first_indices))
    return table


def _count_batch_tokens(
    tokenizer: Broadcast, table: Broadcast, batches: Batches
) -> Batches:
    encoder = get_encoder(tokenizer)
    for chunk in chunk_batches(batches):
        pre_tokens = encoder.split(chunk["text"])
        keys = hash_strings(pre_tokens.vocabulary)
        slots = table.value[keys % len(table.value)]
        lengths = slots["length"].astype(np.int64)
        is_miss = slots["fingerprint"] != keys
        lengths[is_miss] = encoder.lengths(pre_tokens.vocabulary.filter(is_miss))
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "n_tokens": pre_tokens.sum_per_text(lengths).astype(np.int64),
        }
        yield pa.record_batch(columns)
