"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007) of a whole corpus.

The model is fully distributed, as a hash-partitioned table of n-gram counts:

1. documents are exploded into n-grams of all orders;
2. the n-grams are aggregated into the count table;
3. the count table is joined to the n-grams, partition by partition;
4. each word backs off to its longest n-gram with a count, and log scores are summed per document.

Between these steps, documents are batched into blocks. N-grams are pre-aggregated per block to
limit skew: a phrase that makes up a third of the corpus adds no more load to its partition than
any other that occurs in every block. A block's n-grams for one partition share a single row, which
saves most of the shuffle volume. These numeric arrays are packed as binary because Spark converts
arrays element by element.
"""

import math
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches, to_arrow_array
from reelwise.llm.texts import (
    Words,
    from_byte_buffer,
    split_and_hash_words,
    select_id_and_text,
    iter_ngram_hashes,
    run_indices,
    positions_within_runs,
    to_byte_buffer,
)
from reelwise.operators.frames import map_groups, union_all
from reelwise.session import task_count
from reelwise.sources.scratch import materialize, materialized, eager_shuffle_cleanup

ORDER = 3
BACKOFF = 0.4
PASSES = 4
BLOCK_BYTES = 2 << 20
BYTES_PER_NGRAM = 3

# The empty n-gram, whose count is the number of words in the corpus. All other hashes are odd.
_EMPTY_NGRAM = 0
_WORDS = "block int, vocabulary binary, indexes binary, bounds binary"
_WORD_TYPES = (np.uint64, np.int32, np.int64)
_NGRAMS = "part int, block int, ngrams binary, counts binary"
_COUNT_TABLE = "table_part int, ngram bigint, count bigint"
_JOINED = "joined_block int, part int, counts binary"
_SCORES = "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double"


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    passes: int = PASSES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per row.

    A lower-cased word's score is the count of its longest known n-gram divided by the count of that
    n-gram's context, multiplied by ``backoff`` for each context word dropped. Context never extends
    before the start of the text. An unknown word backs off once more, to 1 / (corpus words + 1).

    Counts come from all of ``corpus``. If it is omitted, each row is scored leave-one-out against
    the other rows of ``docs``, so a text cannot inflate its own score. Duplicate rows are scored
    separately and do count towards each other's scores. A text without words has a log score of 0
    and a null perplexity.

    Partitions are processed in ``passes``, each of which cleans up its shuffle files. More passes
    use less disk and do not affect the scores.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be positive, and backoff above 0 and at most 1"
        )
    blocks, n_blocks = _assign_blocks(docs)
    corpus_blocks, n_corpus_blocks = (
        (None, 0) if corpus is None else _assign_blocks(corpus)
    )
    n_parts = max(n_blocks + n_corpus_blocks, passes)
    pass_bounds = [n_parts * i // passes for i in range(passes + 1)]

    with eager_shuffle_cleanup(docs.sparkSession), ExitStack() as stack:
        words = stack.enter_context(materialized(_tokenize_blocks(blocks)))
        corpus_words = None
        if corpus is not None:
            corpus_words = stack.enter_context(
                materialized(_tokenize_blocks(corpus_blocks))
            )
        joined = union_all(
            materialize(
                _join_ngram_counts(words, corpus_words, order, n_parts, range(*bounds))
            )
            for bounds in pairwise(pass_bounds)
        )
    by_block = blocks.groupBy("block").cogroup(joined.groupBy("joined_block"))
    scores = by_block.applyInArrow(
        partial(_score_block, order, backoff, corpus is None), _SCORES
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[0]
    # Use larger blocks above a terabyte of input, so that an n-gram present in every block does
    # not skew its partition.
    block_bytes = max(BLOCK_BYTES, math.isqrt(n_bytes * BYTES_PER_NGRAM))
    n_blocks = max(math.ceil(n_bytes / block_bytes), task_count(docs.sparkSession))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    return texts.withColumn("block", block), n_blocks


def _tokenize_blocks(blocks: DataFrame) -> DataFrame:
    """Tokenize each block into a single row of `Words` with a hashed vocabulary."""
    return map_groups(blocks.groupBy("block"), _hash_block, _WORDS)


def _join_ngram_counts(
    words: DataFrame,
    corpus_words: DataFrame | None,
    order: int,
    n_parts: int,
    parts: range,
) -> DataFrame:
    """Explode ``words`` into n-grams and join their counts, for the hash partitions ``parts``."""
    explode = partial(_explode_ngrams, order, n_parts, parts)
    ngrams = words.mapInArrow(explode, _NGRAMS)
    if corpus_words is None:
        # Prune singletons: an n-gram that occurs once cannot appear in any other row.
        count_table = _build_count_table(ngrams, least=2)
    else:
        count_table = _build_count_table(
            corpus_words.mapInArrow(explode, _NGRAMS), least=1
        )
    by_part = ngrams.groupBy("part").cogroup(count_table.groupBy("table_part"))
    return by_part.applyInArrow(_join_partition, _JOINED)


def _build_count_table(ngrams: DataFrame, least: int) -> DataFrame:
    """Return the partition and ``count`` of each n-gram that occurs ``least`` or more times."""
    return map_groups(
        ngrams.groupBy("part"), partial(_count_partition, least), _COUNT_TABLE
    )


def _hash_block(block: pa.Table) -> pa.Table:
    fields = zip(split_and_hash_words(to_arrow_array(block["text"])), _WORD_TYPES)
    packed_fields = (
        _pack_arrays(values, dtype, [0, len(values)]) for values, dtype in fields
    )
    return pa.table(
        [block["block"][:1], *packed_fields], names=["block", *Words._fields]
    )


def _hash_ngrams(words: Words, order: int) -> np.ndarray:
    """Return odd 63-bit hashes of all n-grams, arranged by n-gram order and then by position."""
    positions = positions_within_runs(words.lengths)
    word_hashes = words.vocabulary.view(np.uint64)[words.indexes]
    by_order = enumerate(iter_ngram_hashes(word_hashes, words.bounds, order))
    return (
        np.concatenate([hashes[positions >= n] for n, hashes in by_order]) >> 1 | 1
    ).view(np.int64)


def _explode_ngrams(
    order: int, n_parts: int, parts: range, batches: Batches
) -> Batches:
    """Yield the sorted distinct ``ngrams`` and their counts for each block and hash partition."""
    # Each partition is a hash range, represented here by its exclusive lower bound.
    hash_bounds = np.array(
        [(part << 63) // n_parts - 1 for part in range(parts.start, parts.stop + 1)]
    )
    for block, *packed_fields in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        words = Words(
            *map(
                np.frombuffer,
                (field.as_buffer() for field in packed_fields),
                _WORD_TYPES,
            )
        )
        ngrams = _hash_ngrams(words, order)
        ngrams_in_range = ngrams.compress(
            (ngrams > hash_bounds[0]) & (ngrams <= hash_bounds[-1])
        )
        distinct, counts = np.unique(ngrams_in_range, return_counts=True)
        if parts.start == 0:
            distinct = np.append(_EMPTY_NGRAM, distinct)
            counts = np.append(len(words.indexes), counts)
        offsets = np.searchsorted(distinct, hash_bounds, side="right")
        columns = {
            "part": np.arange(parts.start, parts.stop, dtype=np.int32),
            "block": pa.repeat(block, len(parts)),
            "ngrams": _pack_arrays(distinct, np.int64, offsets),
            "counts": _pack_arrays(counts, np.int32, offsets),
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _pack_arrays(
    values: np.ndarray, kind: type, offsets: np.ndarray | list[int]
) -> pa.Array:
    """Cast ``values`` to dtype ``kind`` and pack each slice between ``offsets`` as binary."""
    values = values.astype(kind, copy=False)
    return from_byte_buffer(
        values.view(np.uint8), np.multiply(offsets, values.itemsize), pa.binary()
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets passed to `_pack_arrays`."""
    data, byte_offsets = to_byte_buffer(to_arrow_array(packed))
    values = data.view(kind)
    return values, byte_offsets // values.itemsize


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort, sped up by presorting with the index packed into the low bits."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def _count_partition(least: int, rows: pa.Table) -> pa.Table:
    ngrams, _ = _unpack_arrays(rows["ngrams"], np.int64)
    block_counts, _ = _unpack_arrays(rows["counts"], np.int32)
    sort_indices = _stable_argsort(ngrams)
    group_starts = np.flatnonzero(np.diff(ngrams[sort_indices], prepend=-1))
    counts = np.add.reduceat(block_counts[sort_indices], group_starts, dtype=np.int64)
    meets_min_count = counts >= least
    columns = {
        "table_part": pa.repeat(rows["part"][0], int(meets_min_count.sum())),
        "ngram": ngrams[sort_indices[group_starts[meets_min_count]]],
        "count": counts[meets_min_count],
    }
    return pa.table(columns)


def _join_partition(rows: pa.Table, table: pa.Table) -> pa.Table:
    """Replace each n-gram with its count in ``table``, or 0 if missing (a left hash join)."""
    ngrams, offsets = _unpack_arrays(rows["ngrams"], np.int64)
    matches = pc.index_in(ngrams, value_set=to_arrow_array(table["ngram"]))
    counts = to_arrow_array(table["count"]).take(matches).fill_null(0)
    columns = {
        "joined_block": rows["block"],
        "part": rows["part"],
        "counts": _pack_arrays(counts.to_numpy(), np.int64, offsets),
    }
    return pa.table(columns)


def _score_block(
    order: int, backoff: float, leave_out_own: bool, block: pa.Table, joined: pa.Table
) -> pa.Table:
    words = split_and_hash_words(to_arrow_array(block["text"]))
    doc_indices = run_indices(words.lengths)
    positions = positions_within_runs(words.lengths)
    corpus_counts, _ = _unpack_arrays(joined.sort_by("part")["counts"], np.int64)
    has_ngram = positions >= np.arange(order)[:, None]
    ngram_doc_indices = (
        np.broadcast_to(doc_indices, has_ngram.shape)[has_ngram]
        if leave_out_own
        else None
    )
    counts_by_order = np.zeros(has_ngram.shape, np.int64)
    counts_by_order[has_ngram] = _lookup_occurrence_counts(
        _hash_ngrams(words, order), corpus_counts[1:], ngram_doc_indices
    )

    context_counts = corpus_counts[0] - leave_out_own * words.lengths[
        doc_indices
    ].astype(np.int64)
    ratio = 1 / (context_counts + 1)
    matched_order = np.count_nonzero(counts_by_order > 0, axis=0)
    for counts in counts_by_order:
        np.divide(counts, context_counts, out=ratio, where=counts > 0)
        context_counts = np.roll(counts, 1)

    log_scores = np.log10(ratio) + (
        np.minimum(positions + 1, order) - matched_order
    ) * math.log10(backoff)
    columns = {
        "doc_id": block["doc_id"],
        "n_words": words.lengths.astype(np.int64),
        "n_unknown": np.bincount(doc_indices[matched_order == 0], minlength=len(block)),
        "log10_score": np.bincount(doc_indices, log_scores, len(block)).astype(
            np.float64
        ),
    }
    return pa.table(columns)


def _lookup_occurrence_counts(
    ngrams: np.ndarray, counts: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Look up each n-gram's count, excluding its own document if ``doc_indices`` is given.

    ``counts`` is aligned with the distinct n-grams in ascending order, as the partitions return it.
    """
    sort_indices = _stable_argsort(ngrams)
    is_new_ngram = np.diff(ngrams[sort_indices], prepend=-1) != 0
    counts_in_hash_order = counts[np.cumsum(is_new_ngram) - 1]
    if doc_indices is not None:
        group_starts = np.flatnonzero(
            is_new_ngram | (np.diff(doc_indices[sort_indices], prepend=-1) != 0)
        )
        in_doc_counts = np.diff(group_starts, append=len(ngrams))
        counts_in_hash_order -= np.repeat(in_doc_counts, in_doc_counts)
    result = np.empty_like(counts_in_hash_order)
    result[sort_indices] = counts_in_hash_order
    return result
