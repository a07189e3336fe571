"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Groups of pieces are bin-packed in parallel using best-fit decreasing. Nearly full bins are final.
The rest are merged up a tree, where each node repacks its children's bins as single items.
"""

import math
from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import Batches
from reelwise.llm.texts import (
    chunk_batches,
    from_byte_buffer,
    select_id_and_text,
    run_indices,
    positions_within_runs,
    to_byte_buffer,
)
from reelwise.llm.tokenizer import TOKEN_ID_BYTES, broadcast_tokenizer, get_encoder
from reelwise.operators.frames import map_groups
from reelwise.sources.scratch import materialize

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2
ITEMS_PER_GROUP = 32_768
FAN_IN = 8
BIN_FILL_THRESHOLD = 0.98

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "node bigint, item bigint, bin bigint, offset bigint, open_length bigint"
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than
    ``capacity``. Null or empty text yields one piece containing only ``end_id``. Duplicate rows
    yield duplicate pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id), _PIECES_SCHEMA
    )


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = get_encoder(tokenizer)
    for chunk in chunk_batches(batches):
        pre_tokens = encoder.split(chunk["text"])
        data, byte_offsets = to_byte_buffer(
            encoder.encode(pre_tokens.vocabulary).take(pre_tokens.indexes)
        )
        doc_offsets = byte_offsets[pre_tokens.bounds] // TOKEN_ID_BYTES
        token_ids = np.insert(data.view(np.uint32), doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )

        n_tokens = np.diff(doc_offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_idx = run_indices(n_pieces)
        piece_idx = positions_within_runs(n_pieces)
        stop = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(stop, capacity)
        columns = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": from_byte_buffer(
                token_ids, np.append(0, np.cumsum(length)) * TOKEN_ID_BYTES, pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_items: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Existing columns with those two names are replaced; all others are preserved. Sequences have no
    gaps and hold at most ``capacity`` tokens. Rows of equal length are placed in input order, and
    a length outside 1 to ``capacity`` raises an error. No tree node receives many more than
    ``group_items`` items, since each child passes only its least-filled bins to its parent.
    """
    if fan_in < 2:
        raise ValueError("a tree needs a fan-in of at least 2")
    payload = pieces.drop("sequence_id", "offset")
    length_error = F.raise_error(
        F.lit(f"the length of a piece must be from 1 to {capacity}")
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        length_error
    )
    # Materialize so that the generated row ids stay stable across task retries.
    rows = materialize(
        payload.select(
            F.monotonically_increasing_id().alias("item"),
            length.cast("bigint").alias("length"),
            F.struct("*").alias("row"),
        )
    )
    short_rows = rows.filter(F.col("length") < capacity)
    full_rows = rows.filter(F.col("length") == capacity)
    packed = short_rows.join(
        _pack_in_tree(short_rows, capacity, group_items, fan_in), "item"
    )
    singleton_bins = full_rows.withColumns({"bin": F.col("item"), "offset": F.lit(0)})
    return packed.unionByName(singleton_bins).select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def _pack_in_tree(
    items: DataFrame, capacity: int, group_items: int, fan_in: int
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``. A bin takes its first item's id."""
    pack_node = partial(_pack_node, capacity, math.ceil(group_items / fan_in))

    def pack_level(level_items: DataFrame, n_nodes: int) -> DataFrame:
        placements = materialize(
            map_groups(level_items.groupBy("node"), pack_node, _PLACEMENT_SCHEMA)
        )
        if n_nodes == 1:
            return placements.select("item", "bin", "offset")
        open_bins = placements.filter(F.isnotnull("open_length")).select(
            F.expr(f"node div {fan_in}").alias("node"),
            "item",
            F.col("open_length").alias("length"),
        )
        parent_placements = pack_level(open_bins, math.ceil(n_nodes / fan_in)).toDF(
            "bin", "into", "shift"
        )
        return placements.join(parent_placements, "bin", "left").select(
            "item",
            F.coalesce("into", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
        )

    n_leaves = max(1, math.ceil(items.count() / group_items))
    leaf = F.pmod(F.xxhash64("item"), F.lit(n_leaves))
    return pack_level(items.select(leaf.alias("node"), "item", "length"), n_leaves)


def _pack_node(capacity: int, most_open: int, items: pa.Table) -> pa.Table:
    """Pack by best-fit decreasing. Bins to be repacked have ``open_length`` on their first item."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    bins, offsets = [], []
    bins_by_free_space: list[tuple[int, int]] = []
    for item_idx, length in enumerate(items["length"].to_numpy().tolist()):
        best_fit = bisect_left(bins_by_free_space, (length, 0))
        free_space, first_idx = (
            bins_by_free_space.pop(best_fit)
            if best_fit < len(bins_by_free_space)
            else (capacity, item_idx)
        )
        bins.append(first_idx)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(bins_by_free_space, (free_space - length, first_idx))

    open_lengths = [None] * len(items)
    for free_space, first_idx in bins_by_free_space[-most_open:]:
        if capacity - free_space < BIN_FILL_THRESHOLD * capacity:
            open_lengths[first_idx] = capacity - free_space
    columns = {
        "node": items["node"],
        "item": items["item"],
        "bin": items["item"].take(bins),
        "offset": pa.array(offsets, pa.int64()),
        "open_length": pa.array(open_lengths, pa.int64()),
    }
    return pa.table(columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def build_packing_plan(docs: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Return each piece's placement, replacing ``ids`` with ``ids_crc32`` to avoid shuffling them."""
    pieces = tokenize_into_pieces(docs, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
