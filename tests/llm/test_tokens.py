"""Test token counting and sequence packing against the reference tokenizer libraries."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise.llm import packing, queries
from reelwise.llm.token_counts import count_tokens
from reelwise.llm.tokenizer import DEFAULT_TOKENIZER_FILE, PreTokenEncoder
from reelwise.sources.tables import small_table
from tests.comparison import assert_same_rows
from tests.llm import corpus

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　​",
    *"aZ7éàĀ你.,!'<|>_\x00\U0001f600",
    *("  ", "'s", "'ll", " the", "<|endoftext|>"),
]


def tokenizer_file(name: str = DEFAULT_TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str = DEFAULT_TOKENIZER_FILE):
    """Return a function that encodes text to token IDs using the reference library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_file(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder() -> PreTokenEncoder:
    return PreTokenEncoder(".json", tokenizer_file().read_bytes())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_pre_tokenization_preserves_token_ids(texts):
    pre_tokens = encoder().split(pa.array(texts, pa.string()))
    encoded = (
        encoder().encode(pre_tokens.vocabulary).take(pre_tokens.indexes).to_pylist()
    )
    for text, start, stop in zip(texts, pre_tokens.bounds, pre_tokens.bounds[1:]):
        assert np.frombuffer(
            b"".join(encoded[start:stop]), np.uint32
        ).tolist() == library()(text)


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    docs_pdf = corpus.read(sample_dir, "documents")
    counts = [(len(text.encode()), len(library()(text))) for text in docs_pdf["text"]]
    expected = [
        (doc_id, *count, count[1] > 1024)
        for doc_id, count in zip(docs_pdf["doc_id"], counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize("table_slots", [1, 1 << 18])
def test_edge_case_token_counts_are_independent_of_table_size(spark, table_slots):
    expected = [
        (doc_id, len(text.encode()), len(library()(text)))
        for doc_id, text in corpus.EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        count_tokens(corpus.make_edge_case_documents(spark), table_slots=table_slots),
        expected,
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_non_default_tokenizer_counts_match_full_text_encoding(spark, name):
    texts = ["", "  Two  Words ", corpus.generate_text(300, 1), "a <|endoftext|> b"]
    counts_df = count_tokens(corpus.documents(spark, texts), str(tokenizer_file(name)))
    assert_same_rows(
        counts_df.drop("n_bytes"), enumerate(len(library(name)(text)) for text in texts)
    )


def assert_contiguous_packing(packed_pdf: pd.DataFrame, capacity: int) -> None:
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - packed_pdf["length"] == packed_pdf["offset"]
    ).all() and end_offsets.max() <= capacity


def test_packed_pieces_preserve_token_ids_with_high_utilization(spark, medium_dir):
    expected = []
    for doc in corpus.read(medium_dir, "documents").itertuples():
        token_ids = np.array([*library()(doc.text), 2], "<u4")
        for piece_index, stop in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(0, stop - 1024)
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    packed_pdf = queries.packed_pieces(spark, medium_dir).toPandas()
    assert_same_rows(packed_pdf.iloc[:, :5].values.tolist(), expected)
    assert_contiguous_packing(packed_pdf, 1024)
    assert (
        packed_pdf["sequence_id"].nunique() < 1.01 * packed_pdf["length"].sum() / 1024
    )


def test_assembled_sequences_round_trip_edge_case_documents(spark):
    pieces_df = packing.tokenize_into_pieces(
        corpus.make_edge_case_documents(spark), capacity=300
    )
    packed_df = packing.pack(pieces_df, capacity=300)
    sequences_by_id = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    expected_ids = {
        doc_id: [*library()(text), 2] for doc_id, text in corpus.EDGE_CASE_TEXTS
    }
    packed_pdf = packed_df.drop("ids").toPandas()
    for piece in packed_pdf.itertuples():
        sequence = sequences_by_id[piece.sequence_id]
        actual_ids = np.frombuffer(sequence.ids, "<u4")[piece.offset :][: piece.length]
        assert (
            actual_ids.tolist()
            == expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.doc_id, piece.length) in zip(sequence.doc_ids, sequence.lengths)
    assert packed_pdf["length"].sum() == sum(
        len(expected_ids[doc_id]) for doc_id, _ in corpus.EDGE_CASE_TEXTS
    )
    assert_contiguous_packing(packed_pdf, 300)


def test_tree_merge_combines_underfilled_sequences_across_groups(spark):
    rng = random.Random(1)
    rows = [(item_id, rng.randint(1, 6), "old") for item_id in range(400)]
    pieces_df = small_table(spark, rows, "item int, length int, offset string")
    packed_pdf = packing.pack(
        pieces_df, capacity=100, group_items=12, fan_in=4
    ).toPandas()
    assert sorted(zip(packed_pdf["item"], packed_pdf["length"])) == [
        row[:2] for row in rows
    ]
    assert_contiguous_packing(packed_pdf, 100)
    assert (
        packed_pdf["sequence_id"].nunique()
        <= 1.25 * packed_pdf["length"].sum() / 100
        < 400 / 12
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        packing.pack(small_table(spark, [(length,)], "length int"), capacity=10)


def test_empty_input_returns_empty_token_counts_and_packing_plan(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        count_tokens(empty_df).isEmpty()
        and packing.build_packing_plan(empty_df).isEmpty()
    )
