"""Tokenization with a pretrained tokenizer, encoding each distinct pre-token once.

Byte-level BPE never merges across the boundaries of its split pattern, so a text's token ids are
the concatenated ids of its pre-tokens, and each distinct pre-token needs to be encoded only once.
"""

import json
import os
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise.llm.texts import Words, from_byte_buffer, to_byte_buffer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_BYTES = 4
MAX_CACHE_ENTRIES = 600_000
MAX_CACHED_LENGTH = 48

# The second-to-last byte of every non-ASCII whitespace character in UTF-8 is one of these.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = b"\xc2\x80\x81\x9a\xa0"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class PreTokenEncoder:
    """A tokenizer wrapper with a bounded cache of encoded pre-tokens.

    ``.json`` files are loaded with ``tokenizers`` and ``.model`` files with ``sentencepiece``. Texts
    are split only where the token ids are guaranteed not to change, which holds for byte-level BPE
    with the standard pattern. For any other tokenizer, each text is a single pre-token.
    """

    def __init__(self, suffix: str, content: bytes) -> None:
        self._cache: dict[str, bytes] = {}
        self._cut_before = _build_byte_mask(b"")
        if suffix == ".model":
            self._library = SentencePieceProcessor(model_proto=content, num_threads=1)
            return
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._cut_before = _build_byte_mask(
            _get_separators(json.loads(content)).encode()
        )

    def split(self, texts: pa.Array) -> Words:
        """Split where whitespace follows non-whitespace or punctuation follows an alphanumeric."""
        data, offsets = to_byte_buffer(texts)
        candidates = np.flatnonzero(self._cut_before[data[2:]]) + 2
        prev_bytes = data[candidates - 1]
        maybe_multibyte_space = (prev_bytes >= 0x80) & _build_byte_mask(
            _MULTIBYTE_SPACE_PENULTIMATE_BYTES
        )[data[candidates - 2]]
        ends_word = (
            (data[candidates] <= 0x20) & (prev_bytes > 0x20) & ~maybe_multibyte_space
        )
        follows_alnum = _build_byte_mask(
            (string.ascii_letters + string.digits).encode()
        )[prev_bytes]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[ends_word | follows_alnum]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(from_byte_buffer(data, boundaries, pa.string()))
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a binary value of packed uint32 token ids."""
        strings = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, strings))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        # Frequent pre-tokens are cached early, so evict the newest entries first.
        while self._cache and len(self._cache) + len(misses) > MAX_CACHE_ENTRIES:
            self._cache.popitem()
        for i, ids in zip(misses, self._library_ids([strings[i] for i in misses])):
            encoded[i] = array("I", ids).tobytes()
            if len(strings[i]) <= MAX_CACHED_LENGTH:
                self._cache[strings[i]] = encoded[i]
        return pa.array(encoded, pa.large_binary())

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return pc.binary_length(self.encode(pre_tokens)).to_numpy() // TOKEN_ID_BYTES

    def _library_ids(self, pre_tokens: list[str], batch_size: int = 1024):
        for start in range(0, len(pre_tokens), batch_size):
            batch = pre_tokens[start : start + batch_size]
            if isinstance(self._library, Tokenizer):
                encodings = self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                yield from (encoding.ids for encoding in encodings)
            else:
                yield from self._library.encode(batch)


def _get_separators(config: dict) -> str:
    """Return the characters that are safe to split before under this ``tokenizers`` config."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    added_token_chars = {
        character for token in added_tokens for character in token["content"]
    }
    return (
        "".join(set(" \n" + string.punctuation) - added_token_chars)
        if is_standard
        else ""
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file; the default file is read from ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"a tokenizer is a .json or .model file, not {file.name}")
    return spark.sparkContext.broadcast({"file": (file.suffix, file.read_bytes())})


def get_encoder(tokenizer: Broadcast) -> PreTokenEncoder:
    """Return the per-process encoder, stored on the broadcast value so tasks reuse its cache."""
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = PreTokenEncoder(*state["file"])
    return state["encoder"]
