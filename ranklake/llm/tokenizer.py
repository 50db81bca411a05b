"""Batch encoding of whole texts with a byte-level BPE tokenizer.

Such a tokenizer never merges across word boundaries. Texts are therefore split at a subset of those boundaries,
each distinct chunk is encoded once, and the token ids are concatenated. The result is identical to encoding each
text in one call, in a tenth of the time.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ranklake.llm.arrays import Ragged, lengths_to_offsets, byte_lookup_table

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 512

# The leading UTF-8 bytes of all whitespace characters.
_MAYBE_WHITESPACE_BYTES = byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER_BYTES = byte_lookup_table(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
)
_PUNCTUATION_BYTES = byte_lookup_table(b".,;:!?")
_VISIBLE_ASCII_BYTES = byte_lookup_table(bytes(range(0x21, 0x7F)))


def distribute_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "ByteTokenizer"]:
    """Broadcast a tokenizer file to the executors, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    Tasks call the returned function to get the tokenizer. Each worker reuses it, and its chunk cache, across tasks.
    """
    definition = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")
    # Broadcast plain text, because executors without this package can't deserialize its classes from a broadcast.
    broadcast = spark.sparkContext.broadcast(
        {"definition": ByteTokenizer(definition).definition}
    )

    def get_tokenizer() -> ByteTokenizer:
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = ByteTokenizer(broadcast.value["definition"])
        return broadcast.value["tokenizer"]

    return get_tokenizer


class ByteTokenizer:
    """Encodes texts using the JSON ``definition`` of a lossless byte-level tokenizer, without adding special tokens.

    A special token's string inside a text is encoded as that token, matching the ``tokenizers`` default.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = Ragged.of(
            pa.array(
                [token["content"] for token in config["added_tokens"]], pa.string()
            )
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
            or len(_find_chunk_boundaries(added_tokens)) > len(added_tokens.bounds)
        ):
            raise ValueError(
                "The tokenizer must be byte-level, split at words, and leave the text as it is."
            )
        self.definition = json.dumps(
            config | {"truncation": None, "padding": None, "post_processor": None}
        )
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 encoded text."""
        chunks = Ragged(texts.values, _find_chunk_boundaries(texts))
        dict_encoded = chunks.to_binary().dictionary_encode()
        cache_indices = self._rows_of(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(chunks.bounds, texts.bounds)]
        )

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each consecutive token, followed by the end offset of the last."""
        return lengths_to_offsets(self._token_bytes[ids])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        # The vocabulary represents each byte as one character, whereas added tokens are plain text.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids = Ragged(np.empty(0, "<u4"), np.zeros(1, np.int64))

    def _rows_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._forget()
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        ids = []
        for start in range(0, len(uncached), _CHUNKS_PER_CALL):
            words = (
                uncached.slice(start, _CHUNKS_PER_CALL).cast(pa.string()).to_pylist()
            )
            ids += self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, "<u4")
        ends = np.searchsorted(self.byte_bounds(ids), Ragged.of(uncached).bounds[1:])
        values, bounds = self._known_ids
        self._known_ids = Ragged(
            np.concatenate([values, ids]), np.concatenate([bounds, len(values) + ends])
        )
        self._known = pa.concat_arrays([self._known, uncached])
        return cache_indices


def _find_chunk_boundaries(texts: Ragged) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer regex always ends a match, regardless of context."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    candidates = 1 + np.flatnonzero(data[1:-1] <= ord("?"))
    prev_byte = data[candidates - 1]
    byte = data[candidates]
    starts_word = ~_MAYBE_WHITESPACE_BYTES[data[candidates + 1]]
    ends_line = (byte == ord("\n")) & _VISIBLE_ASCII_BYTES[prev_byte]
    is_boundary[
        candidates[
            ends_line
            | ((byte == ord(" ")) & starts_word)
            | (_PUNCTUATION_BYTES[byte] & _LETTER_BYTES[prev_byte])
        ]
    ] = True
    is_boundary[candidates[ends_line & starts_word] + 1] = True
    return np.flatnonzero(is_boundary)
