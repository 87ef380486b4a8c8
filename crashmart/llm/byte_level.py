"""Shared utilities for byte-level BPE encoders: vocabulary loading and chunked encoding."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from crashmart.llm.arrays import binary_parts, sizes_to_bounds, list_array
from crashmart.llm.chunks import ChunkCache, split_into_chunks
from crashmart.llm.words import in_range

# UTF-8 lead bytes of characters that are, or may be treated as, whitespace.
_WHITESPACE_LEAD_BYTES = [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]


def read_vocabulary(path: str) -> dict:
    """Load a ``tokenizer.json`` file and validate that it describes plain byte-level BPE."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings["model"]
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    unsupported_options = [
        settings.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *[
            token[flag]
            for token in settings["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ],
        *[set(token["content"]) & set(" \n.,") for token in settings["added_tokens"]],
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return settings


class ChunkedEncoder(ABC):
    """Base encoder that encodes each distinct chunk once and gathers the token ids for each text."""

    def __init__(self, settings: dict):
        self._is_visible = np.ones(256, bool)
        # Special tokens are extracted before pre-tokenization, so whitespace preceding one must not be split.
        self._is_visible[
            _WHITESPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in settings["added_tokens"]]
        ] = False
        self._cache = ChunkCache()

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> Iterable[bytes]:
        """Return the token ids of each chunk as packed 32-bit integers."""

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        data, byte_bounds = binary_parts(texts)
        chunks = split_into_chunks(data, byte_bounds, self._word_starts(data))
        packed_ids = self._cache.results(chunks.distinct, self.encode_chunks)
        token_counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids = list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), sizes_to_bounds(token_counts)
        ).take(chunks.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[chunks.bounds])

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of bytes guaranteed to start a word. More split points mean more chunk reuse."""
        next_is_visible = self._is_visible.take(np.roll(data, -1))
        newline_mask = (data == ord("\n")) & next_is_visible
        punctuation_mask = ((data == ord(".")) | (data == ord(","))) & in_range(
            np.roll(data, 1), "a", "z"
        )
        return (
            (data == ord(" ")) & next_is_visible
            | newline_mask
            | np.roll(newline_mask, 1)
            | punctuation_mask
        )
