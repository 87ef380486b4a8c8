"""Byte-level BPE: encoding by a priority queue over a doubly linked list, decoding by concatenation."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from crashmart.llm.arrays import binary_array, binary_parts, list_parts
from crashmart.llm.byte_level import ChunkedEncoder, read_vocabulary
from crashmart.llm.chunks import CHUNK_SLICE_BYTES
from crashmart.llm.documents import (
    document_text,
    broadcast_with_code,
    with_computed_columns,
)


def encode_documents(
    docs: DataFrame, vocabulary_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching the output of the tokenizers library with ``add_special_tokens=False``.

    ``with_decoded`` also decodes the ids into ``decoded_text`` in the same pass, for round-trip checks of a vocabulary.

    There is no shuffle, and only the vocabulary is broadcast. Null and empty texts produce no ids. Special token
    strings map to their token ids. Encoding n bytes takes O(n log n) time, even if the text is a single word.
    Rows are encoded independently, so null ids and duplicate rows do not affect the result. Result columns
    overwrite input columns of the same name, and empty input produces empty output.
    """
    codec = broadcast_with_code(docs.sparkSession, BytePairCodec(vocabulary_path))

    def encode(texts: pa.Array) -> list:
        ids = codec.value.encode_texts(texts)
        return [ids, codec.value.decode_lists(ids)] if with_decoded else [ids]

    schema = "token_ids array<int>" + (", decoded_text string" if with_decoded else "")
    return with_computed_columns(
        docs, encode, schema, document_text(), slice_bytes=CHUNK_SLICE_BYTES
    )


def decode_documents(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, keeping special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = broadcast_with_code(encoded_df.sparkSession, BytePairCodec(vocabulary_path))
    token_ids = col("token_ids").cast("array<bigint>")
    return with_computed_columns(
        encoded_df,
        lambda ids: [codec.value.decode_lists(ids)],
        "decoded_text string",
        token_ids,
    )


class BytePairCodec(ChunkedEncoder):
    """BPE encoder and decoder built from a vocabulary's merge rules and tokens.

    Only pre-tokenization is delegated to the tokenizers library, as it depends on that library's Unicode version.
    """

    def __init__(self, vocabulary_path: str):
        settings = read_vocabulary(vocabulary_path)
        super().__init__(settings)
        vocab = settings["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._splitter = ByteLevel(add_prefix_space=False)

        char_to_byte = _byte_alphabet()
        self._byte_ids = {character: vocab[character] for character in char_to_byte}
        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        sorted_special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, sorted_special_tokens)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        # The last entry is an empty sentinel that all unknown ids map to.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode_chunks(self, chunks: list[str]) -> Iterable[bytes]:
        return map(self._encode_chunk, chunks)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        ids, bounds = list_parts(id_lists)
        unknown_id = len(self._spellings) - 1
        data, token_bounds = binary_parts(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = binary_array(data, token_bounds[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._merge(list(map(self._byte_ids.__getitem__, word)))
        return array("i", ids).tobytes()

    def _merge(self, symbols: list) -> list[int]:
        """Apply merges in order of rank, then position. Skip stale heap entries whose pair has changed."""
        get_rank = self._ranks.get
        merges = self._merges
        size = len(symbols)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        next_links = list(range(1, size + 1))
        prev_links = list(range(-1, size))
        # Indices -1 and size both refer to this sentinel, which terminates the linked list at both ends.
        symbols.append(None)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            symbols[pos], symbols[right_pos] = merged, None
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 and up."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }
