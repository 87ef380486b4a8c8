"""Binary format of a token shard. It needs only numpy, so a training loop can read it from a memory map.

A file is a sequence of little-endian 64-bit integers:

    header       magic bytes ``TOKS8B01``, tokens per block, number of documents, number of blocks
    doc_ids      one per document
    id_bounds    token offset of each document, followed by the total token count
    word_bounds  word offset of each block, followed by the total word count
    words        Simple-8b packed token ids. All blocks except the last have the same token count, and
                 blocks are not aligned to document boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crashmart.llm.arrays import sizes_to_bounds
from crashmart.llm.simple8b import pack, unpack

MAGIC = b"TOKS8B01"
TOKENS_PER_BLOCK = 480
_BLOCKS_PER_BATCH = 2048


@dataclass(frozen=True)
class TokenShard:
    block_ids: int
    doc_ids: np.ndarray
    id_bounds: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, ids: np.ndarray, id_bounds: np.ndarray
    ) -> TokenShard:
        words, block_sizes = [], []
        batch_size = TOKENS_PER_BLOCK * _BLOCKS_PER_BATCH
        for batch in np.split(ids, range(batch_size, len(ids), batch_size)):
            packed, word_bounds = pack(
                batch, np.append(np.arange(0, len(batch), TOKENS_PER_BLOCK), len(batch))
            )
            words.append(packed)
            block_sizes.append(np.diff(word_bounds))
        return cls(
            TOKENS_PER_BLOCK,
            doc_ids,
            id_bounds,
            sizes_to_bounds(np.concatenate(block_sizes)),
            np.concatenate(words),
        )

    @classmethod
    def from_buffer(cls, content: bytes) -> TokenShard:
        """Create a zero-copy view of a serialized shard without decoding its tokens."""
        if len(content) < 32 or len(content) % 8 or bytes(content[:8]) != MAGIC:
            raise ValueError("Not a token file")
        values = np.frombuffer(content, "<i8")
        tokens_per_block, num_docs, num_blocks = values[1:4].tolist()
        section_offsets = np.cumsum([num_docs, num_docs + 1, num_blocks + 1])
        doc_ids, id_bounds, word_bounds, words = np.split(values[4:], section_offsets)
        if len(word_bounds) != num_blocks + 1 or word_bounds[-1] != len(words):
            raise ValueError("The token file is cut off")
        return cls(tokens_per_block, doc_ids, id_bounds, word_bounds, words.view("<u8"))

    def to_bytes(self) -> bytes:
        header = np.array(
            [self.block_ids, len(self.doc_ids), len(self.word_bounds) - 1]
        )
        sections = [
            header,
            self.doc_ids,
            self.id_bounds,
            self.word_bounds,
            self.words.view(np.int64),
        ]
        return b"".join(
            [MAGIC, *[np.ascontiguousarray(section, "<i8") for section in sections]]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that overlap that range."""
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        ids = unpack(
            self.words[self.word_bounds[start_block] : self.word_bounds[stop_block]]
        )
        return ids[
            start - start_block * self.block_ids : stop - start_block * self.block_ids
        ]
