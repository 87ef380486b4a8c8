"""Count SentencePiece BPE tokens using a heap and a linked list of symbols, without generating token ids."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from crashmart.llm.arrays import binary_parts, row_sums
from crashmart.llm.chunks import CHUNK_SLICE_BYTES, ChunkCache, split_into_chunks
from crashmart.llm.documents import (
    document_text,
    broadcast_with_code,
    with_computed_columns,
)

SPACE_MARK = "\u2581"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (SentencePiece token count, excluding BOS and EOS).

    There is no shuffle, and only the vocabulary is broadcast. Null and empty texts have no tokens. Strings
    such as ``<s>`` are treated as plain text. A text of n characters takes O(n log n) time even without spaces.
    Rows are counted independently, so null ids and duplicate rows need no special handling. Existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    counter = broadcast_with_code(docs.sparkSession, TokenCounter(model_path))

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), counter.value.count_texts(texts)]

    return with_computed_columns(
        docs,
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        document_text(),
        slice_bytes=CHUNK_SLICE_BYTES,
    )


class TokenCounter:
    """Token counter for BPE models with byte fallback, a leading space and no other normalization."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        # Pieces with equal scores share a rank, so ties are merged left to right.
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._cache = ChunkCache()

        probe = " \ufb01 A  b\t\n"
        if (
            model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or not model.is_byte(model.piece_to_id("<0x00>"))
            or any(
                " " in piece.lstrip(" ") or not self._alphabet.issuperset(piece)
                for piece in scores
            )
        ):
            raise ValueError(
                f"{model_path} must fall back to bytes, split at spaces and leave text unnormalized"
            )

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        data, byte_bounds = binary_parts(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        # Spaces only occur at the start of a piece, so it is safe to split before each run of spaces.
        prev_bytes = np.roll(data, 1)
        split_mask = (
            (data == ord(" "))
            & (prev_bytes != ord(" "))
            & (prev_bytes != SPACE_MARK.encode()[-1])
        )
        chunks = split_into_chunks(data, byte_bounds, split_mask)
        counts = np.array(
            self._cache.results(
                chunks.distinct, lambda uncached: map(self.count_chunk, uncached)
            ),
            np.int32,
        )
        return np.where(
            np.diff(byte_bounds) > 1, row_sums(counts[chunks.indices], chunks.bounds), 0
        )

    def count_chunk(self, chunk: str) -> int:
        """Count tokens as initial symbols minus merges. Out-of-vocabulary characters count as one symbol per byte."""
        chunk = chunk.replace(SPACE_MARK, " ")
        num_symbols = len(chunk)
        if not self._alphabet.issuperset(chunk):
            num_symbols += sum(
                len(character.encode()) - 1
                for character in chunk
                if character not in self._alphabet
            )
        return num_symbols - self._count_merges(chunk)

    def _count_merges(self, chunk: str) -> int:
        """Count BPE merges. Symbols are indexed by start offset; ``next_start`` is 0 for a symbol removed by a merge."""
        get_rank, size = self._ranks.get, len(chunk)
        pair_ranks = enumerate(map(get_rank, map(add, chunk, chunk[1:])))
        heap = [(rank, start, start + 2) for start, rank in pair_ranks if rank]
        heapify(heap)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        num_merges = 0
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            num_merges += 1
            if start and (rank := get_rank(chunk[prev_start[start] : end])):
                heappush(heap, (rank, prev_start[start], end))
            if end < size and (rank := get_rank(chunk[start : next_start[end]])):
                heappush(heap, (rank, start, next_start[end]))
        return num_merges
