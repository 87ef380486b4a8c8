"""Executor-side code for :mod:`itemsets`: count itemsets in a bounded chunk of weighted baskets using bitmaps."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WEIGHT_COLUMN = "basket_count"

_COUNT_BATCH_SIZE = 32


class _ItemBitmaps:
    """Bitmap index from each item in a chunk to the weighted baskets that contain it.

    Each basket gets one bit per set bit in its weight, and bits for the same power of two are packed into the
    same words. A weighted count is then the sum of each word's popcount times that word's weight.
    """

    def __init__(self, chunk: pa.Table, columns: Sequence[str]):
        weights = chunk[WEIGHT_COLUMN].to_numpy()
        bit_planes = [
            np.flatnonzero(weights >> power & 1)
            for power in range(int(weights.max()).bit_length())
        ]
        bit_planes = [
            np.pad(plane, (0, -len(plane) % 64), constant_values=-1)
            for plane in bit_planes
        ]
        self._worth = np.repeat(
            1 << np.arange(len(bit_planes)), [len(plane) // 64 for plane in bit_planes]
        )
        row_indices = np.concatenate(bit_planes)
        self._bits = chunk.select(columns).take(
            pa.array(row_indices, mask=row_indices < 0)
        )

    def of_items(self, column: str, values: pa.Array) -> np.ndarray:
        encoded = self._bits[column].combine_chunks()
        value_indices = np.append(_places(encoded.dictionary, values), -1)[
            encoded.indices.fill_null(-1).to_numpy()
        ]
        item_masks = value_indices == np.arange(len(values))[:, None]
        return np.packbits(item_masks, axis=1).view(np.uint64)

    def count(self, bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps) @ self._worth


def pack_chunk(
    chunk: pa.Table, keys: Sequence[str], columns: Sequence[str]
) -> pa.Table:
    """Serialize a chunk to one row of ``keys`` and compressed ``content``, so it is cheap to replicate per branch."""
    encoded_columns = {
        name: chunk[name].combine_chunks().dictionary_encode() for name in columns
    }
    table = pa.table(
        {name: encoded_columns.get(name, chunk[name]) for name in chunk.column_names}
    ).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return (
        chunk.select(keys)
        .slice(0, 1)
        .append_column("content", pa.array([sink.getvalue().to_pybytes()]))
    )


def frequent_in_chunk(
    packed: pa.Table,
    column_sets: Sequence[Sequence[str]],
    min_support: Fraction,
    branches: int,
) -> pa.Table:
    """Mine one branch of the chunk's frequent itemsets. Rows use the chunk's columns, with null for absent items.

    Itemsets are assigned to branches by their two rarest items, so branches are disjoint subtrees of the search.
    """
    chunk = _unpack_chunk(packed)
    branch = packed["_branch"][0].as_py()
    min_count = math.ceil(pc.sum(chunk[WEIGHT_COLUMN]).as_py() * min_support)
    frequent_values = {}
    for column in dict.fromkeys(
        column for column_set in column_sets for column in column_set
    ):
        encoded = chunk[column].combine_chunks()
        totals = np.zeros(len(encoded.dictionary) + 1, np.int64)
        np.add.at(
            totals,
            encoded.indices.fill_null(-1).to_numpy(),
            chunk[WEIGHT_COLUMN].to_numpy(),
        )
        frequent_values[column] = encoded.dictionary.filter(totals[:-1] >= min_count)
    items = [
        (column, value_index)
        for column in frequent_values
        for value_index in range(len(frequent_values[column]))
    ]
    column_set_masks = [
        sum(
            1 << bit
            for bit, column_set in enumerate(column_sets)
            if column in column_set
        )
        for column, _ in items
    ]
    bitmap_index = _ItemBitmaps(chunk, list(frequent_values))

    def extend_prefix(
        prefix: tuple, prefix_mask: int, candidates: list[int], bitmaps: np.ndarray
    ) -> Iterator[tuple[tuple, int]]:
        """Search depth-first (Eclat; Zaki, 2000). Visiting the rarest item first keeps the branches short."""
        counts = bitmap_index.count(bitmaps).tolist()
        frequent = sorted(
            (row for row, count in enumerate(counts) if count >= min_count),
            key=counts.__getitem__,
        )
        for rank, row in enumerate(frequent):
            itemset, itemset_mask = (
                *prefix,
                candidates[row],
            ), prefix_mask & column_set_masks[candidates[row]]
            if len(itemset) > 2 or sum(itemset) % branches == branch:
                yield itemset, counts[row]
            elif prefix:
                continue
            if extensions := [
                other
                for other in frequent[rank + 1 :]
                if itemset_mask & column_set_masks[candidates[other]]
            ]:
                yield from extend_prefix(
                    itemset,
                    itemset_mask,
                    [candidates[other] for other in extensions],
                    bitmaps[extensions] & bitmaps[row],
                )

    item_bitmaps = np.concatenate(
        [bitmap_index.of_items(*entry) for entry in frequent_values.items()]
    )
    search_results = extend_prefix((), -1, list(range(len(items))), item_bitmaps)
    itemset_counts = [
        (dict(map(items.__getitem__, itemset)), count)
        for itemset, count in search_results
    ]
    result = {
        name: pa.repeat(chunk[name][0], len(itemset_counts))
        for name in chunk.column_names
    }
    for column in frequent_values:
        result[column] = frequent_values[column].take(
            pa.array([itemset.get(column) for itemset, _ in itemset_counts], pa.int32())
        )
    return pa.table(
        {
            **result,
            WEIGHT_COLUMN: pa.array([count for _, count in itemset_counts], pa.int64()),
        }
    )


def count_in_chunk(
    packed: pa.Table, candidates: pa.Table, columns: Sequence[str]
) -> pa.Table:
    """Add each candidate itemset's support count within the chunk as ``basket_count``."""
    counts = np.zeros(len(candidates), np.int64)
    if len(packed) and len(candidates):
        bitmap_index = _ItemBitmaps(_unpack_chunk(packed), columns)
        bitmaps_by_candidate: list[list[np.ndarray]] = [[] for _ in counts]
        for column in columns:
            values = candidates[column].drop_null().unique()
            item_bitmaps = list(bitmap_index.of_items(column, values))
            for bitmaps, value_index in zip(
                bitmaps_by_candidate, _places(candidates[column], values).tolist()
            ):
                if value_index >= 0:
                    bitmaps.append(item_bitmaps[value_index])
        for start in range(0, len(counts), _COUNT_BATCH_SIZE):
            batch = slice(start, start + _COUNT_BATCH_SIZE)
            counts[batch] = bitmap_index.count(
                np.array(
                    [
                        reduce(np.bitwise_and, bitmaps)
                        for bitmaps in bitmaps_by_candidate[batch]
                    ]
                )
            )
    return candidates.drop_columns("_branch").append_column(
        WEIGHT_COLUMN, pa.array(counts)
    )


def _unpack_chunk(packed: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(packed["content"][0].as_buffer()).read_all()


def _places(cells: pa.Array | pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each element of ``cells``, or -1 if it is not found."""
    return pc.index_in(cells, values).fill_null(-1).to_numpy()
