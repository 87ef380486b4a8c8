"""Substring deduplication: remove word sequences that occur earlier in the corpus, using an FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. Each window of
words has an *anchor*, its minimizer n-gram, and adjacent windows with the same anchor form a *passage*.
Identical windows have the same anchor, so their passages are assigned to the same shard.

1. Count the anchors. An anchor that occurs once cannot be part of a duplicate, so its text is never shuffled.
2. Index each shard's passages and query the index with those same passages. Backward search gives their matching
   statistics, and matches at least one window long are reported as spans.
3. To avoid skew, passages of hot anchors (too frequent for one shard) are indexed map-side, one slice at a time.
   Overlapping or adjacent duplicates are merged into one span. Each window's first occurrence in a slice is then
   deduplicated across slices with a min aggregation, which Spark pre-aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, struct, when

from crashmart.llm.arrays import (
    sizes_to_bounds,
    list_array,
    list_parts,
    concat_ranges,
    row_sums,
    bounds_to_row_indices,
    run_bounds,
    run_starts,
)
from crashmart.llm.documents import (
    DOCUMENT_KEY,
    document_text,
    join_results,
    select_keyed_texts,
    map_groups,
    map_slices,
    checkpoint_and_release,
    with_computed_columns,
)
from crashmart.llm.fm_index import FMIndex
from crashmart.llm.words import Words, split_on_space, winnow, word_ngrams
from crashmart.operators.sizing import SizedFrame

_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"


@dataclass(frozen=True)
class SubstringSettings:
    """Only ``window_words`` affects the result. The other settings control shuffle volume and memory per task."""

    window_words: int = 20
    anchor_words: int = 6
    shard_passages: int = 8_000
    crowded_above: int = 4_000


@dataclass(frozen=True)
class _Passages:
    """The passages in a batch of texts: anchor, row index, first word's offset in the batch, and window count."""

    anchors: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, words: Words, settings: SubstringSettings) -> _Passages:
        ngram_size = min(settings.anchor_words, settings.window_words)
        ngrams = word_ngrams(words.hashes(), words.bounds, ngram_size)
        minimizers = winnow(ngrams, settings.window_words - ngram_size + 1)
        starts = ngrams.first[minimizers.first_window]
        return cls(
            ngrams.hashes[minimizers.gram],
            np.searchsorted(words.bounds, starts, "right") - 1,
            starts,
            minimizers.windows,
        )

    def starting_at(self, words: Words, starts: pa.ListArray) -> _Passages:
        offsets, bounds = list_parts(starts)
        indices = np.searchsorted(
            self.first, np.sort(words.bounds[bounds_to_row_indices(bounds)] + offsets)
        )
        return _Passages(
            self.anchors[indices],
            self.rows[indices],
            self.first[indices],
            self.windows[indices],
        )

    def columns(
        self, doc_ids: pa.Array, text_hashes: pa.Array, words: Words, window: int
    ) -> list[pa.Array]:
        """Return each passage's document key, start offset within that document, and text."""
        texts = words.passages(self.first, self.first + self.windows + window - 2)
        starts = pa.array(self.first - words.bounds[self.rows])
        return [doc_ids.take(self.rows), text_hashes.take(self.rows), starts, texts]


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, end exclusive) and ``kept_text``.

    Texts are split on ASCII whitespace, and words are compared without normalization. A word is removed if it is
    in a window that also occurs earlier: in a smaller ``doc_id``, or at a lower offset in the same document.
    Windows are matched against the original input. ``kept_text`` joins the remaining words with single spaces.

    Null and empty texts have no words, and nothing is removed from texts shorter than a window. Long texts are not
    truncated. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text count as one document: they get the same result and are not deduplicated against each other. Existing
    output columns are overwritten, and empty input produces empty output.
    """
    candidates = _find_candidate_passages(docs, settings)
    num_shards = (candidates.observed["passages"] or 0) // settings.shard_passages + 1
    duplicates = _find_indexed_duplicates(
        _join_candidate_texts(docs, candidates.frame, "indexed"), num_shards, settings
    )
    if candidates.observed["crowds"]:
        duplicates = duplicates.union(
            _find_hot_anchor_duplicates(
                _join_candidate_texts(docs, candidates.frame, "crowded"), settings
            )
        )
    spans = duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined, result_col = join_results(docs, checkpoint_and_release(spans).frame)
    return with_computed_columns(
        joined, _remove_spans, _RESULT_SCHEMA, document_text(), col(result_col).spans
    ).drop(result_col)


def _find_candidate_passages(
    docs: DataFrame, settings: SubstringSettings
) -> SizedFrame:
    """Collect the starts of passages with a repeated anchor per document: ``crowded`` if hot, otherwise ``indexed``."""

    def extract_anchors(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> list:
        words = split_on_space(texts)
        passages = _Passages.of(words, settings)
        starts = passages.first - words.bounds[passages.rows]
        return [
            doc_ids.take(passages.rows),
            text_hashes.take(passages.rows),
            starts,
            passages.anchors.view(np.int64),
        ]

    anchors = map_slices(
        select_keyed_texts(docs),
        extract_anchors,
        f"{_KEY_SCHEMA}, start int, anchor bigint",
    )
    repeated_anchors = checkpoint_and_release(
        anchors.groupBy("anchor").count().filter("count > 1")
    ).frame
    is_hot = col("count") > settings.crowded_above
    candidates = anchors.join(repeated_anchors, "anchor").groupBy(*DOCUMENT_KEY)
    candidates = candidates.agg(
        collect_set(when(~is_hot, col("start"))).alias("indexed"),
        collect_set(when(is_hot, col("start"))).alias("crowded"),
    )
    return checkpoint_and_release(
        candidates, passages=F.sum(size("indexed")), crowds=F.sum(size("crowded"))
    )


def _join_candidate_texts(
    docs: DataFrame, candidates: DataFrame, starts_col: str
) -> DataFrame:
    return select_keyed_texts(docs).join(
        candidates.filter(size(starts_col) > 0).select(*DOCUMENT_KEY, starts_col),
        DOCUMENT_KEY,
    )


def _find_indexed_duplicates(
    texts: DataFrame, num_shards: int, settings: SubstringSettings
) -> DataFrame:
    def extract_passages(
        doc_ids: pa.Array, text_hashes: pa.Array, batch: pa.Array, starts: pa.ListArray
    ) -> list:
        words = split_on_space(batch)
        passages = _Passages.of(words, settings).starting_at(words, starts)
        columns = passages.columns(doc_ids, text_hashes, words, settings.window_words)
        return [*columns, (passages.anchors % num_shards).view(np.int64)]

    def search_shard(
        doc_ids: pa.Array, text_hashes: pa.Array, starts: pa.Array, passages: pa.Array
    ) -> list:
        rows, span_starts, span_ends = _find_duplicate_spans(
            doc_ids, text_hashes, starts, passages, settings.window_words
        )
        return [doc_ids.take(rows), text_hashes.take(rows), span_starts, span_ends]

    sharded = map_slices(
        texts,
        extract_passages,
        f"{_KEY_SCHEMA}, start int, passage string, shard bigint",
    )
    return map_groups(
        sharded, ["shard"], search_shard, f"{_KEY_SCHEMA}, start int, end int"
    )


def _find_duplicate_spans(
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    starts: pa.Array,
    passages: pa.Array,
    window: int,
) -> tuple:
    """Index the passages and return the passage index and text offsets of each span that occurs earlier among them."""
    order = np.lexsort([column.to_numpy() for column in (starts, text_hashes, doc_ids)])
    doc_ids, text_hashes, starts = (
        column.to_numpy()[order] for column in (doc_ids, text_hashes, starts)
    )
    words = split_on_space(passages.take(order))
    symbols = pa.array(words.hashes()).dictionary_encode().indices.to_numpy() + 1
    positions = concat_ranges(
        (np.cumsum(run_starts(doc_ids, text_hashes)) << 32) + starts, words.counts
    )
    position_ranks = np.unique(positions, return_inverse=True)[1]
    index = FMIndex(symbols, words.bounds, position_ranks)

    # A passage that matches in full needs no further search. Otherwise, retry from the end of each window.
    passage_starts = words.bounds[:-1]
    passage_ends = words.bounds[1:]
    lengths = index.matching_statistics(
        symbols, position_ranks, passage_starts, passage_ends
    )
    retry_counts = np.where(lengths < words.counts, words.counts - window, 0)
    retry_rows = bounds_to_row_indices(sizes_to_bounds(retry_counts))
    inner_ends = concat_ranges(passage_starts + window, retry_counts)
    lengths = np.append(
        lengths,
        index.matching_statistics(
            symbols, position_ranks, passage_starts[retry_rows], inner_ends
        ),
    )

    is_duplicate = lengths >= window
    rows = np.append(np.arange(len(passage_starts)), retry_rows)[is_duplicate]
    span_ends = (
        starts[rows]
        + np.append(passage_ends, inner_ends)[is_duplicate]
        - passage_starts[rows]
    )
    return order[rows], span_ends - lengths[is_duplicate], span_ends


def _find_hot_anchor_duplicates(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    schema = f"{_KEY_SCHEMA}, start int, end int, anchor bigint, content bigint"
    slice_results = checkpoint_and_release(
        map_slices(texts, lambda *columns: _search_slice(*columns, settings), schema)
    ).frame
    windows = slice_results.filter("anchor IS NOT NULL")
    position = struct(*DOCUMENT_KEY, "start")
    earliest = windows.groupBy("anchor", "content").agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    repeated_windows = windows.join(
        checkpoint_and_release(earliest.filter("count > 1")).frame,
        ["anchor", "content"],
    )
    span_cols = [*DOCUMENT_KEY, "start", "end"]
    cross_slice_spans = checkpoint_and_release(
        repeated_windows.filter(position > col("earliest")).select(*span_cols)
    ).frame
    return (
        slice_results.filter("anchor IS NULL")
        .select(*span_cols)
        .union(cross_slice_spans)
    )


def _search_slice(
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    texts: pa.Array,
    starts: pa.ListArray,
    settings: SubstringSettings,
) -> list:
    """Return merged duplicate spans in a slice's hot passages, then the remaining windows with anchors and hashes."""
    words = split_on_space(texts)
    window = settings.window_words
    passages = _Passages.of(words, settings).starting_at(words, starts)
    passage_indices, span_starts, span_ends = _find_duplicate_spans(
        *passages.columns(doc_ids, text_hashes, words, window), window
    )

    # Flag duplicate windows before merging: a window that straddles two duplicate spans may be a first occurrence.
    is_duplicate = np.zeros(len(words.starts), bool)
    is_duplicate[
        concat_ranges(
            words.bounds[passages.rows[passage_indices]] + span_starts,
            span_ends - span_starts - window + 1,
        )
    ] = True
    window_starts = concat_ranges(passages.first, passages.windows)
    window_passages = bounds_to_row_indices(sizes_to_bounds(passages.windows))[
        ~is_duplicate[window_starts]
    ]
    window_starts = window_starts[~is_duplicate[window_starts]]
    ngrams = word_ngrams(words.hashes(), words.bounds, window)
    hashes = np.array(
        [
            passages.anchors[window_passages],
            ngrams.hashes[np.searchsorted(ngrams.first, window_starts)],
        ]
    ).view(np.int64)

    span_rows, span_starts, span_ends = _mask_to_spans(
        words,
        _spans_to_mask(words, passages.rows[passage_indices], span_starts, span_ends),
    )
    rows = np.append(span_rows, passages.rows[window_passages])
    offsets = window_starts - words.bounds[passages.rows[window_passages]]
    spans = np.append(span_starts, offsets), np.append(span_ends, offsets + window)
    padded = [
        pa.concat_arrays([pa.nulls(len(span_rows), pa.int64()), pa.array(column)])
        for column in hashes
    ]
    return [doc_ids.take(rows), text_hashes.take(rows), *spans, *padded]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    words = split_on_space(texts)
    span_rows = bounds_to_row_indices(
        sizes_to_bounds(spans.value_lengths().fill_null(0).to_numpy())
    )
    removed = _spans_to_mask(
        words, span_rows, *[offsets.to_numpy() for offsets in spans.flatten().flatten()]
    )

    rows, starts, ends = _mask_to_spans(words, removed)
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    merged_by_text = list_array(
        merged, sizes_to_bounds(np.bincount(rows, minlength=len(texts)))
    )
    return [
        words.counts,
        row_sums(removed, words.bounds),
        merged_by_text,
        words.joined(~removed),
    ]


def _spans_to_mask(
    words: Words, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by any span. Each span's offsets are relative to its text in ``rows``."""
    text_starts = words.bounds[rows]
    start_counts, end_counts = (
        np.bincount(text_starts + offsets, minlength=len(words.starts) + 1)
        for offsets in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _mask_to_spans(words: Words, mask: np.ndarray) -> tuple:
    """Return the row index and text-relative start and end of each contiguous run of flagged words in a text."""
    rows = bounds_to_row_indices(words.bounds)
    runs = run_bounds(mask, rows)
    starts = runs[:-1][mask[runs[:-1]]]
    ends = runs[1:][mask[runs[:-1]]]
    text_starts = words.bounds[rows[starts]]
    return rows[starts], starts - text_starts, ends - text_starts
