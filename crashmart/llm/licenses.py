"""License notice detection in documents.

Templates and documents are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003). Template fingerprints
form an inverted index, which is broadcast in blocks of bounded size. When enough of a template's fingerprints align
in a document, a banded alignment computes the match's location and template coverage. No text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
)

from crashmart.llm.arrays import sizes_to_bounds, list_array
from crashmart.llm.documents import (
    DOCUMENT_KEY,
    document_text,
    join_results,
    select_keyed_texts,
    map_slices,
    checkpoint_and_release,
    broadcast_with_code,
    with_result_columns,
)
from crashmart.llm.license_templates import builtin_templates
from crashmart.llm.seeding import (
    BLOCK_BYTES,
    Patterns,
    SeedIndex,
    extend_hits,
    pattern_blocks,
)
from crashmart.llm.words import split_normalized, winnow, word_ngrams
from crashmart.operators.frames import literal_frame, union_all

# Minimum template word count -> (n-gram size, winnowing window size).
_FINGERPRINT_SCALES = {1: (1, 1), 3: (2, 2), 20: (4, 4)}
_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_MATCH_FIELDS = "start: int, end: int, license: string, coverage: double, score: int"


@dataclass(frozen=True)
class LicenseSettings:
    """A candidate needs ``min_fingerprints`` of a template's fingerprints; a match needs ``min_coverage`` of its words.

    Both are fractions. Templates shorter than ``exact_below`` words must match in full, because changing a single
    word can identify a different license.
    """

    min_fingerprints: float = 0.1
    min_coverage: float = 0.6
    exact_below: int = 20
    block_bytes: int = BLOCK_BYTES


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Add ``licenses`` (sorted names of the detected licenses) and ``license_matches`` (ordered by position).

    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in templates. Each match has ``start``
    and ``end`` offsets in code points, ``license``, ``coverage`` (the fraction of template words matched) and the
    alignment ``score``. Case and punctuation are ignored. Overlapping matches are resolved by highest score, with
    ties broken by higher coverage, then by earlier start and name.

    Null, empty or wordless documents and templates never match, nor do templates without a license name. Long
    documents are not truncated. Null ids and duplicate rows do not affect matching. Existing columns with the output
    names are overwritten. An empty template table yields no matches, and empty input produces empty output.
    """
    if templates is None:
        templates = literal_frame(
            docs.sparkSession, builtin_templates(), "license string, text string"
        )
    valid_templates = templates.select(
        col("license").cast("string"), document_text().alias("text")
    ).dropna()
    all_matches = union_all(
        _block_matches(docs, block, settings)
        for block in pattern_blocks(valid_templates, settings.block_bytes)
    )
    sorted_matches = sort_array(
        collect_set(struct(*all_matches.drop(*DOCUMENT_KEY).columns))
    )
    schema = f"{_KEY_SCHEMA}, matches array<struct<{_MATCH_FIELDS}>>"
    best_matches = map_slices(
        all_matches.groupBy(*DOCUMENT_KEY).agg(sorted_matches.alias("matches")),
        _resolve_overlaps,
        schema,
    )

    joined, result_col = join_results(docs, checkpoint_and_release(best_matches).frame)
    doc_matches = coalesce(col(result_col).matches, array())
    results = {
        "licenses": sort_array(array_distinct(doc_matches.license)),
        "license_matches": doc_matches,
    }
    return with_result_columns(joined, results).drop(result_col)


def _block_matches(
    docs: DataFrame, templates: pa.Table, settings: LicenseSettings
) -> DataFrame:
    scanner = broadcast_with_code(
        docs.sparkSession, _LicenseScanner(templates, settings)
    )
    schema = f"{_KEY_SCHEMA}, {_MATCH_FIELDS.replace(':', '')}"
    return map_slices(
        select_keyed_texts(docs), lambda *columns: scanner.value.scan(*columns), schema
    )


class _LicenseScanner:
    """Matches documents against one block of templates, with one fingerprint index per scale in use."""

    def __init__(self, templates: pa.Table, settings: LicenseSettings):
        self._patterns = patterns = Patterns.of(templates["text"])
        self._licenses = templates["license"].combine_chunks().take(patterns.rows)
        self._min_coverage = np.where(
            patterns.sizes < settings.exact_below, 1, settings.min_coverage
        )
        self._indexes = {}
        pattern_scales = np.array(list(_FINGERPRINT_SCALES))[
            np.searchsorted(list(_FINGERPRINT_SCALES), patterns.sizes, "right") - 1
        ]
        for scale in set(pattern_scales.tolist()):
            hashes, positions = _compute_fingerprints(
                patterns.hashes, patterns.bounds, scale
            )
            uses_scale = pattern_scales[patterns.holding(positions)] == scale
            self._indexes[scale] = SeedIndex(
                patterns, hashes[uses_scale], positions[uses_scale]
            )
        seed_counts = sum(
            (index.seeds_per_pattern for index in self._indexes.values()),
            np.zeros_like(pattern_scales),
        )
        self._needed = np.ceil(
            seed_counts
            * np.where(self._min_coverage == 1, 1, settings.min_fingerprints)
        )

    def scan(self, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> list:
        words = split_normalized(texts)
        hashes = words.hashes()
        hits = [
            index.hits(*_compute_fingerprints(hashes, words.bounds, scale))
            for scale, index in self._indexes.items()
        ]
        candidates = extend_hits(self._patterns, self._needed, words, hashes, hits)

        coverage = (
            candidates.alignments.matched / self._patterns.sizes[candidates.patterns]
        )
        is_match = coverage >= self._min_coverage[candidates.patterns]
        row_indices = candidates.rows[is_match]
        licenses = self._licenses.take(candidates.patterns[is_match])
        keys = [doc_ids.take(row_indices), text_hashes.take(row_indices)]
        return [
            *keys,
            *candidates.spans(words, is_match),
            licenses,
            coverage[is_match],
            candidates.alignments.score[is_match],
        ]


def _compute_fingerprints(
    word_hashes: np.ndarray, bounds: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    ngram_size, window_size = _FINGERPRINT_SCALES[scale]
    ngrams = word_ngrams(word_hashes, bounds, ngram_size)
    selected = winnow(ngrams, window_size).gram
    return ngrams.hashes[selected], ngrams.first[selected]


def _resolve_overlaps(
    doc_ids: pa.Array, text_hashes: pa.Array, matches: pa.ListArray
) -> list:
    """Greedily select matches by score, dropping any that are at least half covered by those already selected."""
    flat_matches = matches.flatten()
    bounds = sizes_to_bounds(matches.value_lengths().to_numpy())
    starts, ends, coverage, score = (
        flat_matches.field(name).to_numpy()
        for name in ("start", "end", "coverage", "score")
    )
    is_selected = np.zeros(len(flat_matches), bool)
    for lo, hi in pairwise(bounds.tolist()):
        is_covered = np.zeros(ends[lo:hi].max(), bool)
        for match_idx in lo + np.lexsort([-coverage[lo:hi], -score[lo:hi]]):
            span = is_covered[starts[match_idx] : ends[match_idx]]
            if 2 * np.count_nonzero(span) < len(span):
                is_selected[match_idx] = span[:] = True
    return [
        doc_ids,
        text_hashes,
        list_array(
            flat_matches.filter(is_selected), sizes_to_bounds(is_selected)[bounds]
        ),
    ]
