"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

The index has three tables. ``holders`` stores the (line, document) postings, ``counts`` stores each line's exact
document frequency and smallest document id, and ``filters`` stores one cuckoo filter per shard for lines with more
than one posting. Most lines are unique, so the filters avoid most lookups in the exact table.

The index always reflects the original texts. When a document is deleted, each line it owned is therefore restored
in the next document that contains it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    encode,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from crashmart.llm.arrays import (
    sizes_to_bounds,
    list_array,
    bounds_to_row_indices,
    run_bounds,
)
from crashmart.llm.cuckoo import CuckooFilter
from crashmart.llm.documents import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    document_id,
    document_text,
    join_results,
    select_keyed_texts,
    map_groups,
    map_slices,
    checkpoint_and_release,
    shuffle_partitions,
    with_result_columns,
)
from crashmart.operators.sizing import SizedFrame
from crashmart.session import temporary_settings
from crashmart.sources.filesystem import FileSystem

MIN_LINE_CHARS = 10
SHARD_LINES = 250_000

# The two halves of a line's 128-bit hash. The first selects the shard, and the second is the cuckoo filter key.
_LINE_KEY = ["line_high", "line_low"]
_POSTING_KEY = [*_LINE_KEY, "doc_id"]
_FILTER_SCHEMA = "shard bigint, filter binary"
_TABLES = ("holders", "counts", "filters")


def remove_shared_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters.
    Normalized lines shorter than ``min_chars`` code points are never dropped. Among the documents that contain a
    line, the one with the smallest ``doc_id`` keeps all of its occurrences.

    A null or empty text counts as one empty line, and long texts are not truncated. Null ids sort last. Rows with
    the same id, including duplicate rows, are not deduplicated against each other. Existing columns with the output
    names are overwritten. Empty input produces empty output.
    """
    return LineIndex.build(docs, min_chars).deduplicate(docs)


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index. Updates return a new index with checkpointed tables."""

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    # The source documents and postings of a newly built index, cached to avoid rehashing their lines.
    source: tuple[DataFrame, SizedFrame] | None = None

    @classmethod
    def build(
        cls, docs: DataFrame, min_chars: int = MIN_LINE_CHARS, shards: int | None = None
    ) -> LineIndex:
        """Index documents. ``shards`` is fixed at build time, so set it if the corpus will grow substantially."""
        line_postings = _extract_line_postings(docs, min_chars)
        postings = line_postings.frame.select(*_POSTING_KEY)
        shards = shards or max(
            shuffle_partitions(docs.sparkSession), line_postings.rows // SHARD_LINES
        )
        counts = checkpoint_and_release(_count_documents_per_line(postings)).frame
        filters = checkpoint_and_release(
            _build_filters(_with_shard(counts, shards))
        ).frame
        return cls(postings, counts, filters, shards, min_chars, (docs, line_postings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = json.loads(
            FileSystem(spark, path).read_text(f"{path}/settings.json")
        )
        return cls(
            *[spark.read.parquet(f"{path}/{name}") for name in _TABLES], **settings
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = json.dumps({"shards": self.shards, "min_chars": self.min_chars})
        FileSystem(self.counts.sparkSession, path).create_text(
            f"{path}/settings.json", settings
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return an index with ``docs`` added, reading only their texts. Lines for an existing id are appended."""
        new_postings = _extract_line_postings(docs, self.min_chars).frame.select(
            *_POSTING_KEY
        )
        added_counts = (
            _count_documents_per_line(new_postings)
            .toDF(*_LINE_KEY, "gained", "first_new")
            .join(self.counts, _LINE_KEY, "left")
        )
        prev_count = coalesce("holders", lit(0))
        changes = added_counts.select(
            *_LINE_KEY,
            prev_count + col("gained"),
            least("owner", "first_new"),
            prev_count,
        )
        return self._changed(self.holders.union(new_postings), changes)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return an index with ``docs`` removed by ``doc_id``. No text is required, and unknown ids are ignored."""
        deleted_ids = docs.select(document_id().alias("doc_id"))
        remaining = checkpoint_and_release(
            self.holders.join(deleted_ids, "doc_id", "anti").select(
                *self.holders.columns
            )
        ).frame
        deleted_counts = _count_documents_per_line(
            self.holders.join(deleted_ids, "doc_id", "semi")
        ).select(*_LINE_KEY, col("holders").alias("lost"))
        deleted_counts = checkpoint_and_release(deleted_counts).frame
        new_owners = (
            remaining.join(deleted_counts, _LINE_KEY, "semi")
            .groupBy(*_LINE_KEY)
            .agg(F.min("doc_id").alias("heir"))
        )
        affected_lines = deleted_counts.join(self.counts, _LINE_KEY).join(
            new_owners, _LINE_KEY, "left"
        )
        return self._changed(
            remaining,
            affected_lines.select(
                *_LINE_KEY, col("holders") - col("lost"), "heir", "holders"
            ),
        )

    def deduplicate(self, docs: DataFrame, probe_lines: int = SHARD_LINES) -> DataFrame:
        """Deduplicate any subset of the indexed documents against the full index, as in :func:`remove_shared_lines`."""
        joined, result_col = self._with_dropped_lines(docs, probe_lines)
        text = document_text()
        dropped_lines = col(result_col).line_numbers
        newline_count = octet_length(text) - octet_length(F.replace(text, lit("\n")))
        results = {
            "n_lines": newline_count.cast("bigint") + 1,
            "n_dropped": coalesce(array_size(dropped_lines), lit(0)).cast("bigint"),
            "kept_text": _drop_lines(text, dropped_lines),
        }
        return with_result_columns(joined, results).drop(result_col)

    def rewrite(self, docs: DataFrame, probe_lines: int = SHARD_LINES) -> DataFrame:
        """Replace ``text`` with the deduplicated text without adding columns. Null texts stay null."""
        joined, result_col = self._with_dropped_lines(docs, probe_lines)
        deduplicated_text = _drop_lines(
            col("text").cast("string"), col(result_col).line_numbers
        )
        return joined.withColumn("text", deduplicated_text).drop(result_col)

    def _with_dropped_lines(
        self, docs: DataFrame, probe_lines: int
    ) -> tuple[DataFrame, str]:
        postings = (
            self.source[1]
            if self.source and self.source[0] is docs
            else _extract_line_postings(docs, self.min_chars)
        )
        sharded_postings = postings.reshaped(_with_shard(postings.frame, self.shards))
        shared_lines = self._probe(sharded_postings, probe_lines).join(
            self.counts.filter("holders > 1"), _LINE_KEY
        )
        dropped_lines = shared_lines.filter("owner < doc_id").groupBy(*DOCUMENT_KEY)
        dropped_lines = dropped_lines.agg(
            flatten(collect_set("line_numbers")).alias("line_numbers")
        )
        return join_results(docs, checkpoint_and_release(dropped_lines).frame)

    def _probe(self, postings: SizedFrame, probe_lines: int) -> DataFrame:
        """Return the postings that pass their shard's filter. Skewed shards are salted and their filters replicated."""

        def apply_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(filters):
                return probes.slice(0, 0)
            return probes.filter(
                CuckooFilter(filters["filter"][0].as_py()).contains(
                    probes["line_low"].to_numpy()
                )
            )

        lines = postings.frame
        rows_per_salt = min(probe_lines, 2 * postings.rows // self.shards + 1)
        salt_counts = checkpoint_and_release(
            lines.groupBy("shard").agg(ceil(count("*") / rows_per_salt).alias("copies"))
        ).hinted()
        # Include the partition id in the salt so that even heavily duplicated rows are spread across groups.
        salted = lines.withColumn(
            "salt", xxhash64(*DOCUMENT_KEY, "line_low", spark_partition_id())
        )
        probes = (
            salted.join(salt_counts, "shard")
            .withColumn("salt", pmod("salt", "copies"))
            .drop("copies")
        )
        salts = explode(sequence(lit(0), col("copies") - 1)).alias("salt")
        filters = self.filters.join(salt_counts, "shard").select(
            "shard", salts, "filter"
        )
        cogrouped = probes.groupBy("shard", "salt").cogroup(
            filters.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(apply_filter, probes.schema.toNullable())

    def _changed(self, postings: DataFrame, changes: DataFrame) -> LineIndex:
        """Merge count changes and update filters incrementally, rebuilding only missing or overflowing filters."""
        changes = checkpoint_and_release(
            changes.toDF(*_LINE_KEY, "holders", "owner", "before")
        ).frame
        counts = self.counts.join(changes, _LINE_KEY, "anti").union(
            changes.filter("holders > 0").drop("before")
        )
        counts = checkpoint_and_release(counts).frame
        membership_changes = _with_shard(
            changes.filter("(holders > 1) != (before > 1)"), self.shards
        )
        cogrouped = self.filters.groupBy("shard").cogroup(
            membership_changes.groupBy("shard")
        )
        updated_filters = checkpoint_and_release(
            cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA)
        ).frame
        rebuild_counts = _with_shard(counts, self.shards).join(
            updated_filters.filter("filter IS NULL"), "shard", "semi"
        )
        filters = checkpoint_and_release(
            updated_filters.filter("filter IS NOT NULL").union(
                _build_filters(rebuild_counts)
            )
        ).frame
        return replace(
            self, holders=postings, counts=counts, filters=filters, source=None
        )


def _extract_line_postings(docs: DataFrame, min_chars: int) -> SizedFrame:
    """Return one posting per input row and distinct line of at least ``min_chars``, with its line numbers."""

    def hash_lines(doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> list:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        normalized = pc.ascii_trim_whitespace(lines.flatten())
        bounds = sizes_to_bounds(lines.value_lengths().to_numpy())
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_chars
        )
        line_bytes = (
            normalized.take(line_indices)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        high, low = (
            np.frombuffer(b"".join(map(xxh3_128_digest, line_bytes)), "<i8")
            .reshape(-1, 2)
            .T
        )
        row_indices = bounds_to_row_indices(bounds)[line_indices]
        order = np.lexsort([low, high, row_indices])
        group_bounds = run_bounds(row_indices[order], high[order], low[order])
        first_idx = order[group_bounds[:-1]]
        line_numbers = list_array(
            (line_indices - bounds[row_indices])[order], group_bounds
        )
        return [
            doc_ids.take(row_indices[first_idx]),
            text_hashes.take(row_indices[first_idx]),
            high[first_idx],
            low[first_idx],
            line_numbers,
        ]

    schema = "doc_id bigint, text_hash bigint, line_high bigint, line_low bigint, line_numbers array<int>"
    # Limit Arrow batches to one slice, because the JVM and Python worker hold several off-heap copies of each batch.
    with temporary_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}
    ):
        return checkpoint_and_release(
            map_slices(select_keyed_texts(docs), hash_lines, schema)
        )


def _count_documents_per_line(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*_LINE_KEY).agg(
        count("*").alias("holders"), F.min("doc_id").alias("owner")
    )


def _with_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn("shard", pmod("line_high", lit(shards)))


def _build_filters(counts: DataFrame) -> DataFrame:
    def build_shard_filter(shard: pa.Array, keys: pa.Array) -> list:
        return [shard[:1], [CuckooFilter.of(keys.to_numpy()).to_bytes()]]

    shared_lines = counts.filter("holders > 1").select(
        col("shard").alias("group"), "shard", "line_low"
    )
    return map_groups(shared_lines, ["group"], build_shard_filter, _FILTER_SCHEMA)


def _update_filter(key: tuple, filters: pa.Table, changes: pa.Table) -> pa.Table:
    """Return the shard's updated filter, or a null filter if it does not exist yet or would overflow."""
    filter_bytes = None
    if len(filters):
        keys = changes["line_low"].to_numpy()
        is_shared = changes["holders"].to_numpy() > 1
        cuckoo_filter = CuckooFilter(filters["filter"][0].as_py())
        cuckoo_filter.delete(keys[~is_shared])
        if cuckoo_filter.insert(keys[is_shared]):
            filter_bytes = cuckoo_filter.to_bytes()
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int64()),
            "filter": pa.array([filter_bytes], pa.binary()),
        }
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if ``line_numbers`` is null."""

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Decode as Latin-1, which maps every byte to a character, because splitting would replace invalid UTF-8 bytes.
    lines = split(decode(text.cast("binary"), "ISO-8859-1"), "\n")
    # Bind the array to a lambda argument so the split is evaluated once rather than on every line lookup.
    filtered_text = transform(array(lines), concat_remaining_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(
        encode(filtered_text, "ISO-8859-1").cast("string")
    )
