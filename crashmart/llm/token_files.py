"""Read and write a tokenized corpus as a folder of Simple-8b files sorted by ``doc_id``.

Tasks write directly to the folder using unique file names. Only files listed in the ``manifest`` Parquet
table belong to the corpus, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from crashmart.llm.arrays import (
    binary_array,
    binary_parts,
    sizes_to_bounds,
    list_array,
    list_parts,
    batch_slices,
)
from crashmart.llm.byte_level import ChunkedEncoder, read_vocabulary
from crashmart.llm.chunks import CHUNK_SLICE_BYTES
from crashmart.llm.documents import (
    NULL_ID,
    ddl_to_arrow_schema,
    arrow_table,
    document_id,
    document_text,
    broadcast_with_code,
    iter_slices,
)
from crashmart.llm.token_shards import TokenShard
from crashmart.operators.sizing import materialize
from crashmart.sources.filesystem import FileSystem

TOKENS_PER_FILE = 4_000_000
_CHUNKS_PER_BATCH = 1024
_DECODE_BATCH_TOKENS = 250_000

_FILE_SCHEMA = "part int, place int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint, crc32 bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"


def write_corpus_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    file_ids: int = TOKENS_PER_FILE,
) -> None:
    """Encode texts with the tokenizers library, append ``end_id`` to each, and write them to a new corpus.

    The only shuffle sorts the texts before encoding, since they are smaller than their token ids. A new file
    starts after about ``file_ids`` tokens; a document is never split across files, regardless of its length.

    A null or empty text is written as just ``end_id``. Rows are not deduplicated. Rows with the same id are
    ordered by text hash, and null ids sort last. Other columns are not read. Empty input produces a corpus
    with no token files. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    encoder = broadcast_with_code(docs.sparkSession, LibraryEncoder(vocabulary_path))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = list_parts(encoder.value.encode_texts(texts))
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    _write_token_files(
        docs.select(document_id(), document_text()), encode, folder, file_ids
    )


def write_token_ids(
    encoded_df: DataFrame, folder: str, file_ids: int = TOKENS_PER_FILE
) -> None:
    """Write a corpus like :func:`write_corpus_tokens`, from rows that already have ``token_ids``.

    Any 64-bit id is preserved, including labels such as -100. Null arrays are treated as empty, and null
    token ids are dropped.
    """
    _write_token_files(
        encoded_df.select(document_id(), col("token_ids").cast("array<bigint>")),
        list_parts,
        folder,
        file_ids,
    )


def read_token_files(
    spark: SparkSession, folder: str, raw_type: str | None = None
) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or its raw bytes if ``raw_type`` specifies a numpy dtype such as ``"<u4"``.
    The read fails if a file's checksum does not match the manifest.
    """
    folder_uri = FileSystem(spark, folder).qualified(folder)
    schema = (
        f"{_DOCUMENT_SCHEMA}, token_ids {'binary' if raw_type else 'array<bigint>'}"
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = _read_shard(f"{folder_uri}/{entry['file']}", entry["crc32"])
            for columns in _iter_document_batches(shard, entry["start"], raw_type):
                yield from arrow_table(columns, arrow_schema).to_batches()

    manifest = read_manifest(spark, folder)
    num_partitions = max(spark.sparkContext.defaultParallelism, manifest.count() // 8)
    return (
        manifest.select("file", "start", "crc32")
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file. ``part`` and ``place`` define file order, and ``start`` is the global token offset."""
    return spark.read.parquet(f"{folder}/manifest")


class LibraryEncoder(ChunkedEncoder):
    """Encoder that delegates uncached chunks to the tokenizers library."""

    def __init__(self, vocabulary_path: str):
        config = read_vocabulary(vocabulary_path)
        super().__init__(config)
        self._tokenizer = Tokenizer.from_str(
            json.dumps({**config, "truncation": None, "padding": None})
        )
        # The vocabulary represents each byte as one character, but stores special tokens verbatim.
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def encode_chunks(self, chunks: list[str]) -> Iterable[bytes]:
        """Yield each chunk's ids. Offset tracking is slow, so chunk boundaries are derived from token byte lengths."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            bounds = 4 * np.searchsorted(
                sizes_to_bounds(self._token_bytes[ids]),
                binary_parts(pa.array(batch))[1],
            )
            yield from map(
                ids.tobytes().__getitem__, starmap(slice, pairwise(bounds.tolist()))
            )


def _write_token_files(
    df: DataFrame, to_ids: Callable, folder: str, file_ids: int
) -> None:
    fs = FileSystem(df.sparkSession, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    fs.make_folder(folder)
    folder_uri = fs.qualified(folder)
    arrow_schema = ddl_to_arrow_schema(_FILE_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(_build_shards(batches, to_ids, file_ids)):
            filename = f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex[:12]}.s8b"
            content = shard.to_bytes()
            arrow_fs, path = _open_filesystem(f"{folder_uri}/{filename}")
            with arrow_fs.open_output_stream(path) as stream:
                stream.write(content)
            entry = (
                partition_id,
                shard_index,
                filename,
                len(shard.doc_ids),
                shard.id_bounds[-1],
                len(content),
                zlib.crc32(content),
            )
            yield from arrow_table(
                [[value] for value in entry], arrow_schema
            ).to_batches()

    docs = df.toDF("doc_id", "content")
    # Identical rows can go in any order, so salt with the source partition id to spread heavily duplicated rows.
    docs = docs.withColumn("origin", spark_partition_id())
    docs = docs.repartitionByRange("doc_id", xxhash64("content"), "origin").drop(
        "origin"
    )
    written_files = materialize(
        docs.sortWithinPartitions("doc_id", xxhash64("content")).mapInArrow(
            write_partition, _FILE_SCHEMA
        )
    )
    # This window runs in a single task, but only processes one row per file rather than per document.
    token_offset = F.sum("n_tokens").over(Window.orderBy("part", "place")) - col(
        "n_tokens"
    )
    written_files.frame.withColumn("start", token_offset).write.parquet(
        f"{folder}/manifest"
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], to_ids: Callable, file_ids: int
) -> Iterator[TokenShard]:
    buffer, buffered_count = [], 0
    for batch in batches:
        for doc_ids, contents in iter_slices(
            batch.columns, min(CHUNK_SLICE_BYTES, 4 * file_ids)
        ):
            ids, bounds = to_ids(contents)
            buffer.append((doc_ids.to_numpy().copy(), ids, np.diff(bounds)))
            buffered_count += len(ids) + len(doc_ids)
            if buffered_count >= file_ids:
                yield _concat_shard_parts(buffer)
                buffer, buffered_count = [], 0
    if buffer:
        yield _concat_shard_parts(buffer)


def _concat_shard_parts(parts: list[tuple]) -> TokenShard:
    doc_ids, ids, sizes = map(np.concatenate, zip(*parts))
    return TokenShard.of(doc_ids, ids, sizes_to_bounds(sizes))


def _read_shard(uri: str, checksum: int) -> TokenShard:
    arrow_fs, path = _open_filesystem(uri)
    with arrow_fs.open_input_stream(path) as stream:
        content = stream.read()
    if zlib.crc32(content) != checksum:
        raise ValueError(f"{uri} does not have the checksum that the manifest gives")
    return TokenShard.from_buffer(content)


def _iter_document_batches(
    shard: TokenShard, token_offset: int, raw_type: str | None
) -> Iterator[list]:
    sizes = np.diff(shard.id_bounds)
    for doc_slice in batch_slices(sizes + 1, _DECODE_BATCH_TOKENS):
        doc_ids = shard.doc_ids[doc_slice]
        bounds = shard.id_bounds[doc_slice.start : doc_slice.stop + 1]
        ids = shard.read(bounds[0], bounds[-1])
        relative_bounds = bounds - bounds[0]
        if raw_type:
            token_column = binary_array(
                ids.astype(raw_type).view(np.uint8),
                relative_bounds * np.dtype(raw_type).itemsize,
            )
        else:
            token_column = list_array(ids, relative_bounds)
        yield [
            pa.array(doc_ids, mask=doc_ids == NULL_ID),
            token_offset + bounds[:-1],
            sizes[doc_slice],
            token_column,
        ]


def _open_filesystem(uri: str) -> tuple[ArrowFileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path."""
    return ArrowFileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
