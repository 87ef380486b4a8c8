"""Test token counting, encoding and token files against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crashmart.llm import queries
from crashmart.llm.bpe import BytePairCodec, decode_documents, encode_documents
from crashmart.llm.chunks import ChunkCache
from crashmart.llm.simple8b import COUNTS, WIDTHS, pack, unpack
from crashmart.llm.tables import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_path
from crashmart.llm.token_counts import TokenCounter, count_tokens
from crashmart.llm.token_files import (
    LibraryEncoder,
    read_manifest,
    read_token_files,
    write_corpus_tokens,
    write_token_ids,
)
from crashmart.llm.token_shards import TokenShard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    frame,
    read_input_rows,
    make_numbered_docs,
    generate_text,
)

MODEL = tokenizer_path(PIECE_MODEL)
VOCABULARY = tokenizer_path(BYTE_VOCABULARY)
PIECES = SentencePieceProcessor(model_file=MODEL)
LIBRARY = Tokenizer.from_file(VOCABULARY)
COUNTER = TokenCounter(MODEL)
CODEC = BytePairCodec(VOCABULARY)
CHUNKED_LIBRARY = LibraryEncoder(VOCABULARY)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "▁",
    "\u00a0",
    "\u2009",
    "the",
    "ing",
    "a",
    "'s",
    "<|endoftext|>",
    "<",
    "1",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)
TOKEN_IDS_SCHEMA = "doc_id bigint, token_ids array<bigint>"


def reference_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_count_tokens_handles_edge_case_texts(spark):
    counts_df = count_tokens(make_numbered_docs(spark, EDGE_CASE_TEXTS), MODEL)
    assert column(counts_df, "n_tokens") == [
        len(PIECES.encode(text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert column(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]


def test_bpe_round_trips_edge_case_texts(spark):
    decoded_df = decode_documents(
        encode_documents(make_numbered_docs(spark, EDGE_CASE_TEXTS), VOCABULARY),
        VOCABULARY,
    )
    assert column(decoded_df, "token_ids") == [
        reference_token_ids(text) for text in EDGE_CASE_TEXTS
    ]
    assert column(decoded_df, "decoded_text") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_ids = reference_token_ids("😀")[:1] + reference_token_ids(" a")
    rows = enumerate([None, [], [None, 64, -100, 10**10, 65], partial_emoji_ids])
    decoded = column(
        decode_documents(frame(spark, rows, TOKEN_IDS_SCHEMA), VOCABULARY),
        "decoded_text",
    )
    assert (
        decoded == ["", "", "ab", LIBRARY.decode(partial_emoji_ids)]
        and "\ufffd" in decoded[3]
    )


def test_codec_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_path("word_bpe_49k.json"))


def test_cache_returns_all_results_when_full():
    cache = ChunkCache(capacity=4, longest=2)
    for start in range(0, 200, 3):
        chunks = [str(number) for number in range(start, start + 7)]
        assert cache.results(chunks, lambda misses: map(int, misses)) == list(
            range(start, start + 7)
        )


def test_token_jobs_match_reference_tokenizers(spark, tiny_data):
    doc_ids, texts = zip(*read_input_rows(tiny_data, "documents", "doc_id", "text"))
    counts = [len(PIECES.encode(text)) for text in texts]
    encoded = [reference_token_ids(text) for text in texts]
    assert sorted(queries.token_counts(spark, tiny_data).collect()) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert sorted(queries.bpe_round_trip(spark, tiny_data).collect()) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in zip(doc_ids, texts, encoded)
    ]
    starts = accumulate((len(ids) + 1 for ids in encoded), initial=0)
    assert sorted(queries.token_files(spark, tiny_data).collect()) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
        for doc_id, start, ids in zip(doc_ids, starts, encoded)
    ]


@pytest.mark.parametrize("selector", range(1, 16))
def test_simple8b_packs_one_full_word_per_selector(selector):
    values = np.full(COUNTS[selector], 2 ** int(WIDTHS[selector]) - 1)
    words, bounds = pack(values, np.array([0, len(values)]))
    assert (words >> 60).tolist() == [selector] and bounds.tolist() == [0, 1]
    assert unpack(words).tolist() == values.tolist()


RUNS = st.tuples(
    st.integers(0, 3) | st.integers(0, 70_000) | st.integers(-(2**63), 2**63 - 1),
    st.integers(1, 150),
)


@settings(deadline=None)
@given(st.lists(RUNS, max_size=20), st.data())
def test_shard_round_trips_arbitrary_ranges(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.int64)
    shard = TokenShard.from_buffer(
        TokenShard.of(np.array([7]), ids, np.array([0, len(ids)])).to_bytes()
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert shard.read(0, len(ids)).tolist() == ids.tolist()
    assert shard.read(start, stop).tolist() == ids[start:stop].tolist()


def test_large_shard_compresses_ids_and_detects_truncation():
    ids = np.random.default_rng(0).zipf(1.3, 2_100_000) % 50_257
    content = TokenShard.of(np.array([1]), ids, np.array([0, len(ids)])).to_bytes()
    assert np.array_equal(
        TokenShard.from_buffer(content).read(0, len(ids)), ids
    ) and len(content) < 2 * len(ids)
    with pytest.raises(ValueError, match="cut off"):
        TokenShard.from_buffer(content[:-8])


def test_multi_file_corpus_is_ordered_by_doc_id(spark, tmp_path):
    rows = [
        *[(50 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        (None, "no id"),
        (-3, generate_text(1, 50)),
    ]
    rows += [(7, "twice"), (7, "twice")]
    output_dir = str(tmp_path / "a 100% new folder")
    write_corpus_tokens(
        frame(spark, rows), output_dir, VOCABULARY, end_id=50256, file_ids=20
    )
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    assert [(row.doc_id, row.token_ids) for row in stored] == [
        (doc_id, [*reference_token_ids(text), 50256]) for doc_id, text in rows
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    assert read_manifest(spark, output_dir).count() > 3
    with pytest.raises(FileExistsError):
        write_corpus_tokens(frame(spark, rows), output_dir, VOCABULARY, end_id=0)


def test_orphan_files_are_ignored_and_corrupt_files_fail_checksum(spark, tmp_path):
    write_token_ids(
        frame(spark, [(2, [-100, 2**62, None, 5]), (1, None)], TOKEN_IDS_SCHEMA),
        str(tmp_path),
    )
    shard_paths = list(tmp_path.glob("*.s8b"))
    (tmp_path / "000000-0000-lostattempt.s8b").write_bytes(shard_paths[0].read_bytes())
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == [
        (1, 0, 0, []),
        (2, 0, 3, [-100, 2**62, 5]),
    ]
    shard_paths[0].write_bytes(shard_paths[0].read_bytes()[:-1] + b"?")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_with_conflicting_column_names_writes_empty_corpus(spark, tmp_path):
    docs_df = frame(
        spark, [], "doc_id bigint, text string, content string, start int, origin int"
    )
    write_corpus_tokens(docs_df, str(tmp_path), VOCABULARY, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
