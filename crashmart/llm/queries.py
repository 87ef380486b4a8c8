"""Jobs that run each operator on a full table in a data directory, using the production settings.

Where an operator returns texts or ids, these jobs return their digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
)

from crashmart.llm.bpe import encode_documents
from crashmart.llm.decontamination import mark_contaminated
from crashmart.llm.embeddings import EmbeddingSettings, mark_similar_vectors
from crashmart.llm.licenses import scan_licenses
from crashmart.llm.lines import remove_shared_lines
from crashmart.llm.near_duplicates import NearDuplicateSettings, mark_near_duplicates
from crashmart.llm.quality import (
    MIN_QUALITY_SCORE,
    is_held_out,
    score_quality,
    train_quality_model,
)
from crashmart.llm.substrings import SubstringSettings, remove_repeated_substrings
from crashmart.llm.tables import (
    BYTE_VOCABULARY,
    PIECE_MODEL,
    read_table,
    tokenizer_path,
)
from crashmart.llm.token_counts import count_tokens
from crashmart.llm.token_files import read_token_files, write_corpus_tokens
from crashmart.session import new_work_dir

# DuckDB SQL reference implementations of some jobs, used to cross-check results.
SQL_FOLDER = Path(__file__).with_name("sql")

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 0


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    vocab_path = tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocab_path, with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each one's offset, token count and token id checksum."""
    output_dir = output or new_work_dir(spark, "token_files")
    vocab_path = tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    write_corpus_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocab_path,
        END_OF_DOCUMENT_ID,
    )
    tokens = read_token_files(spark, output_dir, raw_type="<u4")
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.85."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateSettings(threshold=0.85)
    )
    return marked.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, returning each document's removed word count and a digest of the remaining text."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), SubstringSettings(window_words=20)
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning each document's drop count and a digest of the remaining text."""
    deduped = remove_shared_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group, using a cosine similarity threshold of 0.9."""
    marked = mark_similar_vectors(
        read_table(spark, data_dir, "embeddings"), EmbeddingSettings(threshold=0.9)
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, its highest similarity, and all matches."""
    marked = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_similarity = coalesce(array_max("matches.similarity"), lit(0.0))
    return marked.select(
        "doc_id", "contaminated", max_similarity.alias("similarity"), "matches"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and position of every notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The ``held_out`` 25% is excluded from training and can be used for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
