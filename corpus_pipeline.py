"""Preprocess raw documents into token ids: quality filtering, deduplication, decontamination and BPE encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory, which also contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.

Null texts are treated as empty, null ids sort last, long texts are not truncated, other columns pass through regardless
of their names, and empty input produces empty output. Duplicate rows are treated identically until deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from crashmart.llm.bpe import encode_documents
from crashmart.llm.decontamination import drop_contaminated
from crashmart.llm.lines import LineIndex
from crashmart.llm.near_duplicates import NearDuplicateSettings, drop_near_duplicates
from crashmart.llm.quality import drop_low_quality, is_held_out, train_quality_model
from crashmart.llm.tables import BYTE_VOCABULARY, read_table, tokenizer_path
from crashmart.session import new_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality model. A score equal to the threshold passes."""
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return drop_low_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and update ``n_chars``. Documents left empty are retained."""
    deduped_df = LineIndex.build(docs).rewrite(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(
        docs, NearDuplicateSettings(threshold=0.8, shingle_words=5)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain all or a substantial part of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and ``token_ids``."""
    encoded_df = encode_documents(docs, tokenizer_path(BYTE_VOCABULARY))
    return encoded_df.select(
        "doc_id", size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet under the new directory ``output_dir``."""
    base_dir = output_dir or new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
