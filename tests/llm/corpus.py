"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crashmart.operators.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "Tabs\tand\r\nline\n\n ends \n <|endoftext|> <|endoftext|><s> </s> <unk> <0x41>",
    "It's what they'll've DONE'S 12345 times, 3.14 %$#!",
    "Ünïcödé İstanbul straße \u00a0 no\u00a0break \u2003 em \u3000 wide \x85 next \x1c \x1f end",
    "日本語のテキスト 😀 👩‍👩‍👧 русский текст \u0558\u088f \U00011de0 ́ \x00 nul",
    "mark ▁ ▁▁inside▁ \u0401 text" + " " * 37 + "end",
    "x" * 30_000,
    "ab " * 9_000,
]


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return literal_frame(spark, rows, schema).coalesce(3)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by the DataFrame's first column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[0])]


def generate_words(seed: int, count: int, vocab_size: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def read_input_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return sorted(zip(*[values.to_pylist() for values in table.columns]))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
