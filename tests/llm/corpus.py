"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "no break 😀 Éa 日本語",
    "x" * 50_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(n_words: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def prose(n_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(n_words, seed)).capitalize() + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return with_ids(spark, enumerate(texts))


def with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    values_by_id = dict(df.select("doc_id", column).collect())
    return [values_by_id[doc_id] for doc_id in sorted(values_by_id)]


def read_sample_table(data_dir: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()
