"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label row block word bits spans home set count goes chosen n_words".split()
)
EDGE_CASE_TEXTS = [None, "", " \n\t", "x", "\0", "É😀 ß\u00a0İ", "a" * 70_000]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus columns that collide with internal names."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number the texts and edge cases from 0, then add a duplicate and a null-ID copy of row 0."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def stored(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table to `<name>.parquet`, as the jobs expect, and return the directory."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate a text of random synthetic words, some of which occur frequently."""
    syllables = "ba de ki lo mu na pe ri so tu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def format_spans(spans: Iterable[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
