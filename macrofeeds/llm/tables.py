"""Readers for the corpus tables, each stored as a file or directory at `<data_dir>/<name>.parquet`.

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality, toxic (0/1 labels for a subset of the documents)
- `benchmark`: item_id, text
- `embeddings`: vec_id, embedding
- `conversations`: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from macrofeeds.operators.keyed import ensure_parallelism


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table as stored, without repartitioning."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with at least one partition per core."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")
