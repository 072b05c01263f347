"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. Every stage except the last preserves its input columns, regardless of their names. All
stages process the full text of each document and return no rows for empty input.

    python corpus_pipeline.py DATA OUT
"""

import argparse
import hashlib
import uuid
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from macrofeeds.llm.decontamination import find_benchmark_overlap, remove_contaminated
from macrofeeds.llm.jaccard import JaccardJoin, deduplicate_by_component
from macrofeeds.llm.packing import (
    TOKENIZER_FILENAME,
    PackingConfig,
    pack_with_checksums,
    repack_partial_steps,
)
from macrofeeds.llm.pii import redact_pii
from macrofeeds.llm.tables import read_corpus_table, read_documents
from macrofeeds.llm.tokenizing import resolve_tokenizer_path
from macrofeeds.llm.toxicity import fit_toxicity_model, held_out, remove_toxic
from macrofeeds.session import build_session, literal_glob, glob_paths, new_scratch_dir
from macrofeeds.sources.listing import list_files

INPUT_TABLES = ("documents", "labels", "benchmark")
PARAMETERS = {
    "toxicity": {"max_rows": 50_000},
    "near_duplicates": {"shingle_words": 5, "threshold": 0.8},
    "decontamination": {"window_words": 13, "percent": 5},
}
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default, each running task holds 10,000 texts off-heap on both the JVM and Python sides.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Each row is scored on its full text only, with null treated as empty. A score of exactly 0.5
    counts as toxic. If there are no labelled documents, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out())
    return remove_toxic(
        docs, fit_toxicity_model(docs, labels, **PARAMETERS["toxicity"])
    )


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents match if the Jaccard similarity of their five-word shingles is at least 0.8. Null and
    blank texts never match, and rows with a null id are always kept. Among rows with the same id,
    the one whose text sorts first is kept.
    """
    return deduplicate_by_component(
        docs, JaccardJoin(docs, **PARAMETERS["near_duplicates"]).components()
    )


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark.

    Null texts and texts without words are kept. If a row is contaminated, all rows with the same
    id are dropped, including when that id is null.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    overlap = find_benchmark_overlap(docs, benchmark, **PARAMETERS["decontamination"])
    return remove_contaminated(docs, overlap)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`.

    All rows are kept, including duplicates. Null text stays null and gets a null `n_chars`.
    """
    return docs.withColumn("text", redact_pii()).withColumn(
        "n_chars", length("text").cast("long")
    )


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2,048 tokens.

    Each row is a separate document, even if its id is null or duplicated. Null or empty text
    produces only the end-of-text token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def _compute_run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the stages, their parameters, the tokenizer and each input's path, size and mtime."""
    files = list_files(spark, [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES])
    input_checksum = files.agg(
        F.sum(xxhash64(*files.columns).cast("decimal(20)"))
    ).first()[0]
    run_config = (
        input_checksum,
        [name for name, _ in STAGES],
        PARAMETERS,
        PackingConfig(),
    )
    tokenizer_bytes = Path(resolve_tokenizer_path(TOKENIZER_FILENAME)).read_bytes()
    return hashlib.sha256(repr(run_config).encode() + tokenizer_bytes).hexdigest()[:16]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the sequence pieces, repacked into full steps.

    Each stage's output is checkpointed as Parquet under `<out_dir>/<stage>` and read by the next
    stage. A run with the same input files and parameters resumes after the last completed stage.
    Any other run starts from scratch and leaves existing output in place. `out_dir` defaults to a
    new directory under `spark.checkpoint.dir`.
    """
    out_dir = out_dir or new_scratch_dir(spark)
    fingerprint = _compute_run_fingerprint(spark, sf_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        attempt_prefix = f"{out_dir}/{name}/{fingerprint}-"
        success_glob = f"{literal_glob(attempt_prefix)}*/_SUCCESS"
        if not glob_paths(spark, success_glob):
            # Write each attempt to its own directory so that partial output is never read.
            stage(spark, docs, sf_dir).write.parquet(attempt_prefix + uuid.uuid4().hex)
        output_path = min(glob_paths(spark, success_glob)).removesuffix("_SUCCESS")
        docs = spark.read.parquet(literal_glob(output_path))
    return repack_partial_steps(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="the folder for the output of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
