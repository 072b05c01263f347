"""Uniform access to response bodies, whether stored inline or in external files.

A row stores its bytes inline in `body` or, if they are too large, references an external file in
`large_body`. These functions handle both, so jobs do not need to distinguish between them.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    sha2,
    substring,
    when,
)

from macrofeeds.session import get_task_file_system

HEAD_BYTES = 16
CHUNK_BYTES = 16 << 20
CHUNKS_SCHEMA = "sha256 string, n_bytes long, chunk int, n_chunks int, bytes binary"


def body_size() -> Column:
    """Return the body size in bytes, or null if there is no body."""
    return coalesce(length("body").cast("long"), "large_body.n_bytes")


def body_sha256() -> Column:
    """Return the SHA-256 digest as lowercase hex, or null if there is no body."""
    return coalesce(sha2("body", 256), "large_body.sha256")


def body_head() -> Column:
    """Return the first `HEAD_BYTES` bytes, used to detect the file format."""
    return coalesce(substring("body", 1, HEAD_BYTES), "large_body.head")


def body_digest() -> dict[str, Column]:
    """Return the `n_bytes` and `sha256` column expressions."""
    return {"n_bytes": body_size(), "sha256": body_sha256()}


def write_large_body(chunks: Iterable[bytes], directory: str) -> dict:
    """Stream a body to a uniquely named file and return its `large_body`. Runs on executors."""
    file_system, path = get_task_file_system(directory)
    file_system.create_dir(path)
    name = uuid.uuid4().hex
    digest = hashlib.sha256()
    n_bytes = 0
    head = b""
    with file_system.open_output_stream(f"{path}/{name}") as file:
        for chunk in chunks:
            n_bytes += file.write(chunk)
            digest.update(chunk)
            head += chunk[: HEAD_BYTES - len(head)]
    metadata = {"n_bytes": n_bytes, "sha256": digest.hexdigest(), "head": head}
    return {"path": f"{directory}/{name}", **metadata}


def read_large_body(large_body: dict, chunk_bytes: int) -> Iterator[bytes]:
    """Yield a `large_body` file in chunks, raising on a checksum mismatch. Runs on executors."""
    file_system, path = get_task_file_system(large_body["path"])
    digest = hashlib.sha256()
    with file_system.open_input_file(path) as file:
        while chunk := file.read(chunk_bytes):
            digest.update(chunk)
            yield chunk
    if digest.hexdigest() != large_body["sha256"]:
        raise OSError(
            f"{large_body['path']} no longer holds the bytes that were fetched."
        )


def load_full_body(max_bytes: int) -> Column:
    """Return the full body as a binary column, or null for an external file over `max_bytes`."""

    def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for large_body, rows in groupby(batch.to_pylist()):
                if large_body is None:
                    yield pa.nulls(len(list(rows)), pa.binary())
                else:
                    full_body = pa.array(
                        [b"".join(read_large_body(large_body, CHUNK_BYTES))]
                    )
                    yield from (full_body for _ in rows)

    loadable_body = when(col("large_body.n_bytes") <= max_bytes, col("large_body"))
    return coalesce(
        "body", arrow_udf(read_bodies, "binary").asNondeterministic()(loadable_body)
    )


def read_large_body_chunks(df: DataFrame) -> DataFrame:
    """Read each `large_body` file as `CHUNKS_SCHEMA` rows, holding one chunk at a time per task."""

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for body in (
            body for batch in batches for body in batch["large_body"].to_pylist()
        ):
            for chunk_index, chunk in enumerate(read_large_body(body, CHUNK_BYTES)):
                yield pa.record_batch(
                    {
                        "sha256": [body["sha256"]],
                        "n_bytes": [body["n_bytes"]],
                        "chunk": pa.array([chunk_index], pa.int32()),
                        "n_chunks": pa.array(
                            [-(-body["n_bytes"] // CHUNK_BYTES)], pa.int32()
                        ),
                        "bytes": [chunk],
                    }
                )

    # The rows are tiny but trigger heavy I/O, so set the partition count explicitly.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = df.select("large_body").repartition(
        n_partitions, "large_body.sha256"
    )
    return repartitioned_df.mapInArrow(read_chunks, CHUNKS_SCHEMA)


def iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time to limit memory use. Runs on executors."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def compute_content_digests(chunks_df: DataFrame) -> DataFrame:
    """Compute the actual size (`found_bytes`) and digest (`found_sha256`) for each `sha256`.

    The input follows `CHUNKS_SCHEMA`. Single-chunk blobs are hashed without a shuffle, while each
    multi-chunk blob is streamed through one task.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sha256, chunks in groupby(iter_batch_rows(batches), itemgetter("sha256")):
            digest, n_bytes = hashlib.sha256(), 0
            for chunk in chunks:
                digest.update(chunk["bytes"])
                n_bytes += len(chunk["bytes"])
            actual = {"found_bytes": [n_bytes], "found_sha256": [digest.hexdigest()]}
            yield pa.record_batch({"sha256": [sha256], **actual})

    chunks_df = chunks_df.dropna()
    is_single_chunk = col("n_chunks") == 1
    return (
        chunks_df.where(~is_single_chunk)
        .repartition("sha256")
        .sortWithinPartitions("sha256", "chunk")
        .mapInArrow(hash_chunks, "sha256 string, found_bytes long, found_sha256 string")
        .union(
            chunks_df.where(is_single_chunk).select(
                "sha256", length("bytes"), sha2("bytes", 256)
            )
        )
    )
