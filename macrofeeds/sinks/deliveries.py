"""Export archived content as regular files that a spreadsheet program or viewer can open.

Tasks stream each blob to temporary files, which are renamed only after the checksum is verified.
A failed or retried task therefore never leaves a partial file at a final path.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    right,
    sha2,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from macrofeeds.functions import urls
from macrofeeds.operators.keyed import broadcast_if_small, salted_join
from macrofeeds.session import NewFolder, qualify_path, get_task_file_system
from macrofeeds.sinks.archives import ContentStore
from macrofeeds.sources.bodies import iter_batch_rows

# Approximate number of output paths per blob above which the write is split across tasks.
NAMES_PER_WRITER = 32

# Names that common file systems reject, hide or parse as a path. A leading '~' is reserved for
# the directories generated here.
_UNSAFE_NAME_PATTERN = r'[\x00-\x1F\x7F/\\:*?"<>|]|\A[.~]|[. ]\z|\A\z'
_MAX_NAME_BYTES = 240


def file_path(source: Column, name: Column) -> Column:
    """Build a unique relative path for a source's file that cannot escape the delivery directory.

    Names come from untrusted pages. An unsafe or overlong name is sanitized, keeping its suffix,
    and placed in a directory named after its hash.
    """
    is_safe = ~name.rlike(_UNSAFE_NAME_PATTERN) & (
        octet_length(name) <= _MAX_NAME_BYTES
    )
    suffix = right(urls.strip_query(name), lit(_MAX_NAME_BYTES // 4))
    hash_dir = concat(lit("~"), substring(sha2(name, 256), 1, 24))
    sanitized = concat_ws(
        "/", hash_dir, regexp_replace(suffix, _UNSAFE_NAME_PATTERN, "_")
    )
    return concat_ws(
        "/", urls.url_to_folder_name(source), when(is_safe, name).otherwise(sanitized)
    )


def join_chunks_to_paths(files_df: DataFrame, content_store: ContentStore) -> DataFrame:
    """Return the ordered `bytes` chunks of each `sha256`, once per bounded group of its `paths`.

    Single-chunk blobs with few paths avoid a shuffle, provided the path groups are small enough to
    broadcast. All other blobs are repartitioned by group.
    """
    counted_df = salted_join(files_df, files_df.groupBy("sha256").count(), ["sha256"])
    n_groups = ceil(col("count") / NAMES_PER_WRITER)
    path_groups_df = counted_df.groupBy(
        "sha256",
        n_groups.alias("n_groups"),
        pmod(xxhash64("path"), n_groups).alias("group"),
    ).agg(collect_list("path").alias("paths"))
    joined_df = content_store.chunks(files_df).join(
        broadcast_if_small(path_groups_df), "sha256"
    )
    skip_shuffle = (col("n_chunks") == 1) & (col("n_groups") == 1)
    # A small input can fan out to many files, so set the partition count explicitly.
    n_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = joined_df.where(~skip_shuffle).repartition(
        n_partitions, "sha256", "group"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("sha256", "group", "chunk")
    return (
        joined_df.where(skip_shuffle)
        .union(sorted_df)
        .select("sha256", "paths", "bytes")
    )


def _write_copies(
    chunks: Iterable[bytes], sha256: str, targets: list[str], staging: str
) -> None:
    file_system, temp_dir = get_task_file_system(staging)
    file_system.create_dir(temp_dir)
    temp_paths = [f"{temp_dir}/{uuid.uuid4().hex}" for _ in targets]
    digest = hashlib.sha256()
    with ExitStack() as stack:
        streams = [
            stack.enter_context(file_system.open_output_stream(path))
            for path in temp_paths
        ]
        for chunk in chunks:
            digest.update(chunk)
            for stream in streams:
                stream.write(chunk)
    if digest.hexdigest() != sha256:
        raise OSError(f"The stored content {sha256} is damaged.")
    for temp_path, target in zip(temp_paths, targets):
        file_system.create_dir(target.rpartition("/")[0])
        file_system.move(temp_path, target)


def _write_files(
    folder: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root, n_files = get_task_file_system(folder)[1], 0
    for (sha256, paths), rows in groupby(
        iter_batch_rows(batches), itemgetter("sha256", "paths")
    ):
        targets = [f"{root}/{path}" for path in paths]
        _write_copies(map(itemgetter("bytes"), rows), sha256, targets, staging)
        n_files += len(paths)
    yield pa.record_batch({"n_files": [n_files]})


def export_files(
    files_df: DataFrame, content_store: ContentStore, folder: NewFolder
) -> None:
    """Write the content of each `sha256` to its `path` under `folder`, then commit the folder.

    `files_df` must be materialized, since it is evaluated more than once.
    """
    spark = files_df.sparkSession
    root = qualify_path(spark, folder.path)
    staging = NewFolder(spark, root, "_drafts")
    write_partition = partial(_write_files, root, staging.path)
    try:
        chunks_df = join_chunks_to_paths(
            files_df.select("sha256", "path"), content_store
        )
        total_df = chunks_df.mapInArrow(write_partition, "n_files long").agg(
            zeroifnull(F.sum("n_files"))
        )
        if n_missing := files_df.count() - total_df.first()[0]:
            raise LookupError(
                f"The archive no longer holds the bytes of {n_missing} files."
            )
    except Exception:
        folder.discard()
        raise
    staging.discard()
    folder.complete()
