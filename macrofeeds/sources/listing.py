"""Distributed file listing and reading, so that no single process holds every path.

Spark's file scan keeps an index of all files on the driver, which does not scale to millions of
small files. Here each directory level is a DataFrame, and executors list the next level. This
requires a file system that PyArrow supports. Any other falls back to Spark's own scan, which skips
empty and hidden files.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_millis, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrofeeds.functions.urls import last_piece
from macrofeeds.session import (
    literal_glob,
    materialize,
    qualify_path,
    get_task_file_system,
)
from macrofeeds.sources.tables import empty_table

FILES_SCHEMA = "path string, length long, modified long"
CONTENTS_SCHEMA = "path string, content binary, unread string"

# Names that Spark treats as marker files or in-progress writes, and Hadoop checksum files.
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc", re.DOTALL)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 64 << 10


def _tasks_reach(path: str) -> bool:
    try:
        get_task_file_system(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _scan_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    files_df = spark.read.load(
        [*map(literal_glob, roots)], "binaryFile", recursiveFileLookup=True
    )
    return files_df.withColumn("modified", unix_millis("modificationTime"))


def _entries(skipped: re.Pattern, path: str) -> Iterator[dict]:
    """Yield a directory's direct children, or the file itself. Directories have no `length`."""
    file_system, fs_path = get_task_file_system(path)
    entries = [(path, file_system.get_file_info(fs_path))]
    if not entries[0][1].is_file:
        children = file_system.get_file_info(fs.FileSelector(fs_path))
        included = (info for info in children if not skipped.fullmatch(info.base_name))
        entries = ((f"{path}/{info.base_name}", info) for info in included)
    for entry_path, info in entries:
        if info.is_file:
            yield {
                "path": entry_path,
                "length": info.size,
                "modified": info.mtime_ns // 1_000_000,
            }
        elif info.type == fs.FileType.Directory:
            yield {"path": entry_path}


def _list_directory_entries(
    skipped: re.Pattern, schema: pa.Schema, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in folders for path in batch["path"].to_pylist())
    entries = (entry for path in paths for entry in _entries(skipped, path))
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entry_batch), schema)


def list_files(
    spark: SparkSession, roots: Sequence[str], hidden: bool = False
) -> DataFrame:
    """Recursively list the files at or under `roots` as a snapshot of `FILES_SCHEMA` rows.

    `modified` is in epoch milliseconds. Names starting with '_' or '.' are skipped unless `hidden`
    is set.
    """
    roots = [qualify_path(spark, root) for root in roots]
    if not roots:
        return empty_table(spark, FILES_SCHEMA)
    if not _tasks_reach(roots[0]):
        return materialize(
            _scan_files(spark, roots).select("path", "length", "modified")
        )
    schema = StructType.fromDDL(FILES_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    list_level = partial(
        _list_directory_entries,
        _CHECKSUM_FILE_PATTERN if hidden else _HIDDEN_FILE_PATTERN,
        to_arrow_schema(schema),
    )
    folders_df = spark.createDataFrame(pa.table({"path": roots}))
    level_dfs = []
    while True:
        level_dfs.append(materialize(folders_df.mapInArrow(list_level, schema)))
        folders_df = level_dfs[-1].where(isnull("length"))
        if not (n_folders := folders_df.count()):
            return reduce(DataFrame.union, level_dfs).dropna(subset="length")
        folders_df = folders_df.repartition(min(n_folders, parallelism), "path")


def _read_file_batches(
    schema: pa.Schema, listed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes, current_dir = [], 0, None
    for path in (path for batch in listed for path in batch["path"].to_pylist()):
        parent, _, name = path.rpartition("/")
        if parent != current_dir:
            current_dir, (file_system, fs_path) = parent, get_task_file_system(parent)
        try:
            with file_system.open_input_file(f"{fs_path}/{name}") as file:
                rows.append({"path": path, "content": file.read()})
                n_bytes += file.size()
        except OSError:
            rows.append({"path": path, "unread": "unreadable"})
        if n_bytes >= _BYTES_PER_BATCH or len(rows) >= _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _name_matches(spark: SparkSession, pattern: str) -> Column:
    regex = spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()
    return last_piece(col("path")).rlike(rf"(?s)\A(?:{regex})\z")


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read files whose names match a glob, returning `file_id`, `path` and `content`.

    `file_id` is a hash of the path. A file that cannot be opened has null `content` and a reason
    in `unread`.
    """
    matches_pattern = _name_matches(spark, pattern)
    if _tasks_reach(qualify_path(spark, folder)):
        listing_df = list_files(spark, [folder], hidden=True).where(matches_pattern)
        cost_bytes = listing_df.agg(
            zeroifnull(F.sum(col("length") + _OPEN_COST_BYTES))
        ).first()[0]
        n_partitions = max(
            math.ceil(cost_bytes / _BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        schema = StructType.fromDDL(CONTENTS_SCHEMA)
        paths_df = (
            listing_df.select("path")
            .repartition(n_partitions, "path")
            .sortWithinPartitions("path")
        )
        files_df = paths_df.mapInArrow(
            partial(_read_file_batches, to_arrow_schema(schema)), schema
        )
    else:
        scanned_df = _scan_files(spark, [folder]).where(matches_pattern)
        files_df = scanned_df.select(
            "path", "content", lit(None).cast("string").alias("unread")
        )
    return files_df.withColumn("file_id", xxhash64("path"))
