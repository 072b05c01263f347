"""Compute digests of id lists that may be too large to collect into a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EMPTY_DIGEST = hashlib.sha256().hexdigest()

_CHUNK_BITS = 16
_ROWS_PER_BATCH = 4096


def compute_id_digests(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the `sha256` of each key's ids, sorted ascending and joined as comma-separated decimals.

    Ids are chunked by range, and the chunks are sorted and serialized in parallel. Hashing is
    inherently sequential, so each key's chunks are streamed through the hash in order.
    """
    schema = StructType([*df.select(*keys).schema.fields]).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, key_chunks in groupby(chunks, lambda row: row[:-1]):
            digest = hashlib.sha256(next(key_chunks)[-1].encode())
            for row in key_chunks:
                digest.update(f",{row[-1]}".encode())
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*digest_rows)), schema=arrow_schema)

    serialized_ids = array_join(
        sort_array(collect_list(id_col)).cast("array<string>"), ","
    )
    return (
        df.groupBy(*keys, shiftright(id_col, _CHUNK_BITS).alias("_piece"))
        .agg(serialized_ids.alias("_ids"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_piece")
        .drop("_piece")
        .mapInArrow(hash_partition, schema)
    )
