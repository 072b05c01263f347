"""Deduplication, join and repartitioning helpers for tables with skewed keys."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from macrofeeds.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
SIEVE_WORDS = 1 << 21
NUM_KEY_BUCKETS = 1 << 14
MAX_SALTS = 1 << 12
MIN_ROWS_PER_SALT = 256
ROWS_PER_TASK = 200_000


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [_quote_identifier(name) for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("chosen")
    )
    return deduplicated_df.select(*keys, "chosen.*").select(
        *map(_quote_identifier, df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Repartition `df` by `keys` into partitions of at most about `ROWS_PER_TASK` rows.

    Assumes few rows per key. Adaptive query execution sizes partitions by compressed bytes and
    never creates more than the session's shuffle partition count. Unless `max_rows` gives an upper
    bound on the row count, `df` is counted first, so materialize it if it is expensive to compute.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_rows = df.count() if max_rows is None else max_rows
    return df.repartition(max(parallelism, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per key.

    Adaptive query execution splits a skewed join partition across tasks only if both sides come
    directly from a shuffle. A lookup table that was just aggregated by `keys` does not, so it is
    rebalanced first. Spark still broadcasts it if it turns out to be small at runtime.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that salts the skewed keys of `df`, regardless of session config.

    Rows with a skewed key are salted by a hash of their content, so task retries are deterministic.
    The matching rows in `lookup_df` are replicated for each salt. `df` is read twice, so materialize
    it if it is expensive to compute.
    """
    # Equal values only hash equally if they have the same type.
    typed_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    bucket = pmod(xxhash64(*typed_keys), lit(NUM_KEY_BUCKETS))
    if not (salt_counts := _salts_per_skewed_bucket(df.select(bucket.alias("bucket")))):
        return lookup_join(df, lookup_df, keys, how)
    salt_counts_df = df.sparkSession.createDataFrame(
        pa.table({"_bucket": list(salt_counts), "_salts": list(salt_counts.values())})
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(salt_counts_df), bucket == col("_bucket"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*salt_counts_df.columns)

    salted_df = add_salt(
        df, pmod(xxhash64(*map(_quote_identifier, df.columns)), n_salts)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salts_per_skewed_bucket(buckets_df: DataFrame) -> dict[int, int]:
    """Return the salt count for each skewed `bucket`, targeting 1/`MAX_SALTS` of all rows per salt.

    Counting keys in `NUM_KEY_BUCKETS` buckets bounds the data shuffled, collected and broadcast.
    """
    counts_df = (
        buckets_df.rollup("bucket").count().where(col("count") > MIN_ROWS_PER_SALT)
    )
    bucket_sizes = dict(counts_df.collect())
    rows_per_salt = max(bucket_sizes.pop(None, 0) / MAX_SALTS, MIN_ROWS_PER_SALT)
    return {
        bucket: math.ceil(size / rows_per_salt)
        for bucket, size in bucket_sizes.items()
        if size > rows_per_salt
    }


def filter_to_range(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Filter `df` to rows whose `column` is between its minimum and maximum in `reference_df`.

    For ids and dates, which increase from file to file, a Parquet scan can skip most of the table.
    """
    # Collect the bounds to the driver, because subqueries would not be pushed down to the scan.
    low, high = reference_df.agg(F.min(column), F.max(column)).first()
    return df.where(col(column).between(low, high))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its estimated size is at most `max_bytes`.

    Larger DataFrames are shuffled as usual. The extra pass pays off when the other side of the join
    contains file bodies.
    """
    df = materialize(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


class IdBitmapFilter:
    """Prefilter a table by a set of integer ids without shuffling it, to reduce a join's input.

    The set is broadcast as a bitmap of at most `SIEVE_WORDS` 64-bit words, regardless of its size.
    Ids wrap around the bitmap, so the filter is exact while they span less than its 134 million
    bits. Beyond that, the false positive rate grows.
    """

    def __init__(self, ids: DataFrame, column: str | Column) -> None:
        id_value = (col(column) if isinstance(column, str) else column).cast("long")
        self._word = pmod(shiftright(id_value, 6), lit(SIEVE_WORDS))
        self._bit = bit_mask(id_value)
        self._words = ids.groupBy(self._word).agg(bit_or(self._bit))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose id is in the set, possibly with false positives."""
        return self._sift(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that `candidates` excludes, including all rows with a null id."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        bitmap_cols = [
            _unique_column_name(df, name) for name in ("_sieve_word", "_sieve_bits")
        ]
        word, bits = map(col, bitmap_cols)
        is_set = (self._word == word) & (self._bit.bitwiseAND(bits) != 0)
        return df.join(broadcast(self._words.toDF(*bitmap_cols)), is_set, how)


def join_large_columns(
    selected_df: DataFrame, payload_df: DataFrame, id_col: str
) -> DataFrame:
    """Join the large columns of `payload_df` onto the ids in `selected_df`.

    Rows of `payload_df` with the same id must be duplicates. Unneeded rows are filtered at the scan,
    and the rest are shuffled once. `selected_df` is read three times, so materialize it first.
    """
    candidates_df = IdBitmapFilter(selected_df, id_col).candidates(
        filter_to_range(payload_df, selected_df, id_col)
    )
    return selected_df.hint("shuffle_hash").join(
        candidates_df.dropDuplicates([id_col]), id_col
    )


def deduplicate_new_rows(df: DataFrame, seen_df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per id not in `seen_df`, avoiding a shuffle of large rows that occur once."""
    seen_df = seen_df.select(id_col)
    new_ids_df = materialize(
        df.groupBy(id_col).count().join(seen_df, id_col, "left_anti")
    )
    new_id_filter = IdBitmapFilter(new_ids_df, id_col)
    candidates_df = new_id_filter.candidates(filter_to_range(df, new_ids_df, id_col))
    false_positives_df = new_id_filter.candidates(seen_df)
    recheck_filter = IdBitmapFilter(
        new_ids_df.where(col("count") > 1).select(id_col).union(false_positives_df),
        id_col,
    )
    deduplicated_df = recheck_filter.candidates(candidates_df).dropDuplicates([id_col])
    return recheck_filter.others(candidates_df).unionByName(
        deduplicated_df.join(false_positives_df, id_col, "left_anti")
    )


def bit_mask(value: Column) -> Column:
    """Return the single-bit mask for an integer within its 64-bit bitmap word."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def ensure_parallelism(documents_df: DataFrame, body_col: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores; return larger scans unchanged.

    Documents compress so well that a single input split can take minutes to parse. Identical bodies
    from the same split stay in the same partition.
    """
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if documents_df.rdd.getNumPartitions() >= parallelism:
        return documents_df
    return documents_df.repartition(
        parallelism, xxhash64(body_col), spark_partition_id()
    )
