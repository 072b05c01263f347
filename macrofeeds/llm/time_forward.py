"""Subtree sums by time-forward processing (Chiang et al., "External-Memory Graph Algorithms").

Spark sorts each shard's nodes by descending depth, so a single pass is enough: each node pops its
children's messages from a priority queue and pushes its own sums for its parent.
"""

import heapq
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import StructType

from macrofeeds.session import qualify_path, new_scratch_dir, get_task_file_system

QUEUE_CAPACITY = 1 << 18
MAX_OPEN_RUNS = 32

_MESSAGES_PER_READ = 1024

Message = tuple[int, ...]


class SpillingQueue:
    """A priority queue of equal-length integer tuples that buffers up to `capacity` in memory.

    On overflow, the buffer spills to `folder` as a sorted run, which is read back lazily.
    """

    def __init__(self, folder: str, capacity: int = QUEUE_CAPACITY) -> None:
        self._folder, self._capacity = folder, capacity
        self._fresh: list[Message] = []
        self._runs: list[tuple[Message, int, Iterator[Message]]] = []
        self.n_spills = 0

    def push(self, message: Message) -> None:
        """Add a message, spilling the buffer if it exceeds its capacity."""
        heapq.heappush(self._fresh, message)
        if len(self._fresh) > self._capacity:
            merge_inputs, self._fresh = [sorted(self._fresh)], []
            if len(self._runs) >= MAX_OPEN_RUNS:
                heads, _, tails = zip(*self._runs)
                merge_inputs, self._runs = [*merge_inputs, sorted(heads), *tails], []
            self.n_spills += 1
            self._advance(
                self.n_spills, self._spilled(heapq.merge(*merge_inputs), len(message))
            )

    def pop_before(self, limit: Message) -> Iterator[Message]:
        """Pop and yield all messages less than `limit`, in ascending order."""
        while True:
            min_is_spilled = self._runs and (
                not self._fresh or self._runs[0][0] < self._fresh[0]
            )
            if min_is_spilled and self._runs[0][0] < limit:
                message, run_id, run = heapq.heappop(self._runs)
                self._advance(run_id, run)
                yield message
            elif self._fresh and self._fresh[0] < limit:
                yield heapq.heappop(self._fresh)
            else:
                return

    def close(self) -> None:
        """Close any runs that were not fully read, deleting their spill files."""
        for _, _, run in self._runs:
            run.close()

    def _advance(self, run_id: int, run: Iterator[Message]) -> None:
        if head := next(run, None):
            heapq.heappush(self._runs, (head, run_id, run))

    def _spilled(self, messages: Iterable[Message], width: int) -> Iterator[Message]:
        """Write the messages to a new spill file, stream them back, then delete the file."""
        fs, folder = get_task_file_system(self._folder)
        fs.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        with fs.open_output_stream(path) as file:
            for block in batched(messages, _MESSAGES_PER_READ):
                file.write(np.array(block, np.int64).tobytes())
        try:
            with fs.open_input_stream(path) as file:
                while block := file.read(8 * width * _MESSAGES_PER_READ):
                    yield from batched(np.frombuffer(block, np.int64).tolist(), width)
        finally:
            fs.delete_file(path)


def _sweep_shards(
    folder: str, capacity: int, values: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute subtree sums for the shards of a sorted partition in a single pass.

    A shard's last node is its root, so the queue is always empty when the next shard starts.
    """
    with closing(SpillingQueue(folder, capacity)) as queue:
        for batch in batches:
            routes = zip(*[field.to_pylist() for field in batch["_route"].flatten()])
            results = []
            for route, sums in zip(
                routes, zip(*[batch[name].to_pylist() for name in values])
            ):
                time, node_id, parent_time, parent_id = route
                n_children = 0
                for message in queue.pop_before((time, node_id + 1)):
                    sums, n_children = (
                        tuple(map(add, sums, message[2:])),
                        n_children + 1,
                    )
                if parent_id is not None:
                    queue.push((parent_time, parent_id, *sums))
                results.append((*sums, n_children))
            columns = np.array(results, np.int64).reshape(-1, len(values) + 1).T
            subtree = pa.StructArray.from_arrays(list(columns), [*values, "n_children"])
            yield batch.drop_columns("_route").append_column("subtree", subtree)


def add_subtree_sums(
    nodes: DataFrame,
    values: Sequence[str],
    parent: Column,
    shard_key: Column,
    capacity: int = QUEUE_CAPACITY,
) -> DataFrame:
    """Add a `subtree` struct with `n_children` and the sums of `values` over each node's subtree.

    The `node` column must be a struct of `depth` and `id`. `parent` is either null or the same kind
    of struct, referring to a shallower node with the same `shard_key`. Each shard is processed by a
    single task in bounded memory.
    """
    spark = nodes.sparkSession
    route = struct(
        (-col("node.depth")).alias("time"),
        col("node.id").alias("node"),
        (-parent["depth"]).alias("parent_time"),
        parent["id"].alias("parent"),
    )
    subtree_ddl = ", ".join(f"{name} long" for name in (*values, "n_children"))
    schema = StructType([*nodes.schema.fields]).add(
        "subtree", StructType.fromDDL(subtree_ddl)
    )
    sweep = partial(
        _sweep_shards, qualify_path(spark, new_scratch_dir(spark)), capacity, values
    )
    return (
        nodes.repartition(shard_key)
        .sortWithinPartitions(shard_key, desc("node.depth"), "node.id")
        .withColumn("_route", route)
        .mapInArrow(sweep, schema)
    )
