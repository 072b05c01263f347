"""Build a trie of conversation prefixes and measure the savings from prefix caching.

1. Texts are hashed before any shuffle. A prefix is identified by the XOR of the 128-bit hashes of
   its (turn, position) pairs. This is a running aggregate, so it can be computed in slices.
2. The trie is partitioned into shards, each at most s levels deep and fewer than s nodes wide,
   where s is the cube root of the number of turns n. A new shard starts at every s-th level and
   wherever the conversation count drops below a power of s.
3. Subtree totals are aggregated bottom-up within each shard (`time_forward`), which completes most
   shards. They are then aggregated over the tree of the remaining shard roots, and finally
   propagated to the nodes that are still incomplete.

No task processes more than about n^(2/3) nodes, even under skew, such as when most conversations
share a first turn or one conversation contains most of the turns.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from macrofeeds.llm.id_digests import EMPTY_DIGEST, compute_id_digests
from macrofeeds.llm.tables import read_corpus_table
from macrofeeds.llm.time_forward import QUEUE_CAPACITY, add_subtree_sums
from macrofeeds.operators.keyed import salted_join
from macrofeeds.operators.sequences import (
    RunningAggregate,
    SlicedWindow,
    max_before,
    sum_before,
)
from macrofeeds.session import materialize

TOTAL_COLUMNS = ("n_leaves", "saved_tokens", "n_ended")

_HASH_HALVES = ("high", "low")
_BY_TURN = SlicedWindow(["conv_id"], ["is_numbered", "turn", "digest", "row"])
_BY_DEPTH = SlicedWindow(["conv_id"], ["depth"])


def _hash_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content = concat_ws(":", octet_length(role), role, text)
    return turns.where(isnotnull("conv_id")).select(
        col("conv_id").cast("long"),
        isnotnull("turn").alias("is_numbered"),
        zeroifnull("turn").alias("turn"),
        unhex(substring(sha2(content, 256), 1, 32)).alias("digest"),
        monotonically_increasing_id().alias("row"),
        zeroifnull(tokens).cast("long").alias("n_tokens"),
    )


def _exclusive_prefix_xor(col_name: str) -> RunningAggregate:
    def merge(left: Column, right: Column) -> Column:
        return zeroifnull(left).bitwiseXOR(zeroifnull(right))

    return RunningAggregate(col(col_name), bit_xor, merge)


def _hash_prefixes(hashed_turns: DataFrame) -> DataFrame:
    """Compute each turn's `depth`, `is_last` flag and the two 64-bit halves of its prefix hash."""
    running_count = sum_before(lit(1))
    positional_hash = md5(
        concat(col("digest"), col("depth").cast("string").cast("binary"))
    )
    hash_words = [
        conv(substring("hex", 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    ]
    halves = [
        shiftleft(upper, 32) + lower
        for upper, lower in (hash_words[:2], hash_words[2:])
    ]
    indexed_turns = (
        _BY_TURN.scan(
            _BY_TURN.cut_by_size(hashed_turns),
            above=running_count,
            below=replace(running_count, after=True),
        )
        .withColumns({"depth": col("above") + 1, "is_last": col("below") == 0})
        .withColumn("hex", positional_hash)
        .withColumns(dict(zip(_HASH_HALVES, halves)))
    )
    with_running_xor = _BY_DEPTH.scan(
        indexed_turns,
        **{f"{half}_above": _exclusive_prefix_xor(half) for half in _HASH_HALVES},
    )
    prefix_hashes = [
        col(half).bitwiseXOR(col(f"{half}_above")).alias(half) for half in _HASH_HALVES
    ]
    return with_running_xor.select(
        "conv_id", "depth", "is_last", "n_tokens", *prefix_hashes
    )


def _build_empty_prefixes(
    hashed_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Build one depth-0 row per conversation, with the same columns as `_hash_prefixes`."""
    ids = hashed_turns.select("conv_id", lit(False).alias("is_last"))
    if conversations is not None:
        ids = ids.union(
            conversations.select(col("conv_id").cast("long"), lit(True)).dropna()
        )
    zeros = dict.fromkeys(("depth", "n_tokens", *_HASH_HALVES), lit(0).cast("long"))
    return (
        ids.groupBy("conv_id")
        .agg(bool_and("is_last").alias("is_last"))
        .withColumns(zeros)
    )


def _walks(prefixes: DataFrame) -> DataFrame:
    """Return each conversation's path through the trie, with the id and counts of every node."""
    join_keys = ["depth", *_HASH_HALVES]
    nodes = prefixes.groupBy(*join_keys).agg(
        F.min("conv_id").alias("id"),
        count("*").alias("n_convs"),
        count_if("is_last").alias("n_ended"),
    )
    return salted_join(prefixes, nodes, join_keys).drop(*_HASH_HALVES)


def _build_sharded_nodes(paths: DataFrame, shard_side: int) -> DataFrame:
    """Return each `node` with its own `TOTAL_COLUMNS`, its `parent` and the shard roots of both."""
    node = struct("depth", "id")
    n_convs = col("n_convs")
    # Along a path, the running maximum of this key is at the first node of the current shard.
    boundary_key = struct(
        floor(col("depth") / shard_side),
        -floor(log(float(shard_side), n_convs)),
        -col("depth"),
        node.alias("node"),
    )
    aggregates = {"parent": _BY_DEPTH.previous("id"), "cut": max_before(boundary_key)}
    return (
        _BY_DEPTH.scan(_BY_DEPTH.cut_by_position(paths), **aggregates)
        .where(col("conv_id") == col("id"))
        .select(
            node.alias("node"),
            "parent",
            greatest("cut", boundary_key)["node"].alias("shard"),
            col("cut.node").alias("parent_shard"),
            "n_convs",
            "n_ended",
            (col("n_ended") == n_convs).cast("long").alias("n_leaves"),
            ((n_convs - 1) * col("n_tokens")).alias("saved_tokens"),
        )
    )


def _add_subtree_totals(nodes: DataFrame, queue_capacity: int) -> DataFrame:
    """Add `n_children` and replace each node's `TOTAL_COLUMNS` with the sums over its subtree."""
    shard = col("shard")
    is_root = col("node") == col("shard")
    local_parent = when(~is_root, col("parent"))
    # A subtree's totals are complete once they include the end of each of its conversations.
    is_complete = col("n_ended") == col("n_convs")

    def sum_subtrees(df: DataFrame, parent: Column, shard: Column) -> DataFrame:
        summed = add_subtree_sums(
            df, TOTAL_COLUMNS, parent, shard, queue_capacity
        ).drop(*TOTAL_COLUMNS, "n_children")
        return summed.select("*", "subtree.*").drop("subtree")

    def join_child_totals(
        df: DataFrame, children: DataFrame, parent_col: str
    ) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
        child_totals = struct(*sums, count("*").alias("n_children")).alias("mail")
        return df.join(
            children.groupBy(col(parent_col).alias("node")).agg(child_totals),
            "node",
            "left",
        )

    def add_totals_from(
        df: DataFrame, struct_col: str, names: tuple[str, ...] = TOTAL_COLUMNS
    ) -> DataFrame:
        sums = {name: col(name) + zeroifnull(f"{struct_col}.{name}") for name in names}
        return df.withColumns(sums)

    local_totals = materialize(sum_subtrees(nodes, local_parent, shard))
    complete = local_totals.where(is_complete)
    pending = local_totals.where(~is_complete)

    pending_roots = join_child_totals(
        pending.where(is_root), complete.where(is_root), "parent_shard"
    )
    root_totals = sum_subtrees(
        add_totals_from(pending_roots, "mail").drop("mail"),
        col("parent_shard"),
        lit(True),
    )

    with_child_totals = join_child_totals(
        pending, complete.where(is_root).unionByName(root_totals), "parent"
    )
    deltas = (
        add_totals_from(with_child_totals, "mail", ("n_children",))
        .withColumn("own", struct(*TOTAL_COLUMNS, "n_children"))
        .withColumns({name: zeroifnull(f"mail.{name}") for name in TOTAL_COLUMNS})
    )
    resolved = add_totals_from(
        sum_subtrees(deltas.drop("mail"), local_parent, shard), "own"
    )
    return complete.unionByName(
        resolved.withColumn("n_children", col("own.n_children")).drop("own")
    )


class ConversationTrie:
    """Trie of conversation prefixes, built from `turns` (`conv_id`, `turn`, `role`, `text`).

    `conversations` can supply additional `conv_id`s, so that conversations without turns are
    counted at the root. `tokens` is the cost of a turn and must depend only on its role and text.
    It defaults to the text's length in UTF-8 bytes. Texts are compared in full, and no other
    columns are read.

    A null role or text is treated as empty, and rows with a null id are dropped. Null turn numbers
    sort first. Ties on turn number are broken by content hash, so the order is consistent across
    conversations. A duplicate row counts as an additional turn. Empty input produces no rows, not
    even a root. `shard_side` and `queue_capacity` limit the work per task and do not affect the
    results.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        tokens: Column | None = None,
        shard_side: int | None = None,
        queue_capacity: int = QUEUE_CAPACITY,
    ) -> None:
        hashed_turns = materialize(
            _hash_turns(turns, octet_length("text") if tokens is None else tokens)
        )
        prefixes = _hash_prefixes(hashed_turns).unionByName(
            _build_empty_prefixes(hashed_turns, conversations)
        )
        self._walks = materialize(_walks(materialize(prefixes)))
        self._side = max(shard_side or math.ceil(math.cbrt(hashed_turns.count())), 2)
        self._queue_capacity = queue_capacity

    def nodes(self) -> DataFrame:
        """Return one row per prefix, keyed by `depth` and the smallest `conv_id` with that prefix.

        `n_convs` is the number of conversations with the prefix, and `n_leaves` is the number of
        leaves in its subtree. `saved_tokens` is the cost saved by computing each turn in that
        subtree once instead of once per conversation.
        """
        sharded_nodes = _build_sharded_nodes(self._walks, self._side)
        return _add_subtree_totals(sharded_nodes, self._queue_capacity).select(
            col("node.id").alias("conv_id"),
            "node.depth",
            col("parent.id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        )

    def ends(self) -> DataFrame:
        """Map each conversation (`member_id`) to the `conv_id` and `depth` of its terminal node."""
        terminal_nodes = self._walks.where("is_last").select("conv_id", "id", "depth")
        return terminal_nodes.toDF("member_id", "conv_id", "depth")

    def report(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, a digest of the conversation ids ending at each."""
        node_keys = ["conv_id", "depth"]
        digests = compute_id_digests(self.ends(), node_keys, "member_id").toDF(
            *node_keys, "ends_sha256"
        )
        return (
            self.nodes()
            .join(digests, node_keys, "left")
            .fillna({"ends_sha256": EMPTY_DIGEST})
        )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prefix of the stored conversations with the bytes saved by prefix caching."""
    return ConversationTrie(read_corpus_table(spark, data_dir, "conversations")).nodes()
