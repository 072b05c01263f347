"""Compare the prefix trie with a tuple-based reference. All chat turns are synthetic."""

import heapq
from collections import defaultdict
from contextlib import closing
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from macrofeeds.llm.conversation_trie import (
    ConversationTrie,
    _build_sharded_nodes,
    shared_prefixes,
)
from macrofeeds.llm.time_forward import MAX_OPEN_RUNS, SpillingQueue
from tests.llm.support import EDGE_CASE_TEXTS, stored
from tests.support import assert_rows, find_column_shuffles

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "depth node parent shard id digest row high n_tokens subtree".split()
)


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return turns.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def to_turn_rows(conversations):
    return [
        (conv_id, 3 * index - 4, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ][::-1]


def brute_force_report(conversations):
    """Yield the expected report rows for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)
    totals = {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_totals = ids_by_prefix[node], [
            totals[child] for child in children[node]
        ]
        saved_tokens = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(n for n, _ in child_totals) or 1, saved_tokens + sum(
            n for _, n in child_totals
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        digest = sha256(terminal_ids.encode())
        yield ids[0], len(node), parent, len(ids), len(child_totals), *totals[
            node
        ], digest.hexdigest()


def make_conversations():
    """Generate conversations that cover a range of trie shapes.

    Includes heavily branching prefixes, one highly duplicated conversation, two long
    conversations, edge-case turns and empty conversations.
    """
    rng = Random(12)
    base_turns = [("user", "hi"), ("assistant", "hi"), ("user", "é😀"), ("use", "rhi")]
    conversations = [
        rng.choices(base_turns, [6, 2, 1, 1], k=rng.randint(0, 7)) for _ in range(200)
    ]
    conversations += [base_turns[:3]] * 100 + [
        base_turns * 30,
        base_turns * 25 + base_turns[::-1],
    ]
    conversations += [
        [(role, text), ("user", "on")]
        for text in EDGE_CASE_TEXTS
        for role in (None, "")
    ]
    return dict(
        zip(rng.sample(range(-200_000, 200_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize(("side", "capacity"), [(None, 1000), (2, 1), (1000, 2)])
def test_trie_matches_brute_force_for_any_sharding(
    spark, as_on_a_cluster, side, capacity
):
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in [*make_conversations(), None]], "conv_id long"
    )
    turns = make_turns_df(
        spark, [*to_turn_rows(make_conversations()), (None, 0, "user", "hi")]
    )
    trie = ConversationTrie(turns, ids, shard_side=side, queue_capacity=capacity)
    assert_rows(trie.report(), brute_force_report(make_conversations()))


def test_null_turns_sort_first_and_ties_and_duplicates_sort_deterministically(spark):
    turns = [
        (None, "user", "first"),
        (-5, "user", "a"),
        (-5, "user", "bb"),
        (-5, "user", "a"),
    ]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in turns[::-1]]
    trie = ConversationTrie(make_turns_df(spark, [*rows, (3, 9, "user", "first")]))
    nodes = trie.nodes().orderBy("depth").collect()
    assert [node.n_convs for node in nodes] == [3, 3, 2, 2, 2]
    assert nodes[0].saved_tokens == 2 * len("first") + len("abba")
    assert_rows(trie.ends(), [(1, 1, 4), (2, 1, 4), (3, 1, 1)])


def test_long_conversation_and_common_prefix_do_not_skew_shards(spark, plans):
    row_id = col("id")
    conv_id = when(row_id < 4000, -1).otherwise(floor(row_id / 4))
    text = when(row_id % 4 == 0, "hello").otherwise(row_id.cast("string"))
    turns = spark.range(8000).select(conv_id, row_id, lit("user"), text)
    trie = ConversationTrie(
        turns.toDF("conv_id", "turn", "role", "text"), tokens=lit(2)
    )
    shard_sizes = _build_sharded_nodes(trie._walks, trie._side).groupBy("shard").count()
    assert shard_sizes.agg(F.max("count")).first()[0] <= 20
    root = trie.nodes().where("depth = 0").drop("depth", "parent_conv_id")
    assert_rows(root, [(-1, 1001, 1, 1001, 2000)])
    assert not any(find_column_shuffles(rows, "text") for _, rows in plans)


def test_empty_table_has_no_root(spark, tmp_path):
    data_dir = stored(tmp_path, conversations=make_turns_df(spark, []))
    assert shared_prefixes(spark, data_dir).collect() == []


def test_queue_preserves_order_across_spills_and_deletes_spill_files(tmp_path):
    rng, reference_heap = Random(3), []
    with closing(SpillingQueue(f"file:{tmp_path}", capacity=7)) as queue:
        for now in range(400):
            for _ in range(5):
                message = (now + rng.randint(1, 300), rng.randint(-3, 3), 1 << 62)
                queue.push(message)
                heapq.heappush(reference_heap, message)
            expected = [
                heapq.heappop(reference_heap)
                for _ in range(sum(entry < (now + 1,) for entry in reference_heap))
            ]
            assert list(queue.pop_before((now + 1,))) == expected
            assert len(list(tmp_path.iterdir())) <= MAX_OPEN_RUNS
        assert queue.n_spills > 2 * MAX_OPEN_RUNS
    assert not list(tmp_path.iterdir())
