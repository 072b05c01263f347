"""Test SimHash against a reference implementation and BK-tree search against brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from macrofeeds.llm import bk_tree
from macrofeeds.llm.bk_tree import BKTree
from macrofeeds.llm.jaccard import deduplicate_by_component
from macrofeeds.llm.simhash import (
    HammingJoin,
    _assign_buckets,
    fingerprint_classes,
    simhash,
    find_simhash_components,
)
from tests.llm.support import (
    documents,
    generate_text,
    spaced_words,
    stored,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_physical_plan

ALL_BITS = (1 << 64) - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) & ALL_BITS).bit_count()


def fingerprint(text: str | None) -> int:
    words = spaced_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def with_components(rows: list[tuple], radius: int = 2) -> list[tuple]:
    components = {value: {value} for _, value in rows}
    for a, b in combinations(list(components), 2):
        if distance(a, b) <= radius and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            *row,
            min(
                n for n, value in rows if n is not None and value in components[row[1]]
            ),
        )
        for row in rows
    ]


def make_fingerprint_clusters() -> list[tuple]:
    """Generate a dense cluster, a long chain, duplicates, values sharing most bits and outliers."""
    rng = Random(13)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, chain = rng.getrandbits(64), [ALL_BITS]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([1, 2, 2, 2, 3])))
    values = (
        [flip_bits(centre, rng.randint(0, 4)) for _ in range(400)]
        + chain
        + [0, 1 << 63] * 150
    )
    values += [rng.getrandbits(15) << 49 | 12345 for _ in range(300)]
    values += [rng.getrandbits(64) for _ in range(200)]
    return list(zip(rng.sample(range(-5000, 5000), len(values)), map(signed, values)))


def table(spark, rows):
    rows = spark.createDataFrame(rows, "doc_id long, fingerprint long").coalesce(3)
    return rows.withColumns(
        dict.fromkeys(["mask", "root", "shard", "bucket"], lit("extra"))
    )


def test_fingerprints_and_components_match_reference(spark, tmp_path):
    rng = Random(1)
    base = generate_text(rng, 1500).split()
    variants = [
        " ".join(base[:n] + ["CHANGED"] + base[n + 1 :]) for n in range(0, 1500, 100)
    ]
    texts = [
        *variants,
        "A b",
        "a\x0b\r B ",
        "a b c d",
        "la " * 70_000,
        *[generate_text(rng, 30)] * 3,
    ]
    rows = [*with_edge_case_rows(texts), (1, "another text under a used id")]
    expected = with_components([(doc_id, fingerprint(text)) for doc_id, text in rows])
    assert 1 < len({row[1] for row in expected if row[2] == 0})
    result = fingerprint_classes(
        spark, stored(tmp_path, documents=documents(spark, rows))
    )
    assert_rows(
        result,
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )


def test_simhash_of_short_text_equals_spark_xxhash64(spark):
    short_df = documents(spark, [(1, "Just  two")])
    assert short_df.select(simhash() == xxhash64(lit("just two"))).first()[0]


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(2, 1 << 16), (2, 60), (3, 150), (0, 5)]
)
def test_split_buckets_and_broadcast_trees_find_all_pairs(
    spark, as_on_a_cluster, radius, max_bucket
):
    rows = make_fingerprint_clusters()
    join = HammingJoin(
        table(spark, [*rows, (7777, None)]), radius, max_bucket, block_probes=32
    )
    assert_rows(join.components(), [*with_components(rows, radius), (7777, None, 7777)])
    pairs = combinations(sorted({value for _, value in rows}, reverse=True), 2)
    expected = [(*pair, distance(*pair)) for pair in pairs if distance(*pair) <= radius]
    assert_rows(pairs_df := join.pairs(), expected)
    assert not radius or "BroadcastHashJoin" in get_physical_plan(pairs_df)


def test_band_shared_by_all_fingerprints_does_not_skew_buckets(spark):
    band_mask = signed(sum(1 << bit for bit in range(0, 64, 3)))
    df = spark.range(20_000).select(
        xxhash64("id").bitwiseOR(band_mask).alias("fingerprint")
    )
    sizes_df = _assign_buckets(df, 2, 100).groupBy("bucket").count()
    largest, total = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert largest <= 100 and total == 5 * 20_000


def test_empty_table_returns_no_rows(spark, tmp_path):
    data_dir = stored(tmp_path, documents=documents(spark, []))
    assert fingerprint_classes(spark, data_dir).collect() == []
    with pytest.raises(ValueError, match="radius"):
        HammingJoin(table(spark, []), radius=64)


low_entropy_longs = st.integers(0, 255).map(
    lambda low: signed(low * 0x8000_0000_0000_0001 & ALL_BITS)
)
longs = low_entropy_longs | st.integers(-(1 << 63), (1 << 63) - 1)


@given(st.lists(longs, min_size=1, unique=True), st.lists(longs), st.integers(0, 64))
def test_bk_tree_radius_search_matches_brute_force(values, probes, radius):
    tree = BKTree.of(np.array(values, np.int64))
    actual = zip(
        *[side.tolist() for side in tree.within(np.array(probes, np.int64), radius)]
    )
    expected = [(a, b) for a in probes for b in values if distance(a, b) <= radius]
    assert sorted(actual) == sorted(expected)
    parents, keys = np.divmod(tree.edges[1:], 65)
    assert (bk_tree.hamming(tree.values[1:], tree.values[parents]) == keys).all()


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 20_000)
    tree = BKTree.of(values)
    visits = []
    hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree, "hamming", lambda a, b: visits.append(len(a)) or hamming(a, b)
    )
    assert len(tree.within(values[:100], 2)[0]) == 100
    assert sum(visits) / 100 < len(values) / 20


def test_deduplication_keeps_one_document_per_component_and_all_columns(spark):
    rng = Random(5)
    originals = [generate_text(rng, 4000) for _ in range(8)]
    texts = [
        *originals,
        *[f"{text} footer" for text in originals],
        originals[0].upper(),
        None,
        "",
    ]
    docs_df = documents(spark, enumerate(texts))
    deduped_df = deduplicate_by_component(
        docs_df, find_simhash_components(docs_df, shingle_words=3)
    )
    components = with_components(
        [(n, fingerprint(text)) for n, text in enumerate(texts)]
    )
    expected_ids = {min_id for *_, min_id in components}
    assert set(range(8)) < expected_ids and len(expected_ids) <= 11
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [(n, texts[n]) for n in expected_ids]
    )
