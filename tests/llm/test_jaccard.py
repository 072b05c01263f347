"""Test the prefix-tree Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofeeds.llm import ragged
from macrofeeds.llm.jaccard import (
    JaccardJoin,
    near_duplicate_components,
    deduplicate_by_component,
)
from macrofeeds.llm.prefix_tree import PrefixTree
from macrofeeds.llm.shingles import build_shingle_order
from tests.llm.support import (
    documents,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)
from tests.support import assert_rows, sample_dir


def shingles(text: str | None, size: int) -> frozenset:
    words = spaced_words(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_edges(
    sets: list[tuple[int, frozenset]], threshold: Fraction
) -> dict[tuple, float]:
    edges = {}
    for (a, set_a), (b, set_b) in combinations(
        [(n, s) for n, s in sets if s and n is not None], 2
    ):
        overlap = len(set_a & set_b)
        union = len(set_a) + len(set_b) - overlap
        if overlap * threshold.denominator >= union * threshold.numerator:
            edges[max(a, b), min(a, b)] = overlap / union
    return edges


def min_reachable_ids(ids, edges) -> dict:
    min_ids = {n: n for n in ids}
    while unmerged_edges := [
        edge for edge in edges if min_ids[edge[0]] != min_ids[edge[1]]
    ]:
        for a, b in unmerged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def expected_components(rows: list[tuple], size: int, threshold: str) -> list[tuple]:
    sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    min_ids = min_reachable_ids(
        [doc_id for doc_id, _ in rows], brute_force_edges(sets, Fraction(threshold))
    )
    return [(doc_id, len(shingle_set), min_ids[doc_id]) for doc_id, shingle_set in sets]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=20),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_finds_each_similar_pair_exactly_once(sets, threshold):
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    tree = PrefixTree(
        tokens, ragged.sizes_to_bounds([len(token_set) for token_set in sets])
    )
    edges = brute_force_edges(list(enumerate(sets)), threshold)
    actual = [
        (max(a, b), min(a, b), overlap)
        for a, neighbors, overlaps in tree.similar_pairs(threshold)
        for b, overlap in zip(neighbors, overlaps)
    ]
    assert sorted(actual) == sorted((a, b, len(sets[a] & sets[b])) for a, b in edges)
    groups = tree.merged_groups(threshold, np.arange(len(sets)))
    assert dict(enumerate(groups)) == min_reachable_ids(range(len(sets)), edges)


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains and clusters of edited texts near the threshold, some sharing a footer."""
    rng, texts = Random(seed), []
    footer = generate_text(rng, 12)
    small_clusters = [(rng.randint(1, 70), 4) for _ in range(40)]
    for n_words, n_versions in [(90, 110), (45, 50), *small_clusters]:
        versions = [
            f"{generate_text(rng, n_words)} {footer * rng.randrange(2)}".split()
        ]
        for _ in range(n_versions):
            words = list(rng.choice(versions[:6]))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = generate_text(
                    rng, rng.randrange(3)
                ).split()
            versions.append(words)
        texts += [rng.choice([" ", "\n "]).join(words) for words in versions]
    texts += [texts[0].upper(), "É", "é", "x", "x y", "", None]
    rng.shuffle(texts)
    return [*with_edge_case_rows(texts), (5, texts[9]), (-(2**63), texts[20])]


@pytest.mark.parametrize(
    ("size", "threshold", "tile_weight"),
    [(4, "0.85", 4000), (5, "0.8", 1 << 19), (1, "0.6", 9000)],
)
def test_components_match_brute_force_with_and_without_tiling(
    spark, size, threshold, tile_weight
):
    rows = make_near_duplicates(size)
    join = JaccardJoin(documents(spark, rows), size, float(threshold), tile_weight)
    assert_rows(join.components(), expected_components(rows, size, threshold))


def test_salting_preserves_large_exact_and_near_duplicate_clusters(
    spark, as_on_a_cluster
):
    rng = Random(11)
    exact_text = generate_text(rng, 40)
    base_text = generate_text(rng, 60)
    rows = [
        (n, [exact_text, f"{base_text} w{n}", generate_text(rng, 30)][n % 3])
        for n in range(1800)
    ]
    components = JaccardJoin(documents(spark, rows), tile_weight=100_000).components()
    expected = [(n, n if n % 3 == 2 else n % 3) for n in range(1800)]
    assert_rows(components.select("doc_id", "component_id"), expected)


@pytest.mark.parametrize(("size", "threshold", "n_own"), [(4, 0.85, 60), (5, 0.8, 40)])
def test_templated_pages_are_compared_only_with_near_duplicates(
    spark, size, threshold, n_own
):
    template = " ".join(f"t{n}" for n in range(240))
    rows = [
        (n, " ".join([template, *(f"w{n}x{k}" for k in range(n_own))]))
        for n in range(8000)
    ]
    rows += [(10_000 + n, f"{text} more") for n, text in rows[:50]]
    join = JaccardJoin(documents(spark, rows), size, threshold)
    assert join._members.count() == 100
    duplicates = (
        join.components()
        .where("doc_id <> component_id")
        .select("doc_id", "component_id")
    )
    assert_rows(duplicates, [(10_000 + n, n) for n in range(50)])


def test_template_heavy_pairs_match_brute_force_at_threshold_boundary(spark):
    rng = Random(9)
    template = [f"t{n}" for n in range(40)]
    rare_words = [f"r{n}" for n in range(150)]
    texts = [rng.sample(template, rng.randint(37, 40)) for _ in range(150)]
    texts = [words + rng.sample(rare_words, rng.randint(0, 18)) for words in texts]
    texts += [rng.sample(words, len(words) - rng.randint(1, 11)) for words in texts]
    rows = list(enumerate({" ".join(sorted(words)): None for words in texts}))
    edges = brute_force_edges(
        [(n, shingles(text, 1)) for n, text in rows], Fraction("0.8")
    )
    assert 0.8 in edges.values()
    pairs = JaccardJoin(documents(spark, rows), 1, 0.8).pairs()
    assert_rows(pairs, [(*edge, jaccard) for edge, jaccard in edges.items()])


def test_capping_frequent_shingles_does_not_change_components(spark, monkeypatch):
    monkeypatch.setattr("macrofeeds.llm.shingles.MAX_FREQUENT_SHINGLES", 40)
    rows = make_near_duplicates(2)
    docs = documents(spark, rows)
    assert 20 < len(build_shingle_order(docs.dropna(), 4).levels) <= 40
    assert_rows(
        JaccardJoin(docs, 4, 0.85).components(), expected_components(rows, 4, "0.85")
    )


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark, as_on_a_cluster):
    rows = make_near_duplicates(7)[:-4]
    canonical_ids = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    edges = brute_force_edges(
        [(doc_id, s) for s, doc_id in canonical_ids.items()], Fraction("0.8")
    )
    for doc_id, text in rows:
        if (shingle_set := shingles(text, 3)) and canonical_ids[shingle_set] != doc_id:
            edges[doc_id, canonical_ids[shingle_set]] = 1.0
    pairs = JaccardJoin(documents(spark, rows), 3, 0.8, tile_weight=8000).pairs()
    assert_rows(pairs, [(*edge, jaccard) for edge, jaccard in edges.items()])


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(300_000)]
    texts = [
        words[:20],
        words[:17],
        words[4:20],
        words,
        words[:255_000],
        words[45_001:],
    ]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    components = JaccardJoin(docs, 1, 0.85).components()
    assert_rows(
        components.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 3, 5])
    )


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    rows = [
        (7, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (4, None),
        (5, None),
        (None, "a b"),
        (64, "c"),
    ]
    docs = documents(spark, rows)
    deduplicated = deduplicate_by_component(docs, JaccardJoin(docs).components())
    assert_rows(deduplicated, documents(spark, rows[2:]).collect())


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.pairs().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0.5)


def test_components_match_brute_force_on_sample_data(spark):
    table = pq.read_table(f"{sample_dir()}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    components = near_duplicate_components(spark, sample_dir())
    assert_rows(components, expected_components(rows, 4, "0.85"))
