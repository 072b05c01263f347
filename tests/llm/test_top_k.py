"""Test top-k search against brute-force scoring of every candidate."""

import math
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from macrofeeds.llm.top_k import (
    NEAREST_EMBEDDINGS_SQL,
    IndexShard,
    SortedLists,
    nearest_embeddings,
    quantize_embeddings,
    find_top_k,
)
from tests.support import assert_rows, sample_dir

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, score string, vector string"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [math.inf], [-math.inf]]


def search(spark, rows: list[tuple], **options):
    vectors_df = quantize_embeddings(
        spark.createDataFrame([(*row, "x", "y") for row in rows], EMBEDDINGS_SCHEMA)
    )
    return find_top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, **options)


def expected_matches(
    rows: list[tuple], k: int = 10, exclude_self: bool = True
) -> list[tuple]:
    vectors = {n: [math.floor(1024 * x) for x in vector] for n, vector in rows}
    matches = []
    for query in (n for n in vectors if n % 10 == 0):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query], v)) for n, v in vectors.items()
        }
        scores = {
            n: max(min(score, 2**63 - 1), -(2**63)) for n, score in scores.items()
        }
        ranked = sorted(
            set(scores) - {query if exclude_self else None},
            key=lambda n: (-scores[n], n),
        )
        matches += [(query, rank, n, scores[n]) for rank, n in enumerate(ranked[:k], 1)]
    return matches


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_handles_ties_duplicates_and_invalid_vectors(spark, block_rows):
    rng = Random(block_rows)
    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(300)]
    vectors += [rng.choices([-0.5, 0.0, 0.5], k=rng.randrange(8)) for _ in range(99)]
    vectors += [[3.0] * 6] * 250 + [[0.0] * 6] * 20
    rng.shuffle(vectors)
    rows = list(enumerate(vectors, -100))
    edge_cases = [
        *rows[:30],
        (None, [9.0]),
        *[(1000 + 10 * n, v) for n, v in enumerate(INVALID_EMBEDDINGS)],
    ]
    assert_rows(
        search(spark, rows + edge_cases, block_rows=block_rows), expected_matches(rows)
    )


def test_large_scores_are_exact_and_fewer_than_k_candidates_are_all_returned(spark):
    rows = [(0, [2.0**20, 1 / 1024]), (1, [2.0**20, 0.0]), (2, [2.0**20, 1 / 1024])]
    rows += [(10, [-(2.0**40), 0.0]), (3, [2.0**40])]
    assert_rows(search(spark, rows), expected_matches(rows))
    assert_rows(
        search(spark, rows, k=2, skip_own=False), expected_matches(rows, 2, False)
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, []), (1, [])]]
)
def test_handles_empty_inputs_and_empty_vectors(spark, rows):
    assert_rows(search(spark, rows), expected_matches(rows))


def spy_on_list_scans(lists: SortedLists, monkeypatch) -> list[tuple[int, int]]:
    """Return a list that records (step, row count) for each subsequent call to `lists.known`."""
    original_known, scans = lists.known, []

    def record_scan(step: int, rows: np.ndarray) -> np.ndarray:
        scans.append((step, len(rows)))
        return original_known(step, rows)

    monkeypatch.setattr(lists, "known", record_scan)
    return scans


def test_scan_stops_early_when_top_rows_rank_first_in_all_lists(monkeypatch):
    lists = SortedLists(np.arange(4000)[:, None] * np.array([1, 2, -1]))
    scans = spy_on_list_scans(lists, monkeypatch)
    _, rows = lists.contenders(np.array([[1.0, 1.0, -1.0]]), 3, floors=np.array([0]))
    assert sorted(rows) == [3997, 3998, 3999] and scans == [(0, 4000)]


def test_pruned_rows_are_not_rescanned(monkeypatch):
    vectors = np.random.default_rng(5).integers(-1000, 1000, (4000, 64))
    lists = SortedLists(vectors)
    query = vectors[:1].astype(float)
    scores = vectors @ vectors[0]
    scans = spy_on_list_scans(lists, monkeypatch)
    _, rows = lists.contenders(query, 3, lists.floors(query, 3))
    assert set(np.argsort(scores)[-3:]) <= set(rows)
    sizes = [n_rows for _, n_rows in scans]
    assert len(sizes) > 1 and sizes == sorted(sizes, reverse=True) and sizes[0] < 1000
    scans.clear()
    _, rows = lists.contenders(query, 3, floors=scores[:1])
    assert rows.tolist() == [0] and not scans


@pytest.mark.parametrize("seed", range(12))
def test_multi_block_shard_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    dim = rng.choice([1, 5, 40])
    scale = rng.choice([2, 1000])
    k = int(rng.choice([1, 10]))
    vectors = rng.integers(-scale, scale, (2000, dim))
    vectors[::3] = 3 * scale + rng.integers(0, 1 + seed % 3, vectors[::3].shape)
    vectors[5::50], vectors[7::500] = 0, vectors[7::500] << 15
    table = pa.table({"vec_id": np.arange(2000), "vector": vectors.tolist()})
    actual = IndexShard(table, 700).search(
        table[:60].to_batches()[0], k, skip_own=False
    )
    expected = np.argsort(-(vectors[:60] @ vectors.T), kind="stable")[:, :k]
    assert actual["vec_id"].to_pylist() == expected.ravel().tolist()


def test_large_magnitude_vector_is_isolated_in_its_own_block():
    vectors = np.random.default_rng(3).integers(-1000, 1000, (5000, 16))
    vectors[7, 0] = 1 << 30
    table = pa.table({"vec_id": np.arange(5000), "vector": vectors.tolist()})
    shard = IndexShard(table, 4096)
    sizes = [(len(ids), dtype) for ids, _, dtype in shard.blocks]
    assert sizes == [(2500, float), (2499, float), (1, object)]
    actual = shard.search(table[:50].to_batches()[0], 10, skip_own=False)
    expected = np.argsort(-(vectors[:50] @ vectors.T), kind="stable")[:, :10]
    assert actual["vec_id"].to_pylist() == expected.ravel().tolist()


def test_sample_embeddings_match_reference_sql(spark):
    data_dir = sample_dir("sf0.1")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.sql(NEAREST_EMBEDDINGS_SQL)
        actual = nearest_embeddings(spark, data_dir)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())
